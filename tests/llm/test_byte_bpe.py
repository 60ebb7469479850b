import base64
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from wirelake.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts
from wirelake.llm.corpus import tokenizer_file
from wirelake.llm.recipe import BPE_RANKS_FILE

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_to_ids(codec, texts):
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in codec.encode(pa.array(texts)).to_pylist()
    ]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(tokenizer_file(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library():
    lines = map(bytes.split, tokenizer_file(BPE_RANKS_FILE).read_bytes().splitlines())
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, lang=lang) for lang in ("aa", "bb", "cc")),
    ]
    actual = collect_by_id(
        decode_ids(
            encode_texts(make_documents_df(spark, enumerate(texts)), codec), codec
        )
    )
    for n, text in enumerate(texts):
        assert np.frombuffer(actual[n].ids, "<u4").tolist() == library.encode_ordinary(
            text or ""
        )
        assert actual[n].decoded == (text or "").encode()


def test_encoding_matches_tiktoken_on_random_characters(codec, library):
    rng = random.Random(0)
    parts = [
        *"ab1 é'.\n\t\v\u00a0\u180e\u2028\ufeff\x85\x1c\x1f\x00日½Ⅷ",
        "  ",
        "'s",
        "'LL",
        " the",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(8000)]
    assert encode_to_ids(codec, texts) == list(map(library.encode_ordinary, texts))


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_tiktoken_with_ties_and_random_ranks_across_lengths(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = SINGLE_BYTES | {token: 256 + index for index, token in enumerate(tokens)}
    lengths = [*range(70), 511, 512, 513, 3000]
    texts = [
        "".join(rng.choices(chars, k=n))
        for n in lengths
        for chars in ("a", "ab", "aab")
    ]
    expected = list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert encode_to_ids(BytePairCodec(ranks), texts) == expected


def test_pretoken_in_vocabulary_is_encoded_without_merges():
    codec = BytePairCodec(SINGLE_BYTES | {b"abc": 256})
    assert encode_to_ids(codec, ["abc", "abca"]) == [[256], list(b"abca")]


@pytest.mark.parametrize("unknown", [256, 301])
def test_decode_raises_on_unknown_token_id(unknown):
    with pytest.raises(ValueError, match="vocabulary"):
        BytePairCodec(SINGLE_BYTES | {b"ab": 300}).decode(
            pa.array([unknown.to_bytes(4, "little")])
        )
