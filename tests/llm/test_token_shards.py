import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from wirelake.llm import token_shards
from wirelake.llm.corpus import tokenizer_file
from wirelake.llm.grammar import MIN_PAIR_COUNT, compress
from wirelake.llm.recipe import STORE_TOKENIZER_FILE
from wirelake.llm.token_shards import (
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from wirelake.llm.tokenizing import BulkTokenizer

RUNS = st.lists(
    st.tuples(st.sampled_from([0, 1, 2, 70_000]), st.integers(1, 9)), max_size=120
)


@settings(deadline=None)
@given(RUNS, st.integers(0, 400), st.integers(0, 400))
def test_grammar_compression_round_trips_any_range(runs, start, stop):
    ids = [value for value, count in runs for _ in range(count)]
    grammar = compress(np.array(ids, np.uint32))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("period", [1, 7, 50])
def test_repetition_is_compressed_by_nested_rules(period):
    ids = np.arange(40_000) % period
    grammar = compress(ids)
    assert len(grammar.sequence) + 3 * len(grammar.lengths) < 400
    assert grammar.lengths.max() > 1000
    assert np.array_equal(grammar.expand(), ids)


def test_sparsely_repeated_passage_compresses_to_one_rule():
    passage = np.arange(500)
    fillers = np.split(np.arange(500, 100_500), MIN_PAIR_COUNT)
    ids = np.concatenate([part for filler in fillers for part in (passage, filler)])
    grammar = compress(ids)
    assert grammar.lengths.max() == len(passage)
    assert len(grammar.sequence) == 100_000 + MIN_PAIR_COUNT
    assert np.array_equal(grammar.expand(), ids)


@settings(deadline=None)
@given(RUNS)
def test_no_pair_reaches_min_count_after_compression(runs):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    symbols = "".join(map(chr, compress(ids).sequence))
    assert all(
        symbols.count(left + right) < MIN_PAIR_COUNT
        for left, right in pairwise(symbols)
    )


@pytest.mark.parametrize("name", [STORE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_bulk_tokenizer_matches_reference_tokenizer(name):
    rng, path = random.Random(0), tokenizer_file(name)
    parts = [
        *"ab1 é'.\n\t\u00a0\u2003\x85\x1c\x00日",
        "  ",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    reference_tokenizer = Tokenizer.from_file(str(path))
    bulk_tokenizer = BulkTokenizer(path.read_text("utf-8"))
    for batches in ([texts, [""], texts[::-3]], [[""]]):
        encoded = bulk_tokenizer.encode(
            [bulk_tokenizer.cut(pa.array(batch)) for batch in batches]
        )
        for batch, (ids, offsets) in zip(batches, encoded, strict=True):
            expected = [
                reference_tokenizer.encode(text, add_special_tokens=False).ids
                for text in batch
            ]
            assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write a multi-shard token store and return its path and ordered (doc_id, token IDs) pairs."""
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n % 70) for n in range(300))]
    rows = [
        (None, "no id"),
        (-9, "twice"),
        (-9, "twice"),
        *enumerate(texts),
        (2**40, "last"),
    ]
    path = str(tmp_path_factory.mktemp("tokens"))
    tokenizer_path = tokenizer_file(STORE_TOKENIZER_FILE)
    write_token_shards(
        make_documents_df(spark, rows[::-1]), path, tokenizer_path, shard_bytes=9000
    )
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return path, [
        (doc_id, [*reference_tokenizer.encode(text or "").ids, 0])
        for doc_id, text in rows
    ]


def test_store_round_trips_documents_with_correct_offsets(spark, store):
    path, stored_docs = store
    offsets = accumulate((len(ids) for _, ids in stored_docs), initial=0)
    expected = [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(stored_docs, offsets, strict=False)
    ]
    rows = read_token_shards(spark, path).orderBy("start").collect()
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected


@pytest.mark.parametrize(
    "span", [(0, 1), (30_001, 30_777), (70_000, 10**9), (10**9, 10**9 + 5)]
)
def test_reads_token_range_across_shards(spark, store, span):
    path, stored_docs = store
    chunks = sorted(read_token_range(spark, path, *span).collect())
    actual_ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
    assert (
        actual_ids == [token for _, ids in stored_docs for token in ids][slice(*span)]
    )


def test_retried_write_task_leaves_no_partial_output(spark, tmp_path, monkeypatch):
    def fail_once_on_second_shard(offset, *args):
        if offset and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned failure")
        return make_shard(offset, *args)

    make_shard = token_shards._shard
    docs_df = make_documents_df(spark, [(n, generate_text(n)) for n in range(80)])
    tokenizer_path = tokenizer_file(STORE_TOKENIZER_FILE)
    write_token_shards(
        docs_df, str(tmp_path / "calm"), tokenizer_path, shard_bytes=2000
    )
    monkeypatch.setattr(token_shards, "_shard", fail_once_on_second_shard)
    write_token_shards(
        docs_df, str(tmp_path / "retried"), tokenizer_path, shard_bytes=2000
    )
    baseline_df, retried_df = (
        read_token_shards(spark, str(tmp_path / name)) for name in ("calm", "retried")
    )
    assert sorted(retried_df.collect()) == sorted(baseline_df.collect())


def test_write_fails_if_store_already_exists(spark, store):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(
            make_documents_df(spark, [(1, "a")]),
            store[0],
            tokenizer_file(STORE_TOKENIZER_FILE),
        )
