import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from wirelake.llm.arrays import PairTable, Words, pack, unpack
from wirelake.llm.chunks import iter_chunks

TEXTS = st.lists(st.text("ab \t\né\x00\u00a0", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array(["cut off", *texts])[1:])
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in texts]
    all_words = [word for text in texts for word in split_words(text)]
    hashes = words.hashes()
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


@given(TEXTS)
def test_unpack_pack_round_trip(texts):
    assert pack(*unpack(pa.array(texts))).to_pylist() == [
        text.encode() for text in texts
    ]


@given(st.sets(st.integers(0, 3000)))
def test_pair_table_lookup_matches_dict(keys):
    expected = {key: index for index, key in enumerate(keys)}
    table = PairTable(np.array(list(expected), np.uint64), np.arange(len(expected)))
    actual = table.get(np.arange(3001, dtype=np.uint64))
    assert actual.tolist() == [
        expected.get(key, PairTable.MISSING) for key in range(3001)
    ]


def test_chunks_respect_byte_limit_and_isolate_oversized_rows():
    batch = pa.record_batch({"text": ["aaaa", "bbbb", "cc", "d" * 50, "", "e"]})
    assert [chunk.num_rows for chunk in iter_chunks([batch], chunk_bytes=9)] == [
        2,
        1,
        1,
        2,
    ]
