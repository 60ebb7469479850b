"""Byte-level BPE encoding and decoding that matches the output of tiktoken.

A chunk's distinct pieces are bucketed by length into padded matrices, one piece per row. Each step
merges the leftmost lowest-ranked pair in every row and compacts the row. Rows with no remaining
merges are removed from the matrix. Ranks are looked up in a hash table keyed by token id pairs.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, and can be read
with `numpy.frombuffer(ids, "<u4")`.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from wirelake.llm.arrays import (
    PairTable,
    concat_by_index,
    lengths_to_offsets,
    pack,
    pack_pair_keys,
    concat_ranges,
    unpack,
)
from wirelake.llm.chunks import Columns, map_chunks, map_texts
from wirelake.llm.corpus import doc_id

# Pre-tokenizes text into pieces: contractions, or runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
_NO_MERGE = PairTable.MISSING
_CHUNK_BYTES = 2**21


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary of byte strings whose ranks are their token ids."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._merges = PairTable(pack_pair_keys(left, right), merged)

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        split_texts = [
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        pieces = pa.array(
            list(chain.from_iterable(split_texts)), pa.binary()
        ).dictionary_encode()
        offsets = lengths_to_offsets(
            np.fromiter(map(len, split_texts), np.int64, len(split_texts))
        )
        return concat_by_index(
            self._encode_pieces(pieces.dictionary), pieces.indices, offsets
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes. Raise `ValueError` for an unknown id."""
        ids, offsets = unpack(packed_ids, "<u4")
        in_vocab = self._tokens.is_valid().to_numpy(zero_copy_only=False)
        if ids.max(initial=0) >= len(in_vocab) or not in_vocab[ids].all():
            raise ValueError("an id is not in the vocabulary")
        return concat_by_index(self._tokens, ids, offsets)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as packed token ids.

        Token ids overwrite the byte ids in place, since a piece never has more tokens than bytes.
        """
        data, offsets = unpack(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        # A piece in the vocabulary becomes a single token, even if merges would not produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]], lengths[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )

        buckets = np.where(lengths > 1, np.searchsorted(_BUCKET_WIDTHS, lengths), -1)
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            matrix = ids.take(
                starts[piece_indices, None] + np.arange(width), mode="clip"
            )
            for rows, merged, sizes in self._merge_rows(matrix, lengths[piece_indices]):
                token_mask = np.arange(merged.shape[1]) < sizes[:, None]
                ids[concat_ranges(starts[piece_indices[rows]], sizes)] = merged[
                    token_mask
                ]
                lengths[piece_indices[rows]] = sizes
        for piece_idx in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            piece_view = ids[starts[piece_idx] :][: lengths[piece_idx]]
            merged = self._merge_long(piece_view)
            piece_view[: len(merged)], lengths[piece_idx] = merged, len(merged)
        return pack(
            ids[concat_ranges(starts, lengths)].astype("<u4"),
            lengths_to_offsets(lengths),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges.get(pack_pair_keys(left, right).ravel()).reshape(left.shape)

    def _merge_rows(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Apply merges to a padded matrix, yielding (row indices, ids, lengths) as rows finish."""
        # Look up the merge rank of each adjacent pair; padding is never merged.
        ranks = self._ranks(ids, np.roll(ids, -1, axis=1))
        ranks[np.arange(ids.shape[1]) >= lengths[:, None] - 1] = _NO_MERGE
        active_rows = np.arange(len(ids))
        while len(active_rows):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(merge_pos)), merge_pos]
            done = merged == _NO_MERGE
            yield active_rows[done], ids[done], lengths[done]
            active_rows = active_rows[~done]
            merge_pos = merge_pos[~done]
            merged = merged[~done]
            lengths = lengths[~done]

            keep_mask = np.zeros(ids.shape, bool)
            keep_mask[~done] = np.arange(ids.shape[1]) != merge_pos[:, None] + 1
            new_shape = (len(active_rows), ids.shape[1] - 1)
            ids = ids[keep_mask].reshape(new_shape)
            ranks = ranks[keep_mask].reshape(new_shape)
            rows = np.arange(len(active_rows))
            lengths = lengths - 1
            ids[rows, merge_pos], ranks[rows, merge_pos] = merged, _NO_MERGE
            for left in (merge_pos - 1, merge_pos):
                has_pair = (left >= 0) & (left + 1 < lengths)
                row, column = rows[has_pair], left[has_pair]
                ranks[row, column] = self._ranks(ids[row, column], ids[row, column + 1])

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Apply merges to a long piece with a heap, since `_merge_rows` is quadratic in length."""
        ids = [*piece.tolist(), None]
        end = len(piece)
        rank_cache = {}
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))

        def get_pair_rank(left: int) -> int:
            if ids[left] is None or next_pos[left] == end:
                return _NO_MERGE
            pair = ids[left], ids[next_pos[left]]
            if pair not in rank_cache:
                rank_cache[pair] = self._ranks(*np.array(pair)[:, None]).item()
            return rank_cache[pair]

        heap = [
            (rank, left)
            for left in range(end)
            if (rank := get_pair_rank(left)) != _NO_MERGE
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right] = rank, None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed_pos in (prev_pos[left], left):
                if (
                    changed_pos >= 0
                    and (rank := get_pair_rank(changed_pos)) != _NO_MERGE
                ):
                    heapq.heappush(heap, (rank, changed_pos))
        return [token for token in ids if token is not None]


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode documents as packed `ids`, without special tokens. Null or empty text has no ids."""
    return map_texts(
        docs, lambda texts: {"ids": codec.encode(texts)}, "ids binary", _CHUNK_BYTES
    )


def decode_ids(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's `doc_id`, `ids` and `decoded` bytes. Null `ids` are treated as empty."""

    def decode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids = chunk["ids"]
        return {"doc_id": chunk["doc_id"], "ids": ids, "decoded": codec.decode(ids)}

    df = encoded.select(doc_id(), coalesce("ids", lit(b"")).alias("ids"))
    return map_chunks(
        df, decode_chunk, "doc_id long, ids binary, decoded binary", sized_by="ids"
    )


def encode_and_decode(
    docs: DataFrame, codec: BytePairCodec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Fuse `encode_texts` and `decode_ids` in one Python worker per task, retaining `keep_cols`."""

    def round_trip(texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return map_texts(
        docs, round_trip, "ids binary, decoded binary", _CHUNK_BYTES, keep_cols
    )
