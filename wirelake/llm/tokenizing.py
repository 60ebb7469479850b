"""Bulk tokenization with a `tokenizers` file, at a fraction of the library's cost per text."""

import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wirelake.llm.arrays import SPACE, concat_by_index, lengths_to_offsets, pack, unpack

_PIECES_PER_BATCH = 2**14
_PIECES_PER_CALL = 256
# The pre-tokenizer never splits a word of Latin letters, so it can be passed directly to the model.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"

# The model maps printable bytes to their Latin-1 characters and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))

_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
# Bytes that cannot start a whitespace character. Multi-byte UTF-8 spaces start with C2 or E1 to E3.
_NON_WHITESPACE = bytes(
    byte > SPACE and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)


class DictionaryEncodedTexts(NamedTuple):
    """Texts stored as a dictionary of `distinct` pieces, `indices` into it and per-text `offsets`."""

    distinct: pa.Array
    indices: pa.Array
    offsets: np.ndarray


class BulkTokenizer:
    """Produces the same ids as `tokenizers` without special tokens, encoding repeated words once.

    Tokens never cross word boundaries in a plain byte-level tokenizer, so texts are split there
    and only the distinct pieces are encoded. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(json.loads(tokenizer_json))

        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = [token.content for token in added_tokens.values()]
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(content.encode()) for content in self._added
        ]

    def cut(self, texts: pa.Array) -> DictionaryEncodedTexts:
        """Split texts into pieces that can be encoded independently.

        Splits fall between a letter or digit and a following non-alphanumeric ASCII character, and
        before the last space preceding non-whitespace. Texts containing an added token are not split.
        """
        data, offsets = unpack(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            is_alphanumeric = np.frombuffer(
                data.tobytes().translate(_ALPHANUMERIC), bool
            )
            is_non_whitespace = np.frombuffer(
                data.tobytes().translate(_NON_WHITESPACE), bool
            )
            is_boundary[1:-1] = (
                is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
            )
            is_boundary[:-2] |= (data[:-1] == SPACE) & is_non_whitespace[1:]
        for content in self._added:
            for text_idx in pc.indices_nonzero(
                pc.match_substring(texts, content)
            ).to_pylist():
                is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = pack(data, boundaries).dictionary_encode()
        return DictionaryEncodedTexts(
            encoded.dictionary, encoded.indices, np.searchsorted(boundaries, offsets)
        )

    def encode(
        self, chunks: Sequence[DictionaryEncodedTexts]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and offsets per chunk. Passing more chunks deduplicates more pieces."""
        all_pieces = pa.concat_arrays(
            [chunk.distinct for chunk in chunks]
        ).dictionary_encode()
        pa.default_memory_pool().release_unused()
        encode = self._encode_pieces if self._can_cut else self._encode_whole
        encoded = map(
            encode,
            _iter_slices(all_pieces.dictionary.cast(pa.string()), _PIECES_PER_BATCH),
        )
        packed_ids = pa.chunked_array(list(encoded), pa.binary()).combine_chunks()
        start = 0
        for chunk in chunks:
            ids_by_piece = packed_ids.take(
                all_pieces.indices.slice(start, len(chunk.distinct))
            )
            yield unpack(
                concat_by_index(ids_by_piece, chunk.indices, chunk.offsets), "<u4"
            )
            start += len(ids_by_piece)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's packed ids, encoded as one stream and then split by byte length."""
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = pieces.filter(is_plain)
        other_pieces = pieces.filter(~is_plain)
        other_ids = map(self._split, _iter_slices(other_pieces, _PIECES_PER_CALL))
        ids = np.fromiter(
            chain(self._merge(plain_words), chain.from_iterable(other_ids)), "<u4"
        )
        order = np.argsort(~is_plain, kind="stable")
        byte_offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy()[order])
        packed_ids = pack(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), byte_offsets),
        )
        return packed_ids.take(np.argsort(order))

    def _merge(self, words: pa.Array) -> Iterator[int]:
        data, offsets = unpack(words)
        byte_level_text = (
            np.insert(_BYTE_TO_UNICODE[data], offsets[1:-1], SPACE)
            .tobytes()
            .decode("utf-16-le")
        )
        tokens = map(self._tokenizer.model.tokenize, byte_level_text.split(" "))
        return map(attrgetter("id"), chain.from_iterable(tokens))

    def _split(self, pieces: pa.Array) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [pieces.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids


def _iter_slices(pieces: pa.Array, size: int) -> Iterator[pa.Array]:
    return (pieces.slice(start, size) for start in range(0, len(pieces), size))


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )
