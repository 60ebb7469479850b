"""Language identification with one character language model per language.

The models use interpolated Kneser-Ney smoothing (Chen and Goodman, 1998). Spark counts the n-grams
of all training texts and derives the continuation counts. The counts stay in a Spark table keyed by
64-bit hashes, so a model can grow with its corpus without having to fit in one process. A bounded
number of the most frequent counts is broadcast, and texts that need only those are scored map-side.
The remaining texts are grouped into blocks and joined to their missing counts. Each text is
assigned the language with the lowest per-character cross-entropy, and is rejected if that exceeds
the cross-entropy of nearly all held-out texts in that language.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    stack,
    xxhash64,
)

from wirelake.lake.scratch import materialize
from wirelake.llm.arrays import (
    GOLDEN_GAMMA,
    SPACE,
    to_code_points,
    map_code_points,
    mix64,
    collapse_spaces,
)
from wirelake.llm.chunks import (
    Columns,
    iter_chunks,
    iter_groups,
    map_batches,
    map_chunks,
)
from wirelake.llm.corpus import doc_id, sanitized_text
from wirelake.operators.joins import select_hot_keys

UNDETERMINED = "und"

_START_PADDING = 0
_UNSEEN_CHARACTER_PROB = 2.0**-16
_STEPS_PER_BIT = 2000
_CHUNK_BYTES = 2**21

# All chunks in a block share one count lookup. A new block starts when the next chunk would push it
# past _BLOCK_BYTES of text or _BLOCK_COUNTS count rows, assuming every language has every n-gram.
# At most half of _BLOCK_COUNTS rows are broadcast.
_BLOCK_BYTES = 2**25
_BLOCK_COUNTS = 2**21


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


class _Ngrams:
    """Character n-grams for a batch of texts, lowercased and with one space between words.

    Each row of `distinct` holds a character followed by its history, most recent first.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        code_points, offsets = to_code_points(texts)
        is_letter = map_code_points(code_points, str.isalpha, bool)
        self.has_letter = np.logical_or.reduceat(is_letter, offsets[:-1])
        code_points, offsets = collapse_spaces(
            map_code_points(code_points, _normalize_character, np.uint32), offsets
        )
        self.lengths = np.diff(offsets) - 1

        padding = order - 1
        code_points = np.insert(
            code_points, np.repeat(offsets[:-1], padding), _START_PADDING
        )
        self._starts = offsets[:-1] + padding * np.arange(len(texts))
        keys = np.zeros(len(code_points) - padding, np.uint64)
        for shift in range(order):
            keys += code_points[shift:][: len(keys)]
            keys *= GOLDEN_GAMMA
        encoded = pa.array(keys).dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        end_indices = np.empty(len(encoded.dictionary), np.int64)
        end_indices[self._codes] = np.arange(padding, len(code_points))
        self.distinct = code_points[end_indices[:, None] - np.arange(order)].astype(
            np.int64
        )
        # Each text's padding and leading space are context only and are not predicted.
        self._predicted = (self.distinct[:, :2] != _START_PADDING).all(axis=1)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct n-gram, excluding context-only positions."""
        return np.bincount(self._codes) * self._predicted

    def mean_per_text(self, values: np.ndarray) -> np.ndarray:
        """Average `values`, which has one entry per distinct n-gram, over each text."""
        sums = np.add.reduceat(
            (values * self._predicted).take(self._codes), self._starts
        )
        return sums / np.maximum(self.lengths, 1)


def _keys(grams: np.ndarray) -> np.ndarray:
    """Hash each row of code points to a 64-bit key."""
    keys = np.zeros(len(grams), np.uint64)
    for code_points in grams.T:
        keys = mix64(keys + GOLDEN_GAMMA + code_points.astype(np.uint64))
    return keys.view(np.int64)


def _required_keys(ngrams: _Ngrams) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys needed for scoring, and their n-gram and history indices by order."""
    grams = ngrams.distinct
    order = ngrams.distinct.shape[1]
    key_arrays = [
        _keys(grams[:, start:stop]) for stop in range(1, order + 1) for start in (0, 1)
    ]
    keys, key_indices = np.unique(np.concatenate(key_arrays), return_inverse=True)
    return keys, key_indices.reshape(order, 2, len(grams))


@dataclass(frozen=True)
class SortedCounts:
    """Lookup table sorted by key: `count` for n-grams, `total` and `types` for histories."""

    key: np.ndarray
    count: np.ndarray
    total: np.ndarray
    types: np.ndarray

    def get(self, keys: np.ndarray) -> list[np.ndarray]:
        if not len(self.key):
            return [np.zeros(len(keys), np.int64)] * 3
        indices = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
        found = self.key[indices] == keys
        return [
            values[indices] * found for values in (self.count, self.total, self.types)
        ]


def _split_by_model(
    rows: pa.Table | pa.RecordBatch, num_models: int
) -> list[SortedCounts]:
    column_names = ["key", "count", "total", "types"]
    rows = rows.select(["model", *column_names]).drop_null()
    rows = rows.sort_by([("model", "ascending"), ("key", "ascending")])
    starts = np.searchsorted(rows["model"].to_numpy(), np.arange(num_models))
    column_splits = [
        np.split(rows[name].to_numpy(), starts)[1:] for name in column_names
    ]
    return [SortedCounts(*columns) for columns in zip(*column_splits, strict=True)]


@dataclass(frozen=True)
class KneserNey:
    """Kneser-Ney smoothing for one language, with one discount per order, starting at unigrams."""

    discounts: Sequence[float]

    def probabilities(
        self, stats: Sequence[np.ndarray], key_indices: np.ndarray
    ) -> np.ndarray:
        """Compute character probabilities from the n-gram and history indices of each order."""
        counts, totals, type_counts = stats
        probability = _UNSEEN_CHARACTER_PROB
        for discount, (gram_idx, history_idx) in zip(
            self.discounts, key_indices, strict=True
        ):
            total = totals[history_idx]
            types = type_counts[history_idx]
            discounted = np.maximum(counts[gram_idx] - discount, 0)
            interpolated = (discounted + discount * types * probability) / np.maximum(
                total, 1
            )
            probability = np.where(total > 0, interpolated, probability)
        return probability


def _cross_entropies(
    ngrams: _Ngrams,
    models: Mapping[str, KneserNey],
    *count_tables: Sequence[SortedCounts],
) -> tuple[np.ndarray, np.ndarray]:
    """Return cross-entropies and text lengths. The `count_tables` must have disjoint keys."""
    keys, key_indices = _required_keys(ngrams)
    entropies = np.zeros((len(models), len(ngrams.lengths)))
    for model_idx, model in enumerate(models.values()):
        stats = sum(np.array(counts[model_idx].get(keys)) for counts in count_tables)
        probabilities = model.probabilities(stats, key_indices)
        entropies[model_idx] = ngrams.mean_per_text(-np.log2(probabilities))
    return entropies.round(9), ngrams.lengths * ngrams.has_letter


@dataclass(frozen=True)
class LanguageIdentifier:
    """One model per language, with histograms of held-out cross-entropies in `calibration`.

    `counts` has the columns of `SortedCounts` plus `model`, the language's index in `models`. It
    is stored in scratch space, which lasts until the application ends.
    """

    order: int
    models: Mapping[str, KneserNey]
    counts: DataFrame
    calibration: Mapping[str, np.ndarray] = field(default_factory=dict)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by model and text, and text lengths (0 if no letters).

        Intended for small in-memory batches. Only the counts for their n-grams are collected.
        """
        ngrams = _Ngrams(texts, self.order)
        keys, _ = _required_keys(ngrams)
        keys_df = self.counts.sparkSession.createDataFrame(pa.table({"key": keys}))
        matched = self.counts.join(keys_df, "key", "left_semi").toArrow()
        return _cross_entropies(
            ngrams, self.models, _split_by_model(matched, len(self.models))
        )


def _conformal_p_value(histogram: Sequence[float], entropies: np.ndarray) -> np.ndarray:
    """Return conformal p-values: the fraction of calibration texts with equal or higher entropy."""
    tail_counts = np.cumsum(np.append(histogram, 0)[::-1])[::-1]
    return (tail_counts.take(_quantize_entropies(entropies), mode="clip") + 1) / (
        tail_counts[0] + 1
    )


def _quantize_entropies(entropies: np.ndarray) -> np.ndarray:
    return (entropies * _STEPS_PER_BIT).astype(np.int64)


def fit_language_identifier(
    docs: DataFrame, order: int = 4, calibrate_one_in: int = 10
) -> LanguageIdentifier:
    """Train on the full `text` of every document that has a letter and a non-null `lang`.

    One in `calibrate_one_in` texts is held out to calibrate rejection, unless its language has no
    other texts. Each model stores one row per distinct n-gram or history, with no size limit.
    """
    if order < 2:
        raise ValueError("a model needs an order of 2 or more")
    is_holdout = pmod(xxhash64("text"), lit(calibrate_one_in)) == 0
    texts = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string").alias("lang"),
        is_holdout.alias("aside"),
        sanitized_text(),
    )
    counts = materialize(_count_ngrams(texts, order))
    training_langs = counts.filter(~col("aside")).select("lang").distinct().collect()
    is_calibration = col("aside") & col("lang").isin(
        [row.lang for row in training_langs]
    )
    identifier = _fit_uncalibrated(counts.filter(~is_calibration), order)
    return replace(
        identifier, calibration=_calibrate(identifier, texts.filter(is_calibration))
    )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    point_cols = [f"point_{position}" for position in range(order)]

    def count_group(chunk: pa.RecordBatch, lang: str, holdout: bool) -> pa.Table:
        in_group = pc.and_(
            pc.equal(chunk["lang"], lang), pc.equal(chunk["aside"], holdout)
        )
        ngrams = _Ngrams(chunk["text"].filter(in_group), order)
        counts = ngrams.counts()
        group = {
            "lang": pa.repeat(lang, len(counts)),
            "aside": pa.repeat(holdout, len(counts)),
        }
        code_points = dict(zip(point_cols, ngrams.distinct.T, strict=True))
        return pa.table({**group, **code_points, "count": counts}).filter(counts > 0)

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        groups = set(
            zip(chunk["lang"].to_pylist(), chunk["aside"].to_pylist(), strict=True)
        )
        counts = pa.concat_tables(count_group(chunk, *group) for group in groups)
        return {name: counts[name].combine_chunks() for name in counts.column_names}

    fields = ", ".join(f"{name} long" for name in (*point_cols, "count"))
    return (
        map_chunks(
            texts,
            count_chunk,
            f"lang string, aside boolean, {fields}",
            chunk_bytes=_CHUNK_BYTES,
        )
        .groupBy("lang", "aside", *point_cols)
        .agg(F.sum("count").alias("count"))
        .select("lang", "aside", array(*point_cols).alias("gram"), "count")
    )


def _smoothing_counts(counts: DataFrame, order: int) -> DataFrame:
    """Compute Kneser-Ney counts: raw for the highest order, continuation for lower orders."""
    gram, length = col("gram"), F.size("gram")
    extensions = explode(array(*[F.slice(gram, 1, n) for n in range(2, order + 1)]))
    continuations = (
        counts.select("lang", extensions.alias("gram"))
        .distinct()
        .select(
            "lang", F.slice(gram, 1, length - 1).alias("gram"), lit(1).alias("count")
        )
    )
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    gram_row = gram, col("count"), zero, zero
    history_row = F.slice(gram, 2, length - 1), zero, col("count"), one
    stat_cols = ("count", "total", "types")
    return (
        counts.drop("aside")
        .unionByName(continuations)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select(
            "lang", stack(lit(2), *gram_row, *history_row).alias("gram", *stat_cols)
        )
        .groupBy("lang", "gram")
        .agg(*[F.sum(name).alias(name) for name in stat_cols])
    )


def _fit_uncalibrated(counts: DataFrame, order: int) -> LanguageIdentifier:
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())

    def hash_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["gram"]).to_numpy()
            keys = np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                grams = batch["gram"].filter(mask := lengths == length)
                keys[mask] = _keys(
                    grams.flatten().to_numpy().reshape(len(grams), length)
                )
            model_idx = pc.index_in(batch["lang"], pa.array(languages, pa.string()))
            stats = {name: batch[name] for name in ("count", "total", "types")}
            yield pa.record_batch(
                {"model": model_idx, "length": lengths, "key": keys, **stats}
            )

    schema = "model int, length int, key long, count long, total long, types long"
    hashed_counts = materialize(
        map_batches(_smoothing_counts(counts, order), hash_ngrams, schema)
    )
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    discount_rows = (
        hashed_counts.groupBy("model", "length").agg(n1 / (n1 + 2 * n2)).collect()
    )
    discounts = {
        (model_idx, length): discount for model_idx, length, discount in discount_rows
    }
    models = {
        lang: KneserNey(
            [discounts[model_idx, length] for length in range(1, order + 1)]
        )
        for model_idx, lang in enumerate(languages)
    }
    return LanguageIdentifier(order, models, hashed_counts.drop("length"))


def _serialize_chunk(chunk: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 7))
    with pa.ipc.new_stream(sink, chunk.schema, options=options) as stream:
        stream.write_batch(chunk)
    return sink.getvalue().to_pybytes()


def _most_frequent_counts(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows for the most frequent keys, with all or none of a key's rows."""
    frequency = F.sum(col("count") + col("total")).alias("uses")
    key_stats = materialize(
        counts.groupBy("key").agg(frequency, F.count("*").alias("rows"))
    )
    return counts.join(
        broadcast(select_hot_keys(key_stats, max_rows)), "key", "left_semi"
    )


def _find_missing_keys(
    ngrams: _Ngrams, hot_counts: Sequence[SortedCounts]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of texts that need keys no model has in `hot_counts`, and those keys."""
    keys, key_indices = _required_keys(ngrams)
    is_missing = np.ones(len(keys), bool)
    for counts in hot_counts:
        is_missing &= ~np.any(counts.get(keys), axis=0)
    return (
        ngrams.mean_per_text(is_missing[key_indices].any(axis=(0, 1))) > 0,
        keys[is_missing],
    )


def _build_blocks(
    texts: DataFrame, order: int, max_keys: int, counts_bc: Broadcast
) -> DataFrame:
    """Group the texts that the broadcast counts do not fully cover into blocks.

    Each `block` has one row per serialized `chunk` of texts and one row per missing `key`. The
    result is materialized because a second pass over `texts` could produce different boundaries.
    """

    def build_batch(
        block_id: int, keys: Sequence[int | None], chunks: pa.Array
    ) -> pa.RecordBatch:
        columns = [pa.repeat(block_id, len(keys)), pa.array(keys, pa.int64()), chunks]
        return pa.record_batch(columns, ["block", "key", "chunk"])

    def split_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        size = 0
        seen_keys = np.zeros(0, np.int64)
        for input_chunk in iter_chunks(batches, chunk_bytes=_CHUNK_BYTES):
            needs_join, keys = _find_missing_keys(
                _Ngrams(input_chunk["text"], order), counts_bc.value
            )
            if not needs_join.any():
                continue
            chunk = input_chunk.filter(needs_join)
            new_keys = np.setdiff1d(keys, seen_keys, assume_unique=True)
            size = size + chunk.nbytes
            seen_keys = np.concatenate([seen_keys, new_keys])
            if size > _BLOCK_BYTES or len(seen_keys) > max_keys:
                block_id = block_id + 1
                size = chunk.nbytes
                seen_keys = keys
                new_keys = keys
            yield build_batch(block_id, new_keys, pa.nulls(len(new_keys), pa.binary()))
            yield build_batch(block_id, [None], pa.array([_serialize_chunk(chunk)]))

    return materialize(
        map_batches(texts, split_into_blocks, "block long, key long, chunk binary")
    )


def _map_entropies(
    texts: DataFrame,
    identifier: LanguageIdentifier,
    transform: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each chunk of `texts`, along with its cross-entropies and lengths."""
    order = identifier.order
    models = identifier.models
    max_rows = _BLOCK_COUNTS // 2
    broadcast_all = identifier.counts.count() <= max_rows
    hot_counts = (
        identifier.counts
        if broadcast_all
        else _most_frequent_counts(identifier.counts, max_rows)
    )
    counts_bc = texts.sparkSession.sparkContext.broadcast(
        _split_by_model(hot_counts.toArrow(), len(models))
    )

    def score_map_side(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes=_CHUNK_BYTES):
            ngrams = _Ngrams(chunk["text"], order)
            covered = (
                np.ones(len(chunk), bool)
                if broadcast_all
                else ~_find_missing_keys(ngrams, counts_bc.value)[0]
            )
            if covered.any():
                entropies, lengths = _cross_entropies(ngrams, models, counts_bc.value)
                scored = transform(
                    chunk.filter(covered), entropies[:, covered], lengths[covered]
                )
                yield pa.RecordBatch.from_pydict(scored)

    def score_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_groups(batches, "block"):
            block_counts = _split_by_model(block, len(models))
            for serialized in block["chunk"].drop_null():
                chunk = pa.ipc.open_stream(serialized.as_py()).read_next_batch()
                ngrams = _Ngrams(chunk["text"], order)
                scored = _cross_entropies(ngrams, models, counts_bc.value, block_counts)
                yield pa.RecordBatch.from_pydict(transform(chunk, *scored))

    map_side_scores = map_batches(texts, score_map_side, schema)
    if broadcast_all:
        return map_side_scores
    blocks = _build_blocks(
        texts, order, _BLOCK_COUNTS // max(len(models), 1), counts_bc
    )
    matched_counts = blocks.select("block", "key").join(identifier.counts, "key")
    chunks = blocks.select("block", "chunk").filter(isnotnull("chunk"))
    chunks_and_counts = chunks.unionByName(matched_counts, allowMissingColumns=True)
    by_block = chunks_and_counts.repartition("block").sortWithinPartitions("block")
    return map_side_scores.unionByName(map_batches(by_block, score_blocks, schema))


def _calibrate(
    identifier: LanguageIdentifier, texts: DataFrame
) -> dict[str, np.ndarray]:
    """Build a cross-entropy histogram of each language's `texts` under its own model."""
    languages = list(identifier.models)

    def bin_entropies(
        chunk: pa.RecordBatch, entropies: np.ndarray, lengths: np.ndarray
    ) -> Columns:
        model_indices = [languages.index(lang) for lang in chunk["lang"].to_pylist()]
        bins = _quantize_entropies(
            entropies[model_indices, np.arange(len(model_indices))]
        )
        return {"lang": chunk["lang"].filter(lengths > 0), "step": bins[lengths > 0]}

    bins = _map_entropies(texts, identifier, bin_entropies, "lang string, step long")
    histograms = {}
    for lang, step, count in sorted(
        bins.groupBy("lang", "step").count().collect(), reverse=True
    ):
        histograms.setdefault(lang, np.zeros(step + 1))[step] = count
    return histograms


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, rejection_rate: float = 0.005
) -> DataFrame:
    """Return each document's predicted `language`, `cross_entropy`, `score` and `rejected` flag.

    About `rejection_rate` of the texts in a trained language are rejected; a language with too few
    calibration texts rejects none. `score` is the language's posterior probability, scaled down
    for rejected texts. Texts with no letters, or all texts if no language was trained, are
    labelled `und`: they are rejected, with a score of 0 and a null cross-entropy.
    """
    languages = list(identifier.models)
    calibration = identifier.calibration

    def predict(
        chunk: pa.RecordBatch, entropies: np.ndarray, lengths: np.ndarray
    ) -> Columns:
        undetermined = (lengths == 0) | (not languages)
        with_fallback = np.vstack([entropies, np.where(undetermined, -1, np.inf)])
        best_idx = with_fallback.argmin(axis=0)
        min_entropy = with_fallback.min(axis=0)
        posterior = 1 / np.maximum(
            np.exp2((min_entropy - entropies) * lengths).sum(axis=0), 1
        )
        p_values = np.zeros(len(lengths))
        for i, language in enumerate(languages):
            p_values[best_idx == i] = _conformal_p_value(
                calibration.get(language, []), min_entropy[best_idx == i]
            )
        return {
            "doc_id": chunk["doc_id"],
            "language": pa.array([*languages, UNDETERMINED]).take(best_idx),
            "cross_entropy": pa.array(min_entropy, mask=undetermined),
            "score": posterior * np.minimum(p_values / rejection_rate, 1),
            "rejected": p_values < rejection_rate,
        }

    schema = "doc_id long, language string, cross_entropy double, score double, rejected boolean"
    return _map_entropies(
        docs.select(doc_id(), sanitized_text()), identifier, predict, schema
    )
