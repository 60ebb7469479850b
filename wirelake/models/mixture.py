"""Mixture of unigrams topic model (Nigam et al., 2000), fitted by expectation maximisation (EM).

Each document has a single topic, which suits documents of only a few names better than a
mixed-membership model. Terms are hashed into a fixed number of buckets (`slots`), and the model
stores per-topic counts for each non-empty bucket. This bounds its size without dropping any terms.
In each iteration, tasks compute expected counts for their own partition and Spark sums the results,
so the documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, transform, xxhash64

from wirelake.session import ship_module_to_executors

_NUM_HASH_BUCKETS = 2**18
_SMOOTHING = 0.5


def hash_terms(terms: Column | str) -> Column:
    """Hash an array of terms into an array of bucket IDs named `slots`."""
    return transform(
        terms, lambda term: pmod(xxhash64(term), lit(_NUM_HASH_BUCKETS))
    ).alias("slots")


@dataclass(frozen=True)
class MixtureModel:
    """Sorted non-empty hash buckets (`slots`) and their bucket-by-topic `counts` matrix."""

    slots: np.ndarray
    counts: np.ndarray

    @cached_property
    def _evidence(self) -> np.ndarray:
        smoothed = self.counts + _SMOOTHING
        return np.log(smoothed / smoothed.sum(axis=0))

    def mentions(self, docs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and `counts` row index of each hashed term in `docs`."""
        bucket_idx = np.searchsorted(self.slots, docs.flatten().to_numpy())
        return docs.value_parent_indices().to_numpy(), bucket_idx

    def chances(self, docs: pa.ListArray) -> np.ndarray:
        """Return the posterior topic probabilities for each list of hashed terms."""
        doc_idx, bucket_idx = self.mentions(docs)
        log_scores = _sum_by(doc_idx, self._evidence[bucket_idx], len(docs))
        log_scores += np.log1p(self.counts.sum(axis=0))
        scores = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def fit_mixture(docs: DataFrame, num_topics: int, tolerance: float) -> MixtureModel:
    """Run EM on `slots` until an iteration reassigns at most a `tolerance` fraction of the counts.

    Each topic is initialised from the overall frequencies with one of the most frequent buckets
    upweighted, so no random seed is needed.
    """
    bucket_counts = (
        docs.select(explode("slots").alias("slot")).groupBy("slot").count().toArrow()
    )
    buckets, frequencies = (
        column.to_numpy() for column in bucket_counts.sort_by("slot").columns
    )
    counts = np.outer(frequencies, np.full(num_topics, 1 / num_topics))
    top_idx = np.argsort(-frequencies, kind="stable")[:num_topics]
    counts[top_idx, np.arange(len(top_idx))] = frequencies[top_idx]
    while True:
        prev_counts = counts
        counts = _expected_counts(docs.select("slots"), MixtureModel(buckets, counts))
        if np.abs(counts - prev_counts).sum() / 2 <= tolerance * frequencies.sum():
            return MixtureModel(buckets, counts)


def predict_topics(docs: DataFrame, model: MixtureModel) -> DataFrame:
    """Return each document's `uuid`, most likely `topic` and its probability, `topic_weight`."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = model.chances(batch["slots"])
            is_empty = batch["slots"].value_lengths().to_numpy() == 0
            yield pa.record_batch(
                {
                    "uuid": batch["uuid"],
                    "topic": pa.array(
                        posteriors.argmax(axis=1), pa.int32(), mask=is_empty
                    ),
                    "topic_weight": pa.array(
                        posteriors.max(axis=1).round(6), mask=is_empty
                    ),
                }
            )

    schema = "uuid string, topic int, topic_weight double"
    return docs.select("uuid", "slots").mapInArrow(predict_batches, schema)


def _expected_counts(docs: DataFrame, model: MixtureModel) -> np.ndarray:
    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected = np.zeros_like(model.counts)
        for batch in batches:
            doc_idx, bucket_idx = model.mentions(batch["slots"])
            expected += _sum_by(
                bucket_idx, model.chances(batch["slots"])[doc_idx], len(expected)
            )
        nonzero_idx = np.flatnonzero(expected)
        yield pa.record_batch(
            {"cell": nonzero_idx, "expected": expected.flat[nonzero_idx]}
        )

    partial_counts = docs.mapInArrow(accumulate_counts, "cell bigint, expected double")
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    updated = np.zeros_like(model.counts)
    updated.flat[totals["cell"].to_numpy()] = totals["expected"].to_numpy()
    return updated


def _sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    sums = [np.bincount(group_ids, column, num_groups) for column in values.T]
    return np.stack(sums, axis=1, dtype=float)


ship_module_to_executors(__name__)
