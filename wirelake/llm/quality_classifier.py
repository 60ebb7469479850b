"""A quality classifier: logistic regression over hashed word n-grams.

It is trained with the FTRL-Proximal updates of McMahan et al., "Ad Click Prediction: a View from
the Trenches" (2013). Shards are trained in parallel from the same initial state, and Spark
averages their updates. The model size is fixed, regardless of vocabulary size.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from wirelake.lake.scratch import materialize_with_metrics
from wirelake.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    offsets_to_row_indices,
    find_run_starts,
    mix64,
)
from wirelake.llm.chunks import iter_chunks, map_texts
from wirelake.llm.corpus import sample_labelled_docs, deduplicate_by_key

_BIAS_INDEX = 0

# Letters and digits map to their character class; all other bytes map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps word and word-shape n-grams to `2**bits` features.

    A shape encodes how a word begins and ends, and whether it repeats the previous word. Shapes
    generalise to words and languages not seen in training.
    """

    bits: int = 18
    order: int = 2

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR indices, values and offsets. Every row has the bias feature, with value 1.

        Values are square roots of relative frequencies, so rows do not scale with text length.
        """
        words = Words(texts)
        text_ids = offsets_to_row_indices(words.offsets)
        hashes = words.hashes()
        keys = [np.arange(len(texts)) << self.bits | _BIAS_INDEX]
        for tokens in (hashes, _hash_word_shapes(words, hashes, text_ids)):
            grams = tokens
            for shift in range(self.order):
                if shift:
                    grams = mix64(grams[:-1] * GOLDEN_GAMMA + tokens[shift:])
                indices = np.maximum(
                    (grams >> (64 - self.bits)).view(np.int64), _BIAS_INDEX + 1
                )
                in_same_text = text_ids[shift:] == text_ids[: len(grams)]
                keys.append((text_ids[shift:] << self.bits | indices)[in_same_text])
        keys = np.sort(np.concatenate(keys))
        starts = find_run_starts(keys)
        rows = keys[starts] >> self.bits
        indices = keys[starts] & (2**self.bits - 1)
        frequency = (
            np.diff(starts, append=len(keys))
            / np.maximum(np.diff(words.offsets), 1)[rows]
        )
        values = np.where(indices == _BIAS_INDEX, 1, np.sqrt(frequency)).astype(
            np.float32
        )
        return (
            indices.astype(np.int32),
            values,
            np.searchsorted(rows, np.arange(len(texts) + 1)),
        )


def _hash_word_shapes(
    words: Words, hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    first = _BYTE_CLASSES[words.data[words.starts]]
    last = _BYTE_CLASSES[words.data[words.ends - 1]]
    return mix64((first << 9 | last << 1 | is_repeat) + GOLDEN_GAMMA)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal hyperparameters. The state holds the paper's z and n for each feature."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights, which are exactly 0 where `abs(z) <= l1`."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one example."""
        z = state[0].take(indices)
        n = state[1].take(indices)
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient**2
        state[0, indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, indices] = new_n


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature."""

    features: HashedNgrams
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        indices, values, offsets = self.features.of(texts)
        return _sigmoid(
            np.add.reduceat(self.weights.take(indices) * values, offsets[:-1])
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = 20_000,
    rows_per_shard: int = 2500,
    num_rounds: int = 3,
    epochs: int = 3,
    features: HashedNgrams = HashedNgrams(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a classifier for `label_col` on the full texts of up to `max_rows` labelled documents.

    Each shard trains for `epochs` passes in each of the `num_rounds` averaging rounds. Examples
    are deduplicated by `doc_id`. With no examples, every text scores 0.5.
    """
    sample = deduplicate_by_key(
        sample_labelled_docs(docs, labels, label_col, max_rows), "doc_id"
    )
    examples, metrics = materialize_with_metrics(sample, examples=count("*"))
    num_shards = math.ceil(metrics["examples"] / rows_per_shard)
    state = np.zeros((2, 2**features.bits))
    for round_idx in range(num_rounds if num_shards else 0):
        shuffle_key = xxhash64("doc_id", lit(round_idx))
        sharded = examples.withColumns(
            {"turn": shuffle_key, "shard": pmod(shuffle_key, lit(num_shards))}
        )
        state = (
            state
            + _sum_shard_updates(sharded, state, features, optimizer, epochs)
            / num_shards
        )
    return QualityModel(features, optimizer.weights(*state))


def _sum_shard_updates(
    examples: DataFrame,
    initial_state: np.ndarray,
    features: HashedNgrams,
    optimizer: Ftrl,
    epochs: int,
) -> np.ndarray:
    """Train each shard independently from `initial_state` and sum the state updates."""

    def train_shard(shard: pa.Table) -> pa.Table:
        # Extract features after the shuffle, since texts are a third the size of their features.
        vectors = []
        for chunk in iter_chunks(shard.to_batches()):
            indices, values, offsets = features.of(chunk["text"])
            vectors += [
                (indices[start:end], values[start:end])
                for start, end in pairwise(offsets)
            ]
        labels = shard["label"].to_pylist()
        state = initial_state.copy()
        for row_idx in np.tile(np.argsort(shard["turn"].to_numpy()), epochs):
            optimizer.learn(state, *vectors[row_idx], labels[row_idx])
        delta_z, delta_n = state - initial_state
        changed = np.flatnonzero(delta_z)
        return pa.table({"slot": changed, "z": delta_z[changed], "n": delta_n[changed]})

    updates = examples.groupBy("shard").applyInArrow(
        train_shard, "slot long, z double, n double"
    )
    # Decimal addition is order-independent, so refitting produces an identical model.
    sums = [
        F.sum(col(name).cast("decimal(18, 10)")).cast("double").alias(name)
        for name in "zn"
    ]
    summed = updates.groupBy("slot").agg(*sums).toArrow()
    total_update = np.zeros_like(initial_state)
    total_update[:, summed["slot"].to_numpy()] = (
        summed["z"].to_numpy(),
        summed["n"].to_numpy(),
    )
    return total_update


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's `score`, P(label = 1). Texts with no words use only the bias term."""
    return map_texts(docs, lambda texts: {"score": model.scores(texts)}, "score double")
