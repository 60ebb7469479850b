"""Sort-based exact deduplication of texts.

Normalised texts are range-partitioned on sampled bounds. Spark's external sort makes duplicates
adjacent, and each text is compared in full with its neighbour. Hashes are used only for ordering,
never to decide that two texts are equal.

The id is part of the partition key, so a very large duplicate group is spread over many tasks. Its
runs lie at the boundaries of sorted batches, and only one text per run is reshuffled to merge them.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    substring,
    xxhash64,
)

from wirelake.lake.scratch import materialize
from wirelake.llm.chunks import map_batches
from wirelake.llm.corpus import ROW_KEY, kept_rows, row_key, sanitized_text
from wirelake.operators.joins import skew_lookup_join

# Partition on a prefix of this length and a hash of the full text to keep the sampled keys small.
_RANGE_PREFIX_BYTES = 32

# Matches whitespace runs that are not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

_RUNS_SCHEMA = (
    f"{ROW_KEY}, text_sha256 string, run long, keep_id long, group_size long, kept boolean, "
    "at_edge boolean, content binary"
)


def normalised_text() -> Column:
    """Return `text` as UTF-8 bytes, collapsing whitespace runs to one space without trimming."""
    return regexp_replace(sanitized_text(), _IRREGULAR_WHITESPACE_PATTERN, " ").cast(
        "binary"
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept` and its group's `text_sha256`.

    Exactly one row is kept per `normalised_text`, even among identical rows: the one with the
    lowest id, nulls last. Null and empty texts form one group.
    """
    keep_flags = _flag_duplicates(docs)
    return keep_flags.select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns unchanged."""
    return kept_rows(docs, _flag_duplicates(docs))


def _content_hash() -> Column:
    return xxhash64("content")


def _flag_duplicates(docs: DataFrame) -> DataFrame:
    id_order = asc_nulls_last("key.doc_id")
    sorted_docs = (
        docs.select(row_key(), normalised_text().alias("content"))
        .withColumns(
            {
                "head": substring("content", 1, _RANGE_PREFIX_BYTES),
                "hash": _content_hash(),
            }
        )
        .repartitionByRange("head", "hash", id_order)
        .sortWithinPartitions("head", "hash", "content", id_order, "key.text_hash")
        .withColumn("place", monotonically_increasing_id())
        .withColumn("text_sha256", sha2("content", 256))
    )
    runs = materialize(map_batches(sorted_docs, _mark_runs, _RUNS_SCHEMA))
    columns = ["key", "keep_id", "group_size", "kept", "text_sha256"]
    interior_rows = runs.filter(~col("at_edge")).select(columns)
    return interior_rows.unionByName(
        _merge_boundary_runs(runs.filter("at_edge")).select(columns)
    )


def _mark_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs of equal texts in each sorted batch, flagging those that may span batches."""
    for batch in batches:
        content = batch["content"]
        hashes = batch["hash"].to_numpy()
        is_run_start = np.ones(batch.num_rows, bool)
        is_run_start[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=batch.num_rows)
        first_row_idx = np.repeat(run_starts, run_lengths)
        is_boundary = (hashes == hashes[0]) | (hashes == hashes[-1])
        yield pa.RecordBatch.from_pydict(
            {
                "key": batch["key"],
                "text_sha256": batch["text_sha256"],
                "run": batch["place"].take(first_row_idx),
                "keep_id": batch["key"].field("doc_id").take(first_row_idx),
                "group_size": np.repeat(run_lengths, run_lengths),
                "kept": is_run_start,
                "at_edge": is_boundary,
                "content": content.take(
                    pa.array(first_row_idx, mask=~(is_run_start & is_boundary))
                ),
            }
        )


def _merge_boundary_runs(boundary_rows: DataFrame) -> DataFrame:
    """Recompute `keep_id`, `group_size` and `kept` for groups that may span several batches."""
    runs = boundary_rows.filter("kept")
    groups = runs.groupBy("content").agg(
        F.min("run").alias("first_run"),
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    groups_by_run = skew_lookup_join(
        runs.select("run", "content"), groups, "content"
    ).drop("content")
    return (
        boundary_rows.select("key", "text_sha256", "run", "kept")
        .join(groups_by_run, "run")
        .withColumn("kept", col("kept") & (col("run") == col("first_run")))
    )
