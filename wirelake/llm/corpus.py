"""Corpus table readers, column expressions and helpers shared by all corpus operators."""

import os
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    crc32,
    floor,
    isnotnull,
    lit,
    make_valid_utf8,
    md5,
    regexp_count,
    regexp_extract,
    struct,
    xxhash64,
    zeroifnull,
)

from wirelake.errors import WirelakeError
from wirelake.lake.scratch import materialize
from wirelake.operators.joins import broadcast_if_small, split_by_keys
from wirelake.operators.sequences import with_running_total

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = "key struct<doc_id: long, text_hash: long>"

_PARTS_PER_TASK = 10_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and the 0/1 `quality` and `toxic` labels for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise WirelakeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name


def doc_id() -> Column:
    """Return `doc_id` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def word_count() -> Column:
    """Return the number of words in `text`."""
    return zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")


def row_key() -> Column:
    """Return a fixed-width join key whose text hash distinguishes null or duplicate ids."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("key")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` is `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for at most `max_rows` labelled ids, sampled by hash.

    Null labels and null ids are ignored. An id that is labelled both 0 and 1 counts as 1.
    """
    sampled_labels = (
        labels.filter(isnotnull("doc_id") & isnotnull(label))
        .groupBy(doc_id())
        .agg(F.max((col(label).cast("int") > 0).cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_docs = docs.select(doc_id(), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.select("doc_id", "label", sanitized_text())


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per `key`. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter `docs` to the rows marked as kept in `keep_flags`, preserving all columns.

    `keep_flags` has one (`key`, `kept`) row per input row, keyed by `row_key`. At most one row is
    kept per key. Only rows that match a Bloom filter of the keys with dropped rows are shuffled,
    and only once.
    """
    affected_keys = materialize(
        keep_flags.groupBy("key")
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay"))
    )
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    candidate_rows, unaffected_rows = split_by_keys(keyed_docs, affected_keys, "key")
    dropped_keys = affected_keys.filter(~col("one_stays"))
    retained_rows = deduplicate_by_key(candidate_rows, "key").join(
        dropped_keys, "key", "left_anti"
    )
    return unaffected_rows.unionByName(retained_rows).select("row.*")


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `row_no`, the zero-based position in the source Parquet table.

    A scan packs files into tasks by size, which loses the table's write order. The order is
    recovered from the files' part numbers and row counts, without shuffling text for up to half a
    million files. Input without file metadata is first materialized in its current order.
    """
    try:
        rows = _with_file_positions(docs)
    except AnalysisException:
        rows = _with_file_positions(materialize(docs))
    part_number = zeroifnull(
        regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    )
    files = with_running_total(
        rows.groupBy("file")
        .agg((F.max("index") + 1).alias("rows"))
        .withColumn("part", part_number),
        "start",
        col("rows"),
        keys=[],
        order=["part", "file"],
        chunk=floor(col("part") / _PARTS_PER_TASK),
    )
    file_offsets = materialize(files.select(md5("file").alias("file_key"), "start"))
    joined = rows.join(broadcast_if_small(file_offsets), md5("file") == col("file_key"))
    return joined.select(
        "doc_id", "text", (col("start") + col("index")).alias("row_no")
    )


def _with_file_positions(docs: DataFrame) -> DataFrame:
    metadata = docs.metadataColumn("_metadata")
    position_cols = metadata["file_path"].alias("file"), metadata["row_index"].alias(
        "index"
    )
    return docs.select("doc_id", "text", *position_cols)
