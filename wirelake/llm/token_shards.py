"""Store a corpus as a single stream of token ids in grammar-compressed shards.

Documents are concatenated in ascending id order, each terminated by an end-of-document token. A
store has two tables. Spark commits both, so any file system works and task retries leave no
partial output:

* `shards` has one row per shard, with its `doc_ids`, their `doc_lengths`, and the arrays of its
  Re-Pair `Grammar`. Each array is serialized as a one-byte element width followed by the
  little-endian values. `offset` is the number of tokens in earlier shards of the same `part`.
* `parts` has one row per output file, with that part's `start` offset in the full stream.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import fields
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length, when, xxhash64, zeroifnull

from wirelake.llm.arrays import lengths_to_offsets, pack
from wirelake.llm.chunks import iter_chunks
from wirelake.llm.corpus import doc_id, sanitized_text
from wirelake.llm.grammar import Grammar, compress
from wirelake.llm.tokenizing import BulkTokenizer
from wirelake.operators.joins import broadcast_if_small
from wirelake.operators.sequences import with_running_total

_GRAMMAR_FIELDS = [field.name for field in fields(Grammar)]
_SHARDS_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths binary, "
    + (", ".join(f"{name} binary" for name in _GRAMMAR_FIELDS))
)
_PARTS_SCHEMA = "part int, start long"
_PARTS_PER_TASK = 10_000
_SHARDS_PER_BATCH = 40
# Keep row groups small: readers load a full row group, and each row is an entire shard.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    *,
    end_id: int = 0,
    shard_bytes: int = 2**21,
    part_bytes: int = 2**26,
) -> None:
    """Tokenize all documents into a new store at `path`, which must not already contain one.

    Each shard covers up to `shard_bytes` of text, or a single longer text, and each file about
    `part_bytes`. A null or empty text is stored as just `end_id`. Null document ids sort first, ties
    on id are broken by a hash of the text, and duplicate rows are preserved.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BulkTokenizer(tokenizer_json)
        offset = 0
        chunks = iter_chunks(batches, chunk_bytes=shard_bytes)
        pretokenized = (
            (chunk["doc_id"].to_pylist(), tokenizer.cut(chunk["text"]))
            for chunk in chunks
        )
        for shard_batch in batched(pretokenized, _SHARDS_PER_BATCH):
            doc_ids, pieces = zip(*shard_batch, strict=True)
            for shard_doc_ids, (ids, offsets) in zip(
                doc_ids, tokenizer.encode(pieces), strict=True
            ):
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _shard(
                    offset, shard_doc_ids, np.diff(offsets) + 1, terminated_ids
                )
                offset += len(terminated_ids)

    spark = docs.sparkSession
    (corpus_bytes,) = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()
    n_partitions = max(
        math.ceil(corpus_bytes / part_bytes), spark.sparkContext.defaultParallelism
    )
    sorted_docs = (
        docs.select(doc_id(), sanitized_text())
        .repartitionByRange(n_partitions, "doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
    )
    sorted_docs.mapInArrow(build_shards, _SHARDS_SCHEMA).write.options(
        **_SMALL_ROW_GROUP_OPTIONS
    ).parquet(f"{path}/shards")

    sizes = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    bucket = floor(col("part") / _PARTS_PER_TASK)
    starts = with_running_total(
        sizes, "start", col("size"), keys=[], order=["part"], chunk=bucket
    )
    starts.select("part", "start").write.parquet(f"{path}/parts")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`.

    `ids` are little-endian unsigned 32-bit integers and include the end-of-document token.
    """

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            offsets = lengths_to_offsets(
                _from_bytes(shard["doc_lengths"]).astype(np.int64)
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack(_deserialize_grammar(shard).expand(), offsets),
                }
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_shards_with_offsets(spark, path).mapInArrow(decode_documents, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token range [`start`, `stop`) as one row of `start` and `ids` per overlapping shard.

    Only the grammar rules that overlap the range are expanded.
    """

    def decode_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            slice_start = max(start, shard["start"])
            ids = _deserialize_grammar(shard).expand(
                slice_start - shard["start"], stop - shard["start"]
            )
            yield pa.RecordBatch.from_pydict(
                {"start": [slice_start], "ids": [ids.tobytes()]}
            )

    first_part, last_part = (
        _read_parts(spark, path)
        .agg(
            *[
                F.max(when(col("start") <= bound, col("part")))
                for bound in (start, stop)
            ]
        )
        .first()
    )
    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    shards = _read_shards_with_offsets(spark, path).filter(
        col("part").between(first_part or 0, last_part)
    )
    return shards.filter(overlaps).mapInArrow(decode_slices, "start long, ids binary")


def _shard(
    offset: int, doc_ids: list[int | None], doc_lengths: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    arrays = {"doc_lengths": doc_lengths, **vars(compress(ids))}
    return pa.RecordBatch.from_pydict(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            **{name: [_to_bytes(array)] for name, array in arrays.items()},
        }
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    shards = _read_shards(spark, path).join(
        broadcast_if_small(_read_parts(spark, path)), "part"
    )
    return shards.withColumn("start", col("start") + col("offset"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield from batch.slice(row_idx, 1).to_pylist()


def _deserialize_grammar(shard: dict) -> Grammar:
    return Grammar(**{name: _from_bytes(shard[name]) for name in _GRAMMAR_FIELDS})


def _to_bytes(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data[1:], f"<u{data[0]}")
