"""Helpers for running vectorized code over a DataFrame in chunks of bounded size.

Spark sizes Arrow batches by row count, but text lengths vary by orders of magnitude. Splitting
batches by bytes bounds a task's working memory by the chunk size or the longest text, whichever is
larger.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wirelake.llm.arrays import lengths_to_offsets, find_run_starts
from wirelake.llm.corpus import doc_id, sanitized_text

Columns = Mapping[str, np.ndarray | pa.Array]

CHUNK_BYTES = 2**20
BATCH_BYTES = 2**22

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `chunk_bytes` in the `sized_by` column.

    A row that exceeds the limit gets its own slice.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[sized_by]).to_numpy())
        start = 0
        while start < batch.num_rows:
            candidate_end = (
                np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right") - 1
            )
            end = max(int(candidate_end), start + 1)
            yield batch.slice(start, end - start)
            start = end


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column `key`. The input must be sorted by `key`.

    With many small groups this uses far less memory than `applyInArrow`, which allocates buffers
    for each group.
    """

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise([*find_run_starts(keys), len(keys)]):
                yield keys[start], batch.slice(start, end - start)

    for _, parts in groupby(iter_slices(), itemgetter(0)):
        yield pa.concat_batches([part for _, part in parts])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, limiting the memory that executors retain across stages.

    Each batch is copied several times off-heap, and allocators retain that memory. To reduce this,
    the session's Arrow batch size is capped at `BATCH_BYTES` unless already configured, and each
    worker releases unused memory at the end of a task.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_KEY, None) is None:
        conf.set(_BATCH_BYTES_KEY, str(BATCH_BYTES))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def _release_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df`. The `sized_by` column must not contain nulls."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, sized_by, chunk_bytes):
            yield pa.RecordBatch.from_pydict(func(chunk))

    return map_batches(df, process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to the texts and return `doc_id`, `keep_cols` and the computed columns."""
    df = docs.select(doc_id(), *keep_cols, sanitized_text())
    passthrough_types = dict(df.drop("text").dtypes)
    return map_chunks(
        df,
        lambda chunk: {
            **{name: chunk[name] for name in passthrough_types},
            **func(chunk["text"]),
        },
        ", ".join(
            [*(f"{name} {dtype}" for name, dtype in passthrough_types.items()), schema]
        ),
        chunk_bytes=chunk_bytes,
    )
