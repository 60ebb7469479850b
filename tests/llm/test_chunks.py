import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from wirelake.llm.chunks import BATCH_BYTES, map_batches

TEXT_BYTES = 10_000


@pytest.mark.parametrize("own_limit", [None, 2**20])
def test_map_batches_processes_all_rows_within_batch_byte_limit(spark, own_limit):
    def count_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows]})

    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(own_limit))
    texts = session.range(2000, numPartitions=1).select(
        repeat(lit("x"), TEXT_BYTES).alias("t")
    )
    batch_sizes = [
        row.rows for row in map_batches(texts, count_rows, "rows long").collect()
    ]
    assert sum(batch_sizes) == 2000
    assert (max(batch_sizes) - 1) * TEXT_BYTES <= (own_limit or BATCH_BYTES)
