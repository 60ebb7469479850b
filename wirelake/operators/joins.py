"""Join helpers for null keys, data skew, broadcasts and Bloom filtering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from wirelake.operators.frames import MAX_BROADCAST_ROWS


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns from `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed `rows` to an aggregated `lookup` with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate on the join key would reuse its own, so the hint forces a new shuffle.
    """
    return rows.join(lookup.hint("rebalance"), key, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: list[str], rows_per_cell: int = 1000
) -> DataFrame:
    """Run a salted inner join for keys with many rows on both sides. Both inputs are read twice.

    AQE detects skew from a join's input size, so it misses keys with few input rows but a large
    fan-out. Salting both sides splits each key's output into a grid of cells with about
    `rows_per_cell` rows from each side, and the cells are spread across all partitions.
    """

    def count_salts(rows: DataFrame, salt_col: str) -> DataFrame:
        return rows.groupBy(*keys).agg(ceil(count("*") / rows_per_cell).alias(salt_col))

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            skew_lookup_join(rows, salt_counts, keys, "inner")
            .withColumn(salt_col, pmod(xxhash64(*rows.columns), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .repartition(num_partitions, *salted_keys)
        )

    salt_counts = count_salts(left, "_row").join(count_salts(right, "_column"), keys)
    salted_keys = [*keys, "_row", "_column"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), salted_keys
    )
    return joined.drop("_row", "_column")


def broadcast_if_small(rows: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Add a broadcast hint if within `max_rows`. Expects materialized rows of up to ~100 bytes."""
    return broadcast(rows) if rows.count() <= max_rows else rows


def select_hot_keys(key_stats: DataFrame, max_rows: int) -> DataFrame:
    """Select the keys to broadcast: those with the most `uses` per row, up to `max_rows` rows.

    `key_stats` must be materialized and hold `uses` and `rows`, both at least 1, for each `key`.
    Keys are selected in log-scale buckets of that ratio (500 at most), avoiding a global sort.
    """
    bucket = floor(4 * log2(col("uses") / col("rows")))
    bucket_sizes = dict(
        sorted(key_stats.groupBy(bucket).agg(F.sum("rows")).collect(), reverse=True)
    )
    running_totals = zip(bucket_sizes, accumulate(bucket_sizes.values()), strict=True)
    selected_buckets = [
        bucket_id for bucket_id, total in running_totals if total <= max_rows
    ]
    return key_stats.filter(bucket.isin(selected_buckets)).select("key")


def prefilter_by_keys(
    history: DataFrame, batch: DataFrame, key: str, max_words: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the rows of `history` whose key occurs in `batch`, possibly with false positives."""
    return split_by_keys(history, batch, key, max_words)[0]


def split_by_keys(
    rows: DataFrame, batch: DataFrame, key: str, max_words: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may occur in `batch` and those whose key does not.

    This avoids shuffling most of a large table. The scan uses a blocked Bloom filter in which each
    key sets three bits in one of `max_words` 64-bit words. Only words with a set bit are broadcast,
    so the broadcast never exceeds `max_words` rows. At the default size, the false positive rate is
    about 1.5% for 10 million keys and about one third for 50 million.
    """
    key_hash = xxhash64(key)
    word_idx = shiftrightunsigned(key_hash, 18) % max_words

    def bit_mask(shift: int) -> Column:
        bit_idx = shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_idx)

    mask = bit_mask(0).bitwiseOR(bit_mask(6)).bitwiseOR(bit_mask(12))
    words = batch.groupBy(word_idx.alias("_word")).agg(
        bitwise_not(bit_or(mask)).alias("_unset")
    )
    might_match = (word_idx == col("_word")) & (mask.bitwiseAND(col("_unset")) == 0)
    bloom = broadcast(words)
    return rows.join(bloom, might_match, "left_semi"), rows.join(
        bloom, might_match, "left_anti"
    )
