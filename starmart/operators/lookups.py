"""Many-to-one joins that tolerate skewed join keys.

A side that the planner estimates to be small is broadcast. Otherwise both sides are shuffled and
the hot keys are salted. Adaptive query execution (AQE) can also split skewed partitions, but may
miss them: it relies on compressed sizes, and repeated keys compress well.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from starmart.rules import UNKNOWN_ID
from starmart.sources.scratch import checkpoint, materialize_to_parquet

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_BROADCAST_ROWS = 1_000_000
_BLOCK_BITS = 6


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which is very large when statistics are unavailable."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of narrow rows and add a broadcast hint if its row count is small."""
    rows = checkpoint(rows)
    return broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    usage: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have at most one row per ``key``.

    Args:
        spread_by: Column to derive the salt from. It should vary within a key, like a row id.
        usage: DataFrame to sample the keys from, if it is cheaper to read than ``rows``.
    """
    if fits_broadcast(lookup_df):
        return rows.join(lookup_df, key, how)
    hot_key_hashes, num_salts = _find_hot_keys(rows if usage is None else usage, key)
    is_hot = _hash_key(key).isin(hot_key_hashes)
    row_hash = F.hash(spread_by)
    # Null keys never match, so they can take any salt.
    salt = when(col(key).isNull(), row_hash).when(
        is_hot, pmod(row_hash, lit(num_salts))
    )
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    salted = rows.withColumn("_salt", salt.otherwise(0))
    replicated = lookup_df.withColumn("_salt", explode(salt_values))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _hash_key(key: str) -> Column:
    """Hash a key of any type or length. Equal integers hash the same regardless of width."""
    return when(col(key).isNotNull(), xxhash64(col(key).cast("string")))


def _find_hot_keys(rows: DataFrame, key: str) -> tuple[list[int], int]:
    """Return the hashes of keys that would fill half a shuffle partition, and the number of salts.

    Hot keys are detected by sampling. Missing one leaves some skew but never changes the join
    result. There are at most two hot keys per shuffle partition.
    """
    max_hot_keys = 2 * rows.sparkSession._jconf.numShufflePartitions()
    counts = rows.select(key).sample(_SAMPLE_FRACTION, seed=0).rollup(key).count()
    top_counts = (
        counts.orderBy(desc("count"))
        .select(_hash_key(key), "count")
        .take(max_hot_keys + 1)
    )
    if not top_counts:
        return [], 1
    threshold = max(top_counts[0]["count"] / max_hot_keys, _MIN_SAMPLED_ROWS)
    hot_counts = {
        key_hash: n
        for key_hash, n in top_counts
        if key_hash is not None and n > threshold
    }
    return list(hot_counts), ceil(2 * max(hot_counts.values(), default=1) / threshold)


def resolve_foreign_key(
    rows: DataFrame,
    foreign_key: str,
    ids: DataFrame,
    spread_by: str | None = None,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Set a foreign key to -1 where it is null or missing from the single-column ``ids``.

    See ``lookup`` for ``spread_by`` and ``usage``. Neither is needed if ``ids`` is broadcast.
    """
    known_ids = ids.toDF(foreign_key).withColumn("_known", col(foreign_key))
    if spread_by:
        joined = lookup(rows, known_ids, foreign_key, spread_by, usage=usage)
    else:
        joined = rows.join(known_ids, foreign_key, "left")
    return joined.withColumn(foreign_key, coalesce("_known", lit(UNKNOWN_ID))).drop(
        "_known"
    )


def filter_by_ids(rows: DataFrame, foreign_key: str, ids: DataFrame) -> DataFrame:
    """Keep the rows whose foreign key appears in the single-column ``ids``.

    The semi join is not salted, so use it with a broadcast ``ids`` or an unskewed foreign key.
    """
    return rows.join(ids.toDF("_known"), col(foreign_key) == col("_known"), "left_semi")


def build_id_bitmap(ids: DataFrame) -> DataFrame:
    """Pack a single column of integer ids into a bitmap with one row per block of 64 values."""
    block, bit = _block_and_bit(*ids.columns)
    return ids.groupBy(block.alias("_block")).agg(bit_or(bit).alias("_bits"))


def filter_by_id_bitmap(
    rows: DataFrame, foreign_key: str, bitmap: DataFrame
) -> DataFrame:
    """Filter like ``filter_by_ids``, using a bitmap from ``build_id_bitmap``."""
    block, bit = _block_and_bit(foreign_key)
    is_set = col("_bits").bitwiseAND(bit) != 0
    return rows.join(bitmap, (block == col("_block")) & is_set, "left_semi")


def _block_and_bit(column: str) -> tuple[Column, Column]:
    value = col(column).cast("bigint")
    bit_offset = value.bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    return shiftright(value, _BLOCK_BITS), bit


def with_group_totals(
    rows: DataFrame, key: str, spread_by: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without moving a group into one task as a window would."""
    return lookup(
        rows, materialize_to_parquet(rows.groupBy(key).agg(*aggregates)), key, spread_by
    )
