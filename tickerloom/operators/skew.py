"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.sources.scratch import materialize

# Session config: groups with more rows than this are split across multiple tasks.
MAX_GROUP_ROWS_SETTING = "spark.tickerloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

# Expected sample count for a group at the row limit, which estimates its size to about 10%.
_SIGHTINGS_AT_LIMIT = 100

# Maximum file size at which the hot key table is broadcast: about four million keys.
_MAX_BROADCAST_KEY_BYTES = 32 * 2**20

# Approximate maximum join fan-out per row before the output is split across tasks.
_MAX_FAN_OUT = 100

_HASH = "_key_hash"
_PARTS = "_parts"
_SALT = "_salt"
_LOT = "_lot"


@dataclass(frozen=True)
class HotKeys:
    """A materialized table of any number of hot keys, with the partition count each needs."""

    keys: Sequence[str]
    table: DataFrame
    exist: bool

    def total_parts(self) -> int:
        return self.table.agg(F.zeroifnull(F.sum(_PARTS))).first()[0]

    def with_parts(self, df: DataFrame, name: str = _PARTS) -> DataFrame:
        """Add the partition count for each row's key, which is 1 unless the key is hot.

        If there are too many hot keys to broadcast, adaptive execution handles this join's skew.
        """
        if not self.exist:
            return df.withColumn(name, F.lit(1))
        hot_df = broadcast_if_small(self.table, _MAX_BROADCAST_KEY_BYTES)
        joined_df = df.withColumn(_HASH, F.xxhash64(*self.keys)).join(
            hot_df, _HASH, "left"
        )
        return joined_df.select(*df.columns, F.coalesce(_PARTS, F.lit(1)).alias(name))

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a salt. Hashing the partition ID spreads duplicate rows and is stable on retry."""
        salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), F.col(_PARTS))
        return self.with_parts(df).select(*df.columns, salt.alias(_SALT))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> HotKeys:
    """Find keys with more than roughly ``max_rows`` rows, in one pass over the key columns.

    Counts are estimated from a sample, so non-skewed keys are rarely shuffled. The estimate
    only affects partitioning, never the results.
    """
    limit = max_rows or get_max_group_rows(df)
    sample_threshold = min(limit, _SIGHTINGS_AT_LIMIT)
    sample_df = df.select(*keys).sample(sample_threshold / limit, seed=0)
    counts_df = sample_df.groupBy(F.xxhash64(*keys).alias(_HASH)).count()
    parts_df = counts_df.select(
        _HASH, F.ceil(F.col("count") / sample_threshold).alias(_PARTS)
    )
    hot_df = materialize(parts_df.filter(F.col(_PARTS) > 1))
    return HotKeys(keys, hot_df, not hot_df.isEmpty())


def find_hot_keys_from_counts(counts: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find hot keys from a materialized table that already has a ``count`` per key."""
    n_parts = F.ceil(F.col("count") / get_max_group_rows(counts))
    hot_df = counts.select(
        F.xxhash64(*keys).alias(_HASH), n_parts.alias(_PARTS)
    ).filter(n_parts > 1)
    has_hot_keys = not hot_df.isEmpty()
    return HotKeys(keys, materialize(hot_df) if has_hot_keys else hot_df, has_hot_keys)


def get_max_group_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, None) or DEFAULT_MAX_GROUP_ROWS
    )


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``df`` may be skewed on the join keys.

    Spark broadcasts a lookup within the session's broadcast threshold, so no key can overload a
    task. Larger lookups use a salted join.
    """
    if fits_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    return join_salted(df, lookup, keys, how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join after salting the hot keys in ``df`` and replicating their lookup rows for each salt."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    hot_keys = find_hot_keys(df, keys, max_rows)
    if not hot_keys.exist:
        return df.join(lookup, list(keys), how)

    exploded_salt = F.explode(F.sequence(F.lit(0), F.col(_PARTS) - 1)).alias(_SALT)
    replicated_df = hot_keys.with_parts(lookup).select(*lookup.columns, exploded_salt)
    return hot_keys.salted(df).join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def find_high_fanout_keys(lookup: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find lookup keys with so many rows that :func:`join_with_fanout` must split them."""
    return find_hot_keys(lookup, keys, _MAX_FAN_OUT)


def join_with_fanout(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    repeated: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner :func:`join_skewed` where ``lookup`` may also have many rows per key.

    A few tasks would otherwise write all the output for a high-fan-out key. To avoid that, its
    lookup rows are salted into buckets, and ``df`` is replicated per bucket and repartitioned.
    """
    repeated = repeated or find_high_fanout_keys(lookup, keys)
    if not repeated.exist:
        return join_skewed(df, lookup, keys)
    salted_df = materialize(repeated.salted(lookup).withColumnRenamed(_SALT, _LOT))
    replicated_df = join_skewed(df, salted_df.select(*keys, _LOT).distinct(), keys)
    return join_skewed(
        repartition_fixed(replicated_df, []), salted_df, [*keys, _LOT]
    ).drop(_LOT)


def repartition_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key, salting hot keys across as many partitions as they need."""
    return repartition_fixed(find_hot_keys(df, keys).salted(df), [*keys, _SALT]).drop(
        _SALT
    )


def repartition_fixed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to a fixed partition count, by ``keys`` or round-robin if there are none.

    Adaptive execution coalesces partitions by compressed size, so it would otherwise merge a hot
    key's nearly identical rows back into one task.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive per-row work uses all cores.

    A Parquet row group is read by one task and can be as large as a full split. Web pages
    compress so well that a few row groups can hold a very large number of them.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_splits = (
        _estimate_size_bytes(df) >= n_cores * _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return df if has_enough_splits else df.repartition(n_cores)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files by total size, targeting at least two tasks per core.

    Spark adds an open cost of several megabytes per file, so a task would read only a few dozen.
    """
    n_splits = _estimate_size_bytes(df) // _get_sql_conf(df).filesMaxPartitionBytes()
    return df.coalesce(
        max(n_splits, 2 * df.sparkSession.sparkContext.defaultParallelism)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def broadcast_if_small(table: DataFrame, max_bytes: int) -> DataFrame:
    """Add a broadcast hint to a materialized table unless its files exceed ``max_bytes``."""
    return F.broadcast(table) if _estimate_size_bytes(table) <= max_bytes else table


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
