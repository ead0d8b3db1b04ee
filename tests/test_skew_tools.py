"""Skew-handling operators must return exactly the same results as their plain equivalents."""

import datetime as dt
import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    FIRST_DAY,
    assert_same_rows,
    frame,
    get_query_plan,
    collect_rows,
    session_settings,
)
from tickerloom.operators import ordering, skew
from tickerloom.operators.asof import asof_join
from tickerloom.operators.components import connected_components
from tickerloom.operators.ordering import Running

SKEWED_KEY_STRATEGY = st.sampled_from(["hot"] * 5 + ["warm"] * 2 + ["cold", "", None])


def max_partition_share(df: DataFrame) -> float:
    partition_ids = [pid for (pid,) in collect_rows(df.select(F.spark_partition_id()))]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@settings(max_examples=8)
@given(
    st.lists(
        st.tuples(SKEWED_KEY_STRATEGY, st.none() | st.integers(-9, 9)),
        min_size=30,
        max_size=60,
    )
)
def test_running_aggregates_match_brute_force(spark, as_if_large, key_values):
    rows = [(key, position, value) for position, (key, value) in enumerate(key_values)]
    result_df = ordering.scan_groups(
        frame(spark, rows, "key string, place int, value int"),
        ["key"],
        ["place"],
        before={"n": Running.count(), "top": Running.max("value")},
        after={"total": Running.sum("value"), "bottom": Running.min("value")},
    )

    def agg_non_null(agg_func, window_rows):
        values = [value for *_, value in window_rows if value is not None]
        return agg_func(values) if values else None

    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        before = group[: group.index(row)]
        after = group[group.index(row) + 1 :]
        aggregates = (
            len(before) or None,
            agg_non_null(max, before),
            agg_non_null(sum, after),
            agg_non_null(min, after),
        )
        expected.append((*row, *aggregates))
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_repartition_splits_thousands_of_hot_keys(
    spark, as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_KEY_BYTES", broadcast_bytes)
    df = spark.range(60 * 2500).withColumn("key", F.col("id") % 2500)
    repartitioned_df = skew.repartition_skewed(df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert ("Broadcast" in get_query_plan(repartitioned_df)) == bool(broadcast_bytes)
    partition_counts_df = repartitioned_df.groupBy("key").agg(
        F.count_distinct("task").alias("n")
    )
    assert partition_counts_df.filter("n > 1").count() == 2500


def test_sampling_estimates_group_sizes_within_tolerance(spark):
    df = spark.range(300_000).select(F.greatest("id", F.lit(100_000)).alias("key"))
    hot_keys = skew.find_hot_keys(df, ["key"], max_rows=10_000)
    assert hot_keys.table.count() == 1 and 9 <= hot_keys.total_parts() <= 12


def test_scan_groups_handles_over_a_thousand_hot_keys(spark, as_if_large):
    n_groups = 1001
    df = spark.range(7 * n_groups).withColumn("key", F.col("id") % n_groups)
    result_df = ordering.scan_groups(df, ["key"], ["id"], before={"n": Running.count()})
    expected = [(i, i % n_groups, i // n_groups or None) for i in range(7 * n_groups)]
    assert_same_rows(result_df, expected)


@settings(max_examples=6)
@given(
    st.lists(
        st.tuples(SKEWED_KEY_STRATEGY, st.none() | st.integers(0, 20)),
        min_size=30,
        max_size=80,
    )
)
def test_median_is_exact(spark, as_if_large, rows):
    groups = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    df = frame(spark, rows, "key string, value int")
    assert_same_rows(
        ordering.exact_median(df, ["key"], "value", "median"),
        [(key, statistics.median(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_ids_are_consecutive_and_ordered_with_many_duplicates(
    spark, as_if_large, partitions
):
    values = [random.Random(seed).randrange(100) for seed in range(600)] + [50] * 300
    df = frame(spark, [(value,) for value in values], "value int").repartition(
        partitions
    )
    numbered_df = ordering.assign_ids(df, [F.desc("value")], start=1)
    assert_same_rows(
        numbered_df, list(enumerate(sorted(values, reverse=True), start=1))
    )


def test_assign_ids_distributes_duplicates_across_partitions(spark, as_if_large):
    df = spark.range(4000, numPartitions=16).select(F.lit(7).alias("value"))
    numbered_df = ordering.assign_ids(df, ["value"])
    assert len(numbered_df.inputFiles()) >= 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    keys = ["hot"] * 60 + ["unmatched"] * 20 + [None] * 20 + ["cold", "lonely"]
    df = frame(spark, [(key, i % 3) for i, key in enumerate(keys)], "key string, n int")
    lookup_rows = [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)]
    lookup_df = frame(spark, lookup_rows, "key string, entry int")
    expected = collect_rows(df.join(lookup_df, "key", how))
    assert_same_rows(skew.join_skewed(df, lookup_df, ["key"], how), expected)


def test_hot_key_is_distributed_across_partitions(spark, as_if_large):
    df = spark.range(2000).withColumn("key", F.least("id", F.lit(10)))
    lookup_df = spark.range(20).toDF("key")
    assert max_partition_share(skew.join_skewed(df, lookup_df, ["key"])) < 0.25
    assert max_partition_share(skew.repartition_skewed(df, ["key"])) < 0.25


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_fanout_join_distributes_hot_lookup_key_across_partitions(
    spark, broadcast_limit
):
    df = spark.range(30, numPartitions=1).withColumn("key", F.col("id") % 10)
    lookup_df = spark.range(3000).select(
        F.least("id", F.lit(5)).alias("key"), F.col("id").alias("n")
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, conf):
        joined_df = skew.join_with_fanout(df, lookup_df, ["key"])
        assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "key")))
        assert max_partition_share(joined_df) < 0.33


def test_only_small_lookups_are_broadcast(spark):
    df = spark.range(2_000_000)
    assert "BroadcastHashJoin" in get_query_plan(
        skew.join_skewed(df, spark.range(10), ["id"])
    )
    assert "Broadcast" not in get_query_plan(
        skew.join_skewed(df, spark.range(10**9), ["id"])
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew.join_salted(spark.range(1), spark.range(1), ["id"], "full")


def test_asof_join_bounds_are_inclusive(spark):
    def date_at(offset: int) -> dt.date:
        return FIRST_DAY + dt.timedelta(offset)

    left_rows = [("A", date_at(offset)) for offset in range(12)] + [("B", date_at(3))]
    left_df = frame(spark, left_rows, "stock string, date date")
    right_df = frame(
        spark,
        [("A", date_at(0), 1), ("A", date_at(7), None)],
        "stock string, date date, n int",
    )
    matched_df = asof_join(left_df, right_df, "found", min_days=2, max_days=4).dropna(
        subset="found"
    )
    assert_same_rows(
        matched_df.select("date", "found.date", "found.n"),
        [(date_at(n), date_at(0), 1) for n in (2, 3, 4)]
        + [(date_at(n), date_at(7), None) for n in (9, 10, 11)],
    )


def test_connected_components_of_chain_star_and_cycle(spark, as_if_large):
    chain = random.Random(0).sample(range(100, 140), 40)
    star = [(99, leaf) for leaf in range(70, 90)]
    edges = [*zip(chain, chain[1:]), *star, (1, 2), (2, 1), (5, 5)]
    expected = [(node, 100) for node in range(101, 140)]
    expected += [(node, 70) for node in (*range(71, 90), 99)] + [(2, 1)]
    assert_same_rows(
        connected_components(frame(spark, edges, "a int, b int")), expected
    )
