"""Identify symbols that refer to the same security, such as a company's old and new ticker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import epoch_day
from tickerloom.functions.numbers import is_finite_positive
from tickerloom.operators.components import connected_components
from tickerloom.operators.skew import join_skewed
from tickerloom.schemas import OHLCV, STOCK_DAY
from tickerloom.sources.scratch import materialize

# Multiplier applied to the maximum number of pivots per bar after each iteration.
_PIVOT_GROWTH_FACTOR = 4


def group_renamed_symbols(prices_df: DataFrame, min_shared_days: int = 10) -> DataFrame:
    """Transitively group stocks that have identical bars on at least ``min_shared_days`` days.

    Return each member with its group's minimum symbol, size, and most recently traded symbol.
    """
    members_df = _find_stock_components(
        _find_shared_bars(prices_df, min_shared_days), min_shared_days
    )
    members_df = members_df.toDF("stock", "group_stock")
    roots_df = members_df.select(
        F.col("group_stock").alias("stock"), "group_stock"
    ).distinct()
    members_df = members_df.unionByName(roots_df)

    last_dates_df = prices_df.groupBy("stock").agg(F.max("date").alias("date"))
    groups = members_df.join(last_dates_df, "stock").groupBy("group_stock")
    groups = groups.agg(
        F.count("*").alias("group_size"),
        F.min_by("stock", F.struct(-epoch_day(), "stock")).alias("current_stock"),
    )
    enriched_df = join_skewed(members_df, groups, ["group_stock"])
    return enriched_df.select("stock", "group_stock", "group_size", "current_stock")


def _find_shared_bars(prices_df: DataFrame, min_shared_days: int) -> DataFrame:
    """Return the ``bars`` each stock shares with other stocks, sorted by ascending frequency.

    Stocks with fewer than ``min_shared_days`` shared bars are dropped. Each bar is identified by
    the minimum ``id`` among its duplicates, which unlike a hash cannot collide.
    """
    bar_key = ["date", *OHLCV]
    bars_df = materialize(
        prices_df.filter(is_finite_positive(*OHLCV)).select("id", *STOCK_DAY, *OHLCV)
    )
    bar_counts_df = bars_df.groupBy(*bar_key).agg(
        F.count("*").alias("n"), F.min("id").alias("bar")
    )
    shared_df = join_skewed(
        bars_df, materialize(bar_counts_df.filter(F.col("n") > 1)), bar_key
    )
    bars_by_frequency = F.sort_array(F.collect_list(F.struct("n", "bar")))
    stock_bars_df = shared_df.groupBy("stock").agg(
        bars_by_frequency["bar"].alias("bars")
    )
    return materialize(stock_bars_df.filter(F.size("bars") >= min_shared_days))


def _find_stock_components(stock_bars_df: DataFrame, min_shared_days: int) -> DataFrame:
    """Find connected components of matching stocks without enumerating all pairs sharing a bar.

    Each iteration selects pivots among a bar's stocks, compares them with that bar's stocks in
    other components, and removes them from the bar. A bar is resolved once its remaining stocks
    are all in one component, so duplicates of one price history need a linear rather than
    quadratic number of comparisons. The result is exact: a candidate pair is discarded only
    after its stocks have been compared or connected.

    Prefix filtering skips each stock's ``k - 1`` most frequent bars, since stocks with ``k`` bars
    in common must share at least one of the rest. A placeholder bar present in every stock
    therefore adds no comparisons.
    """
    prefix_bars = F.slice("bars", 1, F.size("bars") - (min_shared_days - 1))
    bar_index_df = stock_bars_df.select(
        F.explode(prefix_bars).alias("bar"), "stock", F.col("stock").alias("root")
    )
    components_df = stock_bars_df.select(
        F.col("stock").alias("node"), F.col("stock").alias("root")
    )
    components_df = components_df.filter(F.lit(False))

    n_pivots = 1
    while not bar_index_df.isEmpty():
        bucket = F.pmod(F.xxhash64("stock"), F.lit(n_pivots))
        bucket_pivots_df = bar_index_df.groupBy("bar", bucket).agg(
            F.min(F.struct("stock", "root")).alias("pivot")
        )
        pivots_df = bucket_pivots_df.select("bar", "pivot")
        edges_df = _verify_candidate_pairs(
            join_skewed(bar_index_df, pivots_df, ["bar"]),
            stock_bars_df,
            min_shared_days,
        )
        components_df = connected_components(components_df.union(edges_df))

        processed_df = pivots_df.select("bar", "pivot.stock")
        pending_df = bar_index_df.drop("root").join(
            processed_df, ["bar", "stock"], "left_anti"
        )
        bar_index_df = materialize(_filter_unresolved_bars(pending_df, components_df))
        n_pivots *= _PIVOT_GROWTH_FACTOR
    return components_df


def _verify_candidate_pairs(
    candidates_df: DataFrame, stock_bars_df: DataFrame, min_shared_days: int
) -> DataFrame:
    cross_component_df = candidates_df.filter(F.col("root") != F.col("pivot.root"))
    pairs_df = cross_component_df.select(
        "stock", F.col("pivot.stock").alias("other")
    ).distinct()
    pairs_df = join_skewed(materialize(pairs_df), stock_bars_df, ["stock"])
    pairs_df = join_skewed(
        pairs_df, stock_bars_df.toDF("other", "other_bars"), ["other"]
    )
    n_shared_bars = F.size(F.array_intersect("bars", "other_bars"))
    return pairs_df.filter(n_shared_bars >= min_shared_days).select("stock", "other")


def _filter_unresolved_bars(
    bar_index_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return (bar, stock, root) rows for bars whose stocks still span multiple components."""
    with_roots_df = bar_index_df.join(
        components_df.toDF("stock", "root"), "stock", "left"
    )
    with_roots_df = with_roots_df.select(
        "bar", "stock", F.coalesce("root", "stock").alias("root")
    )
    bar_status_df = with_roots_df.groupBy("bar").agg(
        (F.min("root") < F.max("root")).alias("divided")
    )
    return join_skewed(
        with_roots_df,
        bar_status_df.filter("divided").select("bar"),
        ["bar"],
        "left_semi",
    )
