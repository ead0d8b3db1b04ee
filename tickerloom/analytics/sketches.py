"""Approximate market-wide aggregates computed from mergeable sketches in bounded memory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.analytics.series import daily_returns
from tickerloom.functions.dates import month_start
from tickerloom.functions.numbers import is_finite_positive, mid_price
from tickerloom.operators.asof import asof_join
from tickerloom.operators.reshape import union_tagged
from tickerloom.schemas import STOCK_DAY
from tickerloom.sources.store import Table

MAX_STATEMENT_AGE_DAYS = 400

# Quantile sketches have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog distinct counts use 2^14 registers, for a standard error of about 0.8%.
_DISTINCT_PRECISION = 14
# With this many counters, the top-k count error is below 0.1% of the table's row count.
_MAX_TRACKED_SYMBOLS = 3_000


def approx_pe_bands(prices: DataFrame, yearly: DataFrame) -> DataFrame:
    """Estimate the monthly 10th, 50th and 90th percentiles of daily P/E across all stocks."""
    bars = prices.select(*STOCK_DAY, mid_price().alias("price")).filter(
        is_finite_positive("price")
    )
    earnings = yearly.select(*STOCK_DAY, "diluted_eps")
    eps = F.col("statement.diluted_eps")
    ratios = (
        asof_join(bars, earnings, "statement", max_days=MAX_STATEMENT_AGE_DAYS)
        .filter(is_finite_positive(eps))
        .select(
            month_start().alias("month_start"), (F.col("price") / eps).alias("value")
        )
    )
    return _quantiles(ratios, "month_start", "n_ratios", p10=0.1, p50=0.5, p90=0.9)


def approx_return_tails(prices: DataFrame) -> DataFrame:
    """Estimate quarterly tail quantiles of daily returns across all stocks (value at risk)."""
    returns = daily_returns(prices).select(
        F.trunc("date", "quarter").alias("quarter_start"),
        F.col("daily_return").alias("value"),
    )
    levels = {"p01": 0.01, "p05": 0.05, "p95": 0.95, "p99": 0.99}
    return _quantiles(
        returns.dropna(subset="value"), "quarter_start", "n_returns", **levels
    )


def approx_frequent_symbols(
    tables: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find symbols that account for at least ``min_share`` of a landed table's rows, in one pass.

    The threshold is 25% lower than requested, so sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1
    max_tracked = max(_MAX_TRACKED_SYMBOLS, 20 * k)

    def find_heavy_hitters(df: DataFrame) -> DataFrame:
        top_k = F.call_function(
            "approx_top_k", F.col("stock"), F.lit(k), F.lit(max_tracked)
        )
        summary = df.agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        symbols = summary.select(
            F.inline("top").alias("stock", "approx_rows"), "total_rows"
        )
        return symbols.filter(F.col("approx_rows") >= threshold * F.col("total_rows"))

    return union_tagged(
        {name: find_heavy_hitters(df) for name, df in tables.items()}, "table_name"
    )


def update_landing_sketches(
    sketches: Table, new_bars: DataFrame, delivery: int = 0
) -> None:
    """Merge newly landed bars, including late-arriving ones, into the sketches per fetch date.

    Earlier bars are not reread. ``delivery`` is an increasing batch ID, and a batch that has
    already been applied is skipped.
    """
    if sketches.has_batch(delivery):
        return
    daily_sketches = new_bars.groupBy(
        F.col("fetched_at").cast("date").alias("fetch_date")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("stock"), _DISTINCT_PRECISION).alias("stocks"),
        F.hll_sketch_agg(F.xxhash64("stock", "ts"), _DISTINCT_PRECISION).alias("bars"),
    )
    if sketches.exists():
        union_aggs = [F.hll_union_agg(name).alias(name) for name in ("stocks", "bars")]
        combined = daily_sketches.unionByName(sketches.read()).groupBy("fetch_date")
        daily_sketches = combined.agg(F.sum("n_rows").alias("n_rows"), *union_aggs)
    sketches.replace(daily_sketches, delivery)


def approx_landed_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stocks and bars per fetch date, and cumulative distinct bars.

    Comparing these with the row counts shows how much data is fetched more than once.
    """
    # The table has one row per day, so an unpartitioned window is safe.
    cumulative_bars = F.hll_union_agg("bars").over(Window.orderBy("fetch_date"))
    return sketches.select(
        "fetch_date",
        "n_rows",
        F.hll_sketch_estimate("stocks").alias("approx_stocks"),
        F.hll_sketch_estimate("bars").alias("approx_bars"),
        F.hll_sketch_estimate(cumulative_bars).alias("approx_bars_to_date"),
    )


def _quantiles(df: DataFrame, key: str, count_col: str, **levels: float) -> DataFrame:
    quantiles = F.percentile_approx("value", list(levels.values()), _QUANTILE_ACCURACY)
    summary = df.groupBy(key).agg(
        F.count("*").alias(count_col), quantiles.alias("quantiles")
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(levels)
    ]
    return summary.select(key, count_col, *quantile_cols)
