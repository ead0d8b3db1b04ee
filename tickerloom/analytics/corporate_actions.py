"""Dividend and split calculations. Both read landed bars, because staging drops those columns.

Bars are deduplicated to the latest fetch per day so that no dividend or split is applied twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.analytics.market import INDEX_BASE_LEVEL
from tickerloom.analytics.series import DAYS_IN_52_WEEKS, by_stock_and_date
from tickerloom.functions.dates import epoch_day, month_start
from tickerloom.functions.numbers import is_finite_positive
from tickerloom.operators.ingest import latest_bars
from tickerloom.operators.skew import join_skewed
from tickerloom.schemas import OHLC, OHLCV, STOCK_DAY
from tickerloom.sources.scratch import materialize


def trailing_dividend_yield(bars: DataFrame) -> DataFrame:
    """Compute each stock's trailing 52-week dividend yield at each month's last valid close."""
    close_date = F.when(is_finite_positive("close"), F.col("date"))
    is_month_end = (
        F.max(close_date).over(Window.partitionBy("stock", month_start())) == close_date
    )
    window_52w = (
        Window.partitionBy("stock")
        .orderBy(epoch_day())
        .rangeBetween(-DAYS_IN_52_WEEKS, 0)
    )
    return (
        latest_bars(bars, "close", "dividends")
        .repartition("stock")
        .withColumns(
            {"payout": _positive_or_null("dividends"), "ends_month": is_month_end}
        )
        .filter(F.col("ends_month") | F.col("payout").isNotNull())
        .select(
            *STOCK_DAY,
            "close",
            "ends_month",
            F.count("payout").over(window_52w).alias("n_payouts"),
            F.coalesce(F.sum("payout").over(window_52w), F.lit(0.0)).alias(
                "trailing_dividends"
            ),
        )
        .filter("ends_month")
        .drop("ends_month")
        .withColumn("dividend_yield", F.try_divide("trailing_dividends", "close"))
    )


def total_return_index(bars: DataFrame) -> DataFrame:
    """Compute daily price and total return indexes, based at 100 on each stock's first close.

    Dividends are reinvested at that day's close, falling back to the previous valid close.
    """
    running_window = by_stock_and_date().rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = by_stock_and_date().rowsBetween(Window.unboundedPreceding, -1)
    close = _positive_or_null("close")
    div_yield = _positive_or_null("dividends") / F.last(close, ignorenulls=True).over(
        running_window
    )
    factors = latest_bars(bars, "close", "dividends").select(
        *STOCK_DAY,
        (close / F.first(close, ignorenulls=True).over(running_window)).alias(
            "price_factor"
        ),
        F.when(F.count(close).over(preceding_window) > 0, div_yield).alias("bought"),
    )
    shares = F.product(1 + F.zeroifnull("bought")).over(running_window)
    price_index = INDEX_BASE_LEVEL * F.col("price_factor")
    indexed = factors.select(
        *STOCK_DAY,
        price_index.alias("price_index"),
        (price_index * shares).alias("total_index"),
    )
    return indexed.dropna(subset="price_index")


def split_adjusted_prices(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Adjust stored prices for later splits and add the applied ``split_factor``.

    The provider back-adjusts a stock's full history after a split. Applying the splits dated
    after the stock's last stored day gives the same result without refetching that history.
    """
    stored_until = prices.groupBy("stock").agg(F.max("date").alias("stored_until"))
    factor = F.coalesce("split_factor", F.lit(1.0))
    joined = prices.join(split_factors(stored_until, bars), "stock", "left")
    return apply_split_factor(joined, factor).select(
        *STOCK_DAY, *OHLCV, factor.alias("split_factor")
    )


def split_factors(stored_until: DataFrame, bars: DataFrame) -> DataFrame:
    """Return ``split_factor`` and ``last_split`` for stocks that split after ``stored_until``."""
    ratio_col = "stock_splits"
    split_stocks = materialize(
        bars.filter(is_finite_positive(ratio_col)).select("stock").distinct()
    )
    splits = latest_bars(
        join_skewed(bars, split_stocks, ["stock"], "left_semi"), ratio_col
    )
    return materialize(
        splits.join(stored_until, "stock")
        .filter(is_finite_positive(ratio_col) & (F.col("date") > F.col("stored_until")))
        .groupBy("stock")
        .agg(
            F.product(ratio_col).alias("split_factor"),
            F.max("date").alias("last_split"),
        )
    )


def apply_split_factor(prices: DataFrame, factor: Column) -> DataFrame:
    """Divide OHLC prices and multiply volume by ``factor``."""
    adjusted_ohlc = {name: F.try_divide(name, factor) for name in OHLC}
    return prices.withColumns(adjusted_ohlc | {"volume": F.col("volume") * factor})


def _positive_or_null(name: str) -> Column:
    return F.when(is_finite_positive(name), F.col(name))
