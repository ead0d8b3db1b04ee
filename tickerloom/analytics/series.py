"""Per-stock price series: resampling, rolling statistics, highs and lows, and drawdowns.

Cleaned prices have one row per stock and date. Each series is therefore bounded by the calendar
regardless of how often the stock was fetched, so it is safe to partition windows by stock.
"""

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.dates import epoch_day, month_start
from tickerloom.functions.numbers import is_finite, is_finite_positive, sum_columns
from tickerloom.schemas import OHLC, STOCK_DAY
from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

PERIODS = ("week", "month", "quarter", "year")
TRADING_DAYS_PER_YEAR = 252
DAYS_IN_52_WEEKS = 364
_BLOCK_DAYS = 28

# An absolute daily return above this threshold is treated as a bad tick.
MAX_PLAUSIBLE_RETURN = 0.5


def by_stock_and_date() -> WindowSpec:
    return Window.partitionBy("stock").orderBy("date")


def get_valid_closes(prices: DataFrame) -> DataFrame:
    """Return ``stock``, ``date`` and ``close`` for bars with a finite, positive close."""
    return prices.where(is_finite_positive("close")).select(*STOCK_DAY, "close")


def daily_returns(prices: DataFrame) -> DataFrame:
    """Return valid closes with the ``daily_return`` since the prior one, on ``previous_date``."""
    window = by_stock_and_date()
    return get_valid_closes(prices).withColumns(
        {
            "previous_date": F.lag("date").over(window),
            "daily_return": F.col("close") / F.lag("close").over(window) - 1,
        }
    )


def plausible_returns(prices: DataFrame) -> DataFrame:
    """Compute daily returns, excluding bad ticks that would distort averages."""
    returns = daily_returns(prices).drop("previous_date")
    return returns.where(F.abs("daily_return") <= MAX_PLAUSIBLE_RETURN)


def resample_bars(prices: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Resample daily bars to one bar per stock and calendar period.

    Repartitioning by stock first lets all periods share a single shuffle.
    """
    period_starts = [
        F.struct(
            F.lit(period).alias("period"), F.trunc("date", period).alias("period_start")
        )
        for period in periods
    ]
    daily_bars = prices.repartition("stock").select(
        "*", F.inline(F.array(*period_starts))
    )
    return aggregate_bars(daily_bars, ["stock", "period", "period_start"])


def aggregate_bars(daily_bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate daily bars with finite, positive OHLC prices into one bar per key."""
    volume = F.when(
        is_finite("volume") & (F.col("volume") >= 0), F.col("volume")
    ).otherwise(0.0)
    return (
        daily_bars.where(is_finite_positive(*OHLC))
        .groupBy(*keys)
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum(volume).alias("volume"),
            F.count("*").alias("n_days"),
        )
    )


def rolling_price_stats(prices: DataFrame) -> DataFrame:
    """Compute daily returns, 50- and 200-day moving averages and annualised 20-day volatility.

    Spark recomputes a sliding frame for every row, so long sums are built from 10-row partial
    sums. Unlike differencing cumulative sums, this loses no precision after an extreme close.
    """
    window = by_stock_and_date()
    row_number = F.row_number().over(window)

    def combine_partial_sums(column: str, span: int, count: int) -> Column:
        return sum_columns(
            F.lag(column, span * step).over(window) for step in range(count)
        )

    sum_10 = F.sum("close").over(window.rowsBetween(-9, 0))
    stddev_20 = F.stddev_samp("daily_return").over(window.rowsBetween(-19, 0))
    volatility = stddev_20 * math.sqrt(TRADING_DAYS_PER_YEAR)
    return (
        daily_returns(prices)
        .withColumn("sum_10", F.when(row_number >= 10, sum_10))
        .withColumn("sum_50", combine_partial_sums("sum_10", 10, 5))
        .select(
            *STOCK_DAY,
            "close",
            "daily_return",
            (F.col("sum_50") / 50).alias("sma_50"),
            (combine_partial_sums("sum_50", 50, 4) / 200).alias("sma_200"),
            F.when(row_number > 20, volatility).alias("volatility_20"),
        )
    )


def year_highs_and_lows(prices: DataFrame) -> DataFrame:
    """Find the days on which a stock closed at a new 52-week high or low.

    A sliding window would rescan a year for every row, so dates are bucketed into four-week
    blocks instead. A lookback covers twelve full blocks and two partial ones. Only the few closes
    that exceed the full blocks' extreme are compared with individual days in the partial blocks.
    """
    n_blocks = DAYS_IN_52_WEEKS // _BLOCK_DAYS
    close, sign = F.col("close"), F.col("sign")
    blocks = (
        get_valid_closes(prices)
        .repartition("stock")
        .groupBy("stock", F.floor(epoch_day() / _BLOCK_DAYS).alias("block"))
        .agg(
            F.collect_list(F.struct("date", "close")).alias("days"),
            F.min("date").alias("first"),
        )
    )

    def max_signed_close(days: Column) -> Column:
        """Return the high, or the negated low if ``sign`` is -1. Ties go to the latest date."""
        return F.array_max(
            F.transform(
                days, lambda day: F.struct((sign * day.close).alias("level"), day.date)
            )
        )

    window = Window.partitionBy("stock", "sign").orderBy("block")
    lookbacks = blocks.withColumn("sign", F.explode(F.lit([1, -1]))).withColumns(
        {
            "listed": F.min("first").over(window),
            "whole": F.max(max_signed_close(F.col("days"))).over(
                window.rangeBetween(1 - n_blocks, -1)
            ),
            "oldest": F.first("days").over(window.rangeBetween(-n_blocks, -n_blocks)),
        }
    )
    exceeds_full_blocks = F.col("whole").isNull() | (
        sign * close > F.col("whole.level")
    )
    candidates = lookbacks.select("*", F.inline("days")).where(
        exceeds_full_blocks & (F.datediff("date", "listed") >= DAYS_IN_52_WEEKS)
    )
    partial_blocks = F.filter(
        F.coalesce(F.concat("oldest", "days"), "days"),
        lambda day: F.datediff("date", day.date).between(1, DAYS_IN_52_WEEKS),
    )
    with_extreme = candidates.withColumn(
        "beaten", F.greatest("whole", max_signed_close(partial_blocks))
    )
    return with_extreme.where(sign * close > F.col("beaten.level")).select(
        *STOCK_DAY,
        F.when(sign > 0, "high").otherwise("low").alias("kind"),
        close,
        F.abs("beaten.level").alias("previous_extreme"),
        F.col("beaten.date").alias("previous_date"),
    )


def max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each stock's maximum drawdown with its peak, trough and recovery dates."""
    window = by_stock_and_date()
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdown = F.struct(
        (1 - F.col("close") / F.col("peak.close")).alias("depth"),
        (-epoch_day()).alias("earliness"),
        "date",
        "peak",
    )
    is_after_trough = F.col("date") > F.col("worst.date")
    has_recovered = is_after_trough & (F.col("close") >= F.col("worst.peak.close"))
    has_drawdown = F.col("worst.depth") > 0
    return (
        get_valid_closes(prices)
        .withColumn("peak", F.max(F.struct("close", "date")).over(running_window))
        .withColumn("worst", F.max(drawdown).over(full_window))
        .groupBy("stock")
        .agg(
            F.max("worst.depth").alias("max_drawdown"),
            F.max(F.when(has_drawdown, F.col("worst.peak.date"))).alias("peak_date"),
            F.max(F.when(has_drawdown, F.col("worst.date"))).alias("trough_date"),
            F.min(F.when(has_drawdown & has_recovered, F.col("date"))).alias(
                "recovery_date"
            ),
        )
    )


def exponential_trend(prices: DataFrame) -> DataFrame:
    """Compute the 12- and 26-day EMAs of the close, their difference (MACD) and its signal line.

    An EMA is recursive, so no window function can express it. Spark sorts the series and pandas
    computes the averages, many stocks per batch.
    """
    series = (
        get_valid_closes(prices).repartition("stock").sortWithinPartitions(*STOCK_DAY)
    )
    return series.mapInPandas(
        _compute_macd_batches,
        "stock string, date date, ema_12 double, ema_26 double, macd double, macd_signal double",
    )


def _compute_macd_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute MACD per batch, buffering the last stock since it may continue in the next batch."""
    buffered = None
    for batch in batches:
        pdf = pd.concat([buffered, batch], ignore_index=True)
        is_last_stock = pdf["stock"] == pdf["stock"].iloc[-1]
        buffered = pdf[is_last_stock]
        if not is_last_stock.all():
            yield _compute_macd(pdf[~is_last_stock])
    if buffered is not None:
        yield _compute_macd(buffered)


def _compute_macd(pdf: pd.DataFrame) -> pd.DataFrame:
    group_ids = pd.factorize(pdf["stock"])[0]

    def compute_ema(values: pd.Series, span: int) -> pd.Series:
        return (
            values.groupby(group_ids).ewm(span=span, adjust=False).mean().droplevel(0)
        )

    fast = compute_ema(pdf["close"], 12)
    slow = compute_ema(pdf["close"], 26)
    macd = fast - slow
    indicators = {
        "ema_12": fast,
        "ema_26": slow,
        "macd": macd,
        "macd_signal": compute_ema(macd, 9),
    }
    return pdf[["stock", "date"]].assign(**indicators)


def monthly_liquidity(prices: DataFrame) -> DataFrame:
    """Compute monthly liquidity metrics per stock, as an indicator of price reliability.

    ``price_impact`` is the mean absolute daily return per million of traded value (Amihud,
    "Illiquidity and Stock Returns", 2002). ``n_idle_days`` counts priced days with zero volume.
    """
    is_valid = (
        is_finite_positive("close") & is_finite("volume") & (F.col("volume") >= 0)
    )
    abs_return = F.abs(F.col("close") / F.lag("close").over(by_stock_and_date()) - 1)
    traded_value = F.col("close") * F.col("volume")
    return (
        prices.where(is_valid)
        .withColumn("move", abs_return)
        .groupBy("stock", month_start().alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(F.col("volume") == 0).alias("n_idle_days"),
            F.sum(traded_value).alias("traded_value"),
            F.avg(F.try_divide("move", traded_value / 1e6)).alias("price_impact"),
        )
    )
