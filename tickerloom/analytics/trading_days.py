"""The trading calendar derived from prices, and each stock's coverage of it.

A market day is a date on which any stock has a bar. The calendar has at most 366 rows per year
regardless of the number of stocks, so it is sorted in a single partition and broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.analytics.series import by_stock_and_date, get_valid_closes
from tickerloom.operators.ingest import filter_date_range
from tickerloom.operators.valuation import (
    STOCK_MONTH,
    YEAR_MONTH,
    add_year_month,
    last_trading_day,
)
from tickerloom.schemas import STOCK_DAY
from tickerloom.sources.scratch import materialize


def market_days(prices: DataFrame) -> DataFrame:
    """Return each market ``date`` with its sequential ``day`` number."""
    dates = prices.select("date").distinct()
    return dates.withColumn("day", F.row_number().over(Window.orderBy("date")))


def month_end_calendar(prices: DataFrame) -> DataFrame:
    """Summarise each month's trading days and count the stocks with no month-end bar (so no P/E).

    A stock's days in a month are encoded as an integer bitmask. Duplicate rows have no effect, so
    the prices need not be cleaned first, and only about one row in twenty is shuffled.
    """
    day_bit = F.expr("shiftleft(1, day(date) - 1)")
    stock_months = add_year_month(prices).groupBy(*STOCK_MONTH)
    stock_months = stock_months.agg(
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.bit_or(day_bit).alias("days"),
    )
    by_last_day = stock_months.groupBy(*YEAR_MONTH, "last").agg(
        F.min("first").alias("first"),
        F.bit_or("days").alias("days"),
        F.count("*").alias("stocks"),
    )
    return by_last_day.groupBy(*YEAR_MONTH).agg(
        F.min("first").alias("first_trading_day"),
        F.max("last").alias("last_trading_day"),
        F.bit_count(F.bit_or("days")).cast("long").alias("n_trading_days"),
        F.sum("stocks").alias("n_stocks"),
        (F.sum("stocks") - F.max_by("stocks", "last")).alias("n_absent"),
    )


def trading_gaps(prices: DataFrame) -> DataFrame:
    """Find each stock's runs of missing market days, due to halts, local holidays or data loss."""
    stock_dates = prices.groupBy("stock").agg(F.collect_set("date").alias("dates"))
    missing_dates = stock_dates.select("stock", _explode_missing_dates("dates"))
    # Gaps and islands: the market day number minus the row number is constant within a gap.
    gap_id = F.col("day") - F.row_number().over(by_stock_and_date())
    return (
        missing_dates.join(F.broadcast(market_days(prices)), "date")
        .withColumn("run", gap_id)
        .groupBy("stock", "run")
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            F.count("*").alias("n_days"),
        )
        .drop("run")
    )


def forward_filled_closes(prices: DataFrame) -> DataFrame:
    """Forward-fill closes over every market day between a stock's first and last valid close.

    Each close is exploded into the days it covers, which avoids a stock-by-calendar cross join.
    """
    calendar = F.broadcast(market_days(prices))
    end_day = F.coalesce(F.lead("day").over(by_stock_and_date()) - 1, "day")
    intervals = (
        get_valid_closes(prices).join(calendar, "date").withColumn("until", end_day)
    )
    filled = intervals.select(
        "stock",
        "close",
        F.col("date").alias("source_date"),
        F.posexplode(F.sequence("day", "until")).alias("days_stale", "day"),
    )
    return filled.join(calendar, "day").select(
        *STOCK_DAY, "close", "source_date", "days_stale"
    )


def exchange_holidays(bars: DataFrame) -> DataFrame:
    """Infer holidays as weekdays on which no stock in an exchange time zone has a landed bar.

    Holidays distinguish expected gaps from data loss. If one falls on the market's last trading
    day of a month (``ends_month``), none of the zone's statements for it get a historical P/E.
    """
    open_days = materialize(
        filter_date_range(bars).select("exchange_tz", "date").distinct()
    )
    zone_dates = open_days.groupBy("exchange_tz").agg(
        F.collect_set("date").alias("dates")
    )
    holidays = zone_dates.select("exchange_tz", _explode_missing_dates("dates")).filter(
        F.weekday("date") < 5
    )
    month_ends = last_trading_day(open_days).select(
        "date", F.lit(True).alias("ends_month")
    )
    flagged = holidays.join(F.broadcast(month_ends), "date", "left").fillna(False)
    return flagged.select("exchange_tz", "date", "ends_month")


def _explode_missing_dates(dates_col: str) -> Column:
    """Generate a row for each ``date`` missing between an array's earliest and latest dates."""
    date_range = F.sequence(F.array_min(dates_col), F.array_max(dates_col))
    return F.explode(F.array_except(date_range, dates_col)).alias("date")
