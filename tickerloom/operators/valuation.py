"""Historical price/earnings ratios, computed from yearly statements and month-end prices.

All operators expect cleaned tables with one row per stock and date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import is_finite_positive, mid_price
from tickerloom.schemas import STOCK_DAY
from tickerloom.sources.scratch import materialize

YEAR_MONTH = ("year", "month")
STOCK_MONTH = ("stock", *YEAR_MONTH)
PE_COLUMNS = (
    "high",
    "low",
    "average_value",
    "diluted_eps",
    "pe_ratio",
    "formatted_date",
)


def add_year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("date"), "month": F.month("date")})


def last_trading_day(prices: DataFrame, per_stock: bool = False) -> DataFrame:
    """Return the latest ``date`` of each calendar month, market-wide or per stock."""
    keys = STOCK_MONTH if per_stock else YEAR_MONTH
    return add_year_month(prices).groupBy(*keys).agg(F.max("date").alias("date"))


def month_end_prices(prices: DataFrame) -> DataFrame:
    """Return the bars on the market's last trading day of each month.

    There are only twelve such dates a year, so they are collected into an ``isin`` filter. Unlike
    a join, the filter is always pushed down to the scan, before ``prices`` is deduplicated, so
    only about 5% of the bars are shuffled.
    """
    last_days = [row.date for row in last_trading_day(prices).collect()]
    return prices.filter(F.col("date").isin(last_days))


def per_stock_month_end_prices(prices: DataFrame, statements: DataFrame) -> DataFrame:
    """Return each stock's last bar of every month in which it has a statement.

    The target dates are materialized to give Spark accurate size statistics. If they are small
    enough to broadcast, the semi join runs before ``prices`` is deduplicated.
    """
    last_days_df = last_trading_day(prices, per_stock=True)
    dates_df = last_days_df.join(
        add_year_month(statements), list(STOCK_MONTH), "left_semi"
    )
    return prices.join(
        materialize(dates_df.select(*STOCK_DAY)), list(STOCK_DAY), "left_semi"
    )


def join_prices_income(prices: DataFrame, statements: DataFrame) -> DataFrame:
    """Join statements to bars on stock and month, renaming their date to ``statement_date``."""
    income_df = add_year_month(statements).drop("id", "formatted_date")
    income_df = income_df.withColumnRenamed("date", "statement_date")
    return add_year_month(prices).join(income_df, list(STOCK_MONTH))


def add_mid_price(df: DataFrame) -> DataFrame:
    return df.withColumn("average_value", mid_price())


def add_pe_ratio(df: DataFrame, earnings_col: str = "diluted_eps") -> DataFrame:
    """Add the unrounded ``pe_ratio``: negative for a loss and null for zero earnings."""
    return df.withColumn("pe_ratio", F.try_divide("average_value", earnings_col))


def price_statements(
    prices: DataFrame, yearly: DataFrame, per_stock: bool = False
) -> DataFrame:
    """Add the month-end bar and P/E to each statement, dropping statements with no matching bar.

    The bar may be dated a few days after the statement. There is no fallback to another month.
    """
    bars_df = (
        per_stock_month_end_prices(prices, yearly)
        if per_stock
        else month_end_prices(prices)
    )
    return add_pe_ratio(add_mid_price(join_prices_income(bars_df, yearly)))


def pe_ratios(
    prices: DataFrame, yearly: DataFrame, per_stock: bool = False
) -> DataFrame:
    """Build the historical P/E report, which shows the price date, not the statement date."""
    return price_statements(prices, yearly, per_stock).select("stock", *PE_COLUMNS)


def positive_pe_ratios(prices: DataFrame, yearly: DataFrame) -> DataFrame:
    """Return statements with a comparable P/E: price and earnings are finite and positive."""
    pe_df = price_statements(prices, yearly)
    return pe_df.filter(
        is_finite_positive("average_value", "diluted_eps", "pe_ratio")
    ).select(
        "stock",
        F.col("statement_date").alias("date"),
        "average_value",
        "diluted_eps",
        "pe_ratio",
    )


def sort_report(report: DataFrame) -> DataFrame:
    return report.orderBy("stock", "formatted_date")
