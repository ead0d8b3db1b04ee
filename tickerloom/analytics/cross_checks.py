"""P/E reconciliation checks across statements, prices, scraped quotes and pipeline runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.analytics.fundamentals import with_trailing_eps
from tickerloom.functions.numbers import is_finite_positive, divide_if_positive
from tickerloom.functions.quote_text import parse_amount
from tickerloom.operators import valuation
from tickerloom.operators.asof import asof_join
from tickerloom.operators.valuation import STOCK_MONTH, YEAR_MONTH, add_year_month
from tickerloom.schemas import STOCK_DAY

# A close older than this is considered stale.
MAX_CLOSE_AGE_DAYS = 7
# A scraped P/E agrees with the computed one if their ratio lies in this range.
AGREEMENT_RATIO_BOUNDS = (0.95, 1.05)


def find_unpriced_statements(prices: DataFrame, yearly: DataFrame) -> DataFrame:
    """Return the yearly statements that have no historical P/E, with the first matching reason."""
    calendar = valuation.last_trading_day(prices).withColumnRenamed(
        "date", "last_trading_day"
    )
    stock_last_days = valuation.last_trading_day(prices, per_stock=True)
    closing = add_year_month(valuation.month_end_prices(prices)).select(
        *STOCK_MONTH, "high", "low"
    )
    traded_stocks = prices.select("stock", F.lit(True).alias("traded")).distinct()
    reason = (
        F.when(F.col("traded").isNull(), "no_prices")
        .when(F.col("last_trading_day").isNull(), "month_not_traded")
        .when(F.col("own_last_day").isNull(), "no_bar_in_month")
        .when(F.col("own_last_day") < F.col("last_trading_day"), "no_bar_on_last_day")
        .when(F.col("high").isNull() | F.col("low").isNull(), "null_price")
        .when(F.col("diluted_eps").isNull(), "null_eps")
        .when(F.col("diluted_eps") == 0, "zero_eps")
    )
    return (
        add_year_month(yearly)
        .join(F.broadcast(calendar), list(YEAR_MONTH), "left")
        .join(
            stock_last_days.withColumnRenamed("date", "own_last_day"),
            list(STOCK_MONTH),
            "left",
        )
        .join(closing, list(STOCK_MONTH), "left")
        .join(traded_stocks, "stock", "left")
        .select(*STOCK_DAY, "last_trading_day", reason.alias("reason"))
        .dropna(subset="reason")
    )


def scraped_vs_computed_pe(
    quotes: DataFrame, prices: DataFrame, quarterly: DataFrame
) -> DataFrame:
    """Compare each scraped P/E with one computed from the provider's closes and quarterly EPS."""
    scraped_pe = F.when(F.col("pe_ratio") > 0, F.col("pe_ratio")).alias("scraped_pe")
    priced = _with_recent_close(quotes.select(*STOCK_DAY, scraped_pe), prices)
    computed_pe = divide_if_positive("close", "ttm_eps").alias("computed_pe")
    return (
        with_trailing_eps(priced, quarterly)
        .select(*STOCK_DAY, "scraped_pe", computed_pe)
        .withColumn("ratio", F.try_divide("scraped_pe", "computed_pe"))
        .withColumn("agrees", F.col("ratio").between(*AGREEMENT_RATIO_BOUNDS))
    )


def implied_share_counts(
    quotes: DataFrame, prices: DataFrame, factor: float = 1.25
) -> DataFrame:
    """Derive share counts from scraped market caps and the provider's closes, and flag outliers.

    Share counts are stable from day to day, so one that deviates from the stock's median by more
    than a factor of ``factor`` indicates either a scraping error or a bad tick.
    """
    market_caps = quotes.select(*STOCK_DAY, parse_amount("market_cap").alias("cap"))
    shares = F.col("shares")
    share_counts = _with_recent_close(market_caps, prices).select(
        *STOCK_DAY, (F.col("cap") / F.col("close")).alias("shares")
    )
    return (
        share_counts.filter(is_finite_positive(shares))
        .withColumn("usual_shares", F.median(shares).over(Window.partitionBy("stock")))
        .withColumn(
            "is_outlier", ~(shares / F.col("usual_shares")).between(1 / factor, factor)
        )
    )


def diff_pe_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the statements whose P/E row differs between two ``price_statements`` results.

    ``change`` is ``added``, ``dropped``, or the changed input: ``price``, ``earnings`` or ``both``.
    """

    def pack_metrics(report: DataFrame, alias: str) -> DataFrame:
        metrics = F.struct("average_value", "diluted_eps", "pe_ratio")
        return report.select("stock", "statement_date", metrics.alias(alias))

    def has_changed(field: str) -> Column:
        return ~F.col("old")[field].eqNullSafe(F.col("new")[field])

    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "dropped")
        .when(has_changed("average_value") & has_changed("diluted_eps"), "both")
        .when(has_changed("average_value"), "price")
        .when(has_changed("diluted_eps"), "earnings")
    )
    joined = pack_metrics(old, "old").join(
        pack_metrics(new, "new"), ["stock", "statement_date"], "full"
    )
    return joined.select(
        "stock",
        "statement_date",
        change.alias("change"),
        F.col("old.pe_ratio").alias("old_pe_ratio"),
        F.col("new.pe_ratio").alias("new_pe_ratio"),
    ).dropna(subset="change")


def _with_recent_close(snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the stock's latest positive ``close``, or null if it has no recent one."""
    # Snapshots span far fewer days than prices, so filter by date range to prune the price scan.
    date_range = snapshots.agg(
        F.date_sub(F.min("date"), MAX_CLOSE_AGE_DAYS), F.max("date")
    ).first()
    closes = prices.filter(F.col("date").between(*date_range) & (F.col("close") > 0))
    closes = closes.select(*STOCK_DAY, "close")
    matched = asof_join(snapshots, closes, "bar", max_days=MAX_CLOSE_AGE_DAYS)
    return matched.select(*snapshots.columns, "bar.close")
