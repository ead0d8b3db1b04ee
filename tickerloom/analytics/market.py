"""Market-wide analytics: top movers, indexes, betas and valuation by company size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.analytics.series import daily_returns, plausible_returns
from tickerloom.functions.numbers import is_finite_positive
from tickerloom.functions.quote_text import (
    parse_amount,
    parse_currency,
    parse_dollars,
    parse_yield,
)
from tickerloom.operators.ordering import exact_median
from tickerloom.schemas import STOCK_DAY
from tickerloom.sources.scratch import materialize

INDEX_BASE_LEVEL = 100
# Minimum market caps, in USD, for mid-cap and large-cap companies.
MID_CAP, LARGE_CAP = 2e9, 1e10


def top_daily_movers(
    prices: DataFrame, places: int = 10, max_gap_days: int = 7
) -> DataFrame:
    """Return each day's top gainers and losers, excluding returns that span a long trading halt.

    Spark keeps only the top ``places`` rows per day and side in each task before the shuffle.
    """
    daily_return = F.col("daily_return")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(daily_return).desc(), "stock"
    )
    return (
        daily_returns(prices)
        .filter(
            (daily_return != 0) & (F.datediff("date", "previous_date") <= max_gap_days)
        )
        .withColumn("side", F.when(daily_return > 0, "gain").otherwise("loss"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("date", "side", "place", "stock", "close", "daily_return")
    )


def equal_weight_index(prices: DataFrame) -> DataFrame:
    """Compound the mean daily return of all stocks into an index, and report market breadth."""
    daily = plausible_returns(prices).groupBy("date")
    daily = daily.agg(
        F.count("*").alias("n_stocks"),
        F.count_if(F.col("daily_return") > 0).alias("n_up"),
        F.count_if(F.col("daily_return") < 0).alias("n_down"),
        F.avg("daily_return").alias("index_return"),
    )
    # An unpartitioned window is safe here: there is only one row per trading day.
    growth = F.product(1 + F.col("index_return")).over(Window.orderBy("date"))
    return daily.withColumn("index_level", INDEX_BASE_LEVEL * growth)


def stock_betas(prices: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute beta, daily alpha and correlation to the equal-weight market per stock and year."""
    returns = plausible_returns(prices).select(
        *STOCK_DAY, F.col("daily_return").alias("own")
    )
    market = returns.groupBy("date").agg(F.avg("own").alias("market"))

    # Detect constant series with min and max; a computed variance may be floating-point noise.
    market_varies = F.min("market") < F.max("market")
    stock_varies = F.min("own") < F.max("own")
    covariance = F.covar_pop("own", "market")
    slope = F.when(
        stock_varies, F.try_divide(covariance, F.var_pop("market"))
    ).otherwise(0.0)
    beta = F.when(market_varies, slope)
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop("own") * F.var_pop("market"))
    )
    return (
        returns.join(F.broadcast(market), "date")
        .groupBy("stock", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_days"),
            beta.alias("beta"),
            (F.avg("own") - beta * F.avg("market")).alias("alpha"),
            F.when(market_varies & stock_varies, correlation).alias("correlation"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def parse_quote_numbers(quotes: DataFrame) -> DataFrame:
    """Parse market cap, currency and dividend yield from the text fields of quote snapshots."""
    return quotes.select(
        *STOCK_DAY,
        parse_amount("market_cap").alias("market_cap_value"),
        parse_currency("market_cap").alias("currency"),
        parse_yield("dividend").alias("dividend_yield"),
    )


def market_pe_by_size(quotes: DataFrame) -> DataFrame:
    """Compute the daily cap-weighted and median P/E for small, mid and large caps, and overall.

    The weighted P/E is total market cap over total earnings, so it is robust to near-zero earnings.
    """
    cap = F.col("market_cap_value")
    size_band = (
        F.when(cap < MID_CAP, "small").when(cap < LARGE_CAP, "mid").otherwise("large")
    )
    banded = _materialize_usd_market_caps(quotes).select(
        "date",
        F.explode(F.array(size_band, F.lit("all"))).alias("size_band"),
        cap,
        F.when(is_finite_positive("pe_ratio"), F.col("pe_ratio")).alias("pe"),
    )
    keys = ["date", "size_band"]
    cap_with_pe = F.sum(F.when(F.col("pe").isNotNull(), cap))
    totals = banded.groupBy(*keys).agg(
        F.count("*").alias("n_stocks"),
        F.sum(cap).alias("total_cap"),
        F.count("pe").alias("n_with_pe"),
        F.try_divide(cap_with_pe, F.sum(cap / F.col("pe"))).alias("weighted_pe"),
    )
    return totals.join(exact_median(banded, keys, "pe", "median_pe"), keys, "left")


def capped_index_weights(quotes: DataFrame, max_multiple: float = 10.0) -> DataFrame:
    """Compute daily market-cap weights, capped at ``max_multiple`` times the equal weight.

    The capped stocks are always the largest, so each day's state reduces to one value: the weight
    per dollar of the uncapped stocks. Each iteration refines it with an aggregation, and only
    that state, one row per day, is collected and broadcast.
    """
    if max_multiple <= 1:
        raise ValueError(
            "weights can only add up to 1 if the ceiling is above an equal share"
        )
    caps = _materialize_usd_market_caps(quotes).select(
        "date", "stock", "market_cap_value"
    )
    cap = F.col("market_cap_value")
    max_weight = F.col("ceiling")
    raw_weight = cap * F.col("per_dollar")
    is_capped = raw_weight > max_weight

    daily_state = caps.groupBy("date").agg(
        F.least(max_multiple / F.count("*"), F.lit(1.0)).alias("ceiling"),
        F.lit(0).alias("n_capped"),
        (1 / F.sum(cap)).alias("per_dollar"),
        F.lit(True).alias("changed"),
    )
    while True:
        state = daily_state.toArrow()
        weighted = caps.join(
            F.broadcast(caps.sparkSession.createDataFrame(state)), "date"
        )
        if not any(state["changed"].to_pylist()):
            return weighted.select(
                *caps.columns, F.least(raw_weight, max_weight).alias("weight")
            )
        remaining_weight = 1 - max_weight * F.count_if(is_capped)
        daily_state = weighted.groupBy("date", "ceiling").agg(
            F.count_if(is_capped).alias("n_capped"),
            F.greatest(
                remaining_weight / F.sum(F.when(~is_capped, cap)), F.max("per_dollar")
            ).alias("per_dollar"),
            (F.count_if(is_capped) > F.max("n_capped")).alias("changed"),
        )


def _materialize_usd_market_caps(quotes: DataFrame) -> DataFrame:
    """Return snapshots with a USD market cap, materialized to avoid reparsing on every pass."""
    cap = parse_dollars("market_cap").alias("market_cap_value")
    return materialize(quotes.select(*STOCK_DAY, "pe_ratio", cap)).dropna(
        subset="market_cap_value"
    )
