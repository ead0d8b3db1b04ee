"""P/E analytics: daily ratios, screens, market averages and implied growth."""

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.analytics.fundamentals import PRIOR_YEAR_LAG_BOUNDS, with_trailing_eps
from tickerloom.functions.dates import month_start
from tickerloom.functions.numbers import is_finite_positive, mid_price
from tickerloom.operators import valuation
from tickerloom.operators.asof import asof_join
from tickerloom.operators.dedupe import keep_last
from tickerloom.operators.ordering import Running, exact_median, scan_groups
from tickerloom.schemas import STOCK_DAY
from tickerloom.sources.scratch import materialize

# Newton iterations for implied growth. Seven reach full precision from the initial guess.
_NEWTON_STEPS = 8


def daily_trailing_pe(prices: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Compute each bar's P/E from its mid price and the trailing four-quarter EPS as of that day."""
    bars = valuation.add_mid_price(prices).select(*STOCK_DAY, "average_value")
    return valuation.add_pe_ratio(with_trailing_eps(bars, quarterly), "ttm_eps")


def current_vs_historical_pe(
    quotes: DataFrame, prices: DataFrame, yearly: DataFrame
) -> DataFrame:
    """Compare each stock's latest scraped P/E with its historical range of yearly P/E ratios."""
    current = quotes.groupBy("stock").agg(
        F.max_by("pe_ratio", "date").alias("current_pe")
    )
    history = valuation.positive_pe_ratios(prices, yearly).groupBy("stock")
    history = history.agg(
        F.count("*").alias("n_ratios"),
        F.min("pe_ratio").alias("min_pe"),
        F.median("pe_ratio").alias("median_pe"),
        F.max("pe_ratio").alias("max_pe"),
    )
    joined = current.filter(F.col("current_pe") > 0).join(history, "stock")
    return joined.withColumn("relative_pe", F.col("current_pe") / F.col("median_pe"))


def value_screen(prices: DataFrame, yearly: DataFrame, places: int = 20) -> DataFrame:
    """Return each year's lowest-P/E stocks among those with positive EPS and revenue growth."""
    latest = keep_last(
        yearly.withColumn("year", F.year("date")), ["stock", "year"], ["date"]
    )
    prior_year = Window.partitionBy("stock").orderBy("year").rangeBetween(-1, -1)
    prior_revenue = F.col("prior_revenue")
    growing = latest.withColumn(
        "prior_revenue", F.max("total_revenue").over(prior_year)
    ).filter((prior_revenue > 0) & (F.col("total_revenue") > prior_revenue))
    rank_window = Window.partitionBy("year").orderBy("pe_ratio", "stock")
    growth = (F.col("total_revenue") / prior_revenue - 1).alias("revenue_growth")
    return (
        valuation.price_statements(prices, growing)
        .filter(is_finite_positive("average_value", "diluted_eps"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("year", "place", "stock", "pe_ratio", growth)
    )


def pe_quintile_forward_returns(prices: DataFrame, yearly: DataFrame) -> DataFrame:
    """Summarize 12-month forward returns by year and P/E quintile (1 is the lowest P/E)."""
    month_prices = valuation.month_end_prices(prices).select(
        "stock", month_start().alias("month"), mid_price().alias("price")
    )
    month_window = Window.partitionBy("stock").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    forward_price = F.max("price").over(month_window.rangeBetween(12, 12))
    price_pairs = month_prices.filter(is_finite_positive("price")).withColumn(
        "later", forward_price
    )
    profitable = yearly.filter(is_finite_positive("diluted_eps")).withColumn(
        "month", month_start()
    )
    samples = profitable.join(price_pairs, ["stock", "month"]).select(
        F.year("date").alias("year"),
        *STOCK_DAY,
        (F.col("price") / F.col("diluted_eps")).alias("pe"),
        (F.col("later") / F.col("price") - 1).alias("return"),
    )

    count = Running.count()
    ranked = scan_groups(
        materialize(samples),
        ["year"],
        ["pe", *STOCK_DAY],
        {"cheaper": count},
        {"dearer": count},
    ).fillna(0, ["cheaper", "dearer"])
    quintile = F.expr("5 * cheaper div (cheaper + 1 + dearer) + 1").cast("int")
    quintiles = materialize(
        ranked.select("year", quintile.alias("quintile"), "pe", "return")
    )

    keys = ["year", "quintile"]
    totals = quintiles.groupBy(*keys).agg(
        F.count("*").alias("n_statements"),
        F.count("return").alias("n_returns"),
        F.avg("return").alias("mean_return"),
    )
    return (
        totals.join(exact_median(quintiles, keys, "pe", "median_pe"), keys)
        .join(exact_median(quintiles, keys, "return", "median_return"), keys, "left")
        .select(
            *keys,
            "n_statements",
            "median_pe",
            "n_returns",
            "mean_return",
            "median_return",
        )
    )


def price_change_attribution(prices: DataFrame, yearly: DataFrame) -> DataFrame:
    """Decompose each fiscal year's price change into EPS growth and P/E change."""
    priced = valuation.positive_pe_ratios(prices, yearly)
    paired = asof_join(priced, priced, "prior", **PRIOR_YEAR_LAG_BOUNDS).dropna(
        subset="prior"
    )
    return paired.select(
        *STOCK_DAY,
        F.col("prior.date").alias("prior_date"),
        (F.col("average_value") / F.col("prior.average_value")).alias("price_factor"),
        (F.col("diluted_eps") / F.col("prior.diluted_eps")).alias("eps_factor"),
        (F.col("pe_ratio") / F.col("prior.pe_ratio")).alias("pe_factor"),
    )


def clipped_market_pe(
    prices: DataFrame, yearly: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Compute each year's mean P/E after iterative sigma clipping has removed all outliers.

    A year's retained values always form an interval, so each iteration is one aggregation over the
    same materialized ratios. Only the narrowed intervals, at most one per year, are collected.
    """
    if sigmas <= 1:
        raise ValueError(
            "clipping at one standard deviation or less could remove every value"
        )
    ratios = valuation.positive_pe_ratios(prices, yearly)
    by_year = materialize(
        ratios.select(F.year("date").alias("year"), "pe_ratio")
    ).groupBy("year")

    lows, highs, iterations = {}, {}, Counter()
    while True:
        in_bounds = F.col("pe_ratio").between(
            _lookup_by_year(lows, 0.0), _lookup_by_year(highs, math.inf)
        )
        inliers = F.when(in_bounds, F.col("pe_ratio"))
        mean = F.avg(inliers)
        stddev = F.stddev_pop(inliers)
        min_pe = F.min(inliers)
        max_pe = F.max(inliers)
        low = mean - sigmas * stddev
        high = mean + sigmas * stddev
        has_outliers = (min_pe < max_pe) & ((min_pe < low) | (max_pe > high))
        bounds = by_year.agg(
            F.greatest(min_pe, low), F.least(max_pe, high), has_outliers.alias("clips")
        )
        updated_bounds = bounds.filter("clips").drop("clips").collect()
        if not updated_bounds:
            break
        for year, new_low, new_high in updated_bounds:
            lows[year], highs[year] = new_low, new_high
            iterations[year] += 1

    return by_year.agg(
        F.count("*").alias("n_ratios"),
        F.count(inliers).alias("n_kept"),
        _lookup_by_year(iterations, 0).alias("n_rounds"),
        mean.alias("mean_pe"),
        stddev.alias("stddev_pe"),
    )


def implied_eps_growth(
    quotes: DataFrame,
    years: int = 10,
    discount_rate: float = 0.09,
    exit_multiple: float = 15.0,
) -> DataFrame:
    """Solve for the annual EPS growth implied by each scraped P/E in a discounted earnings model.

    With ``x = (1 + growth) / (1 + discount_rate)``, the P/E is ``x + x^2 + ... + x^years`` plus
    ``exit_multiple * x^years``. This curve is convex and nearly linear in log-log space, so
    Newton's method converges from an upper bound in a few steps, using only column expressions.
    """
    pe, x = F.col("pe_ratio"), F.col("x")
    # Evaluate the polynomial divided by x, and the polynomial's derivative, with Horner's rule.
    value = F.lit(1 + exit_multiple)
    derivative = F.lit(years * (1 + exit_multiple))
    for power in range(years - 1, 0, -1):
        value = value * x + 1
        derivative = derivative * x + power
    newton_step = x * F.pow(pe / x / value, value / derivative)

    upper_bound = F.least(
        pe, F.pow(pe, 1 / years) / math.pow(1 + exit_multiple, 1 / years)
    )
    estimates = quotes.filter(is_finite_positive(pe)).withColumn("x", upper_bound)
    for _ in range(_NEWTON_STEPS):
        estimates = estimates.withColumn("x", newton_step)
    return estimates.select(
        *STOCK_DAY, pe, (x * (1 + discount_rate)).alias("growth_factor")
    )


def _lookup_by_year(values: Mapping[int, float], default: float) -> Column:
    """Look up the row's ``year`` in ``values``, falling back to ``default``."""
    if not values:
        return F.lit(default)
    lookup_map = F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
    return F.coalesce(lookup_map[F.col("year")], F.lit(default))
