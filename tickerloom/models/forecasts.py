"""Forecasting models for revenue, losses, volatility and fair P/E.

Each builds features from a stock's own history with window functions, trains one Spark ML model
on all stocks' samples before a cutoff, and scores the samples on or after it. Features are
log-scale ratios, so that companies of any size and currency can share a model.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.analytics.series import by_stock_and_date, plausible_returns
from tickerloom.functions.dates import month_start
from tickerloom.functions.numbers import (
    array_median,
    clamp,
    is_finite,
    is_finite_positive,
)
from tickerloom.operators.valuation import positive_pe_ratios
from tickerloom.schemas import STOCK_DAY
from tickerloom.sources.scratch import materialize

ONE_QUARTER_DAYS = (80, 100)
FIVE_QUARTERS_DAYS = (440, 470)
MIN_RETURNS_PER_MONTH = 15
# Default baseline for a stock with no P/E history.
TYPICAL_PE = 20.0

# Ridge penalty that keeps the loss model's coefficients finite under perfect separation.
_LOSS_RIDGE = 0.03
# Bound on log values that keeps exp() from overflowing or underflowing to 0.
_MAX_LOG = 700.0


def forecast_quarterly_revenue(quarterly: DataFrame, cutoff: dt.date) -> DataFrame:
    """Forecast each quarter's revenue from the stock's recent trend and seasonality."""
    window = by_stock_and_date()
    # Shift by half a month so that fiscal quarters ending on a nearby Saturday share a season.
    season_window = Window.partitionBy(
        "stock", F.month(F.date_sub("date", 15))
    ).orderBy("date")

    def log_revenue(lag: int) -> Column:
        return F.lag(F.log("total_revenue"), lag).over(window)

    def days_since(lag: int) -> Column:
        return F.datediff("date", F.lag("date", lag).over(window))

    growth = F.when(
        days_since(1).between(*ONE_QUARTER_DAYS),
        clamp(log_revenue(0) - log_revenue(1), 1),
    )
    last_year_growth = log_revenue(4) - log_revenue(5)
    seasonal_growth = F.avg("step").over(
        season_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    features = {
        "seasonal_step": F.coalesce(seasonal_growth, last_year_growth),
        "trend": F.avg("step").over(window.rowsBetween(-12, -1)),
        **{f"level_{lag}": log_revenue(lag) - log_revenue(1) for lag in range(2, 6)},
    }
    samples = (
        quarterly.filter(is_finite_positive("total_revenue"))
        .withColumn("step", growth)
        .select(
            *STOCK_DAY,
            "total_revenue",
            F.lag("total_revenue").over(window).alias("previous_revenue"),
            _feature_array(features, limit=1),
            days_since(5).between(*FIVE_QUARTERS_DAYS).alias("is_case"),
        )
    )
    samples = samples.filter("is_case").drop("is_case")
    return _fit_baseline_scaling(
        samples, "total_revenue", "previous_revenue", cutoff, limit=1
    )


def forecast_volatility(prices: DataFrame, cutoff: dt.date) -> DataFrame:
    """Forecast monthly volatility from the previous three months and the long-run average."""
    ret = F.col("daily_return")
    # Weighting by day of the month emphasises the days closest to the month being forecast.
    recency_weight = F.pow(F.day("date"), 2)
    monthly = (
        plausible_returns(prices)
        .groupBy("stock", month_start().alias("month"))
        .agg(
            F.stddev_samp(ret).alias("volatility"),
            F.avg(F.abs(ret)).alias("mean_move"),
            (F.sum(F.abs(ret) * recency_weight) / F.sum(recency_weight)).alias(
                "late_move"
            ),
            ((F.count("*") >= MIN_RETURNS_PER_MONTH) & (F.min(ret) < F.max(ret))).alias(
                "ok"
            ),
        )
    )
    window = by_stock_and_date()

    def lagged_log(name: str, lag: int = 1) -> Column:
        return F.lag(F.log(name), lag).over(window)

    long_run = F.avg(F.log("volatility")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    log_levels = {
        "two_back": lagged_log("volatility", 2),
        "three_back": lagged_log("volatility", 3),
        "mean_move": lagged_log("mean_move"),
        "late_move": lagged_log("late_move"),
        "long_run": long_run,
    }
    features = {
        name: level - lagged_log("volatility") for name, level in log_levels.items()
    }
    samples = monthly.filter("ok").withColumnRenamed("month", "date")
    samples = samples.select(
        *STOCK_DAY,
        "volatility",
        F.lag("volatility").over(window).alias("previous_volatility"),
        _feature_array(features, limit=3),
        (F.lag("date", 3).over(window) == F.add_months("date", -3)).alias("is_case"),
    )
    samples = samples.filter("is_case").drop("is_case")
    scored = _fit_baseline_scaling(
        samples, "volatility", "previous_volatility", cutoff, limit=3
    )
    return scored.withColumnRenamed("date", "month_start")


def fair_pe_model(prices: DataFrame, yearly: DataFrame, cutoff: dt.date) -> DataFrame:
    """Estimate a fair P/E from fundamentals and P/E history, and return it with the actual P/E.

    The price at the statement date is never a feature, so a large gap indicates an unusual price.
    """
    ratios = positive_pe_ratios(prices, yearly).select(*STOCK_DAY, "pe_ratio")
    history_window = by_stock_and_date().rowsBetween(Window.unboundedPreceding, -1)
    log_pe = F.log("pe_ratio")
    log_eps = F.log("diluted_eps")
    log_revenue = F.log("total_revenue")

    def last_non_null(value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(history_window)

    previous_pe = last_non_null(F.col("pe_ratio"))
    is_new = previous_pe.isNull()
    eps_surprise = log_eps - F.log(F.avg(F.abs("diluted_eps")).over(history_window))
    features = {
        "is_new": is_new.cast("double"),
        "eps_change": log_eps - last_non_null(F.when(log_pe.isNotNull(), log_eps)),
        "previous_premium": F.log(previous_pe / TYPICAL_PE),
        "eps_surprise": eps_surprise,
        "eps_surprise_if_new": F.when(is_new, eps_surprise),
        "eps_if_new": F.when(is_new, log_eps),
        "revenue_growth": clamp(log_revenue - last_non_null(log_revenue), 1),
        "gross_margin": clamp(F.try_divide("gross_profit", "total_revenue"), 1),
    }
    samples = yearly.join(ratios, list(STOCK_DAY), "left").select(
        *STOCK_DAY,
        "pe_ratio",
        F.coalesce(previous_pe, F.lit(TYPICAL_PE)).alias("anchor"),
        _feature_array(features, limit=8),
    )
    scored = _fit_baseline_scaling(
        samples.dropna(subset="pe_ratio"), "pe_ratio", "anchor", cutoff, limit=8
    )
    return scored.select(*STOCK_DAY, "pe_ratio", F.col("forecast").alias("fair_pe"))


def predict_quarterly_loss(quarterly: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict the probability of a quarterly loss from the stock's earnings history."""
    window = by_stock_and_date()
    eps = F.col("diluted_eps")
    lookbacks = {
        "year": window.rowsBetween(-4, -1),
        "two_years": window.rowsBetween(-8, -1),
        "ever": window.rowsBetween(Window.unboundedPreceding, -1),
    }
    eps_lags = [F.lag(eps, lag).over(window) for lag in range(1, 5)]
    mean_abs_eps = F.avg(F.abs(eps)).over(lookbacks["two_years"])
    features = {
        "last": F.try_divide(eps_lags[0], mean_abs_eps),
        "same_season": F.try_divide(eps_lags[3], mean_abs_eps),
        "median": F.try_divide(array_median(F.array(*eps_lags)), mean_abs_eps),
    }
    for name, lookback in lookbacks.items():
        features[f"loss_share_{name}"] = F.avg((eps < 0).cast("double")).over(lookback)
        eps_sum = F.sum(eps).over(lookback)
        abs_eps_sum = F.sum(F.abs(eps)).over(lookback)
        features[f"balance_{name}"] = F.try_divide(eps_sum, abs_eps_sum)

    samples = quarterly.filter(is_finite(eps)).select(
        *STOCK_DAY,
        (eps < 0).alias("is_loss"),
        _feature_array(features, limit=3),
        eps_lags[3].isNotNull().alias("is_case"),
    )
    train, test = _split(
        samples.filter("is_case"), F.col("is_loss").cast("double"), cutoff
    )
    loss_rate = train.agg(F.avg("label")).first()[0]
    if loss_rate in (None, 0, 1):
        scored = test.withColumn(
            "prediction", F.lit(0.5 if loss_rate is None else loss_rate)
        )
    else:
        # Logistic regression via iteratively reweighted least squares needs few passes over the data.
        logistic = GeneralizedLinearRegression(
            family="binomial", regParam=_LOSS_RIDGE, tol=1e-2
        )
        scored = logistic.fit(train).transform(test)
    return scored.select(
        *STOCK_DAY, "is_loss", F.col("prediction").alias("loss_probability")
    )


def _feature_array(features: Mapping[str, Column], limit: float) -> Column:
    """Build the feature array, clipping to +/- ``limit`` and filling nulls with a neutral 0."""
    clipped = [
        F.coalesce(clamp(value, limit), F.lit(0.0)) for value in features.values()
    ]
    return F.array(*clipped).alias("features")


def _split(
    samples: DataFrame, label: Column, cutoff: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split into a labelled training set before the cutoff and an unlabelled test set."""
    dataset = materialize(samples).withColumn("features", array_to_vector("features"))
    is_train = F.col("date") < cutoff
    return dataset.filter(is_train).withColumn("label", label), dataset.filter(
        ~is_train
    )


def _fit_baseline_scaling(
    samples: DataFrame,
    target_col: str,
    baseline_col: str,
    cutoff: dt.date,
    limit: float,
) -> DataFrame:
    """Fit the log ratio of target to baseline, and return the test set with a ``forecast`` column.

    The ridge penalty has the weight of one sample, so it regularises small datasets and barely
    affects large ones. With no training samples, the forecast falls back to the baseline.
    """
    train, test = _split(
        samples, clamp(F.log(target_col) - F.log(baseline_col), limit), cutoff
    )
    if n_train := train.count():
        scored = (
            LinearRegression(regParam=1 / n_train, solver="normal")
            .fit(train)
            .transform(test)
        )
    else:
        scored = test.withColumn("prediction", F.lit(0.0))
    forecast = F.exp(clamp(F.log(baseline_col) + F.col("prediction"), _MAX_LOG))
    return scored.withColumn("forecast", forecast).drop("features", "prediction")
