"""Anomaly scoring of raw bars, to detect provider errors that rule-based checks miss.

Each bar is described by a few log-scale signals that are near 0 for normal data, such as the
deviation of its close from neighbouring closes. The standard deviation of each signal is estimated
per stock, so a 10% jump is an outlier for a utility but not for a penny stock. Estimates for
stocks with little history are shrunk towards the market-wide estimate.

The standard deviation is estimated from the mean square root of a signal's absolute value. This
is a simple aggregate and, unlike the sample standard deviation, is robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.analytics.series import by_stock_and_date
from tickerloom.functions.dates import local_date
from tickerloom.functions.numbers import is_finite, is_finite_positive, sum_columns
from tickerloom.operators.skew import join_skewed
from tickerloom.schemas import OHLC, OHLCV, STOCK_DAY
from tickerloom.sources.scratch import materialize

SIGNALS = ("price_level", "open_gap", "high_reach", "low_reach", "volume_level")
UNUSABLE = "unusable_figure"
CONTRADICTORY = "contradictory_prices"

# Cap on scores, in standard deviations. Invalid bars are also assigned this score.
MAX_SCORE = 1000.0

# E[sqrt(|Z|)] for a standard normal variable Z.
_NORMAL_MEAN_ROOT = 0.8222
# Weight of the market-wide prior, in days of a stock's own history.
_MARKET_WEIGHT = 30
# Floor on a stock's standard deviation, as a fraction of the market's. Without it, a single tick
# in an otherwise constant price would be flagged as an anomaly.
_MIN_SHARE_OF_MARKET = 0.25


def bad_bar_scores(bars: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Return one row per raw bar with its ``score``, the dominant ``signal`` and ``is_suspect``."""
    # Fall back to the UTC date so that bars without a valid time zone are still scored.
    date = F.coalesce(local_date("ts", "exchange_tz"), F.col("ts").cast("date"))
    dated_bars = bars.select("seq", "stock", date.alias("date"), *OHLCV)
    violation = F.when(~_is_usable(), UNUSABLE).when(~_is_consistent(), CONTRADICTORY)
    invalid_bars = dated_bars.filter(violation.isNotNull()).select(
        "seq", *STOCK_DAY, F.lit(MAX_SCORE).alias("score"), violation.alias("signal")
    )
    scored = _score_bars(_add_baselines(dated_bars.filter(violation.isNull())))
    all_scores = scored.unionByName(invalid_bars.distinct())
    return all_scores.withColumn("is_suspect", F.col("score") > threshold)


def _add_baselines(bars: DataFrame) -> DataFrame:
    """Add daily baselines and per-stock signal standard deviations to each distinct bar.

    Baselines are computed on each day's latest bar, so only superseded bars need a join by day.
    """
    daily = materialize(_build_daily_baselines(bars))
    latest = daily.join(materialize(_estimate_signal_stddevs(daily)), "stock")
    refetched = (
        latest.filter("refetched").drop(*OHLCV).withColumnRenamed("seq", "last_seq")
    )
    joined = join_skewed(bars, materialize(refetched), STOCK_DAY)
    superseded = joined.filter(F.col("seq") < F.col("last_seq")).drop("last_seq")
    return latest.unionByName(superseded.distinct())


def _score_bars(bars_with_baselines: DataFrame) -> DataFrame:
    z_scores = bars_with_baselines.withColumns(
        {
            name: F.try_divide(F.abs(value), F.col(name))
            for name, value in _signals().items()
        }
    )
    max_z_score = F.greatest(*SIGNALS, F.lit(0.0))
    top_signal = F.coalesce(
        *[F.when(F.col(name) == max_z_score, name) for name in SIGNALS]
    )
    score = F.least(max_z_score, F.lit(MAX_SCORE))
    return z_scores.select(
        "seq", *STOCK_DAY, score.alias("score"), top_signal.alias("signal")
    )


def _is_usable() -> Column:
    usable = is_finite_positive(*OHLC) & is_finite("volume") & (F.col("volume") >= 0)
    return usable.eqNullSafe(True)


def _is_consistent() -> Column:
    return (F.col("high") >= F.greatest(*OHLC)) & (F.col("low") <= F.least(*OHLC))


def _signals() -> dict[str, Column]:
    values = (
        F.log("close") - F.col("usual_price"),
        F.log(F.try_divide("open", "close")),
        F.log(F.try_divide("high", F.greatest("open", "close"))),
        F.log(F.try_divide(F.least("open", "close"), "low")),
        # Null on zero-volume days, which are not anomalies.
        F.log("volume") - F.col("usual_volume"),
    )
    return dict(zip(SIGNALS, values))


def _build_daily_baselines(bars: DataFrame) -> DataFrame:
    """Keep each day's latest bar, so refetches add no weight, and compute its baselines."""
    daily = bars.groupBy(*STOCK_DAY).agg(
        F.max("seq").alias("seq"),
        (F.min("seq") < F.max("seq")).alias("refetched"),
        *[F.max_by(name, "seq").alias(name) for name in OHLCV],
    )
    levels = {"usual_price": F.log("close"), "usual_volume": F.log("volume")}
    return daily.withColumns(levels).withColumns(
        {name: _neighbour_median(name) for name in levels}
    )


def _neighbour_median(name: str) -> Column:
    """Return the median of the two days on each side, shifting the window inward at the edges."""

    def lag(offset: int) -> Column:
        return F.lag(name, offset).over(by_stock_and_date())

    fallback_offsets = {-2: 3, -1: 4, 1: -4, 2: -3}
    neighbours = [
        F.coalesce(lag(n), lag(alt), name) for n, alt in fallback_offsets.items()
    ]
    return (
        sum_columns(neighbours) - F.greatest(*neighbours) - F.least(*neighbours)
    ) / 2


def _estimate_signal_stddevs(daily_bars: DataFrame) -> DataFrame:
    """Estimate the standard deviation of each signal per stock."""
    roots = [F.sqrt(F.abs(value)).alias(name) for name, value in _signals().items()]
    signals = daily_bars.select("stock", *roots)
    market_means = signals.agg(*[F.avg(name).alias(name) for name in SIGNALS]).first()

    def estimate_stddev(name: str) -> Column:
        prior_mean = market_means[name] or 0.0
        total = F.zeroifnull(F.sum(name)) + _MARKET_WEIGHT * prior_mean
        mean_root = total / (F.count(name) + _MARKET_WEIGHT)
        scale = F.greatest(mean_root**2, F.lit(_MIN_SHARE_OF_MARKET * prior_mean**2))
        return (scale / _NORMAL_MEAN_ROOT**2).alias(name)

    return signals.groupBy("stock").agg(*map(estimate_stddev, SIGNALS))
