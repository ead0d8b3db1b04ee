"""Clustering of stocks into peer groups by return, volatility and price level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickerloom.analytics.series import plausible_returns
from tickerloom.sources.scratch import materialize

FEATURES = ("mean_return", "volatility", "log_price")


def cluster_stocks(
    prices: DataFrame, n_clusters: int = 5, min_returns: int = 60, seed: int = 0
) -> DataFrame:
    """Run k-means on standardised features and return each stock's raw features and ``cluster``."""
    profiles = plausible_returns(prices).groupBy("stock")
    profiles = profiles.agg(
        F.avg("daily_return").alias("mean_return"),
        F.stddev_samp("daily_return").alias("volatility"),
        F.avg(F.log("close")).alias("log_price"),
        F.count("*").alias("n_returns"),
    )
    profiles = materialize(
        profiles.filter(F.col("n_returns") >= min_returns).drop("n_returns")
    )

    market_stats = profiles.agg(
        F.count("*").alias("n_stocks"), *map(_moments, FEATURES)
    ).first()
    if not market_stats.n_stocks:
        return profiles.withColumn("cluster", F.lit(0))
    scaled = [_standardise(name, market_stats[name]) for name in FEATURES]
    dataset = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    k_means = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
    )
    return k_means.fit(dataset).transform(dataset).drop("features")


def _moments(name: str) -> Column:
    stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name))
    return F.struct(F.avg(name).alias("mean"), stddev.alias("deviation")).alias(name)


def _standardise(name: str, moments: Row) -> Column:
    return (
        (F.col(name) - moments.mean) / moments.deviation
        if moments.deviation
        else F.lit(0.0)
    )
