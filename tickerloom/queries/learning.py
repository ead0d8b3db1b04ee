"""Market-wide model queries. Forecasts train on data before a cutoff and score later data."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models import bar_faults, factors, forecasts, peers
from tickerloom.queries.sandbox import TRAINING_CUTOFF, new_store
from tickerloom.sources.inputs import MarketData


def fair_pe_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate each stock's fair P/E from fundamentals and past valuation, with actual P/E."""
    data = MarketData(spark, data_dir)
    return forecasts.fair_pe_model(data.prices, data.yearly, cutoff)


def forecast_quarterly_revenue(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each stock's quarterly revenue from its earlier statements."""
    return forecasts.forecast_quarterly_revenue(
        MarketData(spark, data_dir).quarterly, cutoff
    )


def predict_quarterly_loss(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a loss in each quarter, which would make the P/E meaningless."""
    return forecasts.predict_quarterly_loss(
        MarketData(spark, data_dir).quarterly, cutoff
    )


def forecast_volatility(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each stock's monthly volatility from its earlier prices."""
    return forecasts.forecast_volatility(MarketData(spark, data_dir).prices, cutoff)


def cluster_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into five peer groups by return, risk and price level."""
    return peers.cluster_stocks(MarketData(spark, data_dir).prices)


def return_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three factors explaining daily returns and save each stock's loadings."""
    model = factors.fit_factor_model(MarketData(spark, data_dir).prices)
    new_store(spark).table("factor_loadings").replace(model.loadings)
    return model.factors


def bad_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each raw bar relative to the stock's typical bars."""
    return bar_faults.bad_bar_scores(MarketData(spark, data_dir).bars)
