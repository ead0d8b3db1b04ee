"""Test model accuracy on held-out data."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    frame,
    parse_timestamp,
    create_prices_df,
    build_return_matrix,
    collect_rows,
    get_sample_data_dir,
)
from tickerloom import schemas
from tickerloom.models import bar_faults, factors, forecasts, peers
from tickerloom.operators.valuation import positive_pe_ratios
from tickerloom.queries import learning
from tickerloom.queries import shared_sql as sql
from tickerloom.queries.sandbox import TRAINING_CUTOFF
from tickerloom.sources.inputs import MarketData

# Reference SQL for the rows each model must score, with every column except the prediction.
CASES = {
    learning.fair_pe_model: f"""
        WITH {sql.PRICED_STATEMENTS}
        SELECT stock, date, pe_ratio FROM meaningful WHERE year(date) >= 2016
    """,
    learning.forecast_quarterly_revenue: f"""
        WITH {sql.QUARTERLY}
        SELECT stock, date, total_revenue, lag(total_revenue) OVER w AS previous_revenue
        FROM quarterly WHERE {sql.finite_positive("total_revenue")}
        WINDOW w AS (PARTITION BY stock ORDER BY date)
        QUALIFY date - lag(date, 5) OVER w BETWEEN 440 AND 470 AND year(date) >= 2016
    """,
    learning.predict_quarterly_loss: f"""
        WITH {sql.QUARTERLY}
        SELECT stock, date, diluted_eps < 0 AS is_loss FROM quarterly WHERE isfinite(diluted_eps)
        QUALIFY row_number() OVER (PARTITION BY stock ORDER BY date) > 4 AND year(date) >= 2016
    """,
    learning.forecast_volatility: f"""
        WITH {sql.RETURNS}, months AS (
            SELECT stock, date_trunc('month', date)::DATE AS month_start,
                   stddev_samp(daily_return) AS volatility
            FROM returns WHERE abs(daily_return) <= 0.5
            GROUP BY ALL HAVING count(*) >= 15 AND count(DISTINCT daily_return) > 1
        )
        SELECT *, lag(volatility) OVER w AS previous_volatility
        FROM months WINDOW w AS (PARTITION BY stock ORDER BY month_start)
        QUALIFY lag(month_start, 3) OVER w = month_start - INTERVAL 3 MONTHS
            AND year(month_start) >= 2016
    """,
    learning.cluster_stocks: f"""
        WITH {sql.RETURNS}
        SELECT stock, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS volatility,
               avg(ln(close)) AS log_price
        FROM returns WHERE abs(daily_return) <= 0.5 GROUP BY stock HAVING count(*) >= 60
    """,
}


@pytest.fixture(scope="module")
def market(spark) -> MarketData:
    return MarketData(spark, get_sample_data_dir("sf0.1"))


def run_and_validate_model(spark, query, data_dir: str) -> pd.DataFrame:
    """Run a model query and assert that every expected row has a finite prediction."""
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop(result_df.columns[-1]), CASES[query], data_dir)
    result_pdf = result_df.toPandas()
    assert np.isfinite(result_pdf.iloc[:, -1].astype(float)).all()
    return result_pdf


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted / actual)).mean()


@pytest.mark.parametrize("query", CASES)
def test_scores_all_expected_rows_on_edge_case_data(spark, odd_folder, query):
    run_and_validate_model(spark, query, odd_folder)


def test_fair_pe_beats_training_median_baseline(spark, market):
    train_df = positive_pe_ratios(market.prices, market.yearly).where(
        F.year("date") < 2016
    )
    median = train_df.toPandas().pe_ratio.median()
    predictions = run_and_validate_model(spark, learning.fair_pe_model, market.folder)
    assert mean_absolute_log_error(
        predictions.fair_pe, predictions.pe_ratio
    ) <= 0.85 * mean_absolute_log_error(median, predictions.pe_ratio)


def test_revenue_forecast_beats_previous_quarter_baseline(spark, market):
    predictions = run_and_validate_model(
        spark, learning.forecast_quarterly_revenue, market.folder
    )
    baseline_error = mean_absolute_log_error(
        predictions.previous_revenue, predictions.total_revenue
    )
    assert (
        mean_absolute_log_error(predictions.forecast, predictions.total_revenue)
        <= 0.7 * baseline_error
    )


def test_volatility_forecast_beats_previous_month_baseline(spark, market):
    predictions = run_and_validate_model(
        spark, learning.forecast_volatility, market.folder
    )
    baseline_error = mean_absolute_log_error(
        predictions.previous_volatility, predictions.volatility
    )
    assert (
        mean_absolute_log_error(predictions.forecast, predictions.volatility)
        <= 0.97 * baseline_error
    )


def test_loss_probabilities_meet_auc_and_brier_score_thresholds(spark, market):
    predictions = run_and_validate_model(
        spark, learning.predict_quarterly_loss, market.folder
    )
    probability = predictions.loss_probability
    n_losses = predictions.is_loss.sum()
    u_statistic = (
        probability.rank()[predictions.is_loss].sum() - n_losses * (n_losses + 1) / 2
    )
    assert u_statistic / (n_losses * (len(predictions) - n_losses)) >= 0.8
    assert ((probability - predictions.is_loss) ** 2).mean() < predictions.is_loss.var(
        ddof=0
    )
    assert probability.between(0, 1).all()


@pytest.mark.parametrize(
    ("model", "table", "figures"),
    [
        (forecasts.forecast_quarterly_revenue, "quarterly", ["total_revenue"]),
        (forecasts.predict_quarterly_loss, "quarterly", ["diluted_eps"]),
        (forecasts.forecast_volatility, "prices", ["close"]),
        (forecasts.fair_pe_model, "prices", ["high", "low"]),
    ],
)
def test_predictions_have_no_target_or_lookahead_leakage(spark, model, table, figures):
    data = MarketData(spark, get_sample_data_dir("sf0.01"))
    extra_inputs = [data.yearly] if model is forecasts.fair_pe_model else []

    def get_january_predictions(df) -> list[tuple]:
        predictions = collect_rows(model(df, *extra_inputs, TRAINING_CUTOFF))
        earliest_by_stock = {
            row[0]: row
            for row in sorted(predictions, reverse=True)
            if str(row[1]) < "2016-02"
        }
        return [(stock, row[-1]) for stock, row in earliest_by_stock.items()]

    original_df = getattr(data, table)
    multiplier = F.when(
        F.col("date") >= TRAINING_CUTOFF, 1.1 + F.day("date") % 2 / 10
    ).otherwise(1)
    expected = get_january_predictions(original_df)
    assert expected
    perturbed_df = original_df.withColumns(
        {name: F.col(name) * multiplier for name in figures}
    )
    assert_same_rows(get_january_predictions(perturbed_df), expected)


def test_forecasts_fall_back_to_baseline_without_training_data(spark):
    quarterly_df = MarketData(spark, get_sample_data_dir("sf0.001")).quarterly
    revenue_pdf = forecasts.forecast_quarterly_revenue(
        quarterly_df, dt.date(2000, 1, 1)
    ).toPandas()
    assert len(revenue_pdf) and np.allclose(
        revenue_pdf.forecast, revenue_pdf.previous_revenue
    )
    loss_pdf = forecasts.predict_quarterly_loss(
        quarterly_df, dt.date(2000, 1, 1)
    ).toPandas()
    assert set(loss_pdf.loss_probability) == {0.5}


def test_clusters_are_compact_and_converged(spark, market):
    stocks = run_and_validate_model(spark, learning.cluster_stocks, market.folder)
    features = stocks[list(peers.FEATURES)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(stocks.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == stocks.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(stocks)), stocks.cluster].sum()
        <= 0.55 * features.size
    )


def test_clustering_handles_fewer_stocks_than_clusters_and_constant_features(spark):
    prices_df = create_prices_df(
        spark, {"A": [5] * 70, "B": [5] * 70, "C": [50] * 70, "YOUNG": [1] * 60}
    )
    clusters = dict(
        collect_rows(peers.cluster_stocks(prices_df).select("stock", "cluster"))
    )
    assert (
        clusters.keys() == set("ABC")
        and clusters["A"] == clusters["B"] != clusters["C"]
    )


@pytest.mark.parametrize("which", ["sample", "odd"])
def test_factor_explained_variance_is_close_to_exact_svd(
    spark, market, odd_folder, which
):
    data_dir = odd_folder if which == "odd" else market.folder
    return_matrix = build_return_matrix(data_dir)
    model = factors.fit_factor_model(MarketData(spark, data_dir).prices)
    factors_pdf = model.factors.toPandas().set_index("date").sort_index()
    assert list(factors_pdf.index) == list(return_matrix.columns)
    assert np.allclose(factors_pdf.T @ factors_pdf, np.eye(3))
    loadings = model.loadings.toPandas().set_index("stock").sort_index().to_numpy()
    assert np.allclose(loadings, return_matrix.to_numpy() @ factors_pdf.to_numpy())
    sums_of_squares = (loadings**2).sum(axis=0)
    assert list(sums_of_squares) == sorted(sums_of_squares, reverse=True)
    assert (
        sums_of_squares.sum()
        >= 0.995 * (np.linalg.svd(return_matrix, compute_uv=False)[:3] ** 2).sum()
    )


def test_flags_only_bars_with_injected_faults(spark, as_if_large):
    rng = np.random.default_rng(0)
    start_ts = parse_timestamp("2016-01-01")
    bars = {}
    for stock, volatility in {"CALM": 0.002, "WILD": 0.05, "PLAIN": 0.01}.items():
        for offset, close in enumerate(
            50 * np.exp(rng.normal(0, volatility, 200).cumsum())
        ):
            open_ratio, high_noise, low_noise, volume_noise = np.exp(
                rng.normal(0, [volatility] * 3 + [0.2])
            )
            high_ratio = max(open_ratio, 1) * max(high_noise, 1 / high_noise)
            low_ratio = min(open_ratio, 1) * min(low_noise, 1 / low_noise)
            bars[stock, offset] = [
                close * open_ratio,
                close * high_ratio,
                close * low_ratio,
                close,
                1e5 * volume_noise,
            ]

    # Synthetic faults, expressed as multipliers on open, high, low, close and volume.
    faults = {
        ("CALM", 50): ([1.15, 1.15, 1.15, 1.15, 1], "price_level"),
        ("WILD", 0): ([100, 100, 100, 100, 1], "price_level"),
        ("PLAIN", 70): ([1, 2, 1, 1, 1], "high_reach"),
        ("PLAIN", 80): ([1, 1, 0.1, 1, 1], "low_reach"),
        ("PLAIN", 90): ([1, 1, 1, 1, 1000], "volume_level"),
        ("PLAIN", 100): ([1, 1, 1, NAN, 1], bar_faults.UNUSABLE),
        ("PLAIN", 110): ([0, 0, 0, 0, 1], bar_faults.UNUSABLE),
        ("PLAIN", 120): ([1, 0.5, 1, 1, 1], bar_faults.CONTRADICTORY),
    }
    high_volatility_control = {("WILD", 50): faults["CALM", 50]}
    for key, (multipliers, _) in (faults | high_volatility_control).items():
        bars[key] = np.multiply(bars[key], multipliers)
    landed_rows = [
        (
            seq,
            stock,
            start_ts + dt.timedelta(days),
            "UTC" if seq % 9 else None,
            *ohlcv,
            0,
            0,
            start_ts,
        )
        for seq, ((stock, days), ohlcv) in enumerate(bars.items())
    ]
    scores_df = bar_faults.bad_bar_scores(
        frame(spark, landed_rows + landed_rows[:1] * 50, schemas.PRICE_BARS)
    )
    rows = scores_df.collect()
    assert sorted(row.seq for row in rows) == list(range(len(landed_rows)))
    flagged_bars = {list(bars)[row.seq]: row.signal for row in rows if row.is_suspect}
    assert flagged_bars == {key: signal for key, (_, signal) in faults.items()}
