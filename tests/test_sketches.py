"""Check that approximate results match exact results within their stated error bounds."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    parse_date,
    frame,
    parse_timestamp,
    create_prices_df,
    build_return_matrix,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    session_settings,
)
from tickerloom.analytics import comovement, sketches
from tickerloom.queries import data_quality, earnings, markets
from tickerloom.queries import shared_sql as sql

DAILY_RATIOS_SQL = f"""
WITH {sql.PRICES}, {sql.YEARLY}
SELECT date_trunc('month', p.date)::DATE, list((high + low) / 2 / diluted_eps)
FROM prices p ASOF JOIN yearly y ON y.stock = p.stock AND y.date <= p.date
WHERE p.date - y.date <= 400 AND {sql.finite_positive("(high + low) / 2", "diluted_eps")}
GROUP BY 1
"""
QUARTERLY_RETURNS_SQL = f"""
WITH {sql.RETURNS}
SELECT date_trunc('quarter', date)::DATE, list(daily_return)
FROM returns WHERE daily_return IS NOT NULL GROUP BY 1
"""
LANDED_COUNTS_SQL = """
SELECT day, count(*), count(DISTINCT stock), count(DISTINCT (stock, ts)),
       sum(count(DISTINCT (stock, ts)) FILTER (day = first_day)) OVER (ORDER BY day)::BIGINT
FROM (
    SELECT *, fetched_at::DATE AS day, min(day) OVER (PARTITION BY stock, ts) AS first_day
    FROM price_bars
)
GROUP BY day ORDER BY day
"""


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder) -> str:
    return odd_folder if request.param == "odd" else get_sample_data_dir("sf0.1")


@pytest.mark.parametrize(
    ("query", "exact", "levels", "error"),
    [
        (earnings.approx_pe_bands, DAILY_RATIOS_SQL, (0.1, 0.5, 0.9), 0.01),
        (
            markets.approx_return_tails,
            QUARTERLY_RETURNS_SQL,
            (0.01, 0.05, 0.95, 0.99),
            0.001,
        ),
    ],
    ids=["pe_bands", "return_tails"],
)
def test_quantiles_are_input_values_within_rank_error(
    spark, folder, query, exact, levels, error
):
    groups = {
        key: sorted(values) for key, values in collect_rows(run_sql(exact, folder))
    }
    actual = collect_rows(query(spark, folder))
    assert {row[:2] for row in actual} == {
        (key, len(values)) for key, values in groups.items()
    }
    for key, size, *quantiles in actual:
        for level, quantile in zip(levels, quantiles, strict=True):
            ranks = np.flatnonzero(np.array(groups[key]) == quantile) + 1
            assert np.abs(ranks - level * size).min() <= error * size + 1


def test_distinct_counts_are_within_five_percent(spark, folder):
    actual = sorted(collect_rows(data_quality.approx_landed_counts(spark, folder)))
    for estimated, exact in zip(
        actual, collect_rows(run_sql(LANDED_COUNTS_SQL, folder)), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_sketches_update_incrementally_for_new_and_late_arriving_bars(spark, store):
    def create_bars_df(fetched_at: str, *stocks: str):
        rows = [
            (stock, parse_timestamp("2017-01-03"), parse_timestamp(fetched_at))
            for stock in stocks
        ]
        return frame(
            spark, rows, "stock string, ts timestamp_ntz, fetched_at timestamp_ntz"
        )

    sketch_table = store.table("sketches")
    second_day = parse_date("2017-03-02")
    sketches.update_landing_sketches(
        sketch_table, create_bars_df("2017-03-01", "A", "A", "")
    )
    for _ in range(2):
        sketches.update_landing_sketches(
            sketch_table, create_bars_df("2017-03-02", "A", "B"), delivery=1
        )
    assert sorted(collect_rows(sketches.approx_landed_counts(sketch_table.read()))) == [
        (second_day - dt.timedelta(1), 3, 2, 2, 2),
        (second_day, 2, 2, 2, 3),
    ]
    sketches.update_landing_sketches(
        sketch_table, create_bars_df("2017-03-01", "LATE"), delivery=2
    )
    assert sorted(collect_rows(sketches.approx_landed_counts(sketch_table.read()))) == [
        (second_day - dt.timedelta(1), 4, 3, 3, 3),
        (second_day, 2, 2, 2, 4),
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket, total = F.col("id") % 1000, 400_000
    stock = (
        F.when(bucket < 333, "THIRD").when(bucket < 343, "").when(bucket < 347, "LIGHT")
    )
    df = spark.range(total).select(
        stock.otherwise(F.col("id").cast("string")).alias("stock")
    )
    actual = collect_rows(sketches.approx_frequent_symbols({"feed": df}))
    assert {row[3] for row in actual} == {total}
    assert {row[1]: row[2] / total for row in actual} == pytest.approx(
        {"THIRD": 0.333, "": 0.01}, abs=0.002
    )


def assert_high_pair_recall(pairs_df, stocks: list[str], returns: np.ndarray) -> None:
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    expected = {
        (stocks[a], stocks[b]): cosines[a, b]
        for a, b in np.argwhere(cosines >= 0.9)
        if stocks[a] < stocks[b]
    }
    pairs = collect_rows(pairs_df)
    assert len({pair[:2] for pair in pairs}) == len(pairs) >= 0.95 * len(expected) > 0
    assert all(
        similarity == pytest.approx(expected[a, b]) for a, b, similarity in pairs
    )


def test_finds_pairs_near_similarity_threshold(spark, as_if_large):
    rng = np.random.default_rng(0)
    factors = np.repeat(rng.standard_normal((60, 150)), 3, axis=0)
    returns = 0.01 * (factors + rng.standard_normal(factors.shape) / 3)
    stocks = [f"S{i}" for i in range(len(returns))]
    closes = {
        stock: np.cumprod([10, *(1 + row)]) for stock, row in zip(stocks, returns)
    }
    closes |= {"FROZEN": [5] * 151, "FROZEN2": [5] * 151, "YOUNG": closes["S0"][:100]}
    pairs_df = comovement.approx_correlated_pairs(create_prices_df(spark, closes))
    assert_high_pair_recall(pairs_df, stocks, returns)


def test_finds_share_classes_in_sample_data(spark):
    folder = get_sample_data_dir("sf0.1")
    matrix = build_return_matrix(folder)
    nonzero_returns = matrix[matrix.any(axis=1)]
    pairs_df = markets.approx_correlated_pairs(spark, folder)
    assert_high_pair_recall(
        pairs_df, list(nonzero_returns.index), nonzero_returns.to_numpy()
    )


def test_finds_pairs_in_correlated_cluster_spanning_multiple_tiles(spark, as_if_large):
    rng = np.random.default_rng(1)
    returns = 0.01 * rng.standard_normal((900, 120))
    returns[:300] = returns[0] + returns[:300] / 20
    stocks = [f"S{i}" for i in range(len(returns))]
    closes = {
        stock: np.cumprod([10, *(1 + row)]) for stock, row in zip(stocks, returns)
    }
    pairs_df = comovement.approx_correlated_pairs(create_prices_df(spark, closes))
    assert_high_pair_recall(pairs_df, stocks, returns)


def test_recall_holds_with_lsh_bands_tuned_for_a_billion_stocks(
    spark, monkeypatch, executed_plans
):
    rng = np.random.default_rng(2)
    bases, _ = np.linalg.qr(rng.standard_normal((150, 120, 2)))
    reference = bases[..., 0]
    orthogonal = bases[..., 1]
    returns = 0.1 * np.vstack(
        [reference, 0.901 * reference + np.sqrt(1 - 0.901**2) * orthogonal]
    )
    stocks = [f"S{i}" for i in range(len(returns))]
    closes = {
        stock: np.cumprod([10, *(1 + row)]) for stock, row in zip(stocks, returns)
    }

    wide_banding = comovement.Banding.tuned(10**9, 0.9)
    monkeypatch.setattr(comovement.Banding, "tuned", lambda *_: wide_banding)
    monkeypatch.setattr(comovement, "_STOCKS_PER_BLOCK", 20)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        pairs_df = comovement.approx_correlated_pairs(create_prices_df(spark, closes))
        assert_high_pair_recall(pairs_df, stocks, returns)
    assert wide_banding.bits == 34 and not any(
        "GroupsIn" in plan for plan in executed_plans
    )
