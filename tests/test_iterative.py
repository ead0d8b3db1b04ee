"""Compare iterative and recursive analyses with reference implementations on the same rows."""

import itertools
import random
import statistics

import pytest

from tests.odd_tables import write_tables
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_same_rows,
    cleaned,
    create_prices_df,
    collect_rows,
    session_settings,
)
from tickerloom import schemas
from tickerloom.analytics import aliases, market, multiples, series
from tickerloom.queries import data_quality


def test_ema_matches_recurrence_across_arrow_batches(spark):
    rng = random.Random(0)
    closes = {
        f"S{length}": [rng.uniform(1, 99) for _ in range(length)]
        for length in (1, 7, 90)
    }
    closes["ODD"] = [NAN, 5.0, None, 0.0, -1.0, INF, 5.0, 1e9, 5.0]

    def compute_ema(values: list[float], span: int) -> list[float]:
        alpha = 2 / (span + 1)
        return list(
            itertools.accumulate(values, lambda acc, x: acc + alpha * (x - acc))
        )

    expected = []
    for stock in sorted(closes):
        valid_closes = [close for close in closes[stock] if close and 0 < close < INF]
        fast_ema, slow_ema = compute_ema(valid_closes, 12), compute_ema(
            valid_closes, 26
        )
        macd = [fast - slow for fast, slow in zip(fast_ema, slow_ema)]
        expected += [
            (stock, *row) for row in zip(fast_ema, slow_ema, macd, compute_ema(macd, 9))
        ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        actual = collect_rows(series.exponential_trend(create_prices_df(spark, closes)))
    assert [(row[0], *row[2:]) for row in sorted(actual)] == list(
        map(pytest.approx, expected)
    )


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    rng = random.Random(0)
    pe_by_year = {
        2014: [rng.paretovariate(1) for _ in range(200)],
        2015: [0.1] * 30 + [500.0],
        2016: [12.0],
    }
    pe_rows = [
        (f"S{i}", f"{year}-12-31", pe)
        for year in pe_by_year
        for i, pe in enumerate(pe_by_year[year])
    ]
    price_rows = [
        (*key, *[pe] * 5) for *key, pe in [*pe_rows, ("LOSS", "2016-12-31", 9.0)]
    ]
    yearly_rows = [
        (*key, None, None, -1.0 if "LOSS" in key else 1.0)
        for *key, _, _, _, _, _ in price_rows
    ]

    expected = []
    for year, values in pe_by_year.items():
        retained = values
        for n_passes in itertools.count():
            mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
            if inliers == retained:
                break
            retained = inliers
        expected.append((year, len(values), len(retained), n_passes, mean, stddev))
    assert expected[0][3] > 3
    tables = cleaned(spark, schemas.HISTORY, price_rows), cleaned(
        spark, schemas.YEARLY_INCOME, yearly_rows
    )
    assert_same_rows(multiples.clipped_market_pe(*tables), expected)


def test_capping_redistributes_excess_until_all_weights_are_within_limit(spark):
    market_caps_by_date = {
        "2017-02-01": [3**power for power in range(25)] + [1] * 175,
        "2017-02-02": [10**12, 10**12] + [7] * 38,
        "2017-02-03": [10**9, 1, 1],
        "2017-02-04": [49],
    }
    quote_rows = [
        ("OTHER", "2017-02-01", "9T JPY", None, "0"),
        ("NONE", "2017-02-05", "0", None, "0"),
    ]
    expected = []
    for date, market_caps in market_caps_by_date.items():
        max_weight, capped_indices = min(10 / len(market_caps), 1), set()
        while True:
            uncapped_total = sum(
                cap for i, cap in enumerate(market_caps) if i not in capped_indices
            )
            remaining_weight = 1 - max_weight * len(capped_indices)
            weights = [
                (
                    max_weight
                    if i in capped_indices
                    else remaining_weight * cap / uncapped_total
                )
                for i, cap in enumerate(market_caps)
            ]
            if max(weights) <= max_weight:
                break
            capped_indices |= {
                i for i, weight in enumerate(weights) if weight > max_weight
            }
        quote_rows += [
            (f"S{i}", date, f"{cap:,} USD", None, "0")
            for i, cap in enumerate(market_caps)
        ]
        expected += [
            (date, f"S{i}", market_caps[i], weight) for i, weight in enumerate(weights)
        ]
    actual = collect_rows(
        market.capped_index_weights(cleaned(spark, schemas.QUOTES, quote_rows))
    )
    for (date, stock, cap, weight), expected_row in zip(
        sorted(actual), sorted(expected), strict=True
    ):
        assert (
            str(date),
            stock,
            cap,
            pytest.approx(weight, rel=1e-9, abs=0),
        ) == expected_row


def test_implied_growth_reproduces_input_pe_ratio(spark):
    valid_ratios = [
        1e-300,
        1e-9,
        *[1.3**power for power in range(-30, 60)],
        25.0,
        1e100,
        1e307,
    ]
    input_ratios = [*valid_ratios, 0.0, -5.0, NAN, INF, None]
    quote_rows = [
        (f"S{i}", "2017-02-01", "0", ratio, "0") for i, ratio in enumerate(input_ratios)
    ]
    growth_df = multiples.implied_eps_growth(cleaned(spark, schemas.QUOTES, quote_rows))
    growth_by_ratio = dict(collect_rows(growth_df.select("pe_ratio", "growth_factor")))
    assert sorted(growth_by_ratio) == sorted(valid_ratios) and growth_by_ratio[
        25.0
    ] == pytest.approx(1.09, rel=1e-14)
    for ratio, growth_factor in growth_by_ratio.items():
        discounted_growth = growth_factor / 1.09
        present_value = (
            sum(discounted_growth**year for year in range(1, 11))
            + 15 * discounted_growth**10
        )
        assert present_value == pytest.approx(ratio, rel=1e-12, abs=0)


def test_symbol_groups_are_transitive_and_require_ten_shared_days(spark):
    history = [100 + day for day in range(60)]

    def slice_history(start: int, end: int) -> list:
        return [None] * start + history[start:end]

    closes = {
        "Z": slice_history(0, 20),
        "A": slice_history(10, 30),
        "M": slice_history(20, 40),
        "NINE": slice_history(31, 60),
    }
    closes |= {f"COPY{i:03}": [7.0] * 12 for i in range(300)}
    expected = [(stock, "A", 3, "M") for stock in "ZAM"]
    expected += [
        (stock, "COPY000", 300, "COPY000") for stock in closes if "COPY" in stock
    ]
    assert_same_rows(
        aliases.group_renamed_symbols(create_prices_df(spark, closes)), expected
    )


def test_symbol_groups_are_exact_when_unrelated_stocks_share_many_bars(spark, tmp_path):
    rng = random.Random(0)
    closes = {f"S{i}": [rng.randint(1, 7) for _ in range(30)] for i in range(40)}
    price_rows = collect_rows(create_prices_df(spark, closes).drop("formatted_date"))
    data_dir = write_tables(tmp_path, {schemas.HISTORY: price_rows})
    groups_df = data_quality.renamed_symbol_groups(spark, data_dir)
    assert (
        1 < groups_df.select("group_stock").distinct().count() < groups_df.count() < 40
    )
    assert_matches_sql(groups_df, data_quality.RENAMED_SYMBOL_GROUPS_SQL, data_dir)
