"""Tests for calendars, price series and market metrics, with hand-computed expected results."""

import datetime as dt
import math

from tests.support import (
    FIRST_DAY,
    INF,
    assert_same_rows,
    cleaned,
    parse_date,
    frame,
    parse_timestamp,
    create_prices_df,
    collect_rows,
    staged,
)
from tickerloom import schemas
from tickerloom.analytics import corporate_actions, market, series, trading_days


def date_at_offset(offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(offset)


def test_month_end_is_latest_date_across_all_stocks(spark):
    stock_dates = [
        ("A", "01-04"),
        ("A", "01-31"),
        ("A", "01-31"),
        ("B", "01-28"),
        ("B", "02-01"),
    ]
    bars_df = staged(
        spark,
        schemas.HISTORY,
        [(stock, f"2016-{date}", *[None] * 5) for stock, date in stock_dates],
    )
    assert_same_rows(
        trading_days.month_end_calendar(bars_df),
        [
            (2016, 1, parse_date("2016-01-04"), parse_date("2016-01-31"), 3, 2, 1),
            (2016, 2, parse_date("2016-02-01"), parse_date("2016-02-01"), 1, 1, 0),
        ],
    )


def test_gaps_and_forward_fill_count_trading_days_within_stock_date_range(spark):
    closes = {"M": [1, 1, 1, None, 1, 1, 1, 1], "A": [None, 5, None, None, None, 0, 7]}
    prices_df = create_prices_df(spark, closes)
    assert collect_rows(trading_days.trading_gaps(prices_df)) == [
        ("A", date_at_offset(2), date_at_offset(4), 2)
    ]
    assert_same_rows(
        trading_days.forward_filled_closes(prices_df)
        .filter("stock = 'A'")
        .drop("stock"),
        [
            (date_at_offset(offset), 5, date_at_offset(1), days_stale)
            for days_stale, offset in enumerate([1, 2, 4, 5])
        ]
        + [(date_at_offset(6), 7, date_at_offset(6), 0)],
    )


def test_resampling_handles_weeks_spanning_years_and_skips_invalid_bars(spark):
    bars = [
        ("A", "2015-12-31", 1.0, 9.0, 1.0, 2.0, 10.0),
        ("A", "2016-01-01", 3.0, 4.0, 0.5, 4.0, -1.0),
        ("A", "2016-01-02", 5.0, INF, 5.0, 5.0, 99.0),
    ]
    expected_2015 = (1, 9, 1, 2, 10, 1)
    expected_2016 = (3, 4, 0.5, 4, 0, 1)
    assert_same_rows(
        series.resample_bars(cleaned(spark, schemas.HISTORY, bars)).drop("stock"),
        [
            ("week", parse_date("2015-12-28"), 1, 9, 0.5, 4, 10, 2),
            ("month", parse_date("2015-12-01"), *expected_2015),
            ("quarter", parse_date("2015-10-01"), *expected_2015),
            ("year", parse_date("2015-01-01"), *expected_2015),
            *[
                (period, parse_date("2016-01-01"), *expected_2016)
                for period in ("month", "quarter", "year")
            ],
        ],
    )


def test_rolling_stats_are_null_until_window_is_full(spark):
    rolling_df = series.rolling_price_stats(
        create_prices_df(spark, {"A": [10, None, 0, 20] * 100})
    )
    actual = collect_rows(rolling_df.orderBy("date").drop("stock", "date", "close"))
    # Returns alternate between 1 and -0.5, so each deviates from the mean by 0.75.
    volatility = 0.75 * math.sqrt(20 / 19 * 252)
    expected = {
        0: (None, None, None, None),
        19: (1, None, None, None),
        20: (-0.5, None, None, volatility),
        48: (-0.5, None, None, volatility),
        49: (1, 15, None, volatility),
        198: (-0.5, 15, None, volatility),
        199: (1, 15, 15, volatility),
    }
    for index, row in expected.items():
        assert_same_rows([actual[index]], [row])


def test_max_drawdown_ties_use_first_trough_and_latest_preceding_peak(spark):
    closes = {"TIED": [10, 10, 5, 9, 10, 5], "DOWN": [4, 8, 2, 7], "UP": [1, 1, 2]}
    assert_same_rows(
        series.max_drawdowns(create_prices_df(spark, closes)),
        [
            ("TIED", 0.5, date_at_offset(1), date_at_offset(2), date_at_offset(4)),
            ("DOWN", 0.75, date_at_offset(1), date_at_offset(2), None),
            ("UP", 0, None, None, None),
        ],
    )


def test_trailing_yield_deduplicates_dividends_and_looks_back_364_days(spark):
    daily_rows = [
        ("2015-01-29", None, 1.0),
        ("2015-01-30", None, 9.0),
        ("2015-01-30", None, 2.0),
        ("2016-01-29", 50.0, 0.0),
        ("2016-01-30", 0.0, 0.0),
        ("2016-02-01", 40.0, -1.0),
    ]
    bars = [
        (
            seq,
            "A",
            parse_timestamp(date),
            "UTC",
            *[close] * 5,
            dividend,
            0.0,
            parse_timestamp("2017-03-01"),
        )
        for seq, (date, close, dividend) in enumerate(daily_rows)
    ]
    assert_same_rows(
        corporate_actions.trailing_dividend_yield(
            frame(spark, bars, schemas.PRICE_BARS)
        ),
        [
            ("A", parse_date("2016-01-29"), 50, 1, 2, 0.04),
            ("A", parse_date("2016-02-01"), 40, 0, 0, 0),
        ],
    )


def test_zero_volume_days_add_no_traded_value_or_price_impact(spark):
    daily_rows = [(10.0, 1e5), (20.0, 1e5), (30.0, 0.0), (99.0, -1.0), (15.0, 2e5)]
    bars = [
        ("A", str(date_at_offset(offset)), *[close] * 4, volume)
        for offset, (close, volume) in enumerate(daily_rows)
    ]
    liquidity_df = series.monthly_liquidity(cleaned(spark, schemas.HISTORY, bars))
    assert_same_rows(liquidity_df, [("A", FIRST_DAY, 4, 1, 6e6, (1 / 2 + 0.5 / 3) / 2)])


def test_top_movers_break_ties_by_symbol_and_skip_long_halts(spark):
    closes = {"a": [1, 2], "B": [2, 4], "SMALL": [4, 5], "FLAT": [1, 1], "DOWN": [4, 1]}
    closes |= {"WEEK": [1, *[None] * 6, 3], "HALTED": [1, *[None] * 7, 3]}
    assert_same_rows(
        market.top_daily_movers(create_prices_df(spark, closes), places=2),
        [
            (date_at_offset(1), "gain", 1, "B", 4, 1),
            (date_at_offset(1), "gain", 2, "a", 2, 1),
            (date_at_offset(1), "loss", 1, "DOWN", 1, -0.75),
            (date_at_offset(7), "gain", 1, "WEEK", 3, 2),
        ],
    )


def test_equal_weight_index_compounds_mean_return_excluding_outliers(spark):
    closes = {"A": [8, 12, 6], "B": [10, 10, 16], "C": [4, None, 5]}
    assert_same_rows(
        market.equal_weight_index(create_prices_df(spark, closes)),
        [
            (date_at_offset(1), 2, 1, 0, 0.25, 125),
            (date_at_offset(2), 2, 1, 1, -0.125, 109.375),
        ],
    )


def test_beta_is_regression_slope_against_market_including_the_stock(spark):
    # Market returns are 0.1, then -0.1. YOUNG's only return equals that day's market return.
    closes = {
        "A": [100, 140, 98],
        "B": [100, 90, 90],
        "FLAT": [5, 5, 5],
        "YOUNG": [10, 11],
    }
    assert_same_rows(
        market.stock_betas(create_prices_df(spark, closes), min_days=2).drop(
            "year", "n_days"
        ),
        [("A", 3.5, 0.05, 1), ("B", -0.5, -0.05, -1), ("FLAT", 0, 0, None)],
    )


def test_size_buckets_include_lower_bound_and_weight_pe_by_earnings(spark):
    snapshots = [
        ("1,000M USD", 10.0),
        ("2B USD", 40.0),
        ("0.01T USD", None),
        ("9B EUR", 1.0),
    ]
    rows = [
        (f"S{i}", "2017-02-28", cap, pe, "0") for i, (cap, pe) in enumerate(snapshots)
    ]
    assert_same_rows(
        market.market_pe_by_size(cleaned(spark, schemas.QUOTES, rows)).drop("date"),
        [
            ("small", 1, 1e9, 1, 10, 10),
            ("mid", 1, 2e9, 1, 40, 40),
            ("large", 1, 1e10, 0, None, None),
            ("all", 3, 13e9, 2, 20, 25),
        ],
    )
