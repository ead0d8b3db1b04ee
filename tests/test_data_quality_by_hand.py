"""Data quality tests for landed and staged data, with hand-computed expected results."""

import datetime as dt

from tests.odd_tables import write_tables
from tests.support import (
    FIRST_DAY,
    INF,
    NAN,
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
from tickerloom.analytics import dashboard, quality
from tickerloom.operators import cleaning
from tickerloom.queries import data_quality, steps

NOON = parse_timestamp("2017-03-01 12:00")
DATE = parse_date("2016-12-31")


def make_bar(
    seq: int, stock: str, ts: str = "2016-12-31", zone: str | None = "UTC"
) -> tuple:
    return (seq, stock, parse_timestamp(ts), zone, *[2.0] * 5, 0.0, 0.0, NOON)


def test_feed_status_is_ok_with_data_and_error_only_without_data(spark, tmp_path):
    tables = {
        schemas.WATCHLIST: list(enumerate(["A", "A", "a", None])),
        schemas.PRICE_BARS: [
            make_bar(1, "A"),
            make_bar(1, "A"),
            make_bar(2, "A", zone=None),
            make_bar(3, "OTHER"),
        ],
        schemas.INCOME_FACTS: [(1, "A", "yearly", DATE, "Anything", None, NOON)],
        schemas.FETCH_ERRORS: [
            *[(1, "A", "prices", "slow", NOON)] * 2,
            (2, "a", "yearly", "tied", NOON),
            (3, "a", "yearly", None, NOON),
            (4, "a", "yearly", "older", parse_timestamp("2017-03-01")),
            (5, "a", "quote", "another feed", NOON),
        ],
    }
    assert_same_rows(
        data_quality.symbol_coverage(spark, write_tables(tmp_path, tables)),
        [
            ("A", "prices", 2, 1, "ok", "slow"),
            ("A", "yearly", 1, 0, "ok", None),
            ("A", "quarterly", 0, 0, "empty", None),
            ("a", "prices", 0, 0, "empty", None),
            ("a", "yearly", 0, 3, "error", None),
            ("a", "quarterly", 0, 0, "empty", None),
        ],
    )


def test_unions_keep_duplicates_and_fill_missing_columns_with_null(spark, tmp_path):
    tables = {
        schemas.HISTORY: [
            (row_id, DATE, 1.0, 1.0, 1.0, 1.0, NAN, "A") for row_id in (1, 2)
        ],
        schemas.PRICE_BARS: [
            make_bar(1, "A", "2016-12-30 15:00", "Asia/Tokyo"),
            make_bar(2, "A", "2013-12-31"),
        ],
        schemas.QUARTERLY_INCOME: [(7, DATE, 1.0, NAN, 3.0, "A")],
        schemas.INCOME_FACTS: [(1, "A", "yearly", DATE, "Net Income", 4.0, NOON)],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_same_rows(
        steps.union_prices(spark, data_dir),
        [("staged", "A", DATE, 1, 1, 1, 1, None)] * 2
        + [("landed", "A", DATE, 2, 2, 2, 2, 2)],
    )
    assert_same_rows(
        steps.union_statements(spark, data_dir).select(
            "freq", "id", *schemas.METRICS, "net_income"
        ),
        [("quarterly", 7, 1, None, 3, None), ("yearly", None, None, None, None, 4)],
    )


def test_watchlist_check_returns_one_row_per_problem(spark):
    watchlist_rows = enumerate(
        ["AA", "AA", "\xa0aa\t", None, " \xa0", "0123456789", "0123456789X"]
    )
    bars_df = frame(
        spark, [make_bar(1, "AA"), make_bar(2, "0123456789")], schemas.PRICE_BARS
    )
    problems_df = quality.find_watchlist_problems(
        frame(spark, watchlist_rows, schemas.WATCHLIST), bars_df
    )
    assert_same_rows(
        problems_df.drop("stock_symbol"),
        [
            (1, "repeated", None),
            (2, "unknown", "AA"),
            (3, "blank", None),
            (4, "blank", None),
            (6, "too_long", None),
            (6, "unknown", None),
        ],
    )


def test_duplicates_are_compared_with_first_non_empty_row(spark):
    metrics = [(None, NAN, None), (1.0, None, 2.0), (1.0, NAN, 2.0), (1.0, 0.0, 2.0)]
    rows = [("A", str(DATE), *values) for values in metrics] + [
        ("a", str(DATE), 1.0, 1.0, 1.0)
    ]
    duplicates_df = cleaning.find_removed_duplicates(
        {"years": staged(spark, schemas.YEARLY_INCOME, rows)}
    )
    assert_same_rows(
        duplicates_df,
        [("years", 2, "A", DATE, 2, 1, False), ("years", 3, "A", DATE, 3, 1, True)],
    )


def test_profile_counts_special_values_and_uses_finite_min_max(spark):
    rows = [(value,) for value in (None, NAN, INF, -INF, 0.0, -0.0, -2.0, -2.0, 5.0)]
    tables = {
        "full": frame(spark, rows, "x double"),
        "empty": frame(spark, [], "x double"),
    }
    assert_same_rows(
        quality.profile_columns(tables),
        [
            ("full", "x", 9, 1, 3, 2, 2, 3, -2, 5),
            ("empty", "x", 0, 0, 0, 0, 0, 0, None, None),
        ],
    )


def test_price_rules_report_all_violations_for_available_values(spark):
    cases = {
        "SOUND": ((1.0, 2.0, 1.0, 2.0, 0.0), None),
        "FLIPPED": ((9.0, 1.0, 2.0, 9.0, 1.0), ["high_below_low"]),
        "OUTSIDE": ((0.0, 2.0, 1.0, 1.0, 1.0), ["non_positive_price", "outside_range"]),
        "MISSING": ((INF, 2.0, 1.0, None, -1.0), ["missing_price", "bad_volume"]),
    }
    rows = [(stock, str(DATE), *ohlcv) for stock, (ohlcv, _) in cases.items()]
    result = quality.check_price_rules(cleaned(spark, schemas.HISTORY, rows))
    violations = dict(collect_rows(result.rejected.select("stock", "rules")))
    assert violations == {stock: rules for stock, (_, rules) in cases.items() if rules}


def test_spike_differs_from_median_of_four_neighbors_by_more_than_3x(spark):
    closes = {
        "UP": [8, 9, 31, 11, 12],
        "EDGE": [8, 9, 30, 11, 12],
        "DOWN": [2, 0, 10, 10, 10, 10],
        "FEW": [10, 10, 99, 10],
    }
    assert_same_rows(
        quality.detect_price_spikes(create_prices_df(spark, closes)),
        [
            ("UP", FIRST_DAY + dt.timedelta(2), 31, 10, 3.1),
            ("DOWN", FIRST_DAY, 2, 10, 0.2),
        ],
    )


def test_stale_run_requires_three_identical_snapshots_regardless_of_date_gaps(spark):
    market_cap_by_day = {
        1: "1B",
        2: "1B",
        9: "1B",
        10: "1B ",
        11: "1B ",
        12: None,
        13: None,
        14: None,
    }
    rows = [
        ("A", f"2017-02-{day:02}", cap, NAN if day % 2 else None, "0")
        for day, cap in market_cap_by_day.items()
    ]
    assert_same_rows(
        quality.find_stale_quote_runs(cleaned(spark, schemas.QUOTES, rows)),
        [
            (
                "A",
                parse_date("2017-02-01"),
                parse_date("2017-02-09"),
                3,
                "1B",
                None,
                "0",
                False,
            ),
            (
                "A",
                parse_date("2017-02-12"),
                parse_date("2017-02-14"),
                3,
                None,
                None,
                "0",
                True,
            ),
        ],
    )


def test_each_dashboard_panel_uses_single_latest_row(spark):
    previous_date = "2016-12-30"
    latest_date = str(DATE)
    dashboard_df = dashboard.build_stock_dashboard(
        frame(
            spark, [(5, "A"), (3, "A"), (4, "NO DATA"), (6, None)], schemas.WATCHLIST
        ),
        cleaned(
            spark,
            schemas.HISTORY,
            [("A", previous_date, *[7.0] * 5), ("A", latest_date, *[0.0] * 5)],
        ),
        cleaned(
            spark,
            schemas.YEARLY_INCOME,
            [("A", previous_date, 1, 2, 3), ("A", latest_date, 4, 5, None)],
        ),
        cleaned(
            spark, schemas.QUARTERLY_INCOME, [("A", latest_date, None, None, None)]
        ),
        cleaned(spark, schemas.QUOTES, [("A", latest_date, "1B", None, "0")]),
    )
    expected_panels = (
        parse_date(previous_date),
        7,
        DATE,
        5,
        None,
        None,
        None,
        None,
        DATE,
        "1B",
        None,
        "0",
    )
    assert_same_rows(
        dashboard_df, [("A", 3, *expected_panels), ("NO DATA", 4, *[None] * 12)]
    )
