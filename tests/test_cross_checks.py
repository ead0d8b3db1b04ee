"""Tests for fetch plans and consistency checks across feeds and runs."""

from tests.support import (
    assert_same_rows,
    cleaned,
    parse_date,
    frame,
    parse_timestamp,
    create_prices_df,
    collect_rows,
)
from tickerloom import schemas
from tickerloom.analytics import cross_checks, fetching, series, trading_days
from tickerloom.operators.valuation import price_statements


def test_feed_is_due_after_next_period_ends(spark):
    latest_dates = {"FRESH": "2017-03-31", "BEHIND": "2017-03-30", "GONE": "2016-10-01"}
    rows = [(stock, parse_date(date)) for stock, date in latest_dates.items()]
    stored_tables = {"prices": frame(spark, rows, "stock string, date date")}
    symbols = [*latest_dates, "NEW", "NEW", None, "MUCH-TOO-LONG"]
    watchlist_df = frame(spark, enumerate(symbols), schemas.WATCHLIST)
    assert_same_rows(
        fetching.build_fetch_plan(
            watchlist_df, stored_tables, parse_date("2017-04-01")
        ).drop("feed", "stored_until"),
        [
            ("FRESH", "current", None),
            ("BEHIND", "due", parse_date("2017-03-31")),
            ("GONE", "dormant", parse_date("2016-10-02")),
            ("NEW", "new", parse_date("2014-01-01")),
        ],
    )


def test_statement_fetch_for_new_symbol_has_no_start_date(spark):
    stored_df = frame(
        spark, [("OLD", parse_date("2012-12-31"))], "stock string, date date"
    )
    watchlist_df = frame(spark, enumerate(["OLD", "NEW"]), schemas.WATCHLIST)
    plan_df = fetching.build_fetch_plan(
        watchlist_df,
        {"yearly": stored_df, "quarterly": stored_df},
        parse_date("2014-04-01"),
    )
    assert_same_rows(
        plan_df.drop("stored_until"),
        [
            ("OLD", "yearly", "due", parse_date("2013-01-01")),
            ("OLD", "quarterly", "dormant", parse_date("2013-01-01")),
            ("NEW", "yearly", "new", None),
            ("NEW", "quarterly", "new", None),
        ],
    )


def test_fetch_is_late_only_if_newer_fetch_arrived_before_its_first_row(spark):
    arrivals = [
        ("A", "10:00"),
        ("B", "10:05"),
        ("A", "10:00"),
        ("C", "10:01"),
        ("D", "10:05"),
    ]
    rows = [
        (seq, stock, parse_timestamp(f"2017-03-01 {fetch_time}"))
        for seq, (stock, fetch_time) in enumerate(arrivals)
    ]
    landed_df = frame(spark, rows, "seq long, stock string, fetched_at timestamp_ntz")
    expected = [("bars", parse_date("2017-03-01"), 4, 1, 240)]
    assert (
        collect_rows(fetching.summarize_late_fetches({"bars": landed_df})) == expected
    )


def test_flags_holiday_on_last_trading_day_of_month(spark):
    trading_dates_by_zone = {
        "UTC": ["2016-12-28", "2016-12-29", "2016-12-30", "2017-01-03"],
        "Asia/Tokyo": ["2016-12-29", "2017-01-02"],
    }
    rows = [
        (parse_timestamp(date), zone)
        for zone, dates in trading_dates_by_zone.items()
        for date in dates
    ]
    assert_same_rows(
        trading_days.exchange_holidays(
            frame(spark, rows, "ts timestamp_ntz, exchange_tz string")
        ),
        [
            ("UTC", parse_date("2017-01-02"), False),
            ("Asia/Tokyo", parse_date("2016-12-30"), True),
        ],
    )


def test_bad_market_cap_and_bad_tick_produce_share_count_outliers(spark):
    market_caps = ["10M USD", "20M USD", "20B USD", "20M USD", "0", "30M USD"]
    snapshots = [
        ("A", f"2015-01-0{i + 1}", cap, None, None) for i, cap in enumerate(market_caps)
    ]
    prices_df = create_prices_df(spark, {"A": [10, 20, 20, 2000, 30]})
    share_counts_df = cross_checks.implied_share_counts(
        cleaned(spark, schemas.QUOTES, snapshots), prices_df
    )
    assert_same_rows(
        share_counts_df.select("shares", "is_outlier"),
        [(1e9, True), (1e4, True), *[(1e6, False)] * 3],
    )


def test_pe_report_diff_classifies_each_change(spark):
    def build_pe_report(price_eps_by_stock: dict[str, tuple]):
        prices_df = create_prices_df(
            spark, {stock: [price] for stock, (price, _) in price_eps_by_stock.items()}
        )
        yearly_rows = [
            (stock, "2015-01-31", 1.0, 1.0, eps)
            for stock, (_, eps) in price_eps_by_stock.items()
        ]
        return price_statements(
            prices_df, cleaned(spark, schemas.YEARLY_INCOME, yearly_rows)
        )

    old = dict.fromkeys(["price", "earnings", "both", "dropped"], (10, 1.0))
    new = {
        "price": (20, 1.0),
        "earnings": (10, None),
        "both": (20, 2.0),
        "added": (10, 1.0),
    }
    unchanged = {"same": (10, None)}
    changes_df = cross_checks.diff_pe_reports(
        build_pe_report(old | unchanged), build_pe_report(new | unchanged)
    )
    assert_same_rows(
        changes_df.select("stock", "change"), [(name, name) for name in old | new]
    )


def test_high_low_lookback_is_exactly_52_weeks_for_any_start_date(spark):
    base_closes = [9, 8, *[5] * 362, 8.5, 8.7, 8.7]
    closes = {f"S{offset}": [None] * offset + base_closes for offset in range(28)}
    extremes_df = series.year_highs_and_lows(create_prices_df(spark, closes))
    assert_same_rows(
        extremes_df.select("stock", "kind", "close", "previous_extreme"),
        [(stock, "high", 8.7, 8.5) for stock in closes],
    )
