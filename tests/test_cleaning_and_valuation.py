"""Tests for ingestion, cleaning and valuation on inputs small enough to verify by hand."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    NAN,
    assert_same_rows,
    cleaned,
    parse_date,
    frame,
    parse_timestamp,
    get_query_plan,
    collect_rows,
    get_sample_data_dir,
    staged,
)
from tickerloom import schemas
from tickerloom.analytics.cross_checks import find_unpriced_statements
from tickerloom.operators import cleaning, dedupe, ingest, valuation
from tickerloom.sources.inputs import MarketData

PRICES = [
    ("AAA", "2023-12-28", 9.0, 11.0, 9.0, 10.0, 100.0),
    ("AAA", "2023-12-29", 10.0, 12.0, 8.0, 11.0, 100.0),
    ("AAA", "2023-12-29", 90.0, 99.0, 89.0, 95.0, 100.0),
    ("BBB", "2023-12-28", 20.0, 22.0, 18.0, 21.0, 100.0),
    ("CCC", "2023-12-29", 30.0, 33.0, 27.0, 31.0, 100.0),
    ("DDD", "2024-01-31", 40.0, 44.0, 36.0, 41.0, 100.0),
    ("EEE", "2023-12-29", 5.0, 6.0, 4.0, 5.0, 100.0),
]
STATEMENTS = [
    ("AAA", "2023-12-31", None, None, None),
    ("AAA", "2023-12-31", 5.0, 10.0, 2.0),
    ("AAA", "2023-12-31", 5.0, 10.0, 9.0),
    ("BBB", "2023-12-31", 5.0, 10.0, 4.0),
    ("CCC", "2023-12-31", 5.0, 10.0, 0.0),
    ("DDD", "2024-01-28", 5.0, 10.0, -4.0),
    ("DDD", "2024-01-31", 5.0, 10.0, 8.0),
    ("EEE", "2023-12-31", None, 10.0, None),
    ("EEE", "2022-12-31", NAN, NAN, NAN),
    ("AAA", "2021-12-31", 5.0, 10.0, 1.0),
]
RATIOS = [
    ("AAA", 12, 8, 10, 2, 5, parse_date("2023-12-29")),
    ("CCC", 33, 27, 30, 0, None, parse_date("2023-12-29")),
    ("DDD", 44, 36, 40, -4, -10, parse_date("2024-01-31")),
    ("DDD", 44, 36, 40, 8, 5, parse_date("2024-01-31")),
    ("EEE", 6, 4, 5, None, None, parse_date("2023-12-29")),
]
FETCHED_AT = parse_timestamp("2017-03-01 12:00")


@pytest.fixture
def tables(spark):
    prices_df = cleaned(spark, schemas.HISTORY, PRICES)
    return prices_df, cleaned(spark, schemas.YEARLY_INCOME, STATEMENTS)


def make_bar(seq: int, stock: str, ts: str, zone: str | None) -> tuple:
    return (
        seq,
        stock,
        parse_timestamp(ts),
        zone,
        *[float(seq)] * 5,
        0.0,
        0.0,
        FETCHED_AT,
    )


def test_empty_statements_are_dropped_before_deduplication(tables):
    prices_df, yearly_df = tables
    assert {row.id for row in prices_df.collect()} == {0, 1, 3, 4, 5, 6}
    assert {row.id for row in yearly_df.collect()} == {1, 3, 4, 5, 6, 7, 9}


def test_pe_ratios_use_market_wide_last_trading_day(tables):
    assert_same_rows(valuation.pe_ratios(*tables), RATIOS)


def test_per_stock_last_trading_day_prices_otherwise_unmatched_statement(tables):
    additional_row = ("BBB", 22, 18, 20, 4, 5, parse_date("2023-12-28"))
    assert_same_rows(
        valuation.pe_ratios(*tables, per_stock=True), [*RATIOS, additional_row]
    )


def test_reports_reason_for_every_statement_without_pe_ratio(tables):
    assert_same_rows(
        find_unpriced_statements(*tables).select("stock", "reason"),
        [
            ("AAA", "month_not_traded"),
            ("BBB", "no_bar_on_last_day"),
            ("CCC", "zero_eps"),
            ("EEE", "null_eps"),
        ],
    )


METRIC_VALUE_STRATEGY = st.sampled_from([None, NAN, 0.0, 1.5])
STATEMENT_STRATEGY = st.tuples(
    st.sampled_from(["A", "a", "A "]),
    st.sampled_from(["2015-12-31", "2016-12-31"]),
    *[METRIC_VALUE_STRATEGY] * 3
)


@settings(max_examples=8)
@given(st.lists(STATEMENT_STRATEGY, min_size=5, max_size=30), st.integers(1, 5))
def test_cleaning_keeps_first_non_empty_row_and_is_idempotent(
    spark, rows, n_partitions
):
    first_non_empty = {}
    for row_id, (stock, date, *values) in enumerate(rows):
        if {0.0, 1.5} & set(values):
            first_non_empty.setdefault((stock, date), (row_id,))
    cleaned_df = cleaning.clean_table(
        staged(spark, schemas.YEARLY_INCOME, rows).repartition(n_partitions)
    )
    assert_same_rows(cleaned_df.select("id"), first_non_empty.values())
    assert_same_rows(cleaning.clean_table(cleaned_df), collect_rows(cleaned_df))


def test_excluding_ranked_duplicates_matches_keep_first(spark):
    prices_df = staged(spark, schemas.HISTORY, PRICES * 3)
    duplicates_df = dedupe.rank_duplicates(prices_df).filter("row_num > 1")
    assert_same_rows(
        dedupe.exclude_ids(prices_df, duplicates_df),
        collect_rows(dedupe.keep_first(prices_df)),
    )


def test_exchange_time_conversion_matches_zoneinfo(spark):
    zones = (
        "America/New_York",
        "Asia/Kolkata",
        "Australia/Sydney",
        "America/Sao_Paulo",
        "UTC",
    )
    start_dates = ("1965-06-30", "2016-03-12", "2016-10-01", "2016-11-05")
    timestamps = [
        parse_timestamp(start) + dt.timedelta(minutes=30 * step, microseconds=micros)
        for start in start_dates
        for step in range(120)
        for micros in (0, -1)
    ]
    local_times = {
        (ts, zone): ts.replace(tzinfo=dt.UTC)
        .astimezone(ZoneInfo(zone))
        .replace(tzinfo=None)
        for ts in timestamps
        for zone in zones
    }
    assert_same_rows(
        ingest.to_exchange_time(
            frame(spark, local_times, "ts timestamp_ntz, exchange_tz string")
        ),
        [(*key, local_ts, local_ts.date()) for key, local_ts in local_times.items()],
    )


def test_bar_ids_are_ordered_by_watchlist_entry_then_local_date(spark):
    bars = [
        make_bar(1, "NY", "2014-01-03 05:00", "America/New_York"),
        make_bar(2, "NY", "2014-01-02 05:00", "America/New_York"),
        make_bar(3, "NY", "2014-01-01 04:59", "America/New_York"),
        make_bar(4, "JP", "2013-12-31 15:00", "Asia/Tokyo"),
        make_bar(5, "JP", "2014-01-05 15:00", None),
        make_bar(6, "UNLISTED", "2014-01-05 15:00", "Mars/Olympus"),
    ]
    bars_df = frame(spark, bars, schemas.PRICE_BARS)
    watchlist_df = frame(
        spark, enumerate(["JP", "ny", None, "NY", "JP"]), schemas.WATCHLIST
    )
    assert_same_rows(
        ingest.ingest_prices(bars_df, watchlist_df).select("id", "stock", "date"),
        [
            (0, "JP", parse_date("2014-01-01")),
            (1, "NY", parse_date("2014-01-02")),
            (2, "NY", parse_date("2014-01-03")),
            (3, "JP", parse_date("2014-01-01")),
        ],
    )
    assert_same_rows(
        ingest.validate_prices(bars_df, watchlist_df).rejected.select("seq"), [(5,)]
    )


def test_keeps_latest_fetched_fact_even_if_empty_or_landed_first(spark):
    later = FETCHED_AT + dt.timedelta(hours=1)
    rows = [
        (1, "A", "yearly", parse_date("2016-12-31"), "Diluted EPS", 2.0, later),
        (2, "A", "yearly", parse_date("2016-12-31"), "Diluted EPS", 1.0, FETCHED_AT),
        (3, "A", "yearly", parse_date("2016-12-31"), "Total Revenue", 9.0, FETCHED_AT),
        (4, "A", "yearly", parse_date("2016-12-31"), "Total Revenue", NAN, FETCHED_AT),
        (5, "A", "yearly", parse_date("2015-12-31"), "diluted eps", 3.0, FETCHED_AT),
    ]
    facts_df = frame(spark, rows, schemas.INCOME_FACTS)
    assert_same_rows(
        ingest.ingest_income(
            facts_df, frame(spark, [(0, "A")], schemas.WATCHLIST), "yearly"
        ),
        [
            (0, parse_date("2016-12-31"), None, None, 2.0, "A"),
            (1, parse_date("2015-12-31"), None, None, None, "A"),
        ],
    )


def test_scans_use_date_predicate_pushdown_and_column_pruning(spark):
    data = MarketData(spark, get_sample_data_dir("sf0.001"))
    ratios_plan = get_query_plan(valuation.positive_pe_ratios(data.prices, data.yearly))
    assert "In(date, [2014-01-31," in ratios_plan
    assert (
        "struct<id:bigint,date:date,high:double,low:double,stock:string>" in ratios_plan
    )
    bars_plan = get_query_plan(
        ingest.filter_date_range(
            data.bars, parse_date("2016-10-01"), parse_date("2017-01-01")
        )
    )
    assert (
        "GreaterThanOrEqual(ts,2016-09-30" in bars_plan
        and "LessThan(ts,2017-01-02" in bars_plan
    )


def test_heavily_duplicated_watchlist_symbol_gets_bars_for_every_entry(spark):
    landed_rows = [
        (
            seq,
            stock,
            parse_timestamp(date),
            "UTC",
            *[1.0] * 7,
            parse_timestamp("2017-03-01"),
        )
        for seq, (stock, date) in enumerate([("A", "2016-01-04"), ("A", "2015-01-05")])
    ]
    watchlist_df = frame(spark, enumerate(["A"] * 300), schemas.WATCHLIST)
    ingested_df = ingest.ingest_prices(
        frame(spark, landed_rows, schemas.PRICE_BARS), watchlist_df
    )
    expected_dates = [parse_date("2015-01-05"), parse_date("2016-01-04")] * 300
    assert_same_rows(ingested_df.select("id", "date"), list(enumerate(expected_dates)))
