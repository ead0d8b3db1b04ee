"""Tests for reports from an incrementally updated store, the database and merged exports."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.odd_tables import make_quote_page, make_quote_url, write_tables
from tests.support import (
    assert_same_rows,
    parse_date,
    frame,
    parse_timestamp,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)
from tickerloom import cli, schemas
from tickerloom.plans.refresh import RefreshSettings, full_refresh
from tickerloom.plans.update import incremental_refresh
from tickerloom.queries import daily_run, upkeep
from tickerloom.queries import shared_sql as sql
from tickerloom.sources.database import Database
from tickerloom.sources.inputs import MarketData

FETCHED = parse_timestamp("2017-03-31 22:00")
TOO_LONG = "MUCH-TOO-LONG"
YEAR_END = parse_date("2016-12-30")
STOCKS = ("AAA", "GONE", TOO_LONG)

# Every stock has a 2-for-1 split on the first landed date. GONE is no longer on the watchlist.
MARKET = {
    schemas.WATCHLIST: [(0, "AAA"), (1, TOO_LONG)],
    schemas.HISTORY: [
        (row_id, YEAR_END, *[20.0] * 5, stock) for row_id, stock in enumerate(STOCKS)
    ],
    schemas.YEARLY_INCOME: [(0, parse_date("2016-12-31"), None, None, 4.0, "AAA")],
    schemas.QUOTES: [
        (row_id, YEAR_END, "0", 5.0, "0", stock)
        for row_id, stock in enumerate(STOCKS[:2])
    ],
    schemas.PRICE_BARS: [
        (
            seq,
            stock,
            parse_timestamp("2017-01-03"),
            "UTC",
            *[11.0] * 5,
            0.0,
            2.0,
            FETCHED,
        )
        for seq, stock in enumerate(STOCKS)
    ],
    schemas.INCOME_FACTS: [
        (0, "AAA", "yearly", parse_date("2016-12-31"), "Diluted EPS", 2.5, FETCHED)
    ],
    schemas.QUOTE_PAGES: [(0, make_quote_url("AAA"), 200, make_quote_page(), FETCHED)],
}
CLOSES = [("AAA", 10), ("AAA", 11), (TOO_LONG, 10)]


@pytest.fixture
def inputs(spark, tmp_path) -> MarketData:
    return MarketData(spark, write_tables(tmp_path / "data", MARKET))


def read_reported_closes(store) -> list[tuple]:
    report_df = daily_run.report_price_history(store.spark, store.root.uri)
    return sorted(collect_rows(report_df.select("stock", "close")))


def get_table_versions(store) -> dict:
    return {name: store.table(name).version() for name in store.names()}


def test_incremental_refresh_matches_sequential_sql_steps(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    tables = {
        table: collect_rows(run_sql(f"FROM {table}", data_dir))
        for table in schemas.SCHEMAS
    }

    def run_sql_step(
        statement: str, table: str, condition: str = "true"
    ) -> list[tuple]:
        columns = ", ".join(schemas.SCHEMAS[table].names[1:])
        numbered_sql = f"SELECT row_number() OVER (), {columns} FROM ({statement}) WHERE {condition}"
        return collect_rows(run_sql(numbered_sql, write_tables(tmp_path, tables)))

    for statement in (upkeep.SPLIT_ADJUSTED_PRICES_SQL, upkeep.UPSERT_PRICES_SQL):
        tables[schemas.HISTORY] = run_sql_step(statement, schemas.HISTORY)
    for freq, table in schemas.INCOME_TABLES.items():
        tables[table] = run_sql_step(
            upkeep.UPSERT_STATEMENTS_SQL, table, f"freq = '{freq}'"
        )
    quotes = brute_force.parse_valid_quotes(tables[schemas.QUOTE_PAGES])
    numbered_quotes = enumerate(quotes, max(tables[schemas.QUOTES])[0] + 1)
    tables[schemas.QUOTES] += [
        (row_id, fetched_at.date(), *fields, stock)
        for row_id, (stock, fetched_at, *fields) in numbered_quotes
    ]
    watchlist_symbols = {symbol for _, symbol in tables[schemas.WATCHLIST]}
    purged_tables = {
        name: [row for row in tables[name] if row[-1] in watchlist_symbols]
        for name in schemas.STAGED_TABLES
    }

    expected = run_sql(sql.REPORT_TOTALS, write_tables(tmp_path, purged_tables))
    assert_same_rows(
        daily_run.incremental_refresh(spark, data_dir), collect_rows(expected)
    )


def test_query_uses_run_time_option(spark, inputs, tmp_path):
    options = ["--data", inputs.folder, "--output", str(tmp_path / "out")]
    cli.main(["query", "stamp_snapshot", *options, "--run-time", "2030-01-02"], spark)
    assert spark.read.parquet(str(tmp_path / "out")).first().date == parse_date(
        "2030-01-02"
    )
