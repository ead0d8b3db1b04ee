"""Run each step of the daily pipeline in isolation to inspect its output on the current tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerloom import schemas
from tickerloom.operators import (
    cleaning,
    conform,
    dedupe,
    ingest,
    ordering,
    quotes,
    reshape,
    valuation,
)
from tickerloom.plans.staging import stage_tables
from tickerloom.queries import shared_sql as sql
from tickerloom.queries.sandbox import RUN_TS, new_report_folder, new_store
from tickerloom.schemas import OHLCV, QUOTE_FIELDS, STOCK_DAY
from tickerloom.sources.csv_reports import PRICE_REPORT, Report
from tickerloom.sources.inputs import MarketData
from tickerloom.sources.store import BY_YEAR


def to_exchange_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each landed bar's timestamp to its exchange's local time and date."""
    localized_df = ingest.to_exchange_time(MarketData(spark, data_dir).bars)
    return localized_df.select("seq", "stock", "ts", "exchange_tz", "local_ts", "date")


TO_EXCHANGE_TIME_SQL = f"""
WITH {sql.DATED_BARS}
SELECT seq, stock, ts, exchange_tz, local_ts, local_ts::DATE AS date FROM located
"""


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = ingest.HISTORY_START,
    end: dt.date | None = None,
) -> DataFrame:
    """Return the landed bars whose local date falls within the price history's date range."""
    bars_df = ingest.filter_date_range(MarketData(spark, data_dir).bars, start, end)
    return bars_df.select("seq", *STOCK_DAY, *OHLCV)


FILTER_DATE_RANGE_SQL = f"""
WITH {sql.DATED_BARS} SELECT seq, stock, date, open, high, low, close, volume FROM bars
"""


def union_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union staged and landed prices without deduplicating."""
    data = MarketData(spark, data_dir)
    dfs_by_origin = {
        "staged": cleaning.normalize_missing(data.read(schemas.HISTORY)),
        "landed": ingest.filter_date_range(data.bars),
    }
    price_dfs = {
        origin: df.select(*STOCK_DAY, *OHLCV) for origin, df in dfs_by_origin.items()
    }
    return reshape.union_tagged(price_dfs, "origin")


UNION_PRICES_SQL = f"""
WITH {sql.DATED_BARS}
SELECT 'staged' AS origin, stock, date, open, high, low, close, volume FROM {sql.STAGED_PRICES}
UNION ALL SELECT 'landed', stock, date, open, high, low, close, volume FROM bars
"""


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new consecutive ids to the staged prices, ordered by stock, date and old id."""
    staged_df = (
        MarketData(spark, data_dir).read(schemas.HISTORY).select("id", *STOCK_DAY)
    )
    return ordering.assign_ids(staged_df, [*STOCK_DAY, "id"], name="new_id")


ASSIGN_IDS_SQL = """
SELECT row_number() OVER (ORDER BY stock, date, id) - 1 AS new_id, id, stock, date
FROM stocks_history
"""


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist's bars with ids assigned, before staging validation."""
    data = MarketData(spark, data_dir)
    return ingest.ingest_prices(data.bars, data.watchlist)


INGEST_PRICES_SQL = f"""
WITH {sql.DATED_BARS}
SELECT row_number() OVER (ORDER BY pos, date, seq) - 1 AS id,
       date, open, high, low, close, volume, stock
FROM bars JOIN watchlist ON stock = stock_symbol
"""


def transpose_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot landed facts to one row per statement, with the latest value of each staged metric."""
    return ingest.transpose_statements(MarketData(spark, data_dir).facts)


TRANSPOSE_STATEMENTS_SQL = (
    f"WITH {sql.LANDED_STATEMENTS} SELECT * FROM landed_statements"
)


def union_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union landed statements (with ``net_income``) and staged ones (with ``id``) by name."""
    data = MarketData(spark, data_dir)
    labels = schemas.METRIC_DISPLAY_NAMES | {"net_income": "Net Income"}
    staged = {freq: data.read(table) for freq, table in schemas.INCOME_TABLES.items()}
    dfs = [
        ingest.transpose_statements(data.facts, labels),
        reshape.union_tagged(staged, "freq"),
    ]
    return cleaning.normalize_missing(reshape.union_aligned(dfs))


UNION_STATEMENTS_SQL = f"""
WITH {sql.LANDED_STATEMENTS}
SELECT stock, freq, period_end AS date, {sql.METRIC_COLUMNS},
       max(value) FILTER (metric = 'Net Income') AS net_income
FROM cells GROUP BY ALL
UNION ALL BY NAME SELECT 'yearly' AS freq, * FROM {sql.STAGED_YEARLY}
UNION ALL BY NAME SELECT 'quarterly' AS freq, * FROM {sql.STAGED_QUARTERLY}
"""


def ingest_yearly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist's yearly statements with ids assigned, before staging validation."""
    data = MarketData(spark, data_dir)
    return ingest.ingest_income(data.facts, data.watchlist, "yearly")


def ingest_quarterly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist's quarterly statements with ids assigned, before staging validation."""
    data = MarketData(spark, data_dir)
    return ingest.ingest_income(data.facts, data.watchlist, "quarterly")


_NUMBERED_STATEMENTS = f"""
WITH {sql.LANDED_STATEMENTS}
SELECT row_number() OVER (ORDER BY pos, date DESC) - 1 AS id,
       date, gross_profit, total_revenue, diluted_eps, stock
FROM landed_statements JOIN watchlist ON stock = stock_symbol
"""
INGEST_YEARLY_INCOME_SQL = f"{_NUMBERED_STATEMENTS} WHERE freq = 'yearly'"
INGEST_QUARTERLY_INCOME_SQL = f"{_NUMBERED_STATEMENTS} WHERE freq = 'quarterly'"


def add_quote_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the quote page URL to each watchlist entry."""
    return quotes.add_quote_url(
        ingest.watchlist_entries(MarketData(spark, data_dir).watchlist)
    )


ADD_QUOTE_URL_SQL = """
SELECT pos, stock_symbol AS stock,
       'https://quotes.example/quote/' || stock_symbol || ':NASDAQ' AS url
FROM watchlist WHERE stock_symbol IS NOT NULL
"""


def filter_ok_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed pages with HTTP status 200."""
    return quotes.filter_ok_pages(MarketData(spark, data_dir).pages)


FILTER_OK_PAGES_SQL = "SELECT * FROM quote_pages WHERE status = 200"


def detect_stats_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each landed page has a statistics panel."""
    panels_df = quotes.detect_stats_panel(MarketData(spark, data_dir).pages)
    return panels_df.select("seq", "url", "has_panel")


def extract_stat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all label-value pairs from each landed page's statistics panel."""
    return quotes.extract_stat_pairs(MarketData(spark, data_dir).pages)


def validate_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist entries whose symbol exists on the quote site."""
    data = MarketData(spark, data_dir)
    return quotes.validate_symbols(data.watchlist, data.pages).select(
        "pos", "stock", "url"
    )


def pivot_quote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each landed page's three quote fields into raw text columns, null where missing."""
    panels_df = quotes.detect_stats_panel(MarketData(spark, data_dir).pages)
    return quotes.pivot_quote_stats(panels_df).select("seq", "url", *QUOTE_FIELDS)


def fill_quote_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three quote fields of each page with a panel, defaulting missing ones to ``0``."""
    return quotes.scrape_figures(
        MarketData(spark, data_dir).pages.select("seq", "url", "html")
    )


def stamp_snapshot(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Add the run date to each stock's latest valid quote, whether on the watchlist or not."""
    latest_df = dedupe.keep_last(
        quotes.scrape_quotes(MarketData(spark, data_dir).pages), ["stock"]
    )
    return quotes.stamp_snapshot(latest_df, run_ts).select(*STOCK_DAY, *QUOTE_FIELDS)


def ingest_quotes(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Return the watchlist's snapshot with ids assigned and all quote fields still as strings."""
    data = MarketData(spark, data_dir)
    return quotes.ingest_quotes(data.pages, data.watchlist, run_ts)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate snapshot rows against the staging schema; ``reason`` is null unless rejected."""
    result = conform.conform_schema(
        ingest_quotes(spark, data_dir), schemas.SCHEMAS[schemas.QUOTES]
    )
    rejected_df = result.rejected.select("id", "stock", "reason")
    return reshape.union_aligned([result.accepted.select("id", "stock"), rejected_df])


def stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price table from previous runs into a store and read it back."""
    return _restage(spark, data_dir, schemas.HISTORY)[0]


STAGE_HISTORY_SQL = f"SELECT * FROM {sql.STAGED_PRICES} WHERE length(stock) <= 10"


def stage_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both statement tables from previous runs into a store and read them back."""
    stored_dfs = _restage(spark, data_dir, *schemas.INCOME_TABLES.values())
    return reshape.union_tagged(dict(zip(schemas.INCOME_TABLES, stored_dfs)), "freq")


STAGE_INCOME_SQL = f"""
SELECT 'yearly' AS freq, * FROM {sql.STAGED_YEARLY} WHERE length(stock) <= 10
UNION ALL SELECT 'quarterly', * FROM {sql.STAGED_QUARTERLY} WHERE length(stock) <= 10
"""


def stage_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quote snapshots from previous runs into a store and read them back."""
    return _restage(spark, data_dir, schemas.QUOTES)[0]


STAGE_QUOTES_SQL = f"""
SELECT * FROM {sql.STAGED_QUOTES}
WHERE length(stock) <= 10
  AND coalesce(length(market_cap), 0) <= 20 AND coalesce(length(dividend), 0) <= 10
"""


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the staged prices back out of a table that is partitioned by year."""
    table = new_store(spark).table(schemas.HISTORY, BY_YEAR)
    table.replace(normalize_missing(spark, data_dir))
    return table.read()


READ_STAGED_SQL = f"SELECT * FROM {sql.STAGED_PRICES}"


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the staged prices."""
    return cleaning.normalize_missing(MarketData(spark, data_dir).read(schemas.HISTORY))


NORMALIZE_MISSING_SQL = f"SELECT * FROM {sql.STAGED_PRICES}"


def add_formatted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``formatted_date`` to the staged prices (the first cleaning step)."""
    return cleaning.add_formatted_date(normalize_missing(spark, data_dir))


ADD_FORMATTED_DATE_SQL = f"SELECT *, date AS formatted_date FROM {sql.STAGED_PRICES}"


def drop_empty_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged quarterly statements that have at least one non-null metric."""
    staged_df = MarketData(spark, data_dir).read(schemas.QUARTERLY_INCOME)
    return cleaning.drop_empty_statements(cleaning.normalize_missing(staged_df))


DROP_EMPTY_STATEMENTS_SQL = (
    f"SELECT * FROM {sql.STAGED_QUARTERLY} WHERE {sql.HAS_ANY_METRIC}"
)


def rank_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the staged price rows by id within each stock and date."""
    ranked_df = dedupe.rank_duplicates(normalize_missing(spark, data_dir))
    return ranked_df.select("id", *STOCK_DAY, "row_num")


RANK_DUPLICATES_SQL = """
SELECT id, stock, date, row_number() OVER (PARTITION BY stock, date ORDER BY id) AS row_num
FROM stocks_history
"""


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged prices, keeping the first row per stock and date."""
    return dedupe.keep_first(normalize_missing(spark, data_dir))


DEDUPE_KEEP_FIRST_SQL = f"WITH {sql.PRICES} SELECT * FROM prices"


def exclude_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged price rows that deduplication removes, with all their columns."""
    staged_df = normalize_missing(spark, data_dir)
    return dedupe.exclude_ids(staged_df, dedupe.keep_first(staged_df))


EXCLUDE_IDS_SQL = f"""
WITH {sql.PRICES} SELECT * FROM {sql.STAGED_PRICES} WHERE id NOT IN (SELECT id FROM prices)
"""


def clean_table(
    spark: SparkSession, data_dir: str, table: str = schemas.YEARLY_INCOME
) -> DataFrame:
    """Apply all cleaning steps to one staged table."""
    return cleaning.clean_table(MarketData(spark, data_dir).read(table))


CLEAN_TABLE_SQL = f"WITH {sql.YEARLY} SELECT *, date AS formatted_date FROM yearly"


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each staged table's rows before and after each cleaning step. Nothing is written."""
    staged_dfs = MarketData(spark, data_dir).staged
    cleaned_dfs = {name: cleaning.clean_table(df) for name, df in staged_dfs.items()}
    return cleaning.row_count_audit(staged_dfs, cleaned_dfs)


ROW_COUNT_AUDIT_SQL = f"""
WITH counts AS (
    SELECT 'stocks_history' AS table_name, count(*) AS staged, NULL::BIGINT AS filled,
           count(DISTINCT (stock, date)) AS kept FROM stocks_history
    UNION ALL
    SELECT 'stocks_data_web', count(*), NULL, count(DISTINCT (stock, date)) FROM stocks_data_web
    UNION ALL
    SELECT 'stocks_yearly_income', count(*), count(*) FILTER ({sql.HAS_ANY_METRIC}),
           count(DISTINCT (stock, date)) FILTER ({sql.HAS_ANY_METRIC}) FROM {sql.STAGED_YEARLY}
    UNION ALL
    SELECT 'stocks_quarterly_income', count(*), count(*) FILTER ({sql.HAS_ANY_METRIC}),
           count(DISTINCT (stock, date)) FILTER ({sql.HAS_ANY_METRIC}) FROM {sql.STAGED_QUARTERLY}
)
SELECT table_name, 'format_dates' AS step, staged AS rows_before, staged AS rows_after FROM counts
UNION ALL SELECT table_name, 'remove_nulls', staged, filled FROM counts WHERE filled IS NOT NULL
UNION ALL SELECT table_name, 'remove_duplicates', coalesce(filled, staged), kept FROM counts
"""


def add_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar year and month, used as price join keys, to the cleaned yearly statements."""
    return valuation.add_year_month(MarketData(spark, data_dir).yearly).drop(
        "formatted_date"
    )


ADD_YEAR_MONTH_SQL = f"""
WITH {sql.YEARLY} SELECT *, year(date)::INT AS year, month(date)::INT AS month FROM yearly
"""


def last_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar date across all stocks for each calendar month."""
    return valuation.last_trading_day(MarketData(spark, data_dir).prices)


LAST_TRADING_DAY_SQL = """
SELECT year(date)::INT AS year, month(date)::INT AS month, max(date) AS date
FROM stocks_history GROUP BY ALL
"""


def month_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned bars for each month's market-wide last trading day."""
    return valuation.month_end_prices(MarketData(spark, data_dir).prices).drop(
        "formatted_date"
    )


MONTH_END_PRICES_SQL = f"""
WITH {sql.PRICES}, {sql.MONTH_ENDS}
SELECT * FROM prices WHERE date IN (SELECT last_trading_day FROM month_ends)
"""


def join_prices_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each yearly statement to all bars for the same stock and calendar month."""
    data = MarketData(spark, data_dir)
    joined_df = valuation.join_prices_income(data.prices, data.yearly)
    return joined_df.select(
        "stock", "statement_date", "date", "high", "low", "diluted_eps"
    )


JOIN_PRICES_INCOME_SQL = f"""
WITH {sql.PRICES}, {sql.YEARLY}
SELECT p.stock, y.date AS statement_date, p.date, high, low, diluted_eps
FROM prices p JOIN yearly y ON y.stock = p.stock AND last_day(y.date) = last_day(p.date)
"""


def add_mid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the midpoint of the high and low prices to each cleaned bar."""
    prices_df = MarketData(spark, data_dir).prices
    return valuation.add_mid_price(prices_df.select(*STOCK_DAY, "high", "low"))


ADD_MID_PRICE_SQL = f"""
WITH {sql.PRICES} SELECT stock, date, high, low, (high + low) / 2 AS average_value FROM prices
"""


def add_pe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily P/E over each statement's month to show its sensitivity to the pricing date."""
    return valuation.add_pe_ratio(
        valuation.add_mid_price(join_prices_income(spark, data_dir))
    )


ADD_PE_RATIO_SQL = f"""
SELECT *, (high + low) / 2 AS average_value, (high + low) / 2 / nullif(diluted_eps, 0) AS pe_ratio
FROM ({JOIN_PRICES_INCOME_SQL})
"""


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical P/E report in its published sort order, without exporting it."""
    data = MarketData(spark, data_dir)
    return valuation.sort_report(valuation.pe_ratios(data.prices, data.yearly))


SORT_REPORT_SQL = f"""
WITH {sql.PRICED_STATEMENTS} SELECT * EXCLUDE (date) FROM priced ORDER BY stock, formatted_date
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the published columns from the cleaned prices, aliased to the report headers."""
    return reshape.project_columns(
        MarketData(spark, data_dir).prices, PRICE_REPORT.headers
    )


PROJECT_COLUMNS_SQL = f"""
WITH {sql.PRICES}
SELECT stock AS "Stock", open AS "Open", high AS "High", low AS "Low", close AS "Close",
       date AS formatted_date
FROM prices
"""


def export_csv(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Export the fetch errors to CSV, including multi-line messages, and read them back."""
    errors_df = MarketData(spark, data_dir).errors
    report = Report.of(schemas.FETCH_ERRORS, errors_df.columns)
    return new_report_folder(spark).export(report, errors_df, run_ts)


EXPORT_CSV_SQL = "SELECT * FROM fetch_errors"


def _restage(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    data = MarketData(spark, data_dir)
    store = new_store(spark)
    validation_results = {
        name: conform.conform_schema(data.read(name), schemas.SCHEMAS[name])
        for name in tables
    }
    stage_tables(store, validation_results)
    return [store.read(name) for name in tables]
