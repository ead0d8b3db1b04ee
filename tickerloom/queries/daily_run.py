"""The daily run, plus its load, cleaning and report steps as standalone jobs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerloom import schemas
from tickerloom.analytics import dashboard
from tickerloom.operators import valuation
from tickerloom.plans import publishing, refresh, staging, update
from tickerloom.queries import shared_sql as sql
from tickerloom.queries.sandbox import RUN_TS, new_report_folder, new_store
from tickerloom.queries.steps import (
    INGEST_PRICES_SQL,
    INGEST_QUARTERLY_INCOME_SQL,
    INGEST_YEARLY_INCOME_SQL,
    ROW_COUNT_AUDIT_SQL,
)
from tickerloom.sources import csv_reports
from tickerloom.sources.database import Database
from tickerloom.sources.inputs import MarketData
from tickerloom.sources.scratch import materialize


def full_refresh(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Stage four landed feeds, clean them, publish five CSV reports and return the audit."""
    settings = refresh.RefreshSettings(
        data_dir, new_report_folder(spark).root.uri, run_ts
    )
    return refresh.full_refresh(new_store(spark), settings)


def resume_stopped_refresh(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Stop a run after staging, resume it using only its journal, and return its P/E report."""
    store = new_store(spark)
    settings = refresh.RefreshSettings(
        data_dir, new_report_folder(spark).root.uri, run_ts
    )
    refresh.Refresh.begin(store, settings).run(stop_after="stage")
    return refresh.Refresh.latest(store).run().published(schemas.PE_RATIOS)


RESUME_STOPPED_REFRESH_SQL = f"""
WITH {sql.PRICED_LANDED_STATEMENTS} SELECT * EXCLUDE (date) FROM newly_priced
"""


def incremental_refresh(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Split-adjust, upsert and purge a store, publish its five reports and return their totals."""
    inputs = MarketData(spark, data_dir)
    store = new_store(spark)
    reports = update.incremental_refresh(
        inputs, store, new_report_folder(spark), run_ts
    )
    store.free_superseded()
    return publishing.summarise_reports(reports)


def load_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload and return the staged prices, using the watchlist's landed bars since 2014."""
    return _load_and_read(spark, data_dir, schemas.HISTORY)


LOAD_PRICE_HISTORY_SQL = (
    f"SELECT * FROM ({INGEST_PRICES_SQL}) WHERE length(stock) <= 10"
)


def load_yearly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload and return the staged yearly statements, using the watchlist's landed data."""
    return _load_and_read(spark, data_dir, schemas.YEARLY_INCOME)


LOAD_YEARLY_INCOME_SQL = (
    f"SELECT * FROM ({INGEST_YEARLY_INCOME_SQL}) WHERE length(stock) <= 10"
)


def load_quarterly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload and return the staged quarterly statements, using the watchlist's landed data."""
    return _load_and_read(spark, data_dir, schemas.QUARTERLY_INCOME)


LOAD_QUARTERLY_INCOME_SQL = f"""
SELECT * FROM ({INGEST_QUARTERLY_INCOME_SQL}) WHERE length(stock) <= 10
"""


def load_quote_snapshot(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Reload and return the staged quote snapshot, using each symbol's latest page."""
    return _load_and_read(spark, data_dir, schemas.QUOTES, run_ts)


def clean_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned copy of each staged table; return row counts before and after each step."""
    store = new_store(spark)
    staged = MarketData(spark, data_dir).staged
    return staging.audit_cleaning(store, staged, staging.clean_tables(store, staged))


CLEAN_STAGED_TABLES_SQL = ROW_COUNT_AUDIT_SQL


def stage_in_database(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Load the staged tables into the session's database and return their control totals.

    The load runs ``loads`` times, each overwriting the last, to simulate successive daily runs.
    """
    database = Database.from_session(spark)
    store = new_store(spark)
    staged = MarketData(spark, data_dir).staged
    for _ in range(loads):
        staging.load_database(database, store, staged)
    # Materialize now, because the next load could change the database before a lazy read runs.
    return materialize(
        staging.summarise_tables({name: database.read(name) for name in staged})
    )


STAGE_IN_DATABASE_SQL = f"""
WITH loaded AS (
    SELECT 'stocks_history' AS table_name, stock, id, date,
           5 - list_count([open, high, low, close, volume]) AS nulls FROM {sql.STAGED_PRICES}
    UNION ALL
    SELECT 'stocks_yearly_income', stock, id, date,
           3 - list_count([gross_profit, total_revenue, diluted_eps]) FROM {sql.STAGED_YEARLY}
    UNION ALL
    SELECT 'stocks_quarterly_income', stock, id, date,
           3 - list_count([gross_profit, total_revenue, diluted_eps]) FROM {sql.STAGED_QUARTERLY}
    UNION ALL
    SELECT 'stocks_data_web', stock, id, date,
           3 - list_count([market_cap, pe_ratio::VARCHAR, dividend]) FROM {sql.STAGED_QUOTES}
    WHERE coalesce(length(market_cap), 0) <= 20 AND coalesce(length(dividend), 0) <= 10
)
SELECT table_name, stock, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id,
       min(date) AS first_date, max(date) AS last_date, sum(nulls)::BIGINT AS n_nulls
FROM loaded WHERE length(stock) <= 10 GROUP BY ALL
"""


def reports_from_database(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Load the session's database, publish the five reports from it and return their totals."""
    database = Database.from_session(spark)
    store = new_store(spark)
    staging.load_database(database, store, MarketData(spark, data_dir).staged)
    reports = publishing.publish_from_database(
        database, store, new_report_folder(spark), run_ts
    )
    return publishing.summarise_reports(reports)


REPORTS_FROM_DATABASE_SQL = f"""
WITH stocks_history AS (FROM stocks_history WHERE length(stock) <= 10),
stocks_yearly_income AS (FROM stocks_yearly_income WHERE length(stock) <= 10),
stocks_quarterly_income AS (FROM stocks_quarterly_income WHERE length(stock) <= 10),
stocks_data_web AS (
    FROM stocks_data_web WHERE length(stock) <= 10
    AND coalesce(length(market_cap), 0) <= 20 AND coalesce(length(dividend), 0) <= 10
)
SELECT * FROM ({sql.REPORT_TOTALS})
"""


def report_pe_ratios(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Export the P/E of every yearly statement, priced on its month's last trading day."""
    data = MarketData(spark, data_dir)
    table = new_store(spark).table(schemas.PE_RATIOS)
    table.replace(valuation.pe_ratios(data.prices, data.yearly))
    ratios = valuation.sort_report(table.read())
    return new_report_folder(spark).export(csv_reports.PE_REPORT, ratios, run_ts)


REPORT_PE_RATIOS_SQL = (
    f"WITH {sql.PRICED_STATEMENTS} SELECT * EXCLUDE (date) FROM priced"
)


def report_price_history(
    spark: SparkSession,
    data_dir: str,
    run_ts: dt.datetime = RUN_TS,
    single_file: bool = False,
) -> DataFrame:
    """Export the cleaned daily prices, without id and volume."""
    prices = MarketData(spark, data_dir).prices
    return new_report_folder(spark).export(
        csv_reports.PRICE_REPORT, prices, run_ts, single_file
    )


REPORT_PRICE_HISTORY_SQL = f"""
WITH {sql.PRICES} SELECT stock, open, high, low, close, date AS formatted_date FROM prices
"""


def report_current_pe(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Export the cleaned snapshots with the scraped P/E and raw market cap and dividend strings."""
    quotes = MarketData(spark, data_dir).quotes
    return new_report_folder(spark).export(
        csv_reports.CURRENT_PE_REPORT, quotes, run_ts
    )


REPORT_CURRENT_PE_SQL = (
    f"WITH {sql.QUOTES} SELECT *, date AS formatted_date FROM quotes"
)


def report_yearly_income(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Export the cleaned yearly statements."""
    yearly = MarketData(spark, data_dir).yearly
    return new_report_folder(spark).export(csv_reports.YEARLY_REPORT, yearly, run_ts)


REPORT_YEARLY_INCOME_SQL = (
    f"WITH {sql.YEARLY} SELECT *, date AS formatted_date FROM yearly"
)


def report_quarterly_income(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Export the cleaned quarterly statements."""
    quarterly = MarketData(spark, data_dir).quarterly
    return new_report_folder(spark).export(
        csv_reports.QUARTERLY_REPORT, quarterly, run_ts
    )


REPORT_QUARTERLY_INCOME_SQL = f"""
WITH {sql.QUARTERLY} SELECT *, date AS formatted_date FROM quarterly
"""


def stock_dashboard(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Export one row per watchlist symbol with its latest price, statements and quote."""
    data = MarketData(spark, data_dir)
    dashboard_df = dashboard.build_stock_dashboard(
        data.watchlist, data.prices, data.yearly, data.quarterly, data.quotes
    )
    report = csv_reports.Report.of("stock_dashboard", dashboard_df.columns, titles={})
    return new_report_folder(spark).export(report, dashboard_df, run_ts)


_LATEST = "QUALIFY row_number() OVER (PARTITION BY stock ORDER BY date DESC) = 1"

STOCK_DASHBOARD_SQL = f"""
WITH {sql.CLOSES}, {sql.YEARLY}, {sql.QUARTERLY}, {sql.QUOTES}
SELECT stock, pos, p.date AS price_date, close,
       y.date AS year_date, y.total_revenue AS year_revenue, y.diluted_eps AS year_eps,
       q.date AS quarter_date, q.total_revenue AS quarter_revenue, q.diluted_eps AS quarter_eps,
       s.date AS quote_date, market_cap, pe_ratio, dividend
FROM (SELECT stock_symbol AS stock, min(pos) AS pos FROM watchlist GROUP BY 1)
LEFT JOIN (SELECT * FROM closes {_LATEST}) p USING (stock)
LEFT JOIN (SELECT * FROM yearly {_LATEST}) y USING (stock)
LEFT JOIN (SELECT * FROM quarterly {_LATEST}) q USING (stock)
LEFT JOIN (SELECT * FROM quotes {_LATEST}) s USING (stock)
WHERE stock IS NOT NULL
"""


def _load_and_read(
    spark: SparkSession, data_dir: str, table: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    store = new_store(spark)
    staging.load_tables(MarketData(spark, data_dir), store, run_ts, [table])
    return store.read(table)
