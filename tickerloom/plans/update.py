"""The incremental run: update a persistent store and publish the reports from it."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.operators.ingest import filter_to_watchlist
from tickerloom.operators.quotes import DEFAULT_SITE, QuoteSite
from tickerloom.plans import maintenance
from tickerloom.plans.publishing import publish_reports
from tickerloom.session import run_concurrently
from tickerloom.sources.csv_reports import ReportFolder
from tickerloom.sources.inputs import MarketData
from tickerloom.sources.scratch import scratch_scope
from tickerloom.sources.store import TableStore


def incremental_refresh(
    inputs: MarketData,
    store: TableStore,
    report_folder: ReportFolder,
    run_ts: dt.datetime,
    site: QuoteSite = DEFAULT_SITE,
) -> dict[str, DataFrame]:
    """Split-adjust, upsert and purge the history tables, then publish and return the five reports.

    The history tables are seeded from the store's last full refresh, or from the staged tables of
    ``inputs`` if there is none. A missing input column fails the run before any write. Every step
    is idempotent, so an interrupted run can be retried, and a second run rewrites no prices.
    """
    watchlist = inputs.watchlist
    bars = inputs.bars
    facts = inputs.facts
    pages = inputs.pages
    has_previous_run = store.table(schemas.cleaned_name(schemas.HISTORY)).exists()
    store_data = MarketData(store.spark, store.root.uri)
    history_tables = maintenance.HistoryTables(
        store, store_data if has_previous_run else inputs
    )
    prices, statements, quotes = history_tables.all()

    # Merge only watchlist stocks; otherwise every run would insert and purge the others again.
    def update_prices() -> None:
        maintenance.apply_splits(prices, bars)
        maintenance.upsert_prices(
            prices, history_tables.quarantined_prices(), bars, watchlist
        )

    def update_statements() -> None:
        maintenance.upsert_statements(statements, filter_to_watchlist(facts, watchlist))

    def update_quotes() -> None:
        pages_with_stock = pages.withColumn("stock", site.stock_of(F.col("url")))
        maintenance.append_quotes(
            quotes, filter_to_watchlist(pages_with_stock, watchlist), site
        )

    with scratch_scope():
        run_concurrently(store.spark, update_prices, update_statements, update_quotes)
        maintenance.purge_unlisted(
            store, maintenance.list_market_tables(store), watchlist
        )
    return publish_reports(store_data.cleaned, store, report_folder, run_ts)
