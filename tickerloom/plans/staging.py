"""Load the four staged tables from landed inputs, and clean them.

Each load overwrites its target table and ``quarantined_<table>``, which holds the rejected rows
and their rejection reasons. A failed load raises and leaves both tables unchanged.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.functions.numbers import sum_columns
from tickerloom.operators import ingest
from tickerloom.operators.cleaning import clean_table, row_count_audit
from tickerloom.operators.conform import ValidationResult, conform_schema
from tickerloom.operators.quotes import DEFAULT_SITE, QuoteSite, ingest_quotes
from tickerloom.operators.reshape import union_tagged
from tickerloom.schemas import cleaned_name, get_quarantine_table_name
from tickerloom.session import map_concurrently
from tickerloom.sources.database import Database
from tickerloom.sources.inputs import MarketData
from tickerloom.sources.scratch import scratch_scope
from tickerloom.sources.store import BY_YEAR, TableStore

_PARTITIONING = dict.fromkeys([schemas.HISTORY, cleaned_name(schemas.HISTORY)], BY_YEAR)


def stage_tables(
    store: TableStore, tables: Mapping[str, ValidationResult]
) -> dict[str, int]:
    """Overwrite each table and its quarantine table, and return the new version numbers."""
    rejected = {
        get_quarantine_table_name(name): result.rejected
        for name, result in tables.items()
    }
    accepted = {name: result.accepted for name, result in tables.items()}
    return store.replace_all(rejected | accepted, _PARTITIONING)


def load_tables(
    inputs: MarketData,
    store: TableStore,
    run_ts: dt.datetime,
    tables: Sequence[str] = schemas.STAGED_TABLES,
    site: QuoteSite = DEFAULT_SITE,
) -> dict[str, int]:
    """Extract and stage tables concurrently, and return their new version numbers."""
    watchlist = inputs.watchlist

    def extract(table: str) -> ValidationResult:
        schema = schemas.SCHEMAS[table]
        if table == schemas.HISTORY:
            return ingest.validate_prices(inputs.bars, watchlist)
        if table == schemas.QUOTES:
            return conform_schema(
                ingest_quotes(inputs.pages, watchlist, run_ts, site), schema
            )
        statements = ingest.ingest_income(
            inputs.facts, watchlist, schemas.FREQUENCIES[table]
        )
        return conform_schema(statements, schema)

    with scratch_scope():
        extracted = map_concurrently(store.spark, extract, tables)
        return stage_tables(store, dict(zip(tables, extracted)))


def load_database(
    database: Database, store: TableStore, tables: Mapping[str, DataFrame]
) -> None:
    """Overwrite database tables. Rows that fail schema validation are quarantined in the store."""
    validated = {
        name: conform_schema(df, schemas.SCHEMAS[name]) for name, df in tables.items()
    }
    store.replace_all(
        {
            get_quarantine_table_name(f"database_{name}"): result.rejected
            for name, result in validated.items()
        }
    )
    database.replace_all({name: result.accepted for name, result in validated.items()})


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per table and stock, to reconcile a loaded copy with its source."""

    def compute_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("stock").agg(
            F.count("*").alias("n_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            sum_columns(F.count_if(F.col(name).isNull()) for name in df.columns).alias(
                "n_nulls"
            ),
        )

    return union_tagged(
        {name: compute_totals(df) for name, df in tables.items()}, "table_name"
    )


def clean_tables(store: TableStore, staged: Mapping[str, DataFrame]) -> dict[str, int]:
    """Overwrite ``cleaned_<table>`` for each staged table, and return the new version numbers."""
    cleaned = {cleaned_name(name): clean_table(df) for name, df in staged.items()}
    return store.replace_all(cleaned, _PARTITIONING)


def audit_cleaning(
    store: TableStore, staged: Mapping[str, DataFrame], versions: Mapping[str, int]
) -> DataFrame:
    """Return the row-count audit for the cleaned tables written by :func:`clean_tables`."""
    cleaned_names = {name: cleaned_name(name) for name in staged}
    cleaned = {
        name: store.read(table, versions[table])
        for name, table in cleaned_names.items()
    }
    return row_count_audit(staged, cleaned)
