"""Incremental table maintenance: upserts, backfills, appends and purges.

Each job rewrites only the affected partitions and commits atomically. An interrupted job leaves
the previous table intact, and reruns are idempotent.
"""

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.analytics.corporate_actions import apply_split_factor, split_factors
from tickerloom.analytics.fundamentals import union_statements
from tickerloom.functions.numbers import all_of
from tickerloom.operators import ingest
from tickerloom.operators.conform import fits_width
from tickerloom.operators.dedupe import keep_first, keep_last
from tickerloom.operators.quotes import DEFAULT_SITE, QuoteSite, scrape_quotes
from tickerloom.operators.reshape import union_aligned, union_tagged
from tickerloom.operators.skew import fits_broadcast, join_skewed
from tickerloom.schemas import (
    FETCH_ORDER,
    METRIC_DISPLAY_NAMES,
    METRICS,
    OHLCV,
    QUOTE_FIELDS,
    STOCK_DAY,
)
from tickerloom.session import map_concurrently, run_concurrently
from tickerloom.sources.inputs import MarketData
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import (
    BY_MONTH,
    BY_YEAR,
    BY_YEAR_AND_STOCK,
    Table,
    TableStore,
)

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"

# Partitioning scheme and primary key of each history table.
_LAYOUTS = {
    schemas.PRICE_HISTORY: (BY_YEAR_AND_STOCK, STOCK_DAY),
    schemas.STATEMENT_HISTORY: (BY_YEAR, ingest.STATEMENT_KEY),
    schemas.QUOTE_HISTORY: (BY_MONTH, STOCK_DAY),
}


@dataclass(frozen=True)
class HistoryTables:
    """A store's persistent history tables, updated by these jobs and read by all its reports.

    Each table is initialized from the cleaned tables of ``seed`` on first access.
    """

    store: TableStore
    seed: MarketData

    def prices(self) -> Table:
        return self._open(schemas.PRICE_HISTORY)[0]

    def quarantined_prices(self) -> Table:
        return self.store.table(
            schemas.get_quarantine_table_name(schemas.PRICE_HISTORY)
        )

    def statements(self) -> Table:
        return self._open(schemas.STATEMENT_HISTORY)[0]

    def quotes(self) -> Table:
        return self._open(schemas.QUOTE_HISTORY)[0]

    def all(self) -> list[Table]:
        """Return the price, statement and quote tables. Initialization is all-or-nothing."""
        return self._open(*_LAYOUTS)

    def _open(self, *names: str) -> list[Table]:
        missing = [name for name in names if not self.store.table(name).exists()]
        seed_dfs = {
            name: _build_history_rows(name, self.seed.cleaned) for name in missing
        }
        self.store.replace_all(seed_dfs, {name: _LAYOUTS[name][0] for name in missing})
        return [self.store.table(name) for name in names]


def sync_histories_after_full_load(
    store: TableStore, read_cleaned: Callable[[str], DataFrame]
) -> None:
    """Upsert a full load's cleaned rows into the existing history tables to keep them in sync."""
    for name, (_, keys) in _LAYOUTS.items():
        if (history := store.table(name)).exists():
            df = _build_history_rows(name, read_cleaned)
            history.replace_keys(df.select(*keys), df)


def apply_splits(prices: Table, bars: DataFrame) -> None:
    """Adjust each stock's stored prices for incoming splits dated after its last stored day.

    Adjusted rows record their ``last_split``, so no split is applied twice, even if the job stops
    before the bar containing the split has been merged.
    """
    existing_df = prices.read()
    watermark = (
        F.greatest("date", "last_split")
        if "last_split" in existing_df.columns
        else F.col("date")
    )
    factors_df = split_factors(
        existing_df.groupBy("stock").agg(F.max(watermark).alias("stored_until")), bars
    )
    if factors_df.isEmpty():
        return
    affected_df = existing_df.drop("last_split").join(factors_df, "stock")
    adjusted_df = materialize(
        apply_split_factor(affected_df, F.col("split_factor")).drop("split_factor")
    )
    periods = prices.periods.of(adjusted_df)
    df = union_aligned(
        [adjusted_df, prices.read(periods).join(factors_df, "stock", "left_anti")]
    )
    prices.replace_periods(df, periods, clustered=fits_broadcast(factors_df))


def upsert_prices(
    prices: Table,
    quarantine: Table,
    bars: DataFrame,
    watchlist: DataFrame | None = None,
) -> DataFrame:
    """Upsert the latest fetch of each bar into ``prices`` and return the table with an ``action``.

    An incoming bar overwrites all five OHLCV values, including with nulls. ``quarantine`` is
    overwritten with the bars that have no valid time zone or an overlong symbol. If ``watchlist``
    is given, only its stocks are upserted.
    """
    validated = ingest.validate_bars(bars)
    latest_df = keep_last(validated.accepted.select(*STOCK_DAY, *OHLCV, *FETCH_ORDER))
    if watchlist is not None:
        latest_df = ingest.filter_to_watchlist(latest_df, watchlist)

    def coalesce_row(existing: Column, incoming: Column, name: str) -> Column:
        return F.coalesce(incoming, existing)[name]

    merged_df, _ = run_concurrently(
        bars.sparkSession,
        lambda: _merge(prices, latest_df, STOCK_DAY, OHLCV, coalesce_row),
        lambda: quarantine.replace(validated.rejected),
    )
    return merged_df


def upsert_statements(statements: Table, facts: DataFrame) -> DataFrame:
    """Upsert incoming facts into ``statements`` and return the table with an ``action``.

    The provider returns only recent periods and sometimes omits a metric, so a missing value never
    overwrites a stored one.
    """
    is_supported = F.col("freq").isin("yearly", "quarterly") & F.col("metric").isin(
        *METRIC_DISPLAY_NAMES.values()
    )
    valid_df = facts.filter(is_supported & fits_width("stock")).dropna(subset="value")

    def coalesce_field(existing: Column, incoming: Column, name: str) -> Column:
        return F.coalesce(incoming[name], existing[name])

    incoming_df = ingest.transpose_statements(valid_df)
    return _merge(
        statements, incoming_df, ingest.STATEMENT_KEY, METRICS, coalesce_field
    )


def backfill_prices(
    prices: Table, bars: DataFrame, watchlist: DataFrame, start: dt.date, end: dt.date
) -> None:
    """Replace all stored prices in ``[start, end)`` with the watchlist's landed bars."""
    if start >= end:
        raise ValueError(f"the range from {start} up to {end} is empty")
    periods = prices.periods.covering(start, end)
    backfill_df = ingest.clean_watchlist_bars(bars, watchlist, start, end)
    retained_df = prices.read(periods).filter(~ingest.in_date_range(start, end))
    prices.replace_periods(
        retained_df.unionByName(backfill_df, allowMissingColumns=True), periods
    )


def append_quotes(
    history: Table, pages: DataFrame, site: QuoteSite = DEFAULT_SITE
) -> None:
    """Append the first valid quote for each stock and date not already in ``history``."""
    fetch_date = F.col("fetched_at").cast("date")
    quotes_df = keep_first(
        scrape_quotes(pages, site).withColumn("date", fetch_date), order=FETCH_ORDER
    )
    existing_df = history.read(history.periods.of(pages.withColumn("date", fetch_date)))
    new_df = quotes_df.join(existing_df, list(STOCK_DAY), "left_anti")
    history.append(new_df.select(*STOCK_DAY, *QUOTE_FIELDS))


def list_market_tables(store: TableStore) -> list[str]:
    """List all tables that reports can be built from: staged, cleaned and maintained tables."""
    cleaned_names = map(schemas.cleaned_name, schemas.STAGED_TABLES)
    market_tables = {
        *schemas.STAGED_TABLES,
        *cleaned_names,
        *_LAYOUTS,
        schemas.PE_RATIOS,
    }
    return [name for name in store.names() if name in market_tables]


def purge_unlisted(
    store: TableStore, table_names: Iterable[str], watchlist: DataFrame
) -> DataFrame:
    """Delete stocks that are no longer on the watchlist and return deletion counts per table."""
    before_dfs = {name: store.read(name) for name in table_names}
    stocks_df = materialize(
        ingest.watchlist_entries(watchlist).select("stock").distinct()
    )
    map_concurrently(
        store.spark, lambda name: _purge(store.table(name), stocks_df), before_dfs
    )
    reports = {
        name: _build_purge_report(before_dfs[name], store.read(name))
        for name in before_dfs
    }
    return union_tagged(reports, "table_name")


def _build_history_rows(
    name: str, read_cleaned: Callable[[str], DataFrame]
) -> DataFrame:
    if name == schemas.PRICE_HISTORY:
        return read_cleaned(schemas.HISTORY).select(*STOCK_DAY, *OHLCV)
    if name == schemas.QUOTE_HISTORY:
        return read_cleaned(schemas.QUOTES).select(*STOCK_DAY, *QUOTE_FIELDS)
    return union_statements(
        read_cleaned(schemas.YEARLY_INCOME), read_cleaned(schemas.QUARTERLY_INCOME)
    )


def _purge(table: Table, listed_stocks: DataFrame) -> None:
    """Delete stocks not in ``listed_stocks``, rewriting only affected partitions where possible."""
    unlisted_df = join_skewed(table.read(), listed_stocks, ["stock"], "left_anti")

    def filter_to_listed(df: DataFrame) -> DataFrame:
        return join_skewed(df, listed_stocks, ["stock"], "left_semi").select(
            *df.columns
        )

    if table.periods is None or table.version().additions:
        if not unlisted_df.isEmpty():
            table.replace(filter_to_listed(table.read()))
    elif periods := table.periods.of(unlisted_df):
        retained_df = filter_to_listed(table.read(periods))
        table.replace_periods(
            retained_df, periods, clustered=fits_broadcast(listed_stocks)
        )


def _build_purge_report(before: DataFrame, after: DataFrame) -> DataFrame:
    sides = {"before": before.select("stock"), "after": after.select("stock")}
    count_cols = [F.count_if(F.col("side") == side).alias(side) for side in sides]
    counts_df = union_tagged(sides, "side").groupBy("stock").agg(*count_cols)
    return counts_df.agg(
        F.zeroifnull(F.sum("before")).alias("rows_before"),
        F.zeroifnull(F.sum(F.col("before") - F.col("after"))).alias("rows_deleted"),
        F.zeroifnull(F.sum("after")).alias("rows_after"),
        F.count_if(F.col("after") == 0).alias("stocks_deleted"),
    )


def _merge(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    resolve: Callable[[Column, Column, str], Column],
) -> DataFrame:
    """Upsert ``updates``, rewriting only changed partitions. Both sides need one row per key."""

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*value_cols).alias(name))

    existing_df = table.read(table.periods.of(updates))
    # Deduplication has already partitioned the incoming rows by the join keys.
    joined_df = pack_values(updates, "new").join(
        pack_values(existing_df, "old"), list(keys), "left"
    )
    old, new = F.col("old"), F.col("new")
    merged_cols = {name: resolve(old, new, name) for name in value_cols}
    is_same = all_of(old[name].eqNullSafe(value) for name, value in merged_cols.items())
    action = F.when(old.isNull(), INSERTED).when(~is_same, UPDATED)
    is_changed = F.col("action").isNotNull()
    changed_cols = [
        F.when(is_changed, value).alias(name) for name, value in merged_cols.items()
    ]
    diff_df = materialize(
        joined_df.withColumn("action", action).select(*keys, *changed_cols, "action")
    )
    changes_df = diff_df.filter(is_changed).drop("action")
    table.replace_keys(changes_df.select(*keys), changes_df)

    # Force a sort-merge join: keys compress so well that Spark would broadcast millions of them.
    actions_df = diff_df.select(*keys, "action").hint("merge")
    merged_df = table.read().select(*keys, *value_cols)
    return merged_df.join(
        actions_df.fillna(UNCHANGED, "action"), list(keys), "left"
    ).fillna(KEPT, "action")
