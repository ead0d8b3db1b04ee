"""Incremental table maintenance between full runs. Each query starts from the staged tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.analytics import corporate_actions, cross_checks, fetching, fundamentals
from tickerloom.operators import cleaning, ingest, valuation
from tickerloom.plans import maintenance
from tickerloom.queries import shared_sql as sql
from tickerloom.queries.sandbox import BACKFILL_END, BACKFILL_START, RUN_TS, new_store
from tickerloom.schemas import METRICS, OHLC, OHLCV
from tickerloom.sources.inputs import MarketData


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed bars into the stored prices and return each row with its merge action."""
    data = MarketData(spark, data_dir)
    history = _new_history_tables(data)
    return maintenance.upsert_prices(
        history.prices(), history.quarantined_prices(), data.bars
    )


UPSERT_PRICES_SQL = f"""
WITH {sql.PRICES}, {sql.LATEST_BARS}
SELECT stock, date,
       {", ".join(f"if(n.seq IS NULL, o.{name}, n.{name}) AS {name}" for name in OHLCV)},
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN n.seq IS NULL THEN 'kept'
            WHEN {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in OHLCV)}
            THEN 'updated' ELSE 'unchanged' END AS action
FROM prices o FULL JOIN (SELECT * FROM latest_bars WHERE length(stock) <= 10) n USING (stock, date)
"""


def upsert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed facts into the stored statements without overwriting values with null."""
    data = MarketData(spark, data_dir)
    return maintenance.upsert_statements(
        _new_history_tables(data).statements(), data.facts
    )


_CHANGED_METRICS = [
    f"coalesce(n.{name}, o.{name}) IS DISTINCT FROM o.{name}" for name in METRICS
]

UPSERT_STATEMENTS_SQL = f"""
WITH {sql.STATEMENTS},
cells AS (
    SELECT * FROM income_facts
    WHERE freq IN ('yearly', 'quarterly') AND length(stock) <= 10 AND NOT isnan(value)
      AND metric IN ('Gross Profit', 'Total Revenue', 'Diluted EPS')
    {sql.KEEP_LATEST_FACT}
),
landed AS (SELECT stock, freq, period_end AS date, {sql.METRIC_COLUMNS} FROM cells GROUP BY ALL)
SELECT stock, freq, date,
       {", ".join(f"coalesce(n.{name}, o.{name}) AS {name}" for name in METRICS)},
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN n.stock IS NULL THEN 'kept'
            WHEN {" OR ".join(_CHANGED_METRICS)} THEN 'updated' ELSE 'unchanged' END AS action
FROM statements o FULL JOIN landed n USING (stock, freq, date)
"""


def append_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new day's quotes to the stored snapshots instead of overwriting them."""
    data = MarketData(spark, data_dir)
    history_table = _new_history_tables(data).quotes()
    maintenance.append_quotes(history_table, data.pages)
    return history_table.read()


def backfill_price_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = BACKFILL_START,
    end: dt.date = BACKFILL_END,
) -> DataFrame:
    """Backfill one date range of the stored prices and return the whole table."""
    data = MarketData(spark, data_dir)
    prices_table = _new_history_tables(data).prices()
    maintenance.backfill_prices(prices_table, data.bars, data.watchlist, start, end)
    return prices_table.read().withColumn("reloaded", ingest.in_date_range(start, end))


_IN_RANGE = f"(date >= DATE '{BACKFILL_START}' AND date < DATE '{BACKFILL_END}')"

BACKFILL_PRICE_RANGE_SQL = f"""
WITH {sql.PRICES}, {sql.FIRST_BARS}
SELECT stock, date, open, high, low, close, volume, false AS reloaded
FROM prices WHERE NOT {_IN_RANGE}
UNION ALL
SELECT stock, date, open, high, low, close, volume, true
FROM first_bars WHERE {_IN_RANGE} AND {sql.IN_WATCHLIST} AND length(stock) <= 10
"""


def purge_unlisted_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete stocks no longer on the watchlist from stored copies of the staged tables."""
    data = MarketData(spark, data_dir)
    store = new_store(spark)
    store.replace_all(data.staged)
    return maintenance.purge_unlisted(store, schemas.STAGED_TABLES, data.watchlist)


PURGE_UNLISTED_STOCKS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before,
           count(*) FILTER (NOT listed) AS rows_deleted, count(*) FILTER (listed) AS rows_after,
           count(DISTINCT stock) FILTER (NOT listed) AS stocks_deleted
    FROM (SELECT stock, {sql.IN_WATCHLIST} AS listed FROM {table})
    """ for table in schemas.STAGED_TABLES)


def statement_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an SCD Type 2 history of when each statement value was first fetched and restated."""
    versions_table = new_store(spark).table("statement_versions")
    versions_table.replace(
        fundamentals.build_statement_versions(MarketData(spark, data_dir).facts)
    )
    return versions_table.read()


STATEMENT_VERSIONS_SQL = """
WITH compared AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER cell AS changed
    FROM (SELECT DISTINCT * FROM income_facts WHERE NOT isnan(value))
    WINDOW cell AS (PARTITION BY stock, freq, period_end, metric ORDER BY fetched_at, seq)
),
numbered AS (
    SELECT *, (sum(changed::INT) OVER cell)::INT AS version FROM compared
    WINDOW cell AS (PARTITION BY stock, freq, period_end, metric ORDER BY fetched_at, seq)
)
SELECT stock, freq, period_end, metric, version, min(value) AS value, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (
           PARTITION BY stock, freq, period_end, metric ORDER BY version
       ) AS valid_to,
       count(*) AS n_fetches
FROM numbered GROUP BY stock, freq, period_end, metric, version
"""


def align_statement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every statement with all its metrics and report the coverage of each metric."""
    aligned_table = new_store(spark).table("aligned_statements")
    aligned_table.replace(
        fundamentals.align_statements(MarketData(spark, data_dir).facts)
    )
    return fundamentals.metric_coverage(aligned_table.read())


ALIGN_STATEMENT_METRICS_SQL = f"""
WITH {sql.LANDED_STATEMENTS}
SELECT freq, metric, count(value) AS n_filled, any_value(n) - count(value) AS n_missing,
       count(DISTINCT stock) FILTER (value IS NOT NULL) AS n_stocks,
       min(period_end) FILTER (value IS NOT NULL) AS first_period,
       max(period_end) FILTER (value IS NOT NULL) AS last_period
FROM cells JOIN (SELECT freq, count(*) AS n FROM landed_statements GROUP BY freq) USING (freq)
GROUP BY freq, metric
"""


def fetch_plan(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Return the refresh status and fetch start date for each watchlist symbol and feed."""
    data = MarketData(spark, data_dir)
    feed_dfs = {
        ingest.PRICE_FEED: data.prices,
        "yearly": data.yearly,
        "quarterly": data.quarterly,
    }
    return fetching.build_fetch_plan(data.watchlist, feed_dfs, run_ts.date())


FETCH_PLAN_SQL = f"""
WITH {sql.STATEMENTS},
stored AS (
    SELECT stock, 'prices' AS feed, date FROM stocks_history
    UNION ALL SELECT stock, freq, date FROM statements
),
expected AS (
    SELECT stock_symbol AS stock, unnest(['prices', 'quarterly', 'yearly']) AS feed,
           unnest([1, 92, 366]) AS period
    FROM watchlist WHERE length(stock_symbol) <= 10
)
SELECT stock, feed, max(date) AS stored_until,
       CASE WHEN stored_until IS NULL THEN 'new'
            WHEN stored_until + period >= DATE '{RUN_TS:%Y-%m-%d}' THEN 'current'
            WHEN stored_until + period + 180 >= DATE '{RUN_TS:%Y-%m-%d}' THEN 'due'
            ELSE 'dormant' END AS status,
       CASE WHEN status IN ('due', 'dormant') THEN stored_until + 1
            WHEN status = 'new' AND feed = 'prices' THEN DATE '2014-01-01' END AS fetch_from
FROM expected LEFT JOIN stored USING (stock, feed) GROUP BY stock, feed, period
"""


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the stored prices for stock splits that have landed since they were fetched."""
    data = MarketData(spark, data_dir)
    return corporate_actions.split_adjusted_prices(data.prices, data.bars)


SPLIT_ADJUSTED_PRICES_SQL = f"""
WITH {sql.PRICES}, {sql.LATEST_BARS},
factors AS (
    SELECT s.stock, coalesce(product(stock_splits), 1) AS split_factor
    FROM (SELECT stock, max(date) AS stored_until FROM prices GROUP BY stock) s
    LEFT JOIN latest_bars b
           ON b.stock = s.stock AND date > stored_until AND {sql.finite_positive("stock_splits")}
    GROUP BY s.stock
)
SELECT stock, date, {", ".join(f"{name} / split_factor AS {name}" for name in OHLC)},
       volume * split_factor AS volume, split_factor
FROM prices JOIN factors USING (stock)
"""


def pe_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current P/E report against one built from the landed feeds, without publishing."""
    data = MarketData(spark, data_dir)
    prices_df = ingest.clean_watchlist_bars(data.bars, data.watchlist)
    yearly_df = ingest.transpose_statements(
        data.facts.filter(F.col("freq") == "yearly")
    )
    return cross_checks.diff_pe_reports(
        valuation.price_statements(data.prices, data.yearly),
        valuation.price_statements(
            prices_df, cleaning.drop_empty_statements(yearly_df)
        ),
    )


PE_REPORT_CHANGES_SQL = f"""
WITH {sql.PRICED_STATEMENTS}, {sql.PRICED_LANDED_STATEMENTS}
SELECT stock, date AS statement_date,
       CASE WHEN o.stock IS NULL THEN 'added'
            WHEN n.stock IS NULL THEN 'dropped'
            WHEN o.diluted_eps IS NOT DISTINCT FROM n.diluted_eps THEN 'price'
            WHEN o.average_value IS NOT DISTINCT FROM n.average_value THEN 'earnings'
            ELSE 'both' END AS change,
       o.pe_ratio AS old_pe_ratio, n.pe_ratio AS new_pe_ratio
FROM priced o FULL JOIN newly_priced n USING (stock, date)
WHERE (o.stock, o.average_value, o.diluted_eps)
      IS DISTINCT FROM (n.stock, n.average_value, n.diluted_eps)
"""


def _new_history_tables(data: MarketData) -> maintenance.HistoryTables:
    return maintenance.HistoryTables(new_store(data.spark), seed=data)
