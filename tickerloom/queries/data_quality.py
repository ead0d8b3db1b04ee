"""Data quality and completeness checks for the landed and staged data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.analytics import (
    aliases,
    cross_checks,
    fetching,
    quality,
    sketches,
    trading_days,
)
from tickerloom.operators import cleaning, ingest
from tickerloom.plans.staging import stage_tables
from tickerloom.queries import shared_sql as sql
from tickerloom.queries.markets import PARSE_QUOTE_NUMBERS_SQL
from tickerloom.queries.sandbox import new_store
from tickerloom.schemas import get_quarantine_table_name
from tickerloom.sources.inputs import MarketData
from tickerloom.sources.scratch import materialize


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch status (ok, empty or error) for each watchlist symbol and feed."""
    data = MarketData(spark, data_dir)
    return ingest.symbol_coverage(data.watchlist, data.bars, data.facts, data.errors)


SYMBOL_COVERAGE_SQL = """
WITH expected AS (
    SELECT DISTINCT stock_symbol AS stock, unnest(['prices', 'yearly', 'quarterly']) AS feed
    FROM watchlist WHERE stock_symbol IS NOT NULL
),
delivered AS (
    SELECT stock, 'prices' AS feed, count(DISTINCT seq) AS n FROM price_bars GROUP BY ALL
    UNION ALL
    SELECT stock, freq, count(DISTINCT seq) FROM income_facts WHERE freq <> 'prices' GROUP BY ALL
),
failed AS (
    SELECT stock, feed, count(DISTINCT seq) AS n, last(message ORDER BY failed_at, seq) AS message
    FROM fetch_errors GROUP BY ALL
)
SELECT stock, feed, coalesce(d.n, 0) AS n_rows, coalesce(f.n, 0) AS n_errors,
       CASE WHEN d.n > 0 THEN 'ok' WHEN f.n > 0 THEN 'error' ELSE 'empty' END AS status,
       message AS last_message
FROM expected LEFT JOIN delivered d USING (stock, feed) LEFT JOIN failed f USING (stock, feed)
"""


def watchlist_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank, duplicate, too-long and unknown watchlist entries, with suggested corrections."""
    data = MarketData(spark, data_dir)
    return quality.find_watchlist_problems(data.watchlist, data.bars)


WATCHLIST_PROBLEMS_SQL = """
WITH entries AS (
    SELECT *, min(pos) OVER (PARTITION BY stock_symbol) AS first_pos,
           translate(coalesce(trim(stock_symbol, ' ' || chr(9) || chr(160)), ''),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS intended
    FROM watchlist
),
filled AS (SELECT * FROM entries WHERE intended <> '')
SELECT pos, stock_symbol, 'unknown' AS problem,
       CASE WHEN intended IN (SELECT stock FROM price_bars) THEN intended END AS suggestion
FROM filled WHERE stock_symbol NOT IN (SELECT stock FROM price_bars)
UNION ALL SELECT pos, stock_symbol, 'blank', NULL FROM entries WHERE intended = ''
UNION ALL SELECT pos, stock_symbol, 'repeated', NULL FROM filled WHERE pos > first_pos
UNION ALL SELECT pos, stock_symbol, 'too_long', NULL FROM filled WHERE length(stock_symbol) > 10
"""


def removed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged rows dropped by deduplication, with the retained row's id and a conflict flag."""
    return cleaning.find_removed_duplicates(MarketData(spark, data_dir).staged)


_STATEMENT_FIGURES = "(gross_profit, total_revenue, diluted_eps)"
_DEDUPLICATED = {
    schemas.HISTORY: (sql.STAGED_PRICES, "(open, high, low, close, volume)"),
    schemas.YEARLY_INCOME: (
        f"{sql.STAGED_YEARLY} WHERE {sql.HAS_ANY_METRIC}",
        _STATEMENT_FIGURES,
    ),
    schemas.QUARTERLY_INCOME: (
        f"{sql.STAGED_QUARTERLY} WHERE {sql.HAS_ANY_METRIC}",
        _STATEMENT_FIGURES,
    ),
    schemas.QUOTES: (sql.STAGED_QUOTES, "(market_cap, pe_ratio, dividend)"),
}

REMOVED_DUPLICATES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, id, stock, date, row_number() OVER w AS row_num,
           first_value(id) OVER w AS kept_id,
           {value_cols} IS DISTINCT FROM first_value({value_cols}) OVER w AS conflicts
    FROM {source_sql} WINDOW w AS (PARTITION BY stock, date ORDER BY id) QUALIFY row_num > 1
    """ for table, (source_sql, value_cols) in _DEDUPLICATED.items())


def profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged numeric columns: anomalous values, distinct counts and ranges."""
    return quality.profile_columns(MarketData(spark, data_dir).staged)


PROFILE_STAGED_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS n_rows,
           count(*) - count(v) AS n_null, count(v) - count(f) AS n_not_finite,
           count(*) FILTER (f = 0) AS n_zero, count(*) FILTER (f < 0) AS n_negative,
           count(DISTINCT f) AS n_distinct, min(f) AS min_value, max(f) AS max_value
    FROM (SELECT {column.name} AS v, CASE WHEN isfinite(v) THEN v END AS f FROM {table})
    """
    for table in schemas.STAGED_TABLES
    for column in schemas.SCHEMAS[table]
    if column.dataType.typeName() == "double"
)


def price_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid bars, quarantine invalid ones and return one row per rule violation."""
    store = new_store(spark)
    prices = materialize(MarketData(spark, data_dir).prices)
    stage_tables(store, {"prices": quality.check_price_rules(prices)})
    invalid_bars = store.read(get_quarantine_table_name("prices"))
    return invalid_bars.select("id", "stock", "date", F.explode("rules").alias("rule"))


_FINITE_FIGURES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in schemas.OHLCV
)
_PRICE_RULES = {
    "missing_price": "open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL",
    "non_positive_price": "open <= 0 OR high <= 0 OR low <= 0 OR close <= 0",
    "high_below_low": "high < low",
    "outside_range": "high >= low AND (open > high OR open < low OR close > high OR close < low)",
    "bad_volume": "volume IS NULL OR volume < 0",
}
_BROKEN_RULES = " UNION ALL ".join(
    f"SELECT id, stock, date, '{rule}' AS rule FROM finite WHERE {predicate}"
    for rule, predicate in _PRICE_RULES.items()
)

PRICE_RULE_VIOLATIONS_SQL = f"""
WITH {sql.PRICES}, finite AS (SELECT id, stock, date, {_FINITE_FIGURES} FROM prices) {_BROKEN_RULES}
"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bad ticks: closes over three times, or under a third of, their neighbours' median."""
    return quality.detect_price_spikes(MarketData(spark, data_dir).prices)


PRICE_SPIKES_SQL = f"""
WITH {sql.CLOSES}
SELECT stock, date, close, list_median(list(close) OVER w) AS local_median,
       close / local_median AS ratio
FROM closes
WINDOW w AS (
    PARTITION BY stock ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY count(close) OVER w >= 4 AND (ratio > 3 OR ratio < 1 / 3)
"""


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days the provider added, dropped or revised, and flag split-adjusted histories."""
    data = MarketData(spark, data_dir)
    return quality.detect_price_restatements(data.prices, data.bars)


PRICE_RESTATEMENTS_SQL = f"""
WITH {sql.PRICES}, {sql.LATEST_BARS}
SELECT stock, count(*) FILTER (id IS NULL) AS n_added, count(*) FILTER (seq IS NULL) AS n_dropped,
       count(seq) FILTER (id IS NOT NULL) AS n_common,
       count(seq) FILTER (id IS NOT NULL AND o.close IS DISTINCT FROM n.close) AS n_changed,
       median(o.close / n.close) FILTER ({sql.finite_positive("o.close", "n.close")})
           AS median_ratio,
       coalesce(median_ratio < 0.99 OR median_ratio > 1.01, false) AS rescaled
FROM prices o FULL JOIN latest_bars n USING (stock, date) GROUP BY stock
"""


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a stock has no bar."""
    return trading_days.trading_gaps(MarketData(spark, data_dir).prices)


TRADING_GAPS_SQL = f"""
WITH {sql.MARKET_DAYS},
lives AS (SELECT stock, min(date) AS listed, max(date) AS ended FROM stocks_history GROUP BY stock),
missed AS (
    SELECT stock, date, n - row_number() OVER (PARTITION BY stock ORDER BY date) AS gap
    FROM lives JOIN days ON date BETWEEN listed AND ended
    ANTI JOIN stocks_history USING (stock, date)
)
SELECT stock, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_days
FROM missed GROUP BY stock, gap
"""


def renamed_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that refer to the same security, which deduplication cannot detect."""
    return aliases.group_renamed_symbols(MarketData(spark, data_dir).prices)


RENAMED_SYMBOL_GROUPS_SQL = f"""
WITH RECURSIVE {sql.PRICES},
sound AS (SELECT * FROM prices WHERE {sql.finite_positive(*schemas.OHLCV)}),
links AS (
    SELECT a.stock, b.stock AS other
    FROM sound a JOIN sound b USING (date, open, high, low, close, volume)
    WHERE a.stock <> b.stock GROUP BY ALL HAVING count(*) >= 10
),
reached AS (
    SELECT stock, other FROM links
    UNION SELECT r.stock, l.other FROM reached r JOIN links l ON l.stock = r.other
)
SELECT stock, min(other) AS group_stock, count(*) AS group_size,
       first(other ORDER BY last_date DESC, other) AS current_stock
FROM reached
JOIN (SELECT stock AS other, max(date) AS last_date FROM prices GROUP BY 1) USING (other)
GROUP BY stock
"""


def quote_field_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid pages, quarantine invalid ones and list each field that would fail a load."""
    store = new_store(spark)
    stage_tables(
        store, {"pages": quality.check_quote_fields(MarketData(spark, data_dir).pages)}
    )
    return store.read(get_quarantine_table_name("pages")).select(
        "seq", "url", F.inline("problems")
    )


def quote_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for each day, whether the quote panel and its fields can still be parsed."""
    return quality.detect_quote_layout_drift(MarketData(spark, data_dir).pages)


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive snapshots in which a stock's values are unchanged."""
    return quality.find_stale_quote_runs(MarketData(spark, data_dir).quotes)


STALE_QUOTE_RUNS_SQL = f"""
WITH {sql.QUOTES},
placed AS (
    SELECT *, max(date) OVER (PARTITION BY stock) AS latest,
           row_number() OVER (PARTITION BY stock ORDER BY date)
           - row_number() OVER (PARTITION BY stock, market_cap, pe_ratio, dividend ORDER BY date)
           AS run
    FROM quotes
)
SELECT stock, min(date) AS first_date, max(date) AS last_date, count(*) AS n_snapshots,
       market_cap, pe_ratio, dividend, bool_or(date = latest) AS is_current
FROM placed GROUP BY stock, market_cap, pe_ratio, dividend, run HAVING count(*) >= 3
"""


def implied_share_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check scraped market caps against the provider's closes using implied share counts."""
    data = MarketData(spark, data_dir)
    return cross_checks.implied_share_counts(data.quotes, data.prices)


IMPLIED_SHARE_COUNTS_SQL = f"""
WITH {sql.PRICES},
counted AS (
    SELECT s.stock, s.date, market_cap_value / arg_max(close, p.date) AS shares
    FROM ({PARSE_QUOTE_NUMBERS_SQL}) s
    JOIN prices p ON p.stock = s.stock AND close > 0 AND s.date - p.date BETWEEN 0 AND 7
    GROUP BY s.stock, s.date, market_cap_value
)
SELECT *, median(shares) OVER (PARTITION BY stock) AS usual_shares,
       shares / usual_shares NOT BETWEEN 0.8 AND 1.25 AS is_outlier
FROM counted WHERE {sql.finite_positive("shares")}
"""


def late_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price and statement fetches that arrived out of order, with the maximum delay."""
    data = MarketData(spark, data_dir)
    return fetching.summarize_late_fetches(
        {schemas.PRICE_BARS: data.bars, schemas.INCOME_FACTS: data.facts}
    )


LATE_FETCHES_SQL = """
WITH fetches AS (
    SELECT 'price_bars' AS table_name, fetched_at, min(seq) AS seq
    FROM price_bars GROUP BY stock, fetched_at
    UNION ALL
    SELECT 'income_facts', fetched_at, min(seq) FROM income_facts GROUP BY stock, fetched_at
),
compared AS (
    SELECT *, epoch_us(max(fetched_at) OVER w) - epoch_us(fetched_at) AS behind
    FROM fetches WINDOW w AS (PARTITION BY table_name ORDER BY seq)
)
SELECT table_name, fetched_at::DATE AS fetch_date, count(*) AS n_fetches,
       count(*) FILTER (behind > 0) AS n_late,
       max(behind) FILTER (behind > 0) // 1000000 AS max_delay_seconds
FROM compared GROUP BY ALL
"""


def approx_landed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stocks and bars, per fetch day and cumulative, from stored daily sketches.

    All rows that landed since the latest day's first bar, including late-arriving rows for earlier
    days, are merged as a separate batch to simulate a daily incremental load.
    """
    sketch_table = new_store(spark).table("landing_sketches")
    bars = MarketData(spark, data_dir).bars
    min_seq_by_day = bars.groupBy(F.col("fetched_at").cast("date").alias("day")).min(
        "seq"
    )
    is_new = F.col("seq") >= min_seq_by_day.agg(F.max_by("min(seq)", "day")).first()[0]
    for batch_id, batch_df in enumerate([bars.filter(~is_new), bars.filter(is_new)]):
        sketches.update_landing_sketches(sketch_table, batch_df, batch_id)
    return sketches.approx_landed_counts(sketch_table.read())


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: symbols that account for at least 1% of a landed feed's rows."""
    data = MarketData(spark, data_dir)
    feeds = (schemas.PRICE_BARS, schemas.INCOME_FACTS, schemas.FETCH_ERRORS)
    return sketches.approx_frequent_symbols({name: data.read(name) for name in feeds})
