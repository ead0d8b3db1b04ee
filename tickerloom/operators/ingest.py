"""Ingestion of raw bars and statement facts into rows with sequential ids for watchlist stocks."""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import (
    is_known_zone,
    local_date,
    local_time,
    timestamp_literal,
)
from tickerloom.functions.numbers import nan_to_null
from tickerloom.operators.cleaning import normalize_missing
from tickerloom.operators.conform import TOO_LONG, ValidationResult, fits_width
from tickerloom.operators.dedupe import keep_first, keep_last
from tickerloom.operators.ordering import (
    Running,
    assign_ids,
    running_totals,
    split_by_group_size,
)
from tickerloom.operators.reshape import union_aligned, union_all
from tickerloom.operators.skew import (
    HotKeys,
    find_hot_keys_from_counts,
    join_with_fanout,
    join_skewed,
    find_high_fanout_keys,
)
from tickerloom.schemas import (
    FETCH_ORDER,
    INCOME_TABLES,
    METRIC_DISPLAY_NAMES,
    METRICS,
    OHLCV,
    STOCK_DAY,
)
from tickerloom.session import map_concurrently, run_concurrently
from tickerloom.sources.scratch import materialize

# Start date of the retained price history.
HISTORY_START = dt.date(2014, 1, 1)

UNKNOWN_ZONE_REASON = "exchange_tz: unknown_zone"
LONG_SYMBOL_REASON = f"stock: {TOO_LONG}"
PRICE_FEED = "prices"
STATEMENT_KEY = ("stock", "freq", "date")
_STOCK_YEAR = ("stock", "year")


def watchlist_entries(watchlist: DataFrame) -> DataFrame:
    """Return ``pos`` and ``stock`` for non-null symbols, without deduplicating or normalizing."""
    return watchlist.select("pos", F.col("stock_symbol").alias("stock")).dropna(
        subset="stock"
    )


def filter_to_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows whose stock is on the watchlist. Repeated entries do not duplicate rows."""
    symbols = watchlist_entries(watchlist).select("stock").distinct()
    return join_skewed(df, symbols, ["stock"], "left_semi").select(*df.columns)


def to_exchange_time(bars: DataFrame) -> DataFrame:
    """Add ``local_ts`` and ``date`` in the exchange's time zone; null if the zone is unknown.

    The UTC date is not a substitute: midnight in Tokyo falls on the previous day in UTC.
    """
    return bars.withColumns(
        {
            "local_ts": local_time("ts", "exchange_tz"),
            "date": local_date("ts", "exchange_tz"),
        }
    )


def in_date_range(start: dt.date, end: dt.date | None = None) -> Column:
    """Return whether ``date`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    from_start = F.col("date") >= F.lit(start)
    return from_start if end is None else from_start & (F.col("date") < F.lit(end))


def filter_date_range(
    bars: DataFrame, start: dt.date = HISTORY_START, end: dt.date | None = None
) -> DataFrame:
    """Keep bars whose local ``date`` is in the range, replacing NaN with null.

    UTC offsets are always less than a day, so simple bounds on ``ts``, which are pushed down to
    the Parquet scan, are enough for most bars. Only those near a range boundary need an extra
    time zone conversion.
    """

    def midnight(day: dt.date, offset_days: int) -> Column:
        return timestamp_literal(
            dt.datetime.combine(day + dt.timedelta(offset_days), dt.time())
        )

    ts = F.col("ts")
    in_outer = ts >= midnight(start, -1)
    in_inner = ts >= midnight(start, 1)
    if end is not None:
        in_outer = in_outer & (ts < midnight(end, 1))
        in_inner = in_inner & (ts < midnight(end, -1))
    candidates = bars.filter(in_outer & is_known_zone("exchange_tz"))
    dated = candidates.withColumn("date", local_date("ts", "exchange_tz"))
    return normalize_missing(dated.filter(in_inner | in_date_range(start, end)))


def validate_bars(
    bars: DataFrame, start: dt.date = HISTORY_START, end: dt.date | None = None
) -> ValidationResult:
    """Accept valid bars in the date range, and reject unknown time zones and overlong symbols."""
    reason = F.when(~is_known_zone("exchange_tz"), UNKNOWN_ZONE_REASON)
    reason = reason.when(~fits_width("stock"), LONG_SYMBOL_REASON)
    return ValidationResult(
        filter_date_range(bars.filter(fits_width("stock")), start, end),
        bars.withColumn("reason", reason).dropna(subset="reason"),
    )


def latest_bars(
    bars: DataFrame, *value_cols: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_cols`` from the latest fetch for each stock, local date and ``per`` key."""
    keys = [*STOCK_DAY, *per]
    return keep_last(
        filter_date_range(bars).select(*keys, *value_cols, *FETCH_ORDER), keys
    )


def latest_bars_as_of(
    bars: DataFrame, times: Sequence[dt.datetime], *value_cols: str
) -> dict[dt.datetime, DataFrame]:
    """Return a point-in-time snapshot of the latest bars for each time, using a single pass."""
    cutoffs = {time: timestamp_literal(time) for time in sorted(times)}
    known_from = F.coalesce(
        *[F.when(F.col("fetched_at") <= ts, ts) for ts in cutoffs.values()]
    )
    fetched = bars.withColumn("known_from", known_from).dropna(subset="known_from")
    # A stock has at most one row per date and cutoff. Co-locating them improves compression.
    latest = latest_bars(fetched, *value_cols, per=["known_from"]).repartition("stock")
    replaced_at = F.lead("known_from").over(
        Window.partitionBy(*STOCK_DAY).orderBy("known_from")
    )
    versions = materialize(
        latest.withColumn("replaced_at", replaced_at).drop(*FETCH_ORDER)
    )

    def get_snapshot(cutoff: Column) -> DataFrame:
        not_replaced = F.col("replaced_at").isNull() | (F.col("replaced_at") > cutoff)
        current = versions.filter((F.col("known_from") <= cutoff) & not_replaced)
        return current.select(*STOCK_DAY, *value_cols)

    return {time: get_snapshot(cutoff) for time, cutoff in cutoffs.items()}


def clean_watchlist_bars(
    bars: DataFrame,
    watchlist: DataFrame,
    start: dt.date = HISTORY_START,
    end: dt.date | None = None,
) -> DataFrame:
    """Return the same prices as staging and cleaning the raw bars, without assigning ids."""
    valid_bars = validate_bars(bars, start, end).accepted.select(
        *STOCK_DAY, *OHLCV, "seq"
    )
    return filter_to_watchlist(
        keep_first(valid_bars, order=["seq"]).drop("seq"), watchlist
    )


def ingest_prices(
    bars: DataFrame,
    watchlist: DataFrame,
    start: dt.date = HISTORY_START,
    end: dt.date | None = None,
) -> DataFrame:
    """Return each watchlist entry's bars with ids from 0, ordered by entry, date and arrival.

    Duplicate bars are kept, and a symbol listed twice gets its bars twice. Cleaning removes both.
    """
    return PriceNumbering.count(bars, watchlist, start, end).number(bars)


@dataclass(frozen=True)
class PriceNumbering:
    """The id offset (``first_id``) for each watchlist entry and ``year``.

    Adding a bar's rank within its stock and year to the offset gives contiguous ids. This avoids
    globally sorting or copying the bars, and any subset of stocks can be numbered independently.
    """

    offsets: DataFrame
    crowded: HotKeys
    repeated: HotKeys
    start: dt.date
    end: dt.date | None

    @classmethod
    def count(
        cls,
        bars: DataFrame,
        watchlist: DataFrame,
        start: dt.date = HISTORY_START,
        end: dt.date | None = None,
    ) -> "PriceNumbering":
        entries = watchlist_entries(watchlist)
        counts, fanout_keys = run_concurrently(
            bars.sparkSession,
            lambda: materialize(
                _filter_and_add_year(bars, start, end).groupBy(*_STOCK_YEAR).count()
            ),
            lambda: find_high_fanout_keys(entries, ["stock"]),
        )
        entry_counts = join_skewed(entries, counts, ["stock"])
        offsets = running_totals(entry_counts, ["pos", "year"], "count", "first_id")
        offsets = materialize(offsets.select(*_STOCK_YEAR, "first_id"))
        return cls(
            offsets,
            find_hot_keys_from_counts(counts, _STOCK_YEAR),
            fanout_keys,
            start,
            end,
        )

    def number(self, bars: DataFrame) -> DataFrame:
        """Assign ids to ``bars``, which must contain every bar of each stock it includes."""
        dated = _filter_and_add_year(bars, self.start, self.end)
        aggs = {"rank": Running.count()}
        splits = split_by_group_size(dated, _STOCK_YEAR, ["date", "seq"], self.crowded)
        ranked = union_all(groups.scan(df, before=aggs) for df, groups in splits)
        joined = join_with_fanout(ranked, self.offsets, _STOCK_YEAR, self.repeated)
        row_id = F.col("first_id") + F.zeroifnull("rank")
        return joined.select(row_id.alias("id"), "date", *OHLCV, "stock")


def validate_prices(bars: DataFrame, watchlist: DataFrame) -> ValidationResult:
    """Return the valid rows of :func:`ingest_prices` and the rejected watchlist bars.

    A bar with an overlong symbol consumes an id, while one with an unknown time zone does not.
    """
    spark = bars.sparkSession
    has_known_zone = is_known_zone("exchange_tz")
    numbering, invalid_bars = run_concurrently(
        spark,
        lambda: PriceNumbering.count(bars, watchlist),
        lambda: materialize(bars.filter(~has_known_zone | ~fits_width("stock"))),
    )
    candidates = bars.filter(fits_width("stock"))
    accepted, too_long = map_concurrently(
        spark, numbering.number, [candidates, invalid_bars]
    )
    unknown_zone = filter_to_watchlist(invalid_bars.filter(~has_known_zone), watchlist)
    rejected = {LONG_SYMBOL_REASON: too_long, UNKNOWN_ZONE_REASON: unknown_zone}
    with_reasons = (
        df.withColumn("reason", F.lit(reason)) for reason, df in rejected.items()
    )
    return ValidationResult(accepted, union_aligned(with_reasons))


def pivot_latest_facts(
    facts: DataFrame, labels: Mapping[str, str] = METRIC_DISPLAY_NAMES
) -> DataFrame:
    """Pivot to one row per statement, with each metric's latest ``struct<fetched_at, seq, value>``.

    A period that has only metrics outside ``labels`` still produces a row.
    """
    fact = F.struct(*FETCH_ORDER, nan_to_null("value").alias("value"))
    latest = [
        F.max(F.when(F.col("metric") == label, fact)).alias(name)
        for name, label in labels.items()
    ]
    return (
        facts.withColumnRenamed("period_end", "date")
        .groupBy(*STATEMENT_KEY)
        .agg(*latest)
    )


def transpose_statements(
    facts: DataFrame, labels: Mapping[str, str] = METRIC_DISPLAY_NAMES
) -> DataFrame:
    """Pivot to one row per statement, with each metric's latest value, even if it is null."""
    values = {name: F.col(name)["value"] for name in labels}
    return pivot_latest_facts(facts, labels).withColumns(values)


def ingest_income(facts: DataFrame, watchlist: DataFrame, freq: str) -> DataFrame:
    """Return each watchlist entry's yearly or quarterly statements, latest first, with ids from 0."""
    statements = transpose_statements(facts.filter(F.col("freq") == freq)).drop("freq")
    joined = join_skewed(watchlist_entries(watchlist), statements, ["stock"])
    return assign_ids(joined, ["pos", F.desc("date")]).select(
        "id", "date", *METRICS, "stock"
    )


def symbol_coverage(
    watchlist: DataFrame, bars: DataFrame, facts: DataFrame, errors: DataFrame
) -> DataFrame:
    """Report a status per watchlist symbol and feed: ok (has data), error (only failures) or empty.

    A missing symbol never fails a run, so it is reported here instead.
    """
    feed_key = ["stock", "feed"]
    records = bars.select("stock", F.lit(PRICE_FEED).alias("feed"), "seq").unionByName(
        facts.select("stock", F.col("freq").alias("feed"), "seq").filter(
            F.col("feed").isin(*INCOME_TABLES)
        )
    )
    row_counts = records.distinct().groupBy(*feed_key).agg(F.count("*").alias("n_rows"))
    error_summary = (
        errors.distinct()
        .groupBy(*feed_key)
        .agg(
            F.count("*").alias("n_errors"),
            F.max_by("message", F.struct("failed_at", "seq")).alias("last_message"),
        )
    )
    symbols = watchlist_entries(watchlist).select("stock").distinct()
    expected = symbols.withColumn(
        "feed", F.explode(F.lit([PRICE_FEED, *INCOME_TABLES]))
    )
    status = F.when(F.col("n_rows") > 0, "ok").when(F.col("n_errors") > 0, "error")
    return (
        expected.join(row_counts, feed_key, "left")
        .join(error_summary, feed_key, "left")
        .fillna(0, ["n_rows", "n_errors"])
        .withColumn("status", status.otherwise("empty"))
        .select(*feed_key, "n_rows", "n_errors", "status", "last_message")
    )


def _filter_and_add_year(
    bars: DataFrame, start: dt.date, end: dt.date | None
) -> DataFrame:
    dated = filter_date_range(bars, start, end).select("stock", "date", "seq", *OHLCV)
    return dated.withColumn("year", F.year("date"))
