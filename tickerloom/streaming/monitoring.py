"""Streaming jobs that monitor fetch health, errors and recoveries."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import whole_seconds_between
from tickerloom.operators.ordering import Running, scan_groups
from tickerloom.operators.quotes import (
    DEFAULT_SITE,
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    QuoteSite,
    filter_ok_pages,
)
from tickerloom.schemas import FETCH_ERRORS, QUOTE_PAGES
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import BY_MONTH, PeriodPartitioning, TableStore
from tickerloom.streaming.job import StreamJob
from tickerloom.streaming.tables import (
    DeduplicationLedger,
    MergedTable,
    UpsertTable,
    merge_batch,
)

HEALTH_WINDOW = "1 hour"
HEALTH_SLIDE = "15 minutes"
# Maximum gap between consecutive errors in the same burst.
BURST_GAP = dt.timedelta(minutes=10)
# A success after this interval counts as a new fetch, not a retry of the failed one.
MAX_RECOVERY_WAIT = dt.timedelta(days=1)

QUOTE_FEED = "quote"
_STOCK_FEED_KEY = ("stock", "feed")


class FetchHealth(StreamJob):
    """Count quote site responses per one-hour sliding window to detect throttling and outages."""

    inputs = (QUOTE_PAGES,)

    def __init__(self, store: TableStore):
        super().__init__(store, "fetch_health", PeriodPartitioning("window_start"))
        self.ledger = DeduplicationLedger(
            store.table("answers", PeriodPartitioning("fetched_at"))
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        return pages.select("seq", "status", "fetched_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        status = F.col("status")
        counts = self.ledger.admit(batch_df, batch_id).select(
            F.window("fetched_at", HEALTH_WINDOW, HEALTH_SLIDE)["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("n_pages"),
            status.eqNullSafe(HTTP_OK).cast("int").alias("n_ok"),
            status.eqNullSafe(HTTP_TOO_MANY_REQUESTS).cast("int").alias("n_throttled"),
        )
        merge_batch(self.output, counts, _sum_window_counts, batch_id)


class ErrorBursts(StreamJob):
    """Sessionize fetch errors into bursts per stock and feed, producing one row per incident.

    Each batch recomputes only the stored bursts within ``BURST_GAP`` of its errors' time range.
    A late-arriving error can merge two bursts.
    """

    inputs = (FETCH_ERRORS,)

    def __init__(self, store: TableStore):
        super().__init__(store, "error_bursts", PeriodPartitioning("last_failed_at"))
        self.ledger = DeduplicationLedger(
            store.table("errors", PeriodPartitioning("failed_at"))
        )
        self.bursts = UpsertTable(
            store.table("burst_revisions", self.output.periods),
            (*_STOCK_FEED_KEY, "last_failed_at"),
        )

    def prepare(self, errors: DataFrame) -> DataFrame:
        return errors

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        errors = self.ledger.admit(batch_df, batch_id)
        new_bursts = errors.select(
            *_STOCK_FEED_KEY,
            F.col("failed_at").alias("first_failed_at"),
            F.col("failed_at").alias("last_failed_at"),
            F.lit(1).alias("n_errors"),
            F.struct("failed_at", "seq", "message").alias("latest"),
        )
        affected_bursts = (
            self._within_reach(errors) if self.bursts.exists() else new_bursts.limit(0)
        )
        self.bursts.revise(
            affected_bursts,
            merge_bursts(new_bursts.unionByName(affected_bursts)),
            batch_id,
        )

        affected_keys, bursts = self.bursts.last_revision()
        output_df = bursts.withColumn("last_message", F.col("latest.message")).drop(
            "latest"
        )
        self.output.replace_keys(affected_keys, output_df)

    def _within_reach(self, errors: DataFrame) -> DataFrame:
        lower_bound = F.min("failed_at") - BURST_GAP
        upper_bound = F.max("failed_at") + BURST_GAP
        first_month = errors.agg(F.trunc(lower_bound.cast("date"), "month")).first()[0]
        stored = self.bursts.read(since=first_month or dt.date.max)
        bounds = errors.groupBy(*_STOCK_FEED_KEY).agg(
            lower_bound.alias("opens"), upper_bound.alias("closes")
        )
        overlaps = (stored.last_failed_at >= bounds.opens) & (
            stored.first_failed_at <= bounds.closes
        )
        return (
            stored.join(bounds, list(_STOCK_FEED_KEY))
            .filter(overlaps)
            .select(*stored.columns)
        )


class QuoteRecovery(StreamJob):
    """Match each failed quote fetch to the next successful one to show what still needs a retry.

    Either stream may lag the other. Each batch is matched against stored attempts for the same
    stock on the same or adjacent days. Once set, an error's recovery time can only move earlier.
    """

    inputs = (FETCH_ERRORS, QUOTE_PAGES)

    def __init__(self, store: TableStore, site: QuoteSite = DEFAULT_SITE):
        super().__init__(store, "quote_recovery", PeriodPartitioning("failed_at"))
        self.site = site
        self.attempts = MergedTable(
            store.table("attempts", BY_MONTH), lambda df: df.distinct()
        )

    def prepare(self, errors: DataFrame, pages: DataFrame) -> DataFrame:
        failures = errors.filter(F.col("feed") == QUOTE_FEED).select(
            "stock", F.col("failed_at").alias("at"), F.col("seq").alias("error_seq")
        )
        successes = filter_ok_pages(pages).select(
            self.site.stock_of(F.col("url")).alias("stock"),
            F.col("fetched_at").alias("at"),
        )
        attempts = failures.unionByName(
            successes.dropna(subset="stock"), allowMissingColumns=True
        )
        return attempts.withColumn("date", F.col("at").cast("date"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.attempts.add(batch_df, batch_id)
        max_days = MAX_RECOVERY_WAIT.days
        lookup_date = F.explode(
            F.sequence(F.date_sub("date", max_days), F.date_add("date", max_days))
        )
        affected_keys = (
            self.attempts.last_added()
            .select("stock", lookup_date.alias("date"))
            .distinct()
        )
        candidate_attempts = materialize(self.attempts.read_matching(affected_keys))
        merge_batch(
            self.output,
            match_recoveries(candidate_attempts),
            _get_earliest_recoveries,
            batch_id,
        )


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge bursts of the same stock and feed that overlap or are at most ``BURST_GAP`` apart.

    Bursts starting in the same tumbling window of length ``BURST_GAP`` always merge, so they are
    pre-aggregated. This limits each window partition to 144 rows per day, even in a retry storm.
    """
    agg_exprs = [
        F.min("first_failed_at").alias("first_failed_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.sum("n_errors").alias("n_errors"),
        F.max("latest").alias("latest"),
    ]
    tumbling_window = F.window("first_failed_at", f"{BURST_GAP.seconds} seconds")
    window_spec = Window.partitionBy(*_STOCK_FEED_KEY).orderBy("first_failed_at")
    max_prior_end = F.max("last_failed_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy(*_STOCK_FEED_KEY, tumbling_window)
        .agg(*agg_exprs)
        .withColumn("after_gap", F.col("first_failed_at") > max_prior_end + BURST_GAP)
        .withColumn("burst", F.count_if("after_gap").over(window_spec))
        .groupBy(*_STOCK_FEED_KEY, "burst")
        .agg(*agg_exprs)
        .drop("burst")
    )


def match_recoveries(attempts: DataFrame) -> DataFrame:
    """Match each failed attempt to the stock's next success within ``MAX_RECOVERY_WAIT``.

    Failures have a non-null ``error_seq``. One backward scan per stock avoids joining errors to
    pages. A success with the same timestamp as an error sorts before it and does not count.
    """
    is_success = F.col("error_seq").isNull()
    lookahead_aggs = {"next_success": Running.min(F.when(is_success, F.col("at")))}
    with_next_success = scan_groups(
        attempts, ["stock"], ["at", "error_seq"], after=lookahead_aggs
    )
    within_max_wait = F.col("next_success") <= F.col("at") + MAX_RECOVERY_WAIT
    return with_next_success.filter(~is_success).select(
        "error_seq",
        "stock",
        F.col("at").alias("failed_at"),
        F.when(within_max_wait, F.col("next_success")).alias("recovered_at"),
    )


def _sum_window_counts(windows: DataFrame) -> DataFrame:
    agg_exprs = [F.sum(name).alias(name) for name in ("n_pages", "n_ok", "n_throttled")]
    n_pages, n_ok = F.col("n_pages"), F.col("n_ok")
    derived_cols = {
        "n_failed": n_pages - n_ok - F.col("n_throttled"),
        "ok_share": n_ok / n_pages,
    }
    return windows.groupBy("window_start").agg(*agg_exprs).withColumns(derived_cols)


def _get_earliest_recoveries(recoveries: DataFrame) -> DataFrame:
    by_error = recoveries.groupBy("error_seq", "stock", "failed_at")
    earliest = by_error.agg(F.min("recovered_at").alias("recovered_at"))
    return earliest.withColumn(
        "wait_seconds", whole_seconds_between("failed_at", "recovered_at")
    )
