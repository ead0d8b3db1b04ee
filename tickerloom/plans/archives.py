"""Jobs that compact and archive per-ticker downloads and past exports."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickerloom import schemas
from tickerloom.functions.dates import timestamp_literal
from tickerloom.operators.reshape import union_all
from tickerloom.schemas import OHLC, STOCK_DAY
from tickerloom.sources.csv_reports import PRICE_REPORT, ReportFolder
from tickerloom.sources.store import Table
from tickerloom.sources.ticker_folders import read_ticker_partitions

_PRICE_TYPES = StructType(
    [*schemas.SCHEMAS[schemas.HISTORY], StructField("formatted_date", DateType())]
)

# Number of independent 32-bit components in a checksum.
_CHECKSUM_PARTS = 4


def combine_ticker_files(folder: str, target: Table) -> DataFrame:
    """Overwrite ``target`` with all per-ticker price files and return control totals per stock."""
    schema = schemas.SCHEMAS[schemas.PRICE_BARS]
    target.replace(read_ticker_partitions(target.folder.spark, folder, schema))
    by_stock = target.read().groupBy("stock")
    return by_stock.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("seq").alias("n_distinct"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def price_export_history(reports: ReportFolder) -> DataFrame:
    """Summarize each exported price report by stock and flag the latest export."""
    by_run_and_stock = reports.read_archive(PRICE_REPORT, _PRICE_TYPES).groupBy(
        "run_ts", "stock"
    )
    return by_run_and_stock.agg(
        F.count("*").alias("n_rows"),
        F.max("formatted_date").alias("last_date"),
        F.max_by("close", "formatted_date").alias("last_close"),
        F.bool_or("is_latest").alias("is_latest"),
    )


def archive_price_exports(reports: ReportFolder, versions: Table) -> None:
    """Merge price reports newer than the last archived run into a table of row versions.

    A version holds the prices for one stock and date, with the ``first_run`` and ``last_run`` of
    the consecutive exports containing them. Previously archived exports need not still exist.
    """
    watermark = versions.version().batch_id
    archived_runs = (
        [] if watermark is None else [dt.datetime.min + dt.timedelta(seconds=watermark)]
    )
    new_runs = [
        run
        for run in reports.run_times(PRICE_REPORT)
        if not archived_runs or run > archived_runs[0]
    ]
    if not new_runs:
        return
    exports_df = reports.read_archive(PRICE_REPORT, _PRICE_TYPES, *new_runs)
    spans_df = exports_df.selectExpr(
        "stock",
        "formatted_date AS date",
        *OHLC,
        "run_ts AS first_run",
        "run_ts AS last_run"
    )
    if archived_runs:
        spans_df = spans_df.unionByName(versions.read())
    # Store the watermark in the table metadata, since an empty export has no rows to record it.
    new_watermark = (new_runs[-1] - dt.datetime.min) // dt.timedelta(seconds=1)
    versions.replace(
        _merge_adjacent_spans(spans_df, archived_runs + new_runs),
        batch_id=new_watermark,
    )


def rebuild_price_export(versions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Reconstruct the archived price report for ``run_ts``."""
    snapshot_df = versions.filter(
        timestamp_literal(run_ts).between(F.col("first_run"), F.col("last_run"))
    )
    return snapshot_df.withColumnRenamed("date", "formatted_date").select(
        *PRICE_REPORT.headers
    )


def prune_price_exports(reports: ReportFolder, versions: DataFrame) -> list[str]:
    """Prune price reports that can be rebuilt exactly from ``versions``, except the latest.

    Every row is rebuilt, and each report is reconciled with its rebuilt copy by row count and a
    128-bit checksum of all values, so neither side has to be shuffled.

    Reports written by ``reports`` itself are deleted. The others may still have readers, so their
    URIs are returned for a retention policy to delete.
    """
    older_runs = reports.run_times(PRICE_REPORT)[:-1]
    if not older_runs:
        return []
    exports_df = reports.read_archive(PRICE_REPORT, _PRICE_TYPES, *older_runs).drop(
        "is_latest"
    )
    runs = F.array(*map(timestamp_literal, older_runs))
    covered_runs = F.filter(
        runs, lambda run: run.between(F.col("first_run"), F.col("last_run"))
    )
    rebuilt_df = versions.select(F.explode(covered_runs), "stock", *OHLC, "date").toDF(
        *exports_df.columns
    )

    sides = [(exports_df, 1), (rebuilt_df, -1)]
    signed_df = union_all(df.withColumn("sign", F.lit(sign)) for df, sign in sides)
    terms = [F.lit(1), *_checksum_terms(exports_df.columns)]
    diffs_df = signed_df.groupBy("run_ts").agg(
        *[F.sum(F.col("sign") * term) for term in terms]
    )
    mismatched_runs = {run for run, *diffs in diffs_df.collect() if any(diffs)}
    verified_runs = [run for run in older_runs if run not in mismatched_runs]
    undeleted_runs = [
        run for run in verified_runs if not reports.withdraw(PRICE_REPORT, run)
    ]
    return [reports.location(PRICE_REPORT, run).uri for run in undeleted_runs]


def _checksum_terms(columns: list[str]) -> list[Column]:
    """Return a per-row hash for each component of an order-independent checksum."""
    # Hashing skips nulls, so null flags are needed to detect a price moving to an empty column.
    inputs = [*columns, *[F.isnull(name) for name in columns]]
    return [
        F.shiftright(F.xxhash64(F.lit(seed), *inputs), 32)
        for seed in range(_CHECKSUM_PARTS)
    ]


def _merge_adjacent_spans(spans: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Merge spans that have the same prices in consecutive ``runs``.

    An export has one row per stock and date, so the window size is bounded by the number of runs.
    Rows are partitioned by stock because consecutive days compress well.
    """
    window = Window.partitionBy(*STOCK_DAY).orderBy("first_run")
    prices = F.struct(*OHLC)
    all_runs = F.array(*map(timestamp_literal, runs))
    previous_run = F.get(
        all_runs, F.array_position(all_runs, F.col("first_run")).cast("int") - 2
    )
    is_continuation = (F.lag("last_run").over(window) == previous_run) & (
        F.lag(prices).over(window) == prices
    )
    span_start = F.max(
        F.when(~F.col("goes_on").eqNullSafe(True), F.col("first_run"))
    ).over(window)
    return (
        spans.repartition("stock")
        .withColumn("goes_on", is_continuation)
        .withColumn("first_run", span_start)
        .groupBy(*STOCK_DAY, *OHLC, "first_run")
        .agg(F.max("last_run").alias("last_run"))
    )
