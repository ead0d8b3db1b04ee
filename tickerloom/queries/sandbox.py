"""Temporary output locations for the built-in queries, and fixed dates for reproducibility."""

import datetime as dt

from pyspark.sql import SparkSession

from tickerloom.sources.csv_reports import ReportFolder
from tickerloom.sources.scratch import create_temp_dir, new_scratch_dir
from tickerloom.sources.store import TableStore

RUN_TS = dt.datetime(2017, 4, 1, 6, 30, 5)
BACKFILL_START = dt.date(2016, 10, 1)
BACKFILL_END = dt.date(2017, 1, 1)
TRAINING_CUTOFF = dt.date(2016, 1, 1)


def new_store(spark: SparkSession) -> TableStore:
    return TableStore(create_temp_dir(spark, "store"))


def new_report_folder(spark: SparkSession, compressed: bool = False) -> ReportFolder:
    return ReportFolder(new_scratch_dir(spark, "reports"), compressed)
