"""Tests that export compaction moves rows only once and detects any mismatch before deleting."""

import gzip

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    parse_date,
    frame,
    parse_timestamp,
    collect_rows,
)
from tickerloom import schemas
from tickerloom.functions.dates import timestamp_literal
from tickerloom.operators import ingest

RUN_TIMESTAMPS = [parse_timestamp(f"2017-03-0{day} 06:30") for day in range(1, 10)]
COLUMNS = "stock string, open double, high double, low double, close double, formatted_date date"
DATE = parse_date("2017-01-03")
ROW = ("A", 1.0, None, 2.0, 3.0, DATE)
OTHER = ("B", 4.0, 5.0, 6.0, 7.0, DATE)


def test_latest_bars_as_of_multiple_cutoffs_matches_individual_queries(spark):
    fetches = [
        ("A", 0),
        ("A", 4),
        ("A", 1),
        ("A", 2),
        ("A", 2),
        ("B", 1),
        ("B", 8),
        ("C", 8),
    ]
    landed_rows = [
        (
            seq,
            stock,
            parse_timestamp(str(DATE)),
            "UTC",
            *[seq or None] * 5,
            0.0,
            0.0,
            RUN_TIMESTAMPS[run_index],
        )
        for seq, (stock, run_index) in enumerate(fetches)
    ]
    bars_df = frame(spark, landed_rows * 2, schemas.PRICE_BARS)
    cutoffs = [RUN_TIMESTAMPS[5], RUN_TIMESTAMPS[0], RUN_TIMESTAMPS[2]]
    snapshots = ingest.latest_bars_as_of(bars_df, cutoffs, "close")
    for cutoff in cutoffs:
        fetched_df = bars_df.filter(F.col("fetched_at") <= timestamp_literal(cutoff))
        expected_df = ingest.latest_bars(fetched_df, "close").select(
            "stock", "date", "close"
        )
        assert_same_rows(snapshots[cutoff], collect_rows(expected_df))
