"""Tests that dividends and splits are applied once, even when a bar is fetched multiple times."""

from tests.support import (
    FIRST_DAY,
    assert_same_rows,
    frame,
    parse_timestamp,
    create_prices_df,
    collect_rows,
    get_sample_data_dir,
)
from tickerloom import schemas
from tickerloom.analytics import corporate_actions
from tickerloom.analytics.quality import detect_price_restatements
from tickerloom.sources.inputs import MarketData


def bars(spark, *rows):
    """Create raw price bars from (stock, date, close, dividend, split) rows. Later rows are newer."""
    landed_rows = [
        (
            seq,
            stock,
            parse_timestamp(date),
            "UTC",
            *[close] * 4,
            100.0,
            dividend,
            split,
            parse_timestamp("2017-03-01"),
        )
        for seq, (stock, date, close, dividend, split) in enumerate(rows)
    ]
    return frame(spark, landed_rows, schemas.PRICE_BARS)


def test_dividends_are_reinvested_at_latest_valid_close(spark):
    bars_df = bars(
        spark,
        ("A", "2016-01-04", 10.0, 5.0, 0.0),
        ("A", "2016-01-05", 8.0, 9.0, 0.0),
        ("A", "2016-01-05", 8.0, 2.0, 0.0),
        ("A", "2016-01-06", None, 8.0, 0.0),
        ("A", "2016-01-07", 4.0, 0.0, 0.0),
    )
    index_df = corporate_actions.total_return_index(bars_df).drop("stock", "date")
    assert_same_rows(index_df, [(100, 100), (80, 100), (40, 100)])


def test_history_is_adjusted_only_for_splits_after_last_stored_date(spark):
    history_df = create_prices_df(
        spark, {"TWICE": [60, 60], "KNOWN": [60, 60], "REVOKED": [60, 60]}
    )
    bars_df = bars(
        spark,
        *[("TWICE", "2015-02-02", 10.0, 0.0, 2.0)] * 3,
        ("TWICE", "2015-03-02", 10.0, 0.0, 3.0),
        ("KNOWN", "2015-01-02", 60.0, 0.0, 2.0),
        ("REVOKED", "2015-02-02", 30.0, 0.0, 2.0),
        ("REVOKED", "2015-02-02", 60.0, 0.0, 0.0),
    )
    adjusted_df = corporate_actions.split_adjusted_prices(history_df, bars_df)
    assert_same_rows(
        adjusted_df.filter(adjusted_df.date == FIRST_DAY).select(
            "stock", "close", "volume"
        ),
        [("TWICE", 10, 600), ("KNOWN", 60, 100), ("REVOKED", 60, 100)],
    )


def test_split_adjusted_sample_prices_match_provider_scale(spark):
    data = MarketData(spark, get_sample_data_dir("sf0.1"))

    def collect_rescaled_rows(prices_df) -> list[tuple]:
        return collect_rows(
            detect_price_restatements(prices_df, data.bars).filter("rescaled")
        )

    assert collect_rescaled_rows(data.prices)
    assert not collect_rescaled_rows(
        corporate_actions.split_adjusted_prices(data.prices, data.bars)
    )
