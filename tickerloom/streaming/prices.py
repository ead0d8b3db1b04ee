"""Streaming jobs that maintain tables derived from incoming price bars."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.analytics.series import aggregate_bars
from tickerloom.functions.numbers import is_finite
from tickerloom.operators import valuation
from tickerloom.operators.cleaning import add_formatted_date
from tickerloom.operators.dedupe import keep_first
from tickerloom.operators.ingest import (
    filter_date_range,
    filter_to_watchlist,
    validate_bars,
)
from tickerloom.schemas import FETCH_ORDER, OHLCV, PE_RATIOS, PRICE_BARS, STOCK_DAY
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import BY_YEAR_AND_STOCK, PeriodPartitioning, TableStore
from tickerloom.streaming.job import StreamJob
from tickerloom.streaming.tables import MergedTable, merge_batch

_STOCK_WEEK_KEY = ("stock", "week_start")
_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


class CleanPrices(StreamJob):
    """Validate and deduplicate watchlist prices, keeping the first bar received per stock and date."""

    inputs = (PRICE_BARS,)

    def __init__(self, store: TableStore, watchlist: DataFrame):
        super().__init__(store, "prices", BY_YEAR_AND_STOCK)
        self.watchlist = watchlist
        self.quarantine = MergedTable(
            store.table("quarantined_prices", PeriodPartitioning("fetched_at")),
            lambda df: df.distinct(),
        )

    def prepare(self, bars: DataFrame) -> DataFrame:
        return bars.drop("dividends", "stock_splits")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validation = validate_bars(filter_to_watchlist(batch_df, self.watchlist))
        prices = validation.accepted.select(*STOCK_DAY, "seq", *OHLCV)
        merge_batch(self.output, prices, _deduplicate_bars, batch_id)
        self.quarantine.add(validation.rejected, batch_id)


class PeRatios(StreamJob):
    """Compute the historical P/E ratio for each cleaned yearly statement.

    A month's last trading day can only move forward, so bars for earlier days can be discarded.
    The only state required is the calendar (twelve rows per year) and the ratios.
    """

    inputs = (PRICE_BARS,)
    _KEY = ("stock", "statement_date")
    _FIGURES = ("formatted_date", "average_value", "diluted_eps", "pe_ratio")

    def __init__(self, store: TableStore, yearly: DataFrame):
        super().__init__(store, PE_RATIOS, PeriodPartitioning("formatted_date", "year"))
        self.yearly = yearly
        self.calendar = MergedTable(
            store.table("last_trading_days"), valuation.last_trading_day
        )
        self.ratios = store.table("ratio_arrivals", self.output.periods)

    def prepare(self, bars: DataFrame) -> DataFrame:
        return filter_date_range(bars).select(*STOCK_DAY, "seq", "high", "low")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.calendar.add(batch_df, batch_id)
        month_ends = {row.date for row in self.calendar.read().collect()}
        batch_month_ends = month_ends & {
            row.date for row in self.calendar.last_added().collect()
        }

        month_end_bars = add_formatted_date(
            _deduplicate_bars(batch_df.filter(F.col("date").isin(batch_month_ends)))
        )
        joined_df = valuation.join_prices_income(month_end_bars, self.yearly)
        ratios = valuation.add_pe_ratio(valuation.add_mid_price(joined_df))
        ratios = ratios.select(*self._KEY, *self._FIGURES, "seq")

        affected_years = {day.replace(month=1, day=1) for day in batch_month_ends}
        if self.ratios.exists():
            retained_ratios = self.ratios.read(affected_years).filter(
                F.col("formatted_date").isin(month_ends)
            )
            ratios = ratios.unionByName(retained_ratios)
        self.ratios.replace_periods(
            keep_first(ratios, self._KEY, ["seq"]), affected_years
        )
        self.output.replace_periods(
            self.ratios.read(affected_years).drop("seq"), affected_years
        )


class WeeklyBars(StreamJob):
    """Aggregate the latest fetched bar for each day into weekly bars.

    The state stores each day's bar and fetch order in a separate column, so a correction fully
    overwrites that day's bar. Each batch recomputes only the affected weeks.
    """

    inputs = (PRICE_BARS,)

    def __init__(self, store: TableStore):
        super().__init__(
            store, "weekly_bars", replace(BY_YEAR_AND_STOCK, column="week_start")
        )
        self.weeks = MergedTable(
            store.table("days_by_week", self.output.periods), _merge_latest_daily_bars
        )

    def prepare(self, bars: DataFrame) -> DataFrame:
        bar = F.struct(*FETCH_ORDER, "date", *OHLCV)
        day_cols = [
            F.when(F.weekday("date") == i, bar).alias(day)
            for i, day in enumerate(_WEEKDAYS)
        ]
        week_start = F.trunc("date", "week").alias("week_start")
        return filter_date_range(bars).select("stock", week_start, *day_cols)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weeks.add(batch_df, batch_id)
        affected_keys = self.weeks.last_added().select(*_STOCK_WEEK_KEY)
        daily_bars = self.weeks.read_matching(affected_keys).select(
            *_STOCK_WEEK_KEY, F.inline(F.array(*_WEEKDAYS))
        )
        self.output.replace_keys(
            affected_keys, aggregate_bars(daily_bars, _STOCK_WEEK_KEY)
        )


class PriceCorrections(StreamJob):
    """Track trading days for which the provider sent conflicting close prices.

    Each batch reads stored closes only from the affected year partitions and stock buckets.
    """

    inputs = (PRICE_BARS,)

    def __init__(self, store: TableStore):
        super().__init__(store, "price_corrections", BY_YEAR_AND_STOCK)
        self.closes = MergedTable(
            store.table("closes", BY_YEAR_AND_STOCK), DataFrame.distinct
        )

    def prepare(self, bars: DataFrame) -> DataFrame:
        valid_bars = filter_date_range(bars.filter(is_finite("close")))
        return valid_bars.select(*STOCK_DAY, "close", *FETCH_ORDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.closes.add(batch_df, batch_id)
        affected_keys = self.closes.last_added().select(*STOCK_DAY).distinct()
        # Compare min and max close first so only the few conflicting days need the full aggregation.
        by_stock_day = self.closes.read_periods_of(affected_keys).groupBy(*STOCK_DAY)
        conflicts = by_stock_day.agg(
            (F.min("close") < F.max("close")).alias("differ")
        ).filter("differ")
        conflict_keys = materialize(
            conflicts.drop("differ").join(affected_keys, list(STOCK_DAY), "left_semi")
        )
        self.output.replace_keys(
            conflict_keys,
            find_conflicting_closes(self.closes.read_matching(conflict_keys)),
        )


def find_conflicting_closes(bars: DataFrame) -> DataFrame:
    """Summarise each stock and date with conflicting close prices. Expects distinct input rows."""
    fetch_order = F.struct(*FETCH_ORDER)
    close_stats = bars.groupBy(*STOCK_DAY, "close").agg(
        F.count("*").alias("n_bars"),
        F.min(fetch_order).alias("first"),
        F.max(fetch_order).alias("last"),
    )
    daily_stats = close_stats.groupBy(*STOCK_DAY).agg(
        F.sum("n_bars").alias("n_bars"),
        F.count("*").alias("n_closes"),
        F.min_by("close", "first").alias("first_close"),
        F.max_by("close", "last").alias("last_close"),
        F.max("last.fetched_at").alias("last_fetched_at"),
    )
    return daily_stats.filter(F.col("n_closes") > 1)


def _deduplicate_bars(bars: DataFrame) -> DataFrame:
    return keep_first(bars, order=["seq"])


def _merge_latest_daily_bars(weeks: DataFrame) -> DataFrame:
    return weeks.groupBy(*_STOCK_WEEK_KEY).agg(
        *[F.max(day).alias(day) for day in _WEEKDAYS]
    )
