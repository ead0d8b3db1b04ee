"""Data quality checks that flag bad input before it is masked by cleaning or published."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.analytics.series import by_stock_and_date, get_valid_closes
from tickerloom.functions.numbers import (
    any_true,
    array_median,
    is_finite,
    is_finite_positive,
)
from tickerloom.functions.quote_text import ascii_upper
from tickerloom.operators import quotes as scraping
from tickerloom.operators.conform import ValidationResult, schema_violations
from tickerloom.operators.ingest import latest_bars
from tickerloom.operators.ordering import Running, scan_groups
from tickerloom.operators.quotes import DEFAULT_SITE, QuoteSite
from tickerloom.operators.reshape import union_tagged
from tickerloom.operators.skew import join_skewed
from tickerloom.schemas import (
    FETCH_ORDER,
    MAX_LENGTHS,
    OHLCV,
    QUOTE_FIELDS,
    QUOTES,
    SCHEMAS,
    STOCK_DAY,
)
from tickerloom.sources.scratch import materialize

_PADDING_CHARS = " \t\N{NO-BREAK SPACE}"
# Stored and landed closes are on the same scale if their median ratio is within this range.
_SAME_SCALE_BOUNDS = (0.99, 1.01)


def find_watchlist_problems(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Find blank, duplicate, overlong and unknown watchlist symbols, and suggest corrections."""
    symbol = F.col("stock_symbol")
    trimmed = F.btrim(symbol, F.lit(_PADDING_CHARS))
    normalized = ascii_upper(trimmed)
    known_stocks = bars.select("stock").distinct()
    symbols = (
        watchlist.groupBy(symbol)
        .agg(F.min("pos").alias("first_pos"))
        .join(known_stocks.toDF("exact"), symbol == F.col("exact"), "left")
        .join(
            known_stocks.toDF("suggestion"), normalized == F.col("suggestion"), "left"
        )
    )
    failed_checks = _true_condition_names(
        repeated=F.col("pos") > F.col("first_pos"),
        too_long=F.length(symbol) > MAX_LENGTHS["stock"],
        unknown=F.col("exact").isNull(),
    )
    problems = F.when(trimmed != "", failed_checks).otherwise(F.lit(["blank"]))
    suggestion = F.when(F.col("problem") == "unknown", F.col("suggestion"))
    return (
        join_skewed(watchlist, symbols, ["stock_symbol"], "left")
        .withColumn("problem", F.explode(problems))
        .select("pos", symbol, "problem", suggestion.alias("suggestion"))
    )


def check_price_rules(prices: DataFrame) -> ValidationResult:
    """Split cleaned bars into valid rows and rejected rows, with violations listed in ``rules``."""
    open_, high, low, close, volume = (
        F.when(is_finite(name), F.col(name)) for name in OHLCV
    )
    is_out_of_range = (F.greatest(open_, close) > high) | (F.least(open_, close) < low)
    rules = {
        "missing_price": any_true(
            price.isNull() for price in (open_, high, low, close)
        ),
        "non_positive_price": F.least(open_, high, low, close) <= 0,
        "high_below_low": high < low,
        "outside_range": (high >= low) & is_out_of_range,
        "bad_volume": volume.isNull() | (volume < 0),
    }
    is_invalid = any_true(rules.values())
    rejected = prices.filter(is_invalid).withColumn(
        "rules", _true_condition_names(**rules)
    )
    return ValidationResult(prices.filter(~is_invalid), rejected)


def detect_price_spikes(
    prices: DataFrame,
    factor: float = 3.0,
    window_radius: int = 5,
    min_neighbours: int = 4,
) -> DataFrame:
    """Find closes that deviate from the median of neighbouring closes by more than ``factor``."""
    window = by_stock_and_date()
    offsets = [offset for offset in range(-window_radius, window_radius + 1) if offset]
    neighbours = {
        f"close_{window_radius + i}": F.lag("close", i).over(window) for i in offsets
    }
    close, ratio = F.col("close"), F.col("ratio")
    # The median lies between the min and max, so prefilter on those and sort only the candidates.
    is_candidate = (close / F.least(*neighbours) > factor) | (
        close / F.greatest(*neighbours) < 1 / factor
    )
    return (
        get_valid_closes(prices)
        .withColumns(neighbours)
        .filter(is_candidate)
        .withColumn("around", F.array_compact(F.array(*neighbours)))
        .filter(F.size("around") >= min_neighbours)
        .select(*STOCK_DAY, close, array_median("around").alias("local_median"))
        .withColumn("ratio", close / F.col("local_median"))
        .filter((ratio > factor) | (ratio < 1 / factor))
    )


def detect_price_restatements(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each stock's latest landed closes with its stored closes.

    A median ratio that deviates from 1 means a split rescaled the whole history, which then
    requires a full reload rather than an append.
    """
    stored = prices.select(*STOCK_DAY, F.struct("close").alias("old"))
    landed = latest_bars(bars, "close").select(
        *STOCK_DAY, F.struct("close").alias("new")
    )
    old, new = F.col("old.close"), F.col("new.close")
    is_matched = F.col("old").isNotNull() & F.col("new").isNotNull()
    stocks = stored.join(landed, list(STOCK_DAY), "full").groupBy("stock")
    stocks = stocks.agg(
        F.count_if(F.col("old").isNull()).alias("n_added"),
        F.count_if(F.col("new").isNull()).alias("n_dropped"),
        F.count_if(is_matched).alias("n_common"),
        F.count_if(is_matched & ~old.eqNullSafe(new)).alias("n_changed"),
        F.median(F.when(is_finite_positive(old, new), old / new)).alias("median_ratio"),
    )
    is_rescaled = ~F.col("median_ratio").between(*_SAME_SCALE_BOUNDS)
    return stocks.withColumn("rescaled", F.coalesce(is_rescaled, F.lit(False)))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every double column.

    Reports null, non-finite, zero and negative counts, plus the exact distinct count, minimum
    and maximum of the finite values.
    """

    def count_values(df: DataFrame) -> DataFrame:
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        # Add a zero-weight placeholder row so an empty table's columns still appear in the profile.
        null_cols = [F.lit(None).cast("double").alias(name) for name in double_cols]
        placeholder = df.sparkSession.range(1, numPartitions=1).select(
            *null_cols, F.lit(0)
        )
        weighted = df.select(*double_cols, F.lit(1).alias("n")).union(placeholder)
        unpivoted = weighted.unpivot("n", double_cols, "column_name", "value")
        return unpivoted.groupBy("column_name", "value").agg(F.sum("n").alias("n"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    finite_value = F.when(is_finite("value"), F.col("value"))
    counts = union_tagged(
        {name: count_values(df) for name, df in tables.items()}, "table_name"
    )
    return counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"),
        count_rows_where(F.col("value").isNull()).alias("n_null"),
        count_rows_where(~is_finite("value")).alias("n_not_finite"),
        count_rows_where(finite_value == 0).alias("n_zero"),
        count_rows_where(finite_value < 0).alias("n_negative"),
        F.count(finite_value).alias("n_distinct"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def check_quote_fields(
    pages: DataFrame, site: QuoteSite = DEFAULT_SITE
) -> ValidationResult:
    """Split successful responses into schema-valid rows and rejected rows with ``problems``."""
    parsed = _parse_successful_responses(pages, site)
    checked = parsed.withColumn("problems", schema_violations(parsed, SCHEMAS[QUOTES]))
    is_valid = F.size("problems") == 0
    return ValidationResult(
        checked.filter(is_valid).drop("problems"), checked.filter(~is_valid)
    )


def detect_quote_layout_drift(
    pages: DataFrame, site: QuoteSite = DEFAULT_SITE
) -> DataFrame:
    """Count daily successful responses that have the stats panel, lost it, or have each field.

    Snapshots store a missing field as 0, so a site redesign would otherwise go undetected.
    """
    previous = {"previous": Running.max(F.struct(*FETCH_ORDER, "has_panel"))}
    with_previous = scan_groups(
        _parse_successful_responses(pages, site), ["url"], FETCH_ORDER, before=previous
    )
    return with_previous.groupBy(
        F.col("fetched_at").cast("date").alias("fetch_date")
    ).agg(
        F.count("*").alias("n_pages"),
        F.count_if("has_panel").alias("n_with_panel"),
        *[F.count(name).alias(f"n_{name}") for name in QUOTE_FIELDS],
        F.count_if(F.col("previous.has_panel") & ~F.col("has_panel")).alias(
            "n_lost_panel"
        ),
    )


def find_stale_quote_runs(quotes: DataFrame, min_snapshots: int = 3) -> DataFrame:
    """Find runs of consecutive unchanged snapshots, which indicate a cached or delisted page."""
    window = by_stock_and_date()
    quote_values = F.struct(*QUOTE_FIELDS)
    return (
        quotes.withColumns(
            {
                "changed": ~quote_values.eqNullSafe(F.lag(quote_values).over(window)),
                "is_latest": F.lead("date").over(window).isNull(),
            }
        )
        .withColumn(
            "first_date", F.max(F.when(F.col("changed"), F.col("date"))).over(window)
        )
        .groupBy("stock", "first_date")
        .agg(
            F.max("date").alias("last_date"),
            F.count("*").alias("n_snapshots"),
            *[F.any_value(name).alias(name) for name in QUOTE_FIELDS],
            F.bool_or("is_latest").alias("is_current"),
        )
        .filter(F.col("n_snapshots") >= min_snapshots)
    )


def _parse_successful_responses(pages: DataFrame, site: QuoteSite) -> DataFrame:
    """Parse raw fields from HTTP 200 responses, deduplicate, and materialize to avoid reparsing."""
    panels = scraping.detect_stats_panel(scraping.filter_ok_pages(pages), site)
    return materialize(scraping.pivot_quote_stats(panels).distinct())


def _true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )
