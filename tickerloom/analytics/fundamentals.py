"""Income statement analytics: trailing sums, growth, reconciliation and restatements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.analytics.series import by_stock_and_date
from tickerloom.functions.numbers import is_finite, divide_if_positive, sum_columns
from tickerloom.operators.asof import asof_join
from tickerloom.operators.cleaning import normalize_missing
from tickerloom.operators.dedupe import keep_last
from tickerloom.operators.ingest import STATEMENT_KEY, transpose_statements
from tickerloom.operators.ordering import OrderedGroups, Running, split_by_group_size
from tickerloom.operators.reshape import union_all, union_tagged
from tickerloom.schemas import FETCH_ORDER, METRIC_DISPLAY_NAMES, METRICS, STOCK_DAY

# Fiscal period end dates vary, so gaps between periods are expressed as ranges of days.
THREE_QUARTERS_DAYS = (250, 300)
PRIOR_YEAR_LAG_BOUNDS = {"min_days": 350, "max_days": 380}
FISCAL_YEAR_LOOKBACK_DAYS = 330
# Quarterly earnings older than this are considered stale.
MAX_QUARTER_AGE_DAYS = 180

# Sums of reported values are rounded to this many decimals to remove floating-point noise.
DECIMALS = 4
# Allowed difference between reported and derived values. The larger tolerance applies.
ABSOLUTE_TOLERANCE = 0.025
RELATIVE_TOLERANCE = 0.005

# Provider labels of the line items used to validate staged metrics.
_IDENTITY_CHECK_LABELS = {
    "cost": "Cost Of Revenue",
    "net_income": "Net Income",
    "shares": "Diluted Average Shares",
}

_STATEMENT_KEY = ("stock", "freq", "period_end")
_CELL_KEY = (*_STATEMENT_KEY, "metric")


def compute_ttm_sums(quarterly: DataFrame) -> DataFrame:
    """Compute trailing-twelve-month (TTM) sums per quarter, or null if a quarter is missing."""
    window = by_stock_and_date()
    first_date = F.lag("date", 3).over(window)
    is_consecutive = F.datediff("date", first_date).between(*THREE_QUARTERS_DAYS)

    def sum_ttm(metric: str) -> Column:
        total = sum_columns(
            F.lag(metric, offset).over(window) for offset in (3, 2, 1, 0)
        )
        return F.when(is_consecutive, F.round(total, DECIMALS))

    return quarterly.select(
        *STOCK_DAY,
        F.when(is_consecutive, first_date).alias("first_date"),
        sum_ttm("gross_profit").alias("ttm_gross_profit"),
        sum_ttm("total_revenue").alias("ttm_revenue"),
        sum_ttm("diluted_eps").alias("ttm_eps"),
    )


def compute_ttm_income(quarterly: DataFrame) -> DataFrame:
    """Return TTM sums only where four consecutive quarters are available."""
    return compute_ttm_sums(quarterly).dropna(subset="first_date")


def with_trailing_eps(df: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Add ``quarter_date`` and ``ttm_eps`` (even if null) from the latest non-stale quarter."""
    earnings = compute_ttm_sums(quarterly).select(*STOCK_DAY, "ttm_eps")
    matched = asof_join(df, earnings, "quarter", max_days=MAX_QUARTER_AGE_DAYS)
    quarter_date = F.col("quarter.date").alias("quarter_date")
    return matched.select(*df.columns, quarter_date, "quarter.ttm_eps")


def union_statements(yearly: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Union yearly and quarterly statements, tagging each row with ``freq``."""
    statements = union_tagged({"yearly": yearly, "quarterly": quarterly}, "freq")
    return statements.select("stock", "freq", "date", *METRICS)


def margins_and_growth(yearly: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Compute gross margin and year-over-year revenue and EPS growth for each statement."""
    statements = union_statements(yearly, quarterly)
    paired = asof_join(
        statements, statements, "prior", keys=["stock", "freq"], **PRIOR_YEAR_LAG_BOUNDS
    )
    return paired.select(
        "stock",
        "freq",
        "date",
        divide_if_positive("gross_profit", "total_revenue").alias("gross_margin"),
        F.col("prior.date").alias("prior_date"),
        (divide_if_positive("total_revenue", "prior.total_revenue") - 1).alias(
            "revenue_growth"
        ),
        (divide_if_positive("diluted_eps", "prior.diluted_eps") - 1).alias(
            "eps_growth"
        ),
    )


def reconcile_quarters_to_years(yearly: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Check whether each reported yearly value matches the sum of its four quarters."""
    years = _unpivot_metrics(yearly, "date", "yearly_value").withColumn(
        "year", F.year("date")
    )
    # A quarter can only belong to a fiscal year that ends in one of two calendar years.
    max_year = F.year(F.date_add("quarter_date", FISCAL_YEAR_LOOKBACK_DAYS))
    quarters = _unpivot_metrics(quarterly, "quarter_date", "value")
    quarters = quarters.withColumn(
        "year", F.explode(F.sequence(F.year("quarter_date"), max_year))
    )

    in_fiscal_year = F.datediff("date", "quarter_date").between(
        0, FISCAL_YEAR_LOOKBACK_DAYS
    )
    quarter_value = F.when(in_fiscal_year, F.col("value"))
    total = F.when(F.count(quarter_value) == 4, F.sum(quarter_value))
    sums = (
        years.join(quarters, ["stock", "metric", "year"], "left")
        .groupBy(*STOCK_DAY, "metric", "yearly_value")
        .agg(
            F.count(quarter_value).alias("n_quarters"),
            F.round(total, DECIMALS).alias("quarters_sum"),
            F.round(F.col("yearly_value") - total, DECIMALS).alias("difference"),
        )
    )
    tolerance = _tolerance("yearly_value")
    status = F.when(F.col("n_quarters") != 4, "incomplete")
    status = status.when(F.abs("difference") <= tolerance, "match").otherwise(
        "mismatch"
    )
    return sums.withColumn("status", status)


def derive_missing_quarters(yearly: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Derive a year's single missing quarterly value as the yearly value minus the other three."""
    quarter_ends = [
        F.last_day(F.add_months("year_date", -months)) for months in (0, 3, 6, 9)
    ]
    expected = _unpivot_metrics(yearly, "year_date", "yearly_value")
    expected = expected.withColumn("quarter_end", F.explode(F.array(*quarter_ends)))
    reported = (
        _unpivot_metrics(quarterly, "date", "value")
        .groupBy("stock", "metric", F.last_day("date").alias("quarter_end"))
        .agg(F.max_by("value", "date").alias("value"))
    )
    missing_quarter = F.when(F.col("value").isNull(), F.col("quarter_end"))
    return (
        expected.join(reported, ["stock", "metric", "quarter_end"], "left")
        .groupBy("stock", "year_date", "metric")
        .agg(
            F.max(missing_quarter).alias("quarter_end"),
            F.round(F.max("yearly_value") - F.sum("value"), DECIMALS).alias("value"),
            F.count(missing_quarter).alias("n_empty"),
        )
        .filter(F.col("n_empty") == 1)
        .drop("n_empty")
    )


def check_accounting_identities(facts: DataFrame) -> DataFrame:
    """Validate each landed statement's gross profit and EPS against its other line items.

    Gross profit should equal revenue minus cost of revenue, and EPS net income divided by diluted
    shares. A metric is checked only if those line items are present. Staging drops them, so this
    is the last point at which an incorrect EPS can be detected before it is used in a P/E.
    """
    labels = METRIC_DISPLAY_NAMES | _IDENTITY_CHECK_LABELS
    statements = transpose_statements(
        facts.filter(F.col("metric").isin(*labels.values())), labels
    )
    finite = statements.withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in labels}
    )
    expected_values = {
        "gross_profit": F.col("total_revenue") - F.col("cost"),
        "diluted_eps": divide_if_positive("net_income", "shares"),
    }
    structs = [
        F.struct(
            F.lit(name).alias("figure"),
            F.col(name).alias("reported"),
            expr.alias("expected"),
        )
        for name, expr in expected_values.items()
    ]
    within_tolerance = F.abs(F.col("reported") - F.col("expected")) <= _tolerance(
        "expected"
    )
    status = F.when(F.col("reported").isNull(), "missing").when(
        within_tolerance, "match"
    )
    checks = finite.select(*STATEMENT_KEY, F.inline(F.array(*structs))).dropna(
        subset="expected"
    )
    return checks.withColumn("status", status.otherwise("mismatch"))


def build_statement_versions(facts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every statement cell: each value and its validity period.

    Versions follow fetch order, not arrival order. A cell may have been fetched any number of
    times.
    """
    subsets = split_by_group_size(facts.dropna(subset="value"), _CELL_KEY, FETCH_ORDER)
    return union_all(_build_cell_versions(subset, groups) for subset, groups in subsets)


def align_statements(facts: DataFrame) -> DataFrame:
    """Return one row per statement, with each metric's latest value in the ``metrics`` map.

    Provider metric names are arbitrary and some differ only in case, so they cannot be columns.
    ``metrics[name]`` works for any name and is null if the statement lacks that metric.
    """
    cells = normalize_missing(keep_last(facts, _CELL_KEY))
    entries = F.array_sort(F.collect_list(F.struct("metric", "value")))
    return cells.groupBy(*_STATEMENT_KEY).agg(
        F.map_from_entries(entries).alias("metrics")
    )


def metric_coverage(aligned: DataFrame) -> DataFrame:
    """Summarize each metric's completeness across the aligned statements, per frequency."""
    cells = aligned.select(
        *_STATEMENT_KEY, F.explode("metrics").alias("metric", "value")
    )
    has_value = F.col("value").isNotNull()
    coverage = cells.groupBy("freq", "metric").agg(
        F.count("value").alias("n_filled"),
        F.count_distinct(F.when(has_value, F.col("stock"))).alias("n_stocks"),
        F.min(F.when(has_value, F.col("period_end"))).alias("first_period"),
        F.max(F.when(has_value, F.col("period_end"))).alias("last_period"),
    )
    n_missing = (F.col("count") - F.col("n_filled")).alias("n_missing")
    return coverage.join(aligned.groupBy("freq").count(), "freq").select(
        "freq",
        "metric",
        "n_filled",
        n_missing,
        "n_stocks",
        "first_period",
        "last_period",
    )


def _tolerance(value_col: str) -> Column:
    return F.greatest(F.lit(ABSOLUTE_TOLERANCE), RELATIVE_TOLERANCE * F.abs(value_col))


def _build_cell_versions(facts: DataFrame, groups: OrderedGroups) -> DataFrame:
    lagged = groups.scan(
        facts, before={"previous": Running.max(F.struct(*FETCH_ORDER, "value"))}
    )
    is_duplicate = F.col("previous.seq").eqNullSafe(F.col("seq"))
    is_change = ~F.col("previous.value").eqNullSafe(F.col("value"))
    fetches = (
        lagged.filter(~is_duplicate)
        .withColumn("change", is_change.cast("int"))
        .drop("previous")
    )
    counted = groups.scan(fetches, before={"n_changes": Running.sum("change")})

    # A fetch that changes the value emits two rows: one opens a version, one closes the previous.
    prior_changes = F.zeroifnull("n_changes").cast("int")
    versions = F.sequence(
        prior_changes + F.col("change"), F.greatest(prior_changes, F.lit(1))
    )
    exploded = counted.select(
        *facts.columns, F.posexplode(versions).alias("ends", "version")
    )
    in_version = F.col("ends") == 0
    return exploded.groupBy(*_CELL_KEY, "version").agg(
        F.min(F.when(in_version, F.col("value"))).alias("value"),
        F.min(F.when(in_version, F.col("fetched_at"))).alias("valid_from"),
        F.min(F.when(~in_version, F.col("fetched_at"))).alias("valid_to"),
        F.count_if(in_version).alias("n_fetches"),
    )


def _unpivot_metrics(statements: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Unpivot statements to one row per reported metric."""
    unpivoted = statements.unpivot(list(STOCK_DAY), list(METRICS), "metric", value_col)
    return unpivoted.dropna(subset=value_col).withColumnRenamed("date", date_col)
