"""The three cleaning steps applied to staged tables before reporting, and their audit."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import nan_to_null
from tickerloom.operators.dedupe import keep_first, rank_duplicates
from tickerloom.operators.reshape import union_tagged
from tickerloom.schemas import METRICS

FORMAT_DATES = "format_dates"
REMOVE_NULLS = "remove_nulls"
REMOVE_DUPLICATES = "remove_duplicates"


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so missing values have one representation."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(name) for name in double_cols})


def add_formatted_date(df: DataFrame) -> DataFrame:
    """Add ``formatted_date``, the calendar date shown in all reports."""
    return df.withColumn("formatted_date", F.col("date").cast("date"))


def drop_empty_statements(df: DataFrame) -> DataFrame:
    """Drop statements whose metrics are all null. Other tables are returned unchanged."""
    return df.dropna(how="all", subset=METRICS) if _is_statement_table(df) else df


def clean_table(staged: DataFrame) -> DataFrame:
    """Clean a staged table, keeping the first row loaded for each stock and date.

    Empty statements are dropped before deduplication, so they never displace a populated row.
    """
    return add_formatted_date(
        keep_first(drop_empty_statements(normalize_missing(staged)))
    )


def find_removed_duplicates(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows removed by deduplication, with the retained row's id and a conflict flag."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        ranked = rank_duplicates(drop_empty_statements(normalize_missing(df)))
        duplicates = ranked.filter(F.col("row_num") > 1)
        return duplicates.select(
            "id", "stock", "date", "row_num", "kept_id", "conflicts"
        )

    return union_tagged(
        {name: find_duplicates(df) for name, df in staged.items()}, "table_name"
    )


def row_count_audit(
    staged: Mapping[str, DataFrame], cleaned: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's row count before and after each applicable cleaning step.

    The counts are computed by aggregation. Observed metrics on the writes would save a scan, but
    they double-count when tasks are rerun after an executor is lost.
    """
    audits = {name: _audit_table(df, cleaned[name]) for name, df in staged.items()}
    return union_tagged(audits, "table_name")


def _audit_table(staged: DataFrame, cleaned: DataFrame) -> DataFrame:
    step_outputs = {FORMAT_DATES: staged}
    if _is_statement_table(staged):
        step_outputs[REMOVE_NULLS] = drop_empty_statements(staged)
    step_outputs[REMOVE_DUPLICATES] = cleaned

    tagged = union_tagged(
        {step: df.select() for step, df in step_outputs.items()}, "step"
    )
    counts = tagged.agg(
        *[F.count_if(F.col("step") == step).alias(step) for step in step_outputs]
    )
    entries = [
        F.struct(
            F.lit(step).alias("step"),
            F.col(previous).alias("rows_before"),
            F.col(step).alias("rows_after"),
        )
        for previous, step in zip([FORMAT_DATES, *step_outputs], step_outputs)
    ]
    return counts.select(F.inline(F.array(*entries)))


def _is_statement_table(df: DataFrame) -> bool:
    return set(METRICS) <= set(df.columns)
