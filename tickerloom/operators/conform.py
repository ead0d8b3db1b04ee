"""Validation and casting of extracted rows against a staged table's types and length limits."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from tickerloom.functions.numbers import any_true, nan_to_null
from tickerloom.functions.quote_text import parse_ratio
from tickerloom.schemas import MAX_LENGTHS

TOO_LONG = "too_long"
NOT_A_NUMBER = "not_a_number"

# The quote site's placeholder for a value that is not applicable.
MISSING_VALUE_MARKER = "-"


@dataclass(frozen=True)
class ValidationResult:
    """Accepted rows, and rejected rows with an extra column giving the rejection reason."""

    accepted: DataFrame
    rejected: DataFrame


def conform_schema(df: DataFrame, schema: StructType) -> ValidationResult:
    """Cast rows to ``schema`` and reject those that would make a typed load fail.

    An invalid value rejects only its row instead of failing the table. NaN is stored as null.
    """
    violations = schema_violations(df, schema)
    reasons = F.transform(
        violations, lambda v: F.concat_ws(": ", v["field"], v["reason"])
    )
    numeric_string_cols = _get_numeric_string_columns(df, schema)

    def cast_column(name: str) -> Column:
        if name in numeric_string_cols:
            return parse_ratio(name)
        value = F.col(name).cast(schema[name].dataType)
        return nan_to_null(value) if schema[name].dataType == DoubleType() else value

    is_invalid = any_true(
        is_violated for _, _, is_violated in _build_checks(df, schema)
    )
    return ValidationResult(
        df.filter(~is_invalid).select(
            *[cast_column(name).alias(name) for name in schema.names]
        ),
        df.filter(is_invalid).withColumn("reason", F.array_join(reasons, ", ")),
    )


def schema_violations(df: DataFrame, schema: StructType) -> Column:
    """Return each row's schema violations as an ``array<struct<field, raw_value, reason>>``."""
    violations = [
        F.when(
            is_violated,
            F.struct(
                F.lit(name).alias("field"),
                F.col(name).alias("raw_value"),
                F.lit(reason).alias("reason"),
            ),
        )
        for name, reason, is_violated in _build_checks(df, schema)
    ]
    return F.array_compact(F.array(*violations))


def fits_width(name: str) -> Column:
    """Return whether a string value is within the staged column's maximum length."""
    return F.length(name) <= MAX_LENGTHS[name]


def _build_checks(df: DataFrame, schema: StructType) -> list[tuple[str, str, Column]]:
    """Build the validation checks as (column name, reason, failure condition) tuples."""
    bounded_cols = [
        name for name in schema.names if name in df.columns and name in MAX_LENGTHS
    ]
    return [(name, TOO_LONG, ~fits_width(name)) for name in bounded_cols] + [
        (
            name,
            NOT_A_NUMBER,
            (F.col(name) != MISSING_VALUE_MARKER) & parse_ratio(name).isNull(),
        )
        for name in _get_numeric_string_columns(df, schema)
    ]


def _get_numeric_string_columns(df: DataFrame, schema: StructType) -> list[str]:
    string_cols = {field.name for field in df.schema if field.dataType == StringType()}
    return [
        f.name for f in schema if f.dataType == DoubleType() and f.name in string_cols
    ]
