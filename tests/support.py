"""Helpers for building small tables and comparing results."""

import datetime as dt
import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.operators.cleaning import clean_table
from tickerloom.queries import shared_sql
from tickerloom.schemas import HISTORY, SCHEMAS

NAN, INF = math.nan, math.inf
FIRST_DAY = dt.date(2015, 1, 1)


def parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is an input table name or a DDL string."""
    resolved_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        create_arrow_table(rows, resolved_schema), resolved_schema
    )


def staged(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a staging DataFrame from (stock, ISO date, *values) rows, with IDs in input order."""
    rows_with_ids = [
        (row_id, parse_date(date), *values, stock)
        for row_id, (stock, date, *values) in enumerate(rows)
    ]
    return frame(spark, rows_with_ids, table_name)


def cleaned(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return clean_table(staged(spark, table_name, rows))


def create_prices_df(
    spark: SparkSession, closes: Mapping[str, Iterable[float | None]]
) -> DataFrame:
    """Create cleaned prices for consecutive days from ``FIRST_DAY``. ``None`` skips a day."""
    bars = [
        (stock, str(FIRST_DAY + dt.timedelta(offset)), *[float(close)] * 4, 100.0)
        for stock, series in closes.items()
        for offset, close in enumerate(series)
        if close is not None
    ]
    return cleaned(spark, HISTORY, bars)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when any row is evaluated."""
    return df.where(F.assert_true(F.rand() < 0, F.lit("planned failure")).isNull())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Set Spark session configs and unset them on exit. Previous values are not restored."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def build_return_matrix(data_dir: str) -> pd.DataFrame:
    """Pivot daily returns into a stock-by-date matrix, filling missing values with 0.

    Excludes absolute returns above 50% and stocks with fewer than 120 remaining returns.
    """
    query = f"""
        WITH {shared_sql.RETURNS} SELECT * FROM returns WHERE abs(daily_return) <= 0.5
        QUALIFY count(*) OVER (PARTITION BY stock) >= 120
    """
    returns = run_sql(query, data_dir).to_pandas()
    return returns.pivot(index="stock", columns="date", values="daily_return").fillna(0)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL query result."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-numeric values first, so that rounding errors rarely change the row order."""
    numeric = [value for value in row if isinstance(value, float | int)]
    non_numeric = [repr(value) for value in row if not isinstance(value, float | int)]
    return non_numeric, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in numeric
    ]
