"""Helpers to select, rename, tag and union DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in mapping order."""
    return df.select(
        *[F.col(f"`{old}`").alias(new) for old, new in column_mapping.items()]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union a small number of DataFrames with the same columns, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_aligned(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union a small number of DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union a small number of named DataFrames, prepending the source name as ``tag_col``."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
