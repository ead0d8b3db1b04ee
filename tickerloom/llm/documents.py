"""Shared helpers for corpus operators: document keys, text expressions and batched text mapping.

A *document* is identified by its ``doc_id`` and text. Duplicate rows are one document, while rows
that share only an ID are distinct. A null ID is a valid ID, and null text is treated as empty.
Operators select only the columns they need, so extra input columns cannot cause name collisions.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickerloom.operators.skew import repartition_for_parallelism
from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITE_SPACE = " \t\n\v\f\r"

_BYTES_PER_BATCH = 2 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Return the non-null struct column ``document`` that identifies a document.

    Its type is unchanged by a Parquet round trip. Otherwise a join would cast the key, and a
    downstream aggregation would shuffle all texts a second time.
    """
    key = F.struct("doc_id", F.xxhash64(text_or_empty()))
    return key.cast("struct<doc_id: long, text_hash: long>").alias("document")


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Add the ``document`` key and nest all columns in ``row`` to avoid collisions in joins."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``document`` keys in ``excluded``, preserving all columns."""
    result = wrap_with_document_key(docs).join(
        excluded.select("document"), "document", "left_anti"
    )
    return result.select("row.*")


def bounded_sample(df: DataFrame, keys: Sequence[str], limit: int) -> pa.Table:
    """Sample up to ``limit`` rows of a materialized table by key hash, for model fitting."""
    bucket = F.pmod(F.xxhash64(*keys), max(df.count(), 1))
    return (
        df.where(bucket < 2 * limit + 20).orderBy(bucket, *keys).limit(limit).toArrow()
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses the much faster built-in ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def digest(text: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to avoid collisions among a trillion texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def map_texts(
    df: DataFrame, column: str, func: Callable[[bytes], Any], result_ddl: str
) -> DataFrame:
    """Replace a text column with the result of applying ``func`` to its UTF-8 bytes.

    ``result_ddl`` defines the output column as ``"name type"``.
    """
    return map_text_lists(df, column, lambda texts: list(map(func, texts)), result_ddl)


def map_text_lists(
    df: DataFrame, column: str, func: Callable[[list[bytes]], list], result_ddl: str
) -> DataFrame:
    """Like :func:`map_texts`, but call ``func`` on batches of a few megabytes of text."""
    (field,) = StructType.fromDDL(result_ddl)
    schema = StructType([*df.drop(column).schema, field])
    name = field.name
    arrow_type = to_arrow_type(field.dataType)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                pc.binary_length(batch[column]).to_numpy().cumsum() // _BYTES_PER_BATCH
            )
            offsets = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
            chunks = (
                batch[column][start:end].to_pylist() for start, end in pairwise(offsets)
            )
            values = pa.array(
                [value for texts in chunks for value in func(texts)], arrow_type
            )
            yield batch.append_column(name, values).drop_columns(column)

    encoded = repartition_for_parallelism(df).withColumn(
        column, text_or_empty(column).cast("binary")
    )
    return encoded.mapInArrow(map_batches, schema)
