"""Tables partitioned by ticker as ``stock=<symbol>``, with the symbol stored only in the path."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.operators.skew import coalesce_small_files, repartition_skewed

# On a mounted disk, Hadoop would write a checksum file for every data file. Parquet pages have
# their own checksums, which the reader below verifies. Other file systems are not affected.
_NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": True}

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def write_ticker_partitions(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory partitioned by ticker. Skewed tickers use several tasks."""
    writer = repartition_skewed(df, ["stock"]).write.options(
        **_NO_CHECKSUM_FILE_OPTIONS
    )
    writer.partitionBy("stock").parquet(path)


def read_ticker_partitions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read all ticker partitions in one scan, deriving ``stock`` from the partition path.

    The explicit schema prevents a symbol such as ``0700`` from being inferred as a number. Columns
    missing from a ticker's files are read as null, and duplicate rows are preserved.
    """
    with _limit_listing_parallelism(spark):
        df = coalesce_small_files(
            spark.read.schema(schema).options(**_PAGE_CHECKSUM_OPTIONS).parquet(path)
        )
    # Partition paths do not distinguish an empty symbol from null, and a ticker is never null.
    return df.withColumn("stock", F.coalesce("stock", F.lit(""))).select(*schema.names)


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery parallelism, unless the session already sets it.

    By default, Spark launches one task per directory, up to 10,000.
    """
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None):
        yield
        return
    spark.conf.set(
        _LISTING_PARALLELISM_SETTING, 2 * spark.sparkContext.defaultParallelism
    )
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_SETTING)
