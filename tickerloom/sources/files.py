"""Paths on any file system that Spark supports, such as HDFS, S3 or a local disk."""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Up to this many Parquet footers are read on the driver without launching a Spark job.
_MAX_DRIVER_FOOTER_READS = 32


@dataclass(frozen=True)
class Location:
    """A file or directory identified by URI. Intended for metadata and small records only."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self.hadoop_path.getFileSystem(hadoop_conf)

    def unique_child(self, prefix: str) -> "Location":
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def delete(self) -> None:
        """Recursively delete this path. Only use on data written by the current job."""
        self.file_system.delete(self.hadoop_path, True)

    def read_json(self) -> Any:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(
                self._java("org.apache.commons.io.IOUtils").toByteArray(stream)
            )
        finally:
            stream.close()

    def write_json(self, record: Any) -> None:
        """Write ``record`` as JSON atomically, so readers never see a partial file."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def parquet_columns(self) -> list[str]:
        """Return the columns in this Parquet file's footer and its path's partition columns."""
        partition_columns = _parse_partition_columns(self.uri)
        input_file_cls = self._java("org.apache.parquet.hadoop.util.HadoopInputFile")
        file = input_file_cls.fromPath(self.hadoop_path, self.file_system.getConf())
        try:
            reader = self._java("org.apache.parquet.hadoop.ParquetFileReader").open(
                file
            )
        except Py4JJavaError:
            # Fall back to Spark's reader, which has the full session config and standard errors.
            return self.spark.read.parquet(self.uri).columns + partition_columns
        try:
            schema = reader.getFileMetaData().getSchema()
        finally:
            reader.close()
        file_columns = [
            schema.getFieldName(index) for index in range(schema.getFieldCount())
        ]
        return file_columns + partition_columns

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


def get_input_uris(df: DataFrame) -> list[str]:
    """Return the sorted, percent-encoded URIs of a DataFrame's input files."""
    # DataFrame.inputFiles would make a separate JVM call for each file name.
    files = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    return sorted(filter(None, files.mkString("\n").split("\n")))


def find_first_file_missing_columns(
    spark: SparkSession, uris: Sequence[str], columns: Sequence[str]
) -> tuple[Location, list[str]] | None:
    """Return the first Parquet file missing any of ``columns``, along with the missing names.

    ``columns`` must be lowercase. Large tables are checked on the executors first. Files that
    cannot be verified there, including those on file systems that Arrow cannot access, are read on
    the driver with the session config.
    """
    if len(uris) > _MAX_DRIVER_FOOTER_READS:
        uris = _find_unverified_files(spark, uris, columns)
    for uri in uris:
        file = Location(spark, unquote(uri))
        if missing := _find_missing_columns(columns, file.parquet_columns()):
            return file, missing
    return None


def _find_unverified_files(
    spark: SparkSession, uris: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Return the URIs of files that the executors cannot confirm contain all ``columns``.

    Uses a UDF to share Python workers with the job's other UDFs; an RDD would start its own.
    """

    @F.arrow_udf("boolean")
    def is_verified(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_is_verified_to_have_columns(uri, columns) for uri in batch.to_pylist()],
            pa.bool_(),
        )

    files_df = spark.createDataFrame(pa.table({"uri": uris}))
    unverified_uris = {
        row.uri for row in files_df.filter(~is_verified("uri")).collect()
    }
    return [uri for uri in uris if uri in unverified_uris]


def _is_verified_to_have_columns(uri: str, columns: Sequence[str]) -> bool:
    try:
        # Java leaves non-ASCII characters unescaped, which Arrow rejects.
        file_system, path = FileSystem.from_uri(quote(uri, safe="%/:@"))
        file_columns = pq.read_schema(path, filesystem=file_system).names
    except (OSError, pa.ArrowException):
        return False
    return not _find_missing_columns(
        columns, file_columns + _parse_partition_columns(unquote(uri))
    )


def _find_missing_columns(required: Sequence[str], actual: Sequence[str]) -> list[str]:
    actual_names = {name.lower() for name in actual}
    return [name for name in required if name not in actual_names]


def _parse_partition_columns(uri: str) -> list[str]:
    return re.findall(r"/([^/=]+)=[^/]*(?=/)", uri)
