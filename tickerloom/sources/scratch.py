"""Scratch directories and intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickerloom.session import is_local_mode
from tickerloom.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_temp_dirs: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_dir(spark: SparkSession, prefix: str) -> Location:
    """Return a unique directory path that all executors share and that survives executor loss."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that the cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
        root = sc.getCheckpointDir()
    return Location(spark, root).unique_child(prefix)


def create_temp_dir(spark: SparkSession, prefix: str) -> Location:
    """Create an empty temporary directory that is deleted when the application exits."""
    temp_dir = new_scratch_dir(spark, prefix)
    temp_dir.file_system.mkdirs(temp_dir.hadoop_path)
    temp_dir.file_system.deleteOnExit(temp_dir.hadoop_path)
    return temp_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared checkpoint directory and read it back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    The files are deleted when the enclosing :func:`scratch_scope` exits, or on application exit if
    there is no scope.
    """
    spark = df.sparkSession
    temp_dir = new_scratch_dir(spark, "scratch")
    df.write.parquet(temp_dir.uri)
    scoped_dirs = _scoped_temp_dirs.get()
    if scoped_dirs is None:
        temp_dir.file_system.deleteOnExit(temp_dir.hadoop_path)
    else:
        scoped_dirs.append(temp_dir)
    return spark.read.schema(df.schema).parquet(temp_dir.uri)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` created inside the block."""
    temp_dirs: list[Location] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.delete()
