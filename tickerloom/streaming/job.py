"""Read landing directories as streams and run checkpointed jobs over them."""

import logging
import uuid
from abc import ABC, abstractmethod
from contextlib import suppress
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.schemas import SCHEMAS
from tickerloom.sources.inputs import validate_columns
from tickerloom.sources.scratch import scratch_scope
from tickerloom.sources.store import PeriodPartitioning, TableStore

log = logging.getLogger(__name__)


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``<landing_dir>/<table>`` as a streaming DataFrame.

    Fails if any existing file is missing a column.
    """
    path = f"{landing_dir}/{table}"
    schema = SCHEMAS[table]
    with suppress(AnalysisException, FileNotFoundError):  # No files have arrived yet.
        validate_columns(
            spark.read.schema(schema).parquet(path, recursiveFileLookup=True), table
        )
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def bind_to_session(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a micro-batch DataFrame to the given session without copying its data.

    Each stream start clones the session, and each clone gets its own Python workers while those of
    earlier clones stay in memory. Running in a single session reuses one worker pool.
    """
    view_name = f"batch_{uuid.uuid4().hex}"
    batch_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


class StreamJob(ABC):
    """Base class for a streaming job with a dedicated store for its tables and checkpoint.

    After each micro-batch, the ``output`` table holds the complete result for downstream readers.
    Spark replays the last batch after a failure, so :meth:`apply` must be idempotent to guarantee
    exactly-once results.
    """

    # The landing tables that the job reads, in the order they are passed to prepare().
    inputs: ClassVar[tuple[str, ...]]

    def __init__(
        self,
        store: TableStore,
        output: str,
        partitioning: PeriodPartitioning | None = None,
    ):
        self.store = store
        self.output = store.table(output, partitioning)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply row-level transformations. Filters and projections are pushed down to the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of prepared rows into the stored tables."""

    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""
        return self.output.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is a trigger interval such as ``"5 minutes"``. If omitted, the query processes all
        available data and stops.
        """

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch_df, batch_id)
            log.info("%s has taken batch %d", type(self).__name__, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(apply_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", (self.store.root / "_progress").uri
        ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()
