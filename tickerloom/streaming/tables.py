"""Persistent tables with exactly-once micro-batch writes.

State tables are merge-on-read, which keeps writes cheap: each batch appends its pre-aggregated
rows as a delta, and the deltas are periodically compacted into the affected partitions.
Output tables are copy-on-write, which keeps reads cheap: a batch rewrites only affected partitions.
"""

import datetime as dt
import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.dedupe import keep_last
from tickerloom.operators.skew import join_skewed
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import Table, TableVersion

# Session config key for the number of batches that may accumulate before compaction.
COMPACTION_SETTING = "spark.tickerloom.batchesPerFold"
DEFAULT_BATCHES_PER_COMPACTION = 24


def merge_batch(
    table: Table,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge a batch into the affected partitions, skipping it if already committed."""
    if table.has_batch(batch_id):
        return
    if not table.exists():
        table.replace(merge_fn(batch_df), batch_id)
        return
    updates = materialize(merge_fn(batch_df))
    partitions = table.periods.of(updates)
    table.replace_periods(
        merge_fn(updates.unionByName(table.read(partitions))), partitions, batch_id
    )


class MergedTable:
    """A merge-on-read table that combines rows by key with an associative, commutative ``merge_fn``.

    If the table is partitioned, all rows for a key must be in the same partition.
    """

    def __init__(self, table: Table, merge_fn: Callable[[DataFrame], DataFrame]):
        self.table = table
        self.merge = merge_fn

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch as a delta, compacting first if due. Skip batches already committed."""
        if self.table.has_batch(batch_id):
            return
        version = self.table.version()
        threshold = int(
            batch_df.sparkSession.conf.get(COMPACTION_SETTING, None)
            or DEFAULT_BATCHES_PER_COMPACTION
        )
        folders = (
            self._fold(version)
            if len(_get_uncompacted_batches(version)) >= threshold
            else version.folders
        )
        merged_df = self.merge(batch_df)
        delta_folders = self.table.write_folders(merged_df, by_period=False)
        self.table.commit(merged_df.schema, folders | delta_folders, batch_id)

    def last_added(self) -> DataFrame:
        """Return the pre-aggregated rows of the latest batch."""
        version = self.table.version()
        return self.table.read_folders(version, _get_uncompacted_batches(version)[-1])

    def read(self, since: dt.date | None = None) -> DataFrame:
        """Return the merged rows, optionally limited to partitions starting on or after ``since``."""
        return self.merge(self.table.read_since(since) if since else self.table.read())

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Return the merged rows that match ``keys``, scanning only their partitions."""
        return self.merge(
            join_skewed(self.read_periods_of(keys), keys, keys.columns, "left_semi")
        )

    def read_periods_of(self, keys: DataFrame) -> DataFrame:
        """Return the unmerged rows in the partitions of ``keys``, including uncompacted deltas."""
        return self.table.read(self.table.periods.of(keys))

    def _fold(self, version: TableVersion) -> dict[str, str | None]:
        if self.table.periods is None:
            return self.table.write_folders(self.merge(self.table.read()))
        affected_partitions = self.table.periods.of(
            self.table.read_folders(version, version.additions)
        )
        compacted = {None, *map(str, affected_partitions)}
        unchanged = {
            name: partition
            for name, partition in version.folders.items()
            if partition not in compacted
        }
        return unchanged | self.table.write_folders(
            self.merge(self.table.read(affected_partitions))
        )


class UpsertTable:
    """A table of derived rows that supports upserts and deletes by key."""

    def __init__(self, table: Table, keys: Sequence[str]):
        self.keys = keys
        self.revisions = MergedTable(
            table, lambda df: keep_last(df, keys, ["_revision"])
        )

    def exists(self) -> bool:
        return self.revisions.table.exists()

    def revise(self, deletes: DataFrame, upserts: DataFrame, batch_id: int) -> None:
        """Delete the keys in ``deletes``, then apply ``upserts``."""
        tombstones = deletes.select(
            *self.keys, F.lit(2 * batch_id).cast("long").alias("_revision")
        )
        live_rows = upserts.withColumns(
            {"_revision": F.lit(2 * batch_id + 1), "_live": F.lit(True)}
        )
        self.revisions.add(
            live_rows.unionByName(tombstones, allowMissingColumns=True), batch_id
        )

    def last_revision(self) -> tuple[DataFrame, DataFrame]:
        """Return the keys affected by the latest batch and the rows it upserted."""
        changes = self.revisions.last_added()
        return changes.select(*self.keys), changes.filter("_live").drop(
            "_live", "_revision"
        )

    def read(self, since: dt.date | None = None) -> DataFrame:
        return self.revisions.read(since).filter("_live").drop("_live", "_revision")


class DeduplicationLedger:
    """Deduplicate ingested rows by ``seq`` across batches to prevent double counting."""

    def __init__(self, table: Table):
        self.deliveries = MergedTable(table, lambda df: df.distinct())

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the batch's new rows. A retried batch returns the same rows."""
        table = self.deliveries.table
        if table.exists():
            batch_stats = batch_df.agg(
                F.collect_set(table.periods.start), F.min("seq"), F.max("seq")
            )
            partitions, min_seq, max_seq = batch_stats.first()
            seen_df = table.read(partitions).filter(
                F.col("seq").between(min_seq, max_seq)
            )
            batch_df = (
                batch_df.distinct()
                .join(seen_df, "seq", "left_anti")
                .select(*batch_df.columns)
            )
        self.deliveries.add(batch_df, batch_id)
        return self.deliveries.last_added()


def _get_uncompacted_batches(version: TableVersion) -> list[list[str]]:
    """Return the uncompacted delta folders, grouped by batch."""
    batches = itertools.groupby(
        version.additions, lambda folder: folder.partition("/")[0]
    )
    return [list(folders) for _, folders in batches]
