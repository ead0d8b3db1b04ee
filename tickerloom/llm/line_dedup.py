"""Line-level deduplication across documents, backed by an LSM-style index of line hashes.

A *run* maps each line hash to its document frequency. Runs are bucketed and sorted by hash, so
they merge bucket by bucket without shuffling the index. Each batch adds a run at level 0; once a
level holds ``fanout`` runs, they are compacted into a single run at the next level.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.documents import (
    ASCII_WHITE_SPACE,
    digest,
    document_key,
    wrap_with_document_key,
    lower_ascii,
    text_or_empty,
)
from tickerloom.operators.reshape import union_all
from tickerloom.operators.skew import (
    join_salted,
    get_shuffle_partitions,
    repartition_for_parallelism,
)
from tickerloom.sources.files import Location
from tickerloom.sources.scratch import materialize, create_temp_dir

_RUN_NAME = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)-buckets-(\d+)")

# Approximate number of rows per salt value when joining on a frequent line hash.
_LINES_PER_SALT = 1_000


class Run(NamedTuple):
    """Metadata for a run covering batches ``first`` to ``last``, encoded in its directory name."""

    level: int
    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return f"level-{self.level}-batches-{self.first}-{self.last}-buckets-{self.buckets}"

    def replaces(self, other: "Run") -> bool:
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


@dataclass(frozen=True)
class LineHashIndex:
    """A single-writer index of line hashes, stored as runs in one directory.

    Runs are immutable and only renamed into place once fully written, so a job can safely restart
    after failing at any point. Runs superseded by compaction are ignored, not deleted.
    """

    folder: Location
    buckets: int
    fanout: int = 4

    def __post_init__(self):
        if self.fanout < 2:
            raise ValueError("a compaction must merge at least two runs")

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        matches = map(_RUN_NAME.fullmatch, self.folder.names())
        all_runs = [Run(*map(int, match.groups())) for match in matches if match]
        active_runs = [
            run
            for run in all_runs
            if not any(other.replaces(run) for other in all_runs)
        ]
        return sorted(active_runs, key=lambda run: run.first)

    def dedupe_batch(
        self,
        docs: DataFrame,
        batch_id: int,
        min_documents: int = 10,
        min_chars: int = 1,
    ) -> DataFrame:
        """Index a batch and drop its lines seen in at least ``min_documents`` documents so far.

        The output schema matches :func:`dedupe_lines`. Batch ids must increase; a batch that is
        already indexed is not counted again.
        """
        lines = hash_lines(docs, min_chars)
        self.add(lines, batch_id)
        return _rebuild_documents(docs, self.rare_lines(lines, min_documents))

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Write a new batch as a level-0 run and compact any full levels."""
        if all(run.last < batch_id for run in self.runs()):
            by_hash = lines.filter(F.col("hash").isNotNull()).groupBy("hash")
            counts = by_hash.agg(F.count_distinct("document").alias("n_documents"))
            self._write(counts, Run(0, batch_id, batch_id, self.buckets))
        while runs := self._full_level():
            compacted_run = Run(
                runs[0].level + 1, runs[0].first, runs[-1].last, self.buckets
            )
            self._write(self._merge(runs), compacted_run)

    def counts(self) -> DataFrame:
        """Return ``n_documents`` per ``hash`` across all indexed batches."""
        return self._merge(self.runs())

    def rare_lines(self, lines: DataFrame, min_documents: int) -> DataFrame:
        """Filter out lines whose hash occurs in at least ``min_documents`` indexed documents.

        Uses a sort-merge anti-join, salted to handle skew from very frequent lines.
        """
        common_hashes = (
            self.counts().filter(F.col("n_documents") >= min_documents).select("hash")
        )
        return join_salted(
            lines, common_hashes.hint("merge"), ["hash"], "left_anti", _LINES_PER_SALT
        )

    def _full_level(self) -> list[Run]:
        latest_runs = self.runs()[-self.fanout :]
        is_full = (
            len(latest_runs) == self.fanout
            and len({run.level for run in latest_runs}) == 1
        )
        return latest_runs if is_full else []

    def _merge(self, runs: Sequence[Run]) -> DataFrame:
        """Sum document counts across runs, bucket by bucket.

        The filter is a required workaround: Spark 4.1 plans a union of unfiltered scans as if it
        preserved bucketing, but does not preserve it during execution.
        """
        counts = union_all(self._read(run).filter("n_documents > 0") for run in runs)
        return counts.groupBy("hash").agg(F.sum("n_documents").alias("n_documents"))

    def _read(self, run: Run) -> DataFrame:
        spark = self.folder.spark
        with _temporary_table(spark) as table:
            spark.sql(f"""
                CREATE TABLE {table} (hash binary, n_documents long) USING parquet
                CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS
                LOCATION {(self.folder / run.name).uri!r}
            """)
            return spark.table(table).select("*")

    def _write(self, counts: DataFrame, run: Run) -> None:
        staging_dir = self.folder.unique_child("draft")
        writer = counts.repartition(run.buckets, "hash").write.bucketBy(
            run.buckets, "hash"
        )
        with _temporary_table(counts.sparkSession) as table:
            writer.sortBy("hash").saveAsTable(table, "parquet", path=staging_dir.uri)
        staging_dir.move_to(self.folder / run.name)


def dedupe_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, n_batches: int = 5
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents.

    Returns one row per input row, with the original ``row`` as a struct, ``n_lines``,
    ``n_dropped`` and the remaining ``text``.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A to Z. Every occurrence of a common line is removed, unless it is shorter than ``min_chars``
    once normalised. The corpus is loaded into a new index in ``n_batches`` batches to limit
    shuffle size, and lines are filtered only after all batches have been counted.

    Null or empty text is treated as one empty line. Duplicate rows count as one document, and a
    line repeated within a document is counted once.
    """
    index = LineHashIndex(
        create_temp_dir(docs.sparkSession, "line-index"), get_shuffle_partitions(docs)
    )
    lines = hash_lines(docs, min_chars)
    for batch_id in range(n_batches):
        index.add(
            lines.filter(F.pmod(F.xxhash64("document"), n_batches) == batch_id),
            batch_id,
        )
    return _rebuild_documents(docs, index.rare_lines(lines, min_documents))


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Return all rows with ``text`` cleaned by :func:`dedupe_lines`, which may leave it empty."""
    cleaned_row = F.col("row").withField("text", F.col("text"))
    return (
        dedupe_lines(docs, min_documents)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``document``, ``place`` (the line index) and ``hash`` for each line.

    The hash is null if the trimmed line is shorter than ``min_chars``.
    """

    def hash_line(line: Column) -> Column:
        return F.when(F.length(line) >= min_chars, digest(lower_ascii(line)))

    trimmed = F.transform(
        _split_lines("text"), lambda line: F.btrim(line, F.lit(ASCII_WHITE_SPACE))
    )
    hashes = F.transform(trimmed, hash_line).alias("hashes")
    hashed = materialize(
        repartition_for_parallelism(docs).select(document_key(), hashes)
    )
    return hashed.select("document", F.posexplode("hashes").alias("place", "hash"))


def _rebuild_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each document from its retained line indices, without exploding the text."""
    indices_by_doc = retained_lines.groupBy("document").agg(
        F.sort_array(F.collect_set("place")).alias("kept")
    )
    joined = wrap_with_document_key(docs).join(indices_by_doc, "document", "left")
    indices = F.coalesce("kept", F.array().cast("array<int>"))
    lines = _split_lines("row.text")
    # Bind the lines to a lambda variable so Spark does not re-split the text for each index.
    selected_lines = F.transform(
        F.array(lines), lambda doc_lines: F.transform(indices, lambda i: doc_lines[i])
    )
    return joined.select(
        "row",
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(indices)).cast("long").alias("n_dropped"),
        F.concat_ws("\n", selected_lines[0]).alias("text"),
    )


def _split_lines(column_name: str) -> Column:
    return F.split(text_or_empty(column_name), "\n")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from the catalog. Dropping an external table leaves its
    data files in place.
    """
    name = f"line_run_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
