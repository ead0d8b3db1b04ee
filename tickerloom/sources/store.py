"""A store of versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement, so a failed job would lose
data. Here every write goes to a new directory, and a small versioned manifest then lists the
directories that make up the table. Each table supports one writer at a time.
"""

import datetime as dt
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.operators.reshape import union_aligned
from tickerloom.operators.skew import fits_broadcast
from tickerloom.session import map_concurrently
from tickerloom.sources.files import Location

_PERIOD = "_period"
_ROLE = "_role"
_REPLACED = "_replaced"
_VERSIONS_DIR = "_versions"

# A partition value: the period's start date, suffixed with "_<bucket>" in bucketed tables.
Period = dt.date | str


@dataclass(frozen=True)
class PeriodPartitioning:
    """Partitions a table by the calendar month or year of a date column.

    ``buckets`` subdivides each period by a hash of ``stock``, so that operations on a few stocks
    read and rewrite only the affected buckets.
    """

    column: str = "date"
    unit: str = "month"
    buckets: int = 1

    @property
    def start(self) -> Column:
        return F.trunc(F.col(self.column).cast("date"), self.unit)

    @property
    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("stock"), self.buckets)

    @property
    def period(self) -> Column:
        return (
            self.start
            if self.buckets == 1
            else F.concat_ws("_", self.start, self.bucket)
        )

    def of(self, df: DataFrame) -> list[Period]:
        """Collect the distinct periods in ``df`` (at most twelve per year and bucket)."""
        return sorted(row[0] for row in df.select(self.period).distinct().collect())

    def covering(self, start: dt.date, end: dt.date) -> set[Period]:
        """Return the periods that overlap the half-open date range ``[start, end)``."""
        days = (start + dt.timedelta(offset) for offset in range((end - start).days))
        period_starts = {
            dt.date(d.year, d.month if self.unit == "month" else 1, 1) for d in days
        }
        if self.buckets == 1:
            return period_starts
        return {
            f"{date}_{bucket}"
            for date in period_starts
            for bucket in range(self.buckets)
        }


BY_MONTH = PeriodPartitioning("date", "month")
BY_YEAR = PeriodPartitioning("date", "year")
BY_YEAR_AND_STOCK = PeriodPartitioning("date", "year", buckets=8)


@dataclass(frozen=True)
class TableVersion:
    """A manifest mapping each data directory to its period, or None if it may hold any period."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, str | None] = field(default_factory=dict)
    periods: dict | None = None
    batch_id: int | None = None

    @property
    def additions(self) -> list[str]:
        """The directories that are not partitioned by period, oldest first."""
        return [name for name, period in self.folders.items() if period is None]


class TableStore:
    """Named tables under one root directory."""

    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark
        self._written: set[str] = set()

    def table(
        self, name: str, partitioning: PeriodPartitioning | None = None
    ) -> "Table":
        return Table(self.root / name, partitioning, self._written)

    def names(self) -> list[str]:
        """Return the names of all committed tables in alphabetical order."""
        return [name for name in self.root.names() if self.table(name).exists()]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.table(name).read(version=version)

    def replace_all(
        self,
        dfs: Mapping[str, DataFrame],
        partitioning: Mapping[str, PeriodPartitioning] | None = None,
    ) -> dict[str, int]:
        """Overwrite several tables and return their new version numbers.

        All data is written before any table is committed, so a failed write job leaves every table
        unchanged.
        """
        tables = {
            name: self.table(name, (partitioning or {}).get(name)) for name in dfs
        }

        def write_table(name: str) -> dict[str, str | None]:
            return tables[name].write_folders(dfs[name])

        written_dirs = map_concurrently(self.spark, write_table, dfs)
        return {
            name: tables[name].commit(dfs[name].schema, data_dirs)
            for name, data_dirs in zip(dfs, written_dirs)
        }

    def superseded_folders(self) -> list[str]:
        return [
            uri
            for name in self.names()
            for uri in self.table(name).superseded_folders()
        ]

    def free_superseded(self) -> list[str]:
        """Delete the superseded directories written by this instance and return the remaining URIs.

        Data from earlier runs may still have readers, so it is left to a retention policy.
        """
        superseded = self.superseded_folders()
        for uri in self._written.intersection(superseded):
            Location(self.spark, uri).delete()
        return [uri for uri in superseded if uri not in self._written]


class Table:
    """A versioned table, optionally partitioned by period for selective reads and overwrites."""

    def __init__(
        self,
        folder: Location,
        partitioning: PeriodPartitioning | None,
        written_uris: set[str],
    ):
        self.folder = folder
        self._declared_periods = partitioning
        self._written = written_uris

    @cached_property
    def periods(self) -> PeriodPartitioning | None:
        """The declared partitioning, falling back to the one in the latest manifest."""
        if self._declared_periods:
            return self._declared_periods
        stored_spec = self.version().periods
        return PeriodPartitioning(**stored_spec) if stored_spec else None

    def exists(self) -> bool:
        return self._newest_number() > 0

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version (default: latest), or version 0 if none has been committed."""
        number = number or self._newest_number()
        if not number:
            return TableVersion()
        manifest = TableVersion(**self._record(number).read_json())
        declared = self._declared_periods
        if (
            declared
            and manifest.periods
            and PeriodPartitioning(**manifest.periods) != declared
        ):
            raise ValueError(
                f"{self.folder.uri} is partitioned by {manifest.periods}, not {declared}"
            )
        return manifest

    def read(
        self, periods: Collection[Period] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to the given periods."""
        manifest = self.version(version)
        if not manifest.number:
            raise FileNotFoundError(f"no table at {self.folder.uri}")
        if periods is None:
            return self.read_folders(manifest, manifest.folders)
        requested = set(map(str, periods))
        buckets = {"", *map(_parse_bucket, requested)}
        period_dirs = [
            name for name, period in manifest.folders.items() if period in requested
        ]
        mixed_dirs = [
            name
            for name in manifest.additions
            if _parse_bucket(name.partition("=")[2]) in buckets
        ]
        df = self.read_folders(manifest, period_dirs + mixed_dirs)
        return df.filter(self.periods.period.isin(list(periods))) if mixed_dirs else df

    def read_since(self, first_period: dt.date) -> DataFrame:
        """Read all periods that start on or after ``first_period``."""
        manifest = self.version()
        start = str(first_period)
        dirs = [
            name
            for name, period in manifest.folders.items()
            if not period or period >= start
        ]
        return self.read_folders(manifest, dirs).filter(
            self.periods.start >= first_period
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        return self.commit(df.schema, self.write_folders(df), batch_id)

    def append(self, df: DataFrame) -> int:
        return self.commit(df.schema, self.version().folders | self.write_folders(df))

    def replace_periods(
        self,
        df: DataFrame,
        periods: Collection[Period],
        batch_id: int | None = None,
        clustered: bool = False,
    ) -> int:
        """Overwrite the given period partitions with ``df``, leaving the others untouched.

        Set ``clustered`` to skip the shuffle if rows are already grouped by period, as after a read.
        """
        target_periods = set(map(str, periods))
        existing_dirs = self.version().folders
        if self.periods is None or None in existing_dirs.values():
            raise ValueError(f"{self.folder.uri} is not partitioned by period")
        new_dirs = self.write_folders(df, clustered=clustered)
        if unexpected := set(new_dirs.values()) - target_periods:
            raise ValueError(
                f"rows lie outside the periods being replaced: {sorted(unexpected)}"
            )
        retained_dirs = {
            name: period
            for name, period in existing_dirs.items()
            if period not in target_periods
        }
        return self.commit(df.drop(_PERIOD).schema, retained_dirs | new_dirs, batch_id)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete rows matching ``keys_df`` and insert ``df``, rewriting only the keys' periods."""
        if not self.exists():
            self.replace(df)
        elif periods := self.periods.of(keys_df):
            existing_df = self.read(periods)
            if fits_broadcast(keys_df) or self.periods == BY_YEAR:
                unmatched_df = existing_df.join(keys_df, keys_df.columns, "left_anti")
                self.replace_periods(
                    df.unionByName(unmatched_df, allowMissingColumns=True), periods
                )
            else:
                self.replace_periods(
                    self._sorted_in(existing_df, keys_df, df), periods, clustered=True
                )

    def has_batch(self, batch_id: int) -> bool:
        """Check if this batch was the last committed. Batches arrive in order but may be replayed."""
        latest_batch_id = self.version().batch_id
        if batch_id < (latest_batch_id or 0):
            raise ValueError(f"{self.folder.uri} is ahead of batch {batch_id}")
        return batch_id == latest_batch_id

    def superseded_folders(self) -> list[str]:
        """Return URIs of data directories unused by the latest version, for a retention policy."""
        referenced, unreferenced = self.version().folders, []
        referenced_roots = {name.partition("/")[0] for name in referenced}
        for name in self.folder.names():
            if name in referenced_roots:
                unreferenced += [
                    path for path in self._parts_of(name) if path not in referenced
                ]
            elif name != _VERSIONS_DIR:
                unreferenced.append(name)
        return [(self.folder / name).uri for name in unreferenced]

    def write_folders(
        self, df: DataFrame, by_period: bool = True, clustered: bool = False
    ) -> dict[str, str | None]:
        """Write ``df`` to new directories, which are invisible to readers until :meth:`commit`."""
        target = self.folder.unique_child("data")
        partitioning = self.periods
        name = target.uri.rpartition("/")[2]
        if partitioning is None or not by_period and partitioning.buckets == 1:
            df.write.parquet(target.uri)
        else:
            partition_key = (
                partitioning.period
                if by_period
                else F.concat(F.lit("any_"), partitioning.bucket)
            )
            output_df = (
                df if _PERIOD in df.columns else df.withColumn(_PERIOD, partition_key)
            )
            # Rebalance to avoid small files. Yearly partitions are too few to need it.
            if not clustered and partitioning != BY_YEAR:
                output_df = output_df.hint("rebalance", _PERIOD)
                if by_period and partitioning.buckets > 1:
                    # Sort by stock and date to improve compression.
                    output_df = output_df.sortWithinPartitions(
                        _PERIOD, "stock", partitioning.column
                    )
            output_df.write.partitionBy(_PERIOD).parquet(target.uri)

        partition_dirs = self._parts_of(name) if partitioning else []
        self._written.update(
            (self.folder / path).uri for path in [name, *partition_dirs]
        )
        if partitioning and by_period:
            return {path: path.partition("=")[2] for path in partition_dirs}
        return dict.fromkeys(partition_dirs or [name])

    def read_folders(
        self, manifest: TableVersion, dir_names: Collection[str]
    ) -> DataFrame:
        reader = self.folder.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*[(self.folder / name).uri for name in dir_names])

    def commit(
        self,
        schema: StructType,
        data_dirs: dict[str, str | None],
        batch_id: int | None = None,
    ) -> int:
        """Publish the given directories as a new table version and return its number."""
        number = self._newest_number() + 1
        partition_spec = self.periods and asdict(self.periods)
        manifest = TableVersion(
            number, schema.jsonValue(), data_dirs, partition_spec, batch_id
        )
        self._record(number).write_json(asdict(manifest))
        return number

    def _sorted_in(
        self, existing_df: DataFrame, keys_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        """Union ``new_df`` with existing rows that match no key, tagged with and sorted by period.

        A single shuffle both matches the keys and clusters rows by period. A join would need two.
        """
        dfs_by_role = {"new": new_df, "stored": existing_df, "key": keys_df.dropna()}
        union_df = union_aligned(
            df.withColumn(_ROLE, F.lit(name)) for name, df in dfs_by_role.items()
        )
        partition_columns = [_PERIOD, *keys_df.columns]
        role = F.col(_ROLE)
        return (
            union_df.withColumn(_PERIOD, self.periods.period)
            .repartitionByRange(*partition_columns)
            .withColumn(
                _REPLACED,
                F.max(role == "key").over(Window.partitionBy(*partition_columns)),
            )
            .filter((role == "new") | ~F.col(_REPLACED))
            .drop(_ROLE, _REPLACED)
        )

    def _parts_of(self, dir_name: str) -> list[str]:
        entries = (self.folder / dir_name).names()
        return [
            f"{dir_name}/{entry}"
            for entry in entries
            if entry.startswith(f"{_PERIOD}=")
        ]

    def _record(self, number: int) -> Location:
        return self.folder / _VERSIONS_DIR / f"{number:010d}.json"

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search, avoiding a directory listing.

        Relies on version numbers being consecutive.
        """
        latest, step = 0, 1
        while step:
            if self._record(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _parse_bucket(period: str) -> str:
    return period.partition("_")[2]
