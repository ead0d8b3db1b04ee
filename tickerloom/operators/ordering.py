"""Order-dependent operations, such as row numbering and medians, on groups of any size.

A Spark window processes each group in a single task. These operators instead sort large inputs
into range partitions (*slices*), aggregate within each partition, and merge in the totals of the
other partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numbers import ColumnOrName
from tickerloom.operators.reshape import union_all
from tickerloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_max_group_rows,
    get_shuffle_partitions,
    repartition_fixed,
)
from tickerloom.sources.scratch import materialize

_SLICE, _ROW = "_slice", "_row"


@dataclass(frozen=True)
class Running:
    """A mergeable aggregate. ``merge`` combines two partial results; either may be null."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: ColumnOrName) -> "Running":
        return cls(
            value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
        )

    @classmethod
    def count(cls) -> "Running":
        return cls.sum(F.lit(1))

    @classmethod
    def min(cls, value: ColumnOrName) -> "Running":
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: ColumnOrName) -> "Running":
        return cls(value, F.max, F.greatest)


def assign_ids(
    df: DataFrame, order_by: Sequence[ColumnOrName], start: int = 0, name: str = "id"
) -> DataFrame:
    """Prepend a column of consecutive IDs, assigned in the given sort order."""
    partitioned_df = _materialize_range_partitions(df, order_by)
    # One row per shuffle partition, collected once regardless of how often the result is read.
    stats = sorted(
        partitioned_df.groupBy(_SLICE).agg(F.count("*"), F.min(_ROW)).collect()
    )
    offsets = [0] * (stats[-1][_SLICE] + 1 if stats else 0)
    next_id = start
    for partition_id, row_count, first_row_id in stats:
        offsets[partition_id] = next_id - first_row_id
        next_id += row_count
    offset = F.from_json(F.lit(str(offsets)), "array<long>")[F.col(_SLICE)]
    return partitioned_df.select((F.col(_ROW) + offset).alias(name), *df.columns)


def running_totals(
    df: DataFrame, order_by: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the table-wide cumulative sum of ``value_col``, excluding the current row."""
    n_slices = (
        get_shuffle_partitions(df) if df.count() > get_max_group_rows(df) else None
    )
    group = OrderedGroups(["_table"], order_by, n_slices)
    totals_df = group.scan(
        df.withColumn("_table", F.lit(0)), before={name: Running.sum(value_col)}
    )
    return totals_df.select(*df.columns, F.zeroifnull(name).alias(name))


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, Running] | None = None,
    after: Mapping[str, Running] | None = None,
) -> DataFrame:
    """Add running aggregates over each row's preceding and following rows within its group.

    Both frames exclude the current row and yield null when empty. Ties in ``order_by`` are allowed
    only if the tied rows are identical and only one direction is requested.
    """
    subsets = split_by_group_size(df, keys, order_by)
    return union_all(
        groups.scan(subset_df, before, after) for subset_df, groups in subsets
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Return each group's median, ignoring nulls and averaging the middle two for an even count.

    Spark's ``median`` buffers a group's values in memory, so it only suits small groups.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    weight = Running.sum("count")
    ranked_df = scan_groups(
        counts_df, keys, [value_col], {"below": weight}, {"above": weight}
    )
    imbalance = F.abs(F.zeroifnull("below") - F.zeroifnull("above"))
    return (
        ranked_df.filter(imbalance <= F.col("count"))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(name))
    )


def split_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> list[tuple[DataFrame, "OrderedGroups"]]:
    """Split ``df`` into regular and skewed groups, pairing each subset with its scan strategy.

    A job that scans the same groups twice should finish processing each subset before the union,
    so that the regular groups are shuffled and sorted only once.
    """
    hot_keys = hot_keys or find_hot_keys(df, keys)
    windowed = OrderedGroups(keys, order_by)
    if not hot_keys.exist:
        return [(df, windowed)]
    sliced = OrderedGroups(
        keys, order_by, min(hot_keys.total_parts(), get_shuffle_partitions(df))
    )
    sized_df = hot_keys.with_parts(df, "_n_parts")
    is_hot = F.col("_n_parts") > 1
    regular_df, skewed_df = (
        sized_df.filter(cond).drop("_n_parts") for cond in (~is_hot, is_hot)
    )
    return [(regular_df, windowed), (skewed_df, sliced)]


@dataclass(frozen=True)
class OrderedGroups:
    """Grouping keys, the sort order within each group, and an optional range partition count."""

    keys: Sequence[str]
    order: Sequence[str]
    n_slices: int | None = None

    def scan(
        self,
        df: DataFrame,
        before: Mapping[str, Running] | None = None,
        after: Mapping[str, Running] | None = None,
    ) -> DataFrame:
        """Add the aggregates of :func:`scan_groups`, using a plain window or range partitions."""
        scans = [_Scan(name, running, True) for name, running in (before or {}).items()]
        scans += [
            _Scan(name, running, False) for name, running in (after or {}).items()
        ]
        if self.n_slices:
            return self._scan_slices(df, scans)
        return df.withColumns(
            {scan.name: scan.within(self.keys, self.order) for scan in scans}
        )

    def _scan_slices(self, df: DataFrame, scans: Sequence["_Scan"]) -> DataFrame:
        """Aggregate per group and slice, then merge. A struct of keys makes the join null-safe."""
        sliced_df = _materialize_range_partitions(
            df, [*self.keys, *self.order], self.n_slices
        )
        sliced_df = sliced_df.withColumn("_group", F.struct(*self.keys))
        slice_keys = ["_group", _SLICE]
        totals_df = sliced_df.groupBy(*slice_keys).agg(
            *[scan.total.alias(scan.name) for scan in scans]
        )
        other_slice_totals_df = totals_df.withColumns(
            {
                scan.name: scan.running.aggregate(scan.name).over(
                    scan.frame(["_group"], [_SLICE])
                )
                for scan in scans
            }
        )
        result_cols = [
            scan.running.merge(F.col(scan.name), scan.within(slice_keys, [_ROW])).alias(
                scan.name
            )
            for scan in scans
        ]
        joined_df = repartition_fixed(sliced_df, slice_keys).join(
            other_slice_totals_df, slice_keys
        )
        return joined_df.select(*df.columns, *result_cols)


@dataclass(frozen=True)
class _Scan:
    name: str
    running: Running
    looks_back: bool

    @property
    def total(self) -> Column:
        return self.running.aggregate(self.running.value)

    def within(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        return self.total.over(self.frame(keys, order_by))

    def frame(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        """Build the window, reversing the sort to look ahead: a shrinking frame is quadratic."""
        direction = F.asc if self.looks_back else F.desc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[ColumnOrName], n_slices: int | None = None
) -> DataFrame:
    """Range-partition, sort and materialize ``df`` with partition IDs and increasing row IDs.

    Spark samples the range bounds, so two passes over an unmaterialized sort could disagree. The
    input partition ID is the last sort key, so even large runs of identical rows are split.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    sort_keys = [*order_by, "_origin"]
    if n_slices:
        sorted_df = tagged_df.repartitionByRange(
            n_slices, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        sorted_df = tagged_df.orderBy(*sort_keys)
    position_cols = {
        _SLICE: F.spark_partition_id(),
        _ROW: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols).drop("_origin"))
