"""As-of join: match each row to the latest record on or before its date for the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    name: str,
    *,
    max_days: int,
    min_days: int = 0,
    keys: Sequence[str] = ("stock",),
) -> DataFrame:
    """Add the latest ``right`` row that is ``min_days`` to ``max_days`` older as struct ``name``.

    Both bounds are inclusive, and the struct is null where no row matches. The tables are unioned
    and forward-filled per key, which avoids the fan-out of a range join. Each must have at most
    one row per key and ``date``, so that the date range bounds the size of a window partition.
    """
    candidates = right.select(
        *keys,
        F.date_add("date", min_days).alias("date"),
        F.struct(*[column for column in right.columns if column not in keys]).alias(
            name
        ),
    )
    timeline = left.unionByName(candidates, allowMissingColumns=True)
    timeline = timeline.withColumn("_asks", F.col(name).isNull())
    window = Window.partitionBy(*keys).orderBy("date", "_asks")
    latest = F.last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    recent_match = F.when(
        F.datediff("date", F.col(name)["date"]) <= max_days, F.col(name)
    )
    matched = timeline.withColumn(name, latest).filter("_asks")
    return matched.select(*left.columns, recent_match.alias(name))
