"""Deduplication by key, and auditing of the removed duplicates.

Deduplication uses aggregates rather than window functions. Partial aggregation runs before the
shuffle, so even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import ColumnOrName, all_of
from tickerloom.operators.ordering import Running, scan_groups
from tickerloom.schemas import FETCH_ORDER, STOCK_DAY


def keep_first(
    df: DataFrame,
    keys: Sequence[str] = STOCK_DAY,
    order: Sequence[ColumnOrName] = ("id",),
) -> DataFrame:
    """Keep the first row per key by ``order``. Rows that tie in ``order`` must be identical."""
    return _deduplicate(df, keys, order, F.min_by)


def keep_last(
    df: DataFrame,
    keys: Sequence[str] = STOCK_DAY,
    order: Sequence[ColumnOrName] = FETCH_ORDER,
) -> DataFrame:
    """Keep the last row per key by ``order``; by default, the latest fetch per stock and date."""
    return _deduplicate(df, keys, order, F.max_by)


def rank_duplicates(df: DataFrame, keys: Sequence[str] = STOCK_DAY) -> DataFrame:
    """Rank the rows of each key by ``id``, starting at 1, and compare each with the first.

    Adds ``row_num``; ``kept_id``, the id that deduplication retains; and ``conflicts``, whether
    any other column differs from the retained row.
    """
    value_cols = [name for name in df.columns if name not in ("id", *keys)]
    current_row = F.struct("id", *value_cols)
    running_aggs = {"_n_earlier": Running.count(), "_first": Running.min(current_row)}
    first = F.coalesce("_first", current_row)
    return scan_groups(df, keys, ["id"], before=running_aggs).select(
        *df.columns,
        (F.zeroifnull("_n_earlier") + 1).alias("row_num"),
        first["id"].alias("kept_id"),
        (~all_of(first[name].eqNullSafe(F.col(name)) for name in value_cols)).alias(
            "conflicts"
        ),
    )


def exclude_ids(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``id`` is not in ``excluded``."""
    return df.join(excluded.select("id"), "id", "left_anti")


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable[[ColumnOrName, ColumnOrName], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order) == 1:
        # Aggregating per column keeps a hash aggregate and allows column pruning.
        deduped = grouped.agg(
            *[agg_func(name, order[0]).alias(name) for name in value_cols]
        )
    else:
        row_struct = agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
        deduped = grouped.agg(row_struct).select(*keys, "_row.*")
    return deduped.select(*df.columns)
