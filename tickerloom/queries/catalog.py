"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.queries import (
    daily_run,
    data_quality,
    earnings,
    learning,
    markets,
    steps,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (daily_run, steps, upkeep, data_quality, earnings, markets, learning)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules by name, in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
