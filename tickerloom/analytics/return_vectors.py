"""Per-stock daily return vectors over the market's trading dates, for linear algebra."""

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.analytics.series import plausible_returns
from tickerloom.session import register_pickle_by_value
from tickerloom.sources.scratch import materialize

register_pickle_by_value(__name__)

MIN_RETURNS = 120


@dataclass(frozen=True)
class ReturnVectors:
    """Parallel ``dates`` and ``returns`` arrays per ``stock``, plus a sorted list of all dates.

    The sizes of the arrays and the list are bounded by the calendar, not by the number of stocks.
    """

    stocks: DataFrame
    dates: list[dt.date]

    @classmethod
    def from_prices(
        cls, prices: DataFrame, min_returns: int = MIN_RETURNS
    ) -> "ReturnVectors":
        series = F.sort_array(F.collect_list(F.struct("date", "daily_return"))).alias(
            "series"
        )
        stocks = plausible_returns(prices).groupBy("stock").agg(series)
        stocks = materialize(
            stocks.filter(F.size("series") >= min_returns).select(
                "stock",
                F.col("series.date").alias("dates"),
                F.col("series.daily_return").alias("returns"),
            )
        )
        dates = stocks.select(F.explode("dates")).distinct().collect()
        return cls(stocks, sorted(row[0] for row in dates))

    @property
    def axis(self) -> np.ndarray:
        return np.array(self.dates, dtype="datetime64[D]")


def to_dense_matrix(
    dates: pa.ListArray, returns: pa.ListArray, axis: np.ndarray
) -> np.ndarray:
    """Convert a batch of vectors to a stocks-by-dates matrix, filling missing returns with 0."""
    matrix = np.zeros((len(dates), len(axis)))
    row_indices = np.repeat(np.arange(len(dates)), dates.value_lengths().to_numpy())
    col_indices = np.searchsorted(axis, dates.flatten().to_numpy(zero_copy_only=False))
    matrix[row_indices, col_indices] = returns.flatten().to_numpy()
    return matrix
