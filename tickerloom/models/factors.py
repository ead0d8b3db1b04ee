"""Statistical factor model of daily stock returns.

The factors are the leading right singular vectors of the stocks-by-dates return matrix, computed
by subspace iteration (Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011). The
matrix stays distributed. Only a thin basis, a few dozen values per date, is collected to the
driver after each iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.analytics.return_vectors import (
    MIN_RETURNS,
    ReturnVectors,
    to_dense_matrix,
)
from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Extra basis vectors make the leading ones converge in fewer iterations.
_OVERSAMPLING_VECTORS = 37
# Stop iterating once the relative gain in explained variance is within this tolerance.
_TOLERANCE = 5e-4


@dataclass(frozen=True)
class FactorModel:
    """Orthonormal ``factors`` by date, strongest first, and each stock's ``loadings`` on them."""

    factors: DataFrame
    loadings: DataFrame


def fit_factor_model(
    prices: DataFrame, n_factors: int = 3, min_returns: int = MIN_RETURNS, seed: int = 0
) -> FactorModel:
    """Fit the factors on stocks that have enough returns. Missing returns are treated as 0."""
    vectors = ReturnVectors.from_prices(prices, max(min_returns, n_factors))
    factors = _compute_top_singular_vectors(vectors, n_factors, seed)
    columns = {f"factor_{index + 1}": factors[:, index] for index in range(n_factors)}
    by_date = pa.table({"date": pa.array(vectors.dates, pa.date32()), **columns})
    return FactorModel(
        prices.sparkSession.createDataFrame(by_date),
        _compute_loadings(vectors, factors),
    )


def _compute_top_singular_vectors(
    vectors: ReturnVectors, n_factors: int, seed: int
) -> np.ndarray:
    if not vectors.dates:
        return np.empty((0, n_factors))
    shape = (len(vectors.dates), n_factors + _OVERSAMPLING_VECTORS)
    sketch = np.random.default_rng(seed).standard_normal(shape)
    explained = 0.0
    while True:
        basis = np.linalg.qr(sketch)[0]
        sketch = _multiply_gram_matrix(vectors, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
        prev_explained = explained
        explained = eigenvalues[-n_factors:].sum()
        if explained - prev_explained <= _TOLERANCE * explained:
            factors = basis @ eigenvectors[:, ::-1][:, :n_factors]
            # A factor's sign is arbitrary. Normalize it so that runs are comparable.
            return factors * np.where(factors.sum(axis=0) < 0, -1, 1)


def _multiply_gram_matrix(vectors: ReturnVectors, basis: np.ndarray) -> np.ndarray:
    """Compute ``A' A basis`` for the return matrix ``A`` by summing per-partition results."""
    axis = vectors.axis

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            returns = to_dense_matrix(batch["dates"], batch["returns"], axis)
            total += returns.T @ (returns @ basis)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partials = vectors.stocks.drop("stock").mapInArrow(
        multiply, "cell long, value double"
    )
    cells = (
        partials.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["value"].to_numpy().reshape(basis.shape)


def _compute_loadings(vectors: ReturnVectors, factors: np.ndarray) -> DataFrame:
    axis = vectors.axis
    names = [f"loading_{index + 1}" for index in range(factors.shape[1])]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = to_dense_matrix(batch["dates"], batch["returns"], axis) @ factors
            yield pa.record_batch(
                {"stock": batch["stock"], **dict(zip(names, loadings.T))}
            )

    schema = ", ".join(["stock string", *[f"{name} double" for name in names]])
    return vectors.stocks.mapInArrow(project, schema)
