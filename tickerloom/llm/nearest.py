"""Exact top-k inner-product search as a Voronoi kNN join.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). An
extra coordinate maps all vectors onto a sphere, where maximising the inner product is equivalent
to minimising distance. Pivots partition the sphere into Voronoi cells. Per-cell statistics bound
the search radius of each cell's queries, so a vector is replicated only to the cell groups where
it could be a match. Distances are used only for pruning, with a tolerance for rounding error; the
scores themselves are exact integers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.documents import bounded_sample
from tickerloom.operators.skew import repartition_fixed
from tickerloom.session import register_pickle_by_value
from tickerloom.sources.scratch import materialize

register_pickle_by_value(__name__)

_CELL_ASSIGNMENT_COLUMNS = "vec_id long, vector array<long>, cell long, distance double"
_SCORE_COLUMNS = "query_id long, vec_id long, score long"

# Margin applied to every pruning bound, well above any floating-point rounding error.
_DISTANCE_TOLERANCE = 1e-5
_ROWS_PER_BATCH = 256
_PIVOT_REFINEMENTS = 3


def quantize_embedding(embedding: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    values = embedding.cast("array<double>")
    all_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    return F.when(all_finite, F.transform(values, lambda value: F.floor(value * scale)))


@dataclass(frozen=True)
class _Sphere:
    """A mapping of vectors onto the unit sphere, with the pivots that partition it."""

    dimensions: int
    max_norm: float
    pivots: np.ndarray | None = None

    def lift(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        """Map vectors onto the unit sphere using one extra coordinate.

        Queries are simply normalised, since a query's norm does not affect its ranking.
        """
        points = _to_padded_matrix(vectors, self.dimensions).astype(float)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if are_queries:
            return np.hstack([points / np.maximum(norms, 1), np.zeros_like(norms)])
        extra_coordinate = np.sqrt(np.maximum(1 - (norms / self.max_norm) ** 2, 0))
        return np.hstack([points / self.max_norm, extra_coordinate])

    def to_pivots(self, points: np.ndarray) -> np.ndarray:
        squared_norm_sums = (points**2).sum(axis=1)[:, None] + (self.pivots**2).sum(
            axis=1
        )
        return np.sqrt(np.maximum(squared_norm_sums - 2 * points @ self.pivots.T, 0))


@dataclass(frozen=True)
class VoronoiJoin:
    """A kNN join that finds the top ``k`` matches for each query.

    Up to ``max_pivots`` pivots are fitted on up to ``max_sample_rows`` vectors; they affect only
    pruning efficiency. Each task scores about ``tile_queries`` queries against ``tile_vectors``
    vectors at a time, regardless of skew in cell sizes.
    """

    k: int = 10
    max_pivots: int = 512
    max_sample_rows: int = 10_000
    tile_queries: int = 4096
    tile_vectors: int = 4096

    def search(self, queries: DataFrame, data: DataFrame) -> DataFrame:
        """Return the top matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Both inputs need ``vec_id`` and an integer array ``vector``. Ties are broken by the smaller
        id, and a query never matches its own id. Rows with a null id, vector or component are
        dropped, duplicate ids keep their lexicographically smallest vector, and shorter vectors
        are zero-padded. Scores must fit in 64 bits.
        """
        queries = _clean_vectors(queries)
        data = _clean_vectors(data)
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        n_vectors, dimensions, max_squared_norm = data.agg(
            F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
        ).first()
        scores = data.sparkSession.createDataFrame([], _SCORE_COLUMNS).limit(0)
        if n_vectors and not queries.isEmpty():
            sphere = self._fit_pivots(
                data,
                n_vectors,
                _Sphere(dimensions, max(math.sqrt(max_squared_norm), 1.0)),
            )
            scores = self._score_tiles(self.tiles(queries, data, sphere), dimensions)
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        candidates = scores.filter("query_id != vec_id")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= self.k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def tiles(self, queries: DataFrame, data: DataFrame, sphere: _Sphere) -> DataFrame:
        """Assign rows to tiles, each pairing one query band with one data band of a group."""
        assigned_queries = _assign_cells(queries, sphere, True)
        assigned_data = _assign_cells(data, sphere, False)
        plan = map(
            data.sparkSession.createDataFrame,
            self._plan(assigned_queries, assigned_data, sphere),
        )
        query_routes, data_routes = map(F.broadcast, plan)

        def replicate_to_tiles(
            df: DataFrame, hash_column: str, explode_column: str
        ) -> DataFrame:
            band = F.pmod(F.xxhash64("vec_id"), F.col(f"{hash_column}s")).alias(
                hash_column
            )
            all_bands = F.explode(
                F.sequence(F.lit(0), F.col(f"{explode_column}s") - 1)
            ).alias(explode_column)
            return df.select("group", band, all_bands, "is_query", "vec_id", "vector")

        candidates = assigned_data.join(data_routes, "cell").filter(
            "distance >= min_distance"
        )
        query_rows = replicate_to_tiles(
            assigned_queries.join(query_routes, "cell"), "query_band", "data_band"
        )
        return query_rows.unionByName(
            replicate_to_tiles(candidates, "data_band", "query_band")
        )

    def _fit_pivots(self, data: DataFrame, n_vectors: int, sphere: _Sphere) -> _Sphere:
        """Fit pivots with a few k-means iterations on a hash-based sample."""
        sample = bounded_sample(data, ["vec_id"], self.max_sample_rows)
        points = sphere.lift(sample["vector"].combine_chunks(), are_queries=False)
        pivots = points[: min(math.isqrt(n_vectors), self.max_pivots)].copy()
        sphere = _Sphere(sphere.dimensions, sphere.max_norm, pivots)
        for _ in range(_PIVOT_REFINEMENTS):
            cells = sphere.to_pivots(points).argmin(axis=1)
            for cell in np.unique(cells):
                pivots[cell] = points[cells == cell].mean(axis=0)
        return sphere

    def _plan(
        self, assigned_queries: DataFrame, assigned_data: DataFrame, sphere: _Sphere
    ) -> tuple[pa.Table, pa.Table]:
        """Build the routing tables that map query cells and data cells to groups.

        A data vector is routed to a group only if it is at least ``min_distance`` from its pivot.
        Both tables are derived from per-cell statistics and have at most one row per pivot pair.
        """
        query_cells, n_queries, query_radius = _summarize_cells(assigned_queries)
        data_cells, n_vectors, data_radius = _summarize_cells(assigned_data)
        pivot_distances = sphere.to_pivots(sphere.pivots[query_cells])
        search_radius = query_radius + self._distance_to_enough(
            assigned_data, pivot_distances
        )
        # A vector closer than this to its pivot is outside the search radius of every query in the
        # query cell.
        lower_bounds = (
            pivot_distances[:, data_cells]
            - (query_radius + search_radius)[:, None]
            - _DISTANCE_TOLERANCE
        )

        query_routes, data_routes = [], []
        for group, members in enumerate(
            self._groups(pivot_distances[:, query_cells], n_queries)
        ):
            min_distances = lower_bounds[members].min(axis=0)
            is_candidate = min_distances <= data_radius
            group_layout = {
                "group": group,
                "query_bands": math.ceil(n_queries[members].sum() / self.tile_queries),
                "data_bands": math.ceil(
                    n_vectors[is_candidate].sum() / self.tile_vectors
                ),
            }
            query_routes += [
                group_layout | {"cell": cell} for cell in query_cells[members].tolist()
            ]
            data_routes += [
                group_layout | {"cell": cell, "min_distance": distance}
                for cell, distance in zip(
                    data_cells[is_candidate].tolist(),
                    min_distances[is_candidate].tolist(),
                )
            ]
        return pa.Table.from_pylist(query_routes), pa.Table.from_pylist(data_routes)

    def _distance_to_enough(
        self, assigned_data: DataFrame, pivot_distances: np.ndarray
    ) -> np.ndarray:
        """Return a radius around each query pivot that contains at least ``k + 1`` vectors.

        The extra vector allows for a self-match. The radius is infinite if there are too few.
        """
        rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
        ranked = assigned_data.select("cell", "distance", rank.alias("place"))
        nearest = ranked.filter(F.col("place") <= self.k + 1).toArrow()
        if len(nearest) <= self.k:
            return np.full(len(pivot_distances), np.inf)
        upper_bounds = (
            pivot_distances[:, nearest["cell"].to_numpy()]
            + nearest["distance"].to_numpy()
        )
        return np.partition(upper_bounds, self.k, axis=1)[:, self.k]

    def _groups(
        self, pivot_distances: np.ndarray, n_queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Group neighbouring query cells up to the tile size to reduce data replication."""
        remaining = np.arange(len(n_queries))
        while len(remaining):
            remaining = remaining[
                np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
            ]
            n_cells = max(
                np.searchsorted(
                    n_queries[remaining].cumsum(), self.tile_queries, "right"
                ),
                1,
            )
            yield remaining[:n_cells]
            remaining = remaining[n_cells:]

    def _score_tiles(self, tiles: DataFrame, dimensions: int) -> DataFrame:
        keys = ["group", "query_band", "data_band"]
        top_k = self.k + 1
        by_tile = repartition_fixed(tiles, keys).groupBy(*keys)
        return by_tile.applyInArrow(
            lambda tile: _top_k_in_tile(tile, dimensions, top_k), _SCORE_COLUMNS
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_vectors = typed_vectors.dropna().filter(
        F.forall("vector", lambda value: value.isNotNull())
    )
    return materialize(
        valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _assign_cells(vectors: DataFrame, sphere: _Sphere, are_queries: bool) -> DataFrame:
    """Add each vector's ``cell`` (its nearest pivot) and its ``distance`` to that pivot."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH)
                distances = sphere.to_pivots(sphere.lift(rows["vector"], are_queries))
                rows = rows.append_column("cell", pa.array(distances.argmin(axis=1)))
                yield rows.append_column("distance", pa.array(distances.min(axis=1)))

    assigned_vectors = vectors.mapInArrow(assign_batches, _CELL_ASSIGNMENT_COLUMNS)
    return materialize(assigned_vectors).withColumn("is_query", F.lit(are_queries))


def _summarize_cells(assigned_vectors: DataFrame) -> list[np.ndarray]:
    """Return the ids, vector counts and radii of the non-empty cells."""
    cell_stats = (
        assigned_vectors.groupBy("cell")
        .agg(F.count("*"), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    return [column.to_numpy() for column in cell_stats.columns]


def _top_k_in_tile(tile: pa.Table, dimensions: int, top_k: int) -> pa.Table:
    """Return the ``top_k`` highest-scoring vectors for each query in a tile."""
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = _to_padded_matrix(tile["vector"].combine_chunks(), dimensions)
    # Doubles represent integers exactly up to 2**53. Fall back to Python ints for larger sums.
    max_abs_value = np.abs(vectors.astype(float)).max(initial=0)
    vectors = vectors.astype(float if dimensions * max_abs_value**2 < 2**53 else object)
    queries = vectors[is_query]
    query_ids = ids[is_query]
    data = vectors[~is_query]
    data_ids = ids[~is_query]

    results = [np.empty((3, 0), np.int64)]
    top_k = min(top_k, len(data))
    for start in range(0, len(queries) if top_k else 0, _ROWS_PER_BATCH):
        scores = (queries[start : start + _ROWS_PER_BATCH] @ data.T).astype(np.int64)
        cutoff = np.partition(scores, -top_k, axis=1)[:, [-top_k]]
        above_cutoff = scores > cutoff
        tied = scores == cutoff
        remaining_slots = top_k - above_cutoff.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            above_cutoff | (tied & (tied.cumsum(axis=1) <= remaining_slots))
        )
        results.append(
            np.stack(
                [query_ids[start + rows], data_ids[columns], scores[rows, columns]]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_padded_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each to ``dimensions``.

    Truncating a query is safe because its extra components would only be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
