"""Test the Voronoi join against a brute-force top-k search."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import run_corpus_sql
from tests.support import assert_same_rows, frame, collect_rows, get_sample_data_dir
from tickerloom.llm import queries
from tickerloom.llm.nearest import VoronoiJoin, quantize_embedding

VECTOR_COLUMNS = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_rows: list[tuple], data: list[tuple], k: int
) -> list[tuple]:
    top_k = []
    for query_id, query in query_rows:
        scores = [
            (-sum(map(math.prod, zip(query, v))), vec_id)
            for vec_id, v in data
            if vec_id != query_id
        ]
        top_k += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(top_k)


def search(
    spark, join: VoronoiJoin, query_rows: list[tuple], data: list[tuple]
) -> list[tuple]:
    dfs = [frame(spark, rows, VECTOR_COLUMNS) for rows in (query_rows, data)]
    return sorted(
        collect_rows(join.search(*[df.withColumn("cell", F.lit("x")) for df in dfs]))
    )


def test_search_on_clustered_vectors_is_exact_with_low_replication(spark, monkeypatch):
    rng = random.Random(0)
    captured_tiles = []
    original_tiles = VoronoiJoin.tiles
    data = [
        (
            vec_id,
            [1000 * (axis == vec_id % 12) + rng.randint(-25, 25) for axis in range(12)],
        )
        for vec_id in range(1200)
    ]

    def capture_tiles(*args):
        captured_tiles.append(original_tiles(*args))
        return captured_tiles[-1]

    monkeypatch.setattr(VoronoiJoin, "tiles", capture_tiles)
    join = VoronoiJoin(k=5, tile_queries=10, tile_vectors=60)
    query_rows = data[:120]
    assert search(spark, join, query_rows, data) == brute_force_top_k(
        query_rows, data, 5
    )
    n_replicas, n_groups = (
        captured_tiles[0]
        .agg(F.count_if(~F.col("is_query")), F.count_distinct("group"))
        .first()
    )
    assert n_groups >= 12 and n_replicas < 0.3 * n_groups * len(data)


def test_ranking_is_exact_with_ties_zero_vectors_and_varied_norms(spark):
    rng = random.Random(1)
    vectors = [
        [rng.randint(-3, 3) * 10 ** (i % 3) for _ in range(3)] for i in range(300)
    ]
    data = list(enumerate([[0, 0, 0], *vectors, *[[300, 300, 300]] * 200]))
    query_rows = data[::4]
    join = VoronoiJoin(k=7, tile_queries=16, tile_vectors=50)
    assert search(spark, join, query_rows, data) == brute_force_top_k(
        query_rows, data, 7
    )


def test_handles_nulls_duplicate_ids_and_mismatched_dimensions(spark):
    valid_rows = [
        (1, [2**31 - 1, 1]),
        (2, [2**31 - 1, 2]),
        (3, []),
        (4, [1, 2, 3]),
        (5, [-5]),
    ]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None]), valid_rows[0], (5, [9])]
    query_rows = [(8, [1, 1, 1, 7])]
    actual = search(
        spark,
        VoronoiJoin(),
        valid_rows + invalid_rows + query_rows,
        valid_rows + invalid_rows,
    )
    assert actual == brute_force_top_k(valid_rows + query_rows, valid_rows, 10)


@pytest.mark.parametrize("n_queries, n_vectors", [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidate_pairs(spark, n_queries, n_vectors):
    assert (
        search(spark, VoronoiJoin(), [(1, [1])] * n_queries, [(1, [1])] * n_vectors)
        == []
    )


def test_quantization_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.5, -0.0001], [], None, [None], [math.nan], [1.0, -math.inf]]
    df = frame(spark, enumerate(embeddings), "place int, embedding array<float>")
    actual = collect_rows(
        df.orderBy("place").select(quantize_embedding(F.col("embedding")))
    )
    assert actual == [([512, -1],), ([],), *[(None,)] * 4]


def test_query_matches_sql_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.1")
    expected = run_corpus_sql(queries.NEAREST_VECTORS_SQL, data_dir)
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)
