"""Find highly correlated stock pairs with locality-sensitive hashing (LSH), avoiding a cross join.

Each signature bit is the sign of a vector's projection onto a random hyperplane normal (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002). Two vectors at angle ``a``
match on a bit with probability ``1 - a / pi``. Stocks are paired only if they collide in a band,
and their vectors are joined only if their full signatures are also close in Hamming distance. Each
band uses its own hyperplanes, so bands are independent and recall holds for any number of stocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.analytics.return_vectors import (
    MIN_RETURNS,
    ReturnVectors,
    to_dense_matrix,
)
from tickerloom.functions.numbers import sum_columns
from tickerloom.operators.batches import align_batches_to_groups
from tickerloom.operators.skew import join_salted, repartition_fixed
from tickerloom.session import register_pickle_by_value
from tickerloom.sources.scratch import materialize

register_pickle_by_value(__name__)

_SIGNATURE_WORDS = 8
_SIGNATURE_BITS = 64 * _SIGNATURE_WORDS
# Probability that a pair at the threshold collides in some band. Much higher for closer pairs.
_RECALL = 0.99
# Self-join cost is quadratic in bucket size, so keep the salting threshold low.
_MAX_BUCKET_ROWS = 2_000
# Approximate block size for computing exact cosine similarities.
_STOCKS_PER_BLOCK = 400
_PAIRS_PER_STEP = 1_000

_PAIR = ("stock_a", "stock_b")


@dataclass(frozen=True)
class Banding:
    """LSH parameters: bits per band, number of bands and maximum Hamming distance."""

    bits: int
    bands: int
    max_differing_bits: int

    @classmethod
    def tuned(cls, n_stocks: int, min_similarity: float) -> "Banding":
        """Choose LSH parameters, widening bands with the stock count to limit random collisions."""
        p_match = 1 - math.acos(min_similarity) / math.pi
        bits = math.ceil(math.log2(n_stocks + 1)) + 4
        bands = math.ceil(math.log(1 - _RECALL) / math.log1p(-(p_match**bits)))
        stddev = math.sqrt(_SIGNATURE_BITS * p_match * (1 - p_match))
        return cls(
            bits, bands, math.ceil(_SIGNATURE_BITS * (1 - p_match) + 3.5 * stddev)
        )


def approx_correlated_pairs(
    prices: DataFrame,
    min_similarity: float = 0.9,
    min_returns: int = MIN_RETURNS,
    seed: int = 0,
) -> DataFrame:
    """Return stock pairs whose daily returns have cosine similarity of at least ``min_similarity``.

    Similarities are exact, so there are no false positives. About 2% of the pairs right at the
    threshold are missed.
    """
    if not 0.5 <= min_similarity < 1:
        raise ValueError(
            "min_similarity must be from 0.5 up to 1, or most pairs would be compared"
        )
    vectors = ReturnVectors.from_prices(prices, min_returns)
    nonzero_vectors = vectors.stocks.filter(
        F.exists("returns", lambda value: value != 0)
    )
    n_stocks = vectors.stocks.count()
    banding = Banding.tuned(n_stocks, min_similarity)
    signatures = materialize(
        _compute_signatures(nonzero_vectors, vectors.axis, banding, seed)
    )
    scored_pairs = _with_cosine_similarity(
        _candidates(signatures, banding), vectors, n_stocks
    )
    return scored_pairs.filter(F.col("similarity") >= min_similarity)


def _compute_signatures(
    vectors: DataFrame, axis: np.ndarray, banding: Banding, seed: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bit_weights = 2 ** np.arange(banding.bits)
        for batch in batches:
            # Regenerate the hyperplanes from the seed, one band at a time, to bound memory use.
            rng = np.random.default_rng(seed)
            matrix = to_dense_matrix(batch["dates"], batch["returns"], axis)
            widths = [_SIGNATURE_BITS, *[banding.bits] * banding.bands]
            sign_bits = (
                matrix @ rng.standard_normal((len(axis), width)) > 0 for width in widths
            )
            words = np.packbits(next(sign_bits), axis=1).view(np.int64)
            buckets = np.column_stack([bits @ bit_weights for bits in sign_bits])
            columns = {
                "stock": batch["stock"],
                "words": list(words),
                "buckets": list(buckets),
            }
            yield pa.record_batch(columns)

    return vectors.mapInArrow(
        hash_batches, "stock string, words array<long>, buckets array<long>"
    )


def _candidates(signatures: DataFrame, banding: Banding) -> DataFrame:
    join_keys = ["band", "bucket"]
    entries = signatures.select(F.posexplode("buckets").alias(*join_keys), "*").select(
        *join_keys, "stock", "words", F.get("buckets", F.col("band") - 1)
    )
    left, right = (
        entries.toDF(*join_keys, f"stock_{s}", f"words_{s}", f"before_{s}")
        for s in "ab"
    )
    # Similar stocks collide in most bands. Skip pairs already found in the previous band.
    is_new = F.col("before_a").isNull() | (F.col("before_a") != F.col("before_b"))
    hamming_dist = sum_columns(
        F.bit_count(F.col("words_a")[word].bitwiseXOR(F.col("words_b")[word]))
        for word in range(_SIGNATURE_WORDS)
    )
    is_close = (F.col("stock_a") < F.col("stock_b")) & (
        hamming_dist <= banding.max_differing_bits
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and would pick a broadcast.
    collisions = join_salted(
        left, right.hint("merge"), join_keys, max_rows=_MAX_BUCKET_ROWS
    )
    return collisions.filter(is_new & is_close).select(*_PAIR).distinct()


def _with_cosine_similarity(
    pairs: DataFrame, vectors: ReturnVectors, n_stocks: int
) -> DataFrame:
    """Compute exact cosine similarities per tile (the pairs between two blocks of stocks).

    Each vector is shuffled once per tile that needs it instead of once per pair, which matters for
    large clusters of similar stocks, such as funds tracking the same index. A single Python call
    processes all tiles in a task.
    """
    axis = vectors.axis
    n_blocks = n_stocks // _STOCKS_PER_BLOCK + 1
    block_a, block_b = (F.pmod(F.xxhash64(stock), n_blocks) for stock in _PAIR)
    tile = (block_a * n_blocks + block_b).alias("tile")
    exploded = pairs.select(tile, F.explode(F.array(*_PAIR)).alias("stock"), "stock_b")
    partners = F.collect_list(F.nullif("stock_b", "stock")).alias("partners")
    tile_vectors = (
        exploded.groupBy("tile", "stock").agg(partners).join(vectors.stocks, "stock")
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            stocks = batch["stock"]
            matrix = to_dense_matrix(batch["dates"], batch["returns"], axis)
            unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            idx_a = np.repeat(
                np.arange(len(batch)), batch["partners"].value_lengths().to_numpy()
            )
            idx_b = pc.index_in(batch["partners"].flatten(), stocks).to_numpy()
            for start in range(0, len(idx_a), _PAIRS_PER_STEP):
                a, b = (idx[start : start + _PAIRS_PER_STEP] for idx in (idx_a, idx_b))
                columns = [
                    stocks.take(a),
                    stocks.take(b),
                    np.einsum("ij,ij->i", unit[a], unit[b]),
                ]
                yield pa.record_batch(columns, [*_PAIR, "similarity"])

    tiles = repartition_fixed(tile_vectors, ["tile"]).sortWithinPartitions("tile")
    return tiles.mapInArrow(
        score_batches, "stock_a string, stock_b string, similarity double"
    )
