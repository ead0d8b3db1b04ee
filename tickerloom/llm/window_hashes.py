"""Compute SimHash fingerprints of sliding word windows entirely in Spark-generated code.

The 64 vote counters are *bit-sliced*: plane ``k`` is one long that holds bit ``k`` of every
counter, so a few bitwise operations add two words to all counters at once. Windows of all sizes
that start at the same word share one running count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_fingerprints(df: DataFrame, sizes: Sequence[int], stride: int) -> DataFrame:
    """Add ``start``, ``size`` and ``fingerprint`` for each window over the ``words`` array.

    A window starts every ``stride`` words. Its fingerprint is the bitwise majority of its word
    hashes, so ``sizes`` must be odd. Windows that extend past the end of the text are zero-padded.
    """
    if not all(size % 2 for size in sizes):
        raise ValueError("window sizes must be odd, so that no vote is tied")
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - min(sizes), F.lit(0)), F.lit(stride)
    )
    hashed_df = df.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    counts_df = hashed_df.withColumn("start", F.explode(starts))

    # One small projection per step keeps each generated method short enough to be compiled.
    passthrough_cols, planes = counts_df.columns, [_hash_at(0)]
    for size in range(1, max(sizes) + 1, 2):
        plane_cols = [f"plane_{bit}" for bit in range(size.bit_length())]
        plane_exprs = (f"{plane} AS {name}" for plane, name in zip(planes, plane_cols))
        counts_df = counts_df.selectExpr(*passthrough_cols, *plane_exprs)
        if size in sizes:
            counts_df = counts_df.selectExpr(
                "*", f"{_bits_above_threshold(size // 2, plane_cols)} AS window_{size}"
            )
            passthrough_cols = [*passthrough_cols, f"window_{size}"]
        planes = _add_to_bit_planes(plane_cols, _hash_at(size), _hash_at(size + 1))

    fingerprints = F.posexplode(F.array(*[f"window_{size}" for size in sizes]))
    windows = counts_df.select(
        *df.columns, "start", fingerprints.alias("size", "fingerprint")
    )
    return windows.withColumn("size", F.lit(list(sizes))[F.col("size")])


def _hash_at(offset: int) -> str:
    return f"coalesce(get(hashes, start + {offset}), 0L)"


def _add_to_bit_planes(planes: Sequence[str], hash_a: str, hash_b: str) -> list[str]:
    """Add two word hashes to the counters: a full adder on the lowest plane, then ripple carry."""
    new_planes = [f"{planes[0]} ^ {hash_a} ^ {hash_b}"]
    carry = f"(({hash_a} & {hash_b}) | ({planes[0]} & ({hash_a} ^ {hash_b})))"
    for plane in planes[1:]:
        new_planes.append(f"{plane} ^ {carry}")
        carry = f"({plane} & {carry})"
    return [*new_planes, carry]


def _bits_above_threshold(threshold: int, planes: Sequence[str]) -> str:
    """Build a SQL bitmask of counters above ``threshold``, comparing from the lowest plane up."""
    mask = "0L"
    for bit, plane in enumerate(planes):
        mask = f"({plane} {'&' if threshold >> bit & 1 else '|'} {mask})"
    return mask
