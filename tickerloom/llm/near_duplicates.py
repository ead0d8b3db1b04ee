"""Near-duplicate document clustering using SimHash and anchor points from a covering code.

Based on Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce"
(2014). Anchors are the codewords of the length-31 Hamming code, a perfect code with covering
radius 1, applied to each half of a fingerprint. A code over all 64 bits would need either
thousands of replicas per fingerprint or so few anchors that nearly all pairs would be compared.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // 2`` bits in one half. In
that half, their midpoint is within half that distance (the *threshold*) of both, and within the
covering radius of an anchor. Replicating each fingerprint to every anchor within the covering
radius plus the threshold therefore guarantees that they share one. For ``d = 4``, this takes at
most 32 replicas across 134 million anchors.

With billions of fingerprints, anchor groups still grow too large. Each anchor is then split on the
bits of the other half, which for ``d = 4`` means 5x the replicas but 1/16 of the comparisons.
"""

import functools
import itertools
import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.documents import document_key, wrap_with_document_key, map_texts
from tickerloom.operators.batches import align_batches_to_groups
from tickerloom.operators.components import connected_components
from tickerloom.operators.skew import find_hot_keys, join_skewed, repartition_fixed
from tickerloom.session import register_pickle_by_value
from tickerloom.sources.scratch import materialize

register_pickle_by_value(__name__)

HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15

# At this fingerprint count, anchors average 256 rows each. From there on, the extra replication
# from splitting anchors costs less than the comparisons it saves.
_ANCHOR_SPLIT_THRESHOLD = 2**30

# The code uses bits 1 to 31 of each half. A word is an anchor if the positions of its set bits XOR
# to zero; otherwise the result (the syndrome) is the position of the single bit to flip.
_CODE_BIT_POSITIONS = range(1, 32)
_CODE_MASK = sum(1 << pos for pos in _CODE_BIT_POSITIONS)
_PARITY_CHECKS = [
    sum(1 << pos for pos in _CODE_BIT_POSITIONS if pos >> bit & 1) for bit in range(5)
]


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace, and A to Z are lowercased. Text with fewer than ``shingle_words`` words forms
    a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while hash_batch := b"".join(itertools.islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and ``leader`` (its group's representative).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. The leader has the smallest ``doc_id``, with nulls last. Null and empty texts
    have fingerprint zero and are linked like any other. Identical fingerprints are deduplicated
    before comparison.
    """
    fingerprints, distinct_fingerprints, roots = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    members = materialize(_with_roots(distinct_fingerprints, roots))
    leaders = members.groupBy("root").agg(_min_document_key("document").alias("leader"))
    leader_lookup = join_skewed(
        members.select("fingerprint", "root"), leaders, ["root"]
    ).drop("root")
    return join_skewed(fingerprints, leader_lookup, ["fingerprint"]).select(
        "document", "fingerprint", "leader"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per leader found by :func:`group_near_duplicates`."""
    _, distinct_fingerprints, roots = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    leaders = (
        _with_roots(distinct_fingerprints, roots)
        .groupBy("root")
        .agg(_min_document_key("document").alias("document"))
    )
    leader_docs = wrap_with_document_key(docs).join(leaders, "document", "left_semi")
    return leader_docs.dropDuplicates(["document"]).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_anchor_rows: int = 1000,
    split_threshold: int = _ANCHOR_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return edges with the same connectivity as all fingerprint pairs within ``max_distance``.

    Each task emits a spanning forest of its matches rather than every pair. An anchor with more
    than ``max_anchor_rows`` fingerprints is hashed into blocks, and each pair of blocks is compared
    in its own cell, so a task holds at most two of its blocks at a time. With ``split_threshold``
    or more fingerprints, all anchors are split first. Neither step affects connectivity.
    """
    replicas = replicate_to_anchors(fingerprints, max_distance)
    if fingerprints.count() >= split_threshold:
        replicas = split_anchors(replicas, max_distance)
    with_block_counts = find_hot_keys(replicas, ["anchor"], max_anchor_rows).with_parts(
        replicas, "blocks"
    )
    block_pairs = with_block_counts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cell = F.xxhash64(
        "anchor", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    cells = repartition_fixed(
        block_pairs.select(cell.alias("cell"), "fingerprint"), ["cell"]
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch, max_distance)
            for batch in align_batches_to_groups(batches, "cell")
        )

    sorted_cells = cells.sortWithinPartitions("cell", "fingerprint")
    return sorted_cells.mapInArrow(build_edges, "one long, other long")


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pair each ``fingerprint`` with every ``anchor`` within the covering radius plus threshold.

    These are the nearest anchors of all words within the threshold. Bit 0 of the anchor identifies
    which half of the fingerprint it covers.
    """
    threshold = math.ceil(max_distance // 2 / 2)
    bit_flips = [
        positions
        for count in range(threshold + 1)
        for positions in itertools.combinations(_CODE_BIT_POSITIONS, count)
    ]
    # The code is linear, so the XOR masks from a word to its anchors depend only on its syndrome.
    xor_masks = [
        sorted({_anchor_xor_mask(positions, syndrome) for positions in bit_flips})
        for syndrome in range(32)
    ]
    halves = fingerprints.select("fingerprint", F.explode(F.lit([0, 1])).alias("half"))
    words = halves.withColumn(
        "word", F.expr(f"shiftright(fingerprint, 32 * half) & {_CODE_MASK}")
    )
    mask_lookup = F.from_json(F.lit(str(xor_masks)), "array<array<long>>")
    with_masks = words.withColumn(
        "step", F.explode(mask_lookup[_syndrome(F.col("word"))])
    )
    return with_masks.select(
        "fingerprint", F.expr("(word ^ step) | half").alias("anchor")
    )


def split_anchors(replicas: DataFrame, max_distance: int) -> DataFrame:
    """Split each ``anchor`` into finer keys without losing any pair within ``max_distance``.

    The half not covered by the anchor is partitioned into ``max_distance + 1`` disjoint bit masks.
    By the pigeonhole principle, two matching fingerprints are equal under at least one mask.
    """
    n_masks = max_distance + 1
    masks = [
        sum(1 << bit for bit in range(offset, 32, n_masks)) for offset in range(n_masks)
    ]
    with_masks = replicas.withColumn("mask", F.explode(F.lit(masks)))
    bits = F.expr("shiftright(fingerprint, if(anchor & 1 = 0, 32, 0)) & mask")
    return with_masks.select(
        "fingerprint", F.xxhash64("anchor", "mask", bits).alias("anchor")
    )


def _anchor_xor_mask(flipped_bits: tuple[int, ...], syndrome: int) -> int:
    """Return the XOR mask that flips ``flipped_bits``, then corrects to the nearest anchor."""
    correction = functools.reduce(operator.xor, flipped_bits, syndrome)
    return (sum(1 << pos for pos in flipped_bits) ^ (1 << correction)) & _CODE_MASK


def _syndrome(word: Column) -> Column:
    parities = (F.bit_count(word.bitwiseAND(check)) % 2 for check in _PARITY_CHECKS)
    return sum(parity * 2**bit for bit, parity in enumerate(parities))


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row fingerprints, the minimum document key of each, and the component roots."""
    texts = docs.select(document_key(), "text")
    compute_fingerprint = functools.partial(simhash, shingle_words=shingle_words)
    fingerprints = materialize(
        map_texts(texts, "text", compute_fingerprint, "fingerprint long")
    )
    by_fingerprint = fingerprints.groupBy("fingerprint").agg(
        _min_document_key("document").alias("document")
    )
    distinct_fingerprints = materialize(by_fingerprint)
    return (
        fingerprints,
        distinct_fingerprints,
        connected_components(link_fingerprints(distinct_fingerprints, max_distance)),
    )


def _with_roots(fingerprints: DataFrame, roots: DataFrame) -> DataFrame:
    joined = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _min_document_key(key_column: str) -> Column:
    return F.min_by(
        key_column, F.struct(F.col(key_column)["doc_id"].isNull(), key_column)
    )


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest of the matching fingerprints in a batch sorted by cell.

    Each row is compared with the later rows in its cell, one offset at a time, vectorised across
    all cells.
    """
    cells = batch["cell"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    unique_values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_values))
    rows = np.arange(len(cells))
    for offset in range(1, len(cells)):
        rows = rows[rows + offset < len(cells)]
        rows = rows[cells[rows] == cells[rows + offset]]
        if not len(rows):
            break
        distances = np.bitwise_count(
            (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        )
        matches = rows[distances <= max_distance]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
    has_parent = roots != np.arange(len(unique_values))
    return pa.record_batch(
        [unique_values[has_parent], unique_values[roots[has_parent]]], ["one", "other"]
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and map each node to the smallest in its component."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
