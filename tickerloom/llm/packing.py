"""First-fit decreasing bin packing of tokenised documents into training sequences."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.documents import text_or_empty
from tickerloom.llm.tokenizer import ID_BYTES, SharedTokenizer
from tickerloom.operators.skew import repartition_fixed
from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SEQUENCE_COLUMNS = """
    sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""

# A sequence id is group * _IDS_PER_GROUP plus the sequence's index within the group.
_IDS_PER_GROUP = 2**32


class DocumentChunk(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int


class CapacityTree:
    """A tournament tree over bins; each node stores the maximum free capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self.first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.first_leaf)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin that fits and return its index, in O(log n) time."""
        free_capacity, node = self.room, 1
        if size > free_capacity[1]:
            raise ValueError(f"no bin has room for {size}")
        while node < self.first_leaf:
            node = 2 * node + (free_capacity[2 * node] < size)
        bin_index = node - self.first_leaf
        free_capacity[node] -= size
        while node > 1:
            node //= 2
            free_capacity[node] = max(
                free_capacity[2 * node], free_capacity[2 * node + 1]
            )
        return bin_index


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack ``sizes`` into bins and return the indices in each. Equal sizes keep input order."""
    tree = CapacityTree(len(sizes), capacity)
    bins = {}
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        bins.setdefault(tree.place(sizes[index]), []).append(index)
    return list(bins.values())


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    capacity: int,
    end_id: int,
    pad_id: int = 0,
    group_bytes: int = 2 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``capacity`` tokens.

    Returns one row per sequence, with ``sequence_id``, ``n_tokens``, padded ``ids`` and chunk
    metadata in ``pieces``.

    Each document is terminated with ``end_id``. Only documents longer than ``capacity`` are split,
    into full sequences plus a remainder. Documents are hash-partitioned into groups of about
    ``group_bytes`` of text, so no single source or set of duplicates dominates a group. Each group
    is tokenised and packed independently, which wastes about half a sequence per group.

    Null or empty text produces only ``end_id``. Duplicate rows are packed once. The result depends
    on ``seed`` but not on row order or partitioning, so task retries are deterministic.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ID_BYTES)).first()[0] or 1
    group = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"), math.ceil(total_bytes / group_bytes)
    )
    schema = StructType.fromDDL(_SEQUENCE_COLUMNS)
    arrow_schema = to_arrow_schema(schema)
    end_bytes, pad_bytes = (
        token.to_bytes(ID_BYTES, "little") for token in (end_id, pad_id)
    )

    def pack_group(table: pa.Table) -> pa.Table:
        unique_docs = set(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
        doc_ids, contents = zip(
            *sorted(unique_docs, key=lambda doc: (doc[0] is None, doc))
        )
        encoded = zip(doc_ids, tokenizer.encode(contents))
        chunks = [
            chunk
            for doc_id, ids in encoded
            for chunk in _split_into_chunks(doc_id, ids + end_bytes, capacity)
        ]
        bins = first_fit_decreasing([chunk.length for chunk, _ in chunks], capacity)
        sequences = [
            _build_sequence(
                sequence_id, [chunks[index] for index in indices], capacity, pad_bytes
            )
            for sequence_id, indices in enumerate(
                bins, table["group"][0].as_py() * _IDS_PER_GROUP
            )
        ]
        return pa.Table.from_pylist(sequences, arrow_schema)

    grouped = repartition_fixed(texts.withColumn("group", group), ["group"]).groupBy(
        "group"
    )
    return grouped.applyInArrow(pack_group, schema)


def unpack_chunks(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its position and token ``ids``."""
    chunks = sequences.select("sequence_id", "ids", F.inline("pieces"))
    ids = F.substring("ids", F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES)
    return chunks.withColumn("ids", ids)


def _split_into_chunks(
    doc_id: int | None, ids: bytes, capacity: int
) -> Iterator[tuple[DocumentChunk, bytes]]:
    n_tokens = len(ids) // ID_BYTES
    for start in range(0, n_tokens, capacity):
        chunk = DocumentChunk(doc_id, start, min(capacity, n_tokens - start), n_tokens)
        yield chunk, ids[start * ID_BYTES : (start + chunk.length) * ID_BYTES]


def _build_sequence(
    sequence_id: int,
    chunks: Sequence[tuple[DocumentChunk, bytes]],
    capacity: int,
    pad_bytes: bytes,
) -> dict:
    chunk_metadata, n_tokens = [], 0
    for chunk, _ in chunks:
        chunk_metadata.append((*chunk, n_tokens))
        n_tokens += chunk.length
    ids = b"".join(ids for _, ids in chunks) + pad_bytes * (capacity - n_tokens)
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids,
        "pieces": chunk_metadata,
    }
