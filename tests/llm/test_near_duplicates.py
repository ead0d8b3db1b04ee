"""Test SimHash grouping against a brute-force pairwise comparison."""

import math
import random
import re
from collections.abc import Iterable

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    replace_words,
)
from tests.support import frame, collect_rows, get_sample_data_dir, session_settings
from tickerloom.llm import near_duplicates, queries
from tickerloom.llm.documents import read_table

MASK_64_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63 & MASK_64_BITS) - 2**63


def flip_bits(value: int, positions: Iterable[int]) -> int:
    return to_signed_int64(value ^ sum(1 << bit for bit in positions))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_edges(values: set[int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) & MASK_64_BITS).bit_count() <= max_distance
    ]


@given(st.text(" \t\n\x0b\x1c\xa0abAÉ", max_size=30))
def test_simhash_matches_reference(text):
    assert near_duplicates.simhash(text.encode(), 4) == reference_simhash(text)


def test_replicates_fingerprint_to_codewords_within_two_bits_of_either_half(spark):
    values = [
        0,
        -1,
        *(to_signed_int64(random.Random(seed).getrandbits(64)) for seed in range(20)),
    ]

    def is_codeword(word: int) -> bool:
        syndrome = 0
        for bit in range(32):
            syndrome ^= bit * (word >> bit & 1)
        return syndrome == 0

    expected = {
        (value, word | half)
        for value in values
        for half in (0, 1)
        for flip_mask in {1 << i | 1 << j for i in range(32) for j in range(32)}
        if is_codeword(word := (value >> 32 * half ^ flip_mask) & 0xFFFFFFFE)
    }
    fingerprints_df = frame(spark, [(value,) for value in values], "fingerprint long")
    assert sorted(
        collect_rows(near_duplicates.replicate_to_anchors(fingerprints_df, 4))
    ) == sorted(expected)


@pytest.mark.parametrize("divide_from", [0, 10**9])
@pytest.mark.parametrize("distance", [1, 4, 6])
def test_connected_components_match_brute_force_with_skewed_anchor(
    spark, distance, divide_from
):
    rng, values = random.Random(distance), set()
    for _ in range(200):
        base = to_signed_int64(rng.getrandbits(64))
        values |= {
            base,
            flip_bits(base, rng.sample(range(64), distance + rng.randint(0, 1))),
        }
    values |= {to_signed_int64(rng.getrandbits(22) << 42 | 5) for _ in range(200)}

    fingerprints_df = frame(spark, [(value,) for value in values], "fingerprint long")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    ):
        edges = collect_rows(
            near_duplicates.link_fingerprints(
                fingerprints_df, distance, 60, divide_from
            )
        )
    assert find_connected_components(values, edges) == find_connected_components(
        values, brute_force_edges(values, distance)
    )


@pytest.mark.parametrize("random_half", [0, 1])
def test_splitting_anchors_prunes_most_comparisons_of_unrelated_fingerprints(
    spark, random_half
):
    rng = random.Random(random_half)
    values = [
        (to_signed_int64(rng.getrandbits(32) << 32 * random_half),) for _ in range(2000)
    ]
    replicated_df = near_duplicates.replicate_to_anchors(
        frame(spark, values, "fingerprint long"), 4
    )

    def count_comparisons(df) -> int:
        return sum(
            math.comb(n, 2) for _, n in collect_rows(df.groupBy("anchor").count())
        )

    assert (
        count_comparisons(near_duplicates.split_anchors(replicated_df, 4))
        < count_comparisons(replicated_df) / 15
    )


def test_edge_count_is_linear_in_clique_size(spark):
    values = {flip_bits(99, (i, j)) for i in range(64) for j in range(i)}
    fingerprints_df = frame(spark, [(value,) for value in values], "fingerprint long")
    assert near_duplicates.link_fingerprints(
        fingerprints_df, 4
    ).distinct().count() < 32 * len(values)


def test_groups_and_retained_documents_match_brute_force(spark, as_if_large):
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, generate_text(1, 80).upper()) for doc_id in range(20)
    ]
    rows += [
        (100 + n, replace_words(generate_text(2, 900), *range(0, 10 * n, 10)))
        for n in range(15)
    ]
    rows += [(None, generate_text(2, 900)), (200, generate_text(3, 900))]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints, brute_force_edges(set(fingerprints), 4)
    )

    def get_leader_id(value: int) -> int | None:
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in groups[value]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    docs = create_documents_df(spark, rows)
    actual = near_duplicates.group_near_duplicates(docs)
    expected = [
        (doc_id, value, get_leader_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert max(map(len, groups.values())) > 3
    assert sorted(
        collect_rows(actual.select("document.doc_id", "fingerprint", "leader.doc_id")),
        key=repr,
    ) == sorted(expected, key=repr)

    deduped = near_duplicates.drop_near_duplicates(docs)
    leader_ids = [(get_leader_id(min(group)),) for group in set(groups.values())]
    assert deduped.columns == docs.columns
    assert sorted(collect_rows(deduped.select("doc_id")), key=repr) == sorted(
        leader_ids, key=repr
    )


def test_query_returns_hex_fingerprints_and_min_doc_id_per_group(spark):
    data_dir = get_sample_data_dir("sf0.001")
    rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = find_connected_components(
        fingerprints.values(), brute_force_edges(set(fingerprints.values()), 4)
    )
    assert sorted(collect_rows(queries.simhash_groups(spark, data_dir))) == [
        (
            doc_id,
            f"{value & MASK_64_BITS:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[value]
            ),
        )
        for doc_id, value in sorted(fingerprints.items())
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        near_duplicates.group_near_duplicates(create_documents_df(spark, [])).collect()
        == []
    )
