"""Test benchmark contamination detection against a brute-force search of every passage."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_runs_in_the_jvm,
    create_documents_df,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows, frame, collect_rows, get_sample_data_dir
from tickerloom.llm import queries
from tickerloom.llm.decontamination import (
    ContaminationDetector,
    add_line_dedup_variants,
)
from tickerloom.llm.documents import read_table
from tickerloom.llm.window_hashes import window_fingerprints

ITEM_COLUMNS = "item_id long, text string"


def get_shingles(text: str | None) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def brute_force_matches(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return (doc_id, item_id, similarity) where the best item-sized window scores at least 0.8."""
    shingles_by_item = {
        item_id: get_shingles(text) for item_id, text in items if get_shingles(text)
    }
    item_counts = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in set(shingles)
    )
    weights = {
        shingle: math.log1p(len(shingles_by_item) / count)
        for shingle, count in item_counts.items()
    }
    matches = []
    for doc_id, text in set(docs):
        doc_shingles = get_shingles(text)
        starts = [i for i, shingle in enumerate(doc_shingles) if shingle in weights]
        for item_id, item_shingles in shingles_by_item.items():
            overlaps = (
                set(doc_shingles[i : i + len(item_shingles)]) & set(item_shingles)
                for i in starts
            )
            best_score = max(
                (sum(map(weights.get, shingles)) for shingles in overlaps), default=0
            )
            if (
                similarity := round(
                    best_score / sum(map(weights.get, set(item_shingles))), 9
                )
            ) >= 0.8:
                matches.append((doc_id, item_id, similarity))
    return matches


def test_window_fingerprints_are_bitwise_majority_of_word_hashes(spark):
    words = generate_text(0, 100).split()
    sizes = [1, 3, 9, 15, 21, 63]
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]

    def compute_simhash(start: int, size: int) -> int:
        window = hashes[start : start + size]
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in window) > size
        )

    windows = window_fingerprints(
        frame(spark, [(words,)], "words array<string>"), sizes, 3
    )
    actual = {
        (start, size): value % 2**64
        for start, size, value in collect_rows(windows.drop("words"))
    }
    assert actual == {
        (i, size): compute_simhash(i, size) for i in range(0, 100, 3) for size in sizes
    }


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_index_finds_each_fingerprint_within_radius_once(spark, radius):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(5)]
    probes = [
        rng.choice(targets) ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for distance in [*range(radius + 3)] * 100
    ]

    def create_fingerprints_df(values: list[int], column: str):
        return frame(
            spark, [(11, value - 2**63) for value in values], f"size int, {column} long"
        )

    detector = ContaminationDetector(radius=radius)
    hits = detector.within_radius(
        create_fingerprints_df(probes, "fingerprint"),
        create_fingerprints_df(targets, "target"),
    )
    close_pairs = [
        (a, b) for a in probes for b in targets if (a ^ b).bit_count() <= radius
    ]
    expected = sorted((a - 2**63, b - 2**63) for a, b in close_pairs)
    assert sorted(collect_rows(hits.select("fingerprint", "target"))) == expected


@pytest.mark.parametrize("shortest, max_index_rows", [(5, 10**6), (14, 8000)])
def test_detects_items_of_any_length_at_any_offset(
    spark, executed_plans, shortest, max_index_rows
):
    lengths = [shortest, shortest + 1, 17, 18, 24, 41, 59, 200]
    items = [(length, generate_text(1000 + length, length)) for length in lengths]
    long_item = dict(items)[59]
    texts = [
        f"{generate_text(offset, offset)} {text} {generate_text(length, offset % 3 * 20)}"
        for length, text in items
        for offset in range(6)
    ]
    texts += [
        long_item.upper().replace(" ", ",\n"),
        f"{generate_text(1, 30_000)} {long_item}",
    ]
    texts += [
        f"{generate_text(pos, 9)} {replace_words(long_item, pos)} {generate_text(2, 9)}"
        for pos in (0, 2, 30, 58)
    ]
    texts += [
        replace_words(long_item, *range(0, 59, 6)),
        long_item[: len(long_item) // 2],
    ]
    texts += [" ".join(reversed(long_item.split()))]
    docs = EDGE_CASE_DOCUMENTS + list(enumerate(texts)) + [(None, long_item)]
    items += [(1, None), (2, ""), (3, "one"), (None, generate_text(6, 40)), items[0]]

    detector = ContaminationDetector(max_index_rows=max_index_rows)
    matches = detector.matches(
        create_documents_df(spark, docs), frame(spark, items, ITEM_COLUMNS)
    )
    actual = matches.select("document.doc_id", "item_id", "similarity")
    assert_same_rows(actual, brute_force_matches(docs, items))
    assert_runs_in_the_jvm(executed_plans)


def test_detects_most_items_with_one_word_changed(spark):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, 20 + item_id % 40)) for item_id in range(120)
    ]
    docs = [
        (
            doc_id,
            f"{generate_text(500, 5 + doc_id % 4)} {edited} {generate_text(501, 9)}",
        )
        for doc_id, (_, text) in enumerate(items * 2)
        for edited in [replace_words(text, rng.randrange(len(text.split())))]
    ]
    expected = {match[:2] for match in brute_force_matches(docs, items)}
    matches = ContaminationDetector().matches(
        create_documents_df(spark, docs), frame(spark, items, ITEM_COLUMNS)
    )
    actual = set(collect_rows(matches.select("document.doc_id", "item_id")))
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 150


def test_matches_brute_force_on_edited_and_truncated_sample_items(spark):
    benchmark = read_table(spark, get_sample_data_dir("sf0.1"), "benchmark")
    items = collect_rows(benchmark)
    rng = random.Random(0)
    docs = []
    for _, text in items:
        words = re.findall(r"[^\W_]+", text)
        pos = rng.randrange(len(words) - 1)
        n_trimmed = (len(words) - 4) // 5
        # These edits are synthetic.
        for variant in (
            [*words[:pos], "other", "words", *words[pos + 2 :]],
            [*words[:pos], "added", *words[pos:]],
            words[:pos] + words[pos + 2 :],
            words[pos:] + words[:pos],
            words[n_trimmed:],
            words[:-n_trimmed],
        ):
            prefix, suffix = (
                generate_text(len(docs), rng.choice([0, 1, 2, 3, 70])) for _ in range(2)
            )
            docs.append((len(docs), " ".join([prefix, *variant, suffix])))
    expected = brute_force_matches(docs, items)
    matches = ContaminationDetector().matches(
        create_documents_df(spark, docs), benchmark
    )
    actual = matches.select("document.doc_id", "item_id", "similarity")
    assert actual.count() == len(expected) > 900
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("shingle_words", [4, 5])
def test_reports_start_offset_of_edited_item(spark, as_if_large, shingle_words):
    item = generate_text(1, 50)
    docs = [
        (
            pos,
            f"{generate_text(2, 80)} {replace_words(item, pos)} {generate_text(3, 80)}",
        )
        for pos in (0, 2, 25, 48)
    ]
    items = frame(spark, [(1, item)], ITEM_COLUMNS)
    report = ContaminationDetector(shingle_words).report(
        create_documents_df(spark, docs), items
    )
    assert_same_rows(
        report.select("doc_id", "first_word"), [(doc_id, 80) for doc_id, _ in docs]
    )


def test_prompt_shared_by_all_items_is_not_contamination(spark):
    prompt = generate_text(0, 50)
    items = [
        (item_id, f"{prompt} {generate_text(item_id, 8)}") for item_id in range(1, 30)
    ]
    docs = create_documents_df(
        spark,
        [(1, f"{prompt} {generate_text(99, 30)}"), (2, items[4][1]), (2, items[4][1])],
    )
    report = ContaminationDetector().report(docs, frame(spark, items, ITEM_COLUMNS))
    assert_same_rows(
        report, [(1, False, 0, None, None, None), *[(2, True, 1, 5, 0, 1.0)] * 2]
    )


def test_line_dedup_variants_drop_inner_lines(spark):
    first = generate_text(1, 7)
    last = generate_text(2, 6)
    items = [
        (1, f"{first}\ninner\n{last}"),
        (2, f"{first}\n{last}"),
        (3, "too\nfew\nwords"),
    ]
    actual = add_line_dedup_variants(frame(spark, items, ITEM_COLUMNS))
    assert_same_rows(actual, [*items, (1, f"{first}\n{last}")])


def test_query_flags_exactly_the_contaminated_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    matches = brute_force_matches(
        docs, collect_rows(read_table(spark, data_dir, "benchmark"))
    )
    contaminated_ids = {doc_id for doc_id, *_ in matches}
    actual = queries.benchmark_contamination(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_same_rows(
        actual, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in docs]
    )


def test_empty_inputs_report_no_contamination(spark):
    rows = [(1, generate_text(1, 20))]
    empty_items = frame(spark, [], ITEM_COLUMNS)
    items = frame(spark, rows, ITEM_COLUMNS)
    assert (
        ContaminationDetector()
        .drop_contaminated(create_documents_df(spark, rows), empty_items)
        .count()
        == 1
    )
    assert (
        ContaminationDetector().report(create_documents_df(spark, []), items).collect()
        == []
    )
