"""Test line deduplication against an in-memory reference implementation."""

import re
from collections import Counter

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, run_corpus_sql
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    get_sample_data_dir,
)
from tickerloom.llm import line_dedup, queries
from tickerloom.llm.line_dedup import LineHashIndex
from tickerloom.sources.files import Location


def key_of(line: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r"))


def reference_line_dedup(
    rows: list[tuple], corpus_rows: list[tuple], min_documents: int
) -> list[tuple]:
    keys_per_doc = (
        set(map(key_of, (text or "").split("\n"))) - {""}
        for _, text in set(corpus_rows)
    )
    doc_counts = Counter(key for doc_keys in keys_per_doc for key in doc_keys)
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_counts[key_of(line)] < min_documents
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def test_removes_only_common_lines_from_all_documents(spark, as_if_large):
    texts = [f"own {i}\n\nFlood\n \n" for i in range(30)] + ["flood"]
    texts += [
        "Thrice",
        "a\n\t THRICE\r\nthrice",
        "thrice\x0b\x0c\nb",
        "\xa0thrice",
        "thrice\x1c",
    ]
    texts += ["twice\ntwice\ntwice", "twice", "É", "é", "é "]
    texts += ["\n".join(f"line {i % 7000}\nflood" for i in range(20_000))]
    rows = (
        EDGE_CASE_DOCUMENTS
        + list(enumerate(texts))
        + [(99, "again")] * 5
        + [(None, "flood\nkept")]
    )
    docs = create_documents_df(spark, rows)
    deduped = line_dedup.dedupe_lines(docs, min_documents=3)
    actual = deduped.select("row.doc_id", "n_lines", "n_dropped", "text")
    assert_same_rows(actual, reference_line_dedup(rows, rows, 3))
    assert deduped.select("row.*").columns == docs.columns


def test_deduplicates_against_previous_batches_across_compactions(spark, tmp_path):
    index_dir = Location(spark, str(tmp_path / "line index's"))
    seen_rows = []
    levels = []
    for batch in range(5):
        rows = [(batch, f"every batch\nparity {batch % 2}\nonly {batch}")]
        seen_rows += rows
        index = LineHashIndex(index_dir, buckets=2, fanout=2)
        actual = index.dedupe_batch(
            create_documents_df(spark, rows), batch, min_documents=3
        )
        actual = actual.select("row.doc_id", "n_lines", "n_dropped", "text")
        assert_same_rows(actual, reference_line_dedup(rows, seen_rows, 3))
        levels.append([run.level for run in index.runs()])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]

    oldest_run_df = spark.read.parquet((index_dir / index.runs()[0].name).uri)
    stored_rows = collect_rows(oldest_run_df.select("_metadata.file_name", "hash"))
    for name in {name for name, _ in stored_rows}:
        hashes = [value for file, value in stored_rows if file == name]
        assert hashes == sorted(hashes)
    assert len(stored_rows) == len({value for _, value in stored_rows}) == 7
    assert spark.catalog.listTables() == []


def test_batch_replay_is_idempotent_and_runs_merge_without_shuffle(spark, tmp_path):
    index = LineHashIndex(Location(spark, str(tmp_path)), 8)
    docs = create_documents_df(spark, [(1, "line")])
    for batch, n_dropped in [(0, 0), (0, 0), (1, 1)]:
        assert (
            index.dedupe_batch(docs, batch, min_documents=2).first().n_dropped
            == n_dropped
        )
    assert collect_rows(index.counts().select("n_documents")) == [(2,)]
    assert "Exchange" not in get_query_plan(index.counts())


def test_query_matches_sql_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = run_corpus_sql(queries.DEDUPED_LINES_SQL, data_dir)
    assert_same_rows(queries.deduped_lines(spark, data_dir), expected)


def test_rebuilds_long_document_from_single_split(spark):
    lines = [f"line {i}" for i in range(100_000)]
    docs = create_documents_df(spark, [(1, "\nshared\n".join(lines)), (2, "shared")])
    cleaned_df = line_dedup.drop_common_lines(docs, min_documents=2)
    assert dict(collect_rows(cleaned_df.select("doc_id", "text"))) == {
        1: "\n".join(lines),
        2: "",
    }
