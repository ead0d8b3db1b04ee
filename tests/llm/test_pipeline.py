"""Tests for the corpus pipeline with injected bad documents, edge cases and empty input."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    replace_words,
)
from tests.support import create_arrow_table, collect_rows
from tickerloom.sources.scratch import materialize


def write_table(data_dir, name: str, rows: list[tuple], schema: str) -> None:
    pq.write_table(
        create_arrow_table(rows, StructType.fromDDL(schema)),
        data_dir / f"{name}.parquet",
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_text = (
        f"{generate_text(90, 12)}\n{generate_text(91, 20)}\n{generate_text(92, 12)}"
    )
    clean = {n: generate_text(100 + n, 2 + n * n // 2) for n in range(40)} | {
        40: generate_text(140, 3000)
    }
    # Synthetic spam.
    spam = {100 + n: f"BUY{n}!!! $$$ " * (5 + n) for n in range(20)}
    duplicates = {200: clean[30], 201: replace_words(clean[40], 2999)}
    leaks = {
        300
        + n: f"{generate_text(300 + n, 150)} {benchmark_text} {generate_text(400 + n, 150)}"
        for n in range(12)
    }
    input_texts = clean | spam | duplicates | leaks
    rows = [
        (doc_id, f"{text}\nall rights reserved") for doc_id, text in input_texts.items()
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *spam][::2]]
    write_table(tmp_path, "labels", labels, "doc_id long, quality int")
    write_table(
        tmp_path,
        "benchmark",
        [(1, benchmark_text), (2, None)],
        "item_id long, text string",
    )

    docs_df = create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(input_texts)
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        output_texts = dict(collect_rows(docs_df.select("doc_id", "text")))
        assert docs_df.dtypes == expected_dtypes
        removed_by_stage.append(remaining_ids - output_texts.keys())
        remaining_ids &= output_texts.keys()
    assert removed_by_stage == [spam.keys(), set(), duplicates.keys(), leaks.keys()]
    assert clean.items() <= output_texts.items()
    assert docs_df.filter("n_chars != length(text) OR row != 'row'").isEmpty()

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert {
        row[0] for row in collect_rows(packed_df.select(F.inline("pieces")))
    } == output_texts.keys()


def test_removes_benchmark_leak_when_only_its_first_or_last_line_remains(
    spark, tmp_path
):
    two_lines = f"{generate_text(90, 25)}\n{generate_text(91, 30)}"
    three_lines = (
        f"{generate_text(92, 20)}\n{generate_text(93, 9)}\n{generate_text(94, 20)}"
    )
    benchmark_rows = [(1, two_lines), (2, three_lines)]
    write_table(tmp_path, "benchmark", benchmark_rows, "item_id long, text string")
    texts = [generate_text(1, 50)]
    texts += [
        f"{generate_text(100 + n, 50)}\n{two_lines} {generate_text(200 + n, 50)}"
        for n in range(10)
    ]
    texts += [
        f"{generate_text(300 + n, 50)} {three_lines}\n{generate_text(400 + n, 50)}"
        for n in range(10)
    ]

    docs_df = create_documents_df(spark, list(enumerate(texts)))
    for stage in (
        corpus_pipeline.remove_common_lines,
        corpus_pipeline.remove_benchmark_leaks,
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    assert collect_rows(docs_df.select("doc_id")) == [(0,)]


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    write_table(
        tmp_path,
        "documents",
        [],
        "doc_id long, text string, lang string, source string",
    )
    write_table(tmp_path, "labels", [], "doc_id long, quality int")
    write_table(tmp_path, "benchmark", [], "item_id long, text string")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
