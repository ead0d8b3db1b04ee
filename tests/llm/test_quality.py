"""Tests for quality classifier accuracy on held-out labels and for site-level quality rates."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import frame, collect_rows, get_sample_data_dir
from tickerloom.llm import quality, queries
from tickerloom.llm.documents import read_table

LABEL_COLUMNS = "doc_id long, quality int"
JUDGED_COLUMNS = "host int, path int, evidence double"


def score(docs_df, labels_df, **options):
    return quality.score_quality(
        docs_df, labels_df, F.col("source"), F.col("lang"), **options
    )


def test_predicts_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    docs_df, labels_df = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_held_out = F.xxhash64("doc_id") % 2 == 0
    scored_df = score(docs_df, labels_df.filter(~is_held_out), max_training_rows=1500)
    predictions_df = scored_df.select("document.doc_id", "keep").join(
        labels_df.filter(is_held_out), "doc_id"
    )
    keep_rates = dict(
        collect_rows(
            predictions_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int")))
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_sparse_site_rates_shrink_towards_parent_rates(spark, as_if_large):
    rng = random.Random(0)

    def make_site_rows(host: int, path: int, n: int, rate: float) -> list[tuple]:
        rows = [(host, path, 20.0 if rng.random() < rate else -20.0) for _ in range(n)]
        return [*rows, (host, path, None)]

    rows = [
        row
        for n in range(20)
        for row in make_site_rows(n // 2, n, 200, 0.3 + n // 2 * 0.06)
    ]
    rows += (
        make_site_rows(50, 50, 500, 0.05)
        + make_site_rows(50, 51, 2, 1.0)
        + make_site_rows(60, 60, 2, 0.0)
    )
    rates_df = quality.add_site_rates(frame(spark, rows, JUDGED_COLUMNS), 0.5)
    rates = dict(
        collect_rows(rates_df.filter("evidence IS NULL").select("path", "path_rate"))
    )
    assert rates[50] == pytest.approx(0.05, abs=0.03)
    assert rates[50] < rates[51] < 0.15
    assert 0.25 < rates[60] < 0.5


def test_shrinkage_reduces_sampling_noise_in_site_rates(spark):
    rng = random.Random(1)
    rows = [
        (n % 40, n % 80, 20.0 if rng.random() < 0.8 else -20.0) for n in range(2000)
    ]
    rates_df = quality.add_site_rates(frame(spark, rows, JUDGED_COLUMNS), 0.5)
    min_rate, max_rate = rates_df.agg(F.min("path_rate"), F.max("path_rate")).first()
    observed = [sum(row[2] > 0 for row in rows[path::80]) / 25 for path in range(80)]
    assert (
        min_rate < 0.8 < max_rate
        and max_rate - min_rate < (max(observed) - min(observed)) / 3
    )


def test_ambiguous_text_is_classified_by_site_rate(spark):
    # Synthetic spam, and an ambiguous text with equally many positive and negative labels.
    spam = "WIN!!! $$$ " * 20
    ambiguous = f"{generate_text(0, 20)} {'WIN!!! $$$ ' * 10}"
    rows = [(n, generate_text(n, 40), "library", "en") for n in range(60)]
    rows += [(100 + n, f"{spam}{n}", "spam", "en") for n in range(60)]
    rows += [(200 + n, ambiguous, ["library", "spam"][n % 2], "en") for n in range(8)]
    labels = [(doc_id, int(doc_id < 100 or doc_id >= 204)) for doc_id, *_ in rows]
    docs_df = frame(spark, rows, "doc_id long, text string, source string, lang string")
    filtered_df = quality.drop_low_quality(
        docs_df, frame(spark, labels, LABEL_COLUMNS), F.col("source"), F.col("lang")
    )
    assert sorted(collect_rows(filtered_df)) == [
        row for row in rows if row[2] == "library"
    ]


@pytest.mark.parametrize(
    "labels", [[], [(-4, 0), (-4, 1), (-6, None), (None, 1), (77, 1)]]
)
def test_drops_only_texts_without_words_when_a_label_class_is_missing(spark, labels):
    scored_df = score(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS),
        frame(spark, labels, LABEL_COLUMNS),
    )
    predictions = collect_rows(scored_df.select("document.doc_id", "keep"))
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS)
    assert {doc_id for doc_id, keep in predictions if not keep} == {-1, -2, -3}


def test_query_scores_every_document(spark):
    data_dir = get_sample_data_dir("sf0.001")
    scores = collect_rows(
        queries.quality_scores(spark, data_dir).select("keep", "quality")
    )
    assert len(scores) == read_table(spark, data_dir, "documents").count()
    assert all(0 <= value <= 1 and keep == (value >= 0.5) for keep, value in scores)
