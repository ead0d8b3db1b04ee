"""Tests for URL rules and for boosted trees on held-out examples. All URLs are synthetic."""

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_runs_in_the_jvm, run_corpus_sql
from tests.support import assert_same_rows, frame, collect_rows, get_sample_data_dir
from tickerloom.llm import queries
from tickerloom.llm.boosting import Booster
from tickerloom.llm.url_filter import (
    UrlClassifier,
    entropy,
    classify_urls,
    label_by_host_words,
)

LABELLED_COLUMNS = "url string, blocked boolean"

# Each case is a URL followed by its expected host, path, matching rule and verdict.
URL_RULE_CASES = [
    ("https://a.com/de/1", "a.com", "/de/1", "com/", "allow"),
    (
        "https://Blog.EXAMPLE.com/en/X?a#b",
        "blog.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("x://net/es/a://b\n", "net", "/es/a://b\n", "net/es/", "block"),
    ("http://a.net/fr#/", "a.net", "/fr", None, "allow"),
    ("http://É.com:80/", "É.com:80", "/", None, "allow"),
    ("http://a.com?x=/en/", "a.com", "", None, "allow"),
    ("http://a.org/" + "x" * 100_000, "a.org", "/" + "x" * 100_000, None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def made_up_url(seed: int) -> tuple[str, bool]:
    """Generate a (url, blocked) pair. Each of the four blocked kinds needs a different feature."""
    rng = random.Random(seed)
    words = rng.sample(
        ["news", "garden", "city", "recipes", "art", "river", "books"], 3
    )
    kind = rng.randrange(8)
    page_number = rng.randrange(10 ** rng.randint(1, 5))
    host = words[0]
    tld = rng.choice(["example", "test"])
    path = f"{words[1]}/{page_number}"
    if kind == 0:
        host = "".join(rng.choices(string.ascii_lowercase + string.digits, k=16))
    elif kind == 1:
        tld = "invalid"
    elif kind == 2:
        path += "?" + "&".join(f"{key}=1" for key in "abcde"[: rng.randint(4, 5)])
    elif kind == 3:
        path = "/".join(rng.choices("abc", k=7))
    elif kind == 4:
        path += f"?topic={words[2]}&page={page_number}"
    return f"https://{host}.{tld}/{path}", kind < 4


def test_longest_matching_rule_takes_precedence(spark):
    untrained_classifier = UrlClassifier.fit(
        frame(spark, [("http://a.com/", None)], LABELLED_COLUMNS)
    )
    rows = [(None, url, "clash", "clash") for url, *_ in URL_RULE_CASES]
    pages_df = frame(spark, rows, "page_id long, url string, host string, rule string")
    classified_df = classify_urls(pages_df, queries.URL_RULES, untrained_classifier)
    assert_same_rows(
        classified_df, [(None, *expected, 0.5) for _, *expected in URL_RULE_CASES]
    )
    assert (
        classify_urls(
            pages_df.limit(0), queries.URL_RULES, untrained_classifier
        ).collect()
        == []
    )


def test_classifier_generalizes_to_held_out_urls(spark, executed_plans):
    training_df, held_out_df = (
        frame(spark, map(made_up_url, seeds), LABELLED_COLUMNS)
        for seeds in (range(1000), range(1000, 1500))
    )
    classifier = UrlClassifier.fit(training_df, Booster(n_trees=4))
    scores = collect_rows(
        classifier.score(held_out_df).select("row.blocked", "block_score")
    )
    assert sum(blocked == (score > 0.5) for blocked, score in scores) >= 0.97 * 500
    assert_runs_in_the_jvm(executed_plans)


def test_each_stump_takes_newton_step_from_previous_prediction(spark):
    rows = [(0, True)] * 10 + [(0, False)] * 40 + [(1, True)] * 40 + [(1, False)] * 10
    training_df = frame(spark, [*rows, (None, True), (1, None)], "x int, yes boolean")
    model = Booster(n_trees=2, depth=1).fit(training_df, ["x"], "yes")
    log_odds = 0.0
    for tree in model.trees:
        probability = 1 / (1 + math.exp(-log_odds))
        step = (
            0.5 * (40 - 50 * probability) / (50 * probability * (1 - probability) + 1)
        )
        assert tree.splits == {1: ("x", 0.0)}
        assert tree.values == pytest.approx({2: -step, 3: step})
        log_odds += step
    assert len(model.trees) == 2


def test_entropy_matches_character_level_shannon_entropy(spark):
    texts = ["", "a", "aaaa", "abab", "a\n.\\é\N{GRINNING FACE}a"]
    char_probabilities = {
        text: [n / len(text) for n in Counter(text).values()] for text in texts
    }
    df = frame(spark, [(text,) for text in texts], "text string")
    assert_same_rows(
        df.select("text", entropy(F.col("text"))),
        [
            (text, -sum(p * math.log2(p) for p in char_probabilities[text]))
            for text in texts
        ],
    )


def test_seed_labels_require_whole_word_match_in_host(spark):
    expected = {
        "http://My-Casino.test/": True,
        "http://alphabet.test/casino": False,
        None: False,
    }
    labelled_df = label_by_host_words(
        frame(spark, [(url,) for url in expected], "url string")
    )
    assert dict(collect_rows(labelled_df)) == expected


def test_query_applies_rules_and_otherwise_blocks_only_spam_hosts(spark):
    data_dir = get_sample_data_dir("sf0.1")
    actual = collect_rows(queries.url_verdicts(spark, data_dir))
    expected = run_corpus_sql(queries.URL_RULE_MATCHES_SQL, data_dir)
    assert_same_rows([row[:4] for row in actual], expected)
    verdicts = {
        (host, verdict) for _, host, _, rule, verdict, _ in actual if rule is None
    }
    assert {verdict for _, verdict in verdicts} == {"allow", "block"}
    for host, verdict in verdicts:
        assert (verdict == "block") == any(
            word in host for word in ("adult", "bets", "casino")
        )
