"""Score document quality from text features and site-level priors.

Logistic regression maps whole-text statistics to a log likelihood ratio (``evidence``).
Hierarchical empirical Bayes supplies the prior: a path's rate of good documents is shrunk towards
its host's, and a host's towards the corpus rate, with strength estimated from between-site variance.
"""

import math
import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.documents import (
    bounded_sample,
    document_key,
    map_texts,
    exclude_documents,
)
from tickerloom.operators.skew import join_skewed
from tickerloom.session import register_pickle_by_value
from tickerloom.sources.scratch import materialize

register_pickle_by_value(__name__)

# Punctuation common in prose. All other ASCII punctuation counts as symbols.
_PROSE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = set(string.punctuation) - set(_PROSE_PUNCTUATION)
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (
            string.ascii_uppercase,
            string.digits,
            _PROSE_PUNCTUATION,
            _SYMBOLS,
        )
    ],
    dtype=float,
)

# Bounds on the prior strength: the weight of a parent's rate, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 10_000.0

# Clip rates away from 0 and 1 so that text evidence can always outweigh the site prior.
_RATE_EPSILON = 1e-3


class TextStatistics(NamedTuple):
    """Classifier features. They use no word lists, so they are language-independent."""

    log_words: float
    log_word_bytes: float
    distinct_word_share: float
    doubled_word_share: float
    short_word_share: float
    repeated_line_share: float
    capital_share: float
    digit_share: float
    prose_mark_share: float
    symbol_share: float


def text_statistics(text: bytes) -> TextStatistics | None:
    """Compute features over the full text, or return None if it has no words."""
    words = text.split()
    if not words:
        return None
    lines = [line for line in text.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    total_word_bytes = int(lengths.sum())
    class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return TextStatistics(
        math.log(len(words)),
        math.log(total_word_bytes / len(words)),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        np.count_nonzero(lengths <= 3) / len(words),
        1 - len(set(lines)) / len(lines),
        *(class_counts / total_word_bytes).tolist(),
    )


@dataclass(frozen=True)
class TextClassifier:
    """A linear model of the log likelihood ratio that a text is good, excluding the class prior."""

    intercept: float = 0.0
    weights: Sequence[float] = ()

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
    ) -> "TextClassifier":
        """Fit ridge logistic regression by Newton's method. A single class gives a zero model."""
        if labels.all() or not labels.any():
            return cls()
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.01)
        design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
        coefs = np.zeros(design.shape[1])
        for _ in range(50):
            probs = (1 + np.tanh(design @ coefs / 2)) / 2
            hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(
                len(coefs)
            )
            step = np.linalg.solve(hessian, design.T @ (labels - probs) - ridge * coefs)
            coefs += step
            if np.abs(step).max() < 1e-8:
                break
        weights = coefs[1:] / scale
        base_odds = labels.sum() / (~labels).sum()
        return cls(
            float(coefs[0] - weights @ mean - math.log(base_odds)), weights.tolist()
        )

    def evidence(self, features: Column) -> Column:
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return F.when(features.isNotNull(), sum(terms, F.lit(self.intercept)))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 100_000,
) -> DataFrame:
    """Return ``document``, ``evidence``, ``host_rate``, ``path_rate``, ``quality`` and ``keep``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The classifier is trained on a hash-based
    sample of at most ``max_training_rows`` rows; the rates use all documents. ``host`` and
    ``path`` identify each document's site, with null treated as a regular value.

    A text without words has quality 0. Null labels are ignored, and an id with conflicting labels
    is treated as negative. Unless both classes are present, no text with words is penalized.
    ``threshold`` is inclusive.
    """
    site_keys = [
        F.xxhash64(host).alias("host"),
        F.xxhash64(F.xxhash64(host), path).alias("path"),
    ]
    texts = docs.select(document_key(), *site_keys, "text")
    features_df = materialize(
        map_texts(texts, "text", text_statistics, "features array<double>")
    )
    classifier, base_rate = _train_classifier(features_df, labels, max_training_rows)
    scored_df = features_df.withColumn(
        "evidence", classifier.evidence(F.col("features"))
    )
    rates_df = add_site_rates(
        scored_df.drop("features"), base_rate if classifier.weights else 1.0
    )
    quality = F.zeroifnull(F.round(_posterior(F.col("path_rate")), 9))
    quality_cols = [quality.alias("quality"), (quality >= threshold).alias("keep")]
    return rates_df.select(
        "document", "evidence", "host_rate", "path_rate", *quality_cols
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_quality` keeps, preserving all columns."""
    rejected_df = (
        score_quality(docs, labels, host, path)
        .filter(~F.col("keep"))
        .select("document")
    )
    return exclude_documents(docs, materialize(rejected_df))


def add_site_rates(scored_df: DataFrame, base_rate: float) -> DataFrame:
    """Add the posterior rate of good documents for each row's ``host`` and ``path``.

    Each document contributes its posterior given ``evidence`` and ``base_rate``, or nothing if
    its evidence is null. Rates are leave-one-out to avoid counting a document's evidence twice.
    ``path`` must uniquely identify a path across all hosts.
    """
    probability = _posterior(F.lit(base_rate))
    agg_exprs = F.count(probability).alias("n"), F.zeroifnull(F.sum(probability)).alias(
        "good"
    )
    paths = materialize(scored_df.groupBy("host", "path").agg(*agg_exprs))
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    sites = materialize(
        join_skewed(paths, hosts.toDF("host", "host_n", "host_good"), ["host"])
    )

    n, n_good, n_hosts = hosts.agg(
        F.sum("n"), F.sum("good"), F.count_if(F.col("n") > 0)
    ).first()
    corpus_rate = n_good / n if n else base_rate
    host_strength = _estimate_prior_strength(
        hosts, F.lit(corpus_rate), F.lit(n or 1), 1
    )
    host_mean = F.try_divide("host_good", "host_n")
    path_strength = _estimate_prior_strength(sites, host_mean, F.col("host_n"), n_hosts)

    def shrink_rate(
        good_col: str, count_col: str, parent_rate: Column, strength: float
    ) -> Column:
        n_other_good = F.col(good_col) - F.zeroifnull(probability)
        n_other = F.col(count_col) - probability.isNotNull().cast("int")
        return (n_other_good + strength * parent_rate) / (n_other + strength)

    host_rate = shrink_rate("host_good", "host_n", F.lit(corpus_rate), host_strength)
    path_rate = shrink_rate("good", "n", host_rate, path_strength)
    rates = host_rate.alias("host_rate"), path_rate.alias("path_rate")
    return join_skewed(scored_df, sites.drop("host"), ["path"]).select(
        *scored_df.columns, *rates
    )


def _train_classifier(
    features_df: DataFrame, labels: DataFrame, limit: int
) -> tuple[TextClassifier, float]:
    """Return the fitted classifier and the smoothed positive rate of its training sample."""
    valid_df = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int")
    ).dropna()
    doc_labels = valid_df.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    training_df = (
        features_df.select("document.*", "features").dropna().join(doc_labels, "doc_id")
    )
    sample = bounded_sample(materialize(training_df), ["doc_id", "text_hash"], limit)
    features = sample["features"].combine_chunks().flatten().to_numpy()
    targets = sample["good"].to_numpy()
    classifier = TextClassifier.fit(
        features.reshape(-1, len(TextStatistics._fields)), targets
    )
    return classifier, float((targets.sum() + 1) / (len(targets) + 2))


def _estimate_prior_strength(
    sites: DataFrame, parent_rate: Column, parent_n: Column, n_parents: int
) -> float:
    """Estimate the parent rate's pseudo-count using the beta-binomial method of moments.

    Shrinkage is strongest when sites show no overdispersion around their parent rates.
    """
    n, rate = F.col("n"), _clip_rate(parent_rate)
    chi_square = (F.col("good") - n * parent_rate) ** 2 / (n * rate * (1 - rate))
    agg_exprs = F.sum(chi_square), F.count("*"), F.sum((n - 1) * (1 - n / parent_n))
    total_chi_square, n_sites, total_weight = (
        sites.filter(n > 0).agg(*agg_exprs).first()
    )
    correlation = (
        (total_chi_square - (n_sites - n_parents)) / total_weight
        if total_weight
        else 0.0
    )
    if correlation <= 0:
        return _MAX_STRENGTH
    return min(max(1 / correlation - 1, _MIN_STRENGTH), _MAX_STRENGTH)


def _posterior(prior: Column) -> Column:
    prior = _clip_rate(prior)
    return prior / (prior + (1 - prior) * F.exp(-F.col("evidence")))


def _clip_rate(rate: Column) -> Column:
    return F.least(F.greatest(rate, F.lit(_RATE_EPSILON)), F.lit(1 - _RATE_EPSILON))
