"""Allow or block URLs with rules and boosted trees, using only built-in Spark functions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.boosting import BoostedTrees, Booster
from tickerloom.llm.documents import lower_ascii, text_or_empty
from tickerloom.operators.skew import join_skewed
from tickerloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult and pharma spam sites.
SPAM_WORDS = (
    "adult",
    "bet",
    "bets",
    "casino",
    "escort",
    "poker",
    "porn",
    "slots",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Pseudo-count of URLs used to smooth each suffix's block rate towards the overall rate.
_PRIOR_WEIGHT = 20


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?``, ``#`` or the end. Like the host, empty without ``://``."""
    return _extract_url_part(url, 2)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the prefix ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlClassifier:
    """A boosted-tree classifier over lexical URL features and host suffix statistics."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(cls, labels: DataFrame, booster: Booster = Booster()) -> "UrlClassifier":
        """Train on the ``url`` and ``blocked`` columns of all rows with a non-null label."""
        typed_df = labels.select(
            text_or_empty("url").alias("url"), F.col("blocked").cast("boolean")
        )
        lexical_df = materialize(
            typed_df.dropna().withColumns(_lexical_features()).drop("url")
        )
        counts = F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked")
        n, n_blocked = lexical_df.agg(*counts).first()
        rate = n_blocked / max(n, 1)
        smoothed_rate = (F.col("n_blocked") + _PRIOR_WEIGHT * rate) / (
            F.col("n") + _PRIOR_WEIGHT
        )
        stats = (F.col("n") / max(n, 1)).alias("suffix_share"), smoothed_rate.alias(
            "suffix_rate"
        )
        suffixes = materialize(
            lexical_df.groupBy("suffix").agg(*counts).select("suffix", *stats)
        )

        training_df = _add_suffix_statistics(lexical_df, suffixes, rate)
        feature_cols = [name for name in training_df.columns if name != "blocked"]
        return cls(booster.fit(training_df, feature_cols, "blocked"), suffixes, rate)

    def score(self, urls: DataFrame) -> DataFrame:
        """Return each input row as the struct ``row``, with its ``url`` and ``block_score``."""
        input_df = urls.select(
            F.struct("*").alias("row"), text_or_empty("url").alias("url")
        )
        lexical_df = input_df.withColumns(_lexical_features())
        features_df = _add_suffix_statistics(lexical_df, self.suffixes, self.block_rate)
        probability = F.round(self.trees.probability(), 9)
        return features_df.select("row", "url", probability.alias("block_score"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a URL is
    blocked when its score exceeds ``threshold``. A null URL is classified as an empty string.
    """
    scored_df = classifier.score(pages.select("page_id", "url"))
    parsed_df = scored_df.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )

    def build_decision(rule_name: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rule_decisions = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            build_decision(rule.name, F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    model_decision = build_decision(
        None, F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    classified_df = parsed_df.withColumn(
        "decision", F.coalesce(*rule_decisions, model_decision)
    )
    return classified_df.select(
        "row.page_id", "host", "path", "decision.*", "block_score"
    )


def label_by_host_words(
    urls: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak labels for unlabeled URLs: ``blocked`` if the host contains a keyword.

    The keywords are not features, so the trees learn URL structure and generalize to other hosts.
    """
    pattern = "|".join(map(re.escape, keywords))
    is_blocked = extract_host(F.col("url")).rlike(f"(?<![a-z])(?:{pattern})(?![a-z])")
    return urls.select("url", is_blocked.alias("blocked"))


def _lexical_features() -> dict[str, Column]:
    url = F.col("url")
    host = extract_host(url)
    path = extract_path(url)
    query = _extract_url_part(url, 3)
    suffix = F.regexp_extract(host, r"\.([^.:]*)(?::\d*)?$", 1)
    return {
        "suffix": suffix,
        "suffix_length": F.length(suffix),
        "url_length": F.length(url),
        "host_length": F.length(host),
        "query_length": F.length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "n_parameters": _count_matches(query, r"[^&;]+"),
        "host_hyphens": _count_matches(host, "-"),
        "url_digit_ratio": _count_matches(url, r"\d")
        / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": _count_matches(host, r"\d")
        / F.greatest(F.length(host), F.lit(1)),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
    }


def entropy(text: Column) -> Column:
    """Compute character-level Shannon entropy in bits, or 0 for an empty string."""
    sorted_chars = F.concat_ws("", F.sort_array(F.split(text, "")))
    runs = F.regexp_extract_all(sorted_chars, F.lit(r"(?s)(.)\1*+"), 0)
    counts = F.transform(runs, lambda run: F.length(run))
    weighted_log_sum = F.aggregate(
        counts, F.lit(0.0), lambda acc, n: acc + n * F.log2(n)
    )
    length = F.greatest(F.length(text), F.lit(1))
    return F.log2(length) - weighted_log_sum / length


def _add_suffix_statistics(
    df: DataFrame, suffixes: DataFrame, block_rate: float
) -> DataFrame:
    joined_df = join_skewed(df, suffixes, ["suffix"], "left").drop("suffix")
    return joined_df.fillna({"suffix_share": 0.0, "suffix_rate": block_rate})


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PATTERN, group
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))
