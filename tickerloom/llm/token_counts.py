"""Count tokens using a persistent cache to avoid re-encoding the same text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.documents import digest, document_key, map_text_lists, text_or_empty
from tickerloom.llm.tokenizer import ID_BYTES, SharedTokenizer
from tickerloom.operators.skew import join_skewed
from tickerloom.sources.files import Location
from tickerloom.sources.scratch import materialize

_CACHE_COLUMNS = "content binary, n_tokens long"


def count_tokens(
    docs: DataFrame, tokenizer: SharedTokenizer, cache: Location
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every input row, including duplicates.

    The ``cache`` directory stores counts keyed by tokenizer version and normalized text digest.
    Only digests are joined to it. For each cache miss, one document is encoded and its count
    appended, so a mostly cached corpus shuffles very little text.

    Null text is treated as empty and has no tokens. Texts are never truncated.
    """
    cache_dir = cache / f"tokenizer={tokenizer.version}"
    content_hash = digest(tokenizer.normalized(text_or_empty())).alias("content")
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    digests = materialize(docs.select(document_key(), content_hash, n_bytes))

    deduped_df = digests.groupBy("content").agg(F.min("document").alias("document"))
    cache_misses = materialize(
        deduped_df.join(_read_cached_counts(cache_dir), "content", "left_anti")
    )
    if not cache_misses.isEmpty():
        _count_uncached_tokens(docs, cache_misses, tokenizer).write.mode(
            "append"
        ).parquet(cache_dir.uri)

    # Deduplicate, since concurrent jobs can both append a count for the same cache miss.
    counts = (
        _read_cached_counts(cache_dir)
        .groupBy("content")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    joined_df = join_skewed(digests, counts, ["content"])
    return joined_df.select("document.doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(cache_dir: Location) -> DataFrame:
    if not cache_dir.exists():
        return cache_dir.spark.createDataFrame([], _CACHE_COLUMNS).limit(0)
    return cache_dir.spark.read.schema(_CACHE_COLUMNS).parquet(cache_dir.uri)


def _count_uncached_tokens(
    docs: DataFrame, cache_misses: DataFrame, tokenizer: SharedTokenizer
) -> DataFrame:
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    uncached_df = texts.join(cache_misses, "document").dropDuplicates(["document"])
    return map_text_lists(
        uncached_df.select("content", "text"),
        "text",
        lambda batch: [len(ids) // ID_BYTES for ids in tokenizer.encode(batch)],
        "n_tokens long",
    )
