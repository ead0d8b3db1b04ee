"""Predefined corpus queries with the signature ``query(spark, data_dir) -> DataFrame``.

Each applies one operator to a full table in the data directory. The ``*_SQL`` constants are
equivalent DuckDB queries that the tests use as reference implementations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.decontamination import ContaminationDetector
from tickerloom.llm.documents import read_table
from tickerloom.llm.line_dedup import dedupe_lines
from tickerloom.llm.main_text import extract_main_text
from tickerloom.llm.near_duplicates import group_near_duplicates
from tickerloom.llm.nearest import VoronoiJoin, quantize_embedding
from tickerloom.llm.packing import pack_documents, unpack_chunks
from tickerloom.llm.quality import score_quality
from tickerloom.llm.token_counts import count_tokens
from tickerloom.llm.tokenizer import SharedTokenizer
from tickerloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    UrlRule,
    classify_urls,
    label_by_host_words,
)
from tickerloom.sources.files import Location
from tickerloom.sources.scratch import create_temp_dir

# Spark config key for the directory that persists token counts across runs.
TOKEN_CACHE_SETTING = "spark.tickerloom.tokenCache"

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its closest match."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return ContaminationDetector().report(docs, benchmark)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    cache_dir = spark.conf.get(TOKEN_CACHE_SETTING, None)
    cache = (
        Location(spark, cache_dir)
        if cache_dir
        else create_temp_dir(spark, "token-counts")
    )
    tokenizer = SharedTokenizer.load(spark, COUNTING_TOKENIZER)
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer, cache)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scores = score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))
    return scores.select(
        "document.doc_id", "keep", "quality", "evidence", "host_rate", "path_rate"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (Hamming distance <= 4)."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, shingle_words=4, max_distance=4).select(
        "document.doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def packed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document segment in the packed sequences."""
    segments = unpack_chunks(
        pack_training_sequences(read_table(spark, data_dir, "documents"))
    )
    crc = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents using the default tokenizer, sequence length and end token id."""
    tokenizer = SharedTokenizer.load(docs.sparkSession, PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer, SEQUENCE_TOKENS, END_ID)


URL_RULE_MATCHES_SQL = """
WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(host, path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, (
    SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
) AS rule
FROM parsed p
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by longest matching rule, falling back to boosted trees."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, UrlClassifier.fit(label_by_host_words(pages))
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by quantized inner product for each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding(F.col("embedding")).alias("vector")
    )
    return VoronoiJoin(k=10).search(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


DEDUPED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents and summarize the result per document."""
    deduped_df = dedupe_lines(
        read_table(spark, data_dir, "documents"), min_documents=10, min_chars=1
    )
    checksum = F.sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("row.doc_id", "n_lines", "n_dropped", checksum)
