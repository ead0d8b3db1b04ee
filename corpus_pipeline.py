"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
All but the last preserve the ``documents`` schema. Null text is treated as empty, extra columns
are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.decontamination import (
    ContaminationDetector,
    add_line_dedup_variants,
)
from tickerloom.llm.documents import read_table
from tickerloom.llm.line_dedup import drop_common_lines
from tickerloom.llm.near_duplicates import drop_near_duplicates
from tickerloom.llm.quality import drop_low_quality
from tickerloom.llm.queries import pack_training_sequences
from tickerloom.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents and update ``n_chars``. No rows are dropped."""
    cleaned_df = drop_common_lines(docs, min_documents=10)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or its line-deduplicated variant."""
    items = add_line_dedup_variants(read_table(spark, sf_dir, "benchmark"))
    return ContaminationDetector().drop_contaminated(docs, items)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of 4096 token IDs, with the document segments it contains."""
    return pack_training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
