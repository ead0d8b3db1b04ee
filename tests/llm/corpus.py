"""Small test corpora. All texts are synthetic, and many are deliberate edge cases."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame, collect_rows

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document row hash words start size fingerprint group keep lines quality".split()
)

_SYLLABLES = "ba do fé gi ho ju ka lo mü ni po ra si tu ve ño".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "a", "and", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_words(text: str, *positions: int) -> str:
    words = text.split(" ")
    return " ".join(
        f"other{i}" if i in positions else word for i, word in enumerate(words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n"),
    (-4, "one"),
    (
        -5,
        "ÄÖ İstanbul ΣΑΣ \N{GRINNING FACE} 漢字\x00\x1c a\xa0b <|endoftext|> it's  'LL",
    ),
    (-6, generate_text(6, 40)),
    (-6, generate_text(6, 40)),
    (-7, generate_text(7, 40)),
    (-7, generate_text(8, 40)),
    (None, generate_text(9, 40)),
    (-(2**63), generate_text(10, 40_000)),
    (2**63 - 1, "x" * 20_000),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with null lang/source and columns to test name clashes."""
    null_columns = {name: F.lit(None).cast("string") for name in ("lang", "source")}
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return frame(spark, rows, "doc_id long, text string").withColumns(
        null_columns | extra_columns
    )


def assert_runs_in_the_jvm(plans: Sequence[str]) -> None:
    assert plans
    for node in ("Python", "Pandas", "Arrow", "CartesianProduct", "NestedLoopJoin"):
        assert not any(node in plan for plan in plans), node


def run_corpus_sql(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages", "conversations"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return collect_rows(connection.sql(query).to_arrow_table())
