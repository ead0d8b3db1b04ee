"""Read the user's watchlist CSV file.

The file is edited by hand, so it may mix LF and CRLF line endings. Spark's CSV reader supports one
line separator per file, and reads a file with multiline records in a single task. This module reads
the lines in parallel instead and reassembles multiline records by tracking quote state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.ordering import Running, assign_ids, scan_groups
from tickerloom.operators.skew import join_skewed
from tickerloom.sources.scratch import materialize

SYMBOL_HEADER = "stock_symbol"

# A field is quoted only if it starts with a quote. Quotes inside it are escaped by doubling;
# anywhere else they are literal characters.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read the watchlist symbols verbatim, with their zero-based position as ``pos``.

    ``path`` is a file, or a directory of files that are read in name order. Each file starts with
    a header and may have extra columns. Duplicates are preserved, blank lines are skipped, and
    ``NA`` is treated as a regular symbol. An unclosed quote raises an error.
    """
    records_df = _read_records(spark, path).filter(F.trim("record") != "")
    headers_df = records_df.groupBy("file").agg(
        F.min(F.struct("place", "record")).alias("header")
    )
    symbol_index = F.array_position(
        _fields(F.col("header.record")), SYMBOL_HEADER
    ).cast("int")
    headers_df = materialize(headers_df.withColumn("column", symbol_index))
    min_row = headers_df.orderBy("column", "file").first()
    if not (min_row and min_row.column):
        reason = (
            f"{min_row.file} starts with {min_row.header.record!r}"
            if min_row
            else "it is empty"
        )
        raise ValueError(f"{path} needs the header {SYMBOL_HEADER!r}, but {reason}")

    entries_df = join_skewed(records_df, headers_df, ["file"]).filter(
        "place > header.place"
    )
    symbol = F.try_element_at(_fields(F.col("record")), F.col("column")).alias(
        SYMBOL_HEADER
    )
    symbols_df = entries_df.select("file", "place", symbol).filter(
        F.trim(SYMBOL_HEADER) != ""
    )
    return assign_ids(symbols_df, ["file", "place"], name="pos").select(
        "pos", SYMBOL_HEADER
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` without its line ending, with its ``file`` and sort key ``place``."""
    block_start = F.col("_metadata.file_block_start")
    line_id = F.monotonically_increasing_id()
    position = F.struct(block_start.alias("piece"), line_id.alias("line"))
    lines_df = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path", position, "value"
    )
    records_df = materialize(lines_df.toDF("file", "place", "record"))
    if _find_first_unclosed_quote(records_df):
        records_df = materialize(_merge_multiline_records(records_df))
        if snippet := _find_first_unclosed_quote(records_df):
            raise ValueError(f"{path} has a quote that is never closed: {snippet!r}")
    return records_df.withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def _find_first_unclosed_quote(records_df: DataFrame) -> str | None:
    unclosed_df = records_df.filter(F.col("record").rlike(_ENDS_INSIDE_QUOTES))
    first_row = unclosed_df.select(F.left("record", F.lit(40))).first()
    return first_row and first_row[0]


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each line that starts inside a quoted field with the preceding line.

    Each line either resets the quote state to a fixed value, toggles it, or leaves it unchanged.
    The state at the start of a line therefore follows from the last reset and the number of
    toggles since, both of which are running aggregates.
    """
    open_from_outside = F.col("record").rlike(_ENDS_INSIDE_QUOTES)
    open_from_inside = F.concat(F.lit('"'), "record").rlike(_ENDS_INSIDE_QUOTES)

    def add_running_agg(df: DataFrame, name: str, agg: Running) -> DataFrame:
        return materialize(scan_groups(df, ["file"], ["place"], before={name: agg}))

    lines_df = add_running_agg(
        lines_df,
        "flips",
        Running.sum((open_from_outside & ~open_from_inside).cast("int")),
    )
    reset_state = F.struct(
        "place", (open_from_outside.cast("int") + F.zeroifnull("flips")).alias("state")
    )
    lines_df = add_running_agg(
        lines_df,
        "last",
        Running.max(F.when(open_from_outside == open_from_inside, reset_state)),
    )
    record_start = F.when(
        (F.zeroifnull("last.state") + F.zeroifnull("flips")) % 2 == 0, F.col("place")
    )
    lines_df = add_running_agg(lines_df, "opened", Running.max(record_start))

    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "record")))["record"]
    grouped_lines = lines_df.groupBy(
        "file", F.coalesce(record_start, "opened").alias("first")
    )
    return grouped_lines.agg(F.concat_ws("\n", sorted_lines)).toDF(
        "file", "place", "record"
    )


def _fields(record: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
        unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.transform(fields, unquote_field)
