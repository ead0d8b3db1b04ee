"""Main text extraction from web pages using the line-block distribution algorithm.

Stripping the markup leaves a sequence of lines, with blank lines between page parts. A *block* is
a sliding window of lines, and its length is the amount of non-link text in that window. The main
content starts where block length rises sharply and ends where it drops to zero. Python only strips
the markup; the distribution is computed with Spark array functions and needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.documents import map_texts
from tickerloom.llm.page_lines import page_lines

_LINE_TYPE = "struct<text: string, length: long, part: int, in_article: boolean>"
_TEXT_SPAN_TYPE = "struct<first: int, last: int, peak: long, part: int>"


def extract_main_text(
    pages: DataFrame, block_lines: int = 3, min_peak_ratio: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Each block covers ``block_lines`` lines, and consecutive non-empty blocks form a span. A span
    is kept if its longest block is at least ``min_peak_ratio`` times the page's longest, along
    with all other spans in the same page part. The threshold is relative so that it works for both
    short and long articles.

    Character references are decoded, whitespace is collapsed and lines are joined with a space.
    Pages that are null, empty or contain only links and boilerplate produce an empty string.
    """
    parsed_pages = map_texts(
        pages.select("page_id", "url", "html"),
        "html",
        page_lines,
        f"lines array<{_LINE_TYPE}>",
    )
    with_spans = (
        parsed_pages.withColumn("lines", _filter_article_lines())
        .withColumn("lines", _pad_page_parts(block_lines))
        .withColumn("blocks", _block_lengths(block_lines))
        .withColumn("stretches", _find_text_spans(block_lines))
    )
    return with_spans.select(
        "page_id", "url", _select_main_text(min_peak_ratio).alias("text")
    )


def _filter_article_lines() -> Column:
    """Keep only lines inside marked articles, or all lines if no article contains text."""
    has_article = F.exists("lines", lambda line: line.in_article & (line.length > 0))
    article_lines = F.filter("lines", lambda line: line.in_article)
    return F.when(has_article, article_lines).otherwise(F.col("lines"))


def _pad_page_parts(block_lines: int) -> Column:
    """Insert ``block_lines`` blank (null) lines before each page part."""

    def pad_line(line: Column, index: Column) -> Column:
        is_same_part = F.get("lines", index - 1).part.eqNullSafe(line.part)
        n_blanks = F.when(is_same_part, 0).otherwise(block_lines)
        return F.concat(
            F.array_repeat(F.lit(None).cast(_LINE_TYPE), n_blanks), F.array(line)
        )

    return F.flatten(F.transform("lines", pad_line))


def _block_lengths(block_lines: int) -> Column:
    """Compute the length of the block starting at each line."""

    def sum_line_lengths(_: Column, index: Column) -> Column:
        return sum(
            F.zeroifnull(F.get("lines", index + offset).length)
            for offset in range(block_lines)
        )

    return F.transform("lines", sum_line_lengths)


def _find_text_spans(block_lines: int) -> Column:
    """Find spans of non-empty blocks, with their first and last line, peak length and page part."""

    def find_boundaries(offset: int) -> Column:
        def index_if_boundary(length: Column, index: Column) -> Column:
            return F.when(
                (length > 0) & (F.zeroifnull(F.get("blocks", index + offset)) == 0),
                index,
            )

        return F.array_compact(F.transform("blocks", index_if_boundary))

    def build_span(start: Column, end: Column) -> Column:
        peak = F.array_max(F.slice("blocks", start + 1, end - start + 1))
        first_line = start + block_lines - 1
        return F.struct(first_line, end, peak, F.get("lines", end).part).cast(
            _TEXT_SPAN_TYPE
        )

    return F.zip_with(find_boundaries(-1), find_boundaries(1), build_span)


def _select_main_text(min_peak_ratio: float) -> Column:
    def get_span_text(span: Column) -> Column:
        lines = F.slice("lines", span["first"] + 1, span["last"] - span["first"] + 1)
        return F.concat_ws(" ", lines.text)

    def find_content_parts(threshold: Column) -> Column:
        return F.array_distinct(
            F.filter("stretches", lambda span: span.peak >= threshold).part
        )

    def filter_spans(parts: Column) -> Column:
        return F.filter("stretches", lambda span: F.array_contains(parts, span.part))

    content_parts = _evaluate_once(
        F.array_max("stretches.peak") * min_peak_ratio, find_content_parts
    )
    return F.concat_ws(
        " ", F.transform(_evaluate_once(content_parts, filter_spans), get_span_text)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` for each array element."""
    return F.transform(F.array(value), func)[0]
