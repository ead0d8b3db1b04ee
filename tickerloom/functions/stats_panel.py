"""Extract the statistics panel from a quote page's HTML.

Pages are not well-formed XML, and panel rows are identified by their nesting, so neither Spark's
XPath functions nor a regular expression can parse them. Instead, a small Python parser runs in
Spark tasks as an Arrow UDF.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.numbers import ColumnOrName, as_column
from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Unterminated tokens extend to the end of the page and nothing backtracks, so matching is linear.
_ATTRIBUTES = r"""(?:[^>=/]++|/(?!>)|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_TOKENS = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z!?/]))*+)
    (?:
        <(?P<raw_tag>script|style)(?=[\s/>]){_ATTRIBUTES}>(?P<raw>.*?)(?:</(?P=raw_tag)\s*+>|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?P<ending>/?>)?
      | <!--.*?(?:-->|\Z)
      | <[^>]*+>?
      | \Z
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CLASS_TOKEN = re.compile(r"\S+", re.ASCII)

_PAIRS_TYPE = pa.list_(pa.struct([("label", pa.string()), ("value", pa.string())]))

# Pages and parsed pairs use several times more memory as Python objects than in Arrow.
_PAGES_PER_BATCH = 256


def stat_pairs(html: ColumnOrName, css_class: str) -> Column:
    """Return the panel as ``array<struct<label, value>>`` in page order, or null if absent."""

    @F.arrow_udf("array<struct<label: string, value: string>>")
    def read_panels(pages: pa.Array) -> pa.Array:
        return pa.chunked_array(
            parse_panels_in_batches(pages, css_class), _PAIRS_TYPE
        ).combine_chunks()

    # Only send Python the pages that may contain the class, literally or as character references.
    page = as_column(html)
    candidate = F.when(
        page.contains(css_class) | page.contains("&#"), F.make_valid_utf8(page)
    )
    # Mark as nondeterministic, or the optimizer copies the UDF into filters and parses pages twice.
    return read_panels.asNondeterministic()(candidate)


def parse_panels_in_batches(pages: pa.Array, css_class: str) -> Iterator[pa.Array]:
    """Yield parsed panels in input order, using small batches to bound Python memory usage."""
    for start in range(0, len(pages), _PAGES_PER_BATCH):
        # Dictionary-encode so that duplicate pages are parsed only once per batch.
        encoded = pages.slice(start, _PAGES_PER_BATCH).dictionary_encode()
        panels = [parse_panel(page.as_py(), css_class) for page in encoded.dictionary]
        yield pa.array(panels, _PAIRS_TYPE).take(encoded.indices)


def parse_panel(page: str, css_class: str) -> list[tuple[str, str]] | None:
    """Return the (label, value) rows of the first element with the class, or ``None`` if absent.

    A row is a ``div`` with at least three descendant ``div`` elements. The first holds the label,
    the second a tooltip and the third the value.
    """
    open_tags: list[str] = []
    open_counts: dict[str, int] = defaultdict(int)
    panel_depth = 0
    texts: list[str] = []
    divs: list[_Div] = []
    open_divs: list[_Div] = []

    for text, _, raw, slash, tag, attributes, ending in _TOKENS.findall(page):
        if panel_depth and (text or raw):
            texts.append(unescape(text) + raw)
        if not ending:
            continue
        tag = tag.lower()
        if not slash:
            needs_end_tag = ending == ">" and tag not in _VOID_TAGS
            if needs_end_tag:
                open_tags.append(tag)
                open_counts[tag] += 1
            if panel_depth and tag == "div":
                divs.append(_Div(len(texts)))
                if needs_end_tag:
                    open_divs.append(divs[-1])
                else:
                    divs[-1].end(texts, divs)
            elif not panel_depth and _has_class(attributes, css_class):
                if not needs_end_tag:
                    return []
                panel_depth = len(open_tags)
        elif open_counts[tag]:
            # An end tag implicitly closes any unclosed descendants.
            closed_tag = None
            while closed_tag != tag:
                closed_tag = open_tags.pop()
                open_counts[closed_tag] -= 1
                if closed_tag == "div" and open_divs:
                    open_divs.pop().end(texts, divs)
            if len(open_tags) < panel_depth:
                break

    row_indices = [
        i for i, div in enumerate(divs) if i + 3 < (div.end_div or len(divs))
    ]
    pairs = [(divs[i + 1].text(texts), divs[i + 3].text(texts)) for i in row_indices]
    return pairs if panel_depth else None


@dataclass(slots=True)
class _Div:
    """The span of a ``div``, as offsets into the panel's lists of text fragments and divs."""

    first_text: int
    end_text: int | None = None
    end_div: int | None = None

    def end(self, texts: list[str], divs: list["_Div"]) -> None:
        self.end_text, self.end_div = len(texts), len(divs)

    def text(self, texts: list[str]) -> str:
        return "".join(texts[self.first_text : self.end_text])


def _has_class(attributes: str, css_class: str) -> bool:
    if css_class not in attributes and "&#" not in attributes:
        return False
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == "class":
            return css_class in _CLASS_TOKEN.findall(unescape("".join(value_groups)))
    return False
