"""Naive reference implementations of the scraping rules that cannot be expressed in SQL."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tests.odd_tables import make_quote_url

LABELS = ("Market cap", "P/E ratio", "Dividend yield")


@dataclass
class Element:
    tag: str
    classes: list[str] = field(default_factory=list)
    children: list = field(default_factory=list)

    def descendants(self) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def divs(self) -> list["Element"]:
        return [element for element in self.descendants() if element.tag == "div"]

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class HtmlTreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("")]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, (dict(attrs).get("class") or "").split())
        self.open[-1].children.append(element)
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        self.open[-1].children.append(data)


def extract_panel_pairs(html: str | None) -> list[tuple[str, str]] | None:
    builder = HtmlTreeBuilder()
    builder.feed(html or "")
    builder.close()
    for element in builder.open[0].descendants():
        if "eYanAe" in element.classes:
            cells = [row.divs() for row in element.divs()]
            return [(divs[0].text(), divs[2].text()) for divs in cells if len(divs) > 2]
    return None


def extract_quote_fields(html: str | None) -> list[str | None]:
    values_by_label = dict(extract_panel_pairs(html) or [])
    return [values_by_label.get(label) for label in LABELS]


def extract_snapshot_fields(html: str) -> tuple[str, str, str]:
    cap, ratio, dividend = (
        "0" if text is None else text for text in extract_quote_fields(html)
    )
    return cap, ratio, "0" if dividend == "-" else dividend


def parse_number(text: str) -> float | None:
    cleaned = text.replace(",", "").strip(" ")
    return (
        float(cleaned)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", cleaned)
        else None
    )


def deduplicate_and_sort_pages(pages: Sequence[tuple]) -> list[tuple]:
    """Return the distinct pages ordered by fetch time, oldest first."""
    return sorted(set(pages), key=lambda page: (page[-1], page[0]))


def get_valid_entries(
    watchlist: Sequence[tuple], pages: Sequence[tuple]
) -> list[tuple]:
    """Return (position, symbol, status, HTML) for each entry whose latest page has a panel."""
    latest = {
        url: (status, html)
        for _, url, status, html, _ in deduplicate_and_sort_pages(pages)
    }
    return [
        (pos, symbol, *latest[make_quote_url(symbol)])
        for pos, symbol in sorted(watchlist)
        if symbol is not None
        and make_quote_url(symbol) in latest
        and extract_panel_pairs(latest[make_quote_url(symbol)][1]) is not None
    ]


def parse_valid_quotes(pages: Sequence[tuple]) -> list[tuple]:
    """Return the symbol, fetch time and typed fields of each valid quote page, oldest first."""
    quotes = []
    for _, url, status, html, fetched_at in deduplicate_and_sort_pages(pages):
        url_match = re.fullmatch(
            r"https://quotes\.example/quote/(.*):NASDAQ", url, re.DOTALL
        )
        if url_match and status == 200 and extract_panel_pairs(html) is not None:
            cap, ratio, dividend = extract_snapshot_fields(html)
            quotes.append(
                (url_match[1], fetched_at, cap, parse_number(ratio), dividend)
            )
    return quotes


def build_scraped_snapshot(
    watchlist: Sequence[tuple], pages: Sequence[tuple]
) -> list[tuple]:
    """Return the ID, three text fields and symbol of each valid entry with HTTP status 200."""
    successful_entries = [
        entry for entry in get_valid_entries(watchlist, pages) if entry[2] == 200
    ]
    return [
        (row_id, *extract_snapshot_fields(html), symbol)
        for row_id, (_, symbol, _, html) in enumerate(successful_entries, start=1)
    ]


def build_staged_snapshot(
    watchlist: Sequence[tuple], pages: Sequence[tuple]
) -> list[tuple]:
    return [
        (row_id, cap, parse_number(ratio), dividend, symbol)
        for row_id, cap, ratio, dividend, symbol in build_scraped_snapshot(
            watchlist, pages
        )
        if len(cap) <= 20 and max(len(dividend), len(symbol)) <= 10
        if ratio == "-" or parse_number(ratio) is not None
    ]
