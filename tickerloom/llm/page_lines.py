"""Strip the markup from an HTML page, producing one line per block of text."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML elements: layout containers, block elements that break a line, and void elements.
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 hr li menu ol p pre summary table th tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Elements that render no body text, and elements that contain boilerplate.
_NON_TEXT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice popup promo related replies share sidebar social sponsor
    sponsored subscribe widget""".split()
)

# Classes such as "has-sidebar" or "tag-social" describe content and do not indicate boilerplate.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Line(NamedTuple):
    """A block's text, its length excluding links, and the id of its container (``part``)."""

    text: str
    length: int
    part: int
    in_article: bool


class _ElementContext(NamedTuple):
    """Parser state for an open element. ``first_line`` is set only if it starts a container."""

    tag: str = ""
    part: int = 0
    first_line: int | None = None
    is_dropped: bool = False
    in_link: bool = False
    in_article: bool = False


def page_lines(html: bytes) -> list[Line]:
    """Return a page's lines in order, excluding scripts, styles and boilerplate.

    Some pages wrap everything in a form or a misleadingly named element. If filtering leaves no
    text but a dropped wrapper contains a headline or article, reparse with those wrappers kept.

    If there is no explicit article, the main element or the headline's container is used instead,
    provided it has at least a third of the text. Like an article, it counts as a single container.
    """
    page = html.decode(errors="replace")
    parser = _HtmlLineParser(page, wrappers=set())
    if parser.around_content and not any(line.length for line in parser.lines):
        parser = _HtmlLineParser(page, wrappers=parser.around_content)

    lines = parser.lines
    offsets = [0, *accumulate(line.length for line in lines)]
    candidates = [
        (a, b)
        for a, b in parser.leading_parts
        if 3 * (offsets[b] - offsets[a]) >= offsets[-1]
    ]
    if candidates and not any(line.in_article for line in lines):
        start, end = candidates[0]
        article = lines[start:end]
        lines[start:end] = [
            line._replace(part=article[0].part, in_article=True) for line in article
        ]
    return lines


class _HtmlLineParser(HTMLParser):
    """Parse HTML into lines, numbering elements as they open. End tags also close open children."""

    def __init__(self, page: str, wrappers: set[int]):
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.around_content = set()
        self.open = [_ElementContext()]
        self.open_tags = Counter()
        self.n_elements, self.last_dropped = 0, None
        self.title = ""
        self.headline = -1
        self.leading_parts = []
        self.lines, self.pieces, self.length = [], [], 0
        self.feed(page)
        self.close()
        self._end_line()
        while len(self.open) > 1:
            self._close(self.open[-1].tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._close("p")
        while self.open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self.open[-1].tag)
        self.n_elements += 1
        self.open.append(self._inside(tag, dict(attrs), self.open[-1]))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].is_dropped:
            self.pieces.append(data)
            self.length += 0 if self.open[-1].in_link else len(data.strip())
        elif self.open[-1].tag == "title":
            self.title = self.title or " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def _inside(
        self, tag: str, attrs: dict[str, str | None], parent: _ElementContext
    ) -> _ElementContext:
        context = parent._replace(tag=tag, first_line=None)
        if parent.is_dropped:
            if tag in ("article", "h1", "main") and self.last_dropped:
                self.around_content.add(self.last_dropped)
            return context
        if self.n_elements not in self.wrappers and _is_boilerplate(
            tag, attrs, parent.in_article
        ):
            self.last_dropped = self.n_elements if tag in ("div", "form") else None
            return context._replace(is_dropped=True)
        if tag in _CONTAINER_TAGS and not parent.in_article:
            container = context._replace(
                part=self.n_elements, first_line=len(self.lines)
            )
            return container._replace(in_article=tag == "article")
        return (
            context._replace(in_link=True)
            if tag == "a" and "href" in attrs
            else context
        )

    def _close(self, tag: str) -> None:
        while self.open_tags[tag]:
            element = self.open.pop()
            self.open_tags[element.tag] -= 1
            if element.first_line is not None and not element.in_article:
                self._end_part(element)
            if element.tag == tag:
                break

    def _end_part(self, element: _ElementContext) -> None:
        """Finalize a container, treating one with a single line as a paragraph of its parent.

        A section inside the main element is not an article candidate, even if it has the headline.
        """
        is_subsection = element.tag == "section" and self.open_tags["main"]
        if element.first_line == len(self.lines) - 1:
            self.lines[-1] = self.lines[-1]._replace(part=self.open[-1].part)
        elif (
            element.tag == "main"
            or element.first_line <= self.headline
            and not is_subsection
        ):
            self.leading_parts.append((element.first_line, len(self.lines)))

    def _end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            if self.open_tags["h1"] and self.title.startswith(text):
                self.headline = len(self.lines)
            self.lines.append(
                Line(text, self.length, self.open[-1].part, self.open[-1].in_article)
            )
        self.pieces, self.length = [], 0


def _is_boilerplate(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Return whether to drop an element. An article's header is kept, as it holds the headline."""
    if (
        tag in _NON_TEXT_TAGS
        or tag in _BOILERPLATE_TAGS
        and not (in_article and tag == "header")
    ):
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style") or ""):
        return True
    names = " ".join(attrs.get(key) or "" for key in ("class", "id", "role"))
    words = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    }
    return bool(words & _BOILERPLATE_KEYWORDS - ({"header"} if in_article else set()))
