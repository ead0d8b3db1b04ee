"""Test the stats panel parser. All HTML is synthetic, and much of it is deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import extract_panel_pairs
from tests.odd_tables import make_stat_row
from tickerloom.functions.stats_panel import parse_panel

ROW = make_stat_row("label", "value")
PAIR = ("label", "value")


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (f'<div class="card eYanAe">{ROW}</div>{ROW}', [PAIR]),
        (
            f"<SECTION CLASS='eYanAe\twide'>{ROW.upper()}</SECTION>",
            [("LABEL", "VALUE")],
        ),
        (f"<div data-rule='a>b' class=eYanAe>{ROW}{ROW}</div>", [PAIR, PAIR]),
        (f'<div class="eYan&#65;e">{ROW}</div>', [PAIR]),
        (
            f'<div class="eYanAe"><div>{ROW}</div></div>',
            [("labelhintvalue", "hint"), PAIR],
        ),
        (f'<div class="eYanAe"></div><div class="eYanAe">{ROW}</div>', []),
        (f'<img class="eYanAe">{ROW}', []),
        (f'<div class="eYanAe"/>{ROW}', []),
        (f'<main><div class="eYanAe">{ROW}</main>{ROW}', [PAIR]),
        (f'<div class="eYanAe"></p>{ROW}', [PAIR]),
        (f'<a class="eYanAe" href=/lists/>{ROW}</a>', [PAIR]),
        (f'<div class="eYanAe">{ROW.removesuffix("</div></div>")}', [PAIR]),
        (
            '<div class="eYanAe">'
            + make_stat_row("P&#47;E ", "<b>1</b><!-- 9 -->&nbsp;&lt; 2<br>"),
            [("P/E ", "1\xa0< 2")],
        ),
        (f'<div class="eyanae">{ROW}</div>', None),
        (f'<div class="eYanAe-ad" title="eYanAe">eYanAe{ROW}</div>', None),
        (f'<div title=" class=eYanAe ">{ROW}</div>', None),
        (f'<!-- <div class="eYanAe">{ROW}</div> -->', None),
        ("<script>if (1<2) box = '<div class=\"eYanAe\">'</script>", None),
        ('<style>.eYanAe {} /* <p class="eYanAe"> */', None),
        ('<div class="eYanAe"', None),
        ("", None),
    ],
)
def test_parse_panel_extracts_expected_pairs(page, expected):
    assert parse_panel(page, "eYanAe") == expected


HTML_FRAGMENT_STRATEGY = st.sampled_from(
    ["<div>"] * 6
    + ["</div>"] * 4
    + [
        '<div class="a eYanAe">',
        "<SPAN class=eYanAe>",
        "<span>",
        "</span>",
        "</DIV >",
        "<div/>",
    ]
    + [
        "<p>",
        "</p>",
        "<br>",
        "</br>",
        "<a title='>'>",
        "<a href=/x/>",
        "</a>",
        "<!DOCTYPE html>",
    ]
    + [
        "<!-- <div> -->",
        "<script>'<div>&amp;'</script>",
        "text",
        " 1 < 2 ",
        "&amp;",
        "&#x25;",
        "é",
    ]
)


@settings(max_examples=2000)
@given(
    st.lists(HTML_FRAGMENT_STRATEGY, max_size=5),
    st.lists(HTML_FRAGMENT_STRATEGY, min_size=8, max_size=40),
)
def test_matches_tree_based_reference_parser(prefix_fragments, panel_fragments):
    page = "".join([*prefix_fragments, '<div class="eYanAe">', *panel_fragments])
    assert parse_panel(page, "eYanAe") == extract_panel_pairs(page)


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<script>", "<script ", "<b>", "</b>", "<a b= "],
)
def test_parses_large_malformed_html_in_linear_time(piece):
    start_time = time.perf_counter()
    assert parse_panel('<div class="eYanAe">' + piece * 100_000, "eYanAe") == []
    assert time.perf_counter() - start_time < 5
