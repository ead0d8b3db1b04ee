"""Compare the scraping jobs with a pure Python reference implementation on the same pages."""

from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.odd_tables import make_quote_page, make_quote_url, write_tables
from tests.support import (
    assert_same_rows,
    frame,
    parse_timestamp,
    get_query_plan,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)
from tickerloom import schemas
from tickerloom.functions import quote_text
from tickerloom.operators import quotes
from tickerloom.plans.staging import load_tables
from tickerloom.queries import daily_run, data_quality, steps, upkeep
from tickerloom.queries.sandbox import RUN_TS
from tickerloom.sources.inputs import MarketData

NOON = parse_timestamp("2017-03-20 12:00")


@pytest.fixture(params=["sample", "odd"])
def site(request):
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
        data_dir = request.getfixturevalue("odd_folder")
    else:
        data_dir = get_sample_data_dir("sf0.01")
    pages, watchlist = (
        collect_rows(pq.read_table(f"{data_dir}/{table}.parquet"))
        for table in (schemas.QUOTE_PAGES, schemas.WATCHLIST)
    )
    return SimpleNamespace(folder=data_dir, pages=pages, watchlist=watchlist)


def test_extracts_all_stat_pairs_from_each_distinct_fetch(spark, site):
    expected = [
        (seq, url, position, *pair)
        for seq, url, _, html, _ in set(site.pages)
        for position, pair in enumerate(brute_force.extract_panel_pairs(html) or [])
    ]
    assert_same_rows(steps.extract_stat_pairs(spark, site.folder), expected)


def test_detects_panels_pivots_stats_and_fills_defaults(spark, site):
    pages = [(seq, url, html) for seq, url, _, html, _ in site.pages]
    has_panel = {
        html: brute_force.extract_panel_pairs(html) is not None for *_, html in pages
    }
    assert_same_rows(
        steps.detect_stats_panel(spark, site.folder),
        [(seq, url, has_panel[html]) for seq, url, html in pages],
    )
    assert_same_rows(
        steps.pivot_quote_stats(spark, site.folder),
        [
            (seq, url, *brute_force.extract_quote_fields(html))
            for seq, url, html in pages
        ],
    )
    assert_same_rows(
        steps.fill_quote_defaults(spark, site.folder),
        [
            (*page_key, *brute_force.extract_snapshot_fields(html))
            for *page_key, html in pages
            if has_panel[html]
        ],
    )


def test_validates_symbols_and_builds_snapshot(spark, site):
    valid_entries = brute_force.get_valid_entries(site.watchlist, site.pages)
    assert_same_rows(
        steps.validate_symbols(spark, site.folder),
        [(pos, symbol, make_quote_url(symbol)) for pos, symbol, _, _ in valid_entries],
    )
    scraped_rows = brute_force.build_scraped_snapshot(site.watchlist, site.pages)
    staged_rows = brute_force.build_staged_snapshot(site.watchlist, site.pages)
    for query, rows in [
        (steps.ingest_quotes, scraped_rows),
        (daily_run.load_quote_snapshot, staged_rows),
    ]:
        expected = [(row_id, RUN_TS.date(), *fields) for row_id, *fields in rows]
        assert_same_rows(query(spark, site.folder), expected)
    accepted_df = steps.conform_schema(spark, site.folder).filter("reason IS NULL")
    assert_same_rows(accepted_df.select("id"), [row[:1] for row in staged_rows])


def test_latest_valid_quotes_are_stamped_with_run_date(spark, site):
    latest_by_stock = {
        stock: fields
        for stock, _, *fields in brute_force.parse_valid_quotes(site.pages)
    }
    expected = [
        (stock, RUN_TS.date(), *fields) for stock, fields in latest_by_stock.items()
    ]
    assert_same_rows(steps.stamp_snapshot(spark, site.folder), expected)


def test_history_appends_only_first_quote_per_new_stock_date(spark, site):
    stored_rows = collect_rows(run_sql(daily_run.REPORT_CURRENT_PE_SQL, site.folder))
    history = {(stock, date): fields for _, date, *fields, stock, _ in stored_rows}
    for stock, fetched_at, *fields in brute_force.parse_valid_quotes(site.pages):
        history.setdefault((stock, fetched_at.date()), fields)
    expected = [(*key, *fields) for key, fields in history.items()]
    assert_same_rows(upkeep.append_quote_history(spark, site.folder), expected)


def test_reports_each_rejected_quote_field(spark, site):
    expected = []
    for seq, url, status, html, _ in set(site.pages):
        market_cap, pe_ratio, dividend = brute_force.extract_quote_fields(
            html if status == 200 else None
        )
        if len(market_cap or "") > 20:
            expected.append((seq, url, "market_cap", market_cap, "too_long"))
        if len(dividend or "") > 10:
            expected.append((seq, url, "dividend", dividend, "too_long"))
        if pe_ratio not in (None, "-") and brute_force.parse_number(pe_ratio) is None:
            expected.append((seq, url, "pe_ratio", pe_ratio, "not_a_number"))
    assert_same_rows(data_quality.quote_field_rejects(spark, site.folder), expected)


def test_layout_drift_counts(spark, site):
    counts_by_date = defaultdict(Counter)
    had_panel = {}
    for _, url, status, html, fetched_at in brute_force.deduplicate_and_sort_pages(
        site.pages
    ):
        if status == 200:
            has_panel = brute_force.extract_panel_pairs(html) is not None
            fields_present = [
                field is not None for field in brute_force.extract_quote_fields(html)
            ]
            lost_panel = had_panel.get(url, False) and not has_panel
            counts_by_date[fetched_at.date()].update(
                dict(enumerate([1, has_panel, *fields_present, lost_panel]))
            )
            had_panel[url] = has_panel
    expected = [
        (date, *[int(counts[i]) for i in range(6)])
        for date, counts in counts_by_date.items()
    ]
    assert_same_rows(data_quality.quote_layout_drift(spark, site.folder), expected)


def test_invalid_field_quarantines_only_its_row_and_leaves_id_gap(
    spark, store, tmp_path
):
    responses = {
        "FULL": (200, make_quote_page(pe_ratio=" 1,234.56 ")),
        "UNKNOWN": (200, "<p>No such symbol"),
        "DOWN": (503, make_quote_page()),
        "BAD": (200, make_quote_page(pe_ratio="n/a", dividend="far too long")),
        "DASHES": (200, make_quote_page("-", "-", "-")),
        "BARE": (200, make_quote_page(None, None, None)),
    }
    pages = [
        (seq, make_quote_url(stock), *responses[stock], NOON)
        for seq, stock in enumerate(responses)
    ]
    tables = {schemas.WATCHLIST: list(enumerate(responses)), schemas.QUOTE_PAGES: pages}
    inputs = MarketData(spark, write_tables(tmp_path / "data", tables))
    load_tables(inputs, store, RUN_TS, [schemas.QUOTES])
    assert_same_rows(
        store.read(schemas.QUOTES).drop("date"),
        [
            (1, "1.25B USD", 1234.56, "0.75%", "FULL"),
            (3, "-", None, "0", "DASHES"),
            (4, "0", 0.0, "0", "BARE"),
        ],
    )
    assert_same_rows(
        store.read(schemas.get_quarantine_table_name(schemas.QUOTES)).select(
            "id", "pe_ratio", "reason"
        ),
        [(2, "n/a", "dividend: too_long, pe_ratio: not_a_number")],
    )


def test_quote_site_is_configurable_and_pages_are_parsed_once(spark):
    custom_site = quotes.QuoteSite("https://other.example/", "LSE", "facts")
    html = make_quote_page().replace("eYanAe", "facts")
    urls = [
        "https://other.example/AB:LSE",
        "https://other.example/LSE",
        make_quote_url("AB"),
    ]
    pages_df = frame(
        spark, [(1, url, 200, html, NOON) for url in urls], schemas.QUOTE_PAGES
    )
    scraped_df = quotes.scrape_quotes(pages_df, custom_site)
    assert get_query_plan(scraped_df).count(") ArrowEvalPython") == 1
    assert_same_rows(scraped_df, [("AB", NOON, 1, "1.25B USD", 25.5, "0.75%")])


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            quote_text.parse_ratio,
            {" 1,234.5 ": 1234.5, "-3": -3, "1e3": None, "5\n": None},
        ),
        (
            quote_text.parse_amount,
            {"\xa01.1b eur": 1.1e9, "1,000K": 1e6, "0M": None, "1,0": None},
        ),
        (
            quote_text.parse_currency,
            {"1b eur": "EUR", "1B": None, "0 USD": None, "1 US": None},
        ),
        (
            quote_text.parse_dollars,
            {"2T USD": 2e12, "2t USD": None, " 2 USD": None, "2": None},
        ),
        (
            quote_text.parse_yield,
            {"0.75% ": 0.0075, "0": 0.0, "1,25%": None, "1": None},
        ),
    ],
)
def test_parses_formatted_quote_text(spark, parse, cases):
    text_df = frame(spark, [(text,) for text in [*cases, None]], "text string")
    assert_same_rows(
        text_df.select("text", parse("text")), [*cases.items(), (None, None)]
    )
