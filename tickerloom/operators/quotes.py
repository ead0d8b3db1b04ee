"""Parse landed quote pages into snapshots of market cap, P/E and dividend yield."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.quote_text import parse_ratio
from tickerloom.functions.stats_panel import stat_pairs
from tickerloom.operators.conform import MISSING_VALUE_MARKER
from tickerloom.operators.dedupe import keep_last
from tickerloom.operators.ingest import watchlist_entries
from tickerloom.operators.ordering import assign_ids
from tickerloom.operators.skew import join_skewed, repartition_for_parallelism
from tickerloom.schemas import FETCH_ORDER, QUOTE_FIELDS, QUOTE_DISPLAY_NAMES
from tickerloom.sources.scratch import materialize

HTTP_OK, HTTP_TOO_MANY_REQUESTS = 200, 429

# Value stored in a snapshot when a statistic is missing from the page.
ABSENT = "0"


@dataclass(frozen=True)
class QuoteSite:
    """The quote site's URL format and the CSS class of its statistics panel."""

    base_url: str = "https://quotes.example/quote/"
    exchange: str = "NASDAQ"
    panel_class: str = "eYanAe"

    def url_of(self, stock: Column) -> Column:
        return F.concat(F.lit(self.base_url), stock, F.lit(f":{self.exchange}"))

    def stock_of(self, url: Column) -> Column:
        """Extract the symbol from a :meth:`url_of` URL; return null for any other format."""
        affix_length = len(self.base_url) + len(f":{self.exchange}")
        stock = F.substring(url, len(self.base_url) + 1, F.length(url) - affix_length)
        return F.when(self.url_of(stock) == url, stock)


DEFAULT_SITE = QuoteSite()


def add_quote_url(df: DataFrame, site: QuoteSite = DEFAULT_SITE) -> DataFrame:
    """Add the ``url`` of each stock's page. The symbol is not normalized."""
    return df.withColumn("url", site.url_of(F.col("stock")))


def filter_ok_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("status") == HTTP_OK)


def detect_stats_panel(pages: DataFrame, site: QuoteSite = DEFAULT_SITE) -> DataFrame:
    """Replace ``html`` with ``has_panel`` and the panel's much smaller label-value ``pairs``."""
    parsed_df = repartition_for_parallelism(pages).withColumn(
        "pairs", stat_pairs("html", site.panel_class)
    )
    return parsed_df.drop("html").withColumn("has_panel", F.col("pairs").isNotNull())


def extract_stat_pairs(pages: DataFrame, site: QuoteSite = DEFAULT_SITE) -> DataFrame:
    """Return one row per label-value pair on each fetched page, numbered from 0 in page order."""
    panels_df = detect_stats_panel(
        pages.select("seq", "url", "html"), site
    ).dropDuplicates(["seq"])
    pairs_df = panels_df.select(
        "seq", "url", F.posexplode("pairs").alias("pair_pos", "pair")
    )
    return pairs_df.select("seq", "url", "pair_pos", "pair.*")


def pivot_quote_stats(panels: DataFrame) -> DataFrame:
    """Pivot ``pairs`` into one string column per staged statistic, using each label's last value.

    A page's pairs are already in a single row, so no shuffle is needed.
    """

    def get_last_value(label: str) -> Column:
        matches = F.filter("pairs", lambda pair: pair["label"] == label)
        return F.try_element_at(matches, F.lit(-1))["value"]

    stat_cols = {
        name: get_last_value(label) for name, label in QUOTE_DISPLAY_NAMES.items()
    }
    return panels.withColumns(stat_cols).drop("pairs")


def fill_quote_defaults(stats: DataFrame) -> DataFrame:
    """Replace missing statistics, and the dash shown for no dividend, with ``0``."""
    normalized_df = stats.withColumn(
        "dividend", F.nullif("dividend", F.lit(MISSING_VALUE_MARKER))
    )
    return normalized_df.fillna(ABSENT, QUOTE_FIELDS)


def stamp_snapshot(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Set ``date`` to the run date on every row."""
    return df.withColumn("date", F.lit(run_ts.date()))


def scrape_figures(pages: DataFrame, site: QuoteSite = DEFAULT_SITE) -> DataFrame:
    """Keep pages that have a panel, replacing ``html`` with the three statistics as raw text."""
    panels_df = detect_stats_panel(pages, site).filter("has_panel").drop("has_panel")
    return fill_quote_defaults(pivot_quote_stats(panels_df))


def scrape_quotes(pages: DataFrame, site: QuoteSite = DEFAULT_SITE) -> DataFrame:
    """Return one quote per valid page, for any stock. A non-numeric P/E becomes null."""
    ok_pages_df = filter_ok_pages(pages).withColumn(
        "stock", site.stock_of(F.col("url"))
    )
    stats_df = scrape_figures(ok_pages_df.dropna(subset="stock"), site)
    typed_df = stats_df.withColumn("pe_ratio", parse_ratio("pe_ratio"))
    return typed_df.select("stock", *FETCH_ORDER, *QUOTE_FIELDS)


def validate_symbols(
    watchlist: DataFrame, pages: DataFrame, site: QuoteSite = DEFAULT_SITE
) -> DataFrame:
    """Return the watchlist entries whose latest page has a panel, with its status and statistics.

    The HTTP status cannot validate a symbol because the site returns 200 for unknown ones. Only
    one page per watchlist symbol is parsed, and only once.
    """
    entries_df = add_quote_url(watchlist_entries(watchlist), site)
    latest_df = keep_last(pages, ["url"]).join(
        entries_df.select("url").distinct(), "url", "left_semi"
    )
    valid_df = materialize(
        scrape_figures(latest_df.select("url", "status", "html"), site)
    )
    return join_skewed(entries_df, valid_df, ["url"]).select(
        *entries_df.columns, "status", *QUOTE_FIELDS
    )


def ingest_quotes(
    pages: DataFrame,
    watchlist: DataFrame,
    run_ts: dt.datetime,
    site: QuoteSite = DEFAULT_SITE,
) -> DataFrame:
    """Snapshot each valid entry for the run date, with IDs from 1. Statistics remain strings."""
    valid_df = filter_ok_pages(validate_symbols(watchlist, pages, site))
    numbered_df = assign_ids(
        valid_df.select("pos", *QUOTE_FIELDS, "stock"), ["pos"], start=1
    )
    return stamp_snapshot(numbered_df, run_ts).select(
        "id", "date", *QUOTE_FIELDS, "stock"
    )
