"""Streaming jobs that incrementally update tables from income facts and quote pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.cleaning import drop_empty_statements
from tickerloom.operators.dedupe import keep_last
from tickerloom.operators.ingest import STATEMENT_KEY, pivot_latest_facts
from tickerloom.operators.quotes import (
    DEFAULT_SITE,
    QuoteSite,
    filter_ok_pages,
    scrape_quotes,
)
from tickerloom.schemas import INCOME_FACTS, METRIC_DISPLAY_NAMES, METRICS, QUOTE_PAGES
from tickerloom.sources.store import BY_YEAR, TableStore
from tickerloom.streaming.job import StreamJob, bind_to_session
from tickerloom.streaming.tables import MergedTable


class Statements(StreamJob):
    """Build yearly and quarterly statements incrementally from individual income facts.

    Each metric is stored with its fetch timestamp, so late-arriving data from an older fetch
    cannot overwrite a restatement.
    """

    inputs = (INCOME_FACTS,)

    def __init__(self, store: TableStore):
        super().__init__(store, "statements", BY_YEAR)
        self.cells = MergedTable(
            store.table("latest_cells", BY_YEAR), _get_latest_metrics
        )

    def prepare(self, facts: DataFrame) -> DataFrame:
        return facts.filter(F.col("metric").isin(*METRIC_DISPLAY_NAMES.values()))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.cells.add(pivot_latest_facts(batch), batch_id)
        affected_keys = self.cells.last_added().select(*STATEMENT_KEY)
        metric_cols = [F.col(metric)["value"].alias(metric) for metric in METRICS]
        updated_at = F.greatest(*[F.col(metric)["fetched_at"] for metric in METRICS])
        updated_statements = self.cells.read_matching(affected_keys).select(
            *STATEMENT_KEY, *metric_cols, updated_at.alias("updated_at")
        )
        self.output.replace_keys(
            affected_keys, drop_empty_statements(updated_statements)
        )


class LatestQuotes(StreamJob):
    """Maintain the latest valid quote per symbol. Failed fetches never overwrite stored quotes."""

    inputs = (QUOTE_PAGES,)

    def __init__(self, store: TableStore, site: QuoteSite = DEFAULT_SITE):
        super().__init__(store, "latest_quotes")
        self.site = site
        self.quotes = MergedTable(
            store.table("latest_fetches"), lambda df: keep_last(df, ["stock"])
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        return filter_ok_pages(pages)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        pages = bind_to_session(batch, self.store.spark)
        self.quotes.add(scrape_quotes(pages, self.site), batch_id)
        self.output.replace(self.quotes.read().drop("seq"))


def _get_latest_metrics(statements: DataFrame) -> DataFrame:
    return statements.groupBy(*STATEMENT_KEY).agg(
        *[F.max(name).alias(name) for name in METRICS]
    )
