"""Dashboard summary table with one row per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.analytics.series import get_valid_closes
from tickerloom.operators.dedupe import keep_last
from tickerloom.operators.ingest import watchlist_entries
from tickerloom.operators.reshape import project_columns
from tickerloom.schemas import QUOTE_FIELDS


def build_stock_dashboard(
    watchlist: DataFrame,
    prices: DataFrame,
    yearly: DataFrame,
    quarterly: DataFrame,
    quotes: DataFrame,
) -> DataFrame:
    """Return every watchlist symbol with its latest close, statements and quote, null if absent."""

    def build_statement_aliases(period: str) -> dict[str, str]:
        suffixes = {"date": "date", "total_revenue": "revenue", "diluted_eps": "eps"}
        return {column: f"{period}_{suffix}" for column, suffix in suffixes.items()}

    sources = [
        (get_valid_closes(prices), {"date": "price_date", "close": "close"}),
        (yearly, build_statement_aliases("year")),
        (quarterly, build_statement_aliases("quarter")),
        (quotes, {"date": "quote_date"} | {name: name for name in QUOTE_FIELDS}),
    ]
    dashboard = (
        watchlist_entries(watchlist).groupBy("stock").agg(F.min("pos").alias("pos"))
    )
    for df, aliases in sources:
        latest = project_columns(
            keep_last(df, ["stock"], ["date"]), {"stock": "stock"} | aliases
        )
        dashboard = dashboard.join(latest, "stock", "left")
    return dashboard
