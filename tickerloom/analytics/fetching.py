"""Incremental fetch planning and late-arrival metrics."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import whole_seconds_between
from tickerloom.operators.conform import fits_width
from tickerloom.operators.ingest import HISTORY_START, PRICE_FEED, watchlist_entries
from tickerloom.operators.ordering import Running, scan_groups
from tickerloom.operators.reshape import union_tagged
from tickerloom.sources.scratch import materialize

# Maximum period length of each feed, in days.
PERIOD_DAYS = {PRICE_FEED: 1, "quarterly": 92, "yearly": 366}
# If a feed is overdue by more than this, the stock is probably delisted.
DORMANT_AFTER_DAYS = 180


def build_fetch_plan(
    watchlist: DataFrame, stored: Mapping[str, DataFrame], today: dt.date
) -> DataFrame:
    """Return the fetch status and start date, if any, for each watchlist symbol and feed.

    ``stored`` maps each feed in :data:`PERIOD_DAYS` to its table. A feed is ``new`` if it has no
    stored rows, and ``current`` until another period has ended. It then becomes ``due``, and
    eventually ``dormant``. Fetching incrementally avoids a daily full reload of every stock.

    Only prices have a default start date. A new statement feed has a null ``fetch_from`` and is
    fetched in full.
    """
    symbols = (
        watchlist_entries(watchlist)
        .filter(fits_width("stock"))
        .select("stock")
        .distinct()
    )
    feeds = [
        F.struct(F.lit(feed).alias("feed"), F.lit(PERIOD_DAYS[feed]).alias("period"))
        for feed in stored
    ]
    high_watermarks = {
        feed: df.groupBy("stock").agg(F.max("date").alias("stored_until"))
        for feed, df in stored.items()
    }
    days_overdue = F.datediff(F.lit(today), "stored_until") - F.col("period")
    status = (
        F.when(days_overdue.isNull(), "new")
        .when(days_overdue <= 0, "current")
        .when(days_overdue <= DORMANT_AFTER_DAYS, "due")
        .otherwise("dormant")
    )
    default_start = F.when(F.col("feed") == PRICE_FEED, F.lit(HISTORY_START))
    start_date = F.coalesce(F.date_add("stored_until", 1), default_start)
    return (
        symbols.select("stock", F.inline(F.array(*feeds)))
        .join(union_tagged(high_watermarks, "feed"), ["stock", "feed"], "left")
        .withColumns(
            {"status": status, "fetch_from": F.when(status != "current", start_date)}
        )
        .drop("period")
    )


def summarize_late_fetches(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Count late fetches and report their maximum delay per landed table and day.

    A fetch is the set of rows sharing ``stock`` and ``fetched_at``. It arrives with its first row
    and is late if a newer fetch arrived earlier. The delays show how long a consumer must wait
    before treating a day as complete.
    """
    arrivals = {
        name: df.groupBy("stock", "fetched_at")
        .agg(F.min("seq").alias("seq"))
        .drop("stock")
        for name, df in landed.items()
    }
    fetches = materialize(union_tagged(arrivals, "table_name"))
    scanned = scan_groups(
        fetches, ["table_name"], ["seq"], {"newest": Running.max("fetched_at")}
    )
    is_late = F.col("newest") > F.col("fetched_at")
    delay = F.when(is_late, whole_seconds_between("fetched_at", "newest"))
    return scanned.groupBy(
        "table_name", F.col("fetched_at").cast("date").alias("fetch_date")
    ).agg(
        F.count("*").alias("n_fetches"),
        F.count(delay).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
    )
