"""Names, schemas and limits of the tables that the jobs read and write.

*Landed* tables hold raw provider data. ``seq`` is the arrival order, and rows that share
a ``seq`` are duplicates of one delivery. *Staged* tables are typed and have a unique ``id``
but are not yet cleaned. Timestamps are timezone-naive and in UTC.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

WATCHLIST = "watchlist"
PRICE_BARS = "price_bars"
INCOME_FACTS = "income_facts"
QUOTE_PAGES = "quote_pages"
FETCH_ERRORS = "fetch_errors"

HISTORY = "stocks_history"
YEARLY_INCOME = "stocks_yearly_income"
QUARTERLY_INCOME = "stocks_quarterly_income"
QUOTES = "stocks_data_web"
PE_RATIOS = "pe_ratios"

STAGED_TABLES = (HISTORY, YEARLY_INCOME, QUARTERLY_INCOME, QUOTES)
INCOME_TABLES = {"yearly": YEARLY_INCOME, "quarterly": QUARTERLY_INCOME}
FREQUENCIES = {table: freq for freq, table in INCOME_TABLES.items()}

# Persistent history tables updated by maintenance jobs, and the one each staged table maps to.
PRICE_HISTORY = "price_history"
STATEMENT_HISTORY = "statement_history"
QUOTE_HISTORY = "quote_history"
STAGED_TO_HISTORY_TABLE = {
    HISTORY: PRICE_HISTORY,
    YEARLY_INCOME: STATEMENT_HISTORY,
    QUARTERLY_INCOME: STATEMENT_HISTORY,
    QUOTES: QUOTE_HISTORY,
}

# The natural key of every staged table. Cleaning enforces uniqueness; staging does not.
STOCK_DAY = ("stock", "date")
# Sort key that orders landed rows by fetch time, using arrival order only to break ties.
FETCH_ORDER = ("fetched_at", "seq")

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")

# Maps each staged metric column to the provider's name for that statement line item.
METRIC_DISPLAY_NAMES = {
    "gross_profit": "Gross Profit",
    "total_revenue": "Total Revenue",
    "diluted_eps": "Diluted EPS",
}
METRICS = tuple(METRIC_DISPLAY_NAMES)

# Maps each staged quote column to its label on the quote site.
QUOTE_DISPLAY_NAMES = {
    "market_cap": "Market cap",
    "pe_ratio": "P/E ratio",
    "dividend": "Dividend yield",
}
QUOTE_FIELDS = tuple(QUOTE_DISPLAY_NAMES)

# Maps each staged column to its published name in the database and in report headers.
PUBLISHED_COLUMN_NAMES = {
    "id": "ID",
    "date": "Date",
    "stock": "Stock",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    **METRIC_DISPLAY_NAMES,
    "market_cap": "Market Cap",
    "pe_ratio": "PEratio",
    "dividend": "Dividend",
}

# Maximum lengths of the staged string columns, in characters.
MAX_LENGTHS = {"stock": 10, "market_cap": 20, "dividend": 10}


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _double_fields(*names: str) -> dict[str, DataType]:
    return {name: DoubleType() for name in names}


def _staged(**value_columns: DataType) -> StructType:
    return _build_schema(
        id=LongType(), date=DateType(), **value_columns, stock=StringType()
    )


SCHEMAS = {
    WATCHLIST: _build_schema(pos=LongType(), stock_symbol=StringType()),
    PRICE_BARS: _build_schema(
        seq=LongType(),
        stock=StringType(),
        ts=TimestampNTZType(),
        exchange_tz=StringType(),
        **_double_fields(*OHLCV, "dividends", "stock_splits"),
        fetched_at=TimestampNTZType(),
    ),
    INCOME_FACTS: _build_schema(
        seq=LongType(),
        stock=StringType(),
        freq=StringType(),
        period_end=DateType(),
        metric=StringType(),
        value=DoubleType(),
        fetched_at=TimestampNTZType(),
    ),
    QUOTE_PAGES: _build_schema(
        seq=LongType(),
        url=StringType(),
        status=IntegerType(),
        html=StringType(),
        fetched_at=TimestampNTZType(),
    ),
    FETCH_ERRORS: _build_schema(
        seq=LongType(),
        stock=StringType(),
        feed=StringType(),
        message=StringType(),
        failed_at=TimestampNTZType(),
    ),
    HISTORY: _staged(**_double_fields(*OHLCV)),
    YEARLY_INCOME: _staged(**_double_fields(*METRICS)),
    QUARTERLY_INCOME: _staged(**_double_fields(*METRICS)),
    QUOTES: _staged(
        market_cap=StringType(), pe_ratio=DoubleType(), dividend=StringType()
    ),
}


def cleaned_name(table: str) -> str:
    """Return the name of a staged table's cleaned copy."""
    return f"cleaned_{table}"


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"quarantined_{table}"
