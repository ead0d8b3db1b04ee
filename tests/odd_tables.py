"""A small market dataset of edge cases. All symbols, pages and values are synthetic test data."""

import datetime as dt
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import INF, NAN, create_arrow_table
from tickerloom import schemas

HOT = "HOT"
STOCKS = (
    HOT,
    "AAA",
    "aaa",
    "AAA ",
    "",
    "0700",
    "NULL",
    'A,"B"',
    "A/B=C%20",
    "#1\\",
    "ＷＩＤＥ",
    "\N{CHART WITH UPWARDS TREND}" * 10,
    "TWO\r\nLINES",
    "MUCH-TOO-LONG",
)
ZONES = (
    "America/New_York",
    "Asia/Tokyo",
    "Pacific/Kiritimati",
    "Pacific/Pago_Pago",
    "UTC",
)
INVALID_ZONES = (None, "", "Mars/Olympus", "asia/tokyo", "+02:00")
EDGE_CASE_NUMBERS = (None, NAN, 0.0, -0.0, -3.5, INF, -INF)
MARKET_CAPS = (
    *(
        "1.25B USD",
        "2.00B USD",
        "10B USD",
        "999.99M USD",
        "1,234.5M USD",
        "3T USD",
        "750K USD",
    ),
    *(
        "12 USD",
        "1.5b eur",
        " 4.2M\xa0USD ",
        "7M",
        "0",
        "0.00B USD",
        "1,23M USD",
        "1.B USD",
    ),
    *(
        "-2B USD",
        "1B USD\n",
        "1B  USD",
        "٣B USD",
        "-",
        "",
        None,
        "far too long a market cap",
    ),
)
DIVIDENDS = (
    "0.75%",
    "0",
    " 0 ",
    "1,25%",
    "1,250.5%",
    "2%\xa0",
    "%",
    "-",
    "",
    None,
    "12345678.90%",
)
RATIOS = (
    "25.5",
    "1,234.56",
    " 7 ",
    "-3.2",
    "-",
    " -",
    "",
    "n/a",
    "NaN",
    "1e3",
    "12x",
    "&gt;99",
)

# Daylight saving time starts on this day in New York and Los Angeles.
FETCH_DAY = dt.datetime(2017, 3, 12)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_quote_url(stock: str) -> str:
    return f"https://quotes.example/quote/{stock}:NASDAQ"


def make_stat_row(label: str, value: str) -> str:
    return (
        f"<div><span><div>{label}</div><div>hint</div></span><div>{value}</div></div>"
    )


def make_quote_page(market_cap="1.25B USD", pe_ratio="25.50", dividend="0.75%") -> str:
    """Build an HTML quote page with a stats panel. Stats set to ``None`` are omitted."""
    stats = zip(schemas.QUOTE_DISPLAY_NAMES.values(), (market_cap, pe_ratio, dividend))
    rows = "".join(
        make_stat_row(label, value) for label, value in stats if value is not None
    )
    return f'<html><body><p>Quote<div class="card eYanAe">{rows}</div></body></html>'


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    generator = _MarketDataGenerator(random.Random(seed))
    prices = generator.daily_prices()
    statements = {freq: generator.statements(freq) for freq in schemas.INCOME_TABLES}
    return {
        schemas.WATCHLIST: generator.watchlist(),
        schemas.PRICE_BARS: generator.landed(generator.bars(prices)),
        schemas.INCOME_FACTS: generator.landed(generator.facts(statements)),
        schemas.QUOTE_PAGES: generator.landed(generator.pages()),
        schemas.FETCH_ERRORS: generator.landed(generator.errors()),
        schemas.HISTORY: generator.staged(prices),
        schemas.YEARLY_INCOME: generator.staged(statements["yearly"]),
        schemas.QUARTERLY_INCOME: generator.staged(statements["quarterly"]),
        schemas.QUOTES: generator.staged(generator.snapshots()),
    }


class _MarketDataGenerator:
    def __init__(self, rng: random.Random):
        self.random = rng

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def spoiled(self, values: Sequence, probability: float) -> list:
        return [
            (
                self.random.choice(EDGE_CASE_NUMBERS)
                if type(value) is float and self.chance(probability)
                else value
            )
            for value in values
        ]

    def copies(self, stock: str) -> range:
        return range(self.random.choice((1, 2, 9) if stock == HOT else (1,) * 9 + (2,)))

    def fetch_time(self) -> dt.datetime:
        """Return a random timestamp from a coarse grid, so that ties and boundary values occur."""
        minutes = 5 * self.random.randrange(60) + 1440 * self.random.choice(
            (-12, -11, -1, 0, 0, 1)
        )
        micros = self.random.choice((0, 0, 0, 1, 999_999))
        return FETCH_DAY + dt.timedelta(minutes=minutes, microseconds=micros)

    def landed(self, rows: list[tuple]) -> list[tuple]:
        self.random.shuffle(rows)
        landed_rows = [
            (2**40 + 3 * index, *row, self.fetch_time())
            for index, row in enumerate(rows)
        ]
        return (
            landed_rows
            + self.random.sample(landed_rows, len(rows) // 10)
            + landed_rows[:1] * 20
        )

    def staged(self, rows: list[tuple]) -> list[tuple]:
        dirty_rows = [
            self.spoiled(row, 0.02) for row in rows for _ in self.copies(row[-1])
        ]
        ids = self.random.sample(range(-(2**50), 2**50), len(dirty_rows))
        return [(row_id, *row) for row_id, row in zip(ids, dirty_rows)]

    def watchlist(self) -> list[tuple]:
        raw_symbols = [
            *STOCKS[:2],
            *STOCKS[3:],
            HOT,
            None,
            None,
            "  ",
            "\t",
            "\xa0hot ",
            "NA",
            "ABSENT",
        ]
        raw_symbols += ["ABSENT"] * 8
        return list(
            zip(self.random.sample(range(2**40), len(raw_symbols)), raw_symbols)
        )

    def daily_prices(self) -> list[tuple]:
        dates = [dt.date(2013, 12, 27) + dt.timedelta(days) for days in range(800)]
        rows = []
        for stock in STOCKS:
            close = 50.0
            volatility = 0.0 if stock == "0700" else 0.03
            coverage = (
                self.random.choice((0.95, 0.95, 0.95, 0.3)) if stock != "aaa" else 0.004
            )
            for date in dates:
                if date.weekday() in (0, 2, 4) and self.chance(coverage):
                    close = round(close * self.random.lognormvariate(0, volatility), 1)
                    price = close * (100 if volatility and self.chance(0.01) else 1)
                    rows.append(
                        (date, price, price + 1, price - 1, price, 1000.0, stock)
                    )
        renamed = [(*row[:-1], "RENAMED") for row in rows if row[-1] == "AAA"][-40:]
        return rows + renamed

    def bars(self, prices: list[tuple]) -> list[tuple]:
        rows = []
        for date, *ohlcv, stock in prices:
            for _ in self.copies(stock):
                zone = ZONES[len(stock) % len(ZONES)]
                zone = self.random.choice(INVALID_ZONES) if self.chance(0.02) else zone
                ts = dt.datetime.combine(
                    date, dt.time(self.random.choice((5, 5, 5, 15)))
                )
                dividend = 0.25 if self.chance(0.05) else 0.0
                split = 2.0 if self.chance(0.004) else 0.0
                rows.append(
                    (stock, ts, zone, *self.spoiled([*ohlcv, dividend, split], 0.04))
                )
        return rows

    def statements(self, freq: str) -> list[tuple]:
        months, rows = (12 if freq == "yearly" else 3), []
        for stock in (*STOCKS, "UNPRICED"):
            for month_index in range(2012 * 12 + len(stock) % 3, 2017 * 12, months):
                period_end = dt.date(
                    month_index // 12, month_index % 12 + 1, 1
                ) - dt.timedelta(1)
                for day_offset in self.random.choice(
                    [(0,)] * 12 + [(), (-4,), (0, -3)]
                ):
                    revenue = float(self.random.randint(95, 105) * months)
                    eps = self.random.randint(-10, 60) * months / 100
                    values = self.spoiled([revenue / 2, revenue, eps], 0.04)
                    values = [NAN, None, NAN] if self.chance(0.05) else values
                    rows.append((period_end + dt.timedelta(day_offset), *values, stock))
        return rows

    def facts(self, statements: Mapping[str, list[tuple]]) -> list[tuple]:
        rows = [("AAA", "prices", dt.date(2015, 12, 31), "Diluted EPS", 1.0)]
        for freq, periods in statements.items():
            for date, *values, stock in periods:
                unknown_metric = self.random.choice(
                    ("Net Income", "total revenue", "Diluted EPS ", "")
                )
                line_items = [
                    *zip(schemas.METRIC_DISPLAY_NAMES.values(), values),
                    (unknown_metric, 1.0),
                ]
                for metric, value in (
                    line_items[-1:] if self.chance(0.05) else line_items
                ):
                    for _ in self.copies(stock):
                        rows.append(
                            (stock, freq, date, metric, *self.spoiled([value], 0.15))
                        )
        return rows

    def snapshots(self) -> list[tuple]:
        rows = []
        for stock in STOCKS:
            stats = None
            for days in range(14):
                if stats is None or self.chance(0.6):
                    pe_ratio = self.spoiled([float(self.random.randint(5, 12))], 0.2)[0]
                    text_values = map(self.random.choice, (MARKET_CAPS, DIVIDENDS))
                    stats = (next(text_values), pe_ratio, next(text_values))
                start_date = dt.date(2016, 2, 20) if days < 12 else dt.date(2017, 2, 27)
                rows.append((start_date + dt.timedelta(days), *stats, stock))
        return rows

    def pages(self) -> list[tuple]:
        rows = []
        for stock in STOCKS * 8:
            for _ in self.copies(stock):
                page = make_quote_page(
                    *map(self.random.choice, (MARKET_CAPS, RATIOS, DIVIDENDS))
                )
                truncated = (
                    page[: page.rindex("</div></div>")] if "hint" in page else page
                )
                malformed_pages = (
                    None,
                    "",
                    truncated,
                    f"<!--{page}-->",
                    page.replace("eYanAe", "eYanAe2"),
                )
                page = self.random.choice(malformed_pages) if self.chance(0.2) else page
                url = make_quote_url(stock) + ("?hl=fr" if self.chance(0.05) else "")
                rows.append(
                    (url, self.random.choice((200,) * 9 + (429, 503, None)), page)
                )
        return rows

    def errors(self) -> list[tuple]:
        feeds = ("quote", "quote", "prices", "yearly", "Quote")
        messages = (None, "", " timed out ", 'said "no",\r\nthen hung up\n', "\\", "#")
        return [
            (stock, self.random.choice(feeds), self.random.choice(messages))
            for stock in (*STOCKS, "ABSENT") * 6 + (HOT,) * 120
        ]
