"""Common table expressions (CTEs) and SQL fragments shared across queries."""

from collections.abc import Sequence

from tickerloom.schemas import METRICS, OHLCV


def nan_to_null(columns: Sequence[str]) -> str:
    return ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns)


def finite_positive(*exprs: str) -> str:
    return " AND ".join(f"isfinite({expr}) AND {expr} > 0" for expr in exprs)


KEEP_FIRST_LOADED = (
    "QUALIFY row_number() OVER (PARTITION BY stock, date ORDER BY id) = 1"
)
HAS_ANY_METRIC = "coalesce(gross_profit, total_revenue, diluted_eps) IS NOT NULL"

STAGED_PRICES = f"(SELECT id, date, {nan_to_null(OHLCV)}, stock FROM stocks_history)"
STAGED_YEARLY = (
    f"(SELECT id, date, {nan_to_null(METRICS)}, stock FROM stocks_yearly_income)"
)
STAGED_QUARTERLY = (
    f"(SELECT id, date, {nan_to_null(METRICS)}, stock FROM stocks_quarterly_income)"
)
STAGED_QUOTES = f"""(
    SELECT id, date, market_cap, {nan_to_null(["pe_ratio"])}, dividend, stock FROM stocks_data_web
)"""

PRICES = f"prices AS (SELECT * FROM {STAGED_PRICES} {KEEP_FIRST_LOADED})"
YEARLY = f"yearly AS (SELECT * FROM {STAGED_YEARLY} WHERE {HAS_ANY_METRIC} {KEEP_FIRST_LOADED})"
QUARTERLY = f"quarterly AS (SELECT * FROM {STAGED_QUARTERLY} WHERE {HAS_ANY_METRIC} {KEEP_FIRST_LOADED})"
QUOTES = f"quotes AS (SELECT * FROM {STAGED_QUOTES} {KEEP_FIRST_LOADED})"

STATEMENTS = f"""{YEARLY}, {QUARTERLY},
statements AS (
    SELECT 'yearly' AS freq, * FROM yearly UNION ALL SELECT 'quarterly', * FROM quarterly
)
"""

CLOSES = f"""{PRICES},
closes AS (SELECT stock, date, close FROM prices WHERE {finite_positive("close")})
"""

RETURNS = f"""{CLOSES},
returns AS (
    SELECT *, lag(date) OVER w AS previous_date, close / lag(close) OVER w - 1 AS daily_return
    FROM closes WINDOW w AS (PARTITION BY stock ORDER BY date)
)
"""

MARKET_DAYS = """
days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM stocks_history GROUP BY date)
"""

MONTH_ENDS = """
month_ends AS (
    SELECT last_day(date) AS month, max(date) AS last_trading_day FROM stocks_history GROUP BY 1
)
"""

PRICED_STATEMENTS = f"""{PRICES}, {YEARLY}, {MONTH_ENDS},
priced AS (
    SELECT y.stock, y.date, p.high, p.low, (p.high + p.low) / 2 AS average_value, y.diluted_eps,
           (p.high + p.low) / 2 / nullif(y.diluted_eps, 0) AS pe_ratio, p.date AS formatted_date
    FROM yearly y
    JOIN month_ends m ON m.month = last_day(y.date)
    JOIN prices p ON p.stock = y.stock AND p.date = m.last_trading_day
),
meaningful AS (
    SELECT * FROM priced WHERE {finite_positive("average_value", "diluted_eps", "pe_ratio")}
)
"""

TRAILING_EPS = f"""{QUARTERLY},
trailing_eps AS (
    SELECT stock, date,
           CASE WHEN count(diluted_eps) OVER w = 4 AND date - min(date) OVER w BETWEEN 250 AND 300
                THEN round(sum(diluted_eps) OVER w, 4) END AS ttm_eps
    FROM quarterly WINDOW w AS (PARTITION BY stock ORDER BY date ROWS 3 PRECEDING)
)
"""

DATED_BARS = f"""
located AS (
    SELECT b.*, timezone(z.name, timezone('UTC', ts)) AS local_ts
    FROM price_bars b LEFT JOIN pg_timezone_names() z ON z.name = b.exchange_tz
),
bars AS (
    SELECT seq, stock, local_ts::DATE AS date, {nan_to_null(OHLCV)},
           dividends, stock_splits, fetched_at
    FROM located WHERE local_ts >= DATE '2014-01-01'
)
"""

LATEST_BARS = f"""{DATED_BARS},
latest_bars AS (
    SELECT * FROM bars
    QUALIFY row_number() OVER (PARTITION BY stock, date ORDER BY fetched_at DESC, seq DESC) = 1
)
"""

FIRST_BARS = f"""{DATED_BARS},
first_bars AS (
    SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY stock, date ORDER BY seq) = 1
)
"""

IN_WATCHLIST = (
    "stock IN (SELECT stock_symbol FROM watchlist WHERE stock_symbol IS NOT NULL)"
)

KEEP_LATEST_FACT = """
QUALIFY row_number() OVER (
    PARTITION BY stock, freq, period_end, metric ORDER BY fetched_at DESC, seq DESC
) = 1
"""

METRIC_COLUMNS = """
max(value) FILTER (metric = 'Gross Profit') AS gross_profit,
max(value) FILTER (metric = 'Total Revenue') AS total_revenue,
max(value) FILTER (metric = 'Diluted EPS') AS diluted_eps
"""

LANDED_STATEMENTS = f"""
cells AS (SELECT * REPLACE ({nan_to_null(["value"])}) FROM income_facts {KEEP_LATEST_FACT}),
landed_statements AS (
    SELECT stock, freq, period_end AS date, {METRIC_COLUMNS} FROM cells GROUP BY ALL
)
"""

PRICED_LANDED_STATEMENTS = f"""{FIRST_BARS}, {LANDED_STATEMENTS},
kept AS (SELECT * FROM first_bars WHERE {IN_WATCHLIST} AND length(stock) <= 10),
newly_priced AS (
    SELECT s.stock, s.date, high, low, (high + low) / 2 AS average_value, diluted_eps,
           (high + low) / 2 / nullif(diluted_eps, 0) AS pe_ratio, b.date AS formatted_date
    FROM landed_statements s
    JOIN kept b ON b.stock = s.stock AND last_day(b.date) = last_day(s.date)
    WHERE freq = 'yearly' AND {HAS_ANY_METRIC}
      AND b.date IN (SELECT max(date) FROM kept GROUP BY last_day(date))
)
"""

REPORT_TOTALS = f"""
WITH {PRICED_STATEMENTS}, {QUARTERLY}, {QUOTES},
reports(report, stock, date, figure) AS (
    SELECT 'pe_ratios_table', stock, formatted_date, pe_ratio FROM priced
    UNION ALL SELECT 'stocks_price_history_table', stock, date, close FROM prices
    UNION ALL SELECT 'stocks_current_pe_ratio_table', stock, date, pe_ratio FROM quotes
    UNION ALL SELECT 'stocks_yearly_income_table', stock, date, diluted_eps FROM yearly
    UNION ALL SELECT 'stocks_quarterly_income_table', stock, date, diluted_eps FROM quarterly
)
SELECT report, stock, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (isfinite(figure)) AS n_figures,
       coalesce(sum(abs(figure)) FILTER (isfinite(figure)), 0) AS figure_total
FROM reports GROUP BY ALL
"""
