"""Queries for per-stock price series and market-wide aggregates."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom import schemas
from tickerloom.analytics import (
    comovement,
    corporate_actions,
    market,
    series,
    sketches,
    trading_days,
)
from tickerloom.queries import shared_sql as sql
from tickerloom.sources.inputs import MarketData

_NUMBER = r"((?:\d+|\d{1,3}(?:,\d{3})+)(?:\.\d+)?)"
_SCALE = "CASE suffix WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 WHEN 'T' THEN 1e12 END"
_AMOUNT = (
    f"nullif(try_cast(replace(digits, ',', '') AS DOUBLE) * coalesce({_SCALE}, 1), 0)"
)


def month_end_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's last trading day and the number of stocks with no bar on that day."""
    return trading_days.month_end_calendar(
        MarketData(spark, data_dir).read(schemas.HISTORY)
    )


MONTH_END_CALENDAR_SQL = f"""
WITH {sql.MONTH_ENDS}
SELECT year(date)::INT AS year, month(date)::INT AS month, min(date) AS first_trading_day,
       last_trading_day, count(DISTINCT date) AS n_trading_days, count(DISTINCT stock) AS n_stocks,
       n_stocks - count(DISTINCT stock) FILTER (date = last_trading_day) AS n_absent
FROM stocks_history JOIN month_ends m ON m.month = last_day(date) GROUP BY 1, 2, last_trading_day
"""


def exchange_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List weekday closures per exchange, flagging month-end ones that cause a missing P/E."""
    return trading_days.exchange_holidays(MarketData(spark, data_dir).bars)


EXCHANGE_HOLIDAYS_SQL = f"""
WITH {sql.DATED_BARS},
open_days AS (
    SELECT DISTINCT exchange_tz, local_ts::DATE AS date FROM located WHERE year(local_ts) >= 2014
),
calendar AS (
    SELECT exchange_tz, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM open_days GROUP BY exchange_tz
)
SELECT *, date IN (SELECT max(date) FROM open_days GROUP BY last_day(date)) AS ends_month
FROM calendar ANTI JOIN open_days USING (exchange_tz, date) WHERE isodow(date) <= 5
"""


def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all stocks to one trading calendar and forward-fill the last valid close."""
    return trading_days.forward_filled_closes(MarketData(spark, data_dir).prices)


FORWARD_FILLED_CLOSES_SQL = f"""
WITH {sql.CLOSES}, {sql.MARKET_DAYS},
lives AS (SELECT stock, min(date) AS listed, max(date) AS ended FROM closes GROUP BY stock),
grid AS (SELECT stock, date, n FROM lives JOIN days ON date BETWEEN listed AND ended)
SELECT g.stock, g.date, close, c.date AS source_date, (g.n - c.n)::INT AS days_stale
FROM grid g
ASOF JOIN (SELECT * FROM closes JOIN days USING (date)) c ON c.stock = g.stock AND c.date <= g.date
"""


def period_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each stock's prices to weekly, monthly, quarterly and yearly bars."""
    return series.resample_bars(MarketData(spark, data_dir).prices)


PERIOD_PRICE_BARS_SQL = f"""
WITH {sql.PRICES}
SELECT stock, period, date_trunc(period, date)::DATE AS period_start, arg_min(open, date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       coalesce(sum(volume) FILTER (isfinite(volume) AND volume >= 0), 0) AS volume,
       count(*) AS n_days
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS period FROM prices)
WHERE {sql.finite_positive(*schemas.OHLC)} GROUP BY ALL
"""


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, moving averages and rolling volatility for each stock."""
    return series.rolling_price_stats(MarketData(spark, data_dir).prices)


ROLLING_PRICE_STATS_SQL = f"""
WITH {sql.RETURNS}
SELECT stock, date, close, daily_return,
       if(row_number() OVER w >= 50, avg(close) OVER (w ROWS 49 PRECEDING), NULL) AS sma_50,
       if(row_number() OVER w >= 200, avg(close) OVER (w ROWS 199 PRECEDING), NULL) AS sma_200,
       if(row_number() OVER w > 20, stddev_samp(daily_return) OVER (w ROWS 19 PRECEDING), NULL)
           * sqrt(252) AS volatility_20
FROM returns WINDOW w AS (PARTITION BY stock ORDER BY date)
"""


def exponential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD signal over each stock's full history."""
    return series.exponential_trend(MarketData(spark, data_dir).prices)


def year_highs_and_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a stock closed at a new 52-week high or low."""
    return series.year_highs_and_lows(MarketData(spark, data_dir).prices)


YEAR_HIGHS_AND_LOWS_SQL = f"""
WITH {sql.CLOSES},
looked_back AS (
    SELECT *, date - min(date) OVER (PARTITION BY stock) AS age,
           max({{'level': close, 'day': date}}) OVER w AS top,
           max({{'level': -close, 'day': date}}) OVER w AS bottom
    FROM closes
    WINDOW w AS (
        PARTITION BY stock ORDER BY date
        RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT stock, date, 'high' AS kind, close, top.level AS previous_extreme, top.day AS previous_date
FROM looked_back WHERE age >= 364 AND close > top.level
UNION ALL
SELECT stock, date, 'low', close, -bottom.level, bottom.day
FROM looked_back WHERE age >= 364 AND close < -bottom.level
"""


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown with its peak, trough and recovery dates."""
    return series.max_drawdowns(MarketData(spark, data_dir).prices)


MAX_DRAWDOWNS_SQL = f"""
WITH {sql.CLOSES},
troughs AS (
    SELECT stock, date AS trough, peak, 1 - close / peak AS depth
    FROM (SELECT *, max(close) OVER (PARTITION BY stock ORDER BY date) AS peak FROM closes)
    QUALIFY row_number() OVER (PARTITION BY stock ORDER BY depth DESC, date) = 1
)
SELECT stock, depth AS max_drawdown,
       max(date) FILTER (depth > 0 AND date <= trough AND close = peak) AS peak_date,
       max(trough) FILTER (depth > 0) AS trough_date,
       min(date) FILTER (depth > 0 AND date > trough AND close >= peak) AS recovery_date
FROM troughs JOIN closes USING (stock) GROUP BY stock, depth
"""


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's month-end trailing dividend yield from provider dividend data."""
    return corporate_actions.trailing_dividend_yield(MarketData(spark, data_dir).bars)


TRAILING_DIVIDEND_YIELD_SQL = f"""
WITH {sql.LATEST_BARS},
ends AS (
    SELECT stock, max(date) AS date, arg_max(close, date) AS close
    FROM latest_bars WHERE {sql.finite_positive("close")} GROUP BY stock, last_day(date)
),
payouts AS (SELECT stock, date, dividends FROM latest_bars WHERE {sql.finite_positive("dividends")})
SELECT e.stock, e.date, close, count(dividends) AS n_payouts,
       coalesce(sum(dividends), 0) AS trailing_dividends,
       trailing_dividends / close AS dividend_yield
FROM ends e LEFT JOIN payouts p ON p.stock = e.stock AND e.date - p.date BETWEEN 0 AND 364
GROUP BY e.stock, e.date, close
"""


def total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily base-100 index, with and without dividend reinvestment."""
    return corporate_actions.total_return_index(MarketData(spark, data_dir).bars)


TOTAL_RETURN_INDEX_SQL = f"""
WITH {sql.LATEST_BARS},
closes AS (
    SELECT stock, date, close, first(date) OVER w AS first_date, first(close) OVER w AS first_close
    FROM latest_bars WHERE {sql.finite_positive("close")}
    WINDOW w AS (PARTITION BY stock ORDER BY date)
),
purchases AS (
    SELECT b.stock, b.date, 1 + dividends / c.close AS growth
    FROM latest_bars b ASOF JOIN closes c ON c.stock = b.stock AND c.date <= b.date
    WHERE {sql.finite_positive("dividends")} AND b.date > first_date
)
SELECT c.stock, c.date, 100 * (close / first_close) AS price_index,
       price_index * coalesce(product(growth), 1) AS total_index
FROM closes c LEFT JOIN purchases p ON p.stock = c.stock AND p.date <= c.date
GROUP BY c.stock, c.date, close, first_close
"""


def monthly_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's traded value, zero-volume days and price impact per month."""
    return series.monthly_liquidity(MarketData(spark, data_dir).prices)


MONTHLY_LIQUIDITY_SQL = f"""
WITH {sql.PRICES},
days AS (
    SELECT *, abs(close / lag(close) OVER (PARTITION BY stock ORDER BY date) - 1) AS move
    FROM prices WHERE {sql.finite_positive("close")} AND isfinite(volume) AND volume >= 0
)
SELECT stock, date_trunc('month', date)::DATE AS month_start, count(*) AS n_days,
       count(*) FILTER (volume = 0) AS n_idle_days, sum(close * volume) AS traded_value,
       avg(1e6 * move / nullif(close * volume, 0)) AS price_impact
FROM days GROUP BY ALL
"""


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading day."""
    return market.top_daily_movers(MarketData(spark, data_dir).prices)


TOP_DAILY_MOVERS_SQL = f"""
WITH {sql.RETURNS}
SELECT date, if(daily_return > 0, 'gain', 'loss') AS side,
       (row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return) DESC, stock))::INT
           AS place,
       stock, close, daily_return
FROM returns WHERE daily_return <> 0 AND date - previous_date <= 7 QUALIFY place <= 10
"""


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily equal-weight index of all stocks, with market breadth."""
    return market.equal_weight_index(MarketData(spark, data_dir).prices)


EQUAL_WEIGHT_INDEX_SQL = f"""
WITH {sql.RETURNS}
SELECT date, count(*) AS n_stocks, count(*) FILTER (daily_return > 0) AS n_up,
       count(*) FILTER (daily_return < 0) AS n_down, avg(daily_return) AS index_return,
       100 * product(1 + avg(daily_return)) OVER (ORDER BY date) AS index_level
FROM returns WHERE abs(daily_return) <= 0.5 GROUP BY date
"""


def stock_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's yearly beta, alpha and correlation against the equal-weight market."""
    return market.stock_betas(MarketData(spark, data_dir).prices)


STOCK_BETAS_SQL = f"""
WITH {sql.RETURNS},
paired AS (
    SELECT stock, date, daily_return AS own, avg(daily_return) OVER (PARTITION BY date) AS market
    FROM returns WHERE abs(daily_return) <= 0.5
)
SELECT stock, year(date)::INT AS year, count(*) AS n_days,
       CASE WHEN min(market) = max(market) THEN NULL WHEN min(own) = max(own) THEN 0
            ELSE regr_slope(own, market) END AS beta,
       avg(own) - beta * avg(market) AS alpha,
       if(min(market) < max(market) AND min(own) < max(own), corr(own, market), NULL) AS correlation
FROM paired GROUP BY stock, year HAVING count(*) >= 60
"""


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail quantiles of all stocks' daily returns per quarter."""
    return sketches.approx_return_tails(MarketData(spark, data_dir).prices)


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated stock pairs, such as two share classes of one company."""
    return comovement.approx_correlated_pairs(MarketData(spark, data_dir).prices)


def parse_quote_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scraped market cap and dividend strings into numeric values."""
    return market.parse_quote_numbers(MarketData(spark, data_dir).quotes)


PARSE_QUOTE_NUMBERS_SQL = f"""
WITH {sql.QUOTES},
parts AS (
    SELECT stock, date, trim(replace(dividend, chr(160), ' '), ' ') AS dividend,
           unnest(regexp_extract(
               translate(trim(replace(market_cap, chr(160), ' '), ' '), 'kmbt', 'KMBT'),
               '^{_NUMBER}([KMBT]?)(?: ([A-Za-z]{{3}}))?$', ['digits', 'suffix', 'letters']
           ))
    FROM quotes
)
SELECT stock, date, {_AMOUNT} AS market_cap_value,
       if(market_cap_value IS NULL, NULL, nullif(upper(letters), '')) AS currency,
       if(dividend = '0', 0,
          try_cast(replace(regexp_extract(dividend, '^{_NUMBER}%$', 1), ',', '') AS DOUBLE) / 100)
           AS dividend_yield
FROM parts
"""


def market_pe_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cap-weighted P/E for the whole market and each size band."""
    return market.market_pe_by_size(MarketData(spark, data_dir).quotes)


MARKET_PE_BY_SIZE_SQL = f"""
WITH {sql.QUOTES},
parts AS (
    SELECT *, unnest(regexp_extract(market_cap, '^{_NUMBER}([KMBT]?) USD$', ['digits', 'suffix']))
    FROM quotes
),
caps AS (
    SELECT date, {_AMOUNT} AS cap, if({sql.finite_positive("pe_ratio")}, pe_ratio, NULL) AS pe,
           unnest([CASE WHEN cap < 2e9 THEN 'small' WHEN cap < 1e10 THEN 'mid' ELSE 'large' END,
                   'all']) AS size_band
    FROM parts
)
SELECT date, size_band, count(*) AS n_stocks, sum(cap) AS total_cap, count(pe) AS n_with_pe,
       sum(cap) FILTER (pe IS NOT NULL) / sum(cap / pe) AS weighted_pe, median(pe) AS median_pe
FROM caps WHERE cap > 0 GROUP BY date, size_band
"""


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market-cap index weights, capped at ten times the equal weight."""
    return market.capped_index_weights(MarketData(spark, data_dir).quotes)
