"""Queries for income statements and the P/E ratios derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.analytics import cross_checks, fundamentals, multiples, sketches
from tickerloom.operators import valuation
from tickerloom.queries import shared_sql as sql
from tickerloom.sources.inputs import MarketData

_FIGURES = f"""{sql.STATEMENTS},
figures AS (
    UNPIVOT statements ON gross_profit, total_revenue, diluted_eps INTO NAME metric VALUE value
),
years AS (SELECT * FROM figures WHERE freq = 'yearly'),
quarters AS (SELECT * FROM figures WHERE freq = 'quarterly')
"""


def trailing_year_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-twelve-month (TTM) gross profit, revenue and EPS for each quarter."""
    return fundamentals.compute_ttm_income(MarketData(spark, data_dir).quarterly)


TRAILING_YEAR_INCOME_SQL = f"""
WITH {sql.QUARTERLY}
SELECT stock, date, min(date) OVER w AS first_date,
       if(count(gross_profit) OVER w = 4, round(sum(gross_profit) OVER w, 4), NULL)
           AS ttm_gross_profit,
       if(count(total_revenue) OVER w = 4, round(sum(total_revenue) OVER w, 4), NULL)
           AS ttm_revenue,
       if(count(diluted_eps) OVER w = 4, round(sum(diluted_eps) OVER w, 4), NULL) AS ttm_eps
FROM quarterly WINDOW w AS (PARTITION BY stock ORDER BY date ROWS 3 PRECEDING)
QUALIFY count(*) OVER w = 4 AND date - first_date BETWEEN 250 AND 300
"""


def margins_and_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin and year-over-year growth for yearly and quarterly statements."""
    data = MarketData(spark, data_dir)
    return fundamentals.margins_and_growth(data.yearly, data.quarterly)


MARGINS_AND_GROWTH_SQL = f"""
WITH {sql.STATEMENTS}
SELECT s.stock, s.freq, s.date,
       if(s.total_revenue > 0, s.gross_profit / s.total_revenue, NULL) AS gross_margin,
       p.date AS prior_date,
       if(p.total_revenue > 0, s.total_revenue / p.total_revenue - 1, NULL) AS revenue_growth,
       if(p.diluted_eps > 0, s.diluted_eps / p.diluted_eps - 1, NULL) AS eps_growth
FROM statements s
LEFT JOIN statements p
       ON p.stock = s.stock AND p.freq = s.freq AND s.date - p.date BETWEEN 350 AND 380
QUALIFY row_number() OVER (PARTITION BY s.stock, s.freq, s.date ORDER BY p.date DESC) = 1
"""


def reconcile_quarters_to_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of each fiscal year's four quarters with its yearly statement."""
    data = MarketData(spark, data_dir)
    return fundamentals.reconcile_quarters_to_years(data.yearly, data.quarterly)


RECONCILE_QUARTERS_TO_YEARS_SQL = f"""
WITH {_FIGURES}
SELECT y.stock, y.date, y.metric, y.value AS yearly_value, count(q.value) AS n_quarters,
       if(n_quarters = 4, round(sum(q.value), 4), NULL) AS quarters_sum,
       if(n_quarters = 4, round(y.value - sum(q.value), 4), NULL) AS difference,
       CASE WHEN n_quarters <> 4 THEN 'incomplete'
            WHEN abs(difference) <= greatest(0.025, 0.005 * abs(y.value)) THEN 'match'
            ELSE 'mismatch' END AS status
FROM years y
LEFT JOIN quarters q
       ON q.stock = y.stock AND q.metric = y.metric AND y.date - q.date BETWEEN 0 AND 330
GROUP BY y.stock, y.date, y.metric, y.value
"""


def derive_missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing quarterly metrics from the yearly total and the other three quarters."""
    data = MarketData(spark, data_dir)
    return fundamentals.derive_missing_quarters(data.yearly, data.quarterly)


DERIVE_MISSING_QUARTERS_SQL = f"""
WITH {_FIGURES},
slots AS (
    SELECT y.stock, y.date, y.metric, y.value, last_day(y.date - to_months(back)) AS quarter_end,
           arg_max(q.value, q.date) AS reported
    FROM (SELECT *, unnest([0, 3, 6, 9]) AS back FROM years) y
    LEFT JOIN quarters q ON q.stock = y.stock AND q.metric = y.metric
                        AND date_diff('month', q.date, y.date) = back
    GROUP BY ALL
)
SELECT stock, date AS year_date, metric, max(quarter_end) FILTER (reported IS NULL) AS quarter_end,
       round(any_value(value) - sum(reported), 4) AS value
FROM slots GROUP BY stock, date, metric HAVING count(reported) = 3
"""


def statement_identity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw statement's gross profit and EPS against its other line items."""
    return fundamentals.check_accounting_identities(MarketData(spark, data_dir).facts)


STATEMENT_IDENTITY_CHECKS_SQL = f"""
WITH lines AS (
    SELECT stock, freq, period_end AS date, {sql.METRIC_COLUMNS},
           max(value) FILTER (metric = 'Cost Of Revenue') AS cost,
           max(value) FILTER (metric = 'Net Income') AS income,
           max(value) FILTER (metric = 'Diluted Average Shares') AS shares
    FROM (SELECT * FROM income_facts {sql.KEEP_LATEST_FACT}) WHERE isfinite(value) GROUP BY ALL
),
figures(stock, freq, date, figure, reported, expected) AS (
    SELECT stock, freq, date, 'gross_profit', gross_profit, total_revenue - cost FROM lines
    UNION ALL
    SELECT stock, freq, date, 'diluted_eps', diluted_eps, income / shares
    FROM lines WHERE shares > 0
)
SELECT *, CASE WHEN reported IS NULL THEN 'missing'
               WHEN abs(reported - expected) <= greatest(0.025, 0.005 * abs(expected)) THEN 'match'
               ELSE 'mismatch' END AS status
FROM figures WHERE expected IS NOT NULL
"""


def pe_ratios_own_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical P/E at each stock's own month end, so holidays do not drop rows."""
    data = MarketData(spark, data_dir)
    priced_df = valuation.price_statements(data.prices, data.yearly, per_stock=True)
    return priced_df.select("stock", "statement_date", *valuation.PE_COLUMNS)


PE_RATIOS_OWN_MONTH_END_SQL = f"""
WITH {sql.PRICES}, {sql.YEARLY}
SELECT y.stock, y.date AS statement_date, high, low, (high + low) / 2 AS average_value, diluted_eps,
       average_value / nullif(diluted_eps, 0) AS pe_ratio, p.date AS formatted_date
FROM yearly y JOIN prices p ON p.stock = y.stock AND last_day(p.date) = last_day(y.date)
QUALIFY row_number() OVER (PARTITION BY y.stock, y.date ORDER BY p.date DESC) = 1
"""


def unpriced_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List yearly statements with no value in the historical P/E report, with the reason."""
    data = MarketData(spark, data_dir)
    return cross_checks.find_unpriced_statements(data.prices, data.yearly)


UNPRICED_STATEMENTS_SQL = f"""
WITH {sql.PRICES}, {sql.YEARLY}, {sql.MONTH_ENDS},
explained AS (
    SELECT y.stock, y.date, last_trading_day,
           CASE WHEN y.stock NOT IN (SELECT stock FROM prices) THEN 'no_prices'
                WHEN last_trading_day IS NULL THEN 'month_not_traded'
                WHEN NOT EXISTS (
                    SELECT 1 FROM prices b WHERE b.stock = y.stock AND last_day(b.date) = m.month
                ) THEN 'no_bar_in_month'
                WHEN p.id IS NULL THEN 'no_bar_on_last_day'
                WHEN high IS NULL OR low IS NULL THEN 'null_price'
                WHEN diluted_eps IS NULL THEN 'null_eps'
                WHEN diluted_eps = 0 THEN 'zero_eps' END AS reason
    FROM yearly y
    LEFT JOIN month_ends m ON m.month = last_day(y.date)
    LEFT JOIN prices p ON p.stock = y.stock AND p.date = last_trading_day
)
SELECT * FROM explained WHERE reason IS NOT NULL
"""


def daily_trailing_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing P/E for each trading day from the latest four quarters' EPS."""
    data = MarketData(spark, data_dir)
    return multiples.daily_trailing_pe(data.prices, data.quarterly)


DAILY_TRAILING_PE_SQL = f"""
WITH {sql.PRICES}, {sql.TRAILING_EPS}
SELECT p.stock, p.date, (high + low) / 2 AS average_value, q.date AS quarter_date, ttm_eps,
       average_value / nullif(ttm_eps, 0) AS pe_ratio
FROM prices p LEFT JOIN trailing_eps q ON q.stock = p.stock AND p.date - q.date BETWEEN 0 AND 180
QUALIFY row_number() OVER (PARTITION BY p.stock, p.date ORDER BY q.date DESC) = 1
"""


def scraped_vs_computed_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scraped P/E with one computed from provider prices and quarterly EPS."""
    data = MarketData(spark, data_dir)
    return cross_checks.scraped_vs_computed_pe(data.quotes, data.prices, data.quarterly)


SCRAPED_VS_COMPUTED_PE_SQL = f"""
WITH {sql.QUOTES}, {sql.PRICES}, {sql.TRAILING_EPS},
looked_up AS (
    SELECT stock, date, if(pe_ratio > 0, pe_ratio, NULL) AS scraped_pe,
           (SELECT arg_max(close, p.date) FROM prices p
            WHERE p.stock = s.stock AND close > 0 AND s.date - p.date BETWEEN 0 AND 7) AS close,
           (SELECT last(ttm_eps ORDER BY q.date) FROM trailing_eps q
            WHERE q.stock = s.stock AND s.date - q.date BETWEEN 0 AND 180) AS ttm_eps
    FROM quotes s
)
SELECT stock, date, scraped_pe, if(ttm_eps > 0, close / ttm_eps, NULL) AS computed_pe,
       scraped_pe / nullif(computed_pe, 0) AS ratio, ratio BETWEEN 0.95 AND 1.05 AS agrees
FROM looked_up
"""


def current_vs_historical_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's current P/E with its historical P/E ratios."""
    data = MarketData(spark, data_dir)
    return multiples.current_vs_historical_pe(data.quotes, data.prices, data.yearly)


CURRENT_VS_HISTORICAL_PE_SQL = f"""
WITH {sql.PRICED_STATEMENTS}, {sql.QUOTES},
latest AS (SELECT stock, last(pe_ratio ORDER BY date) AS current_pe FROM quotes GROUP BY stock)
SELECT stock, current_pe, count(*) AS n_ratios, min(pe_ratio) AS min_pe,
       median(pe_ratio) AS median_pe, max(pe_ratio) AS max_pe, current_pe / median_pe AS relative_pe
FROM latest JOIN meaningful USING (stock) WHERE current_pe > 0 GROUP BY stock, current_pe
"""


def value_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's 20 lowest-P/E stocks with positive EPS and growing revenue."""
    data = MarketData(spark, data_dir)
    return multiples.value_screen(data.prices, data.yearly)


VALUE_SCREEN_SQL = f"""
WITH {sql.PRICED_STATEMENTS},
latest AS (
    SELECT *, year(date)::INT AS year FROM yearly
    QUALIFY row_number() OVER (PARTITION BY stock, year ORDER BY date DESC) = 1
)
SELECT s.year, (row_number() OVER (PARTITION BY s.year ORDER BY pe_ratio, s.stock))::INT AS place,
       s.stock, pe_ratio, s.total_revenue / b.total_revenue - 1 AS revenue_growth
FROM latest s
JOIN latest b ON b.stock = s.stock AND b.year = s.year - 1
JOIN priced p ON p.stock = s.stock AND p.date = s.date
WHERE {sql.finite_positive("average_value", "p.diluted_eps")}
  AND b.total_revenue > 0 AND s.total_revenue > b.total_revenue
QUALIFY place <= 20
"""


def pe_quintile_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-year forward returns by year and historical P/E quintile."""
    data = MarketData(spark, data_dir)
    return multiples.pe_quintile_forward_returns(data.prices, data.yearly)


PE_QUINTILE_FORWARD_RETURNS_SQL = f"""
WITH {sql.PRICES}, {sql.YEARLY}, {sql.MONTH_ENDS},
month_prices AS (
    SELECT stock, month, (high + low) / 2 AS price
    FROM prices JOIN month_ends ON date = last_trading_day WHERE {sql.finite_positive("price")}
),
cases AS (
    SELECT year(y.date)::INT AS year, p.price / diluted_eps AS pe, f.price / p.price - 1 AS gain,
           5 * (row_number() OVER (PARTITION BY year ORDER BY pe, y.stock, y.date) - 1)
               // count(*) OVER (PARTITION BY year) + 1 AS quintile
    FROM yearly y
    JOIN month_prices p ON p.stock = y.stock AND p.month = last_day(y.date)
    LEFT JOIN month_prices f ON f.stock = y.stock AND f.month = last_day(y.date + INTERVAL 1 YEAR)
    WHERE {sql.finite_positive("diluted_eps")}
)
SELECT year, quintile::INT AS quintile, count(*) AS n_statements, median(pe) AS median_pe,
       count(gain) AS n_returns, avg(gain) AS mean_return, median(gain) AS median_return
FROM cases GROUP BY ALL
"""


def price_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each fiscal year's price change into EPS growth and P/E change factors."""
    data = MarketData(spark, data_dir)
    return multiples.price_change_attribution(data.prices, data.yearly)


PRICE_CHANGE_ATTRIBUTION_SQL = f"""
WITH {sql.PRICED_STATEMENTS}
SELECT s.stock, s.date, p.date AS prior_date, s.average_value / p.average_value AS price_factor,
       s.diluted_eps / p.diluted_eps AS eps_factor, s.pe_ratio / p.pe_ratio AS pe_factor
FROM meaningful s JOIN meaningful p ON p.stock = s.stock AND s.date - p.date BETWEEN 350 AND 380
QUALIFY row_number() OVER (PARTITION BY s.stock, s.date ORDER BY p.date DESC) = 1
"""


def clipped_market_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean P/E, clipping outliers caused by near-zero earnings."""
    data = MarketData(spark, data_dir)
    return multiples.clipped_market_pe(data.prices, data.yearly)


def approx_pe_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentile bands of daily P/E across the market."""
    data = MarketData(spark, data_dir)
    return sketches.approx_pe_bands(data.prices, data.yearly)


def implied_eps_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual EPS growth implied by each scraped P/E."""
    return multiples.implied_eps_growth(MarketData(spark, data_dir).quotes)
