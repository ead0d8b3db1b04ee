"""Test income statement and P/E ratio analytics against hand-calculated results."""

import datetime as dt

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    cleaned,
    parse_date,
    frame,
    parse_timestamp,
    collect_rows,
)
from tickerloom import schemas
from tickerloom.analytics import cross_checks, fundamentals, multiples

PERIOD_END = parse_date("2016-12-31")


def days_before_period_end(days: int) -> str:
    return str(PERIOD_END - dt.timedelta(days))


def statements(spark, rows):
    """Build an income statement DataFrame from (stock, date, gross profit, revenue, EPS) rows."""
    return cleaned(spark, schemas.YEARLY_INCOME, rows)


def prices(spark, rows):
    """Build a price history DataFrame from (stock, date, midpoint) rows."""
    bars = [
        (stock, date, mid, mid + 1, mid - 1, mid, 100.0) for stock, date, mid in rows
    ]
    return cleaned(spark, schemas.HISTORY, bars)


def quotes(spark, rows):
    return cleaned(
        spark, schemas.QUOTES, [(stock, date, "0", pe, "0") for stock, date, pe in rows]
    )


def cells(spark, rows):
    """Build an income facts DataFrame from (seq, stock, metric, value, fetch hour) rows."""
    fact_rows = [
        (seq, stock, "yearly", PERIOD_END, *fact, timestamp_at_hour(hour))
        for seq, stock, *fact, hour in rows
    ]
    return frame(spark, fact_rows, schemas.INCOME_FACTS)


def timestamp_at_hour(hour: int) -> dt.datetime:
    return parse_timestamp("2017-03-01") + dt.timedelta(hours=hour)


def make_four_quarters(
    stock: str, span_days: int = 275, eps: float | None = 0.5
) -> list[tuple]:
    return [
        (stock, days_before_period_end(days), 1.0, 10.0, eps)
        for days in (span_days, 180, 90, 0)
    ]


def test_ttm_requires_four_quarters_spanning_250_to_300_days(spark):
    rows = [
        row
        for span in (249, 250, 300, 301)
        for row in make_four_quarters(f"S{span}", span)
    ]
    rows += [
        ("GAP", days_before_period_end(90), None, 10.0, 0.5),
        *make_four_quarters("GAP"),
    ]
    assert_same_rows(
        fundamentals.compute_ttm_income(statements(spark, rows)),
        [
            ("S250", PERIOD_END, parse_date(days_before_period_end(250)), 4, 40, 2),
            ("S300", PERIOD_END, parse_date(days_before_period_end(300)), 4, 40, 2),
            ("GAP", PERIOD_END, parse_date(days_before_period_end(275)), None, 40, 2),
        ],
    )


def test_yoy_growth_uses_350_to_380_day_lookback_within_same_frequency(spark):
    gaps = (349, 350, 380, 381)
    yearly_rows = [
        (f"S{gap}", days_before_period_end(0), 30.0, 120.0, 3.0) for gap in gaps
    ]
    yearly_rows += [
        (
            f"S{gap}",
            days_before_period_end(gap),
            1.0,
            100.0,
            2.0 if gap == 350 else -2.0,
        )
        for gap in gaps
    ]
    quarterly_df = statements(
        spark, [("S350", days_before_period_end(0), 5.0, 0.0, 1.0)]
    )
    result_df = fundamentals.margins_and_growth(
        statements(spark, yearly_rows), quarterly_df
    )
    assert_same_rows(
        result_df.filter(result_df.date == PERIOD_END).drop("date"),
        [
            ("S349", "yearly", 0.25, None, None, None),
            ("S350", "yearly", 0.25, parse_date(days_before_period_end(350)), 0.2, 0.5),
            (
                "S380",
                "yearly",
                0.25,
                parse_date(days_before_period_end(380)),
                0.2,
                None,
            ),
            ("S381", "yearly", 0.25, None, None, None),
            ("S350", "quarterly", None, None, None, None),
        ],
    )


def test_quarters_reconcile_within_the_larger_tolerance_and_330_days(spark):
    yearly_df = statements(
        spark,
        [
            ("A", days_before_period_end(0), 4.03, 40.2, 2.025),
            ("B", days_before_period_end(0), None, None, 2.0),
        ],
    )
    quarterly_df = statements(
        spark, make_four_quarters("A", 330) + make_four_quarters("B", 331)
    )
    assert_same_rows(
        fundamentals.reconcile_quarters_to_years(yearly_df, quarterly_df).drop("date"),
        [
            ("A", "gross_profit", 4.03, 4, 4, 0.03, "mismatch"),
            ("A", "total_revenue", 40.2, 4, 40, 0.2, "match"),
            ("A", "diluted_eps", 2.025, 4, 2, 0.025, "match"),
            ("B", "diluted_eps", 2, 3, None, None, "incomplete"),
        ],
    )


def test_derives_quarter_only_when_exactly_one_is_missing(spark):
    quarterly_rows = [
        ("A", "2016-03-01", 1.0, 99.0, 1.0),
        ("A", "2016-03-26", 1.0, 10.0, 1.0),
        ("A", "2016-06-25", None, None, 1.0),
        ("A", "2016-09-24", None, 20.0, 1.0),
        ("A", "2016-12-31", 1.0, 30.0, 1.0),
    ]
    yearly_df = statements(spark, [("A", days_before_period_end(0), 9.0, 55.0, 9.0)])
    derived_df = fundamentals.derive_missing_quarters(
        yearly_df, statements(spark, quarterly_rows)
    )
    assert collect_rows(derived_df) == [
        ("A", PERIOD_END, "total_revenue", parse_date("2016-06-30"), -5)
    ]


def test_reverted_value_creates_new_version_in_fetch_order(spark):
    fetches = [
        (5, 1.0, 1),
        (5, 1.0, 1),
        (4, 1.0, 2),
        (3, NAN, 3),
        (1, 2.0, 4),
        (2, 1.0, 4),
    ]
    facts_df = cells(
        spark, [(seq, "A", "Diluted EPS", value, hour) for seq, value, hour in fetches]
    )
    assert_same_rows(
        fundamentals.build_statement_versions(facts_df).drop(
            "stock", "freq", "period_end", "metric"
        ),
        [
            (1, 1, timestamp_at_hour(1), timestamp_at_hour(4), 2),
            (2, 2, timestamp_at_hour(4), timestamp_at_hour(4), 1),
            (3, 1, timestamp_at_hour(4), None, 1),
        ],
    )


def test_aligns_metrics_by_exact_name_using_latest_fetch(spark):
    rows = [(1, "A", "EPS", 1.0, 1), (2, "B", "EPS", 2.0, 1), (3, "B", "EPS", NAN, 2)]
    aligned_df = fundamentals.align_statements(
        cells(spark, [*rows, (4, "C", "eps", None, 1)])
    )
    assert_same_rows(
        fundamentals.metric_coverage(aligned_df),
        [
            ("yearly", "EPS", 1, 2, 1, PERIOD_END, PERIOD_END),
            ("yearly", "eps", 0, 3, 0, None, None),
        ],
    )


def test_checks_accounting_identities_only_when_inputs_are_valid(spark):
    line_items = {
        "A": {
            "Total Revenue": 3000.0,
            "Cost Of Revenue": 1000.0,
            "Gross Profit": 2010.0,
        },
        "B": {"Net Income": -10.0, "Diluted Average Shares": 5.0, "Diluted EPS": -2.03},
        "C": {"Net Income": 0.0, "Diluted Average Shares": 5.0, "Diluted EPS": INF},
        "D": {"Net Income": 1.0, "Diluted Average Shares": 0.0, "Total Revenue": 1.0},
    }
    rows = [
        (stock, *item)
        for stock, metrics in line_items.items()
        for item in metrics.items()
    ]
    facts_df = cells(spark, [(seq, *row, 1) for seq, row in enumerate(rows)])
    assert_same_rows(
        fundamentals.check_accounting_identities(facts_df).drop("freq", "date"),
        [
            ("A", "gross_profit", 2010, 2000, "match"),
            ("B", "diluted_eps", -2.03, -2, "mismatch"),
            ("C", "diluted_eps", None, 0, "missing"),
        ],
    )


def test_trailing_pe_uses_earnings_up_to_180_days_old_without_lookahead(spark):
    bars = [
        ("A", days_before_period_end(-days), 30.0) for days in (-1, 0, 180, 181)
    ] + [("ZERO", days_before_period_end(0), 30.0)]
    quarterly_df = statements(
        spark, make_four_quarters("A") + make_four_quarters("ZERO", eps=0.0)
    )
    assert_same_rows(
        multiples.daily_trailing_pe(prices(spark, bars), quarterly_df).drop(
            "average_value"
        ),
        [
            (
                "A",
                parse_date(days_before_period_end(1)),
                parse_date(days_before_period_end(90)),
                None,
                None,
            ),
            ("A", PERIOD_END, PERIOD_END, 2, 15),
            ("A", parse_date(days_before_period_end(-180)), PERIOD_END, 2, 15),
            ("A", parse_date(days_before_period_end(-181)), None, None, None),
            ("ZERO", PERIOD_END, PERIOD_END, 0, None),
        ],
    )


def test_scraped_pe_check_uses_five_percent_tolerance_and_seven_day_lookback(spark):
    pe_by_offset = {0: 21.0, 1: 18.0, 2: 0.0, 7: 19.0, 8: 20.0}
    result_df = cross_checks.scraped_vs_computed_pe(
        quotes(
            spark,
            [
                ("A", days_before_period_end(-days), pe)
                for days, pe in pe_by_offset.items()
            ],
        ),
        prices(
            spark,
            [
                ("A", days_before_period_end(0), 40.0),
                ("A", days_before_period_end(-1), 0.0),
            ],
        ),
        statements(spark, make_four_quarters("A")),
    )
    assert collect_rows(result_df.orderBy("date").drop("stock", "date")) == [
        (21, 20, 1.05, True),
        (18, 20, 0.9, False),
        (None, 20, None, None),
        (19, 20, 0.95, True),
        (20, None, None, None),
    ]


def test_compares_latest_pe_with_profitable_years_only(spark):
    eps_by_date = {"2014-12-31": 6.0, "2015-12-31": -1.0, "2016-12-31": 2.0}
    eps_rows = [
        (stock, date, eps) for stock in "AB" for date, eps in eps_by_date.items()
    ]
    result_df = multiples.current_vs_historical_pe(
        quotes(
            spark,
            [
                ("A", days_before_period_end(0), 50.0),
                ("B", days_before_period_end(1), 50.0),
                ("B", days_before_period_end(0), None),
            ],
        ),
        prices(spark, [(stock, date, 60.0) for stock, date, _ in eps_rows]),
        statements(
            spark, [(stock, date, None, None, eps) for stock, date, eps in eps_rows]
        ),
    )
    assert collect_rows(result_df) == [("A", 50, 2, 10, 20, 30, 2.5)]


def test_value_screen_requires_positive_eps_and_yoy_revenue_growth(spark):
    latest_metrics = {
        "a": (150, 2),
        "B": (110, 2),
        "DEAR": (150, 1),
        "FLAT": (100, 9),
        "LOSS": (150, -9),
    }
    yearly_rows = [(stock, "2015-12-31", None, 100.0, None) for stock in latest_metrics]
    yearly_rows += [("GAP", "2014-12-31", None, 100.0, None)]
    latest_metrics["GAP"] = (150, 9)
    yearly_rows += [
        (stock, days_before_period_end(0), None, *metrics)
        for stock, metrics in latest_metrics.items()
    ]
    prices_df = prices(
        spark, [(stock, days_before_period_end(1), 20.0) for stock in latest_metrics]
    )
    assert_same_rows(
        multiples.value_screen(prices_df, statements(spark, yearly_rows), places=2),
        [(2016, 1, "B", 10, 0.1), (2016, 2, "a", 10, 0.5)],
    )


def test_quintiles_split_by_rank_and_forward_returns_require_next_year_price(spark):
    next_year_midpoints = [15.0, 10.0, 33.0, None, 50.0, 30.0]
    bars = [(f"S{n}", "2015-12-31", 10.0 * (n + 1)) for n in range(6)]
    bars += [
        (f"S{n}", "2016-12-30", mid) for n, mid in enumerate(next_year_midpoints) if mid
    ]
    yearly_df = statements(
        spark, [(f"S{n}", "2015-12-31", None, None, 1.0) for n in range(6)]
    )
    assert_same_rows(
        multiples.pe_quintile_forward_returns(prices(spark, bars), yearly_df).drop(
            "year"
        ),
        [
            (1, 2, 15, 2, 0, 0),
            (2, 1, 30, 1, 0.1, 0.1),
            (3, 1, 40, 0, None, None),
            (4, 1, 50, 1, 0, 0),
            (5, 1, 60, 1, -0.5, -0.5),
        ],
    )


def test_price_change_decomposes_into_eps_growth_and_pe_change(spark):
    gaps = (349, 350, 380, 381)
    yearly_rows = [
        (f"S{gap}", days_before_period_end(0), None, None, 3.0) for gap in gaps
    ]
    yearly_rows += [
        (f"S{gap}", days_before_period_end(gap), None, None, 2.0) for gap in gaps
    ]
    midpoints = {"2015-12-31": 10.0, "2016-01-29": 20.0, "2016-12-30": 30.0}
    prices_df = prices(
        spark, [(f"S{gap}", *bar) for gap in gaps for bar in midpoints.items()]
    )
    assert_same_rows(
        multiples.price_change_attribution(
            prices_df, statements(spark, yearly_rows)
        ).drop("date"),
        [
            ("S350", parse_date(days_before_period_end(350)), 1.5, 1.5, 1),
            ("S380", parse_date(days_before_period_end(380)), 3, 1.5, 2),
        ],
    )
