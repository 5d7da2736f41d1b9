"""Test the price jobs on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date

import pytest

from chargelake.plans.prices import effective, history, market, payers
from chargelake.schemas import CASH, ESTIMATE, GROSS, METHODOLOGY, PERCENTAGE
from tests.support import add_stage_rows, assert_rows, line


@pytest.fixture
def run(spark, data):
    return lambda job, *rows: job(spark, add_stage_rows(data, rows))


def test_price_spread_uses_one_median_per_hospital(run):
    excluded = [line("A", rate) for rate in (0.0, -1.0, None, math.inf, math.nan)]
    excluded += [
        line("A", 99.0, last_updated_on="2020-01-01"),
        line("A", 99.0, cpt_code=None),
    ]
    valid = [
        line("A", 10.0),
        line("A", 10.0),
        line("A", 70.0),
        line("B", 10.0),
        line("B", 30.0),
        line("C", 60.0),
    ]
    spread_df = run(
        market.code_price_spread,
        *excluded,
        *valid,
        line("D", 5.0, cpt_code="2", last_updated_on=None),
    )
    assert_rows(
        spread_df,
        [
            ("10060", 3, 10.0, 15.0, 20.0, 40.0, 60.0, 6.0),
            ("2", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 1.0),
        ],
    )


def test_price_index_is_geometric_mean_over_codes_with_at_least_three_hospitals(run):
    prices = {
        "1": {"A": 5.0, "B": 10.0, "C": 40.0},
        "2": {"A": 2.0, "B": 1.0, "C": 1.0},
        "3": {"A": 9.0, "D": 1.0},
    }
    rows = (
        line(key, rate, cpt_code=code)
        for code in prices
        for key, rate in prices[code].items()
    )
    assert_rows(
        run(market.hospital_price_index, *rows),
        [("A", 2, 1.0), ("B", 2, 1.0), ("C", 2, 2.0)],
    )


def test_basket_uses_top_twenty_codes_and_imputes_missing_prices_from_market(run):
    full_basket = [line("A", 1.0, cpt_code=f"{code:02}") for code in range(1, 21)] + [
        line("A", 2.0, cpt_code="99")
    ]
    costs_df = run(
        market.service_basket_cost,
        *full_basket,
        line("B", 10.0, cpt_code="99"),
        line("C", 7.0, cpt_code="21"),
    )
    assert_rows(costs_df, [("A", 20, 21.0, 21 / 25), ("B", 1, 29.0, 29 / 25)])


def test_cheapest_hospitals_keeps_top_three_and_breaks_ties_by_key(run):
    rows = [
        line("D", 1.0),
        line("D", 9.0, plan_name="HMO"),
        line("C", 2.0),
        line("B", 2.0),
        line("B", 2.0),
    ]
    cheapest_df = run(
        market.cheapest_hospitals,
        *rows,
        line("a", 2.0),
        line("E", 0.5, payer_name=None),
    )
    assert_rows(
        cheapest_df.drop("cpt_code", "payer_name"),
        [(1, "D", 1.0, 4), (2, "B", 2.0, 4), (3, "C", 2.0, 4)],
    )


def test_region_is_derived_from_trailing_zip_code(run):
    addresses = {"A": "1 Elm St 90001", "B": "2 Ash St 90099-1234", "C": "90001 Oak St"}
    prices = [
        ("A", 10.0),
        ("A", 10.0),
        ("A", 30.0),
        ("B", 40.0),
        ("C", 60.0),
        ("C", 0.0),
    ]
    rows = (
        line(key, hospital_location=addresses[key], **{GROSS: gross})
        for key, gross in prices
    )
    expected = [("900", "10060", 2, 30.0, 0.75), (None, "10060", 1, 60.0, 1.5)]
    assert_rows(run(market.regional_price_summary, *rows), expected)


def test_discount_summary_counts_distinct_rates(run):
    rates = [
        ("A", 5.0, 10.0),
        ("A", 5.0, 10.0),
        ("A", 10.0, 10.0),
        ("B", 60.0, 20.0),
        ("B", 5.0, None),
    ]
    rows = [line(key, rate, **{GROSS: gross}) for key, rate, gross in rates]
    summary_df = run(
        payers.payer_discount_summary,
        *rows,
        line("A", 1.0, payer_name=None, **{GROSS: 4.0}),
    )
    assert_rows(
        summary_df, [("Acme", 3, 2, 1.0, 75 / 40, 1), (None, 1, 1, 0.25, 0.25, 0)]
    )


def test_cash_price_counts_as_cheaper_only_when_strictly_lower(run):
    prices = [
        ("x", 4.0, 8.0),
        ("x", 9.0, 20.0),
        ("y", 5.0, 5.0),
        ("y", 5.0, 6.0),
        (None, 9.0, 3.0),
        ("z", 6.0, 3.0),
    ]
    rows = [
        line("A", rate, description=name, **{CASH: cash}) for name, cash, rate in prices
    ]
    assert_rows(
        run(payers.cash_vs_negotiated, *rows, line("B", 5.0, **{CASH: 0.0})),
        [("A", 4, 1, 2, 1.5)],
    )


def test_inpatient_and_outpatient_rates_are_paired_by_plan(run):
    rates = [
        ("A", "INPATIENT", 30.0),
        ("A", "inpatient", 90.0),
        ("A", "Outpatient", 10.0),
        ("B", "inpatient", 5.0),
    ]
    rates += [("B", "outpatient", 5.0), ("C", "inpatient", 5.0), ("C", "both", 1.0)]
    rows = [
        line(key, rate, setting=setting, plan_name=None) for key, setting, rate in rates
    ]
    assert_rows(
        run(payers.setting_price_gap, *rows, line("C", 1.0)), [("10060", 2, 2, 1, 2.0)]
    )


def test_rate_matrix_matches_payer_names_exactly(run):
    rates = [
        ("Aetna", 9.0),
        ("Aetna", 7.0),
        ("aetna", 5.0),
        (None, 3.0),
        ("Kaiser", 8.0),
        ("Cigna", -1.0),
    ]
    matrix_df = run(
        payers.payer_rate_matrix,
        *(line("A", rate, payer_name=payer) for payer, rate in rates),
    )
    assert_rows(matrix_df, [("A", "10060", 7.0, None, None, 8.0, None, 3.0, 3)])


def test_cube_distinguishes_subtotals_from_null_keys(run):
    duplicates = [
        line("A", 10.0, line_no=1, setting="Both", **{METHODOLOGY: "Fee"})
    ] * 2
    cube_df = run(
        payers.price_cube,
        *duplicates,
        line("B", 30.0, payer_name=None, setting="both", **{METHODOLOGY: "fee"}),
    )
    expected = []
    for level, dimensions in enumerate(
        [("both", "fee"), ("both", None), (None, "fee"), (None, None)]
    ):
        expected.append((level, "Acme", *dimensions, 1, 1, 1, 10.0, 10.0, 10.0))
        expected.append((level, None, *dimensions, 1, 1, 1, 30.0, 30.0, 30.0))
        expected.append((4 + level, None, *dimensions, 2, 2, 1, 20.0, 10.0, 30.0))
    assert_rows(cube_df, expected)


def test_effective_rate_uses_first_valid_rate_source(run):
    cases = [
        (5.0, 10.0, 80.0, 7.0),
        (0.0, 10.0, 100.0, 7.0),
        (None, 10.0, 100.5, 7.0),
        (-1.0, None, 5.0, 999999999.0),
    ]
    rows = [
        line("A", rate, **{GROSS: gross, PERCENTAGE: pct, ESTIMATE: estimate})
        for rate, gross, pct, estimate in cases
    ]
    rates_df = run(effective.effective_rates, *rows, rows[0] | {"line_no": 1}).select(
        "effective_rate", "rate_source"
    )
    assert_rows(
        rates_df,
        [(5.0, "dollar"), (10.0, "percentage"), (7.0, "estimate"), (None, "none")],
    )


def test_price_changes_compare_only_latest_two_editions(run):
    editions = {
        (1, "2024-06-01"): {
            "same": 5.0,
            "up": 1.0,
            "new": 3.0,
            "unpriced": None,
            "priced": 2.0,
        },
        (2, "2024-06-01"): {"up": 8.0},
        (3, "2024-01-01"): {
            "same": 5.0,
            "up": 4.0,
            "gone": 6.0,
            "unpriced": None,
            "priced": None,
        },
        (4, "2023-01-01"): {"ancient": 1.0},
        (5, None): {"undated": 1.0},
    }
    rows = [
        line("A", rate, load_id=load_id, last_updated_on=edition, description=name)
        for (load_id, edition), prices in editions.items()
        for name, rate in prices.items()
    ]
    changes_df = run(history.edition_price_changes, *rows, line("B", 1.0, load_id=6))
    assert_rows(
        changes_df.select(
            "description", "change_type", "old_price", "new_price", "price_ratio"
        ),
        [
            ("up", "changed", 4.0, 8.0, 2.0),
            ("priced", "changed", None, 2.0, None),
            ("new", "added", None, 3.0, None),
            ("gone", "removed", 6.0, None, None),
        ],
    )


def test_quarterly_trend_uses_edition_effective_at_quarter_end(run):
    prices = [
        ("A", "2025-03-31", 10.0),
        ("A", "2025-03-31", 10.0),
        ("A", "2025-03-31", 30.0),
        ("C", None, 1.0),
    ]
    prices += [
        ("A", "2025-10-01", None),
        ("B", "2025-04-01", 40.0),
        ("B", "2025-09-30", 60.0),
    ]
    rows = (
        line(key, last_updated_on=edition, **{GROSS: gross})
        for key, edition, gross in prices
    )
    quarters = [(3, 31, 1, 20.0), (6, 30, 2, 30.0), (9, 30, 2, 40.0), (12, 31, 1, 60.0)]
    expected = [
        (date(2025, month, day), "10060", count, median)
        for month, day, count, median in quarters
    ]
    assert_rows(run(history.quarterly_price_trend, *rows), expected)
