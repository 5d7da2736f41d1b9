"""Test the marts against hand-calculated results for a small synthetic star schema."""

import math

import pytest

from chargelake.plans.marts import summaries
from tests.support import add_star, assert_rows

# Columns: hospital, procedure, setting and plan IDs; gross, cash, dollar, percentage, algorithm, estimate, methodology.
FACTS = [
    (1, 10, 1, 1, 100.0, 80.0, 10.0, 50.0, None, 1.0, "fee"),
    (1, 10, 1, 1, 100.0, 80.0, 10.0, 50.0, None, 1.0, "fee"),
    (2, 20, 1, 2, 400.0, None, 40.0, 20.0, None, None, "Fee"),
    (1, 11, 2, 3, None, -10.0, 0.0, None, None, 4.0, None),
    (1, 11, None, None, 40.0, None, 0.0, None, None, None, None),
    (9, 12, 9, 9, 7.0, None, None, None, None, None, "fee"),
    (2, 99, 2, 3, 0.0, None, -4.0, None, None, None, None),
]

MARTS = {
    "hospital_summary": [
        (1, "North", 4, 80.0, 50.0, 5.0, 2.0),
        (2, "North", 2, 200.0, None, 18.0, None),
    ],
    "procedure_summary": [
        ("10060", "Drain", 2, 200.0, 20.0, math.sqrt(300)),
        (None, None, 1, 40.0, 0.0, 0.0),
        ("10060", "drain", 1, 7.0, None, None),
    ],
    "payer_summary": [("Acme", "PPO", 2, 20.0, 40.0), (None, "PPO", 2, -2.0, None)],
    "hospital_procedure": [
        (1, "North", 10, "10060", 100.0, 10.0),
        (2, "North", 20, "10060", 400.0, 40.0),
        (1, "North", 11, None, 40.0, 0.0),
    ],
    "setting_summary": [
        (1, "both", 2, 200.0, 80.0, 20.0),
        (2, "both", 2, 0.0, -10.0, -2.0),
    ],
    "methodology_summary": [
        ("fee", 3, 10.0, 1.0),
        ("Fee", 1, 40.0, None),
        (None, 3, -4 / 3, 4.0),
    ],
}


@pytest.fixture
def star_dir(data) -> str:
    return add_star(
        data,
        charge=[(charge_id, *fact) for charge_id, fact in enumerate(FACTS, 1)],
        procedure=[
            (10, 1, "10060", "Drain"),
            (20, 2, "10060", "Drain"),
            (11, 1),
            (12, 9, "10060", "drain"),
        ],
        hospital=[(1, "North"), (2, "North"), (3, "Unused")],
        setting=[(1, "both"), (2, "both"), (3, "unused")],
        plan=[(1, "Acme", "PPO"), (2, "Acme", "PPO"), (3, None, "PPO")],
    )


@pytest.mark.parametrize("name", MARTS)
def test_mart_matches_expected_rows(spark, star_dir, name):
    assert_rows(getattr(summaries, name)(spark, star_dir), MARTS[name])


def test_full_refresh_writes_marts_and_reports_control_totals(spark, star_dir, lake):
    assert_rows(
        summaries.mart_refresh(spark, star_dir, lake),
        [
            ("hospital_summary", 2, 6, 11.5),
            ("procedure_summary", 3, 6, 10.0),
            ("payer_summary", 2, 5, 9.0),
            ("hospital_procedure", 3, 5, 50 / 3),
            ("setting_summary", 2, 5, 9.0),
            ("methodology_summary", 3, 7, 146 / 9),
        ],
    )
    for name, expected_rows in MARTS.items():
        assert_rows(spark.read.parquet(f"{lake}/marts/{name}"), expected_rows)
