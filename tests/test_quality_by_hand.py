"""Test the data quality jobs on small synthetic datasets with hand-calculated expected results."""

import hashlib
import math

from chargelake.plans.quality import price_rules, profiles, reconciliation
from chargelake.schemas import CASH, ESTIMATE, GROSS, METHODOLOGY, PERCENTAGE
from tests.support import (
    add_input,
    add_stage_rows,
    add_star,
    assert_rows,
    make_csv_lines,
    line,
)


def silver(data, column: str, values, hospital_key: str = "A") -> str:
    return add_input(
        data,
        "silver_charges",
        [{"hospital_key": hospital_key, column: value} for value in values],
    )


def test_only_empty_or_all_space_strings_count_as_blank(spark, data):
    profile_df = profiles.null_profile(
        spark, silver(data, "setting", [None, "", "  ", "  ", "\t", "NA"])
    )
    assert_rows(
        profile_df.filter("column_name = 'setting'"), [("A", "setting", 6, 1, 3)]
    )
    assert_rows(
        profile_df.filter("column_name != 'setting'").drop("column_name"),
        [("A", 6, 6, 0)] * 16,
    )


def test_only_finite_amounts_are_profiled(spark, data):
    rows = [
        line("A", **{GROSS: gross, CASH: 0.1})
        for gross in (-3.0, 0.0, 3.0, math.nan, math.inf, None)
    ]
    profile_df = profiles.numeric_profile(
        spark, add_stage_rows(data, [*rows, line("A", 2.0)])
    )
    expected = [
        (3, 1, -3.0, 3.0, 0.0, 3.0),
        (6, 0, 0.1, 0.1, 0.1, 0.0),
        (1, 0, 2.0, 2.0, 2.0, None),
    ]
    assert_rows(
        profile_df.drop("hospital_key", "column_name"),
        expected + [(0, 0, None, None, None, None)] * 4,
    )


def test_duplicates_are_counted_before_and_after_normalization(spark, data):
    data_dir = silver(
        data,
        "description",
        ["Swab", "Swab", "Swab", " SWAB", "\tswab", None, None, "", " "],
    )
    assert_rows(profiles.duplicate_report(spark, data_dir), [("A", 9, 6, 4, 3)])


def test_value_frequencies_distinguish_null_from_empty_string(spark, data):
    silver(data, "setting", ["Both", "Both", " both", None, " "])
    frequencies_df = profiles.value_frequencies(
        spark, silver(data, "setting", ["BOTH"], "B")
    )
    expected_nulls = [
        (name, None, 6, 2, 1) for name in ("payer_name", "plan_name", METHODOLOGY)
    ]
    expected_settings = [
        ("setting", "both", 4, 2, 3),
        ("setting", None, 1, 1, 1),
        ("setting", "", 1, 1, 1),
    ]
    assert_rows(frequencies_df, expected_settings + expected_nulls)


def test_unparseable_values_are_reported_with_most_frequent_example(spark, data):
    silver(data, GROSS, ["1e2", " -.5 ", "", None, "NaN", "$5", "1,200", " 1,200"])
    data_dir = silver(
        data,
        "last_updated_on",
        ["7/1/2024", "01-31-2025", "2025-02-01", "2025-02-30", "1-31-2025"],
    )
    expected = [
        ("A", GROSS, 6, 4, "1,200"),
        ("A", "last_updated_on", 5, 2, "1-31-2025"),
    ]
    assert_rows(profiles.unreadable_values_report(spark, data_dir), expected)


def test_payer_mapping_uses_first_matching_keyword_rule(spark, data):
    payer_names = {
        "UHC or BCBS": ("Blue Cross", True),
        "Blue Cross Blue Shield of X": ("Blue Cross", True),
        " aetna HEALTH plan": ("Aetna", True),
        "United Healthcare": ("Unitedhealth", True),
        "Puhca": ("Unitedhealth", True),
        "Cigna Healthspring": ("Cigna", True),
        "KAISER PERMANENTE": ("Kaiser", True),
        " AETNA o'co-op ": ("Aetna O'co-op", False),
        None: ("Unknown", False),
    }
    mapping_df = profiles.payer_name_mapping(
        spark, silver(data, "payer_name", [*payer_names, *payer_names])
    )
    assert_rows(
        mapping_df,
        [(raw, *standardized, 2, 1) for raw, standardized in payer_names.items()],
    )


def test_outliers_differ_from_lower_median_by_more_than_factor_of_ten(spark, data):
    rates = [0.5, 1.0, 10.0, 10.0, 10.0, 20.0, 20.0, 20.0, 100.0, 101.0]
    undersized_group = [
        line("A", rate, cpt_code="2", line_no=100 + n)
        for n, rate in enumerate(rates[:9])
    ] * 2
    outliers_df = price_rules.price_outliers(
        spark,
        add_stage_rows(
            data, [*(line("A", rate) for rate in [*rates, 0.0]), *undersized_group]
        ),
    )
    assert_rows(
        outliers_df.select(outliers_df.columns[5:]),
        [(0.5, 10.0, 10, "low"), (101.0, 10.0, 10, "high")],
    )


def test_detects_conflicting_rates_within_an_edition(spark, data):
    prices = [
        ("in", 1, 1.0),
        ("in", 1, 2.0),
        ("in", 2, 2.0),
        (None, 1, 3.0),
        (None, 2, -4.0),
        (None, 2, -4.0),
    ]
    prices += [
        ("calm", 1, 5.0),
        ("calm", 2, 5.0),
        ("calm", 2, None),
        ("calm", 2, math.nan),
    ]
    rows = [
        line("A", rate, description=name, load_id=load_id)
        for name, load_id, rate in prices
    ]
    rows.append(line("A", 6.0, description="calm", load_id=3, last_updated_on=None))
    conflicts_df = price_rules.conflicting_rates(spark, add_stage_rows(data, rows))
    expected = [("in", 2, 2, 1.0, 2.0, True), (None, 2, 2, -4.0, 3.0, False)]
    assert_rows(conflicts_df.select("description", *conflicts_df.columns[7:]), expected)


def test_completeness_counts_distinct_rows_in_latest_edition(spark, data):
    rows = [line("A", 5.0, line_no=1, **{CASH: 1.0})] * 2 + [
        line("A", 9.0, last_updated_on=None)
    ]
    rows += [
        line("A", 0.0, cpt_code=None, **{PERCENTAGE: 50.0}),
        line("A", payer_name=None),
    ]
    rows.append(line("A", cpt_code="2", **{ESTIMATE: 999999999.0}))
    scores_df = price_rules.hospital_completeness(spark, add_stage_rows(data, rows))
    assert_rows(scores_df, [("A", "2024-03-01", 4, 2, 1, 0.75, 0.25, 0.25, 0.5)])


def test_audit_sample_selects_rows_with_lowest_hashes(spark, data):
    rows = [line("A", line_no=n) for n in range(1, 51)] * 2 + [line("B", line_no=99)]
    sorted_by_hash = sorted(
        range(1, 51), key=lambda n: hashlib.sha256(f"1:{n}".encode()).hexdigest()
    )
    sample_df = price_rules.audit_sample(spark, add_stage_rows(data, rows))
    expected = [
        ("A", rank, n, 2.0) for rank, n in enumerate(sorted_by_hash[:25], 1)
    ] + [("B", 1, 99, 1.0)]
    assert_rows(
        sample_df.select("hospital_key", "sample_rank", "line_no", "sample_weight"),
        expected,
    )


def test_each_hospital_gets_first_matching_delivery_status(spark, data):
    run_flags = {
        "loaded": " true ",
        "pending": "TRUE",
        "missing": "TRUE",
        "paused": "yes",
    }
    links = {"loaded": "x", "pending": " "}
    control_rows = [
        {"hospital_key": key, "run_flag": run_flags[key], "file_link": links.get(key)}
        for key in run_flags
    ]
    add_input(data, "control_list", control_rows)
    add_input(
        data,
        "csv_lines",
        make_csv_lines("pending", 1, "a\nb") + make_csv_lines("pending", 2, "c"),
    )
    silver(data, "setting", [None, None], "stranger")
    stage_rows = [line("loaded", line_no=1)] * 2 + [
        line("loaded", load_id=2),
        line("paused", load_id=3),
    ]
    assert_rows(
        reconciliation.control_delivery_status(spark, add_stage_rows(data, stage_rows)),
        [
            ("loaded", True, True, 0, 0, 3, 2, "loaded"),
            ("pending", True, False, 2, 0, 0, 0, "pending"),
            ("missing", True, False, 0, 0, 0, 0, "missing"),
            ("paused", False, False, 0, 0, 1, 1, "paused"),
            ("stranger", False, False, 0, 2, 0, 0, "unlisted"),
        ],
    )


def add_small_star(data) -> str:
    return add_star(
        data,
        charge=[
            (1, 1, 1, 1, 1, None, None, 5.0),
            (2, 1, 1, 1, 1, None, None, 5.0),
            (3, 1, 1, 1, None),
            (4, 7, 1),
        ],
        procedure=[(1, 1, "10060", "Drain abscess")],
        hospital=[(1, "A")],
        setting=[(1, "outpatient")],
        plan=[(1, "Acme", "PPO")],
    )


def test_stage_and_star_schema_are_reconciled_by_value(spark, data):
    add_small_star(data)
    rows = [
        line("A", 5.0, setting="OUTPATIENT"),
        line("A", payer_name=None, plan_name=None),
        *[line("A", 6.0)] * 2,
    ]
    assert_rows(
        reconciliation.stage_star_reconcile(spark, add_stage_rows(data, rows)),
        [("A", 2, 1, 0), (None, 0, 0, 1)],
    )


def test_cpt_codes_are_traced_across_layers(spark, data):
    repeated_code_row = {
        "hospital_key": "A",
        "code_1": "10060",
        "code_1_type": "CPT",
        "code_4": " 10060",
        "code_4_type": "CPT",
    }
    add_input(
        data,
        "bronze_tall",
        [
            repeated_code_row,
            {"hospital_key": "A", "code_1": "11422", "code_1_type": "cpt"},
        ],
    )
    silver(data, "cpt_code", ["19000 ", "19000", "019000"])
    add_stage_rows(data, [line("A"), line("B", description="Other")])
    trace_df = reconciliation.code_trace_layers(spark, add_small_star(data))
    expected = [
        ("bronze", "10060", 1, 1, 0),
        ("silver", "19000", 2, 1, 0),
        ("stage", "10060", 2, 2, 2),
    ]
    assert_rows(trace_df.filter("n_rows > 0"), [*expected, ("star", "10060", 4, 2, 1)])
    assert trace_df.count() == 16
