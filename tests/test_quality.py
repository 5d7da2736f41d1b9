import math

from pyspark.sql.functions import collect_list

from chargelake.plans.quality import (
    duckdb_sql,
    integrity,
    price_rules,
    profiles,
    reconciliation,
)
from chargelake.schemas import CASH, GROSS, MAXIMUM, MINIMUM
from tests.support import (
    add_input,
    assert_matches_sql,
    assert_rows,
    for_each_statement,
    session_setting,
    make_stage_row,
    values,
)


@for_each_statement(
    {
        profiles.null_profile: duckdb_sql.NULL_PROFILE_SQL,
        profiles.numeric_profile: duckdb_sql.NUMERIC_PROFILE_SQL,
        profiles.duplicate_report: duckdb_sql.DUPLICATE_COUNTS_SQL,
        profiles.value_frequencies: duckdb_sql.VALUE_FREQUENCIES_SQL,
        profiles.unreadable_values_report: duckdb_sql.UNREADABLE_VALUES_SQL,
        profiles.payer_name_mapping: duckdb_sql.PAYER_NAMES_SQL,
        price_rules.rate_rule_violations: duckdb_sql.BROKEN_RULES_SQL,
        price_rules.price_outliers: duckdb_sql.PRICE_OUTLIERS_SQL,
        price_rules.conflicting_rates: duckdb_sql.CONFLICTING_RATES_SQL,
        price_rules.hospital_completeness: duckdb_sql.COMPLETENESS_SQL,
        price_rules.audit_sample: duckdb_sql.AUDIT_SAMPLE_SQL,
        reconciliation.control_delivery_status: duckdb_sql.DELIVERY_STATUS_SQL,
        reconciliation.stage_star_reconcile: duckdb_sql.RECONCILIATION_SQL,
        reconciliation.code_trace_layers: duckdb_sql.CODE_TRACE_SQL,
        integrity.star_integrity_report: duckdb_sql.FOREIGN_KEY_COUNTS_SQL,
    }
)
def test_job_matches_reference_sql(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


def test_rows_are_routed_to_validated_or_quarantine_table(spark, data, lake):
    rows = [
        make_stage_row(1, 1, 5.0),
        make_stage_row(1, 2, 5.0, **{CASH: math.nan, GROSS: 9.0}),
        make_stage_row(1, 3, -5.0, cpt_code=""),
        make_stage_row(1, 4, 5.0, **{MINIMUM: 9.0, MAXIMUM: 7.0}),
    ]
    violations_df = price_rules.rate_rule_violations(
        spark, add_input(data, "stage_charges", rows * 2), lake
    )
    assert_rows(
        violations_df.select("line_no", "rule_name"),
        [(3, "negative_amount"), (3, "no_code"), (4, "min_above_max")],
    )
    assert values(spark.read.parquet(f"{lake}/stage_validated"), "line_no") == [1, 2]
    assert values(spark.read.parquet(f"{lake}/quarantine/price_rules"), "line_no") == [
        3,
        4,
    ]


def test_unique_rows_are_validated_without_shuffle(spark, data, lake):
    for load_id in (1, 2, 3):
        rows = [
            make_stage_row(load_id, line_no, 5.0 if line_no % 2 else -5.0)
            for line_no in (1, 2, *range(1, 41))
        ]
        add_input(data, "stage_charges", rows)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        price_rules.rate_rule_violations(spark, str(data), lake)

    for table, first_line_no in (("stage_validated", 1), ("quarantine/price_rules", 2)):
        df = spark.read.parquet(f"{lake}/{table}")
        assert values(df, "line_no") == sorted([*range(first_line_no, 41, 2)] * 3)
        files_df = (
            df.filter("line_no > 2")
            .groupBy("_metadata.file_name")
            .agg(collect_list("line_no").alias("order"))
        )
        assert values(files_df, "order") == [[*range(first_line_no + 2, 41, 2)]] * 3


def test_orphan_rows_are_written_with_unmatched_foreign_keys(spark, data, lake):
    valid_charge = {"charge_id": 1, "hospital_id": 1, "code_id": 1}
    add_input(
        data,
        "wh_charge",
        [valid_charge, valid_charge | {"charge_id": 2, "code_id": 7, "plan_id": 7}],
    )
    add_input(data, "wh_procedure", [{"code_id": 1, "hospital_id": 9}])
    add_input(data, "wh_hospital", [{"hospital_id": 1}])
    add_input(data, "wh_setting", [])
    integrity.star_integrity_report(spark, add_input(data, "wh_plan", []), lake)
    orphans_df = spark.read.parquet(f"{lake}/audit/orphan_charge").select(
        "charge_id", "broken_keys"
    )
    assert_rows(orphans_df, [(2, ["code_id", "plan_id"])])
    assert values(spark.read.parquet(f"{lake}/audit/orphan_procedure"), "code_id") == [
        1
    ]
