from chargelake.plans.silver import conform, duckdb_sql, recovery
from chargelake.sources.tables import read_input
from tests.support import (
    add_input,
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    for_each_statement,
)


@for_each_statement(
    {
        conform.silver_from_tall: duckdb_sql.TALL_SILVER_SQL,
        conform.silver_from_wide: duckdb_sql.COMMERCIAL_SILVER_SQL,
        conform.silver_from_plan_groups: duckdb_sql.PLAN_GROUP_SILVER_SQL,
        conform.silver_from_json: duckdb_sql.JSON_SILVER_SQL,
        recovery.cpt_any_slot: duckdb_sql.CPT_IN_ANY_SLOT_SQL,
        recovery.code_slot_profile: duckdb_sql.CODE_SLOT_COUNTS_SQL,
        recovery.wide_groups_unpivot: duckdb_sql.PLAN_GROUP_ROWS_SQL,
    }
)
def test_job_matches_reference_sql(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


def test_hospital_partition_is_removed_when_cpt_slot_no_longer_matches(
    spark, tmp_path, lake
):
    codes = {
        "code_1": "111",
        "code_1_type": "CPT",
        "code_2": "222",
        "code_2_type": "CPT",
        "code_3_type": "cpt",
    }

    def run(north_slot: int):
        data_dir = tmp_path / f"slot_{north_slot}"
        add_input(
            data_dir,
            "control_list",
            [{"hospital_key": "North", "cpt_slot": north_slot}],
        )
        add_input(
            data_dir,
            "bronze_tall",
            [{"hospital_key": key, **codes} for key in ("North", "Unlisted")],
        )
        return conform.silver_from_tall(spark, str(data_dir), lake).select(
            "hospital_key", "cpt_code"
        )

    assert_rows(run(north_slot=1), [("North", "111"), ("Unlisted", "222")])
    assert_rows(run(north_slot=3), [("Unlisted", "222")])


def test_code_filter_is_pushed_down_and_plan_has_no_shuffle(spark, odd_dir):
    bronze_df = read_input(spark, odd_dir, "bronze_wide")
    control_df = read_input(spark, odd_dir, "control_list")
    plan = get_executed_plan(conform.plan_groups_to_silver(bronze_df, control_df))
    assert "EqualTo(code_1_type,CPT)" in plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
