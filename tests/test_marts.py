import pytest

from chargelake.plans.marts import duckdb_sql, registration, summaries
from chargelake.plans.warehouse.star import read_stored_star
from chargelake.storage.catalog import Database, database_name
from chargelake.storage.folders import SPARK_ERRORS
from chargelake.storage.tables import AppendTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_files,
    make_failing_df,
    for_each_statement,
)


@for_each_statement(
    {
        summaries.hospital_summary: duckdb_sql.HOSPITAL_SUMMARY_SQL,
        summaries.procedure_summary: duckdb_sql.PROCEDURE_SUMMARY_SQL,
        summaries.payer_summary: duckdb_sql.PAYER_SUMMARY_SQL,
        summaries.hospital_procedure: duckdb_sql.HOSPITAL_PROCEDURE_SQL,
        summaries.setting_summary: duckdb_sql.SETTING_SUMMARY_SQL,
        summaries.methodology_summary: duckdb_sql.METHODOLOGY_SUMMARY_SQL,
        summaries.mart_refresh: duckdb_sql.CONTROL_TOTALS_SQL,
        registration.catalog_register: duckdb_sql.REGISTERED_ROW_COUNTS_SQL,
    }
)
def test_job_matches_reference_sql(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


def test_failed_refresh_leaves_existing_marts_unchanged(spark, odd_dir, lake):
    star = read_stored_star(spark, odd_dir)
    marts = summaries.refresh_marts(star, lake)
    files_before = [data_files(table.path) for table in marts.values()]
    with pytest.raises(SPARK_ERRORS, match="task failed"):
        summaries.refresh_marts(star._replace(plan=make_failing_df(star.plan)), lake)
    assert [data_files(table.path) for table in marts.values()] == files_before


def test_reregistering_table_picks_up_appended_rows(spark, lake):
    database = Database(spark, database_name("registered", lake), lake)
    table = AppendTable(spark, f"{lake}/numbers", spark.range(0).schema)
    for n_rows in (3, 6):
        table.append(spark.range(3))
        counts = registration.register_and_count(database, "gold", {"numbers": table})
        assert_rows(counts, [("gold", "numbers", n_rows)])
