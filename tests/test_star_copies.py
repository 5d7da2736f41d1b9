import pytest

from chargelake.plans.warehouse import copies, duckdb_sql
from chargelake.storage.catalog import Database, database_name
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_files,
    for_each_statement,
    make_df,
    values,
)


@for_each_statement(
    {
        copies.star_format_copy: duckdb_sql.FAITHFUL_ORC_COPIES_SQL,
        copies.catalog_describe: duckdb_sql.STAR_DICTIONARY_SQL,
    }
)
def test_job_matches_reference_sql_and_is_idempotent(
    spark, odd_dir, lake, job, statement
):
    for _ in range(2):
        assert_matches_sql(job(spark, odd_dir, lake), odd_dir, statement)


def test_source_and_target_formats_are_configurable(spark, odd_dir, data):
    for name in copies.STAR_TABLES:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.json(
            str(data / f"{name}.json")
        )
    report_df = copies.star_format_copy(
        spark, str(data), table_format="CSV", source_format="json"
    )
    assert_matches_sql(
        report_df, odd_dir, duckdb_sql.FAITHFUL_ORC_COPIES_SQL.replace("'orc'", "'csv'")
    )


@pytest.mark.parametrize("table_format", ["delta", "avro", "no_such_format"])
def test_rejects_unavailable_format_before_writing(
    spark, odd_dir, tmp_path, table_format
):
    with pytest.raises(ValueError, match="no source for the table format"):
        copies.star_format_copy(spark, odd_dir, str(tmp_path), table_format)
    assert not list(tmp_path.iterdir())


def test_comparison_detects_missing_changed_and_duplicate_rows(spark):
    source_df = make_df(spark, "id long, text string", [(1, None), (2, ""), (3, "x")])
    mismatched_df = make_df(spark, source_df.schema, [(1, None), (1, None), (2, None)])
    comparison_df = copies.compare_reads(
        source_df, {"path": source_df, "name": mismatched_df}
    )
    assert_rows(comparison_df, [("path", 3, 5, 3, 0), ("name", 3, 3, 2, 4)])


def test_catalog_describe_supports_any_database(spark, lake):
    database = Database(spark, database_name("described", lake), f"{lake}/database")
    df = make_df(spark, "`a b` double, c string", [(float("nan"), ""), (None, "")])
    df.write.saveAsTable(database.qualified("odd"))
    files_before = data_files(f"{lake}/database")

    dictionary_df = copies.catalog_describe(
        spark, lake, lake, database.name, ["odd"]
    ).drop("database_name")
    assert_rows(
        dictionary_df,
        [
            ("odd", "a b", 1, "double", "MANAGED", 2, 1),
            ("odd", "c", 2, "string", "MANAGED", 2, 0),
        ],
    )
    assert {"Provider", "Location"} <= set(
        values(spark.read.parquet(f"{lake}/audit/table_descriptions"), "col_name")
    )
    assert data_files(f"{lake}/database") == files_before
