"""Referential integrity checks for the stored star schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, expr, lit, when

from chargelake.plans.warehouse.star import Star, read_stored_star
from chargelake.runtime import create_literal_df, resolve_output_folder
from chargelake.schemas import build_schema
from chargelake.storage.tables import Table, commit_tables

# Maps each table's foreign key columns to the dimensions they reference.
FOREIGN_KEYS = {
    "charge": {
        "hospital_id": "hospital",
        "code_id": "procedure",
        "setting_id": "setting",
        "plan_id": "plan",
    },
    "procedure": {"hospital_id": "hospital"},
}


def check_foreign_keys(star: Star) -> DataFrame:
    """Count nulls, orphaned references and unreferenced dimension members for each foreign key.

    References and dimension keys are unioned and aggregated by id, so the fact table is scanned once and never joined.
    """
    fk_names, key_dfs = [], []
    for table, fk_dimensions in FOREIGN_KEYS.items():
        references = getattr(star, table).unpivot(
            [], list(fk_dimensions), "id_column", "id"
        )
        key_dfs.append(
            references.selectExpr(
                f"'wh_{table}.' || id_column AS foreign_key", "id", "false AS is_member"
            )
        )
        for id_column, dimension in fk_dimensions.items():
            fk_names.append(f"wh_{table}.{id_column}")
            key_dfs.append(
                getattr(star, dimension).select(lit(fk_names[-1]), id_column, lit(True))
            )

    id_stats = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("foreign_key", "id")
        .agg(
            expr("count_if(NOT is_member) AS n_uses"),
            expr("id IS NOT NULL AND NOT max(is_member) AS is_orphan"),
        )
    )
    counts = id_stats.groupBy("foreign_key").agg(
        expr("sum(n_uses) AS n_rows"),
        expr("sum(if(id IS NULL, n_uses, 0)) AS null_rows"),
        expr("sum(if(is_orphan, n_uses, 0)) AS orphan_rows"),
        expr("count_if(is_orphan) AS orphan_ids"),
        expr("count_if(n_uses = 0) AS unused_ids"),
    )
    all_foreign_keys = create_literal_df(
        star.charge.sparkSession, zip(fk_names), build_schema(["foreign_key"])
    )
    return all_foreign_keys.join(counts, "foreign_key", "left").fillna(0)


def orphan_rows(star: Star, table: str) -> DataFrame:
    """Return a table's rows with orphaned foreign keys, listing the offending columns in ``broken_keys``."""
    df = getattr(star, table)
    columns, violations = df.columns, []
    for id_column, dimension in FOREIGN_KEYS[table].items():
        df = df.join(
            getattr(star, dimension).selectExpr(id_column, f"true AS has_{dimension}"),
            id_column,
            "left",
        )
        violations.append(
            when(
                expr(f"{id_column} IS NOT NULL AND has_{dimension} IS NULL"), id_column
            )
        )
    orphans = df.filter(coalesce(*violations).isNotNull())
    return orphans.select(
        *columns, array_compact(array(*violations)).alias("broken_keys")
    )


def star_integrity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check every foreign key in the stored star schema and write the orphan rows for inspection."""
    star = read_stored_star(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    commit_tables(
        {
            Table(spark, f"{output_root}/audit/orphan_{table}"): orphan_rows(
                star, table
            )
            for table in FOREIGN_KEYS
        }
    )
    return check_foreign_keys(star)
