"""In-place repairs for a stored star schema. Each is idempotent and leaves the existing tables intact on failure."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from chargelake.functions.dates import to_iso_date_string
from chargelake.operators.dedup import last_per_key
from chargelake.operators.joins import broadcast_if_small, join_null_safe
from chargelake.operators.merge import find_new_rows
from chargelake.operators.numbering import greatest_id, assign_sequential_ids
from chargelake.plans.warehouse.star import (
    PROCEDURE_KEY,
    Star,
    StarWarehouse,
    open_working_copy,
)
from chargelake.runtime import materialize, run_concurrently
from chargelake.schemas import (
    HOSPITAL_COLUMNS,
    LINE_KEY,
    MEASURES,
    PLAN_COLUMNS,
    STAR_IDS,
)
from chargelake.sources.tables import read_input
from chargelake.storage.tables import Table


def _build_id_mapping(dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map the id of each duplicate dimension row to ``merged_id``, the lowest id with the same natural key."""
    id_column = dimension.columns[0]
    min_ids = dimension.groupBy(*keys).agg(
        F.min(id_column).alias("merged_id"), count("*").alias("n_ids")
    )
    duplicates = join_null_safe(dimension, min_ids.filter("n_ids > 1"), keys).filter(
        f"{id_column} != merged_id"
    )
    return broadcast_if_small(duplicates.select(id_column, "merged_id"))


def _remap_foreign_keys(rows: DataFrame, moves: DataFrame) -> DataFrame:
    id_column = moves.columns[0]
    remapped = rows.join(moves, id_column, "left").withColumn(
        id_column, coalesce("merged_id", id_column)
    )
    return remapped.select(*rows.columns)


def deduplicate_star(star: Star) -> Star:
    """Deduplicate the dimensions, then the facts. ``n_copies`` counts the original rows merged into each fact."""
    hospital_mapping, setting_mapping, plan_mapping = run_concurrently(
        star.charge.sparkSession,
        lambda: _build_id_mapping(star.hospital, ["hospital_name"]),
        lambda: _build_id_mapping(star.setting, ["setting"]),
        lambda: _build_id_mapping(star.plan, PLAN_COLUMNS),
    )
    procedure = _remap_foreign_keys(star.procedure, hospital_mapping)
    dimensions = (procedure, star.hospital, star.setting, star.plan)
    mappings = (
        _build_id_mapping(procedure, PROCEDURE_KEY),
        hospital_mapping,
        setting_mapping,
        plan_mapping,
    )

    facts = (
        reduce(_remap_foreign_keys, mappings, star.charge)
        .groupBy(*STAR_IDS, *MEASURES)
        .agg(F.min("charge_id").alias("charge_id"), count("*").alias("n_copies"))
    )
    unique_dims = (
        dim.join(mapping, dim.columns[0], "anti")
        for dim, mapping in zip(dimensions, mappings, strict=True)
    )
    return Star(
        facts.select("charge_id", *STAR_IDS, *MEASURES, "n_copies"), *unique_dims
    )


def repair_duplicates(warehouse: StarWarehouse) -> DataFrame:
    """Rewrite the star schema without duplicates and return the repaired facts. All five tables commit together."""
    repaired = deduplicate_star(warehouse.read())
    facts = materialize(repaired.charge)
    warehouse.replace(repaired._replace(charge=facts.drop("n_copies")))
    return facts


def upsert_hospitals(existing: DataFrame, stage: DataFrame) -> DataFrame:
    """Upsert each hospital's latest address and date, assign ids to new ones and tag each row with its ``action``."""
    last_lines = stage.groupBy(*HOSPITAL_COLUMNS, "load_id").agg(
        F.max("line_no").alias("line_no")
    )
    latest = materialize(
        last_per_key(
            last_lines, ["hospital_name"], ["last_updated_on", *LINE_KEY]
        ).drop(*LINE_KEY)
    )

    details = "struct(hospital_location, last_updated_on)"
    merged = (
        join_null_safe(
            existing,
            latest.selectExpr("hospital_name", f"{details} AS newest"),
            ["hospital_name"],
            "left",
        )
        .withColumn("details", expr(f"coalesce(newest, {details})"))
        .selectExpr(
            "hospital_id",
            "hospital_name",
            "details.*",
            "if(newest IS NULL, 'kept', 'updated') AS action",
        )
    )
    new_rows = find_new_rows(existing, latest, ["hospital_name"])
    inserts = assign_sequential_ids(
        new_rows,
        "hospital_id",
        ["hospital_name"],
        after=greatest_id(existing, "hospital_id"),
    ).rows
    return merged.unionByName(inserts.withColumn("action", lit("inserted")))


def repair_dates(hospitals: Table) -> None:
    """Rewrite the hospital dimension with dates as ISO strings. Unparseable dates become null."""
    hospitals.replace(
        hospitals.read().withColumn(
            "last_updated_on", to_iso_date_string(col("last_updated_on"))
        )
    )


def _open_hospital_working_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Table:
    return open_working_copy(
        spark, data_dir, output_dir, needed=["hospital"]
    ).hospital.table


def star_duplicate_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate dimensions and facts in a working copy of the star schema and return the repaired facts."""
    return repair_duplicates(open_working_copy(spark, data_dir, output_dir))


def hospital_dim_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each hospital's latest address and date into a working copy of the hospital dimension."""
    hospitals = _open_hospital_working_copy(spark, data_dir, output_dir)
    merged = materialize(
        upsert_hospitals(hospitals.read(), read_input(spark, data_dir, "stage_charges"))
    )
    hospitals.replace(merged.drop("action"))
    return merged


def hospital_dates_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize mixed-format dates to ISO strings in a working copy of the hospital dimension."""
    hospitals = _open_hospital_working_copy(spark, data_dir, output_dir)
    repair_dates(hospitals)
    return hospitals.read()
