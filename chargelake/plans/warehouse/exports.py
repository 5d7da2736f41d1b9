"""Denormalize the stored star schema into flat charge rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chargelake.functions.codes import SPOT_CHECK_CODES
from chargelake.plans.warehouse.star import Star, named_facts, read_stored_star
from chargelake.runtime import resolve_output_folder
from chargelake.schemas import CHARGE_COLUMNS, STAR_IDS
from chargelake.storage.tables import publish

_PRICES_BY_CODE_SQL = """
    SELECT charge_id, hospital_name, cpt_code, description, payer_name, plan_name,
           standard_charge_gross, standard_charge_negotiated_dollar, estimated_amount
    FROM star_charge AS charge
    JOIN star_procedure AS service ON service.code_id = charge.code_id
    JOIN star_hospital AS hospital ON hospital.hospital_id = charge.hospital_id
    LEFT JOIN star_plan AS plan ON plan.plan_id = charge.plan_id
    WHERE cpt_code IN ({markers}) AND standard_charge_negotiated_dollar IS NOT NULL
"""


def rebuild_charges(star: Star) -> DataFrame:
    """Rebuild charge rows by inner-joining facts to all four dimensions. Procedures must also match on hospital."""
    return (
        star.charge.join(star.procedure, ["code_id", "hospital_id"])
        .join(star.hospital, "hospital_id")
        .join(star.setting, "setting_id")
        .join(star.plan, "plan_id")
        .select("charge_id", *CHARGE_COLUMNS)
    )


def create_views(star: Star) -> None:
    """Register the star schema tables as temporary views named ``star_charge``, ``star_hospital`` and so on."""
    for name, df in star._asdict().items():
        df.createOrReplaceTempView(f"star_{name}")


def get_prices_for_codes(star: Star, codes: Sequence[str]) -> DataFrame:
    """Return all negotiated dollar prices for the given procedure codes, which are bound as SQL parameters."""
    create_views(star)
    placeholders = ", ".join("?" * len(codes)) or "NULL"
    return star.charge.sparkSession.sql(
        _PRICES_BY_CODE_SQL.format(markers=placeholders), list(codes)
    )


def star_rebuild_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the 17-column charge rows from the stored star schema for reconciliation with the source."""
    return rebuild_charges(read_stored_star(spark, data_dir))


def star_flatten_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all stored facts with their dimension attributes as one denormalized table for dashboards."""
    flat_df = named_facts(read_stored_star(spark, data_dir)).select(
        "charge_id", *STAR_IDS, *CHARGE_COLUMNS
    )
    return publish(
        flat_df, f"{resolve_output_folder(spark, output_dir)}/exports/flat_charges"
    )


def code_price_lookup(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = SPOT_CHECK_CODES
) -> DataFrame:
    """Query the stored negotiated prices for the given procedure codes, with hospital and plan, using Spark SQL."""
    return get_prices_for_codes(read_stored_star(spark, data_dir), codes)
