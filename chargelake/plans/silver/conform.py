"""Filter each layout to CPT-coded charges and conform it to the 17-column silver schema. Values are not cleaned yet."""

from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, elt, get, inline

from chargelake.functions.codes import CPT, DEFAULT_CPT_SLOT
from chargelake.operators.columns import conform_to_schema
from chargelake.plans.ingest.json_files import explode_charges, explode_payers
from chargelake.plans.silver.recovery import unpivot_plan_groups
from chargelake.runtime import materialize, resolve_output_folder
from chargelake.schemas import (
    ALGORITHM,
    AMOUNT_TYPES,
    CASH,
    CHARGE_COLUMNS,
    DOLLAR,
    ESTIMATE,
    GROSS,
    HOSPITAL_COLUMNS,
    MAXIMUM,
    METHODOLOGY,
    MINIMUM,
    PERCENTAGE,
    SILVER,
    build_schema,
)
from chargelake.sources.control import resolve_cpt_slot
from chargelake.sources.json_documents import (
    CHARGE_FIELDS,
    parse_documents,
    repartition_item_chunks,
)
from chargelake.sources.tables import read_input, read_json_input
from chargelake.storage.hospital_folders import HospitalPartitions
from chargelake.storage.tables import publish

# The grouped layout does not retain the payer name, so its rates use these placeholders.
PLACEHOLDER_PLAN = {"payer_name": "All Payers", "plan_name": "All Plans"}

# Defaults for the measures missing from the labelled layout.
LABELLED_DEFAULTS = {CASH: "0", ESTIMATE: "0", METHODOLOGY: "NA"}

SILVER_JSON_SCHEMA = build_schema(("file_id", *CHARGE_COLUMNS), **AMOUNT_TYPES)

# Mappings from silver column to source column, where the names differ.
_TERM_SOURCES = {
    DOLLAR: "negotiated_dollar",
    PERCENTAGE: "negotiated_percentage",
    ALGORITHM: "negotiated_algorithm",
    ESTIMATE: "estimated_amount",
    METHODOLOGY: "methodology",
}
_GROUPED_SOURCES = {
    "last_updated_on": "last_updated",
    GROSS: "gross_charge",
    CASH: "discounted_cash_charge",
}
_JSON_SOURCES = {
    GROSS: "gross_charge",
    CASH: "discounted_cash",
    PERCENTAGE: "standard_charge_percentage",
    ALGORITHM: "standard_charge_algorithm",
    METHODOLOGY: "methodology",
    MINIMUM: "minimum",
    MAXIMUM: "maximum",
}


def silver_folders(spark: SparkSession, lake_path: str) -> HospitalPartitions:
    """Return the silver layer, which rejects writes that do not match its schema exactly."""
    return HospitalPartitions(spark, f"{lake_path}/silver", SILVER)


def filter_cpt_rows(
    bronze: DataFrame, control: DataFrame, usual_slot: int = DEFAULT_CPT_SLOT
) -> DataFrame:
    """Filter to rows with a CPT code in their hospital's ``cpt_slot``, and add that code as ``cpt_code``.

    Falls back to ``usual_slot`` if the hospital is not in the control list or its slot is not in the layout.
    """
    slots = list(takewhile(lambda slot: f"code_{slot}" in bronze.columns, count(1)))
    slot = resolve_cpt_slot(slots, usual_slot)
    code, code_system = (
        elt(slot, *(col(f"code_{n}{suffix}") for n in slots))
        for suffix in ("", "_type")
    )
    # Unlike the per-hospital slot filter, this predicate can be pushed down to the scan.
    candidates = bronze.filter(" OR ".join(f"code_{n}_type = '{CPT}'" for n in slots))
    with_cpt_slot = candidates.join(
        control.select("hospital_key", "cpt_slot"), "hospital_key", "left"
    )
    return with_cpt_slot.filter(code_system == CPT).withColumn("cpt_code", code)


def tall_to_silver(
    bronze: DataFrame, control: DataFrame, usual_slot: int = DEFAULT_CPT_SLOT
) -> DataFrame:
    """Conform tall- or fixed-layout bronze rows to the silver schema."""
    return conform_to_schema(filter_cpt_rows(bronze, control, usual_slot), SILVER)


def wide_to_silver(bronze: DataFrame, control: DataFrame) -> DataFrame:
    """Conform wide-layout bronze rows to the silver schema, joining in hospital details from the control list."""
    enriched = bronze.join(
        control.select("hospital_key", *HOSPITAL_COLUMNS), "hospital_key", "left"
    )
    return conform_to_schema(
        filter_cpt_rows(enriched, control, usual_slot=1), SILVER, _TERM_SOURCES
    )


def commercial_to_silver(bronze: DataFrame) -> DataFrame:
    """Conform grouped-layout bronze rows to the silver schema, using only their commercial rates."""
    commercial_sources = {
        column: f"commercial_{field}" for column, field in _TERM_SOURCES.items()
    } | {"cpt_code": "code_1"}
    return conform_to_schema(
        bronze.filter(col("code_1_type") == CPT),
        SILVER,
        {**_GROUPED_SOURCES, **commercial_sources},
        PLACEHOLDER_PLAN,
    )


def plan_groups_to_silver(bronze: DataFrame, control: DataFrame) -> DataFrame:
    """Conform grouped-layout bronze rows to the silver schema, unpivoting every plan group so no rate is lost."""
    plans = unpivot_plan_groups(
        filter_cpt_rows(bronze, control, usual_slot=1), keep_unpriced=True
    )
    return conform_to_schema(
        plans, SILVER, {**_GROUPED_SOURCES, **_TERM_SOURCES}, PLACEHOLDER_PLAN
    )


def labelled_to_silver(bronze: DataFrame) -> DataFrame:
    """Conform labelled-layout bronze rows to the silver schema without filtering on code system."""
    return conform_to_schema(bronze, SILVER, {"cpt_code": "code_1"}, LABELLED_DEFAULTS)


def json_to_silver(documents: DataFrame) -> DataFrame:
    """Flatten parsed JSON files to one row per service, charge and payer, using each service's first CPT code."""
    items = documents.select(
        "file_id",
        "hospital_name",
        get("hospital_address", 0).alias("hospital_location"),
        "last_updated_on",
        inline("standard_charge_information"),
    )
    first_cpt = get(F.filter("code_information", lambda code: code["type"] == CPT), 0)
    cpt_items = items.filter(first_cpt.isNotNull()).withColumn(
        "cpt_code", first_cpt["code"]
    )
    return conform_to_schema(
        explode_payers(explode_charges(cpt_items)), SILVER_JSON_SCHEMA, _JSON_SOURCES
    )


def load_json_silver(documents: DataFrame, lake_path: str) -> DataFrame:
    """Overwrite the ``silver_json`` table from checkpointed ``documents`` and return it."""
    return publish(
        json_to_silver(repartition_item_chunks(documents)), f"{lake_path}/silver_json"
    )


def silver_from_tall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Write CPT-coded tall bronze rows to silver, using each hospital's configured code slot."""
    bronze = read_input(spark, data_dir, "bronze_tall", hospital)
    control = read_input(spark, data_dir, "control_list")
    silver = silver_folders(spark, resolve_output_folder(spark, output_dir))
    silver.replace_from(bronze, lambda df: tall_to_silver(df, control))
    return silver.read()


def silver_from_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Write CPT-coded grouped bronze rows to silver, with their commercial rates under a placeholder payer."""
    silver = silver_folders(spark, resolve_output_folder(spark, output_dir))
    silver.replace_from(
        read_input(spark, data_dir, "bronze_wide", hospital), commercial_to_silver
    )
    return silver.read()


def silver_from_plan_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Write CPT-coded grouped bronze rows to silver, including their Medicare and Medicaid rates."""
    bronze = read_input(spark, data_dir, "bronze_wide", hospital)
    control = read_input(spark, data_dir, "control_list")
    silver = silver_folders(spark, resolve_output_folder(spark, output_dir))
    silver.replace_from(bronze, lambda df: plan_groups_to_silver(df, control))
    return silver.read()


def silver_from_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write CPT-coded services from the JSON files to the ``silver_json`` table."""
    documents = materialize(
        parse_documents(read_json_input(spark, data_dir), CHARGE_FIELDS)
    )
    return load_json_silver(documents, resolve_output_folder(spark, output_dir))
