"""Flatten nested JSON charge files.

Rates, modifiers and hospital details are independent arrays, so each is flattened into its own table at its own
grain to avoid a Cartesian product of the three.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    explode_outer,
    inline,
    inline_outer,
    size,
    when,
)

from chargelake.functions.amounts import parse_amount
from chargelake.runtime import resolve_output_folder
from chargelake.sources.json_documents import (
    CHARGE_FIELDS,
    HEADER_FIELDS,
    MODIFIER_FIELDS,
    parse_documents,
    split_valid_and_invalid_files,
    repartition_item_chunks,
)
from chargelake.sources.tables import read_json_input
from chargelake.storage.tables import Table, commit_tables

_FILE_COLUMNS = ("file_id", "hospital_name", "last_updated_on", "version")


def _parse_amounts(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: parse_amount(col(name)) for name in columns})


def explode_charges(
    items: DataFrame, inline_fn: Callable[[str], Column] = inline
) -> DataFrame:
    """Explode the ``standard_charges`` array into one row per charge, with its struct fields as columns."""
    charges = items.select("*", inline_fn("standard_charges")).drop("standard_charges")
    return _parse_amounts(
        charges, "gross_charge", "discounted_cash", "minimum", "maximum"
    )


def explode_payers(charges: DataFrame) -> DataFrame:
    """Explode the ``payers_information`` array into one row per entry, keeping charges with no payers."""
    rates = charges.select("*", inline_outer("payers_information")).drop(
        "payers_information"
    )
    return _parse_amounts(rates, "estimated_amount", "standard_charge_percentage")


def _explode_coded_charges(
    documents: DataFrame, inline_fn: Callable[[str], Column]
) -> DataFrame:
    items = documents.select(*_FILE_COLUMNS, inline_fn("standard_charge_information"))
    codes = items.select(
        *_FILE_COLUMNS,
        "description",
        col("drug_information.unit").alias("drug_unit"),
        col("drug_information.type").alias("drug_type"),
        inline_fn("code_information").alias("code", "code_type"),
        "standard_charges",
    )
    return explode_charges(codes, inline_fn)


def flatten_rates(documents: DataFrame) -> DataFrame:
    """Return one row per service, code, charge and payer. An empty array at any level yields a row with nulls."""
    return explode_payers(_explode_coded_charges(documents, inline_outer))


def flatten_charges(documents: DataFrame) -> DataFrame:
    """Return one row per service, code and charge, excluding services with no codes or no charges."""
    return _explode_coded_charges(documents, inline).drop(
        "modifiers", "payers_information"
    )


def flatten_modifiers(documents: DataFrame) -> DataFrame:
    """Return one row per billing modifier and plan."""
    file_columns = ("file_id", "hospital_name", "last_updated_on")
    modifiers = documents.select(
        *file_columns,
        inline("modifier_information").alias(
            "modifier_code", "modifier_description", "payers"
        ),
    )
    payer_fields = inline("payers").alias(
        "payer_name", "plan_name", "payer_modifier_description"
    )
    return modifiers.select("*", payer_fields).drop("payers")


def flatten_headers(documents: DataFrame) -> DataFrame:
    """Return one row per file, location and address, with the file's affirmation, license and financial aid policy."""
    policies = array_compact("financial_aid_policy")
    return documents.withColumn(
        "hospital_location", explode_outer("hospital_location")
    ).select(
        *_FILE_COLUMNS,
        "hospital_location",
        explode_outer("hospital_address").alias("hospital_address"),
        col("affirmation.affirmation").alias("affirmation_text"),
        col("affirmation.confirm_affirmation").alias("affirmation_confirmed"),
        col("license_information.license_number"),
        col("license_information.state").alias("license_state"),
        when(size(policies) > 0, array_join(policies, "\n")).alias(
            "financial_aid_policy"
        ),
    )


def load_json_files(files: DataFrame, lake_path: str) -> DataFrame:
    """Parse ``files`` once, overwrite the rate, header, modifier and quarantine tables, and return the rates."""
    spark = files.sparkSession
    documents, invalid_files = split_valid_and_invalid_files(
        files, HEADER_FIELDS, MODIFIER_FIELDS, CHARGE_FIELDS
    )
    rates = flatten_rates(repartition_item_chunks(documents))
    rates_table = Table(spark, f"{lake_path}/bronze/json_rates", rates.schema)
    commit_tables(
        {
            rates_table: rates,
            Table(spark, f"{lake_path}/bronze/json_headers"): flatten_headers(
                documents
            ),
            Table(spark, f"{lake_path}/bronze/json_modifiers"): flatten_modifiers(
                documents
            ),
            Table(spark, f"{lake_path}/quarantine/json"): invalid_files,
        }
    )
    return rates_table.read()


def ingest_json_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest JSON charge files at payer-rate grain, preserving every service and quarantining invalid files."""
    return load_json_files(
        read_json_input(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def json_charges_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coded services in the JSON files with their gross, cash, minimum and maximum prices."""
    return flatten_charges(
        parse_documents(read_json_input(spark, data_dir), CHARGE_FIELDS)
    )


def json_modifiers_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing modifiers in the JSON files with their effect on payment under each plan."""
    return flatten_modifiers(
        parse_documents(read_json_input(spark, data_dir), MODIFIER_FIELDS)
    )


def json_hospital_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations, addresses, affirmation and license from each JSON file."""
    return flatten_headers(
        parse_documents(read_json_input(spark, data_dir), HEADER_FIELDS)
    )
