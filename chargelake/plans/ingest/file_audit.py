"""Metadata extraction, layout detection and validation for delivered CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    substr,
)

from chargelake.functions.text import empty_to_null
from chargelake.plans.ingest.delivery import PREAMBLE_RECORDS, Delivery
from chargelake.plans.ingest.layouts import infer_layout
from chargelake.runtime import resolve_output_folder
from chargelake.sources.csv_records import (
    FILE_KEY,
    get_leading_records,
    peek_lines,
    read_records,
)
from chargelake.sources.tables import read_input
from chargelake.storage.tables import publish

PREVIEW_LINES = 5

_PREAMBLE_NAMES = ("hospital_name", "last_updated_on", "version", "hospital_address")
_LICENSE_PREFIX = "license_number|"


def read_preambles(lines: DataFrame) -> DataFrame:
    """Parse each file's preamble, with field names in the first record and their values in the second."""
    preambles = (
        get_leading_records(read_records(lines), PREAMBLE_RECORDS)
        .groupBy(*FILE_KEY)
        .agg(
            expr("max(cells) FILTER (WHERE record_no = 1) AS names"),
            expr("max(cells) FILTER (WHERE record_no = 2) AS stated"),
        )
        .filter("stated IS NOT NULL AND array_contains(names, 'hospital_name')")
    )

    def get_value(name: Column) -> Column:
        return empty_to_null(
            get("stated", array_position("names", name).cast("int") - 1)
        )

    license_field = get(
        F.filter("names", lambda name: name.startswith(_LICENSE_PREFIX)), 0
    )
    return preambles.select(
        *FILE_KEY,
        *(get_value(lit(name)).alias(name) for name in _PREAMBLE_NAMES),
        get_value(license_field).alias("license_number"),
        empty_to_null(substr(license_field, lit(len(_LICENSE_PREFIX) + 1))).alias(
            "license_state"
        ),
    )


def audit_files(delivery: Delivery) -> DataFrame:
    """Return each file's status and its valid and malformed record counts, which are null if it has no header."""
    counts = (
        delivery.data_records()
        .filter("NOT swallowed")
        .groupBy(*FILE_KEY)
        .agg(
            expr("count_if(defect IS NULL) AS good_records"),
            expr("count(defect) AS bad_records"),
        )
    )
    return delivery.files.join(counts, list(FILE_KEY), "left").selectExpr(
        *FILE_KEY,
        "file_layout",
        "status",
        "n_lines",
        "n_columns",
        *(
            f"if(header IS NULL, NULL, coalesce({name}, 0)) AS {name}"
            for name in ("good_records", "bad_records")
        ),
    )


def detect_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's raw ``first_lines`` and the ``detected_layout`` inferred from its header."""
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    previews = (
        peek_lines(lines, PREVIEW_LINES)
        .groupBy(*FILE_KEY)
        .agg(array_join(sorted_lines, "\n").alias("first_lines"))
    )
    headers = (
        get_leading_records(read_records(lines), PREAMBLE_RECORDS + 1)
        .groupBy(*FILE_KEY)
        .agg(
            expr("max(cells) FILTER (WHERE record_no = 1) AS labels"),
            expr(
                f"max(cells) FILTER (WHERE record_no = {PREAMBLE_RECORDS + 1}) AS header"
            ),
        )
    )
    detected_layout = infer_layout(col("labels"), col("header")).alias(
        "detected_layout"
    )
    return previews.join(headers, list(FILE_KEY), "left").select(
        *FILE_KEY, "first_lines", detected_layout
    )


def file_layout_detect(
    spark: SparkSession, data_dir: str, hospital: str | None = None
) -> DataFrame:
    """Preview each CSV file and infer its layout from the header, to populate or validate the control list."""
    listed_layouts = read_input(spark, data_dir, "control_list").selectExpr(
        "hospital_key", "file_layout AS listed_layout"
    )
    files = detect_layouts(read_input(spark, data_dir, "csv_lines", hospital)).join(
        listed_layouts, "hospital_key", "left"
    )
    return files.withColumn("agrees", expr("detected_layout <=> listed_layout"))


def file_preamble_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hospital name, date, version, address and license from each CSV file's preamble."""
    return read_preambles(read_input(spark, data_dir, "csv_lines"))


def file_schema_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the header and records of every CSV file, and write each file's column names for inspection."""
    delivery = Delivery.parse(
        read_input(spark, data_dir, "csv_lines"),
        read_input(spark, data_dir, "control_list"),
    )
    columns = delivery.files.select(
        *FILE_KEY, posexplode("header").alias("column_index", "column_name")
    )
    publish(columns, f"{resolve_output_folder(spark, output_dir)}/audit/file_columns")
    return audit_files(delivery)
