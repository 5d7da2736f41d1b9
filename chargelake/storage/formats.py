"""Support for non-Parquet table formats, delegated to the data sources available in the session."""

from pyspark.sql import SparkSession

from chargelake.storage.folders import SPARK_ERRORS

PARQUET = "parquet"

# The default CSV options lose surrounding whitespace, line breaks, and the distinction between null and empty strings.
_LOSSLESS_OPTIONS = {
    "csv": {
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}

_MISSING_SOURCE_MARKERS = ("DATA_SOURCE_NOT_FOUND", "Failed to find data source")


def get_format_options(table_format: str) -> dict[str, str]:
    return _LOSSLESS_OPTIONS.get(table_format, {})


def has_format(spark: SparkSession, table_format: str) -> bool:
    """Check whether the session has a data source for the format by loading an empty list of paths."""
    try:
        spark.read.format(table_format).schema("value STRING").load([])
    except SPARK_ERRORS as error:
        return not any(marker in str(error) for marker in _MISSING_SOURCE_MARKERS)
    return True


def require_format(spark: SparkSession, table_format: str) -> str:
    """Return the lowercase format name, or raise if the session has no data source for it."""
    if not has_format(spark, table_format):
        raise ValueError(
            f"This session has no source for the table format {table_format!r}"
        )
    return table_format.lower()
