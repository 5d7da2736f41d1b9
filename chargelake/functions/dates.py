"""Date parsing for hospital charge files."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, try_to_date, when

ISO_FORMAT = "yyyy-MM-dd"

# Supported date formats, each mapped to a regex that the entire string must match.
DATE_FORMATS = {
    "M/d/yyyy": r"\d{1,2}/\d{1,2}/(?!0000)\d{4}",
    "MM-dd-yyyy": r"\d{2}-\d{2}-(?!0000)\d{4}",
    ISO_FORMAT: r"(?!0000)\d{4}-\d{2}-\d{2}",
}


def parse_date(text: Column, formats: Iterable[str] = tuple(DATE_FORMATS)) -> Column:
    """Parse a valid calendar date in one of ``formats``. Return null for anything else, including padded strings."""
    return coalesce(
        *(
            when(text.rlike(rf"\A{DATE_FORMATS[fmt]}\z"), try_to_date(text, fmt))
            for fmt in formats
        )
    )


def to_iso_date_string(text: Column) -> Column:
    """Convert a date in any supported format to a ``yyyy-MM-dd`` string, which sorts chronologically."""
    return parse_date(text).cast("string")
