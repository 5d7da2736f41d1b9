"""Text normalisation. Trimming removes only spaces; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)


def fold(text: Column | str) -> Column:
    """Trim and lowercase a string."""
    return lower(trim(text))


def fold_wording(text: Column | str) -> Column:
    """Collapse consecutive spaces, tabs and line breaks into one space, then trim and lowercase."""
    return fold(regexp_replace(text, r"[ \t\r\n]+", " "))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. All other values, including whitespace-only strings, are unchanged."""
    return nullif(text, lit(""))


def strip_bom(text: Column | str) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to files."""
    return regexp_replace(text, "\\A\N{BYTE ORDER MARK}", "")


def char_ngrams(text: Column | str, size: int) -> Column:
    """Return the distinct character n-grams of length ``size``, extracted in a single pass."""
    return array_distinct(regexp_extract_all(text, lit(rf"(?s)(?=(.{{{size}}}))."), 1))
