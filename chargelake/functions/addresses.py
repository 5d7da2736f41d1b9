"""Normalisation and parsing of US postal addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    initcap,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    trim,
)

from chargelake.functions.text import empty_to_null

ADDRESS_PARTS = ("hospital_street", "hospital_city", "hospital_state", "hospital_zip")

_ZIP_SUFFIX_PATTERN = r"\d{5}(?:-\d{4})?\z"
_STATE_BEFORE_ZIP_PATTERN = rf"(?:\A| )([A-Z]{{2}})[ ,]*{_ZIP_SUFFIX_PATTERN}"


def normalize_address(address: Column) -> Column:
    """Trim an address and normalise its delimiters to a comma followed by one space."""
    return regexp_replace(trim(address), " *[;,] *", ", ")


def extract_zip_code(address: Column) -> Column:
    """Return the trailing five- or nine-digit ZIP code of an address, or null if there is none."""
    return regexp_substr(address, lit(_ZIP_SUFFIX_PATTERN))


def parse_address(normalized: Column) -> dict[str, Column]:
    """Split a normalised address into street, city, two-letter state and ZIP code. Missing parts are null."""
    parts = split(normalized, ", ")
    street, city = (initcap(empty_to_null(get(parts, index))) for index in (0, 1))
    state = empty_to_null(regexp_extract(normalized, _STATE_BEFORE_ZIP_PATTERN, 1))
    return dict(
        zip(
            ADDRESS_PARTS,
            (street, city, state, extract_zip_code(normalized)),
            strict=True,
        )
    )
