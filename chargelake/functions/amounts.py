"""Parsing and validation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

INFINITY = float("inf")

# Hospitals report this value when no estimate is available.
NO_ESTIMATE_SENTINEL = 999_999_999

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces. Return null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``5d`` and hexadecimal numbers.
    """
    amount = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(amount), amount)


def is_finite(amount: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(amount) < INFINITY


def is_valid_price(col_name: str) -> Column:
    """Check whether an amount is positive and finite."""
    return (col(col_name) > 0) & (col(col_name) < INFINITY)


def is_usable_amount(col_name: str) -> Column:
    """Check whether an amount is positive and below ``NO_ESTIMATE_SENTINEL``."""
    return (col(col_name) > 0) & (col(col_name) < NO_ESTIMATE_SENTINEL)
