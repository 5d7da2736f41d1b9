"""Normalize contract rates to one comparable dollar amount per charge line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from chargelake.functions.amounts import is_usable_amount
from chargelake.schemas import (
    DOLLAR,
    ESTIMATE,
    GROSS,
    LINE_KEY,
    PERCENTAGE,
    PLAN_COLUMNS,
)
from chargelake.sources.tables import read_input


def with_effective_rate(charges: DataFrame) -> DataFrame:
    """Add ``effective_rate`` and its ``rate_source``.

    Uses the negotiated dollar amount, falling back to a percentage of the list price and then to the estimate.
    """
    percentage = when((col(PERCENTAGE) > 0) & (col(PERCENTAGE) <= 100), col(PERCENTAGE))
    candidates = {
        "dollar": when(is_usable_amount(DOLLAR), col(DOLLAR)),
        "percentage": when(is_usable_amount(GROSS), col(GROSS) * percentage / 100),
        "estimate": when(is_usable_amount(ESTIMATE), col(ESTIMATE)),
    }
    source = coalesce(
        *(when(rate.isNotNull(), name) for name, rate in candidates.items()),
        lit("none")
    )
    return charges.withColumns(
        {"effective_rate": coalesce(*candidates.values()), "rate_source": source}
    )


def effective_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective rate of each staged charge line from its dollar amount, percentage or estimate."""
    charges = with_effective_rate(read_input(spark, data_dir, "stage_charges"))
    columns = (
        *LINE_KEY,
        "hospital_key",
        "cpt_code",
        *PLAN_COLUMNS,
        "effective_rate",
        "rate_source",
    )
    return charges.select(*columns).distinct()
