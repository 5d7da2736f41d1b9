"""Archive prices that hospitals no longer list, so that the marts exclude them from averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, lower, when

from chargelake.functions.hashing import row_digest
from chargelake.plans.stage.editions import current_rows
from chargelake.plans.warehouse.star import (
    Star,
    StarWarehouse,
    named_facts,
    open_working_copy,
)
from chargelake.runtime import materialize_to_scratch
from chargelake.schemas import DOLLAR, MEASURES, PLAN_COLUMNS, STAR_CHARGE
from chargelake.sources.tables import read_input
from chargelake.storage.tables import commit_tables

_PRICE_COLUMNS = (
    "hospital_name",
    "cpt_code",
    "description",
    "setting",
    *PLAN_COLUMNS,
    *MEASURES,
)
_REPORT_COLUMNS = ("charge_id", "hospital_id", DOLLAR)


def get_listed_prices(stage: DataFrame) -> DataFrame:
    """Return the hospital name and row hash of every distinct price in each hospital's latest edition."""
    current = current_rows(stage).withColumn("setting", lower("setting"))
    return current.select(
        "hospital_name", row_digest(*_PRICE_COLUMNS).alias("price")
    ).distinct()


def _classify_facts(star: Star, listed_prices: DataFrame) -> DataFrame:
    """Join facts to their dimensions and add the ``status`` that applies until they are archived."""
    dimensions = {
        name: getattr(star, name).withColumn(f"has_{name}", lit(True))
        for name in Star._fields[1:]
    }
    staged_hospitals = listed_prices.select(
        "hospital_name", lit(True).alias("is_delivered")
    ).distinct()
    status = (
        when(
            expr(" OR ".join(f"has_{name} IS NULL" for name in dimensions)),
            "unresolved",
        )
        .when(isnull("is_delivered"), "not_delivered")
        .otherwise("current")
    )
    facts = named_facts(star._replace(**dimensions)).join(
        staged_hospitals, "hospital_name", "left"
    )
    return facts.withColumn("status", status)


def archive_unlisted_facts(warehouse: StarWarehouse, listed_prices: DataFrame) -> None:
    """Archive facts missing from their hospital's delivered price list. Facts with unresolved foreign keys are kept.

    The fact table and the archive commit together, so every fact is in exactly one of them even after a crash.
    """
    star = warehouse.read()
    candidates = _classify_facts(star, listed_prices).filter("status = 'current'")
    hashed = candidates.select(
        *STAR_CHARGE.names, row_digest(*_PRICE_COLUMNS).alias("price")
    )
    stale = materialize_to_scratch(
        hashed.join(listed_prices, "price", "anti").drop("price")
    )
    if not stale.isEmpty():
        remaining = star.charge.join(stale, "charge_id", "anti")
        commit_tables(
            {warehouse.charge.table: remaining}, appending={warehouse.archive: stale}
        )


def star_retire_stale_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """In a working copy of the star schema, archive prices missing from the latest editions and return fact statuses.

    A fact is ``unresolved`` if one of its foreign keys has no matching dimension row, ``not_delivered`` if stage has
    no current rows for its hospital name, and otherwise ``current`` or ``retired``.
    """
    warehouse = open_working_copy(spark, data_dir, output_dir)
    listed_prices = materialize_to_scratch(
        get_listed_prices(read_input(spark, data_dir, "stage_charges"))
    )
    archive_unlisted_facts(warehouse, listed_prices)
    retired = warehouse.archive.read().select(*_REPORT_COLUMNS, lit("retired"))
    return (
        _classify_facts(warehouse.read(), listed_prices)
        .select(*_REPORT_COLUMNS, "status")
        .union(retired)
    )
