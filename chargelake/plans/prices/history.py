"""Track price changes across editions. Editions are ordered by edition date, never by arrival time."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    median,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType

from chargelake.functions.amounts import is_valid_price
from chargelake.operators.dedup import last_per_key, last_per_step
from chargelake.operators.joins import broadcast_if_small
from chargelake.plans.stage.editions import (
    EDITION_KEY,
    load_precedence,
    split_into_batches,
)
from chargelake.runtime import resolve_output_folder
from chargelake.schemas import DOLLAR, GROSS, LINE_KEY, RATE_KEY, build_schema
from chargelake.sources.tables import read_input
from chargelake.storage.hospital_folders import (
    HospitalPartitions,
    list_hospital_keys,
    filter_by_hospitals,
    count_rows_per_hospital,
)
from chargelake.storage.tables import AppendTable

QUARTER_ENDS = tuple(
    f"{year}-{day}"
    for year in (2024, 2025)
    for day in ("03-31", "06-30", "09-30", "12-31")
)

_STATED_PRICES_SCHEMA = build_schema(
    (*RATE_KEY, "last_updated_on", *LINE_KEY, "price"), price=DoubleType()
)
_VERSIONS_SCHEMA = build_schema(
    (*RATE_KEY, "valid_from", "valid_to", "price", "is_current"),
    price=DoubleType(),
    is_current=BooleanType(),
)


def build_edition_timeline(df: DataFrame) -> DataFrame:
    """List each hospital's dated editions with the ``previous_edition`` and ``next_edition`` of each."""
    editions = df.filter("last_updated_on IS NOT NULL").select(*EDITION_KEY).distinct()
    hospital_window = Window.partitionBy("hospital_key").orderBy("last_updated_on")
    return editions.select(
        *EDITION_KEY,
        lag("last_updated_on").over(hospital_window).alias("previous_edition"),
        lead("last_updated_on").over(hospital_window).alias("next_edition"),
    )


def find_latest_changes(stage: DataFrame) -> DataFrame:
    """List the rates added, removed or repriced between each hospital's last two editions."""
    last_two_editions = (
        build_edition_timeline(stage)
        .filter("next_edition IS NULL AND previous_edition IS NOT NULL")
        .selectExpr(
            "hospital_key",
            "previous_edition AS old_edition",
            "last_updated_on AS new_edition",
        )
    )

    def get_edition_record(edition_col: str) -> Column:
        record = struct(*load_precedence(), col(DOLLAR).alias("price"))
        return F.max(when(col("last_updated_on") == col(edition_col), record))

    rates = (
        stage.join(broadcast_if_small(last_two_editions), "hospital_key")
        .filter("last_updated_on IN (old_edition, new_edition)")
        .groupBy(*RATE_KEY, "old_edition", "new_edition")
        .agg(
            get_edition_record("old_edition").alias("old"),
            get_edition_record("new_edition").alias("new"),
        )
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(expr("old.price IS DISTINCT FROM new.price"), "changed")
    )
    change_cols = {
        "change_type": change_type,
        "old_price": col("old.price"),
        "new_price": col("new.price"),
        "price_ratio": when(
            is_valid_price("old.price") & is_valid_price("new.price"),
            expr("new.price / old.price"),
        ),
    }
    return (
        rates.withColumns(change_cols)
        .filter("change_type IS NOT NULL")
        .drop("old", "new")
    )


def _build_price_versions(published_prices: DataFrame) -> DataFrame:
    """Collapse consecutive editions in which a rate has the same price into one SCD Type 2 row.

    ``published_prices`` has only a few rows per rate and edition, so partitioning by rate key does not risk skew.
    """
    prices = last_per_step(
        published_prices, RATE_KEY, "last_updated_on", load_precedence()
    )
    prices = prices.join(
        broadcast_if_small(build_edition_timeline(published_prices)), list(EDITION_KEY)
    )

    rate_window = Window.partitionBy(*RATE_KEY).orderBy("last_updated_on")

    def is_same_version(offset_fn: Callable[[str], Column], edition_col: str) -> Column:
        is_adjacent = (
            offset_fn("last_updated_on").over(rate_window) == col(edition_col)
        ).eqNullSafe(True)
        return is_adjacent & offset_fn("price").over(rate_window).eqNullSafe(
            col("price")
        )

    with_boundaries = prices.withColumns(
        {
            "opens": ~is_same_version(lag, "previous_edition"),
            "closes": ~is_same_version(lead, "next_edition"),
        }
    )
    valid_from = F.max(when(col("opens"), col("last_updated_on"))).over(rate_window)
    return (
        with_boundaries.withColumn("valid_from", valid_from)
        .filter("closes")
        .selectExpr(
            *RATE_KEY,
            "valid_from",
            "next_edition AS valid_to",
            "price",
            "next_edition IS NULL AS is_current",
        )
    )


class RateHistory:
    """SCD Type 2 history of every rate (``versions``) and the published prices it is derived from (``stated``).

    A late-arriving edition can split an existing version, and a corrected load can merge versions again. The
    published prices are therefore retained, and versions are rebuilt from them for each hospital a load affects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stated = AppendTable(spark, f"{path}/stated_prices", _STATED_PRICES_SCHEMA)
        self.versions = HospitalPartitions(spark, f"{path}/versions", _VERSIONS_SCHEMA)

    def apply(self, batch: DataFrame) -> None:
        """Apply a batch of loads, which may arrive out of order. Reapplying a load leaves the versions unchanged."""
        dated_rows = batch.filter("last_updated_on IS NOT NULL").withColumnRenamed(
            DOLLAR, "price"
        )
        prices = dated_rows.select(*_STATED_PRICES_SCHEMA.names)
        appended = self.stated.append(
            last_per_key(prices, [*RATE_KEY, "last_updated_on"], load_precedence())
        )
        affected_prices = filter_by_hospitals(
            self.stated.read(), list_hospital_keys(appended)
        )
        self.versions.replace_hospitals(
            _build_price_versions(affected_prices),
            count_rows_per_hospital(affected_prices),
        )


def get_list_prices_as_of(stage: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Return each code's median list price across hospitals, using the editions in effect on each ISO date."""
    effective_editions = (
        build_edition_timeline(stage)
        .withColumn("as_of", explode(lit(list(dates))))
        .filter(
            "last_updated_on <= as_of AND (next_edition IS NULL OR next_edition > as_of)"
        )
        .select(*EDITION_KEY, to_date("as_of").alias("as_of_date"))
    )
    prices = (
        stage.filter(col("cpt_code").isNotNull() & is_valid_price(GROSS))
        .groupBy(*EDITION_KEY, "cpt_code")
        .agg(expr(f"avg(DISTINCT {GROSS}) AS price"))
    )
    # Each group has only one price per hospital, so an exact median is safe.
    return (
        prices.join(effective_editions, list(EDITION_KEY))
        .groupBy("as_of_date", "cpt_code")
        .agg(count("*").alias("n_hospitals"), median("price").alias("median_gross"))
    )


def edition_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rates that each hospital added, removed or repriced between its last two editions."""
    return find_latest_changes(read_input(spark, data_dir, "stage_charges"))


def rate_history_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Build the rate history incrementally in ``runs`` batches and return each version with its validity dates."""
    history = RateHistory(
        spark, f"{resolve_output_folder(spark, output_dir)}/rate_history"
    )
    for batch in split_into_batches(read_input(spark, data_dir, "stage_charges"), runs):
        history.apply(batch)
    return history.versions.read()


def quarterly_price_trend(
    spark: SparkSession, data_dir: str, dates: Sequence[str] = QUARTER_ENDS
) -> DataFrame:
    """Return each procedure code's median list price as of every quarter end."""
    return get_list_prices_as_of(read_input(spark, data_dir, "stage_charges"), dates)
