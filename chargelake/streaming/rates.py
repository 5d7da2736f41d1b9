"""Streaming jobs that track current rates and alert on price changes."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lead, lit, map_from_arrays
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from chargelake.functions.amounts import is_valid_price
from chargelake.operators.dedup import last_per_step
from chargelake.operators.merge import upserted
from chargelake.plans.stage.editions import load_precedence
from chargelake.runtime import materialize, resolve_output_folder
from chargelake.schemas import (
    AMOUNT_TYPES,
    DOLLAR,
    ESTIMATE,
    GROSS,
    LINE_KEY,
    PERCENTAGE,
    RATE_KEY,
    build_schema,
)
from chargelake.sources.tables import stream_input
from chargelake.storage.hospital_folders import (
    HospitalPartitions,
    list_hospital_keys,
    filter_by_hospitals,
    count_rows_per_hospital,
)
from chargelake.storage.rate_buckets import RateBuckets
from chargelake.storage.tables import AppendTable
from chargelake.streaming.runner import start_stream

# Alert when the ratio of the new price to the previous price falls outside these thresholds.
PRICE_INCREASE_RATIO = 1.25
PRICE_DECREASE_RATIO = 0.8

_CURRENT_RATES_SCHEMA = build_schema(
    (*RATE_KEY, "last_updated_on", *LINE_KEY, GROSS, DOLLAR, PERCENTAGE, ESTIMATE),
    **AMOUNT_TYPES,
)

_ALERT_KEY = (*RATE_KEY, "load_id")
_ALERT_PRICE_TYPES = dict.fromkeys(
    ("old_price", "new_price", "price_ratio"), DoubleType()
)
_ALERTS_SCHEMA = build_schema(
    (*_ALERT_KEY, "previous_load_id", *_ALERT_PRICE_TYPES), **_ALERT_PRICE_TYPES
)
_LOAD_PRICES_SCHEMA = build_schema((*_ALERT_KEY, "price"), price=DoubleType())


class CurrentRates:
    """Maintains the latest price for each rate. A batch rewrites only the buckets that contain changed rates."""

    def __init__(self, spark: SparkSession, lake_path: str):
        self.lake = lake_path
        self.buckets = RateBuckets(
            spark, f"{lake_path}/current_rates", _CURRENT_RATES_SCHEMA
        )

    def start(self, stage_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        writer = stage_df.select(*_CURRENT_RATES_SCHEMA.names).writeStream.foreachBatch(
            lambda batch_df, _: self.take_in(batch_df)
        )
        return start_stream(writer, self.lake, "current_rates", interval)

    def take_in(self, batch_df: DataFrame) -> None:
        """Upsert the latest edition of each rate, so late-arriving older editions never overwrite newer data."""
        upsert_latest = partial(
            upserted, keys=RATE_KEY, precedence=["last_updated_on", *load_precedence()]
        )
        self.buckets.update(batch_df, count_rows_per_hospital(batch_df), upsert_latest)

    def read(self) -> DataFrame:
        return self.buckets.read().drop("line_no")


def _get_min_price_per_load(prices_df: DataFrame) -> DataFrame:
    """Return the minimum price per rate and load across batches. Each rate has few enough rows to fit in one task."""
    return last_per_step(prices_df, RATE_KEY, "load_id", [desc("price")])


def _get_last_two_prices(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    load_id_after_next = lead("load_id", 2).over(
        Window.partitionBy(*RATE_KEY).orderBy("load_id")
    )
    prices_df = _get_min_price_per_load(stored.unionByName(arrived))
    return (
        prices_df.withColumn("is_recent", load_id_after_next.isNull())
        .filter("is_recent")
        .drop("is_recent")
    )


def _detect_price_alerts(prices_df: DataFrame) -> DataFrame:
    """Return alerts where a rate's minimum price changes beyond the thresholds between consecutive loads."""
    rate_window = Window.partitionBy(*RATE_KEY).orderBy("load_id")
    comparison_df = _get_min_price_per_load(prices_df).select(
        *_ALERT_KEY,
        lag("load_id").over(rate_window).alias("previous_load_id"),
        lag("price").over(rate_window).alias("old_price"),
        col("price").alias("new_price"),
    )
    ratio = col("new_price") / col("old_price")
    return comparison_df.withColumn("price_ratio", ratio).filter(
        ~ratio.between(PRICE_DECREASE_RATIO, PRICE_INCREASE_RATIO)
    )


class PriceAlerts:
    """Maintains alerts for large price changes. After each batch, the alerts reflect all rows processed so far.

    A batch affects a hospital's alerts only from its earliest load in that batch onward. If that load is no older
    than the hospital's latest stored load, the last two prices per rate are enough to recompute the alerts.
    Only late-arriving loads require the hospital's full history.
    """

    def __init__(self, spark: SparkSession, lake_path: str):
        self.lake = lake_path
        self.history = AppendTable(
            spark, f"{lake_path}/price_alerts/load_prices", _LOAD_PRICES_SCHEMA
        )
        self.recent = RateBuckets(
            spark, f"{lake_path}/price_alerts/recent_prices", _LOAD_PRICES_SCHEMA
        )
        self.alerts = HospitalPartitions(
            spark, f"{lake_path}/price_alerts/alerts", _ALERTS_SCHEMA
        )

    def start(self, stage_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        prices_df = stage_df.filter(is_valid_price(DOLLAR)).select(
            *_ALERT_KEY, col(DOLLAR).alias("price")
        )
        return start_stream(
            prices_df.writeStream.foreachBatch(self.take_in),
            self.lake,
            "price_alerts",
            interval,
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch's prices and update the alerts. This operation is idempotent."""
        incoming_df = self.history.append_once(
            batch_df.groupBy(*_ALERT_KEY).agg(F.min("price").alias("price")), batch_id
        )
        hospital_stats = (
            incoming_df.groupBy("hospital_key")
            .agg(F.min("load_id"), count("*"))
            .collect()
        )
        if not hospital_stats:
            return
        hospital_keys, min_load_ids, counts = map(
            list, zip(*hospital_stats, strict=True)
        )
        min_load_id = map_from_arrays(lit(hospital_keys), lit(min_load_ids))[
            col("hospital_key")
        ]
        row_counts = dict(zip(hospital_keys, counts, strict=True))

        stored_df = self.recent.read(row_counts)
        if late_hospital_keys := list_hospital_keys(
            stored_df.filter(col("load_id") > min_load_id)
        ):
            stored_df = stored_df.unionByName(
                filter_by_hospitals(self.history.read(), late_hospital_keys)
            )
        self._revise(
            _detect_price_alerts(stored_df.unionByName(incoming_df)),
            row_counts,
            col("load_id") >= min_load_id,
        )
        self.recent.update(incoming_df, row_counts, _get_last_two_prices)

    def _revise(
        self, changes_df: DataFrame, hospital_keys: Collection[str], is_affected: Column
    ) -> None:
        """Replace the given hospitals' alerts that match ``is_affected`` with those in ``changes_df``.

        New alerts are appended. A partition is rewritten only if it contains an alert that is no longer valid.
        """
        valid_df = materialize(changes_df.filter(is_affected))
        stored_df = self.alerts.read(hospital_keys)
        stale_keys = list_hospital_keys(
            stored_df.filter(is_affected).subtract(valid_df)
        )
        new_df = filter_by_hospitals(
            valid_df.subtract(stored_df.filter(is_affected)),
            set(hospital_keys).difference(stale_keys),
        )
        self.alerts.append(new_df.hint("rebalance", "hospital_key"))
        if stale_keys:
            replacement_df = filter_by_hospitals(
                stored_df.filter(~is_affected).unionByName(valid_df), stale_keys
            )
            self.alerts.replace_gathered(
                replacement_df.hint("rebalance", "hospital_key"), stale_keys
            )

    def read(self) -> DataFrame:
        return self.alerts.read()


def stream_current_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of the latest price for each rate as loads arrive."""
    rates = CurrentRates(spark, resolve_output_folder(spark, output_dir))
    rates.start(
        stream_input(spark, data_dir, "stage_charges", files_per_batch)
    ).awaitTermination()
    return rates.read()


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert whenever a newly loaded negotiated price increases or decreases sharply."""
    alerts = PriceAlerts(spark, resolve_output_folder(spark, output_dir))
    alerts.start(
        stream_input(spark, data_dir, "stage_charges", files_per_batch)
    ).awaitTermination()
    return alerts.read()
