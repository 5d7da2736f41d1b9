"""Stage summaries maintained incrementally from partial aggregates, without rescanning earlier rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    count_distinct,
    datediff,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType

from chargelake.functions.dates import ISO_FORMAT, parse_date
from chargelake.operators.joins import build_pruning_filter
from chargelake.operators.partial_totals import (
    combined_mean,
    compute_partial_aggregates,
)
from chargelake.runtime import materialize, resolve_output_folder
from chargelake.schemas import DOLLAR, LINE_KEY, PERCENTAGE, PLAN_COLUMNS, build_schema
from chargelake.sources.tables import stream_input
from chargelake.storage.tables import AppendTable, Table
from chargelake.streaming.runner import start_stream

LATE_AFTER_DAYS = 90

_AVERAGES = {"avg_negotiated_dollar": DOLLAR, "avg_negotiated_pct": PERCENTAGE}
_PAYER_SUMMARY_SCHEMA = build_schema(
    (*PLAN_COLUMNS, "n_lines", "num_hospitals", *_AVERAGES),
    n_lines=LongType(),
    num_hospitals=LongType(),
    **dict.fromkeys(_AVERAGES, DoubleType()),
)

_SEGMENT_KEY = ("week_start", "hospital_key", "load_id", "stretch_id")
_VOLUME_COLUMNS = ("n_rows", "n_lines", "n_late_lines")
_SEGMENTS_SCHEMA = build_schema(
    (*_SEGMENT_KEY, *_VOLUME_COLUMNS),
    week_start=DateType(),
    **dict.fromkeys(_VOLUME_COLUMNS, LongType()),
)


class PayerSummary:
    """Maintains line counts, hospital counts and average negotiated rates per plan, counting each line once.

    Each batch appends partial aggregates per plan and hospital. The summary is rebuilt from those aggregates alone.
    """

    def __init__(self, spark: SparkSession, lake_path: str):
        self.lake = lake_path
        self.counted_lines = AppendTable(
            spark, f"{lake_path}/live_payers/counted_lines", build_schema(LINE_KEY)
        )
        self.totals = AppendTable(spark, f"{lake_path}/live_payers/totals")
        self.summary = Table(
            spark, f"{lake_path}/live_payers/summary", _PAYER_SUMMARY_SCHEMA
        )

    def start(self, stage_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        lines_df = stage_df.select(
            *LINE_KEY, "hospital_key", *PLAN_COLUMNS, *_AVERAGES.values()
        )
        return start_stream(
            lines_df.writeStream.foreachBatch(self.take_in),
            self.lake,
            "live_payers",
            interval,
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate a batch's new lines. They are marked as counted only afterwards, so a failure loses no data."""
        new_df = batch_df.distinct()
        if self.counted_lines.exists():
            counted_df = self.counted_lines.read().filter(
                build_pruning_filter(batch_df, "load_id")
            )
            new_df = new_df.join(counted_df.distinct(), list(LINE_KEY), "anti")
        new_df = materialize(new_df)
        self.totals.append_once(
            compute_partial_aggregates(
                new_df, [*PLAN_COLUMNS, "hospital_key"], _AVERAGES.values()
            ),
            batch_id,
        )
        self.counted_lines.append_once(new_df.select(*LINE_KEY), batch_id)

        totals_by_plan = self.totals.read().groupBy(*PLAN_COLUMNS)
        counts = F.sum("n_rows").alias("n_lines"), count_distinct("hospital_key").alias(
            "num_hospitals"
        )
        means = (
            combined_mean(amount_col).alias(output_col)
            for output_col, amount_col in _AVERAGES.items()
        )
        self.summary.replace(totals_by_plan.agg(*counts, *means))


class LoadVolume:
    """Tracks weekly counts of rows, distinct lines, loads and late-arriving lines per hospital."""

    def __init__(self, spark: SparkSession, lake_path: str):
        self.lake = lake_path
        self.stretches = AppendTable(
            spark, f"{lake_path}/load_volume", _SEGMENTS_SCHEMA
        )

    def start(self, stage_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Count distinct lines exactly with one bit of state each, using a bitmap per 32,768-line segment of a load."""
        loaded_on = col("loaded_at").cast("date")
        is_late = (
            datediff(loaded_on, parse_date(col("last_updated_on"), [ISO_FORMAT]))
            > LATE_AFTER_DAYS
        )
        bit_position = bitmap_bit_position("line_no")
        segments_df = (
            stage_df.withColumn("week_start", trunc(loaded_on, "week"))
            .withColumn("stretch_id", bitmap_bucket_number("line_no"))
            .groupBy(*_SEGMENT_KEY)
            .agg(
                count("*").alias("n_rows"),
                bitmap_count(bitmap_construct_agg(bit_position)).alias("n_lines"),
                bitmap_count(bitmap_construct_agg(when(is_late, bit_position))).alias(
                    "n_late_lines"
                ),
            )
        )
        writer = segments_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.stretches.append(batch_df)
        )
        return start_stream(writer, self.lake, "load_volume", interval)

    def by_week(self) -> DataFrame:
        """Sum the latest segment counts by week and hospital.

        Counts never decrease, so the maximum is the latest value and replayed batches do not affect the result.
        """
        latest_df = (
            self.stretches.read()
            .groupBy(*_SEGMENT_KEY)
            .agg(*(F.max(name).alias(name) for name in _VOLUME_COLUMNS))
        )
        return latest_df.groupBy("week_start", "hospital_key").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_lines").alias("n_lines"),
            count_distinct("load_id").alias("n_loads"),
            F.sum("n_late_lines").alias("n_late_lines"),
        )


def stream_payer_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the payer summary incrementally as loads arrive."""
    payers = PayerSummary(spark, resolve_output_folder(spark, output_dir))
    payers.start(
        stream_input(spark, data_dir, "stage_charges", files_per_batch)
    ).awaitTermination()
    return payers.summary.read()


def stream_load_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor weekly load volume, duplicate rows and late-arriving editions for each hospital."""
    volume = LoadVolume(spark, resolve_output_folder(spark, output_dir))
    volume.start(
        stream_input(spark, data_dir, "stage_charges", files_per_batch)
    ).awaitTermination()
    return volume.by_week()
