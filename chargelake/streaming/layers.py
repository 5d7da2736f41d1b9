"""Streaming loads from silver to stage and from stage to the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from chargelake.functions.hashing import DIGEST_TYPE, row_digest
from chargelake.operators.placement import repartition_by_key
from chargelake.plans.stage.cleaning import standard_style
from chargelake.plans.warehouse.star import Star, StarWarehouse
from chargelake.runtime import materialize, resolve_output_folder
from chargelake.schemas import AMOUNT_TYPES, CHARGE_COLUMNS, SILVER, STAGE, build_schema
from chargelake.sources.tables import stream_input
from chargelake.storage.hospital_folders import (
    HospitalPartitions,
    count_rows_per_hospital,
)
from chargelake.streaming.runner import start_stream

_STREAMED_STAGE_SCHEMA = build_schema(
    (*STAGE.names, "silver_digest"), silver_digest=DIGEST_TYPE, **AMOUNT_TYPES
)


class StageStream:
    """Deduplicates and cleans silver rows, then appends them to a stage table partitioned by hospital.

    Each stored row includes the digest of its source silver row. The table itself therefore holds the
    deduplication state, which stays consistent with the data even if a batch fails partway through.
    """

    def __init__(self, spark: SparkSession, lake_path: str):
        self.lake = lake_path
        self.folders = HospitalPartitions(
            spark, f"{lake_path}/stage_streamed", _STREAMED_STAGE_SCHEMA
        )

    def start(
        self, silver_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        writer = silver_df.writeStream.foreachBatch(
            lambda batch_df, _: self.take_in(batch_df)
        )
        return start_stream(writer, self.lake, "stage_streamed", interval)

    def take_in(self, silver_df: DataFrame) -> None:
        row_counts = count_rows_per_hospital(silver_df)
        incoming_df = silver_df.distinct().withColumn(
            "silver_digest", row_digest(*SILVER.names)
        )
        new_df = incoming_df.join(
            self.folders.read(row_counts), "silver_digest", "anti"
        )
        self.folders.append(
            repartition_by_key(standard_style(new_df), "hospital_key", row_counts)
        )

    def read(self) -> DataFrame:
        return self.folders.read().drop("silver_digest")


class StarStream:
    """Loads each micro-batch into the star schema. Replaying a batch inserts only the missing rows."""

    def __init__(self, spark: SparkSession, lake_path: str):
        self.lake = lake_path
        self.warehouse = StarWarehouse(spark, f"{lake_path}/star")

    def start(self, stage_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        writer = stage_df.select(*CHARGE_COLUMNS).writeStream.foreachBatch(
            lambda batch_df, _: self.take_in(batch_df)
        )
        return start_stream(writer, self.lake, "star", interval)

    def take_in(self, charges_df: DataFrame) -> None:
        self.warehouse.load(materialize(charges_df))


def summarize_procedure_usage(star: Star) -> DataFrame:
    """Return the procedure dimension with fact and distinct plan counts for each procedure."""
    usage_df = star.charge.groupBy("code_id").agg(
        count("*").alias("n_facts"), count_distinct("plan_id").alias("n_plans")
    )
    procedures_df = star.procedure.join(usage_df, "code_id").join(
        star.hospital, "hospital_id"
    )
    return procedures_df.select(
        "hospital_name",
        "cpt_code",
        "description",
        "hospital_id",
        "code_id",
        "n_facts",
        "n_plans",
    )


def stream_stage_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream silver rows into stage, cleaning them and deduplicating across batches."""
    stage_stream = StageStream(spark, resolve_output_folder(spark, output_dir))
    stage_stream.start(
        stream_input(spark, data_dir, "silver_charges", files_per_batch)
    ).awaitTermination()
    return stage_stream.read()


def stream_star_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream stage rows into the star schema and return fact and plan counts per procedure."""
    star_stream = StarStream(spark, resolve_output_folder(spark, output_dir))
    star_stream.start(
        stream_input(spark, data_dir, "stage_charges", files_per_batch)
    ).awaitTermination()
    return summarize_procedure_usage(star_stream.warehouse.read())
