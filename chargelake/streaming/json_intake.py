"""Streaming ingestion of JSON charge files, deduplicated by content hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    flatten,
    lit,
    sha2,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from chargelake.operators.joins import broadcast_if_small
from chargelake.operators.placement import repartition_across_cores
from chargelake.plans.ingest.json_files import flatten_rates
from chargelake.runtime import resolve_output_folder, run_concurrently
from chargelake.schemas import build_schema
from chargelake.sources.json_documents import (
    CHARGE_FIELDS,
    split_valid_and_invalid_files,
    repartition_item_chunks,
)
from chargelake.sources.tables import stream_input
from chargelake.storage.tables import AppendTable
from chargelake.streaming.runner import start_stream

_COUNT_COLUMNS = ("n_items", "n_charges", "n_payer_rates")
_RECEIPTS_SCHEMA = build_schema(("text_sha256", "file_id"))
_CONTENTS_SCHEMA = build_schema(
    ("text_sha256", "status", "hospital_name", *_COUNT_COLUMNS),
    **dict.fromkeys(_COUNT_COLUMNS, LongType()),
)


class JsonIntake:
    """Log every received file, and either load the rates of each distinct document or quarantine it."""

    def __init__(self, spark: SparkSession, lake_path: str):
        self.lake = lake_path
        self.receipts = AppendTable(
            spark, f"{lake_path}/json_intake/receipts", _RECEIPTS_SCHEMA
        )
        self.contents = AppendTable(
            spark, f"{lake_path}/json_intake/contents", _CONTENTS_SCHEMA
        )
        self.rates = AppendTable(spark, f"{lake_path}/json_intake/rates")
        self.quarantine = AppendTable(spark, f"{lake_path}/json_intake/quarantine")

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(
            files.writeStream.foreachBatch(self.take_in),
            self.lake,
            "json_intake",
            interval,
        )

    def take_in(self, files: DataFrame, batch_id: int) -> None:
        """Ingest the files in a micro-batch whose content has not been processed before.

        ``contents`` is written last to keep replays idempotent: a batch replayed after a failure identifies the
        same files as new, and each table skips the batch if it has already been written.
        """
        file_hashes = files.select(
            sha2("json_text", 256).alias("text_sha256"), "file_id"
        )
        receipts = self.receipts.append_once(file_hashes, batch_id)
        deduplicated = receipts.groupBy("text_sha256").agg(
            F.min("file_id").alias("file_id")
        )
        new_files = broadcast_if_small(
            deduplicated.join(self.contents.read(), "text_sha256", "anti")
        )
        documents, invalid_files = split_valid_and_invalid_files(
            repartition_across_cores(
                files.join(new_files, "file_id", "semi"), "file_id"
            ),
            CHARGE_FIELDS,
        )
        run_concurrently(
            files.sparkSession,
            lambda: self.rates.append_once(
                flatten_rates(repartition_item_chunks(documents)), batch_id
            ),
            lambda: self.quarantine.append_once(invalid_files, batch_id),
        )
        summaries = (
            _summarize_documents(documents)
            .join(new_files, "file_id", "right")
            .fillna({"status": "broken"})
        )
        self.contents.append_once(summaries.drop("file_id"), batch_id)

    def register(self) -> DataFrame:
        """Return one row per content hash with its first file ID, number of copies and content summary."""
        copies = self.receipts.read().groupBy("text_sha256")
        copies = copies.agg(
            F.min("file_id").alias("first_file_id"), count("*").alias("n_copies")
        )
        return copies.join(self.contents.read(), "text_sha256")


def _summarize_documents(documents: DataFrame) -> DataFrame:
    items = col("standard_charge_information")
    charges = flatten(array_compact(items["standard_charges"]))
    payer_rates = flatten(array_compact(charges["payers_information"]))
    sizes = (
        coalesce(array_size(array_col), lit(0)).cast("long")
        for array_col in (items, charges, payer_rates)
    )
    counts = (
        size.alias(name) for size, name in zip(sizes, _COUNT_COLUMNS, strict=True)
    )
    return documents.select(
        "file_id", lit("ok").alias("status"), "hospital_name", *counts
    )


def stream_json_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest JSON charge files as a stream and return a summary of each distinct document."""
    intake = JsonIntake(spark, resolve_output_folder(spark, output_dir))
    intake.start(
        stream_input(spark, data_dir, "json_files", files_per_batch)
    ).awaitTermination()
    return intake.register()
