"""Resumable batch cleaning of all silver hospital partitions, skipping any that are unreadable."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from chargelake.plans.silver.conform import silver_folders
from chargelake.plans.stage.cleaning import clean, stage_folders
from chargelake.runtime import resolve_output_folder
from chargelake.sources.control import is_enabled
from chargelake.sources.tables import is_external_input, read_input
from chargelake.storage.folders import SPARK_ERRORS, is_unreadable_file_error
from chargelake.storage.hospital_folders import (
    HospitalPartitions,
    count_rows_per_hospital,
)
from chargelake.storage.run_log import DEFAULT_RUN, HOSPITALS_PER_COMMIT, RunLog
from chargelake.storage.tables import publish

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchCleaner:
    """Cleans silver partitions into stage. Rerunning with the same log resumes; a new log starts over."""

    silver: HospitalPartitions
    stage: HospitalPartitions
    log: RunLog

    def run(self, hospitals_per_commit: int = HOSPITALS_PER_COMMIT) -> None:
        """Clean the partitions not yet logged as written, in batches. Previously unreadable ones are retried."""
        self._clean_pending(self.silver.folders(), hospitals_per_commit)

    def run_on(
        self, source_df: DataFrame, hospitals_per_commit: int = HOSPITALS_PER_COMMIT
    ) -> None:
        """Write ``source_df`` to silver by hospital, unless this run already has, then clean those partitions."""
        if not (row_counts := self.log.counts("laid_out")):
            row_counts = count_rows_per_hospital(source_df)
            self.silver.replace_hospitals(source_df, row_counts)
            self.log.record(laid_out=row_counts)
        self._clean_pending(row_counts, hospitals_per_commit)

    def report(self, control: DataFrame) -> DataFrame:
        """Return the status and row counts of every hospital that has a partition or is enabled in the control list."""
        enabled_hospitals = control.filter(is_enabled()).select("hospital_key")
        logged_counts = self.log.by_hospital("loaded", "written", "unreadable").join(
            enabled_hospitals, "hospital_key", "full"
        )
        status = (
            when(col("written").isNotNull(), "cleaned")
            .when(col("unreadable").isNotNull(), "unreadable")
            .otherwise("missing")
        )
        return (
            logged_counts.withColumn("status", status)
            .fillna(0)
            .selectExpr(
                "hospital_key",
                "status",
                "loaded AS rows_loaded",
                "written AS rows_written",
                "loaded - written AS rows_dropped",
            )
        )

    def _clean_pending(
        self, hospitals: Collection[str], hospitals_per_commit: int
    ) -> None:
        for batch in batched(
            sorted(set(hospitals) - self.log.counts("written").keys()),
            hospitals_per_commit,
        ):
            self._clean_or_isolate(batch)

    def _clean_or_isolate(self, hospitals: Sequence[str]) -> None:
        """Clean the hospitals in one job. If a file is unreadable, bisect the batch to isolate its partition."""
        try:
            self._clean(hospitals)
        except SPARK_ERRORS as error:
            if not is_unreadable_file_error(error):
                raise
            if len(hospitals) == 1:
                logger.warning(
                    "Skipping %s, whose silver folder cannot be read", hospitals[0]
                )
                self.log.record(unreadable={hospitals[0]: 0})
            else:
                midpoint = len(hospitals) // 2
                self._clean_or_isolate(hospitals[:midpoint])
                self._clean_or_isolate(hospitals[midpoint:])

    def _clean(self, hospitals: Sequence[str]) -> None:
        silver_df = self.silver.read(hospitals)
        row_counts = count_rows_per_hospital(silver_df, hospitals)
        self.stage.replace_gathered(clean(silver_df, sizes=row_counts), row_counts)
        self.log.record(
            loaded=row_counts,
            written=count_rows_per_hospital(self.stage.read(hospitals), hospitals),
        )


def stage_clean_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str = DEFAULT_RUN,
) -> DataFrame:
    """Clean all silver partitions into stage, resuming any interrupted run, and return a per-hospital report.

    A new ``run_name`` reprocesses everything. If the silver input is external to the output folder, each new run
    first copies it there, partitioned by hospital.
    """
    lake_path = resolve_output_folder(spark, output_dir)
    silver = silver_folders(spark, lake_path)
    cleaner = BatchCleaner(
        silver,
        stage_folders(spark, lake_path),
        RunLog(spark, f"{lake_path}/logs/clean_batch/{run_name}"),
    )
    if (
        is_external_input(spark, data_dir, "silver_charges", silver.folder)
        or not silver.exists()
    ):
        cleaner.run_on(read_input(spark, data_dir, "silver_charges"))
    else:
        cleaner.run()
    return publish(
        cleaner.report(read_input(spark, data_dir, "control_list")),
        f"{lake_path}/audit/clean_batch",
    )
