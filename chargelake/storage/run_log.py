"""A persistent log of the steps a run has completed for each hospital."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, when
from pyspark.sql.types import LongType, TimestampType

from chargelake.runtime import create_literal_df
from chargelake.schemas import build_schema
from chargelake.storage.tables import AppendTable

logger = logging.getLogger(__name__)

DEFAULT_RUN = "initial"

# Hospitals written and logged per commit: enough to saturate a cluster while limiting the work lost on failure.
HOSPITALS_PER_COMMIT = 500

RUN_LOG = build_schema(
    ("hospital_key", "step", "n_rows", "logged_at"),
    n_rows=LongType(),
    logged_at=TimestampType(),
)


class RunLog:
    """Row counts by hospital and step. A step is logged after its output is committed, so a restart can skip it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, RUN_LOG)

    def record(self, **steps: Mapping[str, int]) -> None:
        """Atomically log the row counts of one or more steps: ``record(bronze={"Some_Hospital": 120})``."""
        now = datetime.now(UTC)
        entries = [
            (key, step, count, now)
            for step, counts in steps.items()
            for key, count in counts.items()
        ]
        if entries:
            self.table.append(
                create_literal_df(self.table.spark, entries, RUN_LOG).coalesce(1)
            )
        for key, step, count, _ in entries:
            logger.info("%s: %s, %d rows", key, step, count)

    def counts(self, step: str) -> dict[str, int]:
        """Return the latest row count for each hospital that has completed ``step``."""
        if not self.table.exists():
            return {}
        entries = self.table.read().filter(col("step") == step)
        return dict(
            entries.groupBy("hospital_key").agg(max_by("n_rows", "logged_at")).collect()
        )

    def by_hospital(self, *steps: str) -> DataFrame:
        """Pivot the latest row counts to one column per step, null where a hospital has not completed the step."""
        latest = (
            max_by("n_rows", when(col("step") == step, col("logged_at"))).alias(step)
            for step in steps
        )
        return self.table.read().groupBy("hospital_key").agg(*latest)
