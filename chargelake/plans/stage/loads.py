"""Archive every cleaned delivery so that price changes can be tracked over time.

A hospital's stage partition holds only its latest delivery. The archive stores each delivery with a load ID and
line numbers, and the price and quality jobs read it as ``stage_charges``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chargelake.functions.hashing import set_digest
from chargelake.operators.joins import broadcast_if_small
from chargelake.operators.numbering import greatest_id, assign_sequential_ids
from chargelake.plans.silver.conform import silver_folders
from chargelake.plans.stage.cleaning import stage_clean, stage_folders
from chargelake.runtime import resolve_output_folder
from chargelake.schemas import CHARGE_COLUMNS, STAGE, STAGE_LOADS
from chargelake.sources.tables import LAKE_LOCATIONS, is_external_input
from chargelake.storage.hospital_folders import list_hospital_keys, filter_by_hospitals
from chargelake.storage.tables import AppendTable


class LoadArchive:
    """Append-only history of all hospitals' loads. Load IDs increase monotonically."""

    def __init__(self, spark: SparkSession, lake_path: str):
        self.table = AppendTable(
            spark, f"{lake_path}/{LAKE_LOCATIONS['stage_charges']}", STAGE_LOADS
        )

    def add(self, stage: DataFrame) -> None:
        """Append each hospital's rows as a new load, skipping hospitals unchanged since their last load."""
        if self.table.exists():
            changed_hospitals = list_hospital_keys(
                _compute_fingerprints(stage).subtract(
                    _compute_fingerprints(self._last_loads())
                )
            )
            stage = filter_by_hospitals(stage, changed_hospitals)
        lines, n_lines = assign_sequential_ids(stage, "position", STAGE.names)
        if not n_lines:
            return
        start_positions = lines.groupBy("hospital_key").agg(
            F.min("position").alias("start")
        )
        loads = assign_sequential_ids(
            start_positions,
            "load_id",
            ["hospital_key"],
            after=greatest_id(self.table.last_batch(), "load_id"),
        )
        numbered_lines = lines.join(
            broadcast_if_small(loads.rows), "hospital_key"
        ).selectExpr(
            "load_id",
            "int(position - start + 1) AS line_no",
            "convert_timezone('UTC', localtimestamp()) AS loaded_at",
            *STAGE.names,
        )
        self.table.append(numbered_lines)

    def _last_loads(self) -> DataFrame:
        archived = self.table.read()
        latest_load_ids = dict(
            archived.groupBy("hospital_key").agg(F.max("load_id")).collect()
        )
        return archived.filter(col("load_id").isin(*latest_load_ids.values()))


def _compute_fingerprints(df: DataFrame) -> DataFrame:
    return df.groupBy("hospital_key").agg(set_digest(*CHARGE_COLUMNS))


def stage_archive_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each changed stage partition as a new load, and return all loads with their row counts.

    Silver is first cleaned into stage if it is external to the output folder, or if stage does not exist yet.
    """
    lake_path = resolve_output_folder(spark, output_dir)
    stage = stage_folders(spark, lake_path)
    archive = LoadArchive(spark, lake_path)
    if (
        is_external_input(
            spark, data_dir, "silver_charges", silver_folders(spark, lake_path).folder
        )
        or not stage.exists()
    ):
        stage_clean(spark, data_dir, lake_path)
    archive.add(stage.read())
    loads = archive.table.read().groupBy("load_id", "hospital_key")
    return loads.agg(
        F.max("last_updated_on").alias("last_updated_on"), count("*").alias("n_lines")
    )
