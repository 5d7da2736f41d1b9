"""Load source files into the star schema for all enabled hospitals.

Every step is idempotent: partitions are fully overwritten, and only new rows are inserted into the star schema. A
step is logged for a hospital only after its output is written, so a restart resumes with the unlogged steps.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from chargelake.functions.codes import CPT
from chargelake.plans.ingest.csv_files import (
    bronze_folders,
    load_csv_files,
    quarantine_folders,
)
from chargelake.plans.ingest.layouts import LAYOUTS, TALL, Layout
from chargelake.plans.marts.summaries import refresh_marts
from chargelake.plans.silver import conform
from chargelake.plans.stage.cleaning import clean, stage_folders, standard_style
from chargelake.plans.warehouse.star import StarWarehouse, named_facts
from chargelake.runtime import resolve_output_folder, run_concurrently
from chargelake.schemas import CHARGE_COLUMNS, DOLLAR, ESTIMATE
from chargelake.sources.control import list_enabled_hospitals, is_enabled
from chargelake.sources.json_documents import (
    CHARGE_FIELDS,
    split_valid_and_invalid_files,
)
from chargelake.sources.tables import read_input, read_json_input
from chargelake.storage.hospital_folders import (
    HospitalPartitions,
    filter_by_hospitals,
    count_rows_per_hospital,
)
from chargelake.storage.run_log import DEFAULT_RUN, HOSPITALS_PER_COMMIT, RunLog
from chargelake.storage.tables import publish

STEPS = ("bronze", "quarantined", "silver", "stage", "star")

# Bronze-to-silver transformation for each layout. Each takes the bronze rows and the control list.
_TO_SILVER: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "tall": conform.tall_to_silver,
    "fixed": partial(conform.tall_to_silver, usual_slot=3),
    "grouped": conform.plan_groups_to_silver,
    "wide": conform.wide_to_silver,
    "labelled": lambda bronze, _: conform.labelled_to_silver(
        bronze.filter(col("code_1_type") == CPT)
    ),
}

RowCounts = Mapping[str, int]


class LakeRun:
    """A pipeline run on the lake at ``path``. Reusing ``name`` resumes the run; a new name reloads the files."""

    def __init__(
        self,
        control: DataFrame,
        path: str,
        layouts: Sequence[Layout] = LAYOUTS,
        name: str = DEFAULT_RUN,
    ):
        self.spark = control.sparkSession
        self.control = control
        self.bronze = {
            layout: bronze_folders(self.spark, path, layout) for layout in layouts
        }
        self.quarantine = quarantine_folders(self.spark, path)
        self.silver = conform.silver_folders(self.spark, path)
        self.stage = stage_folders(self.spark, path)
        self.star = StarWarehouse(self.spark, f"{path}/star")
        self.log = RunLog(self.spark, f"{path}/logs/runs/{name}")
        self._has_known_layout = (
            col("file_layout")
            .isin([layout.name for layout in layouts])
            .eqNullSafe(True)
        )

    def load(
        self, lines: DataFrame, hospitals_per_commit: int = HOSPITALS_PER_COMMIT
    ) -> None:
        """Run the pending steps for every enabled hospital that has files.

        Each step receives the row counts logged by the previous step and uses them to partition its work.
        """
        steps = {
            "bronze": partial(self._load_bronze, lines),
            "silver": self._load_silver,
            "stage": self._load_stage,
            "star": self._load_star,
        }
        completed = {step: self.log.counts(step) for step in steps}
        row_counts = count_rows_per_hospital(
            filter_by_hospitals(
                lines,
                list_enabled_hospitals(self.control.filter(self._has_known_layout)),
            )
        )
        for step, run_step in steps.items():
            for batch in batched(
                sorted(row_counts.keys() - completed[step].keys()), hospitals_per_commit
            ):
                output_counts = run_step(
                    {hospital: row_counts[hospital] for hospital in batch}
                )
                self.log.record(**output_counts)
                completed[step] |= output_counts[step]
            row_counts = {
                hospital: completed[step][hospital] for hospital in row_counts
            }

    def report(self) -> DataFrame:
        """Return the load status and per-step row counts for each enabled hospital."""
        status = (
            when(~self._has_known_layout, "unknown_layout")
            .when(col("bronze").isNull(), "no_files")
            .when(col("star").isNull(), "unfinished")
            .when(col("star") == 0, "no_charges")
            .otherwise("loaded")
        )
        progress = self.control.filter(is_enabled()).join(
            self.log.by_hospital(*STEPS), "hospital_key", "left"
        )
        count_columns = (
            coalesce(step, lit(0)).alias(f"{step}_rows")
            for step in STEPS
            if step != "star"
        )
        return progress.select(
            "hospital_key", "file_layout", status.alias("status"), *count_columns
        )

    def _load_bronze(
        self, lines: DataFrame, hospitals: RowCounts
    ) -> dict[str, RowCounts]:
        def count_written_rows(*layers: HospitalPartitions) -> RowCounts:
            key_dfs = (layer.read(hospitals).select("hospital_key") for layer in layers)
            return count_rows_per_hospital(reduce(DataFrame.union, key_dfs), hospitals)

        load_csv_files(
            filter_by_hospitals(lines, hospitals),
            self.control,
            self.bronze,
            self.quarantine,
        )
        bronze_counts, quarantine_counts = run_concurrently(
            self.spark,
            partial(count_written_rows, *self.bronze.values()),
            partial(count_written_rows, self.quarantine),
        )
        return {"bronze": bronze_counts, "quarantined": quarantine_counts}

    def _load_silver(self, hospitals: RowCounts) -> dict[str, RowCounts]:
        dfs = (
            _TO_SILVER[layout.name](layer.read(hospitals), self.control)
            for layout, layer in self.bronze.items()
        )
        self.silver.replace_gathered(reduce(DataFrame.union, dfs), hospitals)
        return {
            "silver": count_rows_per_hospital(self.silver.read(hospitals), hospitals)
        }

    def _load_stage(self, hospitals: RowCounts) -> dict[str, RowCounts]:
        self.stage.replace_gathered(
            clean(self.silver.read(hospitals), sizes=hospitals), hospitals
        )
        return {"stage": count_rows_per_hospital(self.stage.read(hospitals), hospitals)}

    def _load_star(self, hospitals: RowCounts) -> dict[str, RowCounts]:
        self.star.load(self.stage.read(hospitals))
        return {"star": hospitals}


def tall_files_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
    run_name: str = DEFAULT_RUN,
) -> DataFrame:
    """Load enabled hospitals' tall files through all layers into the star schema and summarize the loaded prices."""
    run = LakeRun(
        read_input(spark, data_dir, "control_list"),
        resolve_output_folder(spark, output_dir),
        [TALL],
        run_name,
    )
    run.load(read_input(spark, data_dir, "csv_lines", hospital))
    return (
        named_facts(run.star.read())
        .groupBy("hospital_name", "cpt_code", "setting")
        .agg(
            count_distinct("description").alias("n_descriptions"),
            F.min(DOLLAR).alias("min_dollar"),
            F.max(DOLLAR).alias("max_dollar"),
        )
    )


def all_layouts_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
    run_name: str = DEFAULT_RUN,
) -> DataFrame:
    """Load enabled hospitals' files of all layouts into the star schema and marts, and return per-hospital status."""
    lake_path = resolve_output_folder(spark, output_dir)
    run = LakeRun(
        read_input(spark, data_dir, "control_list"), lake_path, LAYOUTS, run_name
    )
    run.load(read_input(spark, data_dir, "csv_lines", hospital))
    refresh_marts(run.star.read(), f"{lake_path}/marts")
    return run.report()


def json_files_to_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load JSON files through silver and stage into the same star schema as CSV files, and summarize by hospital.

    JSON files include the hospital name, so they need no entry in the control list.
    """
    lake_path = resolve_output_folder(spark, output_dir)
    documents, invalid_files = split_valid_and_invalid_files(
        read_json_input(spark, data_dir), CHARGE_FIELDS
    )
    silver, _ = run_concurrently(
        spark,
        lambda: conform.load_json_silver(documents, lake_path),
        lambda: publish(invalid_files, f"{lake_path}/quarantine/json"),
    )
    star = StarWarehouse(spark, f"{lake_path}/star")
    star.load(
        publish(
            standard_style(silver.select(*CHARGE_COLUMNS)), f"{lake_path}/stage_json"
        )
    )
    return (
        named_facts(star.read())
        .groupBy("hospital_name")
        .agg(
            count("*").alias("n_facts"),
            count_distinct("code_id").alias("n_procedures"),
            count_distinct("plan_id").alias("n_plans"),
            count(ESTIMATE).alias("n_estimates"),
        )
    )
