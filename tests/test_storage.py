import threading
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from chargelake.operators.columns import SchemaMismatchError
from chargelake.runtime import (
    resolve_output_folder,
    run_concurrently,
    get_shared_folder,
)
from chargelake.schemas import SILVER, STAR_PLAN, STAR_SETTING, build_schema
from chargelake.sources.tables import read_input
from chargelake.storage.catalog import Database, ManagedTable, database_name
from chargelake.storage.folders import SPARK_ERRORS, Folder
from chargelake.storage.hospital_folders import HospitalPartitions
from chargelake.storage.run_log import RunLog
from chargelake.storage.tables import (
    RETAINED_VERSIONS_SETTING,
    AppendTable,
    Table,
    commit_tables,
)
from tests.support import (
    assert_rows,
    corrupt_data_files,
    data_files,
    make_failing_df,
    make_df,
    stopped_at,
    crash_before_rename,
    values,
)

SCHEMA = build_schema(("hospital_key", "n"), n=LongType())


@pytest.fixture
def rows(spark):
    return lambda **values_by_hospital: make_df(
        spark, SCHEMA, values_by_hospital.items()
    )


class TestTable:
    @pytest.fixture
    def table(self, spark, lake, rows):
        table = Table(spark, f"{lake}/table", SCHEMA)
        table.replace(rows(a=1))
        return table

    def test_missing_table_reads_empty_and_corrupt_table_raises(
        self, spark, lake, table
    ):
        assert Table(spark, f"{lake}/missing", SCHEMA).read().isEmpty()
        corrupt_data_files(table.path)
        with pytest.raises(SPARK_ERRORS):
            table.read().collect()

    def test_self_overwrite_retains_previous_version(self, spark, lake, table):
        table.replace(table.read().withColumn("n", col("n") + 1))
        assert_rows(table.read(), [("a", 2)])
        assert_rows(
            spark.read.parquet(*map(str, data_files(f"{lake}/_replaced"))), [("a", 1)]
        )

    @pytest.mark.parametrize(("n_kept", "kept"), [(0, [1]), (2, [1, 4, 5])])
    def test_prunes_only_versions_written_by_current_job(
        self, spark, lake, table, rows, n_kept, kept
    ):
        reopened_table = Table(spark, table.path, SCHEMA)
        spark.conf.set(RETAINED_VERSIONS_SETTING, n_kept)
        try:
            for version in range(2, 7):
                reopened_table.replace(rows(a=version))
        finally:
            spark.conf.unset(RETAINED_VERSIONS_SETTING)
        assert (
            values(spark.read.parquet(*map(str, data_files(f"{lake}/_replaced"))), "n")
            == kept
        )

    def test_rejects_schema_mismatch(self, table, rows):
        with pytest.raises(SchemaMismatchError):
            table.replace(rows(a=2).drop("n"))

    def test_failed_commit_leaves_all_tables_unchanged(self, spark, lake, table, rows):
        other_table = Table(spark, f"{lake}/other", SCHEMA)
        with pytest.raises(SPARK_ERRORS, match="task failed"):
            commit_tables({table: rows(a=2), other_table: make_failing_df(rows(a=2))})
        assert_rows(table.read(), [("a", 1)])
        assert not other_table.exists()

    def test_recovers_from_crash_between_renames(self, spark, table, rows):
        with stopped_at(Folder, "move_to", lambda _, target: target.path == table.path):
            table.replace(rows(a=2))
        assert_rows(Table(spark, table.path, SCHEMA).read(), [("a", 2)])


class TestAppendTable:
    def test_batch_append_is_atomic_and_idempotent(self, spark, lake, rows):
        table = AppendTable(spark, f"{lake}/table", SCHEMA)
        table.append_once(rows(a=1), 9)
        assert_rows(table.append_once(rows(a=100), 9), [("a", 1)])
        with pytest.raises(SPARK_ERRORS, match="task failed"):
            table.append(make_failing_df(rows(a=200)))
        table.append(rows(a=2))
        assert values(table.read(), "n") == [1, 2]
        assert values(table.last_batch(), "n") == [2]


class TestHospitalPartitions:
    @pytest.fixture
    def layer(self, spark, lake, rows):
        layer = HospitalPartitions(spark, f"{lake}/layer", SCHEMA)
        layer.replace_from(rows(a=1, b=1, c=1))
        return layer

    def test_rerun_replaces_only_specified_hospitals(self, layer, rows):
        files_before = data_files(layer.folders()["c"].path)
        layer.replace_hospitals(rows(a=2, d=2), {"a": 1, "b": 1, "d": 1})
        assert_rows(layer.read(), [("a", 2), ("c", 1), ("d", 2)])
        assert data_files(layer.folders()["c"].path) == files_before

    def test_failed_rerun_leaves_partitions_unchanged(self, layer, rows):
        with pytest.raises(SPARK_ERRORS, match="task failed"):
            layer.replace_gathered(make_failing_df(rows(a=2)), ["a", "b"])
        assert values(layer.read(), "n") == [1, 1, 1]

    def test_recovers_from_crash_between_partition_renames(self, spark, layer, rows):
        with stopped_at(
            Folder,
            "move_to",
            lambda _, target: target.path == f"{layer.path}/hospital_key=b",
        ):
            layer.replace_from(rows(a=2, b=2, c=2))
        assert values(HospitalPartitions(spark, layer.path, SCHEMA).read(), "n") == [
            2,
            2,
            2,
        ]

    def test_special_keys_round_trip_through_partition_paths(self, spark, lake, rows):
        keys = dict.fromkeys(
            ["007", "St. Ann's", "Él Niño", "a/b:c=d%20[e]{f}*", " padded ", ""], 1
        )
        layer = HospitalPartitions(spark, f"{lake}/layer")
        layer.replace_from(rows(**keys))
        layer.replace_from(layer.read())
        assert layer.folders().keys() == keys.keys()
        assert values(layer.read(), "hospital_key") == sorted(keys)
        assert values(layer.read(["", "007"]), "hospital_key") == ["", "007"]


class TestCrashAtAnyRename:
    def test_multi_table_commit_is_atomic(self, spark, tmp_path):
        def write(lake: str, version: int) -> None:
            schemas = {"setting": STAR_SETTING, "plan": STAR_PLAN}
            tables = [
                AppendTable(spark, f"{lake}/star/dim_{name}", schema)
                for name, schema in schemas.items()
            ]
            commit_tables(
                {
                    table: make_df(
                        spark, table.schema, [{table.schema.names[0]: version}]
                    )
                    for table in tables
                }
            )

        observed_versions = []
        for rename_index in count():
            write(lake := str(tmp_path / str(rename_index)), 1)
            if not crash_before_rename(rename_index, lambda: write(lake, 2)):
                break
            observed_versions.append(
                [
                    read_input(spark, lake, name).first()[0]
                    for name in ("wh_plan", "wh_setting")
                ]
            )
        assert observed_versions == [[1, 1]] + [[2, 2]] * 5

    def test_multi_partition_commit_is_atomic(self, spark, tmp_path):
        def write(lake: str, keys: str, version: str) -> None:
            df = make_df(
                spark,
                SILVER,
                [{"hospital_key": key, "setting": version} for key in keys],
            )
            HospitalPartitions(spark, f"{lake}/silver", SILVER).replace_gathered(
                df, "abcd"
            )

        for rename_index in count():
            write(lake := str(tmp_path / str(rename_index)), "abc", "old")
            if not crash_before_rename(rename_index, lambda: write(lake, "bcd", "new")):
                break
            expected = (
                [(key, "new") for key in "bcd"]
                if rename_index
                else [(key, "old") for key in "abc"]
            )
            assert_rows(
                read_input(spark, lake, "silver_charges").select(
                    "hospital_key", "setting"
                ),
                expected,
            )
        assert rename_index > 7


def test_run_log_returns_latest_count_per_step(spark, lake):
    log = RunLog(spark, f"{lake}/log")
    assert log.counts("bronze") == {}
    log.record(bronze={"a": 5, "b": 0}, silver={"a": 4})
    log.record(bronze={"a": 3})
    assert log.counts("bronze") == {"a": 3, "b": 0}
    assert_rows(log.by_hospital("bronze", "silver"), [("a", 3, 4), ("b", 0, None)])


def test_managed_table_overwrites_only_given_partitions_even_when_reregistered(
    spark, lake, rows
):
    database, fresh_database = (
        Database(spark, database_name(prefix, lake), f"{lake}/St. Ann's")
        for prefix in "ab"
    )
    table = ManagedTable(database, "numbers", SCHEMA, "hospital_key")
    assert table.read().isEmpty()
    table.replace_partitions(rows(a=1, b=1))
    table.replace_partitions(rows(b=2))
    assert_rows(table.read().select(*SCHEMA.names), [("a", 1), ("b", 2)])
    assert (
        dict(database.describe("numbers").drop("comment").collect())["Type"]
        == "MANAGED"
    )

    reregistered_table = ManagedTable(fresh_database, "numbers", SCHEMA, "hospital_key")
    reregistered_table.replace_partitions(rows(a=3))
    assert_rows(reregistered_table.read().select(*SCHEMA.names), [("a", 3), ("b", 2)])


class TestRuntime:
    def test_scratch_folders_are_unique_and_under_checkpoint_dir(self, spark):
        assert resolve_output_folder(spark, None).startswith(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)

    def test_cluster_requires_shared_checkpoint_dir(self):
        cluster = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(cluster)

    def test_run_concurrently_waits_for_all_actions_before_raising(self, spark):
        failure_event, results = threading.Event(), []

        def fail() -> None:
            failure_event.set()
            raise ValueError("one action failed")

        with pytest.raises(ValueError, match="one action failed"):
            run_concurrently(
                spark,
                fail,
                lambda: results.append(
                    failure_event.wait(30) and spark.range(3).count()
                ),
            )
        assert results == [3]
