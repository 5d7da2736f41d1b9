import pytest
from pyspark.sql.functions import col, spark_partition_id

from chargelake.functions.addresses import ADDRESS_PARTS
from chargelake.operators import placement
from chargelake.plans.silver.conform import silver_folders
from chargelake.plans.stage import (
    addresses,
    batch,
    cleaning,
    duckdb_sql,
    editions,
    loads,
    schema_drift,
)
from chargelake.schemas import (
    AMOUNTS,
    CONTROL_LIST,
    DOLLAR,
    GROSS,
    SILVER,
    STAGE,
    STAGE_LOADS,
)
from chargelake.sources.tables import read_input
from chargelake.storage.hospital_folders import HospitalPartitions
from chargelake.storage.run_log import RunLog
from tests.support import (
    add_input,
    add_stage_rows,
    assert_matches_sql,
    assert_rows,
    corrupt_data_files,
    data_files,
    get_executed_plan,
    for_each_statement,
    make_df,
    line,
    make_stage_row,
    stopped_at,
    values,
)


@for_each_statement(
    {
        cleaning.stage_clean: duckdb_sql.CLEANED_CHARGES_SQL,
        cleaning.stage_clean_filled: duckdb_sql.FILLED_CHARGES_SQL,
        cleaning.stage_clean_strict: duckdb_sql.STRICT_CHARGES_SQL,
        batch.stage_clean_batch: duckdb_sql.CLEANING_REPORT_SQL,
        addresses.stage_address_parts: duckdb_sql.ADDRESS_PARTS_SQL,
        editions.stage_latest_edition: duckdb_sql.LATEST_EDITION_SQL,
        loads.stage_archive_loads: duckdb_sql.FIRST_LOADS_SQL,
    }
)
def test_job_matches_reference_sql(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


class TestCleaning:
    def test_drops_only_exact_duplicates_and_logs_input_count(self, spark, data, lake):
        rows = [
            {"hospital_key": "North", "description": text}
            for text in ("Swab", "Swab", " Swab")
        ]
        data_dir = add_input(data, "silver_charges", [*rows, {"hospital_key": "South"}])
        assert values(
            cleaning.stage_clean(spark, data_dir, lake, "North"), "description"
        ) == ["Swab", "Swab"]
        assert RunLog(spark, f"{lake}/logs/stage").counts("loaded") == {"North": 3}

    def test_deduplication_limits_partition_size_and_avoids_hash_aggregate(
        self, spark, data, monkeypatch
    ):
        monkeypatch.setattr(placement, "ROWS_PER_TASK", 2_000)
        rows = [
            {"hospital_key": "North", "description": f"Swab {i % 18_000}"}
            for i in range(20_000)
        ]
        cleaned_df = cleaning.clean(
            read_input(spark, add_input(data, "silver_charges", rows), "silver_charges")
        )
        partition_sizes = values(
            cleaned_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert sum(partition_sizes) == 18_000
        assert max(partition_sizes) <= 2_000
        plan = get_executed_plan(cleaned_df)
        assert plan.count("- Exchange") == 1
        assert "HashAggregate" not in plan

    def test_uses_no_python_udfs(self, spark, odd_dir):
        assert "Python" not in get_executed_plan(
            cleaning.clean(read_input(spark, odd_dir, "silver_charges"))
        )


class TestBatchCleaning:
    @pytest.fixture
    def cleaner(self, spark, lake):
        silver = silver_folders(spark, lake)
        silver.replace_from(
            make_df(spark, SILVER, [{"hospital_key": key} for key in "aabc"])
        )
        return batch.BatchCleaner(
            silver, cleaning.stage_folders(spark, lake), RunLog(spark, f"{lake}/log")
        )

    def test_corrupt_partition_does_not_block_other_hospitals(self, spark, cleaner):
        corrupt_data_files(cleaner.silver.folders()["b"].path)
        cleaner.run()
        assert_rows(
            cleaner.report(
                make_df(
                    spark, CONTROL_LIST, [{"hospital_key": "d", "run_flag": " true"}]
                )
            ),
            [
                ("a", "cleaned", 2, 1, 1),
                ("b", "unreadable", 0, 0, 0),
                ("c", "cleaned", 1, 1, 0),
                ("d", "missing", 0, 0, 0),
            ],
        )
        assert list(cleaner.stage.folders()) == ["a", "c"]

    def test_restart_reprocesses_only_unfinished_hospitals(self, cleaner):
        with stopped_at(RunLog, "record", lambda _, loaded, written: "c" in written):
            cleaner.run(hospitals_per_commit=2)
        committed_files = data_files(cleaner.stage.folders()["a"].path)
        cleaner.run()
        assert data_files(cleaner.stage.folders()["a"].path) == committed_files
        assert values(cleaner.stage.read(), "hospital_key") == ["a", "b", "c"]


def test_drop_address_parts_preserves_rows(spark, data, lake):
    rows = [
        {"hospital_key": key, "hospital_location": "1 Elm St;Oak"}
        for key in ("North", "North", "007")
    ]
    addresses.stage_address_parts(spark, add_input(data, "silver_charges", rows), lake)
    layer = HospitalPartitions(spark, f"{lake}/stage_addresses")
    assert set(ADDRESS_PARTS) < set(layer.read().columns)

    addresses.drop_address_parts(spark, layer.path)
    assert set(layer.read().columns) == set(SILVER.names)
    assert values(layer.read(), "hospital_key") == ["007", "North", "North"]


def test_rewrites_partition_only_for_newer_edition_or_correction(spark, lake):
    layer = HospitalPartitions(spark, f"{lake}/latest", STAGE)

    def apply_updates(*updates: tuple[str, str | None, float]) -> None:
        rows = [
            make_stage_row(1, 1, price, hospital_key=key, last_updated_on=date)
            for key, date, price in updates
        ]
        editions.update_latest_editions(layer, make_df(spark, STAGE_LOADS, rows))

    apply_updates(
        ("late", "2025-01-01", 1.0),
        ("newer", None, 1.0),
        ("corrected", "2025-01-01", 1.0),
    )
    files_before = data_files(layer.folders()["late"].path)
    apply_updates(
        ("late", "2024-01-01", 2.0),
        ("newer", "2024-01-01", 2.0),
        ("corrected", "2025-01-01", 2.0),
    )

    expected = [("late", 1.0), ("newer", 2.0), ("corrected", 1.0), ("corrected", 2.0)]
    assert_rows(layer.read().select("hospital_key", DOLLAR), expected)
    assert data_files(layer.folders()["late"].path) == files_before


def test_archives_new_load_only_when_data_changes(spark, lake):
    def archive(**prices: list[float | None]) -> None:
        rows = [
            {"hospital_key": key, DOLLAR: price}
            for key in prices
            for price in prices[key]
        ]
        loads.LoadArchive(spark, lake).add(make_df(spark, STAGE, rows))

    archive(a=[2.0, None], b=[3.0])
    archive(a=[None, 2.0], b=[3.0, 3.0], c=[4.0])
    archive(b=[3.0, 3.0])
    assert_rows(
        read_input(spark, lake, "stage_charges").select(
            "load_id", "line_no", "hospital_key", DOLLAR
        ),
        [
            (1, 1, "a", None),
            (1, 2, "a", 2.0),
            (2, 1, "b", 3.0),
            (3, 1, "b", 3.0),
            (3, 2, "b", 3.0),
            (4, 1, "c", 4.0),
        ],
    )


class TestRerunWithChangedInput:
    @staticmethod
    def silver(data_dir, *hospital_keys: str) -> str:
        add_input(
            data_dir, "control_list", [{"hospital_key": "South", "run_flag": "TRUE"}]
        )
        return add_input(
            data_dir, "silver_charges", [{"hospital_key": key} for key in hospital_keys]
        )

    def test_batch_cleaning(self, spark, tmp_path, lake):
        first_report = batch.stage_clean_batch(
            spark, self.silver(tmp_path / "first", "North", "Gone"), lake
        ).collect()
        changed_dir = self.silver(tmp_path / "second", "North", "North", "South")
        assert_rows(batch.stage_clean_batch(spark, changed_dir, lake), first_report)
        report_df = batch.stage_clean_batch(spark, changed_dir, lake, run_name="second")
        assert_rows(
            report_df, [("North", "cleaned", 2, 1, 1), ("South", "cleaned", 1, 1, 0)]
        )

    def test_archiving(self, spark, tmp_path, lake):
        loads.stage_archive_loads(spark, self.silver(tmp_path / "first", "North"), lake)
        archived_df = loads.stage_archive_loads(
            spark, self.silver(tmp_path / "second", "North", "South"), lake
        )
        assert_rows(
            archived_df.select("load_id", "hospital_key"), [(1, "North"), (2, "South")]
        )

    def test_rewriting_as_text(self, spark, tmp_path, lake):
        schema_drift.stage_rewrite_as_text(
            spark,
            add_stage_rows(tmp_path / "first", [line("North"), line("Gone")]),
            lake,
        )
        changed_dir = add_stage_rows(
            tmp_path / "second", [line("North", 2.5), line("South")]
        )
        text_df = schema_drift.stage_rewrite_as_text(spark, changed_dir, lake)
        assert_rows(
            text_df.select("hospital_key", DOLLAR), [("North", "2.5"), ("South", None)]
        )


class TestSchemaDrift:
    @pytest.fixture
    def mixed_layer(self, spark, lake):
        layer = HospitalPartitions(spark, f"{lake}/mixed")
        layer.replace_from(
            make_df(
                spark, f"hospital_key STRING, {GROSS} DOUBLE", [("a", 0.1), ("a", None)]
            )
        )
        layer.replace_from(
            make_df(
                spark,
                f"hospital_key STRING, {GROSS} INT, extra BOOLEAN",
                [("b", 7, True)],
            )
        )
        layer.replace_from(
            make_df(spark, f"hospital_key STRING, {GROSS} STRING", [("c", "N/A")])
        )
        return layer

    def test_amounts_round_trip_through_strings(self, spark, odd_dir):
        text_df = schema_drift.stage_rewrite_as_text(spark, odd_dir)
        assert {dict(text_df.dtypes)[name] for name in AMOUNTS} == {"string"}
        round_trip_df = text_df.withColumns(
            {name: col(name).cast("double") for name in AMOUNTS}
        )
        source_df = read_input(spark, odd_dir, "stage_charges").select(*text_df.columns)
        assert sorted(map(repr, round_trip_df.collect())) == sorted(
            map(repr, source_df.collect())
        )

    def test_unifies_mismatched_partition_schemas(self, spark, mixed_layer):
        for _ in range(2):
            schema_drift.rewrite_as_text(spark, mixed_layer.path)
            df = mixed_layer.read().select("hospital_key", GROSS, "extra")
            assert_rows(
                df,
                [
                    ("a", "0.1", None),
                    ("a", None, None),
                    ("b", "7", "true"),
                    ("c", "N/A", None),
                ],
            )

    def test_new_columns_do_not_rewrite_existing_files(self, spark, lake):
        schema_drift.append_deliveries(
            spark, f"{lake}/table", [make_df(spark, "a INT, b STRING", [(1, "x")])]
        )
        files_before = data_files(f"{lake}/table")
        merged_df = schema_drift.append_deliveries(
            spark, f"{lake}/table", [make_df(spark, "c DOUBLE, a INT", [(0.5, 2)])]
        )
        assert_rows(merged_df.select("a", "b", "c"), [(1, "x", None), (2, None, 0.5)])
        assert files_before < data_files(f"{lake}/table")
