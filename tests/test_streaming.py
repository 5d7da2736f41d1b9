"""Tests for the streaming jobs. All JSON inputs, including the malformed one, are synthetic."""

import json
import os
import random
from datetime import datetime

import pytest

from chargelake.plans.stage.duckdb_sql import CLEANED_CHARGES_SQL
from chargelake.schemas import DOLLAR
from chargelake.sources.tables import stream_input
from chargelake.storage import rate_buckets
from chargelake.storage.tables import AppendTable
from chargelake.streaming import duckdb_sql, json_intake, layers, rates, summaries
from tests.support import (
    add_input,
    assert_matches_sql,
    assert_rows,
    corrupt_data_files,
    data_files,
    for_each_statement,
    make_stage_row,
    stopped_at,
    values,
)

STATEMENTS = {
    json_intake.stream_json_intake: duckdb_sql.JSON_REGISTER_SQL,
    layers.stream_stage_clean: CLEANED_CHARGES_SQL,
    layers.stream_star_load: duckdb_sql.PROCEDURE_USAGE_SQL,
    rates.stream_current_rates: duckdb_sql.CURRENT_RATES_SQL,
    rates.stream_price_alerts: duckdb_sql.PRICE_ALERTS_SQL,
    summaries.stream_payer_summary: duckdb_sql.LIVE_PAYER_SUMMARY_SQL,
    summaries.stream_load_volume: duckdb_sql.WEEKLY_LOAD_VOLUME_SQL,
}
SURROGATE_KEY_COLUMNS = ("hospital_id", "code_id")

# The second batch contains a duplicate row, the rest of a load from the first batch, and a late-arriving old edition.
STAGE_BATCHES = (
    [
        make_stage_row(1, 1, 100.0),
        make_stage_row(1, 2, 7.0, payer_name=None),
        make_stage_row(2, 1, 200.0),
    ],
    [
        make_stage_row(1, 2, 7.0, payer_name=None),
        make_stage_row(2, 2, 110.0),
        make_stage_row(
            3, 1, 50.0, last_updated_on="2023-01-01", loaded_at=datetime(2024, 3, 11)
        ),
        make_stage_row(4, 1, 9.0, hospital_key="South"),
    ],
)
SILVER_BATCHES = tuple(
    [{"hospital_key": "North", DOLLAR: price} for price in prices]
    for prices in (("1", "1"), ("1", " 1"))
)
_DOCUMENT = json.dumps({"standard_charge_information": [{"description": "Swab"}]})
JSON_BATCHES = tuple(
    [{"file_id": file_id, "json_text": text} for file_id, text in files.items()]
    for files in (
        {5: _DOCUMENT, 6: "{"},
        {1: _DOCUMENT, 7: "{", 8: _DOCUMENT.replace("Swab", "Scan")},
    )
)


def add_input_batch(data_dir, batch_index: int) -> str:
    add_input(data_dir, "silver_charges", SILVER_BATCHES[batch_index])
    add_input(data_dir, "json_files", JSON_BATCHES[batch_index])
    return add_input(data_dir, "stage_charges", STAGE_BATCHES[batch_index])


def delete_last_commit(tmp_path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(tmp_path.glob("lake/checkpoints/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@for_each_statement(STATEMENTS)
def test_job_matches_reference_sql(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement, SURROGATE_KEY_COLUMNS)


@for_each_statement(STATEMENTS)
def test_batch_replay_after_restart_is_idempotent(
    spark, tmp_path, data, lake, job, statement
):
    job(spark, add_input_batch(data, 0), lake)
    delete_last_commit(tmp_path)
    assert_matches_sql(
        job(spark, add_input_batch(data, 1), lake),
        str(data),
        statement,
        SURROGATE_KEY_COLUMNS,
    )


def test_mid_batch_crash_does_not_ingest_files_twice(spark, data, lake):
    add_input_batch(data, 0)
    with stopped_at(
        AppendTable, "append_once", lambda table, *_: table.path.endswith("contents")
    ):
        json_intake.stream_json_intake(spark, str(data), lake)
    json_intake.stream_json_intake(spark, add_input_batch(data, 1), lake)

    intake = json_intake.JsonIntake(spark, lake)
    assert values(intake.rates.read(), "description") == ["Scan", "Swab"]
    assert values(intake.quarantine.read(), "file_id") == [6]


def test_mid_batch_crash_does_not_double_count_rows(spark, data, lake):
    add_input_batch(data, 0)
    with stopped_at(
        AppendTable,
        "append_once",
        lambda table, *_: table.path.endswith("counted_lines"),
    ):
        summaries.stream_payer_summary(spark, str(data), lake)
    summary_df = summaries.stream_payer_summary(spark, add_input_batch(data, 1), lake)
    assert_matches_sql(summary_df, str(data), duckdb_sql.LIVE_PAYER_SUMMARY_SQL)


class TestPriceAlerts:
    # Load 2 is split across two batches. The price ratios of loads 5 and 6 are exactly at the alert thresholds.
    PRICES = [
        (1, 100.0),
        (2, 300.0),
        (2, 200.0),
        (3, 200.0),
        (4, 200.0),
        (5, 250.0),
        (6, 200.0),
        (7, 100.0),
    ]

    @pytest.mark.parametrize(
        "seed", [None, 1, 2], ids=["in order", "shuffled", "shuffled again"]
    )
    def test_stored_alerts_do_not_depend_on_arrival_order(
        self, spark, data, lake, seed
    ):
        rows = [
            make_stage_row(load_id, line_no, price)
            for line_no, (load_id, price) in enumerate(self.PRICES)
        ]
        for row in random.Random(seed).sample(rows, len(rows)) if seed else rows:
            add_input(data, "stage_charges", [row])
        for offset_seconds, path in enumerate(
            sorted((data / "stage_charges.parquet").iterdir())
        ):
            os.utime(path, (0, path.stat().st_mtime + offset_seconds))

        result_df = rates.stream_price_alerts(spark, str(data), lake, files_per_batch=1)
        for alerts_df in (result_df, spark.read.parquet(f"{lake}/price_alerts/alerts")):
            assert_rows(
                alerts_df.select("load_id", "previous_load_id", "price_ratio"),
                [(2, 1, 2.0), (7, 6, 0.5)],
            )

    def test_in_order_batch_does_not_read_history_or_rewrite_alerts(
        self, spark, data, lake
    ):
        add_input(
            data,
            "stage_charges",
            [make_stage_row(load_id, 1, 2.0**load_id) for load_id in (1, 2, 3)],
        )
        rates.stream_price_alerts(spark, str(data), lake)
        corrupt_data_files(f"{lake}/price_alerts/load_prices")
        files_before = data_files(f"{lake}/price_alerts/alerts")

        add_input(
            data,
            "stage_charges",
            [make_stage_row(3, 2, 9.0), make_stage_row(4, 1, 1.0)],
        )
        assert values(
            rates.stream_price_alerts(spark, str(data), lake), "price_ratio"
        ) == [0.125, 2.0, 2.0]
        assert files_before < data_files(f"{lake}/price_alerts/alerts")


def test_current_rates_rewrite_only_changed_buckets(spark, data, lake, monkeypatch):
    def load_rates(load_id: int, n_rates: int, **overrides) -> set:
        rows = [
            make_stage_row(load_id, n, float(load_id), cpt_code=str(n), **overrides)
            for n in range(n_rates)
        ]
        rates_df = rates.stream_current_rates(
            spark, add_input(data, "stage_charges", rows), lake
        )
        assert_matches_sql(rates_df, str(data), duckdb_sql.CURRENT_RATES_SQL)
        return data_files(f"{lake}/current_rates")

    monkeypatch.setattr(rate_buckets, "ROWS_PER_BUCKET", 20)
    assert len(load_rates(1, 20)) == 1
    assert len(rebucketed_files := load_rates(2, 70)) == 4
    assert load_rates(3, 70, last_updated_on="2020-01-01") == rebucketed_files
    assert len(load_rates(4, 1) & rebucketed_files) == 3


def test_stream_with_trigger_interval_picks_up_new_files(spark, data, lake):
    volume = summaries.LoadVolume(spark, lake)
    query = volume.start(
        stream_input(spark, add_input_batch(data, 0), "stage_charges"),
        interval="1 second",
    )
    try:
        query.processAllAvailable()
        add_input_batch(data, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(volume.by_week(), str(data), duckdb_sql.WEEKLY_LOAD_VOLUME_SQL)
