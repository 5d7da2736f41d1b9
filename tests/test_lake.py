"""All files in these tests are synthetic."""

import pytest

from chargelake.plans.ingest.csv_files import ingest_tall_files
from chargelake.plans.ingest.layouts import FIXED_COLUMNS
from chargelake.plans.lake import duckdb_sql, end_to_end
from chargelake.plans.marts.summaries import hospital_summary
from chargelake.plans.silver.conform import silver_from_tall
from chargelake.plans.stage.loads import stage_archive_loads
from chargelake.plans.warehouse.star import StarWarehouse, named_facts
from chargelake.schemas import DOLLAR
from chargelake.storage.run_log import RunLog
from chargelake.streaming.layers import stream_stage_clean, stream_star_load
from tests.support import (
    add_input,
    assert_matches_sql,
    assert_rows,
    make_csv_lines,
    data_files,
    for_each_statement,
    stopped_at,
    values,
)

_FIXED_CELLS = {
    "description": "Swab",
    "code_3": "2",
    "code_3_type": "CPT",
    DOLLAR: "20",
}

# One file per layout. The layout name is also used as the hospital key.
FILES = {
    "tall": "a\nb\ndescription,code|2,code|2|type,payer_name,standard_charge|negotiated_dollar\n"
    "Swab,1,CPT,UHC West,10\nSwab,1,CPT,UHC West,10\nPill,9,NDC,UHC West,99\nbroken",
    "fixed": "a\nb\nc\n"
    + ",".join(_FIXED_CELLS.get(name, "") for name in FIXED_COLUMNS),
    "grouped": "a\nb\ndescription,code|1,code|1|type,standard_charge|[K]|[MEDICARE]|negotiated_dollar\nSwab,3,CPT,30",
    "wide": "a\nb\ndescription,code|1,code|1|type,standard_charge|bcbs|PPO|negotiated_dollar\nSwab,4,CPT,40",
    "labelled": "Description,Code,Code Type,Standard Charge\nSwab,5,CPT,50\nPill,9,NDC,99",
}


@for_each_statement(
    {
        end_to_end.tall_files_to_warehouse: duckdb_sql.LOADED_TALL_PRICES_SQL,
        end_to_end.json_files_to_warehouse: duckdb_sql.LOADED_JSON_HOSPITALS_SQL,
    }
)
def test_job_matches_reference_sql(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


def test_resumed_run_loads_all_layouts_into_marts(spark, data, lake):
    layouts = {name: name for name in FILES}
    layouts |= {
        "silent": "tall",
        "paused": "tall",
        "strange": "scanned",
        "empty": "wide",
    }
    control_rows = (
        {
            "hospital_key": key,
            "hospital_name": key,
            "file_layout": layout,
            "run_flag": str(key != "paused"),
        }
        for key, layout in layouts.items()
    )
    files = FILES | {
        "paused": FILES["tall"],
        "strange": FILES["tall"],
        "empty": "Page not found",
    }
    add_input(data, "control_list", control_rows)
    data_dir = add_input(
        data,
        "csv_lines",
        [line for key, text in files.items() for line in make_csv_lines(key, 1, text)],
    )

    with stopped_at(RunLog, "record", lambda _, **steps: "star" in steps):
        end_to_end.all_layouts_to_warehouse(spark, data_dir, lake)
    files_before = [
        data_files(f"{lake}/{layer}") for layer in ("bronze", "silver", "stage")
    ]
    report = end_to_end.all_layouts_to_warehouse(spark, data_dir, lake)

    assert [
        data_files(f"{lake}/{layer}") for layer in ("bronze", "silver", "stage")
    ] == files_before
    assert_rows(
        report.drop("file_layout"),
        [
            ("tall", "loaded", 3, 1, 2, 1),
            ("fixed", "loaded", 1, 0, 1, 1),
            ("grouped", "loaded", 1, 0, 1, 1),
            ("wide", "loaded", 1, 0, 1, 1),
            ("labelled", "loaded", 2, 0, 1, 1),
            ("empty", "no_charges", 0, 1, 0, 0),
            ("silent", "no_files", 0, 0, 0, 0),
            ("strange", "unknown_layout", 0, 0, 0, 0),
        ],
    )
    facts = named_facts(StarWarehouse(spark, f"{lake}/star").read())
    assert_rows(
        facts.select("hospital_name", "cpt_code", "payer_name", "plan_name", DOLLAR),
        [
            ("Tall", "1", "Unitedhealth", None, 10.0),
            ("Fixed", "2", "Unknown", None, 20.0),
            ("Grouped", "3", "All Payers", "medicare", 30.0),
            ("Wide", "4", "Blue Cross", "PPO", 40.0),
            ("Labelled", "5", "Unknown", None, 50.0),
        ],
    )
    assert values(
        spark.read.parquet(f"{lake}/marts/hospital_summary"), "avg_negotiated_rate"
    ) == [10, 20, 30, 40, 50]


def test_configured_code_slot_is_loaded_into_star_schema(spark, data, lake):
    layout_slots = [
        ("wide", 5),
        ("wide", 6),
        ("wide", None),
        ("grouped", 2),
        ("grouped", None),
        ("tall", 4),
    ]
    header = "description," + ",".join(
        f"code|{slot},code|{slot}|type" for slot in range(1, 7)
    )
    text = f"a\nb\n{header}\nSwab," + ",".join(f"{slot},CPT" for slot in range(1, 7))
    for layout, slot in layout_slots:
        identifiers = dict.fromkeys(
            ("hospital_key", "hospital_name"), f"{layout} {slot}"
        )
        add_input(
            data,
            "control_list",
            [
                identifiers
                | {"file_layout": layout, "cpt_slot": slot, "run_flag": "TRUE"}
            ],
        )
        add_input(
            data, "csv_lines", make_csv_lines(identifiers["hospital_key"], 1, text)
        )

    end_to_end.all_layouts_to_warehouse(spark, str(data), lake)
    facts = named_facts(StarWarehouse(spark, f"{lake}/star").read()).select(
        "hospital_name", "cpt_code"
    )
    assert_rows(
        facts,
        [(f"{layout} {slot}".title(), str(slot or 1)) for layout, slot in layout_slots],
    )


def test_individual_jobs_can_be_chained_in_one_directory(spark, data):
    add_input(
        data,
        "control_list",
        [{"hospital_key": "007", "hospital_name": "north", "file_layout": "tall"}],
    )
    lake = add_input(data, "csv_lines", make_csv_lines("007", 1, FILES["tall"]))
    with pytest.raises(
        FileNotFoundError, match="holds no bronze_tall.parquet or bronze/tall"
    ):
        silver_from_tall(spark, lake)

    for job in (
        ingest_tall_files,
        silver_from_tall,
        stage_archive_loads,
        stream_star_load,
    ):
        job(spark, lake, output_dir=lake)
    assert_rows(
        hospital_summary(spark, lake).select("hospital_name", "avg_negotiated_rate"),
        [("North", 10.0)],
    )
    assert values(stream_stage_clean(spark, lake), "hospital_key") == ["007"]
