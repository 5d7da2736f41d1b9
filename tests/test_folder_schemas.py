"""All files in these tests, including the corrupt ones, are synthetic."""

import io

import pyarrow as pa
import pyarrow.parquet as pq

from chargelake.plans.quality.folder_schemas import folder_schema_report
from chargelake.schemas import CHARGE_COLUMNS, GROSS, SILVER, STAGE
from chargelake.storage.hospital_folders import HospitalPartitions
from tests.support import (
    add_input,
    assert_rows,
    corrupt_data_files,
    data_files,
    make_df,
    values,
)


def make_parquet_bytes(**type_overrides: pa.DataType | None) -> bytes:
    types = dict.fromkeys(reversed(CHARGE_COLUMNS), pa.string()) | type_overrides
    buffer = io.BytesIO()
    pq.write_table(
        pa.schema(
            {name: dtype for name, dtype in types.items() if dtype}
        ).empty_table(),
        buffer,
    )
    return buffer.getvalue()


def test_reports_schema_findings_and_records_read_errors(spark, data, lake):
    valid_bytes = make_parquet_bytes()
    folders = {
        "good": [("a", valid_bytes), ("a", valid_bytes), ("_SUCCESS", b"")],
        "markers": [("_SUCCESS", None), (".a.crc", valid_bytes)],
        "broken": [
            ("a", None),
            ("b", b""),
            ("c", valid_bytes[:-9]),
            ("d", b"x,y\n1,2"),
            ("e", valid_bytes),
        ],
        "drifted": [
            (
                "a",
                make_parquet_bytes(
                    setting=None, Setting=pa.string(), **{GROSS: pa.decimal128(14, 2)}
                ),
            ),
            (
                "b",
                make_parquet_bytes(
                    setting=None,
                    hospital_location=pa.list_(pa.string()),
                    **{GROSS: pa.float32()},
                ),
            ),
            (
                "c",
                make_parquet_bytes(
                    cpt_code=pa.uint32(), **{"a.b c": pa.timestamp("us", "UTC")}
                ),
            ),
        ],
    }
    files = [
        {"hospital_key": key, "file_name": name, "content": raw}
        for key in folders
        for name, raw in folders[key]
    ]
    assert_rows(
        folder_schema_report(spark, add_input(data, "folder_files", files), lake),
        [
            ("good", "ok", None, None, 2),
            ("markers", "empty", None, None, 0),
            ("broken", "unreadable", None, None, 4),
            ("broken", "ok", None, None, 1),
            ("drifted", "missing", "setting", None, 2),
            ("drifted", "extra", "Setting", "string", 1),
            ("drifted", "extra", "a.b c", "timestamp", 1),
            ("drifted", "wrong_type", GROSS, "decimal(14,2)", 1),
            ("drifted", "wrong_type", GROSS, "float", 1),
            ("drifted", "wrong_type", "hospital_location", "array<string>", 1),
            ("drifted", "wrong_type", "cpt_code", "bigint", 1),
        ],
    )
    errors = spark.read.parquet(f"{lake}/audit/file_schemas").filter(
        "error IS NOT NULL"
    )
    assert values(errors, "file_name") == ["a", "b", "c", "d"]


def test_validates_silver_layer_in_place(spark, lake):
    silver = HospitalPartitions(spark, f"{lake}/silver")
    silver.replace_from(
        make_df(
            spark,
            SILVER,
            [{"hospital_key": key} for key in ("St. Él: 100%", "broken", "emptied")],
        )
    )
    silver.replace_from(make_df(spark, STAGE, [{"hospital_key": "typed"}]))
    corrupt_data_files(silver.folders()["broken"].path)
    data_files(silver.folders()["emptied"].path).pop().unlink()
    files_before = data_files(silver.path)

    report = folder_schema_report(spark, lake).select(
        "hospital_key", "finding", "found_type"
    )
    other_findings = [
        ("St. Él: 100%", "ok", None),
        ("broken", "unreadable", None),
        ("emptied", "empty", None),
    ]
    assert_rows(report, other_findings + [("typed", "wrong_type", "double")] * 7)
    assert data_files(silver.path) == files_before
