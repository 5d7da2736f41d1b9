"""All files in these tests, including the malformed ones, are synthetic."""

import json

from chargelake.plans.ingest import csv_files, duckdb_sql, file_audit, json_files
from chargelake.plans.ingest.layouts import FIXED_COLUMNS
from chargelake.schemas import CASH, GROSS
from chargelake.sources.json_documents import ITEMS_PER_CHUNK
from tests.support import (
    add_input,
    assert_matches_sql,
    assert_rows,
    make_csv_lines,
    data_files,
    for_each_statement,
    values,
)

PREAMBLE = (
    'hospital_name,hospital_address,license_number|CA\nNorth,"1 Elm St,\nOak",77\n'
)
FIXED_HEADER = (
    "description,code|1,code|1|type,code|2,code|2|type,code|3,code|3|type,modifiers,setting,drug_unit_of_measurement,"
    "drug_type_of_measurement,standard_charge|gross,standard_charge|discounted_cash,payer_name,plan_name,"
    "standard_charge|negotiated_dollar,standard_charge|negotiated_percentage,standard_charge|negotiated_algorithm,"
    "estimated_amount,standard_charge|methodology,standard_charge|min,standard_charge|max"
)


def add_hospital_files(data, layout: str, *files: tuple[str, str]) -> str:
    """Add (hospital, text) files as input and register their hospitals in the control list with the given layout."""
    hospitals = {hospital for hospital, _ in files}
    add_input(
        data,
        "control_list",
        [{"hospital_key": key, "file_layout": layout} for key in hospitals],
    )
    lines = [
        line
        for file_id, (key, text) in enumerate(files, 1)
        for line in make_csv_lines(key, file_id, text)
    ]
    return add_input(data, "csv_lines", lines)


@for_each_statement(
    {
        csv_files.ingest_tall_files: duckdb_sql.TALL_BRONZE_SQL,
        csv_files.ingest_fixed_schema_files: duckdb_sql.FIXED_BRONZE_SQL,
        csv_files.ingest_grouped_files: duckdb_sql.GROUPED_BRONZE_SQL,
        csv_files.ingest_wide_files: duckdb_sql.WIDE_BRONZE_SQL,
        csv_files.ingest_labelled_files: duckdb_sql.LABELLED_SILVER_SQL,
        file_audit.file_preamble_metadata: duckdb_sql.FILE_PREAMBLES_SQL,
        file_audit.file_schema_audit: duckdb_sql.FILE_AUDIT_SQL,
        file_audit.file_layout_detect: duckdb_sql.DETECTED_LAYOUTS_SQL,
        json_files.ingest_json_files: duckdb_sql.JSON_RATES_SQL,
        json_files.json_charges_flatten: duckdb_sql.JSON_CHARGES_SQL,
        json_files.json_modifiers_flatten: duckdb_sql.JSON_MODIFIERS_SQL,
        json_files.json_hospital_headers: duckdb_sql.JSON_HEADERS_SQL,
    }
)
def test_job_matches_reference_sql(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


def test_every_record_is_loaded_or_quarantined_with_a_reason(spark, data, lake):
    csv_body = 'unknown,code|1,description\nx,1,"Cut, ""deep""\nwound"\n\nx,"", Swab \nx,"", Swab \nx,2\nx,3,"Cut off\nx'
    contents = [
        PREAMBLE + csv_body,
        PREAMBLE + "description,a,a\n1,2,3",
        "<html>\n<body>\n</html>",
        "just one line",
    ]
    data_dir = add_hospital_files(
        data, "tall", *(("North", text) for text in [*contents, '"never\nclosed'])
    )

    bronze = csv_files.ingest_tall_files(spark, data_dir, lake).select(
        "description", "code_1", "code_2"
    )
    assert_rows(
        bronze,
        [
            ('Cut, "deep"\nwound', "1", None),
            (" Swab ", None, None),
            (" Swab ", None, None),
        ],
    )
    assert_rows(
        csv_files.quarantine_folders(spark, lake)
        .read()
        .select("file_id", "line_no", "reason", "text"),
        [
            (1, 10, "wrong_cell_count", "x,2"),
            (1, 11, "unclosed_quote", 'x,3,"Cut off'),
            (1, 12, "unclosed_quote", "x"),
            (2, None, "repeated_name", "description,a,a"),
            (2, 5, "repeated_name", "1,2,3"),
            (3, None, "not_a_charge_file", "</html>"),
            (4, None, "no_header", None),
            (5, None, "no_header", None),
            (5, 1, "no_header", '"never'),
            (5, 2, "no_header", "closed"),
        ],
    )


def test_corrected_file_overwrites_only_its_hospital_partition(spark, tmp_path, lake):
    def write_batch(name: str, records: str) -> str:
        text = f"{PREAMBLE}description\n{records}"
        return add_hospital_files(
            tmp_path / name, "tall", ("North", text), ("South", text)
        )

    csv_files.ingest_tall_files(spark, write_batch("first", "old\ntoo,many"), lake)
    south_files = data_files(f"{lake}/bronze/tall/hospital_key=South")
    bronze = csv_files.ingest_tall_files(
        spark, write_batch("second", "new"), lake, hospital="North"
    )

    assert_rows(
        bronze.select("hospital_key", "description"),
        [("North", "new"), ("South", "old")],
    )
    assert data_files(f"{lake}/bronze/tall/hospital_key=South") == south_files
    assert values(csv_files.quarantine_folders(spark, lake).read(), "hospital_key") == [
        "South"
    ]


def test_fixed_layout_ignores_header(spark, data):
    cells = {"description": "Swab", GROSS: " 1e2 ", CASH: "$5"}
    record = ",".join(cells.get(name, "") for name in FIXED_COLUMNS)
    data_dir = add_hospital_files(
        data, "fixed", ("North", f"{PREAMBLE}x,x\n{record}\n{record},extra")
    )
    bronze = csv_files.ingest_fixed_schema_files(spark, data_dir)
    assert_rows(bronze.select("description", GROSS, CASH), [("Swab", 100.0, None)])


def test_fixed_layout_maps_columns_by_position(spark, data):
    columns = FIXED_HEADER.replace("|", "_").split(",")
    data_dir = add_hospital_files(
        data, "fixed", ("North", f"{PREAMBLE}x\n" + ",".join(map(str, range(22))))
    )
    assert list(
        map(
            float,
            csv_files.ingest_fixed_schema_files(spark, data_dir)
            .select(columns)
            .first(),
        )
    ) == [*range(22)]


def test_detects_layout_from_header_at_any_line_offset(spark, data):
    layout_by_header = {
        FIXED_HEADER: "fixed",
        FIXED_HEADER + ",more": "tall",
        "description,standard_charge|[K]|[MEDICARE]|methodology,estimated_amount|K|PPO": "grouped",
        "description,standard_charge|[K]|[MEDICARE]|methodology,standard_charge|K|PPO|x": "wide",
        "description,standard_charge|K|PPO|x|y": "tall",
        " description": "unknown",
        'description,"open': "unknown",
    }
    cases = {
        f'"\n\n\n"\n\nb\n{header}': layout
        for header, layout in layout_by_header.items()
    }
    cases |= {"Code,Description": "labelled", "": "unknown"}
    detected = file_audit.file_layout_detect(
        spark, add_hospital_files(data, "tall", *(("North", text) for text in cases))
    )
    expected = [
        ("\n".join(text.split("\n")[:5]), layout, "tall", layout == "tall")
        for text, layout in cases.items()
    ]
    assert_rows(
        detected.drop("hospital_key"),
        [(file_id, *row) for file_id, row in enumerate(expected, 1)],
    )


def test_wide_layout_unpivots_plans_from_each_file_header(spark, data):
    header = (
        'description,standard_charge|gross,"standard_charge|A, Inc.|PPO|negotiated_dollar",'
        '"estimated_amount|A, Inc.|PPO",additional_payer_notes|B|,standard_charge|C|HMO|other'
    )
    files = ("North", f"{PREAMBLE}{header}\nSwab,9,5,4,,x"), (
        "South",
        f"{PREAMBLE}description\nScan",
    )
    bronze = csv_files.ingest_wide_files(
        spark, add_hospital_files(data, "wide", *files)
    )
    assert_rows(
        bronze.select(
            "description",
            GROSS,
            "payer_name",
            "plan_name",
            "negotiated_dollar",
            "estimated_amount",
        ),
        [
            ("Swab", "9", "A, Inc.", "PPO", "5", "4"),
            ("Swab", "9", "B", "", None, None),
            ("Scan", *[None] * 5),
        ],
    )


def test_grouped_layout_uses_leftmost_payer_column_per_group(spark, data):
    header = "description,estimated_amount|[A]|[MEDICARE],estimated_amount|[B]|[MEDICARE],estimated_amount|[A]|[OTHER]"
    bronze = csv_files.ingest_grouped_files(
        spark,
        add_hospital_files(data, "grouped", ("North", f"{PREAMBLE}{header}\nx,1,2,3")),
    )
    assert_rows(
        bronze.select("medicare_estimated_amount", "commercial_estimated_amount"),
        [("1", None)],
    )


def test_schema_audit_writes_column_names_per_file(spark, data, lake):
    data_dir = add_hospital_files(
        data, "labelled", ("North", "Description,Code\nSwab,1\n\nScan"), ("North", "")
    )
    audit = file_audit.file_schema_audit(spark, data_dir, lake).drop(
        "hospital_key", "file_layout"
    )
    assert_rows(audit, [(1, "ok", 4, 2, 1, 1), (2, "no_header", 1, None, None, None)])
    columns = spark.read.parquet(f"{lake}/audit/file_columns")
    assert_rows(columns, [("North", 1, 0, "Description"), ("North", 1, 1, "Code")])


def test_json_ingest_keeps_all_services_and_explodes_arrays_separately(
    spark, data, lake
):
    charges = [
        {
            "gross_charge": "12.5",
            "payers_information": [{"payer_name": "A"}, {"payer_name": "B"}],
        },
        {"gross_charge": "N/A", "payers_information": []},
    ]
    document = {
        "hospital_address": ["1 Elm St", "2 Ash St"],
        "modifier_information": [
            {"code": "50", "modifier_payer_information": [{"payer_name": "A"}]}
        ],
        "standard_charge_information": [
            {
                "description": "Swab",
                "code_information": [{"code": "1"}],
                "standard_charges": charges,
            },
            {
                "description": "Scan",
                "standard_charges": None,
                "unknown": {"nested": [1]},
            },
        ],
    }
    contents = [json.dumps(document), json.dumps(document)[:-1], " "]
    data_dir = add_input(
        data,
        "json_files",
        [{"file_id": n, "json_text": text} for n, text in enumerate(contents)],
    )

    rates = json_files.ingest_json_files(spark, data_dir, lake)
    assert_rows(
        rates.select("description", "code", "gross_charge", "payer_name"),
        [
            ("Swab", "1", 12.5, "A"),
            ("Swab", "1", 12.5, "B"),
            ("Swab", "1", None, None),
            ("Scan", None, None, None),
        ],
    )
    assert values(
        spark.read.parquet(f"{lake}/bronze/json_headers"), "hospital_address"
    ) == ["1 Elm St", "2 Ash St"]
    assert values(
        spark.read.parquet(f"{lake}/bronze/json_modifiers"), "modifier_code"
    ) == ["50"]
    quarantine = spark.read.parquet(f"{lake}/quarantine/json").select(
        "file_id", "reason"
    )
    assert_rows(quarantine, [(1, "not_one_json_object"), (2, "empty_file")])


def test_large_json_file_is_parsed_across_multiple_tasks(spark, data, lake):
    items = [{"description": str(i)} for i in range(8 * ITEMS_PER_CHUNK + 1)]
    files = [
        {"file_id": 1, "json_text": json.dumps({"standard_charge_information": items})}
    ]
    rates = json_files.ingest_json_files(
        spark, add_input(data, "json_files", files), lake
    )
    assert values(rates, "description") == sorted(item["description"] for item in items)
    assert rates.select("_metadata.file_name").distinct().count() > 1


def test_json_type_mismatch_nulls_only_the_affected_field(spark, data):
    charges = [
        {"gross_charge": 1, "payers_information": "none"},
        None,
        {"gross_charge": {"usd": 3}},
    ]
    items = [
        {
            "description": "Swab",
            "drug_information": 7,
            "code_information": [{"code": 42}],
            "standard_charges": charges,
        },
        {
            "description": "Scan",
            "code_information": {},
            "standard_charges": [{"gross_charge": 2}],
        },
    ]
    text = json.dumps(
        {
            "hospital_address": "1 Elm St",
            "standard_charge_information": items,
            "version": 2.0,
        }
    )
    rates = json_files.ingest_json_files(
        spark, add_input(data, "json_files", [{"file_id": 1, "json_text": text}])
    )
    assert_rows(
        rates.filter("version = '2.0'").select("description", "code", "gross_charge"),
        [
            ("Swab", "42", 1.0),
            ("Swab", "42", None),
            ("Swab", "42", None),
            ("Scan", None, 2.0),
        ],
    )
