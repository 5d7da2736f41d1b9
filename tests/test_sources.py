"""Test the source readers. All input files, including the malformed ones, are synthetic."""

import csv
import gzip
import io
import json
import random

import pytest
from pyspark.sql.functions import col, collect_list, sort_array, struct

from chargelake.functions.csv_text import count_fields, split_fields
from chargelake.schemas import CSV_LINES
from chargelake.sources.csv_records import BLOCK_BITS, peek_lines, read_records
from chargelake.sources.json_documents import is_json_object
from chargelake.sources.raw_files import land_files, read_control_list
from chargelake.sources.tables import read_input
from tests.support import (
    add_input,
    assert_rows,
    make_csv_lines,
    get_executed_plan,
    make_df,
    session_setting,
    values,
)


def random_csv(rng: random.Random, n_records: int) -> str:
    fields = [
        "",
        "plain",
        " padded ",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '2" kit',
        '"two\nlines"',
        '"\n\n"",\nend"',
        '"\n"',
    ]
    records = (
        ",".join(rng.choices(fields, k=rng.randrange(1, 5))) for _ in range(n_records)
    )
    return "\n".join(records)


def parse_csv_texts(spark, texts: list[str], block_bits: int = BLOCK_BITS):
    lines = [
        line
        for file_id, text in enumerate(texts)
        for line in make_csv_lines("North", file_id, text)
    ]
    random.Random(0).shuffle(lines)
    records_df = read_records(make_df(spark, CSV_LINES, lines), block_bits)
    return records_df.withColumns(
        {"cells": split_fields(col("text")), "n_cells": count_fields(col("text"))}
    )


def assert_matches_python_csv(spark, block_bits: int) -> None:
    rng = random.Random(block_bits)
    texts = [random_csv(rng, n_records) for n_records in (1, 5, 60, 400)]
    texts.append('before\n"' + "long cell\n" * 300 + '"\nafter')
    expected = []
    for file_id, text in enumerate(texts):
        reader = csv.reader(io.StringIO(text))
        expected += [
            (file_id, reader.line_num, fields, len(fields))
            for fields in reader
            if fields
        ]
    assert_rows(
        parse_csv_texts(spark, texts, block_bits).select(
            "file_id", "last_line_no", "cells", "n_cells"
        ),
        expected,
    )


class TestCsvRecords:
    @pytest.mark.parametrize("block_bits", [0, 3, BLOCK_BITS])
    def test_parsing_is_independent_of_block_boundaries(self, spark, block_bits):
        assert_matches_python_csv(spark, block_bits)

    @pytest.mark.usefixtures("nothing_fits_broadcast")
    def test_parses_same_records_without_broadcast(self, spark):
        assert_matches_python_csv(spark, 2)

    def test_unclosed_quote_flags_each_remaining_line_of_same_file(self, spark):
        texts = ['a\n"b,c' + "\nd" * 300, "\N{BYTE ORDER MARK}e\n\nf"]
        records_df = parse_csv_texts(spark, texts, 2).select(
            "file_id", "line_no", "last_line_no", "unclosed", "text"
        )
        expected = [
            (0, 1, 1, False, "a"),
            (0, 2, 302, True, '"b,c'),
            (1, 1, 1, False, "e"),
            (1, 3, 3, False, "f"),
        ]
        assert_rows(records_df.filter("NOT swallowed"), expected)
        assert_rows(
            records_df.filter("swallowed"),
            [(0, line_no, 302, True, "d") for line_no in range(3, 303)],
        )

    def test_large_multiline_record_is_fully_reassembled(self, spark):
        record = '"a' + "\nb" * 250_000 + '\nc"'
        records_df = parse_csv_texts(spark, [record + "\nd"]).select(
            "line_no", "last_line_no", "unclosed", "text"
        )
        assert_rows(
            records_df, [(1, 250_002, False, record), (250_003, 250_003, False, "d")]
        )

    @pytest.mark.usefixtures("nothing_fits_broadcast")
    def test_lines_are_shuffled_at_most_once(self, spark, odd_dir):
        plan = get_executed_plan(read_records(read_input(spark, odd_dir, "csv_lines")))
        assert plan.count("FileScan parquet") == 1

    def test_very_long_records_are_not_truncated(self, spark):
        many_fields = ",".join(['"a,""b"""'] * 50_000)
        many_quotes = '"' + 'x""' * 100_000 + '\n"'
        records_df = parse_csv_texts(spark, [many_fields, many_quotes]).select(
            "n_cells", "cells"
        )
        assert_rows(
            records_df, [(50_000, ['a,"b"'] * 50_000), (1, ['x"' * 100_000 + "\n"])]
        )

    def test_peek_lines_returns_first_lines_of_each_file(self, spark):
        lines_df = make_df(
            spark,
            CSV_LINES,
            make_csv_lines("North", 1, "a\nb\nc") + make_csv_lines("North", 2, "d"),
        )
        assert values(peek_lines(lines_df, 2), "line_text") == ["a", "b", "d"]


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    document = json.dumps(
        {"name": 'say "}]"', "items": [{"a": [1, None]}, {}], "n": 1.5}, indent=1
    )
    suffixes = ["", "\n", "x", "}", "]", ",", ',"b":2', ",{}", document]
    suffixes += [
        ',{"end_of_envelope":false}',
        ',{"end_of_envelope":true}]',
        ',{"end_of_envelope":1}',
    ]
    edge_cases = [
        "[{}]",
        "null",
        '"{}"',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": [1 2], "b": 3}',
        " {} ",
    ]
    texts = {
        *(document[:end] for end in range(len(document))),
        *(document + suffix for suffix in suffixes),
        *edge_cases,
    }

    def parses_as_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    result_df = make_df(spark, "text STRING", zip(texts)).select(
        "text", is_json_object(col("text"))
    )
    assert dict(result_df.collect()) == {text: parses_as_object(text) for text in texts}


def test_read_input_rejects_delta_table(spark, data):
    add_input(data, "wh_setting", [{"setting_id": 1}])
    (data / "wh_setting.parquet" / "_delta_log").mkdir()
    with pytest.raises(ValueError, match="is a Delta table"):
        read_input(spark, str(data), "wh_setting")


class TestRawFiles:
    def test_land_files_preserves_lines_across_input_splits(
        self, spark, tmp_path, data
    ):
        hospital_dir = tmp_path / "raw" / "St. Él + Co"
        hospital_dir.mkdir(parents=True)
        long_csv = random_csv(random.Random(1), 3000) + "\nend"
        (hospital_dir / "long.csv").write_text(long_csv, newline="\r\n")
        (hospital_dir / "packed.CSV.gz").write_bytes(gzip.compress(b"a\n\nb"))
        (hospital_dir / "prices.json").write_text(
            '{\n"version": "2"}', encoding="utf-8-sig"
        )
        (hospital_dir / "notes.txt").write_text("ignored")
        (tmp_path / "control.csv").write_text(
            "HospitalName,Run,FileType,Link\nNorth,TRUE,csv,\n"
        )

        with session_setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
            land_files(
                spark, str(tmp_path / "raw"), str(tmp_path / "control.csv"), str(data)
            )

        grouped_by_file = read_input(spark, str(data), "csv_lines").groupBy(
            "hospital_key", "file_id"
        )
        file_rows = grouped_by_file.agg(
            sort_array(collect_list(struct("line_no", "line_text")))
        ).collect()
        expected = [
            ("St. Él + Co", list(enumerate(text.split("\n"), 1)))
            for text in (long_csv, "a\n\nb")
        ]
        assert_rows(
            [
                (key, list(map(tuple, numbered_lines)))
                for key, _, numbered_lines in file_rows
            ],
            expected,
        )
        assert values(read_input(spark, str(data), "json_files"), "json_text") == [
            '{\n"version": "2"}'
        ]
        assert_rows(
            read_input(spark, str(data), "control_list"),
            [("North", "TRUE", "csv", *[None] * 6)],
        )

    def test_control_list_rejects_duplicate_hospital_keys(self, spark, tmp_path):
        (tmp_path / "control.csv").write_text(
            "hospital_key,cpt_slot\nNorth,1\nNorth,2\n"
        )
        with pytest.raises(ValueError, match="2 rows for the hospital 'North'"):
            read_control_list(spark, str(tmp_path / "control.csv"))
