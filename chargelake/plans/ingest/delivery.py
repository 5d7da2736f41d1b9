"""Parse delivered CSV files into records once and classify them as accepted or rejected."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    expr,
    lit,
    size,
    when,
)
from pyspark.sql.types import IntegerType

from chargelake.functions.csv_text import count_fields, split_fields
from chargelake.operators.joins import broadcast_if_small
from chargelake.runtime import materialize_to_scratch
from chargelake.schemas import HOSPITAL_COLUMNS, build_schema
from chargelake.sources.csv_records import (
    FILE_KEY,
    get_file_extents,
    get_leading_records,
    read_records,
)

PREAMBLE_RECORDS = 2

QUARANTINE_SCHEMA = build_schema(
    (*FILE_KEY, "line_no", "last_line_no", "reason", "text"), last_line_no=IntegerType()
)


@dataclass(frozen=True)
class Delivery:
    """A batch of CSV ``records``, with one row per file in ``files`` holding its layout, header and status."""

    files: DataFrame
    records: DataFrame

    @classmethod
    def parse(
        cls, lines: DataFrame, control_list: DataFrame, extents: DataFrame | None = None
    ) -> Self:
        """Parse the files into records, materialized and partitioned by layout to allow partition pruning."""
        extents = (
            materialize_to_scratch(get_file_extents(lines))
            if extents is None
            else extents
        )
        layouts = control_list.select(
            "hospital_key", _layout_folder(col("file_layout")).alias("layout_folder")
        )
        records = read_records(lines, extents=extents).withColumn(
            "n_cells", count_fields(col("text"))
        )
        records = materialize_to_scratch(
            records.join(layouts, "hospital_key", "left"), "layout_folder"
        )
        return cls(
            broadcast_if_small(_describe_files(extents, records, control_list)), records
        )

    def of_layout(self, layout: str) -> Self:
        """Filter to the files and records of one layout."""
        records = self.records.filter(
            col("layout_folder") == _layout_folder(lit(layout))
        )
        return replace(
            self, files=self.files.filter(col("file_layout") == layout), records=records
        )

    def with_declared_width(self, layout: str, n_columns: int) -> Self:
        """Validate a layout's records against a fixed column count, regardless of their files' header contents."""
        should_override = (col("file_layout") == layout) & col("header").isNotNull()
        overrides = {"n_columns": n_columns, "status": "ok"}
        updates = {
            name: when(should_override, value).otherwise(col(name))
            for name, value in overrides.items()
        }
        return replace(self, files=self.files.withColumns(updates))

    def data_records(self, **file_columns: Column) -> DataFrame:
        """Return records that follow the header or have an unclosed quote, with file metadata and a ``defect`` column.

        ``file_columns`` adds columns that are computed once per file rather than once per record.
        """
        defect_sql = "CASE WHEN unclosed THEN 'unclosed_quote' WHEN n_cells != n_columns THEN 'wrong_cell_count' END"
        joined_df = self.records.join(
            self.files.withColumns(file_columns), list(FILE_KEY)
        )
        return joined_df.filter("line_no > header_line OR unclosed").withColumn(
            "defect", expr(defect_sql)
        )

    def accepted(self, **file_columns: Column) -> DataFrame:
        """Return the valid data records from valid files, split into ``cells``."""
        valid_records = self.data_records(**file_columns).filter(
            "status = 'ok' AND defect IS NULL"
        )
        return valid_records.withColumn("cells", split_fields(col("text")))

    def rejected(self) -> DataFrame:
        """Return a row with a ``reason`` for each rejected data record and each rejected file.

        A file-level row contains the header text and no line numbers. A record with an unclosed quote has one row per line.
        """
        rejected_files = self.files.filter("status != 'ok'").selectExpr(
            *FILE_KEY, "status AS reason", "header_text AS text"
        )
        return (
            self.data_records()
            .withColumn("reason", expr("if(status = 'ok', defect, status)"))
            .filter("reason IS NOT NULL")
            .select(*QUARANTINE_SCHEMA.names)
            .unionByName(rejected_files, allowMissingColumns=True)
        )


def _layout_folder(layout: Column) -> Column:
    """Hash a layout name into a path-safe partition value, since the control list may contain arbitrary text."""
    return F.hash(layout)


def _describe_files(
    extents: DataFrame, records: DataFrame, control_list: DataFrame
) -> DataFrame:
    is_labelled = col("file_layout").eqNullSafe("labelled")
    files = extents.join(
        control_list.select("hospital_key", "file_layout", *HOSPITAL_COLUMNS),
        "hospital_key",
        "left",
    )
    files = files.withColumn(
        "record_no", when(is_labelled, 1).otherwise(PREAMBLE_RECORDS + 1)
    )
    headers = get_leading_records(records, PREAMBLE_RECORDS + 1).selectExpr(
        *FILE_KEY,
        "record_no",
        "line_no AS header_line",
        "text AS header_text",
        "cells AS header",
        "bigint(n_cells) AS n_columns",
    )
    required_column = when(is_labelled, "Description").otherwise("description")
    status = (
        when(col("header").isNull(), "no_header")
        .when(~array_contains("header", required_column), "not_a_charge_file")
        .when(size(array_distinct("header")) < col("n_columns"), "repeated_name")
        .otherwise("ok")
    )
    return (
        files.join(headers, [*FILE_KEY, "record_no"], "left")
        .drop("record_no")
        .withColumn("status", status)
    )
