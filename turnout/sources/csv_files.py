"""Parse whole CSV files, each with its own header, into validated and typed rows.

`files_df` has one row per file: its `file_id` in arrival order, its target `table_name` and its
`content`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.columns import evaluate_once, first_matching_condition
from turnout.functions.csv_text import split_fields, split_records
from turnout.functions.parsing import PARSERS, convert
from turnout.schemas import STORED_TABLES, TableSpec

RECORD_ORDER = ("file_id", "record_no")


def read_records(files_df: DataFrame) -> DataFrame:
    """Return one row per data record, with a 1-based `record_no`, its `fields` and the `header`."""
    return _explode_records(_extract_headers(files_df))


def scan_csv_table(files_df: DataFrame) -> DataFrame:
    """Return one row per field, with its column name and untrimmed value (null if empty)."""
    return (
        read_records(files_df)
        .selectExpr("*", "posexplode(fields) AS (place, field)")
        .selectExpr(
            *RECORD_ORDER,
            "place + 1 AS field_no",
            "get(header, place) AS column_name",
            "nullif(field, '') AS field_value",
        )
    )


def validate_records(
    files_df: DataFrame, specs: Mapping[str, TableSpec] = STORED_TABLES
) -> DataFrame:
    """Return the records with their first validation failure in `reason`, or null if valid.

    - `bad_header`: the table is unknown, or a column is unknown or duplicated.
    - `field_count`: the record has more or fewer fields than the header.
    - `bad_value`: a field cannot be parsed as its column's type.
    - `missing_key`: a required column is empty or missing.

    `cells` holds the fields in table column order, with null for columns missing from the file.
    """
    reason = first_matching_condition(
        bad_header=F.isnull("layout"),
        field_count=F.expr("size(fields) != size(header)"),
        bad_value=F.array_contains(
            F.zip_with("fields", "layout.types", _has_type_mismatch), True
        ),
        missing_key=F.expr(
            "exists(layout.required, place -> nvl(get(fields, place), '') = '')"
        ),
    )
    layout = F.expr(
        f"CASE table_name {' '.join(map(_layout_case_sql, specs.values()))} END"
    )
    with_layout_df = _extract_headers(files_df).withColumn(
        "layout", evaluate_once(layout)
    )
    return (
        _explode_records(with_layout_df)
        .withColumn("reason", evaluate_once(reason))
        .withColumn(
            "cells", F.expr("transform(layout.places, place -> get(fields, place))")
        )
        .drop("layout")
    )


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with the details needed to fix them."""
    return validated_df.where("reason IS NOT NULL").drop("cells")


def load_typed_table(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one table's valid records, mapped to its columns by header name and cast to type.

    Empty fields and columns missing from a file are null.
    """
    valid_df = validated_df.where(f"table_name = '{spec.name}' AND reason IS NULL")
    untyped_df = valid_df.selectExpr(
        *RECORD_ORDER,
        *(
            f"nullif(get(cells, {index}), '') AS {name}"
            for index, name in enumerate(spec.columns)
        ),
    )
    return untyped_df.withColumns(
        {
            name: convert(F.col(name), sql_type)
            for name, sql_type in spec.columns.items()
        }
    )


def _extract_headers(files_df: DataFrame) -> DataFrame:
    lines = evaluate_once(split_records("content")).alias("lines")
    header = evaluate_once(split_fields(F.get("lines", 0)))
    return files_df.select("file_id", "table_name", lines).withColumn("header", header)


def _explode_records(files_df: DataFrame) -> DataFrame:
    return (
        files_df.selectExpr("* EXCEPT (lines)", "posexplode(lines) AS (place, line)")
        .where("place > 0")
        .withColumn("fields", evaluate_once(split_fields(F.col("line"))))
        .selectExpr(
            "file_id", "bigint(place) AS record_no", "* EXCEPT (file_id, place, line)"
        )
    )


def _column_index_sql(name: str) -> str:
    """Build SQL for a column's 0-based index in the header, or -1 if it is missing."""
    return f"int(array_position(header, '{name}')) - 1"


def _layout_case_sql(spec: TableSpec) -> str:
    """Build a CASE branch for a valid header's types and indexes of all and required columns."""
    type_entries = ", ".join(
        f"'{name}', '{sql_type}'" for name, sql_type in spec.columns.items()
    )
    column_indexes = ", ".join(map(_column_index_sql, spec.columns))
    required_indexes = ", ".join(map(_column_index_sql, spec.required))
    return f"""
        WHEN '{spec.name}' THEN if(
            array_intersect(header, map_keys(map({type_entries}))) = header,
            struct(transform(header, name -> map({type_entries})[name]) AS types,
                   array({column_indexes}) AS places,
                   cast(array({required_indexes}) AS array<int>) AS required),
            NULL)"""


def _has_type_mismatch(field: Column, sql_type: Column) -> Column:
    failures = (
        F.when(sql_type == name, parse(field).isNull())
        for name, parse in PARSERS.items()
    )
    return (field != "") & F.coalesce(*failures, F.lit(False))
