"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from turnout.equivalent_sql import build_equivalent_sql
from turnout.schemas import INPUT_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_equivalent_sql(query_name)).to_arrow_table()


def game_facts(data_dir: str, condition: str) -> pd.DataFrame:
    """Return games matching a SQL condition, with derived columns, revenue and a `promoted` flag."""
    query = f"""
        SELECT g.*, revenue, EXISTS (
            FROM promotions p WHERE p.team_abbr = g.team_abbr AND p.game_date_local = g.local_date
        ) AS promoted
        FROM ({build_equivalent_sql("game_facts")}) g LEFT JOIN game_revenue USING (game_id)
        WHERE {condition}"""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).to_arrow_table().to_pandas()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the named SQL query, ignoring row order."""
    assert_tables_equal(result_df.toArrow(), run_sql(query_name, data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(expected)
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert actual.num_rows == expected.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
