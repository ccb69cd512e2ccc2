"""Helpers for comparing Spark results with expected rows or with the equivalent DuckDB query."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tollhouse.session import using_settings
from tollhouse.sql_library import SqlLibrary

SQL = SqlLibrary()
FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "10000"}


def sorted_rows(result: DataFrame, *columns: str) -> list:
    """Collect rows sorted with nulls last, as tuples or as scalars if there is only one column."""
    table = (result.select(*columns) if columns else result).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    ordered = sorted(rows, key=nulls_last)
    return [row[0] for row in ordered] if table.num_columns == 1 else ordered


def nulls_last(row: Iterable) -> list[tuple]:
    """Return a row sort key that orders nulls last."""
    return [(value is None, value) for value in row]


def physical_plan(result: DataFrame) -> str:
    """Return the DataFrame's initial physical plan, one operator per line."""
    with redirect_stdout(io.StringIO()) as buffer, using_settings(
        result.sparkSession, FULL_PLAN_CONF
    ):
        result.explain()
    return buffer.getvalue()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(statement))


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run a named statement from the SQL library in DuckDB."""
    return run_sql(data_dir, SQL.statement(name))


def assert_same_table(result: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point summation error."""
    actual = result.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sort_for_comparison(actual), _sort_for_comparison(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_for_comparison(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that summation error can't change their order."""
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(
        *[map(_normalize_timezone, column.to_pylist()) for column in table.columns],
        strict=True,
    )
    return sorted(rows, key=lambda row: nulls_last(row[i] for i in sort_indices))


def _normalize_timezone(value: object) -> object:
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
