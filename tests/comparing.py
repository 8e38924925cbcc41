"""Helpers for comparing results regardless of row order and querying test data with DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedvitals.sources.inputs import SCHEMAS

QueryResult = DataFrame | duckdb.DuckDBPyRelation | pa.Table


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_same_rows(actual: QueryResult, expected: QueryResult) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert _schema_signature(actual) == _schema_signature(expected)
    actual, expected = _normalize_and_sort(actual), _normalize_and_sort(expected)
    if actual.equals(expected):
        return
    left, right = [
        list(zip(*table.to_pydict().values())) for table in (actual, expected)
    ]
    for got, wanted in zip(left, right):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(
        right
    ), f"unmatched rows: {(left[len(right) :] or right[len(left) :])[:3]}"


def _to_arrow_table(result: QueryResult) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else pa.table(result)


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (c.name, "instant" if getattr(c.type, "tz", None) else str(c.type))
        for c in table.schema
    ]


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sorted_table = table.sort_by(
        [(column.name, "ascending") for column in sort_columns]
    )
    tz_naive_columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in sorted_table.columns
    ]
    return pa.table(tz_naive_columns, table.column_names)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
