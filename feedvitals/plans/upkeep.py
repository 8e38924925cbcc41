"""Incremental write strategies for stored tables. Each reads and writes only the affected date partitions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit
from pyspark.sql.types import StructType

from feedvitals.functions.clocks import timestamp_to_utc
from feedvitals.functions.spans import TimeRange
from feedvitals.session import persisted
from feedvitals.sources.keyed_table import KeyedTable
from feedvitals.sources.stored_table import CommitMetadata, StoredTable, column_types

logger = logging.getLogger(__name__)


class SchemaDiff(NamedTuple):
    """The column differences between a stored schema and a new one."""

    added: list[str]
    removed: list[str]
    retyped: list[str]


def diff_schemas(stored_schema: StructType, new_schema: StructType) -> SchemaDiff:
    """Compare two schemas by column name."""
    old_types = column_types(stored_schema)
    new_types = column_types(new_schema)
    return SchemaDiff(
        added=[name for name in new_types if name not in old_types],
        removed=[name for name in old_types if name not in new_types],
        retyped=[
            name
            for name in new_types
            if old_types.get(name, new_types[name]) != new_types[name]
        ],
    )


def get_latest_load_ts(df: DataFrame) -> datetime | None:
    """Return the maximum ``load_ts`` in UTC, or ``None`` if there are no rows."""
    return df.agg(timestamp_to_utc(F.max("load_ts"))).first()[0]


def filter_new_rows(table: StoredTable, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not yet in the table. Rows with equal keys must share a date partition."""
    if not table.exists():
        return df
    return df.join(
        table.read(table.days_of(df)).select(*key).distinct(), list(key), "left_anti"
    )


def upsert(
    table: KeyedTable, updates: DataFrame, marks: CommitMetadata | None = None
) -> None:
    """Replace stored rows that match an update on the key, using null-safe equality, and insert the rest.

    Only the updates are written, unless their schema differs from the table's. In that case the whole table
    is rewritten: added columns are filled with nulls, removed columns are dropped and changed types are cast.
    """
    schema_diff = diff_schemas(table.schema(), updates.schema) if table.exists() else ()
    if any(schema_diff):
        logger.info("Rewriting all of %s for %s", table.path, schema_diff)
        unmatched_rows = null_safe_filter_join(
            _align_to_schema(table.read(), updates.schema),
            updates,
            table.key,
            "left_anti",
        )
        table.overwrite(unmatched_rows.unionByName(updates), marks)
    else:
        table.patch(updates, marks)


def merge(
    table: KeyedTable,
    updates: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    marks: CommitMetadata | None = None,
) -> None:
    """Like :func:`upsert`, but combine the stored rows and updates for each key using ``reduce``."""
    if not table.exists():
        table.overwrite(updates, marks)
        return
    with persisted(updates):
        if (days := table.days_of(updates)) or marks:
            matched_rows = null_safe_filter_join(
                table.read(days), updates, table.key, "left_semi"
            )
            upsert(
                table,
                reduce(
                    _align_to_schema(matched_rows, updates.schema).unionByName(updates)
                ),
                marks,
            )


def write_changed_rows(
    table: KeyedTable,
    old_rows: DataFrame,
    new_rows: DataFrame,
    marks: CommitMetadata | None = None,
) -> None:
    """Replace ``old_rows`` in the table with ``new_rows``, writing only the inserts, updates and deletes."""
    with persisted(new_rows):
        changed_rows = null_safe_filter_join(
            new_rows, old_rows, new_rows.columns, "left_anti"
        )
        table.patch(
            changed_rows,
            marks,
            removed=null_safe_filter_join(old_rows, new_rows, table.key, "left_anti"),
        )


def overwrite_span(table: StoredTable, df: DataFrame, time_range: TimeRange) -> None:
    """Overwrite the table's rows in ``time_range`` with ``df``, which must lie within the range and may be empty."""
    days = time_range.days()
    if table.exists():
        rows_outside_range = table.read({days[0], days[-1]}).where(
            ~time_range.contains(table.day_column)
        )
        df = rows_outside_range.unionByName(df)
    table.replace_days(df, days)


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join on ``key`` using null-safe equality."""
    right_keys = right.select(*[col(name).alias(f"other_{name}") for name in key])
    return left.join(
        right_keys, [equal_null(name, f"other_{name}") for name in key], how
    )


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *[
            (col(c.name) if c.name in df.columns else lit(None))
            .cast(c.dataType)
            .alias(c.name)
            for c in schema
        ]
    )
