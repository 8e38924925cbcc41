"""Publish the rebuilt tables and health metrics as views for SQL users who do not have this library.

Each view is pinned to the Parquet folders of one table version. Folders are immutable, so readers
see a consistent snapshot until the next rebuild finishes and the views are replaced.
"""

from __future__ import annotations

from feedvitals.functions.grading import FAIL, WARN
from feedvitals.sources.folders import Folder
from feedvitals.sources.stored_table import StoredTable
from feedvitals.sources.warehouse import Warehouse

FACTS_VIEW = "feed_minute_facts"
HEALTH_VIEW = "feed_health_5m"
METRICS_VIEW = "feed_health_metrics"
DEFAULT_DATABASE = "default"

# SELECT list that computes the six metrics from dense health.
METRICS_SQL = f"""count(*) AS bucket_count,
    avg(seconds_since_last_fetch) AS avg_pipeline_freshness_s,
    avg(seconds_ingestion_lag) AS avg_ingestion_lag_s,
    percentile(seconds_ingestion_lag, 0.95) AS p95_ingestion_lag_s,
    count_if(health_status = '{FAIL}') AS fail_buckets,
    count_if(health_status = '{WARN}') AS warn_buckets"""


def publish_tables(warehouse: Warehouse, database: str = DEFAULT_DATABASE) -> None:
    """Create or replace the three views in ``database`` over the current table versions.

    The views are permanent, so they are visible to every session on the same catalog. For sessions
    without a shared catalog, the DDL is also saved in ``{warehouse}/published``; the script whose name
    sorts last is the current one and can be run with ``spark-sql -i``.
    """
    spark = warehouse.spark
    facts = warehouse.rebuilt_facts
    health = warehouse.dense_health
    quoted_database = _quote_identifier(database)
    views = {
        FACTS_VIEW: _build_table_query(facts),
        HEALTH_VIEW: _build_table_query(health),
        METRICS_VIEW: f"SELECT feed_type, {METRICS_SQL}\nFROM {quoted_database}.{HEALTH_VIEW} GROUP BY feed_type",
    }
    statements = [f"CREATE DATABASE IF NOT EXISTS {quoted_database}"]
    statements += [
        f"CREATE OR REPLACE VIEW {quoted_database}.{name} AS\n{query}"
        for name, query in views.items()
    ]
    for statement in statements:
        spark.sql(statement)

    scripts_dir = Folder(spark, f"{warehouse.folder}/published")
    script_name = f"{facts.version():08d}-{health.version():08d}.sql"
    if not scripts_dir.has(script_name):
        scripts_dir.publish_text(
            script_name, "".join(f"{statement};\n" for statement in statements)
        )


def _build_table_query(table: StoredTable) -> str:
    """Build a SELECT statement over the Parquet folders of the table's current version."""
    schema, folders = table.schema(), table.folders()
    if not folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {c.dataType.simpleString()}) AS {_quote_identifier(c.name)}"
            for c in schema
        )
        return f"SELECT {null_columns} WHERE false"
    path_glob = f"{Folder(table.spark, table.path).qualified()}/{{{','.join(folders)}}}"
    return f"SELECT {', '.join(map(_quote_identifier, schema.names))}\nFROM parquet.{_quote_identifier(path_glob)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
