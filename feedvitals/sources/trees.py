"""Read directory trees of many small files, with a task count based on data size rather than file count."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Spark's default open cost is 4 MB per file, which limits each task to 32 files.
_OPEN_COST_BYTES = 64 << 10
# By default, Spark launches one listing task per directory.
_LISTING_TASKS_PER_CORE = 2


def read_directory_tree(
    spark: SparkSession, load_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Return the equivalent of ``load_fn(spark.read)``, packing many directories and files into each task.

    A scan uses the config of the session that created it. It is therefore built in a copy of ``spark``
    and passed back through a global temp view, leaving the caller's other reads unaffected.
    """
    scan_session = spark.newSession()
    scan_conf = spark.conf.getAll | {
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        ),
    }
    for key, value in scan_conf.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)

    view_name = f"tree_{uuid.uuid4().hex}"
    load_fn(scan_session.read).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
