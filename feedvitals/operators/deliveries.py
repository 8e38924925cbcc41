"""Convert delivered files (``object_key``, ``landed_ts``, ``body``) into numbered raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, posexplode, split, struct, when

from feedvitals.functions.naming import AUDIT_SUFFIX


def filter_completed_files(deliveries: DataFrame) -> DataFrame:
    """Drop incomplete uploads and return the remaining files as ``filename``, ``load_ts`` and ``body``.

    A directory listing needs no further deduplication, since its keys are already unique.
    """
    completed = deliveries.where(col("object_key").endswith(AUDIT_SUFFIX))
    return completed.select(
        col("object_key").alias("filename"), col("landed_ts").alias("load_ts"), "body"
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one completed file per key from a delivery log that may contain duplicates.

    Keeps the earliest delivery, breaking ties by the smallest body so the result is deterministic.
    """
    earliest = F.min(struct("load_ts", "body")).alias("first")
    return (
        filter_completed_files(deliveries)
        .groupBy("filename")
        .agg(earliest)
        .select("filename", "first.*")
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into lines, with columns ``raw`` and a 1-based ``file_row_number``.

    Blank lines are dropped but still count towards the numbering. A blank first line is kept with
    a null ``raw``, so that even an empty file is recorded as loaded.
    """
    lines = files.select("*", posexplode(split("body", "\n")).alias("position", "line"))
    line = col("line")
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    is_blank = line.rlike(r"\A[ \t]*\r?\z")
    return (
        lines.where(~is_blank | (col("position") == 0))
        .withColumns(
            {
                "raw": when(~is_blank, text),
                "file_row_number": col("position").cast("long") + 1,
            }
        )
        .drop("body", "position", "line")
    )
