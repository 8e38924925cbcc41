"""Built-in queries: functions that take a SparkSession and a data directory and return a DataFrame.

They connect the input tables to the operators and jobs, defaulting to the evaluation and run times in
:mod:`feedvitals.queries.dataset`. A query that persists tables writes them to a new directory
under ``spark.checkpoint.dir`` and returns the stored rows.
"""
