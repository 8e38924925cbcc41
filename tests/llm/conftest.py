from __future__ import annotations

import duckdb
import pytest

from feedvitals.llm.inputs import SCHEMAS


@pytest.fixture
def sample_sql(sample_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with a view for each sample corpus table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    return connection
