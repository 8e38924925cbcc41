from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedvitals.session import build_session
from feedvitals.sources.folders import Folder
from feedvitals.sources.inputs import SCHEMAS
from feedvitals.sources.stored_table import StoredTable
from feedvitals.sources.warehouse import Warehouse
from tests.odd_tables import edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # This zone has a DST gap from 02:00 to 03:00 on 2026-03-08, in the middle of the test data.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables. Dependent tests are skipped unless ``TEST_DATA_DIR`` is set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def stopping_at() -> Iterator[Callable[[StoredTable], AbstractContextManager]]:
    """Context manager that injects and expects a failure after a table's files are written, just before commit."""
    original_publish = Folder.publish_text
    failing_paths = set()

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.qualified() in failing_paths:
            raise OSError("stopped by the test")
        original_publish(folder, name, text)

    @contextmanager
    def fail_before_commit(table: StoredTable) -> Iterator[None]:
        versions_path = Folder(table.spark, f"{table.path}/_versions").qualified()
        failing_paths.add(versions_path)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
        failing_paths.remove(versions_path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield fail_before_commit
