"""Input table accessors and default evaluation times for the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedvitals.functions.spans import TimeRange
from feedvitals.operators.canonical import parse_canonical_entities, normalize_clocks
from feedvitals.operators.deliveries import deduplicate_deliveries
from feedvitals.operators.facts import to_observations
from feedvitals.operators.health import dense_health, expected_limits
from feedvitals.operators.polls import poll_summary
from feedvitals.plans.models import ModelRun
from feedvitals.session import new_work_dir
from feedvitals.sources.inputs import read_input, stream_input
from feedvitals.sources.warehouse import Warehouse

# All times are UTC. Fixed defaults keep query results reproducible; each query accepts overrides.
AS_OF = datetime(2026, 3, 9, 18)
TEST_FROM = datetime(2026, 3, 9)
FULL_BUILD = ModelRun(AS_OF, "full")
DAILY_REBUILD_TIMES = (
    datetime(2026, 3, 7, 10),
    datetime(2026, 3, 8, 10, 0, 4),
    datetime(2026, 3, 9, 10, 1, 37),
)
MODEL_RUNS = (
    ModelRun(datetime(2026, 3, 7, 18, 3, 30), "run1"),
    ModelRun(datetime(2026, 3, 8, 18, 3, 30), "run2"),
    ModelRun(datetime(2026, 3, 9, 18, 3, 30), "run3"),
)
EXTRA_CHECK_TIMES = (datetime(2026, 3, 9, 12),)
INGEST_CUTOFFS = ("2026-03-11",)
FACT_MERGE_CUTOFFS = (datetime(2026, 3, 7, 18, 3, 30), datetime(2026, 3, 8, 18, 3, 30))
ENTITY_MERGE_CUTOFFS = (datetime(2026, 3, 8, 18),)


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables, plus the derived DataFrames shared by many queries."""

    spark: SparkSession
    data_dir: str
    files_per_batch: int | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_input(self.spark, self.data_dir, name, self.files_per_batch)

    def registry(self) -> DataFrame:
        """Return the registry of expected feeds."""
        return self.table("feed_registry")

    def limits(self) -> DataFrame:
        """Return all feed thresholds as stored."""
        return self.table("feed_thresholds")

    def expected_limits(self) -> DataFrame:
        """Return the thresholds for the registered feeds."""
        return expected_limits(self.limits(), self.registry())

    def landed_files(self) -> DataFrame:
        """Return the landed files, deduplicated to the first delivery of each."""
        return deduplicate_deliveries(self.table("landing_files"))

    def canonical(self) -> DataFrame:
        """Parse the raw lines into canonical entities."""
        return parse_canonical_entities(self.table("raw_entities"))

    def records(self) -> DataFrame:
        """Return the audit records with timestamps normalized to UTC."""
        return normalize_clocks(self.table("audit_records"))

    def record_stream(self) -> DataFrame:
        """Return the normalized audit records as a stream."""
        return normalize_clocks(self.stream("audit_records"))

    def evidence(self) -> DataFrame:
        """Return the observations used to compute health history."""
        return to_observations(self.records())

    def polls(self) -> DataFrame:
        """Return a summary of each successful poll."""
        return poll_summary(self.records())

    def dense_health(self, now: datetime) -> DataFrame:
        """Compute dense health for the registered feeds over the lookback window before ``now``."""
        return dense_health(
            self.evidence(), self.expected_limits(), TimeRange.lookback(now)
        )


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared working directory."""
    return Warehouse(spark, new_work_dir(spark))
