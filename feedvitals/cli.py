"""Run the feed-health jobs from a shell or a scheduler. All times are UTC unless they include an offset."""

from __future__ import annotations

import argparse
import inspect
import uuid
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedvitals.functions.clocks import utc_now
from feedvitals.functions.naming import DEFAULT_PREFIX
from feedvitals.functions.spans import LOOKBACK_HOURS, TimeRange
from feedvitals.operators import freshness, metrics, requests
from feedvitals.operators.canonical import parse_canonical_entities
from feedvitals.operators.deliveries import filter_completed_files
from feedvitals.operators.facts import stamp_task
from feedvitals.operators.health import expected_limits
from feedvitals.plans import (
    end_to_end,
    entity_tables,
    ingestion,
    loading,
    merges,
    models,
    publishing,
    rebuild,
    staging,
)
from feedvitals.plans.views import publish_views
from feedvitals.queries.catalog import all_queries
from feedvitals.queries.dataset import Dataset
from feedvitals.session import build_session
from feedvitals.sources.audit_archive import AuditArchive
from feedvitals.sources.feed_message import MessageSchema
from feedvitals.sources.folders import Folder
from feedvitals.sources.landing import read_landing, stream_landing
from feedvitals.sources.limits import default_limits, expected_feeds
from feedvitals.sources.warehouse import Warehouse
from feedvitals.streaming import loads, monitors, windows


class CliCommands:
    """Each public method implements a subcommand. Its parameters map to the options defined in ``OPTIONS``."""

    def __init__(self, spark: SparkSession, shared_args: argparse.Namespace) -> None:
        self._spark = spark
        self._shared = shared_args
        self._now = shared_args.now or utc_now()

    def ingest(self) -> None:
        """Decode new snapshots into JSONL audit records and report the status of each collector run."""
        self._emit(
            ingestion.ingest(
                self._data().table("feed_snapshots"), self._archive(), self._schema()
            ).run_status
        )

    def ingest_to_health(self) -> None:
        """Carry new snapshots through audit files and raw lines to sparse health, and list the failed ones."""
        snapshots = self._data().table("feed_snapshots")
        archive = self._archive()
        end_to_end.snapshots_to_health(
            snapshots, self._limits(), archive, self._warehouse(), self._schema()
        )
        self._emit(archive.failures())

    def load(self, landed_since: datetime | None) -> None:
        """Load newly landed JSONL files into the raw table."""
        loading.load_files(self._files(landed_since), self._warehouse())

    def compact(self, landed_since: datetime | None) -> None:
        """Add newly landed JSONL files to the compacted archive and show the compaction report."""
        loading.compact_files(self._files(landed_since), self._warehouse())
        self._emit(loading.compaction_report(self._warehouse()))

    def screen(self) -> None:
        """Validate new raw lines into clean and quarantine tables, and count quarantined lines by reason."""
        loading.validate_and_quarantine(self._raw(), self._warehouse())
        self._emit(
            loading.read_quarantined_lines(self._warehouse()).groupBy("reason").count()
        )

    def seed(self, csv: str) -> None:
        """Overwrite the stored thresholds from a CSV file."""
        models.seed_limits(csv, self._warehouse())

    def rebuild(self, hours: int, database: str) -> None:
        """Recompute minute facts and dense health for the lookback window and publish them as SQL views."""
        warehouse = self._staged_warehouse()
        rebuild.run_daily_rebuild(
            self._loads(),
            self._expected_limits(),
            warehouse,
            self._now,
            hours,
            database,
        )

    def backfill(self, start: datetime, end: datetime, database: str) -> None:
        """Backfill the daily rebuild's minute facts for a time range."""
        warehouse = self._staged_warehouse()
        time_range = TimeRange(start, end)
        timestamps_df = staging.staged_clocks(warehouse, self._now, time_range.days())
        rebuild.backfill_minute_facts(
            timestamps_df,
            self._registry(),
            warehouse.rebuilt_facts,
            time_range,
            lambda df: stamp_task(df, self._now),
        )
        if warehouse.dense_health.exists():
            publishing.publish_tables(warehouse, database)

    def build(self, run_id: str | None) -> int:
        """Build minute facts and sparse health in full and check them. Exits with 1 if a check fails."""
        inputs = self._raw(), self._limits(), self._registry()
        return self._report(
            models.run_full_build(*inputs, self._warehouse(), self._run(run_id))
        )

    def update(self, run_id: str | None) -> int:
        """Incrementally update minute facts and sparse health, then run the checks. Exits with 1 if any fail."""
        inputs = self._loads(), self._limits(), self._registry()
        return self._report(
            models.run_incremental(*inputs, self._warehouse(), self._run(run_id))
        )

    def check(self) -> int:
        """Run the checks on minute facts and sparse health without rebuilding them. Exits with 1 if any fail."""
        return self._report(
            models.check_models(
                self._loads(), self._registry(), self._warehouse(), self._now
            )
        )

    def unpack(self, days: list[date] | None) -> None:
        """Parse audit record payloads into typed tables of vehicle positions, stop updates and alerts."""
        entity_tables.build_entity_tables(
            self._data().records(), self._warehouse(), days and list(map(str, days))
        )

    def merge(self, run_number: int) -> None:
        """Merge newly loaded audit records into minute facts and the latest state of each entity."""
        records = self._data().records()
        merges.merge_minute_facts(
            records, self._warehouse(), run_number, self._shared.now
        )
        merges.merge_entity_state(records, self._warehouse(), self._shared.now)

    def status(self) -> None:
        """Show the current health status of every feed."""
        self._emit(
            freshness.current_health(
                freshness.feed_clocks(self._canonical()), self._limits(), self._now
            )
        )

    def ask(
        self,
        metric: list[str] | None,
        fact: list[str] | None,
        by: list[str],
        feed: str | None,
        last_hours: int | None,
        day: date | None,
        exclude: metrics.DailyWindow | None,
    ) -> None:
        """Query the dense health table for metrics or their underlying facts, by name or synonym."""
        filters = metrics.BucketFilter(
            feed,
            last_hours=last_hours,
            calendar_day=day,
            exclude=exclude,
            now=self._now,
        )
        health_df = self._warehouse().dense_health.read(filters.days())
        synonyms = requests.resolve_synonyms(
            [*(metric or ()), *(fact or ()), *by], self._vocabulary()
        )
        if fact:
            self._emit(
                metrics.drill_down(
                    health_df, fact, by or metrics.DIMENSIONS, filters, synonyms
                )
            )
        else:
            self._emit(
                metrics.rollup(
                    health_df, metric or list(metrics.METRICS), by, filters, synonyms
                )
            )

    def answer(self) -> None:
        """Run the saved metric requests against the dense health table and show any rejected requests."""
        table = self._warehouse().dense_health
        requests_df = self._data().table("metric_requests")
        terms_df = self._vocabulary()
        days = requests.get_requested_days(
            requests_df, terms_df, table.days(), self._now
        )
        results = requests.answer_requests(
            table.read(days), requests_df, terms_df, days, self._now
        )
        self._emit(results.answers)
        results.rejected.show(self._shared.show, truncate=False)

    def sql(self, statement: str) -> None:
        """Run a SQL query against the named views and warehouse tables."""
        publish_views(self._raw(), self._limits(), self._shared.now)
        for name, table in (
            self._warehouse().tables().items() if self._shared.warehouse else ()
        ):
            table.read().createOrReplaceTempView(name)
        self._emit(self._spark.sql(statement))

    def stream(
        self, job: str, every: int | None, hours: int, since: datetime | None
    ) -> None:
        """Run a streaming job until all available input is processed or, with --every, until it is stopped."""
        warehouse = self._warehouse()
        interval = timedelta(seconds=every) if every else None
        watermark_kwargs = {"lateness": timedelta(hours=hours), "every": interval}
        monitor_kwargs = {
            "clock": lambda: self._shared.now or utc_now(),
            "every": interval,
        }
        first_bucket = since or self._now - timedelta(hours=hours)

        def read_snapshots() -> DataFrame:
            return self._data().stream("feed_snapshots")

        def read_records() -> DataFrame:
            return self._data().record_stream()

        launchers = {
            "ingest": lambda: loads.start_ingest(
                read_snapshots(),
                self._archive(),
                warehouse.checkpoint("ingest"),
                interval,
                self._schema(),
            ),
            "load": lambda: loads.start_raw_load(
                self._delivery_stream(), warehouse, interval
            ),
            "files-to-health": lambda: loads.start_files_to_health(
                self._delivery_stream(), self._limits(), warehouse, interval
            ),
            "dedup": lambda: loads.start_dedup(
                read_records(), warehouse, **watermark_kwargs
            ),
            "minute-facts": lambda: windows.start_minute_facts(
                read_records(), warehouse, **watermark_kwargs
            ),
            "sparse-health": lambda: windows.start_sparse_health(
                read_records(), self._limits(), warehouse, **watermark_kwargs
            ),
            "sliding-lag": lambda: windows.start_sliding_lag(
                read_records(), warehouse, **watermark_kwargs
            ),
            "status-board": lambda: monitors.start_status_board(
                read_records(), self._limits(), warehouse, **monitor_kwargs
            ),
            "dense-health": lambda: monitors.start_dense_health(
                read_records(),
                self._expected_limits(),
                warehouse,
                first_bucket,
                **monitor_kwargs,
            ),
            "alerts": lambda: monitors.start_stale_alerts(
                read_records(), self._limits(), warehouse, **monitor_kwargs
            ),
        }
        if job not in launchers:
            raise SystemExit(f"Choose a streaming job from: {', '.join(launchers)}.")
        launchers[job]().awaitTermination()

    def query(self, name: str) -> None:
        """Run a predefined query on a data directory."""
        query = all_queries()[name]
        if self._shared.now and "now" not in inspect.signature(query).parameters:
            raise SystemExit(f"The query {name} does not take --now.")
        self._emit(
            query(
                self._spark,
                self._data().data_dir,
                **({"now": self._now} if self._shared.now else {}),
            )
        )

    def tidy(self) -> None:
        """Compact the small files created by appends and list superseded paths. Nothing is deleted."""
        archive = self._archive()
        tables = self._warehouse().tables().values()
        for table in (*tables, archive.manifest):
            table.consolidate()
        for store in (*tables, archive):
            for path in store.superseded_paths():
                print(path)

    def _required(self, option: str) -> str:
        if (value := getattr(self._shared, option)) is None:
            raise SystemExit(f"This command needs --{option}.")
        return value

    def _data(self) -> Dataset:
        return Dataset(
            self._spark, self._required("data"), self._shared.files_per_batch
        )

    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._required("warehouse"))

    def _staged_warehouse(self) -> Warehouse:
        warehouse = self._warehouse()
        staging.stage_loads(self._loads(), warehouse, self._now, self._shared.strict)
        return warehouse

    def _archive(self) -> AuditArchive:
        archive_dir = self._shared.archive or f"{self._required('warehouse')}/archive"
        return AuditArchive(self._spark, archive_dir, self._shared.prefix)

    def _schema(self) -> MessageSchema | None:
        descriptor_path = self._shared.descriptor_set
        return (
            MessageSchema(descriptor_path.read_bytes(), self._shared.message)
            if descriptor_path
            else None
        )

    def _vocabulary(self) -> DataFrame:
        has_terms = self._shared.data and Folder(self._spark, self._shared.data).has(
            "metric_terms.parquet"
        )
        return requests.vocabulary(
            self._spark, self._data().table("metric_terms") if has_terms else None
        )

    def _report(self, passed: bool) -> int:
        self._emit(models.read_check_report(self._warehouse(), self._now))
        return 0 if passed else 1

    def _run(self, run_id: str | None) -> models.ModelRun:
        return models.ModelRun(self._now, run_id or str(uuid.uuid4()))

    def _files(self, landed_since: datetime | None) -> DataFrame:
        if self._shared.landing:
            return filter_completed_files(
                read_landing(
                    self._spark, self._shared.landing, self._shared.prefix, landed_since
                )
            )
        return self._data().landed_files()

    def _delivery_stream(self) -> DataFrame:
        if self._shared.landing:
            return stream_landing(
                self._spark,
                self._shared.landing,
                self._shared.prefix,
                self._shared.files_per_batch,
            )
        return self._data().stream("landing_files")

    def _raw(self) -> DataFrame:
        return (
            self._data().table("raw_entities")
            if self._shared.data
            else loading.raw_lines(self._warehouse())
        )

    def _loads(self) -> staging.RawSource:
        return self._raw() if self._shared.data else self._warehouse().raw

    def _canonical(self) -> DataFrame:
        if self._shared.screened:
            return loading.read_clean_entities(self._warehouse())
        return parse_canonical_entities(self._raw(), self._shared.strict)

    def _limits(self) -> DataFrame:
        if self._shared.data:
            return self._data().limits()
        limits_table = self._warehouse().limits
        return (
            limits_table.read()
            if limits_table.exists()
            else default_limits(self._spark)
        )

    def _registry(self) -> DataFrame:
        if self._shared.feeds:
            return expected_feeds(self._spark, self._shared.feeds)
        return (
            self._data().registry() if self._shared.data else self._limits()
        ).select("feed_type")

    def _expected_limits(self) -> DataFrame:
        return expected_limits(self._limits(), self._registry())

    def _emit(self, df: DataFrame) -> None:
        if self._shared.out:
            df.write.parquet(self._shared.out)
        else:
            df.show(self._shared.show, truncate=False)


SHARED_OPTIONS = {
    "--data": {
        "help": "folder of input tables; without it, raw lines and limits come from the warehouse"
    },
    "--warehouse": {"help": "folder of the stored tables"},
    "--landing": {"help": "folder that holds the landed files under their prefix"},
    "--archive": {
        "help": "folder of the JSONL archive; by default archive in the warehouse"
    },
    "--descriptor-set": {
        "type": Path,
        "help": "protobuf descriptor set to decode with instead of the built-in schema",
    },
    "--message": {
        "default": "FeedMessage",
        "help": "full name of the root message in the descriptor set",
    },
    "--prefix": {
        "default": DEFAULT_PREFIX,
        "help": "first segment of the audit files' keys",
    },
    "--feeds": {
        "nargs": "+",
        "help": "the expected feeds; by default the registry, or else all with limits",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the run time; by default the wall clock",
    },
    "--strict": {
        "action": "store_true",
        "help": "make status, rebuild and backfill fail on an unreadable clock",
    },
    "--screened": {
        "action": "store_true",
        "help": "make status read the typed table that screen keeps",
    },
    "--files-per-batch": {
        "type": int,
        "help": "let a stream work off a backlog in batches of this many files",
    },
    "--out": {
        "help": "write the whole result as Parquet to this new folder instead of showing it"
    },
    "--show": {"type": int, "default": 50, "help": "how many rows to show"},
}
OPTIONS = {
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "job": {"help": "the streaming job, such as load, sparse-health or alerts"},
    "csv": {"help": "CSV file with a header line"},
    "statement": {"help": "one SQL query"},
    "--database": {
        "default": publishing.DEFAULT_DATABASE,
        "help": "the SQL database that gets the views",
    },
    "--days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "only these fetch dates; by default all",
    },
    "--landed-since": {
        "type": datetime.fromisoformat,
        "help": "skip the files in --landing from before this time",
    },
    "--hours": {
        "type": int,
        "default": LOOKBACK_HOURS,
        "help": "hours to look back, or by which a record may be late",
    },
    "--start": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "first minute",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "minute after the last",
    },
    "--run-id": {"help": "name of the run; give the same one when rerunning it"},
    "--run-number": {
        "type": int,
        "required": True,
        "help": "number of the run, counting up",
    },
    "--metric": {"nargs": "+", "help": "metrics to compute; by default all"},
    "--fact": {"nargs": "+", "help": "facts to list instead"},
    "--by": {"nargs": "+", "default": [], "help": "dimensions"},
    "--feed": {"help": "only this feed"},
    "--last-hours": {"type": int, "help": "only this rolling window"},
    "--day": {"type": date.fromisoformat, "help": "only this calendar day"},
    "--exclude": {
        "type": metrics.DailyWindow.parse,
        "help": "leave out a daily span, such as 07:00-10:00",
    },
    "--every": {"type": int, "help": "seconds between batches"},
    "--since": {
        "type": datetime.fromisoformat,
        "help": "first bucket of a new dense-health table",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedvitals", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    flags = {flag.removeprefix("--").replace("-", "_"): flag for flag in OPTIONS}
    for name, method in vars(CliCommands).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__, description=method.__doc__
            )
            subparser.set_defaults(method=method)
            for parameter in _get_parameter_names(method):
                subparser.add_argument(flags[parameter], **OPTIONS[flags[parameter]])
            shared_group = subparser.add_argument_group("shared options")
            for flag, settings in SHARED_OPTIONS.items():
                shared_group.add_argument(flag, **settings)
    return parser


def _get_parameter_names(method: Callable) -> list[str]:
    return list(inspect.signature(method).parameters)[1:]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    options = {
        parameter: getattr(args, parameter)
        for parameter in _get_parameter_names(args.method)
    }
    return args.method(CliCommands(spark or build_session(), args), **options) or 0
