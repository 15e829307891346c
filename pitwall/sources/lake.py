"""Data lake layers, table definitions and storage layouts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pitwall import schemas
from pitwall.functions.statistics import STATISTICS_SCHEMA, PARTIAL_AGGREGATES_SCHEMA
from pitwall.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    SESSION_KEY_SCHEMA,
    STRING,
    TIMESTAMP,
    struct,
)
from pitwall.sources import filesystem
from pitwall.sources.inputs import Inputs
from pitwall.sources.notes import VersionedText
from pitwall.sources.scratch import Scratch, list_committed_folders
from pitwall.sources.table import Layout, Table

LANDING = "landing"
ARCHIVE = "archive"
STAGING = "staging"
BRONZE = "bronze"
SILVER = "silver"
REPORTS = "reports"

RESULTS = "driver_results"
LAPS = "session_laps"
LANDED_RESULTS = "raw_results"
LANDED_LAPS = "raw_laps"
PARKED_RESULTS = "parked_results"
PARKED_LAPS = "parked_laps"
CHECKED_LAP_FILES = "checked_lap_files"
FILE_VERDICTS = "file_verdicts"
QUARANTINED_FILES = "quarantined_files"
ACCEPTED_RESULTS = "accepted_results"
QUARANTINED_RESULTS = "quarantined_results"
PUBLISHED_FILES = "published_files"
NEWEST_LAPS = "newest_laps"
FAILED_FETCHES = "failed_fetches"
LIFETIME_FEATURES = "fs_driver_results_life"
POINT_IN_TIME_FEATURES = "fs_driver_results_to_date"
TEAM_FEATURES = "fs_team_results_to_date"
CAREERS = "driver_careers"
SEASON_TALLIES = "driver_season_tallies"
LAP_WINDOWS = "lap_windows"
SESSION_READINESS = "session_readiness"
FEED_OUTAGES = "feed_outages"


def _session_layout(schema, keeps_extras: bool = False) -> Layout:
    return Layout(
        schema,
        "season",
        "series_id",
        ("series_id", "roundnumber", "mode_code"),
        keeps_extras,
    )


def _snapshot_layout(entity_key: str) -> Layout:
    schema = struct(
        struct(date_ref=DATE, **{entity_key: STRING}), STATISTICS_SCHEMA, year_ref=INT
    )
    return Layout(schema, "year_ref", sort_by=(entity_key, "date_ref"))


def _parked_layout(data_schema) -> Layout:
    return Layout(
        struct(SESSION_KEY_SCHEMA, struct(delivery=INT), data_schema),
        bucket_by="series_id",
        keeps_extras=True,
    )


_WRITE_METADATA_SCHEMA = struct(
    [column for column in schemas.FILE_WRITES if column.name != "content"]
)
_COPY_METADATA_SCHEMA = struct(
    destination=STRING,
    object_key=STRING,
    replaced_file_id=BIGINT,
    size_bytes=BIGINT,
    sha256=STRING,
)

LAYOUTS = {
    RESULTS: _session_layout(schemas.BRONZE_RESULTS, keeps_extras=True),
    LAPS: _session_layout(schemas.BRONZE_LAPS, keeps_extras=True),
    LANDED_RESULTS: _session_layout(schemas.LANDED_RESULTS, keeps_extras=True),
    LANDED_LAPS: _session_layout(schemas.LANDED_LAPS, keeps_extras=True),
    PARKED_RESULTS: _parked_layout(schemas.RESULT_COLUMNS),
    PARKED_LAPS: _parked_layout(schemas.LAP_COLUMNS),
    CHECKED_LAP_FILES: Layout(
        struct(
            landed_file=STRING, size_bytes=BIGINT, modified_ms=BIGINT, problem=STRING
        )
    ),
    FILE_VERDICTS: Layout(
        struct(_WRITE_METADATA_SCHEMA, problem=STRING, file_rows=BIGINT),
        bucket_by="series_id",
    ),
    QUARANTINED_FILES: Layout(
        struct(schemas.FILE_WRITES, problem=STRING), bucket_by="series_id"
    ),
    ACCEPTED_RESULTS: Layout(schemas.LANDED_RESULTS, keeps_extras=True),
    QUARANTINED_RESULTS: Layout(
        struct(schemas.LANDED_RESULTS, reasons=STRING), keeps_extras=True
    ),
    PUBLISHED_FILES: Layout(
        struct(_WRITE_METADATA_SCHEMA, _COPY_METADATA_SCHEMA, run=INT),
        bucket_by="series_id",
    ),
    NEWEST_LAPS: _session_layout(
        struct(
            SESSION_KEY_SCHEMA,
            driverid=STRING,
            lapnumber=INT,
            delivery=INT,
            lap_start=TIMESTAMP,
            valid_ms=BIGINT,
            pitted=BOOLEAN,
        )
    ),
    FAILED_FETCHES: Layout(
        struct(
            SESSION_KEY_SCHEMA,
            fetch_id=BIGINT,
            dataset=STRING,
            landed_at=TIMESTAMP,
            month=INT,
        ),
        "month",
        "series_id",
    ),
    LIFETIME_FEATURES: _snapshot_layout("driverid"),
    POINT_IN_TIME_FEATURES: _snapshot_layout("driverid"),
    TEAM_FEATURES: _snapshot_layout("teamid"),
    CAREERS: Layout(
        struct(struct(driverid=STRING), STATISTICS_SCHEMA, last_season=INT),
        "last_season",
        "driverid",
        ("driverid",),
    ),
    SEASON_TALLIES: Layout(
        struct(
            struct(series_id=BIGINT, season=INT, driverid=STRING, year=INT),
            PARTIAL_AGGREGATES_SCHEMA,
        ),
        partition_by="season",
        bucket_by="driverid",
        sort_by=("driverid",),
    ),
    LAP_WINDOWS: _session_layout(
        struct(
            SESSION_KEY_SCHEMA,
            window_start=TIMESTAMP,
            laps=BIGINT,
            cars=BIGINT,
            pit_entries=BIGINT,
            best_ms=BIGINT,
            avg_ms=DOUBLE,
        )
    ),
    SESSION_READINESS: _session_layout(
        struct(
            SESSION_KEY_SCHEMA,
            results_at=TIMESTAMP,
            laps_at=TIMESTAMP,
            state=STRING,
            ready_at=TIMESTAMP,
        )
    ),
    FEED_OUTAGES: Layout(
        struct(
            series_id=BIGINT,
            dataset=STRING,
            started_at=TIMESTAMP,
            ended_at=TIMESTAMP,
            failures=BIGINT,
            sessions=BIGINT,
        ),
        bucket_by="series_id",
    ),
}
_SCHEMALESS_LAYOUT = Layout(struct(), keeps_extras=True)

# Each bucket is split across season partitions, so a correction rewrites only a few gigabytes.
BYTES_PER_BUCKET = 32 << 30


def bucket_count_for(size_bytes: int) -> int:
    """Return the bucket count for a lake, given the size of its largest table."""
    return max(1, math.ceil(size_bytes / BYTES_PER_BUCKET))


@dataclass(frozen=True)
class Lake:
    """Parquet tables at ``<root>/<layer>/<name>.parquet``, on any file system that Spark can write to.

    ``layers`` overrides the location of individual layers. Tables are hash-bucketed by series or driver.
    Correcting a single session rewrites one bucket of one season partition, so the bucket count should
    grow with the data. The count is stored in the lake's metadata so that all jobs use the same value;
    ``buckets`` overrides it for tables created by this instance.
    """

    spark: SparkSession
    root: str
    layers: Mapping[str, str] = field(default_factory=dict)
    buckets: int | None = None

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("A lake needs a root folder")

    @classmethod
    def fresh(cls, inputs: Inputs, layers: Mapping[str, str] | None = None) -> Lake:
        """Create an empty temporary lake in the shared checkpoint folder for a one-off run over ``inputs``."""
        scratch = Scratch(inputs.spark, "lake").until_exit()
        return cls(
            inputs.spark,
            scratch.path,
            layers or {},
            bucket_count_for(inputs.size_bytes()),
        )

    def recorded_buckets(self) -> int | None:
        text = VersionedText(self.spark, f"{self.root}/notes/buckets").read()
        return int(text) if text else None

    def record_buckets(self, num_buckets: int) -> None:
        """Set the bucket count for new tables. Use ``maintenance.rebucket`` to also rewrite existing ones."""
        if num_buckets < 1:
            raise ValueError("A lake needs at least one bucket")
        VersionedText(self.spark, f"{self.root}/notes/buckets").write(str(num_buckets))

    def folder(self, layer: str) -> str:
        return self.layers.get(layer, f"{self.root}/{layer}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.folder(layer)}/{name}.parquet"

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        journal_path, metadata_path = (
            f"{self.root}/{subfolder}/{layer}/{name}"
            for subfolder in ("journal", "notes")
        )
        num_buckets = self.buckets or self.recorded_buckets() or 1
        return Table(
            self.spark,
            self.path(layer, name),
            LAYOUTS.get(name, _SCHEMALESS_LAYOUT),
            journal_path,
            metadata_path,
            num_buckets,
        )

    def tables(self) -> Iterator[Table]:
        """Yield every existing table that is registered in ``LAYOUTS``."""
        for layer in (LANDING, ARCHIVE, STAGING, BRONZE, SILVER):
            names = (
                entry.removesuffix(".parquet")
                for entry in filesystem.entries(self.spark, self.folder(layer))
            )
            yield from (self.table(layer, name) for name in names if name in LAYOUTS)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table. Tables registered in ``LAYOUTS`` are empty until written; any other table must exist."""
        if layer == REPORTS:
            return self.last_report(name)
        table = self.table(layer, name)
        if name not in LAYOUTS and not table.exists():
            raise FileNotFoundError(f"No table at {table.path}")
        return table.read()

    def register_view(self, layer: str, name: str) -> None:
        """Register a table as a temporary view of the same name."""
        self.read(layer, name).createOrReplaceTempView(name)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of a report, keeping earlier versions, and read it back."""
        run_folder = Scratch.timestamped(self.spark, f"{self.folder(REPORTS)}/{name}")
        df.write.parquet(run_folder.path)
        run_folder.seal()
        return self.spark.read.schema(df.schema).parquet(run_folder.path)

    def last_report(self, name: str) -> DataFrame:
        """Read the latest committed version of a report."""
        folder = f"{self.folder(REPORTS)}/{name}"
        run_paths = list_committed_folders(self.spark, folder)
        if not run_paths:
            raise FileNotFoundError(f"No report in {folder}")
        return self.spark.read.parquet(run_paths[-1])

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept under the lake root with the tables it tracks."""
        return f"{self.root}/checkpoints/{stream_name}"
