"""Read the input tables produced by the feed and by previous runs, using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall import schemas
from pitwall.functions.cleaning import lowercase_column_names
from pitwall.sources import filesystem


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory of input tables, each stored as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str
    streaming: bool = False
    files_per_batch: int | None = None

    def as_streams(self, files_per_batch: int | None = None) -> Inputs:
        """Return a copy that reads the same tables as streaming file sources."""
        return replace(self, streaming=True, files_per_batch=files_per_batch)

    def schedule(self) -> DataFrame:
        """Read the feed's schedule, one row per session."""
        return self._read("session_schedule", schemas.SCHEDULE)

    def landed_results(
        self, extras: StructType | None = None, tolerant: bool = False
    ) -> DataFrame:
        """Read the raw results, including all deliveries of each session.

        ``extras`` declares additional feed columns to pass through to bronze. An unreadable file fails
        the job unless ``tolerant`` is set, which enables ``ignoreCorruptFiles``.
        """
        return self._read_landed(
            "raw_results",
            schemas.struct(schemas.LANDED_RESULTS, extras or []),
            tolerant,
        )

    def landed_laps(
        self, extras: StructType | None = None, tolerant: bool = False
    ) -> DataFrame:
        """Read the raw laps, including all deliveries of each session."""
        return self._read_landed(
            "raw_laps", schemas.struct(schemas.LANDED_LAPS, extras or []), tolerant
        )

    def unchecked_results(self) -> DataFrame:
        """Read the raw results for validation, inferring and merging the schema from the files."""
        return lowercase_column_names(
            self.spark.read.option("mergeSchema", True).parquet(
                self._path("raw_results")
            )
        )

    def results(self) -> DataFrame:
        """Read the bronze results written by previous runs."""
        return self._read("driver_results", schemas.BRONZE_RESULTS)

    def reviewed_laps(self) -> DataFrame:
        """Read race laps with manual ``incident`` labels. These are not versioned by delivery."""
        return self._read("reviewed_laps", schemas.REVIEWED_LAPS)

    def fetch_log(self) -> DataFrame:
        """Read the fetch log, one row per attempt to fetch a session's results or laps."""
        return self._read("feed_deliveries", schemas.FETCH_LOG)

    def file_writes(self) -> DataFrame:
        """Read the staged files with their binary content, one row per write to a series' staging folder."""
        return self._read("staged_files", schemas.FILE_WRITES)

    def requests(self) -> DataFrame:
        """Read the collection requests, one row per call to the results collector."""
        return self._read("collect_requests", schemas.REQUESTS)

    def size_bytes(self) -> int:
        """Return the size in bytes of the largest table that would be ingested into the lake."""
        table_names = ("driver_results", "raw_results", "raw_laps", "staged_files")
        return max(
            filesystem.size_bytes(self.spark, self._path(table_name))
            for table_name in table_names
        )

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read_landed(
        self, table_name: str, schema: StructType, tolerant: bool
    ) -> DataFrame:
        df = self._read(table_name, schema, tolerant)
        if not self.streaming:
            return df
        file_path = F.col("_metadata.file_path")
        table_metadata = {"path": self._path(table_name), "schema": schema.toDDL()}
        lineage_cols = (
            [file_path.alias(schemas.LANDED_FILE, metadata=table_metadata)]
            if tolerant
            else []
        )
        return df.select(
            "*", F.xxhash64(file_path).alias(schemas.SOURCE_ID), *lineage_cols
        )

    def _read(
        self, table_name: str, schema: StructType, tolerant: bool = False
    ) -> DataFrame:
        reader = self.spark.readStream if self.streaming else self.spark.read
        reader = reader.schema(schema).option("ignoreCorruptFiles", tolerant)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not self.streaming:
            return reader.parquet(self._path(table_name))
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(
            filesystem.as_glob(self._path(table_name))
        )
