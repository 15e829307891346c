"""Temporary storage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from contextlib import suppress
from datetime import datetime, timezone

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from pitwall.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_COMMIT_MARKER = "_SEALED"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss.

    It may be left unset only in local mode, which falls back to a temporary folder that is deleted
    on process exit.
    """
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_path = tempfile.mkdtemp(prefix="pitwall-")
    atexit.register(shutil.rmtree, temp_path, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_path}")
    return sc.getCheckpointDir()


def pinned(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize an expensive result with ``Scratch.pin``, keeping it until exit so returned DataFrames can read it."""
    return Scratch(df.sparkSession, prefix).until_exit().pin(df)


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the timestamped folders in ``parent`` that have a commit marker, oldest first."""
    paths = [f"{parent}/{name}" for name in sorted(filesystem.entries(spark, parent))]
    return [
        path for path in paths if filesystem.exists(spark, f"{path}/{_COMMIT_MARKER}")
    ]


class Scratch:
    """A new, uniquely named folder owned by the run that created it.

    When used as a context manager, the folder is deleted on exit. A folder that backs a returned
    DataFrame must outlive the call that created it; see ``until_exit``.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self.spark = spark
        self._path = f"{parent or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
        self._made = [self._path]

    @classmethod
    def timestamped(cls, spark: SparkSession, parent: str) -> Scratch:
        """Return a new folder in ``parent`` with a UTC timestamp prefix, so that names sort by creation time."""
        return cls(spark, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}", parent)

    @property
    def path(self) -> str:
        return self._path

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back.

        This truncates the lineage and gives the planner accurate size statistics. The result
        survives executor loss and is unaffected if its source is overwritten.
        """
        path = f"{self._path}/{len(self._made)}"
        self._made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def until_exit(self) -> Scratch:
        """Register the folder for deletion on process exit. Cleanup only works if Spark's JVM is still running."""
        store, path = filesystem.resolve(self.spark, self._path)

        def cleanup() -> None:
            with suppress(Py4JError, OSError):
                store.delete(path, True)

        atexit.register(cleanup)
        return self

    def seal(self) -> None:
        """Write the commit marker to indicate that the folder is complete."""
        self._made.append(f"{self._path}/{_COMMIT_MARKER}")
        filesystem.touch(self.spark, self._made[-1])

    def discard(self) -> None:
        """Delete this instance's paths, newest first, so a partially deleted folder never appears committed."""
        for uri in reversed(self._made):
            store, path = filesystem.resolve(self.spark, uri)
            store.delete(path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        self.discard()
