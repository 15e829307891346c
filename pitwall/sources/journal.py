"""Write-ahead log that persists rows before delivering them, so an interrupted delivery can be replayed."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from pitwall.sources import filesystem
from pitwall.sources.scratch import Scratch, list_committed_folders

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Journal:
    """A directory of write-ahead log entries pending delivery. ``deliver`` must be idempotent."""

    spark: SparkSession
    path: str
    deliver: Callable[[str], None]

    def submit(self, write_entry: Callable[[str], None]) -> None:
        """Write a new entry with ``write_entry``, then commit and deliver it. Delete it once delivery succeeds."""
        entry = Scratch.timestamped(self.spark, self.path)
        try:
            write_entry(entry.path)
        except Exception:
            entry.discard()
            raise
        entry.seal()
        self.deliver(entry.path)
        entry.discard()

    def pending(self) -> list[str]:
        """Return the entries that a previous run committed but may not have delivered, oldest first."""
        committed_paths = list_committed_folders(self.spark, self.path)
        return [
            path
            for path in committed_paths
            if not filesystem.exists(self.spark, f"{path}/_DELIVERED")
        ]

    def replay(self) -> None:
        """Deliver the pending entries. They belong to another run, so mark them delivered instead of deleting them."""
        for path in self.pending():
            log.warning("Finishing the interrupted hand-over of %s", path)
            self.deliver(path)
            filesystem.touch(self.spark, f"{path}/_DELIVERED")
