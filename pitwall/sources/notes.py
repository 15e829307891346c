"""Lake metadata that persists across runs, such as a table's schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pitwall.sources import filesystem
from pitwall.sources.scratch import Scratch, list_committed_folders


@dataclass(frozen=True)
class VersionedText:
    """A small text value in a folder. Each write adds a version, so a partial write never hides the last commit."""

    spark: SparkSession
    folder: str

    def read(self) -> str | None:
        versions = list_committed_folders(self.spark, self.folder)
        return (
            filesystem.read_text(self.spark, f"{versions[-1]}/note")
            if versions
            else None
        )

    def write(self, text: str) -> None:
        version = Scratch.timestamped(self.spark, self.folder)
        filesystem.write_text(self.spark, f"{version.path}/note", text)
        version.seal()
