"""A plain Parquet table that supports replacing groups of rows, such as sessions, by key.

One file per session would mean billions of tiny files. Tables are instead partitioned by season, by
a hash of the series or driver, or by both, and a change rewrites only the affected partitions
using Spark's dynamic partition overwrite. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import secrets
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.cleaning import lowercase_column_names, quoted, align_to_schema
from pitwall.operators.joins import split_by_candidate_keys, semi_join, without_keys
from pitwall.schemas import SchemaError, struct
from pitwall.session import setting
from pitwall.sources import filesystem
from pitwall.sources.journal import Journal
from pitwall.sources.notes import VersionedText
from pitwall.sources.widening import widen_type, cast_columns

# Partitions are identified by their path relative to the table root. An unpartitioned table has only the root.
_ROOT_PARTITION = [""]
_BUCKET_PATTERN = re.compile(r"bucket_of_(\d+)")
# Subdirectory of a journal entry that lists the partitions to truncate.
_EMPTIED_MARKER = "_emptied"
# Marks a journal entry as a full overwrite, and stores the new bucket count and schema.
_FULL_OVERWRITE_MARKER = "_everything"
# These mark a journal entry as an append, and as started (so possibly partially applied).
_APPEND_MARKER = "_addition"
_STARTED_MARKER = "_begun"
# Types that Spark cannot compare.
_INCOMPARABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")
_MAX_CONCURRENT_PARTITION_DELETES = 32
# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 40
# Duplicate rows compress to almost nothing, so a size limit alone would not bound the rows per file.
_MAX_ROWS_PER_FILE = 10_000_000


@dataclass(frozen=True)
class Layout:
    """The storage layout of a table.

    ``partition_by`` names a non-null integer column. ``bucket_by`` names a column to hash into buckets.
    With ``keeps_extras``, columns outside ``schema`` are also written and read. The table then
    saves its full schema as metadata, so readers do not have to merge the schemas of its files.
    """

    schema: StructType
    partition_by: str | None = None
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()
    keeps_extras: bool = False


class Table:
    """A stored Parquet table. Opening it replays the journal to complete any interrupted rewrite."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        journal_path: str,
        schema_path: str,
        buckets: int = 1,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._buckets_if_new = buckets
        self._schema_note = VersionedText(spark, schema_path)
        self._journal = Journal(spark, journal_path, self._install)
        self._journal.replay()

    @cached_property
    def buckets(self) -> int:
        """The bucket count. It is encoded in directory names, so an existing table keeps it until rebucketed."""
        if not self.layout.bucket_by:
            return 1
        for parent in (
            filesystem.entries(self.spark, self.path)
            if self.layout.partition_by
            else _ROOT_PARTITION
        ):
            for name in filesystem.entries(self.spark, f"{self.path}/{parent}"):
                bucket_match = _BUCKET_PATTERN.match(name)
                return int(bucket_match[1]) if bucket_match else 1
        return self._buckets_if_new

    def exists(self) -> bool:
        return any(filesystem.entries(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read all rows with lowercase column names. Return an empty DataFrame if the table does not exist."""
        return self._scan(self.path, _ROOT_PARTITION if self.exists() else [])

    def require(self, *columns: str) -> DataFrame:
        """Like ``read``, but raise on a missing table or column instead of returning no rows or nulls."""
        stored_schema = self._found_schema()
        if stored_schema is None or not filesystem.exists(self.spark, self.path):
            raise FileNotFoundError(f"No table at {self.path}")
        if missing_columns := [
            name for name in columns if name not in stored_schema.names
        ]:
            raise SchemaError(
                f"{self.path} lacks the columns {', '.join(missing_columns)}"
            )
        return self.read()

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that can contain the given keys, without listing files in the others."""
        return self._scan(self.path, self._stored_partitions_of(keys_df))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match a key in ``keys_df``."""
        return semi_join(self.read_around(keys_df), keys_df)

    def write(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        ``df`` must not be derived from this table. Pass ``arranged`` if each task already holds a
        large share of a few partitions, to skip the file-sizing shuffle and the sort within files.
        """
        df = self._admit(df)
        if not arranged:
            self._overwrite(self._arrange(df))
            return
        with self._unsorted_writes(df.sparkSession):
            self._overwrite(df.withColumns(self._partitioning))

    def write_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from this table."""
        self._overwrite(self._arrange(self._admit(df)), partitions="static")

    def append(self, df: DataFrame) -> None:
        """Append rows without reading existing ones. An interrupted run may leave a partial append."""
        self._writer(self._arrange(self._admit(df))).mode("append").parquet(self.path)

    def partition_values(self) -> set[int]:
        """Return the ``partition_by`` values that have a partition directory."""
        return {
            int(name.partition("=")[2])
            for name in filesystem.entries(self.spark, self.path)
        }

    def clear(self, values: Iterable[int]) -> None:
        """Truncate the partitions with the given ``partition_by`` values."""
        self._empty(
            self._partitions_in(
                self.path, [f"{self.layout.partition_by}={value}" for value in values]
            )
        )

    def replace(self, keys_df: DataFrame, df: DataFrame, all_new: bool = False) -> None:
        """Replace the stored rows that match ``keys_df`` with ``df``, and keep all others.

        A key with no rows in ``df`` is deleted. ``keys_df`` is evaluated several times, so it should be cheap.
        Pass ``all_new`` if no stored row matches, to append new files instead of rewriting existing ones.
        """
        df = self._admit(df)
        affected_partitions = self._stored_partitions_of(keys_df)
        if not affected_partitions:
            self.write(df)
            return
        if all_new and not any(
            _INCOMPARABLE_TYPE_PATTERN.search(dtype)
            for _, dtype in self._scan(self.path, []).dtypes
        ):
            self._add(df)
            return
        candidates_df, unaffected_df = split_by_candidate_keys(
            self._scan(self.path, affected_partitions), keys_df
        )
        retained_df = unaffected_df.unionByName(without_keys(candidates_df, keys_df))
        self._rewrite(
            retained_df.unionByName(df, allowMissingColumns=True), affected_partitions
        )

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the stored rows that match a key in ``keys_df``."""
        self.replace(keys_df, self._scan(self.path, []))

    def rewrite(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Like ``write``, but for a DataFrame derived from this table.

        ``check`` validates the staged data before existing files are overwritten, and may raise to abort.
        """
        self._rewrite(df, [], check)

    def rebucket(self, buckets: int) -> None:
        """Rewrite the table with a different number of buckets."""
        if self.layout.bucket_by and self.exists() and buckets != self.buckets:
            self._rewrite_all(self.read(), buckets)

    def _admit(self, df: DataFrame) -> DataFrame:
        """Evolve the table schema to fit ``df``, and return ``df`` cast to the table's types.

        Adding a column only updates the schema metadata. Widening a column's type rewrites the whole table.
        """
        if not self.layout.keeps_extras:
            return df
        df, stored_schema = lowercase_column_names(df), self._found_schema() or struct()
        stored_types = {
            field.name: field.dataType.simpleString() for field in stored_schema
        }
        mismatched_columns = [
            name for name, dtype in df.dtypes if stored_types.get(name, dtype) != dtype
        ]
        target_types = {
            name: widen_type(self.read(), df, name) for name in mismatched_columns
        }
        if self.exists() and any(
            dtype.simpleString() != stored_types[name]
            for name, dtype in target_types.items()
        ):
            self._rewrite_all(cast_columns(self.read(), target_types), self.buckets)
        self._note(
            {
                field.name: target_types.get(field.name, field.dataType)
                for field in [*stored_schema, *df.schema]
            }
        )
        return cast_columns(df, target_types) if target_types else df

    @cached_property
    def _noted_schema(self) -> StructType | None:
        schema_json = self._schema_note.read()
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def _note(self, column_types: dict) -> None:
        schema = struct(**column_types).toNullable()
        if schema != self._noted_schema:
            self._schema_note.write(schema.json())
            self._noted_schema = schema

    def _found_schema(self) -> StructType | None:
        """Return the schema the table was written with, or None if it was never written."""
        if self._noted_schema or not self.exists():
            return self._noted_schema
        return self._files(self.path, _ROOT_PARTITION).schema

    def _rewrite_all(self, df: DataFrame, buckets: int) -> None:
        def write_entry(entry_path: str) -> None:
            self._writer(self._arrange(df)).parquet(entry_path)
            filesystem.write_text(
                self.spark,
                f"{entry_path}/{_FULL_OVERWRITE_MARKER}",
                json.dumps([buckets, df.schema.jsonValue()]),
            )

        self.buckets = buckets
        try:
            self._journal.submit(write_entry)
        finally:
            del self.buckets

    def _rewrite(
        self,
        df: DataFrame,
        affected_partitions: list[str],
        check: Callable | None = None,
    ) -> None:
        """Rewrite partitions through the journal, since Spark swaps them one by one and may be interrupted."""

        def write_entry(entry_path: str) -> None:
            self._writer(self._arrange(df)).parquet(entry_path)
            written_partitions = self._partitions_in(entry_path)
            for empty_partition in set(affected_partitions) - set(written_partitions):
                filesystem.touch(
                    self.spark, f"{entry_path}/{_EMPTIED_MARKER}/{empty_partition}"
                )
            if check:
                check(self._scan(entry_path, written_partitions))

        self._journal.submit(write_entry)

    def _add(self, df: DataFrame) -> None:
        """Append rows through the journal so an interrupted append can resume. They must not duplicate stored rows."""

        def write_entry(entry_path: str) -> None:
            self._writer(self._arrange(df)).parquet(entry_path)
            filesystem.touch(self.spark, f"{entry_path}/{_APPEND_MARKER}")

        self._journal.submit(write_entry)

    def _install(self, entry_path: str) -> None:
        with self._unsorted_writes(self.spark):
            if filesystem.exists(self.spark, f"{entry_path}/{_FULL_OVERWRITE_MARKER}"):
                self.buckets, schema = json.loads(
                    filesystem.read_text(
                        self.spark, f"{entry_path}/{_FULL_OVERWRITE_MARKER}"
                    )
                )
                self._note(
                    {
                        field.name: field.dataType
                        for field in StructType.fromJson(schema)
                    }
                )
                self._overwrite(
                    self._scan(entry_path, _ROOT_PARTITION).withColumns(
                        self._partitioning
                    ),
                    partitions="static",
                )
            elif filesystem.exists(self.spark, f"{entry_path}/{_APPEND_MARKER}"):
                self._install_addition(entry_path)
            elif any(filesystem.entries(self.spark, entry_path)):
                self._overwrite(self.spark.read.parquet(entry_path))
        self._empty(self._partitions_in(f"{entry_path}/{_EMPTIED_MARKER}"))

    def _install_addition(self, entry_path: str) -> None:
        df = self._scan(entry_path, self._partitions_in(entry_path))
        if filesystem.exists(self.spark, f"{entry_path}/{_STARTED_MARKER}"):
            df = df.exceptAll(self.read_around(df).select(*map(quoted, df.columns)))
        filesystem.touch(self.spark, f"{entry_path}/{_STARTED_MARKER}")
        writer = self._writer(df.withColumns(self._partitioning)).mode("append")
        # Use a random attempt ID: reusing one would also commit files left behind by a killed append.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(self.path)

    @staticmethod
    def _unsorted_writes(spark: SparkSession) -> AbstractContextManager:
        """Enable concurrent file writers for pre-clustered rows, which Spark would otherwise sort by partition and spill."""
        return setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        )

    def _empty(self, partitions: list[str]) -> None:
        """Truncate each partition with a separate write, since dynamic overwrite skips partitions with no new rows."""

        def truncate_partition(partition: str) -> None:
            empty_df = self._scan(self.path, []).drop(*self._partitioning)
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_PARTITION_DELETES) as pool:
            list(pool.map(truncate_partition, partitions))

    def _overwrite(self, df: DataFrame, partitions: str = "dynamic") -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", partitions
        ).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE).partitionBy(
            *self._partitioning
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows for writing. Merging small partitions and splitting large ones evens out file sizes.

        Unpartitioned tables are rebalanced by ``bucket_by``, because round-robin distribution compresses poorly.
        """
        rebalance_columns = self._partitioning or filter(None, [self.layout.bucket_by])
        rebalanced_df = df.withColumns(self._partitioning).hint(
            "rebalance", *rebalance_columns
        )
        sort_columns = [*self._partitioning, *self.layout.sort_by]
        return (
            rebalanced_df.sortWithinPartitions(*sort_columns)
            if sort_columns
            else rebalanced_df
        )

    def _scan(self, root: str, partitions: list[str]) -> DataFrame:
        if partitions:
            return align_to_schema(self._files(root, partitions), self.layout.schema)
        column_types = {
            field.name: field.dataType
            for field in [*self.layout.schema, *(self._noted_schema or [])]
        }
        return align_to_schema(
            self.spark.range(0).limit(0).select(), struct(**column_types)
        )

    def _files(self, root: str, partitions: list[str]) -> DataFrame:
        """Read the partitions' Parquet files. Schema merging is used only for externally written tables."""
        schema = self._noted_schema if self.layout.keeps_extras else self.layout.schema
        reader = (
            self.spark.read
            if partitions == _ROOT_PARTITION
            else self.spark.read.option("basePath", root)
        )
        reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
        df = lowercase_column_names(
            reader.parquet(*(f"{root}/{name}" for name in partitions))
        )
        return df.drop(*filter(_BUCKET_PATTERN.match, df.columns))

    @property
    def _partitioning(self) -> dict[str, Column]:
        """A mapping from each partition column name to the expression that computes it."""
        column = self.layout.partition_by
        partition_exprs = {column: F.col(column)} if column else {}
        if self.buckets > 1:
            partition_exprs[f"bucket_of_{self.buckets}"] = F.pmod(
                F.hash(self.layout.bucket_by), F.lit(self.buckets)
            )
        return partition_exprs

    def _partitions_in(
        self, root: str, top_level_dirs: Iterable[str] | None = None
    ) -> list[str]:
        """List the partition directories under ``root``, optionally restricted to ``top_level_dirs``."""
        names = sorted(filesystem.entries(self.spark, root))
        if not self._partitioning:
            return _ROOT_PARTITION if names else []
        top_level_column = next(iter(self._partitioning))
        if not all(name.startswith(f"{top_level_column}=") for name in names):
            raise ValueError(
                f"{root} is not partitioned by {top_level_column}; import it first"
            )
        names = (
            names
            if top_level_dirs is None
            else sorted(set(names) & set(top_level_dirs))
        )
        if len(self._partitioning) == 1:
            return names
        return [
            f"{name}/{subdir}"
            for name in names
            for subdir in filesystem.entries(self.spark, f"{root}/{name}")
        ]

    def _stored_partitions_of(self, keys_df: DataFrame) -> list[str]:
        """List the existing partitions that can contain the given keys (at most seasons x buckets short paths).

        If ``keys_df`` lacks the ``partition_by`` column, every value of that column matches.
        """
        if not self.exists():
            return []
        missing_columns = {self.layout.partition_by} - set(keys_df.columns)
        pruning_exprs = {
            name: expr
            for name, expr in self._partitioning.items()
            if name not in missing_columns
        }
        if not pruning_exprs:
            return self._partitions_in(self.path)
        partition_rows = keys_df.select(*pruning_exprs.values()).distinct().collect()
        target_specs = {
            tuple(f"{name}={value}" for name, value in zip(pruning_exprs, row))
            for row in partition_rows
        }
        top_level_dirs = (
            {spec[0] for spec in target_specs}
            if len(pruning_exprs) == len(self._partitioning)
            else None
        )
        stored_partitions = self._partitions_in(self.path, top_level_dirs)
        return [
            name
            for name in stored_partitions
            if tuple(name.split("/")[-len(pruning_exprs) :]) in target_specs
        ]
