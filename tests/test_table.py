"""Tests for table storage: replacing rows by key and recovering from interrupted writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pitwall.schemas import SESSION
from pitwall.sources.lake import (
    BRONZE,
    QUARANTINED_FILES,
    REPORTS,
    RESULTS,
    STAGING,
    Lake,
)
from pitwall.sources.scratch import Scratch, shared_folder
from pitwall.sources.table import Table
from tests.faults import InjectedFailure, interrupted
from tests.rows import (
    count_values,
    list_data_files,
    make_file_write,
    make_dataframe,
    stored,
)


def results(spark, *rows):
    return make_dataframe(spark, "driver_results", list(rows))


@pytest.fixture(params=[1, 4], ids=["by_season", "by_season_and_bucket"])
def bronze(spark, tmp_path, request):
    table = Lake(spark, str(tmp_path / "lake"), buckets=request.param).table(
        BRONZE, RESULTS
    )
    rows = [
        stored("1R", "ann"),
        stored("1R", "bob"),
        stored("2R", "cy"),
        stored("1R", "dee", series_id=2),
    ]
    table.write(results(spark, *rows, stored("1R", "old", season=2020)))
    return table


def test_replace_preserves_other_sessions(spark, bronze):
    files_2020 = list_data_files(f"{bronze.path}/season=2020")
    updates_df = results(spark, stored("1R", "eve"))
    bronze.replace(updates_df.select(*SESSION), updates_df)
    assert count_values(bronze.read(), "driverid") == {
        "eve": 1,
        "cy": 1,
        "dee": 1,
        "old": 1,
    }
    assert list_data_files(f"{bronze.path}/season=2020") == files_2020


def test_replace_with_empty_input_rewrites_no_files(spark, bronze):
    files_before = list_data_files(bronze.path)
    bronze.replace(results(spark).select(*SESSION), results(spark))
    assert list_data_files(bronze.path) == files_before


def test_delete_can_empty_partition(spark, bronze):
    bronze.delete(results(spark, stored(season=2020), stored("2R")).select(*SESSION))
    assert count_values(bronze.read(), "driverid") == {"ann": 1, "bob": 1, "dee": 1}


def test_delete_can_empty_unpartitioned_table(spark, lake):
    table = lake.table(STAGING, QUARANTINED_FILES)
    files_df = make_dataframe(spark, "staged_files", [make_file_write(1, "a", b"1")])
    table.write(files_df)
    table.delete(files_df.select("file_id"))
    assert table.read().count() == 0


def test_interrupted_rewrite_recovers_lost_partition_on_open(spark, lake, bronze):
    def truncate_partition_and_fail(table, df):
        partition_dir = min(list_data_files(f"{table.path}/season=2020")).parent
        df.drop("season").limit(0).write.mode("overwrite").parquet(str(partition_dir))
        raise InjectedFailure

    updates_df = results(spark, stored("2R", "new", season=2020))
    with interrupted(Table, "_overwrite", truncate_partition_and_fail):
        bronze.replace(updates_df.select(*SESSION), updates_df)
    assert count_values(
        lake.read(BRONZE, RESULTS).filter("season = 2020"), "driverid"
    ) == {"old": 1, "new": 1}

    reopened_table = lake.table(BRONZE, RESULTS)
    reopened_table.delete(updates_df.select(*SESSION))
    assert count_values(
        lake.read(BRONZE, RESULTS).filter("season = 2020"), "driverid"
    ) == {"old": 1}


def test_uncommitted_rewrite_is_ignored(spark, lake, bronze):
    updates_df = results(spark, stored("1R", "eve"))
    with interrupted(Scratch, "seal"):
        bronze.replace(updates_df.select(*SESSION), updates_df)
    assert "eve" not in count_values(lake.read(BRONZE, RESULTS), "driverid")


def test_replace_preserves_bucket_count_and_rewrites_one_bucket(spark, tmp_path):
    df = results(spark, *(stored(series_id=series_id) for series_id in range(40)))
    Lake(spark, str(tmp_path), buckets=4).table(BRONZE, RESULTS).write(df)
    table = Lake(spark, str(tmp_path), buckets=16).table(BRONZE, RESULTS)
    files_before = list_data_files(table.path)
    updates_df = results(spark, stored(driverid="bob", series_id=7))
    table.replace(updates_df.select(*SESSION), updates_df)
    assert (len(files_before), len(files_before & list_data_files(table.path))) == (
        4,
        3,
    )
    assert count_values(table.read(), "driverid") == {"ann": 39, "bob": 1}


def test_delete_without_season_partitions_rewrites_one_bucket(spark, tmp_path):
    files_df = make_dataframe(
        spark,
        "staged_files",
        [
            make_file_write(series_id, "a", b"1", series_id=series_id)
            for series_id in range(40)
        ],
    )
    Lake(spark, str(tmp_path), buckets=4).table(STAGING, QUARANTINED_FILES).write(
        files_df
    )
    table = Lake(spark, str(tmp_path)).table(STAGING, QUARANTINED_FILES)
    files_before = list_data_files(table.path)
    table.delete(files_df.filter("series_id = 7").select("series_id"))
    assert (
        len(files_before),
        len(files_before & list_data_files(table.path)),
        table.read().count(),
    ) == (4, 3, 39)
    table.delete(files_df.select("series_id"))
    assert (table.read().columns, table.read().count()) == (
        [*files_df.columns, "problem"],
        0,
    )


def test_replace_with_narrower_schema_preserves_extra_columns(spark, bronze):
    wide_df = results(spark, stored("3R", "eve")).withColumn(
        "tyre maker", F.lit("acme")
    )
    narrow_df = results(spark, stored("4R", "fay"))
    for df in (wide_df, narrow_df):
        bronze.replace(df.select(*SESSION), df)
    assert count_values(bronze.read(), "`tyre maker`") == {"acme": 1, None: 6}


def test_table_with_mismatched_partitioning_is_readable_but_rejects_replace(
    spark, lake
):
    df = results(spark, stored()).withColumnRenamed("mode", "MODE")
    df.write.parquet(lake.path(BRONZE, RESULTS))
    lake.register_view(BRONZE, RESULTS)
    assert "mode" in spark.table(RESULTS).columns
    assert (
        spark.sql(f"SELECT count(*) FROM {RESULTS} WHERE year = '2021'").first()[0] == 1
    )
    with pytest.raises(ValueError, match="not partitioned"):
        lake.table(BRONZE, RESULTS).replace(df.select(*SESSION), df)


def test_read_missing_table_raises(lake):
    with pytest.raises(FileNotFoundError):
        lake.read(BRONZE, "no_such_table")


def test_earlier_reports_are_retained_and_read_returns_latest_committed(spark, lake):
    with pytest.raises(FileNotFoundError):
        lake.read(REPORTS, "findings")
    first_report_df = lake.report("findings", spark.range(1))
    lake.report("findings", spark.range(2))
    with interrupted(Scratch, "seal"):
        lake.report("findings", spark.range(3))
    assert (first_report_df.count(), lake.read(REPORTS, "findings").count()) == (1, 2)


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    other_scratch_df = Scratch(spark, "neighbour").pin(spark.range(3))
    with Scratch(spark, "brief") as scratch:
        assert scratch.pin(spark.range(5)).count() == 5
        assert Path(scratch.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch.path).exists()
    assert other_scratch_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_cluster_requires_checkpoint_dir(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(stub_spark)


@pytest.mark.parametrize("buckets", [1, 3])
def test_interrupted_rebucket_preserves_all_rows(spark, tmp_path, buckets):
    lake = Lake(spark, str(tmp_path), buckets=2)
    lake.table(BRONZE, RESULTS).write(
        results(spark, *(stored(series_id=series_id) for series_id in range(20)))
    )
    with interrupted(Table, "_overwrite"):
        lake.table(BRONZE, RESULTS).rebucket(buckets)
    table = lake.table(BRONZE, RESULTS)
    assert (table.buckets, len(list_data_files(table.path))) == (buckets, buckets)
    assert count_values(table.read(), "series_id") == dict.fromkeys(range(20), 1)


def test_season_filter_prunes_other_partitions(bronze):
    # Deliberately corrupt a 2020 data file so the read fails if it is opened.
    min(list_data_files(f"{bronze.path}/season=2020")).write_bytes(b"junk")
    assert bronze.read().filter("season = 2021").count() == 4
