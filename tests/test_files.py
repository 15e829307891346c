"""Tests for publishing staged files and loading per-session files into bronze."""

from __future__ import annotations

import io
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitwall.catalog import QUERIES
from pitwall.plans.merge import import_results
from pitwall.plans.publish import publish_files, find_pending_files
from pitwall.plans.session_files import (
    admission_outcomes,
    admit_files,
    load_lap_files,
    load_result_files,
)
from pitwall.sources.lake import BRONZE, QUARANTINED_FILES, REPORTS, RESULTS, STAGING
from pitwall.sources.objects import read_staging_folders
from pitwall.sources.table import Table
from tests.faults import interrupted
from tests.rows import (
    count_values,
    make_corrupt_parquet,
    make_file_write,
    make_dataframe,
    lap,
    parquet_bytes,
    stored,
)


def writes(spark, *rows):
    return make_dataframe(spark, "staged_files", list(rows))


def read_file_tree(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def pending_file_names(lake, files, destination, prefix="bronze") -> set[str]:
    return set(
        count_values(
            find_pending_files(lake, files, str(destination), prefix), "file_name"
        )
    )


@pytest.fixture
def bucket(tmp_path) -> Path:
    return tmp_path / "the bucket é"


def test_publish_preserves_names_and_content_and_skips_subfolders(spark, lake, bucket):
    names = [".hidden", "_empty", "résumé 100%.csv", "archive.gz"]
    rows = [
        make_file_write(file_id, name, b"x" * file_id)
        for file_id, name in enumerate(names)
    ]
    files = writes(spark, *rows, make_file_write(9, "laps", b"1", folder="data/laps"))
    publish_files(lake, files, str(bucket), prefix="raw/results/")
    assert read_file_tree(bucket) == {
        f"raw/results/1/{name}": b"x" * file_id for file_id, name in enumerate(names)
    }
    assert pending_file_names(lake, files, bucket, "raw/results/") == {"laps"}


def test_republishes_only_rewritten_files(spark, lake, bucket, tmp_path):
    write_log = [
        make_file_write(1, "a", b"first", minutes=1),
        make_file_write(2, "a", b"older"),
        make_file_write(3, "b", b"same"),
    ]
    assert count_values(
        publish_files(lake, writes(spark, *write_log), str(bucket)), "file_id"
    ) == {1: 1, 3: 1}
    assert publish_files(lake, writes(spark, *write_log), str(bucket)).count() == 0
    assert read_file_tree(bucket) == {"bronze/1/a": b"first", "bronze/1/b": b"same"}

    files = writes(spark, *write_log, make_file_write(4, "a", b"second", minutes=2))
    assert count_values(
        publish_files(lake, files, str(bucket)), "file_id", "replaced_file_id"
    ) == {(4, 1): 1}
    assert read_file_tree(bucket) == {"bronze/1/a": b"second", "bronze/1/b": b"same"}
    assert pending_file_names(lake, files, tmp_path / "elsewhere") == {"a", "b"}


def test_failed_copy_stays_pending_without_blocking_other_files(spark, lake, bucket):
    conflicting_dir = bucket / "bronze/1/blocked"
    conflicting_dir.mkdir(parents=True)
    files = writes(
        spark, make_file_write(1, "blocked", b"1"), make_file_write(2, "free", b"2")
    )
    publish_results = publish_files(lake, files, str(bucket))
    assert count_values(publish_results, "file_name", "error IS NULL") == {
        ("blocked", False): 1,
        ("free", True): 1,
    }
    assert (pending_file_names(lake, files, bucket), read_file_tree(bucket)) == (
        {"blocked"},
        {"bronze/1/free": b"2"},
    )

    conflicting_dir.rmdir()
    assert count_values(
        publish_files(lake, files, str(bucket)), "file_name", "error"
    ) == {("blocked", None): 1}
    assert (pending_file_names(lake, files, bucket), read_file_tree(bucket)) == (
        set(),
        {"bronze/1/blocked": b"1", "bronze/1/free": b"2"},
    )


def test_publish_rejects_path_traversal(spark, lake, bucket, tmp_path):
    assert (
        publish_files(
            lake,
            writes(spark, make_file_write(1, "../../../escaped", b"1")),
            str(bucket),
        )
        .first()
        .error
    )
    assert not list(tmp_path.rglob("escaped"))


def test_publish_recovers_from_interruption_after_copy(spark, lake, bucket):
    files = writes(spark, make_file_write(1, "a", b"1"))
    with interrupted(Table, "append"):
        publish_files(lake, files, str(bucket))
    assert pending_file_names(lake, files, bucket) == {"a"}
    publish_files(lake, files, str(bucket))
    assert (pending_file_names(lake, files, bucket), read_file_tree(bucket)) == (
        set(),
        {"bronze/1/a": b"1"},
    )


def test_publish_requires_destination(spark, lake):
    with pytest.raises(ValueError, match="destination"):
        publish_files(lake, writes(spark), "")


def test_staging_folders_are_listed_non_recursively(spark, bucket):
    files = {
        "7/data/.hidden": b"",
        "7/data/laps/b": b"2",
        "7/data/other/c": b"3",
        "8/data/a": b"1",
        "notes/data/d": b"4",
    }
    for name, content in files.items():
        (bucket / name).parent.mkdir(parents=True, exist_ok=True)
        (bucket / name).write_bytes(content)
    staged_files = read_staging_folders(spark, str(bucket))
    assert set(
        count_values(
            staged_files, "series_id", "folder", "file_name", "string(content)"
        )
    ) == {
        (7, "data", ".hidden", ""),
        (7, "data/laps", "b", "2"),
        (8, "data", "a", "1"),
    }


def test_load_merges_drifting_schemas_and_reports_invalid_files_and_values(spark, lake):
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 123456)
    timestamps_ns = pa.array(
        [pd.Timestamp(timestamp) + pd.Timedelta(999)], pa.timestamp("ns")
    )
    files = writes(
        spark,
        make_file_write(
            1,
            "2018_01_R.parquet",
            parquet_bytes(DriverId=["ann"], Position=[1], Date=timestamps_ns, Grip=[2]),
        ),
        make_file_write(
            2,
            "2018_02_S.parquet",
            parquet_bytes(DRIVERID=["bob"], position=[float("nan")], grip=[0.5]),
        ),
        make_file_write(
            3,
            "2018_03_R.parquet",
            parquet_bytes(DriverId=["cy"], Time=[timedelta(hours=1)], Flags=[[1, 2]]),
        ),
        make_file_write(
            4, "2018_04_R.parquet", parquet_bytes(DriverId=["overwritten"])
        ),
        # Synthetic bad data: a corrupt file overwriting a valid one, and a non-numeric position.
        make_file_write(5, "2018_04_R.parquet", b"junk"),
        make_file_write(6, "2018_05_R.parquet", parquet_bytes(Position=["first"])),
        make_file_write(7, "notes.txt", b""),
    )
    bronze = load_result_files(lake, files)
    assert set(
        count_values(
            bronze, "driverid", "mode_code", "position", "date", "grip", "time", "flags"
        )
    ) == {
        ("ann", "R", 1.0, timestamp, 2.0, None, None),
        ("bob", "S", None, None, 0.5, None, None),
        ("cy", "R", None, None, None, timedelta(hours=1), "[1, 2]"),
        (None, "R", None, None, None, None, None),
    }
    assert set(
        count_values(
            lake.read(REPORTS, "rejected_driver_results_files"),
            "file_name",
            "split(problem, ':')[0]",
        )
    ) == {
        ("2018_04_R.parquet", "unreadable"),
        ("notes.txt", "not named after a session"),
    }
    cast_failures = lake.read(REPORTS, "unfit_driver_results_values")
    assert count_values(cast_failures, "file_name", "column", "count") == {
        ("2018_05_R.parquet", "position", 1): 1
    }


@pytest.mark.parametrize("loads", [[[0, 1]], [[0], [1]], [[1], [0]]], ids=str)
def test_type_conflicts_preserve_rows_and_precision_in_any_load_order(
    spark, lake, loads
):
    files = [
        make_file_write(
            1,
            "2018_01_R.parquet",
            parquet_bytes(Laps=[57.5, 9], Grip=[2, 3], Stamp=[1700000000123456789, 1]),
        ),
        make_file_write(
            2, "2019_01_R.parquet", parquet_bytes(Laps=[7], Grip=[0.5], Stamp=[1.5])
        ),
    ]
    for batch in loads:
        load_result_files(lake, writes(spark, *(files[index] for index in batch)))
    assert set(count_values(lake.read(BRONZE, RESULTS), "laps", "grip", "stamp")) == {
        (None, 2.0, "1700000000123456789"),
        (9, 3.0, "1"),
        (7, 0.5, "1.5"),
    }


def test_file_does_not_overwrite_newer_delivery(spark, lake):
    existing_rows = [stored("1R", "new", delivery=7), stored("2R", "old", delivery=0)]
    files = [
        make_file_write(
            round_number,
            f"2021_0{round_number}_R.parquet",
            parquet_bytes(DriverId=["filed"]),
        )
        for round_number in (1, 2)
    ]
    bronze = load_result_files(
        import_results(lake, make_dataframe(spark, "driver_results", existing_rows)),
        writes(spark, *files),
    )
    assert count_values(bronze, "driverid", "delivery") == {
        ("new", 7): 1,
        ("filed", 0): 1,
    }
    rejected = lake.read(REPORTS, "rejected_driver_results_files")
    assert count_values(rejected, "problem") == {"older than the stored delivery 7": 1}


@pytest.mark.parametrize(
    "batches", [[range(6)], [[1, 3, 5], [0, 2, 4], [1, 0]]], ids=["at_once", "torn"]
)
def test_admission_keeps_latest_valid_write_in_any_arrival_order(spark, lake, batches):
    name = "2018_01_R.parquet"
    laps = [lap(lap_number) for lap_number in range(1, 9)]
    write_log = [
        make_file_write(0, name, parquet_bytes(DriverId=["ann"])),
        make_file_write(1, name, parquet_bytes(DriverId=["ann", "bob"])),
        make_file_write(2, name, parquet_bytes(DriverId=pa.array([], pa.string()))),
        make_file_write(
            3,
            name,
            make_corrupt_parquet("raw_laps", laps, "lap_time_ms", row_group=1),
            "data/laps",
            minutes=5,
        ),
        make_file_write(4, name, parquet_bytes(LapNumber=[1.0] * 3), "data/laps"),
        make_file_write(5, "notes.txt", b""),
    ]
    for batch in batches:
        admit_files(lake, writes(spark, *(write_log[index] for index in batch)))
    assert set(
        count_values(
            admission_outcomes(lake),
            "file_id",
            "verdict",
            "file_rows",
            "stored_file_id",
            "stored_rows",
        )
    ) == {
        (0, "superseded", 1, 1, 2),
        (1, "loaded", 2, 1, 2),
        (2, "empty", None, 1, 2),
        (3, "unreadable", None, 4, 3),
        (4, "loaded", 3, 4, 3),
        (5, "misnamed", None, None, 0),
    }
    assert count_values(lake.read(STAGING, QUARANTINED_FILES), "file_id") == {
        2: 1,
        3: 1,
        5: 1,
    }


def test_loaded_files_match_stored_row_counts(spark, sample_dir):
    outcomes = QUERIES["quarantine_session_files"](spark, sample_dir)
    loaded = outcomes.where("verdict = 'loaded'")
    assert set(
        count_values(loaded, "file_rows = stored_rows AND file_id = stored_file_id")
    ) == {True}
    assert {"misnamed", "unreadable"} < set(count_values(outcomes, "verdict"))


def test_loads_lap_files_written_by_pandas(spark, lake):
    laps = pd.DataFrame(
        {
            "LapNumber": [1.0, None],
            "LapTime": pd.to_timedelta([90_123_999_999, None]),
            "Compound": pd.Categorical(["SOFT", None]),
            "DriverId": [None, None],
        }
    )
    file = make_file_write(
        1, "2018_01_R.parquet", laps.to_parquet(index=False), "data/laps"
    )
    bronze = load_lap_files(lake, writes(spark, file))
    assert count_values(bronze, "lapnumber", "lap_time_ms", "compound") == {
        (1, 90_123, "SOFT"): 1,
        (None, None, None): 1,
    }


def readable_session_files(data_dir):
    """Yield (folder, session key, Arrow table) for each file's latest version, unless misnamed or unreadable."""
    latest_contents = {}
    write_log = pq.read_table(f"{data_dir}/staged_files.parquet").to_pylist()
    for write in sorted(
        write_log, key=lambda write: (write["modified_at"], write["file_id"])
    ):
        latest_contents[write["series_id"], write["folder"], write["file_name"]] = (
            write["content"]
        )
    for (series_id, folder, name), content in latest_contents.items():
        if match := re.fullmatch(r"([0-9]{4})_([0-9]{2})_([A-Z0-9]+)\.parquet", name):
            try:
                table = pq.ParquetFile(io.BytesIO(content)).read()
            except (pa.ArrowException, OSError):
                continue
            yield folder, (series_id, int(match[1]), int(match[2]), match[3]), table


def nan_to_none(value):
    if isinstance(value, pd.Timestamp):
        return value.floor("us").to_pydatetime()
    return None if value != value else value


@pytest.mark.parametrize(
    "query, folder",
    [("bronze_from_session_files", "data"), ("laps_from_session_files", "data/laps")],
)
def test_loaded_rows_match_pyarrow_reference(spark, data_dir, query, folder):
    loaded = QUERIES[query](spark, data_dir)
    expected = Counter()
    for file_folder, key, table in readable_session_files(data_dir):
        for row in table.to_pylist() if file_folder == folder else []:
            row = {name.lower(): nan_to_none(value) for name, value in row.items()}
            row["lap_time_ms"] = (
                None if row.get("laptime") is None else int(row["laptime"] / 1e6)
            )
            expected[
                (*key, *(row.get(name) for name in loaded.columns[len(key) :]))
            ] += 1
    assert expected and count_values(loaded, *loaded.columns) == expected


def test_schema_drift_report_matches_pyarrow_reference(spark, data_dir):
    type_patterns = {
        "int": "integer",
        "float|double": "float",
        "string": "string",
        r"\[ns": "timestamp_ns",
        r"\[us": "timestamp_us",
    }
    file_counts = Counter()
    name_variants = defaultdict(lambda: defaultdict(list))
    for folder, _, table in readable_session_files(data_dir):
        file_counts[folder] += 1
        for field in table.schema:
            type_name = next(
                (
                    type_name
                    for pattern, type_name in type_patterns.items()
                    if re.search(pattern, str(field.type))
                ),
                "other",
            )
            name_variants[folder, field.name.lower()][type_name].append(field.name)
    expected = Counter()
    for (folder, column), names_by_type in name_variants.items():
        missing_count = file_counts[folder] - sum(map(len, names_by_type.values()))
        for type_name, names in names_by_type.items():
            expected[
                folder,
                column,
                type_name,
                len(names),
                len(set(names)),
                missing_count,
                len(names_by_type) > 1,
            ] += 1
    drift = QUERIES["staged_schema_drift"](spark, data_dir)
    assert count_values(drift, *drift.columns) == expected
