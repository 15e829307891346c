"""Verify that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from pitwall.definitions import load_sql_definition
from pitwall.operators.season_walk import SessionSelection
from pitwall.operators.staged_files import fingerprint_columns
from pitwall.quality.laps import laps_manifest
from pitwall.sources import lake as tables
from pitwall.sources.inputs import Inputs
from pitwall.sources.objects import get_objects
from pitwall.sources.table import Table
from pitwall.streaming import feed_health, ingest, lap_windows, publish
from tests.comparison import assert_same_rows, open_database
from tests.faults import inject_table_failure
from tests.rows import (
    count_values,
    make_corrupt_parquet,
    list_data_files,
    make_fetch,
    make_file_write,
    make_dataframe,
    append_file,
    landed,
    lap,
    scheduled,
)


def run_results(lake, streams, schedule):
    return ingest.ingest_results(
        lake, streams.landed_results(), schedule, SessionSelection()
    )


def run_laps(lake, streams, schedule):
    return laps_manifest(
        ingest.ingest_laps(lake, streams.landed_laps(tolerant=True), schedule)
    )


def run_careers(lake, streams, schedule):
    return ingest.ingest_careers(lake, streams.landed_results(), schedule)


def run_files(lake, streams, schedule):
    published_df = publish.publish_writes(lake, streams.file_writes(), lake.root)
    return get_objects(published_df, lake.root).select(
        "object_key", "series_id", "file_id", *fingerprint_columns()
    )


def run_windows(lake, streams, schedule):
    return lap_windows.update_pace_windows(lake, streams.landed_laps())


def run_readiness(lake, streams, schedule):
    return feed_health.track_readiness(lake, streams.fetch_log())


def run_outages(lake, streams, schedule):
    return feed_health.track_outages(lake, streams.fetch_log())


# Stream name -> (runner, source table, last table written in each micro-batch).
STREAMS = {
    "stream_results_ingest": (run_results, "raw_results", tables.RESULTS),
    "stream_laps_ingest": (run_laps, "raw_laps", tables.LAPS),
    "stream_career_features": (run_careers, "raw_results", tables.RESULTS),
    "stream_publish_files": (run_files, "staged_files", tables.PUBLISHED_FILES),
    "stream_lap_windows": (run_windows, "raw_laps", tables.LAP_WINDOWS),
    "stream_session_readiness": (
        run_readiness,
        "feed_deliveries",
        tables.SESSION_READINESS,
    ),
    "stream_feed_outages": (run_outages, "feed_deliveries", tables.FEED_OUTAGES),
}


@pytest.fixture
def streams(spark, tmp_path):
    return Inputs(spark, str(tmp_path)).as_streams(files_per_batch=1)


@pytest.fixture
def schedule(spark):
    return make_dataframe(spark, "session_schedule", [scheduled("1R"), scheduled("5R")])


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_failure_match_sql_definition(
    spark, lake, streams, tmp_path, awkward_dir, name
):
    """Rows are distributed round-robin, so even a single delivery is split across micro-batches."""
    run, source, last_table = STREAMS[name]
    schedule = Inputs(spark, awkward_dir).schedule()
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet").to_pylist()
    random.Random(7).shuffle(rows)

    append_file(tmp_path, source, rows[0::3])
    run(lake, streams, schedule)
    append_file(tmp_path, source, rows[1::3])
    append_file(tmp_path, source, rows[2::3])
    with inject_table_failure(
        Table,
        "append" if last_table == tables.PUBLISHED_FILES else "_overwrite",
        last_table,
    ):
        run(lake, streams, schedule)
    assert_same_rows(
        run(lake, streams, schedule),
        open_database(awkward_dir).sql(load_sql_definition("streaming", name)),
    )

    files_before = list_data_files(lake.root)
    run(lake, streams, schedule)
    assert list_data_files(lake.root) == files_before


def test_correction_removes_driver_and_late_stale_delivery_is_ignored(
    lake, streams, schedule, tmp_path
):
    append_file(
        tmp_path,
        "raw_results",
        [landed("5R", "ann", delivery=2), landed("5R", "bob", delivery=2)],
    )
    assert set(count_values(run_careers(lake, streams, schedule), "driverid")) == {
        "ann",
        "bob",
    }
    append_file(tmp_path, "raw_results", [landed("5R", "ann", delivery=3, points=4.0)])
    append_file(tmp_path, "raw_results", [landed("5R", "cy", delivery=1)])
    assert count_values(
        run_careers(lake, streams, schedule), "driverid", "total_points"
    ) == {("ann", 4.0): 1}


def test_laps_stream_skips_corrupt_files(lake, streams, schedule, tmp_path):
    # Simulate a corrupt file with bytes that are not valid Parquet.
    append_file(tmp_path, "raw_laps", b"not parquet at all")
    append_file(tmp_path, "raw_laps", [lap(1), lap(2)])
    append_file(
        tmp_path,
        "raw_laps",
        make_corrupt_parquet("raw_laps", [lap(delivery=2)], "lap_time_ms"),
    )
    assert count_values(run_laps(lake, streams, schedule), "lap_rows") == {2: 1}


def test_copy_error_fails_batch_and_restart_publishes_remaining_files(
    lake, streams, tmp_path
):
    conflicting_dir = tmp_path / "lake/bronze/1/2018_01_R.parquet"
    conflicting_dir.mkdir(parents=True)
    writes = [
        make_file_write(1, conflicting_dir.name, b"1"),
        make_file_write(2, conflicting_dir.name, b"22", "data/laps"),
    ]
    append_file(tmp_path, "staged_files", writes)
    with pytest.raises(Exception, match="Could not publish bronze/1/2018_01_R.parquet"):
        run_files(lake, streams, None)
    assert count_values(
        lake.read(tables.STAGING, tables.PUBLISHED_FILES), "file_id"
    ) == {2: 1}
    conflicting_dir.rmdir()
    assert count_values(run_files(lake, streams, None), "file_id", "size_bytes") == {
        (1, 1): 1,
        (2, 2): 1,
    }


def test_window_is_deleted_when_correction_invalidates_its_only_lap(
    lake, streams, tmp_path
):
    append_file(tmp_path, "raw_laps", [lap(1)])
    assert run_windows(lake, streams, None).count() == 1
    append_file(tmp_path, "raw_laps", [lap(1, delivery=2, lap_start=None)])
    assert run_windows(lake, streams, None).count() == 0


def test_late_arriving_failure_merges_two_outages(lake, streams, tmp_path):
    append_file(
        tmp_path,
        "feed_deliveries",
        [make_fetch(1, 0, error="down"), make_fetch(2, 60, error="down", slot="2R")],
    )
    assert count_values(run_outages(lake, streams, None), "failures") == {1: 2}
    append_file(
        tmp_path, "feed_deliveries", [make_fetch(3, 30, error=""), make_fetch(4, 31)]
    )
    assert count_values(run_outages(lake, streams, None), "failures", "sessions") == {
        (3, 2): 1
    }


def test_outage_update_does_not_read_failures_from_unaffected_months(
    lake, streams, tmp_path
):
    append_file(tmp_path, "feed_deliveries", [make_fetch(1, 0, error="down")])
    run_outages(lake, streams, None)
    # Deliberately corrupt the stored failures so that any attempt to read them raises an error.
    min(list_data_files(lake.path(tables.SILVER, tables.FAILED_FETCHES))).write_bytes(
        b"junk"
    )
    append_file(tmp_path, "feed_deliveries", [make_fetch(2, 100_000, error="down")])
    assert count_values(run_outages(lake, streams, None), "failures") == {1: 2}


@pytest.mark.parametrize(
    "run, source, row, size",
    [
        (run_results, "raw_results", landed, "1"),
        (run_careers, "raw_results", landed, "total_sessions"),
        (run_laps, "raw_laps", lap, "lap_rows"),
    ],
)
def test_session_is_parked_until_it_appears_in_schedule(
    spark, lake, streams, tmp_path, run, source, row, size
):
    parked_table = tables.PARKED_LAPS if source == "raw_laps" else tables.PARKED_RESULTS
    append_file(
        tmp_path,
        source,
        [row(slot="1R"), row(slot="2R", delivery=2), row(slot="2R", delivery=1)],
    )
    append_file(tmp_path, source, [row(slot="2R", delivery=2)])
    for scheduled_slots, expected_count, expected_parked in (
        (["1R"], 1, {(2, 2): 1}),
        (["1R", "2R"], 3, {}),
    ):
        output_df = run(
            lake,
            streams,
            make_dataframe(
                spark, "session_schedule", list(map(scheduled, scheduled_slots))
            ),
        )
        assert output_df.selectExpr(f"sum({size})").first()[0] == expected_count
        assert (
            count_values(
                lake.read(tables.REPORTS, parked_table), "delivery", "parked_rows"
            )
            == expected_parked
        )
