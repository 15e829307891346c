"""Tests for bronze merges, the refresh cycle and table maintenance."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from pitwall.features.careers import compute_statistics
from pitwall.operators.season_walk import SessionSelection
from pitwall.plans import refresh
from pitwall.plans.careers import build_careers, read_careers, update_careers
from pitwall.plans.collect import stage_results
from pitwall.plans.maintenance import CompactionError, compact, sync_event_details
from pitwall.plans.merge import import_results, merge_landed_results
from pitwall.schemas import RESULT_DETAILS
from pitwall.sources.inputs import Inputs
from pitwall.sources.lake import (
    BRONZE,
    CAREERS,
    LIFETIME_FEATURES,
    RESULTS,
    SEASON_TALLIES,
    SILVER,
    STAGING,
)
from pitwall.sources.table import Table
from tests.comparison import assert_same_rows
from tests.faults import interrupted, inject_table_failure
from tests.rows import (
    count_values,
    list_data_files,
    make_dataframe,
    landed,
    lap,
    scheduled,
    stored,
)

EXPECTED_AFTER_REFRESH = {("ann", 2): 1, ("cy", 3): 1, ("eve", 1): 2, ("old", 1): 1}


@pytest.fixture
def stocked(spark, lake):
    rows = [
        stored("1R", "ann"),
        stored("1R", "bob"),
        stored("2R", "cy", delivery=3),
        stored("1R", "old", season=2020),
    ]
    return import_results(lake, make_dataframe(spark, "driver_results", rows))


@pytest.fixture
def schedule(spark):
    rows = [
        scheduled(slot, season)
        for slot in ("1R", "2R", "3R")
        for season in (2021, 2022)
    ]
    return make_dataframe(spark, "session_schedule", rows)


@pytest.fixture
def news(spark):
    """Incoming results: a correction that removes a car, a stale delivery, and a new session with a duplicate row."""
    rows = [
        landed("1R", "ann", delivery=2),
        landed("2R", "dee", delivery=3),
        landed("3R", "eve"),
        landed("3R", "eve"),
    ]
    return make_dataframe(spark, "raw_results", rows)


def test_refresh_replaces_whole_sessions_and_is_idempotent(stocked, news, schedule):
    assert (
        count_values(
            refresh.refresh_results(stocked, news, schedule), "driverid", "delivery"
        )
        == EXPECTED_AFTER_REFRESH
    )
    assert not list_data_files(stocked.folder(STAGING))
    files_before = list_data_files(stocked.root)
    refresh.refresh_results(stocked, news, schedule)
    assert list_data_files(stocked.root) == files_before


def test_refresh_rolls_over_to_latest_season(spark, stocked, news, schedule):
    incoming_df = news.union(
        make_dataframe(spark, "raw_results", [landed("1R", "new", season=2022)])
    )
    assert set(
        count_values(
            refresh.refresh_results(stocked, incoming_df, schedule), "driverid"
        )
    ) == {"ann", "bob", "cy", "old", "new"}


def test_refresh_publishes_data_staged_by_interrupted_run(
    spark, stocked, news, schedule
):
    with interrupted(refresh, "merge_sessions"):
        refresh.refresh_results(stocked, news, schedule)
    assert list_data_files(stocked.folder(STAGING))
    empty_df = make_dataframe(spark, "raw_results", [])
    assert (
        count_values(
            refresh.refresh_results(stocked, empty_df, schedule), "driverid", "delivery"
        )
        == EXPECTED_AFTER_REFRESH
    )


def test_separate_stage_and_publish_steps_match_refresh(stocked, news, schedule):
    stage_results(stocked, news, schedule)
    assert (
        count_values(refresh.publish_staging(stocked), "driverid", "delivery")
        == EXPECTED_AFTER_REFRESH
    )


def test_refresh_laps_publishes_latest_delivery(spark, lake, schedule):
    laps_df = make_dataframe(spark, "raw_laps", [lap(1), lap(2), lap(1, delivery=2)])
    assert count_values(
        refresh.refresh_laps(lake, laps_df, schedule), "delivery", "event_location"
    ) == {(2, "Ring"): 1}


@pytest.mark.parametrize("table", [RESULTS, LIFETIME_FEATURES])
def test_restart_recovers_from_failure_in_any_layer(stocked, news, schedule, table):
    with inject_table_failure(Table, "_overwrite", table):
        refresh.run_all_layers(stocked, news, schedule, SessionSelection())
    snapshots_df = refresh.run_all_layers(stocked, news, schedule, SessionSelection())
    assert (
        count_values(stocked.read(BRONZE, RESULTS), "driverid", "delivery")
        == EXPECTED_AFTER_REFRESH
    )
    assert count_values(snapshots_df, "driverid", "total_sessions") == {
        ("ann", 1): 4,
        ("cy", 1): 4,
        ("eve", 2): 4,
        ("old", 1): 4,
    }


def test_repeated_merge_marks_all_incoming_sessions_stale(stocked, news, schedule):
    first_run_actions = {"replaced": 1, "stale": 1, "inserted": 1, "untouched": 1}
    assert (
        count_values(merge_landed_results(stocked, news, schedule), "action")
        == first_run_actions
    )
    assert count_values(merge_landed_results(stocked, news, schedule), "action") == {
        "stale": 3,
        "untouched": 1,
    }


def test_incremental_career_update_matches_full_rebuild(spark, lake, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    update_careers(
        import_results(lake, inputs.results()),
        inputs.landed_results(),
        inputs.schedule(),
    )
    assert_same_rows(
        read_careers(lake), compute_statistics(lake.read(BRONZE, RESULTS), "driverid")
    )


@pytest.mark.parametrize("table", [SEASON_TALLIES, CAREERS, RESULTS])
def test_retried_career_update_deletes_driver_with_no_results(
    stocked, news, schedule, table
):
    assert "bob" in count_values(build_careers(stocked), "driverid")
    with inject_table_failure(Table, "_arrange", table):
        update_careers(stocked, news, schedule)
    update_careers(stocked, news, schedule)
    careers = count_values(stocked.read(SILVER, CAREERS), "driverid", "total_sessions")
    assert careers == {("ann", 1): 1, ("cy", 1): 1, ("eve", 2): 1, ("old", 1): 1}


def test_career_update_preserves_files_of_other_seasons_and_retired_drivers(
    spark, stocked, news, schedule
):
    build_careers(stocked)
    files_2020 = {
        file
        for file in list_data_files(stocked.folder(SILVER))
        if "season=2020" in str(file)
    }
    update_careers(stocked, news, schedule)
    assert len(files_2020) == 2 and files_2020 < list_data_files(stocked.folder(SILVER))

    update_careers(
        stocked,
        make_dataframe(spark, "raw_results", [landed("1R", "old", season=2022)]),
        schedule,
    )
    assert_same_rows(
        read_careers(stocked),
        compute_statistics(stocked.read(BRONZE, RESULTS), "driverid"),
    )


def test_event_sync_updates_only_event_details_and_is_idempotent(
    spark, lake, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    assert (
        sync_event_details(
            import_results(lake, inputs.results()), inputs.schedule()
        ).count()
        > 0
    )
    assert sync_event_details(lake, inputs.schedule()).count() == 0
    after_df, before_df = (
        df.drop(*RESULT_DETAILS.names)
        for df in (lake.read(BRONZE, RESULTS), inputs.results())
    )
    assert_same_rows(after_df, before_df)


def test_event_sync_ignores_null_schedule_values(spark, stocked):
    rescheduled = scheduled(
        "2R", session_date=datetime(2022, 1, 2), location=None, country="Here"
    )
    changes_df = sync_event_details(
        stocked, make_dataframe(spark, "session_schedule", [rescheduled])
    )
    assert set(count_values(changes_df, "field")) == {"date", "year", "country"}
    row = stocked.read(BRONZE, RESULTS).filter("roundnumber = 2").first()
    assert (row.year, row.location, row.country) == (2022, "Ring", "Here")


@pytest.fixture
def pieces(spark, lake):
    rows = [
        stored(f"{number}R", season=season, points=math.nan)
        for number in range(1, 9)
        for season in (2020, 2021)
    ]
    original_df = make_dataframe(spark, "driver_results", rows * 2)
    original_df.write.option("maxRecordsPerFile", 2).partitionBy("season").parquet(
        lake.path(BRONZE, RESULTS)
    )
    return original_df


def test_compaction_preserves_rows_and_writes_one_file_per_season(lake, pieces):
    assert len(list_data_files(lake.root)) >= 16
    assert_same_rows(compact(lake), pieces)
    assert len(list_data_files(lake.root)) == 2


def test_compaction_aborts_on_row_loss_and_preserves_original_files(
    lake, pieces, monkeypatch
):
    files_before = list_data_files(lake.root)
    monkeypatch.setattr(Table, "_arrange", lambda table, df: df.distinct())
    with pytest.raises(CompactionError):
        compact(lake)
    assert list_data_files(lake.root) == files_before


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(lake, pieces):
    with interrupted(Table, "_overwrite"):
        compact(lake, seasons=[2021])
    assert_same_rows(lake.read(BRONZE, RESULTS), pieces)
