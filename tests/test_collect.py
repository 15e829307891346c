"""Tests for collecting landed sessions into staging."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pitwall.operators.requests import season_cutoffs
from pitwall.operators.season_walk import SessionSelection
from pitwall.plans.collect import (
    LAPS_WITHOUT_DATA,
    REJECTED_REQUESTS,
    process_requests,
    stage_laps,
    stage_results,
)
from pitwall.plans.refresh import refresh_laps
from pitwall.plans.validate import quarantine_results
from pitwall.schemas import STRING, SchemaError, struct
from pitwall.sources.damage import CORRUPT_LAP_FILES
from pitwall.sources.inputs import Inputs
from pitwall.sources.lake import (
    ACCEPTED_RESULTS,
    QUARANTINED_RESULTS,
    REPORTS,
    RESULTS,
    STAGING,
)
from tests.comparison import assert_same_rows
from tests.rows import (
    NOON,
    count_values,
    make_corrupt_parquet,
    make_dataframe,
    append_file,
    landed,
    lap,
    scheduled,
    collect_session_slots,
)

SEASON_WITH_A_GAP = ["1R", "2R", "2S", "3S", "4R", "4S"]


def calendar(spark, *slots, **columns):
    return make_dataframe(
        spark, "session_schedule", [scheduled(slot, **columns) for slot in slots]
    )


def feed(spark, *rows):
    return make_dataframe(spark, "raw_results", list(rows))


def make_request(request_id, **columns):
    return {"request_id": request_id, "series_id": 1, "requested_at": NOON, **columns}


def test_season_list_takes_precedence_over_range():
    assert SessionSelection.of([2024, 2019, 2024], 2021, 2022).seasons == (2024, 2019)
    assert SessionSelection.of(
        None, 2021, 2023, modes=["S", "R", "S"]
    ) == SessionSelection((2021, 2022, 2023), ("S", "R"))
    assert SessionSelection.of([2021]).modes == ("R", "S")


@pytest.mark.parametrize(
    "start, stop", [(None, None), (0, 0), (2021, None), (2023, 2021)]
)
def test_selection_requires_seasons(start, stop):
    with pytest.raises(ValueError, match="seasons"):
        SessionSelection.of([], start, stop)


@pytest.mark.parametrize(
    "modes, kept, attempted",
    [
        ("RS", "1R 2R 2S", 5),
        ("SR", "1R 2R 2S 3S", 6),
        ("R", "1R 2R", 3),
        ("S", "2S 3S 4S", 29),
    ],
)
def test_missing_race_cutoff_respects_mode_order(spark, lake, modes, kept, attempted):
    raw_df = feed(spark, *map(landed, SEASON_WITH_A_GAP))
    schedule = calendar(spark, *SEASON_WITH_A_GAP, "3R")
    assert collect_session_slots(
        stage_results(lake, raw_df, schedule, SessionSelection.of([2021], modes=modes))
    ) == set(kept.split())

    requests_df = make_dataframe(
        spark, "collect_requests", [make_request(1, years=[2021], modes=list(modes))]
    )
    cutoffs_df = season_cutoffs(requests_df, raw_df, schedule)
    assert count_values(cutoffs_df, "slots_attempted", "sessions_kept") == {
        (attempted, len(kept.split())): 1
    }


def test_missing_race_cutoff_can_be_disabled(spark, lake):
    raw_df = feed(spark, *map(landed, SEASON_WITH_A_GAP))
    schedule = calendar(spark, *SEASON_WITH_A_GAP)
    assert collect_session_slots(
        stage_results(
            lake, raw_df, schedule, SessionSelection(stop_at_missing_race=False)
        )
    ) == set(SEASON_WITH_A_GAP)


def test_collection_stops_after_round_29(spark, lake):
    slots = [f"{round_number}R" for round_number in range(1, 32)]
    assert collect_session_slots(
        stage_results(lake, feed(spark, *map(landed, slots)), calendar(spark, *slots))
    ) == set(slots[:29])


def test_stages_highest_delivery_with_duplicates_and_event_metadata(spark, lake):
    latest_row = landed(
        "1R", None, delivery=5, landed_at=datetime(2021, 1, 1), points=math.nan
    )
    schedule = calendar(spark, "1R", session_date=datetime(2022, 1, 1, 0, 30))
    staged_df = stage_results(
        lake,
        feed(spark, landed("1R", "ann", delivery=2), latest_row, latest_row),
        schedule,
    )
    columns = ["driverid", "delivery", "points", "mode", "season", "year"]
    assert count_values(staged_df, *columns) == {(None, 5, None, "Race", 2021, 2022): 2}


def test_rerun_overwrites_only_collected_sessions(spark, lake):
    schedule = calendar(spark, "1R", "2R")
    stage_results(
        lake,
        feed(spark, landed("1R", "ann"), landed("1R", "bob"), landed("2R", "cy")),
        schedule,
    )
    for _ in range(2):
        staged_df = stage_results(
            lake, feed(spark, landed("1R", "ann", delivery=2)), schedule
        )
        assert count_values(staged_df, "driverid", "delivery") == {
            ("ann", 2): 1,
            ("cy", 1): 1,
        }


def test_declared_extra_feed_columns_are_staged(spark, lake, tmp_path):
    feed(spark, landed()).withColumn("TeamColor", F.lit("f00")).write.parquet(
        str(tmp_path / "raw_results.parquet")
    )
    raw_df = Inputs(spark, str(tmp_path)).landed_results(
        extras=struct(teamcolor=STRING)
    )
    assert count_values(
        stage_results(lake, raw_df, calendar(spark, "1R")), "teamcolor"
    ) == {"f00": 1}


def test_unreadable_results_fail_the_run_but_unreadable_laps_are_reported(
    spark, lake, tmp_path
):
    for table, rows in (
        ("raw_results", [landed()]),
        ("raw_laps", [lap(slot="1R"), lap(slot="3R")]),
    ):
        append_file(tmp_path, table, rows)
        # Simulate a corrupt file with bytes that are not valid Parquet.
        append_file(tmp_path, table, b"not parquet at all")
    inputs = Inputs(spark, str(tmp_path))
    schedule = calendar(spark, "1R", "2R", "3R")

    with pytest.raises(Exception, match="part-0001"):
        stage_results(lake, inputs.landed_results(), schedule)
    assert collect_session_slots(
        stage_laps(
            lake,
            inputs.landed_laps(tolerant=True),
            schedule,
            SessionSelection.of([2021]),
        )
    ) == {"1R"}
    assert count_values(
        lake.read(REPORTS, LAPS_WITHOUT_DATA),
        "roundnumber",
        "mode_code",
        "reason",
        "sessions_hidden",
    ) == {
        (1, "S", "unscheduled", 0): 1,
        (2, "R", "no_rows", 1): 1,
    }


@pytest.mark.parametrize("job", [stage_laps, refresh_laps])
def test_corrupt_redelivery_preserves_earlier_laps(spark, lake, tmp_path, job):
    """The key columns are still readable, so the file looks like a newer delivery until its lap data is decoded."""
    inputs = Inputs(spark, str(tmp_path))
    schedule = calendar(spark, "1R")
    for content in (
        [lap(1), lap(2)],
        make_corrupt_parquet("raw_laps", [lap(delivery=2)], "lap_time_ms"),
    ):
        append_file(tmp_path, "raw_laps", content)
        assert count_values(
            job(lake, inputs.landed_laps(tolerant=True), schedule, SessionSelection()),
            "delivery",
        ) == {1: 2}
    (corrupt_file,) = lake.read(REPORTS, CORRUPT_LAP_FILES).collect()
    assert corrupt_file.landed_file.endswith("part-0001.parquet")


def test_overlapping_requests_stage_each_session_once(spark, lake):
    requests = [
        make_request(1, years=[2021]),
        make_request(2, start_year=2020, stop_year=2021, modes=["S"]),
        make_request(3, start_year=2021),
    ]
    raw_df = feed(spark, landed("1R"), landed("1S"))
    schedule = calendar(spark, "1R", "1S")
    for _ in range(2):
        summary_df = process_requests(
            lake, make_dataframe(spark, "collect_requests", requests), raw_df, schedule
        )
        assert count_values(summary_df, "mode_code", "requests", "result_rows") == {
            ("R", 1, 1): 1,
            ("S", 2, 1): 1,
        }
    assert lake.read(STAGING, RESULTS).count() == 2
    assert count_values(lake.read(REPORTS, REJECTED_REQUESTS), "request_id") == {3: 1}


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, lake, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    violations_df = quarantine_results(
        lake, inputs.unchecked_results(), inputs.schedule()
    )
    quarantined_df = lake.read(STAGING, QUARANTINED_RESULTS)
    assert_same_rows(
        lake.read(STAGING, ACCEPTED_RESULTS).union(quarantined_df.drop("reasons")),
        inputs.landed_results(),
    )
    assert quarantined_df.count() == violations_df.agg(F.sum("copies")).first()[0]


def test_validation_reports_missing_columns_and_type_mismatches(spark, lake):
    invalid_df = feed(spark, landed()).drop("status").withColumn("points", F.lit("ten"))
    expected_error = (
        "points should be double but is string; status should be string but is absent"
    )
    with pytest.raises(SchemaError, match=expected_error):
        quarantine_results(lake, invalid_df, calendar(spark, "1R"))


def test_validation_reports_individual_file_with_missing_columns(spark, lake, tmp_path):
    append_file(tmp_path, "raw_results", [landed()])
    feed(spark, landed("2R")).drop("points", "position").write.mode("append").parquet(
        f"{tmp_path}/raw_results.parquet"
    )
    with pytest.raises(SchemaError, match=r"snappy.parquet lacks position, points"):
        quarantine_results(
            lake,
            Inputs(spark, str(tmp_path)).unchecked_results(),
            calendar(spark, "1R", "2R"),
        )
