"""Tests for report and audit queries on small tables with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from pitwall.catalog import QUERIES
from tests.rows import (
    NOON,
    make_fetch,
    make_file_write,
    landed,
    lap,
    scheduled,
    session_start,
    stored,
    write_tables,
)


def car(
    slot, driverid, teamid, grid_position, position, points, season=2021, **overrides
) -> dict:
    result_fields = {
        "gridposition": grid_position,
        "position": position,
        "points": points,
    }
    return stored(
        slot, driverid, 1, season, teamid=teamid, **result_fields, **overrides
    )


def make_timed_lap(driverid, lap_number, lap_time_ms, elapsed_ms, **overrides) -> dict:
    lap_fields = {
        "teamid": "red",
        "stint": 1,
        "compound": "SOFT",
        "tyrelife": lap_number,
    } | overrides
    return lap(
        lap_number,
        driverid,
        delivery=2,
        lap_time_ms=lap_time_ms,
        elapsed_ms=elapsed_ms,
        **lap_fields,
    )


def hours_after_the_start(hours: int) -> datetime:
    return session_start("1R", 2021) + timedelta(hours=hours)


# The sessions are on 8 March 2020, and on 8, 14 and 15 March 2021.
TABLES = {
    "driver_results": [
        car("1R", "ann", "blue", 1, 1, 10, 2020, fullname="Ann "),
        car("1R", "old", "red", 2, 2, 6, 2020),
        *[car("1R", "ann", "red", 2, 1, 10, fullname="ANN")] * 2,
        car("1R", "bob", "red", 1, 2, 6, status="+1 Lap"),
        car("1R", "cy", "blue", 3, None, math.nan, status=" Engine"),
        car("2S", "bob", "red", 1, 1, 3),
        car("2R", "cy", "blue", 1, 1, 12),
        car("2R", "ann", "blue", 2, 3, 0, fullname="Ann"),
    ],
    "session_schedule": [
        scheduled("1R", location=" RING "),
        scheduled("1S"),
        scheduled("2R"),
    ],
    "raw_results": [
        landed("1R", "ann", 1, laps=4),
        landed("1R", "late", 2, landed_at=hours_after_the_start(999)),
        landed("1R", "ann", 3, laps=4),
        *(
            landed("1R", driverid, 4, laps=laps)
            for driverid, laps in {"ann": 4, "bob": 5, "cy": 1}.items()
        ),
        landed("2R", "ann", 1),
    ],
    "raw_laps": [
        lap(1, "superseded"),
        make_timed_lap("ann", 1, 100, 100, stint=None),
        *[
            make_timed_lap(
                "ann", 2, 90, 190, sector1_ms=30, sector2_ms=31, sector3_ms=29
            )
        ]
        * 2,
        make_timed_lap(
            "ann",
            3,
            94,
            284,
            sector1_ms=35,
            sector2_ms=28,
            sector3_ms=32,
            compound=" soft",
        ),
        make_timed_lap("ann", 4, 130, 414, trackstatus="14"),
        make_timed_lap("bob", 1, 98, 98, pit_in_ms=95),
        make_timed_lap("bob", 2, 120, 218, pit_out_ms=115, stint=2, compound="HARD"),
        make_timed_lap("bob", 3, 115, 333, stint=None, compound="nan"),
        make_timed_lap(
            "bob",
            5,
            None,
            300,
            stint=2,
            compound="HARD",
            trackstatus="6",
            pit_in_ms=500,
        ),
    ],
    "feed_deliveries": [
        make_fetch(1, 0, delivery=2, landed_at=hours_after_the_start(3)),
        make_fetch(2, 0, delivery=1, landed_at=hours_after_the_start(5)),
        make_fetch(3, 0, slot="1S", landed_at=hours_after_the_start(1)),
        make_fetch(4, 0, "laps", slot="1S", error="down"),
    ],
    "staged_files": [
        make_file_write(1, "2018_03_R.parquet", b"newest", minutes=1),
        make_file_write(2, "2018_03_R.parquet", b"old"),
        make_file_write(3, "2018_03_r.parquet", b""),
        make_file_write(4, "2019_11_S.parquet", b"x", "data/laps"),
    ],
    "collect_requests": [
        {
            "request_id": 1,
            "series_id": 1,
            "requested_at": NOON,
            "years": [2022, None],
            "modes": ["S", "R", "S"],
        },
        {
            "request_id": 2,
            "series_id": 1,
            "requested_at": NOON,
            "start_year": 2020,
            "stop_year": 2020,
        },
        {
            "request_id": 3,
            "series_id": 1,
            "requested_at": NOON,
            "start_year": 2022,
            "stop_year": 2021,
        },
    ],
}

# Query name -> (SELECT list with an optional WHERE clause, expected rows).
CASES = {
    "team_standings": (
        "teamid, points, wins, one_twos, drivers, standing, places_gained WHERE season = 2021",
        [("red", 19, 1, 1, 2, 1, 1), ("blue", 12, 1, 0, 2, 2, -1)],
    ),
    "standings_progression": (
        "driverid, round_points, points, standing, gap_to_leader WHERE roundnumber = 2",
        [("cy", 12, 12, 1, 0), ("ann", 0, 10, 2, 2), ("bob", 3, 9, 3, 3)],
    ),
    "rescored_championships": (
        "driverid, rescored_points, actual_standing, rescored_standing, title_changed WHERE season = 2021",
        [
            ("ann", 25 + 15, 2, 1, True),
            ("bob", 18 + 8, 3, 2, True),
            ("cy", 25, 1, 3, True),
        ],
    ),
    "driver_directory": (
        "fullname, name_variants, entries, team_count, year(first_date), day(last_date) WHERE driverid < 'c'",
        [("Ann", 2, 3, 2, 2020, 15), (None, 0, 2, 1, 2021, 14)],
    ),
    "driver_team_history": (
        "spell, teamid, from_season, from_round, to_round, races, is_latest WHERE driverid IN ('ann', 'cy')",
        [
            (1, "blue", 2020, 1, 1, 1, False),
            (2, "red", 2021, 1, 1, 1, False),
            (3, "blue", 2021, 2, 2, 1, True),
            (1, "blue", 2021, 1, 2, 2, True),
        ],
    ),
    "all_time_leaders": (
        "driverid, value, place WHERE metric = 'total_victories'",
        [("ann", 3, 1), ("bob", 1, 2), ("cy", 1, 2)],
    ),
    "debut_cohort_retention": (
        "*",
        [(2020, 0, 2, 2, 2, 1), (2020, 1, 2, 1, 1, 0.5), (2021, 0, 2, 2, 2, 1)],
    ),
    "teammate_head_to_head": (
        "*",
        [
            ("red", "ann", "bob", 1, 1, 0, 0, 1, 10, 6),
            ("blue", "ann", "cy", 1, 0, 1, 0, 1, 0, 12),
        ],
    ),
    "grid_to_finish_matrix": (
        "position, starts, share, share_or_better, avg_points WHERE mode_code = 'R' AND gridposition <> 2",
        [(1, 2, 2 / 3, 2 / 3, 11), (2, 1, 1 / 3, 1, 6), (None, 1, 1, 1, None)],
    ),
    "team_reliability": (
        "level, teamid, starts, retirements, retirement_rate, top_cause WHERE season IS NULL",
        [
            ("team", "red", 3, 0, 0, None),
            ("team", "blue", 4, 1, 0.25, "engine"),
            ("all", None, 7, 1, 1 / 7, "engine"),
        ],
    ),
    "driver_race_pace": (
        "driverid, clean_laps, median_ms, stddev_ms, pace_ratio, pace_rank",
        [("ann", 2, 92, math.sqrt(8), 1, 1), ("bob", 1, 115, None, 1.25, 2)],
    ),
    "fastest_and_ideal_laps": (
        "driverid, best_ms, best_lap, ideal_ms, lost_ms, gap_ms, lap_rank",
        [("ann", 90, 2, 30 + 28 + 29, 3, 0, 1), ("bob", 98, 1, None, None, 8, 2)],
    ),
    "team_pace_percentiles": ("*", [("red", 2021, 3, 1, 90.8 / 94, 1, 110.8 / 94)]),
    "tyre_stints": (
        "driverid, stint, first_lap, last_lap, laps, compound, clean_laps, avg_clean_ms",
        [
            ("ann", 1, 1, 4, 4, "SOFT", 2, 92),
            ("bob", 1, 1, 1, 1, "SOFT", 0, None),
            ("bob", 2, 2, 5, 3, "HARD", 1, 115),
        ],
    ),
    "pit_stops": (
        "lapnumber, stop_number, lane_ms, compound_before, compound_after, team_median_ms",
        [(1, 1, 20, "SOFT", "HARD", 20), (5, 2, None, "HARD", None, 20)],
    ),
    "lap_gaps": (
        "driverid, lapnumber, gap_to_leader_ms, gap_ahead_ms, driver_ahead, laps_led WHERE lapnumber IN (1, 3)",
        [
            ("bob", 1, 0, None, None, 1),
            ("ann", 1, 2, 2, "bob", 0),
            ("ann", 3, 0, None, None, 2),
            ("bob", 3, 49, 49, "ann", 1),
        ],
    ),
    "neutralised_periods": (
        "first_lap, last_lap, kind, cars, pit_entries",
        [(4, 5, "safety_car", 2, 1)],
    ),
    "tyre_wear_model": ("*", [("ring", "SOFT", 2, 1, 4)]),
    "session_version_history": (
        "delivery, day(valid_from), day(valid_to), cars, same_as_previous WHERE roundnumber = 1",
        [(1, 9, 11, 1, False), (3, 11, 12, 1, True), (4, 12, None, 3, False)],
    ),
    "session_integrity_audit": (
        "result_rows, repeated_rows, winners, unclassified, vacant_positions, sound WHERE season = 2021",
        [(4, 1, 1, 1, 0, False), (1, 0, 1, 0, 0, True), (2, 0, 1, 0, 1, False)],
    ),
    "lap_sequence_audit": (
        "driverid, laps, last_lap, repeated_rows, missing_laps, untimed_laps, sector_mismatches, clock_reversals",
        [("ann", 4, 4, 1, 0, 0, 1, 0), ("bob", 4, 5, 0, 1, 1, 0, 1)],
    ),
    "laps_results_reconciliation": (
        "driverid, laps_reported, laps_timed, last_lap, verdict",
        [
            ("ann", 4, 4, 4, "match"),
            ("bob", 5, 4, 5, "mismatch"),
            ("cy", 1, 0, None, "no_timing"),
        ],
    ),
    "feed_freshness": (
        "*",
        [
            ("results", date(2021, 3, 1), 2, 2, 3, 0, 1, 14, 25),
            ("laps", date(2021, 3, 1), 1, 0, 1, 1, 0, None, None),
        ],
    ),
    "feature_leakage_audit": (
        "*",
        [
            (date(2020, 3, 8), 2, 3, 7, 4, 41),
            (date(2021, 3, 8), 0, 3, 3, 2, 15),
            (date(2021, 3, 14), 0, 2, 2, 1, 12),
            (date(2021, 3, 15), 0, 0, 0, 0, 0),
        ],
    ),
    "lap_ingest_outcomes": (
        "concat(roundnumber, mode_code), outcome, delivery, lap_rows, failed_fetches WHERE roundnumber < 3",
        [
            ("1R", "loaded", 2, 9, 0),
            ("1S", "failed", None, 0, 1),
            ("2R", "missing", None, 0, 0),
            ("2S", "not_attempted", None, 0, 0),
        ],
    ),
    "pre_race_feature_lookup": (
        "feature_date, total_sessions, total_victories, total_points, avg_overtakes WHERE driverid < 'c'",
        [
            (date(2020, 3, 8), 1, 1, 10, 0),
            (date(2021, 3, 8), 3, 3, 30, 0.67),
            (None, 0, 0, None, None),
        ],
    ),
    "snapshot_calendar": (
        "year, dt_text, sessions, day_number WHERE day(dt_ref) <> 14",
        [
            (2020, "2020-03-08", 1, 1),
            (2021, "2021-03-08", 1, 1),
            (2021, "2021-03-15", 1, 3),
        ],
    ),
    "staging_inventory": (
        "size_bytes, writes, is_session, season, roundnumber, mode_code, files_in_folder",
        [
            (6, 2, True, 2018, 3, "R", 2),
            (0, 1, False, None, None, None, 2),
            (1, 1, True, 2019, 11, "S", 1),
        ],
    ),
    "requested_session_grid": (
        "request_id, slot, staging_path WHERE slot IN (3, 58, 59)",
        [
            (1, 3, "data/2022_02_S.parquet"),
            (1, 58, "data/2022_29_R.parquet"),
            (2, 3, "data/2020_02_R.parquet"),
            (2, 58, "data/2020_29_S.parquet"),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, folder, name):
    sql_fragment, expected_rows = CASES[name]
    columns, _, condition = sql_fragment.partition(" WHERE ")
    QUERIES[name](spark, folder).createOrReplaceTempView("worked")
    actual_rows = spark.sql(
        f"SELECT {columns} FROM worked WHERE {condition or 'true'}"
    ).collect()
    assert len(actual_rows) == len(expected_rows)
    assert [
        expected
        for expected in expected_rows
        if not any(tuple(actual) == pytest.approx(expected) for actual in actual_rows)
    ] == [], actual_rows


def test_snapshot_calendar_is_sorted_and_unique(spark, sample_dir):
    snapshot_dates = [
        (row.year, row.dt_ref)
        for row in QUERIES["snapshot_calendar"](spark, sample_dir).collect()
    ]
    assert snapshot_dates == sorted(set(snapshot_dates)) and len(snapshot_dates) > 100
