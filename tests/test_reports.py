"""Edge-case tests for the reports, using inputs small enough to verify by hand."""

from __future__ import annotations

from pitwall.analytics import careers, pace, pits, race_flow, standings
from pitwall.features import form
from pitwall.quality import corrections, drift
from tests.rows import count_values, make_dataframe, landed, lap, scheduled, stored


def rows(df, *columns) -> set:
    return set(count_values(df, *columns))


def season(spark, **positions_by_driver):
    """Build results from each driver's position per race (None if missed), with all drivers tied on zero points."""
    results = [
        stored(f"{round_number}R", driver, position=float(position), points=0.0)
        for driver, positions in positions_by_driver.items()
        for round_number, position in enumerate(positions, 1)
        if position
    ]
    return make_dataframe(spark, "driver_results", results)


def race(spark, pit_stops=(), **positions_by_driver):
    """Build raw laps from each driver's position per lap, with pit stops given as ``(driver, lap)`` pairs."""
    laps = [
        lap(
            lap_number,
            driver,
            position=position,
            pit_in_ms=1 if (driver, lap_number) in pit_stops else None,
        )
        for driver, positions in positions_by_driver.items()
        for lap_number, position in enumerate(positions, 1)
    ]
    return make_dataframe(spark, "raw_laps", laps)


def test_countback_breaks_ties_on_first_differing_position(spark):
    standings_df = standings.rank_drivers(
        season(spark, ann=[1, 9], bob=[9, 1], cy=[1, None], dee=[2, 2], eve=[3, 1])
    )
    assert rows(standings_df, "driverid", "standing") == {
        ("eve", 1),
        ("ann", 2),
        ("bob", 2),
        ("cy", 4),
        ("dee", 5),
    }


def test_streaks_skip_missed_races_and_break_ties_by_earliest_start(spark):
    win_streaks_df = careers.compute_streaks(
        season(spark, ann=[1, None, 1, 5, 1, 1])
    ).filter("kind = 'win'")
    assert rows(win_streaks_df, "longest", "from_round", "to_round", "ongoing") == {
        (2, 1, 3, 2)
    }


def test_recent_form_excludes_races_with_same_start_time(spark):
    history = [
        stored("1R", series_id=series, points=float(series)) for series in range(1, 8)
    ]
    features_df = form.compute_recent_form(
        make_dataframe(spark, "driver_results", [*history, stored("2R")])
    )
    assert count_values(features_df, "roundnumber", "prior_races", "form_points") == {
        (1, 0, None): 7,
        (2, 5, 3 + 4 + 5 + 6 + 7): 1,
    }


def test_circuit_history_does_not_group_null_teams(spark):
    features_df = form.compute_circuit_history(
        make_dataframe(spark, "driver_results", [stored("1R"), stored("2R")])
    )
    assert rows(features_df, "roundnumber", "driver_starts", "team_starts") == {
        (1, 0, 0),
        (2, 1, 0),
    }


def test_overtakes_exclude_positions_gained_from_pit_stops(spark):
    overtakes_df = race_flow.count_overtakes(
        race(spark, {("bob", 3)}, ann=[1, 2, 1], bob=[2, 1, 3], cy=[3, 3, 2])
    )
    assert rows(
        overtakes_df,
        "driverid",
        "passes_made",
        "passes_suffered",
        "other_gains",
        "other_losses",
    ) == {
        ("ann", 0, 1, 1, 0),
        ("bob", 1, 0, 0, 2),
        ("cy", 0, 0, 1, 0),
    }


def test_undercut_is_evaluated_on_lap_after_rival_pit_stop(spark):
    laps_df = race(spark, {("bob", 2), ("ann", 3)}, ann=[1, 1, 1, 2], bob=[2, 2, 2, 1])
    columns = ["driverid", "stop_lap", "rival", "rival_stop_lap", "succeeded"]
    assert rows(pits.find_undercuts(laps_df), *columns) == {("bob", 2, "ann", 3, True)}


def test_tied_lap_time_does_not_set_new_record(spark):
    laps = [
        lap(lap_number, lap_time_ms=lap_time)
        for lap_number, lap_time in enumerate([90, 90, 91, 88], 1)
    ]
    records_df = pace.compute_record_progression(
        make_dataframe(spark, "raw_laps", laps),
        make_dataframe(spark, "session_schedule", [scheduled()]),
    )
    assert rows(records_df, "record_number", "lapnumber", "gain_ms") == {
        (1, 1, None),
        (2, 4, 2),
    }


def test_change_feed_reports_car_missing_from_one_delivery_as_removed_then_added(spark):
    results = [landed(delivery=number) for number in (1, 2, 3)] + [
        landed("1R", "bob", number) for number in (1, 3)
    ]
    changes_df = corrections.change_feed(make_dataframe(spark, "raw_results", results))
    assert rows(changes_df, "delivery", "drivernumber", "change") == {
        (2, "bob", "removed"),
        (3, "bob", "added"),
    }


def test_corrected_standings_reflect_disqualification(spark):
    results = [
        landed("1R", "ann", points=25.0),
        landed("1R", "bob", points=18.0),
        landed("1R", "bob", 2, points=25.0),
    ]
    impact_df = standings.compare_corrected_standings(
        make_dataframe(spark, "raw_results", results)
    )
    assert rows(
        impact_df, "driverid", "first_points", "final_points", "places_gained"
    ) == {
        ("ann", 25, 0, -1),
        ("bob", 18, 25, 1),
    }


def test_seasonal_drift_detects_points_scale_change(spark):
    scales = {2020: (10.0, 6.0), 2021: (25.0, 15.0), 2023: (25.0, 15.0)}
    results = [
        stored("1R", driver, season=year, points=points)
        for year, scale in scales.items()
        for driver, points in zip(("ann", "bob"), scale)
    ]
    drift_df = drift.seasonal_drift(
        make_dataframe(spark, "driver_results", results)
    ).filter("feature = 'total_points'")
    assert rows(drift_df, "season", "mean", "mean_shift") == {
        (2020, 8, None),
        (2021, 20, 6),
        (2023, 20, None),
    }
