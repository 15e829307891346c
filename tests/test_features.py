"""Tests for the 42 driver statistics and their snapshots, using a small hand-computed dataset."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from pitwall.features.calendar import snapshot_days
from pitwall.features.careers import compute_statistics
from pitwall.features.snapshots import (
    lifetime_snapshots,
    point_in_time_snapshots,
    build_career_snapshot,
    trailing_snapshots,
)
from pitwall.functions.statistics import STATISTICS_SCHEMA
from pitwall.plans import silver
from pitwall.plans.merge import import_results
from pitwall.schemas import SchemaError
from pitwall.sources.inputs import Inputs
from pitwall.sources.lake import (
    BRONZE,
    LIFETIME_FEATURES,
    POINT_IN_TIME_FEATURES,
    RESULTS,
    SILVER,
)
from pitwall.sources.table import Table
from tests.comparison import assert_same_rows
from tests.faults import inject_table_failure
from tests.rows import (
    count_values,
    list_data_files,
    make_dataframe,
    landed,
    scheduled,
    stored,
)

EXAMPLE_RESULTS = [
    ("a", "Race", "2000-03-12", 1, 1, 10, "Finished"),
    ("a", "Sprint", "2001-03-03", 2, 1, 3, "Finished"),
    ("a", "Race", "2001-03-04", 4, 6, 0.5, "Lapped"),
    ("b", "Race", "2001-03-04", 0, 3, 4, "Finished"),
    ("b", "Race", "2001-03-18", 5, None, 0, "Retired"),
    ("c", "Qualifying", "2001-03-17", None, 1, None, None),
    ("d", "Race", "2001-03-18", 9, 2, 6, "Finished"),
    (None, "Sprint", "2001-03-03", 1, 7, 0, "Finished"),
]
# Expected statistics in column order, one driver per line; "-" represents null.
DRIVERS = [None, "a", "b", "c", "d"]
EXPECTED_FEATURES = [
    "1 0 1  0 1  0 0 0  0 - 0  0 0  0 0 0  1 0 1  1 0 1  0 1  1 - 1  7 - 7  0 0  1 0 1  0 0 0  -6 - -6  1",
    "3 2 1  1 1  2 1 1  13.5 10.5 3  1 1  2 1 1  2 1 1  1 1 0  2 1  2 3 2  3 4 1  1 2  1 1 0  1 0 1  -0.33 -1 1  2",
    "2 2 0  1 0  0 0 0  4 4 -  1 0  1 0 1  1 0 0  0 0 0  2 0  3 3 -  3 3 -  0 0  1 1 0  0 0 0  -3 -3 -  1",
    "1 0 0  0 0  1 0 0  - - -  0 0  1 0 0  0 0 0  0 0 0  0 0  - - -  1 - -  0 0  0 0 0  0 0 0  - - -  1",
    "1 1 0  1 0  0 0 0  6 6 -  1 0  1 0 1  0 0 0  0 0 0  0 0  9 9 -  2 2 -  0 0  0 0 0  1 1 0  7 7 -  1",
]


def make_dated_result(day: str, driverid="ann", **columns):
    session_start = datetime.fromisoformat(day)
    return stored(
        driverid=driverid, season=session_start.year, date=session_start, **columns
    )


@pytest.fixture
def case(spark):
    rows = [
        make_dated_result(
            day,
            driverid,
            mode=mode,
            gridposition=grid,
            position=position,
            points=points,
            status=status,
        )
        for driverid, mode, day, grid, position, points, status in EXAMPLE_RESULTS
    ]
    return make_dataframe(spark, "driver_results", rows)


def test_career_snapshot_matches_expected_statistics_in_driver_order(case):
    snapshot = build_career_snapshot(case, date(1990, 1, 1))
    assert (
        snapshot.columns == ["date_ref", "driverid", *STATISTICS_SCHEMA.names]
        and len(snapshot.columns) == 44
    )
    assert [tuple(row) for row in snapshot.collect()] == [
        (
            date(1990, 1, 1),
            driverid,
            *(None if value == "-" else float(value) for value in values.split()),
        )
        for driverid, values in zip(DRIVERS, EXPECTED_FEATURES)
    ]


@pytest.mark.parametrize("sign", [1, -1])
def test_mean_rounds_half_away_from_zero(spark, sign):
    rows = [
        stored(position=10.0, gridposition=10.0 + sign * gain)
        for gain in [1] * 199 + [2]
    ]
    assert (
        compute_statistics(make_dataframe(spark, "driver_results", rows), "driverid")
        .first()
        .avg_overtakes
        == sign * 1.01
    )


def test_distinct_season_count_is_exact_for_any_year_range(spark):
    years = [-1, 1916, 1979, 1980, 2043, 2044, 9999]
    rows = [stored(year=year) for year in [*years, *years, None]] + [
        stored(driverid="bob", year=None)
    ]
    career_stats = compute_statistics(
        make_dataframe(spark, "driver_results", rows), "driverid"
    )
    assert count_values(career_stats, "driverid", "seasons_count") == {
        ("ann", len(years)): 1,
        ("bob", 0): 1,
    }


def test_future_results_are_included_in_lifetime_but_not_point_in_time_snapshots(case):
    lifetime, point_in_time = (
        build(case, snapshot_days(case))
        for build in (lifetime_snapshots, point_in_time_snapshots)
    )
    snapshot_filter = "date_ref = '2001-03-03' AND driverid = 'a'"
    assert (
        lifetime.count(),
        lifetime.filter(snapshot_filter).first().total_sessions,
    ) == (20, 3)
    assert (
        point_in_time.count(),
        point_in_time.filter(snapshot_filter).first().total_sessions,
    ) == (14, 2)
    assert_same_rows(
        point_in_time.filter("date_ref = '2001-03-18'"),
        lifetime.filter("date_ref = '2001-03-18'"),
    )


def test_later_results_do_not_change_earlier_snapshots(spark, awkward_dir):
    results = Inputs(spark, awkward_dir).results()
    past_results = results.filter("date < TIMESTAMP_NTZ '2021-01-01 00:00:00'")
    past_snapshots, all_snapshots = (
        point_in_time_snapshots(df, snapshot_days(df)) for df in (past_results, results)
    )
    assert_same_rows(all_snapshots.filter("date_ref < '2021-01-01'"), past_snapshots)


def test_result_expires_from_trailing_window_after_365_days(spark):
    results = make_dataframe(
        spark,
        "driver_results",
        [
            make_dated_result("2021-01-01"),
            make_dated_result("2021-12-31", "bob"),
            make_dated_result("2022-01-01", "bob"),
        ],
    )
    snapshots = trailing_snapshots(results, snapshot_days(results))
    assert set(
        count_values(snapshots.filter("driverid = 'ann'"), "string(date_ref)")
    ) == {"2021-01-01", "2021-12-31"}


def test_trailing_sums_and_means_are_null_after_last_value_expires(spark):
    results = make_dataframe(
        spark,
        "driver_results",
        [
            make_dated_result("2021-01-01", mode="Sprint"),
            make_dated_result("2022-06-01"),
        ],
    )
    later_snapshots = trailing_snapshots(results, snapshot_days(results)).filter(
        "year_ref = 2022"
    )
    assert count_values(
        later_snapshots,
        "total_sprints",
        "total_sprint_points",
        "avg_sprint_gridposition",
    ) == {(0, None, None): 1}


@pytest.mark.parametrize("expired", [0.1, 1e18, float("inf")])
def test_expired_result_does_not_affect_trailing_sum(spark, expired):
    points_by_day = {
        "2021-01-01": expired,
        "2021-06-01": 2.0,
        "2022-03-01": 0.0,
        "2022-07-01": 0.0,
    }
    results = make_dataframe(
        spark,
        "driver_results",
        [make_dated_result(day, points=value) for day, value in points_by_day.items()],
    )
    snapshots = trailing_snapshots(results, snapshot_days(results))
    assert count_values(snapshots.filter("year_ref = 2022"), "total_points") == {
        2.0: 1,
        0.0: 1,
    }


BUILDERS = [
    silver.build_lifetime_table,
    silver.build_point_in_time_table,
    silver.build_team_table,
]


@pytest.mark.parametrize("build", BUILDERS)
def test_table_build_is_idempotent(spark, lake, build):
    rows = [
        make_dated_result("2003-05-01", teamid="red"),
        make_dated_result("2007-05-01", teamid="red"),
    ]
    import_results(lake, make_dataframe(spark, "driver_results", rows))
    assert [count_values(build(lake), "year_ref") for _ in range(2)] == [
        {2003: 1, 2007: 1}
    ] * 2


def test_rebuilding_one_year_does_not_rewrite_other_partitions(spark, lake):
    import_results(
        lake,
        make_dataframe(
            spark,
            "driver_results",
            [make_dated_result("2003-05-01"), make_dated_result("2004-05-01")],
        ),
    )
    silver.build_lifetime_table(lake)
    earlier_partition = f"{lake.path(SILVER, LIFETIME_FEATURES)}/year_ref=2003"
    files_before = list_data_files(earlier_partition)

    import_results(
        lake,
        make_dataframe(
            spark,
            "driver_results",
            [make_dated_result("2004-06-01"), make_dated_result("2004-07-01")],
        ),
    )
    rebuilt = silver.rebuild_lifetime_years(lake, 2004)
    assert set(count_values(rebuilt, "string(date_ref)", "total_sessions")) == {
        ("2003-05-01", 2),
        ("2004-06-01", 3),
        ("2004-07-01", 3),
    }
    assert list_data_files(earlier_partition) == files_before


@pytest.mark.parametrize(
    "build", [*BUILDERS, lambda lake: silver.rebuild_lifetime_years(lake, 2020, 2021)]
)
def test_partition_is_cleared_when_its_only_session_moves_to_another_year(
    spark, lake, build
):
    for day in (datetime(2021, 1, 3), datetime(2020, 12, 20)):
        final_race = stored(season=2020, date=day, year=day.year, teamid="red")
        import_results(lake, make_dataframe(spark, "driver_results", [final_race]))
        assert count_values(build(lake), "date_ref") == {day.date(): 1}


def test_logs_years_without_snapshot_days(spark, lake, caplog):
    silver.build_lifetime_table(
        import_results(lake, make_dataframe(spark, "driver_results", [stored()])),
        2020,
        2021,
    )
    assert "in 2020" in caplog.text and "in 2021" not in caplog.text


@pytest.mark.parametrize("build", BUILDERS)
def test_build_raises_on_missing_bronze_table_or_columns(spark, lake, build):
    with pytest.raises(FileNotFoundError):
        build(lake)
    make_dataframe(spark, "driver_results", [stored()]).drop("points").write.parquet(
        lake.path(BRONZE, RESULTS)
    )
    with pytest.raises(SchemaError, match="points"):
        build(lake)


def test_retried_incremental_refresh_matches_rebuild_and_preserves_earlier_partitions(
    spark, lake
):
    """A correction moves the only session of 2022 into 2021 and replaces its driver."""
    rows = [
        stored(season=2020),
        stored("1R"),
        stored("9R", "gone", date=datetime(2022, 1, 2), year=2022),
    ]
    silver.build_point_in_time_table(
        import_results(lake, make_dataframe(spark, "driver_results", rows))
    )
    earlier_files = list_data_files(
        f"{lake.path(SILVER, POINT_IN_TIME_FEATURES)}/year_ref=2020"
    )
    correction = make_dataframe(spark, "raw_results", [landed("9R", "new", delivery=2)])
    updates = correction, make_dataframe(spark, "session_schedule", [scheduled("9R")])

    with inject_table_failure(Table, "replace", RESULTS):
        silver.refresh_point_in_time(lake, *updates)
    assert silver.refresh_point_in_time(lake, *updates) == date(2021, 5, 3)
    bronze = lake.read(BRONZE, RESULTS)
    files = list_data_files(lake.root)
    assert_same_rows(
        lake.read(SILVER, POINT_IN_TIME_FEATURES),
        point_in_time_snapshots(bronze, snapshot_days(bronze)),
    )
    assert silver.refresh_point_in_time(
        lake, *updates
    ) is None and earlier_files < files == list_data_files(lake.root)
