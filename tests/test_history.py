"""Tests for delivery archiving, point-in-time queries and driver ID repair."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from pitwall.plans.archive import (
    ArchiveError,
    archive_superseded,
    append_new_deliveries,
    results_at,
)
from pitwall.plans.merge import import_results
from pitwall.plans.repair import repair_driver_ids
from pitwall.sources.lake import ARCHIVE, BRONZE, LANDED_RESULTS, LANDING, RESULTS
from pitwall.sources.table import Table
from tests.comparison import assert_same_rows
from tests.faults import interrupted
from tests.rows import (
    count_values,
    list_data_files,
    make_dataframe,
    landed,
    scheduled,
    stored,
)

# This timestamp falls in a daylight saving time gap in the Spark session time zone.
HORIZON = datetime(2021, 3, 14, 2, 30)


@pytest.fixture
def deliveries(spark):
    """Return raw results where delivery 3 starts arriving at the cutoff, 4 just after it, and 2 last."""
    arrival_times = {
        1: datetime(2021, 3, 9),
        2: datetime(2021, 5, 1),
        3: HORIZON,
        4: datetime(2021, 3, 14, 2, 31),
    }
    rows = [
        landed(delivery=delivery, landed_at=landed_at, points=math.nan)
        for delivery, landed_at in arrival_times.items()
    ]
    return make_dataframe(
        spark,
        "raw_results",
        [*rows * 2, landed("1R", "bob", delivery=3, landed_at=datetime(2021, 6, 1))],
    )


def test_results_at_returns_all_rows_of_highest_delivery_started_by_cutoff(
    spark, deliveries
):
    snapshot = results_at(
        deliveries, make_dataframe(spark, "session_schedule", [scheduled()]), HORIZON
    )
    assert count_values(snapshot, "driverid", "delivery", "points") == {
        ("ann", 3, None): 2,
        ("bob", 3, 10.0): 1,
    }
    assert count_values(snapshot, "valid_from") == {HORIZON: 3}


def test_archiving_recovers_from_interruption_and_is_idempotent(lake, deliveries):
    append_new_deliveries(lake, LANDED_RESULTS, deliveries)
    with interrupted(Table, "delete"):
        archive_superseded(lake, LANDED_RESULTS, HORIZON)
    archive_superseded(lake, LANDED_RESULTS, HORIZON)
    assert count_values(lake.read(ARCHIVE, LANDED_RESULTS), "delivery") == {1: 2, 2: 2}
    assert_same_rows(
        lake.read(LANDING, LANDED_RESULTS).union(lake.read(ARCHIVE, LANDED_RESULTS)),
        deliveries,
    )

    files_before = list_data_files(lake.root)
    append_new_deliveries(lake, LANDED_RESULTS, deliveries)
    archive_superseded(lake, LANDED_RESULTS, HORIZON)
    assert list_data_files(lake.root) == files_before


def test_landing_rows_are_retained_when_archive_is_incomplete(
    lake, deliveries, monkeypatch
):
    append_new_deliveries(lake, LANDED_RESULTS, deliveries)
    monkeypatch.setattr(Table, "_arrange", lambda table, df: df.distinct())
    with pytest.raises(ArchiveError):
        archive_superseded(lake, LANDED_RESULTS, HORIZON)
    assert lake.read(LANDING, LANDED_RESULTS).count() == 9


def test_repairs_ids_when_name_or_number_uniquely_matches_driver_missing_from_session(
    spark, lake
):
    rows = [
        stored("1R", "zoe", drivernumber="1", fullname="Zoé"),
        stored("1R", "bob", drivernumber="2"),
        *[stored("2R", None, drivernumber="9", fullname=" ZOÉ ")] * 2,
        stored("2R", " ", drivernumber="2"),
        stored("1R", "", drivernumber="3", fullname="zoé"),
        stored("3R", None, drivernumber="1", fullname="Zoe"),
    ]
    repair_report = repair_driver_ids(
        import_results(lake, make_dataframe(spark, "driver_results", rows))
    )
    assert set(
        count_values(
            repair_report, "drivernumber", "matched_by", "driverid", "rows_changed"
        )
    ) == {
        ("9", "name", "zoe", 2),
        ("2", "number", "bob", 1),
        ("3", "name", "", 0),
        ("1", "name", None, 0),
    }
    assert count_values(lake.read(BRONZE, RESULTS), "driverid") == {
        "zoe": 3,
        "bob": 2,
        "": 1,
        None: 1,
    }
    assert_same_rows(
        lake.read(BRONZE, RESULTS).drop("driverid"),
        make_dataframe(spark, "driver_results", rows).drop("driverid"),
    )
