"""Tests that every job reads a landed lap file in full or skips it entirely. The corruption is synthetic."""

from __future__ import annotations

import io

import pyarrow.parquet as pq
import pytest

from pitwall.catalog import QUERIES
from pitwall.sources import damage
from pitwall.sources.inputs import Inputs
from pitwall.sources.lake import REPORTS
from pitwall.streaming.ingest import ingest_laps
from tests.rows import (
    TABLE_SCHEMAS,
    arrow_table,
    count_values,
    make_fetch,
    append_file,
    lap,
    scheduled,
)

VALID_LAPS = [lap(number) for number in range(1, 11)]


def make_corrupt_redelivery(column: str) -> bytes:
    """Build delivery 2 with four rows per row group, zeroing the column's data page header in the second group."""
    sink = io.BytesIO()
    redelivered_laps = [
        lap(number, delivery=2, lap_time_ms=80_000) for number in range(1, 11)
    ]
    pq.write_table(
        arrow_table(TABLE_SCHEMAS["raw_laps"], redelivered_laps), sink, row_group_size=4
    )
    offset = (
        pq.read_metadata(sink)
        .row_group(1)
        .column(TABLE_SCHEMAS["raw_laps"].names.index(column))
        .data_page_offset
    )
    content = sink.getvalue()
    return content[:offset] + bytes(8) + content[offset + 8 :]


@pytest.fixture(scope="module", params=["season", "lap_time_ms"])
def feed(request, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("the feed é")
    append_file(folder, "session_schedule", [scheduled()])
    append_file(folder, "feed_deliveries", [make_fetch(1, 0, "laps")])
    for content in (
        VALID_LAPS,
        make_corrupt_redelivery(request.param),
        b"junk",
        b"",
        [],
    ):
        append_file(folder, "raw_laps", content)
    return str(folder)


@pytest.mark.parametrize(
    "query, delivery, laps",
    [
        ("collect_laps", "delivery", "1"),
        ("refresh_current_laps", "delivery", "lap_rows"),
        ("export_lap_files", "delivery", "file_rows"),
        ("stream_laps_ingest", "delivery", "lap_rows"),
        ("lap_ingest_outcomes", "delivery", "lap_rows"),
        ("stream_lap_windows", "if(best_ms = 90000, 1, 2)", "laps"),
    ],
)
def test_jobs_fall_back_to_last_valid_delivery(spark, feed, query, delivery, laps):
    assert tuple(
        QUERIES[query](spark, feed)
        .selectExpr(f"max({delivery})", f"sum({laps})")
        .first()
    ) == (1, 10)


def test_unreadable_files_are_reported_and_decode_checks_are_cached(
    spark, lake, feed, monkeypatch
):
    def get_reported_files() -> set[str]:
        return set(
            count_values(
                lake.read(REPORTS, damage.CORRUPT_LAP_FILES), "right(landed_file, 9)"
            )
        )

    inputs = Inputs(spark, feed)
    ingest_laps(lake, inputs.as_streams().landed_laps(tolerant=True), inputs.schedule())
    assert get_reported_files() == {"1.parquet", "2.parquet", "3.parquet"}

    decoded_files = []
    original_check = damage._problems
    monkeypatch.setattr(
        damage,
        "_problems",
        lambda *args: decoded_files.extend(args[1]) or original_check(*args),
    )
    assert (
        damage.filter_readable_laps(inputs.landed_laps(tolerant=True), lake).count()
        == 10
    )
    assert get_reported_files() == {"1.parquet", "2.parquet", "3.parquet"} and {
        file[-9:] for file in decoded_files
    } <= {"3.parquet"}


def test_repaired_file_is_accepted(spark, lake, tmp_path):
    append_file(tmp_path, "raw_laps", b"half written")
    assert (
        damage.filter_readable_laps(
            Inputs(spark, str(tmp_path)).landed_laps(tolerant=True), lake
        ).count()
        == 0
    )
    pq.write_table(
        arrow_table(TABLE_SCHEMAS["raw_laps"], VALID_LAPS),
        tmp_path / "raw_laps.parquet/part-0000.parquet",
    )
    assert (
        damage.filter_readable_laps(
            Inputs(spark, str(tmp_path)).landed_laps(tolerant=True), lake
        ).count()
        == 10
    )
