"""Tests for exporting one Parquet file per session."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitwall.operators.season_walk import SessionSelection
from pitwall.plans import export
from pitwall.plans.collect import stage_laps, stage_results
from pitwall.plans.export import (
    as_lap_files,
    as_result_files,
    export_files,
    export_manifest,
)
from pitwall.plans.session_files import load_lap_files, load_result_files
from pitwall.sources.inputs import Inputs
from tests.comparison import assert_same_rows
from tests.rows import NOON, count_values, make_dataframe, lap, parquet_bytes, stored


def to_file_writes(files_df):
    return files_df.withColumns(
        {"file_id": F.xxhash64("series_id", "file_name"), "modified_at": F.lit(NOON)}
    )


def test_results_round_trip_through_files(spark, lake, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    staged_df = stage_results(lake, inputs.landed_results(), inputs.schedule())
    loaded_df = load_result_files(lake, to_file_writes(as_result_files(staged_df)))
    assert_same_rows(loaded_df.select(*staged_df.columns), staged_df)


def test_laps_round_trip_through_files(spark, lake, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    staged_df = stage_laps(
        lake, inputs.landed_laps(), inputs.schedule(), SessionSelection()
    )
    assert_same_rows(
        load_lap_files(lake, to_file_writes(as_lap_files(staged_df))), staged_df
    )


def test_exported_session_is_readable_by_pandas_and_overwritten_on_rerun(
    spark, lake, tmp_path
):
    start = datetime(2021, 3, 14, 2, 30)
    for drivers in (["ann", "bob"], ["cy"]):
        results_df = make_dataframe(
            spark,
            "driver_results",
            [stored("3S", driver, date=start) for driver in drivers],
        )
        export_files(lake, as_result_files(results_df), str(tmp_path), prefix="out")
        exported_pdf = pd.read_parquet(tmp_path / "out/1/2021_03_S.parquet")
        assert (
            sorted(exported_pdf.DriverId),
            set(exported_pdf.Mode),
            set(exported_pdf.Date),
        ) == (drivers, {"Sprint"}, {pd.Timestamp(start)})


def test_export_preserves_heavily_duplicated_rows(spark, lake):
    results_df = make_dataframe(
        spark,
        "driver_results",
        [stored(driverid="ann", laps=50_000), stored(driverid="bob", laps=1)],
    )
    duplicated_df = results_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "laps"))
    ).drop("copy")
    manifest = export_manifest(
        export_files(lake, as_result_files(duplicated_df), lake.root), lake.root
    )
    assert count_values(manifest, "object_key", "file_rows") == {
        ("bronze/1/2021_01_R.parquet", 50_001): 1
    }


def test_export_requires_destination(spark, lake):
    with pytest.raises(ValueError, match="destination"):
        export_files(
            lake, as_result_files(make_dataframe(spark, "driver_results", [])), ""
        )


def test_lap_export_uses_staged_file_schema_and_reports_failures(spark, lake, tmp_path):
    (tmp_path / "bronze/1/laps/2021_02_R.parquet").mkdir(parents=True)
    files_df = as_lap_files(
        make_dataframe(spark, "raw_laps", [lap(3, compound="SOFT"), lap(slot="2R")])
    )
    manifest = export_manifest(
        export_files(lake, files_df, str(tmp_path)), str(tmp_path)
    )
    assert count_values(manifest, "roundnumber", "file_rows", "error IS NULL") == {
        (1, 1, True): 1,
        (2, 0, False): 1,
    }
    staged_columns = ["DriverId", "LapNumber", "LapTime", "Compound"]
    exported_pdf = pd.read_parquet(tmp_path / "bronze/1/laps/2021_01_R.parquet")[
        staged_columns
    ]
    assert (
        exported_pdf.values.tolist() == [["ann", 3.0, 90_000_000_000, "SOFT"]]
        and exported_pdf.LapNumber.dtype == float
    )


def test_export_limits_arrow_batch_size(spark, lake, monkeypatch):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 2 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield batch

    def with_batch_size_check(func):
        return lambda files_df, *args: func(
            files_df.mapInArrow(check_batch_sizes, files_df.schema), *args
        )

    for name in ("put_objects", "decode_files"):
        monkeypatch.setattr(export, name, with_batch_size_check(getattr(export, name)))
    sessions_df = make_dataframe(
        spark, "driver_results", [stored(series_id=series) for series in range(300)]
    )
    files_df = as_result_files(sessions_df).withColumn(
        "content", F.lit(parquet_bytes(delivery=list(range(20_000))))
    )
    original_conf = spark.conf.getAll
    manifest = export_manifest(
        export_files(lake, files_df.coalesce(1), lake.root), lake.root
    )
    assert (
        count_values(manifest, "file_rows") == {20_000: 300}
        and spark.conf.getAll == original_conf
    )
