"""Export one Parquet file per session for downstream tools, such as ``bronze/7/2021_03_R.parquet``.

This is the inverse of ``session_files``: loading the exported files returns the original rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.file_names import (
    LAPS_FOLDER,
    RESULTS_FOLDER,
    object_key,
    session_file_name,
)
from pitwall.schemas import INT, SESSION, struct
from pitwall.sources.lake import BRONZE, Lake
from pitwall.sources.objects import limit_arrow_batch_size, get_objects, put_objects
from pitwall.sources.scratch import pinned
from pitwall.sources.session_files import decode_files, encode_files

log = logging.getLogger(__name__)

EXPORT_RECEIPTS = "export_receipts"

# Column names as they appear in a results file. The lake stores them in lowercase.
RESULT_EXPORT_COLUMNS = (
    "DriverNumber",
    "DriverId",
    "FullName",
    "TeamId",
    "TeamName",
    "TeamColor",
    "Position",
    "GridPosition",
    "Status",
    "Points",
    "Laps",
    "Mode",
    "Year",
    "Date",
    "RoundNumber",
    "OfficialEventName",
    "EventName",
    "Country",
    "Location",
)
# Column names in a laps file, which stores lap numbers as floats and lap times in nanoseconds.
LAP_EXPORT_COLUMNS = ("DriverId", "LapNumber", "LapTime", "Compound")


def as_result_files(results: DataFrame) -> DataFrame:
    """Encode results as one row per session, with its file's ``folder``, ``file_name`` and ``content``."""
    export_names = {name.lower(): name for name in RESULT_EXPORT_COLUMNS}
    payload_columns = [
        name
        for name in results.columns
        if name not in ("series_id", "season", "mode_code")
    ]
    return _encode_session_files(
        results,
        RESULTS_FOLDER,
        {name: export_names.get(name, name) for name in payload_columns},
    )


def as_lap_files(laps: DataFrame) -> DataFrame:
    """Encode lap timing like ``as_result_files``. The session is identified only by the file name."""
    export_names = {name.lower(): name for name in LAP_EXPORT_COLUMNS}
    conversions = {
        "lapnumber": F.expr("double(lapnumber)"),
        "laptime": F.expr("try_multiply(lap_time_ms, 1000000)"),
    }
    laps = laps.withColumns(conversions)
    payload_columns = [name for name in laps.columns if name not in SESSION]
    return _encode_session_files(
        laps,
        LAPS_FOLDER,
        {name: export_names.get(name, name) for name in payload_columns},
    )


def export_files(
    lake: Lake, files: DataFrame, destination: str, prefix: str = BRONZE
) -> DataFrame:
    """Write session files under ``<destination>/<prefix>/<series_id>/``, overwriting files with the same name.

    Returns one receipt per session, also saved as the ``export_receipts`` report. A failed write is
    recorded in the ``error`` column and does not block the others.
    """
    if not destination:
        raise ValueError("Name the destination root to export to")
    objects = files.select(*SESSION, object_key(prefix).alias("object_key"), "content")
    with limit_arrow_batch_size(files.sparkSession):
        receipts = lake.report(EXPORT_RECEIPTS, put_objects(objects, destination))
    if failed_count := receipts.filter("error IS NOT NULL").count():
        log.error(
            "%d sessions could not be exported; see the report %s",
            failed_count,
            EXPORT_RECEIPTS,
        )
    return receipts


def export_manifest(receipts: DataFrame, destination: str) -> DataFrame:
    """Read back the exported files and return each session's delivery and row count, or its ``error`` on failure."""
    files = get_objects(receipts.filter("error IS NULL").drop("error"), destination)
    file_stats = (
        decode_files(files, struct(delivery=INT))
        .groupBy("object_key", *SESSION)
        .agg(
            F.max("row.delivery").alias("delivery"),
            F.count_if(F.col("problem").isNull()).alias("file_rows"),
            F.max("problem").alias("error"),
        )
    )
    manifest = file_stats.unionByName(
        receipts.filter("error IS NOT NULL"), allowMissingColumns=True
    )
    with limit_arrow_batch_size(receipts.sparkSession):
        return pinned(manifest.fillna({"file_rows": 0}), "manifest")


def _encode_session_files(
    rows: DataFrame, folder: str, column_mapping: dict[str, str]
) -> DataFrame:
    return encode_files(rows, SESSION, column_mapping).withColumns(
        {"folder": F.lit(folder), "file_name": session_file_name()}
    )
