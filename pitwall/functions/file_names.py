"""Build and parse per-session file names, such as ``2021_03_R.parquet``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staging folders for each series, and the session file name format: season, round, mode code.
RESULTS_FOLDER = "data"
LAPS_FOLDER = "data/laps"
FILE_NAME_FORMAT = "%d_%02d_%s.parquet"
FILE_NAME_PATTERN = r"\A([0-9]{4})_([0-9]{2})_([A-Z0-9]+)\.parquet\z"


def session_file_name() -> Column:
    """Build the file name from the row's ``season``, ``roundnumber`` and ``mode_code``."""
    return F.format_string(FILE_NAME_FORMAT, "season", "roundnumber", "mode_code")


def is_session_file() -> Column:
    """Check whether ``file_name`` fully matches the session file name pattern."""
    return F.col("file_name").rlike(FILE_NAME_PATTERN)


def parse_session_file_name() -> dict[str, Column]:
    """Parse ``file_name`` into season, round number and mode code. All are null if it does not match."""
    season, roundnumber, mode_code = (
        F.when(
            is_session_file(), F.regexp_extract("file_name", FILE_NAME_PATTERN, group)
        )
        for group in (1, 2, 3)
    )
    return {
        "season": season.cast("int"),
        "roundnumber": roundnumber.cast("int"),
        "mode_code": mode_code,
    }


def object_key(prefix: str) -> Column:
    """Build the destination object key for a staged file: ``<prefix>/<series_id>[/laps]/<file_name>``."""
    return F.concat_ws(
        "/",
        F.lit(prefix.strip("/") or None).cast("string"),
        F.col("series_id").cast("string"),
        F.when(F.col("folder") == LAPS_FOLDER, "laps"),
        "file_name",
    )
