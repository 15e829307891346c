"""Builders for small input tables. Rows have simple defaults, so tests specify only the relevant fields."""

from __future__ import annotations

import io
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitwall import schemas

TABLE_SCHEMAS = {
    "session_schedule": schemas.SCHEDULE,
    "raw_results": schemas.LANDED_RESULTS,
    "driver_results": schemas.BRONZE_RESULTS,
    "raw_laps": schemas.LANDED_LAPS,
    "feed_deliveries": schemas.FETCH_LOG,
    "staged_files": schemas.FILE_WRITES,
    "collect_requests": schemas.REQUESTS,
    "reviewed_laps": schemas.REVIEWED_LAPS,
}
SESSION_NAMES = {"R": "Race", "S": "Sprint", "Q": "Qualifying"}
NOON = datetime(2021, 6, 1, 12)


def session(slot: str = "1R", season: int = 2021, series_id: int = 1) -> dict:
    """Build a session key from a slot string (round number and mode code, e.g. ``3S``)."""
    return {
        "series_id": series_id,
        "season": season,
        "roundnumber": int(slot[:-1]),
        "mode_code": slot[-1],
    }


def session_start(slot: str, season: int) -> datetime:
    return datetime(season, 3, 1, 14) + timedelta(
        weeks=int(slot[:-1]), days=0 if slot[-1] == "R" else -1
    )


def scheduled(slot: str = "1R", season: int = 2021, **columns) -> dict:
    start = session_start(slot, season)
    details = {
        "session_name": SESSION_NAMES[slot[-1]],
        "session_date": start,
        "event_date": start.replace(hour=0),
    }
    return {
        **session(slot, season),
        **details,
        "event_name": "Grand Prix",
        "location": "Ring",
        **columns,
    }


def landed(
    slot: str = "1R",
    driverid: str | None = "ann",
    delivery: int = 1,
    season: int = 2021,
    **columns,
) -> dict:
    delivery_fields = {
        "delivery": delivery,
        "landed_at": session_start(slot, season) + timedelta(days=delivery),
    }
    result_fields = {
        "drivernumber": driverid or "0",
        "driverid": driverid,
        "position": 1.0,
        "gridposition": 1.0,
        "points": 10.0,
    }
    return {
        **session(slot, season),
        **delivery_fields,
        **result_fields,
        "status": "Finished",
        **columns,
    }


def stored(
    slot: str = "1R",
    driverid: str | None = "ann",
    delivery: int = 1,
    season: int = 2021,
    **columns,
) -> dict:
    details = {
        "mode": SESSION_NAMES[slot[-1]],
        "year": season,
        "date": session_start(slot, season),
    }
    event = {"eventname": "Grand Prix", "location": "Ring"}
    return {**landed(slot, driverid, delivery, season), **details, **event, **columns}


def lap(
    lapnumber: int = 1,
    driverid: str = "ann",
    slot: str = "1R",
    delivery: int = 1,
    **columns,
) -> dict:
    timing = {
        "lap_start": NOON + timedelta(seconds=90 * (lapnumber - 1)),
        "elapsed_ms": 90_000 * lapnumber,
    }
    key = {
        **session(slot),
        "delivery": delivery,
        "landed_at": NOON,
        "driverid": driverid,
        "lapnumber": lapnumber,
    }
    return {**key, **timing, "lap_time_ms": 90_000, "trackstatus": "1", **columns}


def make_fetch(
    fetch_id: int, minutes: float, dataset: str = "results", slot: str = "1R", **columns
) -> dict:
    delivery_fields = {"delivery": 1, "landed_at": NOON + timedelta(minutes=minutes)}
    return {
        "fetch_id": fetch_id,
        **session(slot),
        "dataset": dataset,
        **delivery_fields,
        **columns,
    }


def make_file_write(
    file_id: int,
    file_name: str,
    content: bytes,
    folder: str = "data",
    minutes: int = 0,
    **columns,
) -> dict:
    path_fields = {"series_id": 1, "folder": folder, "file_name": file_name}
    modified_at = NOON + timedelta(minutes=minutes)
    return {
        "file_id": file_id,
        **path_fields,
        "modified_at": modified_at,
        "content": content,
        **columns,
    }


def parquet_bytes(**columns) -> bytes:
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue()


def arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_corrupt_parquet(
    table: str, rows: list[dict], column: str, row_group: int = 0
) -> bytes:
    """Build a synthetic Parquet file with four rows per row group and one column chunk zeroed out."""
    sink = io.BytesIO()
    pq.write_table(arrow_table(TABLE_SCHEMAS[table], rows), sink, row_group_size=4)
    content = bytearray(sink.getvalue())
    chunk = (
        pq.read_metadata(io.BytesIO(content))
        .row_group(row_group)
        .column(TABLE_SCHEMAS[table].names.index(column))
    )
    offset = chunk.dictionary_page_offset
    size = chunk.total_compressed_size
    content[offset : offset + size] = bytes(size)
    return bytes(content)


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(
        arrow_table(TABLE_SCHEMAS[table], rows), TABLE_SCHEMAS[table]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_file(folder: Path, table: str, content: list[dict] | bytes) -> None:
    """Add a part file containing the given rows or raw bytes to a table directory."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    if isinstance(content, bytes):
        path.write_bytes(content)
    else:
        pq.write_table(arrow_table(TABLE_SCHEMAS[table], content), path)


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each value, or tuple of values, of the given columns or SQL expressions."""
    return Counter(
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.selectExpr(*columns).collect()
    )


def collect_session_slots(df: DataFrame) -> set[str]:
    """Return the distinct sessions as slot strings, e.g. ``3S``."""
    return set(count_values(df, "concat(roundnumber, mode_code)"))


def list_data_files(path: str | Path) -> set[Path]:
    return {file for file in Path(path).rglob("part-*.parquet")}
