"""Keys and column types of the feed's tables and of the bronze layer.

All timestamps are zone-free and on the UTC clock, so no day boundary moves with the session.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

SEASON_KEY = ["series_id", "season"]
WEEKEND_KEY = [*SEASON_KEY, "roundnumber"]
SESSION = [*WEEKEND_KEY, "mode_code"]
DELIVERY_KEY = [*SESSION, "delivery"]
RACE_ENTRY_KEY = [*WEEKEND_KEY, "drivernumber"]
SESSION_DRIVER_KEY = [*SESSION, "driverid"]
LAP_KEY = [*SESSION_DRIVER_KEY, "lapnumber"]
FILE_KEY = ["series_id", "folder", "file_name"]

# Streamed rows carry this column, a hash of the landed file that they came from.
SOURCE_ID = "source_id"
# Where damaged files are tolerated they also carry that file's URI. The column's metadata describes their table.
LANDED_FILE = "landed_file"

RACE = "R"
SPRINT = "S"


def struct(*parts: StructType, **columns: DataType) -> StructType:
    """The fields of ``parts`` followed by ``columns``."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, kind) for name, kind in columns.items()]
    )


SESSION_KEY_SCHEMA = struct(
    series_id=BIGINT, season=INT, roundnumber=INT, mode_code=STRING
)
ARRIVAL_SCHEMA = struct(delivery=INT, landed_at=TIMESTAMP)

RESULT_COLUMNS = struct(
    drivernumber=STRING,
    driverid=STRING,
    fullname=STRING,
    teamid=STRING,
    teamname=STRING,
    position=DOUBLE,
    gridposition=DOUBLE,
    points=DOUBLE,
    status=STRING,
    laps=INT,
    gap_ms=BIGINT,
)
RESULT_DETAILS = struct(
    mode=STRING,
    year=INT,
    date=TIMESTAMP,
    officialeventname=STRING,
    eventname=STRING,
    country=STRING,
    location=STRING,
)
LAP_COLUMNS = struct(
    driverid=STRING,
    teamid=STRING,
    lapnumber=INT,
    lap_start=TIMESTAMP,
    lap_time_ms=BIGINT,
    sector1_ms=BIGINT,
    sector2_ms=BIGINT,
    sector3_ms=BIGINT,
    elapsed_ms=BIGINT,
    pit_in_ms=BIGINT,
    pit_out_ms=BIGINT,
    stint=INT,
    compound=STRING,
    tyrelife=INT,
    speed_kph=DOUBLE,
    position=INT,
    trackstatus=STRING,
    deleted=BOOLEAN,
    deletedreason=STRING,
)
LAP_DETAILS = struct(
    event_date=TIMESTAMP, event_name=STRING, event_location=STRING, event_country=STRING
)

LANDED_RESULTS = struct(SESSION_KEY_SCHEMA, ARRIVAL_SCHEMA, RESULT_COLUMNS)
LANDED_LAPS = struct(SESSION_KEY_SCHEMA, ARRIVAL_SCHEMA, LAP_COLUMNS)
REVIEWED_LAPS = struct(SESSION_KEY_SCHEMA, LAP_COLUMNS, incident=STRING)
BRONZE_RESULTS = struct(
    SESSION_KEY_SCHEMA, struct(delivery=INT), RESULT_COLUMNS, RESULT_DETAILS
)
BRONZE_LAPS = struct(SESSION_KEY_SCHEMA, struct(delivery=INT), LAP_COLUMNS, LAP_DETAILS)

SCHEDULE = struct(
    SESSION_KEY_SCHEMA,
    session_name=STRING,
    session_date=TIMESTAMP,
    event_date=TIMESTAMP,
    official_event_name=STRING,
    event_name=STRING,
    country=STRING,
    location=STRING,
)
FETCH_LOG = struct(
    struct(fetch_id=BIGINT),
    SESSION_KEY_SCHEMA,
    struct(dataset=STRING),
    ARRIVAL_SCHEMA,
    error=STRING,
)
FILE_WRITES = struct(
    file_id=BIGINT,
    series_id=BIGINT,
    folder=STRING,
    file_name=STRING,
    modified_at=TIMESTAMP,
    content=BINARY,
)
REQUESTS = struct(
    request_id=BIGINT,
    series_id=BIGINT,
    requested_at=TIMESTAMP,
    years=ArrayType(INT),
    start_year=INT,
    stop_year=INT,
    modes=ArrayType(STRING),
)


class SchemaError(ValueError):
    """A table lacks a required column or holds it in another type."""


def require_columns(actual: StructType, required: StructType) -> None:
    """Raise ``SchemaError`` naming every required column that is absent or of the wrong type."""
    found = {field.name.lower(): field.dataType.simpleString() for field in actual}
    faults = [
        f"{field.name} should be {field.dataType.simpleString()} but is {found.get(field.name, 'absent')}"
        for field in required
        if found.get(field.name) != field.dataType.simpleString()
    ]
    if faults:
        raise SchemaError("; ".join(faults))
