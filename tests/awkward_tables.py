"""Synthetic edge-case input tables that satisfy key and not-null constraints but few others.

Values are drawn from small pools, so ties, gaps and collisions are common. Rows that share a table's
key are exact duplicates.
"""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa

from pitwall.schemas import SESSION
from tests.rows import parquet_bytes

# The last two ids sort differently by code point and by UTF-16 code unit.
DRIVERS = [
    "ann",
    "Ann",
    "ann ",
    "bob",
    "cy",
    "dee",
    "eve",
    "fay",
    "gus",
    "hal",
    "",
    " ",
    "ｚ",
    "\U0001f3c1",
]
TEAMS = ["red", "red", "Red", "blue", "blue", "ann", "", None]
NAMES = ["Zoë", "Zoë", " Zoë ", "ZOË", "Zoe", " Zoe", "", "  ", None]
POSITIONS = [
    1.0,
    1.0,
    2.0,
    2.0,
    3.0,
    4.0,
    5.0,
    6.0,
    9.0,
    11.0,
    2.5,
    0.0,
    -1.0,
    99.0,
    math.nan,
    None,
]
POINTS = [0.0, 0.0, -0.0, 0.1, 0.2, 0.5, 1.0, 1.0, 6.0, 10.0, -5.0, math.nan, None]
STATUSES = ["Finished"] * 3 + [
    "finished",
    "Finished ",
    "Lapped",
    "+1 Lap",
    "Engine",
    "ENGINE",
    "Spin",
    "",
    " ",
    None,
]
LOCATIONS = ["Ring", "Ring", "RING", "Ring ", "Cañon", "CAÑON", "", None]
COMPOUNDS = [
    "SOFT",
    "SOFT",
    "soft ",
    "MEDIUM",
    "HARD",
    "HARD",
    "nan",
    "UNKNOWN",
    "",
    None,
]
TRACK_STATUSES = ["1"] * 24 + ["12", "4", "45", "671", "", "1 ", None]
LAP_TIMES = [*range(89_000, 93_000, 250), 0, -5, 1_800_000, None]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    rounds = [0, 1, 2, 3, 4, 29, 30]
    keys = itertools.product(
        [1, 2, -7],
        [2000, 2018, 2019, 2020, 2021, 2022, 2025],
        rounds,
        ["R", "S", "Q", "r"],
    )
    sessions = [dict(zip(SESSION, key)) for key in keys]

    def sample_sessions(race_fraction: float, other_fraction: float) -> list[dict]:
        return [
            key
            for key in sessions
            if rng.random()
            < (race_fraction if key["mode_code"] == "R" else other_fraction)
        ]

    def duplicate_and_shuffle(rows: list[dict]) -> list[dict]:
        rows = [row for row in rows for _ in range(rng.choice([1] * 8 + [2, 3]))]
        return rng.sample(rows, len(rows))

    return {
        "session_schedule": [
            _random_schedule_row(rng, key) for key in sample_sessions(0.93, 0.6)
        ],
        "raw_results": duplicate_and_shuffle(
            [
                row
                for key in sample_sessions(0.9, 0.3)
                for row in _random_landed_results(rng, key)
            ]
        ),
        "driver_results": duplicate_and_shuffle(
            [
                row
                for key in sample_sessions(0.75, 0.2)
                for row in _random_stored_results(rng, key)
            ]
        ),
        "raw_laps": duplicate_and_shuffle(
            [
                row
                for key in sample_sessions(0.6, 0.04)
                for row in _random_laps(rng, key)
            ]
        ),
        "feed_deliveries": _with_row_numbers(
            "fetch_id",
            [
                row
                for key in sample_sessions(0.7, 0.2)
                for row in _random_fetches(rng, key)
            ],
        ),
        "staged_files": _with_row_numbers(
            "file_id", [_random_file_write(rng) for _ in range(90)]
        ),
        "collect_requests": _with_row_numbers(
            "request_id", [_random_request(rng) for _ in range(60)]
        ),
    }


def _with_row_numbers(column: str, rows: list[dict]) -> list[dict]:
    return [{column: row_number, **row} for row_number, row in enumerate(rows)]


def _random_start_time(rng: random.Random, key: dict) -> datetime | None:
    """Pick a start time or None, covering both sides of midnight, the next January and a New York DST gap."""
    base_date = datetime(key["season"], 3, 7) + timedelta(weeks=key["roundnumber"])
    timestamps = [base_date + timedelta(hours=hours) for hours in (0, 2.5, 2.5, 14, 14)]
    return rng.choice(
        [
            *timestamps,
            *timestamps,
            base_date - timedelta(microseconds=1),
            datetime(key["season"] + 1, 1, 1),
            None,
        ]
    )


def _random_arrival_time(rng: random.Random, key: dict) -> datetime:
    offset = timedelta(
        minutes=15 * rng.randrange(60), microseconds=rng.choice([0, 0, 0, 1])
    )
    return datetime(key["season"], 3, 14) + offset


def _random_schedule_row(rng: random.Random, key: dict) -> dict:
    names_by_mode = {"R": ["Race"], "S": ["Sprint", "Sprint", "Sprint Qualifying"]}
    session_names = names_by_mode.get(key["mode_code"], ["Qualifying", "race"])
    text_fields = {
        name: rng.choice(["One", "one", None])
        for name in ("official_event_name", "event_name", "country")
    }
    date_fields = {
        "session_date": _random_start_time(rng, key),
        "event_date": _random_start_time(rng, key),
    }
    return {
        **key,
        **text_fields,
        **date_fields,
        "session_name": rng.choice(session_names),
        "location": rng.choice(LOCATIONS),
    }


def _random_car(rng: random.Random, driver_number: str) -> dict:
    return {
        "drivernumber": driver_number,
        "driverid": rng.choice([*DRIVERS, None]),
        "fullname": rng.choice(NAMES),
        "teamid": rng.choice(TEAMS),
        "position": rng.choice(POSITIONS),
        "gridposition": rng.choice(POSITIONS),
        "points": rng.choice(POINTS),
        "status": rng.choice(STATUSES),
        "laps": rng.choice([0, 6, 7, 8, None]),
    }


def _random_cars(rng: random.Random) -> list[dict]:
    driver_numbers = rng.sample(
        ["1", "2", "10", "01", "7", "33", "A", ""], rng.randint(1, 8)
    )
    return [_random_car(rng, driver_number) for driver_number in driver_numbers]


def _random_landed_results(rng: random.Random, key: dict) -> list[dict]:
    cars, rows = _random_cars(rng), []
    for delivery in rng.sample(range(5), rng.randint(1, 4)):
        arrival_time = _random_arrival_time(rng, key)
        change_rate = rng.choice([0, 0, 0.3])
        for car in cars:
            if rng.random() >= change_rate:
                delivered_car = (
                    _random_car(rng, car["drivernumber"])
                    if rng.random() < change_rate
                    else car
                )
                landed_at = arrival_time + timedelta(rng.choice([0, 0, 1]))
                rows.append(
                    {
                        **key,
                        **delivered_car,
                        "delivery": delivery,
                        "landed_at": landed_at,
                    }
                )
    return rows


def _random_stored_results(rng: random.Random, key: dict) -> list[dict]:
    event = _random_schedule_row(rng, key)
    delivery = rng.randrange(5)
    year = event["session_date"] and event["session_date"].year
    return [
        {
            **key,
            **car,
            "delivery": rng.choice([delivery] * 9 + [0]),
            "mode": event["session_name"],
            "date": rng.choice([event["session_date"]] * 9 + [None]),
            "year": rng.choice([year] * 12 + [None, 1999, 2025, 9999]),
            "eventname": event["event_name"],
            "country": event["country"],
            "location": rng.choice([event["location"]] * 9 + [None]),
        }
        for car in _random_cars(rng)
    ]


def _random_laps(rng: random.Random, key: dict) -> list[dict]:
    rows = []
    for delivery in rng.sample(range(3), rng.randint(1, 2)):
        for driver, lap_number in itertools.product(
            rng.sample(DRIVERS[6:], rng.randint(1, 6)), range(9)
        ):
            if rng.random() < (0.9 if lap_number else 0.1):
                lap_time_ms = rng.choice(LAP_TIMES)
                start_offset = timedelta(
                    seconds=150 * lap_number + rng.choice([0, 0, -1])
                )
                lap_start = datetime(key["season"], 3, 14, 1, 55) + start_offset
                timing = {
                    "lap_start": rng.choice(
                        [lap_start] * 12 + [None, lap_start.replace(year=1969)]
                    ),
                    "lap_time_ms": lap_time_ms,
                    "sector1_ms": rng.choice([30_000] * 8 + [29_000, 0, None]),
                    "sector2_ms": 30_000,
                    "sector3_ms": lap_time_ms and lap_time_ms - 60_000,
                    "elapsed_ms": rng.choice(
                        [90_000 * lap_number + 500 * rng.randrange(4)] * 9
                        + [None, 90_000]
                    ),
                    "pit_in_ms": rng.choice([None] * 5 + [90_000 * lap_number]),
                    "pit_out_ms": rng.choice(
                        [None] * 6
                        + [90_000 * (lap_number - 1) + 7_001 * rng.randrange(5)]
                    ),
                    "stint": rng.choice([1 + lap_number // 4] * 4 + [None, 1]),
                    "compound": rng.choice(COMPOUNDS),
                    "tyrelife": rng.choice([lap_number] * 4 + [3, None]),
                    "speed_kph": rng.choice([300.0, math.nan, None]),
                    "position": rng.choice([1, 2, 3, 4, 1, 2, 3, 4, None]),
                    "trackstatus": rng.choice(TRACK_STATUSES),
                    "deleted": rng.choice([False] * 6 + [None, None, True]),
                    "deletedreason": rng.choice([None, 'limits,\n"turn 4"']),
                }
                car = {
                    "driverid": driver,
                    "teamid": rng.choice(TEAMS),
                    "lapnumber": lap_number,
                }
                rows.append(
                    {
                        **key,
                        "delivery": delivery,
                        "landed_at": _random_arrival_time(rng, key),
                        **car,
                        **timing,
                    }
                )
    return rows


def _random_fetches(rng: random.Random, key: dict) -> list[dict]:
    return [
        {
            **key,
            "dataset": rng.choice(["results", "results", "laps", "laps", "Laps"]),
            "delivery": rng.randrange(3),
            "landed_at": _random_arrival_time(rng, key),
            "error": rng.choice([None, None, "timeout", ""]),
        }
        for _ in range(rng.randint(1, 8))
    ]


def _random_file_write(rng: random.Random) -> dict:
    valid_names = [
        "2018_01_R.parquet",
        "2018_02_S.parquet",
        "0007_00_FP1.parquet",
        "2019_31_Q.parquet",
    ] * 3
    invalid_names = [
        "2018_01_r.parquet",
        "2018_1_R.parquet",
        "2018_01_R.parquet\n",
        ".hidden",
        "_log.gz",
        "a b%20:*[é].csv",
    ]
    num_rows = rng.randint(0, 3)
    whole_numbers = rng.choice(
        [
            pa.array([4, None, 2], pa.int16()),
            pa.array([1.0, math.nan, 3.0], pa.float32()),
        ]
    )[:num_rows]
    timestamps = pa.array(
        [1_615_689_000_123_456_789, -1, None][:num_rows], pa.timestamp("ns")
    )
    columns = {
        "DriverId": pa.array(
            ["ann", None, "ann"][:num_rows],
            rng.choice([pa.string(), pa.large_string()]),
        ),
        **dict.fromkeys(
            ["Position", "Laps", "LapNumber", "RoundNumber"], whole_numbers
        ),
        "LapTime": pa.array([90_000_999_999, -1_500_000, None][:num_rows], pa.int64()),
        "Date": rng.choice(
            [timestamps, timestamps.cast(pa.timestamp("us"), safe=False)]
        ),
        "event_date": timestamps,
        "TeamColor": pa.array(["f00", "", None][:num_rows], pa.string()),
        "Wet Track": pa.array([True, False, None][:num_rows], pa.bool_()),
    }
    convert_case = rng.choice([str, str.upper, str.lower])
    content = parquet_bytes(
        **{convert_case(name): columns[name] for name in rng.sample(list(columns), 8)}
    )
    return {
        "series_id": rng.choice([1, 2, -7]),
        "folder": rng.choice(["data"] * 4 + ["data/laps"] * 3 + ["Data", "data/", ""]),
        "file_name": rng.choice(valid_names + invalid_names),
        "modified_at": datetime(2021, 3, 14, 2, rng.randrange(3)),
        # Include deliberately corrupt files: truncated, first page zeroed, empty and non-Parquet.
        "content": rng.choice(
            [content] * 12
            + [content[:-9], content[:4] + bytes(40) + content[44:], b"", b"junk"]
        ),
    }


def _random_request(rng: random.Random) -> dict:
    return {
        "series_id": rng.choice([1, 2, -7, 404]),
        "requested_at": datetime(2025, 1, 1),
        "years": rng.choice(
            [None, [], [None], [2021], [2025, None, 2021, 2025], [0, 1990]]
        ),
        "start_year": rng.choice([None, 0, 2019, 2021, 2021]),
        "stop_year": rng.choice([None, 0, 2020, 2022, 2022]),
        "modes": rng.choice(
            [
                None,
                [],
                [None],
                ["S", "R"],
                ["S"],
                ["Q", None, "R", "Q", "S"],
                ["r", ""],
                ["R"],
            ]
        ),
    }
