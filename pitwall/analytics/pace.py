"""Driver and team pace reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.laps import SECTORS, clean_time, is_valid, valid_time
from pitwall.operators.deliveries import get_current_laps, keep_latest_delivery
from pitwall.operators.event_details import venues
from pitwall.operators.percentiles import exact_percentiles
from pitwall.schemas import DELIVERY_KEY, RACE, SESSION, SESSION_DRIVER_KEY, WEEKEND_KEY
from pitwall.sources.scratch import pinned

_RECORD_SORT_COLUMNS = [
    "lap_start",
    "lap_time_ms",
    *WEEKEND_KEY,
    "driverid",
    "lapnumber",
]
_VENUE_SALT_BUCKETS = 1024


def compute_race_pace(landed_laps: DataFrame) -> DataFrame:
    """Compute each driver's clean lap median, standard deviation and pace relative to the session's fastest driver."""
    driver_stats = (
        get_current_laps(landed_laps, clean_time())
        .filter("clean_ms IS NOT NULL")
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(
            F.count("*").alias("clean_laps"),
            F.median("clean_ms").alias("median_ms"),
            F.stddev_samp("clean_ms").alias("stddev_ms"),
        )
    )
    session_window = Window.partitionBy(*SESSION).orderBy("median_ms")
    return driver_stats.withColumns(
        {
            "pace_ratio": F.col("median_ms") / F.min("median_ms").over(session_window),
            "pace_rank": F.rank().over(session_window),
        }
    )


def compute_best_laps(landed_laps: DataFrame) -> DataFrame:
    """Compute each driver's fastest valid lap and ideal lap (the sum of their best time in each sector).

    Duplicates do not affect a minimum, so laps are aggregated before the shuffle.
    """
    best_sectors = [
        F.min(F.when(is_valid() & (F.col(name) > 0), F.col(name))) for name in SECTORS
    ]
    driver_stats = keep_latest_delivery(
        landed_laps.groupBy(*DELIVERY_KEY, "driverid").agg(
            F.min(F.when(is_valid(), F.struct("lap_time_ms", "lapnumber"))).alias(
                "best"
            ),
            (best_sectors[0] + best_sectors[1] + best_sectors[2]).alias("ideal_ms"),
        )
    )
    best_ms = F.col("best.lap_time_ms")
    session_window = Window.partitionBy(*SESSION).orderBy(best_ms)
    return driver_stats.filter("best IS NOT NULL").select(
        *SESSION_DRIVER_KEY,
        best_ms.alias("best_ms"),
        F.col("best.lapnumber").alias("best_lap"),
        "ideal_ms",
        (best_ms - F.col("ideal_ms")).alias("lost_ms"),
        (best_ms - F.min(best_ms).over(session_window)).alias("gap_ms"),
        F.rank().over(session_window).alias("lap_rank"),
    )


def compute_team_percentiles(landed_laps: DataFrame) -> DataFrame:
    """Compute exact percentiles per team and season of clean lap times normalized by the session median."""
    team_season_keys = ["teamid", "season"]
    ratios = (
        get_current_laps(landed_laps, "teamid", clean_time())
        .filter("clean_ms IS NOT NULL")
        .withColumn(
            "ratio",
            F.col("clean_ms") / F.median("clean_ms").over(Window.partitionBy(*SESSION)),
        )
        .filter("teamid IS NOT NULL")
    )
    ratios = pinned(ratios.select(*SESSION, "teamid", "ratio"), "lap-ratios")
    counts = (
        ratios.groupBy("teamid", *SESSION)
        .count()
        .groupBy(*team_season_keys)
        .agg(F.sum("count").alias("clean_laps"), F.count("*").alias("sessions"))
    )
    return counts.join(
        exact_percentiles(
            ratios, team_season_keys, "ratio", {"p10": 0.1, "p50": 0.5, "p90": 0.9}
        ),
        team_season_keys,
    )


def compute_record_progression(
    landed_laps: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return every race lap that was faster than all earlier ones at its venue, across all series.

    A venue record is also a record in any subset of the venue's laps that contains it. Candidates are
    therefore filtered per session, then per venue and salt bucket, so few rows reach the final
    per-venue partition.
    """
    lap_time_ms = valid_time().alias("lap_time_ms")
    laps = get_current_laps(
        landed_laps.filter(F.col("mode_code") == RACE), "lap_start", lap_time_ms
    ).dropna()
    candidates = (
        _filter_record_laps(laps, *SESSION)
        .join(venues(schedule).dropna(), SESSION)
        .withColumn("salt", F.pmod(F.hash(*SESSION), F.lit(_VENUE_SALT_BUCKETS)))
    )
    venue_window = Window.partitionBy("venue").orderBy(*_RECORD_SORT_COLUMNS)
    return _filter_record_laps(
        _filter_record_laps(candidates, "venue", "salt"), "venue"
    ).select(
        "venue",
        F.row_number().over(venue_window).alias("record_number"),
        *WEEKEND_KEY,
        "driverid",
        "lapnumber",
        "lap_start",
        "lap_time_ms",
        (F.lag("lap_time_ms").over(venue_window) - F.col("lap_time_ms")).alias(
            "gain_ms"
        ),
    )


def _filter_record_laps(laps: DataFrame, *partition_keys: str) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*_RECORD_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_record = laps.withColumn(
        "standing", F.min("lap_time_ms").over(preceding_window)
    )
    return with_previous_record.filter(
        "standing IS NULL OR lap_time_ms < standing"
    ).drop("standing")
