"""Reports on tyre stints, pit stops and undercuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.cleaning import compound_or_null
from pitwall.functions.laps import clean_time, pitted
from pitwall.operators.deliveries import get_current_laps
from pitwall.operators.joins import look_up
from pitwall.operators.percentiles import exact_percentiles
from pitwall.schemas import LAP_KEY, SESSION, SESSION_DRIVER_KEY
from pitwall.sources.scratch import pinned


def forward_fill_stints(laps: DataFrame) -> DataFrame:
    """Forward-fill null ``stint`` values per session and driver, defaulting to 1."""
    driver_window = Window.partitionBy(*SESSION_DRIVER_KEY).orderBy("lapnumber")
    return laps.withColumn(
        "stint",
        F.coalesce(F.last("stint", ignorenulls=True).over(driver_window), F.lit(1)),
    )


def summarize_stints(landed_laps: DataFrame) -> DataFrame:
    """Summarize each driver's stints with lap range, lap counts, most frequent compound and mean clean lap time."""
    laps = get_current_laps(
        landed_laps, "stint", compound_or_null().alias("compound"), clean_time()
    )
    return (
        forward_fill_stints(laps)
        .groupBy(*SESSION_DRIVER_KEY, "stint")
        .agg(
            F.min("lapnumber").alias("first_lap"),
            F.max("lapnumber").alias("last_lap"),
            F.count("*").alias("laps"),
            F.mode("compound", deterministic=True).alias("compound"),
            F.count("clean_ms").alias("clean_laps"),
            F.avg("clean_ms").alias("avg_clean_ms"),
        )
    )


def stops(landed_laps: DataFrame) -> DataFrame:
    """Return every pit stop with its pit lane time and the team's exact median for the season."""
    driver_window = Window.partitionBy(*SESSION_DRIVER_KEY).orderBy("lapnumber")
    next_lap = F.lead(F.struct("lapnumber", "pit_out_ms", "compound")).over(
        driver_window
    )
    out_lap = F.when(
        F.col("following.lapnumber") - 1 == F.col("lapnumber"), F.col("following")
    )
    lane_ms = out_lap["pit_out_ms"] - F.col("pit_in_ms")
    pit_stops = (
        get_current_laps(landed_laps, "teamid", "pit_in_ms", "pit_out_ms", "compound")
        .withColumns(
            {
                "following": next_lap,
                "stop_number": F.count("pit_in_ms").over(driver_window).cast("int"),
            }
        )
        .filter("pit_in_ms IS NOT NULL")
        .select(
            *LAP_KEY,
            "teamid",
            "stop_number",
            F.when(lane_ms > 0, lane_ms).alias("lane_ms"),
            F.col("compound").alias("compound_before"),
            out_lap["compound"].alias("compound_after"),
        )
    )
    pit_stops = pinned(pit_stops, "pit-stops")
    team_season_keys = ["teamid", "season"]
    team_medians = exact_percentiles(
        pit_stops.filter("teamid IS NOT NULL"),
        team_season_keys,
        "lane_ms",
        {"team_median_ms": 0.5},
    )
    return look_up(pit_stops, team_medians, team_season_keys, "left").select(
        *pit_stops.columns, "team_median_ms"
    )


def find_undercuts(landed_laps: DataFrame, within_laps: int = 3) -> DataFrame:
    """Find stops made up to ``within_laps`` laps before the car directly ahead pits, and flag successes.

    An undercut succeeds if the driver is ahead on the lap after the rival's stop. Only pit stop rows are
    joined, each to the car one position ahead. Each row stores the driver's positions in a map keyed by lap.
    """
    position_entry = F.when(
        F.col("position").isNotNull(), F.struct("lapnumber", "position")
    )
    pit_stops = (
        get_current_laps(landed_laps, "position", pitted())
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(
            F.map_from_entries(F.collect_list(position_entry)).alias("places"),
            F.sort_array(
                F.collect_list(F.when(F.col("pitted"), F.col("lapnumber")))
            ).alias("stops"),
        )
        .select("*", F.posexplode("stops").alias("earlier_stops", "stop"))
    )
    attacker_stops = pit_stops.selectExpr(
        *SESSION_DRIVER_KEY,
        "stop AS stop_lap",
        "places[stop - 1] - 1 AS place_ahead",
        f"transform(sequence(stop + 1, stop + {within_laps}), lap -> places[lap + 1]) AS places_after",
    )
    rival_stops = (
        pit_stops.withColumn(
            "stop_lap",
            F.explode(F.sequence(F.col("stop") - within_laps, F.col("stop") - 1)),
        )
        .filter("earlier_stops = 0 OR get(stops, earlier_stops - 1) < stop_lap")
        .selectExpr(
            *SESSION,
            "stop_lap",
            "places[stop_lap - 1] AS place_ahead",
            "driverid AS rival",
            "stop AS rival_stop_lap",
            "places[stop + 1] AS rival_place_after",
        )
    )
    return attacker_stops.join(
        rival_stops, [*SESSION, "stop_lap", "place_ahead"]
    ).selectExpr(
        *SESSION_DRIVER_KEY,
        "stop_lap",
        "rival",
        "rival_stop_lap",
        "element_at(places_after, rival_stop_lap - stop_lap) < rival_place_after AS succeeded",
    )
