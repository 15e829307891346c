"""Apply the ``season_walk`` rules to a table of collection requests, each with its own seasons and modes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.file_names import RESULTS_FOLDER, session_file_name
from pitwall.operators import season_walk as walk
from pitwall.operators.deliveries import get_latest_deliveries
from pitwall.operators.joins import look_up
from pitwall.operators.parallelism import repartition_by_keys
from pitwall.schemas import SEASON_KEY, SESSION


def _clean_array(column: str) -> Column:
    """Remove nulls and duplicates from an array column, returning null if the result is empty."""
    values = F.array_distinct(F.array_compact(column))
    return F.when(F.size(values) > 0, values)


def _resolve_seasons() -> Column:
    """Return the listed seasons, falling back to the inclusive range and then to null. A bound of 0 means unset."""
    start = F.col("start_year")
    stop = F.col("stop_year")
    season_range = F.when(
        (start != 0) & (stop != 0) & (start <= stop), F.sequence(start, stop)
    )
    return F.coalesce(_clean_array("years"), season_range)


def find_requests_without_seasons(requests: DataFrame) -> DataFrame:
    """Return the requests that are invalid because they specify no season."""
    return requests.filter(_resolve_seasons().isNull())


def explode_requested_seasons(requests: DataFrame) -> DataFrame:
    """Return one row per request and season, with the ``modes`` to attempt."""
    modes = F.coalesce(_clean_array("modes"), F.lit(list(walk.DEFAULT_MODES)))
    resolved = requests.select(
        "request_id",
        "series_id",
        modes.alias("modes"),
        _resolve_seasons().alias("seasons"),
    )
    return resolved.select(
        "request_id", "series_id", F.explode("seasons").alias("season"), "modes"
    )


def build_session_grid(requests: DataFrame) -> DataFrame:
    """Return every slot of each request, numbered in traversal order, with its file name and staging path."""
    modes = F.col("modes")
    slots = walk.expand_slots(
        explode_requested_seasons(repartition_by_keys(requests, "request_id")), modes
    ).select(
        "request_id",
        *SESSION,
        walk.slot_number(F.col("roundnumber"), F.col("mode_code"), modes)
        .cast("int")
        .alias("slot"),
        session_file_name().alias("file_name"),
    )
    return slots.withColumn(
        "staging_path", F.concat_ws("/", F.lit(RESULTS_FOLDER), "file_name")
    )


def season_cutoffs(
    requests: DataFrame, landed: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return the attempted slot count, collected session count and stop round per request and season.

    Each season is pre-aggregated to one row, so a request costs one lookup regardless of how often
    its series is requested.
    """
    seasons = (
        _available_sessions(landed, schedule.select(*SESSION))
        .groupBy(*SEASON_KEY)
        .agg(
            walk.race_rounds(F.lit(True)).alias("race_rounds"),
            F.collect_list(F.struct("roundnumber", "mode_code")).alias("sessions"),
        )
    )
    modes, stop = F.col("modes"), F.col("stop_round")
    collected = F.filter(
        "sessions",
        lambda slot: walk.is_attempted(
            slot["roundnumber"], slot["mode_code"], stop, modes
        ),
    )
    return (
        look_up(explode_requested_seasons(requests), seasons, SEASON_KEY, "left")
        .withColumn(
            "stop_round", walk.stop_round(F.coalesce("race_rounds", F.array()), modes)
        )
        .select(
            "request_id",
            *SEASON_KEY,
            walk.attempted_slot_count(stop, modes).alias("slots_attempted"),
            F.coalesce(F.array_size(collected), F.lit(0))
            .cast("bigint")
            .alias("sessions_kept"),
            "stop_round",
        )
    )


def wanted_sessions(
    requests: DataFrame, landed: DataFrame, details: DataFrame
) -> DataFrame:
    """Return each session collected by any request, with its latest delivery and its ``requests`` count.

    Identical requests are aggregated before the join with the sessions.
    """
    request_counts = (
        explode_requested_seasons(requests)
        .groupBy(*SEASON_KEY, "modes")
        .agg(F.count("*").alias("requests"))
    )
    available = _available_sessions(landed, details.select(*SESSION)).withColumn(
        "race_rounds",
        walk.race_rounds(F.lit(True)).over(Window.partitionBy(*SEASON_KEY)),
    )
    modes = F.col("modes")
    stop = walk.stop_round(F.col("race_rounds"), modes)
    return (
        available.join(request_counts, SEASON_KEY)
        .filter(
            walk.is_attempted(F.col("roundnumber"), F.col("mode_code"), stop, modes)
        )
        .groupBy(*SESSION)
        .agg(F.max("delivery").alias("delivery"), F.sum("requests").alias("requests"))
        .join(details, SESSION)
    )


def _available_sessions(landed: DataFrame, scheduled: DataFrame) -> DataFrame:
    return get_latest_deliveries(landed.filter(walk.is_round_in_range())).join(
        scheduled, SESSION, "left_semi"
    )
