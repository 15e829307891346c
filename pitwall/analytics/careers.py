"""Driver directory and career reports."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.features.careers import compute_selected_statistics
from pitwall.functions.aggregates import most_frequent
from pitwall.functions.cleaning import nan_to_null
from pitwall.operators.entries import entries, race_entries
from pitwall.operators.parallelism import task_count_for
from pitwall.schemas import RACE, STRING, WEEKEND_KEY
from pitwall.sources.scratch import pinned

LEADERBOARD_STATISTICS = (
    "total_races",
    "total_victories",
    "total_podiums",
    "total_sessions_started_first",
    "sessions_with_overtake",
    "total_points",
)
STREAK_CONDITIONS = {
    "win": "position = 1",
    "podium": "position <= 3",
    "points": "points >= 1",
    "finish": "status = 'Finished'",
}

_SERIES_DRIVER_KEYS = ["series_id", "driverid"]


@F.pandas_udf(STRING)
def _normalize_nfc(names: pd.Series) -> pd.Series:
    """Normalize names to Unicode NFC. Spark has no built-in function for this."""
    return names.str.normalize("NFC")


def build_driver_directory(results: DataFrame) -> DataFrame:
    """Return one record per driver, using their most frequent name in the feed.

    Raw names are pre-aggregated so the UDF processes a few spellings per driver instead of every row.
    """
    spelling_counts = (
        entries(results, "fullname", "teamid", "date", required=["driverid"])
        .groupBy("driverid", "series_id", "teamid", "fullname")
        .agg(
            F.count("*").alias("entries"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    spelling_counts = pinned(spelling_counts, "spellings")
    career_stats = spelling_counts.groupBy("driverid").agg(
        F.sum("entries").alias("entries"),
        F.count_distinct("series_id").alias("series_count"),
        F.count_distinct("teamid").alias("team_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    has_name = F.col("name") != ""
    canonical_names = (
        spelling_counts.groupBy(
            "driverid", F.trim(_normalize_nfc("fullname")).alias("name")
        )
        .agg(F.sum("entries").alias("uses"))
        .groupBy("driverid")
        .agg(
            most_frequent(F.when(has_name, F.col("name")), "uses").alias("fullname"),
            F.count_if(has_name).alias("name_variants"),
        )
    )
    return canonical_names.join(career_stats, "driverid")


def select_first_car_per_driver(results: DataFrame, *columns: str) -> DataFrame:
    """Return one row per race and driver, keeping the lowest car number among entries with a team."""
    cars = race_entries(results, *columns, required=["driverid", "teamid"])
    # Partition by race so teammates stay colocated for downstream comparisons.
    race_window = Window.partitionBy(*WEEKEND_KEY).orderBy("driverid", "drivernumber")
    return (
        cars.withColumn("before", F.lag("driverid").over(race_window))
        .where("NOT before <=> driverid")
        .drop("before")
    )


def _race_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the season and round of a group's first and last races."""
    race = F.struct("season", "roundnumber")
    return [
        F.min(race)["season"].alias("from_season"),
        F.min(race)["roundnumber"].alias("from_round"),
        F.max(race)["season"].alias("to_season"),
        F.max(race)["roundnumber"].alias("to_round"),
    ]


def compute_team_tenures(results: DataFrame) -> DataFrame:
    """Group a driver's consecutive races for one team into tenures, per series. Missed races do not end a tenure."""
    career_window = Window.partitionBy(*_SERIES_DRIVER_KEYS).orderBy(
        "season", "roundnumber"
    )
    return (
        select_first_car_per_driver(results)
        .withColumn(
            "moved", ~F.col("teamid").eqNullSafe(F.lag("teamid").over(career_window))
        )
        .withColumn("last_race", F.lead("teamid").over(career_window).isNull())
        .withColumn("spell", F.count_if("moved").over(career_window).cast("int"))
        .groupBy(*_SERIES_DRIVER_KEYS, "spell", "teamid")
        .agg(
            *_race_range_aggregates(),
            F.count("*").alias("races"),
            F.bool_or("last_race").alias("is_latest"),
        )
    )


def compute_streaks(results: DataFrame) -> DataFrame:
    """Compute the longest and ongoing streak per driver and series for each of ``STREAK_CONDITIONS``."""
    career_window = Window.partitionBy(*_SERIES_DRIVER_KEYS).orderBy(
        F.desc("season"), F.desc("roundnumber")
    )
    races = (
        race_entries(results, "position", "points", "status", required=["driverid"])
        .repartition(task_count_for(results), *_SERIES_DRIVER_KEYS)
        .withColumn("races_ago", F.dense_rank().over(career_window))
        .groupBy(*_SERIES_DRIVER_KEYS, "races_ago", "season", "roundnumber")
        .agg(
            F.array(
                *(
                    F.when(F.bool_or(F.expr(condition)), kind)
                    for kind, condition in STREAK_CONDITIONS.items()
                )
            ).alias("kinds")
        )
    )
    # Gaps and islands: all races in a streak have the same number of later races that fail the condition.
    streak_window = Window.partitionBy(*_SERIES_DRIVER_KEYS, "kind").orderBy(
        "races_ago"
    )
    streaks = (
        races.withColumn("kind", F.explode(F.array_compact("kinds")))
        .withColumn(
            "misses_since", F.col("races_ago") - F.row_number().over(streak_window)
        )
        .groupBy(*_SERIES_DRIVER_KEYS, "kind", "misses_since")
        .agg(F.count("*").alias("longest"), *_race_range_aggregates())
    )
    longest_streak = F.max(
        F.struct(
            "longest",
            "misses_since",
            "from_season",
            "from_round",
            "to_season",
            "to_round",
        )
    )
    ongoing_length = F.max(
        F.when(F.col("misses_since") == 0, F.col("longest")).otherwise(0)
    )
    return (
        streaks.groupBy(*_SERIES_DRIVER_KEYS, "kind")
        .agg(
            longest_streak.dropFields("misses_since").alias("best"),
            ongoing_length.alias("ongoing"),
        )
        .select(*_SERIES_DRIVER_KEYS, "kind", "best.*", "ongoing")
    )


def build_leaderboards(results: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` drivers, including ties, for each of ``LEADERBOARD_STATISTICS``.

    Spark applies the rank limit within each task before the shuffle, so no task receives all drivers.
    """
    career_stats = compute_selected_statistics(
        results.where("driverid IS NOT NULL"), LEADERBOARD_STATISTICS, "driverid"
    )
    return (
        career_stats.unpivot(
            "driverid", list(LEADERBOARD_STATISTICS), "metric", "value"
        )
        .select("metric", "driverid", F.round("value", 3).alias("value"))
        .where("value > 0")
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy("metric").orderBy(F.desc("value"))),
        )
        .where(F.col("place") <= top_n)
    )


def compute_cohort_retention(results: DataFrame) -> DataFrame:
    """Count the active and scoring drivers of each debut cohort in every season from its debut onward."""
    races = nan_to_null(results).where(
        (F.col("mode_code") == RACE) & F.col("driverid").isNotNull()
    )
    cohort_activity = (
        races.groupBy("driverid", "season")
        .agg(F.bool_or(F.col("points") >= 1).alias("scored"))
        .withColumn(
            "debut_season", F.min("season").over(Window.partitionBy("driverid"))
        )
        .groupBy(
            "debut_season",
            (F.col("season") - F.col("debut_season")).alias("seasons_since"),
        )
        .agg(
            F.struct(
                F.count("*").alias("active"), F.count_if("scored").alias("scoring")
            ).alias("drivers")
        )
    )
    driver_counts = F.col("timeline")[F.col("seasons_since")]
    return (
        cohort_activity.groupBy("debut_season")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("seasons_since", "drivers"))
            ).alias("timeline")
        )
        .withColumn("last_season", races.agg(F.max("season")).scalar())
        .withColumn(
            "seasons_since",
            F.explode(
                F.sequence(F.lit(0), F.col("last_season") - F.col("debut_season"))
            ),
        )
        .select(
            "debut_season",
            "seasons_since",
            F.col("timeline")[0]["active"].alias("cohort_size"),
            F.coalesce(driver_counts["active"], F.lit(0)).alias("active_drivers"),
            F.coalesce(driver_counts["scoring"], F.lit(0)).alias("scoring_drivers"),
        )
        .withColumn("retention", F.col("active_drivers") / F.col("cohort_size"))
    )
