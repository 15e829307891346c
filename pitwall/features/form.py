"""Features per race entry. To prevent data leakage, none uses the entry's own result or a later one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import statistics
from pitwall.functions.cleaning import nan_to_null
from pitwall.functions.clock import day_of
from pitwall.operators.deliveries import keep_latest_delivery
from pitwall.operators.entries import race_entries
from pitwall.operators.history import compute_prior_totals, join_prior_totals
from pitwall.schemas import DELIVERY_KEY, RACE, RACE_ENTRY_KEY, SESSION

PRE_RACE_STATISTICS = (
    "total_sessions",
    "total_victories",
    "total_podiums",
    "total_points",
    "avg_finished_position",
    "avg_overtakes",
)


def compute_recent_form(results: DataFrame, num_races: int = 5) -> DataFrame:
    """Return each race entry with its driver's form over their previous ``num_races`` races in any series.

    A shared driver id can start in thousands of series at once. Only the last few entries per start
    time can fall within a lookback window, and Spark drops the rest before the shuffle, so a
    driver's window partition has at most ``num_races`` rows per start time.
    """
    entries = race_entries(
        results,
        "position",
        "gridposition",
        "points",
        "status",
        required=["driverid", "date"],
    )
    start_key = ["driverid", "date"]
    recency_window = Window.partitionBy(*start_key).orderBy(
        *(F.desc(name) for name in RACE_ENTRY_KEY)
    )
    pruned = entries.withColumn("recency", F.row_number().over(recency_window)).filter(
        F.col("recency") <= num_races
    )

    driver_window = Window.partitionBy("driverid").orderBy("date", F.desc("recency"))
    lookback_window = driver_window.rowsBetween(-num_races, -1)
    feature_exprs = {
        "prior_races": F.count("*").over(lookback_window),
        "form_points": F.sum("points").over(lookback_window),
        "form_position": F.avg("position").over(lookback_window),
        "form_gain": F.avg(F.col("gridposition") - F.col("position")).over(
            lookback_window
        ),
        "form_finishes": F.count_if(F.col("status") == "Finished").over(
            lookback_window
        ),
        "days_since_last": F.datediff(
            day_of("date"), F.lag(day_of("date")).over(driver_window)
        ),
    }
    # Keep the first row per start time: only its window frame is limited to strictly earlier races.
    form = (
        pruned.withColumns(
            {**feature_exprs, "previous_start": F.lag("date").over(driver_window)}
        )
        .filter("NOT previous_start <=> date")
        .select(*start_key, *feature_exprs)
    )
    return entries.join(form, start_key).select(
        *RACE_ENTRY_KEY, "driverid", *feature_exprs
    )


def compute_circuit_history(results: DataFrame) -> DataFrame:
    """Return each race entry with its driver's and team's prior starts, wins and mean finish at that location."""
    entries = race_entries(
        results, "teamid", "position", required=["driverid", "date", "location"]
    )
    entries = entries.withColumn("day", day_of("date"))
    joined, feature_columns = entries, []
    for entity in ("driver", "team"):
        agg_exprs = [
            F.count("*").alias(f"{entity}_starts"),
            F.count_if(F.col("position") == 1).alias(f"{entity}_wins"),
            F.sum("position").alias(f"{entity}_places"),
            F.count("position").alias(f"{entity}_placed"),
        ]
        join_keys = ["location", f"{entity}id"]
        joined = join_prior_totals(
            joined, compute_prior_totals(entries, join_keys, agg_exprs), join_keys
        )
        feature_columns += [
            F.coalesce(f"{entity}_starts", F.lit(0)).alias(f"{entity}_starts"),
            F.coalesce(f"{entity}_wins", F.lit(0)).alias(f"{entity}_wins"),
            F.try_divide(f"{entity}_places", f"{entity}_placed").alias(
                f"{entity}_avg_position"
            ),
        ]
    return joined.select(*RACE_ENTRY_KEY, "driverid", "location", *feature_columns)


def get_pre_race_statistics(
    landed: DataFrame,
    schedule: DataFrame,
    results: DataFrame,
    names: tuple[str, ...] = PRE_RACE_STATISTICS,
) -> DataFrame:
    """Return each newly landed race entry with its driver's stored statistics as of the day before the race.

    ``feature_date`` is the latest day included in those statistics.
    """
    stats = statistics.named(*names)
    race_days = schedule.filter("session_date IS NOT NULL").select(
        *SESSION, day_of("session_date").alias("day")
    )
    landed_entries = (
        landed.filter(F.col("mode_code") == RACE)
        .select(*DELIVERY_KEY, "drivernumber", "driverid")
        .distinct()
    )
    entries = keep_latest_delivery(landed_entries).join(race_days, SESSION)
    history = nan_to_null(results).withColumn("day", day_of("date"))
    prior_totals = compute_prior_totals(
        history,
        ["driverid"],
        statistics.tallies(stats),
        at=entries,
        last_day="feature_date",
    )
    return join_prior_totals(entries, prior_totals, ["driverid"]).select(
        *RACE_ENTRY_KEY,
        "driverid",
        "feature_date",
        *statistics.statistics_from_aggregates(stats),
    )
