"""Teammate comparisons: head-to-head records and teammate networks.

Drivers are only paired within one team's lineup for one session (two or three cars). A skewed team
with a third of all rows therefore produces many small groups rather than large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.careers import select_first_car_per_driver
from pitwall.operators.components import connected_components
from pitwall.operators.joins import look_up
from pitwall.schemas import SESSION, WEEKEND_KEY
from pitwall.sources.scratch import Scratch


def build_teammate_pairs(entries: DataFrame, *columns: str) -> DataFrame:
    """Return each pair of a team's cars in a race as ``teamid`` and structs ``a`` <= ``b`` of ``columns``."""
    return (
        entries.groupBy(*WEEKEND_KEY, "teamid")
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("lineup"))
        .select("teamid", "lineup", F.posexplode("lineup").alias("seat", "b"))
        .select(
            "teamid", F.explode(F.slice("lineup", 1, F.col("seat"))).alias("a"), "b"
        )
    )


def compute_head_to_head(results: DataFrame) -> DataFrame:
    """Compare finishing positions, grid positions and points for each pair of drivers in a team."""

    def count_ahead(side: str, other_side: str, column: str) -> Column:
        return F.count_if(
            (F.col(f"{side}.{column}") >= 1)
            & (F.col(f"{side}.{column}") < F.col(f"{other_side}.{column}"))
        )

    metric_columns = ["position", "gridposition", "points"]
    return (
        build_teammate_pairs(
            select_first_car_per_driver(results, *metric_columns),
            "driverid",
            *metric_columns,
        )
        .groupBy(
            "teamid",
            F.col("a.driverid").alias("driver_a"),
            F.col("b.driverid").alias("driver_b"),
        )
        .agg(
            F.count("*").alias("races"),
            count_ahead("a", "b", "position").alias("a_ahead"),
            count_ahead("b", "a", "position").alias("b_ahead"),
            count_ahead("a", "b", "gridposition").alias("a_started_ahead"),
            count_ahead("b", "a", "gridposition").alias("b_started_ahead"),
            *(
                F.coalesce(F.sum(f"{side}.points"), F.lit(0.0)).alias(f"{side}_points")
                for side in "ab"
            ),
        )
    )


def networks(results: DataFrame) -> DataFrame:
    """Return each driver's network (connected component of the teammate graph), its size and their teammate count."""
    scratch = Scratch(results.sparkSession, "networks")
    # Group drivers with a null team by their own id, so they are not treated as teammates.
    fallback_key = F.when(F.col("teamid").isNull(), F.col("driverid"))
    lineups = scratch.pin(
        results.filter("driverid IS NOT NULL")
        .groupBy(*SESSION, "teamid", fallback_key)
        .agg(F.sort_array(F.collect_set("driverid")).alias("lineup"))
        .select("lineup")
        .distinct()
    )
    lineup_members = lineups.select("lineup", F.explode("lineup").alias("driverid"))
    # An edge from each member to the first gives the same components as edges between all pairs.
    edges = lineup_members.select(
        F.col("driverid").alias("a"), F.col("lineup")[0].alias("b")
    )
    components = connected_components(edges, scratch).toDF("driverid", "network")
    component_sizes = components.groupBy("network").agg(
        F.count("*").alias("network_size")
    )
    teammate_counts = (
        lineup_members.select("driverid", F.explode("lineup").alias("mate"))
        .groupBy("driverid")
        .agg((F.count_distinct("mate") - 1).alias("teammates"))
    )
    return look_up(components, component_sizes, "network").join(
        teammate_counts, "driverid"
    )
