"""Query entry points that build each report from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.analytics import (
    careers,
    estimates,
    outcomes,
    pace,
    pits,
    race_flow,
    standings,
    teammates,
)
from pitwall.sources.inputs import Inputs


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver standings for every season, breaking ties on points by countback.

    Both races and sprints award points. Countback compares the number of wins, then the number of
    second places, and so on.
    """
    return standings.rank_drivers(Inputs(spark, data_dir).results())


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team standings for every season, with the change from the previous season.

    Teams are ranked by total points across their cars, then by race wins. They are keyed by id because
    team names change with sponsors.
    """
    return standings.rank_teams(Inputs(spark, data_dir).results())


def standings_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver standings after every round.

    Drivers appear from their first round of the season onward, and their totals are forward-filled
    across missed rounds.
    """
    return standings.compute_standings_by_round(Inputs(spark, data_dir).results())


def rescored_championships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all seasons with one points scale and flag those whose champion would change.

    Scales differ between eras, so the original totals are not comparable. By default, races award 25
    down to 1 for the top ten, and sprints award 8 down to 1.
    """
    return standings.rescore_seasons(Inputs(spark, data_dir).results())


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each championship's points and standings before and after feed corrections.

    This shows how reliable standings built from the first delivery of each session are.
    """
    return standings.compare_corrected_standings(
        Inputs(spark, data_dir).landed_results()
    )


def driver_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per driver, with a canonical name and career date range.

    Name spellings vary in the feed. The canonical name is the most frequent spelling after trimming
    and Unicode NFC normalization.
    """
    return careers.build_driver_directory(Inputs(spark, data_dir).results())


def driver_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's team tenures.

    A tenure is a sequence of consecutive races for one team within a series. Missed races do not end
    it, and returning to a former team starts a new one.
    """
    return careers.compute_team_tenures(Inputs(spark, data_dir).results())


def driver_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's longest streaks of wins, podiums, scoring races and finishes.

    Streaks are computed per series over the races the driver entered. Each row also includes the
    length of the ongoing streak.
    """
    return careers.compute_streaks(Inputs(spark, data_dir).results())


def all_time_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers for the main career statistics.

    Tied drivers share a rank, so a leaderboard can have more than ten rows.
    """
    return careers.build_leaderboards(Inputs(spark, data_dir).results())


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drivers in each debut cohort who race and score in later seasons.

    Returns one row per debut season and number of seasons since, even if no drivers are active.
    Drivers who return after a break are counted again.
    """
    return careers.compute_cohort_retention(Inputs(spark, data_dir).results())


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drivers head to head over the races in which they were teammates.

    Reports who finished ahead, started ahead and scored more. Teammates have the same car, which makes
    this the fairest direct comparison.
    """
    return teammates.compute_head_to_head(Inputs(spark, data_dir).results())


def teammate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph.

    For each driver, returns the smallest id in their component, the component size and their number
    of direct teammates.
    """
    return teammates.networks(Inputs(spark, data_dir).results())


def grid_to_finish_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of finishing positions for each grid position.

    Races and sprints are reported separately, and unclassified results count as a distinct outcome.
    """
    return outcomes.compute_grid_to_finish_distribution(
        Inputs(spark, data_dir).results()
    )


def team_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retirement rate and most frequent cause by team and season.

    Includes team, season and overall totals, identified by ``level``. A lapped car counts as having
    finished.
    """
    return outcomes.compute_reliability(Inputs(spark, data_dir).results())


def driver_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's median pace and consistency in every session.

    Only clean laps are used: timed, not deleted, not the first lap, run under a clear track status and
    without a pit visit.
    """
    return pace.compute_race_pace(Inputs(spark, data_dir).landed_laps())


def fastest_and_ideal_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's fastest lap, its rank and its gap to their ideal lap.

    The ideal lap is the sum of the driver's best time in each of the three sectors for the session.
    Deleted laps are excluded from both.
    """
    return pace.compute_best_laps(Inputs(spark, data_dir).landed_laps())


def team_pace_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of each team's lap times relative to the field.

    Each clean lap time is divided by its session median so that venues can be pooled. Reports the
    10th, 50th and 90th percentiles per team and season.
    """
    return pace.compute_team_percentiles(Inputs(spark, data_dir).landed_laps())


def circuit_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each venue's race lap record.

    There is one row per valid race lap that beat all earlier ones at its venue, across all series.
    Laps that only tie the record are excluded.
    """
    inputs = Inputs(spark, data_dir)
    return pace.compute_record_progression(inputs.landed_laps(), inputs.schedule())


def tyre_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's tyre stints, with compound, length and pace.

    Missing stint numbers are forward-filled, and each stint uses its most frequently reported
    compound.
    """
    return pits.summarize_stints(Inputs(spark, data_dir).landed_laps())


def pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pit stop with its pit lane time and the team's median.

    Pit lane time is measured from pit entry to pit exit on the next lap. The median is exact and
    computed per team and season.
    """
    return pits.stops(Inputs(spark, data_dir).landed_laps())


def undercut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undercut attempts and whether each succeeded.

    An attempt is a stop one to three laps before that of the car directly ahead. It succeeds if the
    driver is ahead on the lap after the rival's stop.
    """
    return pits.find_undercuts(Inputs(spark, data_dir).landed_laps())


def lap_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps to the leader and to the car ahead at the end of every lap.

    Cars are ordered by elapsed time rather than reported position. Also includes a running count of
    laps led by each driver.
    """
    return race_flow.compute_gaps(Inputs(spark, data_dir).landed_laps())


def on_track_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the on-track overtakes each driver made and conceded in every session.

    Career statistics only track net positions gained. This report counts every position swap between
    consecutive laps, reporting those made in the pits or under flags separately.
    """
    return race_flow.count_overtakes(Inputs(spark, data_dir).landed_laps())


def neutralised_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return safety car and red flag periods with their pit stop counts.

    There is one row per sequence of consecutive neutralised laps, labelled with its most severe status.
    """
    return race_flow.find_neutralisations(Inputs(spark, data_dir).landed_laps())


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct driver and team counts by season and country.

    Includes subtotals, identified by ``level``. The estimates have a standard error of about 0.6%; the
    row counts are exact.
    """
    return estimates.estimate_distinct_entrants(Inputs(spark, data_dir).results())


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lap time quantiles for each venue and tyre compound.

    Each estimate is an observed valid lap time with a rank error of at most 0.1%.
    """
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_lap_time_quantiles(
        inputs.landed_laps(), inputs.schedule()
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deciles of the main career statistics.

    Use these to compare a driver with the overall distribution. Each boundary is an observed value
    with a rank error of at most 0.1%.
    """
    return estimates.estimate_career_deciles(Inputs(spark, data_dir).results())
