"""Select the sessions to include in a collection run.

A season is traversed by round, then by mode; each (round, mode) pair is a *slot*. A session is
*available* if it is scheduled and has landed rows. The first unavailable race marks the current end
of the season; any other unavailable session is skipped. The traversal is set-based, not iterative:
one stop round is computed per series and season, and every slot is compared with it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.deliveries import get_latest_deliveries
from pitwall.schemas import RACE, SEASON_KEY, SESSION, SPRINT

# Default scope of a collection run.
DEFAULT_SEASONS = (2021, 2022, 2023, 2024, 2025)
DEFAULT_MODES = (RACE, SPRINT)
LAST_ROUND = 29


@dataclass(frozen=True)
class SessionSelection:
    """The seasons to collect and the modes to attempt, in order."""

    seasons: tuple[int, ...] = DEFAULT_SEASONS
    modes: tuple[str, ...] = DEFAULT_MODES
    stop_at_missing_race: bool = True

    @classmethod
    def of(
        cls,
        years: Iterable[int] | None = None,
        start: int | None = None,
        stop: int | None = None,
        modes: Iterable[str] | None = None,
        stop_at_missing_race: bool = True,
    ) -> SessionSelection:
        """Build a selection from ``years``, falling back to the inclusive range. At least one season is required."""
        seasons = tuple(dict.fromkeys(years or ()))
        if not seasons and start and stop:
            seasons = tuple(range(start, stop + 1))
        return cls(
            seasons, tuple(dict.fromkeys(modes or DEFAULT_MODES)), stop_at_missing_race
        )

    def __post_init__(self) -> None:
        if not self.seasons:
            raise ValueError(
                "Name the seasons to collect: a list, or a start and a stop that is not before it"
            )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected seasons and modes. The predicate is pushed down to the Parquet scan."""
        return df.filter(
            F.col("season").isin(*self.seasons) & F.col("mode_code").isin(*self.modes)
        )


def is_round_in_range() -> Column:
    """Check whether ``roundnumber`` is between 1 and ``LAST_ROUND``, inclusive."""
    return F.col("roundnumber").between(1, LAST_ROUND)


def race_rounds(is_available: Column) -> Column:
    """Return an aggregate expression that collects a season's rounds with an available race."""
    return F.collect_set(
        F.when(is_available & (F.col("mode_code") == RACE), F.col("roundnumber"))
    )


def stop_round(rounds_with_race: Column, modes: Column) -> Column:
    """Return the first round with a missing race, or null if there is none or ``modes`` excludes races."""
    missing_rounds = F.array_except(
        F.sequence(F.lit(1), F.lit(LAST_ROUND)), rounds_with_race
    )
    return F.when(F.array_contains(modes, RACE), F.array_min(missing_rounds))


def slot_number(round_number: Column, mode_code: Column, modes: Column) -> Column:
    """Return a session's one-based position in traversal order."""
    return (round_number - 1) * F.size(modes) + F.array_position(modes, mode_code)


def attempted_slot_count(stop: Column, modes: Column) -> Column:
    """Return the number of slots attempted, including the missing race that ends the traversal."""
    return F.coalesce(slot_number(stop, F.lit(RACE), modes), F.size(modes) * LAST_ROUND)


def is_attempted(
    round_number: Column, mode_code: Column, stop: Column, modes: Column
) -> Column:
    """Check whether the traversal attempts a session, assuming its round is in range."""
    within_cutoff = slot_number(round_number, mode_code, modes) <= attempted_slot_count(
        stop, modes
    )
    return F.array_contains(modes, mode_code) & within_cutoff


def expand_slots(seasons: DataFrame, modes: Column) -> DataFrame:
    """Explode each row into one row per ``roundnumber`` and ``mode_code``."""
    rounds = seasons.withColumn(
        "roundnumber", F.explode(F.sequence(F.lit(1), F.lit(LAST_ROUND)))
    )
    return rounds.withColumn("mode_code", F.explode(modes))


def collected_sessions(
    landed: DataFrame, details: DataFrame, selection: SessionSelection
) -> DataFrame:
    """Return the sessions to collect, each with its latest delivery and its ``details``."""
    latest_deliveries = get_latest_deliveries(
        selection.narrow(landed).filter(is_round_in_range())
    )
    available = latest_deliveries.join(details, SESSION)
    if not selection.stop_at_missing_race:
        return available
    return (
        _flag_attempted(available, F.lit(True), selection.modes)
        .filter("tried")
        .drop("tried")
    )


def build_season_slots(
    seasons: DataFrame,
    schedule: DataFrame,
    deliveries: DataFrame,
    modes: tuple[str, ...] = DEFAULT_MODES,
    stop_at_missing_race: bool = True,
) -> DataFrame:
    """Return every slot of the given series and seasons, with ``scheduled``, ``available`` and ``tried`` flags.

    ``deliveries`` has one row per landed session, with its ``delivery``; its columns are passed through.
    """
    slots = (
        expand_slots(seasons.select(*SEASON_KEY).distinct(), F.lit(list(modes)))
        .join(
            schedule.select(*SESSION, F.lit(True).alias("scheduled")), SESSION, "left"
        )
        .join(deliveries, SESSION, "left")
        .fillna({"scheduled": False})
        .withColumn("available", F.col("scheduled") & F.col("delivery").isNotNull())
    )
    if not stop_at_missing_race:
        return slots.withColumn("tried", F.lit(True))
    return _flag_attempted(slots, F.col("available"), modes)


def _flag_attempted(
    slots: DataFrame, is_available: Column, modes: tuple[str, ...]
) -> DataFrame:
    mode_order = F.lit(list(modes))
    stop = stop_round(
        race_rounds(is_available).over(Window.partitionBy(*SEASON_KEY)), mode_order
    )
    return slots.withColumn(
        "tried",
        is_attempted(F.col("roundnumber"), F.col("mode_code"), stop, mode_order),
    )
