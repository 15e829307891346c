"""Validate ratings, graph metrics and approximations against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pandas as pd
import pytest

from pitwall.catalog import QUERIES
from pitwall.schemas import SEASON_KEY, SESSION, WEEKEND_KEY
from tests.brute_force import (
    read_results,
    components_of,
    newest_laps,
    read_race_results,
)


def index_by_key(rows, key_length: int) -> dict:
    """Collect rows into a dict keyed by their first ``key_length`` columns, which must form a unique key."""
    rows = rows.collect()
    by_key = {
        (row[:key_length] if key_length > 1 else row[0]): row[key_length:]
        for row in rows
    }
    assert len(by_key) == len(rows) > 0
    return by_key


def assert_close(actual: dict, expected: dict, rtol: float) -> None:
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), rtol=rtol
    )


def races(data_dir: str):
    """Yield each race key in order, along with each driver's best classified position."""
    for race, results in (
        read_race_results(data_dir).query("position >= 1").groupby(WEEKEND_KEY)
    ):
        yield race, results.groupby("driverid").position.min().to_dict()


def test_elo_ratings(spark, data_dir):
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for race, positions in races(data_dir):
        prior_ratings = {driver: ratings[race[0], driver] for driver in positions}
        for driver, rival in permutations(positions, 2):
            score = (
                0.5
                if positions[driver] == positions[rival]
                else float(positions[driver] < positions[rival])
            )
            expected_score = 1 / (
                1 + 10 ** ((prior_ratings[rival] - prior_ratings[driver]) / 400)
            )
            ratings[race[0], driver] += (
                32 / (len(positions) - 1) * (score - expected_score)
            )
            expected[(*race, driver)] = (
                prior_ratings[driver],
                ratings[race[0], driver],
            )
    assert_close(
        index_by_key(QUERIES["driver_elo_ratings"](spark, data_dir), 4),
        expected,
        rtol=1e-10,
    )


def test_duel_strengths_match_expected_wins_to_observed_wins(spark, data_dir):
    """Expected wins equal observed wins at the unique maximum-likelihood estimate."""
    fitted = index_by_key(QUERIES["driver_duel_strengths"](spark, data_dir), 3)
    duels = Counter()
    wins = Counter()
    expected_wins = Counter()
    for race, positions in races(data_dir):
        for a, b in permutations(positions, 2):
            if positions[a] != positions[b]:
                driver = (*race[: len(SEASON_KEY)], a)
                rival = (*race[: len(SEASON_KEY)], b)
                duels[driver] += 1
                wins[driver] += positions[a] < positions[b]
                expected_wins[driver] += fitted[driver][2] / (
                    fitted[driver][2] + fitted[rival][2]
                )
    actual = {
        key: (n, won, expected_wins[key] + 2 * s / (s + 1))
        for key, (n, won, s) in fitted.items()
    }
    assert_close(
        actual,
        {key: (duels[key], wins[key], wins[key] + 1) for key in duels},
        rtol=1e-7,
    )


def test_dominance_matches_exact_pagerank(spark, data_dir):
    head_to_head = Counter()
    results = read_race_results(data_dir, "teamid").query("position >= 1")
    pairs = results.merge(results, on=[*WEEKEND_KEY, "teamid"]).query(
        "position_x < position_y and driverid_x != driverid_y"
    )
    head_to_head.update(zip(pairs.driverid_x, pairs.driverid_y))
    drivers = sorted({driver for pair in head_to_head for driver in pair})
    wins = np.array(
        [[head_to_head[winner, loser] for loser in drivers] for winner in drivers]
    )
    losses = wins.sum(axis=0)
    transition_matrix = np.where(
        losses > 0, wins / np.maximum(losses, 1), 1 / len(drivers)
    )
    scores = np.linalg.solve(
        np.eye(len(drivers)) - 0.85 * transition_matrix, np.full(len(drivers), 0.15)
    )
    expected = dict(zip(drivers, zip(wins.sum(axis=1), losses, scores)))
    assert_close(
        index_by_key(QUERIES["driver_dominance_rank"](spark, data_dir), 1),
        expected,
        rtol=5e-4,
    )


def test_driver_and_car_effects_match_ridge_regression(spark, data_dir):
    results = read_race_results(data_dir, "teamid").query("position >= 1")
    driver_idx, names = pd.factorize(results.driverid)
    car_idx = len(names) + results.groupby([*SEASON_KEY, "teamid"]).ngroup().to_numpy()
    mean = results.position.mean()
    normal_matrix = 10 * np.eye(car_idx.max() + 1)
    rhs = np.zeros(car_idx.max() + 1)
    for row_idx, col_idx in product([driver_idx, car_idx], repeat=2):
        np.add.at(normal_matrix, (row_idx, col_idx), 1)
    for row_idx in (driver_idx, car_idx):
        np.add.at(rhs, row_idx, results.position.to_numpy() - mean)
    effects = np.linalg.solve(normal_matrix, rhs)
    expected = {
        name: (
            (driver_idx == index).sum(),
            mean + effects[index],
            mean + effects[car_idx[driver_idx == index]].mean(),
        )
        for index, name in enumerate(names)
    }
    assert_close(
        index_by_key(QUERIES["driver_team_effects"](spark, data_dir), 1),
        expected,
        rtol=5e-4,
    )


def test_teammate_networks(spark, data_dir):
    results = read_results(data_dir).dropna(subset="driverid")
    team_entries = results.dropna(subset="teamid")
    pairs = team_entries.merge(team_entries, on=[*SESSION, "teamid"])
    edges = {
        *zip(pairs.driverid_x, pairs.driverid_y),
        *zip(results.driverid, results.driverid),
    }
    components = components_of(edges)
    degrees = Counter(a for a, b in edges if a != b)
    sizes = Counter(components.values())
    expected = {
        driver: (label, sizes[label], degrees[driver])
        for driver, label in components.items()
    }
    assert index_by_key(QUERIES["teammate_networks"](spark, data_dir), 1) == expected


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_results(data_dir).itertuples():
        subtotals = [
            ("season", row.season, None),
            ("country", None, row.country),
            ("all", None, None),
        ]
        for group in [("season_country", row.season, row.country), *subtotals]:
            groups[group].append((row.driverid, row.teamid))
    actual = index_by_key(QUERIES["approx_distinct_drivers"](spark, data_dir), 3)
    assert actual.keys() == groups.keys()
    for group, rows in groups.items():
        assert actual[group][0] == len(rows)
        assert actual[group][1:] == pytest.approx(
            [len(set(ids) - {None}) for ids in zip(*rows)], rel=0.02
        )


def assert_near_rank(value, sorted_values, quantile: float, slack: float) -> None:
    first = np.searchsorted(sorted_values, value, "left") + 1
    last = np.searchsorted(sorted_values, value, "right")
    tolerance = slack * len(sorted_values) + 1
    assert (
        first <= last
        and first - tolerance <= quantile * len(sorted_values) <= last + tolerance
    )


def test_approx_lap_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    schedule = pd.read_parquet(f"{data_dir}/session_schedule.parquet")
    laps = newest_laps(data_dir).query("valid").merge(schedule, on=SESSION)
    for location, compound, lap_time in zip(
        laps.location, laps["compound"], laps.lap_time_ms
    ):
        groups[
            location and location.strip(" ").lower(),
            compound and compound.strip(" ").upper(),
        ].append(lap_time)
    actual = index_by_key(QUERIES["approx_lap_time_quantiles"](spark, data_dir), 2)
    assert {group: row[0] for group, row in actual.items()} == {
        group: len(times) for group, times in groups.items()
    }
    for group, times in groups.items():
        for value, quantile in zip(actual[group][1:], (0.05, 0.5, 0.95, 0.99)):
            assert_near_rank(value, sorted(times), quantile, slack=0.002)
