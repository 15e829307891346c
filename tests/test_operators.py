"""Tests comparing the general-purpose operators with NumPy and brute-force reference implementations."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.functions.clock import floor_to_minutes, seconds_between
from pitwall.operators.components import connected_components
from pitwall.operators.linear import ConvergenceError, solve_fixed_point
from pitwall.operators.percentiles import exact_percentiles
from pitwall.sources.scratch import Scratch
from tests.brute_force import components_of

QUANTILES = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    groups=st.lists(
        st.lists(st.integers(-40, 40), min_size=1, max_size=60), min_size=1, max_size=8
    ),
    copies=st.integers(1, 9),
)
def test_percentiles_are_exact_with_low_sketch_accuracy(spark, groups, copies):
    groups = [values + values[::2] * copies for values in groups]
    pairs = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    df = spark.createDataFrame(pairs, "k int, v int")
    for key, *actual in exact_percentiles(
        df, ["k"], "v", QUANTILES, accuracy=12
    ).collect():
        assert actual == pytest.approx(
            np.quantile(groups[key], list(QUANTILES.values()))
        )


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_percentiles_are_exact_with_skewed_group_sizes(spark, accuracy):
    df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id < 250000, 0, id % 50) AS k", "exp(randn(3)) AS v"
    )
    expected = (
        df.toPandas().groupby("k")["v"].quantile(list(QUANTILES.values())).unstack()
    )
    actual = (
        exact_percentiles(df, ["k"], "v", QUANTILES, accuracy)
        .toPandas()
        .set_index("k")
        .sort_index()
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_connected_components_handles_long_chains_hubs_and_isolated_nodes(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
    ]
    edges += [(node, node + 1) for node in range(6000, 6200)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    with Scratch(spark, "test") as scratch:
        actual = connected_components(
            spark.createDataFrame(edges, "a int, b int"), scratch
        ).collect()
    assert sorted(actual) == sorted(components_of(edges).items())


def solve(spark, weights: np.ndarray, constants: np.ndarray, **options) -> np.ndarray:
    nodes = [(node, float(constant), 1e-7) for node, constant in enumerate(constants)]
    edges = [
        (int(source), int(target), float(weights[target, source]))
        for target, source in zip(*weights.nonzero())
    ]
    with Scratch(spark, "test") as scratch:
        solution = solve_fixed_point(
            spark.createDataFrame(nodes, "node int, constant double, tolerance double"),
            spark.createDataFrame(edges, "source int, target int, weight double"),
            scratch,
            **options,
        )
        return np.array([row.value for row in sorted(solution.collect())])


@pytest.mark.parametrize("shape", ["one_way_ring", "funnel", "hub", "mixed_signs"])
def test_fixed_point_matches_direct_solution(spark, shape, monkeypatch):
    rng, size = np.random.default_rng(2), 60
    weights = np.zeros((size, size))
    if shape == "one_way_ring":
        weights = 0.7 * np.roll(np.eye(size), 1, axis=0)
    elif shape == "funnel":
        weights[np.arange(1, size) // 8, np.arange(1, size)] = 0.85
    elif shape == "hub":
        monkeypatch.setattr("pitwall.operators.linear.MOST_LINKS_PER_TASK", 10)
        weights[1:, 0], weights[0, 1:] = 0.85 / size, 0.85
    else:
        weights = rng.uniform(-0.2, 0.2, (size, size)) * (
            rng.random((size, size)) < 0.2
        )
    constants = rng.normal(size=size)
    expected = np.linalg.solve(np.eye(size) - weights, constants)
    np.testing.assert_allclose(solve(spark, weights, constants), expected, atol=1e-5)


def test_unsolvable_system_raises_convergence_error(spark):
    with pytest.raises(ConvergenceError):
        solve(spark, np.array([[0.0, 1.0], [1.0, 0.0]]), np.ones(2), max_cycles=2)


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    """On this date, the Spark session time zone skips from 02:00 to 03:00 for daylight saving time."""
    rows = [
        (
            datetime(2021, 3, 14, 1, 59, 59, 500000),
            datetime(2021, 3, 14, 2, 34, 59, 999999),
        )
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    seconds, bucket_start = df.select(
        seconds_between(F.col("a"), F.col("b")), floor_to_minutes("b", 5)
    ).first()
    assert (str(seconds), bucket_start) == ("2100.499999", datetime(2021, 3, 14, 2, 30))
