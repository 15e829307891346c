"""Solve a large sparse system ``x = constant + W x`` whose rows stay in DataFrames.

Repeating ``x <- constant + W x`` converges whenever the spectral radius of W is below 1, but each
repetition is a shuffle and close to a hundred can be needed. So the steps are taken in cycles, and
every cycle ends on the combination of its steps that leaves the smallest residual (restarted GMRES;
Saad and Schultz, 1986). Only that small least-squares problem is solved outside the cluster.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import look_up
from pitwall.sources.scratch import Scratch

log = logging.getLogger(__name__)

_STEPS_PER_CYCLE = 8
# A node with more links than this is a hub, whose links are too many to leave to one task.
MOST_LINKS_PER_TASK = 1_000_000


class ConvergenceError(RuntimeError):
    """An iteration did not reach its tolerance, so it has no result to give."""


def solve_fixed_point(
    nodes: DataFrame, weights: DataFrame, scratch: Scratch, max_cycles: int = 100
) -> DataFrame:
    """Each ``node`` with its ``value``. The result lives in ``scratch``.

    ``nodes`` has ``node``, ``constant`` and ``tolerance``, the most by which that node's equation may
    be off. ``weights`` has ``source``, ``target`` and ``weight``, the share of the source's value
    that the target receives.
    """
    with Scratch(nodes.sparkSession, "linear") as cycles:
        numbered = cycles.pin(nodes.withColumn("id", F.monotonically_increasing_id()))
        links = cycles.pin(_index_edges(numbered, weights))
        has_hubs = (
            not links.groupBy("source")
            .count()
            .filter(F.col("count") > MOST_LINKS_PER_TASK)
            .isEmpty()
        )
        state = numbered.selectExpr(
            "id", "tolerance", "0D AS value", "CAST(constant AS DOUBLE) AS r0"
        )
        for cycle in range(max_cycles):
            state = cycles.pin(_with_residuals(state, links, has_hubs))
            state = _update_state(state, _solve_residual_coefficients(state))
            worst = state.agg(F.max(F.abs("r0") / F.col("tolerance"))).first()[0] or 0.0
            log.debug(
                "After cycle %d the worst residual is %.3g times its tolerance",
                cycle + 1,
                worst,
            )
            if worst <= 1:
                return scratch.pin(numbered.join(state, "id").select("node", "value"))
    raise ConvergenceError(
        f"A residual is still {worst:.3g} times its tolerance after {max_cycles} cycles"
    )


def _index_edges(numbered: DataFrame, weights: DataFrame) -> DataFrame:
    """The weights between node numbers, which shuffle faster than names."""
    for end in ("source", "target"):
        numbers = numbered.selectExpr(f"node AS {end}", "id")
        weights = weights.join(numbers, end).withColumn(end, F.col("id")).drop("id")
    return weights.select("source", "target", "weight")


def _with_residuals(state: DataFrame, links: DataFrame, has_hubs: bool) -> DataFrame:
    """Add a cycle's columns r[k] = W r[k - 1], each in one shuffle, or in two if hubs have to be split.

    A step shuffles one number per node and link. The columns are put side by side only at the end, from
    those same shuffles, so that none has to travel through the later steps.
    """
    residual = state.selectExpr("id", "r0 AS residual")
    columns = list(state.columns)
    for step in range(1, _STEPS_PER_CYCLE + 1):
        sources = residual.hint("shuffle_hash")
        on = F.col("id") == F.col("source")
        sent = look_up(links, sources, on) if has_hubs else links.join(sources, on)
        residual = sent.groupBy(F.col("target").alias("id")).agg(
            F.expr("sum(weight * residual) AS residual")
        )
        state = state.join(
            residual.toDF("id", f"r{step}").hint("shuffle_hash"), "id", "left"
        )
        columns.append(f"coalesce(r{step}, 0D) AS r{step}")
    return state.selectExpr(*columns)


def _solve_residual_coefficients(state: DataFrame) -> np.ndarray:
    """How much of each residual to add to the values. All ones would be plain repetition."""
    size = _STEPS_PER_CYCLE + 1
    upper = np.triu_indices(size)
    gram = np.zeros((size, size))
    gram[upper] = state.selectExpr(
        *(f"coalesce(sum(r{i} * r{j}), 0)" for i, j in zip(*upper))
    ).first()
    gram += np.triu(gram, 1).T

    # Adding r[k] to the values takes r[k] - r[k + 1] off the residual.
    effect = np.eye(size, size - 1) - np.eye(size, size - 1, k=-1)
    start = np.eye(size)[0]
    fitted = np.linalg.lstsq(
        effect.T @ gram @ effect, effect.T @ gram @ start, rcond=1e-13
    )[0]
    left = start - effect @ fitted
    # Restarted GMRES can stall, and plain repetition cannot.
    return fitted if left @ gram @ left < 0.5 * gram[0, 0] else np.ones(size - 1)


def _update_state(state: DataFrame, mix: np.ndarray) -> DataFrame:
    added = " + ".join(f"{share:.17e}D * r{k}" for k, share in enumerate(mix))
    passed_on = " + ".join(f"{share:.17e}D * r{k + 1}" for k, share in enumerate(mix))
    return state.selectExpr(
        "id",
        "tolerance",
        f"value + {added} AS value",
        f"r0 - ({added}) + {passed_on} AS r0",
    )
