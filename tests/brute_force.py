"""Single-machine reference implementations of the library's distributed operations."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd

from pitwall.schemas import SESSION


def components_of(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, labels = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def read_results(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/driver_results.parquet")


def read_race_results(data_dir: str, *required_columns: str) -> pd.DataFrame:
    """Return deduplicated race rows with no nulls in ``driverid`` or ``required_columns``."""
    return (
        read_results(data_dir)
        .drop_duplicates()
        .query("mode_code == 'R'")
        .dropna(subset=["driverid", *required_columns])
    )


def newest_laps(data_dir: str) -> pd.DataFrame:
    """Return deduplicated laps from each session's highest-numbered delivery, with ``valid`` and ``clean`` flags."""
    laps = pd.read_parquet(f"{data_dir}/raw_laps.parquet").drop_duplicates()
    laps = laps[laps.delivery == laps.groupby(SESSION).delivery.transform("max")]
    is_valid = (laps.lap_time_ms > 0) & ~laps.deleted.eq(True)
    is_racing_lap = (
        (laps.lapnumber > 1)
        & laps.trackstatus.eq("1")
        & laps.pit_in_ms.isna()
        & laps.pit_out_ms.isna()
    )
    return laps.assign(valid=is_valid, clean=is_valid & is_racing_lap)
