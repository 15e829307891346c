"""Backfill missing driver ids so that career aggregations do not group those results under one unknown driver."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import look_up, semi_join
from pitwall.schemas import SEASON_KEY, SESSION
from pitwall.sources.lake import BRONZE, RESULTS, Lake
from pitwall.sources.scratch import Scratch

REPAIRED_DRIVER_IDS = "repaired_driver_ids"

_CAR_KEY = [*SESSION, "drivernumber"]


def repair_driver_ids(lake: Lake) -> DataFrame:
    """Fill in each null or blank ``driverid`` in bronze that has exactly one candidate match.

    Candidates are drivers from the same series and season, matched by name or, if the name is missing, by car
    number. Drivers already in the session are excluded. Returns one row per car that was missing an id,
    also saved as the ``repaired_driver_ids`` report. Only partitions containing a repair are rewritten.
    """
    bronze = lake.table(BRONZE, RESULTS)
    with Scratch(lake.spark, "repair") as scratch:
        match_report = lake.report(
            REPAIRED_DRIVER_IDS,
            _match_driver_candidates(scratch.pin(_prepare_cars(bronze.read()))),
        )
    repairs = match_report.filter("repaired").select(
        *_CAR_KEY, F.col("driverid").alias("found_driverid")
    )
    rows = look_up(bronze.read_around(repairs), repairs, _CAR_KEY, "left")
    bronze.rewrite(
        rows.withColumn("driverid", F.coalesce("found_driverid", "driverid")).drop(
            "found_driverid"
        )
    )
    return match_report


def _prepare_cars(results: DataFrame) -> DataFrame:
    """Return deduplicated cars with normalised driver names, for seasons that have a missing driver id."""
    flagged = results.withColumn(
        "missing", F.coalesce(F.trim("driverid"), F.lit("")) == ""
    )
    affected = semi_join(
        flagged, flagged.filter("missing").select(*SEASON_KEY).distinct()
    )
    cars = affected.groupBy(*_CAR_KEY, "driverid", "fullname", "missing").agg(
        F.count("*").alias("copies")
    )
    normalised_name = F.lower(
        F.trim(F.arrow_udf(_normalise_unicode, "string")("fullname"))
    )
    return cars.withColumn("name", normalised_name).replace("", None, "name")


def _normalise_unicode(names: pa.Array) -> pa.Array:
    encoded = names.dictionary_encode()
    normalised = [
        unicodedata.normalize("NFC", name) for name in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalised, pa.string()).take(encoded.indices)


def _match_driver_candidates(cars: DataFrame) -> DataFrame:
    def collect_driver_ids(alias: str, *keys: str) -> DataFrame:
        """Collect distinct driver ids per key. Array size is bounded by the drivers in one series and season."""
        return (
            cars.filter("NOT missing")
            .groupBy(*keys)
            .agg(F.collect_set("driverid").alias(alias))
        )

    cars_missing_id = cars.filter("missing")
    for alias, keys in {
        "named": [*SEASON_KEY, "name"],
        "numbered": [*SEASON_KEY, "drivernumber"],
        "present": SESSION,
    }.items():
        cars_missing_id = cars_missing_id.join(
            collect_driver_ids(alias, *keys), keys, "left"
        )
    candidates_expr = "array_except(nvl(if(name IS NULL, numbered, named), array()), nvl(present, array()))"
    return cars_missing_id.withColumn("options", F.expr(candidates_expr)).selectExpr(
        *_CAR_KEY,
        "if(name IS NULL, 'number', 'name') AS matched_by",
        "bigint(size(options)) AS candidates",
        "size(options) = 1 AS repaired",
        "if(size(options) = 1, options[0], driverid) AS driverid",
        "if(size(options) = 1, copies, 0) AS rows_changed",
    )
