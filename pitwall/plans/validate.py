"""Validate landed results and split them into accepted and quarantined rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from pitwall import schemas
from pitwall.quality.results import CAR_KEY, find_invalid_cars
from pitwall.sources.lake import ACCEPTED_RESULTS, QUARANTINED_RESULTS, STAGING, Lake
from pitwall.sources.objects import find_files_missing_columns

log = logging.getLogger(__name__)


def quarantine_results(lake: Lake, landed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Write invalid rows, with all columns and rejection reasons, to one staging table and valid rows to another.

    Returns one row per invalid car. Raises ``SchemaError`` before writing anything if a required
    column is missing from any file or has the wrong type. The accepted table has the same schema as the
    landed results, so other jobs can use it as a drop-in replacement.
    """
    schemas.require_columns(landed.schema, schemas.LANDED_RESULTS)
    if (
        incomplete_files := find_files_missing_columns(
            landed, schemas.LANDED_RESULTS.names
        )
        .orderBy("file")
        .take(10)
    ):
        raise schemas.SchemaError(
            "; ".join(
                f"{file} lacks {missing_columns}"
                for file, missing_columns in incomplete_files
            )
        )
    invalid_cars = lake.report("result_faults", find_invalid_cars(landed, schedule))

    accepted_table = lake.table(STAGING, ACCEPTED_RESULTS)
    quarantine_table = lake.table(STAGING, QUARANTINED_RESULTS)
    accepted_table.write(landed.join(invalid_cars, CAR_KEY, "left_anti"), arranged=True)
    quarantine_table.write(
        landed.join(invalid_cars.select(*CAR_KEY, "reasons"), CAR_KEY)
    )

    total_count = landed.count()
    accepted_count = accepted_table.read().count()
    quarantined_count = quarantine_table.read().count()
    if accepted_count + quarantined_count != total_count:
        raise RuntimeError(
            f"{accepted_count} accepted and {quarantined_count} quarantined rows do not add up to the {total_count} landed"
        )
    log.info(
        "Accepted %d result rows and quarantined %d", accepted_count, quarantined_count
    )
    return invalid_cars
