"""Load per-session Parquet files (the data exchange format) into bronze tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall import schemas
from pitwall.functions.cleaning import nan_to_null, align_to_schema
from pitwall.functions.file_names import (
    LAPS_FOLDER,
    RESULTS_FOLDER,
    is_session_file,
    parse_session_file_name,
)
from pitwall.operators.deliveries import get_latest_deliveries
from pitwall.operators.joins import look_up, semi_join
from pitwall.operators.parallelism import repartition_by_keys
from pitwall.operators.staged_files import (
    get_latest_write_metadata,
    get_latest_writes,
    with_content,
)
from pitwall.schemas import BIGINT, FILE_KEY, SESSION, STRING, struct
from pitwall.sources.lake import (
    BRONZE,
    FILE_VERDICTS,
    LAPS,
    QUARANTINED_FILES,
    RESULTS,
    STAGING,
    Lake,
)
from pitwall.sources.scratch import Scratch
from pitwall.sources.session_files import common_schema, decode_files, describe_files

log = logging.getLogger(__name__)


def load_result_files(lake: Lake, writes: DataFrame) -> DataFrame:
    """Upsert the staged results files into bronze, replacing whole sessions, and return the table.

    Files that are unreadable, misnamed or older than the stored delivery are listed in the
    ``rejected_driver_results_files`` report. Values that cannot be cast to their column type are loaded as null
    and counted in the ``unfit_driver_results_values`` report.
    """
    declared_schema = struct(schemas.BRONZE_RESULTS, teamcolor=STRING)
    return align_to_schema(
        _load_files(lake, writes, RESULTS_FOLDER, RESULTS, declared_schema),
        declared_schema,
    )


def load_lap_files(lake: Lake, writes: DataFrame) -> DataFrame:
    """Upsert the staged laps files into bronze, replacing whole sessions, and return the table.

    Writes the ``rejected_session_laps_files`` and ``unfit_session_laps_values`` reports.
    """

    def convert_lap_time_to_ms(laps: DataFrame) -> DataFrame:
        return laps.withColumn(
            "lap_time_ms", F.expr("coalesce(laptime DIV 1000000, lap_time_ms)")
        ).drop("laptime")

    return _load_files(
        lake,
        writes,
        LAPS_FOLDER,
        LAPS,
        struct(schemas.BRONZE_LAPS, laptime=BIGINT),
        convert_lap_time_to_ms,
    )


def admit_files(lake: Lake, writes: DataFrame) -> None:
    """Load the latest valid write of each results and laps file, and quarantine invalid writes.

    Unlike the plain loaders, this falls back to an older write when the latest is corrupt. Validation results
    are persisted as the final step, so the load is idempotent and independent of batching and arrival order.
    """
    validation_table = lake.table(STAGING, FILE_VERDICTS)
    quarantine_table = lake.table(STAGING, QUARANTINED_FILES)
    writes = writes.filter(F.col("folder").isin(RESULTS_FOLDER, LAPS_FOLDER))
    rejection_reason = (
        F.when(~is_session_file(), "misnamed")
        .when(F.col("file_rows").isNull(), "unreadable")
        .when(F.col("file_rows") == 0, "empty")
    )
    with Scratch(lake.spark, "admission") as scratch:
        validations = describe_files(repartition_by_keys(writes, "file_id")).withColumn(
            "problem", rejection_reason
        )
        validations = scratch.pin(
            validations.select(*validation_table.layout.schema.names)
        )
        rejected = validations.filter("problem IS NOT NULL").drop("file_rows")
        quarantine_table.replace(
            rejected.select("series_id", "file_id"), with_content(rejected, writes)
        )

        previous_validations = validation_table.read_around(validations)
        latest_valid = get_latest_write_metadata(
            validations.unionByName(previous_validations).filter("problem IS NULL")
        )
        pending = with_content(
            scratch.pin(
                latest_valid.join(previous_validations, "file_id", "left_anti")
            ),
            writes,
        )
        load_result_files(lake, pending)
        load_lap_files(lake, pending)
        validation_table.replace(
            validations.select("series_id", "file_id"), validations
        )


def admission_outcomes(lake: Lake) -> DataFrame:
    """Return the status of every write processed by ``admit_files``, with its file's loaded write and row count."""
    validations = lake.read(STAGING, FILE_VERDICTS)
    result_counts, lap_counts = (
        lake.read(BRONZE, table_name)
        .groupBy(*SESSION, F.lit(folder).alias("folder"))
        .agg(F.count("*").alias("stored_rows"))
        for table_name, folder in ((RESULTS, RESULTS_FOLDER), (LAPS, LAPS_FOLDER))
    )
    loaded_files = (
        get_latest_write_metadata(validations.filter("problem IS NULL"))
        .withColumns(parse_session_file_name())
        .join(result_counts.union(lap_counts), [*SESSION, "folder"], "left")
        .select(*FILE_KEY, F.col("file_id").alias("stored_file_id"), "stored_rows")
    )
    return look_up(validations, loaded_files, FILE_KEY, "left").selectExpr(
        "file_id",
        *FILE_KEY,
        "coalesce(problem, if(file_id = stored_file_id, 'loaded', 'superseded')) AS verdict",
        "if(problem IS NULL, file_rows, NULL) AS file_rows",
        "stored_file_id",
        "coalesce(stored_rows, 0) AS stored_rows",
    )


def _load_files(
    lake: Lake,
    writes: DataFrame,
    folder: str,
    table_name: str,
    declared_schema: StructType,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Load a folder into bronze, parsing sessions from file names. Undeclared columns are inferred and kept."""
    table = lake.table(BRONZE, table_name)
    folder_writes = writes.filter(F.col("folder") == folder)
    session_files = get_latest_writes(folder_writes.filter(is_session_file())).select(
        *FILE_KEY, "content"
    )
    extra_fields = [
        field
        for field in common_schema(session_files)
        if field.name not in declared_schema.names
    ]
    read_schema = StructType(
        [
            field
            for field in [*declared_schema, *extra_fields]
            if field.name not in SESSION
        ]
    )

    with Scratch(lake.spark, "session-files") as scratch:
        decoded = scratch.pin(
            decode_files(
                session_files.withColumns(parse_session_file_name()), read_schema
            )
        )
        rows = nan_to_null(decoded.filter("problem IS NULL").select(*SESSION, "row.*"))
        # Default a missing delivery number to 0 so that any delivery from the feed takes precedence.
        rows = transform(rows.fillna({"delivery": 0}))
        validations = scratch.pin(_validate_files(decoded, table.read_around(decoded)))
        accepted_sessions = validations.filter("problem IS NULL").select(*SESSION)
        table.replace(accepted_sessions, semi_join(rows, accepted_sessions))

        misnamed = (
            folder_writes.filter(~is_session_file())
            .select(*FILE_KEY, F.lit("not named after a session"))
            .distinct()
        )
        rejected = validations.filter("problem IS NOT NULL").select(
            *FILE_KEY, "problem"
        )
        cast_failures = (
            decoded.select(*FILE_KEY, F.explode("unfit").alias("column"))
            .groupBy(*FILE_KEY, "column")
            .count()
        )
        reports = {
            f"rejected_{table_name}_files": rejected.union(misnamed),
            f"unfit_{table_name}_values": cast_failures,
        }
        for report_name, issues in reports.items():
            if not lake.report(report_name, issues).isEmpty():
                log.warning(
                    "Not everything in %s was loaded; see the report %s",
                    folder,
                    report_name,
                )
    return table.read()


def _validate_files(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per file, with ``problem`` set if it is unreadable or older than the stored delivery."""
    files = decoded.groupBy(*FILE_KEY, *SESSION[1:], "problem").agg(
        F.expr("max(nvl(row.delivery, 0)) AS offered")
    )
    stale_reason = F.expr(
        "if(delivery > offered, 'older than the stored delivery ' || delivery, NULL)"
    )
    return files.join(get_latest_deliveries(stored), SESSION, "left").withColumn(
        "problem", F.coalesce("problem", stale_reason)
    )
