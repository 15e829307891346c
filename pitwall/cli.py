"""Run the lake's jobs from a shell or a scheduler. Each command runs once and exits."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitwall.catalog import FORECASTS, QUERIES
from pitwall.features.calendar import FIRST_SNAPSHOT_YEAR
from pitwall.functions.file_names import LAPS_FOLDER, RESULTS_FOLDER
from pitwall.models.race_outcomes import BACKTEST_SEASONS, run_backtest
from pitwall.operators.season_walk import SessionSelection
from pitwall.plans import (
    archive,
    careers,
    collect,
    export,
    maintenance,
    merge,
    publish,
    refresh,
    repair,
    session_files,
    silver,
    validate,
)
from pitwall.session import build_session
from pitwall.sources import filesystem
from pitwall.sources.inputs import Inputs
from pitwall.sources.lake import (
    ACCEPTED_RESULTS,
    BRONZE,
    LANDED_LAPS,
    LANDED_RESULTS,
    LAPS,
    RESULTS,
    STAGING,
    Lake,
    bucket_count_for,
)
from pitwall.sources.objects import list_staging_folders, read_staging_folders
from pitwall.sources.scratch import Scratch
from pitwall.streaming import feed_health, ingest, lap_windows
from pitwall.streaming.publish import publish_writes

log = logging.getLogger(__name__)

_LANDED_DATASETS = {"results": LANDED_RESULTS, "laps": LANDED_LAPS}
_TABLES = {"results": RESULTS, "laps": LAPS}
_FOLDERS = {"results": RESULTS_FOLDER, "laps": LAPS_FOLDER}

_OPTIONS = {
    "dataset": {"choices": list(_TABLES)},
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "a query, as shown by the command 'list'",
    },
    "forecast": {"choices": list(FORECASTS)},
    "statement": {"help": "a Spark SQL query"},
    "year": {"type": int},
    "instant": {
        "type": datetime.fromisoformat,
        "help": "a time on the feed's clock, like 2024-07-01T00:00",
    },
    "--inputs": {"required": True, "help": "the folder of input tables"},
    "--lake": {"required": True, "help": "the lake's root folder"},
    "--buckets": {
        "type": int,
        "help": "hash buckets of a new lake (default: by its size); 'compact' changes them",
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "landed files to merge at once (default: 1000)",
    },
    "--years": {
        "type": int,
        "nargs": "+",
        "help": "a list of seasons; it wins over a range",
    },
    "--start": {"type": int, "help": "the first year of a range"},
    "--stop": {"type": int, "help": "the last year of a range"},
    "--modes": {
        "nargs": "+",
        "help": "mode codes in the order to try them (default: R S)",
    },
    "--past-gaps": {
        "action": "store_true",
        "help": "do not end a season at its first missing race",
    },
    "--validated": {
        "action": "store_true",
        "help": "take only the results that 'validate' accepted",
    },
    "--files": {
        "required": True,
        "help": "the folder of input tables, or with --folders the staging root",
    },
    "--folders": {
        "action": "store_true",
        "help": "read real files from <files>/<series_id>/data[/laps]",
    },
    "--destination": {
        "required": True,
        "help": "the folder or bucket to write files to",
    },
    "--prefix": {
        "default": BRONZE,
        "help": "the folder inside the destination (default: bronze)",
    },
    "--layer": {"choices": [STAGING, BRONZE], "default": BRONZE},
    "--tables": {
        "nargs": "+",
        "default": [f"{BRONZE}.{RESULTS}"],
        "metavar": "LAYER.TABLE",
    },
    "--model": {"required": True, "help": "the folder of the saved model"},
    "--split": {
        "type": int,
        "help": "the first season to predict; earlier ones are learnt from",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it the first rows are shown"
    },
}
_LAKE_OPTIONS = ("--lake", "--buckets")
_FEED_OPTIONS = ("--inputs", *_LAKE_OPTIONS)
_STREAM_OPTIONS = (*_FEED_OPTIONS, "--files-per-batch")
_SEASON_OPTIONS = ("--years", "--start", "--stop", "--modes")
_FILE_OPTIONS = ("--files", "--folders", *_LAKE_OPTIONS)
_DESTINATION_OPTIONS = ("--destination", "--prefix")


@dataclass
class CommandContext:
    """A command's parsed options and the resources built from them. Spark is started lazily."""

    options: Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.options.inputs)

    @property
    def streams(self) -> Inputs:
        return self.inputs.as_streams(self.options.files_per_batch)

    @cached_property
    def lake(self) -> Lake:
        """The target lake. The first command that can write to it sets the bucket count for all later commands."""
        lake = Lake(self.spark, self.options.lake)
        if "buckets" in self.options:
            requested_buckets = self.options.buckets
            recorded_buckets = lake.recorded_buckets()
            if recorded_buckets is None:
                lake.record_buckets(
                    requested_buckets or bucket_count_for(self._expected_bytes())
                )
            elif requested_buckets not in (None, recorded_buckets):
                log.warning(
                    "This lake keeps its %d buckets; 'compact --buckets' changes them",
                    recorded_buckets,
                )
        return lake

    def _expected_bytes(self) -> int:
        if "inputs" in self.options:
            return self.inputs.size_bytes()
        return filesystem.size_bytes(
            self.spark, getattr(self.options, "files", self.options.lake)
        )

    @property
    def is_for_laps(self) -> bool:
        return getattr(self.options, "dataset", None) == "laps"

    def selection(self, required: bool = True) -> SessionSelection | None:
        """Return the requested seasons and modes, or None if they are optional and none were given."""
        selection_args = (
            self.options.years,
            self.options.start,
            self.options.stop,
            self.options.modes,
        )
        if not required and not any(selection_args):
            return None
        try:
            return SessionSelection.of(
                *selection_args,
                stop_at_missing_race=not getattr(self.options, "past_gaps", False),
            )
        except ValueError as error:
            raise SystemExit(str(error)) from error

    def feed(self, streaming: bool = False) -> tuple[DataFrame, DataFrame]:
        """Return the landed rows and the schedule. Unreadable laps are skipped; unreadable results are not."""
        inputs = self.streams if streaming else self.inputs
        if self.is_for_laps:
            landed = inputs.landed_laps(tolerant=True)
        elif getattr(self.options, "validated", False):
            accepted_table = self.lake.table(STAGING, ACCEPTED_RESULTS)
            if not accepted_table.exists():
                raise SystemExit(
                    "This lake has no validated results; run the command 'validate' first"
                )
            landed = accepted_table.read()
        else:
            landed = inputs.landed_results()
        return landed, self.inputs.schedule()

    def file_writes(self) -> DataFrame:
        """Read the staged files from the staging folders or from the write log."""
        if self.options.folders:
            return read_staging_folders(self.spark, self.options.files)
        return Inputs(self.spark, self.options.files).file_writes()

    def deliver(self, df: DataFrame) -> None:
        """Write ``df`` to ``--output`` as Parquet, or show its first rows if no output is set."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(truncate=False)


def _list_queries(call: CommandContext) -> None:
    """List the available queries with a one-line summary of each."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _describe_query(call: CommandContext) -> None:
    """Print a query's full description."""
    print(inspect.getdoc(QUERIES[call.options.name]))


def _run_query(call: CommandContext) -> None:
    """Run one query over a folder of input tables."""
    call.deliver(QUERIES[call.options.name](call.spark, call.options.inputs))


def _run_sql(call: CommandContext) -> None:
    """Run a SQL query over lake tables, registered as views under their table names."""
    for table in call.options.tables:
        call.lake.register_view(*table.split(".", 1))
    call.deliver(call.spark.sql(call.options.statement))


def _import(call: CommandContext) -> None:
    """Import existing results as the lake's bronze table."""
    merge.import_results(call.lake, call.inputs.results())


def _validate(call: CommandContext) -> None:
    """Validate landed results and split them into accepted and quarantine tables."""
    validate.quarantine_results(
        call.lake, call.inputs.unchecked_results(), call.inputs.schedule()
    )


def _collect(call: CommandContext) -> None:
    """Stage the latest version of each session in the selected seasons, with its event details."""
    selection = call.selection()
    stage_fn = collect.stage_laps if call.is_for_laps else collect.stage_results
    stage_fn(call.lake, *call.feed(), selection)


def _backfill(call: CommandContext) -> None:
    """Process all queued collection requests, staging each requested session once."""
    collect.process_requests(call.lake, call.inputs.requests(), *call.feed())


def _promote(call: CommandContext) -> None:
    """Merge the data staged by 'collect' and 'backfill' into bronze."""
    refresh.publish_staging(call.lake, _TABLES[call.options.dataset])


def _refresh(call: CommandContext) -> None:
    """Collect the selected seasons (default: the current one) and publish them to bronze."""
    selection = call.selection(required=call.options.past_gaps)
    refresh_fn = refresh.refresh_laps if call.is_for_laps else refresh.refresh_results
    refresh_fn(call.lake, *call.feed(), selection)


def _merge(call: CommandContext) -> None:
    """Upsert into bronze every landed session that is new or newer than the stored version."""
    merge.merge_landed_results(call.lake, *call.feed()).groupBy("action").count().show()


def _sync_event_details(call: CommandContext) -> None:
    """Sync the event details in bronze with the schedule."""
    maintenance.sync_event_details(call.lake, call.inputs.schedule())


def _compact(call: CommandContext) -> None:
    """Compact a bronze table, or selected seasons of it, into a few large files; --buckets rebuckets the lake."""
    if call.options.buckets:
        maintenance.rebucket(Lake(call.spark, call.options.lake), call.options.buckets)
    maintenance.compact(call.lake, _TABLES[call.options.dataset], call.options.years)


def _repair_ids(call: CommandContext) -> None:
    """Fill in missing driver ids in bronze where there is exactly one candidate."""
    repair.repair_driver_ids(call.lake).groupBy("matched_by", "repaired").count().show()


def _copy_to_landing(call: CommandContext) -> None:
    """Copy new deliveries to the landing layer, skipping those already stored or archived."""
    landed, _ = call.feed()
    archive.append_new_deliveries(
        call.lake, _LANDED_DATASETS[call.options.dataset], landed
    )


def _archive(call: CommandContext) -> None:
    """Move deliveries superseded as of a timestamp from the landing layer to the archive."""
    archive.archive_superseded(
        call.lake, _LANDED_DATASETS[call.options.dataset], call.options.instant
    )


def _reconstruct_as_of(call: CommandContext) -> None:
    """Reconstruct the bronze results as of a timestamp."""
    call.deliver(archive.results_at(*call.feed(), call.options.instant))


def _publish(call: CommandContext) -> None:
    """Copy new, rewritten or pending staged files, byte for byte, to a folder or bucket."""
    options = call.options
    staging_root = options.files if options.folders else None
    writes = (
        list_staging_folders(call.spark, staging_root)
        if staging_root
        else call.file_writes()
    )
    folders = [_FOLDERS[options.dataset]]
    _fail_on_errors(
        publish.publish_files(
            call.lake,
            writes,
            options.destination,
            options.prefix,
            folders,
            staging_root,
        )
    )


def _load_files(call: CommandContext) -> None:
    """Load per-session Parquet files into bronze, tolerating schema differences."""
    load_fn = (
        session_files.load_lap_files
        if call.is_for_laps
        else session_files.load_result_files
    )
    load_fn(call.lake, call.file_writes())


def _validate_and_load_files(call: CommandContext) -> None:
    """Load the latest valid version of each results and laps file, and quarantine rejected versions."""
    session_files.admit_files(call.lake, call.file_writes())


def _export(call: CommandContext) -> None:
    """Export a table as one Parquet file per session."""
    options = call.options
    as_files = export.as_lap_files if call.is_for_laps else export.as_result_files
    files = as_files(call.lake.read(options.layer, _TABLES[options.dataset]))
    _fail_on_errors(
        export.export_files(call.lake, files, options.destination, options.prefix)
    )


def _build_lifetime_table(call: CommandContext) -> None:
    """Build the silver table of whole-career statistics for each session day."""
    silver.build_lifetime_table(
        call.lake, call.options.start or FIRST_SNAPSHOT_YEAR, call.options.stop
    )


def _build_point_in_time_table(call: CommandContext) -> None:
    """Build the silver table of career statistics as of each session day, without data leakage."""
    silver.build_point_in_time_table(
        call.lake, call.options.start or FIRST_SNAPSHOT_YEAR, call.options.stop
    )


def _update_point_in_time_table(call: CommandContext) -> None:
    """Merge landed results into bronze and rewrite the point-in-time table from the earliest changed day."""
    silver.refresh_point_in_time(call.lake, *call.feed())


def _build_team_table(call: CommandContext) -> None:
    """Build the silver table of cumulative team statistics."""
    silver.build_team_table(call.lake)


def _rebuild_year(call: CommandContext) -> None:
    """Merge one season's landed results and rewrite only that year of the lifetime table."""
    refresh.refresh_year(call.lake, *call.feed(), call.options.year)


def _build_careers(call: CommandContext) -> None:
    """Recompute every driver's career statistics from bronze."""
    careers.build_careers(call.lake)


def _update_careers(call: CommandContext) -> None:
    """Merge landed results into bronze and update the career statistics of the affected drivers."""
    careers.update_careers(call.lake, *call.feed())


def _run_all(call: CommandContext) -> None:
    """Run the results pipeline for the selected seasons: staging, bronze and the lifetime table."""
    selection = call.selection()
    refresh.run_all_layers(call.lake, *call.feed(), selection)


def _stream_ingest(call: CommandContext) -> None:
    """Merge the files that landed since the last run into bronze."""
    selection = call.selection(required=False)
    ingest_fn = ingest.ingest_laps if call.is_for_laps else ingest.ingest_results
    ingest_fn(call.lake, *call.feed(streaming=True), selection)


def _stream_careers(call: CommandContext) -> None:
    """Merge the results that landed since the last run into bronze and update career statistics."""
    ingest.ingest_careers(call.lake, *call.feed(streaming=True))


def _stream_publish(call: CommandContext) -> None:
    """Publish the session files that were staged since the last run."""
    publish_writes(
        call.lake,
        call.streams.file_writes(),
        call.options.destination,
        call.options.prefix,
    )


def _stream_pace(call: CommandContext) -> None:
    """Update the five-minute pace windows with the laps that landed since the last run."""
    lap_windows.update_pace_windows(call.lake, call.streams.landed_laps(tolerant=True))


def _stream_health(call: CommandContext) -> None:
    """Update session readiness and feed outages from the fetch log."""
    for track_fn in (feed_health.track_readiness, feed_health.track_outages):
        track_fn(call.lake, call.streams.fetch_log())


def _train(call: CommandContext) -> None:
    """Train a model on the seasons before the split and save it to a new folder."""
    forecast = FORECASTS[call.options.forecast]
    with Scratch(call.spark, "training") as scratch:
        forecast.train(
            forecast.pin_cases(call.inputs, scratch),
            call.options.model,
            call.options.split,
        )


def _predict(call: CommandContext) -> None:
    """Predict the seasons from the split onward with a saved model."""
    forecast = FORECASTS[call.options.forecast]
    with forecast.sized_scans(call.inputs):
        call.deliver(
            forecast.predict(
                forecast.cases(call.inputs), call.options.model, call.options.split
            )
        )


def _backtest(call: CommandContext) -> None:
    """Backtest the winner model, retraining on only prior data for each season, and report its performance."""
    run_backtest(
        call.lake,
        call.lake.read(BRONZE, RESULTS),
        call.options.years or BACKTEST_SEASONS,
    )


def _fail_on_errors(transfer_results: DataFrame) -> None:
    if failed_count := transfer_results.filter("error IS NOT NULL").count():
        raise SystemExit(
            f"{failed_count} files did not arrive. The others did; run the command again for the rest."
        )


COMMANDS: dict[str, tuple[Callable[[CommandContext], None], Sequence[str]]] = {
    "list": (_list_queries, []),
    "describe": (_describe_query, ["name"]),
    "query": (_run_query, ["name", "--inputs", "--output"]),
    "sql": (_run_sql, ["statement", "--lake", "--tables", "--output"]),
    "import": (_import, _FEED_OPTIONS),
    "validate": (_validate, _FEED_OPTIONS),
    "collect": (
        _collect,
        ["dataset", *_FEED_OPTIONS, *_SEASON_OPTIONS, "--past-gaps", "--validated"],
    ),
    "backfill": (_backfill, [*_FEED_OPTIONS, "--validated"]),
    "promote": (_promote, ["dataset", *_LAKE_OPTIONS]),
    "refresh": (
        _refresh,
        ["dataset", *_FEED_OPTIONS, *_SEASON_OPTIONS, "--past-gaps", "--validated"],
    ),
    "merge": (_merge, [*_FEED_OPTIONS, "--validated"]),
    "restamp": (_sync_event_details, _FEED_OPTIONS),
    "compact": (_compact, ["dataset", *_LAKE_OPTIONS, "--years"]),
    "repair-ids": (_repair_ids, _LAKE_OPTIONS),
    "keep-landed": (_copy_to_landing, ["dataset", *_FEED_OPTIONS]),
    "archive": (_archive, ["dataset", "instant", *_LAKE_OPTIONS]),
    "as-of": (_reconstruct_as_of, ["instant", "--inputs", "--output"]),
    "publish": (_publish, ["dataset", *_FILE_OPTIONS, *_DESTINATION_OPTIONS]),
    "load-files": (_load_files, ["dataset", *_FILE_OPTIONS]),
    "admit-files": (_validate_and_load_files, _FILE_OPTIONS),
    "export": (_export, ["dataset", *_LAKE_OPTIONS, "--layer", *_DESTINATION_OPTIONS]),
    "lifetime-table": (_build_lifetime_table, [*_LAKE_OPTIONS, "--start", "--stop"]),
    "point-in-time-table": (
        _build_point_in_time_table,
        [*_LAKE_OPTIONS, "--start", "--stop"],
    ),
    "catch-up": (_update_point_in_time_table, [*_FEED_OPTIONS, "--validated"]),
    "team-table": (_build_team_table, _LAKE_OPTIONS),
    "rebuild-year": (_rebuild_year, ["year", *_FEED_OPTIONS, "--validated"]),
    "build-careers": (_build_careers, _LAKE_OPTIONS),
    "update-careers": (_update_careers, [*_FEED_OPTIONS, "--validated"]),
    "run-all": (
        _run_all,
        [*_FEED_OPTIONS, *_SEASON_OPTIONS, "--past-gaps", "--validated"],
    ),
    "stream-ingest": (_stream_ingest, ["dataset", *_STREAM_OPTIONS, *_SEASON_OPTIONS]),
    "stream-careers": (_stream_careers, _STREAM_OPTIONS),
    "stream-publish": (_stream_publish, [*_STREAM_OPTIONS, *_DESTINATION_OPTIONS]),
    "stream-pace": (_stream_pace, _STREAM_OPTIONS),
    "stream-health": (_stream_health, _STREAM_OPTIONS),
    "train": (_train, ["forecast", "--inputs", "--model", "--split"]),
    "predict": (_predict, ["forecast", "--inputs", "--model", "--split", "--output"]),
    "backtest": (_backtest, [*_LAKE_OPTIONS, "--years"]),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pitwall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status if any of its work is incomplete."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pitwall").setLevel(logging.INFO)
    options.run(CommandContext(options))
