"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pytest

from pitwall.catalog import QUERIES
from pitwall.cli import COMMANDS, main
from pitwall.sources import lake as tables
from pitwall.sources.lake import BRONZE, SILVER, STAGING
from tests.rows import (
    NOON,
    count_values,
    make_fetch,
    make_file_write,
    landed,
    lap,
    parquet_bytes,
    scheduled,
    collect_session_slots,
    stored,
    write_tables,
)


@pytest.fixture
def inputs(tmp_path) -> str:
    return write_tables(
        tmp_path,
        session_schedule=[
            scheduled("1R"),
            scheduled("1S"),
            scheduled("1R", 2020, location="Moved"),
        ],
        raw_results=[landed("1R", "ann"), landed("1S", "bob", points=-1.0)],
        driver_results=[stored("1R", "old", season=2020, teamid="red")],
        raw_laps=[lap(1), lap(2)],
        feed_deliveries=[make_fetch(1, 0), make_fetch(2, 5, "laps", error="down")],
        staged_files=[
            make_file_write(1, "2018_01_R.parquet", parquet_bytes(DriverId=["cy"]))
        ],
        collect_requests=[
            {
                "request_id": 1,
                "series_id": 1,
                "requested_at": NOON,
                "years": [2021],
                "modes": ["S"],
            }
        ],
    )


@pytest.fixture
def run(lake, inputs):
    """Return a CLI runner that adds the test's ``--lake`` and ``--inputs`` to commands that accept them."""

    def run_command(command: str, *extra_args: str) -> None:
        name, *args = command.split()
        for option, folder in {"--lake": lake.root, "--inputs": inputs}.items():
            args += [option, folder] if option in COMMANDS[name][1] else []
        main([name, *map(str, extra_args), *args])

    return run_command


def test_list_prints_all_queries_and_describe_prints_description(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["describe", "pit_stops"])
    assert "pit lane" in capsys.readouterr().out


def test_collect_requires_seasons(run):
    with pytest.raises(SystemExit, match="Name the seasons"):
        run("collect laps --modes R")


def test_pipeline_from_collection_to_feature_tables(run, lake):
    run("import")
    run("collect results --start 2021 --stop 2022 --modes R")
    assert collect_session_slots(lake.read(STAGING, tables.RESULTS)) == {"1R"}
    for command in (
        "backfill",
        "promote results",
        "restamp",
        "compact results --years 2020",
        "team-table",
    ):
        run(command)
    assert set(
        count_values(lake.read(BRONZE, tables.RESULTS), "driverid", "location")
    ) == {
        ("old", "Moved"),
        ("ann", "Ring"),
        ("bob", "Ring"),
    }
    run("lifetime-table --start 2021")
    run("point-in-time-table")
    assert count_values(lake.read(SILVER, tables.LIFETIME_FEATURES), "year_ref") == {
        2021: 6
    }
    assert count_values(
        lake.read(SILVER, tables.POINT_IN_TIME_FEATURES), "year_ref"
    ) == {2020: 1, 2021: 5}


def test_validated_refresh_excludes_quarantined_results_from_bronze(run, lake):
    with pytest.raises(SystemExit, match="no validated results"):
        run("refresh results --validated")
    run("validate")
    run("refresh results --validated")
    assert set(count_values(lake.read(BRONZE, tables.RESULTS), "driverid")) == {"ann"}
    run("update-careers --buckets 4")
    assert set(count_values(lake.read(SILVER, tables.CAREERS), "driverid")) == {
        "ann",
        "bob",
    }


def test_query_and_sql_commands_write_output(spark, run, tmp_path):
    run("query", "career_features", "--output", tmp_path / "careers")
    assert count_values(spark.read.parquet(str(tmp_path / "careers")), "driverid") == {
        "old": 1
    }
    run("run-all --years 2021")
    statement = f"SELECT DISTINCT driverid FROM {tables.LIFETIME_FEATURES} WHERE total_sprints = 1"
    run(
        f"sql --tables silver.{tables.LIFETIME_FEATURES}",
        statement,
        "--output",
        tmp_path / "sprinters",
    )
    assert count_values(
        spark.read.parquet(str(tmp_path / "sprinters")), "driverid"
    ) == {"bob": 1}


def test_files_loaded_into_bronze_can_be_exported(run, inputs, tmp_path):
    run("load-files results", "--files", inputs)
    run("export results", "--destination", tmp_path / "out")
    assert (tmp_path / "out/bronze/1/2018_01_R.parquet").is_file()


def test_publish_from_folder_fails_on_copy_error_and_retries_idempotently(
    run, tmp_path
):
    source = tmp_path / "outbox/7/data/notes.txt"
    target = tmp_path / "out/bronze/7/notes.txt"
    source.parent.mkdir(parents=True)
    source.write_text("hello")
    target.mkdir(parents=True)
    command = [
        "publish results --folders",
        "--files",
        tmp_path / "outbox",
        "--destination",
        tmp_path / "out",
    ]
    with pytest.raises(SystemExit, match="1 files did not arrive"):
        run(*command)
    target.rmdir()
    run(*command)
    assert target.read_text() == "hello"
    copied_at = target.stat().st_mtime_ns
    run(*command)
    assert target.stat().st_mtime_ns == copied_at


def test_bucket_count_is_shared_across_commands_and_updated_by_compaction(
    run, lake, inputs
):
    for command in (
        "collect results --years 2021 --buckets 5",
        "promote results",
        "build-careers",
    ):
        run(command)
    run("admit-files", "--files", inputs)
    assert [table.buckets for table in lake.tables() if table.exists()] == [5] * 5
    run("compact results --buckets 2")
    assert {table.buckets for table in lake.tables()} == {2}
    assert set(count_values(lake.read(BRONZE, tables.RESULTS), "driverid")) == {
        "ann",
        "bob",
        "cy",
    }


def test_catch_up_and_as_of_work_after_archiving_history(spark, run, lake, tmp_path):
    for command in (
        "keep-landed results",
        "archive results 2030-01-01",
        "import",
        "repair-ids",
        "catch-up",
    ):
        run(command)
    assert lake.read(SILVER, tables.POINT_IN_TIME_FEATURES).count() == 6
    run("as-of 2021-03-08T20:00", "--output", tmp_path / "then")
    assert collect_session_slots(spark.read.parquet(str(tmp_path / "then"))) == {"1S"}


def test_streaming_commands_populate_tables(run, lake):
    for command in (
        "stream-ingest results --years 2021 --modes S",
        "stream-ingest laps",
        "stream-pace",
        "stream-health",
    ):
        run(f"{command} --files-per-batch 1")
    assert collect_session_slots(lake.read(BRONZE, tables.RESULTS)) == {"1S"}
    assert lake.read(BRONZE, tables.LAPS).count() == 2
    for name in (tables.LAP_WINDOWS, tables.SESSION_READINESS, tables.FEED_OUTAGES):
        assert lake.read(SILVER, name).count() == 1


def test_predict_loads_model_saved_by_train(spark, awkward_dir, tmp_path):
    common_args = [
        "exit",
        "--inputs",
        awkward_dir,
        "--model",
        str(tmp_path / "model"),
        "--split",
        "2021",
    ]
    main(["train", *common_args])
    main(["predict", *common_args, "--output", str(tmp_path / "chances")])
    predictions_df = spark.read.parquet(str(tmp_path / "chances"))
    assert set(count_values(predictions_df, "season")) == {2021}
    assert len(count_values(predictions_df, "probability")) > 1
