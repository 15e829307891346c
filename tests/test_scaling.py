"""Tests for the physical plan properties that determine whether a job scales to a large data lake."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from pitwall.analytics.careers import compute_streaks
from pitwall.analytics.race_flow import count_overtakes
from pitwall.analytics.standings import compute_standings_by_round
from pitwall.catalog import QUERIES
from pitwall.features import snapshots
from pitwall.features.calendar import snapshot_days
from pitwall.models.race_outcomes import build_race_examples
from pitwall.models.season_outcomes import build_title_examples
from pitwall.operators import joins
from pitwall.operators.deliveries import get_latest_deliveries, rows_of
from pitwall.operators.entries import race_entries
from pitwall.operators.history import (
    compute_prior_totals,
    with_prior_totals,
    join_prior_totals,
)
from pitwall.operators.season_walk import SessionSelection
from pitwall.plans import maintenance, silver
from pitwall.plans.merge import import_results
from pitwall.schemas import SESSION
from pitwall.session import setting
from pitwall.sources.inputs import Inputs
from pitwall.sources.lake import (
    BRONZE,
    LIFETIME_FEATURES,
    PARKED_RESULTS,
    RESULTS,
    SILVER,
    STAGING,
)
from pitwall.sources.scratch import Scratch
from pitwall.sources.table import Table
from pitwall.streaming.ingest import ingest_results
from tests.comparison import assert_same_rows
from tests.faults import interrupted
from tests.rows import (
    count_values,
    list_data_files,
    make_dataframe,
    landed,
    lap,
    scheduled,
    stored,
    write_tables,
)

READ_ONLY_PACKAGES = ("features", "quality", "analytics")
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in READ_ONLY_PACKAGES
]

# Disable auto-broadcast and lower the AQE thresholds so small tables are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@contextmanager
def configured(spark, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cartesian_product_nested_loop_join_or_row_wise_udf(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_career_features_scan_only_required_columns(spark, sample_dir, plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(QUERIES["career_features"](spark, sample_dir)),
    )
    required_columns = {
        "driverid",
        "position",
        "gridposition",
        "points",
        "status",
        "mode",
        "year",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns


def test_session_selection_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(
        SessionSelection((2022, 2023)).narrow(
            Inputs(spark, sample_dir).landed_results()
        )
    )
    assert "PushedFilters: [In(season, [2022,2023]), In(mode_code, [R,S])]" in plan


def test_season_filter_prunes_bronze_partitions(spark, lake, awkward_dir, plan_of):
    bronze_df = import_results(lake, Inputs(spark, awkward_dir).results()).read(
        BRONZE, RESULTS
    )
    assert re.search(
        r"PartitionFilters: .*season#\d+ = 2021",
        plan_of(bronze_df.filter("season = '2021'")),
    )


def test_heavily_duplicated_session_triggers_skew_join(spark, awkward_dir, plan_of):
    raw_df = Inputs(spark, awkward_dir).landed_results()
    hot_row = raw_df.filter("driverid = 'ann'").first().asDict()
    columns = [
        F.lit(hot_row[field.name]).cast(field.dataType).alias(field.name)
        for field in raw_df.schema
    ]
    skewed_df = raw_df.union(spark.range(400_000, numPartitions=8).select(*columns))
    with configured(spark, LARGE_SCALE_CONF):
        latest_count_df = rows_of(skewed_df, get_latest_deliveries(skewed_df)).agg(
            F.count("*")
        )
        latest_count_df.collect()
    assert "skew=true" in plan_of(latest_count_df)


def test_as_of_join_scans_input_once(spark, sample_dir, plan_of):
    with configured(spark, LARGE_SCALE_CONF):
        features_df = QUERIES["circuit_features"](spark, sample_dir)
        features_df.collect()
    final_plan = plan_of(features_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_snapshots_are_not_shuffled_after_calendar_join(spark, sample_dir, plan_of):
    results_df = Inputs(spark, sample_dir).results()
    with configured(spark, LARGE_SCALE_CONF):
        plan = plan_of(
            snapshots.point_in_time_snapshots(results_df, snapshot_days(results_df))
        )
    post_join_plan, join, _ = plan.partition("BroadcastHashJoin")
    assert join and "Exchange" not in post_join_plan


@pytest.mark.parametrize(
    "build",
    [
        snapshots.lifetime_snapshots,
        snapshots.point_in_time_snapshots,
        snapshots.trailing_snapshots,
    ],
)
def test_wide_snapshot_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, plan_of, build
):
    """The JVM does not JIT-compile methods over 8000 bytes; interpreting one makes the whole stage much slower."""
    results_df = Inputs(spark, sample_dir).results()
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = plan_of(
            build(results_df, snapshot_days(results_df)), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8000


def test_snapshots_are_unchanged_when_calendar_exceeds_broadcast_limit(
    spark, awkward_dir, plan_of, monkeypatch
):
    results_df = Inputs(spark, awkward_dir).results()
    broadcast_df = snapshots.point_in_time_snapshots(
        results_df, snapshot_days(results_df)
    )
    monkeypatch.setattr(snapshots, "MOST_BROADCAST_DAYS", 3)
    shuffled_df = snapshots.point_in_time_snapshots(
        results_df, snapshot_days(results_df)
    )
    assert "Broadcast" not in plan_of(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


@pytest.mark.parametrize(
    "build", [snapshots.lifetime_snapshots, snapshots.point_in_time_snapshots]
)
def test_snapshot_partitions_scale_with_row_count_and_are_balanced(
    spark, sample_dir, monkeypatch, build
):
    monkeypatch.setattr(snapshots, "ROWS_PER_WRITER", 20_000)
    results_df = Inputs(spark, sample_dir).results()
    partition_counts_df = (
        build(results_df, snapshot_days(results_df))
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [count for _, count in partition_counts_df.collect()]
    assert len(sizes) > sum(sizes) / 25_000 and max(sizes) < 1.5 * sum(sizes) / len(
        sizes
    )


def test_read_latest_snapshot_prunes_to_one_year_partition(
    spark, lake, awkward_dir, plan_of
):
    silver.build_lifetime_table(
        import_results(lake, Inputs(spark, awkward_dir).results())
    )
    assert re.search(
        r"PartitionFilters: .*year_ref#\d+ = 20",
        plan_of(silver.read_latest_snapshot(lake)),
    )


def test_single_year_snapshots_prune_states_from_other_years(spark, monkeypatch):
    races = [
        stored(f"{number}R", season=season)
        for season in (2019, 2020, 2021, 2022)
        for number in (1, 2, 3)
    ]
    results_df = make_dataframe(spark, "driver_results", races)
    on_days = snapshots._on_days
    state_dfs = []
    monkeypatch.setattr(
        snapshots,
        "_on_days",
        lambda df, *args: state_dfs.append(df) or on_days(df, *args),
    )
    snapshots_df = snapshots.point_in_time_snapshots(
        results_df, snapshot_days(results_df, 2021, 2021)
    )
    assert count_values(snapshots_df, "total_sessions", "seasons_count") == {
        (7, 3): 1,
        (8, 3): 1,
        (9, 3): 1,
    }
    assert state_dfs[0].count() == 3


def test_releasing_parked_session_does_not_rewrite_existing_files(
    spark, lake, tmp_path
):
    input_dir = write_tables(
        tmp_path, raw_results=[landed(slot) for slot in ("1R", "2R", "2R", "3R")]
    )
    stream_df = Inputs(spark, input_dir).as_streams().landed_results()
    ingest_results(
        lake, stream_df, make_dataframe(spark, "session_schedule", [scheduled("1R")])
    )
    files_before = list_data_files(lake.path(BRONZE, RESULTS))
    bronze_df = ingest_results(
        lake,
        stream_df,
        make_dataframe(spark, "session_schedule", [scheduled("1R"), scheduled("2R")]),
    )
    assert count_values(bronze_df, "roundnumber") == {
        1: 1,
        2: 2,
    } and files_before < list_data_files(lake.path(BRONZE, RESULTS))
    assert count_values(lake.read(STAGING, PARKED_RESULTS), "roundnumber") == {3: 1}


def test_interrupted_append_recovers_without_duplicating_rows(spark, lake):
    table = import_results(
        lake, make_dataframe(spark, "driver_results", [stored("1R")])
    ).table(BRONZE, RESULTS)
    new_df = make_dataframe(
        spark, "driver_results", [stored("2R"), stored("3R", season=2022)] * 2
    )
    with interrupted(Table, "_empty"):
        table.replace(new_df.select(*SESSION), new_df, all_new=True)
    # Simulate a job killed mid-commit by moving one file back under _temporary.
    (file,) = list_data_files(f"{table.path}/season=2022")
    uncommitted_dir = file.parents[1] / "_temporary/0/task_1_0001_m_000000/season=2022"
    uncommitted_dir.mkdir(parents=True)
    file.rename(uncommitted_dir / file.name)
    assert count_values(lake.read(BRONZE, RESULTS), "roundnumber") == {1: 1, 2: 2, 3: 2}


@pytest.mark.parametrize(
    "bits, kind, most",
    [(joins.SIEVE_BITS, "bigint", 3), (64, "bigint", 99), (64, "int", 1000)],
)
def test_split_by_candidate_keys_preserves_all_matches_and_rows(
    spark, monkeypatch, bits, kind, most
):
    monkeypatch.setattr(joins, "SIEVE_BITS", bits)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("id IS NULL OR id < 3").select(F.col("id").cast(kind))
    candidates, unmatched = (
        count_values(split_df, "id")
        for split_df in joins.split_by_candidate_keys(df, keys_df)
    )
    assert (
        {None, 1, 2} <= set(candidates)
        and len(candidates) <= most
        and candidates + unmatched == count_values(df, "id")
    )


def test_race_examples_avoid_shuffle_joins_for_unskewed_keys(
    spark, awkward_dir, plan_of
):
    with configured(spark, LARGE_SCALE_CONF):
        examples_df = build_race_examples(Inputs(spark, awkward_dir).results())
        assert examples_df.collect()
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin",
        plan_of(examples_df).partition("== Initial Plan ==")[0],
    )


@pytest.mark.parametrize("within_days", [None, 3])
def test_window_and_join_based_prior_totals_match(spark, within_days):
    day_expr = "date_add(DATE '2021-01-01', int(nullif(id % 7, 0))) AS day"
    df = spark.range(100).selectExpr(
        "nullif(id % 4, 0) AS driver",
        day_expr,
        "id",
        "nullif(id % 5, 0) / 10 AS finish",
    )
    aggs = {"finishes": F.sum("finish"), "placed": F.count("finish")}
    totals_df = compute_prior_totals(
        df,
        ["driver"],
        [agg.alias(name) for name, agg in aggs.items()],
        None,
        within_days,
    )
    assert_same_rows(
        with_prior_totals(df, ["driver"], aggs, within_days),
        join_prior_totals(df, totals_df, ["driver"]),
    )


def test_prior_totals_distribute_hot_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("pitwall.operators.history.MOST_ROWS_PER_WINDOW", 100)
    df = spark.range(450).selectExpr(
        "id >= 50 AS driver", "date_from_unix_date(int(id % 50)) AS day"
    )
    with configured(
        spark,
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        totals_df = with_prior_totals(df, ["driver"], {"races": F.count("*")})
        actual = totals_df.withColumns(
            {"task": F.spark_partition_id(), "day": F.unix_date("day")}
        ).collect()
    assert len(actual) == 450 and all(
        (row.races or 0) == row.day * (8 if row.driver else 1) for row in actual
    )
    assert len({row.task for row in actual if row.driver}) > 4


@pytest.fixture
def largest_share(monkeypatch):
    """Target ten input rows per task and return a function measuring the largest partition's share of rows."""
    monkeypatch.setattr(
        "pitwall.operators.parallelism.ROWS_PER_TASK", 10, raising=False
    )

    def get_max_partition_share(df) -> float:
        partition_ids = [
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ]
        return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)

    return get_max_partition_share


def test_overtakes_parallelism_scales_with_input_size(spark, largest_share):
    laps_df = make_dataframe(
        spark, "raw_laps", [lap(series_id=series, position=1) for series in range(400)]
    )
    assert largest_share(count_overtakes(laps_df)) < 0.07


@pytest.fixture
def many_series(spark):
    return make_dataframe(
        spark,
        "driver_results",
        [stored(driverid=f"d{series}", series_id=series) for series in range(400)],
    )


def test_title_examples_parallelism_scales_with_input_size(many_series, largest_share):
    assert largest_share(build_title_examples(many_series)) < 0.07


def test_streaks_parallelism_scales_with_input_size(many_series, largest_share):
    assert largest_share(compute_streaks(many_series)) < 0.07


def test_write_skips_sort_for_prearranged_input(spark, lake, monkeypatch):
    def capture_write_plan(_table, df):
        df.createOrReplaceTempView("arranged")
        plans.append(
            spark.sql("EXPLAIN INSERT INTO by_year SELECT * FROM arranged").first()[0]
        )

    plans, original_conf = [], spark.conf.getAll
    monkeypatch.setattr(Table, "_overwrite", capture_write_plan)
    df = spark.range(4).selectExpr(
        "string(id) AS driverid", "int(2020 + id % 2) AS year_ref"
    )
    df.write.partitionBy("year_ref").parquet(f"{lake.root}/by_year")
    spark.read.parquet(f"{lake.root}/by_year").createOrReplaceTempView("by_year")
    lake.table(SILVER, LIFETIME_FEATURES).write(df, arranged=True)
    assert (
        "WriteFiles" in plans[0]
        and "Sort" not in plans[0]
        and spark.conf.getAll == original_conf
    )


def test_wide_daily_aggregates_are_not_computed_in_scan_stage(
    spark, awkward_dir, plan_of
):
    results_df = Inputs(spark, awkward_dir).results()
    plan = plan_of(
        snapshots.point_in_time_snapshots(results_df, snapshot_days(results_df))
    )
    downstream_stages, _, scan_stage = plan.partition("Scan parquet")[0].rpartition(
        "Exchange"
    )
    assert "Aggregate" in downstream_stages and "Aggregate" not in scan_stage


def test_trailing_snapshots_parallelism_scales_with_input_size(
    many_series, largest_share
):
    assert (
        largest_share(
            snapshots.trailing_snapshots(many_series, snapshot_days(many_series))
        )
        < 0.07
    )


def test_standings_parallelism_scales_with_input_size(many_series, largest_share):
    assert largest_share(compute_standings_by_round(many_series)) < 0.07


def record_input_sizes(join_fn, sizes: list[int]):
    """Wrap ``join_fn`` so each call appends the row count of its first argument to ``sizes``."""
    return lambda df, *args: sizes.append(df.count()) or join_fn(df, *args)


def test_event_sync_joins_only_rows_of_changed_sessions(
    spark, lake, many_series, monkeypatch
):
    input_sizes = []
    monkeypatch.setattr(
        maintenance, "look_up", record_input_sizes(joins.look_up, input_sizes)
    )
    schedule_df = make_dataframe(
        spark, "session_schedule", [scheduled(location="Park"), scheduled(series_id=2)]
    )
    maintenance.sync_event_details(import_results(lake, many_series), schedule_df)
    assert input_sizes == [1] and count_values(
        lake.read(BRONZE, RESULTS), "location"
    ) == {"Park": 1, "Ring": 399}


def test_replace_joins_only_rows_of_replaced_session(
    spark, lake, many_series, monkeypatch
):
    input_sizes = []
    monkeypatch.setattr(
        "pitwall.sources.table.without_keys",
        record_input_sizes(joins.without_keys, input_sizes),
    )
    corrected_df = make_dataframe(spark, "driver_results", [stored(delivery=2)])
    import_results(lake, many_series).table(BRONZE, RESULTS).replace(
        corrected_df.select(*SESSION), corrected_df
    )
    assert input_sizes == [1] and count_values(
        lake.read(BRONZE, RESULTS), "delivery"
    ) == {1: 399, 2: 1}


def aggregates_after_single_shuffle(plan: str) -> bool:
    downstream_stages, _, scan_stage = plan.partition("Scan parquet")[0].rpartition(
        "Exchange"
    )
    return (
        "Aggregate" in downstream_stages
        and "Exchange" not in downstream_stages
        and "Aggregate" not in scan_stage
    )


def test_race_entries_are_deduplicated_and_counted_after_single_shuffle(
    spark, awkward_dir, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        "pitwall.models.race_outcomes.pinned",
        lambda df, _: plans.append(plan_of(df)) or df,
    )
    build_race_examples(Inputs(spark, awkward_dir).results())
    assert aggregates_after_single_shuffle(plans[0])


def test_race_entries_deduplicates_skewed_input_and_balances_partitions(
    spark, many_series, largest_share
):
    duplicates_df = make_dataframe(
        spark, "driver_results", [stored(driverid="d7", series_id=7)] * 200
    )
    deduplicated_df = race_entries(
        many_series.union(duplicates_df), "position", required=["driverid"]
    )
    assert_same_rows(
        deduplicated_df,
        many_series.select(*SESSION, "drivernumber", "driverid", "position"),
    )
    assert largest_share(deduplicated_df) < 0.07


@pytest.mark.parametrize(
    "name", ["podium_model", "finish_position_model", "win_model_backtest"]
)
def test_race_examples_scan_parallelism_scales_with_input_size(
    spark, many_series, largest_share, tmp_path, monkeypatch, name
):
    def measure_and_pin(scratch, df):
        shares.append(largest_share(spark.read.parquet(*df.inputFiles())))
        return original_pin(scratch, df)

    input_dir = write_tables(tmp_path)
    shares = []
    original_pin = Scratch.pin
    original_conf = spark.conf.getAll
    many_series.repartition(40).write.parquet(
        f"{input_dir}/driver_results.parquet", mode="overwrite"
    )
    monkeypatch.setattr(Scratch, "pin", measure_and_pin)
    QUERIES[name](spark, input_dir)
    results_share, entries_share = shares[:2]
    assert (
        results_share < 0.07
        and entries_share < 0.07
        and spark.conf.getAll == original_conf
    )


def test_standings_by_round_aggregate_after_single_shuffle(spark, awkward_dir, plan_of):
    assert aggregates_after_single_shuffle(
        plan_of(compute_standings_by_round(Inputs(spark, awkward_dir).results()))
    )


def test_snapshot_partition_count_rounds_up_to_multiple_of_cores(spark, sample_dir):
    results_df = Inputs(spark, sample_dir).results()
    num_cores = spark.sparkContext.defaultParallelism
    with setting(spark, "spark.sql.shuffle.partitions", num_cores + 1):
        snapshots_df = snapshots.lifetime_snapshots(
            results_df, snapshot_days(results_df)
        )
        assert (
            snapshots_df.select(F.spark_partition_id()).distinct().count()
            == 2 * num_cores
        )
