"""End-to-end pipeline tests through the library API and the CLI."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curblake import cli
from curblake.event_types import PAID
from curblake.plans.builds import build_from_trips, catch_up
from curblake.plans.lake import Lake, silver_table
from curblake.queries import common
from curblake.queries.gold_sql import LAKEHOUSE_CATCH_UP, LAKEHOUSE_END_TO_END
from curblake.sources.inputs import read_input
from curblake.sources.queue import scan_queue_files
from tests.support import (
    Stop,
    assert_direct_reads_match,
    assert_same_table,
    make_bronze_df,
    make_delivery,
    query_duckdb,
    collect_rows,
)


def test_build_recovers_from_failure_at_each_stage(
    spark, lake, awkward_dir, stop_before_publishing
):
    trips_df = common.load_source_year_trips(spark, awkward_dir)
    for table in ["manifest", "bronze", "silver", "fact_trips"]:
        stop_before_publishing(table)
        with pytest.raises(Stop):
            build_from_trips(Lake(spark, lake.root), trips_df)
    assert build_from_trips(lake, trips_df).first().status == "PASS"
    assert_same_table(
        lake.daily_metrics.read().toArrow(),
        query_duckdb(awkward_dir, LAKEHOUSE_END_TO_END),
    )

    assert_direct_reads_match(
        lake.bronze, lake.silver, lake.daily_metrics, lake.fact_trips
    )
    bronze_df = lake.bronze.read()
    silver_df = lake.silver.read()
    assert spark.read.text(lake.queue).count() == silver_df.count()
    assert spark.read.json(lake.manifest).count() == 1
    late_df = silver_df.filter("ingest_timestamp > event_timestamp + INTERVAL 1 HOUR")
    assert bronze_df.count() / silver_df.count() == pytest.approx(1.01, abs=0.003)
    assert late_df.count() / silver_df.count() == pytest.approx(0.05, abs=0.007)


def test_catch_up_retry_creates_no_duplicates(
    spark, lake, awkward_dir, stop_before_publishing
):
    lake.bronze.overwrite(common.bronze(spark, awkward_dir))
    inputs = read_input(
        spark, awkward_dir, "queue_lines"
    ), common.load_source_year_trips(spark, awkward_dir)
    stop_before_publishing("reconciliation")
    with pytest.raises(Stop):
        catch_up(lake, *inputs)
    report_df = catch_up(Lake(spark, lake.root), *inputs)
    assert_same_table(
        report_df.toArrow(), query_duckdb(awkward_dir, LAKEHOUSE_CATCH_UP)
    )
    assert_direct_reads_match(
        lake.bronze, lake.quarantine, lake.silver, lake.daily_metrics
    )


@pytest.fixture
def command(spark):
    return lambda *args: cli.run(spark, cli.parse_arguments([str(arg) for arg in args]))


def test_cli_runs_pipeline_end_to_end(
    spark, command, lake, awkward_dir, tmp_path, capsys
):
    trips_path, drivers_path = (
        f"{awkward_dir}/{name}.parquet" for name in ("trip_records", "driver_pool")
    )
    assert (
        command(
            "build",
            lake.root,
            "--trips",
            trips_path,
            "--sample",
            4,
            "--drivers",
            drivers_path,
        )
        == 0
    )
    assert command("reconcile", lake.root, "--layers", "silver", "fact_trips") == 0
    statement = "SELECT count(*) n FROM fact_trips"
    assert command("sql", lake.root, statement, "--out", tmp_path / "n") == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "n"))) == [(12,)]

    read_input(spark, awkward_dir, "queue_lines").write.parquet(str(tmp_path / "lines"))
    assert command("stream", lake.root, "--lines", tmp_path / "lines") == 0
    assert command("reconcile", lake.root) == 1
    assert command("compact", lake.silver.root.path) == 0
    assert command("audit", lake.silver.root.path) == 0

    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Docks,x\n"
    )
    capsys.readouterr()
    assert command("dashboard", lake.root, "--zones", tmp_path / "zones.csv") == 0
    assert command("lateness", lake.root) == 0
    assert command("query", "small_file_audit", awkward_dir) == 0
    stdout = capsys.readouterr().out
    for text in ("Docks", "0. Instant (< 1 hr)", "silver_tmp"):
        assert text in stdout


def test_rehearse_command_accepts_lake_queue(command, lake, awkward_dir):
    assert (
        command("enqueue", lake.root, "--trips", f"{awkward_dir}/trip_records.parquet")
        == 0
    )
    assert command("rehearse", lake.root, "--queue", lake.queue) == 0
    assert command("silver", lake.root) == command("reconcile", lake.root) == 0


def test_cli_processes_queue_files_stage_by_stage(spark, command, lake, tmp_path):
    (tmp_path / "events_000.jsonl").write_text(
        '{"event_id": "e", "trip_id": "t", "event_type": "PAYMENT_COMPLETED",'
        ' "timestamp": "2024-01-16T10:00:00", "payload": {"total_amount": 12.5}}\n'
    )
    assert command("rehearse", lake.root, "--queue", tmp_path) == 0
    assert command("backfill", lake.root, "--last", "2024-01-15") == 0
    assert lake.silver.read().count() == 0
    assert command("silver", lake.root) == command("gold", lake.root, "--strict") == 0
    assert collect_rows(lake.silver.read(), "source_file") == [("events_000.jsonl",)]
    assert lake.daily_metrics.read().agg(F.sum("total_revenue")).first()[0] == 12.5


def test_metrics_reflect_land_follow_and_withdraw_commands(command, lake, tmp_path):
    def write_payment_event(name, amount):
        (tmp_path / f"{name}.jsonl").write_text(
            f'{{"event_id": "{name}", "trip_id": "t", "event_type": "PAYMENT_COMPLETED",'
            f' "timestamp": "2024-01-16T10:00:00", "payload": {{"total_amount": {amount}}}}}\n'
        )
        os.utime(tmp_path / f"{name}.jsonl", (0, 86_400 * amount))

    write_payment_event("a", 5)
    assert (
        command("land", lake.root, "--queue", tmp_path)
        == command("backfill", lake.root)
        == 0
    )
    write_payment_event("b", 7)
    assert command("follow", lake.root, "--queue", tmp_path) == 0
    assert collect_rows(lake.daily_metrics.read(), "total_revenue") == [(12.0,)]
    assert command("withdraw", lake.root, "1970-01-06") == 0
    assert collect_rows(lake.daily_metrics.read(), "total_revenue") == [(7.0,)]


def test_cli_imports_and_exports_external_bronze_data(spark, command, lake, tmp_path):
    for day, amount in [("2024-01-17", 5), ("2024-01-18", 7)]:
        bronze_df = make_bronze_df(
            spark, make_delivery("e", arrived=day, kind=PAID, total_amount=amount)
        )
        external_df = bronze_df.withColumnRenamed(
            "event_timestamp", "timestamp"
        ).withColumns({"ingest_date": F.lit(day), "roll": F.lit(0.5)})
        partition_dir = tmp_path / "landed" / f"ingest_date={day}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            external_df.drop("source_file", "line_id").toArrow(),
            partition_dir / "a.parquet",
        )
    source_args = ["--bronze", tmp_path / "landed", "--time-column", "timestamp"]
    assert command("adopt", lake.root, *source_args) == 0
    assert command("backfill", lake.root) == command("files", lake.root) == 0
    lineage = collect_rows(lake.silver.read(), "ingest_date", "source_file")
    assert lineage == [(date(2024, 1, 17), "a.parquet")]
    assert collect_rows(lake.daily_metrics.read()) == [(date(2024, 1, 16), 0, 5.0)]

    (tmp_path / "totals.json").write_text('{"total_trips": 0, "total_revenue": 5.0}')
    assert command("reconcile", lake.root, "--manifest", tmp_path / "totals.json") == 0

    assert command("export", lake.root, tmp_path / "queue") == 0
    assert scan_queue_files(spark, str(tmp_path / "queue")).count() == 1


def test_failing_table_passes_audit_after_repair(spark, command, tmp_path):
    for day in ("2024-01-15", "2024-01-16"):
        make_bronze_df(spark, make_delivery("e")).write.parquet(
            f"{tmp_path}/old/event_date={day}"
        )
    assert command("audit", tmp_path / "old") == 1
    assert command("repair", tmp_path / "old", tmp_path / "new") == 0
    assert command("audit", tmp_path / "new") == 0
    assert silver_table(spark, str(tmp_path / "new")).read().count() == 1


@pytest.mark.parametrize(
    "name", ["silver", "gold", "backfill", "compact", "audit", "reconcile", "lateness"]
)
def test_cli_rejects_nonexistent_path(command, tmp_path, name):
    assert command(name, tmp_path / "typo") == 2
    assert not list(tmp_path.iterdir())
