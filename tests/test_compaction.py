from datetime import date
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import functions as F

from curblake import schemas
from curblake.operators.storage import plan_compaction
from curblake.plans import compaction, online_compaction
from curblake.plans.checks import audit_silver
from curblake.plans.compaction import compact, compact_into
from curblake.plans.lake import silver_table
from curblake.plans.online_compaction import compact_while_landing
from curblake.plans.silver import apply_deliveries
from curblake.sources.table import Table, VerificationFailed
from curblake.streaming import runner
from tests.support import (
    Stop,
    assert_direct_reads_match,
    make_bronze_df,
    make_delivery,
    get_file_mtimes,
    make_df,
    collect_rows,
)

DAY = date(2024, 1, 16)
NEXT_DAY = date(2024, 1, 17)
LOADS = [
    [
        (make_delivery("a", "2024-01-16 23:00"), DAY),
        (make_delivery("b", None, "2024-01-16 10:00"), None),
    ],
    [
        (make_delivery("a", "2024-01-16 23:00"), DAY),
        (make_delivery("misfiled", "2024-01-01 10:00"), DAY),
    ],
    [
        (make_delivery("c", "2024-01-17 01:00"), NEXT_DAY),
        (make_delivery("d", None, "2024-01-16 10:00"), None),
    ],
    [(make_delivery("undated", None, "2024-01-16 10:00"), DAY)],
]


@pytest.fixture
def silver(spark, lake):
    for batch in LOADS:
        batch_df = make_df(
            spark, schemas.SILVER, [{**row, "event_date": day} for row, day in batch]
        )
        batch_df.coalesce(1).write.parquet(
            lake.silver.root.path, "append", "event_date"
        )
    return lake.silver


def count_files_per_day(table):
    return dict(collect_rows(table.files().groupBy("event_date").count()))


def assert_compaction_idempotent(table, **options):
    mtimes_before = get_file_mtimes(table.root.path)
    compact(table, **options)
    assert get_file_mtimes(table.root.path) == mtimes_before


@pytest.fixture
def before_the_swap(monkeypatch):
    """Register callbacks to run once, between writing a compacted copy and swapping it in."""
    callbacks, write_copy = [], compaction._write_copy

    def write_and_run_callbacks(*args):
        fingerprints = write_copy(*args)
        while callbacks:
            callbacks.pop()()
        return fingerprints

    monkeypatch.setattr(compaction, "_write_copy", write_and_run_callbacks)
    return callbacks.append


def test_compaction_preserves_rows_and_removes_old_files(silver):
    rows_before = collect_rows(silver.read())
    next_day_files = silver.read([NEXT_DAY]).inputFiles()
    compact(silver)
    assert collect_rows(silver.read()) == rows_before
    assert count_files_per_day(silver) == {DAY: 1, NEXT_DAY: 1, None: 1}
    assert len(list(Path(silver.root.path).rglob("*.parquet"))) == 3
    assert silver.read([NEXT_DAY]).inputFiles() == next_day_files

    assert_direct_reads_match(silver)
    assert_compaction_idempotent(silver)


def test_partition_of_duplicates_is_split_evenly_across_files(
    spark, silver, monkeypatch
):
    duplicates_df = silver.read([NEXT_DAY]).withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(2_999)))
    )
    silver.append(duplicates_df.repartition(8))
    monkeypatch.setattr(compaction, "MAX_FILE_ROWS", 1_000)
    compact(silver)
    compacted_df = silver.read([NEXT_DAY], file=F.col("_metadata.file_name"))
    assert [
        count for _, count in collect_rows(compacted_df.groupBy("file").count())
    ] == pytest.approx([1_000] * 3, 0.2)
    assert_compaction_idempotent(silver)


def test_mixed_size_files_are_compacted_into_consecutive_time_ranges(spark, lake):
    event_time = F.expr("TIMESTAMP_NTZ '2024-01-16 00:00:00' + INTERVAL 2 SECOND * id")
    events_df = spark.range(40_000).select(F.md5(F.hex("id")), event_time, F.lit(DAY))
    silver_df = lake.silver.read().unionByName(
        events_df.toDF("event_id", "event_timestamp", "event_date"),
        allowMissingColumns=True,
    )
    lake.silver.append(silver_df.repartition(4))
    lake.silver.append(silver_df.limit(10).repartition(5))
    rows_before = collect_rows(lake.silver.read())
    compact(lake.silver, target_bytes=450_000)
    by_file = lake.silver.read(file=F.col("_metadata.file_name")).groupBy("file")
    time_ranges = collect_rows(
        by_file.agg(F.min("event_timestamp"), F.max("event_timestamp")).drop("file")
    )
    assert len(time_ranges) == 4 and collect_rows(lake.silver.read()) == rows_before
    assert all(
        (end - start).total_seconds() < 60
        for (_, end), (start, _) in zip(time_ranges, time_ranges[1:])
    )
    assert_compaction_idempotent(lake.silver, target_bytes=450_000)


def test_append_and_compaction_preserve_compression_codec(spark, lake):
    apply_deliveries(lake.silver, make_bronze_df(spark, make_delivery("a")))
    lake.silver.append(lake.silver.read())
    assert [file.split(".")[-2] for file in lake.silver.read().inputFiles()] == [
        "zstd"
    ] * 2
    compact(lake.silver)
    (file,) = lake.silver.read().inputFiles()
    assert file.endswith(".zstd.parquet")


def test_streaming_compacts_only_partitions_reaching_file_threshold(
    lake, silver, monkeypatch
):
    monkeypatch.setattr(runner, "FILES_PER_COMPACTION", 3)
    runner.run_maintenance(lake)
    assert count_files_per_day(silver) == {DAY: 1, NEXT_DAY: 1, None: 2}


def test_lake_listing_identifies_partitions_needing_compaction(lake, silver):
    def get_pending_file_counts():
        return collect_rows(
            plan_compaction(lake.listing()).filter("needs_compaction"), "file_count"
        )

    assert get_pending_file_counts() == [(2,), (3,)]
    compact(silver, days=[DAY])
    assert get_pending_file_counts() == [(2,)]


def test_external_table_stays_plain_parquet_and_discovers_new_partitions(
    spark, tmp_path
):
    def append_event(event_id, day):
        event_df = make_bronze_df(
            spark, make_delivery(event_id, f"{day} 10:00")
        ).coalesce(1)
        event_df.write.parquet(f"{tmp_path}/event_date={day}", mode="append")

    append_event("a", DAY)
    append_event("b", DAY)
    table = silver_table(spark, str(tmp_path))
    report_df = compaction.compact_and_report(table)
    assert collect_rows(report_df, "row_count", "files_before", "files_after") == [
        (2, 2, 1)
    ]
    append_event("c", NEXT_DAY)
    assert table.read().count() == 3 and len(list(tmp_path.rglob("*.parquet"))) == 2
    assert audit_silver(spark, str(tmp_path)).first().total_files == 2
    assert_direct_reads_match(table)


def test_compact_into_leaves_source_table_unchanged(silver, tmp_path):
    mtimes_before = get_file_mtimes(silver.root.path)
    compacted_table = compact_into(silver, str(tmp_path / "copy"))
    assert (
        collect_rows(compacted_table.read()) == collect_rows(silver.read())
        and get_file_mtimes(silver.root.path) == mtimes_before
    )
    assert count_files_per_day(compacted_table) == {DAY: 1, NEXT_DAY: 1, None: 1}


def test_verification_failure_prevents_swap(silver, monkeypatch):
    repartition = compaction._one_partition_per_file
    mtimes_before = get_file_mtimes(silver.root.path)
    monkeypatch.setattr(
        compaction,
        "_one_partition_per_file",
        lambda *args: repartition(*args).withColumn("payload", F.lit("[]")),
    )
    with pytest.raises(VerificationFailed):
        compact(silver)
    assert get_file_mtimes(silver.recover().root.path) == mtimes_before


def test_interrupted_compaction_succeeds_on_retry(
    spark, silver, stop_before_publishing
):
    rows_before = collect_rows(silver.read())
    stop_before_publishing("silver")
    with pytest.raises(Stop):
        compact(silver)
    reopened_table = silver_table(spark, silver.root.path)
    compact(reopened_table)
    assert (
        collect_rows(reopened_table.read()) == rows_before
        and count_files_per_day(reopened_table)[DAY] == 1
    )


def test_compaction_preserves_concurrent_insert(spark, silver, before_the_swap):
    ids = collect_rows(silver.read(), "event_id")
    before_the_swap(
        lambda: apply_deliveries(silver, make_bronze_df(spark, make_delivery("late")))
    )
    compact(silver)
    assert collect_rows(silver.read(), "event_id") == sorted([*ids, ("late",)])
    assert count_files_per_day(silver) == {DAY: 1, NEXT_DAY: 1, None: 1}


def test_compaction_does_not_revert_concurrent_upsert(spark, silver, before_the_swap):
    earlier_df = make_bronze_df(spark, make_delivery("a", "2024-01-15 10:00"))
    before_the_swap(lambda: apply_deliveries(silver, earlier_df))
    compact(silver)
    event_df = silver.read().filter("event_id = 'a'")
    assert (
        collect_rows(event_df, "event_date") == [(date(2024, 1, 15),)]
        and silver.read().count() == 6
    )


def test_concurrent_reader_waits_for_partition_swap(silver, monkeypatch):
    copy_over = Table._copy_over
    count_per_day = online_compaction._per_day
    swap_in_progress, read_during_swap = Event(), []

    def copy_with_delay(source, target, days):
        swap_in_progress.set()
        copy_over(source.at(f"{source.root.path}-nothing"), target, days)
        Event().wait(1)
        copy_over(source, target, days)
        swap_in_progress.clear()

    def count_and_record_swap_state(df):
        read_during_swap.append(swap_in_progress.is_set())
        return count_per_day(df)

    monkeypatch.setattr(Table, "_copy_over", copy_with_delay)
    monkeypatch.setattr(online_compaction, "_per_day", count_and_record_swap_state)
    report_df = compact_while_landing(silver, [], read_every=0.05)
    assert set(collect_rows(report_df, "files_after", "wrong_reads", "status")) == {
        (1, 0, "PASS")
    }
    assert report_df.first().reads > 2 and not any(read_during_swap)


def test_reads_during_compaction_see_complete_partitions(spark, silver):
    batches = [
        [make_delivery("new"), make_delivery("c")],
        [make_delivery("a", "2024-01-15 10:00")],
    ]
    report_df = compact_while_landing(
        silver, [make_bronze_df(spark, *batch) for batch in batches]
    )
    assert collect_rows(
        report_df, "event_date", "rows_before", "rows_landed", "rows_after", "status"
    ) == [
        (date(2024, 1, 15), 0, 1, 1, "PASS"),
        (DAY, 4, 0, 4, "PASS"),
        (NEXT_DAY, 1, -1, 0, "PASS"),
        (None, 2, 0, 2, "PASS"),
    ]
    assert count_files_per_day(silver)[None] == 1
    assert collect_rows(report_df, "event_date", "files_before", "files_after")[
        ::3
    ] == [
        (date(2024, 1, 15), 0, 1),
        (None, 2, 1),
    ]


def test_audit_reports_all_issues_without_modifying_files(spark, silver):
    mtimes_before = get_file_mtimes(silver.root.path)
    audit_df = audit_silver(spark, silver.root.path, DAY)
    assert collect_rows(audit_df.drop("avg_size_mb")) == [
        (2, "FAIL", 6, 6, "WARNING", 3, "PASS")
    ]
    sizes = [file.stat().st_size for file in Path(silver.root.path).rglob("*.parquet")]
    assert audit_df.first().avg_size_mb == round(sum(sizes) / 6 / 2**20, 3)
    assert get_file_mtimes(silver.root.path) == mtimes_before


def test_audit_warns_on_empty_or_single_partition_table(spark, tmp_path):
    assert collect_rows(audit_silver(spark, str(tmp_path))) == [
        (0, "PASS", 0, None, 0, "WARNING", 0, "WARNING")
    ]
    make_bronze_df(spark, make_delivery("a")).coalesce(1).write.parquet(
        f"{tmp_path}/event_date={DAY}"
    )
    audit_df = audit_silver(spark, str(tmp_path), DAY)
    assert collect_rows(audit_df, "consistency_status", "pruning_status") == [
        ("PASS", "WARNING")
    ]
