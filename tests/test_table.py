from datetime import date
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from curblake.plans.upsert import upsert
from curblake.schemas import DATE, LONG, schema
from curblake.sources import layout
from curblake.sources.scratch import (
    IterationCheckpointer,
    materialize,
    get_checkpoint_dir,
    temporary_scratch,
)
from curblake.sources.table import Table
from tests.support import (
    Stop,
    assert_direct_reads_match,
    get_file_mtimes,
    make_df,
    collect_rows,
)

ROW_SCHEMA = schema(n=LONG, day=DATE)
MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), ROW_SCHEMA, "day", ["n"])
    table.overwrite(make_df(spark, ROW_SCHEMA, [(1, MONDAY), (2, TUESDAY), (3, None)]))
    return table


def numbers(source_table, days=None):
    return [n for (n,) in collect_rows(source_table.read(days), "n")]


def test_unwritten_table_is_empty(spark, tmp_path):
    empty_table = Table(spark, str(tmp_path / "none"), ROW_SCHEMA, "day")
    assert empty_table.read().schema == ROW_SCHEMA
    assert empty_table.read().count() == empty_table.files().count() == 0


def test_read_scans_only_requested_partitions(table):
    assert numbers(table, [TUESDAY, None]) == [2, 3]
    assert [Path(file).parent.name for file in table.read([TUESDAY]).inputFiles()] == [
        "day=2024-01-16"
    ]


def test_overwrite_leaves_no_stale_rows_for_any_reader(spark, table):
    tuesday_files = table.read([TUESDAY]).inputFiles()
    table.at(table.root.path).overwrite(
        make_df(spark, ROW_SCHEMA, [(4, MONDAY)]), [MONDAY, None]
    )
    assert (
        numbers(table) == [2, 4] and table.read([TUESDAY]).inputFiles() == tuesday_files
    )
    assert_direct_reads_match(table)

    table.at(table.root.path).overwrite(make_df(spark, ROW_SCHEMA, [(5, TUESDAY)]))
    assert numbers(table) == [5] and table.days() == [TUESDAY]
    assert_direct_reads_match(table)
    assert table.workspace.names() == ["swap.json"]


@pytest.mark.parametrize(("days", "left"), [(None, [11]), ([MONDAY, None], [2, 11])])
def test_next_writer_completes_interrupted_partition_swap(
    spark, table, stop_before_publishing, days, left
):
    stop_before_publishing("table")
    with pytest.raises(Stop):
        table.overwrite(table.read([MONDAY]).withColumn("n", F.col("n") + 10), days)
    assert numbers(table, [MONDAY]) == []
    table.at(table.root.path).append(make_df(spark, ROW_SCHEMA, [(20, MONDAY)]))
    assert numbers(table.recover()) == [*left, 20]
    assert_direct_reads_match(table)


def test_failed_or_out_of_partition_overwrite_leaves_table_unchanged(spark, table):
    mtimes_before = get_file_mtimes(table.root.path)
    with pytest.raises(Exception, match="broken"):
        table.overwrite(
            table.read().withColumn("n", F.raise_error("broken").cast("long"))
        )
    with pytest.raises(ValueError, match="outside the days"):
        table.overwrite(table.read(), [MONDAY])
    assert (
        get_file_mtimes(table.root.path) == mtimes_before
        and not table.workspace.names()
    )


@pytest.mark.parametrize("name", ["notes.txt", ".private"])
def test_overwrite_rejects_directory_with_unrelated_files(spark, table, name):
    Path(table.root.path, name).write_text("not the table's")
    with pytest.raises(FileExistsError, match=name):
        table.overwrite(make_df(spark, ROW_SCHEMA, []))
    assert (
        numbers(table.recover()) == [1, 2, 3] and Path(table.root.path, name).exists()
    )


def test_append_does_not_commit_orphaned_files_from_killed_append(spark, table):
    orphaned_path = f"{table.root.path}/_temporary/0/task_202401010000000000000_0001_m_000000/day={MONDAY}"
    make_df(spark, "n long", [(4,)]).write.parquet(orphaned_path)
    table.append(make_df(spark, ROW_SCHEMA, [(4, MONDAY)]))
    assert numbers(table) == [1, 2, 3, 4]
    assert_direct_reads_match(table)


def test_open_merges_schemas_of_plain_partitioned_parquet(spark, tmp_path):
    root = str(tmp_path / "plain")
    df = make_df(spark, ROW_SCHEMA, [(1, MONDAY)])
    df.write.partitionBy("day").parquet(root)
    df.withColumn("note", F.lit("x")).write.partitionBy("day").parquet(
        root, mode="append"
    )
    (tmp_path / "plain" / "day=2024-01-15" / "half.parquet.inprogress").write_text(
        "cut off"
    )

    table = Table.open(spark, root, "day")
    table.append(make_df(spark, table.schema, [(2, "y", TUESDAY)]))
    assert collect_rows(table.read()) == [
        (1, "x", MONDAY),
        (1, None, MONDAY),
        (2, "y", TUESDAY),
    ]


def test_missing_columns_in_plain_partitioned_parquet_are_logged(
    spark, tmp_path, caplog
):
    spark.range(1).write.parquet(f"{tmp_path}/day={MONDAY}")
    assert numbers(Table(spark, str(tmp_path), ROW_SCHEMA, "day").existing()) == [None]
    assert "lacks the columns ['n']" in caplog.text


def test_upsert_moves_and_deletes_rows_without_rewriting_other_partitions(spark, table):
    tuesday_files = table.read([TUESDAY]).inputFiles()
    keys_df = make_df(spark, "n long", [(1,), (3,), (9,)])
    rows = [(1, None), (9, None)]
    for _ in range(2):
        upsert(table, keys_df, make_df(spark, ROW_SCHEMA, rows))
        assert collect_rows(table.read()) == [(1, None), (2, TUESDAY), (9, None)]
    assert table.read([TUESDAY]).inputFiles() == tuesday_files


def test_large_partition_is_split_into_multiple_sorted_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    table = Table(session, str(tmp_path / "table"), ROW_SCHEMA, "day", ["n"])
    df = session.range(0, 40_000, 1, 8).select(
        F.xxhash64("id").alias("n"), F.lit(MONDAY)
    )
    table.overwrite(df.toDF("n", "day"))
    files = table.read().inputFiles()
    first_file_values = [n for (n,) in session.read.parquet(files[0]).collect()]
    assert len(files) > 1 and first_file_values == sorted(first_file_values)


def test_small_partitions_of_large_table_get_one_file_each(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    table = Table(session, str(tmp_path / "table"), ROW_SCHEMA, "day")
    day = F.date_add(F.lit(MONDAY), (F.col("id") % 60).cast("int"))
    table.overwrite(
        session.range(0, 60_000, 1, 8).select(F.xxhash64("id"), day).toDF("n", "day")
    )
    assert len(table.read().inputFiles()) == 60


def test_day_of_duplicate_rows_is_distributed_across_tasks_by_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 2_000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    day = F.when(F.col("id") % 8 > 0, MONDAY).otherwise(TUESDAY).alias("day")
    repartitioned_df = layout.gather_days_by_count(
        session.range(0, 8_000, 1, 8).select(day), "day"
    )
    partition_counts = collect_rows(
        repartitioned_df.groupBy("day", F.spark_partition_id()).count(), "day", "count"
    )
    assert partition_counts == [(MONDAY, 1_750)] * 4 + [(TUESDAY, 1_000)]


def test_scratch_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with temporary_scratch(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
    assert scratch.folder.path.startswith(get_checkpoint_dir(spark))
    assert not Path(scratch.folder.path.removeprefix("file:")).exists()
    assert materialize(spark.range(0)).count() == 0


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    files = first_df.inputFiles()
    assert checkpointer.store(first_df.filter("id > 0")).count() == 2
    assert not any(Path(file.removeprefix("file:")).exists() for file in files)


def test_local_mode_defaults_to_temporary_checkpoint_dir(spark, monkeypatch):
    checkpoint_dirs = [None]
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: checkpoint_dirs[-1])
    monkeypatch.setattr(
        SparkContext, "setCheckpointDir", lambda _, path: checkpoint_dirs.append(path)
    )
    assert get_checkpoint_dir(spark) == get_checkpoint_dir(spark)
    assert Path(checkpoint_dirs[-1].removeprefix("file:")).is_dir()


def test_cluster_requires_explicit_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
