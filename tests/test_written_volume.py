"""Compaction and merges avoid unnecessary writes and shuffles."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from curblake.operators.dedup import to_silver
from curblake.plans import compaction
from curblake.plans.online_compaction import compact_while_landing
from curblake.plans.silver import load_ingest_days
from curblake.sources.scratch import ScratchDir, materialize
from curblake.sources.table import Table
from tests.support import collect_rows
from tests.test_shuffle_volume import make_pings, measure_shuffle_bytes

PINGS_PER_DAY = 8_640


def list_parquet_files(table: Table) -> list[Path]:
    return sorted(Path(table.root.path).rglob("*.parquet"))


@pytest.fixture
def silver(spark, lake) -> Table:
    """Write three full date partitions and a partial fourth, each as several Snappy files."""
    silver_df = to_silver(make_pings(spark, 0, 3 * PINGS_PER_DAY + 100)).repartition(3)
    silver_df.write.partitionBy("event_date").parquet(
        lake.silver.root.path, compression="snappy"
    )
    return lake.silver


@pytest.fixture
def copied_rows(monkeypatch) -> list[int]:
    """Record the row count of each materialized scratch table that has a payload column."""
    row_counts = []
    original_materialize = ScratchDir.materialize

    def materialize_and_count(scratch, df, *codec):
        materialized_df = original_materialize(scratch, df, *codec)
        if "payload" in materialized_df.columns:
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ScratchDir, "materialize", materialize_and_count)
    return row_counts


def test_compaction_avoids_shuffle_when_partitions_fit_in_one_file(spark, silver):
    expected = collect_rows(silver.read())
    baseline = measure_shuffle_bytes(
        spark, lambda: materialize(silver.read().repartition("event_id"))
    )
    assert (
        measure_shuffle_bytes(spark, lambda: compaction.compact(silver))
        < 0.2 * baseline
    )
    assert collect_rows(silver.read()) == expected
    assert [path.suffixes[-2] for path in list_parquet_files(silver)] == [".zstd"] * 4
    for path in list_parquet_files(silver):
        timestamps = pq.ParquetFile(path).read()["event_timestamp"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_multi_job_compaction_uses_one_task_per_partition(
    silver, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "DAYS_PER_JOB", 2)
    compacted_table = compaction.compact_into(silver, str(tmp_path / "copy"))
    assert collect_rows(compacted_table.read()) == collect_rows(silver.read())
    # File names encode the job and task, so distinct names imply distinct tasks.
    file_names = [path.name for path in list_parquet_files(compacted_table)]
    assert len(file_names) == len(set(file_names)) == 4


def test_load_writes_partitions_once_with_zstd(spark, silver, tmp_path, copied_rows):
    make_pings(spark, -2_000, 0).write.parquet(str(tmp_path / "bronze"))
    bronze_df = spark.read.parquet(str(tmp_path / "bronze"))
    old_files = set(list_parquet_files(silver))
    expected = collect_rows(silver.read().unionByName(to_silver(bronze_df)))
    load_ingest_days(silver, bronze_df)
    assert collect_rows(silver.read()) == expected and sum(copied_rows) == 0
    assert {
        path.suffixes[-2] for path in set(list_parquet_files(silver)) - old_files
    } == {".zstd"}


def test_online_compaction_does_not_copy_materialized_batches(
    spark, silver, tmp_path, copied_rows
):
    earlier_arrivals_df = make_pings(spark, 0, 10, delay=30)
    make_pings(spark, -2_000, 0).union(earlier_arrivals_df).write.parquet(
        str(tmp_path / "bronze")
    )
    bronze_df = spark.read.parquet(str(tmp_path / "bronze"))
    expected = collect_rows(
        to_silver(silver.read().drop("event_date").unionByName(bronze_df))
    )
    report_df = compact_while_landing(silver, [bronze_df], are_stored=True)
    assert set(collect_rows(report_df, "status")) == {("PASS",)}
    assert collect_rows(silver.read()) == expected and sum(copied_rows) < 100
