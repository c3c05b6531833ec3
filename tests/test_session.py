import pytest

from curblake.session import run_concurrently
from curblake.sources.files import Folder
from curblake.sources.scratch import temporary_scratch
from tests.support import Stop


def test_bucketed_scratch_table_aggregates_without_shuffle_and_is_cleaned_up(spark):
    tables_before = spark.catalog.listTables()
    with temporary_scratch(spark) as scratch:
        bucketed_df = scratch.bucketed(
            spark.range(100).selectExpr("id % 10 AS key"), "key", 4
        )
        counts_df = bucketed_df.groupBy("key").count()
        assert sorted(counts_df.collect()) == [(key, 10) for key in range(10)]
        assert (
            "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
        )
        assert spark.catalog.listTables() == tables_before
    assert not Folder(spark, scratch.folder.path).exists()


def test_concurrent_steps_inherit_job_group_and_finish_when_one_fails(spark):
    sc, completed_counts = spark.sparkContext, []

    def fail():
        raise Stop

    def count_and_get_job_group():
        completed_counts.append(spark.range(3).count())
        return sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, count_and_get_job_group, lambda: 7) == [
            "nightly",
            7,
        ]
        with pytest.raises(Stop):
            run_concurrently(spark, fail, count_and_get_job_group)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert completed_counts == [3, 3]
