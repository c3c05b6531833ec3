from pyspark.sql import functions as F

from curblake.operators.membership import build_bloom_filter, with_bloom_membership
from tests.support import collect_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    without_broadcasts,
):
    key = F.hex("id").alias("key")
    bloom_filter = build_bloom_filter(
        without_broadcasts.range(0, 100_000, 100).select(key), "key", 1_000
    )
    result = with_bloom_membership(
        without_broadcasts.range(100_000).select("id", key),
        "key",
        bloom_filter,
        "marked",
    )
    matched_ids = {n for (n,) in collect_rows(result.filter("marked"), "id")}
    assert matched_ids >= set(range(0, 100_000, 100)) and len(matched_ids) < 1_300
