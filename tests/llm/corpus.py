"""Synthetic documents and helpers for the tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key cut count ids spans decoded licenses fingerprint n_tokens n_words kept group tail "
    "start length n_deleted_lines _salt value rank score query_block"
).split() + ["with.dot"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two  WORDS ",
    " \tlead and\x0btrail\r\n",
    "no\xa0break wide\x1cseparator\x85next",
    "é ́ İΣ ΟΔΟΣ ß ﬁ 信号 😀 \x00 ▁ ▁▁x",
    "it's <|endoftext|> <s> 12345 a-b_c ###",
    " " * 40 + "indented" + " " * 17,
]


def prose(seed: int, n_words: int = 80, longest: int = 8) -> str:
    """Generate a single line of sentences made of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, longest)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


def make_edge_case_rows(long_doc_words: int = 30_000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, duplicate rows and IDs, and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(1, long_doc_words)]))
    return (
        rows
        + [(50, prose(2))] * 2
        + [(50, prose(3)), (None, prose(4)), (None, None), (-7, "x")]
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Count the occurrences of each row, converting lists to tuples so they are hashable."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def assert_extra_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    row = result.first()
    assert len(set(result.columns)) == len(result.columns)
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        overwritten_columns
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
