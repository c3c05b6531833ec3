"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Each stage's output is written to the shared
checkpoint directory before the next stage reads it, so losing an executor recomputes at most part
of one stage.

See each stage's operator for how it handles nulls, duplicate rows, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curblake.llm.line_dedup import deduplicate_line_runs
from curblake.llm.packing import pack_documents
from curblake.llm.pii import fit_on_corpus, redact_pii
from curblake.llm.quality import filter_quality
from curblake.llm.queries import read_table, training_vocabulary
from curblake.llm.simhash import drop_near_duplicates
from curblake.llm.tokens import ids_crc32
from curblake.sources.scratch import IterationCheckpointer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out empty, short or repetitive documents, and outliers per language and source."""
    return filter_quality(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line runs, keeping the first. Emptied documents form one group downstream."""
    return _refresh_char_count(deduplicate_line_runs(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. No documents are dropped."""
    return _refresh_char_count(redact_pii(docs, fit_on_corpus(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each piece's position, token ids and checksum."""
    vocabulary = training_vocabulary()
    checksum = ids_crc32(spark, F.col("ids"), vocabulary.id_bytes)
    return pack_documents(docs, vocabulary).withColumn("ids_crc32", checksum)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
