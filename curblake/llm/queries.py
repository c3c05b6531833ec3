"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings.

Where an operator returns full texts or token ids, its query reports their digests so that runs can
be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curblake.llm.licenses import scan_licenses
from curblake.llm.line_dedup import deduplicate_line_runs
from curblake.llm.main_text import extract_main_text
from curblake.llm.packing import pack_documents
from curblake.llm.pii import detect_pii, fit_on_corpus
from curblake.llm.pii_patterns import BASE_KINDS
from curblake.llm.quality import evaluate_quality
from curblake.llm.search import is_finite_vector, top_inner_products
from curblake.llm.sentence_pieces import encode_pieces
from curblake.llm.simhash import find_near_duplicate_groups
from curblake.llm.token_store import read_token_store, write_token_store
from curblake.llm.tokens import Vocabulary, ids_crc32, resolve_tokenizer_path
from curblake.sources.scratch import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_ID = 2

QUERY_STRIDE = 50
NEIGHBOURS = 5
QUANTISATION_STEPS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_vocabulary() -> Vocabulary:
    """Load the vocabulary used for sequence packing and the token store."""
    return Vocabulary.load(resolve_tokenizer_path(WORD_VOCABULARY), EOS_ID)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that appeared earlier in the corpus from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return deduplicate_line_runs(docs, count_as="n_deleted_lines")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by quantised inner product for every 50th ``vec_id``."""
    quantised = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * QUANTISATION_STEPS)
    )
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    vectors = finite_embeddings.select("vec_id", quantised.alias("embedding"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching sentences."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span.base)
    return detect_pii(docs, fit_on_corpus(docs)).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(serialise_spans(base_spans), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model_path, keep_text=False, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    vocabulary = training_vocabulary()
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary)
    checksum = ids_crc32(spark, F.col("ids"), vocabulary.id_bytes).alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to a token store, read them back and return their offsets and checksums."""
    path = scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir, "documents"), training_vocabulary(), path
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", checksum)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets its language and source thresholds."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "outliers")
