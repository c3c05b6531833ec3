import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curblake.llm import queries, queries_sql
from curblake.llm.tokens import unpack_ids
from curblake.sources.scratch import materialize
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_table


def test_each_stage_transforms_previous_stage_output(spark, library_ids):
    shared_text = prose(20)
    long_text = prose(21, 4_000)
    # The email address is synthetic.
    rows = make_edge_case_rows(3_000) + [
        (100, prose(22).replace(" ", " | ")),
        (101, f"{prose(23)}\n{shared_text}"),
        (102, f"{shared_text}\n{prose(24)}"),
        (103, shared_text),
        (107, shared_text),
        (104, long_text),
        (105, f"{long_text} Indeed."),
        (106, f"{prose(25)} Ask a.b@example.com now."),
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    schema, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = collect_multiset(docs, "doc_id"), materialize(
            stage(spark, docs, "")
        )
        dropped_ids.append(
            {doc_id for (doc_id,) in input_ids - collect_multiset(docs, "doc_id")}
        )
        assert (
            docs.dtypes == schema and docs.filter("n_chars <> length(text)").isEmpty()
        )
        assert_extra_columns_preserved(docs)
    assert dropped_ids == [{*range(11), -7, None, 100}, set(), {50, 105, 107}, set()]

    texts = dict(docs.select("doc_id", "text").collect())
    assert (texts[102], texts[103]) == (prose(24), "")
    assert texts[106] == f"{prose(25)} Ask <EMAIL> now."
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").orderBy("start").collect()
    for doc_id in (102, 104, 106):
        packed = b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        assert unpack_ids(packed, 2).tolist() == library_ids(texts[doc_id])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.quality_verdicts, queries_sql.BASE_QUALITY_COUNTS),
    ],
    ids=["nearest_embeddings", "base_quality_counts"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.sql(statement).to_arrow_table()
    assert_same_table(
        query(spark, sample_dir).select(expected.column_names).toArrow(), expected
    )
