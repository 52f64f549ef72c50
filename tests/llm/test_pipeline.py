"""Tests for the corpus pipeline. All insults, keys and benchmark questions are synthetic."""

import pytest
from pyspark.sql.functions import col, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, generate_text
from tests.llm.test_toxicity import generate_document_text
from tillhouse.llm.corpus import WORD_BPE, read_table, tokenizer_path

QUESTION = generate_text(-1, 25)
CLEAN_ROWS = [(i, generate_document_text(i)) for i in range(400) if i % 6] + [
    (405, generate_text(405, 30_000))
]
DIRTY_ROWS = [(i, generate_document_text(i)) for i in range(0, 400, 6)]
DIRTY_ROWS += [
    (401, generate_document_text(1)),
    (407, f"{generate_text(405, 30_000)} and more"),
]
# Matching is case-insensitive only for ASCII letters, so uppercase only those.
DIRTY_ROWS += [(403, f"{generate_text(403, 40)} {QUESTION.encode().upper().decode()}")]


def write_corpus(spark, corpus_dir, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
        | {name: lit("extra") for name in ("score", "secrets", "row", "variant")}
    )
    documents.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = documents.filter("doc_id < 400").select(
        "doc_id", (col("doc_id") % 6 == 0).cast("int").alias("toxic")
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [
        *CLEAN_ROWS,
        *DIRTY_ROWS,
        (404, "my password: hunter2hunter2 é"),
        *EDGE_CASE_ROWS,
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_drops_dirty_documents_and_tokenizes_the_rest(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    retained_rows = {*CLEAN_ROWS, (404, "my password: [SECRET] é"), *EDGE_CASE_ROWS}
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in retained_rows
    ]
    assert sorted_rows(
        corpus_pipeline.run(spark, corpus).select("doc_id", "token_ids").collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_cleaning_stage_preserves_input_columns(spark, corpus, name, stage):
    documents = read_table(spark, corpus, "documents")
    result = stage(spark, documents, corpus)
    assert result.dtypes == documents.dtypes
    assert result.filter(
        "n_chars != length(text) or secrets != 'extra' or score != 'extra'"
    ).isEmpty()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "one text", "web"), (1, "one text", None), (1, "one text", "books")]
    dfs = (
        spark.createDataFrame(data, "doc_id long, text string, others string")
        for data in (rows, rows[::-1])
    )
    first, second = (
        corpus_pipeline.drop_near_duplicates(spark, df.coalesce(1), "").collect()
        for df in dfs
    )
    assert first == second and len(first) == 1
