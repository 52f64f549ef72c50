"""Text processing jobs. Each reads its input tables from a corpus directory and reports on every row.

Large outputs, such as deduplicated text and token ids, are reported as digests. The operators return them in full.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tillhouse.llm import (
    alignment,
    bpe,
    decontamination,
    extraction,
    filter_audit,
    language_model,
    near_duplicates,
    neighbours,
    secrets,
    substrings,
    text_filters,
    token_counts,
    toxicity,
    warc,
)
from tillhouse.llm.corpus import (
    BYTE_BPE,
    PIECE_BPE,
    WORD_BPE,
    held_out,
    read_table,
    tokenizer_path,
)
from tillhouse.llm.tokenizer_pair import TokenizerFiles
from tillhouse.scratch import materialize, new_scratch_path, scratch_tables
from tillhouse.settings import RUN_TS


def dedup_substrings(
    spark: SparkSession, corpus_dir: str, window: int = 20
) -> DataFrame:
    """Remove passages that occur earlier in the corpus and summarise what remains of each document."""
    deduped = substrings.remove_duplicate_substrings(
        read_table(spark, corpus_dir, "documents"), window
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        _digest(col("text")).alias("kept_sha256"),
        "spans",
    )


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, reporting the token count and digests of the ids and decoded text."""
    documents = read_table(spark, corpus_dir, "documents")
    return bpe.encode(
        documents, tokenizer_file or tokenizer_path(WORD_BPE), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _digest(col("decoded")).alias("decoded_sha256"),
    )


def count_word_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    vocabulary = token_counts.read_pieces(tokenizer_file or tokenizer_path(BYTE_BPE))
    counts = token_counts.count_tokens(
        read_table(spark, corpus_dir, "documents"), vocabulary
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def extract_articles(
    spark: SparkSession, corpus_dir: str, max_pages: int = 1000
) -> DataFrame:
    """Extract the main text of each web page, using a classifier trained on at most ``max_pages`` pages."""
    pages = read_table(spark, corpus_dir, "pages")
    extracted = extraction.extract_main_text(
        pages, extraction.fit_block_weights(pages, max_pages)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def rate_toxicity(
    spark: SparkSession, corpus_dir: str, max_examples: int = 50_000
) -> DataFrame:
    """Score each document for toxicity. Labels for one in five documents are held out from training."""
    documents, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(documents, labels.filter(~held_out(5)), max_examples)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def group_near_duplicates(
    spark: SparkSession, corpus_dir: str, shingle_size: int = 3, threshold_pct: int = 90
) -> DataFrame:
    """Label each document with the minimum id in its connected component of the Jaccard similarity graph."""
    return near_duplicates.find_duplicate_components(
        read_table(spark, corpus_dir, "documents"), shingle_size, threshold_pct
    )


def search_embeddings(
    spark: SparkSession, corpus_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Search all vectors for the ``k`` nearest neighbours of each vector whose id is divisible by ``query_stride``."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_stride == 0), k
    )


def score_with_class_model(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model. One in ten documents is held out from training."""
    documents = read_table(spark, corpus_dir, "documents")
    model = language_model.fit_class_model(documents.filter(~held_out(10)))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def scan_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Scan each document for credentials. An assignment's span runs from its name to the end of its value."""
    scanned = secrets.find_secrets(
        read_table(spark, corpus_dir, "documents"), with_names=True
    )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    regex_spans = F.filter("secrets", lambda span: span["kind"] != "entropy")
    return scanned.select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        _digest(format_spans(regex_spans)).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("entropy"),
    )


def find_benchmark_overlap(
    spark: SparkSession, corpus_dir: str, window: int = 10
) -> DataFrame:
    """Report benchmark contamination per document, with the matched word count and a summary of matching items."""
    documents, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        _digest(array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def archive_pages(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    revisit_bytes: int = 0,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, then read back, verify and report each record."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, corpus_dir, "pages"), archive_dir, run_ts, revisit_bytes
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )


def align_tokenizers(
    spark: SparkSession,
    corpus_dir: str,
    byte_bpe_file: str | None = None,
    piece_bpe_file: str | None = None,
) -> DataFrame:
    """Align the output of two tokenizers on each document and score the alignment links by document frequency."""
    documents = read_table(spark, corpus_dir, "documents")
    files = TokenizerFiles.read(
        byte_bpe_file or tokenizer_path(BYTE_BPE),
        piece_bpe_file or tokenizer_path(PIECE_BPE),
    )

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(_digest(groups))

    aligned = alignment.align(
        documents, files, alignment.count_pairs(documents, files), hash_groups
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def audit_filter_orders(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report removal metrics per source for each step of every ordering of the five text filters."""
    documents, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    label_flags = labels.groupBy("doc_id").agg(
        expr("any(quality = 1) AS is_good"), expr("any(toxic = 1) AS is_toxic")
    )
    fail_conditions = text_filters.failure_conditions()
    loss_conditions = {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")}
    with scratch_tables(spark) as store:
        metrics = text_filters.compute_document_metrics(documents, store).join(
            label_flags, "doc_id", "left"
        )
        edges = materialize(
            filter_audit.audit_edges(
                metrics, fail_conditions, coalesce("source", lit("")), loss_conditions
            )
        )
    return filter_audit.order_steps(edges, list(fail_conditions))


def _digest(text: Column) -> Column:
    return sha2(text, 256)
