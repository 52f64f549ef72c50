"""Test each job on the sample corpus against the brute-force references from the operator tests."""

import html
import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import (
    test_decontamination,
    test_near_duplicates,
    test_secrets,
    test_substrings,
)
from tests.llm.corpus import sorted_rows, words
from tests.llm.test_language_model import tokens
from tests.support import data_folder
from tillhouse import cli
from tillhouse.llm import jobs
from tillhouse.llm.corpus import WORD_BPE, tokenizer_path


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


def table(folder, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def texts(folder):
    return table(folder, "documents", "doc_id", "text")


def digest(text):
    return sha256(text.encode()).hexdigest()


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 0


def test_substring_dedup(spark, folder, texts):
    expected = [
        (*row[:3], digest(row[3])) for row in test_substrings.brute_force(texts, 20)
    ]
    assert sorted_rows(
        jobs.dedup_substrings(spark, folder).drop("spans").collect()
    ) == sorted_rows(expected)


def test_bpe_round_trip(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    encoded = (
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in texts
    )
    expected = [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]
    assert sorted_rows(jobs.bpe_round_trip(spark, folder).collect()) == sorted_rows(
        expected
    )


def test_count_word_pieces_via_cli(spark, folder, texts, tmp_path):
    cli.main(
        ["count_word_pieces", folder, "--output", str(tmp_path / "counts.parquet")],
        packages=["llm"],
    )
    counts = table(tmp_path, "counts", "doc_id", "n_words", "n_tokens")
    assert sorted_rows(row[:2] for row in counts) == sorted_rows(
        (doc_id, len(words(text))) for doc_id, text in texts
    )
    assert all(n_tokens >= n_words for _, n_words, n_tokens in counts)


def test_article_extraction(spark, folder):
    def extract_article(page):
        inner_html = re.search("<article>(.*?)(</article>|$)", page, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = table(folder, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted_rows(jobs.extract_articles(spark, folder).collect()) == sorted_rows(
        expected
    )


def test_held_out_toxicity(spark):
    folder = data_folder("sf0.1")
    rows = jobs.rate_toxicity(spark, folder).collect()
    labels = dict(table(folder, "labels", "doc_id", "toxic"))
    assert all(
        row.held_out == is_held_out(row.doc_id, 5)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 9 * confusion_matrix[0, 1]
    )


def test_near_duplicate_clusters(spark, folder, texts):
    expected = test_near_duplicates.brute_force(texts, 3, 90)
    assert sorted_rows(
        jobs.group_near_duplicates(spark, folder).collect()
    ) == sorted_rows(expected)


def test_nearest_neighbour_recall(spark, folder):
    ids, vectors = (
        np.array(column)
        for column in zip(*table(folder, "embeddings", "vec_id", "embedding"))
    )
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in ids[ids % 20 == 0]
        for neighbour_id in ids[ids != query_id][
            np.argsort(-vectors[ids != query_id] @ vectors[ids == query_id][0])[:20]
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.search_embeddings(spark, folder).collect()
    }
    assert len(actual) == len(ground_truth) and len(actual & ground_truth) >= 0.9 * len(
        ground_truth
    )


def test_class_model_scores(spark, folder, texts):
    counts = Counter(
        token
        for doc_id, text in texts
        if not is_held_out(doc_id, 10)
        for token in tokens(text)
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = sorted(jobs.score_with_class_model(spark, folder).collect())
    for row, (doc_id, text) in zip(rows, sorted(texts), strict=True):
        doc_tokens = tokens(text)
        assert row[:5] == (
            doc_id,
            is_held_out(doc_id, 10),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            ),
            abs=1e-7,
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.95


def test_secret_scan(spark, folder, texts):
    def build_expected_row(doc_id, text):
        spans = test_secrets.find_secrets_by_regex(text, group=0)
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest(serialized_spans),
            serialized_spans,
            0,
        )

    assert sorted_rows(jobs.scan_secrets(spark, folder).collect()) == sorted_rows(
        build_expected_row(*row) for row in texts
    )


def test_benchmark_overlap(spark, folder, texts):
    reference_rows = test_decontamination.brute_force(
        texts, table(folder, "benchmark", "item_id", "text"), 10
    )
    expected = [
        (*row[:3], len(row[3]), digest(",".join(row[3])), row[4])
        for row in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert sorted_rows(
        jobs.find_benchmark_overlap(spark, folder).collect()
    ) == sorted_rows(expected)
