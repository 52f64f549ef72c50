import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    words,
)
from tillhouse.llm.language_model import fit_class_model, score_texts
from tillhouse.llm.word_classes import class_bigrams, exchange_clustering
from tillhouse.llm.words import split_words

SMALL_MODEL_PARAMS = {
    "n_classes": 6,
    "seed_words": 30,
    "ending_groups": 16,
    "common_words": 40,
}
WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(8)] for prefix in ("Who", "does", "what")
]


def generate_sentences(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(class_words)
        for _ in range(rng.randrange(1, 30))
        for class_words in WORD_CLASSES
    )


def tokens(text):
    return [*words(lower_ascii(text)), None]


def run_scoring(spark, rows, model):
    return score_texts(
        documents(spark, rows, "score", "word", "count"), model
    ).collect()


@pytest.mark.parametrize(
    "training", [[(n, generate_text(n, 50)) for n in range(40)] + EDGE_CASE_ROWS, []]
)
def test_counts_and_base_scores_match_brute_force(spark, training):
    model = fit_class_model(documents(spark, training), **SMALL_MODEL_PARAMS)
    counts = Counter(token for _, text in training for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = [(1, generate_text(1, 50))] * 3 + [
        (2, generate_text(99, 100_000)),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (
            str(doc_id),
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in doc_tokens),
        )
        for doc_id, doc_tokens in ((doc_id, tokens(text)) for doc_id, text in rows)
    ]
    result = run_scoring(spark, rows, model)
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in result
    )
    assert model.tokens == counts.total() and all(
        -math.inf < row.score < 0 for row in result
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], abs=1e-6)) for row in sorted(expected)
    ]
    assert run_scoring(spark, [], model) == []


def test_held_out_perplexity_is_near_optimal_and_reversed_text_scores_below_baseline(
    spark,
):
    model = fit_class_model(
        documents(spark, [(n, generate_sentences(n)) for n in range(300)]),
        **SMALL_MODEL_PARAMS,
    )
    text = " ".join(generate_sentences(n) for n in range(1000, 1020))
    original_row, reversed_row = run_scoring(spark, [(1, text)], model) + run_scoring(
        spark, [(2, " ".join(text.split()[::-1]))], model
    )
    assert (
        8 <= original_row.perplexity < 8.5
        and reversed_row.score < reversed_row.base_score < original_row.score
    )


def test_next_token_probabilities_sum_to_one(spark):
    model = fit_class_model(
        documents(spark, [(n, generate_sentences(n)) for n in range(50)]),
        **SMALL_MODEL_PARAMS,
    )
    class_counts = np.bincount(model.common.labels, model.common_counts + 0.1, 6)
    class_counts[0] = model.texts + 0.1
    class_counts[np.unique(model.common.by_ending)] += 0.1
    assert 10**model.steps @ class_counts == pytest.approx(np.ones(6))


@pytest.mark.parametrize("common_words, sweeps", [(12, 1), (100, 2)])
def test_non_seed_words_are_clustered_correctly_and_scores_match_brute_force(
    spark, common_words, sweeps
):
    training = [(n, generate_sentences(n)) for n in range(200)] + EDGE_CASE_ROWS
    model = fit_class_model(documents(spark, training), 5, 12, 1, sweeps, common_words)
    class_by_hash, (oov_class,) = (
        dict(model.vocabulary.select("word", "word_class").collect()),
        model.common.by_ending,
    )

    def get_class(token):
        return (
            class_by_hash.get(
                int(split_words(pa.array([token])).hashes().view(np.int64)[0]),
                oov_class,
            )
            if token
            else 0
        )

    classes = [
        {get_class(word.lower()) for word in class_words}
        for class_words in WORD_CLASSES
    ]
    assert sum(map(len, classes)) == len(set.union(*classes))

    token_counts = Counter(token for _, text in training for token in tokens(text))
    class_counts = Counter({oov_class: 0.1})
    class_by_token = {token: get_class(token) for token in token_counts}
    bigram_counts = Counter(
        pair
        for _, text in training
        for pair in pairwise(map(class_by_token.get, [None, *tokens(text)]))
    )
    for token, count in token_counts.items():
        class_counts[class_by_token[token]] += count + 0.1

    def compute_log_prob(prev_token, token):
        a, b = get_class(prev_token), get_class(token)
        transition_prob = (
            bigram_counts[a, b] + class_counts[b] / class_counts.total()
        ) / (sum(bigram_counts[a, next_class] for next_class in range(5)) + 1)
        return math.log10(
            transition_prob * (token_counts[token] + 0.1) / class_counts[b]
        )

    texts = [
        generate_sentences(1000),
        " ".join(generate_sentences(1001).split()[::-1]),
        "never seen who1 before",
        "lone",
        None,
    ]
    expected = [
        sum(compute_log_prob(*pair) for pair in pairwise([None, *tokens(text)]))
        for text in texts
    ]
    assert [
        row.score for row in sorted(run_scoring(spark, list(enumerate(texts)), model))
    ] == pytest.approx(expected)


def test_exchange_clustering_reaches_local_optimum():
    bigrams = np.random.default_rng(3).poisson(2, (12, 12)).astype(float)

    def compute_log_likelihood(classes):
        counts = class_bigrams(bigrams, classes, 4)
        joint_term, column_term, row_term = (
            (x * np.log(np.maximum(x, 1))).sum()
            for x in (counts, counts.sum(0), counts.sum(1))
        )
        return joint_term - column_term - row_term

    classes = exchange_clustering(bigrams, 4)
    for word in range(1, 12):
        for target_class in range(1, 4):
            assert (
                compute_log_likelihood(
                    np.where(np.arange(12) == word, target_class, classes)
                )
                <= compute_log_likelihood(classes) + 1e-9
            )
