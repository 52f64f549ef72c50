"""Tests for toxicity scoring. All insults are made-up nonsense words."""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, generate_text
from tillhouse.llm import toxicity

INSULTS = ("grobble", "grobbler", "snark", "Blorf")


def generate_document_text(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randrange(10, 400), syllables=2).split()
    for _ in range(rng.randrange(1, 5) if doc_id % 6 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i % 6 == 0)) for i in range(500)] + [
        (None, 1),
        (1, None),
        (6, 1),
        (900, 0),
    ]
    rows = [(i, generate_document_text(i)) for i in range(500)] + EDGE_CASE_ROWS
    return toxicity.fit_toxicity(
        documents(spark, rows, "toxic"), create_labels_df(spark, labels)
    )


def best_segments(scores, offset=0):
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    score, _, start, end = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    before = best_segments(scores[:start], offset)
    after = best_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end, score), *after]


@given(st.lists(st.integers(-5, 5), max_size=18))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert toxicity.maximal_segments(scores) == best_segments(scores)


def extract_terms(text):
    """Return one set per token, containing the full word and its prefix stems."""
    tokens = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").lower().encode())
    return [
        {("word", word), *(word[:size] for size in (3, 4, 5, 6, 8))} for word in tokens
    ]


def reference_term_scores(examples):
    """Return a function that scores a term in thousandths of a nat, directly from the two Dirichlet priors."""
    class_counts = (Counter(), Counter())
    doc_freq = Counter()
    for text, label in examples:
        term_freq = Counter(term for terms in extract_terms(text) for term in terms)
        class_counts[label].update(
            {term: min(count, 4) for term, count in term_freq.items()}
        )
        doc_freq.update(term_freq.keys())
    n_clean, n_toxic = (
        sum(count for term, count in counts.items() if doc_freq[term] > 1)
        for counts in class_counts
    )
    base_rate_pct = round(100 * (n_toxic + 1) / (n_clean + n_toxic + 2))

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def score_term(term):
        a, b = (
            counts[term] * (doc_freq[term] > 1 and class_counts[1][term] > 0)
            for counts in class_counts
        )
        priors = ((100 - base_rate_pct, base_rate_pct, 1), (1, 19, 0.001))
        weights = [
            odds * math.exp(log_beta(a + x, b + y) - log_beta(x, y))
            for x, y, odds in priors
        ]
        p_toxic = sum(
            weight * (b + y) / (a + b + x + y)
            for weight, (x, y, _) in zip(weights, priors)
        ) / sum(weights)
        return round(
            1000
            * (
                math.log(
                    p_toxic / (1 - p_toxic) * (100 - base_rate_pct) / base_rate_pct
                )
                - 0.4
            )
        )

    return score_term


def test_passages_and_scores_match_brute_force(spark):
    examples = [(generate_document_text(i), int(i % 6 == 0)) for i in range(120)]
    rows, labels = (
        [(i, example[field]) for i, example in enumerate(examples)] for field in (0, 1)
    )
    model = toxicity.fit_toxicity(
        documents(spark, rows), create_labels_df(spark, labels), thin_near_copies=False
    )
    rng = random.Random(1)
    score_term = reference_term_scores(examples)
    vocabulary = [
        *generate_text(1, 60, syllables=2).split(),
        *INSULTS,
        "grobbled",
        "unseen",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(70))) for _ in range(60)]

    scored = toxicity.score_toxicity(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    for row in scored:
        scores = [max(map(score_term, terms)) for terms in extract_terms(row.text)]
        length_penalty = math.log1p(model.rate * len(scores))
        candidates = (
            (a, b, model.decay * (s / 1000 - 0.5) - length_penalty)
            for a, b, s in best_segments(scores)
        )
        passages = [passage for passage in candidates if passage[2] > 0]
        assert [
            (p.start, p.end, pytest.approx(p.surprise)) for p in row.passages
        ] == passages
        logit = model.curve[0] + model.curve[1] * math.log1p(
            sum(surprise for _, _, surprise in passages)
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))
    assert {0, 1, 2} <= {len(row.passages) for row in scored}


def test_classifies_held_out_documents_accurately(spark, model):
    rows = toxicity.score_toxicity(
        documents(spark, [(i, generate_document_text(i)) for i in range(1000, 1600)]),
        model,
    ).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 6 == 0) for row in rows) >= 594


def test_detects_toxic_passages_at_both_ends_of_long_document(spark, model):
    text = f"{generate_text(1, 100, 2)} snark, BLORF! {generate_text(2, 200_000, 2)} grobble grobbling"
    row = toxicity.score_toxicity(documents(spark, [(1, text)]), model).first()
    top_passages = sorted(
        sorted(row.passages, key=lambda passage: passage.surprise)[-2:]
    )
    assert row.score > 0.5 and [passage[:2] for passage in top_passages] == [
        (100, 102),
        (200_102, 200_104),
    ]


def test_learns_insult_from_two_documents_but_not_from_repetition_in_one(spark):
    suffixes = {6: " Wuzzle wuzzles" * 2, 12: " wuzzle" * 4, 18: " jabberwock" * 50}
    train_df = documents(
        spark,
        [(i, generate_document_text(i) + suffixes.get(i, "")) for i in range(300)],
    )
    model = toxicity.fit_toxicity(
        train_df, create_labels_df(spark, [(i, int(i % 6 == 0)) for i in range(300)])
    )
    held_out_rows = [
        (1, f"{generate_document_text(1001)} wuzzled wuzzling"),
        (2, f"{generate_document_text(1001)} jabberwock jabberwock"),
    ]
    scores = dict(
        toxicity.score_toxicity(documents(spark, held_out_rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] > 0.5 > scores[2]


def test_edge_case_rows_are_non_toxic_and_preserve_columns(spark, model):
    rows = toxicity.score_toxicity(
        documents(spark, EDGE_CASE_ROWS, "score", "segments"), model
    ).collect()
    assert sorted_rows((row.doc_id, row.text) for row in rows) == sorted_rows(
        EDGE_CASE_ROWS
    )
    assert all(
        0 < row.score < 0.5 and row.passages == [] and row.segments == "extra"
        for row in rows
    )


@pytest.mark.parametrize("labels", [[], [(i, 0) for i in range(30)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    df = documents(spark, [(i, generate_document_text(i)) for i in range(60)])
    model = toxicity.fit_toxicity(df, create_labels_df(spark, labels))
    assert toxicity.score_toxicity(df, model).filter("score >= 0.5").isEmpty()
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []
