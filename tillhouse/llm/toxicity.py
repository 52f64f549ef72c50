"""Toxicity scoring based on the maximal scoring segments of each text.

A token's score is its log-odds of occurring in a toxic rather than a clean document, minus a small drift.
The odds are smoothed by a mixture of two Dirichlet priors: nearly all terms are neutral, and a few are
abusive. Each token takes the highest score among its word and stems, so that unseen forms of an insult
are detected. Abusive terms tend to repeat, but so do topic words, so term frequency is capped per
document. One linear scan (Ruzzo and Tompa, 1999) finds all maximal segments.

In clean text, segment scores have an exponential tail, so their maximum follows an extreme-value
distribution (Karlin and Altschul, 1990), which gives each segment an E-value for the length of its text.
The surprise (negative log E-value) of all segments with an E-value below 1 is summed and mapped to a probability.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exp,
    lit,
    log1p,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.logistic import fit_logistic, sigmoid
from tillhouse.llm.samples import sample_by_hash
from tillhouse.llm.tasks import (
    Columns,
    let,
    map_batches,
    make_struct_udf,
    with_struct_fields,
)
from tillhouse.llm.words import (
    LETTERS_AND_DIGITS,
    ngram_hashes,
    to_list_array,
    mix64,
    offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    split_words,
)
from tillhouse.scratch import scratch_tables

_STEM_BYTES = (3, 4, 5, 6, 8)
# The neutral prior is given as a total pseudo-count, the abusive prior as (clean, toxic) pseudo-counts.
_NEUTRAL_MENTIONS = 100
_ABUSIVE_PRIOR = (1, 19)
_ABUSIVE_TERMS = 0.001
_LEAST_DOCUMENTS, _MOST_MENTIONS = 2, 4
_COUNT_COLUMNS = ("clean", "toxic", "holders")
# Scores are integers in thousandths of a nat, so that sums are exact regardless of batching.
_UNITS_PER_NAT = 1000
_DRIFT, _FLOOR = 0.4, 0.5
_PRIOR_CURVE = np.array([-4.0, 2.0])

_SEGMENTS_SCHEMA = (
    "n_tokens long, segments array<struct<start: int, end: int, score: double>>"
)


class Lexicon(NamedTuple):
    """Clean count, toxic count and document frequency for each word or stem hash.

    Terms that occur in no toxic example score the same as unseen terms, so they are omitted.
    """

    keys: np.ndarray
    tallies: np.ndarray
    toxic_share: float


class ToxicityModel(NamedTuple):
    """A fitted lexicon with its tail parameters and calibration curve.

    Per token, clean text has ``rate * exp(-decay * (score - floor))`` segments scoring at least ``score``.
    """

    lexicon: Lexicon
    rate: float
    decay: float
    curve: tuple[float, float]


class _TermOccurrences(NamedTuple):
    """Lexicon counts with one entry per (text, term) pair: entry ``i`` adds ``tallies[i]`` to ``keys[term[i]]``.

    ``entries[codes[t]]`` gives the entry indices for token ``t`` and its stems.
    """

    keys: np.ndarray
    term: np.ndarray
    tallies: np.ndarray
    codes: np.ndarray
    entries: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    thin_near_copies: bool = True,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of at most ``max_examples`` labelled ids, using all their terms.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are ignored. Exact duplicates count
    once and are labelled toxic if any copy is. With ``thin_near_copies``, near-duplicates with the same label
    are also removed using MinHash. The tail distribution and probabilities are calibrated on leave-one-out
    scores. A model trained without toxic examples classifies nothing as toxic.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sampled_labels = sample_by_hash(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "doc_id",
        max_examples,
    )
    texts = documents.select("doc_id", col("text").cast("string")).join(
        broadcast(sampled_labels), "doc_id"
    )
    with scratch_tables(documents.sparkSession) as store:
        deduplicated = (
            texts.groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("id", xxhash64("text"))
        )
        examples = store(
            _drop_near_duplicates(store(deduplicated))
            if thin_near_copies
            else deduplicated
        )
        lexicon = _build_lexicon(examples, store)

        def search_leave_one_out(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            index = pd.Index(lexicon.keys)
            for batch in batches:
                yield _search(
                    batch["text"], lexicon, index, batch["toxic"].to_numpy()
                ) | {"toxic": batch["toxic"]}

        scored = store(
            map_batches(
                examples, search_leave_one_out, f"toxic int, {_SEGMENTS_SCHEMA}"
            )
        )
        excess = aggregate(
            "segments", lit(0.0), lambda acc, segment: acc + segment["score"] - _FLOOR
        )
        totals = (
            scored.where("toxic = 0")
            .agg(F.sum("n_tokens"), F.sum(size("segments")), F.sum(excess))
            .first()
        )
        n_tokens, n_segments, excess = (total or 0 for total in totals)
        rate = (n_segments + 1) / (n_tokens + 1)
        decay = (n_segments + 1) / (excess + 1)

        evidence = F.round(
            _log_total_surprise(
                _significant_passages(col("segments"), col("n_tokens"), rate, decay)
            ),
            3,
        )
        rows = np.array(
            sorted(scored.groupBy(evidence, "toxic").count().collect()), float
        ).reshape(-1, 3)
    features = np.column_stack([np.ones(len(rows)), rows[:, 0]])
    coefficients = fit_logistic(
        features, rows[:, 1], rows[:, 2], _PRIOR_CURVE, prior_strength=0.1
    )
    return ToxicityModel(lexicon, rate, decay, tuple(coefficients.tolist()))


def score_toxicity(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability (``score``) and significant ``passages`` (E-value below 1) of each ``text``.

    A passage has token offsets ``start`` and ``end``, a ``score`` in nats, and a ``surprise``, its negative
    log E-value. Null and empty texts have no passages and get the baseline score. Each row is scored
    independently on its full text. Other columns are preserved, except that existing ``score`` and
    ``passages`` columns are overwritten.
    """
    result = score_text(col("text"), model)
    return with_struct_fields(df, result, "score", "passages")


def score_text(text: Column, model: ToxicityModel) -> Column:
    """Return a struct column with the ``score`` and ``passages`` of a text."""

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        index = pd.Index(model.lexicon.keys)
        return (_search(texts, model.lexicon, index) for texts in batches)

    def score_segments(result: Column) -> Column:
        passages = _significant_passages(
            result["segments"], result["n_tokens"], model.rate, model.decay
        )
        logit = model.curve[0] + model.curve[1] * _log_total_surprise(passages)
        return struct(
            (1 / (1 + exp(-logit))).alias("score"), passages.alias("passages")
        )

    return let(
        make_struct_udf(search_batches, _SEGMENTS_SCHEMA)(text.cast("string")),
        score_segments,
    )


def maximal_segments(scores: list[int]) -> list[tuple[int, int, int]]:
    """Find the (start, end, score) of all maximal scoring segments in one pass.

    Each segment points to the nearest earlier one with a lower starting prefix sum, which avoids repeated scans.
    """
    stack: list[tuple[int, int, int, int, int]] = []
    end_sum = 0
    for i, score in enumerate(scores):
        start, start_sum, end_sum = i, end_sum, end_sum + score
        if score <= 0:
            continue
        candidate = len(stack) - 1
        while True:
            while candidate >= 0 and stack[candidate][2] >= start_sum:
                candidate = stack[candidate][4]
            if candidate < 0 or stack[candidate][3] >= end_sum:
                break
            start, _, start_sum, _, predecessor = stack[candidate]
            del stack[candidate:]
            candidate = predecessor
        stack.append((start, i + 1, start_sum, end_sum, candidate))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]


def _significant_passages(
    segments: Column, n_tokens: Column, rate: float, decay: float
) -> Column:
    def with_surprise(segment: Column) -> Column:
        surprise = decay * (segment["score"] - _FLOOR) - log1p(rate * n_tokens)
        return segment.withField("surprise", surprise)

    return F.filter(
        transform(segments, with_surprise), lambda passage: passage["surprise"] > 0
    )


def _log_total_surprise(passages: Column) -> Column:
    return log1p(
        aggregate(passages, lit(0.0), lambda acc, passage: acc + passage["surprise"])
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples, which would otherwise make every rare word of a toxic text look abusive.

    Examples with the same label are near-duplicates if they match in any of four LSH bands of two MinHashes each.
    """

    def compute_band_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = split_words(batch["text"])
            eligible_rows = np.flatnonzero(words.counts() > 4)
            n_shingles = words.counts()[eligible_rows] - 4
            shingles = ngram_hashes(words.hashes(), 5)[
                concat_ranges(words.bounds[eligible_rows], n_shingles)
            ]
            minhashes = [
                np.minimum.reduceat(
                    mix64(shingles + np.uint64(seed)), offsets(n_shingles)[:-1]
                )
                for seed in range(8)
            ]
            columns = {
                name: batch[name].take(eligible_rows) for name in ("id", "toxic")
            }
            for first_hash, second_hash in zip(minhashes[::2], minhashes[1::2]):
                yield columns | {"sign": (first_hash + second_hash).view(np.int64)}

    band_hashes = map_batches(
        examples, compute_band_hashes, "id long, toxic int, sign long"
    )
    min_id = F.min("id").over(Window.partitionBy("sign", "toxic"))
    duplicate_ids = (
        band_hashes.withColumn("first", min_id).where("id != first").select("id")
    )
    return examples.join(broadcast(duplicate_ids), "id", "left_anti")


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's vocabulary index, the word and stem hashes of the vocabulary, and each text's token count."""
    words = split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    codes, hashes = pd.factorize(words.hashes())
    token_indices = np.zeros(len(hashes), np.int64)
    token_indices[codes] = np.arange(len(codes))
    vocabulary = words._replace(
        starts=words.starts[token_indices], ends=words.ends[token_indices]
    )
    return (
        codes,
        np.column_stack([hashes, *map(vocabulary.beginnings, _STEM_BYTES)]).view(
            np.int64
        ),
        words.counts(),
    )


def _count_occurrences(
    codes: np.ndarray, terms: np.ndarray, token_counts: np.ndarray, labels: np.ndarray
) -> _TermOccurrences:
    term_ids, keys = pd.factorize(terms.ravel())
    codes, row_word_pairs = pd.factorize(
        parent_indices(token_counts) * len(terms) + codes
    )
    row, word = np.divmod(row_word_pairs, max(len(terms), 1))
    entries, row_term_pairs = pd.factorize(
        (row[:, None] * len(keys) + term_ids.reshape(terms.shape)[word]).ravel()
    )
    # A short word has identical stems; count them only once.
    is_distinct = np.diff(terms, axis=1, prepend=0) != 0
    term_freqs = np.bincount(
        entries, (np.bincount(codes)[:, None] * is_distinct[word]).ravel()
    )
    row, term = np.divmod(row_term_pairs, max(len(keys), 1))
    counts = np.zeros((len(row_term_pairs), len(_COUNT_COLUMNS)), np.int8)
    counts[np.arange(len(row_term_pairs)), labels[row]], counts[:, -1] = (
        np.minimum(term_freqs, _MOST_MENTIONS),
        1,
    )
    return _TermOccurrences(
        keys, term, counts, codes, entries.reshape(-1, terms.shape[1])
    )


def _build_lexicon(
    examples: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> Lexicon:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            occurrences = _count_occurrences(
                *_extract_terms(batch["text"]), batch["toxic"].to_numpy()
            )
            totals = (
                np.bincount(occurrences.term, column).astype(np.int64)
                for column in occurrences.tallies.T
            )
            yield {"key": occurrences.keys} | dict(zip(_COUNT_COLUMNS, totals))

    terms = map_batches(
        examples, count_terms, "key long, clean long, toxic long, holders long"
    ).groupBy("key")
    terms = terms.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)).where(
        col("holders") >= _LEAST_DOCUMENTS
    )
    terms = store(terms)
    table = (
        terms.where("toxic > 0")
        .select("key", *(col(name).cast("int") for name in _COUNT_COLUMNS))
        .toArrow()
    )
    counts = np.column_stack([table[name].to_numpy() for name in _COUNT_COLUMNS])
    n_clean, n_toxic = terms.agg(
        zeroifnull(F.sum("clean")), zeroifnull(F.sum("toxic"))
    ).first()
    return Lexicon(
        table["key"].to_numpy(), counts, (n_toxic + 1) / (n_clean + n_toxic + 2)
    )


def _search(
    texts: pa.Array, lexicon: Lexicon, index: pd.Index, labels: np.ndarray | None = None
) -> Columns:
    """Find the maximal segments of each text that score at least ``_FLOOR``.

    For training texts, pass ``labels`` to subtract each text's own counts from the lexicon (leave-one-out).
    """
    codes, terms, token_counts = _extract_terms(texts)
    counts = np.pad(lexicon.tallies, ((0, 1), (0, 0)))
    if labels is None:
        entries, lexicon_rows = pd.factorize(index.get_indexer(terms.ravel()))
        entries = entries.reshape(terms.shape)
        counts = counts[lexicon_rows]
    else:
        held_out = _count_occurrences(codes, terms, token_counts, labels)
        codes = held_out.codes
        entries = held_out.entries
        counts = (
            counts[index.get_indexer(held_out.keys)[held_out.term]] - held_out.tallies
        )
    scores = _term_scores(counts, lexicon.toxic_share)[entries].max(axis=1)[codes]

    # A segment never extends past the point where the prefix sum returns to its running minimum. Find those
    # runs for the whole batch at once; a large negative sentinel before each text stops segments spanning texts.
    bounds = offsets(token_counts) + np.arange(len(token_counts) + 1)
    scores = np.insert(scores, offsets(token_counts), -scores[scores > 0].sum() - 1)
    prefix_sums = np.cumsum(scores)
    excess = prefix_sums - np.minimum.accumulate(prefix_sums)
    run_bounds = run_starts(excess > 0)
    candidate_runs = np.flatnonzero(
        np.maximum.reduceat(excess, run_bounds) >= _FLOOR * _UNITS_PER_NAT
    )
    matches = [
        (run_start + start, run_start + end, score)
        for run_start, run_end in zip(
            run_bounds[candidate_runs].tolist(), run_bounds[candidate_runs + 1].tolist()
        )
        for start, end, score in maximal_segments(scores[run_start:run_end].tolist())
        if score >= _FLOOR * _UNITS_PER_NAT
    ]
    start, end, score = np.array(matches, np.int64).reshape(-1, 3).T
    text_start = bounds[np.searchsorted(bounds, start) - 1] + 1
    segments = pa.StructArray.from_arrays(
        [start - text_start, end - text_start, score / _UNITS_PER_NAT],
        ["start", "end", "score"],
    )
    return {
        "n_tokens": token_counts,
        "segments": to_list_array(np.searchsorted(start, bounds), segments),
    }


def _term_scores(counts: np.ndarray, toxic_share: float) -> np.ndarray:
    """Return each term's posterior log-odds relative to the corpus, minus the drift.

    Each distinct (clean, toxic) count pair is scored only once.
    """
    n_clean, n_toxic, doc_freqs = counts.T
    is_informative = (doc_freqs >= _LEAST_DOCUMENTS) & (n_toxic > 0)
    pair_codes, packed = pd.factorize(
        np.where(is_informative, n_clean.astype(np.int64) * 2**32 + n_toxic, 0)
    )
    n_clean, n_toxic = np.divmod(packed, 2**32)
    baseline = min(
        max(round(toxic_share * _NEUTRAL_MENTIONS), 1), _NEUTRAL_MENTIONS - 1
    )
    factors = np.arange(1, (n_clean + n_toxic).max(initial=0) + _NEUTRAL_MENTIONS)
    log_gamma = np.append([0.0, 0.0], np.cumsum(np.log(factors)))

    def apply_prior(
        prior_clean: int, prior_toxic: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood of the counts under a Dirichlet prior, and the posterior mean toxic share."""
        a = n_clean + prior_clean
        b = n_toxic + prior_toxic
        prior_log_beta = (
            log_gamma[prior_clean]
            + log_gamma[prior_toxic]
            - log_gamma[prior_clean + prior_toxic]
        )
        return log_gamma[a] + log_gamma[b] - log_gamma[a + b] - prior_log_beta, b / (
            a + b
        )

    (neutral_ll, neutral_mean), (abusive_ll, abusive_mean) = apply_prior(
        _NEUTRAL_MENTIONS - baseline, baseline
    ), apply_prior(*_ABUSIVE_PRIOR)
    p_toxic = neutral_mean + (abusive_mean - neutral_mean) * sigmoid(
        abusive_ll - neutral_ll + math.log(_ABUSIVE_TERMS)
    )
    log_odds = np.log(p_toxic / (1 - p_toxic)) - math.log(
        baseline / (_NEUTRAL_MENTIONS - baseline)
    )
    return np.rint((log_odds - _DRIFT) * _UNITS_PER_NAT).astype(np.int64)[pair_codes]
