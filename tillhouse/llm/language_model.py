"""Text scoring with a class-based bigram model (Brown et al., 1992).

The probability of a word is P(class | previous class) * P(word | class). Classes are learned by exchange
clustering on the bigram counts of the full training corpus, in two phases. The first uses a fixed-size
matrix, in which the most frequent words have their own entries and the rest are bucketed by suffix. In the
second, Spark counts the classes adjacent to every vocabulary word, and each word is reassigned to its
best-fitting class (Uszkoreit and Brants, 2008).

The vocabulary remains a Spark DataFrame. Only the most frequent words are shipped to tasks; the counts and
classes of the remaining (rare) words are looked up with a join.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    log10,
    struct,
    zeroifnull,
)

from tillhouse.llm.samples import top_n_by_count
from tillhouse.llm.tasks import (
    DOCUMENT_KEY,
    Columns,
    with_document_key,
    map_batches,
    map_groups,
)
from tillhouse.llm.word_classes import (
    class_bigrams,
    exchange_clustering,
    batch_reassign_classes,
)
from tillhouse.llm.words import (
    to_list_array,
    offsets,
    run_starts,
    split_words,
    segment_sums,
)
from tillhouse.scratch import materialize, scratch_tables

SMOOTHING = 0.1

_END_LABEL = 0
_SUFFIX_BYTES = 3
_MAX_BUFFERED_WORDS = 2_000_000

_WORD_COUNTS_SCHEMA = "word long, ending int, count long"
_NEIGHBOURS_SCHEMA = "word long, slots array<int>, counts array<long>"
# A word missing from the task's lexicon, with the provisional classes the task used. ``previous`` is set if the
# preceding word is also missing, and ``after`` is null if the next word is.
_RARE_WORDS_FIELD = "rare array<struct<word: long, previous: long, before: short, own: short, after: short>>"
_PARTIAL_SCORES_SCHEMA = f"doc_id long, variant long, n_tokens long, n_known long, word_part double, class_part double, {_RARE_WORDS_FIELD}"


class _Lexicon(NamedTuple):
    """Task-side lookup from ``words`` to ``labels``, with a fallback label by suffix for all other words."""

    words: np.ndarray
    labels: np.ndarray
    by_ending: np.ndarray


class _EncodedBatch(NamedTuple):
    """A batch's word hashes, lexicon ranks (-1 if missing) and label sequence, with end labels around each text."""

    hashes: np.ndarray
    ranks: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray

    def places(self) -> np.ndarray:
        """Return the position of each word in the label sequence."""
        return np.flatnonzero(self.sequence != _END_LABEL)

    def rare(self) -> pa.ListArray:
        """Return the out-of-lexicon words of each text, with their context."""
        rare_indices = np.flatnonzero(self.ranks < 0)
        positions = self.places()[rare_indices]
        is_rare = np.zeros(len(self.sequence), bool)
        is_rare[positions] = True
        previous_words = pa.array(
            self.hashes[rare_indices - 1], mask=~is_rare[positions - 1]
        )
        next_labels = pa.array(
            self.sequence[positions + 1], mask=is_rare[positions + 1]
        )
        fields = [
            self.hashes[rare_indices],
            previous_words,
            self.sequence[positions - 1],
            self.sequence[positions],
            next_labels,
        ]
        entries = pa.StructArray.from_arrays(
            fields, ["word", "previous", "before", "own", "after"]
        )
        return to_list_array(np.searchsorted(rare_indices, self.bounds), entries)


class ClassModel(NamedTuple):
    """A fitted model, where ``steps[a, b]`` is log10 P(class b | class a) minus log10 of the smoothed size of ``b``.

    ``vocabulary`` holds the ``count`` and ``word_class`` of every training word, keyed by its hash in ``word``.
    """

    vocabulary: DataFrame
    common: _Lexicon
    common_counts: np.ndarray
    steps: np.ndarray
    texts: int
    tokens: int
    types: int


def fit_class_model(
    documents: DataFrame,
    n_classes: int = 64,
    seed_words: int = 2048,
    ending_groups: int = 1024,
    n_sweeps: int = 1,
    common_words: int = 1 << 19,
) -> ClassModel:
    """Fit the model by counting and clustering all words. Texts are ASCII-lowercased and get one end token each.

    The top ``seed_words`` words are clustered to convergence; the rest are reassigned in ``n_sweeps`` corpus passes.
    ``common_words`` limits the lexicon shipped to tasks. Null texts count as empty and long texts are not truncated.
    Duplicate rows are counted each time, and empty input produces a uniform model.
    """
    if n_classes < 2:
        raise ValueError("the end of a text and the words need a class each")
    texts = with_document_key(documents).select("text")
    with scratch_tables(documents.sparkSession) as store:
        by_word = map_batches(
            texts,
            lambda batches: _count_words(batches, ending_groups),
            _WORD_COUNTS_SCHEMA,
        ).groupBy("word")
        vocabulary = store(
            by_word.agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))
        )
        seeds = (
            top_n_by_count(vocabulary, "count", "word", seed_words)
            .toArrow()["word"]
            .to_numpy()
        )
        labels = np.arange(1 + len(seeds) + ending_groups)
        bigrams = _count_bigrams(
            texts,
            _Lexicon(seeds, labels[1:-ending_groups], labels[-ending_groups:]),
            len(labels),
        )
        classes = exchange_clustering(bigrams, n_classes)
        transitions = class_bigrams(bigrams, classes, n_classes)
        lexicon = _Lexicon(seeds, classes[1:-ending_groups], classes[-ending_groups:])
        vocabulary = _assign_initial_classes(vocabulary, lexicon)

        for _ in range(max(n_sweeps, 1)):
            vocabulary = materialize(
                _run_exchange_sweep(texts, vocabulary, lexicon, len(seeds), transitions)
            )
            top_words = top_n_by_count(
                vocabulary, "count", "word", max(common_words, seed_words)
            ).toArrow()
            lexicon = lexicon._replace(
                words=top_words["word"].to_numpy(),
                labels=top_words["word_class"].to_numpy(),
            )
            transitions = _count_transitions(
                texts, vocabulary, lexicon, n_classes, store
            )

    types_per_class = np.zeros(n_classes)
    for word_class, count in vocabulary.groupBy("word_class").count().collect():
        types_per_class[word_class] = count
    # Reserve probability mass for one unseen word in each class that unseen words can map to.
    is_open_class = np.bincount(lexicon.by_ending, minlength=n_classes) > 0
    class_sizes = transitions.sum(axis=0) + SMOOTHING * (
        types_per_class + is_open_class
    )
    class_sizes[_END_LABEL] += SMOOTHING
    transition_probs = (transitions + class_sizes / class_sizes.sum()) / (
        transitions.sum(axis=1, keepdims=True) + 1
    )
    transition_scores = np.log10(
        np.maximum(transition_probs, 1e-300) / np.maximum(class_sizes, SMOOTHING)
    )
    n_texts = int(transitions[:, _END_LABEL].sum())
    totals = n_texts, int(transitions.sum()), int(types_per_class.sum()) + (n_texts > 0)
    return ClassModel(
        vocabulary, lexicon, top_words["count"].to_numpy(), transition_scores, *totals
    )


def score_texts(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score`` (log10 probability) and ``perplexity`` for each row.

    ``base_score`` is a unigram baseline with the same smoothing. Words are matched by 64-bit hash, and unseen
    words fall back to the class of their suffix. A null or empty text is scored as a single end token. Each
    row is scored on its own full text, regardless of length, even if its id is null or duplicated. Other
    columns are ignored, and empty input produces empty output.
    """
    lexicon, common_counts, transition_scores, n_texts = model[1:5]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        log_counts = np.append(
            np.log10(common_counts + SMOOTHING), math.log10(SMOOTHING)
        )
        for batch, encoded in _read(batches, lexicon):
            _, ranks, sequence, bounds = encoded
            n_tokens = np.diff(bounds) + 1
            yield {
                "doc_id": batch["doc_id"],
                "variant": batch["variant"],
                "n_tokens": n_tokens,
                "n_known": segment_sums(ranks >= 0, bounds) + (n_texts > 0),
                "word_part": segment_sums(log_counts[ranks], bounds)
                + math.log10(n_texts + SMOOTHING),
                "class_part": segment_sums(
                    transition_scores[sequence[:-1], sequence[1:]], offsets(n_tokens)
                ),
                "rare": encoded.rare(),
            }

    score_lookup = from_json(
        lit(str(transition_scores.ravel().tolist())), "array<double>"
    )
    with scratch_tables(documents.sparkSession) as store:
        partial_scores = store(
            map_batches(
                with_document_key(documents), score_batches, _PARTIAL_SCORES_SCHEMA
            )
        )
        # Rare words were scored as unseen. Correct the scores of those found in the full vocabulary.
        corrections = _look_up_rare_words(
            partial_scores.select(*DOCUMENT_KEY, inline("rare")), model.vocabulary
        ).select(
            *DOCUMENT_KEY,
            log10(col("count") / SMOOTHING + 1).alias("gain"),
            sum(
                zeroifnull(sign * score_lookup[cell])
                for cell, sign in _bigram_corrections(len(transition_scores))
            ).alias("shift"),
        )
        partial_columns = ("n_tokens", "n_known", "word_part", "class_part")
        merged = (
            partial_scores.drop("rare")
            .unionByName(corrections, allowMissingColumns=True)
            .groupBy(DOCUMENT_KEY)
        )
        merged = merged.agg(
            *(F.max(name).alias(name) for name in partial_columns),
            F.count("n_tokens").alias("copies"),
            F.count("gain").alias("found"),
            *(
                coalesce(F.sum(name), lit(0.0)).alias(name)
                for name in ("gain", "shift")
            ),
        )
        word_score = col("word_part") + col("gain") / col("copies")
        base_score = word_score - col("n_tokens") * math.log10(
            model.tokens + SMOOTHING * (model.types + 1)
        )
        total_score = word_score + col("class_part") + col("shift") / col("copies")
        return materialize(
            merged.withColumn("copy", explode(F.sequence(lit(1), "copies"))).select(
                "doc_id",
                "n_tokens",
                expr("n_known + found div copies").alias("n_known"),
                base_score.alias("base_score"),
                total_score.alias("score"),
                F.pow(10.0, -total_score / col("n_tokens")).alias("perplexity"),
            )
        )


def _count_words(
    batches: Iterator[pa.RecordBatch], ending_groups: int
) -> Iterator[Columns]:
    """Yield partial word counts for a task, flushing whenever the buffer exceeds ``_MAX_BUFFERED_WORDS``."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        summed = (
            pa.concat_tables(tables)
            .group_by(["word", "ending"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return summed.rename_columns({"count_sum": "count"})

    def to_columns(table: pa.Table) -> Columns:
        return {name: table[name].to_numpy() for name in table.column_names}

    buffer: list[pa.Table] = []
    for batch in batches:
        words = split_words(batch["text"], lower=True)
        suffix_buckets = words.endings(_SUFFIX_BYTES) % np.uint64(ending_groups)
        occurrences = {
            "word": words.hashes().view(np.int64),
            "ending": suffix_buckets,
            "count": np.ones(len(suffix_buckets), np.int64),
        }
        buffer.append(sum_counts([pa.table(occurrences)]))
        if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
            yield to_columns(sum_counts(buffer))
            buffer = []
    if buffer:
        yield to_columns(sum_counts(buffer))


def _read(
    batches: Iterator[pa.RecordBatch], lexicon: _Lexicon
) -> Iterator[tuple[pa.RecordBatch, _EncodedBatch]]:
    index = pd.Index(lexicon.words)
    labels = np.append(lexicon.labels, lexicon.by_ending)
    for batch in batches:
        words = split_words(batch["text"], lower=True)
        hashes = words.hashes().view(np.int64)
        ranks = index.get_indexer(hashes)
        suffix_buckets = (
            words.endings(_SUFFIX_BYTES) % np.uint64(len(lexicon.by_ending))
        ).astype(np.int64)
        sequence = np.insert(
            labels[np.where(ranks < 0, len(index) + suffix_buckets, ranks)],
            words.bounds,
            _END_LABEL,
        )
        yield batch, _EncodedBatch(hashes, ranks, sequence, words.bounds)


def _count_bigrams(texts: DataFrame, lexicon: _Lexicon, n_labels: int) -> np.ndarray:
    """Return the ``n_labels`` by ``n_labels`` matrix of label bigram counts."""
    return _merge_bigram_counts(
        _count_partial_bigrams(texts, lexicon, n_labels, with_rare=False), n_labels
    )


def _count_transitions(
    texts: DataFrame,
    vocabulary: DataFrame,
    lexicon: _Lexicon,
    n_classes: int,
    store: Callable[[DataFrame], DataFrame],
) -> np.ndarray:
    """Return the matrix of class transition counts, using each word's class from the full vocabulary."""
    partial_counts = store(
        _count_partial_bigrams(texts, lexicon, n_classes, with_rare=True)
    )
    deltas = (
        struct(cell.alias("cell"), lit(sign).alias("count"))
        for cell, sign in _bigram_corrections(n_classes)
    )
    corrections = _look_up_rare_words(
        partial_counts.select(inline("rare")), vocabulary
    ).select(inline(array(*deltas)))
    return _merge_bigram_counts(
        partial_counts.select("cell", "count").union(corrections), n_classes
    )


def _count_partial_bigrams(
    texts: DataFrame, lexicon: _Lexicon, n_labels: int, with_rare: bool
) -> DataFrame:
    """Return each task's ``count`` per ``cell`` of the label bigram matrix, plus its rare words if ``with_rare``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_labels * n_labels, np.int64)
        for _, encoded in _read(batches, lexicon):
            np.add.at(
                counts, encoded.sequence[:-1] * n_labels + encoded.sequence[1:], 1
            )
            if with_rare:
                yield {"rare": encoded.rare()}
        cells = np.flatnonzero(counts)
        yield {"cell": cells, "count": counts[cells]}

    return map_batches(
        texts, count_partition, f"cell int, count long, {_RARE_WORDS_FIELD}"
    )


def _merge_bigram_counts(partial_counts: DataFrame, n_labels: int) -> np.ndarray:
    cells, counts = (
        partial_counts.dropna(subset="cell")
        .groupBy("cell")
        .sum("count")
        .toArrow()
        .columns
    )
    return (
        np.bincount(cells.to_numpy(), counts.to_numpy(), n_labels * n_labels)
        .reshape(n_labels, n_labels)
        .astype(float)
    )


def _look_up_rare_words(rare_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Left-join rare words to the vocabulary to add ``count``, ``word_class`` and ``previous_class``."""
    previous_classes = vocabulary.select(
        col("word").alias("previous"), col("word_class").alias("previous_class")
    )
    with_previous = rare_words.dropna(subset="previous").join(
        previous_classes, "previous", "left"
    )
    return with_previous.unionByName(
        rare_words.where("previous IS NULL"), allowMissingColumns=True
    ).join(vocabulary, "word", "left")


def _bigram_corrections(n_classes: int) -> list[tuple[Column, int]]:
    """Return ``(cell, sign)`` for a rare word's incoming and outgoing bigrams: 1 for actual, -1 for provisional."""
    previous, current, following = (
        col(name).cast("int") for name in ("before", "own", "after")
    )
    actual_previous = coalesce("previous_class", previous)
    actual_current = coalesce("word_class", current)
    actual = (
        actual_previous * n_classes + actual_current,
        actual_current * n_classes + following,
    )
    provisional = (previous * n_classes + current, current * n_classes + following)
    return [(cell, 1) for cell in actual] + [(cell, -1) for cell in provisional]


def _assign_initial_classes(vocabulary: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Assign each vocabulary word its class from the first clustering phase."""

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = pd.Index(lexicon.words)
        labels = np.append(lexicon.labels, lexicon.by_ending)
        for batch in batches:
            ranks = index.get_indexer(batch["word"].to_numpy())
            classes = labels[
                np.where(ranks < 0, len(index) + batch["ending"].to_numpy(), ranks)
            ]
            yield {
                "word": batch["word"],
                "count": batch["count"],
                "word_class": classes,
            }

    return map_batches(
        vocabulary, assign_classes, "word long, count long, word_class int"
    )


def _run_exchange_sweep(
    texts: DataFrame,
    vocabulary: DataFrame,
    lexicon: _Lexicon,
    n_seeds: int,
    transitions: np.ndarray,
) -> DataFrame:
    """Run one exchange clustering sweep over all non-seed words and return the updated vocabulary.

    Each word has one count slot per following class and one per preceding class. Spark aggregates by slot, so
    Python receives at most twice as many rows per word as there are classes, regardless of word frequency.
    """
    n_classes = len(transitions)

    def aggregate_buffer(buffer: list[np.ndarray]) -> Columns:
        hashes, next_classes, previous_classes = np.hstack(buffer)
        codes, words = pd.factorize(hashes)
        keys = np.concatenate(
            [
                2 * n_classes * codes + next_classes,
                2 * n_classes * codes + n_classes + previous_classes,
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        bounds = np.append(run_starts(keys // (2 * n_classes)), len(keys))
        return {
            "word": words,
            "slots": to_list_array(bounds, keys % (2 * n_classes)),
            "counts": to_list_array(bounds, counts),
        }

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for _, encoded in _read(batches, lexicon):
            non_seed_mask = (encoded.ranks < 0) | (encoded.ranks >= n_seeds)
            positions = encoded.places()[non_seed_mask]
            buffer.append(
                np.stack(
                    [
                        encoded.hashes[non_seed_mask],
                        encoded.sequence[positions + 1],
                        encoded.sequence[positions - 1],
                    ]
                )
            )
            if sum(chunk.shape[1] for chunk in buffer) > _MAX_BUFFERED_WORDS // 2:
                yield aggregate_buffer(buffer)
                buffer = []
        if buffer:
            yield aggregate_buffer(buffer)

    def reassign_classes(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = batch.filter(batch["slot"].is_null())
        neighbours = batch.filter(batch["slot"].is_valid())
        counts = np.zeros((len(words), 2 * n_classes))
        row_indices = np.searchsorted(
            words["word"].to_numpy(), neighbours["word"].to_numpy()
        )
        counts[row_indices, neighbours["slot"].to_numpy()] = neighbours[
            "count"
        ].to_numpy()
        classes = batch_reassign_classes(
            counts[:, :n_classes],
            counts[:, n_classes:],
            words["word_class"].to_numpy(),
            transitions,
        )
        yield {"word": words["word"], "count": words["count"], "word_class": classes}

    vocabulary_rows = vocabulary.select(
        "word",
        array(lit(None)).alias("slots"),
        array("count").alias("counts"),
        "word_class",
    )
    partitioned = (
        map_batches(texts, count_neighbours, _NEIGHBOURS_SCHEMA)
        .unionByName(vocabulary_rows, allowMissingColumns=True)
        .repartition("word")
    )
    exploded = partitioned.select(
        "word", "word_class", inline(arrays_zip("slots", "counts"))
    )
    slot_counts = exploded.groupBy(
        "word", col("slots").alias("slot"), "word_class"
    ).agg(F.sum("counts").alias("count"))
    return map_groups(
        slot_counts,
        "word",
        reassign_classes,
        "word long, count long, word_class int",
        is_dealt=True,
    )
