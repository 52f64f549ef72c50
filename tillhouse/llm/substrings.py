"""Substring deduplication using relative Lempel-Ziv (RLZ) factorization.

A window is a fixed number of consecutive words, and its anchor (minimizer) is the minimum hash of its
short n-grams. The corpus is split into passages, runs of windows that share an anchor, which are
partitioned into reference blocks by anchor. Identical windows have the same anchor, so all possible
matches for a passage are in its own block. Each block is indexed, and each passage is greedily factorized
against the part of the block that precedes it in the corpus. Factors of at least one window are duplicates.

Most anchors are unique. The first pass shuffles only anchors, so text is shuffled only for repeated ones.

An anchor is hot if it is frequent within a batch or across the corpus. To avoid skew, its windows are
partitioned individually and deduplicated in two stages: copies of a window are spread over several salted
blocks, and only the earliest copy in each is forwarded to the window's unsalted block.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnotnull, isnull, struct

from tillhouse.llm.samples import top_n_by_count
from tillhouse.llm.tasks import (
    DOCUMENT_KEY,
    Columns,
    with_document_key,
    map_batches,
    map_groups,
)
from tillhouse.llm.words import (
    Words,
    ngram_hashes,
    to_list_array,
    mix64,
    offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    split_words,
    segment_sums,
    sliding_window_min,
)
from tillhouse.operators.joins import join_null_safe
from tillhouse.scratch import materialize, scratch_tables

# An anchor is hot if it occurs at least this many times in one batch or in a sample of the corpus.
_FREQUENT_ANCHOR_THRESHOLD = 16
# Maximum number of hot anchors to broadcast. Any anchor past the limit has under a millionth of the sampled runs.
_MAX_HOT_ANCHORS = 1 << 20

_ANCHORS_SCHEMA = (
    "anchor long, doc_id long, variant long, start int, windows int, in_batch int"
)
_FACTORS_SCHEMA = "doc_id long, variant long, start int, length int, source_doc_id long, source_start int"
_PASSAGES_SCHEMA = f"block long, next_block long, text string, {_FACTORS_SCHEMA}"
_CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, text string, spans array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 20, block_rows: int = 4096
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    The corpus is ordered by ``doc_id``, then by position in the text. Words are split on ASCII
    whitespace and compared by 64-bit hash. Each output row has ``doc_id``, ``n_words``, ``n_removed``,
    ``text`` (the remaining words joined by spaces) and ``spans`` (the removed word ranges).

    Null text has no words. Rows with a null id are excluded from matching and keep all their words.
    Rows with the same id and text count as one document and get the same result; different texts with
    the same id are ordered by hash. Long texts are not truncated. Other columns are ignored, and empty
    input produces empty output.

    Anchors with more than about ``block_rows`` passages are split across blocks without affecting the result.
    """
    factors = find_repeated_factors(documents, window, block_rows)
    doc_factors = factors.groupBy(DOCUMENT_KEY).agg(
        collect_list(struct("start", "length")).alias("factors")
    )
    joined = join_null_safe(
        with_document_key(documents), doc_factors, DOCUMENT_KEY, "left"
    )
    return map_batches(joined, partial(map, _remove_factors), _CLEANED_SCHEMA)


def find_repeated_factors(
    documents: DataFrame, window: int = 20, block_rows: int = 4096
) -> DataFrame:
    """Return spans of at least ``window`` words covering all duplicates, each with an earlier copy's location."""
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = with_document_key(documents).where(col("doc_id").isNotNull())
    hot_anchors, salts = _find_hot_anchors(texts, window, block_rows)
    hot_bc = documents.sparkSession.sparkContext.broadcast(hot_anchors)
    with scratch_tables(documents.sparkSession) as store:
        anchors = map_batches(
            texts,
            partial(map, lambda batch: _emit_anchors(batch, window, hot_bc.value)),
            _ANCHORS_SCHEMA,
        )
        by_anchor = Window.partitionBy("anchor")
        repeated = anchors.withColumns(
            {
                "repeats": F.sum("in_batch").over(by_anchor) > 1,
                "crowded": F.max("in_batch").over(by_anchor)
                >= _FREQUENT_ANCHOR_THRESHOLD,
            }
        ).where("repeats")
        runs = collect_list(struct("start", "windows", "anchor", "crowded")).alias(
            "runs"
        )
        candidates = texts.join(
            store(repeated.groupBy(DOCUMENT_KEY).agg(runs)), DOCUMENT_KEY
        )
        passages = map_batches(
            candidates,
            partial(_extract_passages, window=window, salts=salts),
            _PASSAGES_SCHEMA,
        )
        factorize = partial(
            map_groups,
            key="block",
            work=partial(_factorize_block, window=window),
            schema=_PASSAGES_SCHEMA,
        )
        first_stage = materialize(factorize(passages))
        second_stage = materialize(factorize(first_stage.where(isnotnull("text"))))
        return (
            first_stage.where(isnull("text"))
            .union(second_stage)
            .drop("block", "next_block", "text")
        )


class _Block(NamedTuple):
    """Passages in corpus order, stored as a flat array of word hashes with offsets in ``bounds``."""

    symbols: np.ndarray
    bounds: np.ndarray
    doc_id: np.ndarray
    variant: np.ndarray
    start: np.ndarray

    def factors(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, length and source of each greedy factor of at least ``window`` words.

        All passages are parsed together. Each step looks up the first occurrence of the current window
        and extends the match word by word. Parsing resumes at the first window that crosses the end of
        the factor, because that window may match a different source.
        """
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        seeds = np.flatnonzero(np.arange(len(ends)) + window <= ends)
        codes, _ = pd.factorize(ngram_hashes(self.symbols, window)[seeds])
        first_seen = seeds[np.unique(codes, return_index=True)[1]][codes]
        repeated = seeds[first_seen < seeds]
        sources = first_seen[first_seen < seeds]

        matches = [(np.empty(0, int),) * 3]
        cursor, limit = self.bounds[:-1], self.bounds[1:]
        while len(cursor):
            next_idx = np.searchsorted(repeated, cursor)
            next_idx = next_idx[np.append(repeated, len(ends))[next_idx] < limit]
            pos = repeated[next_idx]
            source = sources[next_idx]
            length = self._match_lengths(
                pos, source, np.minimum(ends[pos] - pos, ends[source] - source)
            )
            is_match = length >= window
            matches.append((pos[is_match], length[is_match], source[is_match]))
            cursor = pos + np.maximum(length - window + 1, 1)
            limit = ends[pos]
        return tuple(np.concatenate(column) for column in zip(*matches))

    def describe(
        self, pos: np.ndarray, length: np.ndarray, source: np.ndarray
    ) -> Columns:
        """Convert block-relative factors to document keys and word offsets."""
        target_idx, source_idx = (
            np.searchsorted(self.bounds, position, "right") - 1
            for position in (pos, source)
        )
        return {
            "doc_id": self.doc_id[target_idx],
            "variant": self.variant[target_idx],
            "start": self.start[target_idx] + pos - self.bounds[target_idx],
            "length": length,
            "source_doc_id": self.doc_id[source_idx],
            "source_start": self.start[source_idx] + source - self.bounds[source_idx],
        }

    def _match_lengths(
        self, pos: np.ndarray, source: np.ndarray, max_len: np.ndarray
    ) -> np.ndarray:
        mismatches = np.flatnonzero(
            self.symbols[concat_ranges(pos, max_len)]
            != self.symbols[concat_ranges(source, max_len)]
        )
        bounds = offsets(max_len)
        first_mismatch = np.append(mismatches, bounds[-1])[
            np.searchsorted(mismatches, bounds[:-1])
        ]
        return np.minimum(first_mismatch - bounds[:-1], max_len)


def _build_block(
    symbols: np.ndarray, first_word: np.ndarray, size: np.ndarray, *place: np.ndarray
) -> tuple[_Block, np.ndarray]:
    """Sort and deduplicate passages by ``place`` (id, variant, start); return the block and their input indices."""
    order = np.lexsort(place[::-1])
    order = order[run_starts(*(column[order] for column in place))]
    block_symbols = symbols[concat_ranges(first_word[order], size[order])]
    return (
        _Block(
            block_symbols, offsets(size[order]), *(column[order] for column in place)
        ),
        order,
    )


def _find_hot_anchors(
    texts: DataFrame, window: int, block_rows: int
) -> tuple[pd.Index, int]:
    """Return the anchors estimated by sampling to have at least ``block_rows`` runs, and the number of salts.

    Using the square root of the largest count as the number of salts balances salted and unsalted block sizes.
    """
    fraction = min(_FREQUENT_ANCHOR_THRESHOLD / block_rows, 1.0)
    runs = map_batches(
        texts.sample(fraction=fraction, seed=0),
        partial(map, partial(_find_anchor_runs, window=window)),
        _ANCHORS_SCHEMA,
    )
    frequent = (
        runs.groupBy("anchor")
        .agg(count("anchor").alias("runs"))
        .where(col("runs") >= _FREQUENT_ANCHOR_THRESHOLD)
    )
    top_anchors = top_n_by_count(
        materialize(frequent), "runs", "anchor", _MAX_HOT_ANCHORS
    ).toArrow()
    return (
        pd.Index(top_anchors["anchor"].to_numpy()),
        isqrt(int(top_anchors["runs"].to_numpy().max(initial=0) / fraction)) + 1,
    )


def _find_anchor_runs(batch: pa.RecordBatch, window: int) -> Columns:
    """Return runs of consecutive windows that share an anchor, with the anchor's capped count in the batch."""
    words = split_words(batch["text"])
    ngram_size = max(1, window * 2 // 5)
    ngrams = ngram_hashes(words.hashes(), ngram_size)
    n_windows = np.maximum(words.counts() - window + 1, 0)
    pos = concat_ranges(words.bounds[:-1], n_windows)
    row = parent_indices(n_windows)
    min_hashes = sliding_window_min(ngrams, window - ngram_size + 1)[pos]

    starts = run_starts(min_hashes, row)
    anchor = min_hashes[starts]
    pos = pos[starts]
    row = row[starts]
    n_windows = np.diff(starts, append=len(min_hashes))
    n_ngrams = n_windows + window - ngram_size
    occurrences = segment_sums(
        ngrams[concat_ranges(pos, n_ngrams)] == np.repeat(anchor, n_ngrams),
        offsets(n_ngrams),
    )
    codes, _ = pd.factorize(anchor)
    return {
        "anchor": anchor.view(np.int64),
        "doc_id": batch["doc_id"].to_numpy()[row],
        "variant": batch["variant"].to_numpy()[row],
        "start": pos - words.bounds[row],
        "windows": n_windows,
        "in_batch": np.minimum(
            np.bincount(codes, occurrences).astype(np.int64)[codes],
            _FREQUENT_ANCHOR_THRESHOLD,
        ),
    }


def _emit_anchors(batch: pa.RecordBatch, window: int, hot_anchors: pd.Index) -> Columns:
    """Return the batch's anchor runs, salting hot anchors since they do not need to be counted.

    One run per anchor stays unsalted to mark it as hot for other batches, unless it is already in ``hot_anchors``.
    """
    runs = _find_anchor_runs(batch, window)
    anchor = runs["anchor"].view(np.uint64)
    is_known_hot = hot_anchors.get_indexer(runs["anchor"]) >= 0
    needs_salt = (
        is_known_hot
        | (runs["in_batch"] >= _FREQUENT_ANCHOR_THRESHOLD)
        & pd.Index(anchor).duplicated()
    )
    doc_id, start = (
        runs[name][needs_salt].astype(np.uint64) for name in ("doc_id", "start")
    )
    anchor[needs_salt] += mix64(doc_id) + start
    return runs | {
        "in_batch": np.where(is_known_hot, _FREQUENT_ANCHOR_THRESHOLD, runs["in_batch"])
    }


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, salts: int
) -> Iterator[Columns]:
    """Factorize each batch locally, yielding its final factors and only the passages with a first-seen window."""
    for batch in batches:
        words = split_words(batch["text"])
        row = parent_indices(pc.list_value_length(batch["runs"]).to_numpy())
        runs = batch["runs"].flatten()
        start, n_windows, anchor, is_hot = (
            field.to_numpy(zero_copy_only=False) for field in runs.flatten()
        )
        first_word = words.bounds[row] + start
        size = n_windows + window - 1
        location = (
            batch["doc_id"].to_numpy()[row],
            batch["variant"].to_numpy()[row],
            start,
        )
        block, order = _build_block(words.hashes(), first_word, size, *location)

        pos, length, source = block.factors(window)
        factors = block.describe(pos, length, source)
        yield factors | {"block": factors["doc_id"] + factors["start"]}

        is_new = np.zeros(len(block.symbols), bool)
        is_new[concat_ranges(block.bounds[:-1], n_windows[order])] = True
        is_new[concat_ranges(pos, length - window + 1)] = False
        cold_idx = order[(segment_sums(is_new, block.bounds) > 0) & ~is_hot[order]]
        yield _slice_passages(
            words,
            first_word[cold_idx],
            size[cold_idx],
            anchor[cold_idx],
            *(column[cold_idx] for column in location),
        )

        hot_pos = np.flatnonzero(is_new & np.repeat(is_hot[order], size[order]))
        passage_idx = np.searchsorted(block.bounds, hot_pos, "right") - 1
        run = order[passage_idx]
        offset = hot_pos - block.bounds[passage_idx]
        hashes = ngram_hashes(block.symbols, window)[hot_pos]
        doc_id = location[0][run]
        variant = location[1][run]
        salted_keys = (
            hashes + mix64(doc_id.astype(np.uint64)) % np.uint64(salts)
        ).view(np.int64)
        hot_windows = _slice_passages(
            words,
            first_word[run] + offset,
            window,
            salted_keys,
            doc_id,
            variant,
            start[run] + offset,
        )
        yield hot_windows | {"next_block": hashes.view(np.int64)}


def _slice_passages(
    words: Words,
    first_word: np.ndarray,
    size: np.ndarray | int,
    block: np.ndarray,
    *place: np.ndarray,
) -> Columns:
    byte_ranges = zip(
        words.starts[first_word].tolist(), words.ends[first_word + size - 1].tolist()
    )
    text = pa.array([words.data[start:end] for start, end in byte_ranges], pa.binary())
    return {"block": block, "text": text} | dict(zip((*DOCUMENT_KEY, "start"), place))


def _factorize_block(batch: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Yield the factors for a batch of blocks, then the unmatched salted windows rekeyed to their unsalted blocks."""
    final_factors = batch.filter(batch["text"].is_null())
    yield dict(zip(final_factors.schema.names, final_factors.columns))
    passages = batch.filter(batch["text"].is_valid())
    words = split_words(passages["text"])
    location = (passages[name].to_numpy() for name in (*DOCUMENT_KEY, "start"))
    block, order = _build_block(
        words.hashes(), words.bounds[:-1], words.counts(), *location
    )
    pos, length, source = block.factors(window)
    yield block.describe(pos, length, source)
    unmatched = passages.take(order[~np.isin(block.bounds[:-1], pos)])
    salted = unmatched.filter(unmatched["next_block"].is_valid())
    yield {"block": salted["next_block"]} | {
        name: salted[name] for name in ("text", *DOCUMENT_KEY, "start")
    }


def _remove_factors(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    row = parent_indices(pc.list_value_length(batch["factors"]).fill_null(0).to_numpy())
    start, length = (field.to_numpy() for field in batch["factors"].flatten().flatten())
    span_starts = words.bounds[row] + start
    size = len(words.starts) + 1
    is_removed = (
        np.cumsum(
            np.bincount(span_starts, minlength=size)
            - np.bincount(span_starts + length, minlength=size)
        )[:-1]
        > 0
    )
    n_removed = segment_sums(is_removed, words.bounds)

    row = parent_indices(words.counts())
    run_bounds = np.append(run_starts(is_removed, row), len(is_removed))
    span_starts = run_bounds[:-1][is_removed[run_bounds[:-1]]]
    span_ends = run_bounds[1:][is_removed[run_bounds[:-1]]]
    doc_starts = words.bounds[row[span_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts(),
        "n_removed": n_removed,
        "text": pc.binary_join(
            to_list_array(
                offsets(words.counts() - n_removed), words.strings(~is_removed)
            ),
            " ",
        ),
        "spans": to_list_array(np.searchsorted(span_starts, words.bounds), spans),
    }
