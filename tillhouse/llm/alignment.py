"""Token alignment between two tokenizers (A and B) on the same texts, to map one vocabulary onto the other.

A text is split into groups at the byte offsets where both tokenizers end a token, and every A token is linked
to every B token in its group. Batches are aligned in Arrow: the id lists are flattened with their parent
indices, a cumulative sum per document gives each token's end offset, and a hash join on document and offset
finds the shared boundaries. Tasks count linked pairs with ``Table.group_by``, and Spark merges the partial counts.

The links of a corpus are larger than its text, so they are never persisted or shuffled. Scoring recomputes
the alignment and uses a bounded broadcast table of the most frequent pairs; only rarer pairs are joined.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    expr,
    inline,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    zeroifnull,
)

from tillhouse.llm.samples import top_n_by_count
from tillhouse.llm.tasks import Columns, map_batches
from tillhouse.llm.tokenizer_pair import TokenizerFiles, TokenizerPair
from tillhouse.llm.words import (
    cut,
    flatten,
    to_list_array,
    offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    segment_sums,
)
from tillhouse.scratch import materialize, scratch_tables

# A document's index in its batch, an A id and a B id are bit-packed into one key.
_ID_BITS = 20
_PAIR_BITS = 2 * _ID_BITS
# Keep batches small enough for the hash tables to fit in the CPU cache.
_TOKENS_PER_BATCH = 1 << 16
_LINKS_PER_TOKEN = 4
_MAX_BUFFERED_PAIRS = 2_000_000

_ALIGNMENT_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,
    groups string, rare array<struct<pair: long, times: long>>"""


class _GroupedTokens(NamedTuple):
    """Flattened token ids for a batch of documents. Group ``g`` spans ``cuts[g]`` to ``cuts[g + 1]``."""

    ids: np.ndarray
    cuts: np.ndarray


class _AlignmentGroups(NamedTuple):
    """Grouped tokens from both tokenizers. Document ``d`` spans groups ``bounds[d]`` to ``bounds[d + 1]``."""

    a: _GroupedTokens
    b: _GroupedTokens
    bounds: np.ndarray


def count_pairs(documents: DataFrame, files: TokenizerFiles) -> DataFrame:
    """Compute the document frequency (``documents``) and ``is_best`` flag of each linked ``a_id`` and ``b_id``.

    ``is_best`` marks the pairs with the highest document frequency for their A id, including ties. Every row
    counts as a document, including duplicates. Rows without tokens (see ``align``) contribute nothing.
    """
    broadcast_files = documents.sparkSession.sparkContext.broadcast(files)

    def merge_counts(tables: list[pa.Table]) -> Columns:
        merged = (
            pa.concat_tables(tables)
            .group_by("pair", use_threads=False)
            .aggregate([("count_all", "sum")])
        )
        return {
            "pair": merged["pair"].to_numpy(),
            "documents": merged["count_all_sum"].to_numpy(),
        }

    def count_partition_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.Table] = []
        for _, groups in _align_batches(batches, broadcast_files.value.pair):
            buffer.append(
                _count_links(groups)
                .group_by("pair", use_threads=False)
                .aggregate([([], "count_all")])
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_PAIRS:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    partial_counts = map_batches(
        documents.select(col("text").cast("string")),
        count_partition_pairs,
        "pair long, documents long",
    )
    id_columns = shiftright("pair", _ID_BITS).alias("a_id"), (
        col("pair") % 2**_ID_BITS
    ).alias("b_id")
    counts = partial_counts.groupBy(*id_columns).agg(
        F.sum("documents").alias("documents")
    )
    # Each window partition is bounded by the size of B's vocabulary.
    max_doc_freq = F.max("documents").over(Window.partitionBy("a_id"))
    return materialize(counts.withColumn("is_best", col("documents") == max_doc_freq))


def align(
    documents: DataFrame,
    files: TokenizerFiles,
    pairs: DataFrame,
    form: Callable[[Column], Column] = lambda groups: groups,
    common_pairs: int = 1 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``groups`` of ids as ``a1,a2|b1;a3|b2,b3``, and link scores from ``pairs``.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links. ``n_best`` counts the links
    whose pair is flagged ``is_best``, and ``count_sum`` sums the document frequency of each link's pair. ``form``
    converts the groups to their output format, such as ``as_arrays`` or a digest. ``common_pairs`` limits the
    number of pairs broadcast and does not affect the result.

    A text has no tokens, zero counts and empty groups if it is null or empty, or if either tokenizer's tokens
    do not decode to a space followed by the text. Special token strings are treated as plain text. Each row is
    aligned independently and without truncation, even if its id is null or duplicated. Other columns are
    ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    pair_key = shiftleft(col("a_id").cast("long"), _ID_BITS) + col("b_id")
    pairs = pairs.select(
        pair_key.alias("pair"), "documents", col("is_best").cast("long")
    )
    top_pairs = top_n_by_count(pairs, "documents", "pair", common_pairs).toArrow()
    broadcast_data = spark.sparkContext.broadcast(
        (files, *(column.to_numpy() for column in top_pairs.columns))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer_files, pair_keys, *pair_stats = broadcast_data.value
        tokenizers = tokenizer_files.pair
        pair_index = pd.Index(pair_keys)
        doc_freqs, is_best = (np.append(column, 0) for column in pair_stats)
        id_strings = _format_token_ids(max(map(len, tokenizers.widths)))
        for batch, groups in _align_batches(batches, tokenizers):
            links = _count_links(groups).sort_by("document")
            doc_indices, link_pairs, link_counts = (
                column.to_numpy() for column in links.columns
            )
            bounds = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
            match_indices = pair_index.get_indexer(link_pairs)
            rare_links = pa.StructArray.from_arrays(
                [link_pairs[match_indices < 0], link_counts[match_indices < 0]],
                ["pair", "times"],
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_a": np.diff(groups.a.cuts[groups.bounds]),
                "n_b": np.diff(groups.b.cuts[groups.bounds]),
                "n_groups": np.diff(groups.bounds),
                "n_links": segment_sums(link_counts, bounds),
                "n_best": segment_sums(link_counts * is_best[match_indices], bounds),
                "count_sum": segment_sums(
                    link_counts * doc_freqs[match_indices], bounds
                ),
                "groups": _serialise_groups(groups, id_strings),
                "rare": to_list_array(
                    offsets(segment_sums(match_indices < 0, bounds)), rare_links
                ),
            }

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    with scratch_tables(spark) as write_scratch:
        derived_columns = {
            "groups": form(col("groups")),
            "row": monotonically_increasing_id(),
        }
        scored = write_scratch(
            map_batches(texts, score_partition, _ALIGNMENT_SCHEMA).withColumns(
                derived_columns
            )
        )
        # This join has no hot keys: rare pairs occur in no more documents than any broadcast pair.
        rare_links_by_row = (
            scored.select("row", inline("rare")).join(pairs, "pair").groupBy("row")
        )
        rare_scores = rare_links_by_row.agg(
            expr("sum(times * is_best) AS more_best"),
            expr("sum(times * documents) AS more_count"),
        )
        total_columns = {
            "n_best": col("n_best") + zeroifnull("more_best"),
            "count_sum": col("count_sum") + zeroifnull("more_count"),
        }
        result = (
            scored.drop("rare")
            .join(write_scratch(rare_scores), "row", "left")
            .withColumns(total_columns)
        )
        return materialize(result.drop("row", "more_best", "more_count"))


def as_arrays(groups: Column) -> Column:
    """Parse serialised groups into an array of structs with token id arrays ``a`` and ``b``."""

    def parse_ids(group: Column, side_index: int) -> Column:
        return split(split(group, r"\|")[side_index], ",").cast("array<int>")

    group_strings = array_remove(split(groups, ";"), "")
    return transform(
        group_strings,
        lambda group: struct(
            parse_ids(group, 0).alias("a"), parse_ids(group, 1).alias("b")
        ),
    )


def _align_batches(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[tuple[pa.RecordBatch, _AlignmentGroups]]:
    """Tokenize each batch and yield small slices of it with their alignment groups."""
    for batch in batches:
        a, b = tokenizers.encode(batch["text"])
        starts = run_starts(a.offsets.to_numpy()[1:] // _TOKENS_PER_BATCH).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end], _build_alignment_groups(
                a[start:end], b[start:end], *tokenizers.widths
            )


def _build_alignment_groups(
    a: pa.ListArray, b: pa.ListArray, a_widths: pa.Array, b_widths: pa.Array
) -> _AlignmentGroups:
    shared_boundaries = _token_end_offsets(a, a_widths, "a").join(
        _token_end_offsets(b, b_widths, "b"),
        "document_end",
        join_type="inner",
        use_threads=False,
    )

    def group_tokens(ids: pa.ListArray, side: str) -> _GroupedTokens:
        """Group tokens at the shared boundaries. The join output is unordered, so a mask restores token order."""
        flat_ids = pc.list_flatten(ids).to_numpy()
        is_boundary = np.zeros(len(flat_ids) + 1, bool)
        is_boundary[0] = is_boundary[shared_boundaries[side].to_numpy()] = True
        return _GroupedTokens(flat_ids.astype(np.int64), np.flatnonzero(is_boundary))

    a_tokens = group_tokens(a, "a")
    b_tokens = group_tokens(b, "b")
    return _AlignmentGroups(
        a_tokens,
        b_tokens,
        np.searchsorted(a_tokens.cuts, offsets(a.value_lengths().to_numpy())),
    )


def _token_end_offsets(ids: pa.ListArray, widths: pa.Array, side: str) -> pa.Table:
    """Return each token's join key (document index, end offset in the document) and 1-based position in the batch."""
    doc_indices = pc.list_parent_indices(ids)
    cumulative_bytes = pc.cumulative_sum(widths.take(pc.list_flatten(ids)))
    doc_starts = pa.concat_arrays([pa.array([0]), cumulative_bytes]).take(
        offsets(ids.value_lengths().to_numpy())
    )
    join_key = pc.add(
        pc.shift_left(doc_indices, 32),
        pc.subtract(cumulative_bytes, doc_starts.take(doc_indices)),
    )
    return pa.table(
        {
            "document_end": join_key,
            side: np.arange(1, len(join_key) + 1, dtype=np.int32),
        }
    )


def _count_links(groups: _AlignmentGroups) -> pa.Table:
    """Count the links (``times``) for each ``document`` and ``pair`` of token ids."""
    sides = groups.a, groups.b
    # In a long run of one character the tokenizers may share no boundary, producing one large group of duplicate tokens.
    needs_dedup = np.diff(groups.a.cuts) @ np.diff(
        groups.b.cuts
    ) > _LINKS_PER_TOKEN * sum(len(side.ids) for side in sides)
    (a, a_counts), (b, b_counts) = (
        (
            _deduplicate_group_tokens(side)
            if needs_dedup
            else (side, np.ones_like(side.ids))
        )
        for side in sides
    )

    group_indices = parent_indices(np.diff(a.cuts))
    fanout = np.diff(b.cuts)[group_indices]
    b_indices = concat_ranges(b.cuts[group_indices], fanout)
    key_prefixes = (
        parent_indices(np.diff(a.cuts[groups.bounds])) << _PAIR_BITS | a.ids << _ID_BITS
    )
    links = {
        "key": np.repeat(key_prefixes, fanout) | b.ids[b_indices],
        "times": np.repeat(a_counts, fanout) * b_counts[b_indices],
    }
    link_counts = (
        pa.table(links).group_by("key", use_threads=False).aggregate([("times", "sum")])
    )
    doc_indices = pc.shift_right(link_counts["key"], _PAIR_BITS)
    pair_keys = pc.bit_wise_and(link_counts["key"], 2**_PAIR_BITS - 1)
    return pa.table(
        {"document": doc_indices, "pair": pair_keys, "times": link_counts["times_sum"]}
    )


def _deduplicate_group_tokens(
    tokens: _GroupedTokens,
) -> tuple[_GroupedTokens, np.ndarray]:
    """Deduplicate token ids within each group and return them with their occurrence counts."""
    keys, counts = np.unique(
        parent_indices(np.diff(tokens.cuts)) << _ID_BITS | tokens.ids,
        return_counts=True,
    )
    group_indices, ids = np.divmod(keys, 2**_ID_BITS)
    return (
        _GroupedTokens(
            ids, np.searchsorted(group_indices, np.arange(len(tokens.cuts)))
        ),
        counts,
    )


def _format_token_ids(vocab_size: int) -> pa.Array:
    """Format each id with its four possible suffixes: within a side, end of side A, end of group and end of text."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(vocab_size)
            for delimiter in (",", "|", ";", "")
        ]
    )


def _serialise_groups(groups: _AlignmentGroups, id_strings: pa.Array) -> pa.Array:
    a, b, bounds = groups
    group_offsets = a.cuts + b.cuts
    string_indices = np.empty(group_offsets[-1], np.int64)
    string_indices[np.arange(len(a.ids)) + np.repeat(b.cuts[:-1], np.diff(a.cuts))] = (
        4 * a.ids
    )
    string_indices[np.arange(len(b.ids)) + np.repeat(a.cuts[1:], np.diff(b.cuts))] = (
        4 * b.ids
    )
    string_indices[a.cuts[1:] + b.cuts[:-1] - 1] += 1
    string_indices[group_offsets[1:] - 1] += 2
    string_indices[group_offsets[np.unique(bounds[bounds > 0])] - 1] += 1
    data, byte_offsets = flatten(id_strings.take(string_indices))
    return cut(data, byte_offsets[group_offsets[bounds]])
