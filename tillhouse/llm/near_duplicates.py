"""Near-duplicate clustering using an exact Jaccard similarity join over word shingles.

Unrelated texts are all at distance one from each other, so random pivots cannot partition a corpus.
Prefix filtering is used instead to build the initial regions: with shingles sorted from rare to common, two
similar sets must share a prefix shingle. Each such shingle selects one document containing it as a pivot, and
the others containing it are assigned to that pivot's region. A document without a region has no matches.

A region that fits in one task is joined locally by recursive Voronoi partitioning. A larger region is first
partitioned the same way across the cluster: members are assigned to cells by distance to sampled pivots, and
are replicated to another cell only if the triangle inequality allows a match there. Members with too many
unique shingles to match each other, such as templated pages, share a cell that needs no internal comparisons.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.metric_join import TOLERANCE, Region, may_link
from tillhouse.llm.tasks import (
    Columns,
    groups,
    with_document_key,
    map_batches,
    map_groups,
    text_variant_hash,
)
from tillhouse.llm.words import (
    ngram_hashes,
    to_list_array,
    offsets,
    parent_indices,
    concat_ranges,
    split_words,
    sliding_window_min,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize, scratch_tables

_NUM_CELLS = 16
_EXTRA_ONE_IN = 50
# Estimated size of a region member excluding its text, in bytes.
_ROW_OVERHEAD_BYTES = 4000
_RARITY_BITS, _COMMONEST = np.uint64(6), 63

_PROFILES_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, prefix array<long>"
)
_PIVOT_DISTANCES_SCHEMA = """region long, doc_id long, text string, distances array<double>, linked array<long>,
    n_shingles long, unusual array<long>"""

Store = Callable[[DataFrame], DataFrame]


class _Shingler(NamedTuple):
    """Converts texts to shingle sets. The high bits of a shingle's hash encode the frequency of its rarest word."""

    size: int
    commonness: np.ndarray

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingles in one flat array, and the shingle count per text."""
        words = split_words(texts, lower=True)
        counts, hashes = words.counts(), words.hashes()
        starts = offsets(counts + self.size)
        positions = np.arange(len(hashes)) + self.size * parent_indices(counts)
        padded = np.zeros(starts[-1], np.uint64)
        freq_levels = np.full(starts[-1], _COMMONEST, np.uint8)
        padded[positions], freq_levels[positions] = (
            hashes,
            self.commonness[hashes % np.uint64(len(self.commonness))],
        )
        min_levels = sliding_window_min(freq_levels, self.size).astype(np.uint64)
        shingles = (
            min_levels << (np.uint64(64) - _RARITY_BITS)
            | ngram_hashes(padded, self.size) >> _RARITY_BITS
        )

        window_counts = np.minimum(counts, np.maximum(counts - self.size + 1, 1))
        shingles = shingles[concat_ranges(starts[:-1], window_counts)]
        bounds = offsets(window_counts)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        distinct_mask = np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)]
        distinct_mask[bounds[:-1][window_counts > 0]] = True
        return shingles[distinct_mask], np.diff(offsets(distinct_mask)[bounds])


def find_duplicate_components(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    region_bytes: int = 4_000_000,
    word_counters: int = 1 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a shorter
    text is one shingle. Two documents share an edge if their Jaccard similarity is at least ``percent``
    percent. Shingles are compared by 58-bit hashes. ``region_bytes`` limits the text joined at once in
    a task, and ``word_counters`` sizes the word frequency table; neither affects the result.

    Null or blank texts have no shingles or edges, and long texts are not truncated. Rows with a null id are
    excluded from matching and get a null component. Rows sharing an id form one node with the edges of all
    their texts, and each row is returned. Other columns are ignored. Empty input produces an empty result.
    """
    with scratch_tables(documents.sparkSession) as store:
        join = _SimilarityJoin(
            documents, shingle_words, percent, region_bytes, word_counters, store
        )
        roots = connected_components(
            join.links(every_pair=False), store
        ).withColumnRenamed("node", "doc_id")
        components = lookup_join(
            join.profiles.select("doc_id", "n_shingles"), roots, ["doc_id"]
        )
        return materialize(
            components.select(
                "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
            )
        )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    region_bytes: int = 4_000_000,
    word_counters: int = 1 << 20,
) -> DataFrame:
    """Return the distinct edges behind ``find_duplicate_components`` as a ``doc_id`` and a smaller ``other_id``.

    Documents with identical shingle sets are represented by their minimum id, and the rest are paired only with
    that id. Every edge between different sets is listed, so a large near-duplicate cluster produces many rows.
    """
    with scratch_tables(documents.sparkSession) as store:
        edges = _SimilarityJoin(
            documents, shingle_words, percent, region_bytes, word_counters, store
        ).links(every_pair=True)
        pairs = edges.select(
            greatest(*edges.columns).alias("doc_id"),
            least(*edges.columns).alias("other_id"),
        )
        return materialize(pairs.filter("doc_id != other_id").distinct())


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate component, preserving all columns.

    Among rows with the same id and text, the one with the smallest hash of its other columns is kept. Rows
    with a null id belong to no component.
    """
    components = find_duplicate_components(documents, shingle_words, percent)
    # A sort-merge join leaves rows in the order deduplication needs, so the texts are shuffled only once.
    duplicate_ids = (
        components.filter("doc_id != component_id").select("doc_id").hint("merge")
    )
    canonical = documents.join(duplicate_ids, "doc_id", "left_anti").select(
        *(documents[name] for name in documents.columns)
    )
    payload = struct(
        lit(0),
        *(
            canonical[name]
            for name in canonical.columns
            if name not in ("doc_id", "text")
        ),
    )
    deduplicated = canonical.groupBy("doc_id", "text").agg(
        min_by(payload, xxhash64(to_json(payload))).alias("others")
    )
    columns = (
        col(name) if name in ("doc_id", "text") else col("others")[name]
        for name in canonical.columns
    )
    return deduplicated.select(*columns).toDF(*canonical.columns)


class _SimilarityJoin:
    """Similarity self-join state: shingle set ``profiles``, ``copies`` with identical sets, and region ``members``."""

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int,
        percent: int,
        region_bytes: int,
        word_counters: int,
        store: Store,
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )
        texts = with_document_key(documents).drop("variant")
        self.percent = percent
        self.region_bytes = region_bytes
        self.store = store
        self.shingler = _Shingler(
            shingle_words, _estimate_word_frequencies(texts, word_counters)
        )
        self.profiles = store(
            map_batches(
                texts,
                partial(map, partial(_profile_batch, self.shingler, percent)),
                _PROFILES_SCHEMA,
            )
        )

        valid_profiles = self.profiles.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        canonical_ids = store(
            valid_profiles.groupBy("fingerprint").agg(F.min("doc_id").alias("root"))
        )
        duplicates = (
            valid_profiles.select("fingerprint", "doc_id")
            .join(canonical_ids, "fingerprint")
            .filter("doc_id != root")
        )
        self.copies = store(duplicates)
        distinct_profiles = store(
            valid_profiles.join(
                self.copies, ["fingerprint", "doc_id"], "left_anti"
            ).drop("fingerprint")
        )
        # The membership table grows with the corpus, so it is never broadcast.
        self.members = store(
            texts.join(
                store(_assign_regions(distinct_profiles, percent, store)).hint(
                    "shuffle_hash"
                ),
                "doc_id",
            )
        )

    def links(self, every_pair: bool) -> DataFrame:
        """Return all edges if ``every_pair`` is set, otherwise only enough to preserve the connected components."""
        members, store = self.members, self.store
        large_regions = store(
            members.groupBy("region")
            .agg(_required_partitions(self.region_bytes).alias("parts"))
            .filter("parts > 1")
        )
        tiles = members.join(large_regions, "region", "left_anti").select(
            col("region").alias("tile"), "doc_id", "text"
        )
        known_edges = self.copies.select("doc_id", "root")
        if not large_regions.isEmpty():
            pivot_distances = store(
                _compute_pivot_distances(
                    members, large_regions, self.shingler, self.percent
                )
            )
            if every_pair:
                pivot_distances = pivot_distances.withColumn(
                    "linked", F.slice("linked", 1, 0)
                )
            pivot_edges = pivot_distances.select(
                "doc_id", explode("linked").alias("root")
            )
            dissimilar = store(_find_mutually_dissimilar(pivot_distances, self.percent))
            cells = store(
                _assign_cells(
                    pivot_distances,
                    connected_components(pivot_edges, store),
                    dissimilar,
                )
            )
            tiles = tiles.union(_tiles(cells, self.percent, self.region_bytes, store))
            known_edges = known_edges.union(pivot_edges)
        find_edges = partial(
            _link_similar_documents, self.shingler, self.percent, every_pair
        )
        return map_groups(tiles, "tile", find_edges, "doc_id long, root long").union(
            known_edges
        )


def _estimate_word_frequencies(texts: DataFrame, num_buckets: int) -> np.ndarray:
    """Estimate log-scaled corpus word frequencies using a fixed number of hash buckets."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                split_words(batch["text"], lower=True).hashes()
                % np.uint64(num_buckets),
                1,
            )
        yield {"counter": np.flatnonzero(counts), "words": counts[counts > 0]}

    totals = (
        map_batches(texts, count_words, "counter int, words long")
        .groupBy("counter")
        .agg(F.sum("words").alias("words"))
    )
    table = totals.toArrow()
    counts = np.ones(num_buckets)
    counts[table["counter"].to_numpy()] = table["words"].to_numpy()
    return np.minimum(3 * np.log2(counts / counts.min()), _COMMONEST).astype(np.uint8)


def _profile_batch(shingler: _Shingler, percent: int, batch: pa.RecordBatch) -> Columns:
    shingles, sizes = shingler.sets(batch["text"])
    bounds = offsets(sizes)
    prefix_lengths = np.minimum(
        sizes, sizes * (100 - percent) // 100 + 1 + sizes // _EXTRA_ONE_IN
    )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(bounds, bounds[1:])
        ],
        "prefix": to_list_array(
            offsets(prefix_lengths),
            shingles[concat_ranges(bounds[:-1], prefix_lengths)].view(np.int64),
        ),
    }


def _assign_regions(profiles: DataFrame, percent: int, store: Store) -> DataFrame:
    """Return pairs of ``region`` (a pivot id) and ``doc_id`` such that any two matching documents share a region.

    At similarity threshold ``t``, at most ``1 - t`` of the larger set's shingles are missing from the other set,
    and at most ``(1 - t) / (1 + t)`` of the smaller set's. Their rarest shared shingle lies in both those prefixes.

    In a large corpus most texts share some rare shingle by chance, so the prefixes are extended
    slightly. Matching sets share one more shingle per extra position, and a set that shares
    fewer with all other sets combined is not assigned to any region.
    """
    size, position = col("n_shingles"), col("at")
    postings = profiles.select(
        "doc_id", size, posexplode("prefix").alias("at", "shingle")
    )
    in_short_prefix = position * (100 + percent) <= size * (100 - percent)
    shingle_stats = postings.groupBy("shingle").agg(
        count("doc_id").alias("holders"),
        F.min(when(in_short_prefix, col("doc_id"))).alias("region"),
        F.min(when(in_short_prefix, size)).alias("least"),
        F.max(when(in_short_prefix, size)).alias("most"),
    )
    is_candidate = (
        (position * 100 <= size * (100 - percent))
        & (size >= col("least"))
        & (percent * size <= 100 * col("most"))
    )
    candidates = (
        postings.join(
            store(shingle_stats.filter("holders > 1")).hint("shuffle_hash"), "shingle"
        )
        .groupBy("doc_id", "n_shingles")
        .agg(
            count("shingle").alias("shared"),
            collect_set(when(is_candidate, col("region"))).alias("regions"),
        )
        .filter(col("shared") > floor(size * percent / (100 * _EXTRA_ONE_IN)))
    )
    members = store(
        candidates.select("doc_id", explode("regions").alias("region")).distinct()
    )
    return lookup_join(
        members,
        members.groupBy("region").count().filter("count > 1").select("region"),
        ["region"],
        "semi",
    )


def _required_partitions(region_bytes: int) -> Column:
    return ceil(
        F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES)
        / region_bytes
    )


def _compute_pivot_distances(
    members: DataFrame, large_regions: DataFrame, shingler: _Shingler, percent: int
) -> DataFrame:
    """Compute the distances from each member of a large region to the region's sampled pivots.

    ``unusual`` lists the member's shingles found in at most one pivot. Only those can be unique to the member.
    """

    def compute_distances(batch: pa.RecordBatch) -> Iterator[Columns]:
        for partition in groups(batch, "part"):
            partition = partition.sort_by("rank")
            shingles, sizes = shingler.sets(partition["text"])
            region = Region(shingles, sizes, percent)
            ids = partition["doc_id"].to_numpy()
            bounds = offsets(sizes)
            n_pivots = len(partition) - partition["rank"].null_count
            if n_pivots < len(partition):
                distances, is_match = region.compare(
                    np.arange(n_pivots, len(partition)), np.arange(n_pivots)
                )
                pivot_shingles, pivot_counts = np.unique(
                    shingles[: bounds[n_pivots]], return_counts=True
                )
                is_rare = ~np.isin(shingles, pivot_shingles[pivot_counts > 1])
                yield {
                    name: partition[name][n_pivots:]
                    for name in ("region", "doc_id", "text")
                } | {
                    "distances": to_list_array(
                        np.arange(len(distances) + 1) * n_pivots, distances.ravel()
                    ),
                    "linked": to_list_array(
                        offsets(is_match.sum(axis=1)), ids[is_match.nonzero()[1]]
                    ),
                    "n_shingles": sizes[n_pivots:],
                    "unusual": to_list_array(
                        offsets(is_rare)[bounds], shingles[is_rare].view(np.int64)
                    )[n_pivots:],
                }

    large_members = members.filter(col("text").rlike(r"[^\x20\x09-\x0D]")).join(
        large_regions, "region"
    )
    row_hash = xxhash64("doc_id", "text")
    rank = row_number().over(Window.partitionBy("region").orderBy(row_hash))
    pivots = (
        large_members.withColumn("rank", rank)
        .filter(col("rank") <= _NUM_CELLS)
        .filter(col("rank") <= col("parts"))
    )
    partitioned = pivots.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    ).unionByName(
        large_members.withColumn("part", pmod(row_hash, col("parts"))).dropDuplicates(
            ["doc_id", "region", "text"]
        ),
        allowMissingColumns=True,
    )
    return map_groups(
        partitioned.withColumn("part", xxhash64("region", "part")),
        "part",
        compute_distances,
        _PIVOT_DISTANCES_SCHEMA,
    )


def _find_mutually_dissimilar(pivot_distances: DataFrame, percent: int) -> DataFrame:
    """Return the members with so many shingles unique within their region that no two of them can match."""
    members = pivot_distances.select(
        "region",
        "doc_id",
        text_variant_hash(col("text")).alias("variant"),
        "n_shingles",
        "unusual",
    )
    member_aggs = (
        F.min(name).alias(name) for name in ("doc_id", "variant", "n_shingles")
    )
    by_shingle = members.withColumn("unusual", explode("unusual")).groupBy(
        "region", "unusual"
    )
    unique_shingles = by_shingle.agg(
        count("doc_id").alias("holders"), *member_aggs
    ).filter("holders = 1")
    unique_counts = unique_shingles.groupBy(
        "region", "doc_id", "variant", "n_shingles"
    ).count()
    dissimilar = unique_counts.filter(
        ~may_link(col("n_shingles"), col("count"), col("count"), percent)
    )
    return dissimilar.select("region", "doc_id", "variant", lit(True).alias("is_aloof"))


def _assign_cells(
    pivot_distances: DataFrame, roots: DataFrame, dissimilar: DataFrame
) -> DataFrame:
    """Assign each region member to a cell.

    Members matching a pivot form one cell per component, and mutually dissimilar members form another. Both kinds
    are marked ``settled``, as they need no internal comparisons. The rest are assigned to the nearest pivot.
    """
    with_roots = pivot_distances.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    flagged = with_roots.withColumn("variant", text_variant_hash(col("text"))).join(
        dissimilar, dissimilar.columns[:-1], "left"
    )
    is_dissimilar = isnotnull("is_aloof")
    # Ignore a dissimilar pivot's self-match so that it does not get its own cell.
    matches_pivot = exists(
        "linked", lambda pivot: (pivot != col("doc_id")) | ~is_dissimilar
    )
    cell = (
        when(
            matches_pivot,
            xxhash64("region", lit("component"), coalesce("root", "doc_id")),
        )
        .when(is_dissimilar, xxhash64("region", lit("aloof")))
        .otherwise(
            xxhash64("region", array_position("distances", array_min("distances")))
        )
    )
    skip_self_join = matches_pivot | is_dissimilar
    return flagged.select(
        "region",
        "doc_id",
        "text",
        "distances",
        skip_self_join.alias("settled"),
        cell.alias("cell"),
    )


def _tiles(
    cells: DataFrame, percent: int, region_bytes: int, store: Store
) -> DataFrame:
    """Replicate each member to the cells where it may have a match. A tile is a pair of cell partitions."""
    coordinates = [get("distances", pivot) for pivot in range(_NUM_CELLS)]
    cell_bounds = store(
        cells.groupBy("region", "cell").agg(
            _required_partitions(region_bytes).alias("parts"),
            array(*map(F.min, coordinates)).alias("low"),
            array(*map(F.max, coordinates)).alias("high"),
        )
    )
    other_bounds = cell_bounds.withColumnsRenamed(
        {"cell": "other", "parts": "other_parts"}
    )
    radius = 1 - percent / 100 + TOLERANCE
    within_bounds = forall(
        transform(
            "distances",
            lambda d, i: d.between(col("low")[i] - radius, col("high")[i] + radius),
        ),
        lambda in_range: in_range,
    )
    paired = cells.join(cell_bounds.select("cell", "parts"), "cell").join(
        other_bounds, "region"
    )
    paired = paired.filter(
        within_bounds & ((col("cell") != col("other")) | ~col("settled"))
    )
    paired = paired.withColumn(
        "other_part", explode(sequence(lit(0), col("other_parts") - 1))
    )
    left_key = xxhash64("cell", pmod(xxhash64("doc_id"), col("parts")))
    right_key = xxhash64("other", "other_part")
    return paired.select(
        xxhash64(least(left_key, right_key), greatest(left_key, right_key)).alias(
            "tile"
        ),
        "doc_id",
        "text",
    )


def _link_similar_documents(
    shingler: _Shingler, percent: int, every_pair: bool, batch: pa.RecordBatch
) -> Iterator[Columns]:
    edges = [np.empty((0, 2), np.int64)]
    for tile in groups(batch, "tile"):
        shingles, sizes = shingler.sets(tile["text"])
        region = Region(shingles, sizes[sizes > 0], percent)
        ids = tile["doc_id"].to_numpy()[sizes > 0]
        edges.append(
            ids[region.pairs()]
            if every_pair
            else np.column_stack([ids, ids[region.components()]])
        )
    src, dst = np.concatenate(edges).T
    yield {"doc_id": src[src != dst], "root": dst[src != dst]}
