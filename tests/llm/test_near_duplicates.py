import itertools
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    documents,
    lower_ascii,
    generate_text,
    words,
)
from tillhouse.llm import near_duplicates
from tillhouse.llm.metric_join import Region


def shingles(text, size):
    tokens = words(lower_ascii(text))
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, 1) if tokens else 0)
    }


def components(sets, percent):
    """Map each ID to the minimum ID in its connected component, using all-pairs Jaccard similarity."""
    component_ids = {doc_id: doc_id for doc_id, _ in sets}
    for (id_a, a), (id_b, b) in itertools.combinations(sets, 2):
        if (
            a
            and component_ids[id_a] != component_ids[id_b]
            and 100 * len(a & b) >= percent * len(a | b)
        ):
            low, high = sorted((component_ids[id_a], component_ids[id_b]))
            component_ids = {
                doc_id: low if root == high else root
                for doc_id, root in component_ids.items()
            }
    return component_ids


def brute_force(rows, size, percent):
    roots = components(
        [(doc_id, shingles(text, size)) for doc_id, text in rows if doc_id is not None],
        percent,
    )
    return [
        (doc_id, len(shingles(text, size)), roots.get(doc_id)) for doc_id, text in rows
    ]


def generate_near_duplicates(seed):
    """Generate chains and clusters of edited copies above and below the threshold, plus partly overlapping texts."""
    rng, texts = random.Random(seed), []
    for cluster_id, size in enumerate((2, 3, 5, 12, 150)):
        members = [generate_text(cluster_id, 120).split()]
        for _ in range(size):
            edited = list(rng.choice(members[:8]))
            for _ in range(rng.randrange(5)):
                edited[rng.randrange(len(edited))] = generate_text(rng.random(), 1)
            members.append(edited[rng.randrange(3) :])
        texts += map(" ".join, members)
    texts += [
        f"{generate_text(77, 80)} {generate_text(100 + i, i + 1)}" for i in range(40)
    ]
    texts += [
        "Two words",
        "two\tWORDS",
        "two words more",
        "É",
        "é",
        generate_text(5, 30_000),
        generate_text(5, 29_000),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (0, None), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "size, percent, region_bytes",
    [(3, 90, 4_000_000), (3, 90, 100_000), (5, 80, 60_000)],
)
def test_components_match_brute_force_across_region_sizes(
    spark, size, percent, region_bytes
):
    rows = generate_near_duplicates(size)
    df = documents(spark, rows, "region", "n_shingles")
    result = near_duplicates.find_duplicate_components(
        df, size, percent, region_bytes, word_counters=4096
    )
    assert sorted_rows(result.collect()) == sorted_rows(
        brute_force(rows, size, percent)
    )


def test_finds_all_similar_pairs_and_links_exact_duplicates_only_to_original(spark):
    rows = [
        (doc_id, text)
        for doc_id, text in generate_near_duplicates(1)
        if doc_id is not None and words(text)
    ]
    originals, expected = {}, set()
    for doc_id, text in sorted(rows):
        expected.add(
            (doc_id, originals.setdefault(frozenset(shingles(text, 3)), doc_id))
        )
    for (a, id_a), (b, id_b) in itertools.combinations(originals.items(), 2):
        if 100 * len(a & b) >= 90 * len(a | b):
            expected.add((id_b, id_a))
    result = near_duplicates.find_similar_pairs(
        documents(spark, rows), 3, 90, region_bytes=100_000
    )
    assert sorted_rows(result.collect()) == sorted_rows(
        pair for pair in expected if pair[0] != pair[1]
    )


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_region_components_match_brute_force(percent):
    rng = random.Random(percent)
    starts = [rng.randrange(1500) for _ in range(300)]
    sets = [set(range(start, start + rng.randrange(30, 50))) for start in starts]
    region = Region(
        np.array([value for s in sets for value in s]),
        np.array([len(s) for s in sets]),
        percent,
    )
    assert dict(enumerate(region.components().tolist())) == components(
        list(enumerate(sets)), percent
    )


class CountingRegion(Region):
    comparisons = 0

    def __init__(self, sets, percent):
        super().__init__(
            np.array([value for s in sets for value in s]),
            np.array(list(map(len, sets))),
            percent,
        )

    def compare(self, members, pivots):
        self.comparisons += len(members) * len(pivots)
        return super().compare(members, pivots)


@pytest.mark.parametrize("least_own, most_own", [(12, 14), (4, 24)])
def test_templated_sets_need_few_comparisons_per_set(least_own, most_own):
    rng, template = random.Random(0), set(range(200))
    unique_ranges = (
        range(start, start + rng.randint(least_own, most_own))
        for start in range(1000, 51_000, 100)
    )
    sets = [template.union(values) for values in unique_ranges]
    sets += [sets[i] - {i} for i in range(5)]
    region = CountingRegion(sets, 90)
    assert dict(enumerate(region.components().tolist())) == components(
        list(enumerate(sets)), 90
    )
    assert region.comparisons < 40 * len(sets)


def test_cells_and_windows_prune_most_comparisons_in_revision_chain():
    sets = [set(range(start, start + 4000)) for start in range(0, 6000, 10)]
    region = CountingRegion(sets, 99)
    expected = {(i, i + step) for step in (1, 2) for i in range(len(sets) - step)}
    assert set(map(tuple, np.sort(region.pairs()).tolist())) == expected
    assert region.comparisons < len(sets) ** 2 / 8


def test_templated_pages_in_large_region_avoid_all_pairs_tiling(spark, monkeypatch):
    # Field words are more frequent than template words, so all pages are assigned to one region.
    rng = random.Random(0)
    template = " ".join(f"word{i}" for i in range(400))
    pages = [
        f"{template} {' '.join(rng.choices('abcdefghijklmnopqrst', k=70))}"
        for _ in range(150)
    ]
    rows = list(enumerate([*pages, pages[0] + " a", pages[1][:-100]]))
    row_counts = []
    original_tiles = near_duplicates._tiles

    def spy_tiles(*args):
        row_counts.append((result := original_tiles(*args)).count())
        return result

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    result = near_duplicates.find_duplicate_components(
        documents(spark, rows), region_bytes=40_000, word_counters=4096
    )
    assert sorted_rows(result.collect()) == sorted_rows(brute_force(rows, 5, 80))
    assert 0 < row_counts[0] < 5 * len(rows)


def test_threshold_is_inclusive_and_one_row_per_component_is_kept(spark):
    tokens = generate_text(1, 14).split()
    rows = [
        (3, " ".join(tokens)),
        (2, " ".join(tokens[:12])),
        (1, " ".join(tokens[7:])),
        *EDGE_CASE_ROWS,
    ]
    deduped_df = near_duplicates.drop_near_duplicates(
        documents(spark, rows, "component_id")
    )
    assert deduped_df.columns == ["doc_id", "text", "variant", "component_id"]
    assert sorted_rows(deduped_df.select("doc_id", "text").collect()) == sorted_rows(
        set(rows[1:])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates.find_duplicate_components(documents(spark, [])).collect() == []
    )
