import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    documents,
    generate_text,
    words,
)
from tillhouse.llm import substrings
from tillhouse.session import configured


def brute_force(rows, window):
    seen, removed = set(), {}
    for doc_id, text in sorted(
        {row for row in rows if row[0] is not None}, key=lambda row: row[0]
    ):
        tokens, duplicate_positions = words(text), set()
        for start in range(len(tokens) - window + 1):
            if tuple(tokens[start : start + window]) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(tuple(tokens[start : start + window]))
        removed[doc_id, text] = duplicate_positions
    for doc_id, text in rows:
        duplicate_positions = removed.get((doc_id, text), set())
        retained_words = [
            word for i, word in enumerate(words(text)) if i not in duplicate_positions
        ]
        yield doc_id, len(words(text)), len(duplicate_positions), " ".join(
            retained_words
        )


def run_substring_dedup(spark, rows, window):
    df = documents(spark, rows, "n_words", "start", "factors")
    return (
        substrings.remove_duplicate_substrings(df, window)
        .select("doc_id", "n_words", "n_removed", "text")
        .collect()
    )


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 70)
    line = generate_text(2, 12)
    rows = [
        (i, f"{generate_text(i, 30)} {line}\n{generate_text(-i - 1, 25)}")
        for i in range(100, 190)
    ]
    rows += [
        (i, f"{generate_text(i, i % 9)}\t{passage} {generate_text(i + 500, 40)}")
        for i in range(200, 290)
    ]
    rows += [
        (3, passage),
        (3, passage),
        (4, passage.replace(" ", "\n ")),
        (None, passage),
        (5, "a " * 21),
    ]
    rows += [
        (6, "b " * 20),
        (7, "c d e " * 400),
        (8, f"{generate_text(8, 60_000)} {generate_text(8, 30_000)}"),
        *EDGE_CASE_ROWS,
    ]
    random.Random(0).shuffle(rows)
    assert sorted_rows(run_substring_dedup(spark, rows, 20)) == sorted_rows(
        brute_force(rows, 20)
    )


@pytest.mark.parametrize("window", [1, 4, 9])
def test_two_word_vocabulary_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(25)))) for i in range(60)]
    assert sorted_rows(run_substring_dedup(spark, rows, window)) == sorted_rows(
        brute_force(rows, window)
    )


def test_detects_window_spanning_two_factors_and_merges_spans(spark):
    rows = [(1, "a b c d"), (2, "c d e f"), (3, "x a b c d e f y")]
    result = (
        substrings.remove_duplicate_substrings(documents(spark, rows), 3)
        .filter("doc_id = 3")
        .first()
    )
    assert (result.text, sorted_rows(result.spans)) == ("x y", [(1, 7)])


def test_every_factor_matches_an_earlier_source_span(spark):
    texts = {
        i: generate_text(i % 5, 80, syllables=1)
        + " "
        + generate_text(i, 50, syllables=1)
        for i in range(20)
    }
    factors = substrings.find_repeated_factors(
        documents(spark, list(texts.items())), 5
    ).collect()
    assert factors
    for factor in factors:
        assert (factor.source_doc_id, factor.source_start) < (
            factor.doc_id,
            factor.start,
        ) and factor.length >= 5
        factor_words = words(texts[factor.doc_id])[factor.start :][: factor.length]
        assert (
            factor_words
            == words(texts[factor.source_doc_id])[factor.source_start :][
                : factor.length
            ]
        )


def test_passage_repeated_across_small_batches_does_not_skew_groups(spark, monkeypatch):
    rows = [
        (
            i,
            f"{generate_text(i, 9)} {generate_text(-1, 26)} {generate_text(i + 900, 9)}",
        )
        for i in range(400)
    ]
    max_group_sizes = []
    map_batches = substrings.map_batches
    map_groups = substrings.map_groups

    def record_max_group_size(df, key):
        max_group_sizes.append(df.groupBy(key).count().agg(F.max("count")).first()[0])
        return df

    def spy_map_batches(*args):
        result = map_batches(*args)
        return (
            record_max_group_size(result, "anchor")
            if "anchor" in result.columns
            else result
        )

    monkeypatch.setattr(substrings, "map_batches", spy_map_batches)
    monkeypatch.setattr(
        substrings,
        "map_groups",
        lambda df, key, **kwargs: map_groups(
            record_max_group_size(df, key), key, **kwargs
        ),
    )
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        result = substrings.remove_duplicate_substrings(
            documents(spark, rows).repartition(40), block_rows=16
        )
        assert sorted_rows(result.drop("spans").collect()) == sorted_rows(
            brute_force(rows, 20)
        )
    sample_group_size, *shuffle_group_sizes = max_group_sizes
    assert (
        sample_group_size == len(rows)
        and len(shuffle_group_sizes) == 3
        and max(shuffle_group_sizes) < 40
    )


def test_text_with_lower_hash_keeps_shared_passage_when_doc_ids_tie(spark):
    df = documents(
        spark, [(1, f"{generate_text(1, 25)} one"), (1, f"{generate_text(1, 25)} two")]
    )
    first, second = (row.text for row in df.orderBy(xxhash64("text")).collect())
    assert {
        row.text for row in substrings.remove_duplicate_substrings(df).collect()
    } == {first, second[-3:]}


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, [], 20) == []
