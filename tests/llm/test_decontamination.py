import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    documents,
    lower_ascii,
    generate_text,
)
from tillhouse.llm import decontamination
from tillhouse.session import configured


def words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            ngram_index.setdefault(tokens[start : start + window], set()).add(item_id)
    for doc_id, text in rows:
        tokens, matched_positions, matched_ids = words(text), set(), set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[tokens[start : start + size]]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            str(item) for item in matched_ids - {None}
        ), bool(matched_positions)


def run_contamination_check(spark, rows, items, window=10):
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    return decontamination.find_contamination(
        documents(spark, rows, "words", "size"), benchmark_df, window
    ).collect()


def test_long_short_and_edge_case_items_match_brute_force(spark):
    question = generate_text(1, 30)
    items = [
        (2, question),
        (10, question),
        (10, question),
        (3, "Lone!"),
        (None, "without an ID"),
        (4, None),
        (5, "?!"),
    ]
    items += [(6, generate_text(6, 9)), (7, "Éclair İstanbul"), (8, "éclair")]
    rows = [
        (
            size,
            f"{generate_text(size + 50, 9)} {'-'.join(question.split()[3 : 3 + size])}.",
        )
        for size in range(8, 14)
    ]
    rows += [
        (20, question.title()),
        (21, f"{generate_text(9, 50_000)} {question} {generate_text(6, 9)}"),
        (22, generate_text(6, 8)),
        *EDGE_CASE_ROWS,
    ]
    assert sorted_rows(run_contamination_check(spark, rows, items)) == sorted_rows(
        brute_force(rows, items, 10)
    )


@pytest.mark.parametrize("window", [2, 10])
def test_two_word_vocabulary_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows, items = (
        [(n, " ".join(rng.choices("ab", k=size))) for n in range(30)]
        for size in (40, 11)
    )
    assert sorted_rows(
        run_contamination_check(spark, rows, items, window)
    ) == sorted_rows(brute_force(rows, items, window))


def test_prefixes_of_longer_items_flag_only_matched_words(spark):
    questions = [generate_text(i, 10).split() for i in range(40)]
    prefixes = [question[: 1 + i % 9] for i, question in enumerate(questions)]
    items = list(enumerate(map(" ".join, questions + prefixes)))
    rows = [
        (i, f"{generate_text(i + 100, 12)} {' '.join(prefix)}")
        for i, prefix in enumerate(prefixes)
    ]
    assert sorted_rows(run_contamination_check(spark, rows, items)) == sorted_rows(
        brute_force(rows, items, 10)
    )


def test_matches_brute_force_with_auto_broadcast_disabled(spark):
    items = [(i, generate_text(i, 3 + i)) for i in range(20)]
    rows = [(i, f"{generate_text(i + 100, 40)} {text}") for i, text in items] + [
        (50, generate_text(50, 200))
    ]
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert sorted_rows(run_contamination_check(spark, rows, items)) == sorted_rows(
            brute_force(rows, items, 10)
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(2_000_000).selectExpr("id", "xxhash64(id) AS fingerprint")
    filtered_df = decontamination.apply_bloom_filter(df, df.filter("id < 1000000"))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 1000000)", "count_if(id >= 1000000)"
    ).first()
    assert true_positives == 1_000_000 and false_positives < 1000


def test_empty_tables(spark):
    assert run_contamination_check(spark, [], [(1, "some item")]) == []
    assert sorted_rows(
        run_contamination_check(spark, EDGE_CASE_ROWS, [])
    ) == sorted_rows(brute_force(EDGE_CASE_ROWS, [], 10))


def test_only_contaminated_rows_are_dropped(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "second text"), (2, "an id")], "item_id long, text string"
    )
    clean_df = decontamination.drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark_df
    )
    assert clean_df.columns == ["doc_id", "text", "variant"]
    contaminated_texts = {
        "one id and a second text, which is longer",
        "note 53848 holds a second text",
        "a row without an id",
    }
    assert sorted_rows(clean_df.select("doc_id", "text").collect()) == sorted_rows(
        row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts
    )
