"""Test the filter audit against a brute-force reference that runs every filter permutation on each corpus partition."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, generate_text, words
from tests.support import data_folder
from tillhouse.llm import filter_audit, jobs


def failed_filters(doc_id, text, min_id_by_text):
    tokens = words(text)
    conditions = (
        len(tokens) < 200,
        100 * len(set(tokens)) < 50 * len(tokens),
        100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        re.search("[#$%&*|]", text),
        doc_id is not None and min_id_by_text[text] < doc_id,
    )
    return {name for name, failed in zip("ABCDE", conditions) if failed}


def brute_force(rows, labels):
    min_id_by_text, partitions = {}, {}
    for doc_id, text, _ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        min_id_by_text.setdefault(text or "", doc_id)
    for doc_id, text, source in rows:
        partitions.setdefault(source or "", []).append(
            (doc_id, failed_filters(doc_id, text or "", min_id_by_text))
        )
    positive_id_sets = [
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    ]

    for partition, docs in partitions.items():
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining_docs = docs
            for step, name in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining_docs if name in failed
                ]
                remaining_docs = [doc for doc in remaining_docs if name not in doc[1]]
                n_redundant = sum(name in failed for _, failed in docs) - len(
                    removed_ids
                )
                n_unique = sum(failed == {name} for _, failed in docs)
                removed_per_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in positive_id_sets
                )
                steps.append(
                    (
                        (
                            partition,
                            "".join(order),
                            step,
                            len(remaining_docs),
                            len(removed_ids),
                            n_redundant,
                            n_unique,
                            *removed_per_label,
                        ),
                        name,
                    )
                )
                shapley[name] += len(removed_ids)
        yield from ((*metrics, shapley[name], name) for metrics, name in steps)


def run_filter_audit(spark, folder, rows, labels):
    documents_schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    labels_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    for name, records, schema in (
        ("documents", rows, documents_schema),
        ("labels", labels, labels_schema),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in records], schema
        )
        for extra_column in ("part", "content", "n_words", "is_good", "removed"):
            table = table.append_column(
                extra_column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return sorted_rows(jobs.audit_filter_orders(spark, str(folder)).collect())


def test_edge_cases_and_threshold_boundaries_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(200)]
    texts = [
        *(" ".join(vocabulary[:size]) for size in (199, 200)),
        *(" ".join((vocabulary[:n_distinct] * 3)[:200]) for n_distinct in (99, 100)),
        *("A" + "é" * size for size in (48, 49)),
        *(f"{generate_text(1, 300)} {symbol}" for symbol in "#$%&*|@"),
        "Word word word\vWORD " * 80,
        generate_text(2, 400_000),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts + rng.choices(texts[:-1], k=30))]
    rows = [
        (doc_id, text, rng.choice(["web", "web", "books", "", None]))
        for doc_id, text in rows
    ]
    ids = [None, 905, 905, 7777, *range(0, 40, 2)]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, 2])) for doc_id in ids
    ]
    assert run_filter_audit(spark, tmp_path, rows, labels) == sorted_rows(
        brute_force(rows, labels)
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 300), "web")]])
def test_reports_all_steps_for_partition_without_removals_or_labels(
    spark, tmp_path, rows
):
    actual = run_filter_audit(spark, tmp_path, rows, [])
    assert actual == sorted_rows(brute_force(rows, [])) and len(actual) == 600 * len(
        rows
    )


@pytest.mark.parametrize("size", [1, 3, 6])
def test_edge_path_count_is_product_of_prefix_and_suffix_permutations(size):
    edges = filter_audit.lattice_edges(size)
    assert len(edges) == size * 2 ** (size - 1)
    for state, _, n_orders in edges:
        assert n_orders == math.factorial(state.bit_count()) * math.factorial(
            size - state.bit_count() - 1
        )


def test_computes_shapley_values_for_nine_filters_without_enumerating_orders(spark):
    divisors = range(2, 11)
    drop_conditions = {str(divisor): col("id") % divisor == 0 for divisor in divisors}
    edges_df = filter_audit.audit_edges(
        spark.range(500), drop_conditions, lit("all"), {}
    )
    expected = Counter()
    for row_id in range(500):
        failed = [str(divisor) for divisor in divisors if row_id % divisor == 0]
        expected.update({name: math.factorial(9) // len(failed) for name in failed})
    assert dict(edges_df.select("filter", "shapley").distinct().collect()) == expected
    with pytest.raises(ValueError, match="too many"):
        filter_audit.order_steps(edges_df, list(drop_conditions))


def test_overlaps_and_cheapest_order_match_brute_force(spark):
    costs = {"2": 5, "3": 1, "4": 1, "6": 2}
    ids_by_partition = {None: range(100), "late": range(100, 103)}
    drop_conditions = {name: col("id") % int(name) == 0 for name in costs}
    edges_df = filter_audit.audit_edges(
        spark.range(103), drop_conditions, when(col("id") >= 100, "late"), {}
    )

    def get_input_ids(partition, order, name):
        return [
            n
            for n in ids_by_partition[partition]
            if all(n % int(upstream) for upstream in order[: order.index(name)])
        ]

    def compute_cost(partition, order):
        return sum(
            costs[name] * len(get_input_ids(partition, order, name)) for name in order
        )

    overlaps = filter_audit.filter_overlaps(edges_df, list(costs)).collect()
    assert len(overlaps) == 2 * 4 * 3
    for partition, name, other_name, n_shared, *means in overlaps:
        removed_totals = [0, 0]
        for order in permutations(costs):
            is_after = order.index(name) > order.index(other_name)
            removed_totals[is_after] += sum(
                n % int(name) == 0 for n in get_input_ids(partition, order, name)
            )
        assert means == pytest.approx([total / 12 for total in removed_totals])
        assert n_shared == sum(
            n % math.lcm(int(name), int(other_name)) == 0
            for n in ids_by_partition[partition]
        )

    expected = {
        partition: min(
            (compute_cost(partition, order), list(order))
            for order in permutations(costs)
        )
        for partition in ids_by_partition
    }
    assert {
        row.part: (row.cost, row.filters)
        for row in filter_audit.find_cheapest_orders(edges_df, costs).collect()
    } == expected
    assert filter_audit.find_cheapest_orders(edges_df.limit(0), costs).collect() == []


def test_job_matches_brute_force_on_sample_corpus(spark):
    folder = data_folder("sf0.01")
    rows = pq.read_table(
        f"{folder}/documents.parquet", columns=["doc_id", "text", "source"]
    ).to_pylist()
    labels = pq.read_table(
        f"{folder}/labels.parquet", columns=["doc_id", "quality", "toxic"]
    ).to_pylist()
    expected = brute_force(
        *([tuple(row.values()) for row in table] for table in (rows, labels))
    )
    assert sorted_rows(
        jobs.audit_filter_orders(spark, folder).collect()
    ) == sorted_rows(expected)
