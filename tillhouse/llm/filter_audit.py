"""Audit how a pipeline's filters interact across all possible orderings.

The rows a filter removes depend only on the set of filters applied before it. These sets are the states of a
subset lattice: applying a filter is an edge, and an ordering is a path from the empty set to the full set. Rows
are aggregated once by the filters they fail, and each edge's removal count is derived from those aggregates. The
number of orderings that use an edge is its forward path count times its backward path count. Weighting removals
by that number gives each filter's unnormalised Shapley value, and any ordering's step metrics come from its edges.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count_if,
    from_json,
    getbit,
    inline,
    lit,
    posexplode,
    when,
)

# Listing all orderings of 7 filters takes 35,280 rows per group; the lattice for 12 filters has 24,576 edges.
MAX_ORDERED_FILTERS = 7
MAX_FILTERS = 12


class Edge(NamedTuple):
    """Applies filter index ``applied`` after those in the ``state`` bitmask; ``orders`` counts orderings that do so."""

    state: int
    applied: int
    orders: int


def lattice_edges(num_filters: int) -> list[Edge]:
    """Return the lattice edges for ``num_filters`` filters, each with the number of paths through it."""
    transitions = [
        (state, bit)
        for state in range(1 << num_filters)
        for bit in range(num_filters)
        if not state >> bit & 1
    ]
    paths_to = [0] * (1 << num_filters)
    paths_from = [0] * (1 << num_filters)
    paths_to[0] = paths_from[-1] = 1
    for state, bit in transitions:
        paths_to[state | 1 << bit] += paths_to[state]
    for state, bit in reversed(transitions):
        paths_from[state] += paths_from[state | 1 << bit]
    return [
        Edge(state, bit, paths_to[state] * paths_from[state | 1 << bit])
        for state, bit in transitions
    ]


def audit_edges(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    loss_conditions: Mapping[str, Column],
) -> DataFrame:
    """Return metrics per group (``part``) and edge for applying ``filter`` after the filters in ``state``.

    Bits in ``state`` follow the order of ``fail_conditions``. ``kept`` and ``removed`` are row counts, and each
    entry in ``loss_conditions`` adds a count of the removed rows that match it. ``redundant`` counts rows that fail
    the filter but were already removed, and ``unique_fails`` those that fail no other filter. ``shapley`` sums the
    filter's removals over all orderings; divide by the number of orderings to get its Shapley value. Null conditions
    are false and a null key forms its own group. Duplicate rows are all counted, and empty input yields no edges.
    """
    if not 1 <= len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    fail_mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions.values())
    )
    count_conditions = {"removed": lit(True), **loss_conditions}
    mask_counts = df.groupBy(group_key.alias("part"), fail_mask.alias("failed")).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )

    edges_json = json.dumps(
        [edge._asdict() for edge in lattice_edges(len(fail_conditions))]
    )
    lattice = from_json(
        lit(edges_json), "array<struct<state: int, applied: int, orders: long>>"
    )
    passed_upstream = col("failed").bitwiseAND(col("state")) == 0
    is_failed = getbit("failed", col("applied")) == 1
    by_edge = mask_counts.select("*", inline(lattice)).groupBy("part", *Edge._fields)
    edge_counts = by_edge.agg(
        F.sum(when(passed_upstream & ~is_failed, col("removed")).otherwise(0)).alias(
            "kept"
        ),
        *(
            F.sum(when(passed_upstream & is_failed, col(name)).otherwise(0)).alias(name)
            for name in count_conditions
        ),
    )

    def sum_weighted_removals(weight: Column) -> Column:
        return F.sum(weight.cast("long") * col("removed")).over(
            Window.partitionBy("part", "applied")
        )

    return edge_counts.select(
        "part",
        "state",
        lit(list(fail_conditions))[col("applied")].alias("filter"),
        "orders",
        "kept",
        "removed",
        (sum_weighted_removals(col("state") == 0) - col("removed")).alias("redundant"),
        sum_weighted_removals(bit_count("state") == len(fail_conditions) - 1).alias(
            "unique_fails"
        ),
        *loss_conditions,
        sum_weighted_removals(col("orders")).alias("shapley"),
    )


def order_steps(
    edges: DataFrame, filters: Sequence[str], separator: str = ""
) -> DataFrame:
    """Expand the edge metrics to one row per ``part``, ``filter_order`` and ``step`` (1-based)."""
    if len(filters) > MAX_ORDERED_FILTERS:
        raise ValueError(
            f"the orders of more than {MAX_ORDERED_FILTERS} filters are too many to list; use the edges"
        )

    def generate_steps() -> Iterator[tuple[str, int, int, str]]:
        for order in permutations(filters):
            state = 0
            for step, name in enumerate(order, 1):
                yield separator.join(order), step, state, name
                state |= 1 << filters.index(name)

    steps = edges.sparkSession.createDataFrame(
        list(generate_steps()),
        "filter_order string, step int, state int, filter string",
    )
    metric_cols = edges.drop("part", "state", "filter", "orders").columns
    joined = edges.join(broadcast(steps), ["state", "filter"])
    return joined.select("part", "filter_order", "step", *metric_cols, "filter")


def filter_overlaps(edges: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Return the mean rows removed by ``filter`` when it runs before and after ``other``, per ``part`` and pair.

    An edge's state holds the filters already applied, so the two means partition the edges of the Shapley sum.
    Their difference is what ``other`` removes instead. ``shared`` counts the rows that fail both filters.
    """
    pairs = edges.select(
        "*", posexplode(lit(list(filters))).alias("_bit", "other")
    ).filter("filter != other")
    is_after = getbit("state", col("_bit")) == 1
    removed = col("removed")

    def average_removals(condition: Column) -> Column:
        return F.sum(when(condition, col("orders").cast("double") * removed)) / (
            math.factorial(len(filters)) / 2
        )

    signed_removals = when(col("state") == 0, removed).when(
        is_after & (bit_count("state") == 1), -removed
    )
    return pairs.groupBy("part", "filter", "other").agg(
        F.sum(signed_removals).alias("shared"),
        average_removals(~is_after).alias("removed_before"),
        average_removals(is_after).alias("removed_after"),
    )


def find_cheapest_orders(edges: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the ordering of ``filters`` with the lowest ``cost`` per ``part``, given each filter's cost per input row.

    ``costs`` must use the same filter names and order as the audit. The optimum is a shortest path, computed backward
    through the lattice without enumerating orderings. Ties go to the filter listed first.
    """
    filters = list(costs)
    row_costs = list(costs.values())

    def find_shortest_path(group_edges: pa.Table) -> pa.Table:
        best_paths = {(1 << len(filters)) - 1: (0.0, [])}
        for edge in group_edges.sort_by([("state", "descending")]).to_pylist():
            state = edge["state"]
            bit = filters.index(edge["filter"])
            cost, suffix = best_paths[state | 1 << bit]
            path = cost + row_costs[bit] * (edge["kept"] + edge["removed"]), [
                bit,
                *suffix,
            ]
            best_paths[state] = min(best_paths.get(state, path), path)
        cost, order = best_paths[0]
        return pa.table(
            {
                "part": group_edges["part"][:1],
                "filters": [[filters[i] for i in order]],
                "cost": [cost],
            }
        )

    schema = f"part {edges.schema['part'].dataType.simpleString()}, filters array<string>, cost double"
    return (
        edges.select("part", "state", "filter", "kept", "removed")
        .groupBy("part")
        .applyInArrow(find_shortest_path, schema)
    )
