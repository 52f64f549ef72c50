"""Semantic layer that defines the star schema's measures and attributes for dashboards to request by name.

Each measure is read from the smallest fact table that gives an exact result at the requested grain. Fact tables
are never joined to each other: each is aggregated separately, and the results are merged on the grouping keys.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by
from pyspark.sql.types import DecimalType

from tillhouse.functions.money import TOTAL
from tillhouse.operators.joins import lookup_join

ADDED = "added"
DISTINCT = "distinct"
CLOSING = "closing"


class InvalidMetricRequestError(ValueError):
    """Raised when a request is empty, uses an unknown name, or groups a measure by an unsupported attribute."""


class Measure(NamedTuple):
    """An aggregation (sum, distinct count, or sum on a group's last day) and its column per fact table, smallest first."""

    kind: str
    columns: Mapping[str, str]


class Dimension(NamedTuple):
    """A dimension table with one row per key."""

    key: str
    attributes: tuple[str, ...]


class Fact(NamedTuple):
    """A fact table with its own ``attributes`` and a foreign key to each dimension in ``references``."""

    references: Mapping[str, str]
    attributes: tuple[str, ...]

    def reaches(self, attribute: str) -> bool:
        """Return whether the attribute is available on this fact table or on a dimension it references."""
        return attribute in self.attributes or any(
            attribute in DIMENSIONS[name].attributes for name in self.references
        )


# dim_store is excluded: it has one row per store per load, so joining it would duplicate fact rows.
DIMENSIONS = {
    "dim_date": Dimension(
        "date_day",
        ("year", "quarter", "month", "week_of_year", "day_name", "is_weekend"),
    ),
    "dim_customer": Dimension(
        "customer_id", ("customer_segment", "loyalty_tier", "activity_status")
    ),
    "dim_product": Dimension(
        "product_id",
        ("category_l1", "category_path", "brand", "supplier_id", "price_tier"),
    ),
}

FACTS = {
    "fct_daily_sales": Fact(
        {"dim_date": "transaction_date"}, ("store_id", "store_region", "channel")
    ),
    "fct_sales": Fact(
        {
            "dim_date": "transaction_date",
            "dim_customer": "customer_id",
            "dim_product": "product_id",
        },
        (
            "store_id",
            "store_region",
            "store_country",
            "store_type",
            "channel",
            "payment_method",
            "currency_code",
        ),
    ),
    "fct_inventory": Fact(
        {"dim_date": "snapshot_date", "dim_product": "product_id"},
        ("store_id", "inventory_status"),
    ),
}

# The daily summary only serves units: its monetary amounts are rounded and its distinct counts are non-additive.
MEASURES = {
    "units": Measure(ADDED, {"fct_daily_sales": "units_sold", "fct_sales": "quantity"}),
    "revenue": Measure(ADDED, {"fct_sales": "total_amount"}),
    "discounts": Measure(ADDED, {"fct_sales": "discount_amount"}),
    "profit": Measure(ADDED, {"fct_sales": "gross_profit"}),
    "orders": Measure(DISTINCT, {"fct_sales": "transaction_id"}),
    "closing_stock": Measure(CLOSING, {"fct_inventory": "stock_on_hand"}),
    "closing_on_order": Measure(CLOSING, {"fct_inventory": "stock_on_order"}),
}

ATTRIBUTES = tuple(
    dict.fromkeys(
        attribute
        for table in (DIMENSIONS["dim_date"], *FACTS.values(), *DIMENSIONS.values())
        for attribute in table.attributes
    )
)

DASHBOARD_REQUESTS = (
    "units by year week_of_year store_region",
    "revenue orders by year quarter customer_segment category_path",
    "units closing_stock by year week_of_year category_path",
)


def query_metrics(
    read_table: Callable[[str], DataFrame],
    measures: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the measures, returning one row per group found in any of the selected fact tables.

    An attribute is null when a fact row has no matching dimension row. Null and empty values are valid grouping
    keys that match across fact tables. A measure with no values in a group is null.
    """
    group_by = list(dict.fromkeys(group_by))
    aggregates = [
        _aggregate_fact(read_table, fact, fact_measures, group_by)
        for fact, fact_measures in select_fact_tables(measures, group_by).items()
    ]
    if len(aggregates) == 1:
        return aggregates[0]
    return (
        _union_by_name(aggregates)
        .groupBy(*group_by)
        .agg(*(F.max(name).alias(name) for name in dict.fromkeys(measures)))
    )


def run_metric_requests(
    read_table: Callable[[str], DataFrame], requests: Sequence[str]
) -> DataFrame:
    """Run requests such as ``units revenue by year brand`` and union the results, tagged with a 1-based request number."""

    def run_request(request_number: int, request: str) -> DataFrame:
        measures, _, group_by = request.partition(" by ")
        return query_metrics(read_table, measures.split(), group_by.split()).withColumn(
            "request", lit(request_number).cast("long")
        )

    if not requests:
        raise InvalidMetricRequestError("there is no request")
    results = _union_by_name(
        [
            run_request(request_number, request)
            for request_number, request in enumerate(requests, 1)
        ]
    )
    return results.select(
        "request",
        *(name for name in (*ATTRIBUTES, *MEASURES) if name in results.columns),
    )


def select_fact_tables(
    measures: Sequence[str], group_by: Sequence[str]
) -> dict[str, list[str]]:
    """Return the fact tables to read and the measures for each, preferring tables that another measure already requires."""
    if unknown_names := sorted(
        set(measures) - MEASURES.keys() | set(group_by).difference(ATTRIBUTES)
    ):
        raise InvalidMetricRequestError(
            f"{unknown_names} are neither among the measures {list(MEASURES)} nor among {list(ATTRIBUTES)}"
        )
    if not measures:
        raise InvalidMetricRequestError("a request needs a measure")
    candidate_facts = {
        name: [
            fact
            for fact in MEASURES[name].columns
            if all(map(FACTS[fact].reaches, group_by))
        ]
        for name in measures
    }
    if unsupported_measures := [
        name for name, facts in candidate_facts.items() if not facts
    ]:
        raise InvalidMetricRequestError(
            f"no fact gives {unsupported_measures} by {list(group_by)}"
        )
    required_facts = {facts[0] for facts in candidate_facts.values() if len(facts) == 1}
    measures_by_fact = defaultdict(list)
    for name, facts in candidate_facts.items():
        measures_by_fact[
            next((fact for fact in facts if fact in required_facts), facts[0])
        ].append(name)
    return measures_by_fact


def _aggregate_fact(
    read_table: Callable[[str], DataFrame],
    fact_name: str,
    measures: Sequence[str],
    group_by: list[str],
) -> DataFrame:
    """Aggregate one fact table, pre-aggregating before the dimension joins unless a measure is a distinct count."""
    fact = FACTS[fact_name]
    measure_kinds = {MEASURES[measure].kind for measure in measures}
    dim_attributes = {
        table: [attr for attr in group_by if attr in DIMENSIONS[table].attributes]
        for table in fact.references
    }
    date_keys = [fact.references["dim_date"]] if CLOSING in measure_kinds else []
    join_keys = [
        fact.references[table] for table in dim_attributes if dim_attributes[table]
    ]
    grain = list(
        dict.fromkeys(
            [
                *join_keys,
                *date_keys,
                *(attr for attr in group_by if attr in fact.attributes),
            ]
        )
    )

    df = read_table(fact_name).select(
        *grain,
        *(
            col(MEASURES[measure].columns[fact_name]).alias(measure)
            for measure in measures
        ),
    )
    column_types = {field.name: field.dataType for field in df.schema}

    def aggregate_measure(measure: str) -> Column:
        agg_expr = (
            count_distinct(measure)
            if MEASURES[measure].kind == DISTINCT
            else F.sum(measure)
        )
        return (
            agg_expr.cast(TOTAL)
            if isinstance(column_types[measure], DecimalType)
            else agg_expr
        ).alias(measure)

    if DISTINCT not in measure_kinds:
        df = df.groupBy(*grain).agg(*map(aggregate_measure, measures))
    for table, key in fact.references.items():
        if dim_attributes[table]:
            df = lookup_join(
                df,
                read_table(table).select(
                    col(DIMENSIONS[table].key).alias(key), *dim_attributes[table]
                ),
                [key],
            )
    df = df.groupBy(*group_by, *date_keys).agg(*map(aggregate_measure, measures))
    return (
        df.groupBy(*group_by).agg(
            *(max_by(measure, *date_keys).alias(measure) for measure in measures)
        )
        if date_keys
        else df
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
