"""Helpers for inspecting scans and shuffles in a DataFrame's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def scanned_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns read by scan nodes."""
    return {
        name
        for node in _iter_plan_nodes(df)
        if node.nodeName().startswith("Scan")
        for name in node.schema().fieldNames()
    }


def get_shuffle_stats(df: DataFrame) -> list[tuple[dict[str, str], int]]:
    """Return the schema (column name to type) and number of records written for each shuffle."""

    def get_exchange_stats(node) -> tuple[dict[str, str], int]:
        columns = {
            field.name(): field.dataType().simpleString()
            for field in node.schema().fields()
        }
        return columns, node.metrics().apply("shuffleRecordsWritten").value()

    return [
        get_exchange_stats(node)
        for node in _iter_plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count the rows written by all shuffles that include ``column``."""
    return sum(count for columns, count in get_shuffle_stats(df) if column in columns)


def _iter_plan_nodes(df: DataFrame) -> Iterator:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            yield node
            stack.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
