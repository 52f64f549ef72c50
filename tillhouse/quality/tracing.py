"""Version history of sale lines, for tracing how they changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, asc, col, lit, struct, when

from tillhouse.functions.measures import row_count
from tillhouse.functions.rules import first_match, is_valid_sale
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.versions import version_order
from tillhouse.sources.schemas import AUDIT, LINE_KEY, SALE

_TRACE_COLUMNS = (
    "transaction_date",
    "store_id",
    "customer_id",
    "quantity",
    "total_amount",
    *AUDIT.names,
)


def get_line_versions(raw_sales: DataFrame) -> DataFrame:
    """Deduplicate the bronze rows of complete orders and number each line's versions, oldest first.

    ``copies`` counts identical rows, and ``changed_columns`` lists the columns that differ from the previous version.
    ``fate`` is ``current`` for a line's latest version, or ``dropped`` if it is not a valid sale; earlier versions are
    ``superseded``. Numbering is distributed across tasks, so a line can have any number of versions.
    """
    columns = [*SALE.names, *AUDIT.names]
    versions = raw_sales.groupBy(*columns).agg(row_count().alias("copies"))
    sort_order = [asc(name) for name in (*LINE_KEY, *version_order(columns, LINE_KEY))]
    numbered = with_running_totals(versions, sort_order, {"place": lit(1)})

    row_num = col("place")
    line_bounds = numbered.groupBy(*LINE_KEY).agg(
        F.min(row_num).alias("first"), F.max(row_num).alias("last")
    )
    previous = numbered.select(
        (row_num + 1).alias("place"), struct(*SALE.names).alias("earlier")
    )
    changed_columns = (
        when(
            (row_num > col("first")) & ~col(name).eqNullSafe(col("earlier")[name]), name
        )
        for name in SALE.names
    )
    return join_null_safe(
        numbered.join(previous, "place", "left"), line_bounds, LINE_KEY
    ).select(
        *LINE_KEY,
        (row_num - col("first") + 1).alias("version"),
        "copies",
        first_match(
            {"superseded": row_num < col("last"), "current": is_valid_sale()}, "dropped"
        ).alias("fate"),
        array_compact(array(*changed_columns)).alias("changed_columns"),
        *_TRACE_COLUMNS,
    )
