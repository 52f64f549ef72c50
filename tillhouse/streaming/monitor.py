"""Data quality monitoring for incoming sale rows."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit

from tillhouse.functions.dates import utc_date
from tillhouse.functions.measures import row_count
from tillhouse.functions.rules import is_valid_sale
from tillhouse.functions.text import label
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import LOAD_TIME
from tillhouse.quality.checks import is_outside
from tillhouse.settings import ACCEPTED_CHANNELS

GROUP = ("load_date", "source_system")


def count_violations(raw_sales: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """Count rows and data quality violations per load date and source system, for a stream or a batch.

    Streaming state is one row per date and source system, so no watermark is needed and late rows are never dropped.
    """
    known_stores_df = raw_stores.select(
        "store_id", lit(True).alias("is_known_store")
    ).distinct()
    violations = {
        "missing_id_rows": isnull("transaction_id"),
        "bad_measure_rows": ~coalesce(is_valid_sale(), lit(False)),
        "bad_channel_rows": is_outside(label("channel"), ACCEPTED_CHANNELS),
        "unknown_store_rows": isnull("is_known_store"),
    }
    return (
        lookup_join(raw_sales, known_stores_df, ["store_id"])
        .withColumns(violations)
        .groupBy(
            utc_date(LOAD_TIME).alias("load_date"),
            col("_source_system").alias("source_system"),
        )
        .agg(
            row_count().alias("row_count"),
            *(count_if(name).alias(name) for name in violations),
            count_if(reduce(or_, map(col, violations))).alias("faulty_rows"),
        )
    )
