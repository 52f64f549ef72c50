"""Streams that update the star schema. Each batch is one commit on top of the tables' coverage at that time."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tillhouse.functions import measures
from tillhouse.functions.money import total
from tillhouse.models.builds import BuildInputs, VersionedTables
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import upkeep
from tillhouse.session import cached
from tillhouse.sources.bronze import SALES_TABLE, Bronze
from tillhouse.sources.loads import LOAD
from tillhouse.sources.streams import MicroBatchConfig, run_batches
from tillhouse.streaming.bus import BronzeSink

_LIVE_TABLES = ("fct_sales", "fct_daily_sales", "dim_customer")


def stream_sales_to_fact(
    bronze: Bronze,
    warehouse: Warehouse,
    name: str,
    run_ts: datetime,
    batch_config: MicroBatchConfig,
) -> DataFrame:
    """Merge each bronze sales load into a fact table as soon as its first rows arrive, and return the table."""

    def merge_loads(batch_df: DataFrame, batch_name: str) -> None:
        load_ids = {load_id for (load_id,) in batch_df.distinct().collect()}
        upkeep.merge_batch(bronze, warehouse, name, run_ts, load_ids)

    run_batches(
        bronze.table(SALES_TABLE).stream_parts(batch_config).select(LOAD),
        merge_loads,
        warehouse.table(name).checkpoint(),
        batch_config,
    )
    upkeep.merge_batch(bronze, warehouse, name, run_ts)
    return warehouse.read(name)


def stream_feeds_to_gold(
    feeds: Bronze,
    bronze: Bronze,
    warehouse: Warehouse,
    as_of: date,
    run_ts: datetime,
    batch_config: MicroBatchConfig,
) -> None:
    """Append bus messages and customer changes to bronze, and update three gold tables after each batch.

    Both sources feed one query, so a batch's loads are written idempotently under a single batch name.
    """
    if feeds.location.qualified() == bronze.location.qualified():
        raise ValueError(
            "the feeds cannot be read from the bronze layer that they are appended to"
        )
    sales_sink = BronzeSink(bronze)
    customer_feed = bronze.table("customer_feed").create()

    def get_build_inputs(tables: VersionedTables) -> BuildInputs:
        return replace(
            upkeep.standing_basis(bronze, tables), as_of=as_of, follows_feed=True
        )

    def write_batch(events_df: DataFrame, batch_name: str) -> None:
        with cached(events_df):
            sales_sink.store(
                events_df.dropna(subset="message").select("message.*"), batch_name
            )
            customer_feed.append(
                events_df.dropna(subset="change").select("change.*"), batch_name
            )
        upkeep.amend(warehouse, _LIVE_TABLES, get_build_inputs, run_ts)

    checkpoint = bronze.checkpoint("feeds")
    messages_df, customers_df = (
        feeds.stream(name, checkpoint, batch_config).select(
            struct("*").alias(event_type)
        )
        for name, event_type in (
            ("bus_messages", "message"),
            ("customer_feed", "change"),
        )
    )
    upkeep.amend(warehouse, _LIVE_TABLES, get_build_inputs, run_ts)
    run_batches(
        messages_df.unionByName(customers_df, allowMissingColumns=True),
        write_batch,
        checkpoint,
        batch_config,
    )


def summarize_live_tables(tables: VersionedTables) -> DataFrame:
    """Return row counts, orders and revenue by date for both sales facts, and by segment and tier for customers."""

    def aggregate_table(
        name: str, group_keys: list[str], order_count: Column, revenue_column: str
    ) -> DataFrame:
        metrics = (
            measures.row_count().alias("row_count"),
            order_count.alias("orders"),
            total(revenue_column).alias("revenue"),
        )
        return (
            tables.read(name)
            .groupBy(lit(name).alias("table_name"), *group_keys)
            .agg(*metrics)
        )

    date_keys = ["transaction_date"]
    customer_keys = ["customer_segment", "loyalty_tier"]
    sales_df = aggregate_table(
        "fct_sales", date_keys, measures.orders(), "total_amount"
    )
    daily_sales_df = aggregate_table(
        "fct_daily_sales", date_keys, F.sum("transaction_count"), "gross_revenue"
    )
    customers_df = aggregate_table(
        "dim_customer", customer_keys, F.sum("lifetime_orders"), "lifetime_revenue"
    )
    summary_df = sales_df.union(daily_sales_df).unionByName(
        customers_df, allowMissingColumns=True
    )
    return summary_df.select(
        "table_name", *date_keys, *customer_keys, "row_count", "orders", "revenue"
    )
