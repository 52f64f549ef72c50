"""Erase deleted customers from all storage layers, retaining their purchases as anonymous sales.

Nothing is modified in place. Gold is erased first, then the other tables, and bronze last, each by writing
new files and swapping them in atomically. Outstanding work can therefore always be derived from the remaining data,
so rerunning after an interruption completes the erasure. Finally, all earlier builds and files are expired.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from tillhouse.functions.measures import row_count
from tillhouse.functions.money import TOTAL, coalesce_zero, total
from tillhouse.models.builds import ERASED
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sieve import build_bloom_filter, split_by_bloom_filter
from tillhouse.plans import upkeep
from tillhouse.plans.expiry import UnusedFolder, find_unused_folders
from tillhouse.plans.facts import LineChanges, Store
from tillhouse.plans.rebuild import REVENUE_COLUMNS
from tillhouse.scratch import scratch_tables
from tillhouse.sources.bronze import SALES_TABLE, Bronze
from tillhouse.sources.loads import LOAD, PART, AppendTable
from tillhouse.sources.orders import OrderIndex
from tillhouse.sources.records import extract_candidate_values
from tillhouse.sources.tables import EXPORT_MARK

PII_TABLES = ("raw_customers", "customer_feed", SALES_TABLE)

# Maps each table of unparseable records to its raw text column.
REJECTED_TEXT_COLUMNS = {"quarantine": "line_text", "dead_letters": "payload"}

_DELETED_BY = "_deleted_by"

_Rewrite = Callable[[DataFrame, DataFrame], DataFrame]


def deleted_customers(feed: DataFrame) -> DataFrame:
    """Return the customers whose latest change is a delete, with the ID of that change."""
    delete_id = F.max(when(col("change_type") == "delete", col("change_id")))
    latest_df = feed.groupBy("customer_id").agg(
        when(delete_id == F.max("change_id"), delete_id).alias(_DELETED_BY)
    )
    return latest_df.dropna()


def erased(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Remove the given customers' data from the rows of any table.

    Sales are anonymized. The delete event is kept without its row image so that older changes cannot
    reinsert the customer. All their other rows are dropped. Only candidate matches are shuffled.
    """
    if "customer_id" not in rows.columns:
        return rows
    candidates, unmatched_df = _split_candidates(rows, customers, "customer_id")
    joined_df = lookup_join(candidates, customers, ["customer_id"])
    is_retained = isnull(_DELETED_BY)
    if "transaction_id" in rows.columns:
        joined_df = joined_df.withColumn(
            "customer_id", when(is_retained, col("customer_id"))
        )
    elif "row_image" in rows.columns:
        joined_df = joined_df.filter(
            is_retained | (col("change_id") == col(_DELETED_BY))
        )
        joined_df = joined_df.withColumn(
            "row_image", when(is_retained, col("row_image"))
        )
    elif "is_deleted" in rows.columns:
        joined_df = joined_df.filter(is_retained | col("is_deleted"))
    else:
        joined_df = joined_df.filter(is_retained)
    return unmatched_df.unionByName(joined_df.drop(_DELETED_BY))


def traces(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the rows that ``erased`` would modify or drop."""
    candidates, _ = _split_candidates(rows, customers, "customer_id")
    matched_df = lookup_join(candidates, customers, ["customer_id"], "inner")
    if "row_image" in rows.columns:
        return matched_df.filter(
            (col("change_id") != col(_DELETED_BY)) | isnotnull("row_image")
        )
    return (
        matched_df.filter("is_deleted IS NOT TRUE")
        if "is_deleted" in rows.columns
        else matched_df
    )


def erase(bronze: Bronze, warehouse: Warehouse, run_ts: datetime) -> list[UnusedFolder]:
    """Erase the customers deleted in the CDC feed, and return the unused folders that still contain their data."""
    raw_tables = [bronze.table(name) for name in PII_TABLES]
    index = OrderIndex(bronze).table
    if any(table.location.is_file() for table in raw_tables):
        raise ValueError(
            f"{bronze.root} holds delivered files; load them into a bronze layer before erasing"
        )
    indexes = [index] if index.exists() else []
    logs = _change_logs(warehouse)

    with scratch_tables(bronze.spark) as materialize:
        customers = materialize(deleted_customers(bronze.scan("customer_feed")))
        needs_erasure = partial(_has_customer_data, customers)
        gold = warehouse.gold()
        if any(
            needs_erasure(table.read())
            for table in (*raw_tables, *map(gold.table, gold.versions))
        ):
            _erase_gold(bronze, warehouse, customers, run_ts, materialize)
        for table in (*warehouse.side_tables(), *indexes):
            if needs_erasure(table.read()):
                table.replace(
                    erased(table.read(), customers), table.position(), table.note()
                )
        for name in warehouse.location.names():
            if (warehouse.location / name / EXPORT_MARK).exists():
                if needs_erasure(
                    rows := bronze.spark.read.parquet(warehouse.path(name))
                ):
                    warehouse.export(name, erased(rows, customers))
        for table in (*logs, *raw_tables):
            _erase_loads(table, customers)

    builds = warehouse.builds
    builds.republish()
    if erasure_builds := [
        number for number in builds.retained() if builds.entry(number).outcome == ERASED
    ]:
        builds.keep_only(
            [number for number in builds.retained() if number >= erasure_builds[-1]]
        )
    superseded = [folder for table in (*logs, *raw_tables) for folder in table.unused()]
    superseded += [
        table.location / folder for table in indexes for folder in table.superseded()
    ]
    return [
        *(UnusedFolder(folder, "superseded") for folder in superseded),
        *find_unused_folders(warehouse, builds.retained(), None),
    ]


def mentions(rows: DataFrame, customers: DataFrame, column: str) -> DataFrame:
    """Return the rows whose raw text contains one of the customer IDs as a complete value in any field."""
    return (
        _with_customer_mention(rows, customers, column)
        .filter("_is_named")
        .drop("_is_named")
    )


def without_mentions(rows: DataFrame, customers: DataFrame, column: str) -> DataFrame:
    """Null out text that mentions one of the customers. It is fully redacted because it may contain other PII."""
    redacted_text = when(isnull("_is_named"), col(column))
    return (
        _with_customer_mention(rows, customers, column)
        .withColumn(column, redacted_text)
        .drop("_is_named")
    )


def erase_rejected(bronze: Bronze) -> list[UnusedFolder]:
    """Redact rejected lines and messages that mention a deleted customer, and return the superseded folders."""
    tables = {
        column: table
        for name, column in REJECTED_TEXT_COLUMNS.items()
        if (table := bronze.table(name)).location.exists()
    }
    with scratch_tables(bronze.spark) as materialize:
        customers = materialize(deleted_customers(bronze.scan("customer_feed")))
        for column, table in tables.items():
            _erase_loads(
                table,
                customers,
                partial(mentions, column=column),
                partial(without_mentions, column=column),
            )
    return [
        UnusedFolder(folder, "superseded")
        for table in tables.values()
        for folder in table.unused()
    ]


def audit_erasure(bronze: Bronze, warehouse: Warehouse) -> DataFrame:
    """Report each table's row count, ``matches`` against deleted customers, customer count and revenue."""
    deleted_df = deleted_customers(bronze.scan("customer_feed"))
    gold = warehouse.gold()
    tables = {name: bronze.scan(name) for name in PII_TABLES}
    tables |= {
        name: gold.read(name)
        for name in ("dim_customer", "fct_sales")
        if name in gold.versions
    }
    revenue_cols = REVENUE_COLUMNS | {SALES_TABLE: "total_amount"}

    def audit_table(name: str) -> DataFrame:
        amount = (
            total(revenue_cols[name]) if name in revenue_cols else lit(None).cast(TOTAL)
        )
        by_customer = (
            tables[name]
            .groupBy("customer_id")
            .agg(row_count().alias("rows"), amount.alias("amount"))
        )
        return by_customer.join(deleted_df, "customer_id", "left").agg(
            lit(name).alias("table_name"),
            zeroifnull(F.sum("rows")).alias("rows"),
            zeroifnull(F.sum(when(isnotnull(_DELETED_BY), col("rows")))).alias(
                "matches"
            ),
            count("customer_id").alias("customers"),
            when(lit(name in revenue_cols), coalesce_zero(total("amount"))).alias(
                "revenue"
            ),
        )

    return reduce(DataFrame.union, map(audit_table, tables))


def _with_customer_mention(
    rows: DataFrame, customers: DataFrame, column: str
) -> DataFrame:
    """Flag rows that mention a customer. Joining tokens to IDs avoids scanning each text once per customer."""
    hashed_df = rows.withColumn("_digest", unhex(sha2(column, 256)))
    tokens_df = hashed_df.select(
        "_digest", explode(extract_candidate_values(col(column))).alias("customer_id")
    )
    matched_df = lookup_join(tokens_df, customers, ["customer_id"], "semi").select(
        "_digest", lit(True).alias("_is_named")
    )
    return lookup_join(hashed_df, matched_df.distinct(), ["_digest"]).drop("_digest")


def _split_candidates(
    rows: DataFrame, lookup_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter."""
    return split_by_bloom_filter(
        rows,
        build_bloom_filter(lookup_keys.select(key)),
        [col(key).cast(lookup_keys.schema[key].dataType)],
    )


def _has_customer_data(customers: DataFrame, rows: DataFrame) -> bool:
    return "customer_id" in rows.columns and not traces(rows, customers).isEmpty()


def _erase_gold(
    bronze: Bronze,
    warehouse: Warehouse,
    customers: DataFrame,
    run_ts: datetime,
    materialize: Store,
) -> None:
    """Erase customers from gold, deduplicating their orders again because a null ID can change a version tie-break.

    If bronze was already erased for another warehouse, those orders cannot be identified and the tables are fully rebuilt.
    """
    with warehouse.builds.draft() as draft:
        basis = upkeep.standing_basis(bronze, draft)
        read_source = basis.snapshot.rows
        upkeep.IncrementalRefresher(draft, basis, run_ts, materialize).advance(
            draft.versions
        )
        order_ids = materialize(
            traces(read_source(SALES_TABLE), customers)
            .select("transaction_id")
            .distinct()
        )
        candidates, _ = _split_candidates(
            read_source(SALES_TABLE), order_ids, "transaction_id"
        )
        versions = materialize(
            lookup_join(candidates, order_ids, ["transaction_id"], "semi")
        )
        changes = LineChanges.between(
            versions, erased(versions, customers), basis.limits, materialize
        )
        refresher = upkeep.IncrementalRefresher(
            draft,
            basis,
            run_ts,
            materialize,
            lambda name: erased(read_source(name), customers),
        )
        refresher.apply(changes)
        table_names = list(draft.versions)
        if any(_has_customer_data(customers, draft.read(name)) for name in table_names):
            draft.versions.clear()
            refresher.advance(table_names)
        warehouse.builds.amend(draft, ERASED)


def _erase_loads(
    table: AppendTable,
    customers: DataFrame,
    find_fn: _Rewrite = traces,
    erase_fn: _Rewrite = erased,
) -> None:
    """Erase customers from an append table, rewriting only the loads that reference them."""
    contents = table.contents()
    parts = [
        part
        for (part,) in find_fn(table.read_parts(contents.parts), customers)
        .select(PART)
        .distinct()
        .collect()
    ]
    if parts:
        rows = erase_fn(table.read_parts(parts), customers)
        table.swap(contents, parts, table.stage_pack(rows), rows)
    table.republish()


def _change_logs(warehouse: Warehouse) -> list[AppendTable]:
    """Return the change logs that contain customer IDs. Each is stored next to its table of latest versions."""
    folders = (table.location.path for table in warehouse.side_tables())
    paths = [
        folder.removesuffix("_newest")
        for folder in folders
        if folder.endswith("_newest")
    ]
    reader = warehouse.spark.read.option("recursiveFileLookup", True)
    logs = (
        AppendTable(warehouse.spark, path, reader.parquet(path).drop(LOAD).schema)
        for path in paths
    )
    return [log for log in logs if "customer_id" in log.schema.names]
