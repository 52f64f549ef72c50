"""Maintain customer tables from a change data capture (CDC) feed of inserts, updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tillhouse.models import history, silver
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.versions import latest_per_key
from tillhouse.plans.changes import ChangeLog, added
from tillhouse.session import cached
from tillhouse.sources import schemas
from tillhouse.sources.schemas import COUNT, FLAG, INSTANT, TEXT
from tillhouse.sources.tables import TableLayout

CUSTOMER_LAYOUT = TableLayout(cluster_by=("customer_id",), keyed=True)

_EVENT_SCHEMA = schemas.record(
    customer_id=TEXT,
    event_time=INSTANT,
    last_change_id=COUNT,
    is_deleted=FLAG,
    loyalty_tier=TEXT,
    city=TEXT,
    country_code=TEXT,
    is_active=FLAG,
)


def feed_to_records(feed: DataFrame) -> DataFrame:
    """Convert CDC events to customer records. Deletes become tombstones with null attributes."""
    is_deleted = col("change_type") == "delete"
    return feed.withColumn("row_image", when(~is_deleted, col("row_image"))).select(
        "customer_id",
        "row_image.*",
        col("change_id").alias("last_change_id"),
        "committed_at",
        is_deleted.alias("is_deleted"),
    )


def apply_change_feed(raw_customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply each customer's latest CDC event to the bronze rows as an upsert or delete."""
    latest_df = latest_per_key(feed_to_records(feed), ["customer_id"], "last_change_id")
    upserts = latest_df.filter(~col("is_deleted")).select(*schemas.CUSTOMER.names)
    return raw_customers.join(latest_df, "customer_id", "anti").unionByName(
        upserts, allowMissingColumns=True
    )


class CustomerReplica:
    """A replica of the customer table as of each customer's highest change ID.

    Deleted customers are kept as tombstones so that late-arriving older changes cannot reinsert them.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("customer_replica", CUSTOMER_LAYOUT)

    def start(self, raw_customers: DataFrame) -> None:
        """Initialize the table, if missing, from the latest bronze records. Any CDC event supersedes these."""
        if not self.table.exists():
            cdc_defaults = {
                "last_change_id": lit(None).cast(COUNT),
                "committed_at": lit(None).cast(INSTANT),
                "is_deleted": lit(False),
            }
            latest_df = silver.get_latest_records(raw_customers, "customer_id")
            self.table.replace(
                latest_df.select(*schemas.CUSTOMER.names).withColumns(cdc_defaults)
            )

    def merge(self, feed: DataFrame) -> None:
        """Upsert each customer's latest change if it is newer than the stored record."""
        latest_df = latest_per_key(
            feed_to_records(feed), ["customer_id"], "last_change_id"
        )
        if not self.table.exists():
            self.table.replace(latest_df)
            return
        existing_df = self.table.read_keys(feed.select("customer_id"))
        applied_ids = existing_df.select(
            "customer_id", col("last_change_id").alias("applied")
        )
        is_newer = isnull("applied") | (col("last_change_id") > col("applied"))
        with cached(
            latest_df.join(applied_ids, "customer_id", "left")
            .filter(is_newer)
            .drop("applied")
        ) as upserts:
            if not upserts.isEmpty():
                self.table.merge(upserts, ["customer_id"], upserts)

    def customers(self) -> DataFrame:
        """Return non-deleted customers with their last change ID."""
        return (
            self.table.read()
            .filter(~col("is_deleted"))
            .drop("committed_at", "is_deleted")
        )


class CustomerHistory:
    """SCD Type 2 customer history. A late change can split an existing row, so changed customers are fully replayed."""

    def __init__(self, warehouse: Warehouse):
        keys = ["customer_id", "event_time"]
        self.log = ChangeLog(
            warehouse.spark,
            warehouse.path("customer_events"),
            _EVENT_SCHEMA,
            keys,
            "last_change_id",
        )
        self.table = warehouse.table("tracked_customer_history", CUSTOMER_LAYOUT)

    def start(self, raw_customers: DataFrame) -> None:
        """Initialize the table, if missing, from the bronze versions. CDC events take precedence on timestamp ties."""
        if not self.table.exists():
            self._apply(
                history.bronze_events(raw_customers).withColumn(
                    "last_change_id", lit(None).cast(COUNT)
                )
            )

    def merge(self, feed: DataFrame) -> None:
        """Apply a batch of CDC events, closing and opening validity intervals."""
        self._apply(
            silver.clean_customers(feed_to_records(feed)).withColumnRenamed(
                "committed_at", "event_time"
            )
        )

    def _apply(self, events: DataFrame) -> None:
        self.log.record(events)
        for change_set_id, changes in self.log.pending(self.table):
            affected_keys = changes.select("customer_id").distinct()
            customer_events = (
                added(changes) if change_set_id == 1 else self.log.newest(affected_keys)
            )
            self.table.merge(
                affected_keys,
                ["customer_id"],
                history.customer_history(customer_events),
                change_set_id,
            )
