"""Customer lifetime metrics and segments, updated incrementally from sale lines and their corrections."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions import rules
from tillhouse.functions.dates import elapsed_days
from tillhouse.functions.money import total
from tillhouse.models.silver import drop_anonymous_sales
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.cleansing import drop_null_keys
from tillhouse.operators.differences import WEIGHT
from tillhouse.plans.changes import ChangeLog
from tillhouse.plans.customers import CUSTOMER_LAYOUT
from tillhouse.scratch import materialize
from tillhouse.session import cached
from tillhouse.settings import THRESHOLDS, Thresholds
from tillhouse.sources.bronze import SALES_TABLE, Bronze
from tillhouse.sources.files import Journal
from tillhouse.sources.schemas import BRONZE, LINE_KEY
from tillhouse.sources.tables import TableLayout
from tillhouse.sources.withdrawals import Withdrawal, is_withdrawn

_ORDER_KEY = ["customer_id", "transaction_id"]
_VISIT_KEY = ("customer_id", "transaction_date")


class CustomerSegments:
    """Maintains each customer's order count, revenue, last purchase date and segment.

    Batches update the stored metrics incrementally, so a hot customer with a third of all lines costs only its
    new lines. Line counts per customer and date are also kept, in case the latest purchase is retracted.
    """

    def __init__(
        self,
        bronze: Bronze,
        warehouse: Warehouse,
        as_of: date,
        limits: Thresholds = THRESHOLDS,
    ):
        self.log = ChangeLog(
            warehouse.spark,
            warehouse.path("buyer_changes"),
            BRONZE["raw_transactions"],
            LINE_KEY,
        )
        self.table = warehouse.table("customer_segments", CUSTOMER_LAYOUT)
        self._visits = warehouse.table(
            "buyer_days", TableLayout(cluster_by=_VISIT_KEY, keyed=True)
        )
        self._withdrawals = Journal(self.table.location / "_withdrawals")
        self._bronze = bronze
        self._as_of = as_of
        self._limits = limits

    def merge(self, raw_df: DataFrame) -> None:
        """Apply a batch of bronze sale rows, excluding withdrawn rows."""
        not_withdrawn = f"NOT {is_withdrawn(self.follow_withdrawals())}"
        self.log.record(drop_null_keys(raw_df.filter(not_withdrawn), "transaction_id"))
        self._follow_log()

    def follow_withdrawals(self) -> list[Withdrawal]:
        """Restate lines that had a version withdrawn or restored, and return the current withdrawals.

        The affected ranges are journaled until this completes, in case they are reverted after an interruption.
        """
        # Change sets are compared with the latest versions, so first apply any left pending by an interrupted run.
        self._follow_log()
        withdrawals = self._bronze.withdrawn()
        last_entry = self._withdrawals.last() or {}
        recorded, pending = (
            {Withdrawal(*values) for values in last_entry.get(key, ())}
            for key in ("withdrawn", "unsettled")
        )
        if affected_ranges := sorted(pending | (recorded ^ set(withdrawals))):
            self._withdrawals.add(
                {"withdrawn": withdrawals, "unsettled": affected_ranges}
            )
            sales_df = drop_null_keys(self._bronze.scan(SALES_TABLE), "transaction_id")
            self.log.restate(
                sales_df.filter(is_withdrawn(affected_ranges)),
                sales_df.filter(f"NOT {is_withdrawn(withdrawals)}"),
            )
            self._follow_log()
            self._withdrawals.add({"withdrawn": withdrawals})
        return withdrawals

    def _follow_log(self) -> None:
        for position, changes_df in self.log.pending(self._visits):
            line_counts_df = _filter_customer_purchases(changes_df).select(
                *_VISIT_KEY, col(WEIGHT).cast("long").alias("lines")
            )
            if position > 1:
                line_counts_df = line_counts_df.unionByName(
                    self._visits.read_keys(line_counts_df.select(*_VISIT_KEY))
                )
            with cached(
                line_counts_df.groupBy(*_VISIT_KEY).agg(F.sum("lines").alias("lines"))
            ) as visits_df:
                self._visits.merge(
                    visits_df, _VISIT_KEY, visits_df.filter(col("lines") > 0), position
                )

        for position, changes_df in self.log.pending(self.table):
            customers_df = materialize(
                self._adjusted(_filter_customer_purchases(changes_df))
            )
            upserts_df = self._with_last_purchase(
                customers_df.filter(col("lifetime_orders") > 0)
            )
            recency_days = elapsed_days("last_purchase_date", self._as_of)
            orders = col("lifetime_orders")
            revenue = col("lifetime_revenue")
            segment = rules.customer_segment(
                recency_days, orders, revenue, self._limits
            )
            self.table.merge(
                customers_df,
                ["customer_id"],
                upserts_df.withColumn("customer_segment", segment),
                position,
            )

    def _adjusted(self, changes_df: DataFrame) -> DataFrame:
        """Return the updated metrics and latest retracted purchase date for each customer in a change set."""
        weight = col(WEIGHT)
        transaction_date = col("transaction_date")
        order_deltas_df = changes_df.groupBy(*_ORDER_KEY).agg(
            F.sum(weight).alias("lines_added"),
            total(weight * col("total_amount")).alias("lifetime_revenue"),
            F.max(when(weight > 0, transaction_date)).alias("last_purchase_date"),
            F.max(when(weight < 0, transaction_date)).alias("last_withdrawn"),
        )
        line_count = col("lines_added")
        if self.table.exists():
            current_lines_df = _filter_customer_purchases(
                self.log.newest(changes_df.select("transaction_id"))
            )
            order_deltas_df = order_deltas_df.join(
                current_lines_df.groupBy(*_ORDER_KEY).count(), _ORDER_KEY, "left"
            )
            line_count = coalesce("count", lit(0))
        order_count_delta = (line_count > 0).cast("long") - (
            line_count > col("lines_added")
        ).cast("long")
        metrics_df = order_deltas_df.withColumn("lifetime_orders", order_count_delta)
        if self.table.exists():
            metrics_df = metrics_df.unionByName(
                self.table.read_keys(changes_df.select("customer_id")),
                allowMissingColumns=True,
            )
        return metrics_df.groupBy("customer_id").agg(
            F.sum("lifetime_orders").alias("lifetime_orders"),
            total("lifetime_revenue").alias("lifetime_revenue"),
            F.max("last_purchase_date").alias("last_purchase_date"),
            F.max("last_withdrawn").alias("last_withdrawn"),
        )

    def _with_last_purchase(self, customers_df: DataFrame) -> DataFrame:
        """Recompute the last purchase date for customers whose latest purchase may have been retracted."""
        needs_recompute = coalesce(
            col("last_withdrawn") >= col("last_purchase_date"), lit(False)
        )
        affected_df = customers_df.filter(needs_recompute).select("customer_id")
        if affected_df.isEmpty():
            return customers_df.drop("last_withdrawn")
        latest_visits_df = (
            self._visits.read_keys(affected_df)
            .groupBy("customer_id")
            .agg(F.max("transaction_date").alias("found"))
        )
        last_purchase_date = when(needs_recompute, col("found")).otherwise(
            col("last_purchase_date")
        )
        corrected_df = customers_df.join(
            latest_visits_df, "customer_id", "left"
        ).withColumn("last_purchase_date", last_purchase_date)
        return corrected_df.drop("last_withdrawn", "found")


def _filter_customer_purchases(changes_df: DataFrame) -> DataFrame:
    return drop_anonymous_sales(changes_df.filter(rules.is_valid_sale()))
