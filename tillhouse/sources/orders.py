"""An index for looking up all versions of an order without a full table scan.

Bronze is stored in ingestion order, and a correction may arrive months after the original sale. The index
is a copy of the sales rows clustered by order, so versions are co-located and lookups skip most other data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.operators.joins import lookup_join
from tillhouse.sources import schemas
from tillhouse.sources.bronze import SALES_TABLE, Bronze
from tillhouse.sources.loads import TableManifest, build_load_filter
from tillhouse.sources.tables import TableLayout, Table

ORDER_INDEX = "sales_by_order"


class OrderIndex:
    """A sorted copy of bronze sales with each row's ``_load``, stored in bronze or in a separate folder."""

    def __init__(self, bronze: Bronze, folder: str | None = None):
        self._sales = bronze.table(SALES_TABLE)
        layout = TableLayout(cluster_by=schemas.LINE_KEY, keyed=True)
        self.table = Table(
            bronze.spark, f"{folder or bronze.root}/{ORDER_INDEX}", layout
        )

    def update(self, manifest: TableManifest | None = None) -> int:
        """Add unindexed loads to the index and return how many were added."""
        manifest = manifest or self._sales.contents()
        indexed_loads = self._indexed(manifest)
        metadata = {"of": self._sales.location.qualified(), "loads": manifest.loads}
        if unindexed_loads := manifest.loads.keys() - indexed_loads:
            unindexed_df = self._sales.read_loads(manifest, unindexed_loads)
            if indexed_loads:
                self.table.append(unindexed_df, note=metadata)
            else:
                partitioned_df = self.table.layout.deal(
                    unindexed_df, unindexed_df.select(*schemas.LINE_KEY)
                )
                self.table.for_dealt_rows().replace(partitioned_df, note=metadata)
        return len(unindexed_loads)

    def versions(
        self,
        orders_df: DataFrame,
        manifest: TableManifest | None = None,
        materialize_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return all bronze rows for the given ``transaction_id`` values. Unindexed loads are scanned directly.

        If provided, ``materialize_fn`` is used to materialize the rows found in the index.
        """
        manifest = manifest or self._sales.contents()
        keys_df = orders_df.select("transaction_id").dropna().distinct()
        indexed_loads = self._indexed(manifest)
        unindexed_df = self._sales.read_loads(
            manifest, manifest.loads.keys() - indexed_loads
        )
        recent_df = lookup_join(unindexed_df, keys_df, ["transaction_id"], "semi")
        if not indexed_loads:
            return recent_df
        indexed_df = self.table.read_keys(keys_df, materialize_fn).filter(
            build_load_filter(indexed_loads, self.table.note()["loads"])
        )
        return (
            indexed_df
            if len(indexed_loads) == len(manifest.loads)
            else indexed_df.unionByName(recent_df)
        )

    def _indexed(self, manifest: TableManifest) -> set[str]:
        """Return the indexed loads, or an empty set if the source table differs or a source file was overwritten."""
        metadata = self.table.note()
        is_same_table = metadata and metadata["of"] == self._sales.location.qualified()
        return (
            set(metadata["loads"])
            if is_same_table and metadata["loads"].items() <= manifest.loads.items()
            else set()
        )
