"""Register the three layers in the catalog, so other sessions and tools can query them without paths or this library.

Entries are stored in the session's catalog and persist as long as it does. Every later load, compaction,
withdrawal, build and rollback that uses the same catalog keeps them up to date.
"""

from dataclasses import asdict, dataclass
from datetime import date

from tillhouse.models.gold import GOLD_TABLES
from tillhouse.models.layers import SILVER_VIEWS
from tillhouse.models.views import silver_statements
from tillhouse.models.warehouse import Warehouse
from tillhouse.quality.checks import QualityLog
from tillhouse.settings import THRESHOLDS, Thresholds
from tillhouse.sources import catalog, schemas
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.withdrawals import is_withdrawn

LAYERS = {"bronze": tuple(schemas.BRONZE), "silver": SILVER_VIEWS, "gold": GOLD_TABLES}


@dataclass(frozen=True)
class Namespaces:
    """Catalog namespaces for each layer and the test history."""

    bronze: str = "retail_bronze"
    silver: str = "retail_silver"
    gold: str = "retail_gold"
    quality: str = "retail_data_quality"


def publish(
    bronze: Bronze,
    warehouse: Warehouse,
    namespaces: Namespaces = Namespaces(),
    as_of: date | None = None,
    thresholds: Thresholds = THRESHOLDS,
    take_over: bool = False,
) -> None:
    """Publish bronze and gold as external tables and silver as views. Writes no rows, so it is safe to rerun.

    A namespace already bound to another location is rejected unless ``take_over`` is set.
    """
    owners = {
        "bronze": bronze,
        "silver": bronze,
        "gold": warehouse,
        "quality": warehouse,
    }
    if {namespaces.bronze, namespaces.silver} & {namespaces.gold, namespaces.quality}:
        raise ValueError("gold cannot share a namespace with bronze or silver")
    for layer, owner in owners.items():
        catalog.claim_namespace(owner.location, getattr(namespaces, layer), take_over)

    for name in schemas.BRONZE:
        bronze.table(name).publish(f"{namespaces.bronze}.{name}")
    for view, query in silver_statements(
        namespaces.bronze, as_of, thresholds, is_withdrawn(bronze.withdrawn())
    ).items():
        bronze.spark.sql(
            f"CREATE OR REPLACE VIEW {namespaces.silver}.{view} AS {query}"
        )
    catalog.bind_location(
        bronze.withdrawal_log.location,
        namespaces.silver,
        bronze=namespaces.bronze,
        limits=asdict(thresholds),
    )

    catalog.bind_location(warehouse.location, namespaces.gold)
    warehouse.builds.republish()
    QualityLog(warehouse).table.publish(f"{namespaces.quality}.test_results")


def republish_sales(bronze: Bronze) -> None:
    """Update the catalog's ``stg_transactions`` view, if published, to reflect the current withdrawals."""
    if binding := catalog.get_binding(bronze.withdrawal_log.location):
        thresholds = Thresholds(**binding["limits"])
        withdrawn_predicate = is_withdrawn(bronze.withdrawn())
        query = silver_statements(
            binding["bronze"], None, thresholds, withdrawn_predicate
        )["stg_transactions"]
        bronze.spark.sql(f"ALTER VIEW {binding['name']}.stg_transactions AS {query}")
