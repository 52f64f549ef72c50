"""Business thresholds, accepted values and default run dates.

Models never read the system clock. Jobs take dates as parameters, so every run is reproducible.
"""

from dataclasses import dataclass
from datetime import date, datetime, timezone

ACCEPTED_REGIONS = ("AMERICAS", "EMEA", "APAC")
ACCEPTED_CHANNELS = ("online", "in_store", "mobile_app")
ACCEPTED_STORE_TYPES = ("flagship", "standard", "outlet", "warehouse")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for tiers, statuses and segments. Amounts are in currency units and durations in days."""

    high_line_total: int = 500
    medium_line_total: int = 100

    premium_price: int = 500
    mid_range_price: int = 100

    active_days: int = 30
    at_risk_days: int = 90
    lapsed_days: int = 365

    overstock_factor: int = 5

    vip_revenue: int = 5000
    vip_days: int = 30
    loyal_revenue: int = 1000
    loyal_days: int = 60
    regular_orders: int = 3
    regular_days: int = 90


THRESHOLDS = Thresholds()
REVISED_THRESHOLDS = Thresholds(
    vip_revenue=8000, vip_days=45, loyal_revenue=1500, regular_days=120
)


def midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2027, 12, 31)

# Default reporting date and run timestamp.
AS_OF = date(2026, 1, 1)
RUN_TS = midnight(AS_OF)

# Reporting date and run timestamp for the following month's load.
LOAD_AS_OF = date(2026, 2, 1)
LOAD_TS = midnight(LOAD_AS_OF)

# The latest accounting close, and the load time boundaries of the incremental batches after it.
CLOSE_DATE = date(2025, 12, 1)
LOAD_CUTOFFS = (
    midnight(CLOSE_DATE),
    midnight(date(2025, 12, 15)),
    midnight(date(2025, 12, 29)),
)

# Commit time boundaries between batches of the customer change feed.
FEED_CUTOFFS = (midnight(date(2026, 1, 11)), midnight(date(2026, 1, 21)))

# Training cutoffs that hold out exactly one prediction horizon before the reporting date to evaluate each ML model.
CUSTOMER_CUTOFF = date(2025, 10, 3)
DEMAND_CUTOFF = date(2025, 12, 4)
STOCK_CUTOFF = date(2025, 12, 24)
