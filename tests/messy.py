"""A small synthetic bronze dataset, far dirtier than real data. All names and contact details are fictional.

Values have low cardinality, so duplicates, ties, nulls and corrections occur in every combination.
"""

import random
from datetime import date, timedelta

from tests.support import at
from tillhouse.sources import schemas

DAYS = [date(2025, 12, day) for day in (1, 2, 29, 30, 31)] + [
    date(2025, 11, 30),
    date(2024, 12, 31),
    date(2000, 1, 1),
]
LOAD_TIMESTAMPS = [
    at(text)
    for text in (
        "2025-10-05",
        "2025-11-30 23:59:59.5",
        "2025-12-01",
        "2025-12-20",
        "2025-12-31 08:00",
    )
]
STORES = [f"S{number}" for number in range(6)]
PRODUCTS = [f"P{number}" for number in range(8)]
CUSTOMERS = [f"C{number:02d}" for number in range(30)]
AMOUNTS = ["0", "0.005", "19.99", "100", "100.01", "500", "500.0001", "2750.5"]


class _RandomDataGenerator(random.Random):
    def pick(self, *choices):
        """Return a random choice, or None with a 6% probability."""
        return None if self.random() < 0.06 else self.choice(choices)

    def audit(self):
        return {
            "_ingested_at": self.pick(*LOAD_TIMESTAMPS),
            "_source_system": self.pick("pos", "web", ""),
        }

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for the raw tables, the customer change feed and the column tags."""
    rng = _RandomDataGenerator(seed)
    return {
        "raw_transactions": rng.with_repeats([_generate_sale(rng) for _ in range(900)]),
        "raw_customers": rng.with_repeats(
            [
                {
                    "customer_id": rng.pick(*CUSTOMERS[2:]),
                    **_generate_account(rng),
                    **rng.audit(),
                }
                for _ in range(120)
            ]
        ),
        "raw_products": rng.with_repeats([_generate_product(rng) for _ in range(30)]),
        "raw_stores": rng.with_repeats(
            [
                _store(rng, store_id)
                for store_id in [*STORES[1:], *STORES[4:], None, "S9", "S5"]
            ]
        ),
        "raw_inventory": rng.with_repeats(
            [_generate_inventory_snapshot(rng) for _ in range(500)]
        ),
        "customer_feed": rng.with_repeats(
            [_generate_change_event(rng, change_id) for change_id in range(80)]
        ),
        "column_tags": rng.with_repeats([_generate_column_tag(rng) for _ in range(24)]),
    }


def _generate_sale(rng):
    order_number = rng.randrange(160)
    day = DAYS[order_number % len(DAYS)] if rng.random() < 0.8 else rng.pick(*DAYS)
    timestamp = rng.pick(
        *LOAD_TIMESTAMPS, at("2025-03-30 01:30"), at("2025-11-02 06:30")
    )
    return {
        "transaction_id": rng.pick(f"T{order_number:03d}"),
        "transaction_date": day,
        "transaction_timestamp": timestamp
        and timestamp + timedelta(minutes=rng.choice([0, 0, 7, -1500])),
        "store_id": (
            STORES[order_number % len(STORES)]
            if rng.random() < 0.8
            else rng.pick(*STORES, "s1")
        ),
        "customer_id": (
            CUSTOMERS[order_number % 25]
            if rng.random() < 0.6
            else rng.pick("", "C03", "C03", " C04")
        ),
        "product_id": rng.pick(*PRODUCTS),
        "quantity": rng.pick(1, 1, 2, 3, 7, 0, -1),
        "unit_price": rng.pick(*AMOUNTS),
        "discount_amount": rng.pick("0", "0", "1.005", "19.99"),
        "tax_amount": rng.pick("0", "3.3"),
        "total_amount": rng.pick(*AMOUNTS, "-0.01"),
        "payment_method": rng.pick("card", " Card\t", "", "CASH"),
        "channel": rng.pick(
            "online", " ONLINE　", "in_store", "mobile_app", "phone", " "
        ),
        "currency_code": rng.pick("usd", "\xa0EUR"),
        **rng.audit(),
    }


def _generate_account(rng):
    return {
        "first_name": rng.pick(
            "mary-jane", "MARY-JANE ", "marie-jane", "zoë", "Zoe", " ", ""
        ),
        "last_name": rng.pick("o'NEIL", "oneil", "van der berg\n", "st.clair"),
        "email": rng.pick(
            *(f" User{number}@Example.test" for number in range(20)), "none", ""
        ),
        "phone": rng.pick(
            *(f"(555) 010-{number:04d}" for number in range(20)), "555.010.0001", "12"
        ),
        "date_of_birth": rng.pick(date(1980, 2, 29), date(1975, 7, 1)),
        "gender": rng.pick("F", " m"),
        "address_line1": rng.pick(
            " 12 Made Up Street",
            "4 elm st\n",
            "write to a@b.example",
            "7 Stone Strasse",
        ),
        "city": rng.pick("san josé", "SAN JOSÉ", "aix-en-provence"),
        "state_province": rng.pick("ca", ""),
        "postal_code": rng.pick("ab1 2cd ", "90001"),
        "country_code": rng.pick("us", " US", "fr", ""),
        "loyalty_tier": rng.pick("Gold", " gold", "silver", "", "  "),
        "signup_date": rng.pick(date(2020, 5, 5), date(2026, 3, 1)),
        "last_activity_date": rng.pick(
            *(
                date(2026, 1, 1) - timedelta(days)
                for days in (-1, 30, 31, 90, 91, 365, 366)
            )
        ),
        "is_active": rng.pick(True, True, False),
        "marketing_opt_in": rng.pick(True, True, False),
    }


def _generate_product(rng):
    return {
        "product_id": rng.pick(*PRODUCTS[1:]),
        "product_name": rng.pick(" Blue Kettle ", "LAMP", ""),
        "category_l1": rng.pick("Home", " home", "Toys", ""),
        "category_l2": rng.pick("Kitchen", "", " "),
        "category_l3": rng.pick("small", "Large\t", ""),
        "brand": rng.pick(" ACME ", "", "  "),
        "supplier_id": rng.pick("V1", "V2", "v1"),
        "unit_cost": rng.pick("0", "3.3333", "40", "600"),
        "list_price": rng.pick(*AMOUNTS),
        "weight_kg": rng.pick(0.5, 12.0),
        "is_active": rng.pick(True, False),
        "launch_date": rng.pick(date(2024, 1, 1)),
        **rng.audit(),
    }


def _store(rng, store_id):
    return {
        "store_id": store_id,
        "store_name": rng.pick(" High Street", "Mall"),
        "store_type": rng.pick("Outlet", "flagship ", "kiosk"),
        "address": rng.pick(" 1 Made Up Road "),
        "city": rng.pick("new york", "SÃO PAULO"),
        "state_province": rng.pick("ny"),
        "country_code": rng.pick("us", "br"),
        "region": rng.pick("americas", " AMERICAS", "Americas\n", "emea", "latam"),
        "timezone": rng.pick(
            "America/Chicago",
            "Europe/London",
            "Asia/Kolkata",
            "europe/paris",
            "EST",
            "+02:00",
        ),
        "square_footage": rng.pick(0, 900),
        "open_date": rng.pick(date(2025, 12, 31), date(2010, 6, 1)),
        "close_date": rng.pick(None, date(2025, 1, 1)),
        "is_active": rng.pick(True, False),
        "manager_name": rng.pick(" A. Made-Up "),
        **rng.audit(),
    }


def _generate_inventory_snapshot(rng):
    return {
        "snapshot_date": rng.pick(*DAYS[:6], date(2025, 12, 28), date(2025, 12, 31)),
        "store_id": rng.pick(*STORES),
        "product_id": rng.pick(*PRODUCTS),
        "stock_on_hand": rng.pick(0, 0, 0, -2, 3, 10, 11, 50, 51, 64),
        "stock_on_order": rng.pick(0, 20),
        "reorder_point": rng.pick(10, 10, 3, -1),
        "last_received_date": rng.pick(*DAYS),
        "last_sold_date": rng.pick(*DAYS, date(2025, 10, 2), date(2025, 10, 1)),
        **rng.audit(),
    }


def _generate_change_event(rng, change_id):
    change_type = rng.choice(["insert", "update", "update", "delete", "DELETE"])
    return {
        "change_id": change_id,
        "change_type": change_type,
        "committed_at": rng.choice(
            [
                LOAD_TIMESTAMPS[-1],
                *(at(f"2026-01-{day:02d}") for day in (2, 11, 12, 25, 26)),
            ]
        ),
        "customer_id": rng.choice(CUSTOMERS[:20]),
        "row_image": rng.pick(_generate_account(rng)),
    }


def _generate_column_tag(rng):
    return {
        "table_name": rng.choice(["raw_customers", "raw_customers", "raw_stores"]),
        "column_name": rng.choice(
            [*schemas.CUSTOMER.names[3:8], "signup_date", "is_active", "fax", "EMAIL"]
        ),
        "data_class": "personal",
        "masking_rule": rng.pick(
            "hash", "hash", "year_only", "year_only", "nullify", "none", "Hash"
        ),
    }
