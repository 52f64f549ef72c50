"""Spark SQL definitions of the silver models, since a catalog can only store views as SQL.

They return the same columns and rows as the DataFrame models in ``silver`` and run without this library.
"""

from collections.abc import Callable, Mapping
from datetime import date

from tillhouse.functions.text import WHITE_SPACE, WORD_START
from tillhouse.operators.versions import version_order
from tillhouse.settings import Thresholds
from tillhouse.sources import schemas
from tillhouse.sources.catalog import quote_sql_literal

_WHITE_SPACE = (
    "'" + "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE) + "'"
)


def silver_statements(
    namespace: str,
    as_of: date | None,
    thresholds: Thresholds,
    withdrawn_predicate: str = "false",
) -> dict[str, str]:
    """Build each view's query over the raw tables in a namespace. Without ``as_of``, ages use the UTC date at query time."""
    as_of_sql = (
        f"DATE '{as_of}'"
        if as_of
        else "date_from_unix_date(int(unix_seconds(now()) DIV 86400))"
    )
    return {
        "stg_transactions": _transactions_sql(
            namespace, thresholds, withdrawn_predicate
        ),
        "stg_customers": _customers(namespace, as_of_sql, thresholds),
        "stg_products": _products_sql(namespace, thresholds),
        "stg_stores": _stores_sql(namespace, as_of_sql),
        "stg_inventory": _inventory(namespace),
    }


def _transactions_sql(
    namespace: str, thresholds: Thresholds, withdrawn_predicate: str
) -> str:
    tiers = {
        "high": f"total_amount > {thresholds.high_line_total}",
        "medium": f"total_amount > {thresholds.medium_line_total}",
    }
    columns = {
        **_map_columns(_coalesce_zero, "discount_amount", "tax_amount"),
        "payment_method": _normalize_label("coalesce(payment_method, 'unknown')"),
        "channel": _normalize_label("channel"),
        "currency_code": _normalize_code("currency_code"),
        "transaction_tier": _case_when(tiers, "low"),
    }
    latest_sql = _newest(
        namespace,
        "raw_transactions",
        f"transaction_id IS NOT NULL AND NOT {withdrawn_predicate}",
    )
    return _select_sql(
        "raw_transactions",
        columns,
        f"{latest_sql} AND quantity > 0 AND total_amount >= 0",
    )


def _customers(namespace: str, as_of_sql: str, thresholds: Thresholds) -> str:
    days_inactive = _days_between("last_activity_date", as_of_sql)
    max_days_by_status = {
        "active": thresholds.active_days,
        "at_risk": thresholds.at_risk_days,
        "lapsed": thresholds.lapsed_days,
    }
    columns = {
        **_map_columns(_title_case, "first_name", "last_name", "city"),
        **_map_columns(_normalize_label, "email", "gender"),
        **_map_columns(
            _normalize_code, "state_province", "postal_code", "country_code"
        ),
        "address_line1": _trim("address_line1"),
        "loyalty_tier": _normalize_label_or_default("loyalty_tier", "none"),
        "days_since_signup": _days_between("signup_date", as_of_sql),
        "days_since_last_activity": days_inactive,
        "activity_status": _case_when(
            {
                status: f"{days_inactive} <= {days}"
                for status, days in max_days_by_status.items()
            },
            "dormant",
        ),
    }
    return _select_sql(
        "raw_customers",
        columns,
        _latest_by_aggregation(namespace, "raw_customers", "customer_id IS NOT NULL"),
    )


def _products_sql(namespace: str, thresholds: Thresholds) -> str:
    margin = "try_divide(CAST(list_price - unit_cost AS DECIMAL(29, 4)), CAST(list_price AS DECIMAL(38, 4)))"
    tiers = {
        "premium": f"list_price >= {thresholds.premium_price}",
        "mid_range": f"list_price >= {thresholds.mid_range_price}",
    }
    columns = {
        "product_name": _trim("product_name"),
        "category_l1": _normalize_label("category_l1"),
        "category_l2": _normalize_label_or_default("category_l2", "uncategorized"),
        "category_l3": _normalize_label_or_default("category_l3", "uncategorized"),
        "brand": _normalize_label_or_default("brand", "unbranded"),
        "margin_pct": f"CAST(round({margin}, 4) * 100 AS DECIMAL(38, 2))",
        "price_tier": _case_when(tiers, "value"),
    }
    return _select_sql(
        "raw_products",
        columns,
        _latest_by_aggregation(namespace, "raw_products", "product_id IS NOT NULL"),
    )


def _stores_sql(namespace: str, as_of_sql: str) -> str:
    columns = {
        **_map_columns(_trim, "store_name", "address", "manager_name"),
        **_map_columns(_normalize_code, "state_province", "country_code", "region"),
        "store_type": _normalize_label("store_type"),
        "city": _title_case("city"),
        "years_open": f"bigint(year({as_of_sql}) - year(open_date))",
    }
    return _select_sql(
        "raw_stores", columns, f"{namespace}.raw_stores WHERE store_id IS NOT NULL"
    )


def _inventory(namespace: str) -> str:
    columns = {
        **_map_columns(_coalesce_zero, "stock_on_order", "reorder_point"),
        "is_below_reorder_point": f"stock_on_hand <= {_coalesce_zero('reorder_point')}",
        "is_stockout": "stock_on_hand = 0",
        "days_since_last_sale": _days_between("last_sold_date", "snapshot_date"),
    }
    keys_not_null = "store_id IS NOT NULL AND product_id IS NOT NULL"
    return _select_sql(
        "raw_inventory",
        columns,
        _latest_by_aggregation(namespace, "raw_inventory", keys_not_null),
    )


def _select_sql(table: str, expressions: Mapping[str, str], source: str) -> str:
    """Build a SELECT of a raw table's columns. ``expressions`` override columns or add new ones before the audit columns."""
    data_columns = [
        name for name in schemas.BRONZE[table].names if name not in schemas.AUDIT.names
    ]
    output_columns = dict.fromkeys([*data_columns, *expressions, *schemas.AUDIT.names])
    select_list = ",\n  ".join(
        f"{expressions[name]} AS {name}" if name in expressions else name
        for name in output_columns
    )
    return f"SELECT\n  {select_list}\nFROM {source}"


def _newest(namespace: str, table: str, condition: str) -> str:
    keys = schemas.BUSINESS_KEYS[table]
    order_by = ", ".join(
        f"{name} DESC" for name in version_order(schemas.BRONZE[table].names, keys)
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return f"(SELECT *, {rank} AS version_rank FROM {namespace}.{table} WHERE {condition})\nWHERE version_rank = 1"


def _latest_by_aggregation(namespace: str, table: str, condition: str) -> str:
    """Deduplicate like ``_newest``, using an aggregate that Spark prunes when a query selects only the keys."""
    keys = schemas.BUSINESS_KEYS[table]
    keys_sql = ", ".join(keys)
    version_sql = ", ".join(version_order(schemas.BRONZE[table].names, keys))
    aggregate_sql = f"SELECT {keys_sql}, max(struct({version_sql})) AS newest FROM {namespace}.{table} WHERE {condition}"
    return f"(SELECT {keys_sql}, newest.* FROM ({aggregate_sql} GROUP BY {keys_sql}))"


def _map_columns(transform: Callable[[str], str], *names: str) -> dict[str, str]:
    return {name: transform(name) for name in names}


def _case_when(conditions: Mapping[str, str], otherwise: str) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE '{otherwise}' END"


def _days_between(start: str, end: str) -> str:
    return f"bigint(datediff({end}, {start}))"


def _coalesce_zero(number: str) -> str:
    return f"coalesce({number}, 0)"


def _trim(text: str) -> str:
    return f"btrim({text}, {_WHITE_SPACE})"


def _normalize_label(text: str) -> str:
    return f"lower({_trim(text)})"


def _normalize_label_or_default(text: str, default: str) -> str:
    return _normalize_label(f"coalesce(nullif({text}, ''), '{default}')")


def _normalize_code(text: str) -> str:
    return f"upper({_trim(text)})"


def _title_case(text: str) -> str:
    words = f"split({_normalize_label(text)}, {quote_sql_literal(WORD_START)})"
    return f"array_join(transform({words}, word -> upper(left(word, 1)) || substr(word, 2)), '')"
