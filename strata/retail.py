"""The retail data model: entities, their landed columns and the default rules.

Four entities land as CSV files (orders, order items, products, customers).
Every landed column is text.  The silver rules and the mart status filter
below are the standard configuration of the retail jobs.
"""

from __future__ import annotations

from typing import Any

ENTITIES = ("orders", "order_items", "products", "customers")

# Landed data columns of each entity, in landing order.
ENTITY_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
}

# Order statuses that silver accepts (exact, case-sensitive text).
ALLOWED_STATUSES = ("delivered", "shipped", "invoiced")
# Order statuses that the marts leave out.
EXCLUDED_STATUSES = ("canceled", "unavailable")

# Silver quality rules per entity, in the order they apply.
SILVER_RULES: dict[str, dict[str, str]] = {
    "orders": {
        "order_id": "is_not_null",
        "customer_id": "is_not_null",
        "order_purchase_timestamp": "is_not_null",
        "order_status": "order_status IN ('delivered', 'shipped', 'invoiced')",
    },
    "order_items": {
        "order_item_id": "is_not_null",
        "product_id": "is_not_null",
        "price": "price >= 0",
    },
    "products": {
        "product_id": "is_not_null",
    },
    "customers": {
        "customer_id": "is_not_null",
        "customer_unique_id": "is_not_null",
    },
}

# Cleaning applied before the rules.
SILVER_CLEANING: dict[str, dict[str, str]] = {
    "customers": {"customer_unique_id": "trim"},
}

INGEST_TS = "_bronze_ingest_ts"


def bronze_table(entity: str) -> str:
    return f"bronze_{entity}"


def silver_table(entity: str) -> str:
    return f"silver_{entity}"


def default_layer_config(
    landing_root: str,
    checkpoint_root: str,
    namespace: str,
    entities: tuple[str, ...] = ENTITIES,
    quarantine: bool = False,
) -> dict[str, Any]:
    """The standard configuration for landing folders ``<landing_root>/<entity>/``.

    With ``quarantine``, rejected rows are kept in tables ``rejected_<entity>``.
    """
    landing_root = landing_root.rstrip("/")
    checkpoint_root = checkpoint_root.rstrip("/")
    bronze = {}
    silver = {}
    for entity in entities:
        bronze[entity] = {
            "source_path": f"{landing_root}/{entity}/",
            "target_table": f"{namespace}.{bronze_table(entity)}",
            "checkpoint": f"{checkpoint_root}/{bronze_table(entity)}",
        }
        entry: dict[str, Any] = {
            "source_table": f"{namespace}.{bronze_table(entity)}",
            "target_table": f"{namespace}.{silver_table(entity)}",
            "checkpoint": f"{checkpoint_root}/{silver_table(entity)}",
            "data_quality_filters": dict(SILVER_RULES[entity]),
        }
        if entity in SILVER_CLEANING:
            entry["data_cleaning"] = dict(SILVER_CLEANING[entity])
        if quarantine:
            entry["quarantine_table"] = f"{namespace}.rejected_{entity}"
        silver[entity] = entry
    return {"bronze": bronze, "silver": silver}
