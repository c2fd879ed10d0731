"""Schemas of the seven exported marketplace tables."""

from __future__ import annotations

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

# Exported as strings because some values are not valid timestamps.
ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

TABLE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "market_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, "string"),
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "decimal(18,2)",
        "freight_value": "decimal(18,2)",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "double",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "buyer_accounts": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_photos_qty": "int",
        "product_weight_g": "int",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

# Fact tables that grow with order volume. The rest are account, seller and product dimensions.
ORDER_TABLES = ("market_orders", "order_items", "order_reviews")

# No metric depends on these columns, so an export may omit them.
OPTIONAL_COLUMNS = frozenset(
    {
        "shipping_limit_date",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        "customer_zip_code_prefix",
        "customer_city",
        "seller_zip_code_prefix",
        "product_photos_qty",
        "product_weight_g",
    }
)

# Streaming source schemas: every table, plus order status change events.
STREAM_SCHEMAS = TABLE_SCHEMAS | {
    "status_changes": {
        "order_id": "string",
        "stage": "string",
        "changed_at": "timestamp_ntz",
        "promised_at": "timestamp_ntz",
    }
}


def to_ddl(columns: ColumnTypes) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
