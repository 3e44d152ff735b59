"""Declared schemas of the stored tables, command tables and raw inputs.

Money and stock are ``decimal(10,2)``; timestamps are shop wall-clock time
without a zone (``timestamp_ntz``). Files are always read against these
schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

STORED = {
    "products": (
        "id bigint, name string, category string, description string, base_price decimal(10,2), "
        "image_url string, is_available boolean, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "ingredients": (
        "id bigint, name string, unit string, bottles_count int, available_quantity decimal(10,2), "
        "bottle_capacity decimal(10,2), min_threshold decimal(10,2), created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "ingredient_costs": (
        "id bigint, ingredient_id bigint, effective_at timestamp_ntz, pack_unit string, pack_quantity decimal(10,2), "
        "pack_price decimal(10,2)"
    ),
    "unit_conversions": "id bigint, unit string, base_unit string, factor decimal(10,2)",
    "order_customers": "order_id bigint, customer_id bigint",
    "product_ingredients": "id bigint, product_id bigint, ingredient_id bigint, quantity_needed decimal(10,2)",
    "shop_orders": (
        "id bigint, order_number string, customer_name string, customer_email string, customer_phone string, "
        "room_number string, total_amount decimal(10,2), status string, payment_method string, "
        "payment_proof string, payment_status string, is_student boolean, discount_amount decimal(10,2), "
        "final_amount decimal(10,2), order_date timestamp_ntz, updated_at timestamp_ntz"
    ),
    "order_items": (
        "id bigint, order_id bigint, product_id bigint, product_name string, size string, temperature string, "
        "quantity int, unit_price decimal(10,2), subtotal decimal(10,2), customizations string"
    ),
    "attachments": (
        "id bigint, file_name string, uploaded_at timestamp_ntz, size_bytes bigint, head string, checksum string"
    ),
}

COMMANDS = {
    "order_payloads": "seq bigint, ts timestamp_ntz, route string, body string",
    "order_requests": "seq bigint, ts timestamp_ntz, method string, order_id bigint, status string",
    "stock_movements": (
        "seq bigint, ts timestamp_ntz, ingredient_id bigint, change_type string, amount decimal(10,2), "
        "order_id bigint, notes string"
    ),
    "carts": (
        "cart_id bigint, created_at timestamp_ntz, customer_name string, customer_phone string, "
        "room_number string, payment_method string, payment_proof string, is_student boolean, terms boolean, "
        "lines array<struct<line_no: int, product_id: bigint, quantity: int, add_ons: array<string>, "
        "custom_text: string>>"
    ),
    "product_requests": (
        "seq bigint, ts timestamp_ntz, method string, id bigint, name string, category string, "
        "description string, base_price decimal(10,2), image_url string, is_available boolean"
    ),
    "ingredient_requests": (
        "seq bigint, ts timestamp_ntz, method string, id bigint, name string, unit string, bottles_count int, "
        "available_quantity decimal(10,2), bottle_capacity decimal(10,2), min_threshold decimal(10,2)"
    ),
    "recipe_requests": (
        "seq bigint, ts timestamp_ntz, method string, product_id bigint, ingredient_id bigint, "
        "quantity_needed decimal(10,2)"
    ),
}

# Derived stored tables the jobs write.
DERIVED = {
    "product_order_stats": (
        "product_id bigint, order_date date, order_count bigint, total_quantity bigint, "
        "total_revenue decimal(20,2)"
    ),
    "inventory_logs": (
        "seq bigint, ingredient_id bigint, order_id bigint, change_type string, quantity_change decimal(20,2), "
        "previous_quantity decimal(20,2), new_quantity decimal(20,2), notes string, created_at timestamp_ntz"
    ),
}

ALL = {**STORED, **COMMANDS, **DERIVED}

# Columns a file must carry; the rest may be absent and then read as null.
REQUIRED = {
    "products": ["id", "name", "category", "base_price"],
    "ingredients": ["id", "name", "unit", "available_quantity"],
    "product_ingredients": ["id", "product_id", "ingredient_id", "quantity_needed"],
    "shop_orders": ["id", "order_number", "customer_name", "total_amount", "final_amount"],
    "order_items": ["id", "order_id", "product_id", "product_name", "quantity", "unit_price", "subtotal"],
    "attachments": ["file_name", "size_bytes", "head"],
    "ingredient_costs": ["id", "ingredient_id", "effective_at", "pack_unit", "pack_quantity", "pack_price"],
    "unit_conversions": ["id", "unit", "base_unit", "factor"],
    "order_customers": ["order_id", "customer_id"],
    "order_payloads": ["seq", "ts", "body"],
    "order_requests": ["seq", "ts", "method", "order_id"],
    "stock_movements": ["seq", "ts", "ingredient_id", "change_type", "amount"],
    "carts": ["cart_id", "lines"],
    "product_requests": ["seq", "ts", "method", "id"],
    "ingredient_requests": ["seq", "ts", "method", "id"],
    "recipe_requests": ["seq", "ts", "method", "product_id", "ingredient_id"],
}

# Column defaults of the stored tables, applied where a value is null.
DEFAULTS = {
    "products": {"is_available": "true"},
    "ingredients": {"bottles_count": "0", "bottle_capacity": "2000.00", "min_threshold": "100.00"},
    "shop_orders": {"status": "'pending'", "payment_status": "'pending'", "is_student": "false",
                    "discount_amount": "0.00"},
}

# Allowed values of the enumerated columns; case counts.
PRODUCT_CATEGORIES = ["brewed", "milk", "soda"]
ORDER_STATUSES = ["pending", "approved", "completed", "rejected"]
PAYMENT_METHODS = ["cash", "card", "online"]
PROOF_METHODS = ["card", "online"]  # methods that need a proof of payment
PAYMENT_STATUSES = ["pending", "paid"]
STOCK_CHANGE_TYPES = ["deduction", "restock", "adjustment"]


def schema(name: str) -> StructType:
    """The declared schema of a table as a ``StructType``."""
    return StructType.fromDDL(ALL[name])
