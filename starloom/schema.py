"""Declared layouts of the order-line extract and the staging tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The extract's columns in file order, with their declared types.
EXTRACT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("src_row", T.LongType()),
    ("transaction_type", T.StringType()),
    ("actual_shipping_days", T.IntegerType()),
    ("scheduled_shipping_days", T.IntegerType()),
    ("order_profit", T.DoubleType()),
    ("customer_total_sales", T.DoubleType()),
    ("delivery_status", T.StringType()),
    ("late_delivery_risk", T.ShortType()),
    ("category_id", T.LongType()),
    ("category_name", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_first_name", T.StringType()),
    ("customer_id", T.LongType()),
    ("customer_last_name", T.StringType()),
    ("customer_password", T.StringType()),
    ("customer_segment", T.StringType()),
    ("customer_state", T.StringType()),
    ("customer_street", T.StringType()),
    ("customer_zipcode", T.StringType()),
    ("department_id", T.LongType()),
    ("department_name", T.StringType()),
    ("store_latitude", T.DoubleType()),
    ("store_longitude", T.DoubleType()),
    ("market", T.StringType()),
    ("order_city", T.StringType()),
    ("order_country", T.StringType()),
    ("order_customer_id", T.LongType()),
    ("order_date", T.StringType()),
    ("order_id", T.LongType()),
    ("product_id_rfid", T.LongType()),
    ("order_item_discount", T.DoubleType()),
    ("order_item_discount_rate", T.DoubleType()),
    ("order_item_id", T.LongType()),
    ("product_price_before_discount", T.DoubleType()),
    ("order_item_profit_ratio", T.DoubleType()),
    ("order_item_quantity", T.IntegerType()),
    ("sales_amount", T.DoubleType()),
    ("order_item_total", T.DoubleType()),
    ("order_profit_per_order", T.DoubleType()),
    ("order_region", T.StringType()),
    ("order_state", T.StringType()),
    ("order_status", T.StringType()),
    ("order_zipcode", T.StringType()),
    ("product_card_id", T.LongType()),
    ("product_category_id", T.LongType()),
    ("product_description", T.StringType()),
    ("product_image_url", T.StringType()),
    ("product_name", T.StringType()),
    ("product_price", T.DoubleType()),
    ("product_status", T.ShortType()),
    ("shipping_date", T.StringType()),
    ("shipping_mode", T.StringType()),
]

EXTRACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXTRACT_COLUMNS])
EXTRACT_NAMES = [n for n, _ in EXTRACT_COLUMNS]

# Entity sources written by the preparation job: name -> (key, columns).
ENTITY_COLUMNS: dict[str, tuple[str | None, list[str]]] = {
    "customers": ("customer_id", [
        "customer_id", "customer_first_name", "customer_last_name",
        "customer_email", "customer_segment", "customer_password"]),
    "customer_addresses": ("customer_id", [
        "customer_id", "customer_street_name", "customer_house_number",
        "customer_city", "customer_zipcode", "customer_state", "customer_country"]),
    "departments": ("department_id", [
        "department_id", "department_name", "store_latitude", "store_longitude"]),
    "categories": ("category_id", ["category_id", "category_name", "department_id"]),
    "products": ("product_card_id", [
        "product_card_id", "category_id", "product_name", "product_price",
        "product_status", "product_image_url", "product_description"]),
    "orders": ("order_id", [
        "order_id", "order_customer_id", "order_date", "order_status",
        "transaction_type", "order_profit", "sales_amount", "customer_total_sales"]),
    "order_addresses": ("order_id", [
        "order_id", "order_city", "order_country", "order_region",
        "order_state", "order_zipcode", "market"]),
    "shipments": ("order_id", [
        "order_id", "shipping_mode", "actual_shipping_days",
        "scheduled_shipping_days", "delivery_status", "late_delivery_risk",
        "shipping_date"]),
    "order_items": (None, [
        "order_item_id", "order_id", "product_id_rfid", "order_item_quantity",
        "order_item_discount", "order_item_discount_rate",
        "product_price_before_discount", "order_item_profit_ratio",
        "order_item_total", "order_profit_per_order"]),
}

# Maximum text lengths, in characters, of the staging tables' columns.
STAGING_LENGTHS: dict[str, dict[str, int]] = {
    "stg_customer": {
        "customer_first_name": 100, "customer_last_name": 100,
        "customer_email": 200, "customer_segment": 50, "customer_password": 200},
    "stg_customer_address": {
        "customer_street_name": 60, "customer_house_number": 20,
        "customer_city": 30, "customer_zipcode": 15,
        "customer_state": 50, "customer_country": 50},
    "stg_department": {"department_name": 100},
    "stg_category": {"category_name": 100},
    "stg_product": {"product_name": 200, "product_image_url": 500},
    "stg_order": {"order_date": 20, "order_status": 50, "transaction_type": 50},
    "stg_order_address": {
        "order_city": 500, "order_country": 500, "order_region": 500,
        "order_state": 500, "order_zipcode": 30, "market": 50},
    "stg_order_items": {},
    "stg_shipment": {"shipping_mode": 50, "delivery_status": 50},
}
