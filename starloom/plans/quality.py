"""Constraint checks on the extract and the completion feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import checks
from starloom.operators.completions import orphan_feed_ids
from starloom.operators.entities import split_entities
from starloom.plans.sources import parse_order_address_file
from starloom.schema import EXTRACT_NAMES
from starloom.session import materialize
from starloom.sources.tables import load_extract, load_table

# Columns the source tables declare NOT NULL.
REQUIRED_COLUMNS = ["department_name", "category_name", "department_id", "product_name", "category_id",
                    "order_customer_id", "order_id", "order_item_id", "customer_id", "product_card_id"]


def duplicate_order_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_keys(load_extract(spark, tables_dir), "order_item_id", ignore=["src_row"])


def required_column_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.null_counts(load_extract(spark, tables_dir), REQUIRED_COLUMNS)


def orphan_order_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.orphan_order_customers(load_extract(spark, tables_dir))


def orphan_completion_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_feed_ids(load_table(spark, tables_dir, "completions"), load_extract(spark, tables_dir))


# Declared keys: (table, column), and for foreign keys the (table, column) referred to.
PRIMARY_KEYS = [("customers", "customer_id"), ("departments", "department_id"), ("categories", "category_id"),
                ("products", "product_card_id"), ("orders", "order_id"), ("shipments", "order_id"),
                ("order_addresses", "order_id"), ("order_items", "order_item_id")]
FOREIGN_KEYS = [("categories", "department_id", "departments", "department_id"),
                ("products", "category_id", "categories", "category_id"),
                ("orders", "order_customer_id", "customers", "customer_id"),
                ("shipments", "order_id", "orders", "order_id"), ("order_items", "order_id", "orders", "order_id"),
                ("order_items", "product_id_rfid", "products", "product_card_id")]


def check_declared_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that violate each declared primary and foreign key of the source tables."""
    entities = split_entities(load_extract(spark, tables_dir), with_emails=False)
    entities["order_addresses"] = parse_order_address_file(spark, tables_dir)
    entities["order_items"] = load_table(spark, tables_dir, "order_item_cells")
    columns: dict[str, list[str]] = {}
    for table, column, *_ in [*PRIMARY_KEYS, *FOREIGN_KEYS]:
        columns.setdefault(table, []).append(column)
    keys = {t: materialize(entities[t].select(*dict.fromkeys(c)), f"keys-{t}") for t, c in columns.items()}
    found = [(t, c, "primary", checks.count_primary_key_violations(keys[t], c)) for t, c in PRIMARY_KEYS]
    found += [(t, c, "foreign", checks.count_foreign_key_violations(keys[t], c, keys[parent], key))
              for t, c, parent, key in FOREIGN_KEYS]
    rows = [df.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(kind).alias("kind"),
                      "rows", "violating_rows") for t, c, kind, df in found]
    return reduce(DataFrame.unionByName, rows)


def compare_extract_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How empty each column of the next extract is, and which of its values the previous one never held.

    Every value is counted once per extract, combined before the shuffle;
    both the shares and the unseen values follow from these counts.
    """
    columns = [c for c in EXTRACT_NAMES if c != "src_row"]

    def values(df: DataFrame, is_next: int) -> DataFrame:
        # Adding zero turns -0.0 into 0.0.
        text = [(F.col(c) + F.lit(0.0) if t == "double" else F.col(c)).cast("string")
                for c, t in df.select(*columns).dtypes]
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in zip(columns, text)])
        return df.select(F.explode(pairs).alias("p")).select(
            "p.*", F.lit(1 - is_next).alias("before"), F.lit(is_next).alias("after"))

    both = values(load_extract(spark, tables_dir), 0).unionByName(
        values(load_table(spark, tables_dir, "next_order_lines"), 1))
    counts = both.groupBy("column_name", "value").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    empty = F.col("value").isNull()
    unseen = ~empty & (F.col("before") == 0)

    def null_share(rows: str) -> Column:
        return F.try_divide(F.sum(F.when(empty, F.col(rows)).otherwise(0)), F.sum(rows))

    return counts.groupBy("column_name").agg(
        null_share("before").alias("previous_null_share"), null_share("after").alias("next_null_share"),
        F.count_if(unseen).alias("unseen_values"), F.sum(F.when(unseen, F.col("after")).otherwise(0)).alias("unseen_rows"))


COMPARE_EXTRACT_PROFILES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
    (SELECT count(*) FILTER (WHERE {c} IS NULL)::DOUBLE / count(*) FROM order_lines) AS previous_null_share,
    (SELECT count(*) FILTER (WHERE {c} IS NULL)::DOUBLE / count(*) FROM next_order_lines) AS next_null_share,
    count(DISTINCT {c}) AS unseen_values, count({c}) AS unseen_rows
    FROM next_order_lines WHERE {c} NOT IN (SELECT {c} FROM order_lines WHERE {c} IS NOT NULL)"""
    for c in EXTRACT_NAMES if c != "src_row")

DUPLICATE_ORDER_ITEM_IDS_SQL = """
SELECT order_item_id, count(*) AS lines,
       count(DISTINCT (transaction_type, actual_shipping_days, scheduled_shipping_days, order_profit,
         customer_total_sales, delivery_status, late_delivery_risk, category_id, category_name, customer_city,
         customer_country, customer_email, customer_first_name, customer_id, customer_last_name, customer_password,
         customer_segment, customer_state, customer_street, customer_zipcode, department_id, department_name,
         store_latitude, store_longitude, market, order_city, order_country, order_customer_id, order_date,
         order_id, product_id_rfid, order_item_discount, order_item_discount_rate, product_price_before_discount,
         order_item_profit_ratio, order_item_quantity, sales_amount, order_item_total, order_profit_per_order,
         order_region, order_state, order_status, order_zipcode, product_card_id, product_category_id,
         product_description, product_image_url, product_name, product_price, product_status, shipping_date,
         shipping_mode)) = 1 AS identical
FROM order_lines GROUP BY order_item_id HAVING count(*) > 1
"""

REQUIRED_COLUMN_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM order_lines"
    for c in REQUIRED_COLUMNS)

ORPHAN_ORDER_CUSTOMERS_SQL = """
SELECT order_id, order_customer_id FROM
  (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_row) AS rn FROM order_lines) o
WHERE rn = 1 AND order_customer_id IS NOT NULL
  AND order_customer_id NOT IN (SELECT customer_id FROM order_lines WHERE customer_id IS NOT NULL)
"""

ORPHAN_COMPLETION_KEYS_SQL = """
SELECT order_item_id, count(*) AS feed_rows, max(accm_txn_complete_time) AS latest_time
FROM completions WHERE order_item_id NOT IN (SELECT order_item_id FROM order_lines WHERE order_item_id IS NOT NULL)
GROUP BY 1
"""
