"""Entity-source jobs: the nine tables the preparation step derives from the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import format_by_year, normalize_mixed_date, parse_export_time, try_parse_export_time
from starloom.operators import emails as em
from starloom.operators import entities as ent
from starloom.operators.relational import translate_geography
from starloom.sources.tables import load_extract, load_table


def customer_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.customers(load_extract(spark, tables_dir))


def customer_address_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.customer_addresses(load_extract(spark, tables_dir))


def department_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.departments(load_extract(spark, tables_dir))


def category_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.categories(load_extract(spark, tables_dir))


def product_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.products(load_extract(spark, tables_dir))


def order_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.orders(load_extract(spark, tables_dir))


def order_address_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.order_addresses(load_extract(spark, tables_dir))


def shipment_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.shipments(load_extract(spark, tables_dir))


def order_item_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.order_items(load_extract(spark, tables_dir))


def assemble_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the extract into entities, then join them back into order lines."""
    return ent.assemble_lines(ent.split_entities(load_extract(spark, tables_dir), with_emails=False))


def generate_customer_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.generate_emails(em.first_customers(load_extract(spark, tables_dir)))


def select_email_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.select_customers(em.first_customers(load_extract(spark, tables_dir)))


def name_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.name_key_counts(em.first_customers(load_extract(spark, tables_dir)))


def split_customer_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.customer_streets(load_extract(spark, tables_dir))


def parse_order_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict parse of every order date; one unreadable value fails the job."""
    lines = load_extract(spark, tables_dir)
    return lines.select("src_row", parse_export_time(F.col("order_date")).alias("order_time"))


def parse_shipping_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = load_extract(spark, tables_dir)
    return lines.select("src_row", try_parse_export_time(F.col("shipping_date")).alias("shipping_time"))


def format_order_dates_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = load_extract(spark, tables_dir)
    return lines.select("src_row", format_by_year(parse_export_time(F.col("order_date"))).alias("order_date_text"))


def clean_mixed_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the mixed texts, then read each back with the layout its year token names."""
    texts = format_order_dates_by_year(spark, tables_dir)
    return texts.select("src_row", normalize_mixed_date(F.col("order_date_text")).alias("order_day"))


def translate_order_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = load_extract(spark, tables_dir).select("src_row", "order_country", "order_region", "market")
    return translate_geography(lines, load_table(spark, tables_dir, "country_names"))


def extract_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load counts in one pass over the lines plus one over the customers' emails."""
    lines = load_extract(spark, tables_dir)
    emails = em.generate_emails(em.first_customers(lines))
    counts = lines.agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_item_id").alias("order_items"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))
    with_email = emails.agg(F.count_if(F.col("customer_email") != "").alias("customers_with_email"))
    # Both sides are single-row aggregates joined on a constant.
    one = F.lit(1).alias("_one")
    return counts.select("*", one).join(with_email.select("*", one), "_one").select(
        "lines", "order_items", "orders", "customers", "customers_with_email",
        (F.col("lines") - F.col("order_items")).alias("repeated_lines"))


def _first_sql(key: str, cols: str) -> str:
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY src_row) AS rn "
            f"FROM order_lines) WHERE rn = 1")


DEPARTMENT_ENTITY_SQL = _first_sql("department_id", "department_id, department_name, store_latitude, store_longitude")
CATEGORY_ENTITY_SQL = _first_sql("category_id", "category_id, category_name, department_id")
PRODUCT_ENTITY_SQL = _first_sql(
    "product_card_id", "product_card_id, category_id, product_name, product_price, product_status, "
    "product_image_url, product_description")
ORDER_ADDRESS_ENTITY_SQL = _first_sql(
    "order_id", "order_id, order_city, order_country, order_region, order_state, order_zipcode, market")
ORDER_ITEM_ENTITY_SQL = (
    "SELECT order_item_id, order_id, product_id_rfid, order_item_quantity, order_item_discount, "
    "order_item_discount_rate, product_price_before_discount, order_item_profit_ratio, order_item_total, "
    "order_profit_per_order FROM order_lines")

# Order times read as month/day/four-digit year hour:minute.
ORDER_TIME_SQL_EXPR = "strptime(order_date, '%m/%d/%Y %H:%M')"

PARSE_ORDER_TIMES_SQL = f"SELECT src_row, {ORDER_TIME_SQL_EXPR} AS order_time FROM order_lines"

PARSE_SHIPPING_TIMES_SQL = (
    "SELECT src_row, CASE WHEN regexp_full_match(shipping_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
    "THEN try_strptime(shipping_date, '%m/%d/%Y %H:%M') END AS shipping_time FROM order_lines")

FORMAT_ORDER_DATES_BY_YEAR_SQL = f"""
SELECT src_row,
  CASE year(t) WHEN 2015 THEN strftime(t, '%m/%d/%Y %H:%M')
               WHEN 2016 THEN strftime(t, '%m/%d/%y %H:%M')
               ELSE strftime(t, '%d/%m/%Y %H:%M') END AS order_date_text
FROM (SELECT src_row, {ORDER_TIME_SQL_EXPR} AS t FROM order_lines)
"""

CLEAN_MIXED_ORDER_DATES_SQL = f"SELECT src_row, CAST({ORDER_TIME_SQL_EXPR} AS DATE) AS order_day FROM order_lines"

TRANSLATE_ORDER_GEOGRAPHY_SQL = """
SELECT l.src_row, coalesce(c.english_value, l.order_country) AS order_country,
       coalesce(r.english_value, l.order_region) AS order_region, l.market
FROM order_lines l
LEFT JOIN country_names c ON c.field = 'country' AND c.source_value = l.order_country
LEFT JOIN country_names r ON r.field = 'region' AND r.source_value = l.order_region
"""

# Unicode white space as the library strips it.
_WS = r"[\s\x{0b}\x{85}\p{Z}]"


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"

NAME_KEY_COUNTS_SQL = f"""
WITH c AS ({_first_sql('customer_id', 'customer_id, customer_first_name, customer_last_name')})
SELECT lower({strip_sql('customer_first_name')}) || '_' || lower({strip_sql('customer_last_name')})
       AS name_key, count(*) AS customers
FROM c WHERE customer_first_name IS NOT NULL AND customer_last_name IS NOT NULL GROUP BY 1
"""

SELECT_EMAIL_CUSTOMERS_SQL = f"""
WITH c AS ({_first_sql('customer_id', 'customer_id, customer_segment')}),
s AS (SELECT customer_id, {strip_sql('customer_segment')} AS segment FROM c)
SELECT customer_id, segment,
  CASE WHEN segment IN ('Corporate', 'Home Office') THEN true
       WHEN segment = 'Consumer' THEN
         ('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8))::UBIGINT::DOUBLE < 0.40 * 4294967296.0
       ELSE false END AS selected
FROM s
"""


# Street split: leading house number first, else trailing; blank or NULL gives two empty strings.
_ST = strip_sql("customer_street")
SPLIT_CUSTOMER_STREETS_SQL = f"""
WITH c AS ({_first_sql('customer_id', 'customer_id, customer_street')}),
s AS (SELECT customer_id, {_ST} AS t FROM c)
SELECT customer_id,
  CASE WHEN t IS NULL OR t = '' THEN ''
       WHEN regexp_full_match(t, '([0-9]+[A-Za-z]?){_WS}+(.+)') THEN
         {strip_sql("regexp_extract(t, '^([0-9]+[A-Za-z]?)" + _WS + "+(.+)$', 2)")}
       WHEN regexp_full_match(t, '(.+?){_WS}+([0-9]+[A-Za-z]?)') THEN
         {strip_sql("regexp_extract(t, '^(.+?)" + _WS + "+([0-9]+[A-Za-z]?)$', 1)")}
       ELSE t END AS customer_street_name,
  CASE WHEN t IS NULL OR t = '' THEN ''
       WHEN regexp_full_match(t, '([0-9]+[A-Za-z]?){_WS}+(.+)') THEN
         regexp_extract(t, '^([0-9]+[A-Za-z]?){_WS}+(.+)$', 1)
       WHEN regexp_full_match(t, '(.+?){_WS}+([0-9]+[A-Za-z]?)') THEN
         regexp_extract(t, '^(.+?){_WS}+([0-9]+[A-Za-z]?)$', 2)
       ELSE '' END AS customer_house_number
FROM s
"""

CUSTOMER_ADDRESS_ENTITY_SQL = f"""
SELECT s.customer_id, s.customer_street_name, s.customer_house_number, c.customer_city, c.customer_zipcode,
       c.customer_state, c.customer_country
FROM ({SPLIT_CUSTOMER_STREETS_SQL}) s
JOIN ({_first_sql('customer_id', '*')}) c USING (customer_id)
"""

ORDER_ENTITY_SQL = f"""
WITH o AS ({_first_sql('order_id', '*')})
SELECT order_id, order_customer_id,
  CASE year({ORDER_TIME_SQL_EXPR}) WHEN 2015 THEN strftime({ORDER_TIME_SQL_EXPR}, '%m/%d/%Y %H:%M')
       WHEN 2016 THEN strftime({ORDER_TIME_SQL_EXPR}, '%m/%d/%y %H:%M')
       ELSE strftime({ORDER_TIME_SQL_EXPR}, '%d/%m/%Y %H:%M') END AS order_date,
  order_status, transaction_type, order_profit, sales_amount, customer_total_sales
FROM o
"""

SHIPMENT_ENTITY_SQL = f"""
WITH o AS ({_first_sql('order_id', '*')})
SELECT order_id, shipping_mode, actual_shipping_days, scheduled_shipping_days, delivery_status,
  late_delivery_risk,
  CASE WHEN regexp_full_match(shipping_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
       THEN try_strptime(shipping_date, '%m/%d/%Y %H:%M') END AS shipping_date
FROM o
"""

EXTRACT_LOAD_SUMMARY_SQL = f"""
WITH sel AS ({SELECT_EMAIL_CUSTOMERS_SQL})
SELECT count(*) AS lines, count(DISTINCT order_item_id) AS order_items, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       (SELECT count(*) FROM sel WHERE selected) AS customers_with_email,
       count(*) - count(DISTINCT order_item_id) AS repeated_lines
FROM order_lines
"""

ASSEMBLE_ORDER_LINES_SQL = f"""
WITH o AS ({_first_sql('order_id', '*')}),
c AS ({_first_sql('customer_id', '*')}),
p AS ({_first_sql('product_card_id', '*')}),
k AS ({_first_sql('category_id', '*')}),
d AS ({_first_sql('department_id', '*')})
SELECT i.order_item_id, i.order_id, c.customer_id, c.customer_segment, c.customer_city, p.product_card_id,
       k.category_name, d.department_name, o.market, o.shipping_mode
FROM order_lines i
LEFT JOIN o ON o.order_id = i.order_id
LEFT JOIN c ON c.customer_id = o.order_customer_id
LEFT JOIN p ON p.product_card_id = i.product_id_rfid
LEFT JOIN k ON k.category_id = p.category_id
LEFT JOIN d ON d.department_id = k.department_id
"""


# Emails: name keys counted over all first-line customers; repeats numbered per base among the selected.
GENERATE_CUSTOMER_EMAILS_SQL = f"""
WITH c AS ({_first_sql('customer_id', 'customer_id, src_row, customer_first_name, customer_last_name')}),
k AS (SELECT *, lower({strip_sql('customer_first_name')}) || '_' || lower({strip_sql('customer_last_name')})
        AS key FROM c),
n AS (SELECT key, count(*) AS cnt FROM k WHERE key IS NOT NULL GROUP BY key),
s AS (SELECT k.customer_id, k.src_row, coalesce(n.cnt, 0) AS cnt, sel.selected,
             coalesce(replace(lower({strip_sql('customer_first_name')}), ' ', ''), 'nan') AS tf,
             coalesce(replace(lower({strip_sql('customer_last_name')}), ' ', ''), 'nan') AS tl
      FROM k LEFT JOIN n USING (key) JOIN ({SELECT_EMAIL_CUSTOMERS_SQL}) sel USING (customer_id)),
b AS (SELECT *, CASE WHEN cnt > 1 THEN tl || '.' || tf ELSE tf || '.' || tl END AS base FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY base ORDER BY src_row) - 1 AS seq FROM b WHERE selected)
SELECT customer_id, base || CASE WHEN seq > 0 THEN CAST(seq AS VARCHAR) ELSE '' END || '@example.com'
       AS customer_email FROM r
UNION ALL SELECT customer_id, '' FROM b WHERE NOT selected
"""

CUSTOMER_ENTITY_SQL = f"""
SELECT c.customer_id, c.customer_first_name, c.customer_last_name, e.customer_email, c.customer_segment,
       c.customer_password
FROM ({_first_sql('customer_id', '*')}) c JOIN ({GENERATE_CUSTOMER_EMAILS_SQL}) e USING (customer_id)
"""
