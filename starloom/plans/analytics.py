"""Reporting jobs over the order lines, with DuckDB statements of what each returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import analytics as an
from starloom.sources.tables import load_extract, load_table


def completion_hours_by_year_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.completion_hours_by_year_segment(load_extract(spark, tables_dir),
                                               load_table(spark, tables_dir, "completions"))


def sales_by_market_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.sales_by_market_month(load_extract(spark, tables_dir))


def late_delivery_rate_by_mode_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.late_delivery_rate_by_mode_market(load_extract(spark, tables_dir))


def profit_rollup_department_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.profit_rollup_department_category(load_extract(spark, tables_dir))


def top_products_by_sales_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_products_by_sales_per_year(load_extract(spark, tables_dir))


def customer_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.customer_purchase_summary(load_extract(spark, tables_dir))


def customer_reorder_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.customer_reorder_gaps(load_extract(spark, tables_dir))


def cancellation_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.cancellation_share_by_region(load_extract(spark, tables_dir),
                                           load_table(spark, tables_dir, "country_names"))


def shipping_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.shipping_delay_distribution(load_extract(spark, tables_dir))


def discount_band_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.discount_band_profitability(load_extract(spark, tables_dir))


def approx_distinct_customers_by_market_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_distinct_customers_by_market_month(load_extract(spark, tables_dir))


def approx_process_hour_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_process_hour_quantiles(load_extract(spark, tables_dir),
                                            load_table(spark, tables_dir, "completions"))


# Shared pieces of the DuckDB statements below.
DISTINCT_LINES_SQL = ("(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY src_row) "
                      "AS rn FROM order_lines) WHERE rn = 1)")
FIRST_ORDERS_SQL = ("(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_row) "
                    "AS rn FROM order_lines) WHERE rn = 1)")
ORDER_TIME = "strptime(order_date, '%m/%d/%Y %H:%M')"
LATEST_FEED_SQL = ("(SELECT order_item_id, max(accm_txn_complete_time) AS done FROM completions "
                   "WHERE accm_txn_complete_time IS NOT NULL GROUP BY 1)")
_WS = r"[\s\x{0b}\x{85}\p{Z}]"

COMPLETION_HOURS_BY_YEAR_SEGMENT_SQL = f"""
WITH l AS (SELECT order_item_id, {ORDER_TIME} AS t,
                  regexp_replace(customer_segment, '^{_WS}+|{_WS}+$', '', 'g') AS segment
           FROM {DISTINCT_LINES_SQL}),
j AS (SELECT l.*, f.done, date_sub('hour', l.t, f.done) AS h FROM l LEFT JOIN {LATEST_FEED_SQL} f USING (order_item_id))
SELECT CAST(year(t) AS INTEGER) AS order_year, segment, count(*) AS lines, count(done) AS completed_lines,
       avg(h) AS avg_process_hours, count(*) FILTER (WHERE h < 0) AS negative_lines
FROM j GROUP BY 1, 2
"""

SALES_BY_MARKET_MONTH_SQL = f"""
SELECT market, CAST(date_trunc('month', {ORDER_TIME}) AS DATE) AS order_month,
       count(DISTINCT order_id) AS orders, count(*) AS lines, sum(order_item_quantity)::BIGINT AS quantity,
       sum(order_item_total) AS sales, sum(order_item_discount) AS discount, sum(order_profit_per_order) AS profit
FROM {DISTINCT_LINES_SQL} GROUP BY 1, 2
"""

LATE_DELIVERY_RATE_BY_MODE_MARKET_SQL = f"""
SELECT shipping_mode, market, count(*) AS orders,
       count(*) FILTER (WHERE delivery_status = 'Late delivery') AS late_orders,
       count(*) FILTER (WHERE delivery_status = 'Shipping canceled') AS canceled_orders,
       CASE WHEN count(*) - count(*) FILTER (WHERE delivery_status = 'Shipping canceled') <> 0 THEN
         count(*) FILTER (WHERE delivery_status = 'Late delivery')::DOUBLE
         / (count(*) - count(*) FILTER (WHERE delivery_status = 'Shipping canceled')) END AS late_share
FROM {FIRST_ORDERS_SQL} GROUP BY 1, 2
"""

PROFIT_ROLLUP_DEPARTMENT_CATEGORY_SQL = f"""
SELECT CASE grouping(department_name, category_name) WHEN 0 THEN 'category' WHEN 1 THEN 'department'
            ELSE 'total' END AS level,
       department_name, category_name, count(*) AS lines, sum(order_item_total) AS sales,
       sum(order_profit_per_order) AS profit,
       CASE WHEN sum(order_item_total) <> 0 THEN sum(order_profit_per_order) / sum(order_item_total) END AS margin
FROM {DISTINCT_LINES_SQL} GROUP BY ROLLUP (department_name, category_name)
"""

TOP_PRODUCTS_BY_SALES_PER_YEAR_SQL = f"""
WITH p AS (SELECT CAST(year({ORDER_TIME}) AS INTEGER) AS order_year, product_card_id,
                  sum(order_item_total) AS sales, sum(order_item_quantity)::BIGINT AS quantity
           FROM {DISTINCT_LINES_SQL} GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY order_year ORDER BY sales DESC, product_card_id) AS INTEGER)
              AS rank FROM p),
n AS (SELECT product_card_id, product_name FROM (SELECT *, row_number() OVER (PARTITION BY product_card_id
      ORDER BY src_row) AS rn FROM order_lines) WHERE rn = 1)
SELECT order_year, rank, r.product_card_id, n.product_name, sales, quantity
FROM r LEFT JOIN n USING (product_card_id) WHERE rank <= 10
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(order_item_total) AS spend,
       min({ORDER_TIME}) AS first_order_time, max({ORDER_TIME}) AS last_order_time,
       date_sub('day', min({ORDER_TIME}), max({ORDER_TIME})) AS active_days
FROM {DISTINCT_LINES_SQL} GROUP BY 1
"""

CUSTOMER_REORDER_GAPS_SQL = f"""
WITH o AS (SELECT order_id, customer_id, {ORDER_TIME} AS t FROM {FIRST_ORDERS_SQL}),
g AS (SELECT customer_id, order_id,
             lag(order_id) OVER (PARTITION BY customer_id ORDER BY t, order_id) AS previous_order_id,
             lag(t) OVER (PARTITION BY customer_id ORDER BY t, order_id) AS pt, t FROM o)
SELECT customer_id, order_id, previous_order_id, date_sub('hour', pt, t) AS gap_hours
FROM g WHERE previous_order_id IS NOT NULL
"""

CANCELLATION_SHARE_BY_REGION_SQL = f"""
WITH o AS (SELECT coalesce(r.english_value, f.order_region) AS order_region, f.order_status
           FROM {FIRST_ORDERS_SQL} f
           LEFT JOIN country_names r ON r.field = 'region' AND r.source_value = f.order_region)
SELECT order_region, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'CANCELED') AS canceled,
       count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') AS suspected_fraud,
       count(*) FILTER (WHERE order_status = 'CANCELED')::DOUBLE / count(*) AS canceled_share,
       count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD')::DOUBLE / count(*) AS fraud_share
FROM o GROUP BY 1
"""

SHIPPING_DELAY_DISTRIBUTION_SQL = f"""
WITH o AS (SELECT shipping_mode, CAST(actual_shipping_days - scheduled_shipping_days AS INTEGER) AS delay_days
           FROM {FIRST_ORDERS_SQL} WHERE delivery_status IS DISTINCT FROM 'Shipping canceled'),
c AS (SELECT shipping_mode, delay_days, count(*) AS orders FROM o GROUP BY 1, 2)
SELECT shipping_mode, delay_days, orders,
       orders::DOUBLE / sum(orders) OVER (PARTITION BY shipping_mode) AS share FROM c
"""

DISCOUNT_BAND_PROFITABILITY_SQL = f"""
SELECT order_item_discount_rate AS discount_rate, count(*) AS lines, sum(order_item_total) AS sales,
       sum(order_profit_per_order) AS profit, avg(order_item_profit_ratio) AS avg_profit_ratio,
       count(*) FILTER (WHERE order_profit_per_order < 0) AS loss_lines
FROM {DISTINCT_LINES_SQL} GROUP BY 1
"""
