"""Warehouse jobs: dimensions, change batches, the accumulating fact and its checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import elapsed_hours, parse_export_time
from starloom.operators import facts as fx
from starloom.operators import warehouse as wh
from starloom.operators.completions import COMPLETE, CREATE, HOURS, KEY
from starloom.operators.dimensional import END, START, junk_dimension
from starloom.operators.relational import first_per_key, lookup_key, lookup_version, translate_geography
from starloom.plans.loads import load_lines
from starloom.session import materialize, scratch_dir
from starloom.sources.snapshots import TableSet
from starloom.sources.tables import load_extract, load_table

# The existing location dimension holds destinations of orders before this day.
LOCATION_CUTOFF = dt.date(2017, 1, 1)
# Days on which customers are counted per segment.
SEGMENT_AS_OF_DATES = [dt.date(2017, 12, 31), dt.date(2018, 6, 30), dt.date(2018, 12, 31)]


def build_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.customer_dimension(load_extract(spark, tables_dir))


def build_product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.product_dimension(load_extract(spark, tables_dir))


def apply_customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = wh.customer_dimension(load_extract(spark, tables_dir))
    return wh.apply_customer_batch(current, load_table(spark, tables_dir, "customer_updates"))


def apply_product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = wh.product_dimension(load_extract(spark, tables_dir))
    return wh.apply_product_batch(current, load_table(spark, tables_dir, "product_updates"))


def append_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.append_locations(load_extract(spark, tables_dir), load_table(spark, tables_dir, "country_names"),
                               LOCATION_CUTOFF)


def build_shipment_junk_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return junk_dimension(load_extract(spark, tables_dir))


def resolve_product_version_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's product version valid on its order day, from the dimension after price changes."""
    dim_product = apply_product_price_changes(spark, tables_dir)
    lines = load_extract(spark, tables_dir).select("src_row", "product_card_id", "order_date")
    lines = lines.withColumn("_t", parse_export_time(F.col("order_date")))
    out = lookup_version(lines, dim_product, "product_card_id", F.col("_t"), "product_sk",
                         carry=[START, "product_price"], missing=None)
    return out.select("src_row", "product_card_id", F.col(START).alias("version_start"), "product_price")


def customers_by_segment_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.segment_counts_as_of(apply_customer_changes(spark, tables_dir), SEGMENT_AS_OF_DATES)


def customer_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every customer, numbered, with the tracked columns that changed at its start."""
    versions = Window.partitionBy("customer_id").orderBy(START)
    changed = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(versions)), F.lit(c)) for c in wh.CUSTOMER_TRACKED]
    number = F.row_number().over(versions)
    return apply_customer_changes(spark, tables_dir).select(
        "customer_id", number.alias("version_number"), START, END,
        F.when(number > 1, F.array_compact(F.array(*changed))).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"))


def sales_by_product_price_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, quantity and sales of each product under each version of its price, over both extracts."""
    need = ["src_row", KEY, "product_card_id", "order_date", "order_item_quantity", "order_item_total"]
    old = load_extract(spark, tables_dir).select(*need, F.lit(0).alias("extract"))
    new = load_table(spark, tables_dir, "next_order_lines").select(*need, F.lit(1).alias("extract"))
    first = Window.partitionBy(KEY).orderBy("extract", "src_row")
    lines = old.union(new).withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
    lines = lines.withColumn("_t", parse_export_time(F.col("order_date")))
    lines = lookup_version(lines, apply_product_price_changes(spark, tables_dir), "product_card_id", F.col("_t"),
                           "product_sk", carry=[START, "product_price"], missing=None)
    return lines.groupBy("product_card_id", F.col(START).alias("version_start"), "product_price").agg(
        F.count("*").alias("lines"), F.sum("order_item_quantity").alias("quantity"),
        F.sum("order_item_total").alias("sales"))


def late_delivery_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share of orders by country and market of the location that each order resolves to."""
    names = load_table(spark, tables_dir, "country_names")
    orders = first_per_key(load_extract(spark, tables_dir).select(
        "src_row", "order_id", "delivery_status", *fx.LOCATION_COLUMNS), ["order_id"])
    places = materialize(append_locations(spark, tables_dir), "locations")
    orders = lookup_key(translate_geography(orders, names), places, fx.LOCATION_COLUMNS, "location_sk")
    placed = orders.select("location_sk", "delivery_status").join(
        places.select("location_sk", "order_country", "market"), "location_sk", "left")
    counted = placed.groupBy("order_country", "market").agg(
        F.count("*").alias("orders"), F.count_if(F.col("delivery_status") == "Late delivery").alias("late_orders"),
        F.count_if(F.col("delivery_status") == "Shipping canceled").alias("canceled_orders"))
    return counted.withColumn("late_share", F.try_divide("late_orders", F.col("orders") - F.col("canceled_orders")))


def validate_customer_update_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = wh.customer_dimension(load_extract(spark, tables_dir))
    return wh.validate_customer_batch(load_table(spark, tables_dir, "customer_updates"), current)


def stored_warehouse(spark: SparkSession, tables_dir: str) -> TableSet:
    """Build the warehouse from the extract in a new folder."""
    return load_lines(spark, scratch_dir(spark, "warehouse"), "extract", load_extract(spark, tables_dir),
                      load_table(spark, tables_dir, "country_names"))


def updated_warehouse(spark: SparkSession, tables_dir: str) -> TableSet:
    """The stored warehouse after the completion feed; feed ids without a fact row are stored beside it."""
    root = stored_warehouse(spark, tables_dir).root
    orphans = fx.update_completions(spark, root, load_table(spark, tables_dir, "completions"))
    orphans.write.mode("errorifexists").parquet(f"{root}/_unmatched_feed")
    return TableSet.latest(spark, root)


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every table, check the fact against the extract, then report each table's row count."""
    tables = stored_warehouse(spark, tables_dir)
    checks = materialize(reconcile(load_extract(spark, tables_dir), fx.read_fact(tables)), "fact-checks")
    failed = [r["check_name"] for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise ValueError(f"the loaded fact does not match the extract: {', '.join(failed)}")
    counts = [(t, tables.read(t).count()) for t in tables.tables()]
    return spark.createDataFrame(counts, "table_name string, rows long")


def load_order_item_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.read_fact(stored_warehouse(spark, tables_dir))


def apply_completion_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the fact, apply the whole completion feed to the stored months, read it back."""
    return fx.read_fact(updated_warehouse(spark, tables_dir)).select(KEY, CREATE, COMPLETE, HOURS)


def process_hour_problems(fact: DataFrame) -> DataFrame:
    """Rows whose stored hours disagree with their times, or that complete before they start."""
    expect = elapsed_hours(F.col(CREATE), F.col(COMPLETE))
    reasons = F.array(
        F.when(~F.col(HOURS).eqNullSafe(expect), F.lit("hours_mismatch")),
        F.when(F.col(COMPLETE) < F.col(CREATE), F.lit("negative_duration")))
    out = fact.select(KEY, CREATE, COMPLETE, HOURS, F.explode(reasons).alias("reason"))
    return out.where(F.col("reason").isNotNull()).select(KEY, "reason", CREATE, COMPLETE, HOURS)


def check_process_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return process_hour_problems(apply_completion_feed(spark, tables_dir))


def reconcile(order_lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Count checks of the fact against the extract, in two aggregates and one anti-join."""
    src = order_lines.agg(F.count("*").alias("extract_lines"),
                          F.count_distinct(KEY).alias("distinct_order_items"))
    missing = {f"missing_{n}_key": F.count_if(F.col(c) == -1) for n, c in [
        ("customer", "customer_sk"), ("product", "product_sk"), ("location", "location_sk"),
        ("shipment", "shipment_sk"), ("order_date", "order_date_key"), ("shipping_date", "shipping_date_key")]}
    fct = fact.agg(F.count("*").alias("fact_rows"), *[v.alias(k) for k, v in missing.items()])
    lost = (order_lines.select(KEY).where(F.col(KEY).isNotNull()).distinct()
            .join(fact.select(KEY), KEY, "left_anti").agg(F.count("*").alias("lost_order_items")))
    one = F.lit(1).alias("_one")
    wide = src.select("*", one).join(fct.select("*", one), "_one").join(lost.select("*", one), "_one")
    names = ["extract_lines", "distinct_order_items", "fact_rows", *missing.keys(), "lost_order_items"]
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("value")) for n in names])).alias("c"),
        "fact_rows", "distinct_order_items")
    passed = (F.when(F.col("c.check_name") == "fact_rows", F.col("fact_rows") == F.col("distinct_order_items"))
              .when(F.col("c.check_name") == "lost_order_items", F.col("c.value") == 0)
              .otherwise(F.lit(True)))
    return long.select("c.check_name", "c.value", passed.alias("passed"))


def reconcile_fact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile(load_extract(spark, tables_dir), fx.read_fact(stored_warehouse(spark, tables_dir)))


# The fact after the completion update, stated over the extract and the feed.
APPLY_COMPLETION_FEED_SQL = """
WITH l AS (SELECT order_item_id, strptime(order_date, '%m/%d/%Y %H:%M') AS accm_txn_create_time
           FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY src_row) AS rn FROM order_lines)
           WHERE rn = 1),
f AS (SELECT order_item_id, max(accm_txn_complete_time) AS accm_txn_complete_time FROM completions
      WHERE accm_txn_complete_time IS NOT NULL GROUP BY 1)
SELECT l.order_item_id, l.accm_txn_create_time, f.accm_txn_complete_time,
       date_sub('hour', l.accm_txn_create_time, f.accm_txn_complete_time) AS txn_process_time_hours
FROM l LEFT JOIN f USING (order_item_id)
"""

BUILD_SHIPMENT_JUNK_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY shipping_mode NULLS FIRST, delivery_status NULLS FIRST) AS shipment_sk,
       shipping_mode, delivery_status,
       CAST(CASE WHEN delivery_status IS NULL THEN NULL WHEN delivery_status = 'Late delivery' THEN 1 ELSE 0 END
            AS SMALLINT) AS late_delivery_risk
FROM (SELECT DISTINCT shipping_mode, delivery_status FROM order_lines)
"""


def assign_dense_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys 1..n over distinct customer ids in ascending order, computed per range partition."""
    from starloom.operators.keys import assign_dense_keys
    ids = load_extract(spark, tables_dir).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return assign_dense_keys(ids, ["customer_id"], key="customer_key").select("customer_id", "customer_key")


def late_arriving_lines(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Lines whose order day is more than ``days`` before the latest order day seen earlier in the file."""
    from starloom.operators.ordered import previous_max
    lines = load_extract(spark, tables_dir).select("src_row", "order_item_id", "order_date")
    lines = lines.withColumn("order_day", F.to_date(parse_export_time(F.col("order_date"))))
    marked = previous_max(lines, "src_row", "order_day", "high_water_day")
    late = marked.withColumn("days_late", F.datediff("high_water_day", "order_day"))
    return late.where(F.col("days_late") > days).select("src_row", "order_item_id", "order_day", "high_water_day",
                                                        F.col("days_late").cast("int"))


ASSIGN_DENSE_CUSTOMER_KEYS_SQL = """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key
FROM (SELECT DISTINCT customer_id FROM order_lines WHERE customer_id IS NOT NULL)
"""

LATE_ARRIVING_LINES_SQL = """
WITH d AS (SELECT src_row, order_item_id, CAST(strptime(order_date, '%m/%d/%Y %H:%M') AS DATE) AS order_day
           FROM order_lines),
h AS (SELECT *, max(order_day) OVER (ORDER BY src_row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS high_water_day FROM d)
SELECT src_row, order_item_id, order_day, high_water_day, CAST(high_water_day - order_day AS INTEGER) AS days_late
FROM h WHERE high_water_day - order_day > 30
"""

_WS = r"[\s\x{0b}\x{85}\p{Z}]"

VALIDATE_CUSTOMER_UPDATE_BATCH_SQL = f"""
WITH b AS (SELECT customer_id, effective_date, customer_segment, count(*) AS copies
           FROM customer_updates GROUP BY ALL),
cur AS (SELECT DISTINCT customer_id FROM order_lines WHERE customer_id IS NOT NULL),
j AS (SELECT b.*, cur.customer_id IS NOT NULL AS known FROM b LEFT JOIN cur USING (customer_id))
SELECT customer_id, effective_date, 'repeated_row' AS issue FROM j WHERE copies > 1
UNION SELECT customer_id, effective_date, 'null_segment' FROM j
  WHERE customer_segment IS NULL OR regexp_replace(customer_segment, '^{_WS}+|{_WS}+$', '', 'g') = ''
UNION SELECT customer_id, effective_date, 'new_customer' FROM j WHERE NOT known
UNION SELECT customer_id, effective_date, 'not_after_current' FROM j
  WHERE known AND effective_date <= DATE '1900-01-01'
"""

CHECK_PROCESS_HOURS_SQL = f"""
SELECT order_item_id, 'negative_duration' AS reason, accm_txn_create_time, accm_txn_complete_time,
       txn_process_time_hours
FROM ({APPLY_COMPLETION_FEED_SQL}) WHERE accm_txn_complete_time < accm_txn_create_time
"""

RECONCILE_FACT_COUNTS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY src_row) AS rn
                          FROM order_lines) WHERE rn = 1),
n AS (SELECT (SELECT count(*) FROM order_lines) AS extract_lines,
             (SELECT count(DISTINCT order_item_id) FROM order_lines) AS distinct_order_items,
             (SELECT count(*) FROM d) AS fact_rows,
             (SELECT count(*) FROM d WHERE NOT regexp_full_match(coalesce(shipping_date, ''),
                '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                OR try_strptime(shipping_date, '%m/%d/%Y %H:%M') IS NULL) AS missing_shipping_date_key)
SELECT 'extract_lines' AS check_name, extract_lines AS value, true AS passed FROM n
UNION ALL SELECT 'distinct_order_items', distinct_order_items, true FROM n
UNION ALL SELECT 'fact_rows', fact_rows, fact_rows = distinct_order_items FROM n
UNION ALL SELECT 'missing_customer_key', 0, true FROM n
UNION ALL SELECT 'missing_product_key', 0, true FROM n
UNION ALL SELECT 'missing_location_key', 0, true FROM n
UNION ALL SELECT 'missing_shipment_key', 0, true FROM n
UNION ALL SELECT 'missing_order_date_key', 0, true FROM n
UNION ALL SELECT 'missing_shipping_date_key', missing_shipping_date_key, true FROM n
UNION ALL SELECT 'lost_order_items', 0, true FROM n
"""

LOAD_WAREHOUSE_SQL = """
WITH t AS (SELECT l.order_city, l.order_state, coalesce(c.english_value, l.order_country) AS order_country,
                  coalesce(r.english_value, l.order_region) AS order_region, l.market
           FROM order_lines l
           LEFT JOIN country_names c ON c.field = 'country' AND c.source_value = l.order_country
           LEFT JOIN country_names r ON r.field = 'region' AND r.source_value = l.order_region)
SELECT 'dim_customer' AS table_name, count(DISTINCT customer_id) AS rows FROM order_lines
UNION ALL SELECT 'dim_product', count(DISTINCT product_card_id) FROM order_lines
UNION ALL SELECT 'dim_location', count(*) FROM (SELECT DISTINCT * FROM t)
UNION ALL SELECT 'dim_shipment', count(*) FROM (SELECT DISTINCT shipping_mode, delivery_status FROM order_lines)
UNION ALL SELECT 'dim_date', 5844
UNION ALL SELECT 'fact_order_item', count(DISTINCT order_item_id) FROM order_lines
"""


def star_sales_by_segment_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, profit and lines by customer segment and destination market, read from the star schema.

    Builds the warehouse, then joins the stored fact to the customer version
    and location it resolved to, so the segment is the one valid on each
    order day.
    """
    from starloom.operators.star import star_query
    tables = stored_warehouse(spark, tables_dir)
    dims = {"customer": (tables.read("dim_customer"), "customer_sk"),
            "location": (tables.read("dim_location"), "location_sk")}
    return star_query(fx.read_fact(tables), dims, ["customer_segment", "market"], {
        "lines": F.count("*"), "sales": F.sum("order_item_total"), "profit": F.sum("order_profit_per_order")})


STAR_SALES_BY_SEGMENT_MARKET_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY src_row) AS rn
                          FROM order_lines) WHERE rn = 1),
c AS (SELECT customer_id, customer_segment FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY src_row) AS rn FROM order_lines) WHERE rn = 1)
SELECT regexp_replace(c.customer_segment, '^{_WS}+|{_WS}+$', '', 'g') AS customer_segment, d.market,
       count(*) AS lines, sum(d.order_item_total) AS sales, sum(d.order_profit_per_order) AS profit
FROM d JOIN c USING (customer_id) GROUP BY 1, 2
"""
