"""Reports over the stored star schema and the order baskets, with DuckDB statements of what each returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import parse_export_time
from starloom.operators import facts as fx
from starloom.operators.completions import COMPLETE, CREATE
from starloom.operators.rates import backed_off_rate
from starloom.operators.relational import first_per_key
from starloom.operators.star import store_cells, subtotals_of_cells, subtotals_with_distinct
from starloom.plans.analytics import DISTINCT_LINES_SQL, ORDER_TIME
from starloom.plans.warehouse import APPLY_COMPLETION_FEED_SQL, stored_warehouse, updated_warehouse
from starloom.session import materialize, scratch_dir
from starloom.sources.snapshots import TableSet
from starloom.sources.tables import load_extract, load_table

CUBE_COLUMNS = ["order_year", "market", "customer_segment", "department_name"]


def cube_lines(tables: TableSet) -> DataFrame:
    """The fact with the columns of the sales cube."""
    lines = fx.read_fact(tables).withColumn("order_year", F.year(CREATE))
    for table, key, column in [("dim_location", "location_sk", "market"),
                               ("dim_customer", "customer_sk", "customer_segment"),
                               ("dim_product", "product_sk", "department_name")]:
        lines = lines.join(tables.read(table).select(key, column), key, "left")
    return lines


def build_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by order year, market, customer segment and department, with every subtotal.

    Lines are added up per order first, so the cube multiplies orders and not lines.
    """
    orders = cube_lines(stored_warehouse(spark, tables_dir)).groupBy(*CUBE_COLUMNS, "order_id").agg(
        F.count("*").alias("lines"), F.sum("order_item_quantity").alias("quantity"),
        F.sum("order_item_total").alias("sales"), F.sum("order_profit_per_order").alias("profit"))
    cube = subtotals_with_distinct(materialize(orders, "order-cells"), CUBE_COLUMNS,
                                   ["lines", "quantity", "sales", "profit"], "order_id", "orders")
    return cube.select("grouped_by", *CUBE_COLUMNS, "orders", "lines", "quantity", "sales", "profit")


def estimate_cube_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, sales and the estimated number of customers of every subtotal of the sales cube.

    The cube's finest cells are stored with a sketch of their customers.  All
    subtotals come from these cells, however many lines lie behind them.
    """
    tables = stored_warehouse(spark, tables_dir)
    lines = cube_lines(tables).join(tables.read("dim_customer").select("customer_sk", "customer_id"), "customer_sk",
                                    "left")
    path = store_cells(lines, CUBE_COLUMNS, {"lines": F.lit(1), "sales": F.col("order_item_total")}, "customer_id",
                       scratch_dir(spark, "sales-cells"))
    return subtotals_of_cells(spark.read.parquet(path), CUBE_COLUMNS, "customers_estimate")


def open_order_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines created, completed and still open at the end of each day, by market.

    A line raises the backlog on its first day and lowers it on the day it is
    completed; one running total per market over the calendar gives the rest.
    """
    tables = updated_warehouse(spark, tables_dir)
    places = tables.read("dim_location").select("location_sk", "market")
    lines = (fx.read_fact(tables).join(places, "location_sk", "left")
             .select("market", F.to_date(CREATE).alias("created"), F.to_date(COMPLETE).alias("completed")))
    waits = F.col("completed").isNull() | (F.col("completed") > F.col("created"))
    one, zero = F.lit(1), F.lit(0)
    events = F.array(
        F.struct(F.col("created").alias("day"), one.alias("created_lines"), zero.alias("completed_lines"),
                 F.when(waits, 1).otherwise(0).alias("change")),
        F.struct(F.col("completed").alias("day"), zero.alias("created_lines"), one.alias("completed_lines"),
                 F.when(waits, -1).otherwise(0).alias("change")))
    measures = ["created_lines", "completed_lines", "change"]
    daily = materialize(lines.select("market", F.explode(events).alias("e")).select("market", "e.*")
                        .where("day IS NOT NULL").groupBy("market", "day").agg(*[F.sum(m).alias(m) for m in measures]),
                        "daily-events")
    first, last = daily.where("created_lines > 0").agg(F.min("day"), F.max("day")).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    calendar = daily.select("market").distinct().select("market", F.explode(F.sequence(first, last)).alias("day"))
    full = (daily.unionByName(calendar, allowMissingColumns=True).groupBy("market", "day")
            .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures]))
    so_far = Window.partitionBy("market").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (full.withColumn("open_lines", F.sum("change").over(so_far)).where(F.col("day").between(first, last))
            .select("market", "day", "created_lines", "completed_lines", "open_lines"))


def orders_of_both_extracts(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Each order once, from its first line in the extract, or in the next one if the first lacks it.

    ``is_next`` tells the orders that only the next extract has.
    """
    need = ["src_row", "order_id", *columns]
    both = load_extract(spark, tables_dir).select(*need, F.lit(False).alias("is_next")).union(
        load_table(spark, tables_dir, "next_order_lines").select(*need, F.lit(True).alias("is_next")))
    return first_per_key(both, ["order_id"], ["is_next", "src_row"]).drop("src_row")


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each month from then on."""
    orders = orders_of_both_extracts(spark, tables_dir, ["customer_id", "order_date"])
    month = F.trunc(parse_export_time(F.col("order_date")), "month").alias("month")
    # One row per customer and month: a customer with very many orders weighs no more than others.
    active = materialize(orders.where("customer_id IS NOT NULL").select("customer_id", month).distinct(),
                         "active-months")
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    counts = active.join(first, "customer_id").groupBy("cohort_month", "month").agg(F.count("*").alias("active"))
    counts = materialize(counts, "cohorts")
    last = counts.agg(F.max("month")).first()[0]
    sizes = counts.where("month = cohort_month").select(
        "cohort_month", F.col("active").alias("cohort_customers"),
        F.explode(F.sequence("cohort_month", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month"))
    months = F.months_between("month", "cohort_month").cast("int")
    return (sizes.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", months.alias("months_since"), "cohort_customers",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active_customers"))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_customers")))


def predict_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each new order is to be delivered late, from what is known when it is placed."""
    known = ["shipping_mode", "market", "order_region"]
    orders = materialize(orders_of_both_extracts(spark, tables_dir, [*known, "delivery_status"]), "orders")
    late = F.col("delivery_status") == "Late delivery"
    rated = backed_off_rate(orders.where("NOT is_next"), late, orders.where("is_next").select("order_id", *known), known)
    return rated.select("order_id", F.col("rate").alias("late_probability"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance they do (``lift``)."""
    lines = load_extract(spark, tables_dir).select("order_id", "product_card_id").where("order_id IS NOT NULL")
    baskets = materialize(lines.distinct(), "baskets")
    all_orders = baskets.select("order_id").distinct().count()
    held = baskets.where("product_card_id IS NOT NULL")
    a, b = [held.select("order_id", F.col("product_card_id").alias(f"product_{s}")) for s in "ab"]
    pairs = (a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count("*").alias("orders_together")))
    for s in "ab":
        pairs = pairs.join(held.groupBy(F.col("product_card_id").alias(f"product_{s}"))
                           .agg(F.count("*").alias(f"orders_{s}")), f"product_{s}")
    lift = (F.col("orders_together").cast("double") * F.lit(all_orders)
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


_WS = r"[\s\x{0b}\x{85}\p{Z}]"

BUILD_SALES_CUBE_SQL = f"""
WITH c AS (SELECT customer_id, regexp_replace(customer_segment, '^{_WS}+|{_WS}+$', '', 'g') AS segment
           FROM order_lines QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_row) = 1),
p AS (SELECT product_card_id, department_name AS department FROM order_lines
      QUALIFY row_number() OVER (PARTITION BY product_card_id ORDER BY src_row) = 1),
j AS (SELECT CAST(year({ORDER_TIME}) AS INTEGER) AS order_year, d.market, c.segment AS customer_segment,
             p.department AS department_name, d.order_id, d.order_item_quantity, d.order_item_total,
             d.order_profit_per_order
      FROM {DISTINCT_LINES_SQL} d LEFT JOIN c USING (customer_id) LEFT JOIN p USING (product_card_id))
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CUBE_COLUMNS)}) AS grouped_by,
       {", ".join(CUBE_COLUMNS)}, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum(order_item_quantity)::BIGINT AS quantity, sum(order_item_total) AS sales,
       sum(order_profit_per_order) AS profit
FROM j GROUP BY CUBE ({", ".join(CUBE_COLUMNS)})
"""

OPEN_ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH f AS (SELECT d.market, CAST(u.accm_txn_create_time AS DATE) AS created,
                  CAST(u.accm_txn_complete_time AS DATE) AS completed
           FROM ({APPLY_COMPLETION_FEED_SQL}) u JOIN {DISTINCT_LINES_SQL} d USING (order_item_id)),
days AS (SELECT CAST(unnest(generate_series(min(created), max(created), INTERVAL 1 DAY)) AS DATE) AS day FROM f)
SELECT f.market, days.day, count(*) FILTER (WHERE created = day) AS created_lines,
       count(*) FILTER (WHERE completed = day) AS completed_lines,
       count(*) FILTER (WHERE created <= day AND (completed IS NULL OR completed > day)) AS open_lines
FROM f, days GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_card_id AS p FROM order_lines),
n AS (SELECT p, count(*) AS orders FROM b GROUP BY 1),
t AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.p < y.p GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_lines) / (na.orders * nb.orders) AS lift
FROM t JOIN n na ON na.p = product_a JOIN n nb ON nb.p = product_b
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', strptime(order_date, '%m/%d/%Y %H:%M'))::DATE AS month
           FROM (SELECT *, 0 AS e FROM order_lines UNION ALL BY NAME SELECT *, 1 AS e FROM next_order_lines)
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY e, src_row) = 1),
c AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY 1),
m AS (SELECT cohort_month, unnest(generate_series(cohort_month, (SELECT max(month) FROM o), INTERVAL 1 MONTH))::DATE
             AS month, n FROM (SELECT cohort_month, count(*) AS n FROM c GROUP BY 1))
SELECT m.cohort_month, CAST(date_diff('month', m.cohort_month, m.month) AS INTEGER) AS months_since,
       m.n AS cohort_customers, count(DISTINCT a.customer_id) AS active_customers,
       count(DISTINCT a.customer_id) / m.n AS retention
FROM m LEFT JOIN (SELECT customer_id, month, cohort_month FROM o JOIN c USING (customer_id)) a
  ON a.cohort_month = m.cohort_month AND a.month = m.month
GROUP BY m.cohort_month, m.month, m.n
"""
