"""Business queries over the order lines: sales, delivery, customers, products.

All take DataFrames and return DataFrames; the jobs in
:mod:`starloom.plans.analytics` bind them to stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import elapsed_days, elapsed_hours, parse_export_time, strip
from starloom.operators.completions import latest_completions
from starloom.operators.relational import distinct_lines, first_per_key, translate


def with_order_time(df: DataFrame, name: str = "order_time") -> DataFrame:
    """Add the strictly parsed order time; an unreadable ``order_date`` fails the job."""
    return df.withColumn(name, parse_export_time(F.col("order_date")))


def first_orders(order_lines: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ``order_id`` from its first line, limited to ``cols``."""
    need = ["src_row", "order_id"] + [c for c in cols if c not in ("src_row", "order_id")]
    return first_per_key(order_lines.select(*need), ["order_id"])


def completion_hours_by_year_segment(order_lines: DataFrame, feed: DataFrame) -> DataFrame:
    lines = distinct_lines(order_lines.select("src_row", "order_item_id", "order_date", "customer_segment"))
    lines = with_order_time(lines)
    done = latest_completions(feed)
    df = lines.join(done, "order_item_id", "left").withColumn(
        "hours", elapsed_hours(F.col("order_time"), F.col("accm_txn_complete_time")))
    return (df.groupBy(F.year("order_time").alias("order_year"), strip(F.col("customer_segment")).alias("segment"))
            .agg(F.count("*").alias("lines"),
                 F.count("accm_txn_complete_time").alias("completed_lines"),
                 F.avg("hours").alias("avg_process_hours"),
                 F.count_if(F.col("hours") < 0).alias("negative_lines")))


def sales_by_market_month(order_lines: DataFrame) -> DataFrame:
    lines = distinct_lines(order_lines.select(
        "src_row", "order_item_id", "order_id", "order_date", "market", "order_item_quantity",
        "order_item_total", "order_item_discount", "order_profit_per_order"))
    lines = with_order_time(lines)
    return (lines.groupBy("market", F.trunc(F.to_date("order_time"), "month").alias("order_month"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count("*").alias("lines"),
                 F.sum("order_item_quantity").cast("bigint").alias("quantity"),
                 F.sum("order_item_total").alias("sales"),
                 F.sum("order_item_discount").alias("discount"),
                 F.sum("order_profit_per_order").alias("profit")))


def late_delivery_rate_by_mode_market(order_lines: DataFrame) -> DataFrame:
    o = first_orders(order_lines, ["shipping_mode", "market", "delivery_status"])
    agg = o.groupBy("shipping_mode", "market").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("delivery_status") == "Late delivery").alias("late_orders"),
        F.count_if(F.col("delivery_status") == "Shipping canceled").alias("canceled_orders"))
    denom = F.col("orders") - F.col("canceled_orders")
    return agg.withColumn("late_share", F.when(denom != 0, F.col("late_orders") / denom))


def profit_rollup_department_category(order_lines: DataFrame) -> DataFrame:
    """Category rows, department subtotals and a grand total in one ``rollup``."""
    lines = distinct_lines(order_lines.select(
        "src_row", "order_item_id", "department_name", "category_name", "order_item_total",
        "order_profit_per_order"))
    r = lines.rollup("department_name", "category_name").agg(
        F.grouping_id().alias("_gid"),
        F.count("*").alias("lines"),
        F.sum("order_item_total").alias("sales"),
        F.sum("order_profit_per_order").alias("profit"))
    level = F.when(F.col("_gid") == 0, "category").when(F.col("_gid") == 1, "department").otherwise("total")
    return r.select(level.alias("level"), "department_name", "category_name", "lines", "sales", "profit",
                    F.when(F.col("sales") != 0, F.col("profit") / F.col("sales")).alias("margin"))


def top_products_by_sales_per_year(order_lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products of each order year by sales; the limit is the report itself."""
    lines = distinct_lines(order_lines.select(
        "src_row", "order_item_id", "order_date", "product_card_id", "order_item_total", "order_item_quantity"))
    lines = with_order_time(lines)
    per = lines.groupBy(F.year("order_time").alias("order_year"), "product_card_id").agg(
        F.sum("order_item_total").alias("sales"),
        F.sum("order_item_quantity").cast("bigint").alias("quantity"))
    w = Window.partitionBy("order_year").orderBy(F.col("sales").desc(), F.col("product_card_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    names = first_per_key(order_lines.select("src_row", "product_card_id", "product_name"), ["product_card_id"])
    out = ranked.join(names.select("product_card_id", "product_name"), "product_card_id", "left")
    return out.select("order_year", F.col("rank").cast("int"), "product_card_id", "product_name", "sales", "quantity")


def customer_purchase_summary(order_lines: DataFrame) -> DataFrame:
    lines = distinct_lines(order_lines.select("src_row", "order_item_id", "order_id", "customer_id",
                                              "order_date", "order_item_total"))
    lines = with_order_time(lines)
    agg = lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("lines"),
        F.sum("order_item_total").alias("spend"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"))
    return agg.withColumn("active_days", elapsed_days(F.col("first_order_time"), F.col("last_order_time")))


def customer_reorder_gaps(order_lines: DataFrame) -> DataFrame:
    """Gaps between consecutive orders per customer, ordered by time then order id.

    The predecessor comes from a range-partitioned scan in (customer, time,
    order) order, so the shared walk-in account is split over many tasks.
    """
    from starloom.operators.ordered import previous_in_group
    o = with_order_time(first_orders(order_lines, ["customer_id", "order_date"])).select(
        "customer_id", "order_id", "order_time")
    o = previous_in_group(o, "customer_id", ["order_time", "order_id"], ["order_id", "order_time"])
    return o.where(F.col("previous_order_id").isNotNull()).select(
        "customer_id", "order_id", "previous_order_id",
        elapsed_hours(F.col("previous_order_time"), F.col("order_time")).alias("gap_hours"))


def cancellation_share_by_region(order_lines: DataFrame, names: DataFrame) -> DataFrame:
    o = first_orders(order_lines, ["order_region", "order_status"])
    o = translate(o, names, "order_region", "region")
    agg = o.groupBy("order_region").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("order_status") == "CANCELED").alias("canceled"),
        F.count_if(F.col("order_status") == "SUSPECTED_FRAUD").alias("suspected_fraud"))
    return (agg.withColumn("canceled_share", F.col("canceled") / F.col("orders"))
            .withColumn("fraud_share", F.col("suspected_fraud") / F.col("orders")))


def shipping_delay_distribution(order_lines: DataFrame) -> DataFrame:
    o = first_orders(order_lines, ["shipping_mode", "delivery_status", "actual_shipping_days",
                                   "scheduled_shipping_days"])
    o = o.where(~F.col("delivery_status").eqNullSafe("Shipping canceled"))
    o = o.withColumn("delay_days", (F.col("actual_shipping_days") - F.col("scheduled_shipping_days")).cast("int"))
    counts = o.groupBy("shipping_mode", "delay_days").agg(F.count("*").alias("orders"))
    w = Window.partitionBy("shipping_mode")
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(w))


def discount_band_profitability(order_lines: DataFrame) -> DataFrame:
    lines = distinct_lines(order_lines.select(
        "src_row", "order_item_id", "order_item_discount_rate", "order_item_total", "order_profit_per_order",
        "order_item_profit_ratio"))
    return lines.groupBy(F.col("order_item_discount_rate").alias("discount_rate")).agg(
        F.count("*").alias("lines"),
        F.sum("order_item_total").alias("sales"),
        F.sum("order_profit_per_order").alias("profit"),
        F.avg("order_item_profit_ratio").alias("avg_profit_ratio"),
        F.count_if(F.col("order_profit_per_order") < 0).alias("loss_lines"))


def approx_distinct_customers_by_market_month(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per group; ``rsd`` 0.01 keeps the error well inside 5%."""
    lines = with_order_time(order_lines.select("market", "order_date", "customer_id"))
    return lines.groupBy("market", F.trunc(F.to_date("order_time"), "month").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"),
        F.count("*").alias("lines"))


def approx_process_hour_quantiles(order_lines: DataFrame, feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style ``percentile_approx`` per shipping mode (rank error 1/accuracy)."""
    lines = with_order_time(distinct_lines(order_lines.select("src_row", "order_item_id", "order_date",
                                                              "shipping_mode")))
    done = latest_completions(feed)
    df = lines.join(done, "order_item_id", "inner").withColumn(
        "hours", elapsed_hours(F.col("order_time"), F.col("accm_txn_complete_time")))
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy("shipping_mode").agg(F.count("*").alias("completed_lines"), q.alias("_q"))
    return agg.select("shipping_mode", "completed_lines",
                      F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"),
                      F.col("_q")[2].cast("bigint").alias("p99"))
