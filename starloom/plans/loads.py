"""One warehouse kept over many loads: each adds to what the load before stored, and all history stays.

A load applies the change batches, adds members that the dimensions lack,
keys the new order lines against the changed dimensions, and then makes all
tables visible together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import late_flag, try_parse_export_time
from starloom.operators import facts as fx
from starloom.operators import warehouse as wh
from starloom.operators.completions import CREATE, KEY
from starloom.operators.dimensional import END, START, append_members, junk_dimension
from starloom.operators.relational import distinct_lines, lookup_version
from starloom.session import materialize, scratch_dir
from starloom.sources.snapshots import Piece, TableSet
from starloom.sources.tables import load_extract, load_table

#: The key by which the fact refers to each dimension.
DIMENSION_KEYS = {"dim_customer": "customer_sk", "dim_product": "product_sk", "dim_location": "location_sk",
                  "dim_shipment": "shipment_sk"}
#: The second night of :func:`run_successive_nights` ends before this day.
SECOND_NIGHT_ENDS = dt.date(2018, 7, 1)


def refuse_stale_changes(updates: DataFrame, dimension: DataFrame, key: str) -> None:
    """Stop if a change is not later than the current version of its key, before anything is applied."""
    current = dimension.where(F.col(END).isNull()).select(key, START)
    stale = updates.join(current, key).where(F.col("effective_date") <= F.col(START)).count()
    if stale:
        raise ValueError(f"{stale} changes by {key} are not after the current version; nothing was loaded")


def load_lines(spark: SparkSession, warehouse_dir: str, load: str, lines: DataFrame, names: DataFrame,
               customer_updates: DataFrame | None = None, product_updates: DataFrame | None = None) -> TableSet:
    """Add order lines and change batches to the warehouse under ``warehouse_dir``.

    The first load builds the dimensions from ``lines``.  Later ones apply the
    batches to the stored dimensions; customers, products, destinations and
    shipment combinations still unknown follow from ``lines``.  Stored
    versions and fact rows keep their keys, and only lines whose id the fact
    lacks are added.  Both batches are checked before either is applied.

    Nothing shows before all tables are written.  A ``load`` that is done is
    not repeated, so a job that stopped can simply run again.
    """
    tables = TableSet.latest(spark, warehouse_dir)
    if load in tables.loads:
        return tables
    first = not tables.pieces
    changes: dict[str, list[Piece]] = {}

    def store(table: str, rows: DataFrame) -> DataFrame:
        changes[table] = tables.write(table, rows)
        return tables.draft(changes).read(table)

    seen_customers, seen_products = wh.customer_dimension(lines), wh.product_dimension(lines)
    customers = seen_customers if first else tables.read("dim_customer")
    products = seen_products if first else tables.read("dim_product")
    if customer_updates is not None:
        refuse_stale_changes(customer_updates, customers, "customer_id")
    if product_updates is not None:
        refuse_stale_changes(product_updates, products, "product_card_id")
    if customer_updates is not None:
        customers = materialize(wh.apply_customer_batch(customers, customer_updates), "customers-changed")
    if product_updates is not None:
        products = materialize(wh.apply_product_batch(products, product_updates), "products-changed")
    if not first:
        customers = wh.add_unknown(customers, seen_customers, "customer_id", "customer_sk")
        products = wh.add_unknown(products, seen_products, "product_card_id", "product_sk")
    customers, products = store("dim_customer", customers), store("dim_product", products)
    if first:
        places = store("dim_location", wh.location_dimension(lines, names))
        shipments = store("dim_shipment", junk_dimension(lines))
        store("dim_date", wh.date_dimension(spark))
        new = lines
    else:
        places = store("dim_location", append_members(
            tables.read("dim_location"), wh.location_members(lines, names), fx.LOCATION_COLUMNS, "location_sk")
            .drop("is_new"))
        shipments = store("dim_shipment", append_members(
            tables.read("dim_shipment"), lines, ["shipping_mode", "delivery_status"], "shipment_sk").drop("is_new")
            .withColumn("late_delivery_risk", late_flag(F.col("delivery_status"))))
        new = lines.where(F.col(KEY).isNotNull()).join(tables.read(fx.FACT).select(KEY), KEY, "left_anti")
    changes[fx.FACT] = fx.add_rows(tables, fx.load_fact(new, names, customers, products, places, shipments))
    return tables.commit(changes, load)


def table_counts(tables: TableSet) -> dict[str, tuple[int, int | None]]:
    """For the dimensions and the fact: rows, and for dimensions the fact rows whose key finds none of them."""
    counts: dict[str, tuple[int, int | None]] = {}
    for table, key in DIMENSION_KEYS.items():
        used = tables.read(fx.FACT).groupBy(key).agg(F.count("*").alias("n"))
        lost = used.join(tables.read(table), key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        counts[table] = (tables.read(table).count(), lost)
    counts[fx.FACT] = (tables.read(fx.FACT).count(), None)
    return counts


def run_successive_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the extract, then the next one in two nights with the changes of each, and log what every night added."""
    names, following = load_table(spark, tables_dir, "country_names"), load_table(spark, tables_dir, "next_order_lines")
    batches = [load_table(spark, tables_dir, t) for t in ("customer_updates", "product_updates")]
    ends = F.lit(SECOND_NIGHT_ENDS)
    early = F.coalesce(F.to_date(try_parse_export_time(F.col("order_date"))) < ends, F.lit(False))
    nights = [(load_extract(spark, tables_dir), None, None),
              (following.where(early), *[b.where(F.col("effective_date") < ends) for b in batches]),
              (following.where(~early), *[b.where(F.col("effective_date") >= ends) for b in batches])]
    warehouse_dir = scratch_dir(spark, "warehouse")
    log, before = [], {}
    for night, (lines, customers, products) in enumerate(nights, start=1):
        counts = table_counts(load_lines(spark, warehouse_dir, f"night {night}", lines, names, customers, products))
        log += [(night, t, n - before.get(t, 0), n, lost) for t, (n, lost) in counts.items()]
        before = {t: n for t, (n, _) in counts.items()}
    return spark.createDataFrame(
        log, "night int, table_name string, rows_added bigint, rows bigint, facts_without_row bigint")


def warehouse_of_both_extracts(spark: SparkSession, tables_dir: str, customer_changes: bool = True) -> TableSet:
    """The warehouse after the extract and the following one, with the changes in between."""
    names, warehouse_dir = load_table(spark, tables_dir, "country_names"), scratch_dir(spark, "warehouse")
    load_lines(spark, warehouse_dir, "extract", load_extract(spark, tables_dir), names)
    return load_lines(spark, warehouse_dir, "next extract", load_table(spark, tables_dir, "next_order_lines"), names,
                      load_table(spark, tables_dir, "customer_updates") if customer_changes else None,
                      load_table(spark, tables_dir, "product_updates"))


def load_next_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the following extract into the stored warehouse and show the versions that every fact row points to."""
    tables = warehouse_of_both_extracts(spark, tables_dir)
    need = ["src_row", KEY, "customer_id", "product_card_id"]
    old = distinct_lines(load_extract(spark, tables_dir).select(*need))
    new = load_table(spark, tables_dir, "next_order_lines").select(*need).where(F.col(KEY).isNotNull())
    new = distinct_lines(new.join(old.select(KEY), KEY, "left_anti").select(*need))
    sources = [df.drop("src_row").withColumn("loaded_from", F.lit(name))
               for df, name in [(old, "order_lines"), (new, "next_order_lines")]]
    fact = fx.read_fact(tables).select(F.col(KEY).alias("_line"), "customer_sk", "product_sk")
    joined = sources[0].unionByName(sources[1]).join(fact, F.col(KEY).eqNullSafe(F.col("_line")))
    joined = joined.join(tables.read("dim_customer").select(
        "customer_sk", F.col(START).alias("customer_version_start"), "customer_segment"), "customer_sk", "left")
    joined = joined.join(tables.read("dim_product").select(
        "product_sk", F.col(START).alias("product_version_start"), "product_price"), "product_sk", "left")
    return joined.select(KEY, "loaded_from", "customer_id", "customer_version_start", "customer_segment",
                         "product_card_id", "product_version_start", "product_price")


def correct_customer_history(tables: TableSet, updates: DataFrame) -> tuple[TableSet, DataFrame]:
    """Apply changes that arrive after orders they affect, and point those fact rows to the right version.

    Only months with a row that moves are written anew, and the dimension and
    the fact change together.  Returns the new tables and the moved rows.
    """
    old = tables.read("dim_customer")
    pieces = tables.write("dim_customer", wh.apply_customer_batch(old, updates))
    new = tables.draft({"dim_customer": pieces}).read("dim_customer")
    # A customer with one version has all its rows there, so only those of the others can move.
    several = new.groupBy("customer_id").agg(F.count("*").alias("n")).where("n > 1").select("customer_id")
    before = old.join(several, "customer_id", "left_semi").select(
        "customer_id", F.col("customer_sk").alias("old_sk"), F.col("customer_segment").alias("old_segment"))
    rows = tables.read(fx.FACT).select(KEY, F.col("customer_sk").alias("old_sk"), CREATE, fx.PARTITION)
    found = lookup_version(rows.join(before, "old_sk"), new, "customer_id", F.col(CREATE), "customer_sk",
                           carry=["customer_segment", START])
    moved = materialize(found.where("customer_sk <> old_sk").select(
        KEY, "customer_id", F.to_date(CREATE).alias("order_day"), "old_segment",
        F.col("customer_segment").alias("new_segment"), F.col(START).alias("new_version_start"), "customer_sk",
        fx.PARTITION), "moved-rows")
    changes = {"dim_customer": pieces}
    months = fx.months_of(moved)
    if months:
        stored = tables.read(fx.FACT, months)
        keys = moved.select(F.col(KEY).alias("_line"), F.col("customer_sk").alias("_new_sk"))
        changed = stored.join(keys, F.col(KEY).eqNullSafe(F.col("_line")), "left").withColumn(
            "customer_sk", F.coalesce("_new_sk", "customer_sk")).select(*stored.columns)
        changes[fx.FACT] = fx.replace_months(tables, months, changed)
    return tables.commit(changes), moved.drop("customer_sk", fx.PARTITION)


def apply_late_customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact rows that point to another customer version once late changes have arrived."""
    tables = warehouse_of_both_extracts(spark, tables_dir, customer_changes=False)
    return correct_customer_history(tables, load_table(spark, tables_dir, "customer_updates"))[1]


def sales_by_segment_then_and_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by the segment customers had on the order day and the one they have now."""
    tables = warehouse_of_both_extracts(spark, tables_dir)
    # One row per version first: the fact is joined as sums, not row by row.
    sums = tables.read(fx.FACT).groupBy("customer_sk").agg(
        F.count("*").alias("lines"), F.sum("order_item_total").alias("sales"),
        F.sum("order_profit_per_order").alias("profit"))
    versions = tables.read("dim_customer")
    then = versions.select("customer_sk", "customer_id", F.col("customer_segment").alias("segment_then"))
    current = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col(START).desc()))
    now = (versions.where(F.col(END).isNull()).withColumn("_n", current).where("_n = 1")
           .select("customer_id", F.col("customer_segment").alias("segment_now")))
    totals = {c: F.sum(c).alias(c) for c in ("lines", "sales", "profit")}
    by_customer = (sums.join(then, "customer_sk", "left").join(now, "customer_id", "left")
                   .groupBy("segment_then", "segment_now", "customer_id").agg(*totals.values()))
    return by_customer.groupBy("segment_then", "segment_now").agg(
        F.count("customer_id").alias("customers"), *totals.values())
