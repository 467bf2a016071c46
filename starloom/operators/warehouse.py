"""Dimension builders for the order warehouse and the change batches they take."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import parse_export_time, split_street, strip
from starloom.operators import dimensional as dim
from starloom.operators.facts import LOCATION_COLUMNS
from starloom.operators.keys import assign_dense_keys, max_key
from starloom.operators.relational import first_per_key, translate_geography

CUSTOMER_TRACKED = ["customer_segment", "customer_street_name", "customer_house_number", "customer_city",
                    "customer_state", "customer_country", "customer_zipcode"]
CUSTOMER_NAMES = ["customer_first_name", "customer_last_name"]
CUSTOMER_COLUMNS = ["customer_id", "customer_first_name", "customer_last_name", "customer_segment",
                    "customer_street_name", "customer_house_number", "customer_city", "customer_state",
                    "customer_country", "customer_zipcode"]
PRODUCT_COLUMNS = ["product_card_id", "product_name", "product_price", "product_status", "category_id",
                   "category_name", "department_id", "department_name"]
PRODUCT_CARRY = ["category_id", "category_name", "department_id", "department_name"]


def _customer_rows(df: DataFrame) -> DataFrame:
    """Strip the segment and split the street into name and house number, unless it comes split."""
    df = df.withColumn("customer_segment", strip(F.col("customer_segment")))
    if "customer_street" not in df.columns:
        return df
    parts = split_street(F.col("customer_street"))
    return (df
            .withColumn("customer_street_name", parts["street_name"])
            .withColumn("customer_house_number", parts["house_number"]))


def customer_dimension(order_lines: DataFrame) -> DataFrame:
    """First load: one open version per customer from its first line."""
    columns = [c for c in [*CUSTOMER_COLUMNS, "customer_street"] if c in order_lines.columns]
    first = first_per_key(order_lines.select("src_row", *columns), ["customer_id"])
    return dim.initial_versions(_customer_rows(first), "customer_id", "customer_sk", CUSTOMER_COLUMNS)


def product_dimension(order_lines: DataFrame) -> DataFrame:
    """First load: one open version per product card, price rounded half up to cents."""
    first = first_per_key(order_lines.select("src_row", *PRODUCT_COLUMNS), ["product_card_id"])
    first = first.withColumn("product_price", F.round(F.col("product_price"), 2).cast("decimal(10,2)"))
    return dim.initial_versions(first, "product_card_id", "product_sk", PRODUCT_COLUMNS)


def customer_batch(updates: DataFrame) -> DataFrame:
    """A change batch as merge input: repeated rows once, stripped segment, split street."""
    return _customer_rows(updates.distinct()).select(*CUSTOMER_COLUMNS, "effective_date")


def apply_customer_batch(dim_customer: DataFrame, updates: DataFrame) -> DataFrame:
    return dim.scd2_merge(dim_customer, customer_batch(updates), "customer_id", "customer_sk",
                          CUSTOMER_TRACKED, CUSTOMER_NAMES)


def apply_product_batch(dim_product: DataFrame, updates: DataFrame) -> DataFrame:
    batch = updates.distinct().withColumn("product_price", F.col("product_price").cast("decimal(10,2)"))
    return dim.scd2_merge(dim_product, batch, "product_card_id", "product_sk", ["product_price"],
                          ["product_name", "product_status"], carry=PRODUCT_CARRY)


def add_unknown(dimension: DataFrame, first: DataFrame, key: str, sk: str) -> DataFrame:
    """``dimension`` with the versions of ``first`` whose key it lacks, keyed above its largest key."""
    fresh = first.where(F.col(key).isNotNull()).join(dimension.select(key), key, "left_anti")
    fresh = assign_dense_keys(fresh.drop(sk), [key], key=sk, start=max(max_key(dimension, sk), 0) + 1)
    return dimension.unionByName(fresh.select(*dimension.columns))


def location_members(order_lines: DataFrame, names: DataFrame) -> DataFrame:
    """The translated destination of every line."""
    return translate_geography(order_lines.select(*LOCATION_COLUMNS), names)


def append_locations(order_lines: DataFrame, names: DataFrame, before: dt.date) -> DataFrame:
    """Existing members are the destinations of orders before ``before``; the batch is all lines."""
    members = location_members(order_lines, names)
    # Compared as dates, so the cutoff never depends on the session time zone.
    early = order_lines.where(F.to_date(parse_export_time(F.col("order_date"))) < F.lit(before))
    old = location_members(early, names).distinct()
    existing = dim.assign_dense_keys_nulls_first(old, LOCATION_COLUMNS, "location_sk")
    return dim.append_members(existing, members, LOCATION_COLUMNS, "location_sk")


def location_dimension(order_lines: DataFrame, names: DataFrame) -> DataFrame:
    """All distinct translated destinations, each with a key."""
    members = location_members(order_lines, names).distinct()
    return dim.assign_dense_keys_nulls_first(members, LOCATION_COLUMNS, "location_sk")


def validate_customer_batch(updates: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Issues of a change batch, one row per distinct batch row and issue."""
    counted = updates.groupBy(*updates.columns).agg(F.count("*").alias("_copies"))
    current = dim_customer.where(F.col(dim.END).isNull()).select(
        "customer_id", F.col(dim.START).alias("_cur_start"))
    j = counted.join(current, "customer_id", "left")
    seg = strip(F.col("customer_segment"))
    issues = F.array(
        F.when(F.col("_copies") > 1, F.lit("repeated_row")),
        F.when(seg.isNull() | (seg == ""), F.lit("null_segment")),
        F.when(F.col("_cur_start").isNull(), F.lit("new_customer")),
        F.when(F.col("_cur_start").isNotNull() & (F.col("effective_date") <= F.col("_cur_start")),
               F.lit("not_after_current")))
    out = j.select("customer_id", "effective_date", F.explode(issues).alias("issue"))
    return out.where(F.col("issue").isNotNull()).distinct()


def segment_counts_as_of(dim_customer: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    v = dim.versions_as_of(dim_customer, dates, "customer_id", "customer_segment")
    return v.groupBy("as_of_date", F.col("customer_segment").alias("segment")).agg(
        F.count("*").alias("customers"))


def date_dimension(spark: SparkSession) -> DataFrame:
    return dim.date_dimension(spark)
