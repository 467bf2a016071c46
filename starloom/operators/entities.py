"""Splitting the wide extract into its nine entity sources.

Every entity except order items keeps the whole first line (smallest
``src_row``) of its key, NULLs included, so values are never combined across
lines.  Order items keep every line, repeated exports included.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import format_by_year, normalize_mixed_date, parse_export_time, split_street, try_parse_export_time
from starloom.operators.emails import first_customers, generate_emails
from starloom.operators.relational import attach, first_per_key
from starloom.schema import ENTITY_COLUMNS
from starloom.session import materialize

#: Takes order lines, a key and columns; gives the columns of each key's first line, and ``src_row``.
FirstLines = Callable[[DataFrame, str, list[str]], DataFrame]


def _first(order_lines: DataFrame, key: str, cols: list[str]) -> DataFrame:
    need = ["src_row"] + [c for c in cols if c != "src_row"]
    return first_per_key(order_lines.select(*need), [key])


def stored_first_lines(order_lines: DataFrame) -> FirstLines:
    """First lines of customers and orders, found once and stored for all entities and emails made from them."""
    columns = {"customer_id": ["customer_id", "customer_first_name", "customer_last_name", "customer_segment",
                               "customer_password", "customer_street", "customer_city", "customer_zipcode",
                               "customer_state", "customer_country"],
               "order_id": list(dict.fromkeys(c for key, cols in ENTITY_COLUMNS.values() if key == "order_id"
                                              for c in cols))}
    stored = {key: materialize(_first(order_lines, key, cols), f"first-{key}") for key, cols in columns.items()}

    def first(lines: DataFrame, key: str, cols: list[str]) -> DataFrame:
        if key not in stored:
            return _first(lines, key, cols)
        return stored[key].select("src_row", *[c for c in cols if c != "src_row"])

    return first


def customer_streets(order_lines: DataFrame) -> DataFrame:
    """``(customer_id, customer_street_name, customer_house_number)`` from each first line."""
    c = _first(order_lines, "customer_id", ["customer_id", "customer_street"])
    parts = split_street(F.col("customer_street"))
    return c.select("customer_id", parts["street_name"].alias("customer_street_name"),
                    parts["house_number"].alias("customer_house_number"))


def customers(order_lines: DataFrame, emails: DataFrame | None = None, with_emails: bool = True,
              first: FirstLines = _first) -> DataFrame:
    """Customer source: names, segment, masked password and generated email.

    With ``with_emails=False`` the email column is left empty, for uses that
    never read it (such as reassembling order lines).
    """
    cols = ENTITY_COLUMNS["customers"][1]
    if emails is None and with_emails:
        emails = generate_emails(first_customers(order_lines))
    if emails is None:
        emails = order_lines.select("customer_id", F.lit("").alias("customer_email")).limit(0)
    base = first(order_lines, "customer_id", [c for c in cols if c != "customer_email"])
    return attach(base, emails, "customer_id", "customer_email", "").select(*cols)


def customer_addresses(order_lines: DataFrame, first: FirstLines = _first) -> DataFrame:
    """Customer address source with the street split into name and house number."""
    c = first(order_lines, "customer_id", ["customer_id", "customer_street", "customer_city",
                                            "customer_zipcode", "customer_state", "customer_country"])
    parts = split_street(F.col("customer_street"))
    c = (c.withColumn("customer_street_name", parts["street_name"])
         .withColumn("customer_house_number", parts["house_number"]))
    return c.select(*ENTITY_COLUMNS["customer_addresses"][1])


def departments(order_lines: DataFrame, first: FirstLines = _first) -> DataFrame:
    cols = ENTITY_COLUMNS["departments"][1]
    return first(order_lines, "department_id", cols).select(*cols)


def categories(order_lines: DataFrame, first: FirstLines = _first) -> DataFrame:
    cols = ENTITY_COLUMNS["categories"][1]
    return first(order_lines, "category_id", cols).select(*cols)


def products(order_lines: DataFrame, first: FirstLines = _first) -> DataFrame:
    cols = ENTITY_COLUMNS["products"][1]
    return first(order_lines, "product_card_id", cols).select(*cols)


def orders(order_lines: DataFrame, first: FirstLines = _first) -> DataFrame:
    """Order source: the first line's money values and the year-dependent order date text."""
    cols = ENTITY_COLUMNS["orders"][1]
    o = first(order_lines, "order_id", cols)
    o = o.withColumn("order_date", format_by_year(parse_export_time(F.col("order_date"))))
    return o.select(*cols)


def order_addresses(order_lines: DataFrame, first: FirstLines = _first) -> DataFrame:
    cols = ENTITY_COLUMNS["order_addresses"][1]
    return first(order_lines, "order_id", cols).select(*cols)


def shipments(order_lines: DataFrame, first: FirstLines = _first) -> DataFrame:
    """Shipment source with the shipping date parsed leniently (NULL when unreadable)."""
    cols = ENTITY_COLUMNS["shipments"][1]
    s = first(order_lines, "order_id", cols)
    return s.withColumn("shipping_date", try_parse_export_time(F.col("shipping_date"))).select(*cols)


def order_items(order_lines: DataFrame) -> DataFrame:
    """Every line's item columns, repeated exports included."""
    return order_lines.select(*ENTITY_COLUMNS["order_items"][1])


def split_entities(order_lines: DataFrame, emails: DataFrame | None = None,
                   with_emails: bool = True, first: FirstLines = _first) -> dict[str, DataFrame]:
    """All nine entity sources of one extract."""
    return {
        "customers": customers(order_lines, emails, with_emails, first),
        "customer_addresses": customer_addresses(order_lines, first),
        "departments": departments(order_lines, first),
        "categories": categories(order_lines, first),
        "products": products(order_lines, first),
        "orders": orders(order_lines, first),
        "order_addresses": order_addresses(order_lines, first),
        "shipments": shipments(order_lines, first),
        "order_items": order_items(order_lines),
    }


def assemble_lines(ent: dict[str, DataFrame]) -> DataFrame:
    """Reassemble order lines from entity sources by many-to-one left joins.

    Items join their order by ``order_id``, the order its customer by
    ``order_customer_id``, the item its product by ``product_id_rfid``, the
    product its category and the category its department.  Each dimension-like
    side has one row per key, so no join multiplies rows.
    """
    items = ent["order_items"].select("order_item_id", "order_id", "product_id_rfid")
    orders_ = ent["orders"].select("order_id", "order_customer_id")
    cust = ent["customers"].select(F.col("customer_id").alias("_cid"), "customer_segment")
    caddr = ent["customer_addresses"].select(F.col("customer_id").alias("_aid"), "customer_city")
    prod = ent["products"].select(F.col("product_card_id"), F.col("category_id").alias("_cat"))
    cat = ent["categories"].select(F.col("category_id").alias("_cat2"), "category_name",
                                   F.col("department_id").alias("_dep"))
    dep = ent["departments"].select(F.col("department_id").alias("_dep2"), "department_name")
    oaddr = ent["order_addresses"].select(F.col("order_id").alias("_oa"), "market")
    ship = ent["shipments"].select(F.col("order_id").alias("_os"), "shipping_mode")

    df = items.join(orders_, "order_id", "left")
    df = df.join(cust, df["order_customer_id"] == cust["_cid"], "left")
    df = df.join(caddr, df["_cid"] == caddr["_aid"], "left")
    df = df.join(prod, df["product_id_rfid"] == prod["product_card_id"], "left")
    df = df.join(cat, df["_cat"] == cat["_cat2"], "left")
    df = df.join(dep, df["_dep"] == dep["_dep2"], "left")
    df = df.join(oaddr, df["order_id"] == oaddr["_oa"], "left")
    df = df.join(ship, df["order_id"] == ship["_os"], "left")
    return df.select(
        "order_item_id", "order_id", F.col("_cid").alias("customer_id"), "customer_segment",
        "customer_city", "product_card_id", "category_name", "department_name", "market",
        "shipping_mode")


def lines_of_staging(staged: dict[str, DataFrame], sparse: Collection[tuple[str, str]] = ()) -> DataFrame:
    """Order lines as the warehouse loads them, joined from the nine staging tables.

    Joins follow :func:`assemble_lines`.  An item whose order, customer or
    product was rejected stays, with NULLs in their columns.  Empty texts
    count as NULL.  Columns named in ``sparse`` as (staging table, column)
    stay empty.  ``order_time`` and ``shipping_time`` come typed, and the late
    flag is left to the shipment dimension.
    """

    def table(name: str, *columns: str) -> DataFrame:
        kinds = dict(staged[name].dtypes)
        return staged[name].select(*[
            (F.lit(None).cast(kinds[c]) if (name, c) in sparse else
             F.nullif(F.col(c), F.lit("")) if kinds[c] == "string" else F.col(c)).alias(c) for c in columns])

    items = table("stg_order_items", "order_item_id", "order_id", "product_id_rfid", "order_item_quantity",
                  "order_item_discount", "order_item_total", "order_profit_per_order", "product_price_before_discount")
    # Exports of the same line are equal; a hash tells them apart from others in the same way at any time.
    items = (items.withColumn("src_row", F.xxhash64(*items.columns))
             .withColumn("sales_amount", F.col("product_price_before_discount") * F.col("order_item_quantity"))
             .withColumnRenamed("product_id_rfid", "product_card_id"))
    orders_ = table("stg_order", "order_id", "order_customer_id", "order_date").select(
        "order_id", F.col("order_customer_id").alias("customer_id"),
        normalize_mixed_date(F.col("order_date")).cast("timestamp_ntz").alias("order_time"))
    customers_ = table("stg_customer", "customer_id", "customer_first_name", "customer_last_name", "customer_segment")
    homes = table("stg_customer_address", "customer_id", "customer_street_name", "customer_house_number",
                  "customer_city", "customer_state", "customer_country", "customer_zipcode")
    products_ = table("stg_product", "product_card_id", "category_id", "product_name", "product_price",
                      "product_status")
    categories_ = table("stg_category", "category_id", "category_name", "department_id")
    departments_ = table("stg_department", "department_id", "department_name")
    places = table("stg_order_address", "order_id", "order_city", "order_state", "order_country", "order_region",
                   "market")
    shipments_ = table("stg_shipment", "order_id", "shipping_mode", "delivery_status", "shipping_date")
    return (items.join(orders_, "order_id", "left").join(customers_.join(homes, "customer_id", "left"),
                                                         "customer_id", "left")
            .join(products_.join(categories_, "category_id", "left").join(departments_, "department_id", "left"),
                  "product_card_id", "left")
            .join(places, "order_id", "left")
            .join(shipments_.withColumnRenamed("shipping_date", "shipping_time"), "order_id", "left"))
