"""Source jobs: address files, workbook cells and workbook export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import conform as cf
from starloom.operators.entities import order_items
from starloom.session import materialize, scratch_dir
from starloom.sources import delimited as dl
from starloom.sources.tables import load_extract, load_table
from starloom.sources.workbook import write_workbooks

# Workbook order-item columns bound for integers, and their staging types.
ORDER_ITEM_INTEGERS = {"order_item_id": "bigint", "order_id": "bigint", "product_id_rfid": "bigint",
                       "order_item_quantity": "int"}
ORDER_ITEMS_SHEET = "OrderItems"


def parse_customer_address_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dl.parse_address_lines(load_table(spark, tables_dir, "address_lines"), "customer_addresses.txt")


def parse_order_address_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dl.parse_address_lines(load_table(spark, tables_dir, "address_lines"), "order_addresses.txt")


def load_code_page_file(spark: SparkSession, path: str, file_name: str, rejects_dir: str) -> DataFrame:
    """Typed rows of an address file in code page 1252, laid out as ``file_name``.

    Lines with a wrong number of fields or a key that is no whole number are
    written to ``rejects_dir`` with the reason.
    """
    fields, _ = dl.FILE_LAYOUTS[file_name]
    lines = dl.read_lines(spark, path, code_page_1252=True)
    dl.delimited_problems(lines, fields, {}, "line_text").write.mode("errorifexists").parquet(rejects_dir)
    return dl.parse_delimited(lines, fields, "line_text").drop("line_text")


def quarantine_address_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dl.quarantine_address_lines(load_table(spark, tables_dir, "address_lines"))


def conform_order_item_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cf.conform_numbers(load_table(spark, tables_dir, "order_item_cells"), ORDER_ITEM_INTEGERS)


def quarantine_order_item_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cf.numeric_problems(load_table(spark, tables_dir, "order_item_cells"), ORDER_ITEM_INTEGERS, "sheet_row")


def export_order_item_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every extract line's item columns as OrderItems workbooks; return the manifest."""
    items = order_items(load_extract(spark, tables_dir))
    manifest = write_workbooks(items, scratch_dir(spark, "order-item-workbooks"), ORDER_ITEMS_SHEET,
                               prefix="order_items")
    return materialize(manifest, "workbook-manifest")


_SPLIT = "string_split(regexp_replace(line_text, '\\r$', ''), '|')"

PARSE_CUSTOMER_ADDRESS_FILE_SQL = f"""
WITH s AS (SELECT line_id, {_SPLIT} AS f FROM address_lines
           WHERE file_name = 'customer_addresses.txt'
             AND regexp_replace(line_text, '\\r$', '') <> '{"|".join(dl.CUSTOMER_ADDRESS_FIELDS)}')
SELECT line_id, CAST(regexp_replace(f[1], '\\.0$', '') AS BIGINT) AS customer_id,
       nullif(f[2], '') AS customer_street_name, nullif(f[3], '') AS customer_house_number,
       nullif(f[4], '') AS customer_city, nullif(f[5], '') AS customer_zipcode,
       nullif(f[6], '') AS customer_state, nullif(f[7], '') AS customer_country
FROM s WHERE len(f) = 7 AND regexp_full_match(f[1], '[0-9]+(\\.0)?')
"""

PARSE_ORDER_ADDRESS_FILE_SQL = f"""
WITH s AS (SELECT line_id, {_SPLIT} AS f FROM address_lines
           WHERE file_name = 'order_addresses.txt'
             AND regexp_replace(line_text, '\\r$', '') <> '{"|".join(dl.ORDER_ADDRESS_FIELDS)}')
SELECT line_id, CAST(regexp_replace(f[1], '\\.0$', '') AS BIGINT) AS order_id,
       nullif(f[2], '') AS order_city, nullif(f[3], '') AS order_country, nullif(f[4], '') AS order_region,
       nullif(f[5], '') AS order_state, nullif(f[6], '') AS order_zipcode, nullif(f[7], '') AS market
FROM s WHERE len(f) = 7 AND regexp_full_match(f[1], '[0-9]+(\\.0)?')
"""

_CELL_CHECKS = " UNION ALL ".join(
    f"SELECT sheet_row, '{c}' AS column_name, {c} AS value, "
    f"CASE WHEN isnan({c}) OR isinf({c}) OR {c} < {lo!r} OR {c} {'>=' if t == 'bigint' else '>'} {hi!r} "
    f"THEN 'out_of_range' WHEN {c} <> floor({c}) THEN 'fractional' END AS reason FROM order_item_cells "
    f"WHERE {c} IS NOT NULL"
    for c, t in ORDER_ITEM_INTEGERS.items() for lo, hi in [cf.INT_RANGE[t]])

QUARANTINE_ORDER_ITEM_CELLS_SQL = f"SELECT * FROM ({_CELL_CHECKS}) WHERE reason IS NOT NULL"

CONFORM_ORDER_ITEM_CELLS_SQL = f"""
SELECT sheet_row, CAST(order_item_id AS BIGINT) AS order_item_id, CAST(order_id AS BIGINT) AS order_id,
       CAST(product_id_rfid AS BIGINT) AS product_id_rfid, CAST(order_item_quantity AS INTEGER) AS order_item_quantity,
       order_item_discount, order_item_discount_rate, product_price_before_discount, order_item_profit_ratio,
       order_item_total, order_profit_per_order
FROM order_item_cells WHERE sheet_row NOT IN (SELECT sheet_row FROM ({QUARANTINE_ORDER_ITEM_CELLS_SQL}))
"""


def _quarantine_sql() -> str:
    parts = []
    for name, (fields, limits) in dl.FILE_LAYOUTS.items():
        header = "|".join(fields)
        base = (f"(SELECT line_id, file_name, string_split(regexp_replace(line_text, '\\r$', ''), '|') AS f "
                f"FROM address_lines WHERE file_name = '{name}' "
                f"AND regexp_replace(line_text, '\\r$', '') <> '{header}')")
        parts.append(f"SELECT line_id, file_name, 'field_count' AS reason, NULL::VARCHAR AS column_name "
                     f"FROM {base} WHERE len(f) <> {len(fields)}")
        parts.append(f"SELECT line_id, file_name, 'bad_key', '{fields[0]}' FROM {base} WHERE len(f) = {len(fields)} "
                     f"AND NOT (regexp_full_match(f[1], '[0-9]+(\\.0)?') "
                     f"AND try_cast(regexp_replace(f[1], '\\.0$', '') AS BIGINT) IS NOT NULL)")
        for i, col in enumerate(fields):
            if col in limits:
                parts.append(f"SELECT line_id, file_name, 'too_long', '{col}' FROM {base} "
                             f"WHERE len(f) = {len(fields)} AND length(f[{i + 1}]) > {limits[col]}")
    return " UNION ALL ".join(parts)


QUARANTINE_ADDRESS_LINES_SQL = _quarantine_sql()
