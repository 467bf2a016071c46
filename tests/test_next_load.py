"""Loading the following extract keeps history, and declared keys are checked across all sources."""

import datetime as dt

from starloom.operators import checks
from starloom.plans import loads, quality


def test_next_extract_extends_the_fact_and_keeps_versions(spark, sf_dir, duck):
    rows = [r.asDict() for r in loads.load_next_extract(spark, sf_dir).collect()]
    old = {r[0] for r in duck.execute("SELECT DISTINCT order_item_id FROM order_lines").fetchall()}
    first = duck.execute("""SELECT order_item_id, customer_id, product_card_id, round(product_price, 2),
                                   strptime(order_date, '%m/%d/%Y %H:%M')::DATE FROM next_order_lines
                            QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY src_row) = 1""").fetchall()
    new = {r[0]: r[1:] for r in first if r[0] not in old}
    sold = {r[0] for r in duck.execute("SELECT DISTINCT product_card_id FROM order_lines").fetchall()}
    changed = {p: (start, float(price)) for p, start, price in duck.execute(
        """SELECT product_card_id, min(effective_date), min_by(product_price, effective_date)
           FROM product_updates GROUP BY 1""").fetchall()}
    assert new and sorted(r["order_item_id"] for r in rows) == sorted([*old, *new])
    for r in rows:
        assert r["loaded_from"] == ("order_lines" if r["order_item_id"] in old else "next_order_lines")
        if r["order_item_id"] in old:
            assert r["customer_version_start"] == r["product_version_start"] == dt.date(1900, 1, 1)
        else:
            customer, product, price, day = new[r["order_item_id"]]
            assert (r["customer_id"], r["product_card_id"]) == (customer, product)
            # The extract states the price of the order day, so it must be that of the version found.  A product
            # that a price change names first has that price from the start.
            if product not in sold and product in changed and day < changed[product][0]:
                price = changed[product][1]
            assert float(r["product_price"]) == price, (product, day)


def test_key_violations_count_rows(spark):
    child = spark.createDataFrame([(1.0,), (1.0,), (2.5,), (None,), (float("nan"),), (3.0,)], "k double")
    parent = spark.createDataFrame([(1,), (2,), (None,)], "id bigint")
    assert tuple(checks.count_primary_key_violations(child, "k").first()) == (6, 3)
    assert tuple(checks.count_foreign_key_violations(child, "k", parent, "id").first()) == (6, 3)


def test_declared_keys(spark, sf_dir, duck):
    found = {(r["table_name"], r["column_name"], r["kind"]): (r["rows"], r["violating_rows"])
             for r in quality.check_declared_keys(spark, sf_dir).collect()}
    assert len(found) == 14
    repeated = duck.execute("""SELECT (SELECT count(*) FROM order_item_cells), coalesce(sum(n), 0)::BIGINT FROM
        (SELECT count(*) AS n FROM order_item_cells GROUP BY order_item_id HAVING n > 1 OR order_item_id IS NULL)""")
    assert found["order_items", "order_item_id", "primary"] == repeated.fetchone()
    customers = duck.execute("SELECT count(DISTINCT customer_id) FROM order_lines").fetchone()[0]
    assert found["customers", "customer_id", "primary"] == (customers, 0)
