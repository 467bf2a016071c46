"""Reports: retention against SQL, late-delivery rates by their laws, and XML documents that give every text back."""

import math
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from starloom.operators.rates import backed_off_rate
from starloom.operators.star import subtotals_with_distinct
from starloom.plans import analytics, profiling, reporting
from starloom.plans.profiling import profile_tables
from starloom.session import scratch_dir
from starloom.sources.reports import read_xml_reports, write_xml_reports
from tests.conftest import assert_same_rows


def test_retention(spark, sf_dir, duck):
    assert_same_rows(reporting.customer_cohort_retention(spark, sf_dir), duck, reporting.CUSTOMER_COHORT_RETENTION_SQL)


def test_late_orders_are_foretold_as_well_as_by_shipping_mode(spark, mid_dir, duck):
    got = {r.order_id: r.late_probability for r in reporting.predict_late_orders(spark, mid_dir).collect()}
    duck.execute(f"CREATE OR REPLACE TEMP VIEW o AS FROM '{mid_dir}/order_lines.parquet' "
                 "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_row) = 1")
    new = duck.execute(f"""
        SELECT order_id, delivery_status = 'Late delivery', coalesce(share, (SELECT avg((delivery_status =
          'Late delivery')::INT) FROM o)) FROM (FROM '{mid_dir}/next_order_lines.parquet'
          WHERE order_id NOT IN (SELECT order_id FROM o)
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_row) = 1)
        LEFT JOIN (SELECT shipping_mode, avg((delivery_status = 'Late delivery')::INT) AS share FROM o GROUP BY 1)
        USING (shipping_mode)""").fetchall()
    assert len(got) == len(new) >= 500

    def loss(p, late):
        return -math.log(max(p if late else 1 - p, 1e-15))

    assert sum(loss(got[i], late) for i, late, _ in new) <= 1.05 * sum(loss(share, late) for _, late, share in new)


def test_rates_keep_the_order_of_groups(spark):
    seen = spark.createDataFrame([("a", "x", 1)] + [("b", "x", 0)] * 40 + [("b", None, 0)] * 3, "m string, r string, late int")
    ask = spark.createDataFrame([("a", "x"), ("a", "new"), ("b", "x"), ("b", None), ("new", "x"), (None, None)],
                                "m string, r string")
    rates = {(r.m, r.r): r.rate for r in backed_off_rate(seen, F.col("late") == 1, ask, ["m", "r"]).collect()}
    assert len(rates) == 6 and all(0 <= p <= 1 for p in rates.values())
    assert min(p for (m, _), p in rates.items() if m == "a") > max(p for (m, _), p in rates.items() if m != "a")
    empty = backed_off_rate(seen.limit(0), F.col("late") == 1, ask, ["m", "r"]).collect()
    assert {r.rate for r in empty} == {0.5}


def test_xml_reports_give_every_text_back(spark):
    # Made-up values with everything that markup, readers or parsers could change.
    texts = [" é ", "<b>&amp;</b>", "a\r\nb\n", "\x00\x01\x1f\x7f\x85", '"\\u0041"', "￾￿", "]]>", "😀", "null", "\t"]
    table = spark.createDataFrame([(t, i) for i, t in enumerate(texts)] + [(None, 1)], "t string, n int")
    path = write_xml_reports(profile_tables({"first": table, "second": table.select("n")}), scratch_dir(spark, "xml"))
    found = read_xml_reports(spark, path)
    values = found.where("table_name = 'first' AND column_name = 't' AND request = 'value_distribution'").collect()
    assert sorted(r.value for r in values) == sorted(texts) and {r.value_count for r in values} == {1}
    documents = [r[0] for r in spark.read.text(path, wholetext=True).select("value").collect()]
    requests = [{f.findtext("request") for f in ElementTree.fromstring(d.encode()).iter("finding")} for d in documents]
    assert len(documents) == 2 and max(map(len, requests)) >= 6


@pytest.mark.parametrize("column", ["order_item_id", "customer_city", "order_item_total", "order_zipcode"])
def test_approximate_profile_within_its_bounds(spark, mid_dir, column):
    row = {r.column_name: r for r in profiling.approximate_column_profile(spark, mid_dir).collect()}[column]
    values = sorted(r[0] for r in spark.read.parquet(f"{mid_dir}/order_lines.parquet").select(column).dropna().collect())
    assert abs(row.distinct_estimate - len(set(values))) <= 0.05 * len(set(values))
    for q, found in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        if found is not None:
            low, high = sum(v < found for v in values), sum(v <= found for v in values)
            assert low - 0.01 * len(values) <= q * len(values) <= high + 0.01 * len(values)


def test_approximate_reports_within_their_bounds(spark, mid_dir, duck):
    lines = f"'{mid_dir}/order_lines.parquet'"
    exact = {r[:2]: r[2:] for r in duck.execute(
        f"""SELECT market, date_trunc('month', strptime(order_date, '%m/%d/%Y %H:%M'))::DATE, count(*),
            count(DISTINCT customer_id) FROM {lines} GROUP BY ALL""").fetchall()}
    got = analytics.approx_distinct_customers_by_market_month(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, customers = exact[r.market, r.order_month]
        assert r.lines == rows and abs(r.customers_estimate - customers) <= 0.05 * customers
    hours = {}
    for mode, h in duck.execute(
            f"""SELECT shipping_mode, date_sub('hour', strptime(order_date, '%m/%d/%Y %H:%M'), t) FROM (FROM {lines}
                QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY src_row) = 1)
                JOIN (SELECT order_item_id, max(accm_txn_complete_time) AS t FROM '{mid_dir}/completions.parquet'
                      GROUP BY 1 HAVING t IS NOT NULL) USING (order_item_id)""").fetchall():
        hours.setdefault(mode, []).append(h)
    for r in analytics.approx_process_hour_quantiles(spark, mid_dir).collect():
        values = hours.pop(r.shipping_mode)
        assert r.completed_lines == len(values)
        for q, found in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = sum(v < found for v in values), sum(v <= found for v in values)
            assert low - 0.01 * len(values) <= q * len(values) <= high + 0.01 * len(values)
    assert not hours


def test_cells_give_the_customers_of_every_subtotal(spark, sf_dir, duck):
    got = {r.grouped_by: r for r in reporting.estimate_cube_customers(spark, sf_dir).collect()
           if r.grouped_by in ("", "market") and r.market in (None, "LATAM")}
    for grouped_by, where in (("", "true"), ("market", "market = 'LATAM'")):
        lines, customers = duck.execute(f"""SELECT count(*), count(DISTINCT customer_id) FROM (FROM order_lines
            QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY src_row) = 1) WHERE {where}""").fetchone()
        assert got[grouped_by].lines == lines
        assert abs(got[grouped_by].customers_estimate - customers) <= max(1, 0.02 * customers)


def test_distinct_subtotals_are_aggregated_without_their_values(spark):
    rows = spark.createDataFrame([(1, "a", "x", 1), (1, "a", "y", 2), (1, None, "x", 4), (2, "a", "x", 8), (None, "b", "x", 16)],
                                 "id int, p string, q string, n long")
    found = subtotals_with_distinct(rows, ["p", "q"], ["n"], "id", "ids").select("grouped_by", "p", "q", "ids", "n")
    assert {tuple(r) for r in found.collect()} == {
        ("", None, None, 2, 31), ("p", "a", None, 2, 11), ("p", None, None, 1, 4), ("p", "b", None, 0, 16),
        ("q", None, "x", 2, 29), ("q", None, "y", 1, 2), ("p,q", "a", "x", 2, 9), ("p,q", "a", "y", 1, 2),
        ("p,q", None, "x", 1, 4), ("p,q", "b", "x", 0, 16)}
