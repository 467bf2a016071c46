"""Sources and sinks: round trips, range scans and malformed address lines."""

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from starloom.sources.relational import range_predicates, scan_in_ranges
from starloom.sources.tables import load_extract


@settings(max_examples=60, deadline=None)
@given(st.integers(-50, 50), st.integers(0, 80), st.integers(1, 12))
def test_range_predicates_cover_every_key_once(lo, span, parts):
    hi = lo + span
    preds = range_predicates("k", lo, hi, parts)
    for k in list(range(lo - 3, hi + 4)) + [None]:
        hits = 0
        for p in preds:
            if k is None:
                hits += "IS NULL" in p
                continue
            clauses = [c for c in p.split(" OR ") if "IS NULL" not in c]
            hits += any("IS NOT NULL" in c or all(eval(part.strip(), {}, {"k": k}) for part in c.split(" AND "))
                        for c in clauses)
        assert hits == 1, (k, preds)


def test_scan_in_ranges_returns_every_row_once(spark, sf_dir):
    df = load_extract(spark, sf_dir)
    got = scan_in_ranges(lambda: load_extract(spark, sf_dir), "src_row", 5)
    assert got.count() == df.count()
    assert got.select("src_row").distinct().count() == df.count()
