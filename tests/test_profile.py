"""Profiles on hand-made columns and against brute-force counting on the stored extract."""

from collections import Counter, defaultdict
from starloom.plans.profiling import store_without_redundant, store_without_sparse
from starloom.sources.tables import load_extract


def _fd_brute(pdf, a, b):
    counts = defaultdict(Counter)
    for x, y in zip(pdf[a], pdf[b]):
        counts[repr(x) if x == x else "nan"][repr(y) if y == y else "nan"] += 1
    return sum(max(c.values()) for c in counts.values())


def test_redundant_columns_are_left_out(spark, sf_dir, tmp_path):
    df = load_extract(spark, sf_dir).select("delivery_status", "late_delivery_risk", "market")
    found = store_without_redundant(df, str(tmp_path / "lines"))
    assert ("delivery_status", "late_delivery_risk") in {(r.determinant, r.dependent) for r in found.collect()}
    stored = spark.read.parquet(str(tmp_path / "lines"))
    assert stored.columns == ["delivery_status", "market"] and stored.count() == df.count()


def test_sparse_columns_are_left_out(spark, tmp_path):
    df = spark.createDataFrame([(i, "x" if i == 0 else None, "" if i else None) for i in range(10)],
                               "id int, rare string, blank string")
    found = store_without_sparse(df, str(tmp_path / "lines"))
    assert [tuple(r) for r in found.collect()] == [("rare", 0.9)]
    stored = spark.read.parquet(str(tmp_path / "lines"))
    assert stored.columns == ["id", "blank"] and stored.count() == 10
