"""What a task reads, holds or sends on stays small however large the table is."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

import numpy as np
import pandas as pd

from starloom.operators.checks import duplicate_keys
from starloom.operators.dependencies import _distinct_rows, kept_rows
from starloom.operators.entities import orders


def test_repeated_keys_are_compared_without_sending_their_rows(spark):
    rows = [(1, "a", None, 0.0), (1, "a", None, -0.0), (2, "a", None, 1.0), (2, None, "a", 1.0), (3, "a", "b", 1.0),
            (None, "c", "c", None), (None, "c", "c", None), (None, "c", "c", None), (4, None, "", 1.0), (4, None, None, 1.0)]
    found = duplicate_keys(spark.createDataFrame(rows, "id int, x string, y string, z double"), "id")
    assert {tuple(r) for r in found.collect()} == {(1, 2, True), (2, 2, False), (None, 3, True), (4, 2, False)}
    assert "Join" not in found._jdf.queryExecution().toString()


def test_rows_that_are_equal_in_some_columns_travel_once():
    block = np.array([[7, 7, -3, 7], [1, 1, 2, 5]])
    assert _distinct_rows(block).T.tolist() == [[7, 1, 2], [-3, 2, 1], [7, 5, 1]]
    rng = np.random.default_rng(5)
    for values in (4, 3000):
        a, b, times = rng.integers(0, values, 5000), rng.integers(0, values, 5000), rng.integers(1, 4, 5000)
        expected = kept_rows(np.repeat(a, times), np.repeat(b, times), values)
        commonest = pd.DataFrame({"a": np.repeat(a, times), "b": np.repeat(b, times)}).value_counts().groupby("a").max()
        assert kept_rows(a, b, values, times) == expected == commonest.sum()
