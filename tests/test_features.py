import math

import numpy as np
from quarry.functions.vectors import argmax_first, dense_from_sparse

from murmur import bucket


WORDS = ["", "a", "ab", "abc", "abcd", "abcde", "spark", "Word,", "中文", "😀", "café"]


def test_argmax_first(spark):
    df = spark.createDataFrame([(1, [1.0, 3.0, 3.0]), (2, [float("nan"), 5.0]), (3, [2.0, float("nan"), 4.0]),
                                (4, [-1.0]), (5, [])], "id long, a array<double>")
    best = argmax_first("a")
    got = {r.id: r.i for r in df.select("id", best["i"].alias("i")).collect()}
    assert got == {1: 1, 2: 0, 3: 2, 4: 0, 5: 0}


def test_dense_arrays_need_no_python_and_fill_gaps(spark):
    rows = [(0, [0, 2], [1.0, -2.0]), (1, [], []), (2, [4], [5.0]), (3, [0, 1, 2, 3, 4], [1.0, 2.0, 3.0, 4.0, 5.0]), (4, None, None)]
    df = spark.createDataFrame(rows, "id int, i array<int>, v array<double>").select("id", dense_from_sparse("i", "v", 5).alias("dense"))
    assert {r.id: r.dense for r in df.collect()} == {0: [1, 0, -2, 0, 0], 1: [0] * 5, 2: [0, 0, 0, 0, 5], 3: [1, 2, 3, 4, 5], 4: [0] * 5}
    assert "EvalPython" not in df._jdf.queryExecution().toString()
