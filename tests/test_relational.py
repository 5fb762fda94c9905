"""The generic table operators on small hand-built tables, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.functions.missing import is_missing_text
from shoplens.functions.stats import round_half_even
from shoplens.operators import relational as R


def test_orphan_rows_treats_null_keys_as_orphans(spark):
    child = spark.createDataFrame([("A", 1), ("Z", 2), (None, 3), ("a", 4), ("A ", 5)],
                                  "k string, v int")
    parent = spark.createDataFrame([("A",), ("A",), (None,)], "key string")
    got = sorted(r.v for r in R.orphan_rows(child, parent, "k", "key").collect())
    assert got == [2, 3, 4, 5]
    assert R.has_any_row(R.orphan_rows(child.where("k = 'A'"), parent, "k", "key")) \
        .collect()[0].has_dangling == 0


def test_describe_numeric(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    exact = R.describe_numeric(df, "x", exact=True).collect()[0]
    assert (exact.mean, exact.median, exact.min, exact.max, exact.n) == (4.0, 2.5, 1.0, 10.0, 4)
    assert exact.std == pytest.approx((50 / 3) ** 0.5)
    one = R.describe_numeric(df.limit(1), "x", exact=True).collect()[0]
    assert one.std is None and one.median == 1.0
    approx = R.describe_numeric(df, "x").collect()[0]
    assert approx.median in (2.0, 3.0)


def test_group_mean_count_skips_nan_and_null(spark):
    df = spark.createDataFrame([("A", 5.0), ("A", float("nan")), ("B", None), (None, 1.0)],
                               "k string, y double")
    got = {r.k: (r.mean, r["count"]) for r in R.group_mean_count(df, "k", "y").collect()}
    assert got == {"A": (5.0, 1), "B": (None, 0)}


def test_conditional_counts_and_sort(spark):
    df = spark.createDataFrame([("a", 2), ("b", 2), ("", 3), (None, 1)], "c string, n int")
    counts = R.conditional_counts(df, {"blank": F.col("c") == "", "null": F.col("c").isNull()})
    assert counts.collect()[0].asDict() == {"blank": 1, "null": 1}
    order = [r.c for r in R.sort_by_count(df.where("c IS NOT NULL"), "n", "c").collect()]
    assert order == ["", "a", "b"]


def test_null_percentages_rounds_half_even(spark):
    # 1 missing in 8 rows is 12.5%; 0.125 * 100 rounds to 12.5 exactly, then to 2 decimals.
    df = spark.createDataFrame([("NA",)] + [("x",)] * 7, "c string")
    rows = R.null_percentages(df, lambda d, c: is_missing_text(c), "t").collect()
    assert [(r.table_name, r.column_name, r.pct) for r in rows] == [("t", "c", 12.5)]
    values = [0.125, 1.015, 2.675, 0.5, -1.005]
    vals = spark.createDataFrame([(v,) for v in values], "v double")
    expected = [float(np.round(v, 2)) for v in values]
    assert [r[0] for r in vals.select(round_half_even("v")).collect()] == expected


@pytest.mark.parametrize("values", [[5.0], [1.0, 2.0], [3.0, 1.0, 2.0], [1.0, 1.0, 1.0, 9.0],
                                    [2.0, 2.0, 2.0, 2.0, 2.0], [float(i % 97) for i in range(5001)]])
def test_exact_median_matches_interpolated_median(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    assert R.exact_median(df, "x") == pytest.approx(float(np.median(values)))


def test_exact_median_of_nothing_is_null(spark):
    assert R.exact_median(spark.createDataFrame([(None,)], "x double"), "x") is None


def test_exact_median_narrows_until_the_slice_is_small(spark):
    values = [float((i * 7919) % 10_007) for i in range(20_001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert R.exact_median(df, "x", ranges=50) == float(np.median(values))


def test_exact_median_with_heavy_ties(spark):
    values = [1.0] * 3000 + [2.0] * 3001
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert R.exact_median(df, "x", ranges=10) == 2.0
    even = [1.0] * 3000 + [2.0] * 3000
    df2 = spark.createDataFrame([(v,) for v in even], "x double")
    assert R.exact_median(df2, "x", ranges=10) == 1.5
