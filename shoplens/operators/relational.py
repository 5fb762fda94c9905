"""Generic table operators the reports are composed of.

Each takes DataFrames and column names and returns a lazy DataFrame built from built-in plans
(anti-joins, partial aggregations, generators), so they run unchanged at any scale; the one
exception, :func:`exact_median`, runs a few bounded passes and returns a number.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.missing import nan_to_null


def orphan_rows(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Rows of ``child`` whose ``fk`` matches no ``parent.pk``. NULL keys never match, so a
    child row with a NULL key is always an orphan. The parent's keys are joined as they are:
    made distinct first, they would keep Spark from splitting a hot key."""
    keys = parent.select(F.col(pk).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.join(keys, child[fk] == keys["__parent_key"], "left_anti")


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, lookup_key: str, how: str = "left") -> DataFrame:
    """``rows`` joined with a table that holds one row per key; no column name may be on both sides.

    Such a table comes out of a grouping and is partitioned by its key already. Spark would reuse
    that and could then split no hot key of ``rows``. Comparing the keys' bytes makes both sides
    shuffle for this join, which adaptive execution can split. NULL keys match nothing.
    """
    return rows.join(lookup, F.col(key).cast("binary") == F.col(lookup_key).cast("binary"), how)


def has_any_row(df: DataFrame, name: str = "has_dangling") -> DataFrame:
    """One row holding 1 if ``df`` has any row, else 0; stops reading at the first row found."""
    return df.limit(1).agg(F.count(F.lit(1)).alias(name))


def group_mean_count(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per non-null key: mean and count of the non-missing values of ``col`` (NaN as NULL)."""
    value = nan_to_null(col)
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.avg(value).alias("mean"), F.count(value).alias("count")))


def conditional_counts(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One row with, for each named predicate, the number of rows where it holds."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n)
                    for n, p in predicates.items()])


def null_percentages(df: DataFrame, is_missing: Callable[[DataFrame, str], Column],
                     table_name: str) -> DataFrame:
    """Percent (0-100) of missing fields in every column, as (table_name, column_name, pct).

    One aggregation computes every column's share; the one-row result is then unpivoted.
    """
    shares = df.agg(*[F.try_divide(100 * F.count_if(is_missing(df, c)), F.count(F.lit(1))).alias(c)
                      for c in df.columns])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("pct"))
                               for c in df.columns]))
    return (shares.select(rows.alias("e"))
            .select(F.lit(table_name).alias("table_name"), "e.column_name", "e.pct"))


# Ranges of about equal row counts in which the exact median ranks values side by side.
MEDIAN_RANGES = 1_000


def exact_median(df: DataFrame, col: str, ranges: int = MEDIAN_RANGES) -> float | None:
    """The exact interpolated median of the non-NULL values of ``col``.

    Equal values are counted once. A quantile sketch cuts the values into ranges; the ranges' row
    counts tell which one or two hold the middle ranks, and running counts inside those find them.
    The result does not depend on how well the sketch cuts.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    cuts = values.agg(F.percentile_approx("v", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    if cuts is None:
        return None
    splits = [-math.inf, *sorted({c for c in cuts if math.isfinite(c)}), math.inf]
    counted = (Bucketizer(splits=splits, inputCol="v", outputCol="range")
               .transform(values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))))
    sizes = dict(counted.groupBy("range").agg(F.sum("c")).collect())
    n, before, starts = sum(sizes.values()), 0, {}
    for r in sorted(sizes):
        starts[r], before = before, before + sizes[r]
    ranks = ((n + 1) // 2, n // 2 + 1)
    holding = [max(r for r in starts if starts[r] < rank) for rank in ranks]
    running = F.sum("c").over(Window.partitionBy("range").orderBy("v"))
    upto = counted.where(F.col("range").isin(holding)).select("v", "range", running.alias("upto"))
    low, high = upto.agg(*[F.min(F.when((F.col("range") == r) & (F.col("upto") >= rank - starts[r]), F.col("v")))
                           for r, rank in zip(holding, ranks)]).first()
    return (low + high) / 2.0


def describe_numeric(df: DataFrame, col: str, exact: bool = False,
                     accuracy: int = 10_000) -> DataFrame:
    """Mean, sample standard deviation, median, minimum, maximum and count of the non-NULL
    values of ``col`` (callers map NaN and other missing forms to NULL first).

    ``exact`` gives the interpolated median from :func:`exact_median` (computed eagerly, in
    bounded passes); otherwise a mergeable quantile sketch with relative rank error
    ``1 / accuracy``.
    """
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    if exact:
        median = F.lit(exact_median(values, "v")).cast("double")
    else:
        median = F.percentile_approx("v", 0.5, accuracy)
    return values.agg(F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                      median.alias("median"), F.min("v").alias("min"), F.max("v").alias("max"),
                      F.count(F.lit(1)).alias("n"))


def sort_by_count(df: DataFrame, count_col: str, tie_col: str) -> DataFrame:
    """Largest count first; ties by ``tie_col`` ascending (code-point order for text)."""
    return df.orderBy(F.desc(count_col), F.asc(tie_col))
