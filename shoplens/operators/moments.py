"""Statistics over review/catalogue pairs without materialising the pairs.

Many reports pair every review with every catalogue row of the same key. Reviews are heavily
skewed (one product can hold a tenth or more of them), so instead of joining row by row, reviews
are first reduced per key to moment sums (count, sum, centred second moment). The per-key table
has one row per key, the join is then skew-free, and each catalogue row contributes its key's
moments to whatever group it belongs to. Pooled mean, variance and Pearson correlation follow
from the standard decomposition of a sum of squares into within-key and between-key parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.missing import nan_to_null


def review_moments(reviews: DataFrame, rating: Column | None = None) -> DataFrame:
    """Per non-null review key: n_reviews, n_rated, sum_rating and m2_rating (the centred sum
    of squares of the present ratings, computed with Spark's stable variance aggregate)."""
    r = nan_to_null("overall") if rating is None else rating
    return (reviews.where(F.col("asin").isNotNull())
            .select("asin", r.alias("rating"))
            .groupBy("asin")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count("rating").alias("n_rated"),
                 F.sum("rating").alias("sum_rating"),
                 F.coalesce(F.var_pop("rating") * F.count("rating"), F.lit(0.0))
                 .alias("m2_rating")))


def pooled_rating_aggs(prefix: str = "") -> list[Column]:
    """Aggregates over rows carrying per-key moments: n_reviews, n_rated, mean and sample
    variance of the pooled ratings (NULL below one / two ratings)."""
    n = F.sum("n_rated")
    s = F.sum("sum_rating")
    between = F.sum(F.when(F.col("n_rated") > 0,
                           F.col("sum_rating") * F.col("sum_rating") / F.col("n_rated")))
    m2 = F.sum("m2_rating") + between - F.try_divide(s * s, n)
    return [
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias(prefix + "n_reviews"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias(prefix + "n_rated"),
        F.try_divide(s, n).alias(prefix + "mean_rating"),
        F.when(n > 1, F.greatest(m2, F.lit(0.0)) / (n - 1)).alias(prefix + "var_rating"),
    ]


def pooled_pearson(x: str | Column) -> tuple[Column, Column]:
    """(n_pairs, Pearson r) between a per-row value ``x`` (NaN already NULL) and the pooled
    ratings of each row's key. Rows with NULL ``x`` or no rating contribute nothing; r is NULL
    below two pairs or when either side is constant."""
    x = F.col(x) if isinstance(x, str) else x
    has = x.isNotNull() & (F.col("n_rated") > 0)
    w = F.when(has, F.col("n_rated"))
    n = F.sum(w)
    sx = F.sum(F.when(has, x * F.col("n_rated")))
    sxx = F.sum(F.when(has, x * x * F.col("n_rated")))
    sy = F.sum(F.when(has, F.col("sum_rating")))
    syy_within = F.sum(F.when(has, F.col("m2_rating")))
    syy_between = F.sum(F.when(has, F.col("sum_rating") * F.col("sum_rating") / F.col("n_rated")))
    sxy = F.sum(F.when(has, x * F.col("sum_rating")))
    cxx = sxx - F.try_divide(sx * sx, n)
    cyy = syy_within + syy_between - F.try_divide(sy * sy, n)
    cxy = sxy - F.try_divide(sx * sy, n)
    # Centred sums of a constant column can hold rounding noise, so constants are told by value.
    mean = F.when(has, F.col("sum_rating") / F.col("n_rated"))
    x_const = (F.min(F.when(has, x)) == F.max(F.when(has, x))) | (cxx <= 0)
    y_const = ((F.min(mean) == F.max(mean)) & (syy_within == 0)) | (cyy <= 0)
    r = F.when((n > 1) & ~x_const & ~y_const,
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cxy / F.sqrt(cxx * cyy))))
    return F.coalesce(n, F.lit(0)).cast("bigint"), r
