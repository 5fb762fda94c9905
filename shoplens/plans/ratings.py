"""Per-product rating statistics and the catalogue-wide rating summary.

Reviews are aggregated per product key *before* they meet the catalogue, so the join sees one
row per reviewed key however skewed the reviews are (one product can hold a tenth of them);
the partial aggregation runs map-side, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.relational import group_mean_count
from shoplens.functions.stats import pearson
from shoplens.functions.nested import best_sales_rank


def review_rating_stats(reviews: DataFrame) -> DataFrame:
    """Per non-null review key: meanRating (NaN as NULL) and countRating (non-null ratings)."""
    return (group_mean_count(reviews, "asin", "overall")
            .withColumnRenamed("mean", "meanRating").withColumnRenamed("count", "countRating"))


def product_rating_stats(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per catalogue row (repeats kept) with the mean rating and rating count of its
    reviews. No matching review: both NULL; reviews but no rating: meanRating NULL, count 0."""
    return (products.select("asin")
            .join(review_rating_stats(reviews), "asin", "left")
            .select("asin", "meanRating", "countRating"))


def rating_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row summarising meanRating and countRating over every catalogue row.

    numNulls_countRating deliberately repeats numNulls_meanRating: a product whose ratings are
    all missing has a count of 0 (entering the count's mean) yet is reported as a null rating.
    """
    stats = product_rating_stats(reviews, products)
    null_mean = F.count_if(F.col("meanRating").isNull())
    return stats.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg("meanRating").alias("mean_meanRating"),
        F.var_samp("meanRating").alias("variance_meanRating"),
        null_mean.alias("numNulls_meanRating"),
        F.avg("countRating").alias("mean_countRating"),
        F.var_samp("countRating").alias("variance_countRating"),
        null_mean.alias("numNulls_countRating"),
    )


def rank_rating_correlation(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Correlation of each catalogue row's best (smallest) sales rank with its mean rating.

    Means are rounded to 12 places: the mean of many ratings of 4.1 can differ from 4.1 in its last
    digits, and products rated alike must count as constant.
    """
    rated = (products.select("asin", best_sales_rank("salesRank").alias("best_rank"))
             .join(review_rating_stats(reviews).select("asin", "meanRating"), "asin", "left")
             .where(F.col("best_rank").isNotNull() & F.col("meanRating").isNotNull()))
    return rated.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        pearson(F.col("best_rank").cast("double"), F.round("meanRating", 12)).alias("correlation"),
    )


PRODUCT_RATING_STATS_SQL = """
WITH r AS (
  SELECT asin,
         avg(CASE WHEN NOT isnan(overall) THEN overall END) AS meanRating,
         count(CASE WHEN NOT isnan(overall) THEN overall END)::BIGINT AS countRating
  FROM reviews WHERE asin IS NOT NULL GROUP BY asin)
SELECT p.asin, r.meanRating, r.countRating
FROM products p LEFT JOIN r ON p.asin = r.asin
"""

RATING_SUMMARY_SQL = f"""
WITH s AS ({PRODUCT_RATING_STATS_SQL})
SELECT count(*)::BIGINT AS count_total,
       avg(meanRating) AS mean_meanRating,
       var_samp(meanRating) AS variance_meanRating,
       count(*) FILTER (WHERE meanRating IS NULL)::BIGINT AS numNulls_meanRating,
       avg(countRating) AS mean_countRating,
       var_samp(countRating) AS variance_countRating,
       count(*) FILTER (WHERE meanRating IS NULL)::BIGINT AS numNulls_countRating
FROM s
"""

RANK_RATING_CORRELATION_SQL = """
WITH r AS (
  SELECT asin, avg(CASE WHEN NOT isnan(overall) THEN overall END) AS meanRating
  FROM reviews WHERE asin IS NOT NULL GROUP BY asin),
p AS (
  SELECT p.asin, list_min(map_values(p.salesRank)) AS best_rank, round(r.meanRating, 12) AS meanRating
  FROM products p LEFT JOIN r ON p.asin = r.asin)
SELECT count(*)::BIGINT AS n_pairs,
       CASE WHEN regr_sxx(meanRating, best_rank) > 0 AND regr_syy(meanRating, best_rank) > 0
            THEN regr_sxy(meanRating, best_rank)
                 / sqrt(regr_sxx(meanRating, best_rank) * regr_syy(meanRating, best_rank)) END
         AS correlation
FROM p WHERE best_rank IS NOT NULL AND meanRating IS NOT NULL
"""
