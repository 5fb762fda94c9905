"""Features and text models of ratings, made from the raw reviews and the catalogue."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.features import SEED
from shoplens.operators.relational import join_lookup
from shoplens.plans.cleaning import CLEAN_REVIEWS_SQL, PRODUCT_MASTER_SQL, clean_reviews, product_master
from shoplens.plans.models import VALID_SHARE
from shoplens.plans.reviews import REVIEW_COLUMNS
from shoplens.sources.sinks import saved

WORD_SLOTS = 1 << 16


def rating_features(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Six numbers for every clean, rated review: the product's price, helpful votes, all votes,
    words in the text, the logarithm of the best sales rank, and the reviewer's earlier mean rating.

    A missing number becomes the mean of its column. A review without a time is earlier than none and
    has no earlier ones. Ratings are first summed per reviewer and time, so
    that the running mean of a very active reviewer has one row for each of their days.
    """
    rated = saved(clean_reviews(reviews, products).where(F.col("overall").isNotNull())
                   .select("reviewerID", "asin", "unixReviewTime", "overall",
                           F.get("helpful", F.lit(0)).cast("double").alias("helpful_votes"),
                           F.get("helpful", F.lit(1)).cast("double").alias("all_votes"),
                           F.regexp_count("reviewText", F.lit("[^ ]+")).cast("double").alias("n_words")), "rated-reviews")
    earlier = (Window.partitionBy("reviewer").orderBy("time")
               .rowsBetween(Window.unboundedPreceding, -1))
    history = (rated.where(F.col("unixReviewTime").isNotNull()).groupBy(F.col("reviewerID").alias("reviewer"), F.col("unixReviewTime").alias("time"))
               .agg(F.sum("overall").alias("sum"), F.count(F.lit(1)).alias("n"))
               .select("reviewer", "time", (F.sum("sum").over(earlier) / F.sum("n").over(earlier)).alias("earlier_mean")))
    ranks = F.filter(F.map_values("salesRank"), lambda rank: rank >= 1)
    known = product_master(products).select(F.col("asin").alias("key"), "price", F.ln(F.array_min(ranks)).alias("log_rank"))
    same_day = ((F.col("reviewerID").cast("binary") == F.col("reviewer").cast("binary"))
                & (F.col("unixReviewTime") == F.col("time")))
    rows = join_lookup(rated, known, "asin", "key").join(history, same_day, "left")
    names = ("price", "helpful_votes", "all_votes", "n_words", "log_rank", "earlier_mean")
    rows = saved(rows.select("reviewerID", "asin", "unixReviewTime", *names, "overall"), "rating-features")
    means = rows.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in names]).first()
    return rows.select("reviewerID", "asin", "unixReviewTime",
                       F.array(*[F.coalesce(F.col(c), F.lit(means[c])) for c in names]).alias("features"), "overall")


def review_text_ratings(reviews: DataFrame, products: DataFrame, seed: int = SEED,
                        valid_share: float = VALID_SHARE) -> DataFrame:
    """The star rating that the words of each clean review suggest, next to the given one.

    A linear model over hashed lower-case words is fitted on the rows of part 'fit'. A row's part
    follows from the seed and the row itself, so it stays the same when a task runs again.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *REVIEW_COLUMNS), F.lit(1_000_000)) / 1_000_000
    rows = saved(clean_reviews(reviews, products)
                  .where(F.col("overall").isNotNull() & (F.trim("reviewText") != ""))
                  .select("reviewerID", "asin", "unixReviewTime", "overall",
                          F.when(draw < valid_share, "valid").otherwise("fit").alias("part"),
                          F.regexp_extract_all(F.lower("reviewText"), F.lit(r"[\p{L}\p{N}']+"), F.lit(0)).alias("words")),
                  "review-words")
    fit = rows.where(F.col("part") == "fit")
    columns = ["reviewerID", "asin", "unixReviewTime", "overall", "part", "prediction"]
    if fit.isEmpty():
        return rows.withColumn("prediction", F.lit(0.0)).select(*columns)
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_SLOTS, binary=True),
        LinearRegression(featuresCol="counts", labelCol="overall", regParam=0.05, maxIter=30, solver="l-bfgs",
                         standardization=False),
    ]).fit(fit)
    return model.transform(rows).select(*columns)


RATING_FEATURES_SQL = f"""
WITH clean_reviews AS ({CLEAN_REVIEWS_SQL}), product_master AS ({PRODUCT_MASTER_SQL}),
r AS (SELECT * FROM clean_reviews WHERE overall IS NOT NULL),
f AS (
  SELECT r.reviewerID, r.asin, r.unixReviewTime, m.price AS f1, helpful[1] AS f2, helpful[2] AS f3,
         len(regexp_extract_all(reviewText, '[^ ]+')) AS f4,
         ln(list_min(list_filter(map_values(m.salesRank), lambda v: v >= 1))) AS f5,
         CASE WHEN unixReviewTime IS NOT NULL THEN
           avg(overall) OVER (PARTITION BY reviewerID, unixReviewTime IS NULL ORDER BY unixReviewTime
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS f6, overall
  FROM r LEFT JOIN product_master m ON r.asin = m.asin)
SELECT reviewerID, asin, unixReviewTime,
       [coalesce(f1, avg(f1) OVER (), 0), coalesce(f2, avg(f2) OVER (), 0), coalesce(f3, avg(f3) OVER (), 0),
        coalesce(f4, avg(f4) OVER (), 0), coalesce(f5, avg(f5) OVER (), 0), coalesce(f6, avg(f6) OVER (), 0)] AS features,
       overall
FROM f
"""
