"""Results that late reviews can change: spells of activity of reviewers, and alerts for falling ratings.

A late review can join two sessions, or disprove an alert of a later month, so results can't be appended
once and for all. Both jobs keep small facts (sums per key and period) of each micro-batch. A batch then
computes the results of the keys it touches anew from all their facts, and writes them under its number.
What a key's latest batch wrote is valid; everything older is replaced, also by nothing.

A batch that runs again after a failure overwrites its own folders and reads only those of earlier batches,
so no review is lost or counted twice. Facts are summed before they are shuffled, and a key has at most one
row for each product and day, or each month, and batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.missing import nan_to_null
from shoplens.plans.reviews import review_day
from shoplens.sources.sinks import path_exists
from shoplens.streaming.reviews import run_query

DAY = 86_400
SESSION_GAP = 30 * DAY
SESSIONS_SCHEMA = "reviewerID string, first_time bigint, last_time bigint, n_reviews bigint, n_products bigint"
LEAST_RATINGS = 10
LEAST_DROP = 0.5
ALERTS_SCHEMA = ("asin string, month date, n_rated bigint, mean_rating double, earlier_rated bigint, "
                 "earlier_mean double")


def _start(stream: DataFrame, key: str, facts_of: Callable[[DataFrame], DataFrame], results_of: Callable[[DataFrame], DataFrame],
           table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep ``<table>/facts`` and ``<table>/results`` up to date; ``key`` names what results belong to."""
    def update(batch: DataFrame, batch_id: int) -> None:
        facts_of(batch).write.mode("overwrite").parquet(f"{table}/facts/batch={batch_id}")
        facts = batch.sparkSession.read.parquet(f"{table}/facts").where(F.col("batch") <= batch_id)
        touched = facts.where(F.col("batch") == batch_id).select(F.col(key).alias("touched")).distinct()
        theirs = facts.join(touched, F.col(key) == F.col("touched"), "left_semi").drop("batch")
        # A key without results keeps one row, which says that its older results no longer hold.
        results = touched.join(results_of(theirs), F.col(key) == F.col("touched"), "left")
        results.write.mode("overwrite").parquet(f"{table}/results/batch={batch_id}")

    return run_query(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def _valid_results(spark: SparkSession, table: str, key: str, schema: str) -> DataFrame:
    if not path_exists(spark, f"{table}/results"):
        return spark.createDataFrame([], schema)
    results = spark.read.parquet(f"{table}/results")
    latest = results.groupBy(F.col("touched").alias("of")).agg(F.max("batch").alias("latest"))
    columns = [c for c in results.columns if c not in ("touched", "batch")]
    return (results.join(latest, (F.col("touched") == F.col("of")) & (F.col("batch") == F.col("latest")))
            .where(F.col(key).isNotNull()).select(*columns))


def _sessions(facts: DataFrame) -> DataFrame:
    """Sessions from facts per reviewer, product and day. Reviews of one day always share a session."""
    by_time = Window.partitionBy("reviewerID").orderBy("day")
    days = facts.groupBy("reviewerID", "day").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    starts = F.col("first_time") - F.lag("last_time").over(by_time) > SESSION_GAP
    days = (days.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
            .select(F.col("reviewerID").alias("reviewer"), F.col("day").alias("on"), F.sum("starts").over(by_time).alias("session")))
    return (facts.join(days, (F.col("reviewerID") == F.col("reviewer")) & (F.col("day") == F.col("on")))
            .groupBy("reviewerID", "session", "asin")
            .agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("n_reviews").alias("n"))
            .groupBy("reviewerID", "session")
            .agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("n").alias("n_reviews"),
                 F.count("asin").alias("n_products")).drop("session"))


def start_reviewer_sessions(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Group each reviewer's reviews into sessions: a review belongs to the one before it if at most 30
    days lie between them."""
    def facts(batch: DataFrame) -> DataFrame:
        time = F.col("unixReviewTime")
        return (batch.where(time.isNotNull() & F.col("reviewerID").isNotNull()).groupBy("reviewerID", review_day().alias("day"), "asin")
                .agg(F.min(time).alias("first_time"), F.max(time).alias("last_time"), F.count(F.lit(1)).alias("n_reviews")))

    return _start(stream, "reviewerID", facts, _sessions, table, checkpoint, available_now)


def reviewer_sessions_table(spark: SparkSession, table: str) -> DataFrame:
    """The sessions as of now: reviewerID, first_time, last_time, n_reviews, n_products."""
    return _valid_results(spark, table, "reviewerID", SESSIONS_SCHEMA)


def _rating_drops(facts: DataFrame) -> DataFrame:
    """Months in which a product's mean rating lies clearly below that of all its earlier months."""
    earlier = Window.partitionBy("asin").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = facts.groupBy("asin", "month").agg(F.sum("n_rated").alias("n_rated"), F.sum("sum_rating").alias("sum"))
    drop = F.col("earlier_mean") - F.col("mean_rating")
    return (months.select("asin", "month", "n_rated", (F.col("sum") / F.col("n_rated")).alias("mean_rating"),
                          F.sum("n_rated").over(earlier).alias("earlier_rated"),
                          (F.sum("sum").over(earlier) / F.sum("n_rated").over(earlier)).alias("earlier_mean"))
            .where((F.col("n_rated") >= LEAST_RATINGS) & (F.col("earlier_rated") >= LEAST_RATINGS) & (drop >= LEAST_DROP - 1e-9)))


def start_rating_drop_alerts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Raise an alert for each product and month with a mean rating at least half a star below before."""
    def facts(batch: DataFrame) -> DataFrame:
        rating = nan_to_null("overall")
        return (batch.where(F.col("asin").isNotNull() & rating.isNotNull() & F.col("unixReviewTime").isNotNull())
                .groupBy("asin", F.trunc(review_day(), "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("n_rated"), F.sum(rating).alias("sum_rating")))

    return _start(stream, "asin", facts, _rating_drops, table, checkpoint, available_now)


def rating_drop_alerts_table(spark: SparkSession, table: str) -> DataFrame:
    """The alerts as of now, one per product and month."""
    return _valid_results(spark, table, "asin", ALERTS_SCHEMA)


REVIEWER_SESSIONS_SQL = f"""
WITH s AS (
  SELECT *, coalesce(unixReviewTime - lag(unixReviewTime) OVER w > {SESSION_GAP}, true)::INT AS starts
  FROM reviews WINDOW w AS (PARTITION BY reviewerID ORDER BY unixReviewTime)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY reviewerID ORDER BY unixReviewTime) AS session FROM s)
SELECT reviewerID, min(unixReviewTime) AS first_time, max(unixReviewTime) AS last_time, count(*)::BIGINT AS n_reviews,
       count(DISTINCT asin)::BIGINT AS n_products
FROM n GROUP BY reviewerID, session
"""

RATING_DROP_ALERTS_SQL = f"""
WITH m AS (
  SELECT asin, date_trunc('month', make_timestamp(unixReviewTime * 1000000))::DATE AS month, count(*) AS n, sum(overall) AS s
  FROM reviews WHERE asin IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall) GROUP BY ALL),
e AS (SELECT *, sum(n) OVER w AS en, sum(s) OVER w AS es FROM m
      WINDOW w AS (PARTITION BY asin ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT asin, month, n::BIGINT AS n_rated, s / n AS mean_rating, en::BIGINT AS earlier_rated, es / en AS earlier_mean
FROM e WHERE n >= {LEAST_RATINGS} AND en >= {LEAST_RATINGS} AND es / en - s / n >= {LEAST_DROP} - 1e-9
"""
