"""Reports that look for patterns in the clean reviews: shifts in ratings, products that are reviewed
together, totals along the category tree, numbers of reviewers in any period, and topics."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.features import SEED
from shoplens.operators.relational import join_lookup
from shoplens.operators.topics import fit_topics, with_topic_shares
from shoplens.plans.cleaning import CLEAN_REVIEWS_SQL, clean_reviews
from shoplens.plans.reviews import review_day
from shoplens.sources.sinks import saved

SAME = 1e-9


def rating_change_points(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per product the day from which on its ratings differ most from those before it.

    Each split of a product's ratings in two weighs the squared difference of both means by the sizes of
    both parts; the heaviest split wins, the earliest of equal ones. Ratings are summed per day first, so
    that a product has one row for each of its days, however many ratings it gets.
    """
    days = (clean_reviews(reviews, products).where(F.col("overall").isNotNull())
            .groupBy("asin", review_day().alias("change_day"))
            .agg(F.sum("overall").alias("sum"), F.count(F.lit(1)).alias("n")))
    earlier = Window.partitionBy("asin").orderBy("change_day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("asin")
    before, after = F.col("n_before"), F.col("n_after")
    shift = F.col("mean_after") - F.col("mean_before")
    splits = (days.select("asin", "change_day", F.sum("n").over(earlier).alias("n_before"), F.sum("sum").over(earlier).alias("sum_before"),
                          F.sum("n").over(whole).alias("n_all"), F.sum("sum").over(whole).alias("sum_all"))
              .where(before.isNotNull())
              .select("asin", "change_day", "n_before", (F.col("sum_before") / before).alias("mean_before"),
                      (F.col("n_all") - before).alias("n_after"),
                      ((F.col("sum_all") - F.col("sum_before")) / (F.col("n_all") - before)).alias("mean_after"))
              .withColumn("weight", before * after / (before + after) * shift * shift)
              .withColumn("heaviest", F.max("weight").over(whole)).withColumn("widest", F.max(F.abs(shift)).over(whole)))
    columns = ["change_day", "n_before", "mean_before", "n_after", "mean_after"]
    return (splits.where((F.col("widest") >= SAME) & (F.col("weight") >= F.col("heaviest") * (1 - SAME)))
            .groupBy("asin").agg(F.min(F.struct(*columns)).alias("split")).select("asin", "split.*"))


#: A set must be shared by this many reviewers at least, and by one in this many of all.
LEAST_REVIEWERS, ONE_IN = 5, 1000


def frequent_product_sets(reviews: DataFrame, products: DataFrame, least: int = LEAST_REVIEWERS, one_in: int = ONE_IN) -> DataFrame:
    """Sets of three or more products that enough reviewers have all reviewed, with how many those are.

    The sets are mined from prefix trees (parallel FP-growth): products are dealt to tasks, and each task
    gets only the part of a reviewer's products that its own ones need.
    """
    baskets = saved(clean_reviews(reviews, products).groupBy("reviewerID").agg(F.collect_set("asin").alias("items")), "baskets")
    n = baskets.count()
    if not n:
        return baskets.select(F.col("items").alias("products"), F.lit(0).cast("long").alias("n_reviewers"), F.lit(0.0).alias("share"))
    needed = max(least, -(-n // one_in))
    # Half a reviewer less, so that rounding can't ask for one more.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / n)).fit(baskets)
    return (model.freqItemsets.where((F.size("items") >= 3) & (F.col("freq") >= needed))
            .select(F.array_sort("items").alias("products"), F.col("freq").alias("n_reviewers"), (F.col("freq") / n).alias("share")))


def category_tree_totals(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Products, reviews and ratings at every node of the category tree. A node is the beginning of a
    path; a product counts once at each node, however many of its paths and rows lead through it."""
    paths = products.where(F.col("asin").isNotNull()).select("asin", F.explode("categories").alias("path")).where(F.size("path") > 0)
    nodes = paths.select("asin", F.explode(F.transform(F.sequence(F.lit(1), F.size("path")), lambda n: F.slice("path", F.lit(1), n)))
                         .alias("node")).distinct()
    counts = (clean_reviews(reviews, products).groupBy(F.col("asin").alias("reviewed"))
              .agg(F.count(F.lit(1)).alias("n"), F.count("overall").alias("rated"), F.sum("overall").alias("sum")))
    return (join_lookup(nodes, counts, "asin", "reviewed").groupBy("node")
            .agg(F.count(F.lit(1)).alias("n_products"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_reviews"),
                 F.coalesce(F.sum("rated"), F.lit(0)).alias("n_rated"), F.try_divide(F.sum("sum"), F.sum("rated")).alias("mean_rating")))


#: Logarithm of a sketch's size. Its typical error is 0.8%, and a summary takes 16 KB at most.
SKETCH_SIZE = 14


def daily_reviewer_summaries(reviews: DataFrame) -> DataFrame:
    """Per UTC ``day`` a small summary (HyperLogLog ``sketch``) of who wrote reviews. Summaries can be
    united, which counts a person once who is in several."""
    return reviews.groupBy(review_day().alias("day")).agg(F.hll_sketch_agg("reviewerID", F.lit(SKETCH_SIZE)).alias("sketch"))


def distinct_reviewers(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """How many people wrote reviews from ``first_day`` to ``last_day``, from the daily summaries alone."""
    inside = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return inside.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("double").alias("n_reviewers"))


def distinct_reviewers_any_period(summaries: DataFrame) -> DataFrame:
    """The number of reviewers for every first and last month, from the daily summaries alone.

    Each month is added to the periods that began before it, so that a period takes one union more than
    the one a month shorter.
    """
    month = F.trunc("day", "month")
    known = summaries.groupBy(month.alias("known_month")).agg(F.hll_union_agg("sketch").alias("sketch"))
    span = summaries.agg(F.min(month).alias("start"), F.max(month).alias("end")).where(F.col("start").isNotNull())
    step = F.expr("INTERVAL 1 MONTH")
    months = span.select("start", F.explode(F.sequence("start", "end", step)).alias("last_month"))
    periods = (months.join(known, F.col("last_month") == F.col("known_month"), "left")
               .select(F.explode(F.sequence("start", "last_month", step)).alias("first_month"), "last_month", "sketch"))
    grown = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    n = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(grown))
    return periods.select("first_month", "last_month", F.coalesce(n, F.lit(0)).cast("double").alias("n_reviewers"))


TOPICS = 10
TOPIC_WORDS = 10
MOST_WORDS = 1 << 18
LEARNING_STEPS = 20


def review_topics(reviews: DataFrame, products: DataFrame, topics: int = TOPICS, seed: int = SEED) -> DataFrame:
    """What reviews talk about: per clean review with words the share of each topic, and its main topic
    with that topic's typical words.

    Words that more than a third of the reviews use say nothing about topics and are left out, as are those
    of fewer than five. The model is learnt from all reviews, a part of them in each of its steps.
    """
    words = F.regexp_extract_all(F.lower("reviewText"), F.lit(r"[\p{L}\p{N}']+"), F.lit(0))
    texts = saved(clean_reviews(reviews, products).select("reviewerID", "asin", "unixReviewTime", words.alias("words"))
                  .where(F.size("words") > 0), "review-words")
    n = texts.count()
    counter = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=MOST_WORDS, minDF=min(5, max(1, n // 3)), maxDF=max(1.0, n / 3))
    shares = F.lit(None).cast("array<double>")
    none = texts.select("reviewerID", "asin", "unixReviewTime", shares.alias("shares"), F.lit(None).cast("int").alias("topic"),
                        F.lit(None).cast("array<string>").alias("topic_words"))
    if not n:
        return none
    vectors = counter.fit(texts)
    if not vectors.vocabulary:
        return none
    parts = max(1, min(LEARNING_STEPS, n // 2000))
    part = F.pmod(F.xxhash64("reviewerID", "asin", "unixReviewTime"), F.lit(parts)).cast("int")
    counted = saved(vectors.transform(texts).drop("words").withColumn("part", part), "word-counts", "part")
    model = fit_topics(counted, parts, n, len(vectors.vocabulary), topics, seed, LEARNING_STEPS)
    typical = [[vectors.vocabulary[i] for i in best] for best in (-model.words).argsort(axis=1)[:, :TOPIC_WORDS].tolist()]
    main = F.array_position("shares", F.array_max("shares")).cast("int") - 1
    return (with_topic_shares(counted, model, "reviewerID", "asin", "unixReviewTime")
            .withColumn("topic", main)
            .withColumn("topic_words", F.get(F.array(*[F.array(*map(F.lit, t)) for t in typical]), "topic")))


RATING_CHANGE_POINTS_SQL = f"""
WITH d AS (
  SELECT asin, DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS day, sum(overall) AS s, count(*) AS n
  FROM ({CLEAN_REVIEWS_SQL}) WHERE overall IS NOT NULL GROUP BY ALL),
p AS (
  SELECT a.asin, a.day AS change_day, sum(b.n) FILTER (b.day < a.day) AS n1, sum(b.s) FILTER (b.day < a.day) AS s1,
         sum(b.n) FILTER (b.day >= a.day) AS n2, sum(b.s) FILTER (b.day >= a.day) AS s2
  FROM d a JOIN d b USING (asin) GROUP BY ALL HAVING n1 > 0),
w AS (SELECT *, n1 * n2 / (n1 + n2) * (s2 / n2 - s1 / n1) ** 2 AS weight FROM p)
SELECT asin, change_day, n1::BIGINT AS n_before, s1 / n1 AS mean_before, n2::BIGINT AS n_after, s2 / n2 AS mean_after
FROM (SELECT *, max(weight) OVER (PARTITION BY asin) AS most, max(abs(s2 / n2 - s1 / n1)) OVER (PARTITION BY asin) AS widest FROM w)
WHERE weight >= most * (1 - 1e-9) AND widest >= 1e-9
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY change_day) = 1
"""

CATEGORY_TREE_TOTALS_SQL = f"""
WITH paths AS (SELECT asin, unnest(categories) AS path FROM products WHERE asin IS NOT NULL),
nodes AS (SELECT DISTINCT asin, path[1:n] AS node FROM (SELECT asin, path, unnest(range(1, len(path) + 1)) AS n FROM paths)),
r AS (SELECT asin, count(*) AS n, count(overall) AS rated, sum(overall) AS s FROM ({CLEAN_REVIEWS_SQL}) GROUP BY asin)
SELECT node, count(*)::BIGINT AS n_products, coalesce(sum(n), 0)::BIGINT AS n_reviews, coalesce(sum(rated), 0)::BIGINT AS n_rated,
       CASE WHEN sum(rated) > 0 THEN sum(s) / sum(rated) END AS mean_rating
FROM nodes LEFT JOIN r USING (asin) GROUP BY node
"""
