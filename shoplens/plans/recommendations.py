"""What to show next to a product or to a reviewer, learned from reviews and related-product links."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.edges import relation_edges
from shoplens.operators.features import SEED
from shoplens.operators.matches import best_unseen
from shoplens.operators.relational import join_lookup
from shoplens.plans.cleaning import CLEAN_REVIEWS_SQL, clean_reviews
from shoplens.sources.sinks import saved

TOP = 10
ID_GROUPS = 4_096
#: Numbers of products stay below this.
PACKED = 1 << 32
#: Pairs of products that one task counts, on average.
PAIRS_A_PART = 500_000


def co_reviewed_products(reviews: DataFrame, products: DataFrame, k: int = TOP) -> DataFrame:
    """For every reviewed product the ``k`` others that share most of its reviewers.

    ``similarity`` is the share of common reviewers among the reviewers of either product; ties go
    to more common reviewers, then to the smaller key. Products are dealt to parts, and a reviewer's
    whole list goes once to each part that holds one of its products. A part then counts and ranks all
    pairs of its own products, so that pairs, by far the most rows here, are never shuffled.
    """
    pairs = saved(clean_reviews(reviews, products).select("reviewerID", "asin").distinct(), "reviewed-products")
    sizes = pairs.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    items = _in_order(sizes, "asin", "item").withColumnRenamed("asin", "key")
    # A product's number and its number of reviewers travel in one value.
    packed = F.col("n") * PACKED + F.col("item")
    lists = saved(join_lookup(pairs.where(F.col("reviewerID").isNotNull()), items, "asin", "key", "inner")
                  .groupBy("reviewerID").agg(F.collect_list(packed).alias("list")).where(F.size("list") > 1).select("list"),
                  "reviewer-lists")
    n_pairs = lists.agg(F.sum(F.size("list").cast("double") * F.size("list"))).first()[0] or 0
    parts = 1 + int(n_pairs // PAIRS_A_PART)

    def part(x: Column) -> Column:
        return F.pmod(F.xxhash64(x), F.lit(parts)).cast("int")

    dealt = (lists.select(F.explode(F.array_distinct(F.transform("list", part))).alias("part"), "list")
             .repartition(parts, "part"))
    common = (dealt.select("part", "list", F.explode(F.filter("list", lambda x: part(x) == F.col("part"))).alias("one"))
              .select("part", "one", F.explode("list").alias("other")).where(F.col("one") != F.col("other"))
              .groupBy("part", "one", "other").agg(F.count(F.lit(1)).alias("n_common")))
    either = F.shiftright("one", 32) + F.shiftright("other", 32) - F.col("n_common")
    order = Window.partitionBy("part", "one").orderBy(F.desc("similarity"), F.desc("n_common"), F.col("other") % PACKED)
    top = (common.withColumn("similarity", F.col("n_common") / either)
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
           .select((F.col("one") % PACKED).alias("one"), "rank", (F.col("other") % PACKED).alias("other"), "n_common", "similarity"))
    first = items.select(F.col("item").alias("one"), F.col("key").alias("asin"))
    second = items.select(F.col("item").alias("other"), F.col("key").alias("other_asin"))
    return (top.join(first, "one").join(second, "other")
            .select("asin", "rank", "other_asin", "n_common", "similarity"))


def _in_order(rows: DataFrame, key: str | Column, name: str) -> DataFrame:
    """``rows`` with numbers from 0 on, in the order of ``key``."""
    place = F.monotonically_increasing_id()  # the sorted partition in the upper bits, the row in the lower 33
    placed = saved(rows.orderBy(key).withColumn("place", place), "sorted-rows")
    block, row = F.shiftright("place", 33), F.col("place") % (1 << 33)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(block.alias("block")).agg(F.count(F.lit(1)).alias("rows"))
              .select("block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    return saved(placed.join(F.broadcast(starts), block == F.col("block"))
                 .select(*rows.columns, (F.col("start") + row).alias(name)), "numbered-rows")


def _numbered(keys: DataFrame, key: str, name: str) -> DataFrame:
    """A distinct 32-bit number for each of the distinct ``keys``. Keys are numbered within groups, so
    no task sees them all, and get the same number when a task runs again."""
    group = F.pmod(F.xxhash64(key), F.lit(ID_GROUPS))
    place = F.row_number().over(Window.partitionBy(group).orderBy(key))
    return keys.select(key, ((place - 1) * ID_GROUPS + group).cast("int").alias(name))


def product_recommendations(reviews: DataFrame, products: DataFrame, k: int = TOP, seed: int = SEED) -> DataFrame:
    """For every reviewer with a rating the ``k`` products they would probably rate highest.

    Hidden factors come from alternating least squares over all ratings. Products that a reviewer
    has reviewed, rated or not, are left out.
    """
    rows = saved(clean_reviews(reviews, products).groupBy("reviewerID", "asin")
                  .agg(F.avg("overall").alias("rating")), "product-ratings")
    rated = rows.where(F.col("rating").isNotNull())
    users = saved(_numbered(rated.select("reviewerID").distinct(), "reviewerID", "user"), "rating-users")
    items = saved(_numbered(rated.select("asin").distinct(), "asin", "item"), "rating-items")
    user_keys = users.withColumnRenamed("reviewerID", "user_key")
    item_keys = items.withColumnRenamed("asin", "item_key")
    seen = saved(join_lookup(join_lookup(rows, user_keys, "reviewerID", "user_key", "inner"),
                              item_keys, "asin", "item_key", "inner").select("user", "item", "rating"), "seen-products")
    ratings = seen.where(F.col("rating").isNotNull())
    if ratings.isEmpty():
        top = reviews.sparkSession.createDataFrame([], "user int, rank int, item int, predicted float")
    else:
        model = ALS(userCol="user", itemCol="item", ratingCol="rating", seed=seed).fit(ratings)
        lists = seen.groupBy("user").agg(F.collect_list("item").alias("seen"))
        served = model.userFactors.withColumnRenamed("id", "user").join(lists, "user")
        length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
        factors = model.itemFactors.select(F.col("id").alias("item"), "features", length.alias("length"))
        top = best_unseen(served, _in_order(factors, F.desc("length"), "place"), k)
    return (top.join(users, "user").join(items, "item")
            .select("reviewerID", "rank", "asin", F.col("predicted").cast("double").alias("predicted")))


DAMPING = 0.85
STEPS_A_WRITE = 5


def product_link_rank(products: DataFrame, damping: float = DAMPING, tolerance: float = 5e-5) -> DataFrame:
    """How often a shopper who follows related-product links at random arrives at each product.

    With probability ``1 - damping``, and on products without links, the shopper jumps to any product.
    Those jumps reach all products alike, so they only scale the scores: it is enough to add up what
    links pass on from a weight of 1 on each product, and to divide by the total at the end.

    Scores are written every few steps, until none has changed since by more than ``tolerance`` of
    itself. What is then still missing is less than that, as five steps halve an error.
    """
    nodes = products.where(F.col("asin").isNotNull()).select("asin").distinct()
    nodes = saved(nodes.withColumn("score", F.lit(1.0)), "link-rank")
    links = (relation_edges(products).where((F.col("src") != F.col("dst")) & F.col("src").isNotNull())
             .select("src", "dst").distinct())
    links = saved(join_lookup(links, nodes.select(F.col("asin").alias("target")), "dst", "target", "left_semi"),
                   "links")
    shares = links.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"), F.collect_list("dst").alias("dsts"))
    shares = shares.persist(StorageLevel.MEMORY_AND_DISK)
    scores = nodes
    try:
        while True:
            before = scores.withColumnsRenamed({"asin": "key", "score": "before"})
            for _ in range(STEPS_A_WRITE):
                passed = (shares.join(scores.withColumnRenamed("asin", "src"), "src")
                          .select(F.explode("dsts").alias("asin"), (F.col("score") * F.col("share")).alias("score")))
                scores = nodes.union(passed).groupBy("asin").agg(F.sum("score").alias("score"))
            scores = saved(scores, "link-rank")
            change = F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))
            largest = scores.join(before, F.col("asin") == F.col("key")).agg(change).first()[0]
            if largest is None or largest <= tolerance:
                break
    finally:
        shares.unpersist()
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("asin", (F.col("score") / F.lit(total).cast("double")).alias("score"))


CO_REVIEWED_PRODUCTS_SQL = f"""
WITH clean_reviews AS ({CLEAN_REVIEWS_SQL}),
pairs AS (SELECT DISTINCT reviewerID, asin FROM clean_reviews),
sizes AS (SELECT asin, count(*) AS n FROM pairs GROUP BY asin),
common AS (
  SELECT a.asin, b.asin AS other_asin, count(*)::BIGINT AS n_common
  FROM pairs a JOIN pairs b ON a.reviewerID = b.reviewerID AND a.asin <> b.asin GROUP BY ALL),
scored AS (
  SELECT c.*, n_common / (a.n + b.n - n_common) AS similarity
  FROM common c JOIN sizes a ON a.asin = c.asin JOIN sizes b ON b.asin = c.other_asin)
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, n_common DESC, other_asin)::INT AS rank,
       other_asin, n_common, similarity
FROM scored QUALIFY rank <= 10
"""
