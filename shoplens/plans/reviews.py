"""Review reports: integrity, activity, time trends, rating breakdowns and deduplication.

Reviews are the largest and most skewed table (one product holds about a tenth of them, a few
reviewers are very active). Reports that relate reviews to catalogue rows reduce reviews to
per-key moments first (see :mod:`shoplens.operators.moments`) so the join never sees a hot key
with more than one row; reports per reviewer or per day rely on partial (map-side)
aggregation, which also absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.missing import is_present_number, nan_to_null
from shoplens.functions.nested import category_or_unknown
from shoplens.operators.moments import pooled_pearson, pooled_rating_aggs, review_moments
from shoplens.operators.relational import orphan_rows

REVIEW_COLUMNS = ["reviewerID", "asin", "reviewerName", "helpful", "reviewText", "overall",
                  "summary", "unixReviewTime", "reviewTime"]

SECONDS_PER_DAY = 86_400


def review_day(unix_seconds: str | Column = "unixReviewTime") -> Column:
    """UTC calendar date of a Unix time in seconds (independent of the session time zone)."""
    c = F.col(unix_seconds) if isinstance(unix_seconds, str) else unix_seconds
    return F.date_from_unix_date(F.floor(c / SECONDS_PER_DAY).cast("int"))


def stars(overall: str | Column = "overall") -> Column:
    """The star rating with any fraction dropped."""
    c = F.col(overall) if isinstance(overall, str) else overall
    return c.cast("int")


def orphan_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews whose key matches no catalogue row (NULL keys included)."""
    return (orphan_rows(reviews, products, "asin", "asin")
            .select("reviewerID", "asin", "overall", "unixReviewTime"))


def review_price_pairs(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Each review with the price of every catalogue row of its product.

    This is a row-level result, so the pairs are materialised; the hot product's partition is
    split by adaptive skew-join handling, and the catalogue side is broadcast only when its
    measured size falls under the broadcast threshold.
    """
    prices = products.where(F.col("asin").isNotNull()) \
        .select(F.col("asin").alias("key"), nan_to_null("price").alias("price"))
    return (reviews.select("reviewerID", "asin", nan_to_null("overall").alias("overall"))
            .join(prices, F.col("asin") == F.col("key"), "inner")
            .select("reviewerID", "asin", "overall", "price"))


def _rating_aggs() -> list[Column]:
    rating = nan_to_null("overall")
    return [F.count(rating).alias("n_rated"), F.avg(rating).alias("mean_rating")]


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products, ratings, mean rating, first and last day."""
    day = review_day()
    return (reviews.groupBy("reviewerID")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_distinct("asin").alias("n_products"),
                 *_rating_aggs(),
                 F.min(day).alias("first_review"),
                 F.max(day).alias("last_review"))
            .select("reviewerID", "n_reviews", "n_products", "n_rated", "mean_rating",
                    "first_review", "last_review"))


def monthly_review_trend(reviews: DataFrame) -> DataFrame:
    """Per UTC calendar month of the review time: reviews, ratings, mean rating, products."""
    return (reviews.groupBy(F.trunc(review_day(), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 *_rating_aggs(),
                 F.count_distinct("asin").alias("n_products")))


def rating_histogram_by_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per (top category, stars): reviews paired with catalogue rows of that category.

    Reviews are counted per (key, stars) first; the join multiplies those counts by the
    catalogue rows of the key.
    """
    counts = (reviews.where(F.col("asin").isNotNull() & is_present_number("overall"))
              .groupBy(F.col("asin").alias("key"), stars().alias("stars"))
              .agg(F.count(F.lit(1)).alias("n")))
    cats = products.select(F.col("asin").alias("key"),
                           category_or_unknown("categories").alias("category"))
    return (cats.join(counts, "key", "inner")
            .groupBy("category", "stars").agg(F.sum("n").alias("n_reviews")))


def helpfulness_by_rating(reviews: DataFrame) -> DataFrame:
    """Per star rating: reviews, helpful and total votes, helpful share, reviews with votes."""
    yes = F.get("helpful", 0)
    total = F.get("helpful", 1)
    grouped = (reviews.where(is_present_number("overall"))
               .groupBy(stars().alias("stars"))
               .agg(F.count(F.lit(1)).alias("n_reviews"),
                    F.sum(yes).alias("helpful_yes"),
                    F.sum(total).alias("helpful_total"),
                    F.count_if(total > 0).alias("n_voted")))
    return grouped.select("stars", "n_reviews", "helpful_yes", "helpful_total",
                          F.when(F.col("helpful_total") != 0,
                                 F.col("helpful_yes") / F.col("helpful_total")).alias("share"),
                          "n_voted")


def word_count(text: str | Column) -> Column:
    """Runs of non-space characters, splitting only at ASCII spaces; '' has no words."""
    c = F.col(text) if isinstance(text, str) else text
    # Counting matches needs no per-word array, which matters for texts of thousands of words.
    return F.regexp_count(c, F.lit("[^ ]+"))


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Per star rating: texts, mean and max words, mean characters, empty texts."""
    texts = (reviews.where(is_present_number("overall") & F.col("reviewText").isNotNull())
             .select(stars().alias("stars"), word_count("reviewText").alias("words"),
                     F.length("reviewText").alias("chars"),
                     (F.col("reviewText") == "").alias("empty")))
    return (texts.groupBy("stars")
            .agg(F.count(F.lit(1)).alias("n_texts"),
                 F.avg("words").alias("mean_words"),
                 F.max("words").cast("bigint").alias("max_words"),
                 F.avg("chars").alias("mean_chars"),
                 F.count_if("empty").alias("n_empty")))


def top_reviewed_products(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product keys with the most review rows (ties by key), with mean rating.

    The per-key counts are partially aggregated; the global top-k is taken per partition and
    merged, so only ``k`` rows per partition ever reach the final ranking.
    """
    counts = (reviews.where(F.col("asin").isNotNull())
              .groupBy("asin")
              .agg(F.count(F.lit(1)).alias("n_reviews"),
                   F.avg(nan_to_null("overall")).alias("mean_rating")))
    top = counts.orderBy(F.desc("n_reviews"), F.asc("asin")).limit(k)
    # Numbering the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("n_reviews"), F.asc("asin")))
    return top.select(rank.alias("rank"), "asin", "n_reviews", "mean_rating")


# Price bands: lower bound included, upper bound excluded.
PRICE_BANDS = [("0-10", 0.0, 10.0), ("10-25", 10.0, 25.0), ("25-50", 25.0, 50.0),
               ("50-100", 50.0, 100.0), ("100-250", 100.0, 250.0), ("250+", 250.0, None)]


def price_band(price: str | Column = "price") -> Column:
    """The price band label of a price; 'missing' for NULL or NaN."""
    p = F.col(price) if isinstance(price, str) else price
    expr = F.when(~is_present_number(p), F.lit("missing"))
    for label, lo, hi in PRICE_BANDS:
        cond = p >= lo if hi is None else (p >= lo) & (p < hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def _with_review_moments(products: DataFrame, reviews: DataFrame, *cols: Column) -> DataFrame:
    """Catalogue rows (selected ``cols``) with their key's review moments (NULL if none)."""
    moments = review_moments(reviews).withColumnRenamed("asin", "key")
    return (products.select(F.col("asin").alias("key"), *cols)
            .join(moments, "key", "left"))


def price_band_ratings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per price band: catalogue rows, paired reviews and mean paired rating."""
    rows = _with_review_moments(products, reviews, price_band().alias("band"))
    n_reviews, _, mean_rating, _ = pooled_rating_aggs()
    return (rows.groupBy("band")
            .agg(F.count(F.lit(1)).alias("n_products"), n_reviews, mean_rating))


def brand_rating_stats(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand (as stored; NULL brands left out): rows, paired reviews, ratings, mean."""
    rows = _with_review_moments(products.where(F.col("brand").isNotNull()), reviews, "brand")
    n_reviews, n_rated, mean_rating, _ = pooled_rating_aggs()
    return (rows.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("n_products"), n_reviews, n_rated, mean_rating))


def category_rating_stats(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per top category: rows, paired reviews, ratings, mean and sample variance of ratings."""
    rows = _with_review_moments(products, reviews,
                                category_or_unknown("categories").alias("category"))
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("n_products"),
                                        *pooled_rating_aggs())


def price_rating_correlation_by_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per top category: pairs of (present price, present rating) and their Pearson r."""
    rows = _with_review_moments(products, reviews,
                                category_or_unknown("categories").alias("category"),
                                nan_to_null("price").alias("price"))
    n_pairs, r = pooled_pearson("price")
    return (rows.groupBy("category").agg(n_pairs.alias("n_pairs"), r.alias("correlation"))
            .where(F.col("n_pairs") > 0))


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Groups of identical review rows (all nine columns, NULL = NULL, NaN = NaN), copies >= 2."""
    return (reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def review_dedup(reviews: DataFrame) -> DataFrame:
    """The review table with exact repeat deliveries collapsed to one row."""
    return reviews.select(*REVIEW_COLUMNS).distinct()


def review_digest() -> Column:
    """SHA-256 of a review's nine columns; identical rows (NULL = NULL, NaN = NaN) share it."""
    return F.sha2(F.to_json(F.struct(*REVIEW_COLUMNS)), 256)


def repeat_reviews(reviews: DataFrame) -> DataFrame:
    """(reviewer, product) pairs with two or more distinct review rows.

    Distinct rows are counted by their hash inside one grouping by (reviewer, product); the
    distinct counts are pre-aggregated on both shuffles, so even a copy group holding a large
    share of all rows collapses map-side. First and last times are unaffected by copies.
    """
    rating = nan_to_null("overall")
    version = review_digest()
    return (reviews.where(F.col("asin").isNotNull())
            .groupBy("reviewerID", "asin")
            .agg(F.count_distinct(version).alias("n_versions"),
                 F.count_distinct(rating).alias("n_ratings"),
                 F.min("unixReviewTime").alias("first_time"),
                 F.max("unixReviewTime").alias("last_time"))
            .where(F.col("n_versions") > 1))


REVIEW_TIME_PATTERN = r"^(0[1-9]|1[0-2]) ([1-9][0-9]?), ([0-9]{4})\z"


def review_time_mismatches(reviews: DataFrame) -> DataFrame:
    """Rows whose text date disagrees with the numeric review time, with the first problem:
    'not_midnight', 'bad_text' (unreadable or NULL text) or 'other_day'."""
    t = F.col("unixReviewTime")
    text = F.col("reviewTime")
    iso = F.concat_ws("-", F.regexp_extract(text, REVIEW_TIME_PATTERN, 3),
                      F.regexp_extract(text, REVIEW_TIME_PATTERN, 1),
                      F.lpad(F.regexp_extract(text, REVIEW_TIME_PATTERN, 2), 2, "0"))
    text_day = F.when(text.rlike(REVIEW_TIME_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))
    problem = (F.when(t.isNull() | (F.pmod(t, F.lit(SECONDS_PER_DAY)) != 0), F.lit("not_midnight"))
               .when(text_day.isNull(), F.lit("bad_text"))
               .when(text_day != review_day(t), F.lit("other_day")))
    return (reviews.select("reviewerID", "asin", "unixReviewTime", "reviewTime",
                           problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def product_scorecard(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct catalogue key with its catalogue data and review activity.

    Both sides are aggregated to one row per key before they meet, so the join is one-to-one.
    """
    top = F.nullif(F.get(F.get("categories", 0), 0), F.lit(""))
    price = nan_to_null("price")
    catalog_side = (products.where(F.col("asin").isNotNull())
                    .groupBy("asin")
                    .agg(F.count(F.lit(1)).alias("n_catalog_rows"),
                         F.min(price).alias("min_price"),
                         F.max(price).alias("max_price"),
                         F.min(top).alias("top_category")))
    day = review_day()
    review_side = (reviews.where(F.col("asin").isNotNull())
                   .groupBy(F.col("asin").alias("key"))
                   .agg(F.count(F.lit(1)).alias("r_reviews"),
                        F.count(nan_to_null("overall")).alias("r_rated"),
                        F.avg(nan_to_null("overall")).alias("mean_rating"),
                        F.sum(F.get("helpful", 0)).alias("r_yes"),
                        F.sum(F.get("helpful", 1)).alias("r_total"),
                        F.min(day).alias("first_review"),
                        F.max(day).alias("last_review")))
    zero = F.lit(0).cast("bigint")
    return (catalog_side.join(review_side, catalog_side.asin == review_side.key, "left")
            .select("asin", "n_catalog_rows", "min_price", "max_price", "top_category",
                    F.coalesce("r_reviews", zero).alias("n_reviews"),
                    F.coalesce("r_rated", zero).alias("n_rated"),
                    "mean_rating",
                    F.coalesce("r_yes", zero).alias("helpful_yes"),
                    F.coalesce("r_total", zero).alias("helpful_total"),
                    "first_review", "last_review"))


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """How many reviewers are still writing in each month after the one they started in.

    One grouping gives each reviewer's months; what follows counts reviewers by starting month, a few
    hundred rows for any number of reviews.
    """
    month = F.months_between(F.trunc(review_day(), "month"), F.lit("1970-01-01").cast("date")).cast("int")
    reviewers = (reviews.where(F.col("reviewerID").isNotNull() & F.col("unixReviewTime").isNotNull())
                 .groupBy("reviewerID").agg(F.collect_set(month).alias("months")))
    start = F.array_min("months")
    active = (reviewers.select(start.alias("start"), F.explode("months").alias("month"))
              .groupBy("start", "month").agg(F.count(F.lit(1)).alias("active")))
    cohorts = active.groupBy("start").agg(
        F.max(F.when(F.col("month") == F.col("start"), F.col("active"))).alias("cohort_size"),
        F.max("month").alias("last"), F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("by_month"))
    latest = F.max("last").over(Window.partitionBy())
    rows = cohorts.withColumn("latest", latest).withColumn("month", F.explode(F.sequence("start", "latest")))
    found = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0))
    return rows.select(F.add_months(F.lit("1970-01-01").cast("date"), F.col("start")).alias("cohort"),
                       (F.col("month") - F.col("start")).alias("months_since"), "cohort_size",
                       found.cast("bigint").alias("active"), (found / F.col("cohort_size")).alias("share"))


_RATING = "CASE WHEN NOT isnan(overall) THEN overall END"
_CATEGORY = ("CASE WHEN categories[1][1] IS NULL OR categories[1][1] = '' THEN 'unknown' "
             "ELSE categories[1][1] END")

ORPHAN_REVIEWS_SQL = """
SELECT reviewerID, asin, overall, unixReviewTime FROM reviews r
WHERE asin IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin)
"""

REVIEW_PRICE_PAIRS_SQL = f"""
SELECT r.reviewerID, r.asin, {_RATING.replace('overall', 'r.overall')} AS overall,
       CASE WHEN NOT isnan(p.price) THEN p.price END AS price
FROM reviews r JOIN products p ON r.asin = p.asin
"""

REVIEWER_ACTIVITY_SQL = f"""
SELECT reviewerID, count(*)::BIGINT AS n_reviews, count(DISTINCT asin)::BIGINT AS n_products,
       count({_RATING})::BIGINT AS n_rated, avg({_RATING}) AS mean_rating,
       min((DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER))) AS first_review,
       max((DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER))) AS last_review
FROM reviews GROUP BY reviewerID
"""

MONTHLY_REVIEW_TREND_SQL = f"""
SELECT date_trunc('month', DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER))::DATE AS month,
       count(*)::BIGINT AS n_reviews, count({_RATING})::BIGINT AS n_rated,
       avg({_RATING}) AS mean_rating, count(DISTINCT asin)::BIGINT AS n_products
FROM reviews GROUP BY 1
"""

RATING_HISTOGRAM_BY_CATEGORY_SQL = f"""
SELECT {_CATEGORY} AS category, trunc(r.overall)::INT AS stars, count(*)::BIGINT AS n_reviews
FROM reviews r JOIN products p ON r.asin = p.asin
WHERE r.overall IS NOT NULL AND NOT isnan(r.overall)
GROUP BY 1, 2
"""

HELPFULNESS_BY_RATING_SQL = """
SELECT trunc(overall)::INT AS stars, count(*)::BIGINT AS n_reviews,
       sum(helpful[1])::BIGINT AS helpful_yes, sum(helpful[2])::BIGINT AS helpful_total,
       CASE WHEN sum(helpful[2]) <> 0 THEN sum(helpful[1]) / sum(helpful[2]) END AS share,
       count(*) FILTER (WHERE helpful[2] > 0)::BIGINT AS n_voted
FROM reviews WHERE overall IS NOT NULL AND NOT isnan(overall)
GROUP BY 1
"""

REVIEW_LENGTH_BY_RATING_SQL = """
WITH t AS (
  SELECT trunc(overall)::INT AS stars,
         len(list_filter(string_split(reviewText, ' '), lambda w: w <> '')) AS words,
         length(reviewText) AS chars, reviewText = '' AS empty
  FROM reviews
  WHERE overall IS NOT NULL AND NOT isnan(overall) AND reviewText IS NOT NULL)
SELECT stars, count(*)::BIGINT AS n_texts, avg(words) AS mean_words,
       max(words)::BIGINT AS max_words, avg(chars) AS mean_chars,
       count(*) FILTER (WHERE empty)::BIGINT AS n_empty
FROM t GROUP BY stars
"""

TOP_REVIEWED_PRODUCTS_SQL = f"""
WITH c AS (SELECT asin, count(*)::BIGINT AS n_reviews, avg({_RATING}) AS mean_rating
           FROM reviews WHERE asin IS NOT NULL GROUP BY asin)
SELECT (row_number() OVER (ORDER BY n_reviews DESC, asin))::INT AS rank, asin, n_reviews,
       mean_rating
FROM c ORDER BY n_reviews DESC, asin LIMIT 20
"""

_BAND = """CASE WHEN p.price IS NULL OR isnan(p.price) THEN 'missing'
    WHEN p.price < 10 THEN '0-10' WHEN p.price < 25 THEN '10-25' WHEN p.price < 50 THEN '25-50'
    WHEN p.price < 100 THEN '50-100' WHEN p.price < 250 THEN '100-250' ELSE '250+' END"""

PRICE_BAND_RATINGS_SQL = f"""
WITH pb AS (SELECT asin, {_BAND} AS band FROM products p),
rc AS (SELECT asin, count(*) AS n, count({_RATING}) AS nr, sum({_RATING}) AS s
       FROM reviews WHERE asin IS NOT NULL GROUP BY asin)
SELECT band, count(*)::BIGINT AS n_products, coalesce(sum(rc.n), 0)::BIGINT AS n_reviews,
       sum(rc.s) / nullif(sum(rc.nr), 0) AS mean_rating
FROM pb LEFT JOIN rc ON pb.asin = rc.asin GROUP BY band
"""

BRAND_RATING_STATS_SQL = f"""
WITH rc AS (SELECT asin, count(*) AS n, count({_RATING}) AS nr, sum({_RATING}) AS s
            FROM reviews WHERE asin IS NOT NULL GROUP BY asin)
SELECT p.brand, count(*)::BIGINT AS n_products, coalesce(sum(rc.n), 0)::BIGINT AS n_reviews,
       coalesce(sum(rc.nr), 0)::BIGINT AS n_rated, sum(rc.s) / nullif(sum(rc.nr), 0) AS mean_rating
FROM products p LEFT JOIN rc ON p.asin = rc.asin
WHERE p.brand IS NOT NULL GROUP BY p.brand
"""

CATEGORY_RATING_STATS_SQL = f"""
WITH pc AS (SELECT asin, {_CATEGORY} AS category FROM products),
n AS (SELECT category, count(*)::BIGINT AS n_products FROM pc GROUP BY category),
pr AS (SELECT pc.category, r.overall FROM pc JOIN reviews r ON pc.asin = r.asin),
s AS (SELECT category, count(*)::BIGINT AS n_reviews,
             count({_RATING})::BIGINT AS n_rated, avg({_RATING}) AS mean_rating,
             var_samp({_RATING}) AS var_rating FROM pr GROUP BY category)
SELECT n.category, n.n_products, coalesce(s.n_reviews, 0)::BIGINT AS n_reviews,
       coalesce(s.n_rated, 0)::BIGINT AS n_rated, s.mean_rating, s.var_rating
FROM n LEFT JOIN s ON n.category = s.category
"""

PRICE_RATING_CORRELATION_BY_CATEGORY_SQL = f"""
WITH pr AS (
  SELECT {_CATEGORY} AS category, p.price AS x, r.overall AS y
  FROM products p JOIN reviews r ON p.asin = r.asin
  WHERE p.price IS NOT NULL AND NOT isnan(p.price) AND r.overall IS NOT NULL
    AND NOT isnan(r.overall))
SELECT category, count(*)::BIGINT AS n_pairs,
       CASE WHEN count(*) > 1 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
         AS correlation
FROM pr GROUP BY category
"""

DUPLICATE_REVIEWS_SQL = """
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime,
       reviewTime, count(*)::BIGINT AS copies
FROM reviews
GROUP BY ALL HAVING count(*) > 1
"""

REVIEW_DEDUP_SQL = """
SELECT DISTINCT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary,
       unixReviewTime, reviewTime
FROM reviews
"""

REPEAT_REVIEWS_SQL = f"""
WITH d AS ({REVIEW_DEDUP_SQL})
SELECT reviewerID, asin, count(*)::BIGINT AS n_versions,
       count(DISTINCT {_RATING})::BIGINT AS n_ratings,
       min(unixReviewTime) AS first_time, max(unixReviewTime) AS last_time
FROM d WHERE asin IS NOT NULL GROUP BY reviewerID, asin HAVING count(*) > 1
"""

PRODUCT_SCORECARD_SQL = """
WITH c AS (
  SELECT asin, count(*)::BIGINT AS n_catalog_rows,
         min(CASE WHEN NOT isnan(price) THEN price END) AS min_price,
         max(CASE WHEN NOT isnan(price) THEN price END) AS max_price,
         min(nullif(categories[1][1], '')) AS top_category
  FROM products WHERE asin IS NOT NULL GROUP BY asin),
r AS (
  SELECT asin, count(*) AS n, count(CASE WHEN NOT isnan(overall) THEN overall END) AS nr,
         avg(CASE WHEN NOT isnan(overall) THEN overall END) AS mean_rating,
         sum(helpful[1]) AS yes, sum(helpful[2]) AS total,
         min((DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER))) AS first_review,
         max((DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER))) AS last_review
  FROM reviews WHERE asin IS NOT NULL GROUP BY asin)
SELECT c.asin, c.n_catalog_rows, c.min_price, c.max_price, c.top_category,
       coalesce(r.n, 0)::BIGINT AS n_reviews, coalesce(r.nr, 0)::BIGINT AS n_rated,
       r.mean_rating, coalesce(r.yes, 0)::BIGINT AS helpful_yes,
       coalesce(r.total, 0)::BIGINT AS helpful_total, r.first_review, r.last_review
FROM c LEFT JOIN r ON c.asin = r.asin
"""

REVIEW_TIME_MISMATCHES_SQL = """
WITH t AS (
  SELECT reviewerID, asin, unixReviewTime, reviewTime,
         CASE WHEN regexp_matches(reviewTime, '^(0[1-9]|1[0-2]) ([1-9][0-9]?), ([0-9]{4})$')
              THEN try_strptime(reviewTime, '%m %d, %Y')::DATE END AS text_day
  FROM reviews),
p AS (
  SELECT *, CASE WHEN unixReviewTime IS NULL OR unixReviewTime % 86400 <> 0 THEN 'not_midnight'
                 WHEN text_day IS NULL THEN 'bad_text'
                 WHEN text_day <> DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)
                   THEN 'other_day' END AS problem
  FROM t)
SELECT reviewerID, asin, unixReviewTime, reviewTime, problem FROM p WHERE problem IS NOT NULL
"""

REVIEWER_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT reviewerID,
         date_trunc('month', DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER))::DATE AS month
  FROM reviews),
s AS (SELECT *, min(month) OVER (PARTITION BY reviewerID) AS cohort FROM m),
c AS (SELECT cohort, count(DISTINCT reviewerID) AS cohort_size FROM s GROUP BY cohort),
grid AS (
  SELECT cohort, cohort_size,
         unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM m)) + 1)) AS months_since
  FROM c)
SELECT g.cohort, g.months_since::INT AS months_since, g.cohort_size::BIGINT AS cohort_size,
       count(s.reviewerID)::BIGINT AS active, count(s.reviewerID) / g.cohort_size AS share
FROM grid g LEFT JOIN s ON s.cohort = g.cohort AND date_diff('month', s.cohort, s.month) = g.months_since
GROUP BY g.cohort, g.months_since, g.cohort_size
"""
