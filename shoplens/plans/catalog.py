"""Catalogue structure: categories, sales ranks, prices, duplicate keys and data-quality flags.

Everything here is a scan of ``products`` followed by generators (explode of a map or list),
partial aggregations and, where rows must be related to the whole catalogue, a key join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.missing import is_present_number, nan_to_null
from shoplens.functions.nested import category_or_unknown, top_category
from shoplens.operators.relational import describe_numeric, join_lookup, orphan_rows

# Relative error of the approximate quantiles: 1 / accuracy. 1e-4 keeps ranks well inside the
# 0.1% band the reports promise while the sketch stays a few kilobytes per group.
QUANTILE_ACCURACY = 10_000


def product_top_category(products: DataFrame) -> DataFrame:
    """Per catalogue row: asin and the first element of its first category path (or NULL)."""
    return products.select("asin", top_category("categories").alias("category"))


def processed_products(products: DataFrame) -> DataFrame:
    """Per catalogue row: asin, title ('unknown' when NULL) and one category label ('unknown'
    when the top category is missing or ''). The input of word-vector and encoding jobs."""
    return products.select(
        "asin",
        F.coalesce(F.col("title"), F.lit("unknown")).alias("title"),
        category_or_unknown("categories").alias("category"),
    )


def sales_rank_entries(products: DataFrame) -> DataFrame:
    """One row per sales-rank entry; a NULL or empty map gives one row of two NULLs."""
    return products.select(
        "asin",
        F.explode_outer("salesRank").alias("bestSalesCategory", "bestSalesRank"))


def category_sales_summary(products: DataFrame) -> DataFrame:
    """One row summarising sales-rank entries and top categories over all catalogue rows.

    Both grains come from a single scan: ``posexplode_outer`` yields the entry rows, and the
    first entry row of each product (position 0, or NULL for an empty map) stands for the
    product, so product counts and entry statistics share one aggregation.
    """
    rows = products.select(
        top_category("categories").alias("category"),
        F.posexplode_outer("salesRank").alias("pos", "bestSalesCategory", "bestSalesRank"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    category = F.col("category")
    return rows.agg(
        F.count_if(first).alias("count_total"),
        F.avg("bestSalesRank").alias("mean_bestSalesRank"),
        F.var_samp("bestSalesRank").alias("variance_bestSalesRank"),
        F.count_if(first & (category.isNull() | (category == ""))).alias("numNulls_category"),
        F.count_distinct(F.nullif(category, F.lit(""))).alias("countDistinct_category"),
        F.count_if(F.col("bestSalesCategory").isNull()).alias("numNulls_bestSalesCategory"),
        F.count_distinct("bestSalesCategory").alias("countDistinct_bestSalesCategory"),
    )


def sales_rank_category_stats(products: DataFrame) -> DataFrame:
    """Per sales-rank category: entries, best, mean and worst rank."""
    return (products.select(F.explode("salesRank").alias("category", "rank"))
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.min("rank").alias("min_rank"),
                 F.avg("rank").alias("mean_rank"),
                 F.max("rank").alias("max_rank")))


def leaf_category_counts(products: DataFrame) -> DataFrame:
    """Per distinct full category path: catalogue rows listing it at least once."""
    paths = products.select(F.explode(F.array_distinct("categories")).alias("path"))
    return (paths.where(F.size("path") > 0)
            .groupBy("path").agg(F.count(F.lit(1)).alias("n_products")))


def category_price_stats(products: DataFrame) -> DataFrame:
    """Price statistics per top category ('unknown' for a missing one)."""
    price = nan_to_null("price")
    return (products.select(category_or_unknown("categories").alias("category"),
                            price.alias("price"))
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_products"),
                 F.count("price").alias("n_priced"),
                 F.avg("price").alias("mean_price"),
                 F.stddev_samp("price").alias("std_price"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price")))


def category_median_price(products: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median price per top category, from a mergeable quantile sketch."""
    return (products.where(is_present_number("price"))
            .select(category_or_unknown("categories").alias("category"), "price")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_priced"),
                 F.percentile_approx("price", 0.5, accuracy).alias("median_price")))


def price_distribution_exact(products: DataFrame) -> DataFrame:
    """Exact mean, sample std, interpolated median, min, max and count of present prices.

    The exact median keeps one counter per distinct price, so its state grows with distinct
    prices, not rows.
    """
    stats = describe_numeric(products.select(nan_to_null("price").alias("price")), "price",
                             exact=True)
    return stats.select("mean", "std", "median", "min", "max", F.col("n").alias("n_priced"))


DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def price_deciles(products: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate price deciles of the catalogue, all from one sketch."""
    qs = F.array(*[F.lit(q) for q in DECILES])
    sketch = (products.where(is_present_number("price"))
              .agg(F.percentile_approx("price", qs, accuracy).alias("prices")))
    return sketch.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("prices").alias("price")))
                         .alias("d")).select("d.q", "d.price")


def row_hash(df: DataFrame) -> Column:
    """SHA-256 of a whole row as JSON: equal rows (NULL = NULL, NaN = NaN, lists and maps by content
    and order) share it, and NULL, an empty list and a nested empty list differ."""
    return F.sha2(F.to_json(F.struct(*(F.col(c) for c in df.columns))), 256)


def duplicate_product_keys(products: DataFrame) -> DataFrame:
    """Keys on two or more catalogue rows, with row and distinct-version counts.

    Two partial aggregations over (key, row hash): first collapsing identical versions, then
    counting rows and versions per key. Only hashes move, never whole rows.
    """
    versions = (products.select("asin", row_hash(products).alias("version"))
                .groupBy("asin", "version").agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("asin")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") > 1))


def catalog_quality_flags(products: DataFrame) -> DataFrame:
    """Per catalogue row, one flag per data-quality problem the audit checks.

    ``n_dangling_links`` depends only on the related map, so the links of each distinct map are
    checked against the catalogue once, counted, and looked up by a digest of the map. Only the
    flags and the two lookup keys of a row are shuffled.
    """
    map_digest = F.when(F.size("related") > 0, F.sha2(F.to_json("related"), 256))
    maps = (products.select(map_digest.alias("map_key"), "related").where(F.col("map_key").isNotNull())
            .groupBy("map_key").agg(F.first("related").alias("map")))
    links = (maps.select("map_key", F.explode(F.map_values("map")).alias("dsts"))
             .select("map_key", F.explode("dsts").alias("dst")))
    dangling = (orphan_rows(links, products, "dst", "asin")
                .groupBy("map_key").agg(F.count(F.lit(1)).alias("dangling")))
    key_rows = (products.where(F.col("asin").isNotNull())
                .groupBy(F.col("asin").alias("key")).agg(F.count(F.lit(1)).alias("key_rows")))
    top = top_category("categories")
    flags = products.select(
        "asin",
        F.col("title").isNull().alias("title_null"),
        F.coalesce(F.col("title") == "", F.lit(False)).alias("title_blank"),
        F.coalesce(F.col("title") == "unknown", F.lit(False)).alias("title_unknown"),
        (~is_present_number("price")).alias("price_missing"),
        (top.isNull() | (top == "")).alias("category_missing"),
        (F.col("salesRank").isNull() | (F.size("salesRank") == 0)).alias("sales_rank_missing"),
        F.col("related").isNull().alias("related_missing"),
        # A row without links has no digest. Its own key, which is no digest, keeps such rows apart.
        F.coalesce(map_digest, "asin").alias("related_key"))
    found = join_lookup(join_lookup(flags, dangling, "related_key", "map_key"), key_rows, "asin", "key")
    return found.select(*[c for c in flags.columns if c != "related_key"],
                        F.coalesce("dangling", F.lit(0)).cast("bigint").alias("n_dangling_links"),
                        (F.col("key_rows") > 1).alias("repeated_key"))


PRODUCT_TOP_CATEGORY_SQL = """
SELECT asin, categories[1][1] AS category FROM products
"""

PROCESSED_PRODUCTS_SQL = """
SELECT asin, coalesce(title, 'unknown') AS title,
       CASE WHEN categories[1][1] IS NULL OR categories[1][1] = '' THEN 'unknown'
            ELSE categories[1][1] END AS category
FROM products
"""

SALES_RANK_ENTRIES_SQL = """
SELECT asin, unnest(map_keys(salesRank)) AS bestSalesCategory,
       unnest(map_values(salesRank)) AS bestSalesRank
FROM products WHERE cardinality(salesRank) > 0
UNION ALL
SELECT asin, NULL, NULL FROM products WHERE salesRank IS NULL OR cardinality(salesRank) = 0
"""

CATEGORY_SALES_SUMMARY_SQL = f"""
WITH e AS ({SALES_RANK_ENTRIES_SQL}),
c AS (SELECT categories[1][1] AS category FROM products),
ce AS (SELECT count(*)::BIGINT AS count_total,
              count(*) FILTER (WHERE category IS NULL OR category = '')::BIGINT AS numNulls_category,
              count(DISTINCT nullif(category, ''))::BIGINT AS countDistinct_category FROM c),
ee AS (SELECT avg(bestSalesRank) AS mean_bestSalesRank,
              var_samp(bestSalesRank) AS variance_bestSalesRank,
              count(*) FILTER (WHERE bestSalesCategory IS NULL)::BIGINT AS numNulls_bestSalesCategory,
              count(DISTINCT bestSalesCategory)::BIGINT AS countDistinct_bestSalesCategory FROM e)
SELECT count_total, mean_bestSalesRank, variance_bestSalesRank, numNulls_category,
       countDistinct_category, numNulls_bestSalesCategory, countDistinct_bestSalesCategory
FROM ce, ee
"""

SALES_RANK_CATEGORY_STATS_SQL = """
WITH e AS (SELECT unnest(map_keys(salesRank)) AS category, unnest(map_values(salesRank)) AS r
           FROM products WHERE cardinality(salesRank) > 0)
SELECT category, count(*)::BIGINT AS n_entries, min(r) AS min_rank, avg(r) AS mean_rank,
       max(r) AS max_rank
FROM e GROUP BY category
"""

LEAF_CATEGORY_COUNTS_SQL = """
WITH p AS (SELECT unnest(list_distinct(categories)) AS path FROM products)
SELECT path, count(*)::BIGINT AS n_products FROM p
WHERE path IS NOT NULL AND len(path) > 0 GROUP BY path
"""

CATEGORY_PRICE_STATS_SQL = """
WITH p AS (
  SELECT CASE WHEN categories[1][1] IS NULL OR categories[1][1] = '' THEN 'unknown'
              ELSE categories[1][1] END AS category,
         CASE WHEN NOT isnan(price) THEN price END AS price
  FROM products)
SELECT category, count(*)::BIGINT AS n_products, count(price)::BIGINT AS n_priced,
       avg(price) AS mean_price, stddev_samp(price) AS std_price,
       min(price) AS min_price, max(price) AS max_price
FROM p GROUP BY category
"""

PRICE_DISTRIBUTION_EXACT_SQL = """
WITH p AS (SELECT price FROM products WHERE price IS NOT NULL AND NOT isnan(price))
SELECT avg(price) AS mean, stddev_samp(price) AS std, quantile_cont(price, 0.5) AS median,
       min(price) AS min, max(price) AS max, count(*)::BIGINT AS n_priced
FROM p
"""

DUPLICATE_PRODUCT_KEYS_SQL = """
WITH v AS (
  SELECT asin, count(*) AS n FROM products
  GROUP BY asin, title, price, brand, categories, map_entries(salesRank), map_entries(related),
           description)
SELECT asin, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM v GROUP BY asin HAVING sum(n) > 1
"""

CATALOG_QUALITY_FLAGS_SQL = """
SELECT p.asin,
       p.title IS NULL AS title_null,
       coalesce(p.title = '', false) AS title_blank,
       coalesce(p.title = 'unknown', false) AS title_unknown,
       p.price IS NULL OR isnan(p.price) AS price_missing,
       p.categories[1][1] IS NULL OR p.categories[1][1] = '' AS category_missing,
       p.salesRank IS NULL OR cardinality(p.salesRank) = 0 AS sales_rank_missing,
       p.related IS NULL AS related_missing,
       coalesce((SELECT count(*) FROM (SELECT unnest(v) AS d
                                       FROM (SELECT unnest(map_values(p.related)) AS v))
                 WHERE d IS NULL OR d NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)),
                0)::BIGINT AS n_dangling_links,
       (SELECT count(*) FROM products q WHERE q.asin = p.asin) > 1 AS repeated_key
FROM products p
"""


def product_best_sales_rank(products: DataFrame) -> DataFrame:
    """Per catalogue row: its best (smallest) sales rank and the category holding it, ties to
    the smaller category name; NULL when the map has no ranked entry."""
    entries = F.filter(F.map_entries("salesRank"), lambda e: e["value"].isNotNull())
    best = F.array_min(F.transform(entries, lambda e: F.struct(e["value"].alias("rank"),
                                                                e["key"].alias("category"))))
    return products.select("asin", best["category"].alias("best_category"),
                           best["rank"].alias("best_rank"))


PRODUCT_BEST_SALES_RANK_SQL = """
SELECT asin,
       list_sort(list_filter(map_entries(salesRank), lambda e: e.value IS NOT NULL)
                 .list_transform(lambda e: {'rank': e.value, 'category': e.key}))[1].category
         AS best_category,
       list_min(list_filter(map_values(salesRank), lambda v: v IS NOT NULL)) AS best_rank
FROM products
"""
