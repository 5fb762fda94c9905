"""Trusted versions of the catalogue and the reviews, and what was set aside to get them.

The raw catalogue repeats keys, sometimes with conflicting values, so a join with it counts products
twice. :func:`product_master` holds each key once. :func:`clean_reviews` repairs damaged product keys
and collapses repeat deliveries. Rows that neither can use go to quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.missing import nan_to_null, text_or_null
from shoplens.operators.relational import join_lookup
from shoplens.plans.audit import export_values
from shoplens.plans.reviews import REVIEW_COLUMNS

MASTER_COLUMNS = ("title", "price", "brand", "categories", "salesRank", "related", "description")
EXPORT_COLUMNS = ("title", "price", "brand", "categories", "salesRank", "related")


def comparable(df: DataFrame, name: str) -> Column:
    """The column in a form that can be compared: a map as its sorted entries, NaN as NULL."""
    kind = df.schema[name].dataType
    if isinstance(kind, T.MapType):
        return F.array_sort(F.map_entries(name))
    return nan_to_null(name) if isinstance(kind, T.DoubleType) else F.col(name)


def product_master(products: DataFrame) -> DataFrame:
    """One row per product key, with the names of the columns whose values conflict.

    A column is kept if the key's rows hold one distinct non-NULL value in it, and is NULL otherwise.
    Smallest and largest value tell whether there are several; both are combined before the shuffle,
    so a key with many copies moves little.
    """
    spread = [f(comparable(products, c)).alias(f"{end}_{c}")
              for c in MASTER_COLUMNS for f, end in ((F.min, "low"), (F.max, "high"))]
    keys = products.where(F.col("asin").isNotNull()).groupBy("asin").agg(*spread)
    conflict = {c: F.col(f"low_{c}") != F.col(f"high_{c}") for c in MASTER_COLUMNS}

    def kept(name: str) -> Column:
        value = F.when(~conflict[name], F.col(f"low_{name}"))
        is_map = isinstance(products.schema[name].dataType, T.MapType)
        return (F.map_from_entries(value) if is_map else value).alias(name)

    names = F.array_compact(F.array(*[F.when(conflict[c], F.lit(c)) for c in MASTER_COLUMNS]))
    return keys.select("asin", *map(kept, MASTER_COLUMNS), names.alias("conflicts"))


def product_conflicts(products: DataFrame) -> DataFrame:
    """All catalogue rows of keys whose rows conflict, unchanged."""
    keys = product_master(products).where(F.size("conflicts") > 0).select(F.col("asin").alias("conflict_key"))
    return join_lookup(products, keys, "asin", "conflict_key", "left_semi")


_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repaired_keys(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """For each product key in either table (``raw_asin``) the catalogue key it stands for.

    A catalogue key stands for itself. Any other is compared without outer spaces and with a-z as
    A-Z, and stands for the one catalogue key that then equals it. ``clean_asin`` is NULL if there
    is none or several; ``matches`` says how many. Only distinct keys meet here, never reviews.
    """
    rows = products.select("asin", F.lit(True).alias("known")).union(reviews.select("asin", F.lit(False)))
    keys = rows.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.max("known").alias("known"))
    alike = Window.partitionBy(F.translate(F.trim("asin"), _LOWER, _UPPER))
    catalog_key = F.when(F.col("known"), F.col("asin"))
    matches = F.count(catalog_key).over(alike)
    only = F.when(matches == 1, F.min(catalog_key).over(alike))
    return keys.select(F.col("asin").alias("raw_asin"), F.coalesce(catalog_key, only).alias("clean_asin"),
                       matches.alias("matches"))


def clean_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews of catalogue products, with repaired keys, NaN ratings as NULL and each row once.

    The keys are hashed for the join, so that no task sorts the whole texts of a popular product's reviews.
    """
    keys = repaired_keys(reviews, products).where(F.col("clean_asin").isNotNull()).hint("shuffle_hash")
    clean = {"asin": F.col("clean_asin"), "overall": nan_to_null("overall")}
    return (join_lookup(reviews, keys, "asin", "raw_asin", "inner")
            .select(*[clean.get(c, F.col(c)).alias(c) for c in REVIEW_COLUMNS]).distinct())


def rejected_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The reviews that :func:`clean_reviews` leaves out, unchanged, with the ``reason``: 'no_key',
    'unknown_product' or 'ambiguous_key'."""
    found = join_lookup(reviews.select(*REVIEW_COLUMNS), repaired_keys(reviews, products), "asin", "raw_asin")
    reason = (F.when(F.col("asin").isNull(), "no_key").when(F.col("matches") > 1, "ambiguous_key")
              .otherwise("unknown_product"))
    return found.where(F.col("clean_asin").isNull()).select(*REVIEW_COLUMNS, reason.alias("reason"))


def catalog_export_differences(products: DataFrame, product_text: DataFrame) -> DataFrame:
    """Per product key and column in which the text export disagrees with the catalogue: the key's
    rows in both.

    All values of a key are compared, repeats included, in any order. Each value becomes a digest, and
    the digests of both tables are counted against each other in one grouping.
    """
    stored = products.withColumns({c: text_or_null(c) for c in ("title", "brand")})

    def digests(df: DataFrame, in_catalog: bool) -> DataFrame:
        # A NULL field is left out of the JSON text, so it differs from every value.
        values = [F.struct(F.lit(c).alias("column_name"),
                           F.sha2(F.to_json(F.struct(comparable(df, c).alias("v"))), 256).alias("value"))
                  for c in EXPORT_COLUMNS]
        return df.select("asin", F.explode(F.array(*values)).alias("x"),
                         F.lit(int(in_catalog)).alias("stored"), F.lit(int(not in_catalog)).alias("exported"))

    counts = (digests(stored, True).union(digests(export_values(product_text), False))
              .groupBy("asin", "x.column_name", "x.value")
              .agg(F.sum("stored").alias("stored"), F.sum("exported").alias("exported")))
    return (counts.groupBy("asin", "column_name")
            .agg(F.sum("stored").alias("n_products"), F.sum("exported").alias("n_text"),
                 F.bool_or(F.col("stored") != F.col("exported")).alias("differs"))
            .where("differs").drop("differs"))


PRODUCT_MASTER_SQL = """
WITH p AS (
  SELECT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price),
         list_sort(map_entries(salesRank)) AS ranks, list_sort(map_entries(related)) AS links
  FROM products),
k AS (
  SELECT asin, count(DISTINCT title) AS t, count(DISTINCT price) AS p, count(DISTINCT brand) AS b,
         count(DISTINCT categories) AS c, count(DISTINCT ranks) AS s, count(DISTINCT links) AS r,
         count(DISTINCT description) AS d, any_value(title) AS title, any_value(price) AS price,
         any_value(brand) AS brand, any_value(categories) AS categories, any_value(salesRank) AS salesRank,
         any_value(related) AS related, any_value(description) AS description
  FROM p GROUP BY asin)
SELECT asin, CASE WHEN t = 1 THEN title END AS title, CASE WHEN p = 1 THEN price END AS price, CASE WHEN b = 1 THEN brand END AS brand,
       CASE WHEN c = 1 THEN categories END AS categories, CASE WHEN s = 1 THEN salesRank END AS salesRank,
       CASE WHEN r = 1 THEN related END AS related, CASE WHEN d = 1 THEN description END AS description,
       list_filter([CASE WHEN t > 1 THEN 'title' END, CASE WHEN p > 1 THEN 'price' END,
                    CASE WHEN b > 1 THEN 'brand' END, CASE WHEN c > 1 THEN 'categories' END,
                    CASE WHEN s > 1 THEN 'salesRank' END, CASE WHEN r > 1 THEN 'related' END,
                    CASE WHEN d > 1 THEN 'description' END], lambda x: x IS NOT NULL) AS conflicts
FROM k
"""

CLEAN_REVIEWS_SQL = """
WITH known AS (
  SELECT DISTINCT asin, translate(trim(asin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS alike
  FROM products WHERE asin IS NOT NULL),
single AS (SELECT alike, min(asin) AS asin FROM known GROUP BY alike HAVING count(*) = 1),
keyed AS (
  SELECT r.* REPLACE (coalesce(k.asin, s.asin) AS asin, CASE WHEN NOT isnan(overall) THEN overall END AS overall)
  FROM reviews r LEFT JOIN known k ON r.asin = k.asin
  LEFT JOIN single s
    ON translate(trim(r.asin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = s.alike)
SELECT DISTINCT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime
FROM keyed WHERE asin IS NOT NULL
"""
