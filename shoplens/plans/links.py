"""Reports over the related-product graph: also-viewed prices, orphans, in-degree, mutual
pairs and links between categories.

Link targets are skewed (a few popular products collect most links). Joins with per-key tables go
through ``join_lookup``, so that adaptive execution can split a hot target. No join here is forced to
broadcast: the catalogue grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.missing import is_present_number, nan_to_null
from shoplens.functions.nested import category_or_unknown
from shoplens.operators.edges import relation_edges, relation_links
from shoplens.operators.relational import join_lookup, orphan_rows

ALSO_VIEWED = "also_viewed"


def catalog_keys(products: DataFrame) -> DataFrame:
    """Distinct non-null catalogue keys (one row per key)."""
    return products.select("asin").where(F.col("asin").isNotNull()).distinct()


def price_by_key(products: DataFrame) -> DataFrame:
    """Per catalogue key: sum and count of present prices over its rows, and its row count."""
    price = nan_to_null("price")
    return (products.where(F.col("asin").isNotNull())
            .groupBy("asin")
            .agg(F.sum(price).alias("price_sum"), F.count(price).alias("price_n"),
                 F.count(F.lit(1)).alias("key_rows")))


def also_viewed_links(products: DataFrame) -> DataFrame:
    """One row per element of each product's also-viewed list: asin, position, dst."""
    return relation_links(products, ALSO_VIEWED)


def also_viewed_neighbor_prices(products: DataFrame) -> DataFrame:
    """Each also-viewed link with the price of every catalogue row of its target.

    Unknown targets keep one row with a NULL price; a target on two rows gives two rows.
    """
    links = also_viewed_links(products)
    prices = (products.where(F.col("asin").isNotNull())
              .select(F.col("asin").alias("target"), nan_to_null("price").alias("dst_price")))
    return (links.join(prices, links.dst == prices.target, "left")
            .select("asin", "position", "dst", "dst_price"))


def product_also_viewed_stats(products: DataFrame) -> DataFrame:
    """Per distinct product: mean price of its also-viewed targets and how many it lists.

    One join and one grouping: every product row keeps at least one (possibly NULL) link via
    ``posexplode_outer``, links meet a per-key price table, and sums are pooled per product.
    A target on two catalogue rows contributes both prices, exactly as a row-level join would.
    """
    links = relation_links(products, ALSO_VIEWED, outer=True)
    prices = price_by_key(products).withColumnRenamed("asin", "target")
    return (join_lookup(links, prices, "dst", "target").groupBy("asin")
            .agg(F.try_divide(F.sum("price_sum"), F.sum("price_n")).alias("meanPriceAlsoViewed"),
                 F.nullif(F.count("dst"), F.lit(0)).alias("countAlsoViewed")))


def also_viewed_summary(products: DataFrame) -> DataFrame:
    """One row summarising also-viewed mean price and count over distinct products."""
    stats = product_also_viewed_stats(products)
    return stats.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg("meanPriceAlsoViewed").alias("mean_meanPriceAlsoViewed"),
        F.var_samp("meanPriceAlsoViewed").alias("variance_meanPriceAlsoViewed"),
        F.count_if(F.col("meanPriceAlsoViewed").isNull()).alias("numNulls_meanPriceAlsoViewed"),
        F.avg("countAlsoViewed").alias("mean_countAlsoViewed"),
        F.var_samp("countAlsoViewed").alias("variance_countAlsoViewed"),
        F.count_if(F.col("countAlsoViewed").isNull()).alias("numNulls_countAlsoViewed"),
    )


def also_viewed_price_gap(products: DataFrame) -> DataFrame:
    """Each priced catalogue row against the mean price of its also-viewed products."""
    stats = (product_also_viewed_stats(products)
             .where(F.col("meanPriceAlsoViewed").isNotNull())
             .select(F.col("asin").alias("key"), "meanPriceAlsoViewed"))
    priced = products.where(is_present_number("price")).select("asin", "price")
    gap = F.col("price") - F.col("meanPriceAlsoViewed")
    return (join_lookup(priced, stats, "asin", "key", "inner")
            .select("asin", "price", F.col("meanPriceAlsoViewed").alias("mean_also_viewed"),
                    gap.alias("gap"), (gap < 0).alias("cheaper")))


def edges(products: DataFrame) -> DataFrame:
    """Every related-product link: src, relation, position, dst."""
    return relation_edges(products)


def orphan_links(products: DataFrame) -> DataFrame:
    """Links whose target is on no catalogue row (a NULL target is an orphan)."""
    return (orphan_rows(relation_edges(products), products, "dst", "asin")
            .select("src", "relation", "position", "dst"))


def related_in_degree(products: DataFrame) -> DataFrame:
    """Per (target, relation): links, distinct sources, and whether the target is catalogued."""
    degree = (relation_edges(products).where(F.col("dst").isNotNull())
              .groupBy("dst", "relation")
              .agg(F.count(F.lit(1)).alias("n_links"),
                   F.count_distinct("src").alias("n_sources")))
    keys = catalog_keys(products).withColumn("found", F.lit(True))
    return (degree.join(keys, degree.dst == keys.asin, "left")
            .select("dst", "relation", "n_links", "n_sources",
                    F.coalesce("found", F.lit(False)).alias("in_catalog")))


def mutual_related_pairs(products: DataFrame) -> DataFrame:
    """Unordered pairs (a < b) that list each other under the same relation.

    No self-join: each edge is keyed by its unordered pair; a pair is mutual exactly when both
    endpoints occur as a source within its group, i.e. the smallest and largest source differ.
    """
    e = (relation_edges(products)
         .where(F.col("dst").isNotNull() & F.col("src").isNotNull() & (F.col("src") != F.col("dst"))))
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    return (e.groupBy("relation", lo.alias("asin_a"), hi.alias("asin_b"))
            .agg(F.min("src").alias("s_min"), F.max("src").alias("s_max"))
            .where(F.col("s_min") != F.col("s_max"))
            .select("relation", "asin_a", "asin_b"))


def cross_category_links(products: DataFrame) -> DataFrame:
    """Link counts per (source category, target category, relation).

    Edges are first counted per (source category, relation, target key), and catalogue rows per
    (key, category); the join then multiplies counts instead of rows.
    """
    edge_counts = (relation_edges(products, category_or_unknown("categories").alias("src_category"))
                   .groupBy("src_category", "relation", "dst")
                   .agg(F.count(F.lit(1)).alias("n")))
    targets = (products.where(F.col("asin").isNotNull())
               .groupBy(F.col("asin").alias("target"),
                        category_or_unknown("categories").alias("dst_category"))
               .agg(F.count(F.lit(1)).alias("m")))
    joined = edge_counts.join(targets, edge_counts.dst == targets.target, "left")
    return (joined.groupBy("src_category",
                           F.coalesce("dst_category", F.lit("missing")).alias("dst_category"),
                           "relation")
            .agg(F.sum(F.col("n") * F.coalesce("m", F.lit(1))).alias("n_links")))


ALSO_VIEWED_LINKS_SQL = """
SELECT asin, (generate_subscripts(related['also_viewed'], 1) - 1)::INT AS position,
       unnest(related['also_viewed']) AS dst
FROM products
WHERE related IS NOT NULL AND len(related['also_viewed']) > 0
"""

ALSO_VIEWED_NEIGHBOR_PRICES_SQL = f"""
WITH l AS ({ALSO_VIEWED_LINKS_SQL})
SELECT l.asin, l.position, l.dst, CASE WHEN NOT isnan(p.price) THEN p.price END AS dst_price
FROM l LEFT JOIN products p ON l.dst = p.asin
"""

PRODUCT_ALSO_VIEWED_STATS_SQL = f"""
WITH n AS ({ALSO_VIEWED_NEIGHBOR_PRICES_SQL}),
l AS ({ALSO_VIEWED_LINKS_SQL}),
np AS (SELECT asin, avg(dst_price) AS meanPriceAlsoViewed FROM n GROUP BY asin),
lc AS (SELECT asin, count(dst) AS c FROM l GROUP BY asin),
k AS (SELECT DISTINCT asin FROM products)
SELECT k.asin, np.meanPriceAlsoViewed, CASE WHEN lc.c > 0 THEN lc.c END::BIGINT AS countAlsoViewed
FROM k LEFT JOIN np ON k.asin = np.asin LEFT JOIN lc ON k.asin = lc.asin
"""

ALSO_VIEWED_SUMMARY_SQL = f"""
WITH s AS ({PRODUCT_ALSO_VIEWED_STATS_SQL})
SELECT count(*)::BIGINT AS count_total,
       avg(meanPriceAlsoViewed) AS mean_meanPriceAlsoViewed,
       var_samp(meanPriceAlsoViewed) AS variance_meanPriceAlsoViewed,
       count(*) FILTER (WHERE meanPriceAlsoViewed IS NULL)::BIGINT AS numNulls_meanPriceAlsoViewed,
       avg(countAlsoViewed) AS mean_countAlsoViewed,
       var_samp(countAlsoViewed) AS variance_countAlsoViewed,
       count(*) FILTER (WHERE countAlsoViewed IS NULL)::BIGINT AS numNulls_countAlsoViewed
FROM s
"""

ALSO_VIEWED_PRICE_GAP_SQL = f"""
WITH s AS ({PRODUCT_ALSO_VIEWED_STATS_SQL})
SELECT p.asin, p.price, s.meanPriceAlsoViewed AS mean_also_viewed,
       p.price - s.meanPriceAlsoViewed AS gap, p.price - s.meanPriceAlsoViewed < 0 AS cheaper
FROM products p JOIN s ON p.asin = s.asin
WHERE p.price IS NOT NULL AND NOT isnan(p.price) AND s.meanPriceAlsoViewed IS NOT NULL
"""

RELATION_EDGES_SQL = """
WITH m AS (SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS dsts
           FROM products WHERE cardinality(related) > 0)
SELECT asin AS src, relation, (generate_subscripts(dsts, 1) - 1)::INT AS position,
       unnest(dsts) AS dst
FROM m WHERE len(dsts) > 0
"""

ORPHAN_LINKS_SQL = f"""
WITH e AS ({RELATION_EDGES_SQL})
SELECT src, relation, position, dst FROM e
WHERE dst IS NULL OR dst NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
"""

RELATED_IN_DEGREE_SQL = f"""
WITH e AS ({RELATION_EDGES_SQL})
SELECT dst, relation, count(*)::BIGINT AS n_links, count(DISTINCT src)::BIGINT AS n_sources,
       dst IN (SELECT asin FROM products WHERE asin IS NOT NULL) AS in_catalog
FROM e WHERE dst IS NOT NULL GROUP BY dst, relation
"""

MUTUAL_RELATED_PAIRS_SQL = f"""
WITH e AS (SELECT DISTINCT relation, src, dst FROM ({RELATION_EDGES_SQL})
           WHERE dst IS NOT NULL AND src <> dst)
SELECT a.relation, a.src AS asin_a, a.dst AS asin_b
FROM e a JOIN e b ON a.relation = b.relation AND a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

CROSS_CATEGORY_LINKS_SQL = """
WITH p AS (SELECT asin, related,
                  CASE WHEN categories[1][1] IS NULL OR categories[1][1] = '' THEN 'unknown'
                       ELSE categories[1][1] END AS category FROM products),
m AS (SELECT category AS src_category, unnest(map_keys(related)) AS relation,
             unnest(map_values(related)) AS dsts FROM p WHERE cardinality(related) > 0),
e AS (SELECT src_category, relation, unnest(dsts) AS dst FROM m WHERE len(dsts) > 0)
SELECT e.src_category, coalesce(t.category, 'missing') AS dst_category, e.relation,
       count(*)::BIGINT AS n_links
FROM e LEFT JOIN p t ON e.dst = t.asin
GROUP BY 1, 2, 3
"""


def relation_summary(products: DataFrame) -> DataFrame:
    """The also-viewed summary for every relation: per relation, over the distinct products
    listing at least one link under it, the mean and sample variance of their targets' mean
    price and of their link counts, and how many have no priced target.

    One generator pass over all lists, one join with the per-key price table, and two
    groupings: per (relation, product), then per relation.
    """
    edges = relation_edges(products)
    prices = price_by_key(products).withColumnRenamed("asin", "target")
    per_product = (join_lookup(edges, prices, "dst", "target")
                   .groupBy("relation", F.col("src").alias("asin"))
                   .agg(F.try_divide(F.sum("price_sum"), F.sum("price_n")).alias("mean_price"),
                        F.count("dst").alias("n_links")))
    return (per_product.groupBy("relation")
            .agg(F.count(F.lit(1)).alias("n_products"),
                 F.avg("mean_price").alias("mean_meanPrice"),
                 F.var_samp("mean_price").alias("variance_meanPrice"),
                 F.count_if(F.col("mean_price").isNull()).alias("numNulls_meanPrice"),
                 F.avg("n_links").alias("mean_countLinks"),
                 F.var_samp("n_links").alias("variance_countLinks")))


RELATION_SUMMARY_SQL = f"""
WITH e AS ({RELATION_EDGES_SQL}),
p AS (SELECT asin, CASE WHEN NOT isnan(price) THEN price END AS price FROM products),
pp AS (SELECT e.relation, e.src AS asin, avg(p.price) AS mean_price FROM e
       LEFT JOIN p ON e.dst = p.asin GROUP BY 1, 2),
pc AS (SELECT relation, src AS asin, count(dst) AS n_links FROM e GROUP BY 1, 2),
per AS (SELECT pp.relation, pp.asin, pp.mean_price, pc.n_links FROM pp
        JOIN pc ON pp.relation = pc.relation AND pp.asin = pc.asin)
SELECT relation, count(*)::BIGINT AS n_products, avg(mean_price) AS mean_meanPrice,
       var_samp(mean_price) AS variance_meanPrice,
       count(*) FILTER (WHERE mean_price IS NULL)::BIGINT AS numNulls_meanPrice,
       avg(n_links) AS mean_countLinks, var_samp(n_links) AS variance_countLinks
FROM per GROUP BY relation
"""
