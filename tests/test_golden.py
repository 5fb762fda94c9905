"""Every catalogue report on a hand-sized catalogue whose answers can be worked out by hand.

Five products (made up for the test) cover a missing title, an empty title, the title
'unknown', a missing price, an empty category path name, a missing and an empty sales-rank
map, repeated and unknown link targets and an empty link list; six reviews include a missing
rating and a review of an unknown product.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.plans import audit, catalog, links, ratings
from shoplens.sources.tables import PRODUCTS_SCHEMA

PRODUCTS = [
    ("A", "Red Pen", 10.0, None, [["Office", "Pens"]], {"Office": 5},
     {"also_viewed": ["B", "B", "C", "Z"]}, None),
    ("B", None, 20.0, None, [["Office"], ["Gifts"]], {"Office": 1, "Toys": 9},
     {"also_viewed": ["D"], "also_bought": ["A"]}, None),
    ("C", "", 50.0, None, [[""]], {}, {"also_viewed": []}, None),
    ("D", "unknown", None, None, None, None, None, None),
    ("E", "Toy Car", 100.0, None, [["Kid's"]], {"Toys": 5}, {"also_bought": ["Y"]}, None),
]
REVIEWS = [("A", 5.0), ("A", 3.0), ("B", 2.0), ("C", None), ("D", 4.0), ("Z", 1.0)]


def _text(value) -> str | None:
    return None if value is None else repr(value)


@pytest.fixture(scope="module")
def tables(spark):
    products = spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA)
    reviews = spark.createDataFrame(REVIEWS, "asin string, overall double")
    product_text = spark.createDataFrame(
        [(a, t, None if p is None else str(p), b, _text(c), _text(s), _text(r))
         for a, t, p, b, c, s, r, _ in PRODUCTS],
        "asin string, title string, price string, brand string, categories string, "
        "salesRank string, related string")
    return products, reviews, product_text


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_rating_summary(tables):
    products, reviews, _ = tables
    row = one(ratings.rating_summary(reviews, products))
    assert row == pytest.approx({"count_total": 5, "mean_meanRating": 10 / 3,
                                 "variance_meanRating": 4 / 3, "numNulls_meanRating": 2,
                                 "mean_countRating": 1.0, "variance_countRating": 2 / 3,
                                 "numNulls_countRating": 2})


def test_category_sales_summary(tables):
    products, _, _ = tables
    row = one(catalog.category_sales_summary(products))
    assert row == pytest.approx({"count_total": 5, "mean_bestSalesRank": 5.0,
                                 "variance_bestSalesRank": 32 / 3, "numNulls_category": 2,
                                 "countDistinct_category": 2, "numNulls_bestSalesCategory": 2,
                                 "countDistinct_bestSalesCategory": 2})


def test_also_viewed_summary(tables):
    products, _, _ = tables
    row = one(links.also_viewed_summary(products))
    assert row["variance_meanPriceAlsoViewed"] is None
    del row["variance_meanPriceAlsoViewed"]
    assert row == pytest.approx({"count_total": 5, "mean_meanPriceAlsoViewed": 30.0,
                                 "numNulls_meanPriceAlsoViewed": 4, "mean_countAlsoViewed": 2.5,
                                 "variance_countAlsoViewed": 4.5, "numNulls_countAlsoViewed": 3})


def test_audit_questions(tables):
    _, reviews, product_text = tables
    assert one(audit.price_rating_correlation(reviews, product_text))["correlation"] == -0.76
    stats = one(audit.price_distribution(product_text))
    assert (stats["mean"], stats["std"], stats["min"], stats["max"]) == (45.0, 40.41, 10.0, 100.0)
    assert 20.0 <= stats["median"] <= 50.0
    counts = [tuple(r) for r in audit.super_category_counts(product_text).collect()]
    assert counts == [("", 2), ("Office", 2), ("Kid's", 1)]
    assert one(audit.dangling_review_check(reviews, product_text))["has_dangling"] == 1
    assert one(audit.dangling_related_check(product_text))["has_dangling"] == 1
    missing = {(r.table_name, r.column_name): r.pct_missing
               for r in audit.missing_value_report(reviews, product_text).collect()}
    assert missing[("reviews", "asin")] == 0.0 and missing[("reviews", "overall")] == 16.67
    assert missing[("products", "asin")] == 0.0
    assert missing[("products", "title")] == 40.0
    for column in ("price", "categories", "salesRank", "related"):
        assert missing[("products", column)] == 20.0


def test_exact_price_distribution(tables):
    products, _, _ = tables
    row = one(catalog.price_distribution_exact(products))
    assert (row["mean"], row["median"], row["min"], row["max"], row["n_priced"]) == \
        (45.0, 35.0, 10.0, 100.0, 4)


def test_dangling_flags_clear_without_unknown_keys(tables):
    _, reviews, product_text = tables
    clean_reviews = reviews.where("asin <> 'Z'")
    assert one(audit.dangling_review_check(clean_reviews, product_text))["has_dangling"] == 0
    # Drop the two lists that name unknown products (Z and Y); every other link resolves.
    clean_links = product_text.withColumn(
        "related", F.when(F.col("asin").isin("A", "E"), F.lit(None)).otherwise(F.col("related")))
    assert one(audit.dangling_related_check(clean_links))["has_dangling"] == 0
