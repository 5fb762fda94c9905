"""Trusted tables on a few made-up rows, and the laws that hold on whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import cleaning
from shoplens.sources import tables
from shoplens.sources.tables import PRODUCT_TEXT_SCHEMA, PRODUCTS_SCHEMA, REVIEWS_SCHEMA

PRODUCTS = [
    ("AB1", "Pen", 1.0, None, [["x", None]], {"a": 1, "b": 2}, {"also_viewed": ["Q"]}, "d"),
    ("AB1", "Pen", float("nan"), "", [["x", None]], {"b": 2, "a": 1}, {}, None),
    ("cd2", "NA", 2.0, None, [], {}, None, None),
    ("CD2", None, None, None, None, None, None, None),
    ("ef3", "", 0.0, "Brand", None, None, None, None),
]


def _reviews(spark, keys):
    return spark.createDataFrame([("R", k, None, [1, None], "text", 5.0, None, 0, None) for k in keys], REVIEWS_SCHEMA)


def test_master_keeps_agreed_values_and_names_conflicts(spark):
    products = spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA)
    found = {r.asin: r for r in cleaning.product_master(products).collect()}
    assert len(found) == 4
    pen = found["AB1"]
    assert (pen.title, pen.price, pen.brand, pen.description) == ("Pen", 1.0, "", "d")
    assert pen.categories == [["x", None]] and pen.salesRank == {"a": 1, "b": 2}
    assert pen.related is None and pen.conflicts == ["related"]
    assert found["cd2"].salesRank == {} and found["cd2"].conflicts == []
    copies = {r.asin: r for r in cleaning.product_master(products.union(products)).collect()}
    assert copies == found
    assert [r.asin for r in cleaning.product_conflicts(products).collect()] == ["AB1", "AB1"]


def test_keys_are_repaired_only_if_one_product_matches(spark):
    products = spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA)
    reviews = _reviews(spark, ["AB1", " ab1 ", "cd2", "Cd2", "EF3", "\tAB1", None, "zz"])
    kept = sorted(r.asin for r in cleaning.clean_reviews(reviews, products).collect())
    assert kept == ["AB1", "cd2", "ef3"]  # the repaired copy of AB1's review equals the first
    left = {(r.asin, r.reason) for r in cleaning.rejected_reviews(reviews, products).collect()}
    assert left == {("Cd2", "ambiguous_key"), ("\tAB1", "unknown_product"), (None, "no_key"), ("zz", "unknown_product")}


def test_clean_reviews_stay_as_they_are(spark, odd):
    products = tables.products(spark, odd)
    once = jobs.clean_reviews(spark, odd).cache()
    again = cleaning.clean_reviews(once, products.union(products))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    assert jobs.rejected_reviews(spark, odd).count() > 0
    once.unpersist()


def test_export_differs_only_where_it_was_changed(spark):
    products = spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA)

    def text(value):
        return None if value is None or value != value else value if isinstance(value, str) else repr(value)

    rows = [tuple(map(text, row[:-1])) for row in PRODUCTS]
    same = spark.createDataFrame(rows[::-1], PRODUCT_TEXT_SCHEMA)
    assert cleaning.catalog_export_differences(products, same).collect() == []
    changed = same.where("asin <> 'ef3'").withColumn("price", F.when(F.col("asin") != "cd2", F.col("price")))
    changed = changed.union(changed.where("asin = 'CD2'"))
    found = {(r.asin, r.column_name, r.n_products, r.n_text)
             for r in cleaning.catalog_export_differences(products, changed).collect()}
    columns = cleaning.EXPORT_COLUMNS
    assert found == {("cd2", "price", 1, 1), *(("ef3", c, 1, 0) for c in columns), *(("CD2", c, 1, 2) for c in columns)}


def test_reviews_are_not_sorted_to_find_their_keys(spark, sf0001):
    plan = jobs.clean_reviews(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
