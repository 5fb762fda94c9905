"""Rows that are easily miscounted: equal-looking versions, constant columns, odd numbers, copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.functions.missing import text_to_double
from shoplens.operators.moments import pooled_pearson
from shoplens.operators.relational import null_percentages
from shoplens.plans.catalog import duplicate_product_keys
from shoplens.plans.models import split_parts
from shoplens.plans.reviews import REVIEW_COLUMNS, repeat_reviews


def test_null_empty_and_nested_values_are_different_versions(spark, sf0001):
    row = spark.read.parquet(f"{sf0001}/products.parquet").limit(1).withColumn("asin", F.lit("K"))
    rows = row
    for value in ("NULL", "array()", "array(array())", "array(array('a', 'b'))", "array(array('a'), array('b'))"):
        rows = rows.unionByName(row.withColumn("categories", F.expr(f"cast({value} AS array<array<string>>)")))
    (found,) = duplicate_product_keys(rows).collect()
    assert (found.asin, found.n_rows, found.n_versions) == ("K", 6, 6)


def test_same_words_in_another_column_are_another_review(spark, sf0001):
    row = spark.read.parquet(f"{sf0001}/reviews.parquet").limit(1).withColumn("reviewerID", F.lit("R"))
    text = row.withColumn("reviewText", F.lit("fine")).withColumn("summary", F.lit(None).cast("string"))
    headline = row.withColumn("reviewText", F.lit(None).cast("string")).withColumn("summary", F.lit("fine"))
    both = text.select(*REVIEW_COLUMNS).union(headline.select(*REVIEW_COLUMNS)).withColumn("asin", F.lit("K"))
    assert [r.n_versions for r in repeat_reviews(both).collect()] == [2]


def test_constant_prices_and_ratings_have_no_correlation(spark):
    def correlation(price, rating):
        rows = spark.range(100_000).select(F.expr(price).alias("price"), F.expr(rating).alias("sum_rating"),
                                           F.lit(1).alias("n_rated"), F.lit(0.0).alias("m2_rating"))
        return rows.agg(pooled_pearson("price")[1].alias("r")).first().r

    for value in (9.99, 0.1, 1234.56):
        assert correlation(f"{value}D", "cast(id % 5 AS double)") is None
        assert correlation("cast(id % 7 AS double)", f"{value}D") is None
    assert abs(correlation("cast(id % 5 AS double)", "cast(id % 5 AS double)") - 1) < 1e-9


def test_only_decimal_numbers_are_read(spark):
    texts = ["12d", "5f", "0x1p3", " 7.5 ", "-1e3", ".5", "2.", "1,5", "12\n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.v for r in rows.select("i", text_to_double("t").alias("v")).orderBy("i").collect()]
    assert found[:8] == [None, None, None, 7.5, -1000.0, 0.5, 2.0, None]


def test_missing_share_is_exact_before_rounding(spark):
    rows = spark.range(800).select(F.when(F.col("id") >= 109, 1).alias("x"))
    assert null_percentages(rows, lambda df, c: F.col(c).isNull(), "t").first().pct == 13.625


def test_copies_do_not_move_the_validation_share(spark):
    rows = spark.range(12_000).select(F.array(F.when(F.col("id") < 4_000, 0.0).otherwise(F.col("id").cast("double")))
                                      .alias("features"), F.lit(1.0).alias("overall"))
    labelled = split_parts(rows)
    share = labelled.filter("part = 'valid'").count() / 12_000
    assert abs(share - 0.25) < 0.015
    assert labelled.collect() == split_parts(rows).collect()
