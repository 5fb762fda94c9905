"""Rating summary and per-product rating statistics against DuckDB and a hand-sized case."""

from __future__ import annotations

import pytest

from shoplens import jobs
from shoplens.plans import ratings
from table_checks import assert_rows_match, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rating_summary_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = spark_rows(jobs.rating_summary(spark, data_dir))
    assert_rows_match(got, duck(ratings.RATING_SUMMARY_SQL, data_dir))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_rating_stats_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = spark_rows(jobs.product_rating_stats(spark, data_dir))
    assert_rows_match(got, duck(ratings.PRODUCT_RATING_STATS_SQL, data_dir))


def test_rank_rating_correlation_matches_sql(spark, odd):
    got = spark_rows(jobs.rank_rating_correlation(spark, odd))
    assert_rows_match(got, duck(ratings.RANK_RATING_CORRELATION_SQL, odd))


def test_rating_summary_hand_sized(spark):
    products = spark.createDataFrame(
        [("A",), ("B",), ("C",), ("D",), ("E",)], "asin string")
    reviews = spark.createDataFrame(
        [("A", 5.0), ("A", 3.0), ("B", 2.0), ("C", None), ("D", 4.0), ("Z", 1.0),
         (None, 2.0), ("C", float("nan"))], "asin string, overall double")
    row = ratings.rating_summary(reviews, products).collect()[0]
    assert row.count_total == 5
    # mean ratings: A 4, B 2, C null (all missing), D 4, E null (no review)
    assert row.mean_meanRating == pytest.approx(10 / 3)
    assert row.variance_meanRating == pytest.approx(4 / 3)
    assert row.numNulls_meanRating == 2
    # counts: A 2, B 1, C 0, D 1, E null
    assert row.mean_countRating == pytest.approx(1.0)
    assert row.variance_countRating == pytest.approx(2 / 3)
    assert row.numNulls_countRating == 2


def test_rating_summary_single_product_has_null_variance(spark):
    products = spark.createDataFrame([("A",)], "asin string")
    reviews = spark.createDataFrame([("A", 5.0)], "asin string, overall double")
    row = ratings.rating_summary(reviews, products).collect()[0]
    assert row.variance_meanRating is None and row.variance_countRating is None


def test_products_rated_alike_have_no_correlation(spark):
    ranks = [(f"P{i}", {"Toys": i * i}) for i in range(1, 41)]
    products = spark.createDataFrame(ranks, "asin string, salesRank map<string,int>")
    reviews = spark.createDataFrame([(f"P{i}", 4.1) for i in range(1, 41) for _ in range(i)], "asin string, overall double")
    row = ratings.rank_rating_correlation(reviews, products).first()
    assert row.n_pairs == 40 and row.correlation is None
