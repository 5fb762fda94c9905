"""Learned reports: laws that hold whatever the training finds, and an exact solution for link scores."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import recommendations, review_models
from shoplens.sources.tables import PRODUCTS_SCHEMA, REVIEWS_SCHEMA


def _exact_scores(products):
    nodes = sorted({r.asin for r in products if r.asin is not None})
    place = {a: i for i, a in enumerate(nodes)}
    edges = {(place[r.asin], place[d]) for r in products if r.asin is not None for dsts in (r.related or {}).values()
             for d in dsts or () if d in place and d != r.asin}
    n = len(nodes)
    moves = np.zeros((n, n))
    for a, b in edges:
        moves[b, a] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_link_scores_solve_the_equations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = _exact_scores(spark.read.parquet(f"{data_dir}/products.parquet").select("asin", "related").collect())
    found = {r.asin: r.score for r in jobs.product_link_rank(spark, data_dir).collect()}
    assert found == pytest.approx(want, rel=1e-4) and sum(found.values()) == pytest.approx(1)


def test_recommended_products_are_new_to_the_reviewer_and_well_rated(spark, sf001):
    found = jobs.product_recommendations(spark, sf001).collect()
    clean = jobs.clean_reviews(spark, sf001).select("reviewerID", "asin", "overall").collect()
    seen = {(r.reviewerID, r.asin) for r in clean}
    rated = {r.reviewerID for r in clean if r.overall is not None}
    ranks = {}
    for r in sorted(found, key=lambda r: (r.reviewerID, r["rank"])):
        assert (r.reviewerID, r.asin) not in seen and not math.isnan(r.predicted)
        ranks.setdefault(r.reviewerID, []).append((r["rank"], r.asin, r.predicted))
    assert ranks.keys() == rated
    for rows in ranks.values():
        assert [x[0] for x in rows] == list(range(1, 11)) and len({x[1] for x in rows}) == 10
        assert [x[2] for x in rows] == sorted((x[2] for x in rows), reverse=True)
    stars = {}
    for r in clean:
        if r.overall is not None:
            stars.setdefault(r.asin, []).append(r.overall)
    mean = {a: np.mean(s) for a, s in stars.items()}
    assert np.mean([mean[r.asin] for r in found]) > np.mean(list(mean.values()))


def test_text_ratings_beat_the_mean_and_ignore_case(spark, sf001):
    found = jobs.review_text_ratings(spark, sf001).toPandas()
    fit = found[found.part == "fit"]
    assert abs((found.part == "valid").mean() - 0.25) < 0.03 and found.prediction.notna().all()
    assert ((fit.overall - fit.prediction) ** 2).mean() <= fit.overall.var(ddof=0)


def test_few_or_no_reviews(spark):
    products = spark.createDataFrame([(a, *[None] * 7) for a in "ABC"], PRODUCTS_SCHEMA)
    rows = [("R", "A", None, None, "Good PEN", 5.0, None, 0, None), ("R", "B", None, [], "good pen", None, None, 86_400, None),
            ("S", "C", None, [1, 2], " ", 1.0, None, 0, None), ("S", "A", None, [1, 2], "good pen", 2.0, None, 5, None)]
    reviews = spark.createDataFrame(rows, REVIEWS_SCHEMA)
    found = recommendations.product_recommendations(reviews, products).collect()
    assert [(r.reviewerID, r["rank"], r.asin) for r in found] == [("R", 1, "C")]
    texts = review_models.review_text_ratings(reviews, products).collect()
    assert len(texts) == 2 and len({r.prediction for r in texts}) == 1
    features = {(r.reviewerID, r.asin): r.features for r in review_models.rating_features(reviews, products).collect()}
    assert features["S", "A"] == [0.0, 1.0, 2.0, 2.0, 0.0, 1.0] and features["R", "A"] == [0.0, 1.0, 2.0, 2.0, 0.0, 1.0]
    timed = [("R", a, None, None, "", stars, None, time, None) for a, stars, time in (("A", 1.0, None), ("B", 5.0, 0), ("C", 3.0, 9))]
    features = review_models.rating_features(spark.createDataFrame(timed, REVIEWS_SCHEMA), products).collect()
    assert {r.asin: r.features[5] for r in features} == {"A": 5.0, "B": 5.0, "C": 5.0}
    none = reviews.where(F.lit(False))
    for report in (recommendations.product_recommendations, recommendations.co_reviewed_products,
                   review_models.review_text_ratings, review_models.rating_features):
        assert report(none, products).count() == 0
    assert recommendations.product_link_rank(products.where(F.lit(False))).count() == 0


def test_pairs_of_products_are_counted_where_they_arise(spark, sf0001, monkeypatch):
    want = sorted(jobs.co_reviewed_products(spark, sf0001).collect())
    monkeypatch.setattr(recommendations, "PAIRS_A_PART", 200)
    found = jobs.co_reviewed_products(spark, sf0001)
    assert sorted(found.collect()) == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(part#" in plan and not re.search(r"hashpartitioning\(\w+#\d+L?, \w+#", plan)
