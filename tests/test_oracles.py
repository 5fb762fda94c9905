"""Every query that SQL can state exactly, compared with its DuckDB reference SQL.

Each pair runs on the sf0.01 tables and on the small tables full of nulls, repeats and
repeated keys.
"""

from __future__ import annotations

import pytest

from shoplens import jobs
from shoplens.plans import (catalog, cleaning, communities, links, ratings, recommendations, review_models,
                            review_patterns, reviewers, reviews, titles)
from table_checks import assert_rows_match, duck, spark_rows

CASES = {
    "rating_summary": ratings.RATING_SUMMARY_SQL,
    "product_rating_stats": ratings.PRODUCT_RATING_STATS_SQL,
    "rank_rating_correlation": ratings.RANK_RATING_CORRELATION_SQL,
    "product_top_category": catalog.PRODUCT_TOP_CATEGORY_SQL,
    "processed_products": catalog.PROCESSED_PRODUCTS_SQL,
    "sales_rank_entries": catalog.SALES_RANK_ENTRIES_SQL,
    "category_sales_summary": catalog.CATEGORY_SALES_SUMMARY_SQL,
    "sales_rank_category_stats": catalog.SALES_RANK_CATEGORY_STATS_SQL,
    "leaf_category_counts": catalog.LEAF_CATEGORY_COUNTS_SQL,
    "category_price_stats": catalog.CATEGORY_PRICE_STATS_SQL,
    "price_distribution_exact": catalog.PRICE_DISTRIBUTION_EXACT_SQL,
    "duplicate_product_keys": catalog.DUPLICATE_PRODUCT_KEYS_SQL,
    "catalog_quality_flags": catalog.CATALOG_QUALITY_FLAGS_SQL,
    "also_viewed_links": links.ALSO_VIEWED_LINKS_SQL,
    "also_viewed_neighbor_prices": links.ALSO_VIEWED_NEIGHBOR_PRICES_SQL,
    "product_also_viewed_stats": links.PRODUCT_ALSO_VIEWED_STATS_SQL,
    "also_viewed_summary": links.ALSO_VIEWED_SUMMARY_SQL,
    "also_viewed_price_gap": links.ALSO_VIEWED_PRICE_GAP_SQL,
    "relation_edges": links.RELATION_EDGES_SQL,
    "orphan_links": links.ORPHAN_LINKS_SQL,
    "related_in_degree": links.RELATED_IN_DEGREE_SQL,
    "mutual_related_pairs": links.MUTUAL_RELATED_PAIRS_SQL,
    "cross_category_links": links.CROSS_CATEGORY_LINKS_SQL,
    "relation_summary": links.RELATION_SUMMARY_SQL,
    "product_best_sales_rank": catalog.PRODUCT_BEST_SALES_RANK_SQL,
    "orphan_reviews": reviews.ORPHAN_REVIEWS_SQL,
    "review_price_pairs": reviews.REVIEW_PRICE_PAIRS_SQL,
    "reviewer_activity": reviews.REVIEWER_ACTIVITY_SQL,
    "monthly_review_trend": reviews.MONTHLY_REVIEW_TREND_SQL,
    "rating_histogram_by_category": reviews.RATING_HISTOGRAM_BY_CATEGORY_SQL,
    "helpfulness_by_rating": reviews.HELPFULNESS_BY_RATING_SQL,
    "review_length_by_rating": reviews.REVIEW_LENGTH_BY_RATING_SQL,
    "top_reviewed_products": reviews.TOP_REVIEWED_PRODUCTS_SQL,
    "price_band_ratings": reviews.PRICE_BAND_RATINGS_SQL,
    "brand_rating_stats": reviews.BRAND_RATING_STATS_SQL,
    "category_rating_stats": reviews.CATEGORY_RATING_STATS_SQL,
    "price_rating_correlation_by_category": reviews.PRICE_RATING_CORRELATION_BY_CATEGORY_SQL,
    "duplicate_reviews": reviews.DUPLICATE_REVIEWS_SQL,
    "review_dedup": reviews.REVIEW_DEDUP_SQL,
    "repeat_reviews": reviews.REPEAT_REVIEWS_SQL,
    "review_time_mismatches": reviews.REVIEW_TIME_MISMATCHES_SQL,
    "product_scorecard": reviews.PRODUCT_SCORECARD_SQL,
    "coordinated_reviewers": reviewers.COORDINATED_REVIEWERS_SQL,
    "reviewer_retention": reviews.REVIEWER_RETENTION_SQL,
    "product_master": cleaning.PRODUCT_MASTER_SQL,
    "clean_reviews": cleaning.CLEAN_REVIEWS_SQL,
    "rating_features": review_models.RATING_FEATURES_SQL,
    "co_reviewed_products": recommendations.CO_REVIEWED_PRODUCTS_SQL,
    "similar_titles": titles.SIMILAR_TITLES_SQL,
    "link_triangles": communities.LINK_TRIANGLES_SQL,
    "rating_change_points": review_patterns.RATING_CHANGE_POINTS_SQL,
    "category_tree_totals": review_patterns.CATEGORY_TREE_TOTALS_SQL,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    assert_rows_match(got, duck(CASES[name], data_dir))


def _present(data_dir, column="price"):
    import math
    import os
    import pandas as pd
    values = pd.read_parquet(os.path.join(data_dir, "products.parquet"))
    return values, sorted(v for v in values[column] if v is not None and not math.isnan(v))


def _rank_ok(value, ordered, q, tol):
    import math
    n = len(ordered)
    target = math.ceil(q * n)
    return any(abs(i + 1 - target) <= tol * n for i, v in enumerate(ordered) if v == value)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_deciles_within_rank_band(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, prices = _present(data_dir)
    rows = sorted(jobs.price_deciles(spark, data_dir).collect(), key=lambda r: r.q)
    assert [r.q for r in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    assert all(_rank_ok(r.price, prices, r.q, 0.001) for r in rows)
    assert [r.price for r in rows] == sorted(r.price for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_category_median_price_within_rank_band(spark, request, folder):
    import math
    data_dir = request.getfixturevalue(folder)
    products, _ = _present(data_dir)
    by_cat = {}
    for cats, price in zip(products["categories"], products["price"]):
        top = None
        if cats is not None and len(cats) and cats[0] is not None and len(cats[0]):
            top = cats[0][0]
        cat = "unknown" if top in (None, "") else top
        if price is not None and not math.isnan(price):
            by_cat.setdefault(cat, []).append(price)
    rows = jobs.category_median_price(spark, data_dir).collect()
    assert {r.category for r in rows} == set(by_cat)
    for r in rows:
        ordered = sorted(by_cat[r.category])
        assert r.n_priced == len(ordered)
        assert _rank_ok(r.median_price, ordered, 0.5, 0.01)
