"""Patterns in clean reviews, against direct counts and hand-sized cases."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import review_patterns, titles
from shoplens.sources.tables import PRODUCTS_SCHEMA, REVIEWS_SCHEMA
from table_checks import duck


def _reviews(spark, rows):
    return spark.createDataFrame([(r, a, None, None, text, stars, None, time, None) for r, a, stars, time, text in rows], REVIEWS_SCHEMA)


def _products(spark, keys):
    return spark.createDataFrame([(a, *[None] * 7) for a in keys], PRODUCTS_SCHEMA)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_sets_equal_direct_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    baskets = {}
    for r in jobs.clean_reviews(spark, data_dir).select("reviewerID", "asin").distinct().collect():
        baskets.setdefault(r.reviewerID, set()).add(r.asin)
    needed = max(5, -(-len(baskets) // 1000))

    def frequent(sets):
        return {s: n for s, n in Counter(sets).items() if n >= needed}
    single = {s[0] for s in frequent((a,) for b in baskets.values() for a in b)}
    baskets = {r: sorted(b & single) for r, b in baskets.items()}
    want, size = {}, 3
    known = frequent(s for b in baskets.values() for s in combinations(b, 3))
    while known:  # sets of the next size are made of frequent ones only
        want |= known
        size += 1
        members = {a for s in known for a in s}
        known = frequent(s for b in baskets.values() for s in combinations([a for a in b if a in members], size))
    found = jobs.frequent_product_sets(spark, data_dir).collect()
    assert len(want) > 10 and {tuple(r.products): r.n_reviewers for r in found} == want
    assert all(r.share == pytest.approx(r.n_reviewers / len(baskets)) for r in found)


def test_periods_are_counted_from_daily_summaries(spark, sf001):
    summaries = jobs.daily_reviewer_summaries(spark, sf001)
    months = {}
    for reviewer, month in duck("SELECT DISTINCT reviewerID, date_trunc('month', make_timestamp(unixReviewTime * 1000000))::DATE FROM reviews", sf001):
        months.setdefault(month, set()).add(reviewer)
    found = jobs.distinct_reviewers_any_period(spark, sf001).collect()
    assert len(found) == len({(r.first_month, r.last_month) for r in found}) == 67 * 68 / 2
    for r in found:
        exact = len(set().union(*(who for m, who in months.items() if r.first_month <= m <= r.last_month)))
        assert abs(r.n_reviewers - exact) <= 0.05 * exact
    exact = duck("SELECT count(DISTINCT reviewerID) FROM reviews WHERE unixReviewTime BETWEEN 1300000000 // 86400 * 86400 AND 1302000000 // 86400 * 86400 + 86399", sf001)[0][0]
    assert review_patterns.distinct_reviewers(summaries, "2011-03-13", "2011-04-05").first()[0] == pytest.approx(exact, rel=0.05)


def test_a_month_without_reviews_has_its_periods(spark):
    rows = _reviews(spark, [("R", "A", 5.0, 0, ""), ("S", "A", 5.0, 70 * 86_400, ""), ("R", None, None, 70 * 86_400, "")])
    found = review_patterns.distinct_reviewers_any_period(review_patterns.daily_reviewer_summaries(rows)).collect()
    assert {(r.first_month.month, r.last_month.month): r.n_reviewers for r in found} == {
        (1, 1): 1, (1, 2): 1, (1, 3): 2, (2, 2): 0, (2, 3): 2, (3, 3): 2}
    assert review_patterns.distinct_reviewers_any_period(review_patterns.daily_reviewer_summaries(rows.where("false"))).count() == 0


def test_earliest_of_equal_changes(spark):
    day = 86_400
    rows = [("R", "A", s, i * day, "") for i, s in enumerate([5.0, 1.0, 5.0])]  # both splits weigh the same
    rows += [("R", "B", 4.1, i * day, "") for i in range(9)] + [("R", "C", 1.0, 5, ""), ("S", "C", 5.0, 6, "")]
    found = review_patterns.rating_change_points(_reviews(spark, rows), _products(spark, "ABC")).collect()
    assert [tuple(r) for r in found] == [("A", date(1970, 1, 2), 1, 5.0, 2, 3.0)]


def test_topics_tell_texts_apart(spark):
    # Made up: subjects without common words. Most texts say "good" and "the", which tells nothing.
    subjects = ["pen ink paper write", "soup pan cook stove", "ball goal team shoe", "seed soil plant pot"]
    rows = [(f"R{i}", "A", 5.0, i, " ".join(subjects[i % 4].split()[j % 4] for j in range(i, i + 12)) + " the good" * 3) for i in range(200)]
    reviews = _reviews(spark, [*rows, ("X", "A", 5.0, 0, ""), ("Y", "A", 5.0, 0, None)])
    found = review_patterns.review_topics(reviews, _products(spark, "A"), topics=4).collect()
    assert len(found) == 200 and all(sum(r.shares) == pytest.approx(1) for r in found)
    pairs = Counter((int(r.reviewerID[1:]) % 4, r.topic) for r in found)
    assert sum(max(n for (s, _), n in pairs.items() if s == subject) for subject in range(4)) >= 190
    assert not {"the", "good"} & {w for r in found for w in r.topic_words}
    assert review_patterns.review_topics(reviews.where(F.lit(False)), _products(spark, "A")).count() == 0


def test_similar_titles_ignore_case_order_and_repeats(spark):
    rows = [("A", "Red steel pen set mini"), ("B", "red  PEN steel set"), ("B", "set set red pen steel"), ("C", "red pen"),
            ("D", "red pen "), ("E", None), ("F", " "), ("G", "blue steel pen set")]
    products = spark.createDataFrame([(a, t, *[None] * 6) for a, t in rows], PRODUCTS_SCHEMA)
    found = titles.similar_word_sets(titles.title_word_sets(products)).collect()
    assert sorted(map(tuple, found)) == [
        (["mini", "pen", "red", "set", "steel"], ["pen", "red", "set", "steel"], 0.8, 1, 1),
        (["pen", "red"], ["pen", "red"], 1.0, 2, 2)]
