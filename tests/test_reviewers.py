"""Reviewer reports against brute force and an exact solution, on made-up reviews and the test tables."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from shoplens import jobs
from shoplens.plans import reviewers
from shoplens.sources.tables import PRODUCTS_SCHEMA, REVIEWS_SCHEMA

DAY = 86_400


def _tables(spark, rows, keys):
    return (spark.createDataFrame([(r, a, None, None, None, stars, None, time, None) for r, a, stars, time in rows], REVIEWS_SCHEMA),
            spark.createDataFrame([(a, *[None] * 7) for a in keys], PRODUCTS_SCHEMA))


@pytest.mark.parametrize("least", [1, 3])
def test_coordinated_reviewers_equal_brute_force(spark, least):
    draw = random.Random(5)
    keys = [f"P{i}" for i in range(12)]
    # Everyone reviews the first products; times lie within a few weeks, some exactly seven days apart.
    rows = [(f"R{draw.randrange(25)}", keys[min(draw.randrange(12), draw.randrange(12))], 5.0, draw.randrange(50) * DAY + draw.choice([0, 0, 1]))
            for _ in range(500)]
    rows += rows[:20] + [(None, "P1", 5.0, DAY), ("R1", "P1", 5.0, None), ("R1", "unknown", 5.0, DAY), ("new", "P11", None, None)]
    times, listed = defaultdict(set), defaultdict(set)
    for r, a, _, t in rows:
        if r and a in keys:
            listed[r].add(a)
            times[r, a] |= {t} - {None}
    want = {}
    for a, b in combinations(sorted(listed), 2):
        n = sum(any(abs(t - u) <= 7 * DAY for t in times[a, p] for u in times[b, p]) for p in listed[a] & listed[b])
        if n >= least:
            want[a, b] = (n, pytest.approx(n / min(len(listed[a]), len(listed[b]))))
    found = reviewers.coordinated_reviewers(*_tables(spark, rows, keys + keys[:3]), least).collect()
    assert len(found) == len(want) > 50 and {(r.reviewer_a, r.reviewer_b): (r.n_met, r.share) for r in found} == want


def _exact(rows, pull=5.0):
    """Product -> fair rating, by solving the equations of all reviewers and products at once."""
    who, what = (sorted({r[i] for r in rows if r[i] is not None}) for i in (0, 1))
    design = np.zeros((len(rows), len(who) + len(what)))
    for i, (r, a, *_) in enumerate(rows):
        design[i, len(who) + what.index(a)] = 1
        if r is not None:
            design[i, who.index(r)] = 1
    stars = np.array([r[2] for r in rows])
    found = np.linalg.solve(design.T @ design + pull * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    return dict(zip(what, stars.mean() + found[len(who):]))


def test_fair_ratings_equal_exact_solution(spark, sf0001):
    rows = [(r.reviewerID, r.asin, r.overall) for r in jobs.clean_reviews(spark, sf0001).where("overall IS NOT NULL").collect()]
    found = {r.asin: r for r in jobs.fair_product_ratings(spark, sf0001).collect()}
    assert {a: r.fair_rating for a, r in found.items()} == pytest.approx(_exact(rows), abs=1e-4)
    assert sum(r.n_ratings for r in found.values()) == len(rows)
    assert all(r.mean_rating == pytest.approx(np.mean([s for _, a, s in rows if a == r.asin])) for r in list(found.values())[:20])


def test_harsh_reviewers_cost_a_product_nothing(spark):
    # Made-up: H gives everything two stars less; product A is only reviewed by such people.
    rows = [(f"{kind}{i}", f"P{j}", stars, 100 * i + j) for kind, stars in (("H", 2.0), ("K", 4.0)) for i in range(10) for j in range(15)]
    rows += [(f"H{i}", "A", 2.0, i) for i in range(10)] + [(f"K{i}", "B", 4.0, i) for i in range(10)] + [(None, "B", 4.0, 99), ("K1", "A", None, 99)]
    keys = sorted({r[1] for r in rows})

    def fair(shift=0.0):
        moved = [(r, a, None if s is None else s + shift, t) for r, a, s, t in rows]
        return {r.asin: r.fair_rating for r in reviewers.fair_product_ratings(*_tables(spark, moved, keys)).collect()}
    found = fair()
    assert found == pytest.approx(_exact([r for r in rows if r[2] is not None]), abs=1e-4)
    assert abs(found["A"] - found["B"]) < 0.5
    assert fair(0.5) == pytest.approx({a: s + 0.5 for a, s in found.items()}, abs=1e-4)


def test_equal_ratings_and_no_ratings(spark):
    rows = [(f"R{i % 4}", f"P{i % 3}", 4.1, i) for i in range(30)]
    found = reviewers.fair_product_ratings(*_tables(spark, rows, ["P0", "P1", "P2"])).collect()
    assert [r.fair_rating for r in found] == pytest.approx([4.1] * 3)
    nothing = _tables(spark, [("R", "P0", None, None)], ["P0"])
    assert reviewers.fair_product_ratings(*nothing).count() == reviewers.coordinated_reviewers(*nothing).count() == 0
