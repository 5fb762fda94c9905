"""Laws of product communities, whatever groups arise."""

from __future__ import annotations

from collections import Counter

import pytest

from shoplens import jobs
from shoplens.plans import communities
from shoplens.sources.tables import PRODUCTS_SCHEMA
from table_checks import duck


def _modularity(links, group):
    inside = sum(group[a] == group[b] for a, b in links) / len(links)
    ends = Counter(group[x] for link in links for x in link)
    return inside - sum((n / 2 / len(links)) ** 2 for n in ends.values())


def _could_move(links, group):
    """Nodes whose move to another group would raise modularity."""
    near, own, ends = {}, Counter(), Counter()
    for link in links:
        for a, b in (link, link[::-1]):
            near.setdefault(a, Counter())[group[b]] += 1
            own[a] += 1
            ends[group[a]] += 1
    twice = 2 * len(links)

    def gain(a, to):
        others = ends[to] - own[a] * (to == group[a])
        return near[a][to] - own[a] * others / twice
    return sum(max(0, *(gain(a, to) for to in near[a])) > gain(a, group[a]) + 1e-9 for a in near)


def test_communities_hold_their_laws(spark, sf001):
    found = jobs.product_communities(spark, sf001).collect()
    group = {r.asin: r.community for r in found}
    links = duck(communities.PRODUCT_GRAPH_SQL, sf001)
    members = Counter(group.values())
    assert len(group) == len(found) == duck("SELECT count(DISTINCT asin) FROM products", sf001)[0][0]
    assert all(r.n_products == members[r.community] and r.community <= r.asin for r in found)
    category = dict(duck("SELECT asin, min(coalesce(categories[1][1], '')) FROM products GROUP BY asin", sf001))
    assert _modularity(links, group) > max(0.1, _modularity(links, category))
    assert _could_move(links, group) <= 0.05 * len(group)


@pytest.fixture
def shop(spark):
    def make(related):
        rows = [(a, None, None, None, None, None, None if dsts is None else {"also_viewed": dsts}, None) for a, dsts in related]
        return spark.createDataFrame(rows, PRODUCTS_SCHEMA)
    return make


def test_separate_families_are_found(shop):
    families = [(f"{f}{i}", [f"{f}{j}" for j in range(5)] + [None, "unknown"]) for f in "ABC" for i in range(5)]
    products = shop([*families, ("A0", ["B0"]), ("lonely", ["lonely"]), ("none", None)])
    found = {r.asin: (r.community, r.n_products) for r in communities.product_communities(products).collect()}
    assert found == {a: (f"{a[0]}0", 5) for a, _ in families} | {"lonely": ("lonely", 1), "none": ("none", 1)}
    again = {r.asin: (r.community, r.n_products) for r in communities.product_communities(products.repartition(7)).collect()}
    assert again == found


def test_products_without_links(shop):
    found = communities.product_communities(shop([("A", None), ("B", []), ("A", ["A"])])).collect()
    assert sorted(map(tuple, found)) == [("A", "A", 1), ("B", "B", 1)]
    assert communities.link_triangles(shop([])).count() == 0


def test_turns_move_numbers_instead_of_names(shop, monkeypatch):
    """Each turn reads all links again, so what it joins and writes must stay small however long the keys are."""
    seen, saved = [], communities.saved

    def noted(df, name, *parts):
        if "moved" in df.columns or name == "numbered-links":
            seen.append({kind for _, kind in df.dtypes})
        return saved(df, name, *parts)
    monkeypatch.setattr(communities, "saved", noted)
    found = communities.product_communities(shop([("A", ["B"]), ("B", None), ("C", ["D"]), ("D", None)])).collect()
    assert {r.asin: r.community for r in found} == {"A": "A", "B": "A", "C": "C", "D": "C"}
    assert seen and not any("string" in kinds for kinds in seen)
