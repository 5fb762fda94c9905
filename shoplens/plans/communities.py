"""How products hang together: triangles and communities of the related-product graph.

Both take the graph as undirected: two different catalogue products are linked if either lists the other
under any relation. Popular products have very many links, so no step gathers all neighbours of a product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.nested import category_or_unknown
from shoplens.operators.edges import relation_edges
from shoplens.operators.relational import join_lookup
from shoplens.plans.links import RELATION_EDGES_SQL, catalog_keys
from shoplens.sources.sinks import saved


def product_graph(products: DataFrame) -> DataFrame:
    """Each pair ``a``, ``b`` (``a`` first in code-point order) of linked catalogue products once."""
    pairs = (relation_edges(products).where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    keys = catalog_keys(products)
    for end in ("a", "b"):
        pairs = join_lookup(pairs, keys.withColumnRenamed("asin", "known"), end, "known", "left_semi")
    return pairs


def _ends(links: DataFrame) -> DataFrame:
    """The links in both directions: ``asin``, ``other``."""
    return links.select(F.explode(F.array(F.struct(F.col("a").alias("asin"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("asin"), F.col("a").alias("other")))).alias("e")).select("e.*")


def link_triangles(products: DataFrame) -> DataFrame:
    """Per catalogue product: linked products, links among these, and their share of all that could be.

    Each link points from the end with fewer links to the other one. However popular a product is, few links
    then leave it (at most about the square root of twice all links), so the lists compared here stay short.
    """
    links = saved(product_graph(products), "product-graph")
    degrees = saved(_ends(links).groupBy("asin").agg(F.count(F.lit(1)).alias("n")), "link-counts")
    for end in ("a", "b"):
        links = join_lookup(links, degrees.select(F.col("asin").alias(f"key_{end}"), F.col("n").alias(f"n_{end}")), end, f"key_{end}", "inner")
    ends = [F.struct(F.col(f"n_{end}").alias("n"), F.col(end).alias("asin")) for end in ("a", "b")]
    low, high = F.least(*ends), F.greatest(*ends)
    pointed = saved(links.select(low["asin"].alias("src"), high["asin"].alias("dst")), "pointed-links")
    targets = saved(pointed.groupBy("src").agg(F.collect_list("dst").alias("dsts")), "link-targets")
    theirs = targets.select(F.col("src").alias("next"), F.col("dsts").alias("next_dsts"))
    closed = (join_lookup(targets.select("src", "dsts", F.explode("dsts").alias("dst")), theirs, "dst", "next", "inner")
              .select("src", "dst", F.array_intersect("dsts", "next_dsts").alias("third")).where(F.size("third") > 0))
    corners = closed.select(F.explode(F.concat(
        F.array(*[F.struct(F.col(c).alias("corner"), F.size("third").alias("n")) for c in ("src", "dst")]),
        F.transform("third", lambda x: F.struct(x.alias("corner"), F.lit(1).alias("n"))))).alias("x")).select("x.*")
    triangles = corners.groupBy("corner").agg(F.sum("n").alias("n_triangles"))
    n = F.coalesce("n", F.lit(0))
    return (catalog_keys(products).join(degrees, "asin", "left").join(triangles, F.col("asin") == F.col("corner"), "left")
            .select("asin", n.alias("n_neighbors"), F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"))
            .withColumn("closed_share", F.when(F.col("n_neighbors") > 1, F.col("n_triangles")
                                               / (F.col("n_neighbors") * (F.col("n_neighbors") - 1) / 2))))


#: Nodes take turns in this many groups, as neighbours that move at once can undo each other's gain.
TURNS = 3
#: A grouping is settled when at most this share of its nodes wanted to move in a whole round of turns.
#: Groups that are to be grouped further may settle earlier.
SETTLED, NEARLY_SETTLED = 0.02, 0.15
MOST_ROUNDS = 30
LEAST_GAIN = 1e-9


def _modularity(links: DataFrame, groups: DataFrame, total: float) -> float:
    """Share of link weight inside groups, less what random links with as many ends would give."""
    of = groups.select(F.col("node").alias("key"), "group")
    inside = (join_lookup(join_lookup(links, of.withColumnRenamed("group", "group_a"), "node", "key", "inner").drop("key"),
                          of.withColumnRenamed("group", "group_b"), "other", "key", "inner")
              .where(F.col("group_a") == F.col("group_b")).agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0])
    spread = groups.groupBy("group").agg((F.sum("ends") / total).alias("s")).agg(F.sum(F.col("s") * F.col("s"))).first()[0]
    return inside / total - spread


def _settled(links: DataFrame, groups: DataFrame, total: float, step: str, settled: float = SETTLED) -> DataFrame:
    """Move nodes to the neighbouring group that raises modularity most, until few want to move.

    ``links`` holds both directions with their ``weight``, ``groups`` each ``node``, its number of link
    ``ends`` (with those to itself) and its ``group``. A node may also leave for a group of its own,
    named after it and the ``step``, so that the name is new.

    All turns work on numbers in the order of the names, as they read every link again. The numbers
    between two names are for the groups that the first one founds, one for each turn.
    """
    n = groups.count()
    founded = ["", *sorted(f"/{step}{turn}" for turn in range(TURNS * MOST_ROUNDS))]
    names = saved(groups.select(F.col("node").alias("name")).union(groups.select("group")).distinct().orderBy("name")
                  .select("name", (F.monotonically_increasing_id() * len(founded)).alias("id")), "names")
    # A node's turn in each round, two bits a round.
    turns = reduce(Column.bitwiseOR, [F.shiftleft(F.pmod(F.xxhash64("node", F.lit(i)), F.lit(TURNS)), 2 * i) for i in range(MOST_ROUNDS)])
    nodes = join_lookup(groups.select("node", "ends", "group", turns.alias("turns")), names, "node", "name", "inner").drop("name")
    nodes = saved(join_lookup(nodes, names.select("name", F.col("id").alias("group_id")), "group", "name", "inner")
                  .select(F.col("node").alias("name"), "id", "ends", "turns", "group_id"), "numbered-products")
    links = join_lookup(links.where(F.col("node") != F.col("other")), nodes.drop("group_id"), "node", "name", "inner")
    links = saved(join_lookup(links.select(F.col("id").alias("node"), "ends", "turns", "other", "weight"),
                              names.select("name", F.col("id").alias("other_id")), "other", "name", "inner")
                  .select("node", "ends", "turns", F.col("other_id").alias("other"), "weight"), "numbered-links")
    groups = nodes.select(F.col("id").alias("node"), "ends", "turns", F.col("group_id").alias("group"))
    for turn in range(TURNS * MOST_ROUNDS):
        my_turn = F.shiftright("turns", 2 * (turn // TURNS)).bitwiseAND(F.lit(3)) == turn % TURNS
        sizes = groups.groupBy(F.col("group").alias("near")).agg(F.sum("ends").alias("near_ends"))
        # The complements keep Spark from reusing the grouping's partitions, so that it can split a large group.
        sized = groups.join(sizes, F.bitwise_not("group") == F.bitwise_not("near"))
        of = sized.select(F.col("node").alias("key"), "near", "near_ends").hint("shuffle_hash")
        # Weight from each node to each group next to it, its own group always among them.
        near = (links.where(my_turn).join(of, F.col("other") == F.col("key"))
                .select("node", "ends", "near", "near_ends", "weight", F.lit(False).alias("now"))
                .union(sized.where(my_turn).select("node", "ends", "near", "near_ends", F.lit(0.0), F.lit(True)))
                .groupBy("node", "ends", "near", "near_ends").agg(F.sum("weight").alias("weight"), F.max("now").alias("now")))
        others = F.col("near_ends") - F.when(F.col("now"), F.col("ends")).otherwise(0.0)
        gain = F.col("weight") - F.col("ends") * others / total
        best = (near.withColumn("gain", gain).groupBy(F.col("node").alias("mover"))
                .agg(F.max(F.struct("gain", "near")).alias("best"), F.max(F.when(F.col("now"), F.col("gain"))).alias("stay")))
        alone = F.col("mover") + founded.index(f"/{step}{turn}")
        moves = best.select("mover", F.when(F.col("best.gain") < 0, alone).otherwise(F.col("best.near")).alias("to"),
                            (F.greatest("best.gain", F.lit(0.0)) > F.col("stay") + LEAST_GAIN).alias("moves")).where("moves")
        moved = F.coalesce("moves", F.lit(False)) | (F.col("moved") if turn % TURNS else F.lit(False))
        groups = saved(groups.join(moves, F.col("node") == F.col("mover"), "left")
                       .select("node", "ends", "turns", F.coalesce("to", "group").alias("group"), moved.alias("moved")), "communities")
        if turn % TURNS == TURNS - 1 and groups.where("moved").count() <= settled * n:
            break
    place = F.pmod("group", F.lit(len(founded)))
    found = (groups.select("node", "ends", (F.col("group") - place).alias("founder"), place.cast("int").alias("place"))
             .join(nodes.select("id", F.col("name").alias("node_name")), F.col("node") == F.col("id")).drop("id")
             .join(names, F.col("founder") == F.col("id")))
    ending = F.element_at(F.array(*map(F.lit, founded)), F.col("place") + 1)
    return saved(found.select(F.col("node_name").alias("node"), "ends", F.concat("name", ending).alias("group")), "communities")


def product_communities(products: DataFrame) -> DataFrame:
    """Groups of products that link to each other more than to the rest: ``asin``, ``community`` (the
    smallest key in it) and ``n_products``.

    Products first group with their neighbours, and the groups then group in the same way (Louvain's
    method). Last, single products may move again. If top categories make better groups than that,
    products move on from those. A product without links stays alone.
    """
    links = saved(_ends(product_graph(products)).select(F.col("asin").alias("node"), "other", F.lit(1.0).alias("weight")), "links")
    total = float(links.count())
    nodes = saved(links.groupBy("node").agg(F.sum("weight").alias("ends")), "linked-products")
    groups = nodes.withColumn("group", F.col("node"))
    if total:
        level_links, level, steps = links, groups, 0
        while True:
            steps += 1
            level = _settled(level_links, level, total, f"{steps}.", NEARLY_SETTLED)
            of = level.select(F.col("node").alias("key"), F.col("group").alias("to"))
            groups = saved(join_lookup(groups, of, "group", "key", "inner").select("node", "ends", F.col("to").alias("group")), "communities")
            merged = saved(level.groupBy(F.col("group").alias("node")).agg(F.sum("ends").alias("ends")), "groups")
            if merged.count() >= 0.9 * level.count():
                break
            pairs = join_lookup(level_links, of.withColumnRenamed("to", "group_a"), "node", "key", "inner").drop("key")
            pairs = join_lookup(pairs, of.withColumnRenamed("to", "group_b"), "other", "key", "inner")
            level_links = saved(pairs.groupBy(F.col("group_a").alias("node"), F.col("group_b").alias("other"))
                                .agg(F.sum("weight").alias("weight")), "links")
            level = merged.withColumn("group", F.col("node"))
        groups = _settled(links, groups, total, "last.")
        category = products.groupBy(F.col("asin").alias("key")).agg(F.min(category_or_unknown("categories")).alias("group"))
        by_category = join_lookup(nodes, category, "node", "key", "inner").select("node", "ends", "group")
        if _modularity(links, by_category, total) > _modularity(links, groups, total):
            groups = _settled(links, by_category, total, "category.")
    everyone = (catalog_keys(products).join(groups.select("node", "group"), F.col("asin") == F.col("node"), "left")
                .select("asin", F.struct(F.col("group").isNull().alias("alone"), F.coalesce("group", "asin").alias("name")).alias("group")))
    named = everyone.groupBy(F.col("group").alias("of_group")).agg(F.min("asin").alias("community"), F.count(F.lit(1)).alias("n_products"))
    return everyone.join(named, F.col("group") == F.col("of_group")).select("asin", "community", "n_products")


PRODUCT_GRAPH_SQL = f"""
SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ({RELATION_EDGES_SQL})
WHERE src <> dst AND src IN (SELECT asin FROM products) AND dst IN (SELECT asin FROM products)
"""

LINK_TRIANGLES_SQL = f"""
WITH g AS ({PRODUCT_GRAPH_SQL}),
e AS (SELECT a AS x, b AS y FROM g UNION ALL SELECT b, a FROM g),
d AS (SELECT x AS asin, count(*) AS n FROM e GROUP BY x),
t AS (SELECT e.x AS asin, count(*) AS n FROM e JOIN e f ON e.x = f.x AND e.y < f.y JOIN g ON g.a = e.y AND g.b = f.y GROUP BY e.x)
SELECT p.asin, coalesce(d.n, 0)::BIGINT AS n_neighbors, coalesce(t.n, 0)::BIGINT AS n_triangles,
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) END AS closed_share
FROM (SELECT DISTINCT asin FROM products WHERE asin IS NOT NULL) p LEFT JOIN d USING (asin) LEFT JOIN t USING (asin)
"""
