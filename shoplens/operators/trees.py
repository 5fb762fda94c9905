"""Regression trees as column expressions, and depth sweeps from a single fit.

A regression tree is grown level by level, and each node's split is the best one among the
same candidate thresholds whatever the depth limit. A tree grown to depth D therefore contains
every shallower tree: cutting it at depth d (each node at depth d becomes a leaf predicting its
own mean) gives exactly the tree a depth-d fit would give. A sweep over depths then needs one
fit, D passes over the data, instead of one fit per candidate depth.

The fitted tree (a few thousand nodes at most, bounded by the depth) is read from its saved
node table and held as constant arrays, which an expression walks from the root to a leaf. Scoring
is a projection, and every depth is scored in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def tree_nodes(spark: SparkSession, model, folder: str) -> dict[int, dict]:
    """The nodes of a fitted tree model by id: prediction, children and continuous split.

    The model is saved under ``folder`` (a fresh folder of the caller's) and its node table is
    read back; internal nodes keep their own prediction, which cutting the tree needs.
    """
    path = f"{folder.rstrip('/')}/tree"
    model.write().overwrite().save(path)
    rows = (spark.read.parquet(f"{path}/data")
            .select("id", "prediction", "leftChild", "rightChild",
                    F.col("split.featureIndex").alias("feature"),
                    F.col("split.leftCategoriesOrThreshold").alias("threshold"),
                    F.col("split.numCategories").alias("categories"))
            .collect())
    nodes = {}
    for r in rows:
        internal = r.leftChild >= 0
        if internal and r.categories != -1:
            raise ValueError("only continuous splits are supported")
        nodes[r.id] = {"prediction": r.prediction, "left": r.leftChild, "right": r.rightChild,
                       "feature": r.feature, "threshold": r.threshold[0] if internal else None}
    return nodes


def _literal_array(text: str, element_type: str) -> Column:
    """A constant array from comma-separated text: three expression nodes that constant
    folding turns into one literal, however long the array (a list of literals would put one
    expression node per element into the plan)."""
    return F.expr(f"cast(split('{text}', ',') as array<{element_type}>)")


def _int_array(values: list[int]) -> Column:
    return _literal_array(",".join(str(int(v)) for v in values), "int")


def _double_array(values: list[float]) -> Column:
    """``repr`` gives the shortest text that reads back as exactly the same double."""
    return _literal_array(",".join(repr(float(v)) for v in values), "double")


def tree_depth(nodes: dict[int, dict], root: int = 0) -> int:
    """Depth of the deepest leaf (the root alone has depth 0)."""
    depth, frontier = 0, [root]
    while True:
        frontier = [c for n in frontier for c in (nodes[n]["left"], nodes[n]["right"]) if c >= 0]
        if not frontier:
            return depth
        depth += 1


def tree_expression(nodes: dict[int, dict], features: str | Column = "features",
                    max_depth: int | None = None, root: int = 0) -> Column:
    """The tree's prediction for an array-of-doubles column, cut at ``max_depth`` if given.

    The tree is held as literal arrays indexed by node id (feature, threshold, children,
    prediction) and walked with ``aggregate`` for ``max_depth`` steps: from the root, each step
    moves to the left child when the feature value is <= the threshold (as in MLlib), else to the
    right child, and stays put at a leaf. The expression stays small however large the tree.
    """
    feats = F.col(features) if isinstance(features, str) else features
    ids = sorted(nodes)
    if ids != list(range(len(ids))):
        raise ValueError("node ids must be 0..n-1")
    steps = tree_depth(nodes, root) if max_depth is None else max_depth
    feature = _int_array([nodes[i]["feature"] or 0 for i in ids])
    threshold = _double_array([nodes[i]["threshold"] or 0.0 for i in ids])
    left = _int_array([nodes[i]["left"] for i in ids])
    right = _int_array([nodes[i]["right"] for i in ids])
    prediction = _double_array([nodes[i]["prediction"] for i in ids])
    if steps == 0:
        return F.get(prediction, F.lit(root))

    def step(node: Column, _: Column) -> Column:
        go_left = F.get(feats, F.get(feature, node)) <= F.get(threshold, node)
        child = F.when(go_left, F.get(left, node)).otherwise(F.get(right, node))
        return F.when(F.get(left, node) < 0, node).otherwise(child)

    leaf = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(root), step)
    return F.get(prediction, leaf)
