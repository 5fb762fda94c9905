"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Scores are exact inner products of integer vectors, made from fast 32-bit floating point products. The
vectors are taken modulo several small primes, so small that no product of residues can be rounded; the
remainders of a score by all primes then give the score itself (Chinese remainder theorem).

Anchors and all vectors are cut into blocks that fit a task, and every pair of blocks is one group. A
group returns only the few best of each anchor, and a window over the groups' rows keeps the best of
all. Positives come first, as they set the score range in which an anchor's negatives are sought.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import matrix, usable_vectors
from shoplens.sources.sinks import saved

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Bounds of a negative's score, in hundredths of the positive's.
LOWEST, HIGHEST = 30, 90
BLOCK_COMPONENTS = 1_000_000
LEAST_BLOCK_ROWS = 256
_SCORES_AT_ONCE = 500_000
_NONE = np.iinfo(np.int64).min


def score_primes(size: int, most: int) -> list[int]:
    """Primes that tell all scores from ``-most`` to ``most`` apart, as large as vectors of length
    ``size`` allow: a sum of ``size`` products of residues must stay below 2^24 to be exact."""
    found, product = [], 1
    half = int((2 ** 24 / size) ** 0.5)
    for p in range(2 * half + 1, 2, -1):
        if p % 2 and (p // 2) ** 2 * size < 2 ** 24 and all(p % q for q in range(3, int(p ** 0.5) + 1, 2)):
            found.append(p)
            product *= p
            if product > 2 * most:
                return found
    raise ValueError(f"vectors of length {size} are too long, or their numbers too large, for exact scores")


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """The remainders of ``x`` by the odd number ``p`` that lie between -p/2 and p/2."""
    return x - p * np.rint(x / p)


def exact_scores(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """Inner products of all rows of the integer matrix ``a`` with all rows of ``b``."""
    scores, place, digits = np.zeros((len(a), len(b)), dtype=np.int64), 1, []
    for p in primes:
        first, second = (_centred(x.astype(np.float64), p).astype(np.float32) for x in (a, b))
        digit = _centred((first @ second.T).astype(np.float64), p)
        for q, lower in zip(primes, digits):
            digit = _centred((digit - lower) * pow(q, -1, p), p)
        digits.append(digit)
        scores += digit.astype(np.int64) * place
        place *= p
    return scores


def _blockwise(anchors: DataFrame, others: DataFrame, blocks: tuple[int, int], primes: list[int], schema: str,
               pick: Callable[[np.ndarray, dict, dict], tuple[np.ndarray, ...]]) -> DataFrame:
    """Score every anchor with every other row, block by block. ``pick`` gets the scores of some anchors
    as sortable keys (higher score first, then smaller id) with both sides' columns, and returns anchor
    and other places and further columns."""
    def spread(rows: DataFrame, own: str, n_own: int, across: str, n_across: int) -> DataFrame:
        # New names for the columns, as both sides come from the same table.
        return rows.select(*[F.col(c).alias(c) for c in rows.columns], F.pmod(F.xxhash64("row"), F.lit(n_own)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(n_across - 1))).alias(across))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["anchor_row", "anchor_id", "other_row", "other_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in [*names, *extra]})
        right = right.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        a, b = matrix(left["v"]), matrix(right["v"])
        mine = {c: left[c].to_numpy() for c in left.column_names if c != "v"}
        theirs = {c: right[c].to_numpy() for c in right.column_names if c != "v"}
        place = np.arange(len(b))[::-1]
        step, found = max(1, _SCORES_AT_ONCE // len(b)), []
        for start in range(0, len(a), step):
            scores = exact_scores(a[start:start + step], b, primes)
            part = {c: x[start:start + step] for c, x in mine.items()}
            i, j, *more = pick(scores * len(b) + place, part, theirs)
            found.append([part["row"][i], part["vec_id"][i], theirs["row"][j], theirs["vec_id"][j], scores[i, j], *more])
        return pa.table({n: pa.array(np.concatenate(x).astype(np.int64)) for n, x in zip([*names, *extra], zip(*found))})

    base = "anchor_row long, anchor_id long, other_row long, other_id long, score long"
    extra = [x.split()[0] for x in schema.split(", ") if x]
    left = spread(anchors, "ab", blocks[0], "ob", blocks[1]).groupBy("ab", "ob")
    right = spread(others, "ob", blocks[1], "ab", blocks[0]).groupBy("ab", "ob")
    return left.cogroup(right).applyInArrow(score, ", ".join(x for x in (base, schema) if x))


def _best(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id", "other_row")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, column: str = "embedding", positives: int = POSITIVES,
                   negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST,
                   scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its best ``positives`` other vectors of its label, the best
    ``negatives`` of other labels whose score lies between ``lowest`` and ``highest`` hundredths of the
    positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``anchors`` is the condition that rows of ``vectors`` must meet to be anchors. Components are taken
    times ``scale`` and rounded down. Equal scores are ordered by ``vec_id``. Rows without ``vec_id`` or
    ``label`` take no part, nor do vectors that are null, hold null or non-finite numbers or differ in
    length from most others. Rows that repeat an id are vectors of their own. Numbers too large for
    exact scores raise an error.
    """
    known = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = saved(usable_vectors(known, column).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"), whole.alias("v"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")),
        "scored-vectors")
    # No score exceeds the largest product of a vector with itself.
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, n_anchors, size, most = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("v")), F.max(square)).first()
    size, most = size or 1, int(most or 0) + 1
    block = max(1, BLOCK_COMPONENTS // size)
    if most * block >= 1 << 62:
        raise ValueError("vector components are too large for exact scores")
    primes = score_primes(size, most)
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (max(1, -(-n_anchors // block)), max(1, -(-n // block), min(tasks, n // LEAST_BLOCK_ROWS)))
    chosen, everyone = rows.filter("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def same_label(keys: np.ndarray, mine: dict, theirs: dict) -> tuple[np.ndarray, ...]:
        other = (mine["label"][:, None] != theirs["label"]) | (mine["row"][:, None] == theirs["row"])
        keys = np.where(other, _NONE, keys)
        k = min(positives, keys.shape[1])
        j = np.argpartition(keys, keys.shape[1] - k, axis=1)[:, -k:]
        i = np.repeat(np.arange(len(keys)), k)
        j = j.ravel()
        real = keys[i, j] != _NONE
        return i[real], j[real]

    best = saved(_best(_blockwise(chosen, everyone, blocks, primes, "", same_label), ["anchor_row"], positives), "positives")
    # One row for each positive, so that an anchor is scored again once for all of its positives' ranges.
    wanted = (best.groupBy("anchor_row").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("p"))
              .select("anchor_row", *[F.get("p.score", F.lit(i)).alias(f"score_{i}") for i in range(positives)]))
    ranged = (chosen.join(wanted, F.col("row") == F.col("anchor_row")).drop("anchor_row")
              .fillna(-1, [f"score_{i}" for i in range(positives)]))

    def in_range(keys: np.ndarray, mine: dict, theirs: dict) -> tuple[np.ndarray, ...]:
        n = keys.shape[1]
        keys = np.sort(np.where(mine["label"][:, None] == theirs["label"], _NONE, keys), axis=1)
        found = [(np.zeros(0, dtype=np.int64),) * 3]
        for rank in range(positives):
            for i, score in enumerate(mine[f"score_{rank}"].tolist()):
                if score < 0:  # such a range is empty
                    continue
                low, high = -(-lowest * score // 100), highest * score // 100
                start, end = np.searchsorted(keys[i], (low * n, (high + 1) * n))
                top = keys[i, max(start, end - negatives):end]
                found.append((np.full(len(top), i), n - 1 - top % n, np.full(len(top), rank + 1)))
        return tuple(np.concatenate(x) for x in zip(*found))

    near = _best(_blockwise(ranged, everyone, blocks, primes, "positive_rank long", in_range), ["anchor_row", "positive_rank"], negatives)
    positive = best.select(F.col("anchor_row").alias("of_row"), F.col("rank").cast("long").alias("of_rank"),
                           F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (near.join(positive, (F.col("anchor_row") == F.col("of_row")) & (F.col("positive_rank") == F.col("of_rank")))
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
