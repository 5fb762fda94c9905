import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, score int, v int"


def _plain(rows, is_anchor):
    rows = [(i, np.floor(np.array(v, dtype=np.float32).astype(float) * 256).astype(int), label) for i, v, label in rows]
    found = []
    for a, (i, v, label) in enumerate(rows):
        if not is_anchor(i):
            continue
        scored = sorted((-int(v @ w), j, other) for b, (j, w, other) in enumerate(rows) if b != a)
        for score, j, _ in [x for x in scored if x[2] == label][:5]:
            near = [x for x in scored if x[2] != label and 30 * -score <= 100 * -x[0] <= 90 * -score][:10]
            found += [(i, j, rank, x[1], -score, -x[0]) for rank, x in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [1_000_000, 800])
def test_negatives_equal_those_of_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", block)
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(0.05, 0.3, (230, 8)), 1).astype(np.float32)
    vectors[100:110] = vectors[0]  # ties
    rows = [(i, v.tolist(), int(i * i % 5 % 3)) for i, v in enumerate(vectors)]
    odd = [(None, [0.5] * 8, 1), (500, None, 1), (510, [0.5] * 8, None), (520, [float("nan")] * 8, 1), (530, [None] * 8, 1), (540, [0.1], 1)]
    df = spark.createDataFrame([(*r, "x", 1, 1) for r in rows + odd], SCHEMA)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = _plain(rows, lambda i: i % 10 == 0)
    assert len(want) > 500 and sorted(map(tuple, found.collect())) == want


@pytest.mark.parametrize("size, largest", [(64, 256), (3, 70_000), (5000, 300)])
def test_scores_from_residues_are_exact(size, largest):
    draw = np.random.default_rng(4)
    a, b = draw.integers(-largest, largest + 1, (20, size)), draw.integers(-largest, largest + 1, (30, size))
    a[0], b[0], b[1] = largest, largest, -largest
    primes = hard_negatives.score_primes(size, size * largest ** 2)
    assert (hard_negatives.exact_scores(a, b, primes) == a @ b.T).all()


def test_repeated_rows_and_small_tables(spark):
    rows = [(0, [0.5, 0.5], 1), (0, [0.5, 0.5], 1), (1, [0.5, 0.25], 2)]
    df = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], SCHEMA)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 0, 1, 1, 32768, 24576)] * 2
    assert hard_negatives.hard_negatives(df.limit(1), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.hard_negatives(df.filter("false"), F.lit(True)).count() == 0
