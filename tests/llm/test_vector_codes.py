import hashlib

import numpy as np
import pytest

from shoplens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, components int"


def _plain(vectors, parts, entries, rounds):
    """Lloyd's algorithm that always compares everything; vectors in order of their id."""
    values = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 4096).astype(int)
    values = values.reshape(len(vectors), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()

    def nearest():
        apart = ((values[:, :, None] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2)
    for _ in range(rounds):
        codes, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                mine = values[codes[:, p] == e, p]
                if len(mine):
                    books[p, e] = np.floor(mine.sum(axis=0) / len(mine))
    return *nearest(), books


@pytest.mark.parametrize("n, size", [(400, 32), (7, 8)])
def test_codes_equal_those_of_complete_scans(spark, n, size):
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(0, 0.2, (n, size)), 2).astype(np.float32)
    vectors[n // 2:n // 2 + 3] = vectors[0]  # ties
    rows = [(i, v.tolist(), i % 3 or None, "x", 1) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    coded, books = vector_codes.encode_vectors(df)
    codes, distances, entries = _plain(vectors, 8, 16, 6)
    found = sorted(coded.collect())
    assert [r.vec_id for r in found] == list(range(n))
    assert [r.codes for r in found] == codes.tolist() and [r.distances for r in found] == distances.tolist()
    assert books.entries.tolist() == entries.tolist()


def test_query_adds_up_errors_by_label(spark, tmp_path):
    draw = np.random.default_rng(5)
    usable = [(i, draw.normal(0, 0.2, 16).tolist(), (None, 1, 2)[i % 3]) for i in range(60)]
    nan, inf = float("nan"), float("inf")
    odd = [(90, None, 1), (91, [0.1] * 15 + [nan], 1), (92, [inf] + [0.1] * 15, None), (93, [None] + [0.1] * 15, 2), (94, [], 1),
           (95, [0.5], 1)]
    rows = [*usable, usable[0], (None, [0.25] * 16, 7), *odd]  # a repeated row and one without id
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0) for r in found) == sorted((r[0] is None, r[0] or 0) for r in rows[:62])
    errors = {}
    labels = {r[0]: r[2] for r in rows[:62]}
    for r in found:
        assert len(r.code) == 16 and r.error >= 0
        errors[labels[r.vec_id]] = errors.get(labels[r.vec_id], 0) + r.error
    assert all(r.label_error == errors[labels[r.vec_id]] for r in found)
    ordered = [r[1] for r in sorted(rows[:61], key=lambda r: r[0])] + [[0.25] * 16]
    _, _, entries = _plain(ordered, 8, 16, 6)
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(",".join(map(str, entries.ravel())).encode()).hexdigest()}


def test_no_vectors(spark):
    coded, books = vector_codes.encode_vectors(spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA))
    assert coded.count() == 0 and books.entries.size == 0


def test_vectors_that_cannot_be_cut_raise(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode_vectors(spark.createDataFrame([(1, [0.5] * 9, 1, "x", 1)], SCHEMA))
