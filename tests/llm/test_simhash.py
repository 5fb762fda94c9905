import numpy as np
import pytest
import xxhash

from shoplens.llm import simhash


def _components(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def values():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 150, dtype=np.uint64)
    copies = [base]
    for flips in (1, 2, 3, 4):
        near = base.copy()
        for _ in range(flips):
            near ^= np.uint64(1) << draw.integers(0, 64, len(near)).astype(np.uint64)
        copies.append(near)
    return np.unique(np.concatenate(copies))


def _brute_force(values):
    return {(a, int(b)) for a in range(len(values))
            for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= 3)}


def test_trie_join_finds_what_comparing_all_pairs_finds(values):
    i, j = simhash.trie_links(values, values, 3, 3)
    assert set(zip(i.tolist(), j.tolist())) == _brute_force(values)


@pytest.mark.parametrize("cell_rows", [16_384, 50])
def test_cells_and_chunks_lose_no_link(spark, values, cell_rows):
    signed = values.view(np.int64).tolist()
    rows = spark.createDataFrame([(v,) for v in signed], "fp long")
    found = [(r.a, r.b) for r in simhash.links(rows, 3, cell_rows).collect()]
    assert _components(found, signed) == _components([(signed[a], signed[b]) for a, b in _brute_force(values)], signed)


def test_fingerprint_counts_every_shingle():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c a", b"c a b", b"a b c")]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"A b\tc  a\nB C") == want
    assert simhash.fingerprint(b"A b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(b" \n") == 0


def test_groups_and_the_document_kept(spark, documents):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents([(5, text), (3, text), (9, text + " more"), (1, "another text"), (None, None), (7, ""), (1, "another text")])
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 7), (1, 1), (1, 1), (3, 3), (5, 3), (7, 7), (9, 3)]
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 7]
    assert simhash.near_duplicates(documents([])).count() == 0
