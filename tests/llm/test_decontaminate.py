import numpy as np

from shoplens.llm.decontaminate import find_passages, remove_passages
from shoplens.llm.fm_index import FmIndex


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(0)
    for n in draw.integers(1, 60, 100):
        text, phrases = draw.integers(1, 4, n), draw.integers(1, 6, (20, 3))
        which, at = FmIndex(text).search(phrases)
        want = sorted((i, j) for i in range(20) for j in range(n - 2) if (text[j:j + 3] == phrases[i]).all())
        assert sorted(zip(which.tolist(), at.tolist())) == want


def test_passages_are_found_and_cut_out(spark, documents):
    item = " ".join(f"Q{i}" for i in range(14))
    benchmark = spark.createDataFrame([(1, item), (2, "tiny, phrase"), (3, None), (None, "no id here"), (1, item)],
                                      "item_id long, text string")
    docs = documents([(1, f"Before. {item.upper()}! After it."), (2, "a TINY phrase"), (3, "clean"), (4, None), (5, ""),
                      (6, " ".join(item.split()[:9])), (7, "no id, here"), (3, "clean")])
    for block in (20_000_000, 10):
        found = {r.doc_id: r for r in find_passages(docs, benchmark, block_chars=block).collect()}
        assert [[tuple(s) for s in found[i].spans] for i in (1, 2, 3, 4, 6, 7)] == [[(1, 15)], [(1, 3)], [], [], [], [(0, 3)]]
        assert [found[i].items for i in (1, 2, 3, 7)] == [[1], [2], [], []]
        cut = remove_passages(docs, benchmark, block_chars=block)
        texts = {r.doc_id: (r.text, r.n_chars) for r in cut.collect()}
        assert cut.columns == docs.columns
        assert texts[1] == ("Before. ! After it.", 19) and texts[2][0] == "a " and texts[3][0] == "clean" and texts[4] == (None, None)
    assert find_passages(docs, benchmark.limit(0)).filter("size(spans) > 0").count() == 0
    assert find_passages(documents([]), benchmark).count() == 0


def test_overlapping_passages_are_cut_whole_however_the_benchmark_is_divided(spark, documents):
    words = [f"w{i}" for i in range(20)]
    # Cutting the first passage out also joins "left" and "right", which the text does not hold side by side.
    items = [" ".join(words[0:10]), " ".join(words[5:15]), "left right"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents([(1, " ".join(words)), (2, f"left {items[0]} right")])
    for block in (20_000_000, 11):
        texts = {r.doc_id: r.text.split() for r in remove_passages(docs, benchmark, block_chars=block).collect()}
        assert texts == {1: words[15:], 2: ["left", "right"]}
