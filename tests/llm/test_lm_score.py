import math
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplens.llm.lm_score import build_vocabulary, count_words, score_texts
from shoplens.llm.log_bilinear import CONTEXT, Model, Trainer


def test_base_score_and_held_out_gain(documents):
    # Two made-up languages: the words before a word tell which one it belongs to.
    rows = [(i, " ".join(f"{'ab'[i % 2]}{(i * j * 7 + j) % 9}" for j in range(60))) for i in range(3_000)] + [(None, None), (3, "A1 new")]
    found = score_texts(documents(rows)).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda text: [*(text or "").lower().split(), ""]
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    want = Counter((i, len(tokens(t)), sum(w in counts for w in tokens(t)),
                    round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)), 6)) for i, t in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == want
    unseen = [r for r in found if r.held_out]
    assert len(unseen) > 200 and sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)
    assert score_texts(documents([])).count() == 0


def test_probabilities_of_all_units_add_up_to_one():
    draw = np.random.default_rng(3)
    starts = np.array([0, 1, 2, 5, 9, 10])
    frequency = draw.random(10) + 0.1
    model = Model.new(frequency / frequency.sum(), starts)
    row = np.concatenate([np.zeros(CONTEXT, dtype=np.int64), draw.integers(0, 10, 5_000)])
    Trainer(model, frequency / frequency.sum(), seed=1).learn(row, np.arange(CONTEXT, len(row)))
    before = row[100:100 + CONTEXT]
    found = [model.log_probabilities(np.append(before, unit))[0] for unit in range(10)]
    assert np.exp(found).sum() == pytest.approx(1) and np.isfinite(found).all()


def test_more_text_gives_more_words_their_own_vectors(documents):
    # Made-up words whose frequencies fall with their number, as in real texts.
    draw = np.random.default_rng(4)

    def vocabulary(n):
        words = np.minimum(draw.zipf(1.3, (n, 200)), 50_000)
        return build_vocabulary(count_words(documents([(i, " ".join(f"w{w}" for w in text)) for i, text in enumerate(words)])))
    small, large = vocabulary(50), vocabulary(2_000)
    assert len(large.starts) > len(small.starts) and large.starts[-1] > 2 * small.starts[-1]
    for v in (small, large):  # every word of the table has a unit, and all tokens are counted once
        assert sorted(set(v.unit)) == [u for u in range(v.starts[-1]) if v.unit_words[u]]
        assert v.unit_tokens.sum() == v.count.sum()
