"""Topics of many texts at once, against one text at a time."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.operators.topics import TopicModel, digamma, infer


def test_digamma_has_known_values():
    assert digamma(np.array([1.0, 0.5, 10.0])) == pytest.approx([-0.5772156649, -1.9635100260, 2.2517525891], abs=1e-6)


def test_texts_inferred_together_equal_single_ones():
    draw = np.random.default_rng(5)
    shares, prior = TopicModel(draw.gamma(0.3, 1, (4, 60)) + 0.01, np.full(4, 0.25)).word_shares(), np.array([0.1, 0.2, 0.3, 0.4])
    sizes = draw.integers(1, 30, 50)
    words = np.concatenate([draw.choice(60, n, replace=False) for n in sizes])
    counts = draw.integers(1, 5, len(words)).astype("float32")
    together, start = infer(shares, prior, words, counts, sizes), 0
    for found, n in zip(together.T, sizes):
        seen, times = shares[:, words[start:start + n]].astype("float64"), counts[start:start + n]
        weights = prior + times.sum() / 4
        for _ in range(2000):
            topics = np.exp(digamma(weights))
            weights = prior + topics * (seen * (times / (topics @ seen))).sum(axis=1)
        assert found.sum() == pytest.approx(prior.sum() + times.sum(), rel=1e-4)
        assert found == pytest.approx(weights, abs=0.5)
        start += n
