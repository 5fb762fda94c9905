"""Latent topics of texts (online variational Bayes), inferred for many texts at a time.

A text is a sparse vector of word counts. Tasks infer the topics of their texts with array operations over
whole batches; only words by topics are kept on the driver, and no text ever goes there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts whose topics are inferred together. Their arrays should fit the processor's cache.
TEXTS_AT_ONCE = 1000
#: A text is done when its topic weights change by less than this on average.
CLOSE = 1e-3
MOST_TURNS = 200
#: Weight of a step: (DELAY + step) ** -DECAY.
DELAY, DECAY = 1024, 0.51


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the logarithm of the gamma function, for positive numbers."""
    y = x + 6
    tail = 1 / (y * y)
    below = sum(1 / (x + i) for i in range(6))
    return np.log(y) - 0.5 / y - tail * (1 / 12 - tail * (1 / 120 - tail / 252)) - below


def _trigamma(x: np.ndarray) -> np.ndarray:
    step = 1e-4 * x
    return (digamma(x + step) - digamma(x - step)) / (2 * step)


@dataclass
class TopicModel:
    """``words`` holds the weight of each topic (row) for each word, ``prior`` that of each topic in a text."""

    words: np.ndarray
    prior: np.ndarray

    def word_shares(self) -> np.ndarray:
        """What a word says for each topic, up to a factor for each word."""
        return np.exp(digamma(self.words) - digamma(self.words.sum(axis=1, keepdims=True))).astype("float32")


def infer(shares: np.ndarray, prior: np.ndarray, words: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Topic weights (topics by texts) of texts that follow each other in ``words`` and ``counts``; each
    has as many entries as ``sizes`` says, one at least. Texts leave the work as soon as they are done."""
    prior = prior.astype("float32")[:, None]
    found = np.empty((len(prior), len(sizes)), dtype="float32")
    left, seen = np.arange(len(sizes)), np.take(shares, words, axis=1)
    weights = prior + np.bincount(np.repeat(left, sizes), counts, len(sizes)).astype("float32") / len(prior)

    def turn(weights: np.ndarray) -> np.ndarray:
        topics = np.exp(digamma(weights))
        expected = np.einsum("kn,kn->n", seen, np.repeat(topics, sizes, axis=1)) + np.float32(1e-30)
        return prior + topics * np.add.reduceat(seen * (counts / expected), np.cumsum(sizes) - sizes, axis=1)

    for _ in range(MOST_TURNS // 2):
        one = turn(weights)
        two = turn(one)
        going = np.abs(two - one).mean(axis=0) >= CLOSE
        # Turns shrink slowly but evenly, so that two of them tell how far the next ones would lead.
        first, bend = one - weights, two - 2 * one + weights
        far = np.maximum(1, np.sqrt((first * first).sum(axis=0) / ((bend * bend).sum(axis=0) + np.float32(1e-30))))
        weights = np.maximum(weights + 2 * far * first + far * far * bend, prior)
        if going.mean() < 0.9:
            found[:, left[~going]] = two[:, ~going]
            entries = np.repeat(going, sizes)
            left, weights, sizes = left[going], np.compress(going, weights, axis=1), sizes[going]
            seen, counts = np.compress(entries, seen, axis=1), counts[entries]
            if not len(left):
                return found
    found[:, left] = turn(weights)
    return found


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with the words and counts of their column ``counts``, and how many entries each row has there."""
    for whole in batches:
        for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(start, TEXTS_AT_ONCE)
            vectors = batch.column(batch.schema.get_field_index("counts"))
            words, counts = (vectors.field(vectors.type.get_field_index(x)) for x in ("indices", "values"))
            yield batch, words.flatten().to_numpy(), counts.flatten().to_numpy().astype("float32"), words.value_lengths().to_numpy()


def fit_topics(texts: DataFrame, parts: int, n: int, n_words: int, topics: int, seed: int, steps: int = 20) -> TopicModel:
    """Learn ``topics`` topics from all ``n`` texts: word ``counts`` over ``n_words`` words, and a ``part`` from
    0 to ``parts`` - 1. Each step learns from one part, so there must be no more parts than steps."""
    model = TopicModel(np.random.default_rng(seed).gamma(100, 0.01, (topics, n_words)), np.full(topics, 1 / topics))
    names = [f"topic_{i}" for i in range(topics)]
    for step in range(steps):
        shares, prior = model.word_shares(), model.prior

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, logs, known = np.zeros((topics, n_words), dtype="float32"), np.zeros(topics), 0
            for _, words, counts, sizes in _texts(batches):
                sizes = sizes[sizes > 0]
                if not len(sizes):
                    continue
                weights = infer(shares, prior, words, counts, sizes)
                given = np.take(shares, words, axis=1) * np.repeat(np.exp(digamma(weights)), sizes, axis=1)
                given *= counts / (given.sum(axis=0) + np.float32(1e-30))
                for row, values in zip(sums, given):
                    np.add.at(row, words, values)
                logs += (digamma(weights) - digamma(weights.sum(axis=0))).sum(axis=1)
                known += len(sizes)
            used = np.flatnonzero(sums.any(axis=0))
            columns = np.column_stack([logs, sums[:, used]]).astype("float64")  # the first entry stands for no word
            yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, used)), pa.array(np.append(known, 0 * used)), *map(pa.array, columns)],
                                             names=["word", "n_texts", *names])

        found = (texts.where(F.col("part") == step % parts).select("counts")
                 .mapInArrow(learn, ", ".join(["word long", "n_texts long", *(f"{x} double" for x in names)]))
                 .groupBy("word").agg(*[F.sum(x).alias(x) for x in ("n_texts", *names)]).toArrow())
        word, values = found["word"].to_numpy(), np.array([found[x].to_numpy() for x in names])
        known = int(found["n_texts"].to_numpy().sum())
        if known:
            pace, seen = (DELAY + step) ** -DECAY, word >= 0
            model.words *= 1 - pace
            model.words += pace / topics
            model.words[:, word[seen]] += pace * n / known * values[:, seen]
            model.prior = _better_prior(prior, values[:, ~seen].sum(axis=1) / known, known, pace)
    return model


def _better_prior(prior: np.ndarray, logs: np.ndarray, n: int, pace: float) -> np.ndarray:
    """A step of Newton's method towards the prior under which the mean ``logs`` of ``n`` texts' shares are likeliest."""
    slope = n * (logs - digamma(prior) + digamma(prior.sum()))
    bend, common = -n * _trigamma(prior), n * _trigamma(prior.sum())
    better = prior - pace * (slope - (slope / bend).sum() / (1 / common + (1 / bend).sum())) / bend
    return better if (better > 0).all() else prior


def with_topic_shares(texts: DataFrame, model: TopicModel, *keep: str) -> DataFrame:
    """The columns ``keep`` of each text and the ``shares`` of the topics in it, all 0 if it has no known word."""
    shares, prior = model.word_shares(), model.prior

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, counts, sizes in _texts(batches):
            found = np.zeros((len(sizes), len(prior)))
            if len(words):
                weights = infer(shares, prior, words, counts, sizes[sizes > 0]).astype("float64")
                found[sizes > 0] = (weights / weights.sum(axis=0)).T
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype="int32") * len(prior)), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(x)) for x in keep), lists], names=[*keep, "shares"])

    kept = texts.select(*keep)
    return texts.select(*keep, "counts").mapInArrow(describe, T.StructType([*kept.schema.fields, T.StructField("shares", T.ArrayType(T.DoubleType()))]))
