"""How probable each text is under a language model trained on the other texts.

Words are separated by ASCII white space, A-Z count as a-z, and an end follows the last word. The
model predicts units: each word that is frequent enough is one, other words share a unit by their
last letters. A word's probability is that of its unit, given the units before it, times the word's
share of its unit. Each shared unit leaves a share for words that training never saw, so the
probabilities of all words add up to 1. The more text there is, the more words are units of their own:
those found at least as often as a sixteenth of the square root of all tokens.

Every training text is counted and learnt from. A small sample of texts gives a first model. Each task
trains on its part of all texts, starting from that model, and the results are averaged by the number of
tokens; vectors of models that started apart could not be averaged. The counts of the most
frequent words (``TABLE_WORDS`` at most) are sent to all tasks; only rarer words are joined to the
full table of counts, where none is frequent enough to overload a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import arrow_schema, map_batches, slices, table, utf8_texts
from shoplens.llm.log_bilinear import CONTEXT, SIZE, Model, Trainer
from shoplens.sources.sinks import saved

TABLE_WORDS = 131_072
#: A word is a unit of its own from this share of the square root of all tokens on.
OWN_UNIT = 1 / 16
#: The most frequent words have a class each, the other units share classes.
OWN_CLASS = 95
ENDINGS = 30
ENDING_BYTES = 3
#: Tokens in the sample for the first model, about.
FIRST_TOKENS = 400_000
_COUNTED_AT_ONCE = 400_000
END = b""  # stands for the end of a text; no word is empty


@dataclass
class Vocabulary:
    """What tasks need to know about words: counts of frequent ones, and everyone's unit."""
    number: dict[bytes, int]
    count: np.ndarray
    unit: np.ndarray
    endings: dict[bytes, int]
    #: The unit of rare words with other endings.
    rest: int
    #: The first unit of each class, and the number of units.
    starts: np.ndarray
    #: Training tokens and distinct words of each unit, and whether it holds several words.
    unit_tokens: np.ndarray
    unit_words: np.ndarray
    shared: np.ndarray

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
        """The units of all texts in a row, with ends before each text, the places of its tokens there, their
        numbers (-1 if rare), and the rare words of each text."""
        units, numbers, places, rare, at = [], [], [], [], CONTEXT
        for text in texts:
            words = text.lower().split()
            n = len(words) + 1
            number = np.zeros(n, dtype=np.int64)
            number[:-1] = np.fromiter(map(self.number.get, words, repeat(-1)), dtype=np.int64, count=n - 1)
            unit = self.unit[number]
            unknown = np.flatnonzero(number < 0)
            rare.append([words[i] for i in unknown.tolist()])
            unit[unknown] = [self.endings.get(w[-ENDING_BYTES:], self.rest) for w in rare[-1]]
            units += [np.zeros(CONTEXT, dtype=np.int64), unit]
            numbers.append(number)
            places.append(np.arange(at, at + n))
            at += n + CONTEXT
        return np.concatenate(units), np.concatenate(places), np.concatenate(numbers), rare


def held_out(fold: int = 2, folds: int = 7) -> F.Column:
    """Whether a row is kept from training: by the checksum of its ``doc_id``, false without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def count_words(training: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts; the end of a text counts as the word ``END``. Tasks add up
    what they count before anything is sent."""
    schema = arrow_schema("word binary, n long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                              schema=schema)
        counts: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in utf8_texts(batch["text"]):
                counts.update(text.lower().split())
            counts[END] += batch.num_rows
            if len(counts) > _COUNTED_AT_ONCE:
                yield rows()
                counts = Counter()
        if counts:
            yield rows()

    return training.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Number the frequent words and divide all words into units."""
    # Counts are grouped by size first, so that the driver gets TABLE_WORDS words at most.
    sizes = (counts.filter(F.length("word") > 0).groupBy(F.floor(8 * F.log2("n")).alias("size"))
             .agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("size")).collect())
    held = np.cumsum([r.words for r in sizes]) <= TABLE_WORDS
    least = min((r.least for r, fits in zip(sizes, held) if fits), default=None)
    frequent = counts.filter((F.length("word") > 0) & (F.col("n") >= F.lit(least))).collect()
    frequent.sort(key=lambda r: (-r.n, r.word))
    totals = counts.agg(F.sum("n").alias("n"), F.max(F.when(F.length("word") == 0, F.col("n"))).alias("ends")).first()
    words = [END, *(bytes(r.word) for r in frequent)]
    count = np.array([totals.ends or 0, *(r.n for r in frequent)], dtype=np.int64)
    enough = max(least or 1, math.ceil(OWN_UNIT * math.sqrt(totals.n or 0)))
    own = 1 + sum(r.n >= enough for r in frequent)
    alone = min(own, OWN_CLASS + 1)
    ending = F.expr(f"substring(word, greatest(length(word) - {ENDING_BYTES - 1}, 1), {ENDING_BYTES})")
    others = counts.filter((F.length("word") > 0) & (F.col("n") < enough))
    sums = (F.sum("n").alias("n"), F.count("*").alias("v"))
    top = others.groupBy(ending.alias("e")).agg(*sums).orderBy(F.desc("n"), "e").limit(ENDINGS).collect()
    rest = others.agg(*sums).first()
    # Units: words with a class each, endings, all other rare words, then classes of words that end alike.
    endings = {bytes(r.e): alone + i for i, r in enumerate(top)}
    last = alone + len(top)
    alike = sorted(range(alone, own), key=lambda i: words[i][::-1])
    units = last + 1 + len(alike)
    unit = np.array([*range(alone), *[0] * (own - alone), *(endings.get(w[-ENDING_BYTES:], last) for w in words[own:])])
    unit[alike] = np.arange(last + 1, units)
    return Vocabulary(
        {w: i for i, w in enumerate(words) if i}, count, unit, endings, last,
        np.array([*range(last + 1), *range(last + 1, units, max(1, round(math.sqrt(len(alike))))), units]),
        np.array([*count[:alone], *(r.n for r in top), (rest.n or 0) - sum(r.n for r in top), *count[alike]], dtype=np.float64),
        np.array([*[1] * alone, *(r.v for r in top), rest.v - sum(r.v for r in top), *[1] * len(alike)], dtype=np.float64),
        (np.arange(units) >= alone) & (np.arange(units) <= last))


def _trained(texts: DataFrame, vocabulary: Vocabulary, frequency: np.ndarray, start: Model) -> Model:
    """One pass over the texts, in parallel, then the average of the tasks' models."""
    sent = texts.sparkSession.sparkContext.broadcast((vocabulary, frequency, start.rows))
    weights = [f"w{i}" for i in range(SIZE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shares, rows = sent.value
        model, n = Model(rows.copy(), words.starts), 0
        trainer = Trainer(model, shares, seed=TaskContext.get().partitionId())
        for batch in slices(batches):
            row, places, _, _ = words.read(utf8_texts(batch["text"]))
            trainer.learn(row, places)
            n += len(places)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(rows))), pa.array(np.full(len(rows), n)), *(pa.array(w.astype(np.float64) * n) for w in model.rows.T)],
                names=["i", "n", *weights])

    parts = texts.select("text").mapInArrow(run, "i long, n long, " + ", ".join(f"{w} double" for w in weights))
    found = parts.groupBy("i").agg(*[(F.sum(w) / F.sum("n")).cast("float").alias(w) for w in weights]).toArrow()
    rows = start.rows.copy()
    rows[found["i"].to_numpy()] = np.stack([found[w].to_numpy() for w in weights], axis=1)
    return Model(rows, vocabulary.starts)


def train(training: DataFrame, vocabulary: Vocabulary) -> Model:
    """A first model from a sample of the texts, then one pass over all of them."""
    frequency = (vocabulary.unit_tokens + 1) / (vocabulary.unit_tokens + 1).sum()
    share = min(1.0, FIRST_TOKENS / max(1.0, vocabulary.unit_tokens.sum()))
    sample = training.select("text").sample(share, seed=7).repartition(1)
    first = _trained(sample, vocabulary, frequency, Model.new(frequency, vocabulary.starts))
    return _trained(training, vocabulary, frequency, first)


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``held_out``, ``text``); see :func:`score_texts`."""
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    everything = float(np.log10(totals.n + totals.v + 1))

    def each(batch: pa.RecordBatch) -> dict:
        words, lm = sent.value
        row, places, number, rare = words.read(utf8_texts(batch["text"]))
        units = row[places]
        ends = np.flatnonzero(number == 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        known = np.where(number >= 0, np.log10(words.count[number] + 1.0), 0.0)
        share = np.where(words.shared, np.log10(words.unit_tokens + words.unit_words + 1), 0.0)
        model_score = (lm.log_probabilities(row)[places - CONTEXT] / np.log(10) - share[units] + np.where(words.shared[units], known, 0.0))
        tokens = ends - starts + 1
        in_table = np.add.reduceat(((number >= 0) & (words.count[number] > 0)).astype(np.int64), starts)
        return {"row": batch["row"], "doc_id": batch["doc_id"], "held_out": batch["held_out"],
                "n_tokens": tokens, "n_known": in_table, "rare": rare,
                "base_score": np.add.reduceat(known, starts) - tokens * everything,
                "score": np.add.reduceat(model_score, starts)}

    # Row numbers stay the same once the scores are written.
    scored = saved(map_batches(docs.withColumn("row", F.monotonically_increasing_id()), "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
                               "rare array<binary>, base_score double, score double", each), "lm-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    more = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("known"))
    none = F.lit(0)
    return scored.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", none)).alias("n_known"),
        F.lit(totals.n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", none)).alias("base_score"),
        (F.col("score") + F.coalesce("more", none)).alias("score"))


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with log10 probabilities of its text.

    ``score`` is the model's; ``base_score`` that of single words by their add-one frequency. ``n_tokens``
    counts words and the end, ``n_known`` those seen in training, ``train_tokens`` all tokens of
    training. Null text counts as empty: its end alone is scored. Repeated rows count as often as
    they occur. Without training texts every word is unseen.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.select("doc_id", held_out().alias("held_out"), "text")
    training = docs.filter("NOT held_out")
    counts = saved(count_words(training), "lm-counts")
    vocabulary = build_vocabulary(counts)
    return score(docs, counts, vocabulary, train(training, vocabulary))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the ``documents`` table, a seventh of it kept from training."""
    return score_texts(table(spark, folder, "documents"))
