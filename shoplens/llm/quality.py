"""Repetition rules: which texts repeat themselves too much to train on.

For several n-gram lengths, rolling hashes find the n-grams that a text holds more than once. What
counts is how large a share of the text's characters lies inside repeats: inside n-grams found
earlier in the text, and inside lines equal to an earlier line. A short text that repeats one line,
such as a refrain or a signature, stays below the limits. Texts made up of symbols, which repeat few
words, are caught by their symbols per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.common import map_batches, release_held, slices, table, utf8_texts

SYMBOLS = b"#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Limits:
    """Least words, the largest shares of a text's word characters inside repeats, and the most
    symbols per word."""
    min_words: int = 50
    repeat_window: int = 3
    repeat_percent: int = 50
    lines: float = 0.25
    ngrams: tuple[tuple[int, float], ...] = ((5, 0.25), (7, 0.25), (10, 0.25))
    symbols_per_word: float = 0.1


def _ngram_hashes(words: np.ndarray, lengths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """The hashes of all n-grams of each length, each length's made from those one word shorter."""
    rolling = words
    for n in range(1, max(lengths) + 1):
        if n > len(words):
            return
        if n > 1:
            rolling = rolling[:-1] * _BASE + words[n - 1:]
        if n in lengths:
            yield n, rolling


def _repeated(hashes: np.ndarray) -> np.ndarray | None:
    """The values that occur more than once, sorted; None if there are none."""
    order = np.sort(hashes)
    twice = order[1:][order[1:] == order[:-1]]
    return np.unique(twice) if len(twice) else None


def _covered(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie inside the n-grams beginning at ``starts``."""
    edges = np.zeros(n_words + 1, dtype=np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + n, 1)
    return np.cumsum(edges)[:-1] > 0


def measure(text: bytes, limits: Limits = Limits()) -> dict:
    """Counts and repetition shares of one UTF-8 text, and whether the rules keep it.

    Words are separated by ASCII white space. ``n_repeat_words`` counts the words in windows of
    ``repeat_window`` words that occur twice or more, the first occurrence included.
    """
    words = text.split()
    n_words = len(words)
    plain = b" ".join(words).decode()
    word_chars = len(plain) - max(0, n_words - 1)
    seen: set[bytes] = set()
    n_dup_lines = dup_line_chars = 0
    for line in text.split(b"\n") if b"\n" in text else ():
        if line in seen:
            parts = line.split()
            n_dup_lines += bool(parts)
            dup_line_chars += len(b"".join(parts).decode())
        seen.add(line)
    share_lines = dup_line_chars / max(1, word_chars)

    values = np.fromiter(map(hash, words), dtype=np.int64, count=n_words).view(np.uint64)
    n_repeat_words, worst, sizes = 0, 0.0, None
    caps = dict(limits.ngrams)
    for n, hashes in _ngram_hashes(values, {limits.repeat_window, *caps}):
        twice = _repeated(hashes)
        if twice is None:
            if n >= limits.repeat_window:
                break  # no repeated n-gram, so no longer one either
            continue
        at = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes)
        if n == limits.repeat_window:
            n_repeat_words = int(_covered(at, n, n_words).sum())
        if n in caps:
            if sizes is None:
                sizes = np.fromiter(map(len, plain.split(" ")), dtype=np.int64, count=n_words)
            _, first = np.unique(hashes[at], return_index=True)
            again = np.delete(at, first)
            share = sizes[_covered(again, n, n_words)].sum() / word_chars
            worst = max(worst, share / caps[n])
    base_failed = n_words < limits.min_words or 100 * n_repeat_words > limits.repeat_percent * n_words
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "base_failed": base_failed,
            "dup_line_share": share_lines, "dup_ngram_load": float(worst),
            "kept": (not base_failed and share_lines <= limits.lines and worst <= 1.0
                     and n_symbols <= limits.symbols_per_word * n_words)}


def repetition_report(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per row of ``docs`` with what :func:`measure` finds; null text has no words.

    ``dup_line_share`` is the share of characters in repeated lines, ``dup_ngram_load`` the
    largest share in repeated n-grams relative to that length's limit.
    """
    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, base_failed boolean, kept boolean, dup_line_share double, dup_ngram_load double")

    def each(batch: pa.RecordBatch) -> dict:
        found = [measure(t, limits) for t in utf8_texts(batch["text"])]
        columns = [c.split()[0] for c in schema.split(", ")][1:]
        return {"doc_id": batch["doc_id"]} | {c: [x[c] for x in found] for c in columns}

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), schema, each)


def keep_good(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_held()
        for batch in slices(batches):
            texts = utf8_texts(batch.column(batch.schema.get_field_index("text")))
            yield batch.filter(pa.array([measure(t, limits)["kept"] for t in texts], type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """The repetition report of the ``documents`` table."""
    return repetition_report(table(spark, folder, "documents"))
