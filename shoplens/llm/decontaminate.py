"""Benchmark passages inside training texts: finding them and cutting them out.

A text is contaminated where it repeats a window of ``WINDOW`` consecutive words of a benchmark
item; an item with fewer words is one window. Each task builds an FM-index over the texts of one
shard at a time and searches it for all windows.

No occurrence can reach across a word that no benchmark item holds. So the index covers the runs
of known words that are long enough for the shortest window, which finds the same occurrences.

The benchmark is the query set. It is cut into blocks of bounded size; each is sent to the tasks
on its own, and the texts pass through one search for each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import map_batches, slices, table, utf8_texts
from shoplens.llm.fm_index import FmIndex

WINDOW = 10
#: Characters of benchmark text sent to the tasks at once; their windows take about 75 times as many bytes.
BLOCK_CHARS = 2_000_000
_FIRST_WORD = 2  # symbol 1 stands between runs
# Lower case for A-Z, white space for every other ASCII character that is no letter or digit.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_WORD = re.compile(rb"[^ ]+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass
class Phrases:
    """The windows of a block of benchmark items, as word numbers."""
    number: dict[bytes, int] = field(default_factory=dict)
    #: By window length: the distinct windows, and the items that hold each.
    windows: dict[int, tuple[np.ndarray, list[list[int]]]] = field(default_factory=dict)

    @classmethod
    def of(cls, items: list[tuple[int | None, bytes]], window: int = WINDOW) -> Phrases:
        self, holders = cls(), {}
        for item, text in items:
            numbers = [self.number.setdefault(w, len(self.number) + _FIRST_WORD) for w in words_of(text)]
            size = min(window, len(numbers))
            for i in range(len(numbers) - size + 1 if size else 0):
                holders.setdefault(size, {}).setdefault(tuple(numbers[i:i + size]), set()).add(item)
        for size, found in holders.items():
            self.windows[size] = (np.array(list(found)), [sorted(x - {None}) for x in found.values()])
        return self


@dataclass
class Match:
    """What one text shares with the benchmark; ``spans`` are ranges of its words, end excluded."""
    n_words: int
    spans: list[tuple[int, int]]
    items: list[int]


def search(texts: list[bytes], phrases: Phrases) -> list[Match]:
    """The windows found in each text of a shard, overlapping and touching ones merged."""
    words = [words_of(t) for t in texts]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    # All texts in one row of numbers, a word no item holds (0) after each.
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    numbers = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.int32)
    for start, text in zip(starts.tolist(), words):
        numbers[start:start + len(text)] = np.fromiter(
            map(phrases.number.get, text, repeat(0)), dtype=np.int32, count=len(text))
    found = [Match(int(n), [], []) for n in sizes]
    if not phrases.windows or not numbers.any():
        return found
    known = np.diff((numbers > 0).astype(np.int8), prepend=0, append=0)
    begin, end = np.flatnonzero(known == 1), np.flatnonzero(known == -1)
    long = end - begin >= min(phrases.windows)
    begin, end = begin[long], end[long]
    if not len(begin):
        return found
    lengths = end - begin + 1  # with the 0 after each run
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - begin, lengths)
    index = FmIndex(np.maximum(numbers[place], 1))

    edges = np.zeros(len(numbers) + 1, dtype=np.int64)
    items: dict[int, set[int]] = {}
    for size, (windows, holders) in phrases.windows.items():
        which, at = index.search(windows)
        at = place[at]
        np.add.at(edges, at, 1)
        np.subtract.at(edges, at + size, 1)
        text = np.searchsorted(ends, at, side="right")
        for pair in np.unique(text * len(holders) + which).tolist():
            items.setdefault(pair // len(holders), set()).update(holders[pair % len(holders)])
    inside = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
    for a, b in zip(np.flatnonzero(inside == 1).tolist(), np.flatnonzero(inside == -1).tolist()):
        text = int(np.searchsorted(ends, a, side="right"))
        found[text].spans.append((a - int(starts[text]), b - int(starts[text])))
    for text, held in items.items():
        found[text].items = sorted(held)
    return found


def phrase_blocks(benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> Iterator[Phrases]:
    """The benchmark's windows in blocks of about ``block_chars`` characters."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // block_chars
    for b in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b)
        yield Phrases.of([(r.item_id, r.text.encode()) for r in part.collect()], window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``spans`` (ranges of words that lie in benchmark
    windows, end excluded) and ``items`` (the items whose windows occur, ascending).

    Null and empty texts hold no words. An item without an id is searched for but not listed. With
    an empty benchmark nothing is found. Repeated rows keep their rows.
    """
    columns = "doc_id long, text string, n_words long, spans array<array<int>>, items array<long>"
    found = docs.selectExpr("cast(doc_id AS long) AS doc_id", "cast(text AS string) AS text", "0L AS n_words",
                            "cast(array() AS array<array<int>>) AS spans", "cast(array() AS array<long>) AS items")
    for phrases in phrase_blocks(benchmark, window, block_chars):
        sent = docs.sparkSession.sparkContext.broadcast(phrases)

        def each(batch: pa.RecordBatch, sent=sent) -> dict:
            matches = search(utf8_texts(batch["text"]), sent.value)
            return {"doc_id": batch["doc_id"], "text": batch["text"], "n_words": [m.n_words for m in matches],
                    "spans": [_merged([*old, *m.spans]) for m, old in zip(matches, batch["spans"].to_pylist())],
                    "items": [sorted({*old, *m.items}) for m, old in zip(matches, batch["items"].to_pylist())]}

        found = map_batches(found, columns, each)
    return found.drop("text")


def _merged(spans: list) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def cut_out(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of ``spans`` and what stands between them."""
    words = [m.span() for m in _WORD.finditer(text.translate(_WORD_BYTES))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of ``text``, and ``n_chars``, if there is such
    a column, set to the new length. Other texts and all other columns stay as they are.

    All blocks of the benchmark are searched for in the whole texts; then the texts are cut once.
    """
    spans = "spans"
    while spans in map(str.lower, docs.columns):
        spans += "_"
    found = docs.withColumn(spans, F.expr("cast(array() AS array<array<int>>)"))
    for phrases in phrase_blocks(benchmark, window, block_chars):
        sent = docs.sparkSession.sparkContext.broadcast(phrases)

        def find(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                matches = search(utf8_texts(batch["text"]), sent.value)
                if any(m.spans for m in matches):
                    batch = _with_column(batch, spans, [
                        _merged([*old, *m.spans]) for m, old in zip(matches, batch[spans].to_pylist())])
                yield batch

        found = found.mapInArrow(find, found.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held = {i: s for i, s in enumerate(batch[spans].to_pylist()) if s}
            if held:
                texts = batch["text"].to_pylist()
                new = {i: cut_out(texts[i].encode(), s).decode() for i, s in held.items()}
                batch = _with_column(batch, "text", [new.get(i, t) for i, t in enumerate(texts)])
                if "n_chars" in batch.schema.names:
                    batch = _with_column(batch, "n_chars", [
                        len(new[i]) if i in new else n for i, n in enumerate(batch["n_chars"].to_pylist())])
            yield batch.drop_columns([spans])

    return found.mapInArrow(cut, docs.schema)


def _with_column(batch: pa.RecordBatch, name: str, values: list) -> pa.RecordBatch:
    at = batch.schema.get_field_index(name)
    field = batch.schema.field(at)
    return batch.set_column(at, field, pa.array(values, type=field.type))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats the benchmark, and a digest of the items it repeats."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
