"""Near-duplicate texts: SimHash fingerprints joined by walking a binary trie against itself.

A fingerprint is 64 bits long; two texts are linked when theirs differ in at most
``MAX_DISTANCE`` bits, and linked texts form one component.

The join walks pairs of trie nodes from the root down, adds up the bits in which their prefixes
differ and drops a pair once its budget is spent. If two fingerprints differ in three bits or
fewer, one of their halves differs in one bit at most. So two tries are walked, one over the
fingerprints as they are and one with the halves swapped, each with a budget of one bit for the
first half: that loses no link and visits far fewer node pairs.

The top levels of the tries are spread over the cluster as cells, one for each prefix. A
fingerprint goes to its own cell, and as a visitor to the cells one bit away. A cell with more
than ``CELL_ROWS`` fingerprints is cut into chunks, and each pair of chunks becomes a task of its
own. Copies of a text share a fingerprint, so they count once here, and each task returns a
spanning forest of the links it found, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.llm.common import map_batches, release_held, slices, table, utf8_texts
from shoplens.llm.components import connected_components
from shoplens.sources.sinks import saved

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
CELL_ROWS = 16_384
BITS = 64
_HASHES_AT_ONCE = 65_536


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in over half the hashes.

    Words are separated by ASCII white space and A-Z count as a-z. A text of fewer words is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), dtype=">u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        part = hashes[start:start + _HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row; null text is empty."""
    def each(batch: pa.RecordBatch) -> dict:
        values = np.array([fingerprint(t, shingle_words) for t in utf8_texts(batch["text"])],
                          dtype=np.uint64)
        return {"doc_id": batch["doc_id"], "fp": values.view(np.int64)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                       "doc_id long, fp long", each)


def trie_links(left: np.ndarray, right: np.ndarray, max_distance: int,
               first_half: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) with ``left[i]`` and ``right[j]`` at most ``max_distance`` bits apart,
    ``first_half`` of them within the upper 32. Both arrays must be sorted unsigned 64-bit values.

    A trie node is a range of a sorted array whose values share their upper bits. All node pairs
    of one level are advanced together; a pair of small nodes is compared value by value.
    """
    found_i, found_j = [], []
    lo_a, hi_a = np.array([0]), np.array([len(left)])
    lo_b, hi_b = np.array([0]), np.array([len(right)])
    differing = np.zeros(1, dtype=np.int64)
    for level in range(BITS + 1):
        sizes = (hi_a - lo_a) * (hi_b - lo_b)
        small = (sizes <= 32) | (level == BITS)
        for part in np.array_split(np.flatnonzero(small), 1 + int(sizes[small].sum()) // 4_000_000):
            n = sizes[part]
            pair = np.repeat(part, n)
            offset = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
            width = (hi_b - lo_b)[pair]
            i, j = lo_a[pair] + offset // width, lo_b[pair] + offset % width
            apart = left[i] ^ right[j]
            near = ((np.bitwise_count(apart) <= max_distance)
                    & (np.bitwise_count(apart >> np.uint64(32)) <= first_half))
            found_i.append(i[near])
            found_j.append(j[near])
        rest = ~small
        if not rest.any():
            break
        lo_a, hi_a, lo_b, hi_b, differing = (x[rest] for x in (lo_a, hi_a, lo_b, hi_b, differing))
        mid_a, mid_b = (_split(values, lo, level) for values, lo in ((left, lo_a), (right, lo_b)))
        mid_a, mid_b = np.minimum(mid_a, hi_a), np.minimum(mid_b, hi_b)
        budget = first_half if level < 32 else max_distance
        children = [(lo_a, mid_a, lo_b, mid_b, differing), (mid_a, hi_a, mid_b, hi_b, differing),
                    (lo_a, mid_a, mid_b, hi_b, differing + 1),
                    (mid_a, hi_a, lo_b, mid_b, differing + 1)]
        lo_a, hi_a, lo_b, hi_b, differing = (np.concatenate(x) for x in zip(*children))
        alive = (lo_a < hi_a) & (lo_b < hi_b) & (differing <= budget)
        lo_a, hi_a, lo_b, hi_b, differing = (x[alive] for x in (lo_a, hi_a, lo_b, hi_b, differing))
    return np.concatenate(found_i), np.concatenate(found_j)


def _split(values: np.ndarray, lo: np.ndarray, level: int) -> np.ndarray:
    """Where the nodes starting at ``lo`` split into a child with bit ``level`` clear and one set."""
    bit = np.uint64(1 << (BITS - 1 - level))
    above = ~np.uint64(2 * int(bit) - 1)
    return np.searchsorted(values, (values[lo] & above) | bit)


def _forest(values: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (value, another of its component here) that connect all that the pairs connect."""
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[i], root[j])
        lower = root.copy()
        np.minimum.at(lower, root[i], low)
        np.minimum.at(lower, root[j], low)
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE,
          cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints ``fp`` within ``max_distance`` bits.

    ``distinct`` holds each fingerprint once. The budget of the upper half is half the distance,
    rounded down: were it exceeded in both halves, the whole distance would be too.
    """
    first_half = max_distance // 2
    depth = min(24, max(0, math.ceil(math.log2(max(1, distinct.count()) / cell_rows))))
    swapped = F.shiftleft("fp", 32).bitwiseOR(F.shiftrightunsigned("fp", 32))
    tries = (distinct.select(F.explode(F.array(
        F.struct(F.lit(0).alias("trie"), F.col("fp").alias("key")),
        F.struct(F.lit(1).alias("trie"), swapped.alias("key")))).alias("x")).select("x.*"))
    prefix = F.shiftrightunsigned("key", BITS - depth) if depth else F.lit(0).cast("long")
    near = [sum(1 << b for b in bits) for k in range(1, first_half + 1)
            for bits in combinations(range(depth), k)]
    own = F.struct(prefix.alias("cell"), F.lit(False).alias("visits"))
    # The lower of two prefixes is host to the higher one, so each pair of cells meets once.
    visits = [F.struct(prefix.bitwiseXOR(F.lit(m)).alias("cell"), F.lit(True).alias("visits"))
              for m in near]
    cells = (tries.select("trie", "key", F.explode(F.array(own, *visits)).alias("x"))
             .select("trie", "key", "x.*").filter(~F.col("visits") | (F.col("cell") < prefix)))
    chunks = (cells.groupBy("trie", "cell").agg(F.ceil(F.count("*") / (4 * cell_rows)).alias("chunks"))
              .filter("chunks > 1"))
    mine = F.pmod(F.hash("key"), F.col("chunks"))
    tasks = (cells.join(chunks, ["trie", "cell"], "left").fillna(1, ["chunks"])
             .withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
             .select("trie", "cell", "key", "visits", F.least("mine", "other").alias("first"),
                     F.greatest("mine", "other").alias("second")))

    def join_cell(cell: pd.DataFrame) -> pd.DataFrame:
        key = cell["key"].to_numpy().view(np.uint64)
        visiting = cell["visits"].to_numpy()
        host = np.sort(key[~visiting])
        everyone = np.sort(key)
        i, j = trie_links(host, everyone, max_distance, first_half)
        i = np.searchsorted(everyone, host)[i]
        values = everyone
        if cell["trie"].iloc[0] == 1:
            values = (values << np.uint64(32)) | (values >> np.uint64(32))
        a, b = _forest(values.view(np.int64), i, j)
        return pd.DataFrame({"a": a, "b": b})

    return tasks.groupBy("trie", "cell", "first", "second").applyInPandas(join_cell, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fp``, ``component_fp`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` of all texts that links lead to, ``component_fp``
    the smallest fingerprint. Null and empty texts share fingerprint 0. Repeated rows each keep
    their row. A component in which no row has a ``doc_id`` has a null ``component_id``.
    """
    rows = saved(fingerprints(docs, shingle_words), "simhash-rows")
    distinct = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    component = connected_components(links(distinct.select("fp"), max_distance))
    labelled = (distinct.join(component.withColumnRenamed("node", "fp"), "fp", "left")
                .withColumn("component_fp", F.coalesce("component", "fp")))
    smallest = labelled.groupBy("component_fp").agg(F.min("first_id").alias("component_id"))
    of_fp = saved(labelled.select("fp", "component_fp").join(smallest, "component_fp"),
                  "simhash-components")
    return rows.join(of_fp, "fp", "left").select("doc_id", "fp", "component_fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component, the text with the smallest
    ``doc_id`` (any one of them if rows repeat it). All columns stay as they are."""
    found = near_duplicates(docs, shingle_words, max_distance)
    keepers = (found.groupBy("component_fp")
               .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fp")).alias("k"))
               .select(F.col("k.doc_id").alias("doc_id"), F.col("k.fp").alias("fp")))
    return _rows_with(docs, keepers, shingle_words)


def _rows_with(docs: DataFrame, keepers: DataFrame, shingle_words: int) -> DataFrame:
    """One row of ``docs`` for each ``doc_id`` and fingerprint in ``keepers``."""
    # Three names that no column of the documents has.
    mark = "_" * (1 + max(map(len, docs.columns)))
    fp, doc, no_doc = (mark + name for name in ("fp", "id", "no_id"))
    schema = StructType([*docs.schema.fields, StructField(fp, LongType())])

    def add_fp(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_held()
        for batch in slices(batches):
            texts = utf8_texts(batch.column(batch.schema.get_field_index("text")))
            values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield batch.append_column(fp, pa.array(values.view(np.int64)))

    def keys(fp_column: str) -> list[F.Column]:
        return [F.col(fp_column).alias(fp), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias(doc),
                F.col("doc_id").isNull().alias(no_doc)]

    rows = docs.mapInArrow(add_fp, schema)
    rows = rows.select(*(F.col(f"`{c}`") for c in docs.columns), *keys(fp))
    return (rows.join(keepers.select(*keys("fp")), [fp, doc, no_doc])
            .dropDuplicates([fp, doc, no_doc]).select(*(F.col(f"`{c}`") for c in docs.columns)))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its fingerprint as 16 hexadecimal digits and its component."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")
