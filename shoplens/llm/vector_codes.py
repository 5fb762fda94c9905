"""Short codes for vectors: each is cut into parts, and each part becomes the number of a codebook entry.

The codebooks are learnt by Lloyd's algorithm: parts go to their nearest entry, entries move to the mean
of their parts, and so on. Most entries soon stay where they are. A part whose entry has not moved
already knows its exact distance, so it is compared with the moved entries only; all other parts look
at every entry again. All numbers are integers, so the outcome does not depend on how rows are split.

Each round is one pass over the vectors. It writes them with their codes and distances, from which the
next round goes on, and with sums for each task, which are all that the codebooks are made from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import arrow_schema, matrix, release_held, table, usable_vectors
from shoplens.sources.sinks import saved

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
_COMPONENTS_AT_ONCE = 500_000
_STATE = "components array<int>, codes array<int>, distances array<long>, sums array<long>"


@dataclass
class Codebooks:
    """``entries`` by part, number and position. ``moved`` tells which differ from the round before."""
    entries: np.ndarray
    moved: np.ndarray

    def assign(self, parts: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
        """Bring ``codes`` and squared ``distances`` (row, part) of ``parts`` (row, part, position) up to
        date. Of entries equally near, the one with the lower number is chosen."""
        for p, (entries, moved) in enumerate(zip(self.entries, self.moved)):
            lost = moved[codes[:, p]]
            for rows, numbers, known in ((np.flatnonzero(lost), np.arange(len(entries)), False),
                                         (np.flatnonzero(~lost), np.flatnonzero(moved), True)):
                if not len(rows) or not len(numbers):
                    continue
                apart = parts[rows, p, None] - entries[numbers]
                found = np.einsum("ijk,ijk->ij", apart, apart)
                best = found.argmin(axis=1)
                least, code = found[np.arange(len(rows)), best], numbers[best]
                if known:
                    before, old = distances[rows, p], codes[rows, p]
                    better = (least < before) | ((least == before) & (code < old))
                    rows, least, code = rows[better], least[better], code[better]
                codes[rows, p], distances[rows, p] = code, least

    def sums(self, parts: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """By part and entry: the number of parts assigned to it, and the sum of each component."""
        out = np.zeros((*self.entries.shape[:2], 1 + parts.shape[2]), dtype=np.int64)
        for p in range(len(out)):
            np.add.at(out[p, :, 0], codes[:, p], 1)
            np.add.at(out[p, :, 1:], codes[:, p], parts[:, p])
        return out

    def updated(self, sums: np.ndarray) -> Codebooks:
        """Every entry at the mean of its parts, rounded down; an entry without parts stays."""
        counts = sums[:, :, :1]
        entries = np.where(counts > 0, sums[:, :, 1:] // np.maximum(counts, 1), self.entries).astype(np.int64)
        return Codebooks(entries, (entries != self.entries).any(axis=2))

    def digest(self) -> str:
        """SHA-256 of all components as decimal text with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _round(rows: DataFrame, books: Codebooks) -> DataFrame:
    """Assign all rows anew. The first row of each slice carries the slice's ``sums``."""
    schema = f"{_kept(rows)}, {_STATE}"
    target, n_parts = arrow_schema(schema), len(books.entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_held()
        size = books.entries.shape[2] * n_parts
        step = max(1, _COMPONENTS_AT_ONCE // size)
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                n = batch.num_rows
                parts = matrix(batch["components"]).astype(np.int64).reshape(n, n_parts, -1)
                if 4 * int(np.abs(parts).max()) ** 2 * parts.shape[2] >= 1 << 63:
                    raise ValueError("vector components are too large for exact distances")
                codes, distances = np.zeros((n, n_parts), dtype=np.int64), np.zeros((n, n_parts), dtype=np.int64)
                if "codes" in batch.schema.names:
                    codes, distances = (matrix(batch[c]).astype(np.int64) for c in ("codes", "distances"))
                books.assign(parts, codes, distances)
                new = {"codes": codes.tolist(), "distances": distances.tolist(),
                       "sums": [books.sums(parts, codes).ravel().tolist(), *[None] * (n - 1)]}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[f.name], f.type) if f.name in new else batch[f.name].cast(f.type) for f in target],
                    schema=target)

    return rows.mapInArrow(run, schema)


def _kept(rows: DataFrame) -> str:
    return ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))


def encode_vectors(vectors: DataFrame, column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all ``vectors`` and encode them: ``vec_id``, ``label``, ``codes`` (the entry
    of each part, from 0), ``distances`` (squared, by part), and the codebooks.

    Components are taken times ``scale`` and rounded down. The first entries are the parts of the rows
    with the smallest ``vec_id``. Vectors that are null, hold null or non-finite numbers or differ in
    length from most others are left out. Repeated rows and rows without ``vec_id`` keep their rows;
    with fewer rows than entries there are fewer entries. Vectors that can't be cut into equal parts, or
    are too long for exact integer distances, raise an error.
    """
    kept = usable_vectors(vectors, column)
    rows = saved(kept.select("vec_id", "label", F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("int"))
                             .alias("components")), "vectors")
    first = [r.components for r in rows.orderBy(F.asc_nulls_last("vec_id"), "components").limit(entries).collect()]
    if not first:
        none = rows.select("vec_id", "label", F.lit(None).cast("array<int>").alias("codes"),
                           F.lit(None).cast("array<long>").alias("distances"))
        return none, Codebooks(np.zeros((parts, 0, 0), dtype=np.int64), np.zeros((parts, 0), dtype=bool))
    if len(first[0]) % parts:
        raise ValueError(f"vectors of length {len(first[0])} can't be cut into {parts} equal parts")
    start = np.array(first, dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = Codebooks(start, np.ones(start.shape[:2], dtype=bool))
    for _ in range(rounds):
        rows = saved(_round(rows, books), "vector-codes")
        totals = rows.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").collect()
        books = books.updated(np.array([r.n for r in totals], dtype=np.int64).reshape(*start.shape[:2], -1))
    return saved(_round(rows, books), "vector-codes").select("vec_id", "label", "codes", "distances"), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the ``embeddings`` table as hexadecimal text, with each vector's error, the error of all
    vectors of its label, and a digest of the codebooks."""
    coded, books = encode_vectors(table(spark, folder, "embeddings"))
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    rows = coded.select("vec_id", "label", code.alias("code"), error.alias("error"))
    labels = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (rows.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))
