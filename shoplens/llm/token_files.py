"""Token ids of a corpus as compressed shards that can be read from any position.

The documents are put in order of their id and cut into ranges; each task encodes its range and
writes one row for every ``SHARD_TOKENS`` ids. A row holds a Re-Pair grammar, the ids and lengths
of its documents, and its place: ``part`` (the range) and ``shard`` (within the range).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import arrow_schema, held, slices, table, utf8_texts
from shoplens.llm.repair import Grammar, compress
from shoplens.session import new_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARD_TOKENS = 3_000_000
_KNOWN_WORDS = 600_000
_MARKS = b".,;:!?|%*$&#\"()"
WORD_END = "</w>"
_BETWEEN = "\x01"  # a control character is a token of its own

SHARD_SCHEMA = ("part int, shard int, base int, doc_ids array<long>, doc_tokens array<long>, n_tokens long, "
                "symbol_bytes int, symbols binary, rules binary, lengths binary")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes with a tokenizer that drops case and white space, so that each word is encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.size = self.tokenizer.get_vocab_size()
        ((self.between,),) = self._ids([_BETWEEN])
        self.ends_word = np.zeros(self.size, dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4") for x in found]

    def _learn(self, words: set[bytes]) -> None:
        """Put the ids of new words into ``known``. Many words differ only in the marks after them,
        which are tokens of their own behind a letter, so word and marks are learnt apart."""
        cores = {w: core for w in words if w[-1:] in _MARKS and len(core := _without_marks(w)) < len(w)}
        new = words.difference(cores).union(cores.values(), (w[len(core):] for w, core in cores.items()))
        texts = {x.decode(): x for x in new if x and x not in self.known}
        # Words of letters only give one token that ends a word, so nothing need stand between them.
        letters = [x for x in texts if x.isalpha()]
        others = [x for x in texts if not x.isalpha() and _BETWEEN not in x]
        groups = [letters[i:i + 100] for i in range(0, len(letters), 100)]
        for group, ids in zip(groups, self._ids([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(group):
                self._keep(group, texts, ids, ends, 0)
            else:
                others += group
        groups = [others[i:i + 100] for i in range(0, len(others), 100)]
        for group, ids in zip(groups, self._ids([f" {_BETWEEN} ".join(g) for g in groups])):
            self._keep(group, texts, ids, np.append(np.flatnonzero(ids == self.between), len(ids)), 1)
        odd = [x for x in texts if _BETWEEN in x]
        self.known.update((texts[x], ids.tobytes()) for x, ids in zip(odd, self._ids(odd)))
        for word, core in cores.items():
            self.known[word] = self.known[core] + self.known[word[len(core):]]

    def _keep(self, group: list[str], texts: dict[str, bytes], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Cut ``ids`` behind each word of ``group``; ``gap`` ids follow each end."""
        raw, start = ids.tobytes(), 0
        for x, end in zip(group, (ends * 4).tolist(), strict=True):
            self.known[texts[x]] = raw[start:end]
            start = end + 4 * gap

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text."""
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        words = [t.lower().split() for t in texts]
        self._learn(set().union(*words).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), dtype="<u4") for w in words]


def _without_marks(word: bytes) -> bytes:
    """The word without the ASCII marks after its last letter; all of it if no Latin letter ends it, or
    one that turns into a letter and an accent in lower case, as a capital I with a dot does."""
    core = word.rstrip(_MARKS)
    last = core.decode()[-1:]
    return core if last.lower().isalpha() and last < "\u0250" else word


def word_encoder(path: str) -> WordEncoder:
    return held(("words", path), lambda: WordEncoder(path))


def write_token_shards(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all rows of ``docs``, in order of ``doc_id``, and write them as shards to ``path``.

    ``end_id`` follows each document. Rows without ``doc_id`` come first; rows that repeat one are
    ordered by text. Null text counts as empty. A document is never cut.
    """
    tokenizer, schema = tokenizer or tokenizer_path(), arrow_schema(SHARD_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4")
        ids: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        sizes: list[int] = []

        def row() -> pa.RecordBatch:
            grammar = compress(np.concatenate(ids), encoder.size)
            width = 2 if encoder.size + len(grammar.rules) <= 1 << 16 else 4
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "base": encoder.size, "doc_ids": doc_ids, "doc_tokens": sizes,
                "n_tokens": sum(sizes), "symbol_bytes": width, "symbols": grammar.symbols.astype(f"<u{width}").tobytes(),
                "rules": grammar.rules.astype("<u4").tobytes(), "lengths": grammar.lengths.astype("<u8").tobytes()}],
                schema=schema)

        total = 0
        for batch in slices(batches):
            for doc_id, found in zip(batch["doc_id"].to_pylist(), encoder.encode(utf8_texts(batch["text"]))):
                ids += [found, end]
                doc_ids.append(doc_id)
                sizes.append(len(found) + 1)
                total += len(found) + 1
                if total >= shard_tokens:
                    yield row()
                    ids, doc_ids, sizes, total, shard = [], [], [], 0, shard + 1
        if sizes:
            yield row()

    (docs.selectExpr("cast(doc_id AS long) AS doc_id", "cast(text AS string) AS text")
     .repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SHARD_SCHEMA).write.parquet(path))


def grammar_of(row: dict) -> Grammar:
    """The grammar that a shard's row holds."""
    return Grammar(row["base"], np.frombuffer(row["symbols"], dtype=f"<u{row['symbol_bytes']}"),
                   np.frombuffer(row["rules"], dtype="<u4").astype(np.int64).reshape(-1, 2),
                   np.frombuffer(row["lengths"], dtype="<u8").astype(np.int64))


def shard_starts(shards: DataFrame) -> DataFrame:
    """For each ``part`` and ``shard`` the number of ids before it. Ranges are summed first, so
    that only one row for each range meets in one task."""
    inside = Window.partitionBy("part").orderBy("shard")
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (shards.select("part", "shard", (F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("in_part"))
            .join(parts, "part").select("part", "shard", (F.col("before") + F.col("in_part")).alias("start")))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the shards: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian 32-bit numbers."""
    shards = spark.read.parquet(path)
    columns = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                ids = grammar_of(row).decode().astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())], schema=columns)

    return (shards.join(shard_starts(shards), ["part", "shard"])
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as token shards and describe what is read back from them."""
    path = new_folder(spark, "token-shards")
    write_token_shards(table(spark, folder, "documents"), path)
    return read_token_shards(spark, path)
