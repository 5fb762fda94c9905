"""Byte-level BPE: texts to token ids and back, with the merging written as DuckDB queries.

The split pattern cuts a text into pieces, which are encoded separately. In each task a recursive
query holds one row for every token position of every distinct new piece. It joins neighbouring
tokens to the merge table and contracts each piece's leftmost pair of lowest rank, until none is
left. Decoding joins ids to the vocabulary and puts the bytes together in an ordered aggregation.

A piece can hold no more merges than bytes, so a piece of n bytes takes up to n rounds, with only
the unfinished pieces in each.
"""

from __future__ import annotations

import base64
import os
import re
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import held, map_batches, table, utf8_texts

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Splits off contractions, words, numbers, other symbols and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of Latin-1 characters only: with its classes spelt out, they are split faster.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
LATIN_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
                 rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
#: Pieces remembered at most, and how many of the first of them stay when there are more.
_KNOWN_PIECES, _KEPT_PIECES = 300_000, 50_000
_PIECES_AT_ONCE = 50_000
#: Pieces and tokens take many times as much memory as the text.
_TEXT_AT_ONCE = 1_000_000
_TOKENS_AT_ONCE = 1_000_000

# ``start`` and ``step`` hold one row for each token position: piece, position and token. A step also
# holds the next token, so that one pass over a piece finds its best pair and closes the gap behind it.
ENCODE_SQL = """
WITH RECURSIVE step(piece, pos, token, next_token, done) AS (
    SELECT piece, pos, token, lead(token) OVER (PARTITION BY piece ORDER BY pos), false FROM start
  UNION ALL
    SELECT piece, pos, if(pair = best, (pair >> 32)::INT, token),
           CASE WHEN pair = best THEN next_after WHEN pair_after = best THEN (best >> 32)::INT ELSE next_token END,
           best IS NULL
    FROM (SELECT *, min(pair) OVER (around ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS best,
                 lag(pair) OVER around AS pair_before, lead(pair) OVER around AS pair_after,
                 lead(next_token) OVER around AS next_after
          FROM (SELECT piece, pos, token, next_token, (merged << 32) | pos AS pair
                FROM step LEFT JOIN merges ON first = token AND second = next_token WHERE NOT done)
          WINDOW around AS (PARTITION BY piece ORDER BY pos))
    WHERE best IS NULL OR pair_before IS DISTINCT FROM best)
SELECT piece, token FROM step WHERE done ORDER BY piece, pos
"""

# Bytes are held as the characters of the same number.
DECODE_SQL = """
SELECT doc, string_agg(bytes, '' ORDER BY pos) AS text
FROM tokens JOIN vocabulary USING (token) GROUP BY doc
"""


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


class ByteBpe:
    """Encodes and decodes with the merges of a rank file (lines of a base64 token and its rank)."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._any_split = regex.compile(pattern).findall
        self._latin_split = re.compile(LATIN_PATTERN).findall if pattern == SPLIT_PATTERN else self._any_split
        self.byte = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        self.known: dict[str, bytes] = {}
        merges = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._table("merges", first=[m[0] for m in merges], second=[m[1] for m in merges],
                    merged=[m[2] for m in merges])
        self._table("vocabulary", token=list(self.ranks.values()),
                    bytes=[t.decode("latin-1") for t in self.ranks])

    def _table(self, name: str, **columns: list) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS FROM given")
        self.db.unregister("given")

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._any_split(text)
        return self._latin_split(text)

    def _learn(self, pieces: list[str]) -> None:
        """Put the ids of new pieces into ``known``. A piece that is a token itself needs no merge."""
        long = []
        for piece in pieces:
            rank = self.ranks.get(piece.encode())
            if rank is None:
                long.append(piece)
            else:
                self.known[piece] = rank.to_bytes(4, "little")
        for start in range(0, len(long), _PIECES_AT_ONCE):
            self._merge(long[start:start + _PIECES_AT_ONCE])

    def _merge(self, pieces: list[str]) -> None:
        """Put the ids of pieces that need merges into ``known``."""
        raw = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        piece = np.repeat(np.arange(len(raw)), sizes)
        pos = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.db.register("start", pa.table({
            "piece": piece.astype(np.int32), "pos": pos.astype(np.int32), "token": self.byte[np.frombuffer(b"".join(raw), np.uint8)]}))
        found = self.db.sql(ENCODE_SQL).to_arrow_table()
        self.db.unregister("start")
        tokens = found["token"].to_numpy().astype("<i4")
        ends = np.cumsum(np.bincount(found["piece"].to_numpy(), minlength=len(pieces))) * 4
        ids, start = tokens.tobytes(), 0
        for text, end in zip(pieces, ends.tolist()):
            self.known[text] = ids[start:end]
            start = end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text. Pieces seen lately are remembered, and those seen first, among
        which are the most frequent ones."""
        if len(self.known) > _KNOWN_PIECES:
            first = list(islice(self.known.items(), _KEPT_PIECES))
            self.known.clear()
            self.known.update(first)
        pieces = [self.split(t) for t in texts]
        self._learn(list(set().union(*pieces).difference(self.known)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), dtype="<i4") for p in pieces]

    def decode(self, documents: list[np.ndarray]) -> list[bytes]:
        """The bytes that each document's ids stand for."""
        out = [b""] * len(documents)
        sizes = np.fromiter(map(len, documents), dtype=np.int64, count=len(documents))
        group = (np.cumsum(sizes) - sizes) // _TOKENS_AT_ONCE
        for g in np.unique(group[sizes > 0]):
            docs = np.flatnonzero(group == g)
            ids = np.concatenate([documents[d] for d in docs])
            self.db.register("tokens", pa.table({
                "doc": np.repeat(docs, sizes[docs]), "pos": np.arange(len(ids)), "token": ids}))
            for doc, text in self.db.sql(DECODE_SQL).fetchall():
                out[doc] = text.encode("latin-1")
            self.db.unregister("tokens")
        return out


def _bpe(path: str, pattern: str) -> ByteBpe:
    return held(("byte bpe", path, pattern), lambda: ByteBpe(path, pattern))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("cast(doc_id as long) AS doc_id", "cast(text as string) AS text")


def encode_documents(docs: DataFrame, path: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each row of ``docs``; null text has none."""
    path = path or ranks_path()

    def each(batch: pa.RecordBatch) -> dict:
        texts = [t.decode() for t in utf8_texts(batch["text"])]
        return {"doc_id": batch["doc_id"], "ids": _bpe(path, pattern).encode(texts)}

    return map_batches(_texts(docs), "doc_id long, ids array<int>", each, holds=True, most_bytes=_TEXT_AT_ONCE)


def encode_and_decode(docs: DataFrame, path: str | None = None, pattern: str = SPLIT_PATTERN,
                      keep_decoded: bool = True) -> DataFrame:
    """Encode every row of ``docs`` and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, the token ``ids``, ``restored`` (whether the decoded bytes are the
    text's own) and, if ``keep_decoded``, these bytes as ``decoded``. Null text counts as empty: no ids and no bytes. Repeated rows keep
    their rows.
    """
    path = path or ranks_path()

    def each(batch: pa.RecordBatch) -> dict:
        bpe = _bpe(path, pattern)
        texts = utf8_texts(batch["text"])
        ids = bpe.encode([t.decode() for t in texts])
        decoded = bpe.decode(ids)
        return {"doc_id": batch["doc_id"], "n_tokens": [len(x) for x in ids], "ids": ids, "decoded": decoded,
                "restored": [a == b for a, b in zip(decoded, texts)]}

    schema = "doc_id long, n_tokens long, ids array<int>, restored boolean" + ", decoded binary" * keep_decoded
    return map_batches(_texts(docs), schema, each, holds=True, most_bytes=_TEXT_AT_ONCE)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ``documents`` table after a round trip through the ids.

    ``ids_sha256`` is taken of the decimal ids with one space between, ``decoded_sha256`` of the
    decoded bytes.
    """
    found = encode_and_decode(table(spark, folder, "documents"))
    listed = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return found.select("doc_id", "n_tokens", F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
