"""Documents in random order, cut into shards that keep their rows when a shard is added.

The shuffle takes two passes over the texts and never holds more than a bucket in memory. The first
scatters the documents evenly over buckets of ``BUCKET_BYTES``, by seeded hashes. The second shuffles each
bucket (Fisher-Yates) and writes it. A shard is the sequence of its buckets.

Only ``doc_id`` and the number of shards decide where a document goes: every shard draws a hash for it and
the highest draw wins. One more shard therefore takes documents for itself and moves no others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from shoplens.llm.common import table
from shoplens.session import new_folder
from shoplens.sources.sinks import saved

SHARDS = 8
SEED = 42
BUCKET_BYTES = 32_000_000


def shard_of(doc_id: str, shards: int, seed: int = SEED) -> Column:
    """The shard, from 0, that a document belongs to among ``shards``. Those without id share one."""
    draw = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                       lambda s: F.struct(F.xxhash64(F.lit(seed), s, F.col(doc_id).cast("long")).alias("draw"), s.alias("shard")))
    return F.array_max(draw)["shard"]


def document_size(text: str = "text") -> Column:
    """Bytes of a text in UTF-8, and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED,
                 bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write all rows of ``docs`` to ``path``, one folder for each shard: ``slot`` (the place in the
    shard, from 0 without gaps) and ``document`` (all columns as they are, in a struct).

    The same rows, seed and sizes give the same order. Null texts count as empty. Rows that repeat a
    ``doc_id`` stay in its shard but spread over its buckets by text; only rows alike in both share one.
    """
    placed = docs.select(shard_of("doc_id", shards, seed).alias("shard"),
                         F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text").alias("draw"),
                         document_size().alias("size"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    sizes = dict(placed.groupBy("shard").agg(F.sum("size")).collect())
    n_buckets = F.array(*[F.lit(-(-sizes.get(s, 1) // bucket_bytes)) for s in range(shards)])
    placed = placed.select("shard", F.pmod("draw", F.get(n_buckets, "shard")).alias("bucket"), "draw", "document")
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    starts = saved(counts.select("shard", "bucket", before.alias("start")), "bucket-starts")

    def shuffle(bucket: pa.Table, start: pa.Table) -> pa.Table:
        shard, number, first = (start[c][0].as_py() for c in ("shard", "bucket", "start"))
        order = np.argsort(bucket["draw"].to_numpy(), kind="stable")
        order = order[np.random.default_rng([seed, shard, number]).permutation(len(order))]
        return pa.table({"shard": pa.array(np.full(len(order), shard, dtype=np.int32)),
                         "slot": pa.array(first + np.arange(len(order))), "document": bucket["document"].take(pa.array(order))})

    schema = StructType().add("shard", IntegerType()).add("slot", LongType()).add("document", docs.schema)
    (placed.groupBy("shard", "bucket").cogroup(starts.groupBy("shard", "bucket")).applyInArrow(shuffle, schema)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, documents: StructType) -> DataFrame:
    """The written rows: ``slot``, ``document`` (with the columns ``documents``) and ``shard``."""
    schema = StructType().add("slot", LongType()).add("document", documents).add("shard", IntegerType())
    return spark.read.schema(schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as shards and describe where each document is found in them, with
    the shard that it would have if there were one more."""
    docs, path = table(spark, folder, "documents"), new_folder(spark, "shards")
    write_shards(docs, path)
    rows = read_shards(spark, path, docs.schema)
    return (rows.select("document.doc_id", "document.text", "shard", "slot")
            .select("doc_id", document_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                    F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", SHARDS + 1).alias("grown_shard")))
