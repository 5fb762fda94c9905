"""Token totals of a changing corpus, kept up to date without reading it again.

Changes arrive in batches. A batch is reduced to signed sums for each source, language and
tokenizer version and written as a small table of its own; the totals are the sum of all batches.
So inserts, deletes and recounts only ever add rows, and a batch that is delivered twice, or whose
job died half way, counts once.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import map_batches, utf8_texts
from shoplens.llm.token_files import tokenizer_path, word_encoder

KEYS = ("source", "lang", "tokenizer")
#: What each kind of change does to the totals. A recount takes the old row back and adds the new.
SIGNS = {"insert": 1, "delete": -1, "recount_from": -1, "recount_to": 1}


def count_tokens(docs: DataFrame, change: str, tokenizer: str | None = None) -> DataFrame:
    """The rows of ``docs`` as changes of one kind: ``doc_id``, ``change``, ``source``, ``lang``,
    ``tokenizer`` (the file's name) and ``n_tokens`` of the whole text. Null text has none. Later
    changes can be picked from these rows by ``doc_id``, without moving texts."""
    path = tokenizer or tokenizer_path()
    version = os.path.splitext(os.path.basename(path))[0]

    def each(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "source": batch["source"], "lang": batch["lang"],
                "n_tokens": [len(x) for x in word_encoder(path).encode(utf8_texts(batch["text"]))]}

    rows = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")))
    counted = map_batches(rows, "doc_id long, source string, lang string, n_tokens long", each, holds=True)
    return counted.select("doc_id", F.lit(change).alias("change"), "source", "lang",
                          F.lit(version).alias("tokenizer"), "n_tokens")


def commit_batch(changes: DataFrame, store: str, batch: str) -> bool:
    """Add the changes to the totals in ``store``; False if ``batch`` was committed before.

    A null source or language is a group of its own; null counts add nothing. Rows of any other
    kind of change than those in ``SIGNS`` fail the batch.
    """
    spark = changes.sparkSession
    if batch in {b for b, _ in _committed(spark, store)}:
        return False
    sign = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))).cast("int")
    for kind, value in SIGNS.items():
        sign = F.when(F.col("change") == kind, value).otherwise(sign)
    (changes.groupBy(*KEYS).agg(F.sum(sign).alias("n_docs"),
                                F.sum(sign * F.coalesce("n_tokens", F.lit(0))).alias("n_tokens"))
     .write.parquet(f"{store}/{batch}/{uuid.uuid4().hex}"))
    return True


def _committed(spark: SparkSession, store: str) -> list[tuple[str, str]]:
    """Each committed batch and the folder that counts for it. Two jobs may have written the same
    batch at once; the first name counts."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/*/*/_SUCCESS")
    found: dict[str, str] = {}
    for status in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or ():
        folder = status.getPath().getParent()
        batch = folder.getParent().getName()
        found[batch] = min(found.get(batch, folder.toString()), folder.toString())
    return sorted(found.items())


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens now in the corpus, by source, language and tokenizer version. Groups
    whose documents are all gone are left out."""
    folders = [folder for _, folder in _committed(spark, store)]
    schema = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
    batches = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return (batches.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .filter("n_docs <> 0 OR n_tokens <> 0"))
