"""From raw documents to training tokens, in stages that each write their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.bpe import encode_and_decode
from shoplens.llm.common import table
from shoplens.llm.decontaminate import remove_passages
from shoplens.llm.quality import keep_good
from shoplens.llm.simhash import keep_one_of_each
from shoplens.sources.sinks import saved


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat themselves, are too short or consist of symbols."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages of the ``benchmark`` table out of the texts."""
    return remove_passages(docs, table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ``ids`` of each text, and in ``restored`` whether they decode to it."""
    return encode_and_decode(docs, keep_decoded=False)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each stage's result is written as Parquet in
    the shared work folder and read again by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
