"""Streaming jobs: any batching and order, restarts from saved progress, late rows.

The review table is cut into several files written in shuffled order (late rows can arrive
first). The stream reads one file per micro-batch; it is stopped after part of the files and
restarted from its checkpoint after the rest arrive. The final results must equal the same
aggregation over the table read at once: nothing lost, nothing counted twice.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from shoplens.sources import tables
from shoplens.streaming import reviews as streams
from table_checks import assert_rows_match, duck, spark_rows

N_FILES = 6


@pytest.fixture(scope="module")
def review_files(spark, sf001, tmp_path_factory):
    staged = str(tmp_path_factory.mktemp("staged"))
    (tables.reviews(spark, sf001).orderBy(F.rand(7)).repartition(N_FILES)
     .write.mode("overwrite").parquet(staged))
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _run_in_two_parts(review_files, tmp_path, start):
    source = tmp_path / "landing"
    source.mkdir()
    checkpoint = str(tmp_path / "checkpoint")
    for part in (review_files[:2], review_files[2:]):
        for f in part:
            shutil.copy(f, source)
        query = start(str(source), checkpoint)
        query.awaitTermination()
        assert query.exception() is None


def test_daily_counts_survive_restart(spark, sf001, review_files, tmp_path):
    table = str(tmp_path / "daily")

    def start(source, checkpoint):
        stream = streams.review_stream(spark, source, max_files_per_trigger=1)
        return streams.start_daily_counts(stream, table, checkpoint)

    _run_in_two_parts(review_files, tmp_path, start)
    got = spark_rows(streams.daily_counts_table(spark, table))
    assert_rows_match(got, duck(streams.REVIEW_STREAM_DAILY_COUNTS_SQL, sf001))
    batches = [d for d in os.listdir(table) if d.startswith("batch=")]
    assert len(batches) >= N_FILES


def test_product_stats_survive_restart(spark, sf001, review_files, tmp_path):
    table = str(tmp_path / "products")

    def start(source, checkpoint):
        stream = streams.review_stream(spark, source, max_files_per_trigger=2)
        return streams.start_product_stats(stream, table, checkpoint)

    _run_in_two_parts(review_files, tmp_path, start)
    got = spark_rows(streams.product_stats_table(spark, table))
    assert_rows_match(got, duck(streams.REVIEW_STREAM_PRODUCT_STATS_SQL, sf001))


def test_dedup_survives_restart(spark, sf001, review_files, tmp_path):
    out = str(tmp_path / "distinct")

    def start(source, checkpoint):
        stream = streams.review_stream(spark, source, max_files_per_trigger=1)
        return streams.start_dedup(stream, out, checkpoint)[1]

    _run_in_two_parts(review_files, tmp_path, start)
    got = spark_rows(spark.read.schema(tables.REVIEWS_SCHEMA).parquet(out))
    assert_rows_match(got, duck(streams.REVIEW_STREAM_DEDUP_SQL, sf001))


def test_dedup_drops_repeats_within_one_batch(spark, tmp_path):
    # Made-up review rows for the test: an exact repeat, a NaN rating repeated, a re-post.
    rows = [("A1", "P1", "n", [1, 2], "good", 5.0, "s", 86400, "01 2, 1970"),
            ("A1", "P1", "n", [1, 2], "good", 5.0, "s", 86400, "01 2, 1970"),
            ("A2", "P1", None, [0, 0], None, float("nan"), None, 0, "01 1, 1970"),
            ("A2", "P1", None, [0, 0], None, float("nan"), None, 0, "01 1, 1970"),
            ("A1", "P1", "n", [1, 2], "better", 4.0, "s", 86400, "01 2, 1970")]
    source = tmp_path / "landing"
    spark.createDataFrame(rows, tables.REVIEWS_SCHEMA).write.parquet(str(source))
    out = str(tmp_path / "distinct")
    stream = streams.review_stream(spark, str(source))
    streams.start_dedup(stream, out, str(tmp_path / "ckpt"))[1].awaitTermination()
    assert spark.read.parquet(out).count() == 3


def test_orphan_split_survives_restart(spark, sf001, review_files, tmp_path):
    quarantine, clean = str(tmp_path / "quarantine"), str(tmp_path / "clean")
    keys = streams.catalog_key_table(tables.products(spark, sf001))

    def start(source, checkpoint):
        stream = streams.review_stream(spark, source, max_files_per_trigger=1)
        return streams.start_orphan_split(stream, keys, quarantine, clean, checkpoint)

    _run_in_two_parts(review_files, tmp_path, start)
    keys.unpersist()
    got = spark_rows(streams.read_batches(spark, quarantine)
                     .select("reviewerID", "asin", "overall", "unixReviewTime"))
    assert_rows_match(got, duck(streams.REVIEW_STREAM_ORPHANS_SQL, sf001))
    total = tables.reviews(spark, sf001).count()
    assert streams.read_batches(spark, clean).count() + len(got) == total


def test_category_daily_counts_survive_restart(spark, sf001, review_files, tmp_path):
    table = str(tmp_path / "category-daily")
    categories = streams.catalog_category_table(tables.products(spark, sf001))

    def start(source, checkpoint):
        stream = streams.review_stream(spark, source, max_files_per_trigger=1)
        return streams.start_category_daily_counts(stream, categories, table, checkpoint)

    _run_in_two_parts(review_files, tmp_path, start)
    categories.unpersist()
    got = spark_rows(streams.category_daily_counts_table(spark, table))
    assert_rows_match(got, duck(streams.REVIEW_STREAM_CATEGORY_COUNTS_SQL, sf001))


def test_compacted_table_equals_latest_versions(spark, sf001, review_files, tmp_path):
    table = str(tmp_path / "products")

    def start(source, checkpoint):
        stream = streams.review_stream(spark, source, max_files_per_trigger=2)
        return streams.start_product_stats(stream, table, checkpoint)

    _run_in_two_parts(review_files, tmp_path, start)
    compacted = streams.compact_upserted(spark, table, "asin", str(tmp_path / "compacted"))
    latest = streams.read_upserted(spark, table, "asin")
    assert spark.read.parquet(compacted).exceptAll(latest).count() == 0
    assert spark.read.parquet(compacted).count() == latest.count()


def test_hot_copy_group_reaches_state_once_per_batch(spark, tmp_path):
    # Made-up review rows for the test: one row delivered 3000 times over three files, plus
    # two other rows.
    hot = ("A1", "P1", "n", [1, 2], "same text", 5.0, "s", 86400, "01 2, 1970")
    others = [("A2", "P2", None, [0, 0], "x", 4.0, None, 0, "01 1, 1970"),
              ("A3", "P3", "m", [0, 1], "y", None, "t", 0, "01 1, 1970")]
    source = tmp_path / "landing"
    for i in range(3):
        rows = [hot] * 1000 + ([others[i]] if i < 2 else [])
        (spark.createDataFrame(rows, tables.REVIEWS_SCHEMA).coalesce(1)
         .write.mode("append").parquet(str(source)))
    out, checkpoint = str(tmp_path / "distinct"), str(tmp_path / "ckpt")
    stream = streams.review_stream(spark, str(source), max_files_per_trigger=1)
    streams.start_dedup(stream, out, checkpoint)[1].awaitTermination()
    staged = spark.read.parquet(f"{checkpoint}/staging")
    assert staged.where("reviewText = 'same text'").count() <= 3
    result = spark.read.schema(tables.REVIEWS_SCHEMA).parquet(out)
    assert result.count() == 3
    assert result.where("reviewText = 'same text'").count() == 1


def test_results_before_any_input_are_empty_tables(spark, tmp_path):
    source = tmp_path / "landing"
    source.mkdir()
    stream = streams.review_stream(spark, str(source))
    table, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    streams.start_daily_counts(stream, table, ckpt).awaitTermination()
    daily = streams.daily_counts_table(spark, table)
    assert daily.count() == 0 and daily.columns == ["day", "n_reviews", "n_rated", "mean_rating"]
    products = streams.product_stats_table(spark, str(tmp_path / "none"))
    assert products.count() == 0 and "last_review" in products.columns
    assert streams.read_batches(spark, str(tmp_path / "nothing")).count() == 0
    assert streams.category_daily_counts_table(spark, str(tmp_path / "no")).count() == 0
