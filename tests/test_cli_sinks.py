"""Saving results: named records read back with every field, tables replaced whole."""

from __future__ import annotations

import json
import os

from shoplens import cli, jobs


def test_records_and_tables_round_trip(spark, sf0001, tmp_path):
    out = str(tmp_path / "results")
    path = cli.run_job(spark, "rating_summary", sf0001, out)
    assert path.endswith("task_1")
    record = spark.read.json(path).collect()
    assert len(record) == 1
    assert record[0].asDict() == jobs.rating_summary(spark, sf0001).collect()[0].asDict()
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    fields = json.loads(open(os.path.join(path, files[0])).readline())
    assert set(fields) == {"count_total", "mean_meanRating", "variance_meanRating",
                           "numNulls_meanRating", "mean_countRating", "variance_countRating",
                           "numNulls_countRating"}

    scorecard = cli.run_job(spark, "product_scorecard", sf0001, out)
    first = spark.read.parquet(scorecard).count()
    cli.run_job(spark, "product_scorecard", sf0001, out)
    assert spark.read.parquet(scorecard).count() == first

    dedup = cli.run_job(spark, "review_dedup", sf0001, out)
    again = jobs.review_dedup(spark, sf0001)
    assert spark.read.parquet(dedup).exceptAll(again).count() == 0


def test_job_list_covers_every_job():
    names = cli.job_names()
    assert "rating_summary" in names and "review_stream_dedup" in names
    assert all(not n.startswith("_") for n in names)


def test_title_and_category_jobs_read_the_written_processed_table(spark, sf001, tmp_path):
    out = str(tmp_path / "results")
    processed = cli.run_job(spark, "processed_products", sf001, out)
    assert spark.read.parquet(processed).count() == 1008
    path = cli.run_job(spark, "category_encoding_summary", sf001, out, processed=processed)
    from_table = {(r.vector, r.position): r.value for r in spark.read.json(path).collect()}
    direct = {(r.vector, r.position): r.value
              for r in jobs.category_encoding_summary(spark, sf001).collect()}
    onehot = {k: v for k, v in direct.items() if k[0] == "onehot"}
    assert {k: v for k, v in from_table.items() if k[0] == "onehot"} == onehot
    synonyms = cli.run_job(spark, "title_synonyms", sf001, out, processed=processed,
                           probes=["steel", "no-such-word"])
    record = json.loads(spark.read.text(synonyms).collect()[0].value)
    assert record["count_total"] == 1008
    assert record["synonyms"]["no-such-word"] == []
    assert len(record["synonyms"]["steel"]) == min(10, record["size_vocabulary"] - 1)


def test_set_aside_rows_and_training_features_are_saved(spark, sf0001, tmp_path):
    out = str(tmp_path / "results")
    cli.run_job(spark, "clean_reviews", sf0001, out)
    kept, left = (spark.read.parquet(f"{out}/{name}") for name in ("clean_reviews", "rejected_reviews"))
    assert left.columns == [*kept.columns, "reason"] and left.count() > 0
    path = cli.run_job(spark, "rating_features", sf0001, out)
    assert spark.read.parquet(path).count() == kept.where("overall IS NOT NULL").count()
    assert {r.part for r in jobs.train_validation_split(spark, out).collect()} == {"fit", "valid"}
