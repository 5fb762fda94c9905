"""Plan shape: no Python in batch plans, one join where one suffices, pruned scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.cli import job_names
from shoplens.operators.relational import join_lookup
from shoplens.plans import catalog, links
from shoplens.sources.tables import PRODUCTS_SCHEMA
from shoplens.streaming.reviews import catalog_key_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInPandas", "PythonUDF")
# Jobs that fit models or run streams execute eagerly; they are covered by their own tests.
EAGER = {"depth_validation_scores", "rating_model_tuning", "title_synonyms",
         "title_word_vectors", "category_encoding_summary", "category_pca_projection",
         "category_one_hot", "imputed_prices", "imputation_summary", "rating_tree_predictions",
         "rating_model_error", "nearest_embedding_neighbors", "review_text_ratings",
         "product_recommendations", "product_link_rank"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in job_names()
                                        if n not in EAGER and not n.startswith("review_stream")))
def test_no_python_in_batch_plans(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def _joins(plan: str) -> int:
    return len(re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", plan))


@pytest.mark.parametrize("name", ["rating_summary", "also_viewed_summary",
                                  "category_rating_stats", "price_rating_correlation"])
def test_one_join(spark, sf0001, name):
    assert _joins(plan_text(getattr(jobs, name)(spark, sf0001))) == 1


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.rating_summary(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert sorted(schemas) == ["struct<asin:string,overall:double>", "struct<asin:string>"]
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_cross_products_anywhere(spark, sf0001):
    for name in job_names():
        if name in EAGER or name.startswith("review_stream"):
            continue
        plan = plan_text(getattr(jobs, name)(spark, sf0001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


# Small enough for a few thousand rows to form a partition that is worth splitting.
SPLIT_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "50",
                  "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                  "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                  "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
                  "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB"}


@pytest.fixture()
def splitting(spark):
    before = {k: spark.conf.get(k, None) for k in SPLIT_SETTINGS}
    for key, value in SPLIT_SETTINGS.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture()
def hot_products(splitting, tmp_path):
    """A third of all rows share one key, half share one related map, and all link to that key."""
    own = F.format_string("B%09d", "id")
    key = F.when(F.col("id") % 3 == 0, "HOT").otherwise(own)
    linked = F.when(F.col("id") % 2 == 0, "gone").otherwise(own)
    made = {"asin": key, "price": F.col("id").cast("double"),
            "related": F.create_map(F.lit("also_viewed"), F.array(F.lit("HOT"), linked))}
    rows = splitting.range(0, 20_000, 1, 8).select(*[
        made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PRODUCTS_SCHEMA.fields])
    rows.write.parquet(str(tmp_path / "products"))
    return splitting.read.parquet(str(tmp_path / "products"))


def _split_joins(df) -> int:
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    return len(re.findall(r"Join\(skew=true\)", final))


@pytest.mark.parametrize("report, joins", [
    (links.product_also_viewed_stats, 1), (links.also_viewed_summary, 1), (links.also_viewed_price_gap, 2),
    (links.relation_summary, 1), (links.orphan_links, 1), (catalog.catalog_quality_flags, 1)])
def test_hot_keys_are_split(hot_products, report, joins):
    assert _split_joins(report(hot_products)) >= joins


def test_hot_key_is_split_against_persisted_keys(hot_products):
    keys = catalog_key_table(hot_products)
    assert _split_joins(join_lookup(hot_products.select("asin", "price"), keys, "asin", "key")) == 1
    keys.unpersist()
