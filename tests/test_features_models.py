"""Imputation, title words, category encoding, rating trees and nearest neighbours.

Where a result is exact, it is compared with DuckDB SQL; where it depends on training or an
approximate quantile, the test checks the laws the result must obey.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators.features import impute_prices
from shoplens.plans import models
from table_checks import assert_rows_match, duck, spark_rows

SQL_CASES = {
    "mean_predictor_rmse": models.MEAN_PREDICTOR_RMSE_SQL,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows_match(spark_rows(getattr(jobs, name)(spark, data_dir)),
                      duck(SQL_CASES[name], data_dir))


def _present_prices(data_dir):
    prices = pd.read_parquet(os.path.join(data_dir, "products.parquet"))["price"]
    return sorted(p for p in prices if p is not None and not math.isnan(p))


def _in_rank_band(value, present, q=0.5, tol=0.001):
    n = len(present)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, p in enumerate(present) if p == value]
    return any(abs(r - target) <= tol * n for r in ranks)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_imputation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    present = _present_prices(data_dir)
    fill = jobs.median_price_fill(spark, data_dir).collect()[0]
    assert fill.mean_fill == pytest.approx(float(np.mean(present)))
    assert _in_rank_band(fill.median_fill, present)
    assert fill.n_present == len(present)

    rows = jobs.imputed_prices(spark, data_dir).collect()
    medians = {r.medianImputedPrice for r in rows if r.price is None or math.isnan(r.price)}
    assert len(medians) == 1 and _in_rank_band(medians.pop(), present)
    for r in rows:
        if r.price is not None and not math.isnan(r.price):
            assert r.meanImputedPrice == r.price == r.medianImputedPrice
        else:
            assert r.meanImputedPrice == pytest.approx(fill.mean_fill)

    summary = jobs.imputation_summary(spark, data_dir).collect()[0]
    filled_mean = [r.meanImputedPrice for r in rows]
    assert summary.count_total == len(rows)
    assert summary.mean_meanImputedPrice == pytest.approx(float(np.mean(filled_mean)))
    assert summary.variance_meanImputedPrice == pytest.approx(float(np.var(filled_mean, ddof=1)))
    assert summary.numNulls_meanImputedPrice == 0 == summary.numNulls_medianImputedPrice
    titles = pd.read_parquet(os.path.join(data_dir, "products.parquet"))["title"]
    assert summary.numUnknowns_unknownImputedTitle == sum(
        t is None or t == "unknown" for t in titles)


def test_imputation_edge_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)],
                               "price double")
    out = impute_prices(df, relative_error=0.0).collect()
    assert {r.meanImputedPrice for r in out if r.price is None} == {4.0}
    assert {r.medianImputedPrice for r in out if r.price is None} == {2.0}
    empty = spark.createDataFrame([(None,), (float("nan"),)], "price double")
    with pytest.raises(Exception):
        impute_prices(empty).collect()


def test_title_synonyms_laws(spark, sf001):
    got = jobs.title_synonyms(spark, sf001).collect()
    vocab = {r.word for r in jobs.title_vocabulary(spark, sf001).collect()}
    assert got, "the probe words occur often enough at this scale"
    for r in got:
        assert r.word != r.probe and r.word in vocab and -1 <= r.similarity <= 1
        assert r.size_vocabulary == len(vocab) and r.count_total == 1008
    for probe in {r.probe for r in got}:
        ranked = sorted((r for r in got if r.probe == probe), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        sims = [r.similarity for r in ranked]
        assert sims == sorted(sims, reverse=True)
        assert len(ranked) == min(10, len(vocab) - 1)


def test_category_encoding_summary_laws(spark, sf001):
    rows = jobs.category_encoding_summary(spark, sf001).collect()
    onehot = sorted((r.position, r.value) for r in rows if r.vector == "onehot")
    pca = sorted((r.position, r.value) for r in rows if r.vector == "pca")
    freq = sorted((r.position, r.share) for r in jobs.category_frequencies(spark, sf001).collect())
    assert onehot == freq and sum(v for _, v in onehot) == pytest.approx(1.0)
    assert [p for p, _ in pca] == list(range(15))
    assert all(r.count_total == 1008 for r in rows)
    # The PCA mean is the one-hot mean projected on the components: check against numpy.
    shares = np.array([v for _, v in onehot])
    n = 1008
    cov = (np.diag(shares) - np.outer(shares, shares)) * n / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    top = vecs[:, order[:15]]
    projected = shares @ top
    distinct = np.all(np.abs(np.diff(vals[order[:16]])) > 1e-9)
    if distinct:
        assert np.abs([v for _, v in pca]) == pytest.approx(np.abs(projected), abs=1e-6)


def test_category_pca_projection_is_orthonormal(spark, sf001):
    rows = jobs.category_pca_projection(spark, sf001).collect()
    assert all(len(r.pca) == 15 for r in rows)
    by_cat = {r.category: np.array(r.pca) for r in rows}
    # Distinct one-hot vectors project onto rows of the component matrix, whose columns are
    # orthonormal: the Gram matrix of the component columns is the identity.
    comp = np.vstack(list(by_cat.values()))
    gram = comp.T @ comp
    assert gram == pytest.approx(np.eye(15), abs=1e-6)


def test_split_is_complete_reproducible_and_balanced(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    parts = jobs.train_validation_split(spark, sf)
    total = spark.read.parquet(os.path.join(sf, "rating_train.parquet")).count()
    counts = {r.part: r["count"] for r in parts.groupBy("part").count().collect()}
    assert sum(counts.values()) == total and set(counts) == {"fit", "valid"}
    assert abs(counts["valid"] / total - 0.25) <= 0.01
    again = jobs.train_validation_split(spark, sf)
    assert parts.exceptAll(again).count() == 0


def test_split_does_not_depend_on_read_settings(spark, tmp_path):
    rows = spark.range(40_000).selectExpr("array(cast(id % 9000 AS double), rand(1)) AS features", "1D AS overall")
    rows.repartition(2).write.parquet(f"{tmp_path}/rating_train.parquet")
    parts = jobs.train_validation_split(spark, str(tmp_path)).collect()
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "16KB")
    try:
        again = jobs.train_validation_split(spark, str(tmp_path))
        assert again.rdd.getNumPartitions() > 4 and sorted(again.collect()) == sorted(parts)
    finally:
        spark.conf.set(setting, before)


def test_tree_laws(spark, sf001):
    preds = jobs.rating_tree_predictions(spark, sf001).collect()
    train = pd.read_parquet(os.path.join(sf001, "rating_train.parquet"))
    lo, hi = train["overall"].min(), train["overall"].max()
    assert all(lo <= r.prediction <= hi for r in preds)
    assert len({r.prediction for r in preds}) <= 32
    by_features = {}
    for r in preds:
        by_features.setdefault(tuple(r.features), set()).add(r.prediction)
    assert all(len(v) == 1 for v in by_features.values())
    err = jobs.rating_model_error(spark, sf001).collect()[0].test_rmse
    base = jobs.mean_predictor_rmse(spark, sf001).collect()[0].test_rmse
    assert 0 < err < base


def test_depth_sweep_laws(spark, sf001):
    scores = jobs.depth_validation_scores(spark, sf001).collect()
    assert [r.depth for r in sorted(scores, key=lambda r: r.depth)] == [5, 7, 9, 12]
    chosen = [r for r in scores if r.chosen]
    assert len(chosen) == 1
    best = min(r.valid_rmse for r in scores)
    assert chosen[0].valid_rmse == best
    assert chosen[0].depth == min(r.depth for r in scores if r.valid_rmse == best)
    tuning = jobs.rating_model_tuning(spark, sf001).collect()[0]
    for r in scores:
        assert tuning[f"valid_rmse_depth_{r.depth}"] == pytest.approx(r.valid_rmse)
    base = jobs.mean_predictor_rmse(spark, sf001).collect()[0].test_rmse
    assert 0 < tuning.test_rmse < base


def test_best_index_prefers_shallowest_on_ties():
    assert models.best_index([(5, 0.3), (7, 0.2), (9, 0.2), (12, 0.25)]) == 1
    assert models.best_index([(5, 0.2), (7, 0.2)]) == 0


def test_cut_deep_tree_equals_separately_fitted_trees(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from shoplens.operators.trees import tree_expression, tree_nodes
    train = models.with_vector(models.split_parts(
        spark.read.parquet(os.path.join(sf001, "rating_train.parquet"))))
    fit_rows = train.where(F.col("part") == "fit")
    valid_rows = train.where(F.col("part") == "valid")
    nodes = tree_nodes(spark, models.fit_tree(fit_rows, 12), str(tmp_path))
    scores = dict(models.depth_sweep(
        spark.read.parquet(os.path.join(sf001, "rating_train.parquet")))[0])
    for depth in (5, 7, 9, 12):
        scored = models.fit_tree(fit_rows, depth).transform(valid_rows).withColumn(
            "cut", tree_expression(nodes, "features", depth))
        assert scored.where(F.col("prediction") != F.col("cut")).count() == 0
        direct = scored.agg(F.sqrt(F.avg((F.col("overall") - F.col("prediction")) ** 2))).first()[0]
        assert scores[depth] == pytest.approx(direct, rel=1e-12)
