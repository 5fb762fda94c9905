"""Rating models: regression trees on ready-made review features, and their evaluation.

Training runs on MLlib: executors compute split statistics per partition, the driver grows the
tree (its size is bounded by the depth, never by the rows). A depth sweep fits only the deepest
tree and cuts it for the shallower depths; its input is persisted for the duration of the sweep
and released afterwards. Evaluation metrics are single aggregations over the scored rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.stats import rmse
from shoplens.operators.features import SEED
from shoplens.operators.trees import tree_expression, tree_nodes
from shoplens.session import new_folder

DEPTHS = (5, 7, 9, 12)
VALID_SHARE = 0.25
MAX_BINS = 32


def with_vector(df: DataFrame) -> DataFrame:
    """Add the MLlib feature vector built from the ``features`` array."""
    return df.withColumn("featureVector", array_to_vector("features"))


def fit_tree(train: DataFrame, max_depth: int = 5, seed: int = SEED):
    """A regression tree on ``featureVector`` -> ``overall``: variance impurity, 32 bins."""
    tree = DecisionTreeRegressor(featuresCol="featureVector", labelCol="overall",
                                 maxDepth=max_depth, maxBins=MAX_BINS, seed=seed)
    return tree.fit(train)


def split_parts(train: DataFrame, seed: int = SEED, valid_share: float = VALID_SHARE) -> DataFrame:
    """Label each row 'fit' or 'valid' at random, reproducibly.

    Each row has a draw of its own, copies too. For a table read from Parquet files it follows from the
    seed, the file's name and the row's place in the file, however the files are cut into tasks. Rows
    of other tables draw in the order of their partitions.
    """
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        train.select(*place)
        draw = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1 << 32)) / (1 << 32)
    except AnalysisException:  # not read from Parquet files
        draw = F.rand(seed)
    part = F.when(draw < valid_share, F.lit("valid")).otherwise(F.lit("fit"))
    return train.withColumn("part", part)


def train_validation_split(train: DataFrame, seed: int = SEED) -> DataFrame:
    """Every training row with its part, 'fit' (about 75%) or 'valid' (about 25%)."""
    return split_parts(train, seed).select("features", "overall", "part")


def rating_tree_predictions(train: DataFrame, test: DataFrame, max_depth: int = 5) -> DataFrame:
    """Every test row with the prediction of a depth-limited tree fitted on all training rows."""
    model = fit_tree(with_vector(train), max_depth)
    return (model.transform(with_vector(test))
            .select("features", "overall", "prediction"))


def rating_model_error(train: DataFrame, test: DataFrame, max_depth: int = 5) -> DataFrame:
    """Test RMSE of one depth-5 tree fitted on all training rows."""
    scored = rating_tree_predictions(train, test, max_depth)
    return scored.agg(rmse("overall", "prediction").alias("test_rmse"))


def mean_predictor_rmse(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training mean rating and the test RMSE of always predicting it.

    One pass over both tables: the test error follows from the test sums and the training mean,
    mean((y - m)^2) = mean(y^2) - 2 m mean(y) + m^2.
    """
    rows = (train.select(F.col("overall").alias("y"), F.lit(True).alias("is_train"))
            .unionByName(test.select(F.col("overall").alias("y"), F.lit(False).alias("is_train"))))
    sums = rows.agg(F.avg(F.when(F.col("is_train"), F.col("y"))).alias("m"),
                    F.avg(F.when(~F.col("is_train"), F.col("y"))).alias("ty"),
                    F.avg(F.when(~F.col("is_train"), F.col("y") * F.col("y"))).alias("tyy"))
    m, ty, tyy = F.col("m"), F.col("ty"), F.col("tyy")
    mse = F.greatest(tyy - F.lit(2.0) * m * ty + m * m, F.lit(0.0))
    return sums.select(m.alias("train_mean"), F.sqrt(mse).alias("test_rmse"))


def depth_sweep(train: DataFrame, seed: int = SEED, depths=DEPTHS):
    """Validation RMSE of a tree per candidate depth, all trees fitted on the 'fit' rows.

    One tree is grown to the largest depth; the shallower trees are that tree cut at their depth
    (identical to fitting them separately, see :mod:`shoplens.operators.trees`). All depths are
    scored on the 'valid' rows in one aggregation. Returns (scores, nodes): scores is a list of
    (depth, valid_rmse) in depth order, nodes the deep tree for :func:`tree_expression`.
    """
    spark = train.sparkSession
    parts = split_parts(train, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        deep = fit_tree(with_vector(parts.where(F.col("part") == "fit")), max(depths), seed)
        nodes = tree_nodes(spark, deep, new_folder(spark, "depth-sweep"))
        errors = (parts.where(F.col("part") == "valid")
                  .agg(*[rmse("overall", tree_expression(nodes, "features", d)).alias(str(d))
                         for d in depths])
                  .first())
    finally:
        parts.unpersist()
    return [(d, float(errors[str(d)])) for d in depths], nodes


def best_index(scores: list[tuple[int, float]]) -> int:
    """Position of the lowest validation error; the first (shallowest) wins ties."""
    best = 0
    for i, (_, err) in enumerate(scores):
        if err < scores[best][1]:
            best = i
    return best


def depth_validation_scores(train: DataFrame, seed: int = SEED) -> DataFrame:
    """Validation RMSE per candidate depth, and which depth is chosen."""
    scores, _ = depth_sweep(train, seed)
    chosen = best_index(scores)
    rows = [(d, e, i == chosen) for i, (d, e) in enumerate(scores)]
    return train.sparkSession.createDataFrame(rows, "depth int, valid_rmse double, chosen boolean")


def rating_model_tuning(train: DataFrame, test: DataFrame, seed: int = SEED) -> DataFrame:
    """Choose a depth on validation rows; report the validation errors and the chosen tree's
    test RMSE (the chosen tree is the one trained on the fitting rows, not refitted)."""
    scores, nodes = depth_sweep(train, seed)
    chosen_depth = scores[best_index(scores)][0]
    prediction = tree_expression(nodes, "features", chosen_depth)
    cols = [rmse("overall", prediction).alias("test_rmse")]
    cols += [F.lit(err).alias(f"valid_rmse_depth_{d}") for d, err in scores]
    return test.agg(*cols)


MEAN_PREDICTOR_RMSE_SQL = """
WITH m AS (SELECT avg(overall) AS train_mean FROM rating_train)
SELECT m.train_mean, sqrt(avg((t.overall - m.train_mean) * (t.overall - m.train_mean))) AS test_rmse
FROM rating_test t, m GROUP BY m.train_mean
"""
