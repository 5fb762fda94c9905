"""Feature operators built on MLlib: imputation, title tokens, word vectors, category encoding.

Fitted models keep only small state on the driver: two fill values (imputation), one label list
(indexing), a labels x k matrix (PCA) and vocabulary x 16 numbers (word vectors). All grow with
distinct values, never with rows; applying them is a projection inside the scan stage.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, Imputer, OneHotEncoder, StringIndexer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.missing import is_present_number

# Relative error of the approximate median used to fill prices. The fill promises a rank within
# 0.1% of the middle; the quantile sketch can exceed its nominal error by a rank, so it runs ten
# times tighter than the promise (its state is still only a few kilobytes per partition).
MEDIAN_RELATIVE_ERROR = 0.0001
# Seed of every randomised fit, so reruns give the same model.
#: Words of text for one training task of the word vectors.
TOKENS_A_TASK = 250_000
SEED = 42


def impute_prices(df: DataFrame, col: str = "price",
                  relative_error: float = MEDIAN_RELATIVE_ERROR) -> DataFrame:
    """Add ``meanImputedPrice`` and ``medianImputedPrice``: the column with NULL and NaN
    replaced by the mean, and by the approximate median, of the present values.

    Both fill values come from the original column. Raises if no value is present.
    """
    mean_model = Imputer(strategy="mean", inputCols=[col],
                         outputCols=["meanImputedPrice"]).fit(df)
    median_model = Imputer(strategy="median", inputCols=[col], outputCols=["medianImputedPrice"],
                           relativeError=relative_error).fit(df)
    return median_model.transform(mean_model.transform(df))


def fill_values(df: DataFrame, col: str = "price",
                relative_error: float = MEDIAN_RELATIVE_ERROR) -> DataFrame:
    """One row: mean and approximate median of present values, and present/missing counts."""
    present = is_present_number(col)
    value = F.when(present, F.col(col))
    accuracy = int(round(1 / relative_error)) if relative_error > 0 else 1_000_000_000
    return df.agg(F.avg(value).alias("mean_fill"),
                  F.percentile_approx(value, 0.5, accuracy).alias("median_fill"),
                  F.count_if(present).alias("n_present"),
                  F.count_if(~present).alias("n_missing"))


def title_tokens(title: str | Column = "title") -> Column:
    """Lower-case, then split at every single space (empty tokens kept)."""
    c = F.col(title) if isinstance(title, str) else title
    return F.split(F.lower(c), " ", -1)


def token_counts(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Occurrences of every token over all rows: word, occurrences."""
    return (df.select(F.explode(tokens).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def vocabulary_size(df: DataFrame, tokens: str = "tokens", min_count: int = 100) -> tuple[int, int]:
    """Distinct tokens seen at least ``min_count`` times (the trained vocabulary), and how often in all."""
    kept = token_counts(df, tokens).where(F.col("occurrences") >= min_count)
    return tuple(kept.agg(F.count(F.lit(1)), F.coalesce(F.sum("occurrences"), F.lit(0))).first())


def fit_word_vectors(df: DataFrame, tokens: str = "tokens", size: int = 16, min_count: int = 100,
                     window: int = 5, partitions: int | None = None, seed: int = SEED,
                     vocabulary: tuple[int, int] | None = None):
    """Train skip-gram word vectors (one pass). Returns the model, or None when no token
    reaches ``min_count`` (an empty vocabulary). ``vocabulary`` is :func:`vocabulary_size`, if known.

    Each training task changes its own copy of the vectors and returns it, so there is one task for
    every ``TOKENS_A_TASK`` words to train on, unless ``partitions`` says otherwise."""
    size_known, n_tokens = vocabulary or vocabulary_size(df, tokens, min_count)
    if size_known == 0:
        return None
    partitions = partitions or -(-n_tokens // TOKENS_A_TASK)
    w2v = Word2Vec(vectorSize=size, minCount=min_count, windowSize=window, maxIter=1,
                   numPartitions=partitions, seed=seed, inputCol=tokens, outputCol="vector")
    return w2v.fit(df)


def word_vectors(model) -> DataFrame:
    """The model's vocabulary: word and its vector as an array of doubles."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity of two equal-length numeric arrays, in double precision."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0), lambda acc, v: acc + v)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v.cast("double") * v))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, v: acc + v.cast("double") * v))
    return dot / (na * nb)


def nearest_words(vectors: DataFrame, probes: list[str], k: int = 10) -> DataFrame:
    """The ``k`` words most cosine-similar to each probe word (probe excluded; ties by word).

    Probe vectors (as many as probes, a handful) are looked up once and inlined as literals, so
    the scan over the vocabulary needs no join.
    """
    found = {r.word: r.vector for r in vectors.where(F.col("word").isin(probes)).collect()}
    parts = []
    for probe in probes:
        if probe not in found:
            continue
        vec = F.array(*[F.lit(float(v)) for v in found[probe]])
        parts.append(vectors.where(F.col("word") != probe)
                     .select(F.lit(probe).alias("probe"), "word",
                             cosine(F.col("vector"), vec).alias("similarity")))
    if not parts:
        return vectors.sparkSession.createDataFrame(
            [], "probe string, rank int, word string, similarity double")
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    rank = F.row_number().over(Window.partitionBy("probe")
                               .orderBy(F.desc("similarity"), F.asc("word")))
    return (scored.select("probe", rank.alias("rank"), "word", "similarity")
            .where(F.col("rank") <= k))


def fit_category_encoder(df: DataFrame, category: str = "category"):
    """Fit label indexing (most frequent first, ties alphabetical) and one-hot encoding with a
    slot for every label. Returns (indexer model, encoder model)."""
    indexer = StringIndexer(inputCol=category, outputCol="categoryIndex",
                            stringOrderType="frequencyDesc").fit(df)
    encoder = OneHotEncoder(inputCols=["categoryIndex"], outputCols=["categoryOneHot"],
                            dropLast=False).fit(indexer.transform(df))
    return indexer, encoder


def fit_category_pca(encoded: DataFrame, k: int = 15):
    """PCA with ``k`` components over the one-hot vectors (raises with fewer than k labels)."""
    return PCA(k=k, inputCol="categoryOneHot", outputCol="categoryPCA").fit(encoded)
