"""Reading the catalogue, review and model tables.

Each table is read from ``<data_dir>/<name>.parquet`` with the schema declared here, so a
missing or retyped column fails at the scan instead of deep inside a job. Extra columns in the
files are ignored unless a job asks for them. Parquet gives column pruning and filter pushdown,
so jobs select only what they use and Catalyst trims the scan accordingly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("brand", T.StringType()),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("salesRank", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("related", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("description", T.StringType()),
])

# The same catalogue as a text export: every column is text.
PRODUCT_TEXT_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("asin", "title", "price", "brand", "categories", "salesRank", "related")
])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.LongType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
])

RATING_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("overall", T.DoubleType()),
])

EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "products": PRODUCTS_SCHEMA,
    "product_text": PRODUCT_TEXT_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "rating_train": RATING_SCHEMA,
    "rating_test": RATING_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_text")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def rating_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_train")


def rating_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_test")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")
