"""Structured Streaming jobs over arriving reviews.

Every job reads review files as they land in a folder, keeps its progress in a checkpoint folder
and writes in a way that survives restarts and lost executors:

- *Aggregates* (per day, per product) are Spark stateful aggregations in update mode. No
  watermark is set: a review may arrive hundreds of days late, or out of order, and must still
  update its own day or product. State holds one row per day (a few thousand) or per product
  (the catalogue size) and lives in the session's state store (``build_session`` sets RocksDB,
  which spills to disk).
  Each micro-batch's changed rows are written to ``<table>/batch=<id>``; re-running a batch
  after a failure overwrites the same folder, so the sink is idempotent. The current table is
  the latest version of every key (:func:`read_upserted`).
- *Deduplication* first collapses copies inside each micro-batch (a batch aggregation, so a copy
  group of any size shrinks map-side), then keeps, in state, a SHA-256 digest of each distinct
  review (32 bytes instead of the whole text) and appends first deliveries through the file
  sink, whose commit log makes output exactly-once.
- *Quarantine* splits each micro-batch against the catalogue keys and writes orphans and clean
  rows to two folders, again per batch id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.missing import nan_to_null
from shoplens.functions.nested import category_or_unknown
from shoplens.operators.relational import join_lookup
from shoplens.plans.reviews import REVIEW_COLUMNS, review_day, review_digest
from shoplens.sources.sinks import path_exists
from shoplens.sources.tables import REVIEWS_SCHEMA


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``. The file stream source only accepts folders and
    patterns; this lets a single Parquet file (or a table folder) be streamed as well."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def review_stream(spark: SparkSession, source: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Reviews arriving as Parquet files: ``source`` is a folder that files land in, a single
    file, or a pattern."""
    if not any(ch in source for ch in "*?[{"):
        source = exact_glob(source)
    reader = spark.readStream.schema(REVIEWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={batch_id}"


def upsert_batches(table: str):
    """A foreachBatch writer that stores each batch's changed rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(table, batch_id))
    return write


def _written(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows written under ``table`` so far, or no rows (with ``schema``) before the first
    micro-batch has produced any."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table)


def read_upserted(spark: SparkSession, table: str, key: str,
                  schema: str = "batch int") -> DataFrame:
    """The current version of an upserted table: the row of each key from its latest batch.
    ``schema`` describes the table (with its batch column) for a stream that wrote nothing."""
    versions = _written(spark, table, schema)
    cols = [c for c in versions.columns if c != "batch"]
    latest = F.max_by(F.struct(*cols), F.col("batch"))
    return versions.groupBy(key).agg(latest.alias("r")).select("r.*")


def compact_upserted(spark: SparkSession, table: str, key: str, target: str) -> str:
    """Write the current version of every key of an upserted table to ``target`` (a new
    folder), clustered by key. Readers can switch to the compacted copy and the stream can keep
    appending batch folders to ``table``; nothing is deleted here."""
    current = read_upserted(spark, table, key)
    current.sortWithinPartitions(key).write.mode("errorifexists").parquet(target)
    return target


def run_query(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that keeps its progress in ``checkpoint``. With ``available_now`` it ends once all
    that has arrived is processed."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_daily_counts(stream: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep per-day review counts and rating sums up to date in ``table``."""
    rating = nan_to_null("overall")
    counts = (stream.groupBy(review_day().alias("day"))
              .agg(F.count(F.lit(1)).alias("n_reviews"),
                   F.count(rating).alias("n_rated"),
                   F.sum(rating).alias("sum_rating")))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_batches(table))
    return run_query(writer, checkpoint, available_now)


def daily_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """The per-day results: day, n_reviews, n_rated, mean_rating."""
    current = read_upserted(
        spark, table, "day",
        "day date, n_reviews bigint, n_rated bigint, sum_rating double, batch int")
    return current.select("day", "n_reviews", "n_rated",
                          F.try_divide(F.col("sum_rating"), F.col("n_rated")).alias("mean_rating"))


def start_product_stats(stream: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per-product review counts, rating sums and latest review time up to date."""
    rating = nan_to_null("overall")
    stats = (stream.where(F.col("asin").isNotNull())
             .groupBy("asin")
             .agg(F.count(F.lit(1)).alias("n_reviews"),
                  F.count(rating).alias("n_rated"),
                  F.sum(rating).alias("sum_rating"),
                  F.max("unixReviewTime").alias("last_review")))
    writer = stats.writeStream.outputMode("update").foreachBatch(upsert_batches(table))
    return run_query(writer, checkpoint, available_now)


def product_stats_table(spark: SparkSession, table: str) -> DataFrame:
    """The per-product results: asin, n_reviews, n_rated, sum_rating, mean_rating, last_review."""
    current = read_upserted(
        spark, table, "asin", "asin string, n_reviews bigint, n_rated bigint, "
        "sum_rating double, last_review bigint, batch int")
    return current.select("asin", "n_reviews", "n_rated", "sum_rating",
                          F.try_divide(F.col("sum_rating"), F.col("n_rated")).alias("mean_rating"),
                          "last_review")


def catalog_category_table(products: DataFrame) -> DataFrame:
    """Per (catalogue key, top-level category): how many catalogue rows carry it, partitioned by
    key and persisted for the life of a stream (the catalogue is fixed while it runs)."""
    spark = products.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (products.where(F.col("asin").isNotNull())
            .select(F.col("asin").alias("key"),
                    category_or_unknown("categories").alias("category"))
            .repartition(partitions, "key")
            .groupBy("key", "category").agg(F.count(F.lit(1)).alias("catalog_rows"))
            .persist(StorageLevel.MEMORY_AND_DISK))


def start_category_daily_counts(stream: DataFrame, categories: DataFrame, table: str,
                                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per (top-level category, review day) counts and rating sums up to date.

    A review counts once per catalogue row of its product (reviews of unknown products drop
    out); ``categories`` is :func:`catalog_category_table`. Each micro-batch is first reduced
    per (product, day), so the most reviewed product is a handful of rows before it meets the
    catalogue, then summed per (category, day) and written under its batch id as an increment
    (a replayed batch overwrites its own increment). Totals are the sums of all increments.
    """
    rating = nan_to_null("overall")

    def add_increment(batch: DataFrame, batch_id: int) -> None:
        per_product = (batch.where(F.col("asin").isNotNull())
                       .groupBy("asin", review_day().alias("day"))
                       .agg(F.count(F.lit(1)).alias("n"), F.count(rating).alias("n_rated"),
                            F.sum(rating).alias("sum_rating")))
        rows = F.col("catalog_rows")
        increment = (per_product.join(categories, per_product.asin == categories.key, "inner")
                     .groupBy("category", "day")
                     .agg(F.sum(F.col("n") * rows).alias("n_reviews"),
                          F.sum(F.col("n_rated") * rows).alias("n_rated"),
                          F.sum(F.col("sum_rating") * rows).alias("sum_rating")))
        increment.write.mode("overwrite").parquet(_batch_path(table, batch_id))

    return run_query(stream.writeStream.foreachBatch(add_increment), checkpoint, available_now)


def category_daily_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """The per (category, day) results: category, day, n_reviews, n_rated, mean_rating."""
    increments = _written(spark, table, "category string, day date, n_reviews bigint, "
                          "n_rated bigint, sum_rating double, batch int")
    totals = (increments.groupBy("category", "day")
              .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("n_rated").alias("n_rated"),
                   F.sum("sum_rating").alias("sum_rating")))
    return totals.select("category", "day", F.col("n_reviews").cast("bigint").alias("n_reviews"),
                         F.col("n_rated").cast("bigint").alias("n_rated"),
                         F.try_divide(F.col("sum_rating"), F.col("n_rated")).alias("mean_rating"))


def _ensure_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def start_dedup(stream: DataFrame, output: str, checkpoint: str,
                available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Append each distinct review to ``output`` once, however often it is delivered.

    Two chained stages, both checkpointed under ``checkpoint``:

    1. each micro-batch is deduplicated on its own (a batch aggregation, pre-aggregated
       map-side, so a copy group of any size collapses before it is shuffled) and its first
       copies are appended to a staging folder;
    2. the staging folder is streamed through a stateful ``dropDuplicates`` on the row digest,
       whose state remembers every digest ever passed on, and written through the file sink.

    A retried stage-1 batch may append its rows twice; stage 2 drops them like any repeat, so
    the output stays exactly-once. With ``available_now`` stage 1 runs to completion before
    stage 2 starts; otherwise both keep running. Returns the queries of both stages.
    """
    spark = stream.sparkSession
    staging = f"{checkpoint.rstrip('/')}/staging"
    _ensure_folder(spark, staging)

    def pre_dedup(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("digest", review_digest()).dropDuplicates(["digest"])
         .write.mode("append").parquet(staging))

    first = run_query(stream.writeStream.foreachBatch(pre_dedup), f"{checkpoint}/batch-stage",
                 available_now)
    if available_now:
        first.awaitTermination()
    staged_schema = T.StructType([*REVIEWS_SCHEMA.fields, T.StructField("digest", T.StringType())])
    staged = spark.readStream.schema(staged_schema).parquet(staging)
    distinct = staged.dropDuplicates(["digest"]).select(*REVIEW_COLUMNS)
    writer = (distinct.writeStream.outputMode("append").format("parquet")
              .option("path", output))
    return first, run_query(writer, f"{checkpoint}/state-stage", available_now)


def catalog_key_table(products: DataFrame) -> DataFrame:
    """Distinct catalogue keys, persisted for the life of a stream.

    The catalogue is fixed while the stream runs, so its keys are computed once. Release with
    ``unpersist`` when the stream stops.
    """
    return (products.select(F.col("asin").alias("key")).where(F.col("key").isNotNull())
            .distinct()
            .withColumn("known", F.lit(True))
            .persist(StorageLevel.MEMORY_AND_DISK))


def start_orphan_split(stream: DataFrame, keys: DataFrame, quarantine: str, clean: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Divert reviews naming no catalogue product to ``quarantine``; pass the rest to ``clean``.

    ``keys`` is :func:`catalog_key_table` of the catalogue. Each batch is joined once with it
    (NULL review keys never match) and both parts are written under the batch id.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        marked = (join_lookup(batch, keys, "asin", "key")
                  .select(*REVIEW_COLUMNS, F.coalesce("known", F.lit(False)).alias("known")))
        marked.persist()
        try:
            (marked.where(~F.col("known")).select(*REVIEW_COLUMNS)
             .write.mode("overwrite").parquet(_batch_path(quarantine, batch_id)))
            (marked.where(F.col("known")).select(*REVIEW_COLUMNS)
             .write.mode("overwrite").parquet(_batch_path(clean, batch_id)))
        finally:
            marked.unpersist()

    return run_query(stream.writeStream.foreachBatch(split), checkpoint, available_now)


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All rows written under ``<folder>/batch=<id>``, without the batch column."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REVIEWS_SCHEMA.fields)
    return _written(spark, folder, schema + ", batch int").drop("batch")


_RATING = "CASE WHEN NOT isnan(overall) THEN overall END"
_DAY = "DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)"

REVIEW_STREAM_DAILY_COUNTS_SQL = f"""
SELECT {_DAY} AS day, count(*)::BIGINT AS n_reviews, count({_RATING})::BIGINT AS n_rated,
       avg({_RATING}) AS mean_rating
FROM reviews GROUP BY 1
"""

REVIEW_STREAM_PRODUCT_STATS_SQL = f"""
SELECT asin, count(*)::BIGINT AS n_reviews, count({_RATING})::BIGINT AS n_rated,
       sum({_RATING}) AS sum_rating, avg({_RATING}) AS mean_rating,
       max(unixReviewTime) AS last_review
FROM reviews WHERE asin IS NOT NULL GROUP BY asin
"""

REVIEW_STREAM_DEDUP_SQL = """
SELECT DISTINCT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary,
       unixReviewTime, reviewTime
FROM reviews
"""

REVIEW_STREAM_ORPHANS_SQL = """
SELECT reviewerID, asin, overall, unixReviewTime FROM reviews r
WHERE asin IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin)
"""

_CATEGORY = ("CASE WHEN p.categories[1][1] IS NULL OR p.categories[1][1] = '' THEN 'unknown' "
             "ELSE p.categories[1][1] END")

REVIEW_STREAM_CATEGORY_COUNTS_SQL = f"""
SELECT {_CATEGORY} AS category,
       DATE '1970-01-01' + CAST(floor(r.unixReviewTime / 86400) AS INTEGER) AS day,
       count(*)::BIGINT AS n_reviews,
       count(CASE WHEN NOT isnan(r.overall) THEN r.overall END)::BIGINT AS n_rated,
       avg(CASE WHEN NOT isnan(r.overall) THEN r.overall END) AS mean_rating
FROM reviews r JOIN products p ON r.asin = p.asin
GROUP BY 1, 2
"""
