"""The catalogue audit: data-quality questions over the review and product exports.

The product export holds every column as text (nested columns as Python literals), as a CSV
export does. The audit answers six questions:

- q1 percent of missing values per column of both tables (before any filling);
- q2 Pearson correlation of product price and review rating, one point per review/product pair;
- q3 mean, standard deviation, median, minimum and maximum of product prices;
- q4 products per top-level category, missing categories grouped under '';
- q5 whether any review names a product the export does not contain;
- q6 whether any related-product list names a product the export does not contain.

Each question is a lazy DataFrame; :func:`catalog_audit` stacks them as (question, item, value)
rows, and :func:`write_audit_document` saves them as one JSON document plus a quarantine table
of product fields whose text does not parse.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.missing import (decimal_number, is_missing_text, is_present_number, nan_to_null,
                                        text_or_null, text_to_double)
from shoplens.functions.stats import round_half_even
from shoplens.operators.moments import pooled_pearson, review_moments
from shoplens.operators.relational import (describe_numeric, has_any_row, null_percentages,
                                           orphan_rows, sort_by_count)
from shoplens.sources.literal import literal_is_bad, with_parsed_literals
from shoplens.session import new_folder
from shoplens.sources.sinks import write_table

QUANTILE_ACCURACY = 10_000

NESTED_SHAPES = {
    "categories": "array<array<string>>",
    "salesRank": "map<string,int>",
    "related": "map<string,array<string>>",
}


def _is_missing(df: DataFrame, name: str) -> Column:
    """The CSV missing-value rule for one column of either a typed or an all-text table."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return is_missing_text(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return ~is_present_number(c)
    return c.isNull()


def _number(df: DataFrame, name: str) -> Column:
    """A numeric column read either from text (CSV rules) or from a double (NaN as NULL)."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return text_to_double(name)
    return nan_to_null(name)


PARSED = "parsed_"


def _ensure_parsed(product_text: DataFrame, names: list[str]) -> DataFrame:
    """The table with ``parsed_<name>`` for each named nested column, parsing only those not
    parsed already (a staged export carries them, so no literal is parsed twice)."""
    missing = {n: NESTED_SHAPES[n] for n in names
               if n in product_text.columns and PARSED + n not in product_text.columns}
    if not missing:
        return product_text
    return with_parsed_literals(product_text, missing, prefix=PARSED)


def _raw_columns(df: DataFrame) -> DataFrame:
    """The export's own columns, without parsed copies."""
    return df.select(*[c for c in df.columns if not c.startswith(PARSED)])


def _parse_stage(product_text: DataFrame) -> DataFrame:
    """Raw text columns plus each nested column parsed once, under ``parsed_<name>``.

    Flags and typed values are both derived from this stage, so no literal is parsed twice.
    """
    return _ensure_parsed(product_text, list(NESTED_SHAPES))


def _bad_flags(columns: list[str]) -> dict[str, Column]:
    """Per parseable column of the parse stage: true when its text is present but unusable."""
    flags = {}
    if "price" in columns:
        raw_price = decimal_number("price")
        flags["price"] = ~is_missing_text("price") & raw_price.isNull()
    for name in NESTED_SHAPES:
        if name in columns:
            flags[name] = literal_is_bad(F.col(name), F.col("parsed_" + name))
    return flags


def scan_product_text(product_text: DataFrame) -> DataFrame:
    """The product export as a typed catalogue, with the names of unusable columns.

    asin, title and brand are text (NULL when missing); price is read after trimming spaces;
    nested columns are parsed from Python-literal text without evaluating it.
    """
    bad_columns = F.filter(
        F.array(*[F.when(flag, F.lit(name))
                  for name, flag in _bad_flags(product_text.columns).items()]),
        lambda x: x.isNotNull())
    staged = _parse_stage(product_text).withColumn("bad_columns", bad_columns)
    return staged.select(text_or_null("asin").alias("asin"), *_typed_columns(), "bad_columns")


def _typed_columns() -> list[Column]:
    """The parse stage's columns after the key, as typed values."""
    return [text_or_null("title").alias("title"), text_to_double("price").alias("price"),
            text_or_null("brand").alias("brand"),
            *[F.col(PARSED + name).alias(name) for name in NESTED_SHAPES]]


def export_values(product_text: DataFrame) -> DataFrame:
    """The export's keys as they are stored, with typed values; unusable text gives NULL."""
    return _parse_stage(product_text).select("asin", *_typed_columns())


def product_text_parse_errors(product_text: DataFrame) -> DataFrame:
    """One row per (row, column) whose text is present but unusable: asin, column, raw text."""
    entries = F.array(*[
        F.when(flag, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_text")))
        for name, flag in _bad_flags(product_text.columns).items()])
    return (_parse_stage(product_text)
            .select("asin", F.explode(F.filter(entries, lambda x: x.isNotNull())).alias("e"))
            .select("asin", "e.column_name", "e.raw_text"))


def missing_value_report(reviews: DataFrame, product_text: DataFrame,
                         names: tuple[str, str] = ("reviews", "products")) -> DataFrame:
    """Percent of missing fields per column of both tables, rounded half-even to 2 decimals.

    One aggregation per table computes every column's share at once; the one-row result is then
    unpivoted to (table_name, column_name, pct_missing).
    """
    parts = [null_percentages(_raw_columns(df), _is_missing, table_name)
             for table_name, df in zip(names, (reviews, product_text))]
    return (parts[0].unionByName(parts[1])
            .select("table_name", "column_name", round_half_even("pct").alias("pct_missing")))


def _catalog_key(product_text: DataFrame) -> DataFrame:
    return (product_text.select(text_or_null("asin").alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def price_rating_correlation(reviews: DataFrame, product_text: DataFrame) -> DataFrame:
    """Pearson r of product price and review rating over all review/product pairs, rounded.

    Reviews are reduced to per-key moments first, so the hot product never forms one huge join
    partition; each product row then contributes its key's moments weighted by its price.
    """
    moments = review_moments(reviews, _number(reviews, "overall")).withColumnRenamed("asin", "key")
    products = product_text.select(text_or_null("asin").alias("key"),
                                   _number(product_text, "price").alias("price"))
    _, r = pooled_pearson("price")
    return (products.join(moments, "key", "inner")
            .agg(round_half_even(r).alias("correlation")))


def price_distribution(product_text: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Mean, sample std, approximate median, min and max of present prices, rounded."""
    prices = product_text.select(_number(product_text, "price").alias("price"))
    stats = describe_numeric(prices, "price", exact=False, accuracy=accuracy)
    return stats.select(*[round_half_even(c).alias(c)
                          for c in ("mean", "std", "median", "min", "max")])


def super_category_counts(product_text: DataFrame) -> DataFrame:
    """Rows per top-level category ('' for a missing or unreadable one), largest first."""
    parsed = _ensure_parsed(product_text, ["categories"])
    top = F.get(F.get(PARSED + "categories", 0), 0)
    counts = (parsed.select(F.coalesce(top, F.lit("")).alias("super_category"))
              .groupBy("super_category").agg(F.count(F.lit(1)).alias("n_products")))
    return sort_by_count(counts, "n_products", "super_category")


def dangling_review_check(reviews: DataFrame, product_text: DataFrame) -> DataFrame:
    """1 if some review names a product missing from the export (a missing key counts)."""
    keys = reviews.select(text_or_null("asin").alias("key")).distinct()
    return has_any_row(orphan_rows(keys, _catalog_key(product_text), "key", "key"))


def dangling_related_check(product_text: DataFrame) -> DataFrame:
    """1 if some related-list element names a product missing from the export (None counts);
    rows whose related text is missing or unreadable are skipped."""
    parsed = _ensure_parsed(product_text, ["related"])
    elements = (parsed.select(F.explode(F.map_values(PARSED + "related")).alias("dsts"))
                .select(F.explode("dsts").alias("key")).distinct())
    return has_any_row(orphan_rows(elements, _catalog_key(product_text), "key", "key"))


def read_export_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV export with every column as text.

    Quoted fields use doubled quotes; NA-like tokens are kept as text and treated as missing by
    the audit rules. ``multi_line`` allows line breaks inside quoted text, at the price of one
    reader task per file, so such exports should be written as many moderately sized files.
    Without it, an export that holds such line breaks raises an error instead of being misread.
    """
    if not multi_line:
        # A whole record holds an even number of quotes, one that goes on in the next line an odd number.
        quotes = F.length(F.regexp_replace("value", '[^"]', ""))
        if not spark.read.text(path).where(quotes % 2 == 1).isEmpty():
            raise ValueError(f"{path} has line breaks inside quoted text: read it with multi_line (--multi-line)")
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("quote", '"').option("escape", '"')
            .option("multiLine", multi_line).option("mode", "PERMISSIVE")
            .csv(path))


def catalog_audit_frames(reviews: DataFrame, product_text: DataFrame) -> DataFrame:
    """The six answers stacked as (question, item, value) rows."""
    q1 = missing_value_report(reviews, product_text).select(
        F.lit("q1").alias("question"),
        F.concat_ws(".", "table_name", "column_name").alias("item"),
        F.col("pct_missing").alias("value"))
    q2 = price_rating_correlation(reviews, product_text).select(
        F.lit("q2").alias("question"), F.lit("correlation").alias("item"),
        F.col("correlation").alias("value"))
    stats = price_distribution(product_text)
    q3 = stats.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("item"), F.col(c).alias("value"))
        for label, c in (("mean", "mean"), ("std", "std"), ("50%", "median"),
                         ("min", "min"), ("max", "max"))])).alias("e")) \
        .select(F.lit("q3").alias("question"), "e.item", "e.value")
    q4 = super_category_counts(product_text).select(
        F.lit("q4").alias("question"), F.col("super_category").alias("item"),
        F.col("n_products").cast("double").alias("value"))
    q5 = dangling_review_check(reviews, product_text).select(
        F.lit("q5").alias("question"), F.lit("has_dangling").alias("item"),
        F.col("has_dangling").cast("double").alias("value"))
    q6 = dangling_related_check(product_text).select(
        F.lit("q6").alias("question"), F.lit("has_dangling").alias("item"),
        F.col("has_dangling").cast("double").alias("value"))
    out = q1
    for part in (q2, q3, q4, q5, q6):
        out = out.unionByName(part)
    return out.select("question", "item", F.col("value").cast("double").alias("value"))


def stage_exports(spark: SparkSession, reviews_csv: str, products_csv: str,
                  multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read each CSV export once and keep it as Parquet in a fresh folder of the work folder,
    the product export with its nested text already parsed.

    The six questions then read only the columns they need from columnar copies instead of
    re-reading and re-parsing the CSV text for each question; the written copies also cut the
    lineage, so a lost executor never sends a question back to the CSV files.
    """
    folder = new_folder(spark, "catalog-audit")
    reviews_path, products_path = f"{folder}/reviews", f"{folder}/products"
    read_export_csv(spark, reviews_csv, multi_line).write.parquet(reviews_path)
    _parse_stage(read_export_csv(spark, products_csv, multi_line)).write.parquet(products_path)
    return spark.read.parquet(reviews_path), spark.read.parquet(products_path)


def catalog_audit(spark: SparkSession, reviews_csv: str, products_csv: str,
                  multi_line: bool = False) -> DataFrame:
    """Read both CSV exports and answer the six questions as (question, item, value) rows."""
    return catalog_audit_frames(*stage_exports(spark, reviews_csv, products_csv, multi_line))


def audit_document(answers: DataFrame, elapsed_seconds: float) -> DataFrame:
    """The answers folded into one row shaped like the audit's JSON document."""
    q, item, value = F.col("question"), F.col("item"), F.col("value")

    def entries(cond: Column, key: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.when(cond, F.struct(key, value))))

    prefix_r, prefix_p = "reviews.", "products."
    return answers.agg(
        F.struct(
            entries((q == "q1") & item.startswith(prefix_r),
                    F.substr(item, F.lit(len(prefix_r) + 1))).alias("reviews"),
            entries((q == "q1") & item.startswith(prefix_p),
                    F.substr(item, F.lit(len(prefix_p) + 1))).alias("products"),
        ).alias("q1"),
        F.max(F.when(q == "q2", value)).alias("q2"),
        entries(q == "q3", item).alias("q3"),
        entries(q == "q4", item).alias("q4"),
        F.max(F.when(q == "q5", value)).cast("bigint").alias("q5"),
        F.max(F.when(q == "q6", value)).cast("bigint").alias("q6"),
        F.lit(float(elapsed_seconds)).alias("runtime_seconds"),
    )


def write_audit_document(spark: SparkSession, reviews_csv: str, products_csv: str,
                         out_dir: str, multi_line: bool = False) -> float:
    """Run the audit from the two CSV exports and save it; returns the elapsed seconds.

    Writes ``<out_dir>/audit`` (one JSON document with q1..q6 and the elapsed time),
    ``<out_dir>/answers`` (the same answers as (question, item, value) rows) and
    ``<out_dir>/quarantine`` (product fields whose text does not parse). The answers are a few
    hundred rows at most, so they are cached once and reused by the timing and the writes.
    """
    start = time.perf_counter()
    reviews, products = stage_exports(spark, reviews_csv, products_csv, multi_line)
    answers = catalog_audit_frames(reviews, products).cache()
    answers.count()
    elapsed = time.perf_counter() - start
    (audit_document(answers, elapsed).coalesce(1).write.mode("overwrite")
     .option("ignoreNullFields", "false").json(f"{out_dir.rstrip('/')}/audit"))
    write_table(answers, f"{out_dir.rstrip('/')}/answers")
    write_table(product_text_parse_errors(products), f"{out_dir.rstrip('/')}/quarantine")
    answers.unpersist()
    return elapsed
