"""Products that are probably the same article, found by titles that share nearly all their words.

Two word sets that share enough words also share two of the rarest words of each, if enough of these are
looked at. So every set is listed under each pair of its rare words, and only sets listed under the same
pair are compared. Common words, which would bring half the catalogue together, are hardly ever among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.relational import join_lookup
from shoplens.sources.sinks import saved

#: Least share of common words, in hundredths.
LEAST_SIMILARITY = 80
SHARED_RARE_WORDS = 2


def title_word_sets(products: DataFrame) -> DataFrame:
    """Every product key with the set of lower-case words of each of its titles, in code-point order."""
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("title"), " "), lambda w: w != "")))
    return (products.select("asin", words.alias("words"))
            .where(F.col("asin").isNotNull() & (F.size("words") > 0)).distinct())


def similar_word_sets(word_sets: DataFrame, least: int = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of word sets from :func:`title_word_sets` of which at least ``least`` hundredths of all words
    are in both, and sets that several products have, paired with themselves."""
    sets = saved(word_sets.groupBy("words").agg(F.count(F.lit(1)).alias("n_products"))
                 .select(F.monotonically_increasing_id().alias("id"), "words", "n_products"), "word-sets")
    words = sets.select("id", F.explode("words").alias("word"))
    frequency = words.groupBy(F.col("word").alias("counted")).agg(F.count(F.lit(1)).alias("n"))
    ranked = join_lookup(words, frequency, "word", "counted", "inner").groupBy(F.col("id").alias("of_id")).agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    size = F.size("words")
    # A similar set has at least this many of the words; two of those are then among the rarest listed.
    shared = F.ceil(size * least / 100)
    rare = F.slice(F.transform("ranked", lambda r: r["word"]), F.lit(1), (size - shared + SHARED_RARE_WORDS).cast("int"))
    listed = (sets.join(ranked, F.col("id") == F.col("of_id")).where(shared >= SHARED_RARE_WORDS)
              .select("id", "words", "n_products", rare.alias("rare")))
    pairs = F.flatten(F.transform("rare", lambda a, i: F.transform(
        F.slice("rare", i + 2, F.size("rare")), lambda b: F.struct(a.alias("one"), b.alias("two")))))
    listed = saved(listed.select("*", F.explode(pairs).alias("key")).select("*", "key.*").drop("key"), "rare-words")

    def side(name: str) -> DataFrame:
        return listed.select(*[F.col(c).alias(f"{c}_{name}") for c in listed.columns])

    common = F.size(F.array_intersect("words_a", "words_b"))
    both = F.size("words_a") + F.size("words_b") - common
    smaller, larger = (f(F.size("words_a"), F.size("words_b")) for f in (F.least, F.greatest))
    first_pair = F.slice(F.array_intersect("rare_a", "rare_b"), 1, 2) == F.array("one_a", "two_a")
    found = (side("a").join(side("b"), (F.col("one_a") == F.col("one_b")) & (F.col("two_a") == F.col("two_b"))
                            & (F.col("words_a") < F.col("words_b")))
             # Sets that share several pairs are compared under the first of them only.
             .where((100 * smaller >= least * larger) & first_pair & (100 * common >= least * both))
             .select("words_a", "words_b", (common / both).alias("similarity"), "n_products_a", "n_products_b"))
    same: list[Column] = [F.col("words").alias("words_a"), F.col("words").alias("words_b"), F.lit(1.0).alias("similarity"),
                          F.col("n_products").alias("n_products_a"), F.col("n_products").alias("n_products_b")]
    return found.union(sets.where(F.col("n_products") > 1).select(*same))


SIMILAR_TITLES_SQL = """
WITH p AS (
  SELECT DISTINCT asin, list_sort(list_distinct(list_filter(string_split(lower(title), ' '), lambda w: w <> ''))) AS words
  FROM products WHERE title IS NOT NULL AND asin IS NOT NULL),
s AS (SELECT words, count(*)::BIGINT AS n FROM p WHERE len(words) > 0 GROUP BY words)
SELECT a.words AS words_a, b.words AS words_b,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity,
       a.n AS n_products_a, b.n AS n_products_b
FROM s a JOIN s b ON a.words < b.words AND 10 * len(b.words) >= 8 * len(a.words) AND 10 * len(a.words) >= 8 * len(b.words)
WHERE 10 * len(list_intersect(a.words, b.words)) >= 8 * len(list_distinct(a.words || b.words))
UNION ALL SELECT words, words, 1, n, n FROM s WHERE n > 1
"""
