"""One function per query: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and
returns the lazy result; nothing is collected. Jobs whose result is meant to be kept also have
a writer in :mod:`shoplens.cli`, which saves records and tables to an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (audit, catalog, cleaning, communities, features, links, models, neighbors, ratings,
                            recommendations, review_models, review_patterns, reviewers, reviews, titles)
from shoplens.session import new_folder
from shoplens.sources import tables
from shoplens.sources.sinks import saved
from shoplens.streaming import changes
from shoplens.streaming import reviews as streams


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rating count per catalogue row, summarised in one row."""
    return ratings.rating_summary(tables.reviews(spark, data_dir), tables.products(spark, data_dir))


def product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row: mean rating and number of ratings of its reviews."""
    return ratings.product_rating_stats(tables.reviews(spark, data_dir),
                                        tables.products(spark, data_dir))


def rank_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do better-selling products get better ratings? Pearson r of best rank and mean rating."""
    return ratings.rank_rating_correlation(tables.reviews(spark, data_dir),
                                           tables.products(spark, data_dir))


# --- catalogue structure -------------------------------------------------------------------

def product_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row: its top-level category (first element of the first path)."""
    return catalog.product_top_category(tables.products(spark, data_dir))


def processed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row: title and single category label, ready for text and encoding jobs."""
    return catalog.processed_products(tables.products(spark, data_dir))


def sales_rank_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-rank maps flattened to one row per (category, rank) entry."""
    return catalog.sales_rank_entries(tables.products(spark, data_dir))


def category_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-rank entries and top categories summarised in one row."""
    return catalog.category_sales_summary(tables.products(spark, data_dir))


def sales_rank_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales-rank category: entries and best, mean and worst rank."""
    return catalog.sales_rank_category_stats(tables.products(spark, data_dir))


def leaf_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows per full category path."""
    return catalog.leaf_category_counts(tables.products(spark, data_dir))


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per top-level category."""
    return catalog.category_price_stats(tables.products(spark, data_dir))


def category_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per top-level category."""
    return catalog.category_median_price(tables.products(spark, data_dir))


def price_distribution_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price statistics with interpolated median, unrounded."""
    return catalog.price_distribution_exact(tables.products(spark, data_dir))


def price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price deciles of the catalogue."""
    return catalog.price_deciles(tables.products(spark, data_dir))


def duplicate_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue keys on several rows, with row and version counts."""
    return catalog.duplicate_product_keys(tables.products(spark, data_dir))


def catalog_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row, a flag for each data-quality problem."""
    return catalog.catalog_quality_flags(tables.products(spark, data_dir))


# --- related-product graph -----------------------------------------------------------------

def relation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every related-product list as (src, relation, position, dst) edges."""
    return links.edges(tables.products(spark, data_dir))


def also_viewed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every also-viewed list unnested to one row per listed product."""
    return links.also_viewed_links(tables.products(spark, data_dir))


def also_viewed_neighbor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also-viewed links with the price of each target row (unknown targets kept)."""
    return links.also_viewed_neighbor_prices(tables.products(spark, data_dir))


def product_also_viewed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct product: mean price and number of its also-viewed products."""
    return links.product_also_viewed_stats(tables.products(spark, data_dir))


def also_viewed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also-viewed mean price and count summarised over distinct products in one row."""
    return links.also_viewed_summary(tables.products(spark, data_dir))


def also_viewed_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced product against the mean price of its also-viewed products."""
    return links.also_viewed_price_gap(tables.products(spark, data_dir))


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related links whose target is not in the catalogue."""
    return links.orphan_links(tables.products(spark, data_dir))


def related_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked-to product and relation: links, sources and catalogue membership."""
    return links.related_in_degree(tables.products(spark, data_dir))


def mutual_related_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs that list each other under the same relation."""
    return links.mutual_related_pairs(tables.products(spark, data_dir))


def cross_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link counts between top-level categories per relation."""
    return links.cross_category_links(tables.products(spark, data_dir))


# --- audit of the exports ------------------------------------------------------------------

def product_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product text export read into a typed catalogue, with unusable columns named."""
    return audit.scan_product_text(tables.product_text(spark, data_dir))


def product_text_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows: product export fields whose text is present but unusable."""
    return audit.product_text_parse_errors(tables.product_text(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per column of the review and product exports."""
    return audit.missing_value_report(tables.reviews(spark, data_dir),
                                      tables.product_text(spark, data_dir))


def price_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of product price and review rating, one point per pair."""
    return audit.price_rating_correlation(tables.reviews(spark, data_dir),
                                          tables.product_text(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean, std, approximate median, min and max of export prices."""
    return audit.price_distribution(tables.product_text(spark, data_dir))


def super_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per top-level category of the export, largest first."""
    return audit.super_category_counts(tables.product_text(spark, data_dir))


def dangling_review_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 if any review names a product missing from the export, else 0."""
    return audit.dangling_review_check(tables.reviews(spark, data_dir),
                                       tables.product_text(spark, data_dir))


def dangling_related_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 if any related list names a product missing from the export, else 0."""
    return audit.dangling_related_check(tables.product_text(spark, data_dir))


# --- reviews -------------------------------------------------------------------------------

def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose product key matches no catalogue row."""
    return reviews.orphan_reviews(tables.reviews(spark, data_dir), tables.products(spark, data_dir))


def review_price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with the price of each matching catalogue row."""
    return reviews.review_price_pairs(tables.reviews(spark, data_dir),
                                      tables.products(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: volume, products, ratings and active period."""
    return reviews.reviewer_activity(tables.reviews(spark, data_dir))


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, ratings and mean rating per calendar month of review time."""
    return reviews.monthly_review_trend(tables.reviews(spark, data_dir))


def rating_histogram_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per star rating within each top-level category."""
    return reviews.rating_histogram_by_category(tables.reviews(spark, data_dir),
                                                tables.products(spark, data_dir))


def helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpful-vote totals and share per star rating."""
    return reviews.helpfulness_by_rating(tables.reviews(spark, data_dir))


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text length in words and characters per star rating."""
    return reviews.review_length_by_rating(tables.reviews(spark, data_dir))


def top_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most-reviewed product keys with their mean rating."""
    return reviews.top_reviewed_products(tables.reviews(spark, data_dir))


def price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, reviews and mean rating per price band."""
    return reviews.price_band_ratings(tables.reviews(spark, data_dir),
                                      tables.products(spark, data_dir))


def brand_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows, reviews and mean rating per brand."""
    return reviews.brand_rating_stats(tables.reviews(spark, data_dir),
                                      tables.products(spark, data_dir))


def category_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows, reviews, mean and variance of ratings per top-level category."""
    return reviews.category_rating_stats(tables.reviews(spark, data_dir),
                                         tables.products(spark, data_dir))


def price_rating_correlation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of price and rating within each top-level category."""
    return reviews.price_rating_correlation_by_category(tables.reviews(spark, data_dir),
                                                        tables.products(spark, data_dir))


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows delivered more than once, with the number of copies."""
    return reviews.duplicate_reviews(tables.reviews(spark, data_dir))


def review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table with exact repeat deliveries collapsed."""
    return reviews.review_dedup(tables.reviews(spark, data_dir))


def repeat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers who reviewed the same product more than once with different content."""
    return reviews.repeat_reviews(tables.reviews(spark, data_dir))


def review_time_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose text review date disagrees with the numeric review time."""
    return reviews.review_time_mismatches(tables.reviews(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue product: catalogue data and review activity in one row."""
    return reviews.product_scorecard(tables.reviews(spark, data_dir),
                                     tables.products(spark, data_dir))


# --- features ------------------------------------------------------------------------------

def imputed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row: mean- and median-filled price and 'unknown'-filled title."""
    return features.imputed_prices(tables.products(spark, data_dir))


def median_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean and approximate median fill values for missing prices."""
    return features.median_price_fill(tables.products(spark, data_dir))


def imputation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed prices and filled titles summarised in one row."""
    return features.imputation_summary(tables.products(spark, data_dir))


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row: lower-case title tokens split at single spaces."""
    return features.title_tokens(tables.products(spark, data_dir))


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title tokens seen at least 100 times, with their counts."""
    return features.title_vocabulary(tables.products(spark, data_dir))


def title_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip-gram vectors of the title vocabulary."""
    return features.title_word_vectors(tables.products(spark, data_dir))


def title_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest title words to each probe word."""
    return features.title_synonyms(tables.products(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category label to index, most frequent first."""
    return features.category_index(tables.products(spark, data_dir))


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row: one-hot slot and width of its category."""
    return features.category_one_hot(tables.products(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of catalogue rows under each category label."""
    return features.category_frequencies(tables.products(spark, data_dir))


def category_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row: one-hot category projected on 15 principal components."""
    return features.category_pca_projection(tables.products(spark, data_dir))


def category_encoding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean one-hot and mean PCA category vectors with the row count."""
    return features.category_encoding_summary(tables.products(spark, data_dir))


# --- rating models -------------------------------------------------------------------------

def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows labelled 'fit' (about 75%) or 'valid' (about 25%), seeded."""
    return models.train_validation_split(tables.rating_train(spark, data_dir))


def rating_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the prediction of a depth-5 regression tree."""
    return models.rating_tree_predictions(tables.rating_train(spark, data_dir),
                                          tables.rating_test(spark, data_dir))


def rating_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of a depth-5 regression tree."""
    return models.rating_model_error(tables.rating_train(spark, data_dir),
                                     tables.rating_test(spark, data_dir))


def mean_predictor_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of always predicting the training mean rating."""
    return models.mean_predictor_rmse(tables.rating_train(spark, data_dir),
                                      tables.rating_test(spark, data_dir))


def depth_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE per tree depth and the chosen depth."""
    return models.depth_validation_scores(tables.rating_train(spark, data_dir))


def rating_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree depth chosen on validation rows, with validation and test errors."""
    return models.rating_model_tuning(tables.rating_train(spark, data_dir),
                                      tables.rating_test(spark, data_dir))


# --- embeddings ----------------------------------------------------------------------------

def nearest_embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored vector, its ten most cosine-similar other vectors."""
    return neighbors.nearest_embedding_neighbors(tables.embeddings(spark, data_dir))


# --- streaming -----------------------------------------------------------------------------
# Each job streams the review files of ``data_dir`` until every available file is processed,
# writing into a fresh folder under the session's work folder, and returns the result table.

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    folder = new_folder(spark, name)
    return f"{folder}/out", f"{folder}/checkpoint"


def review_stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean rating per review day, maintained as reviews stream in."""
    out, checkpoint = _stream_folders(spark, "review-stream-daily-counts")
    stream = streams.review_stream(spark, tables.table_path(data_dir, "reviews"))
    streams.start_daily_counts(stream, out, checkpoint).awaitTermination()
    return streams.daily_counts_table(spark, out)


def review_stream_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product review counts and mean rating, upserted as reviews stream in."""
    out, checkpoint = _stream_folders(spark, "review-stream-product-stats")
    stream = streams.review_stream(spark, tables.table_path(data_dir, "reviews"))
    streams.start_product_stats(stream, out, checkpoint).awaitTermination()
    return streams.product_stats_table(spark, out)


def review_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review stream with repeat deliveries dropped, each distinct review passed on once."""
    out, checkpoint = _stream_folders(spark, "review-stream-dedup")
    stream = streams.review_stream(spark, tables.table_path(data_dir, "reviews"))
    for query in streams.start_dedup(stream, out, checkpoint):
        query.awaitTermination()
    return spark.read.schema(tables.REVIEWS_SCHEMA).parquet(out)


def review_stream_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed reviews naming no catalogue product, as diverted to the quarantine folder."""
    out, checkpoint = _stream_folders(spark, "review-stream-orphans")
    stream = streams.review_stream(spark, tables.table_path(data_dir, "reviews"))
    keys = streams.catalog_key_table(tables.products(spark, data_dir))
    try:
        streams.start_orphan_split(stream, keys, f"{out}/quarantine", f"{out}/clean",
                                   checkpoint).awaitTermination()
    finally:
        keys.unpersist()
    return (streams.read_batches(spark, f"{out}/quarantine")
            .select("reviewerID", "asin", "overall", "unixReviewTime"))


# --- further catalogue reports -------------------------------------------------------------

def product_best_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row: the best sales rank and the category holding it."""
    return catalog.product_best_sales_rank(tables.products(spark, data_dir))


def relation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relation: mean target price and link count summarised over linking products."""
    return links.relation_summary(tables.products(spark, data_dir))


def review_stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean rating per top-level category and review day, as reviews stream in."""
    out, checkpoint = _stream_folders(spark, "review-stream-category-counts")
    stream = streams.review_stream(spark, tables.table_path(data_dir, "reviews"))
    categories = streams.catalog_category_table(tables.products(spark, data_dir))
    try:
        streams.start_category_daily_counts(stream, categories, out, checkpoint).awaitTermination()
    finally:
        categories.unpersist()
    return streams.category_daily_counts_table(spark, out)


# --- trusted tables ------------------------------------------------------------------------

def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trusted row per product key, conflicting values set to NULL and named."""
    return cleaning.product_master(tables.products(spark, data_dir))


def product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalogue rows of product keys whose rows conflict."""
    return cleaning.product_conflicts(tables.products(spark, data_dir))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of catalogue products, with repaired keys and without repeat deliveries."""
    return cleaning.clean_reviews(tables.reviews(spark, data_dir),
                                  tables.products(spark, data_dir))


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews left out of the clean ones, with the reason."""
    return cleaning.rejected_reviews(tables.reviews(spark, data_dir),
                                     tables.products(spark, data_dir))


def catalog_export_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product keys and columns in which the text export disagrees with the catalogue."""
    return cleaning.catalog_export_differences(tables.products(spark, data_dir),
                                               tables.product_text(spark, data_dir))


# --- learned from reviews and links ---------------------------------------------------------

def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six features per clean, rated review: the table that rating models train on."""
    return review_models.rating_features(tables.reviews(spark, data_dir),
                                         tables.products(spark, data_dir))


def review_text_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating that each review's words suggest, next to the given one."""
    return review_models.review_text_ratings(tables.reviews(spark, data_dir),
                                             tables.products(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products each reviewer would probably rate highest."""
    return recommendations.product_recommendations(tables.reviews(spark, data_dir),
                                                   tables.products(spark, data_dir))


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the ten others that share most of its reviewers."""
    return recommendations.co_reviewed_products(tables.reviews(spark, data_dir),
                                                tables.products(spark, data_dir))


def product_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prominent each product is among the related-product links."""
    return recommendations.product_link_rank(tables.products(spark, data_dir))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """By starting month, how many reviewers are still writing in each later month."""
    return reviews.reviewer_retention(tables.reviews(spark, data_dir))


# --- how products belong together -----------------------------------------------------------

def title_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word sets of every product's titles, which lead from similar titles to their products."""
    return titles.title_word_sets(tables.products(spark, data_dir))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of title word sets that share at least four of five words."""
    word_sets = saved(titles.title_word_sets(tables.products(spark, data_dir)), "title-word-sets")
    return titles.similar_word_sets(word_sets)


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how many of its linked products are linked to each other."""
    return communities.link_triangles(tables.products(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of products that mostly link to each other."""
    return communities.product_communities(tables.products(spark, data_dir))


# --- patterns in the reviews ----------------------------------------------------------------

def rating_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the day on which its ratings changed most."""
    return review_patterns.rating_change_points(tables.reviews(spark, data_dir), tables.products(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more products that many reviewers have all reviewed."""
    return review_patterns.frequent_product_sets(tables.reviews(spark, data_dir), tables.products(spark, data_dir))


def category_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, reviews and ratings at every level of the category tree."""
    return review_patterns.category_tree_totals(tables.reviews(spark, data_dir), tables.products(spark, data_dir))


def daily_reviewer_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One small summary of who wrote reviews for every day; they can be united for any period."""
    return review_patterns.daily_reviewer_summaries(tables.reviews(spark, data_dir))


def distinct_reviewers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people wrote reviews, for every first and last month."""
    summaries = saved(review_patterns.daily_reviewer_summaries(tables.reviews(spark, data_dir)), "reviewer-summaries")
    return review_patterns.distinct_reviewers_any_period(summaries)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topics of every review, with typical words of its main one."""
    return review_patterns.review_topics(tables.reviews(spark, data_dir), tables.products(spark, data_dir))


# --- reviewers -------------------------------------------------------------------------------

def coordinated_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of reviewers who keep reviewing the same products at nearly the same time."""
    return reviewers.coordinated_reviewers(tables.reviews(spark, data_dir), tables.products(spark, data_dir))


def fair_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, its rating as if all reviewers were equally strict."""
    return reviewers.fair_product_ratings(tables.reviews(spark, data_dir), tables.products(spark, data_dir))


# --- streams whose results late reviews can change --------------------------------------------

def reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's spells of activity, kept up to date as reviews stream in."""
    out, checkpoint = _stream_folders(spark, "reviewer-sessions")
    stream = streams.review_stream(spark, tables.table_path(data_dir, "reviews"))
    changes.start_reviewer_sessions(stream, out, checkpoint).awaitTermination()
    return changes.reviewer_sessions_table(spark, out)


def rating_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a product's ratings fell clearly, kept up to date as reviews stream in."""
    out, checkpoint = _stream_folders(spark, "rating-drop-alerts")
    stream = streams.review_stream(spark, tables.table_path(data_dir, "reviews"))
    changes.start_rating_drop_alerts(stream, out, checkpoint).awaitTermination()
    return changes.rating_drop_alerts_table(spark, out)
