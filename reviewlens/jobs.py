"""Entry points: one function per analysis, taking a session and a table folder.

Each job reads the tables it needs from ``root`` (``<root>/<name>.parquet``),
builds its plan and returns the result DataFrame. Jobs whose task is to save a
report or a table also write it, under the session's output folder (see
:mod:`reviewlens.session`), and return what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .plans import (activity, alerts, audit, bursts, catalog, category_tree, embeddings, encoding, features, history,
                    ingest, integrity, links, models, profiles, recommendations, similar, together)
from .session import output_path
from .sources.keyed import store_by_key
from .sources.sinks import run_folder, write_report, write_table
from .sources.tables import (load_table, raw_products, raw_reviews, rating_examples, read_products_csv,
                             read_reviews_csv, table_glob)
from .streaming import reviews as review_streams

# --- ingest -----------------------------------------------------------------


def _save_reviews(spark: SparkSession, raw: DataFrame, source: str) -> DataFrame:
    rows, observation = ingest.observed_ingest(raw, ingest.clean_reviews, ingest.REVIEW_NESTED, "review_decoding")
    written = write_table(rows, output_path(spark, source, "tables", "reviews"))
    write_report(ingest.decoding_metrics_table(spark, "user_reviews", ingest.REVIEW_NESTED, observation.get),
                 output_path(spark, source, "reports", "ingest_reviews"))
    return written


def _save_products(spark: SparkSession, raw: DataFrame, source: str) -> DataFrame:
    rows, observation = ingest.observed_ingest(raw, ingest.clean_products, ingest.PRODUCT_NESTED, "product_decoding")
    written = write_table(rows, output_path(spark, source, "tables", "products"))
    write_report(ingest.decoding_metrics_table(spark, "products", ingest.PRODUCT_NESTED, observation.get),
                 output_path(spark, source, "reports", "ingest_products"))
    return written


def ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Typed review table, written as parquet; undecodable helpful values are counted in the same pass."""
    return _save_reviews(spark, raw_reviews(spark, root), root)


def ingest_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalogue table, written as parquet; undecodable nested values are counted in the same pass."""
    return _save_products(spark, raw_products(spark, root), root)


def load_review_export(spark: SparkSession, export: str, multi_line: bool = True) -> DataFrame:
    """The typed review table from a CSV export, a file or a folder of files.

    With ``multi_line``, fields may hold line breaks, but each file is read by one task, so large exports should
    come in many files. Without it, Spark splits large files among tasks.
    """
    return _save_reviews(spark, read_reviews_csv(spark, export, multi_line), export)


def load_product_export(spark: SparkSession, export: str, multi_line: bool = True) -> DataFrame:
    """The typed catalogue table from a CSV export; ``multi_line`` as for :func:`load_review_export`."""
    return _save_products(spark, read_products_csv(spark, export, multi_line), export)


def nested_decode_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per nested text column: values present and values that do not decode, to size ingest losses."""
    return ingest.nested_decode_errors(raw_reviews(spark, root), raw_products(spark, root))


# --- reviewer and product profiles ------------------------------------------


def reviewer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each year's new reviewers still write in each later year."""
    return profiles.reviewer_retention(raw_reviews(spark, root))


def late_review_share(spark: SparkSession, root: str) -> DataFrame:
    """Per review day, the share of reviews delivered after newer days had been seen."""
    return profiles.late_review_share(load_table(spark, root, "review_arrivals"))


def review_word_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Which words of the review texts go with high and which with low ratings."""
    return profiles.review_word_ratings(raw_reviews(spark, root))


def product_link_rank(spark: SparkSession, root: str) -> DataFrame:
    """How prominently the related-product links of the whole catalogue lead to each product."""
    return links.product_link_rank(raw_products(spark, root))


def active_reviewers(spark: SparkSession, root: str, ranges: DataFrame | None = None) -> DataFrame:
    """Reviews, reviewers and products in ranges of days, by default the 30 days up to each day with a review.

    One summary per day is stored first; every range is answered from these alone.
    """
    days = write_table(activity.daily_activity(raw_reviews(spark, root)), output_path(spark, root, "tables", "daily_activity"))
    return activity.activity_in_ranges(days, activity.last_days(days) if ranges is None else ranges)


# --- reviewers and products together ----------------------------------------


def product_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per reviewer: the ``k`` products they have not reviewed and would probably rate highest."""
    return recommendations.product_recommendations(raw_reviews(spark, root), k)


def products_reviewed_together(spark: SparkSession, root: str, min_reviewers: int = 5) -> DataFrame:
    """Pairs of products that the same people review, and how much more often than by chance."""
    return together.products_reviewed_together(raw_reviews(spark, root), min_reviewers)


def core_reviews(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The reviews of the dense core, in which every reviewer and every product has ``k`` partners."""
    return together.core_reviews(raw_reviews(spark, root), k)


def category_tree_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products, reviews and mean rating at every level of the category tree."""
    return category_tree.category_tree_summary(raw_products(spark, root), raw_reviews(spark, root))


def reviewer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: reviews, mean rating, first review year and summed helpful and total votes."""
    return profiles.reviewer_profile(raw_reviews(spark, root))


def _reviewer_summary(spark: SparkSession, root: str, exact: bool) -> DataFrame:
    return profiles.reviewer_summary(profiles.reviewer_profile(raw_reviews(spark, root)), exact=exact)


def reviewer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of reviewer profiles, also saved as a JSON report keyed by column, then statistic."""
    summary = write_table(_reviewer_summary(spark, root, True),
                          output_path(spark, root, "tables", "reviewer_summary"))
    write_report(profiles.summary_report(summary), output_path(spark, root, "reports", "reviewer_summary"))
    return summary


def reviewer_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer-profile summary with sketch quartiles, for review tables too large for exact ones."""
    return _reviewer_summary(spark, root, False)


def product_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewed product: reviews that carry a rating."""
    return profiles.product_review_counts(raw_reviews(spark, root))


def product_review_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of rated-review counts over reviewed products."""
    return profiles.product_review_count_summary(profiles.product_review_counts(raw_reviews(spark, root)))


def top_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most prolific reviewers with their rated-review counts and mean ratings."""
    return profiles.top_reviewers(raw_reviews(spark, root))


def reviews_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, distinct reviewers and products, and mean rating per review year."""
    return profiles.reviews_per_year(raw_reviews(spark, root))


def product_helpfulness(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewed product: summed helpful and total votes and the helpful share."""
    return profiles.product_helpfulness(raw_reviews(spark, root))


def distinct_reviewers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reviewers and reviewed products (HyperLogLog, within a few percent)."""
    return profiles.distinct_reviewers_approx(raw_reviews(spark, root))


def review_votes(spark: SparkSession, root: str) -> DataFrame:
    """Each review's helpful text split into helpful and total votes."""
    return profiles.review_votes(raw_reviews(spark, root))


def review_years(spark: SparkSession, root: str) -> DataFrame:
    """Each review's time as a fixed-length year and as a UTC calendar year."""
    return profiles.review_years(raw_reviews(spark, root))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per star rating and each rating's share."""
    return profiles.rating_distribution(raw_reviews(spark, root))


def repeat_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer-product pairs reviewed more than once, with their distinct review days."""
    return profiles.repeat_reviews(raw_reviews(spark, root))


# --- audit --------------------------------------------------------------------


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Percent missing per raw column of both exports, NULL, NaN and missing tokens counted."""
    return audit.missing_value_report(raw_reviews(spark, root), raw_products(spark, root))


def price_rating_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of rating and price over reviews of listed products."""
    return audit.price_rating_correlation(raw_reviews(spark, root), raw_products(spark, root))


def category_price_rating_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per top-level category: review-listing pairs and the rating-price correlation."""
    return audit.category_price_rating_correlation(raw_reviews(spark, root), raw_products(spark, root))


def price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, exact median and max of known prices, to two decimals."""
    return audit.price_summary(raw_products(spark, root))


def price_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """Price summary with a sketch median."""
    return audit.price_summary(raw_products(spark, root), exact=False)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows per top-level category, largest first."""
    return audit.category_counts(raw_products(spark, root))


def dangling_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Whether, and how many, reviews name a product missing from the catalogue."""
    return audit.dangling_reviews(raw_reviews(spark, root), raw_products(spark, root))


def dangling_related(spark: SparkSession, root: str) -> DataFrame:
    """Whether some listing resolves none of its related ids, and whether any id dangles."""
    return audit.dangling_related(raw_products(spark, root))


def related_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: relations, related ids, and how many resolve to a listed product."""
    return audit.related_resolution(raw_products(spark, root))


def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """The six audit answers; both raw tables are read once and the answers saved as one JSON report."""
    reviews, products = raw_reviews(spark, root), raw_products(spark, root)
    answers = write_table(audit.quality_audit(reviews, products),
                          output_path(spark, root, "tables", "quality_audit"))
    write_report(audit.audit_report(answers), output_path(spark, root, "reports", "quality_audit"))
    return answers


# --- integrity ----------------------------------------------------------------


def duplicate_product_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product keys listed more than once, with listings and distinct versions."""
    return integrity.duplicate_product_keys(raw_products(spark, root))


def duplicate_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Review rows that occur more than once verbatim, with their copy counts."""
    return integrity.duplicate_review_rows(raw_reviews(spark, root))


def reviewed_products(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviewed product keys, marked by whether the catalogue lists them."""
    return integrity.reviewed_products(raw_reviews(spark, root), raw_products(spark, root))


def referenced_product_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids named in any related list, whether listed and by how many products."""
    return integrity.referenced_product_ids(raw_products(spark, root))


def reviewed_never_referenced(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed products that no listing names as related."""
    return integrity.reviewed_never_referenced(raw_reviews(spark, root), raw_products(spark, root))


def product_review_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Keys from either table with their listing and review counts."""
    return integrity.product_review_coverage(raw_reviews(spark, root), raw_products(spark, root))


def reviews_of_listed_products(spark: SparkSession, root: str) -> DataFrame:
    """Review rows whose product is in the catalogue."""
    return integrity.reviews_of_listed_products(raw_reviews(spark, root), raw_products(spark, root))


def unlisted_review_products(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed products missing from the catalogue, with review and reviewer counts."""
    return integrity.unlisted_review_products(raw_reviews(spark, root), raw_products(spark, root))


def review_product_join(spark: SparkSession, root: str) -> DataFrame:
    """Each review with the price and top-level category of every listing of its product."""
    return integrity.review_product_join(raw_reviews(spark, root), raw_products(spark, root))


def review_product_join_stored(spark: SparkSession, root: str, buckets: int = 200) -> DataFrame:
    """The same join from tables stored in ``buckets`` by product key, which later joins can use without a shuffle."""
    reviews, products = (
        store_by_key(df, f"{name}_by_product_{uuid.uuid4().hex}", run_folder(output_path(spark, root, "tables", f"{name}_by_product")), "asin", buckets)
        for name, df in (("reviews", raw_reviews(spark, root)), ("products", raw_products(spark, root))))
    return integrity.review_product_join(reviews, products)


# --- product features -----------------------------------------------------------


def rating_features(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue product: mean rating and rating count (NULL when unreviewed)."""
    return features.rating_features(raw_products(spark, root), raw_reviews(spark, root))


def rating_features_report(spark: SparkSession, root: str) -> DataFrame:
    """First feature task report, saved as JSON under task_1."""
    report = features.rating_features_report(rating_features(spark, root))
    return write_report(report, output_path(spark, root, "reports", "task_1"))


def sales_rank_features(spark: SparkSession, root: str) -> DataFrame:
    """Per listing and sales-rank entry: top-level category, entry category and rank."""
    return features.sales_rank_features(raw_products(spark, root))


def sales_rank_report(spark: SparkSession, root: str) -> DataFrame:
    """Second feature task report, saved as JSON under task_2."""
    report = features.sales_rank_report(sales_rank_features(spark, root))
    return write_report(report, output_path(spark, root, "reports", "task_2"))


def best_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per listing with sales ranks: the lowest-ranked entry."""
    return features.best_sales_rank(raw_products(spark, root))


def also_viewed_features(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: also-viewed id count of its key and their mean known price."""
    return features.also_viewed_features(raw_products(spark, root))


def also_viewed_report(spark: SparkSession, root: str) -> DataFrame:
    """Third feature task report, saved as JSON under task_3."""
    report = features.also_viewed_report(also_viewed_features(spark, root))
    return write_report(report, output_path(spark, root, "reports", "task_3"))


def related_edges(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing, relation and position with the named id."""
    return features.related_edges(raw_products(spark, root))


def related_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each also-viewed id with the price of every listing of it."""
    return features.related_prices(raw_products(spark, root))


def also_viewed_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per also-viewed id: mentions, distinct referrers and whether listed."""
    return features.also_viewed_popularity(raw_products(spark, root))


def imputed_features(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: price filled with the mean and with the median known price; title with 'unknown'."""
    return features.imputed_features(raw_products(spark, root))


def imputed_report(spark: SparkSession, root: str) -> DataFrame:
    """Fourth feature task report, saved as JSON under task_4."""
    report = features.imputed_report(raw_products(spark, root))
    return write_report(report, output_path(spark, root, "reports", "task_4"))


def product_features(spark: SparkSession, root: str) -> DataFrame:
    """All per-product features, written as a parquet table."""
    table = features.product_features(raw_products(spark, root), raw_reviews(spark, root))
    return write_table(table, output_path(spark, root, "tables", "product_features"))


def category_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per category: products, their reviews, mean rating and mean price."""
    return features.category_rating_summary(raw_products(spark, root), raw_reviews(spark, root))


def brand_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: listings, distinct products, mean known price, reviews and mean rating."""
    return features.brand_summary(raw_products(spark, root), raw_reviews(spark, root))


def category_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per top-level category: count, mean, std, min, exact median and max of known prices."""
    return features.category_price_summary(raw_products(spark, root))


# --- catalogue ---------------------------------------------------------------------


def catalog_overview(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue row count and mean known price."""
    return catalog.catalog_overview(raw_products(spark, root))


def product_lookup(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Rows of one product key; without a key, the smallest key in the catalogue."""
    products = raw_products(spark, root)
    return catalog.product_lookup(products, key if key is not None else catalog.first_key(products))


def catalog_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` listings in key order."""
    return catalog.catalog_preview(raw_products(spark, root), n)


# --- embeddings ---------------------------------------------------------------------


def processed_products(spark: SparkSession, root: str) -> DataFrame:
    """Listings with a known top-level category and an imputed title, the embedding input."""
    return embeddings.processed_products(raw_products(spark, root))


def title_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased title words of each processed listing, empty tokens kept."""
    return embeddings.title_tokens(processed_products(spark, root))


def title_vocabulary(spark: SparkSession, root: str, min_count: int = embeddings.MIN_COUNT) -> DataFrame:
    """Title words frequent enough to get a vector, with their counts."""
    return embeddings.title_vocabulary(title_tokens(spark, root), min_count)


def _embedding(spark: SparkSession, root: str, num_partitions: int | None = None) -> embeddings.TitleEmbedding:
    return embeddings.fit_title_embedding(title_tokens(spark, root), num_partitions=num_partitions)


def title_word_vectors(spark: SparkSession, root: str) -> DataFrame:
    """16-dimensional Word2Vec vectors of the title vocabulary."""
    return _embedding(spark, root).word_vectors()


def title_synonyms(spark: SparkSession, root: str, words: list[str] | None = None) -> DataFrame:
    """Ten synonyms of each query word; by default the three most frequent title words."""
    emb = _embedding(spark, root)
    return emb.synonyms(words or emb.frequent)


def title_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per processed listing: the mean of its title words' vectors."""
    return _embedding(spark, root).title_vectors()


def title_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per processed catalogue row: title tokens and title vector."""
    return _embedding(spark, root).title_table()


def title_embedding_report(spark: SparkSession, root: str, words: list[str] | None = None) -> DataFrame:
    """Corpus and vocabulary size; the report with synonyms is saved as JSON under task_5."""
    emb = _embedding(spark, root)
    report = embeddings.title_embedding_report(emb, words or emb.frequent)
    written = write_report(report, output_path(spark, root, "reports", "task_5"))
    return written.select("count_total", "size_vocabulary")


def similar_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per titled product: the ``k`` products whose titles mean most nearly the same."""
    vectors = similar.product_vectors(_embedding(spark, root), processed_products(spark, root))
    return similar.similar_products(vectors, k)


# --- category encoding -----------------------------------------------------------------


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Per category: processed rows and frequency-ranked index."""
    return encoding.category_index(processed_products(spark, root))


def category_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Per processed listing: its category as a one-hot vector with one slot per category."""
    return encoding.encode_categories(processed_products(spark, root), k=None).one_hot()


def category_one_hot_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per one-hot slot: its category and share of processed listings."""
    return encoding.one_hot_mean(encoding.encode_categories(processed_products(spark, root), k=None))


def category_pca(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Per processed listing: its one-hot category projected on 15 components, not centred."""
    return encoding.encode_categories(processed_products(spark, root), k=k).pca()


def category_encoding(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Sixth feature task report, saved as JSON under task_6."""
    enc = encoding.encode_categories(processed_products(spark, root), k=k)
    return write_report(encoding.encoding_report(enc), output_path(spark, root, "reports", "task_6"))


# --- rating models -------------------------------------------------------------------------


def _train(spark: SparkSession, root: str) -> DataFrame:
    return rating_examples(spark, root, "rating_train")


def _test(spark: SparkSession, root: str) -> DataFrame:
    return rating_examples(spark, root, "rating_test")


def rating_holdout_split(spark: SparkSession, root: str, seed: int = models.SPLIT_SEED) -> DataFrame:
    """Each training example's side, 'train' or 'valid', from a seeded hash of its id."""
    return models.holdout_split(_train(spark, root), seed).select("row_id", "side")


def rating_tree_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Depth-5 regression-tree predictions for every test example."""
    return models.tree_predictions(_train(spark, root), _test(spark, root))


def rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Seventh task: test RMSE of the depth-5 tree, saved as JSON under task_7."""
    report = models.rating_model(_train(spark, root), _test(spark, root))
    return write_report(report, output_path(spark, root, "reports", "task_7"))


def depth_selection(spark: SparkSession, root: str, seed: int = models.SPLIT_SEED) -> DataFrame:
    """Validation RMSE of trees of depth 5, 7, 9 and 12, and the chosen depth."""
    table, _, _ = models.select_depth(_train(spark, root), seed=seed)
    return table


def rating_model_tuned(spark: SparkSession, root: str) -> DataFrame:
    """Eighth task: validation RMSE per depth and the chosen tree's test RMSE, saved under task_8."""
    report = models.rating_model_tuned(_train(spark, root), _test(spark, root))
    return write_report(report, output_path(spark, root, "reports", "task_8"))


def rating_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Per dated rating: what earlier ratings say of its product and its reviewer."""
    return history.rating_history_features(raw_reviews(spark, root))


def rating_model_from_reviews(spark: SparkSession, root: str, cutoff: float = history.CUTOFF) -> DataFrame:
    """Predict the ratings from ``cutoff`` on from older ones; the test error is saved as a JSON report."""
    scored, error = history.rating_model_from_reviews(raw_reviews(spark, root), raw_products(spark, root), cutoff)
    write_report(spark.createDataFrame([(error,)], "test_rmse double"), output_path(spark, root, "reports", "rating_model_from_reviews"))
    return scored


def baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of always predicting the mean training rating."""
    return models.baseline_rmse(_train(spark, root), _test(spark, root))


def rating_feature_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each training feature position."""
    return models.rating_feature_means(_train(spark, root))


# --- streaming ---------------------------------------------------------------------------

# Version of the stream output layout; a new layout starts new streams instead of
# resuming from progress recorded for an older one.
STREAM_LAYOUT = "v2"


def _stream_paths(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a named stream over the tables under ``root``.

    The checkpoint lives inside the output folder, so the recorded progress and
    the rows it describes are kept, moved or removed together.
    """
    out = output_path(spark, root, "streams", STREAM_LAYOUT, name)
    return out, f"{out}/_checkpoint"


def _review_files(spark: SparkSession, root: str) -> DataFrame:
    return review_streams.review_stream(spark, table_glob(root, "user_reviews"))


def review_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the review table through the ingest cleaning into an append-only typed table."""
    out, ckpt = _stream_paths(spark, root, "review_ingest")
    review_streams.start_review_ingest(_review_files(spark, root), f"{out}/table", f"{out}/stats",
                                       ckpt).awaitTermination()
    return review_streams.read_ingested(spark, f"{out}/table")


def _running(spark: SparkSession, root: str, name: str, build, keys, values, schema) -> DataFrame:
    out, ckpt = _stream_paths(spark, root, name)
    changes, snapshots = f"{out}/changes", f"{out}/snapshots"
    rows, aggs = build(_review_files(spark, root))
    review_streams.start_running_aggregate(rows, keys, aggs, changes, ckpt).awaitTermination()
    review_streams.snapshot_state(spark, changes, snapshots, keys, values, schema)
    return review_streams.latest_state(spark, changes, keys, values, schema, snapshots)


def reviewer_profile_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-reviewer profiles kept current as reviews stream in."""
    return _running(spark, root, "reviewer_profile", review_streams.reviewer_profile_rows, ["reviewerID"],
                    review_streams.PROFILE_VALUES, review_streams.PROFILE_SCHEMA)


def product_rating_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-product rating counts and means kept current as reviews stream in."""
    return _running(spark, root, "product_rating", review_streams.product_rating_rows, ["asin"],
                    review_streams.PRODUCT_RATING_VALUES, review_streams.PRODUCT_RATING_SCHEMA)


def daily_review_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, ratings and mean rating per UTC review day, late rows included.

    Alongside, an arrival log records how many rows of each micro-batch
    arrived after newer review days had been seen.
    """
    out, ckpt = _stream_paths(spark, root, "review_arrivals")
    review_streams.start_arrival_log(_review_files(spark, root), f"{out}/log", ckpt).awaitTermination()
    return _running(spark, root, "daily_review_counts", review_streams.daily_count_rows, ["review_day"],
                    review_streams.DAILY_VALUES, review_streams.DAILY_SCHEMA)


def review_bursts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each product's runs of reviews in quick succession, from all reviews streamed in so far."""
    out, ckpt = _stream_paths(spark, root, "review_bursts")
    review_streams.start_event_log(_review_files(spark, root), f"{out}/events", ckpt).awaitTermination()
    return bursts.review_bursts(review_streams.read_events(spark, f"{out}/events"))


def product_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Products whose ratings dropped or whose reviews stopped, by month, as the reviews streamed in so far show."""
    out, ckpt = _stream_paths(spark, root, "product_alerts")
    review_streams.start_product_alerts(_review_files(spark, root), f"{out}/months", f"{out}/alerts", ckpt).awaitTermination()
    return review_streams.current_alerts(spark, f"{out}/alerts")
