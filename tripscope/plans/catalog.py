"""Entry points over a table folder: each takes ``(spark, folder)``.

A table folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``yellow_trips`` (raw trips of earlier months), ``yellow_trips_drift`` (a
later month written with a drifted schema), ``book_lines`` (text lines of
volumes), ``partial_counts`` (word-count lines of earlier runs) and
``trip_vectors`` (trips in principal-component space).  Every function reads
whole tables and returns a DataFrame; jobs that must write tables first do
so under a fresh folder below the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.arith import fare_ratios as ratio_columns
from tripscope.functions.codes import encode_flag as flag_column
from tripscope.functions.ids import id_bytes
from tripscope.functions.time import calendar_parts as calendar_columns
from tripscope.functions.time import duration_seconds as duration_column
from tripscope.operators import (
    cleaning,
    clustering,
    decomposition,
    density,
    drift,
    features,
    phrases,
    quality,
    rides,
    sampling,
    sketches,
    stats,
    text,
    zones,
)
from tripscope import streaming
from tripscope.plans import corrections, lake, segments
from tripscope.plans import trips as trip_jobs
from tripscope.plans import words as word_jobs
from tripscope.schema import CLUSTER_FEATURES, DROPOFF, PICKUP, RAW_TRIP_COLUMNS
from tripscope.session import new_run_folder, published_root, table_path
from tripscope.sources import files
from tripscope.sources.files import conform_raw_trips
from tripscope.sources.published import Version, next_version, read_version, replace_published
from tripscope.sources.sinks import sink_parquet


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a table folder."""
    return spark.read.parquet(table_path(folder, name))


def warehouse(spark: SparkSession) -> lake.Warehouse:
    """The warehouse of the session; a table published again replaces the earlier one."""
    return lake.Warehouse(folder=f"{published_root(spark)}/warehouse")


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trips of earlier months in the standard schema."""
    return conform_raw_trips(read_table(spark, folder, "yellow_trips"))


def cleaned_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips that pass every cleaning rule, columns unchanged."""
    return cleaning.clean_trips(raw_trips(spark, folder))


def trip_table(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Build the trip table of one run under a fresh run folder and read it back."""
    run = new_run_folder(spark, job)
    return trip_jobs.write_trip_table(spark, read_table(spark, folder, "yellow_trips"), f"{run}/trips")


# ---------------------------------------------------------------- trip table


def transform_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned 35-column trip table, written and read back."""
    return trip_table(spark, folder, "transform_trips")


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips without a null or NaN in any column."""
    return cleaning.drop_incomplete_rows(raw_trips(spark, folder))


def filter_valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with positive distance and passengers and dropoff != pickup."""
    return cleaning.filter_valid_trips(raw_trips(spark, folder))


def drop_negative_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips whose dropoff is strictly after pickup."""
    return cleaning.drop_negative_durations(raw_trips(spark, folder))


def assign_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with a distinct random id first, written so the ids stay fixed."""
    run = new_run_folder(spark, "assign_row_id")
    features.assign_row_id(raw_trips(spark, folder)).write.parquet(f"{run}/raw_with_id")
    return spark.read.parquet(f"{run}/raw_with_id")


def encode_trip_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw codes beside their 13 fixed indicators."""
    raw = raw_trips(spark, folder).select("VendorID", "RatecodeID", "payment_type")
    return features.encode_trip_codes(raw)


def encode_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The store-and-forward flag as text and as 0/1."""
    raw = raw_trips(spark, folder)
    return raw.select(
        F.col("store_and_fwd_flag").alias("raw_flag"),
        flag_column(F.col("store_and_fwd_flag")).alias("store_and_fwd_flag"),
    )


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Month, day of month and hour of each pickup."""
    raw = raw_trips(spark, folder)
    parts = calendar_columns(F.col(PICKUP))
    return raw.select(PICKUP, *[parts[k].alias(k) for k in ("month", "day", "hour")])


def duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Signed seconds from pickup to dropoff."""
    raw = raw_trips(spark, folder)
    return raw.select(PICKUP, DROPOFF, duration_column(F.col(PICKUP), F.col(DROPOFF)).alias("duration"))


def fare_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Amount charged per passenger, mile and second of every raw trip."""
    raw = raw_trips(spark, folder).withColumn("duration", duration_column(F.col(PICKUP), F.col(DROPOFF)))
    ratios = ratio_columns(F.col("total_amount"), F.col("passenger_count"), F.col("trip_distance"), F.col("duration"))
    return raw.select(
        "total_amount", "passenger_count", "trip_distance", "duration", *[v.alias(k) for k, v in ratios.items()]
    )


# ---------------------------------------------------------------- monitoring


def trip_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows through each cleaning stage, plus refunds kept."""
    return quality.stage_counts(raw_trips(spark, folder))


def raw_trip_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw trips with the first rule they fail, written beside the trip table."""
    run = new_run_folder(spark, "raw_trip_quarantine")
    trip_jobs.write_trip_table(
        spark,
        read_table(spark, folder, "yellow_trips"),
        f"{run}/trips",
        quarantine_path=f"{run}/rejected_trips",
    )
    return spark.read.parquet(f"{run}/rejected_trips")


def duplicate_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records occurring more than once, with their number of copies."""
    return quality.duplicate_rows(raw_trips(spark, folder), RAW_TRIP_COLUMNS)


def hourly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips and money per wall-clock hour of pickup."""
    return quality.hourly_counts(cleaned_raw_trips(spark, folder))


def pickup_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips per pickup zone with the zone's share of all of them."""
    clean = cleaned_raw_trips(spark, folder)
    counts = clean.groupBy(F.col("PULocationID").cast("long").alias("pu_location")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return quality.share_of_total(counts, "pu_location")


# ---------------------------------------------------------------- demand and networks


def located_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned raw trips with their zones as ``pu_location`` and ``do_location``."""
    places = {"pu_location": F.col("PULocationID").cast("long"), "do_location": F.col("DOLocationID").cast("long")}
    return cleaned_raw_trips(spark, folder).withColumns(places)


def shared_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Rides that sharing could have saved on each route: parties of up to two, picked up within ten minutes."""
    trips = located_trips(spark, folder).where("passenger_count <= 2").distinct()
    return rides.shared_rides(trips, F.col(PICKUP))


def unusual_zone_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of July to December 2023 with far more or fewer trips than usual in a pickup zone."""
    period = dt.date(2023, 7, 1), dt.date(2023, 12, 31)
    return zones.unusual_zone_hours(located_trips(spark, folder), F.col(PICKUP), *period)


def zone_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Zones ranked by the traffic that reaches them through the whole network of trips."""
    return zones.zone_importance(located_trips(spark, folder))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """1000 trips for an audit, dearer ones more likely, with the amount that each stands for."""
    trips = trip_table(spark, folder, "audit_sample").select("id", "pu_location", "total_amount")
    return sampling.weighted_sample(trips, "total_amount", 1000, out="estimated_amount")


# ---------------------------------------------------------------- words


def book_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines of every volume."""
    return read_table(spark, folder, "book_lines")


def published_word_counts(spark: SparkSession, counts: DataFrame, job: str) -> DataFrame:
    """Write sorted counts as headerless TSV in a fresh folder and read them back, sorted."""
    out = f"{new_run_folder(spark, job)}/counts"
    word_jobs.write_word_count(counts, out)
    return text.sort_by_key(files.read_word_counts(spark, out))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words seen at least twice over all lines, written as sorted TSV and read back."""
    return published_word_counts(spark, word_jobs.word_count(book_lines(spark, folder)), "word_count")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tokens with their position in the line."""
    return text.tokenize_lines(book_lines(spark, folder), keep=("book", "line_no"))


def normalize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized non-empty words with the position of their raw token."""
    return text.normalize_tokens(tokenize_lines(spark, folder))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word, words seen once included."""
    return text.count_tokens(text.words(book_lines(spark, folder)))


def word_count_by_book(spark: SparkSession, folder: str) -> DataFrame:
    """Per-volume counts of words seen at least twice in that volume."""
    w = text.words(book_lines(spark, folder), keep=("book",))
    return text.filter_min_count(text.count_tokens(w, by=("book",)))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent words; ties by word."""
    counts = text.count_tokens(text.words(book_lines(spark, folder)))
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(100)
    return top.select(
        F.row_number().over(_rank_window()).cast("long").alias("rank"), "word", "count"
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("count").desc(), F.col("word").asc())


def distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, distinct words and words seen more than once, in one row."""
    counts = text.count_tokens(text.words(book_lines(spark, folder)))
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.count_if(F.col("count") >= 2).alias("repeated_words"),
    )


def word_frequency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct words per occurring count."""
    counts = text.count_tokens(text.words(book_lines(spark, folder)))
    return counts.groupBy("count").agg(F.count(F.lit(1)).alias("words"))


def parse_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid word-count lines of earlier runs as word and count."""
    return text.parse_count_lines(read_table(spark, folder, "partial_counts"))


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merged totals of 2 or more over all shards, written as sorted TSV and read back."""
    merged = word_jobs.merged_counts(read_table(spark, folder, "partial_counts"))
    return published_word_counts(spark, merged, "merge_counts")


def count_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines that merging skips, with the reason."""
    return text.count_lines_quarantine(read_table(spark, folder, "partial_counts"))


def incremental_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Partial counts plus the counts of the book lines, totals of 2 or more."""
    merged = word_jobs.incremental_word_count(book_lines(spark, folder), read_table(spark, folder, "partial_counts"))
    return published_word_counts(spark, merged, "incremental_word_count")


def book_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 words that most set each volume apart from the others."""
    lines = book_lines(spark, folder)
    return text.keywords(text.words(lines, keep=("book",)), lines, "book", 20)


def word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring words that stand together more often than chance explains."""
    return text.word_pairs(book_lines(spark, folder))


PHRASES = ("shared freely, without charge", "For any purpose. Typeset from", "chronicle of the")


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """Every place of a few set phrases in the volumes, found in an index of all words."""
    index = f"{new_run_folder(spark, 'phrase_search')}/word-index"
    phrases.write_word_index(book_lines(spark, folder), index)
    return phrases.phrase_search(spark.read.parquet(index), PHRASES)


# ---------------------------------------------------------------- statistics and reduction

# Five fixed centers in component space: the origin and +-5 on the first two axes.
GIVEN_CENTERS = [
    [0.0, 0.0, 0.0, 0.0, 0.0],
    [5.0, 0.0, 0.0, 0.0, 0.0],
    [-5.0, 0.0, 0.0, 0.0, 0.0],
    [0.0, 5.0, 0.0, 0.0, 0.0],
    [0.0, -5.0, 0.0, 0.0, 0.0],
]


def derived_trips(spark: SparkSession, folder: str, table: str = "yellow_trips") -> DataFrame:
    """Cleaned and derived trips, lazily (ids drawn but not stored)."""
    return trip_jobs.transform_trips(read_table(spark, folder, table))


def feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of the ten clustering features."""
    return stats.feature_statistics(derived_trips(spark, folder), CLUSTER_FEATURES)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of the ten clustering features of every cleaned trip."""
    trips = derived_trips(spark, folder)
    return segments.fit_reduction(trips).scale(trips)


def reduce_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Variance shares of the ten components; reduced features written, variance published."""
    run = new_run_folder(spark, "reduce_dimensions")
    trips = trip_jobs.write_trip_table(spark, read_table(spark, folder, "yellow_trips"), f"{run}/trips")
    model = segments.fit_reduction(trips)
    sink_parquet(model.reduce(trips), f"{run}/pca_features")
    variance = decomposition.variance_table(spark, model.pca)
    sink_parquet(variance, f"{run}/pca_variance")
    warehouse(spark).publish(spark.read.parquet(f"{run}/pca_variance"), "pca_variance")
    return spark.read.parquet(f"{run}/pca_variance")


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Loadings of all ten components, signs fixed."""
    model = segments.fit_reduction(derived_trips(spark, folder))
    return decomposition.loadings_table(spark, model.pca)


def select_n_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components kept under the 0.9 running-share rule."""
    model = segments.fit_reduction(derived_trips(spark, folder))
    return spark.createDataFrame([(model.n_components,)], "n_components bigint")


def project_trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids with their leading component scores, written and read back."""
    run = new_run_folder(spark, "project_trip_features")
    trips = trip_jobs.write_trip_table(spark, read_table(spark, folder, "yellow_trips"), f"{run}/trips")
    sink_parquet(segments.fit_reduction(trips).reduce(trips), f"{run}/pca_features")
    return spark.read.parquet(f"{run}/pca_features")


def correlation_map(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 18 trip features, written and published."""
    run = new_run_folder(spark, "correlation_map")
    sink_parquet(segments.correlation_map(derived_trips(spark, folder)), f"{run}/correlation-map")
    table = spark.read.parquet(f"{run}/correlation-map")
    warehouse(spark).publish(table, "correlation")
    return table


def correlation_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation map per pickup month."""
    return segments.correlation_map(derived_trips(spark, folder), by=("month",))


def new_month_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The later month conformed to the standard schema, cleaned and derived."""
    return derived_trips(spark, folder, "yellow_trips_drift")


def apply_scaler_new_month(spark: SparkSession, folder: str) -> DataFrame:
    """The new month's z-scores under the scaler fitted on earlier months."""
    model = segments.fit_reduction(derived_trips(spark, folder))
    return model.scale(new_month_trips(spark, folder))


def project_new_month(spark: SparkSession, folder: str) -> DataFrame:
    """The new month reduced with the components fitted on earlier months; the reduction is kept."""
    run = new_run_folder(spark, "project_new_month")
    segments.fit_reduction(derived_trips(spark, folder)).save(spark, f"{published_root(spark)}/reduction")
    kept = segments.SegmentModel.load(spark, f"{published_root(spark)}/reduction")
    sink_parquet(kept.reduce(new_month_trips(spark, folder)), f"{run}/new_month_features")
    return spark.read.parquet(f"{run}/new_month_features")


def refit_from_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Scaler and components after a second delivery, fitted from stored summaries of both."""
    place = f"{new_run_folder(spark, 'refit_from_summaries')}/summaries"
    for delivery, table in (("2023-07..2023-12", "yellow_trips"), ("2024-01", "yellow_trips_drift")):
        segments.store_summary(derived_trips(spark, folder, table), place, delivery)
    return segments.model_table(spark, segments.refit(spark, place))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the new month's features are from those of earlier months, one row per feature."""
    return drift.feature_drift(derived_trips(spark, folder), new_month_trips(spark, folder), CLUSTER_FEATURES)


def unusual_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose combined features lie far from all others, with their distance."""
    trips = trip_table(spark, folder, "unusual_trips")
    return segments.unusual_trips(trips, segments.fit_reduction(trips))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Size and feature means per stand-in cluster (pickup zone mod 5)."""
    trips = derived_trips(spark, folder).withColumn("cluster", F.pmod(F.col("pu_location"), F.lit(5)))
    return segments.cluster_profiles(trips)


def published_sample(spark: SparkSession, sample: DataFrame, run: str) -> DataFrame:
    """``sample`` written under the run folder and published as ``cluster``."""
    sink_parquet(sample, f"{run}/cluster")
    table = spark.read.parquet(f"{run}/cluster")
    warehouse(spark).publish(table, "cluster")
    return table


def cluster_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 1000 trips per stand-in cluster (pickup zone mod 5), smallest ids, published as ``cluster``."""
    run = new_run_folder(spark, "cluster_sample")
    trips = trip_jobs.write_trip_table(spark, read_table(spark, folder, "yellow_trips"), f"{run}/trips")
    labels = trips.select("id", F.pmod(F.col("pu_location"), F.lit(5)).cast("int").alias("cluster"))
    return published_sample(spark, segments.cluster_sample(trips, labels, 1000), run)


# ---------------------------------------------------------------- k-means on trip vectors


def trip_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Trips in component space: ``id`` and the ``features`` array."""
    return read_table(spark, folder, "trip_vectors")


def given_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Trip vectors with the nearest of the five given centers."""
    vecs = trip_vectors(spark, folder)
    idx, _ = clustering.nearest_center(F.col("features"), np.array(GIVEN_CENTERS))
    return vecs.select("id", "features", idx.alias("cluster"))


def assign_to_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of the five given centers and the squared distance to it."""
    return clustering.assign_to_centers(trip_vectors(spark, folder), np.array(GIVEN_CENTERS))


def wcss_for_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and within-cluster sum of squares for the five given centers."""
    _, dist = clustering.nearest_center(F.col("features"), np.array(GIVEN_CENTERS))
    return trip_vectors(spark, folder).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(dist), F.lit(0.0)).alias("wcss")
    )


def silhouette_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of the given-center labelling."""
    s = clustering.silhouette(given_labels(spark, folder), "features", "cluster")
    return spark.createDataFrame([(s,)], "silhouette_score double")


def bernoulli_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip vector kept with probability 0.001, the same rows on every run."""
    return sampling.bernoulli_sample(trip_vectors(spark, folder), 0.001, "id", 42)


def sample_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 1000 trip vectors per given-center cluster, smallest ids."""
    return sampling.top_n_per_group(given_labels(spark, folder), "cluster", "id", 1000).select(
        "id", "features", "cluster"
    )


def rank_within_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each trip vector's id within its given-center cluster."""
    labels = given_labels(spark, folder).select("id", "cluster")
    return sampling.rank_within_group(labels, "cluster", "id").select("id", "cluster", "row_number")


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Five k-means centers over all trip vectors with their sizes; the centers are kept."""
    run = new_run_folder(spark, "kmeans_fit")
    vecs = trip_vectors(spark, folder)
    fit = clustering.fit_kmeans(vecs, 5)
    idx, _ = clustering.nearest_center(F.col("features"), fit.centers)
    sizes = vecs.groupBy(idx.alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    centers = [(i, [float(v) for v in c]) for i, c in enumerate(fit.centers)]
    table = spark.createDataFrame(centers, "cluster int, center array<double>").join(sizes, "cluster", "left")
    sink_parquet(table.select("cluster", "center", F.coalesce("size", F.lit(0)).cast("long").alias("size")), f"{run}/centers")
    replace_published(spark.read.parquet(f"{run}/centers"), f"{published_root(spark)}/kmeans_centers")
    return spark.read.parquet(f"{run}/centers")


def cluster_trips(spark: SparkSession, folder: str) -> DataFrame:
    """k-means (k=5) label of every trip vector, written and published as ``clustered_data``."""
    run = new_run_folder(spark, "cluster_trips")
    _, labels = segments.cluster_vectors(trip_vectors(spark, folder), 5)
    sink_parquet(labels, f"{run}/clustered_data")
    table = spark.read.parquet(f"{run}/clustered_data")
    warehouse(spark).publish(table, "clustered_data")
    return table


def density_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments where trip vectors lie close together, of any number and shape; null for trips in none."""
    return density.density_segments(trip_vectors(spark, folder))


def score_k_range(spark: SparkSession, folder: str) -> DataFrame:
    """k from 2 to 10 scored on a 0.1% sample of the trip vectors, written and published once as ``k_score``."""
    run = new_run_folder(spark, "score_k_range")
    sink_parquet(segments.score_k_range(trip_vectors(spark, folder), 2, 10, 0.001), f"{run}/k-scores")
    table = spark.read.parquet(f"{run}/k-scores")
    warehouse(spark).publish(table, "k_score")
    return table


def score_k_full(spark: SparkSession, folder: str) -> DataFrame:
    """k from 2 to 10 scored on every trip vector."""
    return segments.score_k_all(trip_vectors(spark, folder), 2, 10)


def choose_k_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """k from 2 to 10 scored on every trip vector, with the elbow of the WCSS curve marked."""
    return segments.choose_k(trip_vectors(spark, folder), 2, 10)


def cluster_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of k-means labels (k=5) between three seeds and two partitionings, for every pair of runs."""
    rows = clustering.label_agreement(trip_vectors(spark, folder), 5, seeds=(1, 2, 3), partitions=(8, 32))
    schema = (
        "seed_a bigint, partitions_a bigint, seed_b bigint, partitions_b bigint, "
        "together_a bigint, together_b bigint, together_both bigint, adjusted_rand_index double"
    )
    return spark.createDataFrame(rows, schema)


def cluster_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips to a segment per trip: clean, standardize, reduce, k-means (k=5)."""
    run = new_run_folder(spark, "cluster_raw_trips")
    trips = trip_jobs.write_trip_table(spark, read_table(spark, folder, "yellow_trips"), f"{run}/trips")
    return segments.segment_trips(trips, run)[1]


def cluster_sample_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 1000 full trip rows per k-means segment of the same run, smallest ids."""
    run = new_run_folder(spark, "cluster_sample_kmeans")
    trips = trip_jobs.write_trip_table(spark, read_table(spark, folder, "yellow_trips"), f"{run}/trips")
    _, labels = segments.segment_trips(trips, run)
    return published_sample(spark, segments.cluster_sample(trips, labels, 1000), run)


def published_model(spark: SparkSession, folder: str, run: str) -> segments.SegmentModel:
    """The segment model fitted on the trips of earlier months, published and read back."""
    trips = trip_jobs.write_trip_table(spark, read_table(spark, folder, "yellow_trips"), f"{run}/trips")
    segments.segment_trips(trips, run)[0].save(spark, f"{published_root(spark)}/model")
    return segments.SegmentModel.load(spark, f"{published_root(spark)}/model")


def score_new_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The new month cleaned and labelled with the segment model of earlier months."""
    run = new_run_folder(spark, "score_new_trips")
    model = published_model(spark, folder, run)
    new = trip_jobs.write_trip_table(spark, read_table(spark, folder, "yellow_trips_drift"), f"{run}/new_trips")
    return model.label(new)


# ---------------------------------------------------------------- files, lake and warehouse

# Which table of the folder holds each requested month's raw trips.
MONTH_TABLES = {
    "2023-07": "yellow_trips",
    "2023-08": "yellow_trips",
    "2023-09": "yellow_trips",
    "2023-10": "yellow_trips",
    "2023-11": "yellow_trips",
    "2023-12": "yellow_trips",
    "2024-01": "yellow_trips_drift",
}


def month_files(folder: str) -> list[tuple[str, str]]:
    """(months, path) of each distinct month file of the folder, in month order."""
    seen: dict[str, list[str]] = {}
    for month, table in MONTH_TABLES.items():
        seen.setdefault(table_path(folder, table), []).append(month)
    return [(f"{ms[0]}..{ms[-1]}" if len(ms) > 1 else ms[0], path) for path, ms in seen.items()]


def scan_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Months 2023-07 to 2024-01 in one standard-schema table; missing months are logged."""
    df, _missing = files.scan_monthly_files(spark, month_files(folder))
    return df


def check_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw month file's columns against the standard 19-column schema."""
    return files.check_raw_schema(
        spark, [(t, read_table(spark, folder, t)) for t in ("yellow_trips", "yellow_trips_drift")]
    )


def ingest_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trip file landed in a fresh lake folder and read back; any other file is refused."""
    run = new_run_folder(spark, "ingest_to_lake")
    return lake.land_raw_files(spark, [table_path(folder, "yellow_trips")], f"{run}/raw-data", names=r"yellow_trips\.parquet")


def append_trip_month(spark: SparkSession, folder: str) -> DataFrame:
    """The trip table of earlier months with the new month added as its own batch."""
    run = new_run_folder(spark, "append_trip_month")
    table = f"{run}/trips"
    lake.append_trip_month(spark, read_table(spark, folder, "yellow_trips"), table, "2023-07..2023-12")
    return lake.append_trip_month(spark, read_table(spark, folder, "yellow_trips_drift"), table, "2024-01")


def apply_trip_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The trip table after first versions were written and all later ones applied to it."""
    table = f"{new_run_folder(spark, 'apply_trip_corrections')}/trips"
    versions = read_table(spark, folder, "trip_versions")
    for arrived in (versions.where("version <= 1"), versions.where("version > 1")):
        corrections.apply_arrival(arrived, table)
    return corrections.corrected_trips(spark, table)


def monthly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole trip job on earlier months, then again with a new month; rows of each dataset after both runs."""
    place = new_run_folder(spark, "monthly_refresh")
    sizes = []
    for label, table in (("2023-12", "yellow_trips"), ("2024-01", "yellow_trips_drift")):
        lake.segment_trips(
            spark, read_table(spark, folder, table), place, warehouse(spark), sweep_fraction=None, label=label
        )
        sizes.append(lake.dataset_sizes(spark, place))
    before, after = sizes
    return spark.createDataFrame(
        [(name, before[name], after[name]) for name in before], "dataset string, rows_before bigint, rows_after bigint"
    )


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Trip table, k-means assignments and k scores copied into a warehouse folder."""
    run = new_run_folder(spark, "publish_tables")
    trips = trip_table(spark, folder, "publish_tables")
    vecs = trip_vectors(spark, folder)
    _, labels = segments.cluster_vectors(vecs, 5)
    sink_parquet(labels, f"{run}/clustered-data")
    sink_parquet(segments.score_k_all(vecs, 2, 10), f"{run}/k-scores")
    return lake.publish_tables(
        spark,
        {
            "transformed_data": trips,
            "clustered_data": spark.read.parquet(f"{run}/clustered-data"),
            "k_score": spark.read.parquet(f"{run}/k-scores"),
        },
        warehouse(spark),
    )


def segment_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The whole trip job over the raw trips, publishing to a warehouse folder."""
    run = new_run_folder(spark, "segment_trips")
    return lake.segment_trips(
        spark, read_table(spark, folder, "yellow_trips"), run, warehouse(spark)
    )


def republish_while_read(spark: SparkSession, folder: str) -> DataFrame:
    """What readers find before, during and after trips and segment labels are replaced together."""
    run = new_run_folder(spark, "republish_while_read")
    place, names = f"{run}/published", ["transformed_data", "clustered_data"]

    def written(raw: DataFrame) -> Version:
        version = next_version(spark, place)
        trips = version.write(names[0], trip_jobs.transform_trips(raw))
        version.write(names[1], segments.fit_segments(trips)[1])
        return version

    def seen(reader: str, tables: dict[str, DataFrame]) -> tuple[str, int, int, int]:
        trips, labels = (tables[name] for name in names)
        ids, labelled = (df.select(id_bytes(F.col("id")).alias("id")) for df in (trips, labels))
        return reader, trips.count(), labels.count(), ids.join(labelled, "id", "left_semi").count()

    written(raw_trips(spark, folder)).put_in_place()
    before = read_version(spark, place, names)
    new = written(raw_trips(spark, folder).unionByName(conform_raw_trips(read_table(spark, folder, "yellow_trips_drift"))))
    during = seen("during", read_version(spark, place, names))
    new.put_in_place()
    rows = [seen("before", before), during, seen("after", read_version(spark, place, names))]
    return spark.createDataFrame(rows, "reader string, trips bigint, labels bigint, matched bigint")


# ---------------------------------------------------------------- approximate summaries


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    return sketches.approx_distinct(text.words(book_lines(spark, folder)), "word")


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent words from mergeable Misra-Gries summaries."""
    return sketches.heavy_hitters(text.words(book_lines(spark, folder)), 100)


def approx_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct word with its count-min sketch estimate."""
    return sketches.count_min_estimates(text.words(book_lines(spark, folder)))


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and 95th percentile of the amount charged per pickup hour."""
    trips = cleaned_raw_trips(spark, folder).select(
        F.hour(F.col(PICKUP)).cast("long").alias("hour"), "total_amount"
    )
    return sketches.approx_quantiles(trips, "total_amount", "hour")


# ---------------------------------------------------------------- streams over arriving files


def _stream_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    # a pattern, because a stream reads a single file only by one; it matches a folder of files as well
    pattern = f"{table_path(folder, table)[:-1]}[t]"
    return streaming.read_stream(spark, pattern, schema=read_table(spark, folder, table).schema)


def stream_transform_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips streamed through cleaning into an appended trip table."""
    run = new_run_folder(spark, "stream_transform_trips")
    raw = _stream_source(spark, folder, "yellow_trips")
    streaming.run_available(streaming.stream_transform_trips(raw, f"{run}/trips", f"{run}/checkpoint"))
    return trip_jobs.read_trip_table(spark, f"{run}/trips")


def stream_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip records as they arrive, each kept once."""
    run = new_run_folder(spark, "stream_distinct_trips")
    raw = _stream_source(spark, folder, "yellow_trips")
    streaming.run_available(streaming.stream_distinct_trips(raw, f"{run}/records", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/records")


def stream_hourly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-hour counts kept in streaming state as trips arrive, late ones included."""
    run = new_run_folder(spark, "stream_hourly_trip_counts")
    raw = _stream_source(spark, folder, "yellow_trips")
    streaming.run_available(streaming.stream_hourly_trip_counts(raw, f"{run}/hourly", f"{run}/checkpoint"))
    return streaming.read_published(spark, f"{run}/hourly")


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word totals over streamed book lines; repeated words published."""
    run = new_run_folder(spark, "stream_word_count")
    lines = _stream_source(spark, folder, "book_lines")
    streaming.run_available(streaming.stream_word_count(lines, f"{run}/word_count", f"{run}/checkpoint"))
    return streaming.read_published(spark, f"{run}/word_count")


def stream_merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running merge of streamed word-count shards; totals of 2 or more published."""
    run = new_run_folder(spark, "stream_merge_counts")
    lines = _stream_source(spark, folder, "partial_counts")
    streaming.run_available(streaming.stream_merge_counts(lines, f"{run}/merged", f"{run}/checkpoint"))
    return streaming.read_published(spark, f"{run}/merged")


def stream_score_trips(spark: SparkSession, folder: str) -> DataFrame:
    """New-month trips streamed in and labelled with the model fitted on earlier months."""
    run = new_run_folder(spark, "stream_score_trips")
    model = published_model(spark, folder, run)
    raw = _stream_source(spark, folder, "yellow_trips_drift")
    streaming.run_available(streaming.stream_score_trips(raw, model, f"{run}/scored", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/scored")


def zone_hour_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips per pickup zone and hour of day, with mean amount charged and duration.

    One hash aggregation with partial counts per partition; a zone holding a
    large share of trips costs one partial row per partition and hour.
    """
    trips = derived_trips(spark, folder)
    return trips.groupBy("pu_location", "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("total_amount").alias("mean_total_amount"),
        F.avg("duration").alias("mean_duration"),
    )
