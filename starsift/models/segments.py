"""Segment customers by review volume, rating behaviour and votes received."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.measures import is_verified, review_count, fraction_where
from starsift.operators.cleaning import filter_known_customer
from starsift.session import run_concurrently
from starsift.sources.csv_reports import write_report
from starsift.sources.workspace import materialize_counted, materialize_with_metrics

NUM_SEGMENTS = 5
NUM_RESTARTS = 4
MAX_ITERATIONS = 500

# With fewer steps, k-means|| initialization may find too few centroids on very small inputs.
_INITIAL_ITERATIONS = 4


def customer_segments(
    df: DataFrame, centroids_dir: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each customer's features and ``segment``, and write the segment sizes and centroids as CSV."""
    customers = segment_customers(df, num_segments)
    write_report(compute_segment_centroids(customers), centroids_dir)
    return customers


def segment_customers(
    df: DataFrame, num_segments: int = NUM_SEGMENTS, num_restarts: int = NUM_RESTARTS
) -> DataFrame:
    """Cluster customers with k-means on standardized features. Segments are numbered from least to most active.

    Most customers write only one or two reviews, so many have identical feature vectors. Clustering
    the distinct vectors, weighted by count, has the same optimum at a fraction of the cost.
    """
    customer_features = (
        filter_known_customer(df)
        .groupBy("customer_id")
        .agg(
            review_count(),
            F.avg("star_rating").alias("average_rating"),
            fraction_where(is_verified()).alias("verified_share"),
            fraction_where(F.col("total_votes") > 0).alias("voted_share"),
        )
    )
    feature_columns = _feature_columns()
    customer_features, feature_stats = materialize_with_metrics(
        customer_features,
        "habits",
        **{name: _mean_and_stddev(value) for name, value in feature_columns.items()},
    )
    if not any(stddev for _, stddev in feature_stats.values()):
        return customer_features.withColumn("segment", F.lit(0))

    def standardize(name: str) -> Column:
        mean, stddev = feature_stats[name]
        return (feature_columns[name] - mean) / stddev if stddev else F.lit(0.0)

    scaled_features = F.array(*map(standardize, feature_columns))
    model = _fit_best_kmeans(
        customer_features.groupBy(scaled_features.alias("point")).count(),
        num_segments,
        num_restarts,
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(
        customer_features.withColumn("features", array_to_vector(scaled_features))
    )
    return predictions.select(
        *customer_features.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def compute_segment_centroids(customers: DataFrame) -> DataFrame:
    """Return each segment's customer count and unstandardized feature means."""
    feature_means = [
        F.avg(value).alias(name) for name, value in _feature_columns().items()
    ]
    return (
        customers.groupBy("segment")
        .agg(F.count("*").alias("customer_count"), *feature_means)
        .orderBy("segment")
    )


def _fit_best_kmeans(
    weighted_points: DataFrame, num_segments: int, num_restarts: int
) -> KMeansModel:
    materialized, point_count = materialize_counted(weighted_points, "points")
    points = materialized.select(array_to_vector("point").alias("features"), "count")
    k = min(num_segments, point_count)
    estimators = [
        KMeans(
            k=k,
            weightCol="count",
            initSteps=_INITIAL_ITERATIONS,
            maxIter=MAX_ITERATIONS,
            tol=1e-2,
            seed=seed,
        )
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    converged = [model for model in models if model.summary.numIter < MAX_ITERATIONS]
    if not converged:
        raise RuntimeError(
            f"the segments have not settled after {MAX_ITERATIONS} steps"
        )
    return min(converged, key=lambda model: model.summary.trainingCost)


def _mean_and_stddev(value: Column) -> Column:
    """Aggregate to a struct of mean and standard deviation. The latter is null for a constant column."""
    return F.struct(
        F.avg(value), F.when(F.min(value) < F.max(value), F.stddev_pop(value))
    )


def _feature_columns() -> dict[str, Column]:
    passthrough_columns = {
        name: F.col(name)
        for name in ("average_rating", "verified_share", "voted_share")
    }
    return {"log_review_count": F.log("review_count"), **passthrough_columns}
