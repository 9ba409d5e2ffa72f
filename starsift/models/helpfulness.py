"""Explanatory regression and predictive model for review helpfulness."""

from __future__ import annotations

from itertools import combinations_with_replacement, repeat

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.measures import clamp, is_verified
from starsift.functions.text import body_length
from starsift.models.holdout import HOLDOUT_START, split_by_date
from starsift.models.saving import save_model
from starsift.operators.cleaning import filter_min_votes
from starsift.schema import MAX_RATING, MIN_RATING, MIN_VOTES
from starsift.sources.tables import create_empty_df, create_local_df
from starsift.sources.workspace import cached

REGRESSION_TERMS = (
    "intercept",
    "rating",
    "verified",
    "log_votes",
    "log_popularity",
    "log_length",
    "age_years",
)
DAYS_PER_YEAR = 365.25

# An eigenvalue of the normalized Gram matrix below this is rounding noise, meaning the terms are collinear.
_RANK_TOLERANCE = 1e-11
_FIT_SCHEMA = (
    "term string, coefficient double, standard_error double, review_count bigint"
)


def helpfulness_regression(df: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Regress helpfulness on ``REGRESSION_TERMS`` by ordinary least squares, with standard errors.

    Uses reviews with at least ``min_votes`` votes. Spark aggregates the Gram matrix, and the 7 x 7
    normal equations are solved on the driver. Returns an empty DataFrame if there are too few reviews
    or the fit is not unique. Requires ``review_body``.
    """
    augmented_gram = _compute_gram_matrix(df, min_votes)
    xtx = augmented_gram[:-1, :-1]
    xty = augmented_gram[:-1, -1]
    yty = augmented_gram[-1, -1]
    review_count = int(xtx[0, 0])
    norms = np.sqrt(np.diag(xtx))
    if (
        review_count <= len(REGRESSION_TERMS)
        or not norms.all()
        or np.linalg.eigvalsh(xtx / np.outer(norms, norms))[0] < _RANK_TOLERANCE
    ):
        return create_empty_df(df.sparkSession, _FIT_SCHEMA)

    coefficients = np.linalg.solve(xtx, xty)
    residual_variance = max(yty - coefficients @ xty, 0.0) / (
        review_count - len(REGRESSION_TERMS)
    )
    standard_errors = np.sqrt(residual_variance * np.diag(np.linalg.inv(xtx)))
    return create_local_df(
        df.sparkSession,
        zip(REGRESSION_TERMS, coefficients, standard_errors, repeat(review_count)),
        _FIT_SCHEMA,
    )


def fit_helpfulness_model(
    df: DataFrame, min_votes: int = MIN_VOTES
) -> LinearRegressionModel | None:
    """Fit a helpfulness model on features available at posting time. Return ``None`` if no review has enough votes."""
    label = clamp(F.col("helpfulness_ratio"), 0, 1).alias("label")
    with cached(
        filter_min_votes(df, min_votes).select(_feature_vector(), label)
    ) as train_df:
        if not train_df.count():
            return None
        return LinearRegression(
            solver="normal", regParam=1e-3, predictionCol="predicted_helpfulness"
        ).fit(train_df)


def predict_helpfulness(model: LinearRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_helpfulness``, from 0 to 1, to cleaned reviews. Requires ``vine`` and ``review_body``."""
    scored_df = model.transform(df.select("*", _feature_vector())).drop("features")
    return scored_df.withColumn(
        "predicted_helpfulness", clamp(F.round("predicted_helpfulness", 4), 0, 1)
    )


def helpfulness_prediction(
    df: DataFrame, model_dir: str, first_scored: str = HOLDOUT_START
) -> DataFrame:
    """Train on the reviews before ``first_scored``, save the model, and score the holdout set."""
    train_df, holdout_df = split_by_date(df, first_scored)
    model = fit_helpfulness_model(train_df)
    if model is None:
        scored_df = holdout_df.limit(0).withColumn("predicted_helpfulness", F.lit(0.0))
    else:
        scored_df = predict_helpfulness(
            save_model(df.sparkSession, model, model_dir), holdout_df
        )
    return scored_df.select(
        "review_id", "total_votes", "helpfulness_ratio", "predicted_helpfulness"
    )


def _compute_gram_matrix(df: DataFrame, min_votes: int) -> np.ndarray:
    """Compute the Gram matrix of ``REGRESSION_TERMS`` and the helpfulness ratio over reviews with enough votes.

    Popularity is constant within a product, so it is factored out of the per-product sums and
    multiplied in afterwards. This avoids joining individual reviews to their products.
    """
    latest_date = df.agg(F.max("review_date")).scalar()
    review_terms = {
        "intercept": F.lit(1),
        "rating": F.col("star_rating"),
        "verified": is_verified(),
        "log_votes": F.log("total_votes"),
        "log_length": F.log1p(body_length()),
        "age_years": F.datediff(latest_date, "review_date") / DAYS_PER_YEAR,
        "ratio": F.col("helpfulness_ratio"),
    }
    term_pairs = combinations_with_replacement(sorted(review_terms), 2)
    product_sums_df = (
        filter_min_votes(df, min_votes)
        .select(
            "product_id",
            *(value.cast("double").alias(name) for name, value in review_terms.items()),
        )
        .groupBy("product_id")
        .agg(*(F.sum(F.col(a) * F.col(b)).alias(f"{a}_x_{b}") for a, b in term_pairs))
    )
    popularity_df = df.groupBy("product_id").agg(
        F.log(F.count("*")).alias("log_popularity")
    )

    def sum_cross_product(*pair: str) -> Column:
        a, b = sorted(name if name in review_terms else "intercept" for name in pair)
        return F.sum(
            F.col(f"{a}_x_{b}") * F.pow("log_popularity", pair.count("log_popularity"))
        )

    names = (*REGRESSION_TERMS, "ratio")
    aggs = [
        sum_cross_product(*pair) for pair in combinations_with_replacement(names, 2)
    ]
    (upper_triangle,) = (
        product_sums_df.join(popularity_df, "product_id").agg(*aggs).collect()
    )
    matrix = np.zeros((len(names), len(names)))
    matrix[np.triu_indices(len(names))] = [value or 0.0 for value in upper_triangle]
    return matrix + np.triu(matrix, 1).T


def _feature_vector() -> Column:
    rating = F.col("star_rating")
    features = [
        *(rating == stars for stars in range(MIN_RATING, MAX_RATING)),
        is_verified(),
        F.col("vine").eqNullSafe("Y"),
        F.log1p(body_length()),
    ]
    return array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    ).alias("features")
