"""Model a rating as the global mean plus a product offset and a customer offset (bias terms).

The offsets minimize the squared error with an L2 penalty weighted by ``damping``. This removes
customer bias from product ratings and shrinks products with few reviews toward the mean.

Customer offsets have a closed form given the product offsets, which leaves one sparse linear system
over the products. It is solved with the Chronopoulos and Gear (1989) variant of preconditioned
conjugate gradients, which needs a single pass per iteration. All vectors stay distributed; only their
dot products are collected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.measures import (
    clamp,
    mean_rating_from_totals,
    rating_totals,
    fast_round,
    sum_columns,
)
from starsift.models.holdout import HOLDOUT_START, split_by_date
from starsift.operators.cleaning import filter_known_customer
from starsift.operators.skew import HotKeys
from starsift.schema import MAX_RATING, MIN_RATING
from starsift.session import run_concurrently
from starsift.sources.filesystem import join_path, literal_path
from starsift.sources.tables import create_local_df, write_table
from starsift.sources.workspace import cached, materialize, materialize_with_metrics

MAX_ITERATIONS = 500

_SAVED_TABLE_SCHEMAS = {
    "mean": "mean double",
    "products": "product_id string, review_count bigint, average_rating double, product_offset double",
    "customers": "customer_id string, customer_offset double",
}


@dataclass(frozen=True)
class RatingModel:
    """The global mean (None without training data) and the ``product_offset`` and ``customer_offset`` tables.

    ``opinions`` holds the rating totals per known customer and product. It is set by fitting but not saved.
    """

    mean: float | None
    products: DataFrame
    customers: DataFrame
    opinions: DataFrame | None = None

    def save(self, path: str) -> None:
        """Write the model as three Parquet tables under ``path``."""
        spark = self.products.sparkSession
        mean_df = create_local_df(spark, [[self.mean]], _SAVED_TABLE_SCHEMAS["mean"])
        run_concurrently(
            spark,
            lambda: write_table(mean_df, join_path(path, "mean")),
            lambda: write_table(self.products, join_path(path, "products")),
            lambda: write_table(self.customers, join_path(path, "customers")),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load a saved model from ``path``."""
        mean_df, products_df, customers_df = (
            spark.read.schema(schema).parquet(literal_path(join_path(path, name)))
            for name, schema in _SAVED_TABLE_SCHEMAS.items()
        )
        return cls(mean_df.first()["mean"], products_df, customers_df)

    def expected_rating(self) -> Column:
        """Return the predicted rating, from 1 to 5, for rows with both offset columns. Null offsets count as 0."""
        offset = F.zeroifnull("product_offset") + F.zeroifnull("customer_offset")
        return clamp(fast_round(offset + F.lit(self.mean), 4), MIN_RATING, MAX_RATING)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to rows with a ``customer_id`` and a ``product_id``, including ids unseen in training."""
        hot_products, hot_customers = _find_hot_keys(df)
        scored_df = hot_products.join(
            df, self.products.select("product_id", "product_offset"), "left"
        )
        scored_df = hot_customers.join(scored_df, self.customers, "left")
        return scored_df.select(
            *df.columns, self.expected_rating().alias("predicted_rating")
        )


def adjusted_product_ratings(
    df: DataFrame, damping: float = 10.0, tolerance: float = 1e-6
) -> DataFrame:
    """Return each product's raw mean rating and its rating adjusted for customer bias."""
    model = fit_rating_model(df, damping, tolerance)
    adjusted_rating = F.col("product_offset") + F.lit(model.mean)
    return model.products.select(
        "product_id",
        "review_count",
        "average_rating",
        adjusted_rating.alias("adjusted_rating"),
    )


def rating_prediction(
    df: DataFrame, model_dir: str, first_scored: str = HOLDOUT_START
) -> DataFrame:
    """Train on the reviews before ``first_scored``, save the model, and score the holdout set."""
    train_df, holdout_df = split_by_date(df, first_scored)
    fit_rating_model(train_df).save(model_dir)
    model = RatingModel.load(df.sparkSession, model_dir)
    scored_df = model.predict(
        holdout_df.select("review_id", "customer_id", "product_id", "star_rating")
    )
    return scored_df.limit(0) if model.mean is None else scored_df


def fit_rating_model(
    df: DataFrame, damping: float = 4.0, tolerance: float = 0.1
) -> RatingModel:
    """Fit the offsets to cleaned reviews. Every product offset is within ``tolerance`` of the optimum.

    The defaults are suited to prediction, where a tighter tolerance no longer reduces the error.
    """
    if damping <= 0 or tolerance <= 0:
        raise ValueError("damping and tolerance must be positive")
    pairs_df, metrics = materialize_with_metrics(
        df.groupBy("product_id", "customer_id").agg(*rating_totals()),
        "ratings",
        pair_count=F.count("*"),
        mean=F.sum("rating_sum") / F.sum("review_count"),
    )
    review_count = F.col("review_count")
    centered_sum = F.col("rating_sum") - review_count * F.lit(metrics["mean"]).cast(
        "double"
    )
    known_pairs_df = filter_known_customer(pairs_df)
    hot_products, hot_customers = _find_hot_keys(pairs_df, metrics["pair_count"])

    def compute_customer_offsets(ratings_df: DataFrame, residual: Column) -> DataFrame:
        return ratings_df.groupBy("customer_id").agg(
            (F.sum(residual) / (F.sum(review_count) + damping)).alias("customer_offset")
        )

    system_df = materialize(
        _build_product_system(
            pairs_df.withColumn("excess", centered_sum), hot_customers, damping
        ),
        "rating-system",
    )
    edges_df = known_pairs_df.select("product_id", "customer_id", "review_count")
    by_product_df, by_customer_df = (
        hot_keys.arrange(edges_df, metrics["pair_count"])
        for hot_keys in (hot_products, hot_customers)
    )
    with cached(by_product_df), cached(by_customer_df):

        def matvec(vector_df: DataFrame) -> DataFrame:
            edge_values_df = hot_products.join(
                by_product_df, vector_df.select("product_id", "probe")
            )
            customer_terms_df = (
                hot_customers.join(
                    by_customer_df,
                    compute_customer_offsets(
                        edge_values_df, review_count * F.col("probe")
                    ),
                )
                .groupBy("product_id")
                .agg(F.sum(review_count * F.col("customer_offset")).alias("image"))
            )
            matvec_result = (review_count + damping) * F.col("probe") - F.zeroifnull(
                "image"
            )
            return vector_df.join(customer_terms_df, "product_id", "left").withColumn(
                "image", matvec_result
            )

        solution_df = _solve_conjugate_gradient(system_df, matvec, tolerance)

    products_df = solution_df.select(
        "product_id",
        "review_count",
        mean_rating_from_totals().alias("average_rating"),
        F.col("solution").alias("product_offset"),
    )
    with_offsets_df = hot_products.join(
        known_pairs_df, products_df.select("product_id", "product_offset")
    )
    customers_df = compute_customer_offsets(
        with_offsets_df, centered_sum - review_count * F.col("product_offset")
    )
    return RatingModel(metrics["mean"], products_df, customers_df, known_pairs_df)


def _build_product_system(
    pairs_df: DataFrame, hot_customers: HotKeys, damping: float
) -> DataFrame:
    """Return each product's totals and its equation's right-hand side, diagonal entry and row sum.

    ``excess`` is the sum of a product-customer pair's mean-centered ratings. ``slack`` is the weight
    ``1 / (total review count + damping)`` that converts a customer's excess to their offset; it is 0 for unknown customers.
    """
    review_count = F.col("review_count")
    customer_weight = F.zeroifnull("slack")
    customers_df = (
        filter_known_customer(pairs_df)
        .groupBy("customer_id")
        .agg(
            (1 / (F.sum(review_count) + damping)).alias("slack"),
            F.sum("excess").alias("customer_excess"),
        )
    )
    return (
        hot_customers.join(pairs_df, customers_df, "left")
        .groupBy("product_id")
        .agg(
            *sum_columns("review_count", "rating_sum"),
            F.sum(
                F.col("excess")
                - review_count * customer_weight * F.zeroifnull("customer_excess")
            ).alias("residual"),
            (
                damping
                + F.sum(review_count - review_count * customer_weight * review_count)
            ).alias("diagonal"),
            (
                damping
                + F.sum(review_count * F.coalesce(damping * F.col("slack"), F.lit(1.0)))
            ).alias("row_sum"),
        )
    )


def _solve_conjugate_gradient(
    system_df: DataFrame, matvec: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Solve the linear system whose right-hand side is ``residual``, adding the result as ``solution``.

    ``matvec`` multiplies the matrix by the ``probe`` column and adds the result as ``image``. The matrix
    has a non-negative inverse, so the error in each unknown is bounded by the maximum ``|residual| / row_sum``.
    """
    residual = F.col("residual")
    preconditioned_residual = F.col("probe")
    matvec_result = F.col("image")
    state_df = system_df.withColumns(
        {name: F.lit(0.0) for name in ("solution", "direction", "direction_image")}
    )
    prev_norm = prev_step_size = None
    for _ in range(MAX_ITERATIONS):
        state_df, metrics = materialize_with_metrics(
            matvec(
                state_df.drop("image").withColumn("probe", residual / F.col("diagonal"))
            ),
            "rating-step",
            norm=F.sum(residual * preconditioned_residual),
            curvature=F.sum(matvec_result * preconditioned_residual),
            error=F.max(F.abs(residual) / F.col("row_sum")),
        )
        if not metrics["norm"]:
            return state_df
        norm = metrics["norm"]
        momentum = norm / prev_norm if prev_norm else 0.0
        curvature = metrics["curvature"] - (
            momentum * norm / prev_step_size if prev_norm else 0.0
        )
        if curvature <= 0:
            # Only caused by rounding noise in a near-zero residual; restarting without momentum is always safe.
            momentum, curvature = 0.0, metrics["curvature"]
        step_size = norm / curvature
        direction = preconditioned_residual + momentum * F.col("direction")
        direction_matvec = matvec_result + momentum * F.col("direction_image")
        state_df = state_df.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "solution": F.col("solution") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        )
        if metrics["error"] <= tolerance:
            return state_df
        prev_norm, prev_step_size = norm, step_size
    raise RuntimeError(
        f"the offsets did not come within {tolerance} in {MAX_ITERATIONS} steps"
    )


def _find_hot_keys(df: DataFrame, row_count: int | None = None) -> list[HotKeys]:
    return run_concurrently(
        df.sparkSession,
        lambda: HotKeys.find(df, ["product_id"], row_count=row_count),
        lambda: HotKeys.find(df, ["customer_id"], row_count=row_count),
    )
