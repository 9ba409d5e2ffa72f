"""Forecast monthly review volume per product category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import format_month, month_index
from starsift.functions.measures import safe_divide
from starsift.sources.workspace import materialize_with_metrics

MONTHS_PER_YEAR = 12
# Year-over-year growth is measured over this many months.
GROWTH_MONTHS = 6
# Annual review count at which a category's own seasonality and growth get a weight of 0.5.
SEASONALITY_PRIOR_REVIEWS = 20_000


def monthly_volume_forecast(df: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast the latest ``horizon`` months of each ``product_category`` from the preceding months.

    The forecast is the count for the same month a year earlier, times recent year-over-year growth. Both
    are noisy for small categories, so the forecast is shrunk toward the pooled forecast for all categories,
    scaled by the category's share of the last twelve months. ``actual_count`` is included for comparison.
    """
    if not 1 <= horizon <= MONTHS_PER_YEAR:
        raise ValueError(
            f"horizon must be from 1 to {MONTHS_PER_YEAR} months, not {horizon}"
        )
    counts_df, metrics = materialize_with_metrics(
        df.groupBy("product_category", month_index().alias("month")).count(),
        "monthly-counts",
        latest=F.max("month"),
    )
    first_forecast_month = (metrics["latest"] or 0) - horizon + 1
    month_offset = F.col("month") - first_forecast_month

    def count_reviews(start_offset: int, num_months: int = 1) -> Column:
        return F.sum(
            F.when(
                month_offset.between(start_offset, start_offset + num_months - 1),
                F.col("count"),
            ).otherwise(0)
        )

    history_months = -F.min(month_offset)
    recent_count = count_reviews(-GROWTH_MONTHS, GROWTH_MONTHS)
    yoy_growth = F.when(
        history_months >= MONTHS_PER_YEAR + GROWTH_MONTHS,
        safe_divide(
            recent_count, count_reviews(-GROWTH_MONTHS - MONTHS_PER_YEAR, GROWTH_MONTHS)
        ),
    )
    # Fall back to the recent monthly mean when there is no prior year to compare with.
    recent_mean = safe_divide(
        recent_count, F.least(history_months, F.lit(GROWTH_MONTHS))
    )
    monthly_forecasts = [
        F.coalesce(count_reviews(step - MONTHS_PER_YEAR) * yoy_growth, recent_mean)
        for step in range(horizon)
    ]
    forecast_struct = F.struct(
        count_reviews(-MONTHS_PER_YEAR, MONTHS_PER_YEAR).alias("last_year"),
        F.array(*monthly_forecasts).alias("months"),
    )
    categories_df = (
        counts_df.groupBy("product_category")
        .agg(
            forecast_struct.alias("own"),
            F.array(*map(count_reviews, range(horizon))).alias("actuals"),
            history_months.alias("known_months"),
        )
        .filter(F.col("known_months") > 0)
        .withColumn("overall", counts_df.agg(forecast_struct).scalar())
    )

    step = F.col("ahead")
    last_year_count = F.col("own.last_year")
    pooled_forecast = F.col("overall.months")[step] * F.coalesce(
        safe_divide(last_year_count, "overall.last_year"), F.lit(0.0)
    )
    category_weight = last_year_count / (last_year_count + SEASONALITY_PRIOR_REVIEWS)
    return categories_df.select(
        "*", F.posexplode("actuals").alias("ahead", "actual_count")
    ).select(
        "product_category",
        format_month(step + first_forecast_month).alias("year_month"),
        "actual_count",
        (
            category_weight * F.col("own.months")[step]
            + (1 - category_weight) * pooled_forecast
        ).alias("forecast_count"),
    )
