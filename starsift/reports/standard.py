"""The six standard reports, computed in a single pass. Each matches the standalone report of the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import format_month, month_index
from starsift.functions.measures import (
    helpfulness_thousandths,
    is_positive,
    mean_rating_from_totals,
    percentage,
    safe_divide,
    rating_totals,
    rating_to_sentiment,
    sum_columns,
)
from starsift.operators.ranking import sort_by_key, sort_by_sentiment, sort_summary
from starsift.operators.sampling import hash_bucket
from starsift.reports.products import (
    SAMPLE_COUNT_COLUMN,
    filter_min_reviews,
    review_count_order,
)
from starsift.schema import MIN_VOTES, TOP_PRODUCTS
from starsift.sources.workspace import checkpoint, materialize

_CELL_KEYS = ("month", "star_rating", "verified_purchase", "is_voted")
_PRODUCT_KEYS = ("product_id", "product_title")
_TOTAL_COLUMNS = (
    "review_count",
    "rating_sum",
    "positive_count",
    "ratio_count",
    "ratio_sum",
)


def standard_reports(df: DataFrame) -> dict[str, DataFrame]:
    """Build the standard reports from one aggregation with two grouping sets.

    One set groups by month, rating, verified flag and vote threshold, the other by sampled product.
    """
    keyed_df = df.withColumns(
        {"month": month_index(), "is_voted": F.col("total_votes") >= MIN_VOTES}
        | {name: F.when(hash_bucket() == 0, F.col(name)) for name in _PRODUCT_KEYS}
    )
    totals = keyed_df.groupingSets(
        [_CELL_KEYS, _PRODUCT_KEYS], *_CELL_KEYS, *_PRODUCT_KEYS
    ).agg(
        *rating_totals(),
        F.count_if(is_positive()).alias("positive_count"),
        F.count("helpfulness_ratio").alias("ratio_count"),
        F.sum(helpfulness_thousandths()).alias("ratio_sum"),
        F.sum("helpful_votes").alias("total_helpful_votes"),
    )
    totals = materialize(totals, "report-totals")

    count = F.col("review_count")
    share_columns = (
        count.alias("count"),
        percentage(count, F.sum(count).over(Window.partitionBy())).alias("percentage"),
    )
    avg_rating = F.round(mean_rating_from_totals(), 2).alias("average_rating")
    avg_helpfulness = (F.round(safe_divide("ratio_sum", "ratio_count")) / 1000).alias(
        "average_helpfulness"
    )
    positive_percent = percentage(F.col("positive_count"), count).alias(
        "positive_review_percent"
    )

    label_columns = {
        "sentiment_label": rating_to_sentiment(F.col("star_rating")),
        "year_month": format_month(F.col("month")),
    }
    # Checkpoint the cell totals so that the five reports built on them do not each rescan the product totals.
    cell_totals = checkpoint(
        totals.filter(F.isnotnull("month")).select(*_CELL_KEYS, *_TOTAL_COLUMNS)
    ).withColumns(label_columns)
    # Ratings and months have low cardinality, so aggregate them in one partition to avoid a shuffle.
    # The verified flag can be any string, so its cardinality is unbounded.
    coalesced_df = cell_totals.coalesce(1)
    verified_df = _sum_totals_by(cell_totals, "verified_purchase").select(
        "verified_purchase", count, avg_rating, avg_helpfulness, positive_percent
    )
    helpfulness_df = _sum_totals_by(
        coalesced_df.filter("is_voted"), "star_rating"
    ).select("star_rating", count, avg_helpfulness)
    products_df = totals.filter(F.isnotnull("product_id")).select(
        *_PRODUCT_KEYS,
        count.alias(SAMPLE_COUNT_COLUMN),
        avg_rating,
        "total_helpful_votes",
        avg_helpfulness,
    )
    ranked_df = filter_min_reviews(products_df).orderBy(
        *review_count_order(SAMPLE_COUNT_COLUMN)
    )
    monthly_df = _sum_totals_by(coalesced_df, "year_month").select(
        "year_month", count, avg_rating
    )
    sentiment_df = _sum_totals_by(coalesced_df, "sentiment_label").select(
        "sentiment_label", *share_columns
    )
    return {
        "rating_distribution": sort_summary(
            _sum_totals_by(coalesced_df, "star_rating").select(
                "star_rating", *share_columns
            ),
            "star_rating",
        ),
        "sentiment_summary": sort_by_sentiment(sentiment_df.repartition(1)),
        "verified_purchase_analysis": sort_by_key(verified_df, "verified_purchase"),
        "helpfulness_by_rating": sort_summary(helpfulness_df, "star_rating"),
        "monthly_review_trend": sort_summary(monthly_df, "year_month"),
        "top_products_sample": ranked_df.limit(TOP_PRODUCTS),
    }


def _sum_totals_by(cell_totals: DataFrame, key: str) -> DataFrame:
    return cell_totals.groupBy(key).agg(*sum_columns(*_TOTAL_COLUMNS))
