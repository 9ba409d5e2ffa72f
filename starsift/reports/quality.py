"""Data quality reports: validation counts, column profiles, suspect values and duplicates."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.measures import (
    mode_from_counts,
    has_verified_flag,
    safe_divide,
    review_count,
    sum_columns,
)
from starsift.functions.parsing import parse_date, parse_integer
from starsift.operators.cleaning import clean_reviews, is_valid
from starsift.operators.duplicates import deduplicate_reviews
from starsift.operators.ranking import max_row_per_key
from starsift.schema import NUMBER_COLUMNS, REVIEW_COLUMNS
from starsift.sources.tables import create_local_df


def quality_summary(raw_df: DataFrame) -> DataFrame:
    """Count raw, valid and removed records in one pass."""
    counts = raw_df.agg(
        review_count("raw_count"), F.count_if(is_valid()).alias("valid_count")
    )
    return counts.withColumn("removed_count", F.col("raw_count") - F.col("valid_count"))


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Profile every string column: null, distinct and unparseable counts, maximum length and mode.

    A single scan computes the value counts of each column. All metrics are derived from these counts,
    so each distinct value is measured and parsed only once.
    """
    column_names = F.lit(raw_df.columns)
    grouped_values = raw_df.select(
        F.posexplode(F.array(*raw_df.columns)).alias("column_no", "value")
    ).groupBy("column_no", "value")
    # Add a zero-count null row per column so that every column is profiled even if the table is empty.
    placeholder_rows = [
        (column_no, None, 0) for column_no in range(len(raw_df.columns))
    ]
    placeholder_df = create_local_df(
        raw_df.sparkSession,
        placeholder_rows,
        "column_no int, value string, count bigint",
    )

    column_name = column_names[F.col("column_no")]
    value = F.col("value")
    is_not_null = value.isNotNull()
    is_unparseable = F.when(
        column_name.isin(*NUMBER_COLUMNS), is_not_null & parse_integer("value").isNull()
    ).when(column_name == "review_date", is_not_null & parse_date("value").isNull())
    return (
        grouped_values.count()
        .unionByName(placeholder_df)
        .groupBy("column_no")
        .agg(
            column_name.alias("column_name"),
            F.sum(F.when(is_not_null, 0).otherwise(F.col("count"))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(is_unparseable.cast("int") * F.col("count")).alias(
                "unreadable_count"
            ),
            F.max(F.length(value)).alias("max_length"),
            mode_from_counts("value", "count").alias("top_value"),
            F.max(F.when(is_not_null, F.col("count"))).alias("top_count"),
        )
        .drop("column_no")
    )


def suspect_value_audit(raw_df: DataFrame) -> DataFrame:
    """Count the valid reviews and the products affected by each type of suspect value."""
    helpful_votes = F.col("helpful_votes")
    total_votes = F.col("total_votes")
    has_defaulted_votes = (
        parse_integer("helpful_votes").isNull() | parse_integer("total_votes").isNull()
    )
    issue_conditions = {
        "helpful_exceeds_total": helpful_votes > total_votes,
        "negative_votes": (helpful_votes < 0) | (total_votes < 0),
        "votes_defaulted": F.col("defaulted"),
        "unknown_verified_flag": ~has_verified_flag(),
        "missing_customer": F.col("customer_id").isNull(),
        "missing_title": F.col("product_title").isNull(),
    }
    product_counts = (
        clean_reviews(
            raw_df.withColumn("defaulted", has_defaulted_votes), keep=["defaulted"]
        )
        .groupBy("product_id")
        .agg(
            review_count("valid_count"),
            *(
                F.count_if(condition).alias(issue)
                for issue, condition in issue_conditions.items()
            ),
        )
    )
    issue_summaries = [
        F.struct(
            F.lit(issue).alias("issue"),
            F.zeroifnull(F.sum(issue)).alias("review_count"),
            F.count_if(F.col(issue) > 0).alias("product_count"),
            safe_divide(F.sum(issue), F.sum("valid_count")).alias("review_share"),
        )
        for issue in issue_conditions
    ]
    return product_counts.agg(F.array(*issue_summaries).alias("findings")).select(
        F.inline("findings")
    )


def duplicate_impact(df: DataFrame) -> DataFrame:
    """Count reviews per rating at four increasingly strict levels of deduplication.

    The levels are: all rows, distinct rows, one version per review id, and the latest review per
    customer and product. At the last level, reviews with a null customer id are counted individually.
    """
    deduplicated_df = deduplicate_reviews(
        df.select(*REVIEW_COLUMNS).drop("product_title", "verified_purchase")
    )
    keyed_df = deduplicated_df.select(
        "customer_id",
        "product_id",
        F.when(F.col("customer_id").isNull(), F.col("review_id")).alias(
            "anonymous_review"
        ),
        "review_date",
        "review_id",
        "star_rating",
    )
    latest_df = max_row_per_key(
        keyed_df,
        ["customer_id", "product_id", "anonymous_review"],
        ["review_date", "review_id"],
    )
    distinct_df = df.groupBy(*REVIEW_COLUMNS).agg(review_count())
    count_dfs = [
        distinct_df.select(
            "star_rating", "review_count", F.lit(1).alias("distinct_row_count")
        ),
        deduplicated_df.select("star_rating", F.lit(1).alias("deduplicated_count")),
        latest_df.select("star_rating", F.lit(1).alias("opinion_count")),
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    counts = (
        union_df.groupBy("star_rating")
        .agg(*sum_columns(*union_df.drop("star_rating").columns))
        .fillna(0)
    )
    global_window = Window.partitionBy()
    return counts.withColumns(
        {
            "raw_share": safe_divide(
                "review_count", F.sum("review_count").over(global_window)
            ),
            "deduplicated_share": safe_divide(
                "deduplicated_count", F.sum("deduplicated_count").over(global_window)
            ),
        }
    ).orderBy("star_rating")
