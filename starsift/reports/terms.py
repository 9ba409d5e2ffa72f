"""Terms associated with each rating-derived sentiment label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.measures import safe_divide, review_count
from starsift.functions.text import extract_words
from starsift.operators.ranking import top_per_group
from starsift.operators.skew import repartition_small_scan
from starsift.schema import SENTIMENTS


def sentiment_terms(df: DataFrame, k: int = 20, min_reviews: int = 20) -> DataFrame:
    """Return the top ``k`` words in ``review_body`` per label, ranked by the share of their reviews with that label.

    A word counts once per review and must occur in at least ``min_reviews`` reviews.
    """
    label = F.col("sentiment_label")
    word_counts = (
        repartition_small_scan(df.select(label, "review_body"))
        .select(
            label,
            F.explode(F.array_distinct(extract_words(F.col("review_body")))).alias(
                "word"
            ),
        )
        .groupBy("word")
        .agg(
            review_count("word_reviews"),
            *(F.count_if(label == name).alias(name) for name in SENTIMENTS),
        )
        .filter(F.col("word_reviews") >= min_reviews)
    )
    label_shares = (
        word_counts.unpivot(
            ["word", "word_reviews"],
            list(SENTIMENTS),
            "sentiment_label",
            "label_reviews",
        )
        .filter(F.col("label_reviews") > 0)
        .withColumn("label_share", safe_divide("label_reviews", "word_reviews"))
    )
    top_terms = top_per_group(
        label_shares,
        ["sentiment_label"],
        [F.desc("label_share"), F.desc("label_reviews"), "word"],
        k,
    )
    return top_terms.select(
        label, "position", "word", "label_reviews", "word_reviews", "label_share"
    )
