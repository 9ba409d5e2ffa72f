"""Score document quality with boosted trees trained on full-text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import to_binary_array, buffers, iter_slices
from starsift.llm.boosting import BoostedTrees, BoostingOptions, fit_boosted_trees
from starsift.llm.columns import text_bytes
from starsift.llm.text_statistics import FEATURE_NAMES, compute_text_statistics

# Maximum number of labelled documents used for training. Each feature vector takes 200 bytes.
MAX_EXAMPLES = 50_000
QUALITY_THRESHOLD = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Train a classifier to predict the binary ``label_col`` of ``labels`` from document text, joining on ``doc_id``.

    If more than ``max_examples`` documents are labelled, that many are sampled by id hash. Features
    are computed on the executors, so the text is never collected to the driver.

    Labels with a null id or a value other than 0 or 1 are ignored, conflicting labels are averaged, and
    duplicate documents count once. With no training examples, the model scores everything 0.5.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [compute_text_statistics(texts[chunk]) for chunk in iter_slices(texts)]
        )
        return to_binary_array(
            features.ravel(), len(FEATURE_NAMES) * np.arange(len(texts) + 1)
        )

    examples = (
        docs.select("doc_id", text_bytes().alias("body"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", extract_features("body").alias("statistics"))
        .distinct()
        # Several texts may share an id, so reapply the limit after the join.
        .orderBy(F.xxhash64("doc_id", "statistics"), "doc_id")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        buffers(examples["statistics"].combine_chunks())[0]
        .view(np.float64)
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_boosted_trees(features, examples["label"].to_numpy(), options)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``score`` column: the probability of label 1, based only on the text. Null text is scored as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.probabilities(compute_text_statistics(texts[chunk]))
                    for chunk in iter_slices(texts)
                ]
            )
        )

    return docs.withColumn("score", score(text_bytes()))


def filter_quality_documents(
    docs: DataFrame, model: BoostedTrees, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") >= threshold).select("row.*")
