"""Classify sentiment from a review's headline and body, training on labels derived from ratings.

The model is naive Bayes over unigrams and bigrams; the bigrams capture negation. It trains in one
pass and uses feature hashing, so its size does not grow with the data.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import review_text, tokenize_text
from starsift.models.holdout import HOLDOUT_START, split_by_date
from starsift.models.saving import save_model
from starsift.operators.skew import get_shuffle_partitions, repartition_small_scan
from starsift.schema import SENTIMENTS

NUM_HASH_FEATURES = 2**18
SMOOTHING = 3.0
# Minimum log odds of the opposite label over every other label for a review to be flagged.
MISMATCH_MIN_LOG_ODDS = 8.0

_TEXT_COLUMNS = ("review_headline", "review_body")
_NEGLIGIBLE_WEIGHT = 1e-100


def fit_sentiment_model(df: DataFrame) -> NaiveBayesModel | None:
    """Fit a text classifier for ``sentiment_label`` with balanced class weights. Return ``None`` for empty input."""
    return _fit_naive_bayes(
        df.select(*_TEXT_COLUMNS, _label_index().alias("label")), len(SENTIMENTS)
    )


def predict_sentiment(model: NaiveBayesModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_label`` based on the review headline and body."""
    # Reviews from one date range tend to be concentrated in a few splits, so one split per core is not enough.
    scored = model.transform(
        _add_features(repartition_small_scan(df, splits_per_core=2))
    )
    return scored.select(
        *df.columns,
        F.lit(list(SENTIMENTS))[F.col("prediction").cast("int")].alias(
            "predicted_label"
        ),
    )


def text_sentiment_model(
    df: DataFrame, model_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train on reviews before ``holdout_start``, save the model, and classify the holdout set."""
    train_df, holdout_df = split_by_date(df, holdout_start)
    holdout_df = holdout_df.select("review_id", "sentiment_label", *_TEXT_COLUMNS)
    model = fit_sentiment_model(train_df)
    if model is None:
        return (
            holdout_df.limit(0)
            .withColumn("predicted_label", F.col("sentiment_label"))
            .drop(*_TEXT_COLUMNS)
        )
    return predict_sentiment(
        save_model(df.sparkSession, model, model_dir), holdout_df
    ).drop(*_TEXT_COLUMNS)


def rating_text_mismatches(
    df: DataFrame, min_log_odds: float = MISMATCH_MIN_LOG_ODDS
) -> DataFrame:
    """Flag Positive reviews whose text is confidently classified as Negative, and vice versa.

    ``evidence`` is the log odds of ``text_label`` over the next best label.
    Reviews are split into two folds by id, and each fold is scored by the model trained on the
    other, so a mislabelled review cannot leak its label into its own prediction.
    """
    num_labels = len(SENTIMENTS)
    fold = F.pmod(F.xxhash64("review_id"), 2).cast("int")
    output_columns = (
        "review_id",
        "product_id",
        "review_date",
        "star_rating",
        "sentiment_label",
        *_TEXT_COLUMNS,
    )
    positive, neutral, negative = SENTIMENTS
    text_label = (
        F.when(F.col("sentiment_label") == positive, negative)
        .otherwise(positive)
        .alias("text_label")
    )
    non_neutral_df = df.filter(F.col("sentiment_label") != neutral).select(
        *output_columns, text_label
    )

    # Naive Bayes estimates each class independently, so one fit over (fold, label) classes yields both models.
    model = _fit_naive_bayes(
        df.select(*_TEXT_COLUMNS, (fold * num_labels + _label_index()).alias("label")),
        2 * num_labels,
    )
    if model is None:
        return non_neutral_df.withColumn("evidence", F.lit(0.0))

    def out_of_fold_score(label: Column) -> Column:
        return F.col("scores")[(1 - fold) * num_labels + _label_index(label)]

    log_odds = out_of_fold_score(F.col("text_label")) - F.greatest(
        out_of_fold_score(F.col("sentiment_label")), out_of_fold_score(F.lit(neutral))
    )
    return (
        model.transform(_add_features(repartition_small_scan(non_neutral_df)))
        # Unlike a projection, a generator blocks pushdown of the filter below, which would rescore every text.
        .select(
            *non_neutral_df.columns,
            F.explode(F.array(vector_to_array("rawPrediction"))).alias("scores"),
        )
        .select(*non_neutral_df.columns, log_odds.alias("evidence"))
        .filter(F.col("evidence") >= min_log_odds)
    )


def _fit_naive_bayes(examples: DataFrame, num_classes: int) -> NaiveBayesModel | None:
    """Fit on texts with a ``label`` in ``[0, num_classes)``, giving every observed class the same total weight."""
    spark = examples.sparkSession
    class_counts = dict(examples.groupBy("label").count().collect())
    if not class_counts:
        return None
    mean_class_count = sum(class_counts.values()) / len(class_counts)
    class_weights = F.lit(
        [mean_class_count / class_counts.get(label, 1) for label in range(num_classes)]
    )
    # The model indexes only the classes it sees, so add one empty example of negligible weight per class.
    placeholders = spark.range(num_classes, numPartitions=1).select(
        F.col("id").alias("label"), F.lit(_NEGLIGIBLE_WEIGHT).alias("weight")
    )
    # Every task emits totals for all terms, so coalesce a large scan into fewer tasks while still using all cores.
    repartitioned = repartition_small_scan(examples).coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
    weighted = repartitioned.withColumn(
        "weight", class_weights[F.col("label")]
    ).unionByName(placeholders, allowMissingColumns=True)
    return NaiveBayes(smoothing=SMOOTHING, weightCol="weight").fit(
        _add_features(weighted)
    )


def _add_features(df: DataFrame) -> DataFrame:
    word_hashes = F.col("terms")
    bigram_hashes = F.transform(
        word_hashes,
        lambda word_hash, index: F.hash(word_hash, F.get(word_hashes, index + 1)),
    )
    terms_df = df.withColumn(
        "terms", F.transform(tokenize_text(review_text()), lambda word: F.hash(word))
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        terms_df.withColumn("terms", F.concat(word_hashes, bigram_hashes))
    ).drop("terms")


def _label_index(label: Column | None = None) -> Column:
    label = F.col("sentiment_label") if label is None else label
    return (F.array_position(F.lit(list(SENTIMENTS)), label) - 1).cast("int")
