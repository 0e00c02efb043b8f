"""Genre bucket classification from audio features, for tracks whose tags yield no bucket."""

import logging

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_set,
    count_if,
    get,
    isnotnull,
    lit,
    when,
)

from earshot.functions.planning import typed_literal
from earshot.learning.audio import split_name
from earshot.operators.genres import UNKNOWN_GENRE, mapped_bucket
from earshot.schemas import RATIO_FEATURES
from earshot.sources.scratch import Scratch
from earshot.sources.store import Snapshot, TableStore
from earshot.vocabulary import Vocabulary

logger = logging.getLogger(__name__)

PREDICTIONS = "predicted_buckets"
_MODEL_NAME = "model"


def _with_feature_vector(audio_features: DataFrame) -> DataFrame:
    return audio_features.withColumn(
        "features", array_to_vector(array(*RATIO_FEATURES))
    )


def _predict(
    audio_features: DataFrame, model: NaiveBayesModel | None, buckets: list[str]
) -> DataFrame:
    if model is None:
        return audio_features.withColumn("predicted_bucket", lit(None).cast("string"))
    bucket = get(typed_literal(buckets, "array<string>"), col("prediction").cast("int"))
    predictions = model.transform(_with_feature_vector(audio_features))
    return predictions.select(*audio_features.columns, bucket.alias("predicted_bucket"))


def predict_buckets(audio_features: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``predicted_bucket`` using the model published by :func:`train_bucket_classifier`."""
    buckets = snapshot.notes["buckets"]
    model = NaiveBayesModel.load(snapshot.location(_MODEL_NAME)) if buckets else None
    return _predict(audio_features, model, buckets)


def train_bucket_classifier(
    audio_features: DataFrame,
    track_genres: DataFrame,
    vocabulary: Vocabulary,
    store: TableStore,
) -> DataFrame:
    """Train and publish a classifier, its test accuracy and a predicted bucket for every track.

    The model is Gaussian naive Bayes, fitted in one pass over the training set's audio features.
    """
    known_bucket = when(
        col("genre") != UNKNOWN_GENRE, mapped_bucket("genre", vocabulary)
    )
    labels = track_genres.select("track_id", known_bucket.alias("known_bucket"))
    split = split_name(isnotnull("known_bucket"), "unlabelled")
    examples = audio_features.join(labels, "track_id").withColumn("split_name", split)
    is_train, is_test = (col("split_name") == name for name in ("train", "test"))
    with Scratch(store.spark) as scratch, store.change() as txn:
        tracks, metrics = scratch.keep_measured(
            examples, buckets=collect_set(when(is_train, col("known_bucket")))
        )
        buckets = sorted(metrics["buckets"])
        label = (
            array_position(typed_literal(buckets, "array<string>"), col("known_bucket"))
            - 1
        )
        train_df = _with_feature_vector(tracks.filter(is_train)).withColumn(
            "label", label
        )
        model = NaiveBayes(modelType="gaussian").fit(train_df) if buckets else None
        predictions = _predict(tracks, model, buckets).select(
            "track_id", "split_name", "known_bucket", "predicted_bucket"
        )
        is_correct = (col("predicted_bucket") == col("known_bucket")).cast("int")
        accuracy = avg(when(is_test, is_correct))
        test_metrics = txn.replace(
            PREDICTIONS,
            predictions,
            test_tracks=count_if(is_test),
            test_accuracy=accuracy,
        )
        if model:
            model.save(txn.new_location(_MODEL_NAME))
        txn.notes.update(buckets=buckets, quality=test_metrics)
    logger.info("Buckets from audio: %s", txn.notes["quality"])
    return txn.read(PREDICTIONS)
