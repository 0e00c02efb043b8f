"""Imputation of energy and valence for tracks that the feature service does not cover."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit, sqrt, when

from earshot.learning.audio import split_name
from earshot.learning.effects import EffectsModel, LossFn
from earshot.operators.enrichment import select_by_track_id
from earshot.operators.genres import genre_bucket
from earshot.sources.scratch import Scratch, observe_metrics
from earshot.sources.store import TableStore
from earshot.vocabulary import Vocabulary

logger = logging.getLogger(__name__)

ESTIMATES = "mood_estimates"

_TARGETS = {"estimated_energy": "energy", "estimated_valence": "valence"}

# Levels from coarse to fine, each with the track count at which an effect is shrunk by half.
_SHRINKAGE = {"genre_bucket": 1.0, "artist_id": 1.0, "album_id": 4.0}


def _squared_error(feature: str) -> LossFn:
    return lambda estimate: (col(feature) - estimate, lit(1))


def estimate_moods(
    track_genres: DataFrame,
    catalog: DataFrame,
    feature_cache: DataFrame,
    vocabulary: Vocabulary,
    store: TableStore,
) -> DataFrame:
    """Publish estimates for every track based on its genre, artist and album, with the test RMSE.

    Estimates are written to a separate table so they cannot be mistaken for measured values.
    """
    feature_cols = [f"features.{name}" for name in _TARGETS.values()]
    is_measured = col("energy").between(0, 1) & col("valence").between(0, 1)
    bucket = genre_bucket("genre", vocabulary).alias("genre_bucket")
    examples = (
        track_genres.select("track_id", "artist_id", bucket)
        .join(select_by_track_id(catalog, "album_id"), "track_id", "left")
        .join(select_by_track_id(feature_cache, *feature_cols), "track_id", "left")
        .withColumn("split_name", split_name(is_measured, "missing"))
    )
    is_train, is_test = (col("split_name") == name for name in ("train", "test"))
    means = {
        estimate: coalesce(avg(when(is_train, col(feature))), lit(0.5))
        for estimate, feature in _TARGETS.items()
    }
    with Scratch(store.spark) as scratch, store.change() as txn:
        tracks, base = scratch.keep_measured(examples, **means)
        losses = {
            estimate: _squared_error(feature) for estimate, feature in _TARGETS.items()
        }
        model = EffectsModel.fit(tracks.filter(is_train), base, losses, _SHRINKAGE, txn)
        clipped = {name: least(greatest(name, lit(0.0)), lit(1.0)) for name in _TARGETS}
        rmse_exprs = {
            f"{feature}_{metric}": sqrt(
                avg(when(is_test, (col(feature) - prediction) ** 2))
            )
            for estimate, feature in _TARGETS.items()
            for metric, prediction in (
                ("rmse", col(estimate)),
                ("rmse_of_mean", lit(base[estimate])),
            )
        }
        estimates, observation = observe_metrics(
            model.score(tracks).withColumns(clipped), **rmse_exprs
        )
        txn.replace(ESTIMATES, estimates.select("track_id", "split_name", *_TARGETS))
        txn.notes["quality"] = observation.get
    logger.info("Mood estimates: %s", txn.notes["quality"])
    return txn.read(ESTIMATES)
