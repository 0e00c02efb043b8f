"""Selection of the seven audio ratio features, and a deterministic train/test split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring, when

from earshot.operators.enrichment import select_by_track_id
from earshot.schemas import RATIO_FEATURES


def select_audio_features(feature_cache: DataFrame) -> DataFrame:
    """Select ``track_id`` and the ratio features for tracks with all seven in the range [0, 1]."""
    tracks = select_by_track_id(
        feature_cache, *[f"features.{name}" for name in RATIO_FEATURES]
    )
    return tracks.filter(
        " and ".join(f"{name} between 0 and 1" for name in RATIO_FEATURES)
    )


def split_name(is_labelled: Column, default: str) -> Column:
    """Assign labelled tracks to ``test`` if their id ends in a digit, and otherwise to ``train``.

    Unlabelled tracks get ``default``. Ids are random, so this holds out about a sixth of the
    tracks, and the split is the same in every run.
    """
    is_held_out = substring("track_id", -1, 1).between("0", "9")
    return (
        when(is_labelled & is_held_out, "test")
        .when(is_labelled, "train")
        .otherwise(default)
    )
