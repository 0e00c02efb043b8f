"""Similarity, graph and machine learning queries over tracks, artists and listeners."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot.dataset import Dataset
from earshot.graphs import collaborations, flow, songs
from earshot.learning import audio_genres, missing_moods, moods, recommendations, skips
from earshot.learning import related_artists as audiences
from earshot.learning import similar_tracks as neighbours
from earshot.learning.audio import select_audio_features
from earshot.operators.genres import artist_primary_genre
from earshot.sources.store import TableStore

# Train/test split: listening models train on plays before this date and are evaluated on the rest.
TEST_FROM = date(2025, 1, 1)


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's ten nearest neighbours by audio features."""
    return neighbours.find_similar_tracks(
        select_audio_features(Dataset(spark, data_dir).features)
    )


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten artists with the highest audience overlap for each artist."""
    listener_artists = Dataset(spark, data_dir).artist_tally("listener_id")
    return audiences.find_related_artists(listener_artists).drop(
        *audiences.AUDIENCE_COLUMNS
    )


def track_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group relinked and reissued tracks into songs, with each song's play count."""
    data = Dataset(spark, data_dir)
    return songs.track_identity_groups(data.catalog, data.plays)


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of artists linked by shared track credits."""
    return collaborations.collaboration_groups(Dataset(spark, data_dir).catalog)


def spread_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate genres from collaborators to artists without a valid tag."""
    data = Dataset(spark, data_dir)
    seed_genres = artist_primary_genre(data.tagged_tracks, data.vocabulary)
    return collaborations.propagate_genres(data.catalog, seed_genres)


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist transitions within sessions."""
    data = Dataset(spark, data_dir)
    return flow.artist_pagerank(data.plays, data.track_artists)


def mood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of eight mood clusters fitted on audio features."""
    audio_features = select_audio_features(Dataset(spark, data_dir).features)
    return moods.fit_mood_clusters(audio_features, TableStore.temporary(spark))


def genre_from_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre bucket for each played track from audio features alone."""
    data = Dataset(spark, data_dir)
    return audio_genres.train_bucket_classifier(
        select_audio_features(data.features),
        data.track_genres,
        data.vocabulary,
        TableStore.temporary(spark),
    )


def estimate_missing_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate energy and valence for each played track from its genre, artist and album."""
    data = Dataset(spark, data_dir)
    return missing_moods.estimate_moods(
        data.track_genres,
        data.catalog,
        data.features,
        data.vocabulary,
        TableStore.temporary(spark),
    )


def skip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the skip probability of each test-period play, training on earlier plays."""
    plays = Dataset(spark, data_dir).plays
    return skips.predict_skips(plays, TEST_FROM, TableStore.temporary(spark))


def artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten previously unheard artists per listener using collaborative filtering."""
    data = Dataset(spark, data_dir)
    return recommendations.recommend_artists(
        data.plays, data.track_artists, TEST_FROM, TableStore.temporary(spark)
    )
