"""Queries for deriving genres from tags and curating the genre vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from earshot.dataset import Dataset
from earshot.lookups.kinds import TAGS
from earshot.operators import curation, genres
from earshot.operators.name_matching import match_names


def valid_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate genres of every played track and artist."""
    data = Dataset(spark, data_dir)
    return genres.valid_tags(data.tagged_tracks, data.vocabulary)


def artist_primary_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's primary genre, defined as their shortest valid tag."""
    data = Dataset(spark, data_dir)
    return genres.artist_primary_genre(data.tagged_tracks, data.vocabulary)


def track_final_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each played track's genre, falling back to its artist's genre and then to unknown."""
    return Dataset(spark, data_dir).track_genres


def bucket_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assigned genre with its bucket and track count."""
    data = Dataset(spark, data_dir)
    counts = data.track_genres.groupBy("genre").agg(count("*").alias("tracks"))
    return counts.withColumn(
        "genre_bucket", genres.genre_bucket("genre", data.vocabulary)
    )


def tag_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every cached tag against the keyword list and the blocklist."""
    data = Dataset(spark, data_dir)
    return curation.tag_verdicts(data.tags, data.vocabulary)


def suggest_genre_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a bucket for each unmapped genre by a vote of co-occurring mapped genres."""
    data = Dataset(spark, data_dir)
    candidates = genres.valid_tags(data.tagged_tracks, data.vocabulary)
    return curation.suggest_buckets(candidates, data.vocabulary)


def match_uncached_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each name pair missing from the tag cache to the closest cached spelling."""
    data = Dataset(spark, data_dir)
    cache_misses = TAGS.needed(data.unique_tracks).join(
        data.tags, "lookup_key", "left_anti"
    )
    return match_names(cache_misses, data.tags)
