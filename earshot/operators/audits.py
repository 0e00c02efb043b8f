"""Data quality and completeness reports for the listening data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from earshot.operators.enrichment import select_by_track_id
from earshot.operators.plays import track_totals

PLAY_DEDUP_KEY = ("listener_id", "track_id", "played_at", "ms_played")

_SHARDS = 4096


def unmatched_report(
    plays: DataFrame, known_tracks: DataFrame, listed: int = 20
) -> DataFrame:
    """Return a one-row summary of the plays and tracks with no match in ``known_tracks``.

    The summary includes the first ``listed`` unmatched track IDs, ordered by first play. Tracks are
    ranked within shards first, which bounds the number of candidates collected for that list.
    """
    known_ids = known_tracks.select("track_id", lit(True).alias("known"))
    is_unmatched = isnull("known")
    shard_window = Window.partitionBy("known", pmod(F.hash("track_id"), lit(_SHARDS)))
    tracks = (
        track_totals(plays)
        .join(known_ids, "track_id", "left")
        .withColumn(
            "early", row_number().over(shard_window.orderBy("first_play")) <= listed
        )
    )
    candidates = collect_list(
        when(is_unmatched & col("early"), struct("first_play", "track_id"))
    )
    return tracks.agg(
        _sum_plays_where(lit(True)).alias("total_plays"),
        _sum_plays_where(is_unmatched).alias("unmatched_plays"),
        count_if(is_unmatched).alias("unmatched_tracks"),
        F.slice(sort_array(candidates), 1, listed)["track_id"].alias("first_track_ids"),
    )


def _sum_plays_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("play_count"))), lit(0))


def missing_names(tracks: DataFrame) -> DataFrame:
    """Return tracks with a null track, artist or album name, given totals with catalog columns."""
    name_cols = ("track_name", "artist_name", "album_name")
    incomplete = tracks.filter(" or ".join(f"{name} is null" for name in name_cols))
    null_flags = [isnull(name).alias(f"no_{name}") for name in name_cols]
    return incomplete.select(
        "track_id", "in_catalog", *null_flags, "play_count", "ms_played"
    )


def enrichment_coverage(
    yearly_plays: DataFrame, catalog: DataFrame, features: DataFrame
) -> DataFrame:
    """Count the plays per year that have catalog data, an artist, features and each genre source.

    ``yearly_plays`` holds play counts by ``calendar_year`` and track, with artist and genre source.
    """
    catalog_ids = select_by_track_id(catalog).withColumn("in_catalog", lit(True))
    ids_with_features = select_by_track_id(features.filter(col("features").isNotNull()))
    genre_source = col("genre_source")
    return (
        yearly_plays.join(catalog_ids, "track_id", "left")
        .join(
            ids_with_features.withColumn("has_features", lit(True)), "track_id", "left"
        )
        .groupBy("calendar_year")
        .agg(
            F.sum("play_count").alias("play_count"),
            _sum_plays_where(col("in_catalog")).alias("with_catalog"),
            _sum_plays_where(col("artist_id").isNotNull()).alias("with_artist"),
            _sum_plays_where(col("has_features")).alias("with_features"),
            _sum_plays_where(genre_source == "track").alias("genre_from_track"),
            _sum_plays_where(genre_source == "artist").alias("genre_from_artist"),
            _sum_plays_where(genre_source == "none").alias("genre_unknown"),
        )
    )


def repeated_plays(plays: DataFrame) -> DataFrame:
    """Find duplicate plays by listener, track, timestamp and duration, with their excess time."""
    per_file = plays.groupBy(*PLAY_DEDUP_KEY, "file_id").agg(
        count("*").alias("copies"), F.min("file_pos").alias("file_pos")
    )
    return (
        per_file.groupBy(*PLAY_DEDUP_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("files"),
            F.min("file_id").alias("first_file_id"),
            min_by("file_pos", "file_id").alias("first_file_pos"),
        )
        .filter(col("copies") > 1)
        .withColumn("excess_ms", coalesce("ms_played", lit(0)) * (col("copies") - 1))
    )
