"""Enrich tracks with catalog data, audio features and tags from the three lookup caches."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from earshot.functions.text import name_key, null_to_empty_array
from earshot.operators.joins import splittable_join
from earshot.schemas import CATALOG_ATTRIBUTES, ENRICHED_TRACK, TAG_ENTRY


class Caches(NamedTuple):
    """The entries of the three caches, each with one row per ``lookup_key``."""

    catalog: DataFrame
    features: DataFrame
    tags: DataFrame


def select_by_track_id(cache: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the catalog or feature cache, keyed by ``track_id``."""
    return cache.selectExpr("lookup_key AS track_id", *columns)


def _join_cached_tags(tracks: DataFrame, tag_cache: DataFrame) -> DataFrame:
    """Left join the cached track and artist tags on the name-based ``lookup_key``, then drop it."""
    return splittable_join(tracks, tag_cache, "lookup_key", "left").drop("lookup_key")


def _with_lookup_key(tracks: DataFrame) -> DataFrame:
    lookup_key = name_key("artist_name", "track_name").alias("lookup_key")
    return tracks.select("track_id", "track_uri", lookup_key)


def tagged_tracks(
    tracks: DataFrame, catalog: DataFrame, tag_cache: DataFrame
) -> DataFrame:
    """Return each track's artist ID and tag lists, the only inputs needed to resolve genres."""
    with_artist_id = _with_lookup_key(tracks).join(
        select_by_track_id(catalog, "artist_id"), "track_id", "left"
    )
    return _join_cached_tags(with_artist_id, tag_cache)


def join_track_attributes(
    tracks: DataFrame, catalog: DataFrame, features: DataFrame
) -> DataFrame:
    """Left join the cached catalog attributes and audio features on ``track_id``."""
    return (
        tracks.join(
            select_by_track_id(catalog, *CATALOG_ATTRIBUTES), "track_id", "left"
        )
        .join(select_by_track_id(features, "features.*"), "track_id", "left")
        .withColumn("all_artist_names", null_to_empty_array("all_artist_names"))
    )


def enrich_tracks(tracks: DataFrame, caches: Caches) -> DataFrame:
    """Return one enriched row per unique track. Cache misses yield nulls or empty arrays.

    Tags are looked up by the names in the history export. Output names come only from the
    catalog, so a track never has two spellings.
    """
    with_attributes = join_track_attributes(
        _with_lookup_key(tracks), caches.catalog, caches.features
    )
    return (
        _join_cached_tags(with_attributes, caches.tags)
        .withColumns({name: null_to_empty_array(name) for name in TAG_ENTRY})
        .select(*ENRICHED_TRACK)
    )
