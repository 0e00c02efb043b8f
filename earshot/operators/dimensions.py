"""Build the dimension, bridge and fact tables of the star schema.

Dimensions are built from *played tracks*: one row per track with its attributes and
``first_play``, any value that orders tracks by their first play. When tracks have conflicting
artist or album attributes, the earliest played track takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    dayofmonth,
    dayofweek,
    explode,
    lit,
    month,
    sequence,
    to_date,
    year,
)

from earshot.functions.dates import date_key, weekday_name
from earshot.functions.text import extract_year
from earshot.operators.joins import salted_join, splittable_join
from earshot.operators.ordering import first_per_key, number_rows
from earshot.operators.packing import pack_details, unpack_details
from earshot.operators.staging import conform
from earshot.schemas import DIM_TRACK, FACT_PLAYS, STAGED_TRACK
from earshot.sources.scratch import Scratch

UNKNOWN_NAME = "Unknown"


def _coalesce_unknown(column: str) -> Column:
    return coalesce(column, lit(UNKNOWN_NAME)).alias(column)


def _first_attributes_per_key(
    df: DataFrame, key: str, order: str, *columns: str
) -> DataFrame:
    attributes = df.filter(col(key).isNotNull()).select(key, order, *columns)
    return first_per_key(attributes, [key], [order])


def track_versions(staging: DataFrame) -> DataFrame:
    """Return each distinct set of track attributes in staging, with its ``first_play``.

    Also returns the number of ``plays`` and their ``earliest`` and ``latest`` timestamps. Grouping
    by all track columns deduplicates the wide rows with a hash aggregate as they are read, which
    is much cheaper than sorting them. A track normally has only one version.
    """
    return staging.groupBy(*STAGED_TRACK).agg(
        F.min("staging_id").alias("first_play"),
        count("*").alias("plays"),
        F.min("played_at").alias("earliest"),
        F.max("played_at").alias("latest"),
    )


def dim_date(df: DataFrame, date_col: str = "played_at") -> DataFrame:
    """Build the date dimension, with one row per day from the min to the max of ``date_col``."""
    date_range = df.agg(
        to_date(F.min(date_col)).alias("first"), to_date(F.max(date_col)).alias("last")
    )
    return date_range.select(
        explode(sequence("first", "last")).alias("full_date")
    ).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        year("full_date").alias("calendar_year"),
        month("full_date").alias("calendar_month"),
        dayofmonth("full_date").alias("calendar_day"),
        date_format("full_date", "MMMM").alias("month_name"),
        weekday_name(dayofweek("full_date")).alias("weekday_name"),
    )


def dim_artist(tracks: DataFrame, order: str = "first_play") -> DataFrame:
    """Build the artist dimension, with one row per artist credited first on any track."""
    artists = _first_attributes_per_key(tracks, "artist_id", order, "artist_name")
    return artists.select("artist_id", _coalesce_unknown("artist_name"))


def dim_album(tracks: DataFrame) -> DataFrame:
    """Build the album dimension, extracting the year from release dates of any precision."""
    detail_cols = ("album_type", "album_total_tracks")
    albums = _first_attributes_per_key(
        tracks,
        "album_id",
        "first_play",
        "album_name",
        "album_release_date",
        *detail_cols
    )
    release_year = extract_year("album_release_date").alias("album_release_year")
    return albums.select(
        "album_id", _coalesce_unknown("album_name"), release_year, *detail_cols
    )


def dim_track(tracks: DataFrame) -> DataFrame:
    """Build the track dimension from catalog attributes and fixed-precision audio features."""
    return conform(tracks, DIM_TRACK).withColumn(
        "track_name", _coalesce_unknown("track_name")
    )


def dim_genre(
    genres: DataFrame, existing: DataFrame | None = None, scratch: Scratch | None = None
) -> DataFrame:
    """Assign surrogate keys to the distinct values of ``genre``, in name order.

    Given the ``existing`` dimension, return only new genres, with IDs continuing from its maximum.
    """
    genre_names = genres.select(col("genre").alias("genre_name")).distinct()
    start_id = 1
    if existing is not None:
        genre_names = filter_new_rows(genre_names, existing, "genre_name")
        start_id = next_id(existing, "genre_id")
    numbered = number_rows(
        genre_names, ["genre_name"], "genre_id", start=start_id, scratch=scratch
    )
    return numbered.select(col("genre_id").cast("int"), "genre_name")


def genre_bridge(genres: DataFrame, key: str, genre_dim: DataFrame) -> DataFrame:
    """Build a bridge table that maps each non-null ``key`` to the ``genre_id`` of its ``genre``."""
    key_genres = genres.selectExpr(key, "genre AS genre_name").dropna()
    return splittable_join(key_genres, genre_dim, "genre_name").select(key, "genre_id")


def fact_plays(
    staging: DataFrame, bridge: DataFrame, hot_tracks: list | None = None
) -> DataFrame:
    """Build one fact row per staging row, adding the date key and the track's genre key."""
    packed = pack_details(staging)
    joined = salted_join(
        packed, bridge, "track_id", spread_by=["staging_id"], hot=hot_tracks
    )
    with_date_key = unpack_details(joined).withColumn("date_key", date_key("played_at"))
    return with_date_key.withColumnRenamed("staging_id", "listen_id").selectExpr(
        *FACT_PLAYS
    )


def filter_new_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing`` and can therefore be appended."""
    return incoming.join(existing.select(key), key, "left_anti").selectExpr(
        *incoming.columns
    )


def next_id(df: DataFrame, column: str) -> int:
    """Return the maximum of ``column`` plus one, or 1 for an empty table."""
    return (df.agg(F.max(column)).first()[0] or 0) + 1
