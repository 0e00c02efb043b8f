"""Resolving noisy listener tags to one genre per track and artist.

The operators take *tagged tracks*: one row per track with ``track_id``, ``artist_id``,
``track_tags`` and ``artist_tags``. Tags are judged inside their row, so only the winners are
shuffled.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from earshot.functions.planning import typed_literal
from earshot.functions.text import null_to_empty_array, strip_whitespace
from earshot.operators.joins import splittable_join
from earshot.vocabulary import Vocabulary

UNKNOWN_GENRE = "unknown"


def classify_tag(lowered_tag: Column, vocabulary: Vocabulary) -> Column:
    """``blank``, ``blocked``, ``no_keyword`` or ``valid``, whichever applies first.

    Keywords match anywhere, even inside a word. Blocked tags must match whole and untrimmed.
    """
    any_keyword = "|".join(map(re.escape, vocabulary.keywords))
    has_keyword = lowered_tag.rlike(any_keyword) if vocabulary.keywords else lit(False)
    blocked = typed_literal(
        [tag.lower() for tag in vocabulary.blocked_tags], "array<string>"
    )
    return (
        when(trim(lowered_tag) == "", "blank")
        .when(array_contains(blocked, lowered_tag), "blocked")
        .when(has_keyword, "valid")
        .otherwise("no_keyword")
    )


def extract_genres(tags: Column | str, vocabulary: Vocabulary) -> Column:
    """The distinct valid tags of a list, lower-cased and trimmed of spaces."""
    lowered = transform(null_to_empty_array(tags), lambda tag: lower(tag))
    valid = F.filter(lowered, lambda tag: classify_tag(tag, vocabulary) == "valid")
    return array_distinct(transform(valid, lambda tag: trim(tag)))


def mapped_bucket(genre: Column | str, vocabulary: Vocabulary) -> Column:
    """The bucket that the vocabulary lists for a genre, or null."""
    buckets = typed_literal(dict(vocabulary.buckets), "map<string,string>")
    return try_element_at(buckets, strip_whitespace(lower(genre)))


def genre_bucket(genre: Column | str, vocabulary: Vocabulary) -> Column:
    """A genre's broad bucket. An unlisted genre is a bucket of its own."""
    return coalesce(mapped_bucket(genre, vocabulary), genre)


def _genre_sort_key(genre: Column) -> Column:
    """Sorts genres best first: the shortest name is the most general, then code-point order."""
    return struct(length(genre).alias("length"), genre.alias("genre"))


def _artist_candidates(tracks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    genre = explode(extract_genres("artist_tags", vocabulary)).alias("genre")
    return (
        tracks.filter(col("artist_id").isNotNull())
        .select("artist_id", genre)
        .distinct()
    )


def valid_tags(tracks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The candidate genres of each track, and of each artist over all of their tracks."""
    lists = array(
        *[
            struct(
                lit(level).alias("tag_level"),
                col(f"{level}_id").alias("entity_id"),
                col(f"{level}_tags").alias("tags"),
            )
            for level in ("track", "artist")
        ]
    )
    return (
        tracks.select(inline(lists))
        .filter(col("entity_id").isNotNull())
        .select(
            "tag_level",
            "entity_id",
            explode(extract_genres("tags", vocabulary)).alias("genre"),
        )
        .distinct()
    )


def artist_primary_genre(tracks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each artist's best genre and number of ``candidates``. Artists with none have no row."""
    return (
        _artist_candidates(tracks, vocabulary)
        .groupBy("artist_id")
        .agg(
            F.min(_genre_sort_key(col("genre")))["genre"].alias("genre"),
            count("*").alias("candidates"),
        )
    )


def best_genre(tags: Column | str, vocabulary: Vocabulary) -> Column:
    """The best genre in one list of tags, or null."""
    return array_min(transform(extract_genres(tags, vocabulary), _genre_sort_key))[
        "genre"
    ]


def _with_inherited_genre(judged: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the best genre among the artist tags of all tracks of each track's artist.

    The tracks are needed twice: to find each artist's best, and to receive it. Dealing them out by
    all their columns, and filtering neither use, makes both read one shuffle, so the tags are
    fetched and judged once. That is also why the artist is wrapped in an array, never null.
    """
    offered = when(isnotnull("artist_id"), best_genre("artist_tags", vocabulary))
    narrow = judged.select("track_id", "artist_id", "own", offered.alias("offered"))
    shared = narrow.repartition(*narrow.columns).withColumn(
        "artist", array("artist_id")
    )
    best = F.min(when(isnotnull("offered"), _genre_sort_key(col("offered"))))["genre"]
    return splittable_join(
        shared, shared.groupBy("artist").agg(best.alias("inherited")), "artist"
    )


def with_final_genre(
    tracks: DataFrame, vocabulary: Vocabulary, artist_genres: DataFrame | None = None
) -> DataFrame:
    """Each ``track_id`` and ``artist_id`` with a ``genre``: its own, the artist's, or unknown.

    ``genre_source`` says which: ``track``, ``artist`` or ``none``. Artists' genres are worked out
    from the same tracks unless ``artist_genres`` gives them.
    """
    judged = tracks.withColumn("own", best_genre("track_tags", vocabulary))
    if artist_genres is None:
        candidates = _with_inherited_genre(judged, vocabulary)
    else:
        inherited = artist_genres.select("artist_id", col("genre").alias("inherited"))
        candidates = splittable_join(judged, inherited, "artist_id", "left")
    source = (
        when(col("own").isNotNull(), "track")
        .when(col("inherited").isNotNull(), "artist")
        .otherwise("none")
    )
    return candidates.select(
        "track_id",
        "artist_id",
        coalesce("own", "inherited", lit(UNKNOWN_GENRE)).alias("genre"),
        source.alias("genre_source"),
    )


def combine_primary_genres(
    tracks: DataFrame, artist_genres: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """The ``genre`` of each track and of each given artist in one table; the other id is null."""
    of_tracks = with_final_genre(tracks, vocabulary, artist_genres).select(
        "track_id", "genre"
    )
    of_artists = artist_genres.select("artist_id", "genre")
    return of_tracks.unionByName(of_artists, allowMissingColumns=True)
