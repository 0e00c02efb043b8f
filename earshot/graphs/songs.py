"""Entity resolution that groups relinked and reissued tracks into songs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    when,
)

from earshot.graphs.components import connected_components
from earshot.operators.enrichment import select_by_track_id
from earshot.operators.joins import splittable_join
from earshot.operators.plays import aggregate_plays


def track_identity_groups(catalog: DataFrame, plays: DataFrame) -> DataFrame:
    """Return each catalog track's ``song_id``, with the song's track and play counts.

    Two tracks match if the catalog returned one's id for the other or the same id for both, or if
    they have the same artist and case-insensitive title. Matches are transitive.
    """
    has_artist_and_title = col("artist_id").isNotNull() & (col("track_name") != "")
    match_keys = array(
        array("track_id"),
        when(col("returned_id") != col("track_id"), array("returned_id")),
        when(has_artist_and_title, array("artist_id", lower("track_name"))),
    )
    memberships = select_by_track_id(
        catalog, "returned_id", "artist_id", "track_name"
    ).select("track_id", explode(array_compact(match_keys)).alias("link"))
    songs = connected_components(
        select_by_track_id(catalog), memberships, "track_id", "song_id"
    )
    totals = (
        songs.join(aggregate_plays(plays, "track_id"), "track_id", "left")
        .groupBy("song_id")
        .agg(
            count("*").alias("song_tracks"),
            coalesce(F.sum("play_count"), lit(0)).alias("song_plays"),
        )
    )
    with_totals = splittable_join(songs, totals, "song_id")
    return with_totals.select("track_id", "song_id", "song_tracks", "song_plays")
