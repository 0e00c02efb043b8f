"""Extract music plays and their tracks from raw export records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    shiftleft,
    shiftright,
    struct,
    to_date,
    year,
)

from earshot.functions.dates import parse_iso_timestamp
from earshot.functions.planning import pushdown_barrier
from earshot.functions.text import last_segment
from earshot.operators.ordering import number_rows
from earshot.schemas import HISTORY, INPUT_ORDER, PLAY_DETAILS

# Values of reason_end: skipped with the forward button, and played to the end.
SKIP_REASON = "fwdbtn"
FINISH_REASON = "trackdone"

MEASURES = {
    "play_count": "count(*)",
    "ms_played": "sum(coalesce(ms_played, 0))",
    "skips": f"count_if(reason_end = '{SKIP_REASON}')",
}

_LOWER_BITS = 31
_LOWER_MASK = (1 << _LOWER_BITS) - 1


def _track_id() -> Column:
    # The id is never null here. Marking it non-nullable lets later joins reuse one history scan.
    return coalesce(last_segment("track_uri", ":"), lit(""))


def music_records(history: DataFrame) -> DataFrame:
    """Keep records with a track URI and add ``track_id``. Podcasts and audiobooks have no such URI."""
    return (
        history.filter(col("track_uri") != "")
        .withColumn("track_id", _track_id())
        .withColumnsRenamed(
            {
                "master_metadata_track_name": "track_name",
                "master_metadata_album_artist_name": "artist_name",
                "master_metadata_album_album_name": "album_name",
                "shuffle": "shuffled",
            }
        )
    )


def music_plays(history: DataFrame) -> DataFrame:
    """Return one typed row per music record with a valid timestamp, without deduplicating."""
    return (
        music_records(history)
        .withColumn("played_at", pushdown_barrier(parse_iso_timestamp("ts")))
        .filter(col("played_at").isNotNull())
        .select(*INPUT_ORDER, "listener_id", "track_id", "track_name", *PLAY_DETAILS)
    )


def invalid_timestamp_records(history: DataFrame) -> DataFrame:
    """Return the music records with a missing or invalid timestamp, in the raw export schema."""
    has_invalid_timestamp = (col("track_uri") != "") & parse_iso_timestamp(
        "ts"
    ).isNull()
    return history.filter(has_invalid_timestamp).select(*HISTORY)


def track_list(history: DataFrame) -> DataFrame:
    """Return :func:`unique_tracks` plus ``played``: whether the track has any valid play.

    Selecting an entire first record requires a sort, so records are first reduced by hash aggregation
    to one row per distinct set of track attributes. To allow that, the lower bits of the file and
    position are packed into one integer, and their upper bits are added to the grouping key.
    """
    upper_bits = [shiftright(name, _LOWER_BITS).alias(name) for name in INPUT_ORDER]
    file_bits, position_bits = (
        coalesce(name, lit(0)).bitwiseAND(_LOWER_MASK) for name in INPUT_ORDER
    )
    packed_order = shiftleft(file_bits.cast("bigint"), _LOWER_BITS) + position_bits
    lower_bits = shiftright("packed", _LOWER_BITS), col("packed").bitwiseAND(
        _LOWER_MASK
    )
    unpacked_order = {
        name: shiftleft(name, _LOWER_BITS) + low
        for name, low in zip(INPUT_ORDER, lower_bits)
    }
    attribute_cols = ("track_uri", "track_name", "artist_name", "album_name")
    first_record = F.min(struct(*INPUT_ORDER, *attribute_cols)).alias("first")
    any_played = bool_or("played").alias("played")
    return (
        music_records(history)
        .withColumn("played", isnotnull(parse_iso_timestamp("ts")))
        .groupBy(*attribute_cols, *upper_bits)
        .agg(F.min(packed_order).alias("packed"), any_played)
        .withColumns(unpacked_order | {"track_id": _track_id()})
        .groupBy("track_id")
        .agg(first_record, any_played)
        .selectExpr(
            "track_id",
            *[f"first.{name}" for name in (*attribute_cols, *INPUT_ORDER)],
            "played",
        )
    )


def unique_tracks(history: DataFrame) -> DataFrame:
    """Deduplicate tracks, keeping the first record in input order even if its timestamp is invalid."""
    return track_list(history).drop("played")


def first_tracks(tracks: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` tracks in input order, with ``seen_order``. 0 or None returns all."""
    if limit is not None and limit < 0:
        raise ValueError(f"The track limit must not be negative, but is {limit}.")
    numbered = number_rows(tracks, INPUT_ORDER, "seen_order")
    return numbered.filter(col("seen_order") <= limit) if limit else numbered


def is_skip() -> Column:
    """Check whether a play ended with the forward button. The exported ``skipped`` flag is unreliable."""
    return col("reason_end").eqNullSafe(SKIP_REASON)


def calendar_year() -> Column:
    """Return a play's year in UTC, as a grouping key for :func:`aggregate_plays`."""
    return year("played_at").alias("calendar_year")


def play_date() -> Column:
    """Return a play's date in UTC, as a grouping key for :func:`aggregate_plays`."""
    return to_date("played_at").alias("play_date")


def aggregate_plays(plays: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``play_count``, ``ms_played`` (nulls count as 0) and ``skips`` per key.

    Accepts individual plays or a finer-grained aggregate. Aggregating per track before joining track
    attributes prevents popular tracks from skewing the join.
    """
    if "play_count" in plays.columns:
        measures = [expr(f"sum({name}) AS {name}") for name in MEASURES]
    else:
        measures = play_measures()
    return plays.groupBy(*keys).agg(*measures)


def play_measures() -> list[Column]:
    """Return the aggregate expressions that :func:`aggregate_plays` applies to individual plays."""
    return [expr(f"{aggregate} AS {name}") for name, aggregate in MEASURES.items()]


def track_totals(plays: DataFrame) -> DataFrame:
    """Aggregate plays per track, adding ``first_play``: the input position of its first play."""
    first_play = F.min(struct(*INPUT_ORDER)).alias("first_play")
    return plays.groupBy("track_id").agg(*play_measures(), first_play)
