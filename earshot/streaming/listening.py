"""Streaming jobs that incrementally maintain listening metrics from history records.

Offline plays arrive months late and old exports years late, so any watermark would drop plays.
Late records update the affected rows instead. Each job requires its own store. See
:func:`~earshot.streaming.sink.start_stream` for the ``every`` trigger interval.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    make_dt_interval,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from earshot.analytics.sessions import (
    GAP_MINUTES,
    merge_sessions,
    build_partial_sessions,
)
from earshot.analytics.volume import ROLLING_DAYS
from earshot.operators.genres import UNKNOWN_GENRE
from earshot.operators.joins import splittable_join
from earshot.operators.plays import music_plays, play_date, aggregate_plays
from earshot.sources.scratch import Scratch
from earshot.sources.store import Transaction, Snapshot, TableStore
from earshot.streaming.sink import KeyedTable, start_stream

_TOTALS = {"play_count": "bigint", "ms_played": "bigint"}

DAILY_LISTENING = KeyedTable(
    "daily_listening",
    ("listener_id", "play_date"),
    {"listener_id": "bigint", "play_date": "date", **_TOTALS, "skips": "bigint"},
)
GENRE_WINDOWS = KeyedTable(
    "genre_windows",
    ("last_date", "genre_name"),
    {"last_date": "date", "genre_name": "string", **_TOTALS},
)
SESSIONS = KeyedTable(
    "sessions",
    ("listener_id", "session_start"),
    {
        "listener_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        **_TOTALS,
    },
)
HEARD_ARTISTS = KeyedTable(
    "heard_artists",
    ("listener_id", "artist_id"),
    {
        "listener_id": "bigint",
        "artist_id": "string",
        "first_played_at": "timestamp_ntz",
        "last_played_at": "timestamp_ntz",
        "first_track_id": "string",
        "play_count": "bigint",
    },
)

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def follow_daily_listening(
    history: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain :data:`DAILY_LISTENING`: daily play count, play time and skips per listener.

    This is the largest aggregate, so it is held in Spark's state store and micro-batches never
    read the table. Unless the session sets a provider, RocksDB is used, which spills to disk.
    """
    conf = history.sparkSession.conf
    configured_provider = conf.get(_STATE_STORE, None)
    conf.set(_STATE_STORE, configured_provider or _ROCKSDB)
    try:
        daily_totals = aggregate_plays(music_plays(history), "listener_id", play_date())
        return start_stream(
            daily_totals,
            store,
            lambda batch_df, txn: DAILY_LISTENING.upsert(txn, batch_df),
            every,
            "update",
        )
    finally:
        if not configured_provider:
            conf.unset(_STATE_STORE)


def follow_genre_windows(
    history: DataFrame,
    track_genres: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain :data:`GENRE_WINDOWS`: rolling 30-day play totals per known genre and end date.

    Each micro-batch is pre-aggregated by genre and day before being exploded into 30 windows.
    """
    known_genres = track_genres.filter(col("genre") != UNKNOWN_GENRE)
    genres = known_genres.select("track_id", col("genre").alias("genre_name"))
    last_date = explode(sequence("play_date", date_add("play_date", ROLLING_DAYS - 1)))

    def sum_totals(windows: DataFrame) -> DataFrame:
        return windows.groupBy(*GENRE_WINDOWS.key).agg(
            *[F.sum(c).alias(c) for c in _TOTALS]
        )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        daily_by_track = aggregate_plays(music_plays(batch_df), "track_id", play_date())
        daily_by_genre = aggregate_plays(
            splittable_join(daily_by_track, genres, "track_id"),
            "genre_name",
            "play_date",
        )
        windows = daily_by_genre.select(
            last_date.alias("last_date"), "genre_name", *_TOTALS
        )
        GENRE_WINDOWS.merge(txn, windows, sum_totals)

    return start_stream(history, store, process_batch, every)


def _find_adjacent_sessions(
    partial_sessions: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return stored sessions within one session gap of each listener's range of new plays."""
    gap = make_dt_interval(mins=lit(GAP_MINUTES))
    time_ranges = partial_sessions.groupBy("listener_id").agg(
        (F.min("session_start") - gap).alias("since"),
        (F.max("session_end") + gap).alias("until"),
    )
    return (
        SESSIONS.read(snapshot, among=time_ranges.select("listener_id"))
        .join(time_ranges, "listener_id")
        .filter("session_end >= since AND session_start <= until")
        .drop("since", "until")
    )


def follow_sessions(
    history: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain :data:`SESSIONS`. A late play can extend a session or merge two sessions.

    Stored sessions are merged with new plays as whole intervals, so old plays are never reread.
    Only changed sessions are upserted, and sessions superseded by a merge are deleted.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        partial_sessions = build_partial_sessions(music_plays(batch_df))
        if not txn.saves(SESSIONS.name):
            SESSIONS.upsert(txn, merge_sessions(partial_sessions))
            return
        with Scratch(batch_df.sparkSession) as scratch:
            partial_sessions = scratch.keep(partial_sessions)
            existing = scratch.keep(_find_adjacent_sessions(partial_sessions, txn))
            merged = scratch.keep(
                merge_sessions(partial_sessions.unionByName(existing))
            )
            superseded = existing.join(merged, list(SESSIONS.key), "left_anti")
            SESSIONS.upsert(
                txn, merged.join(existing, merged.columns, "left_anti"), superseded
            )

    return start_stream(history, store, process_batch, every)


def follow_artist_discovery(
    history: DataFrame,
    track_artists: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain :data:`HEARD_ARTISTS`: first and last play times per listener and artist."""

    def aggregate_artist_plays(df: DataFrame) -> DataFrame:
        first_play = F.min(struct("first_played_at", "first_track_id"))
        return df.groupBy(*HEARD_ARTISTS.key).agg(
            first_play["first_played_at"].alias("first_played_at"),
            F.max("last_played_at").alias("last_played_at"),
            first_play["first_track_id"].alias("first_track_id"),
            F.sum("play_count").alias("play_count"),
        )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        track_plays = (
            music_plays(batch_df)
            .groupBy("listener_id", "track_id")
            .agg(
                F.min("played_at").alias("first_played_at"),
                F.max("played_at").alias("last_played_at"),
                count("*").alias("play_count"),
            )
        )
        with_artists = splittable_join(track_plays, track_artists, "track_id")
        artist_plays = with_artists.withColumnRenamed("track_id", "first_track_id")
        HEARD_ARTISTS.merge(txn, artist_plays, aggregate_artist_plays)

    return start_stream(history, store, process_batch, every)
