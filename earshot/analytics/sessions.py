"""Sessionization: group plays into listening sessions separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    make_dt_interval,
)

from earshot.analytics import LISTENER_KEYS
from earshot.functions.dates import epoch_seconds
from earshot.functions.numbers import MS_PER_MINUTE, integer_divide

GAP_MINUTES = 30


def _merge_intervals(
    intervals: DataFrame, by: Sequence[str], group_col: str
) -> DataFrame:
    merged = intervals.groupBy(*by, group_col).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("play_count").alias("play_count"),
        F.sum("ms_played").alias("ms_played"),
    )
    return merged.drop(group_col)


def build_partial_sessions(
    plays: DataFrame, by: Sequence[str] = LISTENER_KEYS, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate plays into tumbling windows of ``gap_minutes``, using the session schema.

    No gap within a window is long enough to end a session, so the final sessions are unaffected.
    The default gap yields at most 48 rows per listener per day, even for a skewed account that
    holds a third of all plays.
    """
    played_at = col("played_at")
    play_intervals = plays.select(
        *by,
        floor(epoch_seconds(played_at) / (gap_minutes * 60)).alias("slot"),
        played_at.alias("session_start"),
        played_at.alias("session_end"),
        lit(1).alias("play_count"),
        coalesce("ms_played", lit(0)).alias("ms_played"),
    )
    return _merge_intervals(play_intervals, by, "slot")


def merge_sessions(
    partial_sessions: DataFrame,
    by: Sequence[str] = LISTENER_KEYS,
    gap_minutes: int = GAP_MINUTES,
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap_minutes`` apart."""
    time_window = Window.partitionBy(*by).orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = col("session_start") - prev_max_end
    numbered = partial_sessions.withColumn(
        "opens", gap > make_dt_interval(mins=lit(gap_minutes))
    )
    numbered = numbered.withColumn("session_no", count_if("opens").over(time_window))
    return _merge_intervals(numbered, by, "session_no")


def listening_sessions(
    plays: DataFrame, by: Sequence[str] = LISTENER_KEYS, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Return one row per session. A gap of over ``gap_minutes`` between plays starts a new one."""
    return merge_sessions(
        build_partial_sessions(plays, by, gap_minutes), by, gap_minutes
    )


def session_length_distribution(sessions: DataFrame, bin_minutes: int = 5) -> DataFrame:
    """Build a histogram of sessions by actual listening time, with each bin's share of sessions."""
    listened_ms = greatest("ms_played", lit(0))
    from_minutes = (
        integer_divide(listened_ms, bin_minutes * MS_PER_MINUTE) * bin_minutes
    )
    bins = sessions.groupBy(from_minutes.alias("from_minutes")).agg(
        count("*").alias("sessions"), F.sum("play_count").alias("play_count")
    )
    # An unpartitioned window is safe: bin count grows only with the square root of listening time.
    total_sessions = F.sum("sessions").over(Window.partitionBy())
    return bins.withColumn("session_share", col("sessions") / total_sessions)
