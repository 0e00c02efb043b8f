"""Top artists and artist discovery metrics.

The input is raw or pre-aggregated plays with ``artist_id``. Plays with a null artist are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, when

from earshot.analytics import LISTENER_KEYS
from earshot.operators.joins import splittable_join
from earshot.operators.ordering import top_per_group
from earshot.operators.plays import aggregate_plays


def _aggregate_by_artist(plays: DataFrame, *keys: str) -> DataFrame:
    return aggregate_plays(
        plays.filter(col("artist_id").isNotNull()), *keys, "artist_id"
    )


def _with_first_play_period(
    plays: DataFrame, period_col: str, by: Sequence[str]
) -> DataFrame:
    """Aggregate plays per artist and period, flagging each artist's first period as ``is_new``."""
    first_period = F.min(period_col).over(Window.partitionBy(*by, "artist_id"))
    counts = _aggregate_by_artist(plays, *by, period_col).withColumn(
        "first_heard", first_period
    )
    return counts.withColumn("is_new", col(period_col) == col("first_heard"))


def _new_artist_play_count() -> Column:
    return F.sum(when(col("is_new"), col("play_count")).otherwise(0))


def artist_first_year(plays: DataFrame, by: Sequence[str] = LISTENER_KEYS) -> DataFrame:
    """Count plays per artist and ``calendar_year``, with the year of the artist's first play."""
    return _with_first_play_period(plays, "calendar_year", by).select(
        *by,
        "artist_id",
        "calendar_year",
        col("play_count").alias("plays"),
        col("first_heard").alias("first_year_heard"),
        col("is_new").alias("is_new_artist_this_year"),
    )


def yearly_discovery(plays: DataFrame, by: Sequence[str] = LISTENER_KEYS) -> DataFrame:
    """Return play counts and shares for new and repeat artists per ``calendar_year``."""
    new_plays = _new_artist_play_count()
    total_plays = F.sum("play_count")
    return (
        _with_first_play_period(plays, "calendar_year", by)
        .groupBy(*by, "calendar_year")
        .agg(
            new_plays.alias("new_artist_plays"),
            (total_plays - new_plays).alias("repeat_artist_plays"),
            total_plays.alias("total_plays"),
            (new_plays / total_plays).alias("new_artist_share"),
            ((total_plays - new_plays) / total_plays).alias("repeat_artist_share"),
        )
    )


def monthly_discovery(plays: DataFrame, by: Sequence[str] = LISTENER_KEYS) -> DataFrame:
    """Return the number of new artists and their share of plays per ``period`` (month start)."""
    new_plays = _new_artist_play_count()
    total_plays = F.sum("play_count")
    return (
        _with_first_play_period(plays, "period", by)
        .groupBy(*by, "period")
        .agg(
            F.count("*").alias("artists"),
            count_if("is_new").alias("new_artists"),
            total_plays.alias("total_plays"),
            new_plays.alias("new_artist_plays"),
            (new_plays / total_plays).alias("new_artist_share"),
        )
    )


def top_artists_by_time(
    plays: DataFrame,
    dim_artist: DataFrame,
    by: Sequence[str] = LISTENER_KEYS,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` artists by listening time, with names from the artist dimension."""
    order_by = [desc("ms_played"), "artist_id"]
    ranked = top_per_group(
        _aggregate_by_artist(plays, *by), by, order_by, count, "artist_rank"
    )
    return splittable_join(ranked, dim_artist, "artist_id", "left").select(
        *by, "artist_rank", "artist_id", "artist_name", "ms_played", "play_count"
    )
