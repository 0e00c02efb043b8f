"""Engagement and mood metrics: skip rates, completion, valence and energy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from earshot.analytics import LISTENER_KEYS
from earshot.operators.dimensions import UNKNOWN_NAME
from earshot.operators.joins import salted_join, splittable_join
from earshot.operators.plays import (
    FINISH_REASON,
    calendar_year,
    is_skip,
    aggregate_plays,
)
from earshot.operators.staging import conform
from earshot.schemas import DIM_TRACK, INPUT_ORDER, select_fields

MOOD_FEATURES = ("valence", "energy")


def _skip_metrics() -> list[Column]:
    plays, skips = F.sum("play_count"), F.sum("skips")
    return [
        plays.alias("play_count"),
        skips.alias("skips"),
        (skips / plays).alias("skip_rate"),
    ]


def skip_rates(plays: DataFrame, *keys: str) -> DataFrame:
    """Compute the skip rate per key: the share of plays ended by the forward button."""
    skip_rate = (col("skips") / col("play_count")).alias("skip_rate")
    return aggregate_plays(plays, *keys).select(*keys, "play_count", "skips", skip_rate)


def artist_skip_rates(track_totals: DataFrame) -> DataFrame:
    """Compute skip rates per artist from track totals with catalog attributes.

    Each artist's name is taken from their earliest play.
    """
    earliest_name = F.min(struct("first_play", "artist_name"))["artist_name"]
    return (
        track_totals.filter(col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            coalesce(earliest_name, lit(UNKNOWN_NAME)).alias("artist_name"),
            *_skip_metrics(),
        )
    )


def track_engagement(
    plays: DataFrame, tracks: DataFrame, play_key: Sequence[str] = INPUT_ORDER
) -> DataFrame:
    """Compute distinct listeners, play, finish and skip counts, and mean completion per track.

    ``tracks`` provides ``duration_ms``; ``play_key`` identifies a play and is used to salt the join.
    """
    durations = tracks.select("track_id", "duration_ms").filter("duration_ms > 0")
    duration = col("duration_ms")
    clamped_ms = when(col("ms_played") < 0, 0).when(
        col("ms_played") > duration, duration
    )
    clamped_ms = clamped_ms.otherwise(col("ms_played"))
    return (
        salted_join(plays, durations, "track_id", spread_by=play_key)
        .groupBy("track_id")
        .agg(
            count("*").alias("play_count"),
            count_distinct("listener_id").alias("listeners"),
            count_if(col("reason_end") == FINISH_REASON).alias("finished"),
            count_if(is_skip()).alias("skips"),
            (avg(clamped_ms) / F.max(duration)).alias("mean_completion"),
        )
    )


def mood_by_year(
    plays: DataFrame, tracks: DataFrame, by: Sequence[str] = LISTENER_KEYS
) -> DataFrame:
    """Compute play-weighted mean valence and energy per year, with year-over-year changes.

    Features in ``tracks`` are cast to the warehouse's precision, which keeps the sums exact.
    """
    features = conform(tracks, select_fields(DIM_TRACK, "track_id", *MOOD_FEATURES))
    play_count = col("play_count")
    prev_year_window = (
        Window.partitionBy(*by).orderBy("calendar_year").rangeBetween(-1, -1)
    )

    def weighted_mean(feature: str) -> Column:
        non_null_plays = F.sum(when(col(feature).isNotNull(), play_count))
        weighted_sum = F.sum(col(feature) * play_count).cast("double")
        return (weighted_sum / non_null_plays).alias(f"mean_{feature}")

    def yoy_change(feature: str) -> Column:
        yearly_mean = col(f"mean_{feature}")
        return (yearly_mean - F.max(yearly_mean).over(prev_year_window)).alias(
            f"{feature}_change"
        )

    return (
        splittable_join(
            aggregate_plays(plays, *by, calendar_year(), "track_id"),
            features,
            "track_id",
            "left",
        )
        .groupBy(*by, "calendar_year")
        .agg(F.sum(play_count).alias("play_count"), *map(weighted_mean, MOOD_FEATURES))
        .select("*", *map(yoy_change, MOOD_FEATURES))
    )
