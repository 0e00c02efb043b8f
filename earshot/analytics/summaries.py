"""Multi-metric summaries: a listener's year in review and the dashboard cube."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    unix_date,
    when,
    year,
)

from earshot.analytics import LISTENER_KEYS
from earshot.operators.genres import UNKNOWN_GENRE, genre_bucket
from earshot.operators.joins import splittable_join
from earshot.operators.plays import MEASURES, calendar_year, play_date, aggregate_plays
from earshot.vocabulary import Vocabulary

CUBE_LABELS = ("year_label", "bucket_label", "offline_label")


def daily_streaks(plays: DataFrame, by: Sequence[str] = LISTENER_KEYS) -> DataFrame:
    """Compute the number of active days and the longest streak of consecutive ones per year."""
    year_keys = [*by, "calendar_year"]
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its id.
    row_number = F.row_number().over(
        Window.partitionBy(*year_keys).orderBy("play_date")
    )
    return (
        plays.select(*by, calendar_year(), play_date())
        .distinct()
        .withColumn("run", unix_date("play_date") - row_number)
        .groupBy(*year_keys, "run")
        .count()
        .groupBy(*year_keys)
        .agg(
            F.sum("count").alias("active_days"), F.max("count").alias("longest_streak")
        )
    )


def year_summary(
    plays: DataFrame, track_genres: DataFrame, by: Sequence[str] = LISTENER_KEYS
) -> DataFrame:
    """Summarize each year's totals, distinct counts, longest streak, top artist and top genre.

    Artists are ranked by listening time and genres by play count.
    """
    year_keys = [*by, "calendar_year"]
    per_track = aggregate_plays(plays, *by, calendar_year(), "track_id")
    subtotals = (
        splittable_join(per_track, track_genres, "track_id")
        .groupingSets(
            [[*year_keys, "artist_id"], [*year_keys, "genre"]],
            *year_keys,
            "artist_id",
            "genre",
        )
        .agg(
            F.sum("play_count").alias("play_count"),
            F.sum("ms_played").alias("ms_played"),
            count("*").alias("tracks"),
        )
    )

    def yearly_total(measure: str) -> Column:
        """Sum the genre subtotals. Each track has exactly one genre, so this is the year total."""
        return F.sum(when(col("genre").isNotNull(), col(measure))).alias(measure)

    def argmax(column: str, measure: str, condition: Column) -> Column:
        return F.min(when(condition, struct(-col(measure), column)))[column]

    totals = subtotals.groupBy(*year_keys).agg(
        *map(yearly_total, ("play_count", "ms_played", "tracks")),
        count("artist_id").alias("artists"),
        argmax("artist_id", "ms_played", col("artist_id").isNotNull()).alias(
            "top_artist_id"
        ),
        argmax("genre", "play_count", col("genre") != UNKNOWN_GENRE).alias("top_genre"),
    )
    return totals.join(daily_streaks(plays, by), year_keys).select(
        *year_keys,
        *("play_count", "ms_played", "tracks", "artists"),
        *("active_days", "longest_streak", "top_artist_id", "top_genre"),
    )


def dashboard_cube(
    plays: DataFrame, track_genres: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build a cube of measures by year, genre bucket and offline status; a null label means "all".

    Distinct counts are not additive, so plays are first reduced to one row per (cell, track) and
    one per (cell, listener). Only those rows are expanded across the cube's grouping sets.
    """
    genre = col("genre")
    bucket = when(genre == UNKNOWN_GENRE, genre).otherwise(
        genre_bucket(genre, vocabulary)
    )
    per_track = aggregate_plays(
        plays,
        year("played_at").cast("string").alias("year_label"),
        coalesce(col("offline").cast("string"), lit("unknown")).alias("offline_label"),
        "listener_id",
        "track_id",
    )
    labelled = splittable_join(
        per_track,
        track_genres.select("track_id", bucket.alias("bucket_label")),
        "track_id",
    )
    id_cols = ("track_id", "listener_id")
    sums = [F.sum(name).alias(name) for name in MEASURES]
    grouping_sets = [
        list(dims) for size in range(4) for dims in combinations(CUBE_LABELS, size)
    ]
    per_id = (
        labelled.groupingSets(
            [[*CUBE_LABELS, id_col] for id_col in id_cols], *CUBE_LABELS, *id_cols
        )
        .agg(*sums)
        .groupingSets(
            [[*dims, *id_cols] for dims in grouping_sets], *CUBE_LABELS, *id_cols
        )
        .agg(*sums)
    )
    is_track_row = col("track_id").isNotNull()
    return per_id.groupBy(*CUBE_LABELS).agg(
        *[F.sum(when(is_track_row, col(name))).alias(name) for name in MEASURES],
        count("track_id").alias("tracks"),
        count("listener_id").alias("listeners"),
    )
