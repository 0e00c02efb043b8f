"""Listening volume by month, day, weekday and hour, all in UTC."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    dayofweek,
    explode,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    month,
    row_number,
    sequence,
    size,
    struct,
    year,
)

from earshot.analytics import LISTENER_KEYS
from earshot.functions.dates import month_start, weekday_name
from earshot.functions.numbers import MS_PER_MINUTE, divide_and_round, integer_divide
from earshot.operators.plays import play_date, aggregate_plays

HOUR_COLUMNS = tuple(f"h{hour:02d}" for hour in range(24))
ROLLING_DAYS = 30


def monthly_listening(plays: DataFrame, by: Sequence[str] = LISTENER_KEYS) -> DataFrame:
    """Compute plays and minutes per month. Minutes are null if every ``ms_played`` is null.

    Accepts raw plays or pre-aggregated rows with a ``play_count`` column.
    """
    play_count = F.sum("play_count") if "play_count" in plays.columns else count("*")
    minutes = divide_and_round(F.sum("ms_played"), lit(MS_PER_MINUTE))
    return (
        plays.groupBy(*by, month_start("played_at").alias("period"))
        .agg(play_count.alias("play_count"), minutes.alias("minutes_listened"))
        .withColumns(
            {"calendar_year": year("period"), "calendar_month": month("period")}
        )
        .select(
            *by,
            "calendar_year",
            "calendar_month",
            "period",
            "play_count",
            "minutes_listened",
        )
    )


def minutes_by_instant(
    plays: DataFrame, by: Sequence[str] = LISTENER_KEYS
) -> DataFrame:
    """Compute whole minutes listened per distinct ``played_at``. A total of 59 seconds gives 0."""
    minutes = integer_divide(col("ms_played"), MS_PER_MINUTE).alias("minutes_listened")
    return aggregate_plays(plays, *by, "played_at").select(*by, "played_at", minutes)


def weekday_hour_pivot(
    plays: DataFrame, by: Sequence[str] = LISTENER_KEYS, exact: bool = False
) -> DataFrame:
    """Pivot minutes listened into seven weekday rows, starting on Sunday, with a column per hour.

    By default each cell sums :func:`minutes_by_instant`; ``exact`` keeps fractional minutes.
    """
    if exact:
        with_minutes = plays.withColumn(
            "minutes_listened", col("ms_played") / MS_PER_MINUTE
        )
    else:
        with_minutes = minutes_by_instant(plays, by)
    hour_of_week = (dayofweek("played_at") - 1) * 24 + F.hour("played_at")
    cells = with_minutes.groupBy(*by, hour_of_week.alias("cell")).agg(
        F.sum("minutes_listened").alias("n")
    )
    week_maps = cells.groupBy(*by).agg(
        map_from_entries(collect_list(struct("cell", "n"))).alias("week")
    )
    hour_exprs = [
        f"coalesce(try_element_at(week, (weekday_order - 1) * 24 + {hour}), 0) as {name}"
        for hour, name in enumerate(HOUR_COLUMNS)
    ]
    return (
        week_maps.filter(size("week") > 0)
        .withColumn("weekday_order", explode(sequence(lit(1), lit(7))))
        .withColumn("weekday_name", weekday_name(col("weekday_order")))
        .selectExpr(*by, "weekday_order", "weekday_name", *hour_exprs)
    )


def daily_plays(plays: DataFrame, by: Sequence[str] = LISTENER_KEYS) -> DataFrame:
    """Count plays per active day. ``track_count`` counts plays, not distinct tracks."""
    return aggregate_plays(plays, *by, play_date()).selectExpr(
        *by, "play_date", "play_count AS track_count"
    )


def fill_daily_gaps(
    daily_counts: DataFrame, by: Sequence[str] = LISTENER_KEYS
) -> DataFrame:
    """Zero-fill missing dates between the first and last date of :func:`daily_plays` output."""
    day = col("active_day")
    next_active_day = lead(day).over(Window.partitionBy(*by).orderBy(day))
    return (
        daily_counts.withColumnRenamed("play_date", "active_day")
        .withColumn("last_silent_day", coalesce(date_sub(next_active_day, 1), day))
        .withColumn("play_date", explode(sequence(day, "last_silent_day")))
        .selectExpr(
            *by,
            "play_date",
            "if(play_date = active_day, track_count, 0) AS track_count",
        )
    )


def rolling_daily_plays(
    plays: DataFrame, by: Sequence[str] = LISTENER_KEYS
) -> DataFrame:
    """Compute zero-filled daily plays and their 30-day rolling mean. Early days use partial windows.

    Each window partition holds one row per calendar day, regardless of the listener's play volume.
    """
    date_window = Window.partitionBy(*by).orderBy("play_date")
    running_total = F.sum("track_count").over(
        date_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rolling_sum = col("so_far") - lag("so_far", ROLLING_DAYS, 0).over(date_window)
    window_size = least(row_number().over(date_window), lit(ROLLING_DAYS))
    cumulative = fill_daily_gaps(daily_plays(plays, by), by).withColumn(
        "so_far", running_total
    )
    return cumulative.withColumn("rolling_30d", rolling_sum / window_size).drop(
        "so_far"
    )


def offline_patterns(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute plays, minutes and skip rate by hour of day and ``offline`` (true, false or null)."""
    return aggregate_plays(
        plays, *by, "offline", F.hour("played_at").alias("play_hour")
    ).select(
        *by,
        "offline",
        "play_hour",
        "play_count",
        (col("ms_played") / MS_PER_MINUTE).alias("minutes_listened"),
        (col("skips") / col("play_count")).alias("skip_rate"),
    )
