"""Build reports from the warehouse, primarily the data for the dashboard's six charts."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    inline,
    lit,
    struct,
    to_date,
    transform,
)

from earshot.analytics import artists, genres, volume
from earshot.functions.dates import date_key, hour_label, month_start
from earshot.operators.joins import splittable_join
from earshot.operators.plays import is_skip, aggregate_plays
from earshot.plans.warehouse import FACT, FACT_PARTITION
from earshot.sources.scratch import materialize
from earshot.sources.store import Snapshot, TableStore
from earshot.vocabulary import Vocabulary

CHART_POINTS = "chart_points"
CHARTS = ("monthly", "heatmap", "top_genres", "entropy", "discovery", "daily")


def _point_struct(series: Column, series_order: Column, amount: Column) -> Column:
    return struct(
        series.alias("series"),
        series_order.alias("series_order"),
        amount.cast("double").alias("amount"),
    )


def _columns_to_points(*column_names: str) -> Column:
    """Build an array with one chart point per named column."""
    return array(
        *[
            _point_struct(lit(name), lit(i), col(name))
            for i, name in enumerate(column_names)
        ]
    )


def _build_chart(
    name: str, rows: DataFrame, label: Column, order: Column, points: Column
) -> DataFrame:
    """Explode ``points`` into one row per point, placed on the x axis by ``label`` and ``order``."""
    return rows.select(
        lit(name).alias("chart"),
        label.cast("string").alias("x_label"),
        order.alias("x_order"),
        inline(points),
    )


def _daily_genre_totals(plays: DataFrame) -> DataFrame:
    """Aggregate plays per day and genre, materializing the result for reuse by four of the charts."""
    day = to_date("played_at").cast("timestamp_ntz").alias("played_at")
    totals = plays.groupBy("calendar_year", day, "genre_id").agg(
        count("*").alias("play_count"),
        F.sum("ms_played").alias("ms_played"),
        count_if(is_skip()).alias("skips"),
    )
    return materialize(totals)


def _volume_charts(plays: DataFrame, daily_totals: DataFrame) -> Iterator[DataFrame]:
    monthly_totals = volume.monthly_listening(daily_totals, by=())
    monthly_points = _columns_to_points("play_count", "minutes_listened")
    yield _build_chart(
        "monthly",
        monthly_totals,
        date_format("period", "yyyy-MM"),
        date_key("period"),
        monthly_points,
    )

    heatmap = volume.weekday_hour_pivot(plays, by=())
    hourly_minutes = array(*volume.HOUR_COLUMNS)
    hourly_points = transform(
        hourly_minutes,
        lambda minutes, hour: _point_struct(hour_label(hour), hour, minutes),
    )
    yield _build_chart(
        "heatmap", heatmap, col("weekday_name"), col("weekday_order"), hourly_points
    )

    daily_plays = volume.rolling_daily_plays(daily_totals, by=())
    daily_points = _columns_to_points("track_count", "rolling_30d")
    yield _build_chart(
        "daily", daily_plays, col("play_date"), date_key("play_date"), daily_points
    )


def _taste_charts(
    plays: DataFrame, yearly_totals: DataFrame, vocabulary: Vocabulary
) -> Iterator[DataFrame]:
    year = col("calendar_year")
    genre_points = array(
        _point_struct(col("genre_bucket"), -col("bucket_rank"), col("pct"))
    )
    yield _build_chart(
        "top_genres",
        genres.top_buckets(yearly_totals, vocabulary, by=()),
        year,
        year,
        genre_points,
    )
    yield _build_chart(
        "entropy",
        genres.genre_entropy(yearly_totals, by=()),
        year,
        year,
        _columns_to_points("genre_entropy"),
    )

    discovery_points = _columns_to_points("new_artist_share", "repeat_artist_share")
    yield _build_chart(
        "discovery",
        artists.yearly_discovery(plays, by=()),
        year,
        year,
        discovery_points,
    )


def chart_points(
    warehouse: Snapshot, vocabulary: Vocabulary, listener_id: int | None = None
) -> DataFrame:
    """Return the data points of all charts, for one listener or for all listeners combined."""
    plays = warehouse.read(FACT).withColumnRenamed(FACT_PARTITION, "calendar_year")
    if listener_id is not None:
        plays = plays.filter(col("listener_id") == listener_id)
    daily_totals = _daily_genre_totals(plays)
    genre_names = warehouse.read("dim_genre").withColumnRenamed("genre_name", "genre")
    yearly_totals = splittable_join(
        aggregate_plays(daily_totals, "calendar_year", "genre_id"),
        genre_names,
        "genre_id",
    )
    charts = [
        *_volume_charts(plays, daily_totals),
        *_taste_charts(plays, yearly_totals, vocabulary),
    ]
    return reduce(DataFrame.union, charts)


def write_report(
    warehouse: TableStore,
    output: TableStore,
    vocabulary: Vocabulary = Vocabulary(),
    listener_id: int | None = None,
) -> DataFrame:
    """Publish the ``chart_points`` table and return it, read back from storage."""
    points = chart_points(warehouse.snapshot(), vocabulary, listener_id)
    return output.save(CHART_POINTS, points)


def read_chart(output: TableStore, chart: str) -> DataFrame:
    """Read one chart's points in display order: by time, weekday (Sunday first) or ascending share."""
    if chart not in CHARTS:
        raise ValueError(f"Unknown chart {chart!r}; choose from {', '.join(CHARTS)}.")
    points = output.read(CHART_POINTS).filter(col("chart") == chart)
    return points.orderBy("x_order", "series_order").select(
        "x_label", "series", "amount"
    )


def genres_by_month(warehouse: Snapshot) -> DataFrame:
    """Aggregate plays, listening time and distinct tracks, artists and listeners per month and genre."""
    plays = warehouse.read(FACT).withColumn("period", month_start("played_at"))
    group_cols = ["period", "genre_id"]
    grouped_tracks = aggregate_plays(
        plays, *group_cols, "track_id", "artist_id"
    ).groupBy(group_cols)
    play_totals = grouped_tracks.agg(
        F.sum("play_count").alias("play_count"),
        F.sum("ms_played").alias("ms_played"),
        count_distinct("track_id").alias("tracks"),
        count_distinct("artist_id").alias("artists"),
    )
    listener_counts = plays.groupBy(group_cols).agg(
        count_distinct("listener_id").alias("listeners")
    )
    monthly_totals = play_totals.join(listener_counts, group_cols)
    return splittable_join(
        monthly_totals, warehouse.read("dim_genre"), "genre_id"
    ).select(
        "period",
        "genre_name",
        "play_count",
        "ms_played",
        "tracks",
        "artists",
        "listeners",
    )
