"""Descriptive analytics computed directly from the play history and the caches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofweek, hour

from earshot.analytics import (
    artists,
    engagement,
    genres,
    phases,
    sessions,
    sketches,
    summaries,
    volume,
)
from earshot.dataset import Dataset
from earshot.functions.dates import month_start, weekday_name
from earshot.operators.dimensions import dim_artist
from earshot.operators.enrichment import select_by_track_id
from earshot.operators.plays import calendar_year
from earshot.sources.store import TableStore


def _yearly_genre_totals(data: Dataset) -> DataFrame:
    return data.genre_tally("listener_id", calendar_year())


def _yearly_artist_totals(data: Dataset) -> DataFrame:
    return data.artist_tally("listener_id", calendar_year())


def monthly_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays and minutes per listener and month."""
    return volume.monthly_listening(Dataset(spark, data_dir).plays)


def minutes_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap detail rows: whole minutes per listener and timestamp, with hour and weekday."""
    minutes = volume.minutes_by_instant(Dataset(spark, data_dir).plays)
    return minutes.withColumns(
        {
            "play_hour": hour("played_at"),
            "weekday_name": weekday_name(dayofweek("played_at")),
        }
    )


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each listener's minutes by weekday and hour for a heatmap."""
    return volume.weekday_hour_pivot(Dataset(spark, data_dir).plays)


def daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily play counts across all listeners, including days with no plays."""
    daily_counts = volume.daily_plays(Dataset(spark, data_dir).plays, by=())
    return volume.fill_daily_gaps(daily_counts, by=())


def rolling_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's gap-filled daily play counts with a 30-day rolling mean."""
    return volume.rolling_daily_plays(Dataset(spark, data_dir).plays)


def offline_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offline and online listening by hour of day."""
    return volume.offline_patterns(Dataset(spark, data_dir).plays)


def listening_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each listener's months into three phases by listening volume."""
    return phases.segment_listening_phases(Dataset(spark, data_dir).plays)


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, splitting on gaps of more than 30 minutes."""
    return sessions.listening_sessions(Dataset(spark, data_dir).plays)


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of listening time per session in five-minute bins."""
    return sessions.session_length_distribution(listening_sessions(spark, data_dir))


def genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of listening per listener and year."""
    return genres.genre_share(_yearly_genre_totals(Dataset(spark, data_dir)))


def bucket_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre bucket's share of listening per listener and year."""
    data = Dataset(spark, data_dir)
    return genres.bucket_share(_yearly_genre_totals(data), data.vocabulary)


def top_genres_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played genre buckets per listener and year."""
    data = Dataset(spark, data_dir)
    return genres.top_buckets(_yearly_genre_totals(data), data.vocabulary)


def genre_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entropy of the genre distribution, in bits, per listener and year."""
    return genres.genre_entropy(_yearly_genre_totals(Dataset(spark, data_dir)))


def genre_shift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year change in each listener's genre bucket distribution."""
    data = Dataset(spark, data_dir)
    return genres.genre_shift(_yearly_genre_totals(data), data.vocabulary)


def artist_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays per listener, artist and year, with the year the artist was first played."""
    return artists.artist_first_year(_yearly_artist_totals(Dataset(spark, data_dir)))


def artist_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listener's yearly plays between new and previously played artists."""
    return artists.yearly_discovery(_yearly_artist_totals(Dataset(spark, data_dir)))


def monthly_artist_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's monthly artist discovery rate."""
    period = month_start("played_at").alias("period")
    return artists.monthly_discovery(
        Dataset(spark, data_dir).artist_tally("listener_id", period)
    )


def top_artists_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top ten artists by listening time."""
    data = Dataset(spark, data_dir)
    artist_names = dim_artist(data.catalogued_totals)
    return artists.top_artists_by_time(data.artist_tally("listener_id"), artist_names)


def skip_rate_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-button skip rate per artist."""
    return engagement.artist_skip_rates(Dataset(spark, data_dir).catalogued_totals)


def skip_rate_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-button skip rate per genre, including the unknown genre."""
    rates = engagement.skip_rates(Dataset(spark, data_dir).genre_tally(), "genre")
    return rates.withColumnRenamed("genre", "genre_name")


def track_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each track played, with its completion and skip rates."""
    data = Dataset(spark, data_dir)
    return engagement.track_engagement(
        data.plays, select_by_track_id(data.catalog, "duration_ms")
    )


def mood_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean valence and energy per listener and year, with year-over-year changes."""
    data = Dataset(spark, data_dir)
    return engagement.mood_by_year(
        data.plays, select_by_track_id(data.features, "features.*")
    )


def listener_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a year-in-review summary for every listener."""
    data = Dataset(spark, data_dir)
    return summaries.year_summary(data.plays, data.track_genres)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cube of dashboard measures by year, bucket and offline flag, with all subtotals."""
    data = Dataset(spark, data_dir)
    cube = summaries.dashboard_cube(data.plays, data.track_genres, data.vocabulary)
    return TableStore.temporary(spark).save("dashboard_cube", cube)


def approx_listening_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct listeners, tracks and artists."""
    data = Dataset(spark, data_dir)
    monthly = sketches.monthly_reach_sketches(data.plays, data.track_artists)
    return sketches.estimate_listening_reach(
        TableStore.temporary(spark).save("monthly_reach", monthly)
    )


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate play length quantiles per genre."""
    data = Dataset(spark, data_dir)
    return sketches.play_length_quantiles(data.plays, data.track_genres)


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's most played tracks, with count error at most 0.1% of that year's plays."""
    return sketches.estimate_top_tracks(Dataset(spark, data_dir).plays)
