"""Sketch-based approximations of metrics that need a large shuffle to compute exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from earshot.functions.dates import month_start
from earshot.operators.joins import salted_join
from earshot.operators.plays import calendar_year
from earshot.schemas import INPUT_ORDER

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_REACH_COLUMNS = {
    "listeners": "listener_id",
    "tracks": "track_id",
    "artists": "artist_id",
}

QUANTILES = {"p10_ms": 0.1, "p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# Each year's sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def _hll_sketch(name: str) -> Column:
    """Build an HLL sketch of hashed ids, since HLL ignores empty strings, which are valid ids."""
    id_col = _REACH_COLUMNS[name]
    return hll_sketch_agg(
        when(isnotnull(id_col), xxhash64(id_col)), _HLL_LG_CONFIG_K
    ).alias(name)


def monthly_reach_sketches(plays: DataFrame, track_artists: DataFrame) -> DataFrame:
    """Compute the exact play count and HLL sketches of listeners, tracks and artists per month.

    Only distinct (month, track) pairs are joined to artists, which avoids shuffling raw plays.
    """
    with_period = plays.withColumn("period", month_start("played_at"))
    monthly = with_period.groupBy("period").agg(
        count("*").alias("play_count"), _hll_sketch("listeners"), _hll_sketch("tracks")
    )
    monthly_tracks = with_period.select("period", "track_id").distinct()
    with_artists = monthly_tracks.join(track_artists, "track_id", "left")
    return monthly.join(
        with_artists.groupBy("period").agg(_hll_sketch("artists")), "period"
    )


def estimate_listening_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners, tracks and artists per month, year and overall from sketches."""
    month, year = (date_format("period", fmt) for fmt in ("yyyy-MM", "yyyy"))
    labels = array(month, year, lit("all"))
    return (
        sketches.withColumn("period_label", explode(labels))
        .groupBy("period_label")
        .agg(
            F.sum("play_count").alias("play_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _REACH_COLUMNS
            ],
        )
    )


def play_length_quantiles(
    plays: DataFrame, track_genres: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate play duration quantiles per genre, each within ``rank_error`` of its true rank."""
    genres = track_genres.select("track_id", col("genre").alias("genre_name"))
    plays_with_duration = plays.filter(col("ms_played").isNotNull())
    estimates = percentile_approx(
        "ms_played", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        salted_join(plays_with_duration, genres, "track_id", spread_by=INPUT_ORDER)
        .groupBy("genre_name")
        .agg(
            count("*").alias("play_count"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def estimate_top_tracks(plays: DataFrame, error: float = 0.001) -> DataFrame:
    """Estimate each year's most played tracks with frequent-item sketches instead of exact counts.

    Each estimate is accurate to within ``error``, as a share of the year's plays. Tracks with a
    share of at least ``2 * error`` are always reported, and those below ``error`` never are.
    """
    # Sketch error is below 3 / capacity of the total, about a third of the allowed error.
    capacity = round(10 / error)
    partial_sketches = plays.groupBy(
        calendar_year(), (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(
        count("*").alias("plays"),
        expr(f"approx_top_k_accumulate(track_id, {capacity})").alias("sketch"),
    )
    yearly_sketches = partial_sketches.groupBy("calendar_year").agg(
        F.sum("plays").alias("year_plays"),
        expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
    )
    top_tracks = inline(expr(f"approx_top_k_estimate(sketch, {round(1 / error)})"))
    return yearly_sketches.select(
        "calendar_year", top_tracks.alias("track_id", "estimated_plays"), "year_plays"
    ).filter(col("estimated_plays") >= col("year_plays") * 1.5 * error)
