"""Genre distribution and diversity per year.

The input is raw or pre-aggregated plays with ``calendar_year`` and ``genre``. Plays with an unknown
genre are excluded before shares are computed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, inline, lit, log2, struct

from earshot.analytics import LISTENER_KEYS
from earshot.functions.numbers import divide_and_round
from earshot.operators.genres import UNKNOWN_GENRE, genre_bucket
from earshot.operators.ordering import top_per_group
from earshot.operators.plays import aggregate_plays
from earshot.vocabulary import Vocabulary


def _aggregate_by_genre_year(plays: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate plays per year and known genre, and add the yearly total.

    Downstream steps reuse the resulting partitioning.
    """
    counts = aggregate_plays(
        plays.filter(col("genre") != UNKNOWN_GENRE), *by, "calendar_year", "genre"
    )
    year_window = Window.partitionBy(*by, "calendar_year")
    return counts.withColumn("year_plays", F.sum("play_count").over(year_window))


def _aggregate_by_bucket_year(
    plays: DataFrame, vocabulary: Vocabulary, by: Sequence[str]
) -> DataFrame:
    bucket = genre_bucket("genre", vocabulary).alias("genre_bucket")
    return aggregate_plays(
        _aggregate_by_genre_year(plays, by), *by, "calendar_year", "year_plays", bucket
    )


def genre_share(plays: DataFrame, by: Sequence[str] = LISTENER_KEYS) -> DataFrame:
    """Compute each genre's percentage of yearly plays, rounded to two decimal places."""
    pct = divide_and_round(col("play_count") * 100, col("year_plays"))
    return _aggregate_by_genre_year(plays, by).select(
        *by,
        "calendar_year",
        col("genre").alias("track_genre"),
        "play_count",
        pct.alias("pct")
    )


def bucket_share(
    plays: DataFrame, vocabulary: Vocabulary, by: Sequence[str] = LISTENER_KEYS
) -> DataFrame:
    """Compute each genre bucket's percentage of yearly plays, unrounded."""
    pct = col("play_count") * 100 / col("year_plays")
    return _aggregate_by_bucket_year(plays, vocabulary, by).select(
        *by, "calendar_year", "genre_bucket", "play_count", pct.alias("pct")
    )


def top_buckets(
    plays: DataFrame,
    vocabulary: Vocabulary,
    by: Sequence[str] = LISTENER_KEYS,
    count: int = 10,
) -> DataFrame:
    """Return at most ``count`` of the most played genre buckets per year, breaking ties by name."""
    year_keys = [*by, "calendar_year"]
    order_by = [desc("play_count"), "genre_bucket"]
    ranked = top_per_group(
        bucket_share(plays, vocabulary, by), year_keys, order_by, count, "bucket_rank"
    )
    return ranked.select(*year_keys, "bucket_rank", "genre_bucket", "play_count", "pct")


def genre_entropy(plays: DataFrame, by: Sequence[str] = LISTENER_KEYS) -> DataFrame:
    """Compute yearly Shannon entropy of genres in bits: 0 for one genre, higher for a wider mix."""
    play_count = col("play_count")
    year_plays = col("year_plays")
    return (
        _aggregate_by_genre_year(plays, by)
        .groupBy(*by, "calendar_year")
        .agg(
            F.sum(play_count).alias("play_count"),
            F.count("*").alias("genres"),
            F.sum(play_count / year_plays * log2(year_plays / play_count)).alias(
                "genre_entropy"
            ),
        )
    )


def genre_shift(
    plays: DataFrame, vocabulary: Vocabulary, by: Sequence[str] = LISTENER_KEYS
) -> DataFrame:
    """Compute the year-over-year shift in bucket shares and the bucket with the largest gain.

    ``shift_pct`` is the total variation distance: the percentage of plays that would have to
    change bucket to match the previous year's distribution.
    """
    play_count = col("play_count")
    year = col("calendar_year")
    zero = lit(0).cast("bigint")

    def make_row(target_year: Column, current: Column, previous: Column) -> Column:
        return struct(
            target_year.alias("calendar_year"),
            current.alias("now"),
            previous.alias("before"),
        )

    # Emit each count twice: as the current value for its year and the previous value for the next.
    yoy_rows = inline(
        array(make_row(year, play_count, zero), make_row(year + 1, zero, play_count))
    )
    year_window = Window.partitionBy(*by, "calendar_year")
    yoy_counts = (
        _aggregate_by_bucket_year(plays, vocabulary, by)
        .select(*by, "genre_bucket", yoy_rows)
        .withColumn("total_now", F.sum("now").over(year_window))
        .withColumn("total_before", F.sum("before").over(year_window))
        .filter("total_now > 0 and total_before > 0")
        .groupBy(*by, "calendar_year", "total_now", "total_before", "genre_bucket")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )

    def decimal_product(left: str, right: str) -> Column:
        return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")

    # Use a common denominator so that share deltas are integers and ties compare exactly.
    scaled_delta = decimal_product("now", "total_before") - decimal_product(
        "before", "total_now"
    )
    denominator = decimal_product("total_now", "total_before").cast("double")
    return (
        yoy_counts.groupBy(*by, "calendar_year", "total_now", "total_before")
        .agg(
            (F.sum(F.abs(scaled_delta)).cast("double") * 50 / denominator).alias(
                "shift_pct"
            ),
            F.min(struct(-scaled_delta, "genre_bucket"))["genre_bucket"].alias(
                "rising_bucket"
            ),
            count_if(col("before") == 0).alias("new_buckets"),
            count_if(col("now") == 0).alias("dropped_buckets"),
        )
        .drop("total_now", "total_before")
    )
