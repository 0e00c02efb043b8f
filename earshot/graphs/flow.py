"""Artist ranking by weighted PageRank over artist-to-artist listening transitions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    make_dt_interval,
    sequence,
    shiftright,
    struct,
    when,
)

from earshot.analytics.sessions import GAP_MINUTES
from earshot.operators.joins import salted_join, splittable_join
from earshot.operators.ordering import number_rows
from earshot.schemas import INPUT_ORDER
from earshot.sources.scratch import Scratch

_BLOCK_BITS = 14
_CHECKPOINT_INTERVAL = 8


def count_artist_transitions(
    plays: DataFrame,
    track_artists: DataFrame,
    scratch: Scratch,
    play_key: Sequence[str] = INPUT_ORDER,
) -> DataFrame:
    """Count the transitions (``moves``) from each ``source`` artist to each ``artist_id``.

    A transition is two consecutive plays in a session with different known artists. Every played
    artist also gets a self-loop with a count of zero. The window is partitioned by small blocks
    of a global sort order rather than by listener, so no listener has to fit in a single task.
    """
    sort_cols = ["listener_id", "played_at", *play_key]
    artist_plays = salted_join(plays, track_artists, "track_id", spread_by=play_key)
    numbered = number_rows(
        artist_plays.select(*sort_cols, "artist_id"),
        sort_cols,
        "place",
        scratch=scratch,
    )
    # Copy each block's last play into the next block so that lag() works across the boundary.
    current_block, next_block = (
        shiftright(col("place") + offset, _BLOCK_BITS) for offset in (0, 1)
    )
    previous_play = lag(struct("listener_id", "played_at", "artist_id"))
    gap = col("played_at") - col("previous.played_at")
    is_transition = (
        (col("previous.listener_id") == col("listener_id"))
        & (gap <= make_dt_interval(mins=lit(GAP_MINUTES)))
        & (col("previous.artist_id") != col("artist_id"))
    )
    sources = array_compact(
        array("artist_id", when(is_transition, col("previous.artist_id")))
    )
    return (
        numbered.withColumn("block", explode(sequence(current_block, next_block)))
        .withColumn(
            "previous", previous_play.over(Window.partitionBy("block").orderBy("place"))
        )
        .select(explode(sources).alias("source"), "artist_id")
        .groupBy("source", "artist_id")
        .agg(count_if(col("source") != col("artist_id")).alias("moves"))
    )


def _step(weights: DataFrame, routes: DataFrame) -> DataFrame:
    """Run one iteration: each artist's weight is 1 for teleportation plus inbound contributions."""
    contributions = splittable_join(
        routes, weights.selectExpr("artist_id as source", "weight"), "source"
    )
    return contributions.groupBy("artist_id").agg(
        expr("1 + sum(weight * share) AS weight"),
        expr("max(weight) FILTER (WHERE source = artist_id) AS weight_before"),
    )


def _iterate_pagerank_weights(
    routes: DataFrame, damping: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Return weights and their sum once all normalized weights meet the relative tolerance."""
    artists = routes.filter("source = artist_id").select("artist_id")
    weights = artists.withColumn("weight", lit(1 / (1 - damping)))
    previous_scratch = None
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            weights = _step(weights, routes)
        scratch = Scratch(routes.sparkSession)
        weights, metrics = scratch.keep_measured(
            weights,
            artists=count("*"),
            total=F.sum("weight"),
            growth=F.sum(col("weight") - col("weight_before")),
            change=F.max(F.abs(col("weight_before") / col("weight") - 1)),
        )
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
        # The residual is amplified by at most the mean length of the walks that reach an artist.
        if not metrics["artists"] or (
            metrics["change"] * (1 + math.log(metrics["total"])) / (1 - damping)
            <= tolerance
        ):
            return weights, metrics["total"]
        # Rescale so that teleportation adds as much weight as is lost. This removes the
        # slowest-converging component of the error.
        scale_factor = metrics["artists"] / (metrics["artists"] - metrics["growth"])
        weights = weights.withColumn("weight", col("weight") * scale_factor)


def artist_pagerank(
    plays: DataFrame,
    track_artists: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return each played artist's inbound and outbound transition counts and PageRank ``score``.

    With probability ``damping`` the random walk follows one of the current artist's transitions.
    Otherwise, or if there are none, it teleports to a random artist. Scores sum to 1.
    """
    scratch = Scratch(plays.sparkSession)
    # Artist ids are shuffled with every play and in every iteration, so encode them as integers.
    artists = track_artists.select("artist_id").dropna().distinct()
    artists = number_rows(artists, ["artist_id"], "artist_no", scratch=scratch)
    encoded_credits = splittable_join(track_artists, artists, "artist_id", "left")
    encoded_credits = encoded_credits.selectExpr("track_id", "artist_no AS artist_id")
    with Scratch(plays.sparkSession) as sort_scratch:
        transitions = scratch.keep(
            count_artist_transitions(plays, encoded_credits, sort_scratch)
        )
    out_degrees = transitions.groupBy("source").agg(F.sum("moves").alias("moves_out"))
    in_degrees = transitions.groupBy("artist_id").agg(F.sum("moves").alias("moves_in"))
    edge_weight = (damping * col("moves") / greatest("moves_out", lit(1))).alias(
        "share"
    )
    edges = scratch.keep(
        splittable_join(transitions, out_degrees, "source").select(
            "source", "artist_id", edge_weight
        )
    )
    weights, total_weight = _iterate_pagerank_weights(edges, damping, tolerance)
    score = (col("weight") / lit(total_weight)).alias("score")
    return (
        in_degrees.join(
            out_degrees.withColumnRenamed("source", "artist_id"), "artist_id"
        )
        .join(weights, "artist_id")
        .withColumnRenamed("artist_id", "artist_no")
        .join(artists, "artist_no")
        .select("artist_id", "moves_in", "moves_out", score)
    )
