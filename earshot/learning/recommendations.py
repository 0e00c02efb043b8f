"""Recommend unplayed artists using implicit-feedback ALS with a popularity prior.

The model is trained on all listener-artist pairs. Its factors are non-negative, so each one is
treated as a topic with a chart (a ranked list of artists) that is split into pages. Scoring the
first page of a listener's top charts gives a score threshold. Every other page whose upper bound
reaches that threshold is then scored too, so the results match scoring the entire catalog.
"""

import logging
from datetime import date
from functools import partial

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    to_date,
    when,
)

from earshot.functions.text import null_to_empty_array
from earshot.learning.chart_pages import (
    SCORE_TOLERANCE,
    SCORED_SCHEMA,
    top_artists_on_page,
)
from earshot.operators.joins import splittable_join
from earshot.operators.ordering import number_rows, top_per_group
from earshot.operators.plays import aggregate_plays
from earshot.session import run_concurrently, shuffle_partitions
from earshot.sources.scratch import Scratch
from earshot.sources.store import TableStore

logger = logging.getLogger(__name__)

RECOMMENDATIONS = "suggestions"
RECOMMENDATION_COLUMNS = {
    "listener_id": "bigint",
    "suggestion_rank": "int",
    "artist_id": "string",
    "score": "double",
}

_PAIR_KEYS = ["listener_id", "artist_id"]
_RANKS_PER_ROW = 10_000
_ARTISTS_PER_PAGE = 2048
_VISITS_PER_GROUP = 8192
_REGULARISATION = 0.2
_POPULARITY_WEIGHT = 0.3
# Topic id of the overall popularity chart. Learned topics are numbered from 1.
_OVERALL_CHART = 0


def _factors(tastes: DataFrame, topics: int, scratch: Scratch) -> list[DataFrame]:
    """Fit ALS and return listeners and artists with ``factors`` and pair counts (``partners``)."""
    spark = tastes.sparkSession
    num_blocks = shuffle_partitions(tastes.sparkSession)

    def assign_ids(key: str) -> DataFrame:
        pair_counts = tastes.groupBy(key).agg(F.count("*").alias("partners"))
        return number_rows(pair_counts, [key], "id", scratch=scratch)

    listeners, artists = run_concurrently(
        spark, [partial(assign_ids, key) for key in _PAIR_KEYS]
    )
    ratings = splittable_join(
        tastes, listeners.selectExpr("listener_id", "id AS user"), _PAIR_KEYS[0]
    )
    ratings = splittable_join(
        ratings, artists.selectExpr("artist_id", "id AS item"), _PAIR_KEYS[1]
    )
    als = ALS(
        rank=topics,
        regParam=_REGULARISATION,
        implicitPrefs=True,
        nonnegative=True,
        seed=0,
    )
    sorted_ratings = ratings.repartition(
        num_blocks, "user", "item"
    ).sortWithinPartitions("user", "item")
    model = als.setNumBlocks(num_blocks).fit(sorted_ratings)
    factor_dfs = [
        df.join(factors.withColumnRenamed("features", "factors"), "id").drop("id")
        for df, factors in (
            (listeners, model.userFactors),
            (artists, model.itemFactors),
        )
    ]
    return run_concurrently(spark, [partial(scratch.keep, df) for df in factor_dfs])


def _l2_norm(column: str) -> Column:
    return expr(f"sqrt(aggregate({column}, 0D, (sum, x) -> sum + double(x) * x))")


def _build_chart_pages(
    ranked_artists: DataFrame, num_listeners: int, scratch: Scratch
) -> DataFrame:
    """Assign each artist to one ``page``, given their popularity rank (``place``).

    The most popular artists fill the overall chart's single page. The rest go to the chart of their
    dominant topic, by descending factor norm. A page is keyed by ``topic`` and a zero-based ``no``.
    """
    dominant_topic = array_position("factors", array_max("factors")).cast("int")
    with_topic = ranked_artists.select(
        "artist_id",
        "factors",
        _l2_norm("factors").alias("length"),
        (_POPULARITY_WEIGHT * col("partners") / num_listeners).alias("prior"),
        when(col("place") > _ARTISTS_PER_PAGE, dominant_topic)
        .otherwise(_OVERALL_CHART)
        .alias("topic"),
    )
    numbered = number_rows(
        with_topic, ["topic", desc("length"), "artist_id"], "no", scratch=scratch
    )
    topic_offsets = numbered.groupBy("topic").agg(F.min("no").alias("first"))
    page = expr(f"struct(topic, (no - first) DIV {_ARTISTS_PER_PAGE} AS no) AS page")
    with_offsets = numbered.join(broadcast(topic_offsets), "topic")
    return scratch.keep(
        with_offsets.select(page, "artist_id", "factors", "length", "prior")
    )


def _initial_candidate_pages(listeners: DataFrame, charts: DataFrame) -> DataFrame:
    """Pair each listener with the first page of every chart in their ``searched`` array."""
    first_pages = broadcast(charts.select("page").filter("page.no = 0").distinct())
    candidates = listeners.join(
        first_pages, expr("array_contains(searched, page.topic)")
    )
    return candidates.withColumn("floor", lit(0.0))


def _remaining_candidate_pages(
    listeners: DataFrame,
    charts: DataFrame,
    initial_top_k: DataFrame,
    count: int,
    topics: int,
) -> DataFrame:
    """Pair each listener with the unscored pages that could match or beat their k-th best score.

    The dot product for any artist on a page is bounded both by the page's element-wise maximum
    factors and by its largest factor norm (Cauchy-Schwarz).
    """
    max_factors = [F.max(col("factors")[i]).cast("double") for i in range(topics)]
    page_bounds = charts.groupBy("page").agg(
        array(*max_factors).alias("highest"),
        F.max("length").alias("longest"),
        F.max("prior").alias("prior"),
    )
    kth_scores = initial_top_k.filter(col("suggestion_rank") == count).selectExpr(
        "listener_id", "score"
    )
    threshold = coalesce("score", lit(0.0))
    dot_bound = sum(col("taste")[i] * col("highest")[i] for i in range(topics))
    upper_bound = least(dot_bound, col("length") * col("longest")) + col("prior")
    return (
        listeners.join(kth_scores, "listener_id", "left")
        .withColumn("floor", threshold)
        .repartition(shuffle_partitions(charts.sparkSession), F.hash("listener_id"))
        .crossJoin(broadcast(page_bounds))
        .filter("page.no > 0 OR NOT array_contains(searched, page.topic)")
        .filter(upper_bound >= col("floor") * (1 - SCORE_TOLERANCE))
    )


def _scored(
    visits: DataFrame, charts: DataFrame, known: DataFrame, count: int, scratch: Scratch
) -> DataFrame:
    """Return the top ``count`` unplayed artists per listener-page pair, salting hot pages."""
    visits = scratch.keep(visits.select("listener_id", "page", "taste", "floor"))
    num_salts = ceil(F.count("*") / _VISITS_PER_GROUP).alias("groups")
    salts_per_page = broadcast(visits.groupBy("page").agg(num_salts))
    salted_visits = (
        visits.join(known.hint("merge"), ["listener_id", "page"], "left")
        .join(salts_per_page, "page")
        .select(
            expr("struct(page, pmod(xxhash64(listener_id), groups) AS copy) AS group"),
            *(
                "listener_id",
                "taste",
                "floor",
                null_to_empty_array("known").alias("known"),
            ),
        )
    )
    replicated_pages = (
        charts.join(salts_per_page, "page")
        .withColumn("copy", explode(expr("sequence(0L, groups - 1)")))
        .selectExpr("struct(page, copy) AS group", "artist_id", "factors", "prior")
    )
    cogrouped = salted_visits.groupBy("group").cogroup(
        replicated_pages.groupBy("group")
    )
    return cogrouped.applyInArrow(
        lambda group, page: top_artists_on_page(group, page, count), SCORED_SCHEMA
    )


def _top_k_per_listener(scored: DataFrame, count: int) -> DataFrame:
    order = [desc("score"), "artist_id"]
    top_k = top_per_group(scored, ["listener_id"], order, count, "suggestion_rank")
    return top_k.select(*RECOMMENDATION_COLUMNS)


def _generate_recommendations(
    listeners: DataFrame,
    charts: DataFrame,
    tastes: DataFrame,
    scratch: Scratch,
    *,
    count: int,
    topics: int,
    searched: int,
) -> DataFrame:
    """Find each listener's top artists, expanding pages to candidate artists only inside tasks."""
    topic_weights = expr(
        "transform(factors, (weight, no) -> struct(weight, no + 1 AS topic))"
    )
    top_topics = F.slice(sort_array(topic_weights, asc=False)["topic"], 1, searched)
    listeners = listeners.select(
        "listener_id",
        col("factors").alias("taste"),
        _l2_norm("factors").alias("length"),
        array_append(top_topics, _OVERALL_CHART).alias("searched"),
    )
    played = splittable_join(tastes, charts.select("artist_id", "page"), "artist_id")
    known = played.groupBy("listener_id", "page").agg(
        collect_list("artist_id").alias("known")
    )
    score_pages = partial(
        _scored, charts=charts, known=scratch.keep(known), count=count, scratch=scratch
    )
    initial_top_k = scratch.keep(
        _top_k_per_listener(
            score_pages(_initial_candidate_pages(listeners, charts)), count
        )
    )
    remaining_scores = score_pages(
        _remaining_candidate_pages(listeners, charts, initial_top_k, count, topics)
    )
    return _top_k_per_listener(
        initial_top_k.drop("suggestion_rank").unionByName(remaining_scores), count
    )


def _popularity_baseline(
    listeners: DataFrame, ranked_artists: DataFrame, tastes: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` most popular artists that each listener has not played.

    For a listener who has played n artists, these are all within the top n + count ranks, so the
    number of candidate rows stays proportional to the input.
    """
    max_rank = col("partners") + count
    ranks = sequence("first", least(max_rank, col("first") + _RANKS_PER_ROW - 1))
    candidate_ranks = (
        listeners.withColumn(
            "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
        )
        .repartition(shuffle_partitions(listeners.sparkSession), "listener_id", "first")
        .select("listener_id", explode(ranks).alias("place"))
    )
    # Force a sort-merge join: Spark's size estimate ignores explode, so it would broadcast these rows.
    candidates = splittable_join(
        candidate_ranks,
        ranked_artists.select("place", "artist_id").hint("merge"),
        "place",
    )
    unplayed = candidates.join(tastes.hint("merge"), _PAIR_KEYS, "left_anti")
    return top_per_group(unplayed, ["listener_id"], ["place"], count, "rank").select(
        *_PAIR_KEYS
    )


def _compute_hit_metrics(
    recommendations: DataFrame, baseline: DataFrame, holdout: DataFrame
) -> dict:
    combined = recommendations.unionByName(baseline, allowMissingColumns=True)
    hits = combined.join(holdout, _PAIR_KEYS, "left_semi").agg(
        F.count("suggestion_rank").alias("hits"),
        count_if(isnull("suggestion_rank")).alias("popularity_hits"),
    )
    return hits.first().asDict()


def recommend_artists(
    plays: DataFrame,
    track_artists: DataFrame,
    cutoff: date,
    store: TableStore,
    count: int = 10,
    *,
    topics: int = 16,
    topics_searched: int = 4,
) -> DataFrame:
    """Train on plays before ``cutoff`` and publish ``count`` recommendations per listener.

    The model has ``topics`` latent factors. The search starts with each listener's top
    ``topics_searched`` topics, which affects its cost but not its result. Later plays form the
    holdout set. The store's notes record the number of holdout hits for both the model and a
    popularity baseline.
    """
    is_train = (to_date("played_at") < lit(cutoff)).alias("learned")
    per_track = aggregate_plays(plays, "listener_id", is_train, "track_id")
    per_artist = aggregate_plays(
        splittable_join(per_track, track_artists, "track_id"), *_PAIR_KEYS, "learned"
    )
    with Scratch(store.spark) as scratch, store.change() as txn:
        ratings = scratch.keep(
            per_artist.selectExpr(*_PAIR_KEYS, "learned", "log1p(play_count) AS rating")
        )
        train = ratings.filter("learned")
        txn.clear(RECOMMENDATIONS, RECOMMENDATION_COLUMNS)
        txn.notes["quality"] = {"hits": 0, "popularity_hits": 0}
        if not train.isEmpty():
            listeners, artists = _factors(train, topics, scratch)
            popularity_order = [desc("partners"), "artist_id"]
            ranked_artists = number_rows(
                artists, popularity_order, "place", scratch=scratch
            )
            charts = _build_chart_pages(ranked_artists, listeners.count(), scratch)
            search_params = {
                "count": count,
                "topics": topics,
                "searched": topics_searched,
            }
            txn.replace(
                RECOMMENDATIONS,
                _generate_recommendations(
                    listeners, charts, train, scratch, **search_params
                ),
            )
            baseline = _popularity_baseline(listeners, ranked_artists, train, count)
            holdout = ratings.filter("not learned")
            txn.notes["quality"] = _compute_hit_metrics(
                txn.read(RECOMMENDATIONS), baseline, holdout
            )
    logger.info("Artist suggestions: %s", txn.notes["quality"])
    return txn.read(RECOMMENDATIONS)
