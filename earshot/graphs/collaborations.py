"""Connected components and genre propagation on the graph of artists who share track credits."""

from functools import partial, reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
)

from earshot.graphs.components import connected_components
from earshot.operators.genres import UNKNOWN_GENRE
from earshot.operators.joins import splittable_join
from earshot.operators.ordering import last_per_key
from earshot.session import run_concurrently
from earshot.sources.scratch import Scratch, materialize


class CollaborationGraph(NamedTuple):
    """A compact adjacency structure that avoids enumerating all pairs in a long credit list.

    ``knows`` maps each artist to a few groups, identified by ``circle``, and ``members`` maps each
    group to its artists. An artist's groups are disjoint, and their union is exactly the artist
    and their collaborators. One is the artist's largest credit group; every collaborator outside
    it is a singleton group.
    """

    knows: DataFrame
    members: DataFrame


def _distinct_credit_groups(catalog: DataFrame) -> DataFrame:
    """Return a row per artist in each distinct credit group, with its ``circle`` and ``size``."""
    credited = sort_array(array_distinct(array_compact("all_artist_ids"))).alias(
        "credited"
    )
    return (
        catalog.select(credited)
        .distinct()
        .withColumns(
            {"circle": sha2(to_json("credited"), 256), "size": size("credited")}
        )
        .select("circle", "size", explode("credited").alias("artist_id"))
    )


def _build_collaboration_graph(credit_groups: DataFrame) -> CollaborationGraph:
    multi_artist = credit_groups.filter("size > 1")
    members = multi_artist.select("circle", col("artist_id").alias("member"))
    largest = last_per_key(credit_groups, ["artist_id"], ["size", "circle"])
    primary = largest.select("artist_id", col("circle").alias("home"))
    secondary = splittable_join(multi_artist, primary, "artist_id").filter(
        "circle != home"
    )
    # Compute the set difference once per pair of credit groups rather than once per artist.
    candidates = splittable_join(
        secondary.select("circle", "home").distinct(), members, "circle"
    )
    primary_members = members.withColumnRenamed("circle", "home")
    extra_members = splittable_join(
        candidates, primary_members, ["home", "member"], "left_anti"
    )
    extra_edges = splittable_join(secondary, extra_members, ["circle", "home"])
    singleton_id = concat(lit("only "), "member").alias("circle")
    singletons = extra_edges.select(
        singleton_id, lit(1).alias("size"), "artist_id"
    ).distinct()
    all_members = multi_artist.select(col("artist_id").alias("member")).distinct()
    return CollaborationGraph(
        largest.unionByName(singletons),
        members.union(all_members.select(singleton_id, "member")),
    )


def collaboration_groups(catalog: DataFrame) -> DataFrame:
    """Return each credited artist's collaborator count and connected component."""
    credit_groups = materialize(_distinct_credit_groups(catalog))
    artists = credit_groups.select("artist_id").distinct()
    collaborator_count = (F.sum("size") - 1).alias("collaborators")
    memberships = credit_groups.filter("size > 1").select(
        "artist_id", col("circle").alias("link")
    )
    counts, components = run_concurrently(
        catalog.sparkSession,
        [
            lambda: materialize(
                _build_collaboration_graph(credit_groups)
                .knows.groupBy("artist_id")
                .agg(collaborator_count)
            ),
            lambda: connected_components(artists, memberships, "artist_id", "group_id"),
        ],
    )
    sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return splittable_join(
        counts.join(components, "artist_id"), sizes, "group_id"
    ).select("artist_id", "collaborators", "group_id", "group_size")


def _expand_frontier(
    frontier: DataFrame, visited: DataFrame, graph: CollaborationGraph
) -> DataFrame:
    """Return the next BFS frontier, giving each artist their collaborators' most common genre.

    The graph is undirected, so a neighbour of the frontier is in the previous frontier, in the
    current one, or unvisited. ``visited`` therefore only needs to hold those two frontiers.
    """
    member_genres = frontier.select(col("artist_id").alias("member"), "genre")
    votes = splittable_join(graph.members, member_genres, "member")
    return (
        splittable_join(graph.knows, votes.groupBy("circle", "genre").count(), "circle")
        .groupBy("artist_id", "genre")
        .agg(F.sum("count").alias("votes"))
        .groupBy("artist_id")
        .agg(F.min(struct(-col("votes"), "genre"))["genre"].alias("genre"))
        .join(visited, "artist_id", "left_anti")
    )


def propagate_genres(catalog: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Propagate genres breadth-first to unlabelled artists, by a vote among their collaborators.

    ``round_no`` is the round in which the artist was labelled: 0 if they already had a genre, and
    null, with an unknown genre, if they are unreachable. An assigned genre never changes.
    """
    spark = catalog.sparkSession
    scratch = Scratch(spark)
    credit_groups = scratch.keep(_distinct_credit_groups(catalog))
    artists = credit_groups.select("artist_id").distinct()
    seeds = artist_genres.select("artist_id", "genre").join(
        artists, "artist_id", "left_semi"
    )
    frontier, *graph_tables = run_concurrently(
        spark,
        [
            partial(scratch.keep, df)
            for df in (seeds, *_build_collaboration_graph(credit_groups))
        ],
    )
    frontiers, visited = [], frontier
    for round_no in count():
        frontiers.append(frontier.withColumn("round_no", lit(round_no)))
        next_frontier, metrics = scratch.keep_measured(
            _expand_frontier(frontier, visited, CollaborationGraph(*graph_tables)),
            artists=F.count("*"),
        )
        if not metrics["artists"]:
            break
        frontier, visited = next_frontier, next_frontier.union(frontier)
    labelled = reduce(DataFrame.union, frontiers)
    return artists.join(labelled, "artist_id", "left").fillna({"genre": UNKNOWN_GENRE})
