"""Compare the graph jobs with in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from earshot.graphs import collaborations, flow
from earshot.graphs.components import connected_components
from earshot.queries import discovery
from earshot.queries.stated import load_result_sql, prepend_dependency_ctes
from tests.helpers import plays, record, rows, run_sql, table


def build_collaboration_graph(credit_lists: list[list]) -> dict[str, set]:
    graph = defaultdict(set)
    for credit_list in credit_lists:
        for artist in set(credit_list) - {None}:
            graph[artist] |= set(credit_list) - {None, artist}
    return graph


def compute_expected_scenes(credit_lists: list[list]) -> list[tuple]:
    graph = build_collaboration_graph(credit_lists)
    expected = []
    for artist in sorted(graph):
        component, frontier = set(), {artist}
        while frontier:
            component |= frontier
            frontier = set().union(*[graph[member] for member in frontier]) - component
        expected.append((artist, len(graph[artist]), min(component), len(component)))
    return expected


def propagate_genre_labels(
    credit_lists: list[list], seeds: dict[str, str]
) -> list[tuple]:
    graph = build_collaboration_graph(credit_lists)
    labels = {artist: (genre, 0) for artist, genre in seeds.items() if artist in graph}
    for iteration in range(1, len(graph)):
        previous = dict(labels)
        for artist in graph.keys() - previous.keys():
            votes = Counter(
                previous[other][0] for other in graph[artist] if other in previous
            )
            if votes:
                labels[artist] = (
                    min(votes, key=lambda genre: (-votes[genre], genre)),
                    iteration,
                )
    return [
        (artist, *labels.get(artist, ("unknown", None))) for artist in sorted(graph)
    ]


@pytest.fixture(scope="module")
def line_ups() -> list[list]:
    """Artist credit lists: overlapping duos and trios, two large lists, a chain and edge cases."""
    rng = random.Random(0)
    artists = [f"a{n}" for n in range(120)]
    small_groups = [rng.sample(artists, rng.choice([2, 2, 3])) for _ in range(70)]
    chain = [list(pair) for pair in pairwise(["a0", *"zyxwv"])]
    edge_cases = [[], [None], ["solo", "solo", None], ["é", "É"], small_groups[0][::-1]]
    return [*small_groups, artists[:40], artists[25:60], *chain, *edge_cases]


def make_catalog_df(credit_lists: list[list]):
    return table(
        "all_artist_ids array<string>",
        *[(credit_list,) for credit_list in credit_lists],
    )


def test_collaboration_groups_and_collaborator_counts_match_reference(spark, line_ups):
    actual = rows(collaborations.collaboration_groups(make_catalog_df(line_ups)))
    assert actual == compute_expected_scenes(line_ups)


def test_genre_propagation_counts_one_vote_per_distinct_collaborator(spark, line_ups):
    seeds = {f"a{n}": ("rock", "Pop", "jazz")[n % 3] for n in range(5, 120, 7)} | {
        "absent": "ska"
    }
    propagated_df = collaborations.propagate_genres(
        make_catalog_df(line_ups),
        table("artist_id string, genre string", *seeds.items()),
    )
    assert rows(propagated_df) == propagate_genre_labels(line_ups, seeds)


def test_genres_propagate_from_tagged_artists(spark, sample_dir):
    credit_lists = [
        row[0]
        for row in run_sql(sample_dir, "SELECT all_artist_ids FROM catalog_cache")[1]
    ]
    seeds = {
        row[0]: row[1]
        for row in run_sql(sample_dir, load_result_sql("artist_primary_genre"))[1]
    }
    actual = rows(discovery.spread_artist_genres(spark, sample_dir))
    assert actual == propagate_genre_labels(credit_lists, seeds)


def test_connected_components_handles_long_chains_in_any_id_order(spark):
    chains = [list(range(300)), random.Random(0).sample(range(1000, 1300), 300)]
    edges = [pair for chain in chains for pair in pairwise(chain)]
    memberships_df = table(
        "node int, link int",
        *[(n, edge_id) for edge_id, pair in enumerate(edges) for n in pair],
    )
    nodes_df = table(
        "node int", *[(node,) for chain in chains for node in chain], (5000,)
    )
    sizes_df = (
        connected_components(nodes_df, memberships_df, "node", "lowest")
        .groupBy("lowest")
        .count()
    )
    assert rows(sizes_df) == [(0, 300), (1000, 300), (5000, 1)]


def solve_pagerank(ordered_plays: list[tuple]) -> list[tuple]:
    """Solve PageRank as a linear system, given ordered (listener, timestamp, artist) tuples."""
    artists = sorted({artist for *_, artist in ordered_plays} - {None})
    adjacency = np.zeros((len(artists), len(artists)))
    for (listener, ts, source), (next_listener, next_ts, target) in pairwise(
        ordered_plays
    ):
        in_session = listener == next_listener and next_ts - ts <= timedelta(minutes=30)
        if in_session and None not in (source, target) and source != target:
            adjacency[artists.index(source), artists.index(target)] += 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree,
        0.85 * adjacency / out_degree.clip(1) + 0.15 / len(artists),
        1 / len(artists),
    )
    scores = np.linalg.solve(
        np.eye(len(artists)) - transition_matrix.T + 1, np.ones(len(artists))
    )
    return list(zip(artists, adjacency.sum(axis=0), out_degree[:, 0], scores))


def assert_pagerank_matches(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.001
    )
    assert sum(row[3] for row in actual) == pytest.approx(1)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_pagerank_matches_exact_solution_within_tolerance(
    spark, request, monkeypatch, tables
):
    monkeypatch.setattr(flow, "_BLOCK_BITS", 3)
    data_dir = request.getfixturevalue(tables)
    sql = """-- uses: catalog_plays
        SELECT list((listener_id, played_at, artist_id)
                    ORDER BY listener_id, played_at, file_id, file_pos)
        FROM catalog_plays"""
    ((ordered_plays,),) = run_sql(data_dir, prepend_dependency_ctes(sql))[1]
    assert_pagerank_matches(
        rows(discovery.artist_flow_rank(spark, data_dir)), solve_pagerank(ordered_plays)
    )


def test_pagerank_handles_dangling_node_isolated_node_and_closed_cycle(spark):
    histories = {1: "abab", 2: "cad", 3: "e", 4: "cfgfg"}
    plays_df = plays(
        *[
            record(t, listener_id=listener)
            for listener, tracks in histories.items()
            for t in tracks
        ]
    )
    track_artists_df = table(
        "track_id string, artist_id string", *[(t, t) for t in "abcdefg"]
    )
    ordered_plays = [
        (listener, timedelta(), t)
        for listener, tracks in histories.items()
        for t in tracks
    ]
    assert_pagerank_matches(
        rows(flow.artist_pagerank(plays_df, track_artists_df)),
        solve_pagerank(ordered_plays),
    )


def test_pagerank_shuffles_numeric_ids_instead_of_artist_id_strings(spark, monkeypatch):
    original_step, seen_dtypes = flow._step, set()

    def spy_step(weights_df, edges_df):
        seen_dtypes.update(dtype for _, dtype in weights_df.dtypes + edges_df.dtypes)
        return original_step(weights_df, edges_df)

    monkeypatch.setattr(flow, "_step", spy_step)
    artist_by_track = {"a": "ann", "b": "bob", "c": None, "d": "unplayed"}
    track_artists_df = table(
        "track_id string, artist_id string", *artist_by_track.items()
    )
    ranks_df = flow.artist_pagerank(plays(*map(record, "abac")), track_artists_df)
    assert rows(ranks_df) == [("ann", 1, 1, 0.5), ("bob", 1, 1, 0.5)]
    assert seen_dtypes == {"bigint", "double"}
