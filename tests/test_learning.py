"""Compare searches with brute force, and check models for holdout quality and data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from earshot.dataset import Dataset
from earshot.learning import audio_genres, missing_moods, moods, recommendations, skips
from earshot.learning.audio import select_audio_features
from earshot.learning.effects import EffectsModel
from earshot.learning.related_artists import ListenerLists, find_related_artists
from earshot.learning.similar_tracks import find_similar_tracks
from earshot.queries import discovery
from earshot.queries.stated import prepend_dependency_ctes
from earshot.schemas import RATIO_FEATURES
from earshot.sources.scratch import Scratch, materialize
from earshot.sources.store import TableStore
from tests.helpers import plays, record, rows, run_sql, table, values

CUTOFF = discovery.TEST_FROM
HOLDOUT_PREDICATE = "RLIKE '[0-9]$'"


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture(scope="module")
def track_genres(data):
    return materialize(data.track_genres)


def make_points_df(points):
    schema = ", ".join(
        ["track_id string", *[f"{name} double" for name in RATIO_FEATURES]]
    )
    return table(
        schema, *[(f"{n:05d}", *map(float, point)) for n, point in enumerate(points)]
    )


def test_similar_tracks_on_sparse_dense_and_identical_points(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.random((5000, 7)), 0.3 + rng.random((3000, 7)) / 500, np.ones((4000, 7))]
    )
    actual = np.array(rows(find_similar_tracks(make_points_df(points))), float).reshape(
        len(points), 10, 4
    )
    tracks, ranks, neighbours, distances = actual.transpose(2, 0, 1)

    assert (tracks == np.arange(len(points))[:, None]).all() and (
        ranks == np.arange(1, 11)
    ).all()
    assert all(len({*ids} - {track}) == 10 for track, ids in enumerate(neighbours))
    assert all(
        [*zip(dists, ids)] == sorted(zip(dists, ids))
        for dists, ids in zip(distances, neighbours)
    )
    assert np.allclose(
        distances,
        np.linalg.norm(points[neighbours.astype(int)] - points[:, None], axis=2),
    )
    for sample in (range(0, 5000, 10), range(5000, 8000, 10), range(8000, 12000, 100)):
        kth_distance = np.array(
            [np.sort(np.linalg.norm(points - points[n], axis=1))[10] for n in sample]
        )
        assert (distances[sample] <= kth_distance[:, None] + 1e-12).mean() >= 0.95


@pytest.mark.parametrize("size", [0, 1, 4])
def test_similar_tracks_returns_all_pairs_for_small_inputs(spark, size):
    assert find_similar_tracks(make_points_df(np.eye(7)[:size])).count() == size * (
        size - 1
    )


@pytest.mark.parametrize("list_size, tile_size", [(256, 10_000), (25, 200), (3, 20)])
def test_related_artists_are_exact_regardless_of_partitioning(
    spark, list_size, tile_size
):
    rng = random.Random(0)
    artists = [f"a{n}" for n in range(90)]
    histories = {
        listener: rng.sample(artists, 80 - 8 * listener) for listener in range(6)
    }
    histories |= {
        listener: ["a0", *rng.sample(artists[1:40], 5)] for listener in range(6, 90)
    }
    audiences = {
        artist: {listener for listener in histories if artist in histories[listener]}
        for artist in artists
    }

    expected = []
    for artist, audience in sorted(audiences.items()):
        candidates = [
            (
                -len(audience & other_audience) / len(audience | other_audience),
                other,
                len(audience & other_audience),
            )
            for other, other_audience in audiences.items()
            if other != artist and len(audience & other_audience) >= 3
        ]
        for rank, (neg_jaccard, other, overlap) in enumerate(
            sorted(candidates)[:10], 1
        ):
            sizes = len(audience), len(audiences[other])
            expected.append((artist, rank, other, overlap, -neg_jaccard, *sizes))

    pairs = [
        (listener, artist)
        for listener in histories
        for artist in [*histories[listener], None]
    ]
    plays_df = table("listener_id bigint, artist_id string", *pairs, *pairs[:50])
    assert (
        rows(find_related_artists(plays_df, list_size=list_size, tile_size=tile_size))
        == expected
    )


def fans_of_scenes(pick) -> np.ndarray:
    """Return listener-by-artist play probabilities with clustered preferences.

    Each listener follows a random subset of 200 artist clusters and plays most artists in them.
    """
    follows = pick.random((400, 200)) < 5 / np.arange(1, 201) ** 0.8
    return 0.9 * np.repeat(follows, 15, axis=1)


def diffuse_tastes(pick) -> np.ndarray:
    """Return play probabilities with mostly random overlap, so no bound can prune many artists."""
    affinity = 1 + np.cos(2 * np.pi * (pick.random((400, 1)) - pick.random(3_000)))
    return affinity * 40 / np.arange(1, 3_001) ** 0.9


@pytest.mark.parametrize(
    "chances, share_compared", [(fans_of_scenes, 0.35), (diffuse_tastes, 0.8)]
)
def test_neighbour_search_prunes_comparisons_for_high_degree_listeners(
    chances, share_compared
):
    rng = np.random.default_rng(0)
    interactions = chances(rng) > rng.random((400, 3_000))
    artist_codes = interactions.sum(axis=0) << 32 | np.arange(3_000)
    listeners, artists = np.nonzero(interactions)
    listener_lists = ListenerLists(listeners, artist_codes[artists])

    overlap = interactions.T.astype(float) @ interactions
    jaccard = (
        (overlap >= 3)
        * overlap
        / np.maximum(interactions.sum(0) + interactions.sum(0)[:, None] - overlap, 1)
    )
    np.fill_diagonal(jaccard, 0)
    for artist in np.flatnonzero(interactions.sum(axis=0) >= 3):
        actual = listener_lists.neighbours(
            artist_codes[artist], np.flatnonzero(interactions[:, artist]), 10, 3
        )[2]
        assert actual.tolist() == [
            value for value in np.sort(jaccard[artist])[:-11:-1] if value
        ]
    assert interactions.sum(axis=1).min() > 256
    assert (
        listener_lists.compared < share_compared * (interactions.sum(axis=1) ** 2).sum()
    )


def test_mood_clusters_are_converged_compact_and_deterministic(spark, data, store):
    tracks_df = select_audio_features(data.features)
    points = np.array([row[1:] for row in rows(tracks_df)])
    actual = rows(moods.fit_mood_clusters(tracks_df, store))
    labels = np.array([mood for _, mood, _ in actual])
    centroids = np.array([points[labels == mood].mean(axis=0) for mood in range(8)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]

    assert np.allclose([distance for *_, distance in actual], assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (assigned_distances**2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert rows(discovery.mood_clusters(spark, data.folder)) == actual
    assigned_df = moods.assign_moods(tracks_df, store.snapshot().notes["centres"])
    assert [mood for _, mood, _ in rows(assigned_df)] == distances.argmin(
        axis=1
    ).tolist()


@pytest.mark.parametrize("distinct, expected", [(0, 0), (1, 1), (3, 3), (9, 8)])
def test_mood_cluster_count_is_capped_by_distinct_points(store, distinct, expected):
    points = [
        [0.1**n] * 7 for n in range(distinct) for _ in range(200 if n == 0 else 1)
    ]
    mood_ids = set(
        values(moods.fit_mood_clusters(make_points_df(points), store), "mood_id")
    )
    assert mood_ids == {*range(expected)}


def test_bucket_classifier_fits_on_training_split_only(
    spark, data, track_genres, store
):
    points_df = select_audio_features(data.features)
    predictions_df = audio_genres.train_bucket_classifier(
        points_df, track_genres, data.vocabulary, store
    )
    test_rows = rows(
        predictions_df.filter("split_name = 'test'"), "known_bucket", "predicted_bucket"
    )
    accuracy = np.mean([label == predicted for label, predicted in test_rows])
    assert len(test_rows) >= 50 and accuracy >= 0.8
    assert store.snapshot().notes["quality"]["test_accuracy"] == pytest.approx(accuracy)

    predictions = rows(predictions_df, "track_id", "predicted_bucket")
    reloaded_df = audio_genres.predict_buckets(points_df, store.snapshot())
    assert set(predictions) <= set(rows(reloaded_df, "track_id", "predicted_bucket"))
    relabelled_df = track_genres.withColumn(
        "genre", expr(f"if(track_id {HOLDOUT_PREDICATE}, 'ska', genre)")
    )
    retrained_df = audio_genres.train_bucket_classifier(
        points_df, relabelled_df, data.vocabulary, store
    )
    assert rows(retrained_df, "track_id", "predicted_bucket") == predictions


def test_bucket_classifier_predicts_null_without_training_data(data, store):
    genres_df = table(
        "track_id string, genre string", ("00000", "rock"), ("00001", "unknown")
    )
    predictions_df = audio_genres.train_bucket_classifier(
        make_points_df(np.eye(7)), genres_df, data.vocabulary, store
    )
    assert rows(predictions_df, "split_name", "predicted_bucket") == [
        ("test", None),
        ("unlabelled", None),
    ]


def test_mood_estimates_beat_mean_baseline_without_leakage(data, track_genres, store):
    def collect_estimates(features_df) -> list[tuple]:
        return rows(
            missing_moods.estimate_moods(
                track_genres, data.catalog, features_df, data.vocabulary, store
            )
        )

    estimates = collect_estimates(data.features)
    predictions = np.array([row[2:] for row in estimates])
    assert (
        len(estimates) == track_genres.count()
        and ((predictions >= 0) & (predictions <= 1)).all()
    )

    targets_by_track = {
        key: pair
        for key, *pair in rows(
            data.features, "lookup_key", "features.energy", "features.valence"
        )
    }
    split = np.array([row[1] for row in estimates])
    targets = np.array(
        [targets_by_track.get(row[0], [None, None]) for row in estimates], float
    )
    rmse = np.sqrt(((predictions - targets)[split == "test"] ** 2).mean(axis=0))
    baseline_rmse = np.sqrt(
        ((targets[split == "train"].mean(axis=0) - targets[split == "test"]) ** 2).mean(
            axis=0
        )
    )
    assert (rmse <= 0.7 * baseline_rmse).all()
    assert store.snapshot().notes["quality"]["energy_rmse"] == pytest.approx(rmse[0])

    flipped_energy = expr(
        f"if(lookup_key {HOLDOUT_PREDICATE}, 1 - features.energy, features.energy)"
    )
    perturbed_df = data.features.withColumn(
        "features", col("features").withField("energy", flipped_energy)
    )
    assert np.allclose(
        [row[2:] for row in collect_estimates(perturbed_df)], predictions
    )


def test_skip_prediction_uses_only_features_known_at_play_start(data, store):
    predictions = rows(skips.predict_skips(data.plays, CUTOFF, store))
    skipped, probabilities = (np.array([row[n] for row in predictions]) for n in (2, 3))
    roc_auc = (
        np.sign(probabilities[skipped][:, None] - probabilities[~skipped]).mean() + 1
    ) / 2
    assert roc_auc >= 0.72 and abs(probabilities.mean() - skipped.mean()) <= 0.03
    assert store.snapshot().notes["quality"]["estimated_roc_area"] == pytest.approx(
        roc_auc, abs=0.002
    )

    unlabelled_df = data.plays.filter(col("played_at") >= str(CUTOFF)).drop(
        "reason_end", "skipped", "ms_played"
    )
    rescored_df = skips.score_plays(unlabelled_df, EffectsModel.load(store.snapshot()))
    actual = [
        row[2] for row in rows(rescored_df, "file_id", "file_pos", "skip_probability")
    ]
    assert actual == [*probabilities]

    perturbed_reason = when(
        col("played_at") < str(CUTOFF), col("reason_end")
    ).otherwise("fwdbtn")
    retrained_rows = rows(
        skips.predict_skips(
            data.plays.withColumn("reason_end", perturbed_reason), CUTOFF, store
        )
    )
    assert np.allclose([row[3] for row in retrained_rows], probabilities)


def test_skip_probability_is_one_half_without_training_data(store):
    assert rows(skips.predict_skips(plays(record()), date(2020, 1, 1), store)) == [
        (1, 0, False, 0.5)
    ]


def validate_recommendations(data_dir: str, actual: list[tuple]) -> tuple[int, int]:
    """Assert the recommendations are well formed and return (hits, popularity baseline hits)."""
    sql = f"""-- uses: catalog_plays
        SELECT DISTINCT listener_id, artist_id, played_at < '{CUTOFF}' FROM catalog_plays
        WHERE artist_id IS NOT NULL"""
    train_artists = defaultdict(set)
    test_artists = defaultdict(set)
    recommended = defaultdict(list)
    for listener, artist, is_train in run_sql(data_dir, prepend_dependency_ctes(sql))[
        1
    ]:
        (train_artists if is_train else test_artists)[listener].add(artist)
    for listener, rank, artist, score in actual:
        recommended[listener].append((-score, artist))
        assert rank == len(recommended[listener]) and recommended[listener] == sorted(
            recommended[listener]
        )
    assert recommended.keys() <= train_artists.keys()

    listener_counts = Counter(
        artist for artists in train_artists.values() for artist in artists
    )
    popularity_ranking = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    hits = popularity_hits = 0
    for listener, played in train_artists.items():
        candidates = [artist for artist in popularity_ranking if artist not in played]
        top_artists = {artist for _, artist in recommended[listener]}
        assert top_artists <= set(candidates) and len(top_artists) == min(
            10, len(candidates)
        )
        hits += len(top_artists & test_artists[listener])
        popularity_hits += len(test_artists[listener].intersection(candidates[:10]))
    return hits, popularity_hits


def test_recommendations_beat_popularity_baseline(spark, data_root, store):
    dataset = Dataset(spark, data_root / "sf0.1")
    actual = rows(
        recommendations.recommend_artists(
            dataset.plays, dataset.track_artists, CUTOFF, store
        )
    )
    hits, popularity_hits = validate_recommendations(dataset.folder, actual)
    assert hits > 1.2 * popularity_hits
    assert store.snapshot().notes["quality"] == {
        "hits": hits,
        "popularity_hits": popularity_hits,
    }


@pytest.mark.parametrize("topics_searched", [0, 4])
def test_recommendations_match_brute_force(
    spark, data_root, store, monkeypatch, topics_searched
):
    original_factors = recommendations._factors
    captured = []

    def spy_factors(interactions_df, *args):
        factor_dfs = original_factors(interactions_df, *args)
        captured.extend(
            [
                set(rows(interactions_df, "listener_id", "artist_id")),
                *[df.collect() for df in factor_dfs],
            ]
        )
        return factor_dfs

    monkeypatch.setattr(recommendations, "_factors", spy_factors)
    dataset = Dataset(spark, data_root / "sf0.1")
    actual_df = recommendations.recommend_artists(
        dataset.plays,
        dataset.track_artists,
        CUTOFF,
        store,
        topics_searched=topics_searched,
    )
    interactions, listeners, artists = captured
    artist_factors = np.array([artist.factors for artist in artists], np.float32)
    prior = np.array([0.3 * artist.partners / len(listeners) for artist in artists])
    artist_ids = [artist.artist_id for artist in artists]
    expected = set()
    for listener in listeners:
        listener_id = listener.listener_id
        scores = (artist_factors * np.float32(listener.factors)).sum(
            axis=1, dtype=float
        ) + prior
        candidates = [
            artist
            for _, artist in sorted(zip(-scores, artist_ids))
            if (listener_id, artist) not in interactions
        ]
        expected |= {
            (listener_id, rank, artist)
            for rank, artist in enumerate(candidates[:10], 1)
        }
    assert (
        set(rows(actual_df, "listener_id", "suggestion_rank", "artist_id")) == expected
    )


def test_paged_catalog_search_is_exact_without_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_ARTISTS_PER_PAGE", 16)
    monkeypatch.setattr(recommendations, "_VISITS_PER_GROUP", 7)
    original_scored = recommendations._scored
    visit_counts = []

    def spy_scored(visits_df, **kwargs):
        visit_counts.append(visits_df.count())
        return original_scored(visits_df, **kwargs)

    monkeypatch.setattr(recommendations, "_scored", spy_scored)
    # Integer-valued factors produce many ties. Listener 0 has an all-zero factor vector, and
    # listener 1 has played all but three artists.
    rng = np.random.default_rng(0)
    artist_factors = np.floor(rng.pareto(1.5, (400, 3)))
    listener_factors = np.floor(3 * rng.random((30, 3)))
    listener_factors[0], artist_ids = 0, [f"{i:03d}" for i in range(400)]
    interactions = {
        (listener, a)
        for listener in range(30)
        for a in (artist_ids[3:] if listener == 1 else artist_ids[listener::7])
    }
    ranked_artists_df = table(
        "artist_id string, place int, partners int, factors array<float>",
        *[
            (artist_ids[i], i + 1, 30, vector.tolist())
            for i, vector in enumerate(artist_factors)
        ],
    )
    scratch = Scratch(spark)
    actual_df = recommendations._generate_recommendations(
        table(
            "listener_id bigint, factors array<float>",
            *enumerate(listener_factors.tolist()),
        ),
        recommendations._build_chart_pages(ranked_artists_df, 30, scratch),
        table("listener_id bigint, artist_id string", *interactions),
        scratch,
        count=10,
        topics=3,
        searched=1,
    )
    expected = []
    for listener, vector in enumerate(listener_factors):
        candidates = [
            a
            for _, a in sorted(zip(-(artist_factors @ vector), artist_ids))
            if (listener, a) not in interactions
        ]
        expected += [
            (listener, rank, artist) for rank, artist in enumerate(candidates[:10], 1)
        ]
    assert rows(actual_df, "listener_id", "suggestion_rank", "artist_id") == expected
    assert sum(visit_counts) < 30 * 400 / 16 / 2


def test_plays_after_cutoff_do_not_leak_into_recommendations(spark, odd_dir):
    full_data_rows = rows(discovery.artist_recommendations(spark, odd_dir))
    validate_recommendations(odd_dir, full_data_rows)
    dataset = Dataset(spark, odd_dir)
    train_df = dataset.plays.filter(col("played_at") < str(CUTOFF))
    store = TableStore.temporary(spark)
    train_only_rows = rows(
        recommendations.recommend_artists(
            train_df, dataset.track_artists, CUTOFF, store
        )
    )
    assert train_only_rows == full_data_rows


@pytest.mark.parametrize(
    "query, answer",
    [
        (discovery.similar_tracks, "distance >= 0"),
        (discovery.mood_clusters, "mood_id BETWEEN 0 AND 7"),
        (discovery.genre_from_audio, "predicted_bucket IS NOT NULL"),
        (discovery.estimate_missing_mood, "estimated_energy BETWEEN 0 AND 1"),
        (discovery.skip_prediction, "skip_probability BETWEEN 0 AND 1"),
    ],
)
def test_edge_case_rows_produce_valid_results(spark, odd_dir, query, answer):
    result_df = query(spark, odd_dir)
    assert result_df.filter(answer).count() == result_df.count() > 0
