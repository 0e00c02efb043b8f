"""Check query results against hand-computed values for a small synthetic play history."""

import math
from datetime import date

import pytest

from earshot.queries.listing import all_queries
from tests.helpers import assert_same_rows, with_row_ids, record, rows, write_tables

MINUTE_MS = 60_000


def make_play_record(
    listener_id: int, track_id: str, ts: str | None, ms_played: int | None, **members
) -> dict:
    metadata = {
        "master_metadata_album_artist_name": "X",
        "master_metadata_track_name": track_id.upper(),
    }
    return record(
        track_id, ts, listener_id=listener_id, ms_played=ms_played, **metadata | members
    )


HISTORY = with_row_ids(
    make_play_record(
        1, "a2", "2024-01-01T10:00:00Z", MINUTE_MS, offline=True, reason_end="fwdbtn"
    ),
    make_play_record(
        1, "b1", "2024-01-02T10:30:00Z", 3 * MINUTE_MS, offline=True, skipped=True
    ),
    make_play_record(1, "a1", "2024-01-02T11:00:00Z", None, offline=False),
    # Late-arriving play whose timestamp falls in the previous year in UTC.
    make_play_record(1, "a1", "2024-01-01T01:00:00+02:00", 2 * MINUTE_MS),
    make_play_record(2, "b1", "2022-05-05T10:00:00Z", MINUTE_MS, reason_end="fwdbtn"),
    make_play_record(2, "zz", "2024-03-03T10:00:00Z", MINUTE_MS),
    make_play_record(2, "c1", None, MINUTE_MS),
    make_play_record(
        2, "nn", "never", MINUTE_MS, master_metadata_album_artist_name=None
    ),
    record(None),
)
CATALOG_COLUMNS = (
    *("lookup_key", "returned_id", "track_name", "artist_id", "artist_name"),
    *("album_id", "album_name", "album_release_date", "album_total_tracks"),
)
CATALOG = [
    ("a1", "a1", "Song", "ann", "Ann", "first", "First", "1999-05", 9),
    ("a2", "a2", "SONG", "ann", None, "first", None, "0000", None),
    ("b1", "b1", "Song", "bob", "", "second", "", "n/a", 1),
    ("c1", "a2", "Other", "cy", "Cy", "third", "Third", "2001", 3),
]
FEATURES = {
    "a1": {"valence": 0.2, "energy": math.nan},
    "a2": {"valence": 0.8, "energy": 0.5},
    "b1": None,
}
TAGS = {
    "x||a1": (["Rock", "nu rock", "indie pop", "rock"], ["pop", "nu rock"]),
    "x||a2": ([" ", "Rock Live", None], ["calm"]),
    "x||b1": (None, None),
}
TAG_REPLIES = [
    ("x", None, "busy", None),
    ("X", None, None, [{"name": "Folk", "weight": "50"}]),
    ("X", "zz", "Track NOT found", None),
    *[("X", "C1", "busy", None)] * 3,
    ("X", "C1", None, []),
]

EXPECTED = {
    "pending_keys": [
        ("catalog", "nn", "absent"),
        ("catalog", "zz", "absent"),
        ("features", "b1", "cached_null"),
        ("features", "c1", "absent"),
        ("features", "nn", "absent"),
        ("features", "zz", "absent"),
        ("tags", "x||b1", "cached_null"),
        ("tags", "x||c1", "absent"),
        ("tags", "x||zz", "absent"),
    ],
    "feature_request_batches": [(1, 3, "zz,c1,nn")],
    "tag_lookup_pass": [("x||c1", "error", [], []), ("x||zz", "found", [], ["folk"])],
    "artist_first_year": [
        (1, "ann", 2023, 1, 2023, True),
        (1, "ann", 2024, 2, 2023, False),
        (1, "bob", 2024, 1, 2024, True),
        (2, "bob", 2022, 1, 2022, True),
    ],
    "dim_artist": [("ann", "Unknown"), ("bob", "")],
    "dim_album": [("first", "Unknown", 0, None, None), ("second", "", None, None, 1)],
    "skip_rate_by_artist": [("ann", "Unknown", 3, 1, 1 / 3), ("bob", "", 2, 1, 0.5)],
    "mood_by_year": [
        (1, 2023, 1, 0.2, None, None, None),
        (1, 2024, 3, 0.5, 0.5, 0.3, None),
        (2, 2022, 1, None, None, None, None),
        (2, 2024, 1, None, None, None, None),
    ],
    "top_artists_by_time": [
        (1, 1, "ann", "Unknown", 3 * MINUTE_MS, 3),
        (1, 2, "bob", "", 3 * MINUTE_MS, 1),
        (2, 1, "bob", "", MINUTE_MS, 1),
    ],
    "monthly_artist_discovery": [
        (1, date(2023, 12, 1), 1, 1, 1, 1, 1.0),
        (1, date(2024, 1, 1), 2, 1, 3, 1, 1 / 3),
        (2, date(2022, 5, 1), 1, 1, 1, 1, 1.0),
    ],
    "offline_patterns": [
        (False, 11, 1, 0.0, 0.0),
        (True, 10, 2, 4.0, 0.5),
        (None, 10, 2, 2.0, 0.5),
        (None, 23, 1, 2.0, 0.0),
    ],
    "tag_verdicts": [
        (" ", 1, 0, [], "blank"),
        ("calm", 0, 1, [], "no_keyword"),
        ("indie pop", 1, 0, ["indie", "pop"], "valid"),
        ("nu rock", 1, 1, ["rock"], "valid"),
        ("pop", 0, 1, ["pop"], "valid"),
        ("rock", 2, 0, ["rock"], "valid"),
        ("rock live", 1, 0, ["rock"], "blocked"),
    ],
    "suggest_genre_buckets": [("indie pop", 1, "Rock", 1), ("nu rock", 2, "Pop", 1)],
    "missing_name_audit": [
        ("a2", True, False, True, True, 1, MINUTE_MS),
        ("zz", False, True, True, True, 1, MINUTE_MS),
    ],
    "enrichment_coverage": [
        (2022, 1, 1, 1, 0, 0, 0, 1),
        (2023, 1, 1, 1, 1, 1, 0, 0),
        (2024, 4, 3, 3, 2, 1, 1, 2),
    ],
    "track_identity_groups": [
        ("a1", "a1", 3, 3),
        ("a2", "a1", 3, 3),
        ("b1", "b1", 1, 2),
        ("c1", "a1", 3, 3),
    ],
    "listener_year_summary": [
        (1, 2023, 1, 2 * MINUTE_MS, 1, 1, 1, 1, "ann", "rock"),
        (1, 2024, 3, 4 * MINUTE_MS, 3, 2, 2, 2, "bob", "pop"),
        (2, 2022, 1, MINUTE_MS, 1, 1, 1, 1, "bob", None),
        (2, 2024, 1, MINUTE_MS, 1, 0, 1, 1, None, None),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    reply_columns = ("artist_name", "track_name", "error_text", "tags")
    return write_tables(
        tmp_path_factory.mktemp("example"),
        play_history=HISTORY,
        catalog_cache=[dict(zip(CATALOG_COLUMNS, entry)) for entry in CATALOG],
        feature_cache=[
            {"lookup_key": key, "features": entry} for key, entry in FEATURES.items()
        ],
        tag_cache=[
            {"lookup_key": key, "track_tags": track_tags, "artist_tags": artist_tags}
            for key, (track_tags, artist_tags) in TAGS.items()
        ],
        tag_replies=[
            dict(zip(reply_columns, reply), reply_id=i)
            for i, reply in enumerate(TAG_REPLIES)
        ],
        genre_keywords=[{"keyword": keyword} for keyword in ("rock", "pop", "indie")],
        blocked_tags=[{"tag_name": "ROCK live"}],
        genre_buckets=[
            {"genre": genre, "genre_bucket": genre.title()} for genre in ("rock", "pop")
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(rows(all_queries()[name](spark, folder)), EXPECTED[name])


def test_cube_subtotals_count_distinct_tracks_and_listeners(spark, folder):
    cube_df = all_queries()["dashboard_cube"](spark, folder)
    assert rows(cube_df.filter("year_label IS NULL")) == [
        (None, "Pop", "true", 1, MINUTE_MS, 1, 1, 1),
        (None, "Pop", None, 1, MINUTE_MS, 1, 1, 1),
        (None, "Rock", "false", 1, 0, 0, 1, 1),
        (None, "Rock", "unknown", 1, 2 * MINUTE_MS, 0, 1, 1),
        (None, "Rock", None, 2, 2 * MINUTE_MS, 0, 1, 1),
        (None, "unknown", "true", 1, 3 * MINUTE_MS, 0, 1, 1),
        (None, "unknown", "unknown", 2, 2 * MINUTE_MS, 1, 2, 1),
        (None, "unknown", None, 3, 5 * MINUTE_MS, 1, 2, 2),
        (None, None, "false", 1, 0, 0, 1, 1),
        (None, None, "true", 2, 4 * MINUTE_MS, 1, 2, 1),
        (None, None, "unknown", 3, 4 * MINUTE_MS, 1, 3, 2),
        (None, None, None, 6, 8 * MINUTE_MS, 2, 4, 2),
    ]
