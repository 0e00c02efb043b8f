import pytest

from earshot.dataset import Dataset
from earshot.operators import audits
from earshot.operators.plays import (
    first_tracks,
    music_plays,
    aggregate_plays,
    invalid_timestamp_records,
    unique_tracks,
)
from tests.helpers import parse_timestamp, history, plays, record, rows, table


def test_plays_exclude_records_without_track_uri(spark):
    uris = [None, "", "music:track:t1", "t2", "music:track:", "music:track: T1"]
    plays_df = plays(*[record(track_uri=uri) for uri in uris])
    assert rows(plays_df, "file_pos", "track_id") == [
        (2, "t1"),
        (3, "t2"),
        (4, ""),
        (5, " T1"),
    ]


def test_play_quarantined_and_non_music_counts_sum_to_total(spark, odd_dir):
    history_df = Dataset(spark, odd_dir).history
    non_music_df = history_df.filter("track_uri IS NULL OR track_uri = ''")
    counts = [
        df.count()
        for df in (
            music_plays(history_df),
            invalid_timestamp_records(history_df),
            non_music_df,
        )
    ]
    assert all(counts) and sum(counts) == history_df.count()


@pytest.fixture
def tracks(spark):
    return unique_tracks(
        history(
            record("t2", file_id=2, file_pos=0, master_metadata_track_name="New"),
            record("t1", file_id=1, file_pos=9),
            record(
                "t2", ts=None, file_id=1, file_pos=3, master_metadata_track_name="Old"
            ),
        )
    )


def test_track_name_comes_from_first_record_even_with_null_timestamp(tracks):
    assert rows(tracks, "track_id", "track_name") == [("t1", None), ("t2", "Old")]


@pytest.mark.parametrize("limit, kept", [(1, 1), (50, 2), (5000, 2), (0, 2), (None, 2)])
def test_first_tracks_applies_limit_in_first_seen_order(tracks, limit, kept):
    actual = rows(first_tracks(tracks, limit), "seen_order", "track_id")
    assert actual == [(1, "t2"), (2, "t1")][:kept]


def test_first_tracks_rejects_negative_limit(tracks):
    with pytest.raises(ValueError, match="negative"):
        first_tracks(tracks, -1)


def test_reaggregation_matches_direct_aggregation(spark, odd_dir):
    plays_df = Dataset(spark, odd_dir).plays
    preaggregated_df = aggregate_plays(plays_df, "listener_id", "track_id")
    assert rows(aggregate_plays(preaggregated_df, "listener_id")) == rows(
        aggregate_plays(plays_df, "listener_id")
    )


def test_unmatched_tracks_are_listed_in_order_of_first_play(spark):
    plays_df = plays(*map(record, ["z", "known", "a", "z", "m"]))
    known_tracks_df = table("track_id string", ("known",))
    assert rows(audits.unmatched_report(plays_df, known_tracks_df, listed=2)) == [
        (5, 4, 3, ["z", "a"])
    ]
    assert rows(audits.unmatched_report(plays(), known_tracks_df)) == [(0, 0, 0, [])]


def test_duplicate_plays_are_detected_across_utc_offsets(spark):
    plays_df = plays(
        record(ts="2024-01-01T12:00:00Z", file_id=2, ms_played=None),
        record(ts="2024-01-01T17:30:00+05:30", ms_played=None),
        record(ts="2024-01-01T12:00:00Z"),
    )
    expected = (1, "t1", parse_timestamp("2024-01-01T12:00"), None, 2, 2, 1, 1, 0)
    assert rows(audits.repeated_plays(plays_df)) == [expected]
