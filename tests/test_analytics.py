from datetime import date
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.analytics import (
    artists,
    engagement,
    genres,
    phases,
    sessions,
    summaries,
    volume,
)
from earshot.vocabulary import Vocabulary
from tests.helpers import plays, record, rows, table, values


def make_plays_at(*timestamps: str, **members):
    return plays(*[record(ts=f"{ts}Z", **members) for ts in timestamps])


def make_yearly_plays(column: str, counts_by_year: dict[int, dict]):
    """Expand play counts by year and column value into a DataFrame with one row per play."""
    play_rows = [
        (year, v)
        for year, counts in counts_by_year.items()
        for v, n in counts.items()
        for _ in range(n)
    ]
    return table(
        f"calendar_year int, {column} string, ms_played bigint, reason_end string",
        *play_rows,
    )


def test_monthly_listening_rounds_exactly_and_counts_null_duration_plays(spark):
    plays_df = plays(
        record(ms_played=60_300), record(ts="2024-03-31T23:59:59Z", ms_played=None)
    )
    assert rows(volume.monthly_listening(plays_df, by=())) == [
        (2024, 1, date(2024, 1, 1), 1, 1.01),
        (2024, 3, date(2024, 3, 1), 1, None),
    ]


@pytest.mark.parametrize(
    "second, exact, minutes",
    [("30", False, 0), ("00", False, 1), ("30", True, 118 / 60)],
)
def test_heatmap_truncates_minutes_per_timestamp_unless_exact(
    spark, second, exact, minutes
):
    plays_df = make_plays_at(
        "2024-01-01T23:30:00", f"2024-01-01T23:30:{second}", ms_played=59_000
    )
    heatmap = rows(volume.weekday_hour_pivot(plays_df, by=(), exact=exact))
    assert [len(row) for row in heatmap] == [2 + 24] * 7
    assert heatmap[1] == (2, "Monday", *[0] * 23, pytest.approx(minutes))


def test_rolling_mean_includes_days_without_plays(spark):
    plays_df = make_plays_at(*["2024-02-28T10:00:00"] * 3, *["2024-03-01T01:00:00"] * 6)
    series = rows(volume.rolling_daily_plays(plays_df, by=()))
    assert [row[1:] for row in series] == [(3, 3.0), (0, 1.5), (6, 3.0)]


def test_shares_and_entropy_exclude_unknown_genres(spark):
    plays_df = make_yearly_plays(
        "genre", {2024: {"rock": 2, "hard rock": 1, "acid jazz": 1, "unknown": 4}}
    )
    shares = dict(rows(genres.genre_share(plays_df, by=()), "track_genre", "pct"))
    assert shares == {"rock": 50, "hard rock": 25, "acid jazz": 25}
    buckets_df = genres.bucket_share(plays_df, Vocabulary(), by=())
    assert dict(rows(buckets_df, "genre_bucket", "pct")) == {
        "Rock": 75,
        "acid jazz": 25,
    }
    assert rows(genres.genre_entropy(plays_df, by=())) == [(2024, 4, 3, 1.5)]


def test_top_buckets_breaks_ties_by_name_with_uppercase_first(spark):
    plays_df = make_yearly_plays("genre", {2024: dict.fromkeys("abcdefghijZ", 1)})
    ranked_buckets = rows(
        genres.top_buckets(plays_df, Vocabulary(), by=()), "bucket_rank", "genre_bucket"
    )
    assert ranked_buckets == list(enumerate("Zabcdefghi", 1))


def test_genre_shift_requires_consecutive_years(spark):
    plays_df = make_yearly_plays(
        "genre", {2020: {"a": 1}, 2022: {"a": 2, "b": 1}, 2023: {"b": 2, "c": 1}}
    )
    shift = rows(genres.genre_shift(plays_df, Vocabulary(), by=()))
    assert shift == [(2023, pytest.approx(200 / 3), "b", 1, 1)]


def test_discovery_counts_plays_and_does_not_treat_returning_artists_as_new(spark):
    plays_df = make_yearly_plays(
        "artist_id", {2021: {"x": 2}, 2024: {"x": 1, "y": 3, None: 5}}
    )
    assert rows(artists.yearly_discovery(plays_df, by=())) == [
        (2021, 2, 0, 2, 1.0, 0.0),
        (2024, 3, 1, 4, 0.75, 0.25),
    ]


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    plays_df = make_plays_at(
        "2024-01-01T23:45:00", "2024-01-02T00:15:00", "2024-01-02T00:45:01"
    )
    assert values(sessions.listening_sessions(plays_df), "play_count") == [1, 2]
    assert values(
        sessions.listening_sessions(plays_df, gap_minutes=31), "play_count"
    ) == [3]


def test_session_length_bins_start_at_zero(spark):
    sessions_df = table(
        "ms_played bigint, play_count bigint", (-400_000, 1), (299_999, 2), (300_000, 4)
    )
    assert rows(sessions.session_length_distribution(sessions_df)) == [
        (0, 2, 3, 2 / 3),
        (5, 1, 4, 1 / 3),
    ]


def test_streak_resets_at_year_boundary(spark):
    days = ["2023-12-30", "2023-12-31", "2024-01-01", "2024-01-03"]
    streaks_df = summaries.daily_streaks(
        make_plays_at(*[f"{day}T12:00:00" for day in days]), by=()
    )
    assert rows(streaks_df) == [(2023, 2, 2), (2024, 2, 1)]


def test_completion_is_clamped_between_zero_and_one(spark):
    plays_df = plays(*[record(ms_played=ms) for ms in (-1, 50, 900, None)])
    tracks_df = table("track_id string, duration_ms int", ("t1", 100))
    assert rows(engagement.track_engagement(plays_df, tracks_df)) == [
        ("t1", 4, 1, 0, 0, 0.5)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 1, 2, 7]), max_size=12),
    st.sampled_from([1, 10**11]),
)
def test_phase_bounds_match_brute_force(inner_counts, scale):
    series = [count * scale for count in (1, *inner_counts, 1)]

    def sum_squared_error(bounds: list[int]) -> Fraction:
        segments = [series[start:end] for start, end in pairwise(bounds)]
        return sum(
            (n - Fraction(sum(segment), len(segment))) ** 2
            for segment in segments
            for n in segment
        )

    candidate_splits = combinations(range(1, len(series)), min(2, len(series) - 1))
    active_months = np.flatnonzero(series)
    expected = min(
        ([0, *splits, len(series)] for splits in candidate_splits),
        key=sum_squared_error,
    )
    assert (
        phases.best_bounds(active_months, np.array(series)[active_months]) == expected
    )


def test_early_outlier_play_creates_one_long_inactive_phase(spark):
    plays_df = make_plays_at("1001-05-01T00:00:00", "2024-01-05T00:00:00")
    actual = rows(
        phases.segment_listening_phases(plays_df),
        "phase_no",
        "first_month",
        "play_count",
    )
    assert actual == [
        (1, date(1001, 5, 1), 1),
        (2, date(1001, 6, 1), 0),
        (3, date(2024, 1, 1), 1),
    ]
    assert rows(phases.segment_listening_phases(plays(), by=())) == []
