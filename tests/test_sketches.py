"""Check that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from earshot.analytics import sketches
from earshot.queries import listening
from earshot.queries.stated import prepend_dependency_ctes
from tests.helpers import rows, run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(
        data_dir, prepend_dependency_ctes(f"-- uses: genre_plays\n{statement}")
    )[1]


def test_approx_reach_is_within_five_percent(spark, folder):
    expected = run_exact_query(
        folder,
        """SELECT label, count(*), count(DISTINCT listener_id), count(DISTINCT track_id),
                  count(DISTINCT artist_id)
           FROM genre_plays,
                unnest([strftime(played_at, '%Y-%m'), calendar_year::VARCHAR, 'all']) l(label)
           GROUP BY label""",
    )
    actual = rows(listening.approx_listening_reach(spark, folder))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for estimates, exact_counts in zip(actual, expected):
        assert estimates[2:] == pytest.approx(exact_counts[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    statement = """SELECT genre, list(ms_played ORDER BY ms_played) FROM genre_plays
                   WHERE ms_played IS NOT NULL GROUP BY genre"""
    durations_by_genre = dict(run_exact_query(folder, statement))
    actual = rows(listening.approx_play_length_quantiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        genre: len(durations) for genre, durations in durations_by_genre.items()
    }
    for genre, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, value in zip(sketches.QUANTILES.values(), estimates):
            min_rank = bisect_left(durations_by_genre[genre], value) + 1
            max_rank = bisect_right(durations_by_genre[genre], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def assert_heavy_hitters_accurate(
    actual: list[tuple], exact_counts: dict[tuple, int]
) -> None:
    yearly_totals = Counter()
    for (year, _), count in exact_counts.items():
        yearly_totals[year] += count
    required_keys = {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * yearly_totals[key[0]]
    }
    assert required_keys and required_keys <= {row[:2] for row in actual}
    for year, track_id, estimate, year_plays in actual:
        assert year_plays == yearly_totals[year]
        assert (
            exact_counts[year, track_id]
            >= 0.001 * year_plays
            >= abs(estimate - exact_counts[year, track_id])
        )


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    exact_rows = run_exact_query(
        folder, "SELECT calendar_year, track_id, count(*) FROM genre_plays GROUP BY ALL"
    )
    actual = rows(listening.approx_heavy_tracks(spark, folder))
    assert_heavy_hitters_accurate(actual, {row[:2]: row[2] for row in exact_rows})


def test_heavy_hitters_are_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    plays_df = spark.range(0, 600_000, 1, 6).selectExpr(
        "timestamp_ntz'2024-06-01' AS played_at",
        "string(int(pow(1e8, rand(1)))) AS track_id",
    )
    exact_counts = {
        (2024, track_id): count
        for track_id, count in rows(plays_df.groupBy("track_id").count())
    }
    assert len(exact_counts) > 200_000
    assert_heavy_hitters_accurate(
        rows(sketches.estimate_top_tracks(plays_df)), exact_counts
    )
