"""Tests for detecting stale staged rows that require a backfill."""

import pytest

from earshot.plans import backfill
from earshot.schemas import STAGED_TRACK
from tests.helpers import table


@pytest.mark.parametrize(
    "staged, wanted",
    [
        ({"track_name": None}, {"track_name": ""}),
        ({"track_name": "A"}, {"album_name": "A"}),
        ({"track_tags": []}, {"track_tags": [None]}),
    ],
)
def test_row_hashes_distinguish_nearly_identical_rows(spark, staged, wanted):
    staged_df, target_df = (
        table(STAGED_TRACK, {"track_id": "a"} | row) for row in (staged, wanted)
    )
    assert backfill._has_stale_versions(staged_df, target_df)
    assert not backfill._has_stale_versions(staged_df, staged_df.union(target_df))
