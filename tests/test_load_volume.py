"""Loads must not shuffle full track records when the IDs alone are sufficient."""

import pytest
from earshot.operators.dimensions import fact_plays
from earshot.plans import staging, warehouse
from earshot.sources.scratch import Scratch
from tests.helpers import get_executed_plan, rows, shuffled_bytes, table

VERSIONS_SCHEMA = "track_id string, first_play bigint, track_name string"


def test_single_version_tracks_are_loaded_without_a_shuffle(spark):
    tracks_df = warehouse._first_version_per_track(
        table(VERSIONS_SCHEMA, ("a", 2, "A"), ("b", 1, None))
    )
    assert "Exchange" not in get_executed_plan(tracks_df)
    assert rows(tracks_df) == [("a", 2, "A"), ("b", 1, None)]


def test_track_deduplication_keeps_earliest_played_version(spark):
    versions_df = table(
        VERSIONS_SCHEMA, ("a", 2, "Later"), ("a", 1, None), ("b", 3, "B")
    )
    assert rows(warehouse._first_version_per_track(versions_df)) == [
        ("a", 1, None),
        ("b", 3, "B"),
    ]


@pytest.mark.parametrize(
    "most_ids, texts_move", [(1_000, False), (50, False), (5, True)]
)
def test_loaded_files_are_skipped_without_shuffling_file_contents(
    at_scale, spark, store, monkeypatch, most_ids, texts_move
):
    monkeypatch.setattr(staging, "_MAX_BROADCAST_IDS", most_ids, raising=False)
    # Synthetic unparseable files of 64,000 characters each that compress poorly.
    noise_expr = "concat_ws('', transform(sequence(1, 1000), n -> sha2(string(n * 100 + id), 256)))"
    files_df = spark.range(20).selectExpr(
        "id AS file_id",
        "id AS listener_id",
        "'f' AS file_name",
        f"{noise_expr} AS file_text",
    )
    store.save(staging.LOADED_FILES, spark.range(10, 110).toDF("file_id"))
    with shuffled_bytes(spark) as shuffle_sizes:
        exports = staging.unpack_new_files(
            files_df, store.snapshot(), Scratch(spark), None
        )
    assert (sum(shuffle_sizes) > 64_000) == texts_move
    expected = list(enumerate(["unreadable"] * 10 + ["skipped"] * 10))
    assert rows(exports.accounts, "file_id", "status") == expected
