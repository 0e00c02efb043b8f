import json
import logging
import math
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earshot import schemas
from earshot.analytics.engagement import skip_rates
from earshot.analytics.genres import genre_share
from earshot.dataset import Dataset
from earshot.lookups.cache import open_caches
from earshot.lookups.services import RecordedCatalog
from earshot.operators import constraints, dimensions
from earshot.operators.enrichment import Caches
from earshot.plans import loads, report, staging, warehouse
from earshot.plans.backfill import backfill_warehouse
from earshot.plans.enrichment import Enricher
from earshot.queries.warehouse import warehouse_constraints
from earshot.sources.scratch import Scratch
from earshot.sources.store import TableStore
from tests.helpers import history, plays, record, rows, scans, table, values


def make_export_file(file_id: int, *records: dict) -> dict:
    return {
        "file_id": file_id,
        "listener_id": 1,
        "file_name": "f",
        "file_text": json.dumps(records),
    }


def make_play_record(track_id: str, ts: str | None) -> dict:
    metadata = {
        "master_metadata_album_artist_name": "x",
        "master_metadata_track_name": track_id,
    }
    return record(track_id, ts, ms_played=120_000, **metadata)


INITIAL_FILES = [
    make_export_file(
        1,
        make_play_record("t1", "2024-01-01T23:00:00Z"),
        make_play_record("t2", None),
        record(None),
    ),
    make_export_file(
        2,
        make_play_record("t1", "2024-01-03T01:00:00Z"),
        make_play_record("local", "2024-01-03T02:00:00Z"),
    ),
    make_export_file(3) | {"file_text": None},
]
INCREMENTAL_FILE = make_export_file(
    9,
    *[
        make_play_record(track_id, "2023-12-30T10:00:00Z")
        for track_id in ("t1", "t2", "t3")
    ],
)


@pytest.fixture(scope="module")
def enricher(spark, tmp_path_factory):
    artist_by_track = {"t1": "ann", "t2": "ann", "t3": "bob"}
    tags = {
        "t1": (["indie rock"], ["techno"]),
        "t2": ([], ["pop"]),
        "t3": ([], ["jazz"]),
    }
    seed_caches = Caches(
        table(
            schemas.CATALOG_CACHE,
            *[
                {"lookup_key": t, "artist_id": a, "album_id": f"of {a}"}
                for t, a in artist_by_track.items()
            ],
        ),
        table(schemas.FEATURE_CACHE),
        table(
            schemas.to_ddl(schemas.TAG_CACHE),
            *[(f"x||{t}", *tag_lists) for t, tag_lists in tags.items()],
        ),
    )
    return Enricher(open_caches(spark, tmp_path_factory.mktemp("caches"), seed_caches))


@pytest.fixture(scope="module")
def first_build(spark, enricher, tmp_path_factory):
    warehouse_store = TableStore(spark, tmp_path_factory.mktemp("warehouse"))
    loads.rebuild_from_exports(
        table(schemas.EXPORT_FILES, *INITIAL_FILES), enricher, warehouse_store
    )
    return warehouse_store


@pytest.fixture
def built(first_build, store):
    """Return a per-test copy of the initial warehouse build that is safe to modify."""
    shutil.copytree(first_build.root.path, store.root.path)
    return store


def read_star_tables(store: TableStore) -> dict[str, list]:
    return {
        name: rows(df) for name, df in warehouse.star_tables(store.snapshot()).items()
    }


def stop(*arguments, **options):
    raise RuntimeError("stopped")


def read_genres_by_id(store: TableStore, entity: str) -> dict:
    from_clause = f"bridge_{entity}_genre JOIN dim_genre USING (genre_id)"
    return dict(rows(store.sql(f"SELECT {entity}_id, genre_name FROM {from_clause}")))


def test_dim_date_is_empty_without_plays(spark):
    assert rows(dimensions.dim_date(plays())) == []


def test_staging_keeps_unmatched_plays_and_fails_atomically_on_duplicate_track(store):
    history_df = history(
        record("t1"), record("t2", master_metadata_track_name="Raw"), record("t2")
    )
    enriched_track = {"track_id": "t1", "track_name": "Song"}
    stats = staging.build_staging(
        history_df, table(schemas.ENRICHED_TRACK, enriched_track), store
    )
    assert (stats.plays, stats.unmatched_plays, stats.first_track_ids) == (3, 2, ["t2"])
    with pytest.raises(ValueError, match="more than once"):
        staging.build_staging(
            history_df,
            table(schemas.ENRICHED_TRACK, enriched_track, enriched_track),
            store,
        )
    staged_rows = rows(store.read(staging.STAGING), "staging_id", "track_name")
    assert staged_rows == [(1, "Song"), (2, None), (3, None)]


def test_rebuild_publishes_declared_tables_and_quarantines_invalid_input(first_build):
    snapshot = first_build.snapshot()
    assert set(snapshot.table_names) == {
        *schemas.STAR_SCHEMA,
        *staging.LOAD_TABLES,
        "enriched_tracks",
        "exported_tracks",
    }
    for name, df in warehouse.star_tables(snapshot).items():
        assert df.dtypes == list(schemas.STAR_SCHEMA[name].items())
    assert values(snapshot.read("dim_date"), "date_key") == [
        20240101,
        20240102,
        20240103,
    ]
    assert values(snapshot.read("dim_genre"), "genre_name") == [
        "indie rock",
        "techno",
        "unknown",
    ]
    assert values(snapshot.read(staging.QUARANTINED_FILES), "file_id") == [3]
    assert rows(snapshot.read(staging.QUARANTINED_RECORDS), "file_id", "file_pos") == [
        (1, 1)
    ]


def test_build_is_idempotent(built, first_build):
    warehouse.build_warehouse(built)
    assert read_star_tables(built) == read_star_tables(first_build)


def test_failed_rebuild_can_be_retried(enricher, first_build, store, monkeypatch):
    files_df = table(schemas.EXPORT_FILES, *INITIAL_FILES)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(loads, "extend_star", stop)
        loads.rebuild_from_exports(files_df, enricher, store)
    assert store.snapshot().table_names == []
    loads.rebuild_from_exports(files_df, enricher, store)
    assert read_star_tables(store) == read_star_tables(first_build)


def test_build_with_constraint_violation_is_not_published(built):
    version_before = built.snapshot().version
    staging_df = built.read(staging.STAGING)
    with pytest.raises(
        constraints.ConstraintError, match="fact_plays.listen_id breaks unique 3"
    ):
        warehouse.build_warehouse(built, staging=staging_df.union(staging_df))
    assert built.snapshot().version == version_before
    assert built.read(warehouse.FACT).count() == 3


def test_incremental_load_is_append_only_and_idempotent(built, enricher):
    files_df = table(schemas.EXPORT_FILES, *INITIAL_FILES, INCREMENTAL_FILE)
    before = read_star_tables(built)
    inserted_df = loads.load_new_exports(files_df, enricher, built)
    assert rows(
        inserted_df, "listen_id", "track_id", "new_track", "new_artist", "new_album"
    ) == [
        (4, "t1", False, False, False),
        (5, "t2", True, False, False),
        (6, "t3", True, True, True),
    ]
    after = read_star_tables(built)
    assert all(row in after[name] for name in before for row in before[name])
    assert [row[0] for row in after["dim_date"]][:3] == [20231230, 20231231, 20240101]
    assert read_genres_by_id(built, "artist") == {"ann": "techno", "bob": "jazz"}
    assert read_genres_by_id(built, "track")["t2"] == "techno"
    assert values(built.read("enriched_tracks"), "track_id") == [
        "local",
        "t1",
        "t2",
        "t3",
    ]

    assert loads.load_new_exports(files_df, enricher, built).isEmpty()
    assert read_star_tables(built) == after
    assert values(built.read(staging.QUARANTINED_FILES), "file_id") == [3]


def test_file_with_unrecognised_fields_is_reported_and_can_be_loaded_later(
    built, enricher, monkeypatch
):
    monkeypatch.setattr("earshot.sources.store._MAX_SAVES", 1)
    play_fields = {"ts": "2024-02-01T00:00:00Z", "ms_played": 5}
    files_df = table(
        schemas.EXPORT_FILES,
        make_export_file(
            7,
            {"any_track_uri": "t1", **play_fields},
            {"any_track_uri": "t1"},
            {"any_episode_uri": "e"},
        ),
        make_export_file(8, *[{"link": "t3", **play_fields}] * 4),
    )
    assert values(loads.load_new_exports(files_df, enricher, built), "listen_id") == [4]
    retry_df = loads.load_new_exports(
        files_df, enricher, built, members={"track_uri": "link"}
    )
    assert values(retry_df, "listen_id") == [5, 6, 7, 8]
    audit_df = built.read(staging.FILE_ACCOUNTS).drop("listener_id", "file_name")
    assert rows(audit_df.filter("load_no > 1")) == [
        (2, 7, "loaded", 1, 5, 1, 1),
        (2, 8, "unrecognised", 0, 0, 0, 0),
        (3, 7, "skipped", 0, 0, 0, 0),
        (3, 8, "loaded", 4, 20, 0, 0),
    ]
    assert len(built.snapshot().saves(warehouse.FACT)) == 1
    assert values(built.read(warehouse.FACT), "listen_id") == list(range(1, 9))


def test_rebuild_without_usable_files_does_not_overwrite_warehouse(built, enricher):
    version_before = built.snapshot().version
    files_df = table(
        schemas.EXPORT_FILES,
        make_export_file(7, {"link": "t1"}),
        make_export_file(8),
        INITIAL_FILES[2],
    )
    with pytest.raises(ValueError, match="None of the export files"):
        loads.rebuild_from_exports(files_df, enricher, built)
    assert built.snapshot().version == version_before


def test_incremental_load_does_not_scan_existing_plays(spark, built, enricher):
    files_df = table(
        schemas.EXPORT_FILES,
        make_export_file(9, make_play_record("t1", "2024-05-01T10:00:00Z")),
    )
    with scans(spark, "(staging_id|listen_id)") as play_scans:
        loads.load_new_exports(files_df, enricher, built)
    assert set(play_scans) == {1}


def test_build_scans_history_three_times_and_staging_twice(spark, odd_dir, store):
    dataset = Dataset(spark, odd_dir)
    history_pattern = "(ts|master_metadata_track_name)"
    with scans(spark, history_pattern) as history_scans, scans(
        spark, "staging_id"
    ) as staging_scans:
        staging.build_staging(dataset.history, dataset.enriched_tracks, store)
        warehouse.build_warehouse(store)
    assert (len(history_scans), len(staging_scans)) == (3, 2)
    for file in Path(store.root / warehouse.FACT).rglob("*.parquet"):
        timestamps = pq.ParquetFile(file).read()["played_at"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_rebuild_materializes_enriched_tracks_once(
    enricher, first_build, store, monkeypatch
):
    materialized_columns = []
    original_keep = Scratch.keep

    def spy_on_keep(scratch, df):
        materialized_columns.append(df.columns)
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", spy_on_keep)
    loads.rebuild_from_exports(
        table(schemas.EXPORT_FILES, *INITIAL_FILES), enricher, store
    )
    assert (
        materialized_columns
        and list(schemas.ENRICHED_TRACK) not in materialized_columns
    )
    assert read_star_tables(store) == read_star_tables(first_build)


def test_build_classifies_artist_tags_once(spark, built):
    with scans(spark, "artist_id#[0-9]+,artist_tags") as tag_scans:
        warehouse.build_warehouse(built)
    assert len(tag_scans) == 1


def test_backfill_updates_all_tables_atomically_and_is_idempotent(
    spark, built, enricher, tmp_path, monkeypatch
):
    body = json.dumps(
        {"id": "local", "name": "Found", "artists": [{"id": "ann", "name": "Ann"}]}
    )
    responses_df = table(
        schemas.to_ddl(schemas.CATALOG_REPLIES), (1, "local", 200, body)
    )
    caches = open_caches(spark, tmp_path / "caches", enricher.entries())
    backfill_enricher = Enricher(caches, {"catalog": RecordedCatalog(responses_df)})
    before = read_star_tables(built)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(warehouse, "enforce", stop)
        backfill_warehouse(built, backfill_enricher)
    assert read_star_tables(built) == before

    corrected_df = backfill_warehouse(built, backfill_enricher)
    assert rows(corrected_df) == [
        (3, "local", "Found", "ann", "Unknown", None, None, "unknown", "techno")
    ]
    assert rows(built.read(warehouse.FACT), "listen_id", "artist_id", "ms_played") == [
        (listen_id, "ann", 120_000) for listen_id in (1, 2, 3)
    ]
    assert values(built.read(staging.STAGING), "track_name") == ["Found", None, None]
    version = built.snapshot().version
    assert (
        backfill_warehouse(built, backfill_enricher).isEmpty()
        and built.snapshot().version == version
    )


def test_insert_if_absent_preserves_existing_rows_and_is_idempotent(store):
    store.save("names", table("id int, name string", (1, "Unknown")))
    incoming_df = table("id int, name string", (1, "Ann"), (2, "Bob"))
    with store.change() as txn:
        insert_counts = [
            warehouse.insert_if_absent(txn, "names", incoming_df, "id")
            for _ in range(2)
        ]
    assert (insert_counts, rows(store.read("names"))) == (
        [1, 0],
        [(1, "Unknown"), (2, "Bob")],
    )


def test_failed_load_is_rolled_back(built, enricher, monkeypatch):
    monkeypatch.setattr(warehouse, "enforce", stop)
    paths_before = sorted(Path(built.root.path).rglob("*"))
    with pytest.raises(RuntimeError, match="stopped"):
        loads.load_new_exports(
            table(schemas.EXPORT_FILES, INCREMENTAL_FILE), enricher, built
        )
    assert sorted(Path(built.root.path).rglob("*")) == paths_before


def test_reset_truncates_tables_and_preserves_schema(built):
    staging.reset_warehouse(built)
    assert not any(read_star_tables(built).values())
    assert built.read(staging.STAGING).dtypes == list(schemas.STAGING.items())


def test_violations_are_counted_per_constraint_type(spark):
    tables = {
        "parent": table("id int", (1,), (1,), (1,), (2,), (None,), (None,)),
        "child": table("id int", (1,), (3,), (3,), (None,)),
        "empty": table("id int"),
    }
    rules = [
        *constraints.primary_key("parent", "id"),
        *constraints.foreign_keys("child", id="parent"),
        *constraints.unique("empty", "id"),
    ]
    assert rows(constraints.count_violations(tables, rules)) == [
        ("child", "id", "foreign_key", 2),
        ("empty", "id", "unique", 0),
        ("parent", "id", "not_null", 2),
        ("parent", "id", "unique", 1),
    ]


def test_warehouse_built_from_edge_case_data_satisfies_all_constraints(spark, odd_dir):
    violations = values(warehouse_constraints(spark, odd_dir), "violations")
    assert violations == [0] * len(constraints.STAR_RULES)


def test_analytics_run_on_persisted_star_schema(first_build):
    joined_df = warehouse.star_join(first_build.snapshot())
    assert rows(genre_share(joined_df)) == [(1, 2024, "indie rock", 2, 100)]
    assert rows(skip_rates(joined_df, "weekday_name")) == [
        ("Monday", 1, 0, 0),
        ("Wednesday", 2, 0, 0),
    ]


def test_report_aggregates_plays_by_month_and_genre(first_build):
    assert rows(report.genres_by_month(first_build.snapshot())) == [
        (date(2024, 1, 1), "indie rock", 2, 240_000, 1, 1, 1),
        (date(2024, 1, 1), "unknown", 1, 120_000, 1, 0, 1),
    ]


def test_read_chart_returns_rows_in_display_order(spark, first_build, store):
    report.write_report(first_build, store, listener_id=1)
    heatmap = report.read_chart(store, "heatmap").collect()
    assert len(heatmap) == 7 * 24
    assert [tuple(heatmap[i]) for i in (0, 47)] == [
        ("Sunday", "12 AM", 0),
        ("Monday", "11 PM", 2),
    ]
    daily = report.read_chart(store, "daily").filter("series = 'track_count'").collect()
    assert [point.amount for point in daily] == [1, 0, 2]
