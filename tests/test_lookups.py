"""All API responses in these tests are synthetic, including the deliberately malformed ones."""

import json
import math
from dataclasses import dataclass, field

import pytest

from earshot import schemas
from earshot.dataset import Dataset
from earshot.lookups import payloads
from earshot.lookups.cache import LookupCache, merge_catalog_replies
from earshot.lookups.kinds import CATALOG, FEATURES, TAGS
from earshot.lookups.passes import run_pass
from earshot.lookups.services import RecordedCatalog, Service
from earshot.operators.plays import unique_tracks
from earshot.plans.enrichment import ENRICHED_TRACKS, Enricher, run_enrichment
from earshot.queries import enrichment
from earshot.queries.stated import load_result_sql
from earshot.sources.store import TableStore
from tests.helpers import (
    assert_same_rows,
    history,
    with_row_ids,
    record,
    rows,
    run_sql,
    table,
    values,
    write_tables,
)


def make_catalog_reply(
    reply_id: int, key: str, status: int | None = 200, name: str = "Song"
) -> dict:
    body = json.dumps({"id": key, "name": name})
    return {
        "reply_id": reply_id,
        "lookup_key": key,
        "http_status": status,
        "body": body,
    }


def make_unique_tracks_df(*track_ids: str):
    return unique_tracks(history(*map(record, track_ids)))


@dataclass
class SpyService:
    """Service wrapper that records requests and can simulate a failure at a given batch."""

    service: Service
    pieces: int = 1
    breaks_at: int | None = None
    asked: list = field(default_factory=list)

    def instalments(self, num_keys: int) -> int:
        return self.pieces

    def ask(self, requests):
        if len(self.asked) == self.breaks_at:
            raise ConnectionError("stopped")
        self.asked.append(rows(requests))
        return self.service.ask(requests)

    def release(self) -> None:
        self.service.release()

    @property
    def keys(self) -> set:
        return {key for batch in self.asked for (key,) in batch}


def test_top_tags_preserve_input_order_on_ties(spark):
    weights = {
        "A": "9",
        "B": "10",
        "C": "50",
        "D": "50",
        "E": "100",
        "F": "20",
        "G": "10",
    }
    tags = [{"name": name, "weight": weight} for name, weight in weights.items()]
    replies_df = table(
        schemas.TAG_REPLIES,
        {"reply_id": 1, "track_name": "Song", "tags": tags},
        {"reply_id": 2, "tags": tags},
    )
    assert rows(payloads.top_tags(replies_df)) == [
        (1, "track", [*"ecdfb"]),
        (2, "artist", [*"ecdfbg"]),
    ]


def test_feature_items_are_deduplicated_by_href_track_id_keeping_last(spark):
    items = [None, {}, 7, {"id": "t1", "energy": 0.9}, {"href": "x/t1/", "energy": 0.9}]
    items += [
        {"href": "x/t1", "energy": 0.1, "tempo": 90},
        {"href": "y/t1", "energy": 0.2},
    ]
    bodies = [items, {"content": [*items, {"href": "t9"}]}]
    replies = [
        {
            "reply_id": n,
            "requested_ids": ["t1"],
            "http_status": 200,
            "body": json.dumps(body),
        }
        for n, body in enumerate(bodies)
    ]
    flattened_df = payloads.flatten_feature_payloads(
        table(schemas.FEATURE_REPLIES, *replies, *replies)
    )
    assert rows(
        flattened_df, "reply_id", "track_id", "requested", "energy", "tempo"
    ) == [
        (0, "t1", True, 0.2, None),
        (1, "t1", True, 0.2, None),
        (1, "t9", False, None, None),
    ]


def test_replies_with_trailing_text_after_json_are_rejected(spark):
    reply = {
        "reply_id": 1,
        "http_status": 200,
        "lookup_key": "a",
        "requested_ids": ["b"],
    }
    catalog_df = table(
        schemas.CATALOG_REPLIES, reply | {"body": '{"id":"a","name":"n"},null] junk'}
    )
    assert values(payloads.flatten_track_payloads(catalog_df), "usable") == [False]
    features_df = table(
        schemas.FEATURE_REPLIES, reply | {"body": '[{"href":"a/b"}],null] junk'}
    )
    assert rows(payloads.flatten_feature_payloads(features_df)) == []


def test_catalog_pass_reports_outcomes_and_rerun_retries_unresolved_keys(
    spark, tmp_path
):
    statuses_by_key = {
        "late": [429, 500, 502, 503, 200],
        "too_late": [429] * 5 + [200],
        "gone": [404, 200],
        "silent": [None, 200],
    }
    attempts = [
        (key, status)
        for key, statuses in statuses_by_key.items()
        for status in statuses
    ]
    replies = [
        make_catalog_reply(n, key, status) for n, (key, status) in enumerate(attempts)
    ]
    service = SpyService(
        RecordedCatalog(table(schemas.CATALOG_REPLIES, *replies, *replies))
    )
    cache = LookupCache(spark, tmp_path, CATALOG)
    tracks_df = make_unique_tracks_df(*statuses_by_key, "unanswered")

    report = run_pass(tracks_df, cache, service)
    assert (report.needed, report.found, report.not_found, report.error) == (5, 1, 1, 3)
    assert rows(cache.results(), "lookup_key", "outcome", "attempts") == [
        ("gone", "not_found", 1),
        ("late", "found", 5),
        ("silent", "error", 1),
        ("too_late", "error", 5),
        ("unanswered", "error", 0),
    ]
    assert run_pass(tracks_df, cache, service).cached == 1
    assert service.asked[1] == [("gone",), ("silent",), ("too_late",), ("unanswered",)]


def test_interrupted_pass_resumes_without_duplicate_requests(spark, tmp_path):
    track_ids = [f"t{n}" for n in range(30)]
    seed_df = table(schemas.CATALOG_CACHE, {"lookup_key": "t0", "track_name": "Old"})
    replies_df = table(
        schemas.CATALOG_REPLIES,
        *[make_catalog_reply(n, key) for n, key in enumerate(track_ids)],
    )
    failing_service = SpyService(RecordedCatalog(replies_df), pieces=3, breaks_at=2)
    with pytest.raises(ConnectionError):
        run_pass(
            make_unique_tracks_df(*track_ids),
            LookupCache(spark, tmp_path, CATALOG, seed_df),
            failing_service,
        )

    healthy_service = SpyService(RecordedCatalog(replies_df))
    cache = LookupCache(spark, tmp_path, CATALOG, seed_df)
    assert (
        run_pass(make_unique_tracks_df(*track_ids), cache, healthy_service).not_asked
        == 0
    )
    assert (
        failing_service.keys
        and healthy_service.keys
        and failing_service.keys.isdisjoint(healthy_service.keys)
    )
    expected = sorted((key, "Old" if key == "t0" else "Song") for key in track_ids)
    assert rows(cache.entries(), "lookup_key", "track_name") == expected

    cache.compact()
    actual = rows(
        LookupCache(spark, tmp_path, CATALOG).entries(), "lookup_key", "track_name"
    )
    assert actual == expected


def test_quota_limited_runs_request_every_key_before_retrying_any(spark, tmp_path):
    track_ids = [f"t{n}" for n in range(1000)]
    replies = [
        make_catalog_reply(n, key, 200 if n % 5 else 404)
        for n, key in enumerate(track_ids)
    ]
    service = SpyService(RecordedCatalog(table(schemas.CATALOG_REPLIES, *replies)))
    service.instalments = lambda num_keys: math.ceil(num_keys / 300)
    cache = LookupCache(spark, tmp_path, CATALOG)
    tracks_df = make_unique_tracks_df(*track_ids)
    for run in range(5):
        run_pass(tracks_df, cache, service, max_saves=1)
        if run == 1:
            cache.compact()
    keys_by_run = [{key for (key,) in batch} for batch in service.asked]
    for run in range(1, 5):
        retried_keys = keys_by_run[run] & set().union(*keys_by_run[:run])
        assert not retried_keys or set().union(*keys_by_run[: run + 1]) == set(
            track_ids
        )
    assert service.keys == set(track_ids) and cache.entries().count() == 800


def test_multi_batch_pass_compacts_result_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("earshot.sources.store._MAX_SAVES", 2)
    replies_df = table(
        schemas.CATALOG_REPLIES,
        *[make_catalog_reply(n, key) for n, key in enumerate("abcd")],
    )
    cache = LookupCache(spark, tmp_path, CATALOG)
    run_pass(
        make_unique_tracks_df(*"abcd"),
        cache,
        SpyService(RecordedCatalog(replies_df), pieces=4),
    )
    assert len(TableStore(spark, tmp_path).snapshot().saves("results")) == 2
    assert values(cache.entries(), "lookup_key") == [*"abcd"]


@pytest.mark.parametrize(
    "query", [enrichment.resume_enrichment, enrichment.live_service_lookup]
)
def test_resumed_run_matches_uninterrupted_run(spark, odd_dir, query):
    resumed_rows = rows(query(spark, odd_dir).drop("attempts"))
    uninterrupted_rows = [
        (
            service,
            key,
            outcome,
            outcome == "found" or (service, outcome) == ("features", "not_found"),
        )
        for service, query in (
            ("catalog", "catalog"),
            ("features", "feature"),
            ("tags", "tag"),
        )
        for key, outcome, *_ in run_sql(
            odd_dir, load_result_sql(f"{query}_lookup_pass")
        )[1]
    ]
    assert [row[:4] for row in resumed_rows] == uninterrupted_rows
    assert {run for *_, cached, run in resumed_rows if cached} == {1, 2}
    assert {run for *_, cached, run in resumed_rows if not cached} == {2}


@pytest.mark.parametrize("size", [1000, 1_000_000])
def test_feature_requests_include_each_key_once_in_batches_of_at_most_40(spark, size):
    pending_df = spark.range(1000).selectExpr("string(id) AS lookup_key")
    batches = values(FEATURES.requests(pending_df, size), "requested_ids")
    assert max(map(len, batches)) == 40
    assert sorted(int(key) for batch in batches for key in batch) == list(range(1000))


def test_tag_lookups_are_deduplicated_by_name_key(spark):
    names = [("t1", "Ann", "Song"), ("t2", "ANN", "song"), ("t3", None, "Song")]
    records = [
        record(
            track_id,
            master_metadata_album_artist_name=artist,
            master_metadata_track_name=title,
        )
        for track_id, artist, title in names
    ]
    assert rows(TAGS.needed(unique_tracks(history(*records)))) == [
        ("ann||song", "Ann", "Song")
    ]


def test_incremental_out_of_order_merge_matches_single_merge(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    fetched_df = payloads.flatten_track_payloads(dataset.table("catalog_replies"))
    incremental_df = dataset.catalog
    for predicate in ("reply_id >= 60", "reply_id < 60", "reply_id < 30"):
        incremental_df = merge_catalog_replies(
            incremental_df, fetched_df.filter(predicate)
        )
    expected_df = merge_catalog_replies(dataset.catalog, fetched_df)
    assert rows(incremental_df.drop("merge_action")) == rows(
        expected_df.drop("merge_action")
    )


def test_rerun_retries_only_errors_and_catalog_misses(spark, odd_dir, store):
    dataset = Dataset(spark, odd_dir)
    enricher = enrichment.replaying_enricher(dataset)
    catalog_report, features_report, tags_report = run_enrichment(
        dataset.history, enricher, store, formats=()
    )
    enriched_rows = rows(store.read(ENRICHED_TRACKS))

    rerun_reports = run_enrichment(dataset.history, enricher, store, formats=())
    retry_counts = [report.needed - report.cached for report in rerun_reports]
    assert retry_counts == [
        catalog_report.error + catalog_report.not_found,
        features_report.error,
        tags_report.error,
    ]
    assert_same_rows(rows(store.read(ENRICHED_TRACKS)), enriched_rows)


def test_missing_caches_are_treated_as_empty(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, play_history=with_row_ids(record(master_metadata_track_name="Song"))
    )
    enriched_df = enrichment.enrich_from_caches(spark, data_dir)
    assert rows(enriched_df, "track_id", "track_name", "all_artist_names") == [
        ("t1", None, [])
    ]
    stats_df = enrichment.cache_stats(spark, data_dir)
    assert rows(stats_df, "service", "pending") == [
        ("catalog", 1),
        ("features", 1),
        ("tags", 0),
    ]
