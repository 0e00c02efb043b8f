"""All files in these tests are synthetic, including the deliberately corrupt ones."""

import csv
import json
import math
import random

import pytest

from earshot import schemas
from earshot.lookups.cache import open_caches
from earshot.plans.enrichment import adopt_caches
from earshot.sources.cache_files import read_cache_files
from tests.helpers import rows, table, values

EMPTY_LISTS = dict.fromkeys(schemas.LIST_COLUMNS, [])


def test_cache_files_preserve_keys_and_distinguish_null_from_missing(spark, tmp_path):
    keys = ["a.b", "A.b", ' "q" ', "", "é\n🎵"]
    files = {
        "features-1": {"null": None, "blank": {}, "twice": {"tempo": 1}},
        "features-2": {"twice": {"tempo": 2, "energy": math.nan}},
        "tags": {key: {"service_tags": [key]} for key in keys},
    }
    for name, entries in files.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(entries))
    paths = [f"{tmp_path}/{name}*.json" for name in ("catalog", "features", "tags")]
    caches = read_cache_files(spark, *paths, members={"track_tags": "service_tags"})

    assert (rows(caches.catalog), caches.catalog.columns) == (
        [],
        list(schemas.CATALOG_CACHE),
    )
    features_df = caches.features.selectExpr(
        "lookup_key", "features IS NULL", "features.tempo"
    )
    assert rows(features_df) == [
        ("blank", False, None),
        ("null", True, None),
        ("twice", False, 2),
    ]
    assert rows(caches.tags) == [(key, [key], None) for key in sorted(keys)]


def test_cache_import_quarantines_unrecognised_entries_instead_of_caching_null(
    spark, tmp_path
):
    files = {
        "catalog": {
            "t1": {"track_id": "relinked", "unused": 1},
            "t2": {"payload": {"track_id": "x"}},
        },
        "tags": {
            "known": {"any_track_tags": ["rock"], "any_artist_tags": []},
            "null": None,
            "foreign": {"payload": {"any_track_tags": ["pop"]}},
            "list": ["pop"],
        },
    }
    for name, entries in files.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(entries, indent=1))
    caches = open_caches(spark, tmp_path / "caches")
    paths = [f"{tmp_path}/{cache.lookup.name}.json" for cache in caches]
    assert rows(adopt_caches(spark, paths, caches)) == [
        ("catalog", "t1", "imported"),
        ("catalog", "t2", "unrecognised"),
        ("tags", "foreign", "unrecognised"),
        ("tags", "known", "imported"),
        ("tags", "list", "unrecognised"),
        ("tags", "null", "cached_null"),
    ]
    catalog_cache, _, tag_cache = caches
    assert rows(catalog_cache.entries(), "lookup_key", "returned_id") == [
        ("t1", "relinked")
    ]
    assert rows(tag_cache.entries()) == [("known", ["rock"], []), ("null", None, None)]
    assert values(tag_cache.quarantined(), "lookup_key") == ["foreign", "list"]


def test_corrupt_cache_file_raises(spark, tmp_path):
    (tmp_path / "cache.json").write_text('{"t1": {"tempo": 1}, "t2": {"te')
    with pytest.raises(Exception, match="not a JSON object"):
        read_cache_files(spark, *[str(tmp_path / "cache.json")] * 3).features.collect()
