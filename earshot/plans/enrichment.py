"""Enrichment job: build one enriched row per track from a listening history."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earshot.lookups.cache import LookupCache
from earshot.lookups.kinds import FEATURES
from earshot.lookups.passes import PassReport, run_pass
from earshot.lookups.services import Service
from earshot.operators.enrichment import Caches, enrich_tracks
from earshot.operators.plays import first_tracks, unique_tracks
from earshot.session import run_concurrently
from earshot.sources.cache_files import to_cache_rows, read_cache_file
from earshot.sources.enriched_files import write_enriched_csv, write_enriched_json
from earshot.sources.scratch import Scratch
from earshot.sources.store import TableStore

logger = logging.getLogger(__name__)

ENRICHED_TRACKS = "enriched_tracks"
FILE_WRITERS = {"json": write_enriched_json, "csv": write_enriched_csv}


@dataclass(frozen=True)
class Enricher:
    """Enriches tracks using the three lookup caches and the services that populate them.

    ``services`` is keyed by ``catalog``, ``features`` and ``tags``. Omitting a service skips its
    pass, so only its cached entries are used. ``retry_nulls`` refetches audio features cached as
    null. ``min_saves`` and ``max_saves`` are passed to :func:`~earshot.lookups.passes.run_pass`.
    """

    caches: Sequence[LookupCache]
    services: Mapping[str, Service] = field(default_factory=dict)
    retry_nulls: bool = False
    min_saves: int = 1
    max_saves: int | None = None

    def update_caches(self, tracks: DataFrame) -> list[PassReport]:
        """Run the three lookup passes concurrently; they share only the input tracks."""
        passes = [
            partial(
                run_pass,
                tracks,
                cache,
                self.services.get(cache.lookup.name),
                retry_nulls=self.retry_nulls and cache.lookup is FEATURES,
                min_saves=self.min_saves,
                max_saves=self.max_saves,
            )
            for cache in self.caches
        ]
        return run_concurrently(tracks.sparkSession, passes)

    def entries(self) -> Caches:
        """Return the current entries of each cache."""
        return Caches(**{cache.lookup.name: cache.entries() for cache in self.caches})

    def enrich(self, tracks: DataFrame) -> DataFrame:
        """Fetch cache misses for a materialized table of unique tracks, then enrich the tracks."""
        if self.services:
            self.update_caches(tracks)
        return enrich_tracks(tracks, self.entries())


def run_enrichment(
    history: DataFrame,
    enricher: Enricher,
    output: TableStore,
    *,
    limit: int | None = None,
    formats: Sequence[str] = ("json", "csv"),
) -> list[PassReport]:
    """Fetch cache misses, then publish the ``enriched_tracks`` table.

    A copy in each of ``formats`` is published with it, at ``output.snapshot().location(format)``.
    ``limit`` keeps only the first tracks in input order, for trial runs. An interrupted job can be
    rerun without losing any saved cache entries.
    """
    spark = history.sparkSession
    tracks = unique_tracks(history)
    if limit:
        tracks = first_tracks(tracks, limit).drop("seen_order")
    with Scratch(spark) as scratch, output.change() as draft:
        tracks = scratch.keep(tracks)
        reports = enricher.update_caches(tracks)
        draft.replace(ENRICHED_TRACKS, enrich_tracks(tracks, enricher.entries()))
        enriched = draft.read(ENRICHED_TRACKS)
        paths_by_writer = {
            FILE_WRITERS[name]: draft.new_location(name) for name in formats
        }
        run_concurrently(
            spark,
            [
                partial(writer, enriched, path)
                for writer, path in paths_by_writer.items()
            ],
        )
        draft.notes["passes"] = [vars(report) for report in reports]
    return reports


def adopt_caches(
    spark: SparkSession,
    paths: Sequence[str],
    caches: Sequence[LookupCache],
    members: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import JSON cache files as the contents of the caches, with one path or glob per cache.

    Returns the ``service``, ``lookup_key`` and ``status`` of every key in the files, as classified by
    :func:`~earshot.sources.cache_files.read_cache_file`. Unrecognised entries are quarantined rather
    than cached, so the next run refetches their keys.
    """
    scratch = Scratch(spark)
    file_entries = [
        read_cache_file(spark, path, c.lookup.name, members)
        for path, c in zip(paths, caches)
    ]
    materialized = run_concurrently(
        spark, [partial(scratch.keep, entries) for entries in file_entries]
    )

    def import_entries(cache: LookupCache, entries: DataFrame) -> DataFrame:
        unrecognised = entries.filter("status = 'unrecognised'").select(
            "lookup_key", "entry_text"
        )
        if not unrecognised.isEmpty():
            logger.warning(
                "Some %s entries were not understood and set aside.", cache.lookup.name
            )
        cache.store_entries(
            to_cache_rows(entries, cache.lookup.name), quarantined=unrecognised
        )
        return entries.select(
            lit(cache.lookup.name).alias("service"), "lookup_key", "status"
        )

    statuses = run_concurrently(
        spark, [partial(import_entries, *pair) for pair in zip(caches, materialized)]
    )
    return reduce(DataFrame.union, statuses)
