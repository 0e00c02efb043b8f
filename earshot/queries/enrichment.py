"""Enrichment queries: extract tracks from a history, look them up, and maintain the caches."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from earshot.dataset import Dataset
from earshot.lookups import backlog, payloads
from earshot.lookups.cache import (
    LookupCache,
    feature_changes,
    merge_catalog_replies,
    open_caches,
)
from earshot.lookups.kinds import CATALOG, FEATURES, LOOKUPS, TAGS, Lookup
from earshot.lookups.passes import run_pass
from earshot.lookups.rehearsal import SimulatedService
from earshot.lookups.services import Service
from earshot.operators.plays import first_tracks
from earshot.plans import enrichment
from earshot.plans.enrichment import ENRICHED_TRACKS, Enricher
from earshot.schemas import CATALOG_ENTRY, ENRICHED_TRACK, TAG_ENTRY
from earshot.sources import enriched_files
from earshot.sources.scratch import Scratch, materialize
from earshot.sources.store import TableStore, empty_table

TRIAL_TRACKS = 50
SIMULATION_SPEEDUP = 1000


def cached_enricher(data: Dataset) -> Enricher:
    """Return an enricher that skips all lookups, with temporary caches seeded from the dataset."""
    return Enricher(
        open_caches(data.spark, Scratch(data.spark) / "caches", data.caches)
    )


def replaying_enricher(data: Dataset) -> Enricher:
    """Return a :func:`cached_enricher` that serves lookups from the dataset's recorded responses."""
    return replace(cached_enricher(data), services=data.recorded_services)


def _cache_after_pass(
    data: Dataset, lookup: Lookup, retry_nulls: bool = False
) -> LookupCache:
    seed = getattr(data, lookup.name)
    cache = LookupCache(data.spark, Scratch(data.spark) / lookup.name, lookup, seed)
    run_pass(
        data.unique_tracks,
        cache,
        data.recorded_service(lookup.name),
        retry_nulls=retry_nulls,
    )
    return cache


def unique_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tracks to enrich, with the names from each track's first occurrence."""
    return Dataset(spark, data_dir).unique_tracks


def first_n_tracks(
    spark: SparkSession, data_dir: str, n: int | None = TRIAL_TRACKS
) -> DataFrame:
    """Return the first ``n`` distinct tracks in input order, for a trial run."""
    tracks = first_tracks(Dataset(spark, data_dir).unique_tracks, n)
    return tracks.select(
        col("seen_order").cast("int"), "track_id", "track_name", "artist_name"
    )


def pending_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys per service that are not yet cached or are cached with a null result."""
    data = Dataset(spark, data_dir)
    return backlog.pending_keys(data.unique_tracks, data.caches)


def cache_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cache's coverage and the number of requests the next run will make."""
    data = Dataset(spark, data_dir)
    return backlog.cache_stats(data.unique_tracks, data.caches)


def feature_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the tracks without audio features into requests of 40 ids, in first-seen order."""
    data = Dataset(spark, data_dir)
    return backlog.feature_request_batches(data.unique_tracks, data.features)


def flatten_track_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog's JSON responses into typed columns and flag the unusable ones."""
    return payloads.flatten_track_payloads(
        Dataset(spark, data_dir).table("catalog_replies")
    )


def flatten_feature_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the batched audio-feature responses into one typed row per response and track."""
    return payloads.flatten_feature_payloads(
        Dataset(spark, data_dir).table("feature_replies")
    )


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tags of each track response and the top ten of each artist response."""
    return payloads.top_tags(Dataset(spark, data_dir).table("tag_replies"))


def catalog_lookup_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up tracks missing from the catalog cache and return each outcome and entry."""
    results = _cache_after_pass(Dataset(spark, data_dir), CATALOG).results()
    return results.selectExpr(
        "lookup_key AS track_id", "outcome", "attempts", *CATALOG_ENTRY
    )


def feature_lookup_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up tracks missing from the feature cache and return each outcome and its features."""
    results = _cache_after_pass(Dataset(spark, data_dir), FEATURES).results()
    return results.selectExpr(
        "lookup_key AS track_id", "outcome", "attempts", "features.*"
    )


def tag_lookup_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up name pairs missing from the tag cache and return each outcome and its tags."""
    results = _cache_after_pass(Dataset(spark, data_dir), TAGS).results()
    return results.select("lookup_key", "outcome", *TAG_ENTRY)


def feature_retry_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature cache after an outage by also retrying its null entries."""
    data = Dataset(spark, data_dir)
    cache = _cache_after_pass(data, FEATURES, retry_nulls=True)
    return feature_changes(data.features, cache.store_entries(cache.entries()))


def merge_lookup_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert usable responses into the catalog cache, keeping the latest per key, and store it."""
    data = Dataset(spark, data_dir)
    responses = payloads.flatten_track_payloads(data.table("catalog_replies"))
    cache = LookupCache(spark, Scratch(spark) / CATALOG.name, CATALOG)
    return cache.store_entries(merge_catalog_replies(data.catalog, responses))


def enrich_from_caches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every track from the existing caches, without any lookups, and store the result."""
    enriched = Dataset(spark, data_dir).enriched_tracks
    return TableStore.temporary(spark).save(ENRICHED_TRACKS, enriched)


def run_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three lookup passes and write the enriched tracks as a table, JSON and CSV."""
    data = Dataset(spark, data_dir)
    output = TableStore.temporary(spark)
    enrichment.run_enrichment(data.history, replaying_enricher(data), output)
    return output.read(ENRICHED_TRACKS)


def _run_interrupted_and_resume(
    data: Dataset, services: dict[str, Service]
) -> DataFrame:
    tracks = materialize(data.unique_tracks)
    cache_dir = Scratch(data.spark) / "caches"

    def create_enricher() -> Enricher:
        return Enricher(open_caches(data.spark, cache_dir, data.caches), services)

    replace(create_enricher(), min_saves=3, max_saves=2).update_caches(tracks)
    resumed_enricher = create_enricher()
    resumed_enricher.update_caches(tracks)
    outcomes = [
        cache.results().select(
            lit(cache.lookup.name).alias("service"),
            "lookup_key",
            "outcome",
            col("outcome").isin(*cache.lookup.cached_outcomes).alias("cached"),
            col("run").alias("last_run"),
            "attempts",
        )
        for cache in resumed_enricher.caches
    ]
    return reduce(DataFrame.union, outcomes)


def resume_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lookups, stop after two of three checkpoints, and resume in a second run.

    The second run relies only on the state persisted by the first. Returns each key's outcome,
    whether it was cached, and the last run that requested it.
    """
    data = Dataset(spark, data_dir)
    return _run_interrupted_and_resume(data, data.recorded_services).drop("attempts")


def live_service_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate live lookups from the dataset's response logs, including a stop and a restart.

    Each service's workers share one rate limit and retry with backoff, running 1000 times faster
    than the service policies specify. Returns the columns of :func:`resume_enrichment` plus the
    number of ``attempts`` per key.
    """
    data = Dataset(spark, data_dir)
    # A waiting worker still occupies a core, so split the cores to let the services run concurrently.
    workers = max(1, spark.sparkContext.defaultParallelism // len(LOOKUPS))

    def create_simulated_service(lookup: Lookup) -> Service:
        accelerated_policy = replace(
            lookup.policy,
            workers=workers,
            calls_per_second=lookup.policy.calls_per_second * SIMULATION_SPEEDUP,
            first_wait=lookup.policy.first_wait / SIMULATION_SPEEDUP,
            keys_per_save=lookup.policy.keys_per_save * SIMULATION_SPEEDUP,
        )
        return SimulatedService(lookup, data.reply_log(lookup.name), accelerated_policy)

    return _run_interrupted_and_resume(
        data, {lookup.name: create_simulated_service(lookup) for lookup in LOOKUPS}
    )


def enriched_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched tracks to CSV with pipe-delimited lists and read them back."""
    path = Scratch(spark) / "csv"
    if not enriched_files.write_enriched_csv(enrich_from_caches(spark, data_dir), path):
        return empty_table(spark, ENRICHED_TRACK)
    return enriched_files.read_enriched_csv(spark, path)


def enriched_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched tracks to JSON Lines and read them back. The round trip is lossless."""
    path = Scratch(spark) / "json"
    enriched_files.write_enriched_json(Dataset(spark, data_dir).enriched_tracks, path)
    return enriched_files.read_enriched_json(spark, path)
