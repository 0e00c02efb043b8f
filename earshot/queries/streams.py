"""Streaming jobs, each run until it has processed all available data in its input table."""

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics.volume import monthly_listening
from earshot.dataset import Dataset
from earshot.plans.staging import reset_warehouse
from earshot.plans.warehouse import star_join
from earshot.queries.enrichment import cached_enricher
from earshot.sources.scratch import materialize
from earshot.sources.store import TableStore
from earshot.streaming import ingest, listening


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each play from incoming export files exactly once, joined to the catalog."""
    data = Dataset(spark, data_dir)
    store = TableStore.temporary(spark)
    ingest.ingest_exports(
        data.stream("export_files"), data.catalog, store
    ).awaitTermination()
    return store.read(ingest.PLAYS, ingest.INGESTED_PLAY)


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming export files into a star schema and return its monthly listening totals."""
    data = Dataset(spark, data_dir)
    warehouse = TableStore.temporary(spark)
    reset_warehouse(warehouse)
    files = data.stream("export_files")
    enricher = cached_enricher(data)
    ingest.keep_warehouse_loaded(
        files, enricher, warehouse, data.vocabulary
    ).awaitTermination()
    return monthly_listening(star_join(warehouse.snapshot()))


def stream_distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming plays across overlapping exports."""
    data = Dataset(spark, data_dir)
    store = TableStore.temporary(spark)
    ingest.keep_distinct_plays(data.stream("play_history"), store).awaitTermination()
    return store.read(ingest.PLAYS, ingest.DISTINCT_PLAY).select(*ingest.DISTINCT_PLAY)


def stream_pending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue incoming tracks that are missing from the catalog or feature cache."""
    data = Dataset(spark, data_dir)
    store = TableStore.temporary(spark)
    history = data.stream("play_history")
    ingest.queue_pending_tracks(
        history, data.catalog, data.features, store
    ).awaitTermination()
    return store.read(ingest.QUEUE, ingest.QUEUED_TRACK)


def stream_feature_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming responses into the feature cache and return the updated cache."""
    data = Dataset(spark, data_dir)
    store = TableStore.temporary(spark)
    responses = data.stream("feature_replies")
    ingest.fold_feature_replies(responses, data.features, store).awaitTermination()
    return ingest.FEATURE_ENTRIES.read(store.snapshot()).selectExpr(
        "lookup_key", "reply_id", "features is not null as has_features", "features.*"
    )


def stream_daily_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily plays, listening time and skips per listener, updating on late records."""
    data = Dataset(spark, data_dir)
    store = TableStore.temporary(spark)
    listening.follow_daily_listening(
        data.stream("play_history"), store
    ).awaitTermination()
    return listening.DAILY_LISTENING.read(store.snapshot())


def stream_rolling_genre_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per genre over a 30-day sliding window for every date."""
    data = Dataset(spark, data_dir)
    store = TableStore.temporary(spark)
    genres = materialize(data.track_genres)
    listening.follow_genre_windows(
        data.stream("play_history"), genres, store
    ).awaitTermination()
    return listening.GENRE_WINDOWS.read(store.snapshot())


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming plays, extending and merging sessions as late plays arrive."""
    data = Dataset(spark, data_dir)
    store = TableStore.temporary(spark)
    listening.follow_sessions(data.stream("play_history"), store).awaitTermination()
    return listening.SESSIONS.read(store.snapshot())


def stream_artist_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each listener's first play of each artist, updating when earlier plays arrive late."""
    data = Dataset(spark, data_dir)
    store = TableStore.temporary(spark)
    history = data.stream("play_history")
    listening.follow_artist_discovery(
        history, data.track_artists, store
    ).awaitTermination()
    return listening.HEARD_ARTISTS.read(store.snapshot())
