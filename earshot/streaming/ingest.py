"""Streaming ingestion of export files, plays, new tracks and feature API responses.

Records are deduplicated against the target table rather than a second copy in a state store, so
duplicates are detected however late they arrive. Each job needs its own table store. ``every`` is
passed through to :func:`~earshot.streaming.sink.start_stream`.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from earshot import schemas
from earshot.lookups.payloads import explode_feature_replies, parse_feature_items
from earshot.operators.audits import PLAY_DEDUP_KEY
from earshot.operators.enrichment import select_by_track_id
from earshot.operators.joins import salted_join
from earshot.operators.ordering import last_per_key
from earshot.operators.plays import (
    music_plays,
    music_records,
    invalid_timestamp_records,
)
from earshot.plans.enrichment import Enricher
from earshot.plans.loads import append_exports
from earshot.plans.staging import (
    LOAD_TABLES,
    QUARANTINED_RECORDS,
    account_for_files,
    unpack_new_files,
)
from earshot.plans.warehouse import insert_if_absent
from earshot.session import run_concurrently
from earshot.sources.clustering import build_pruning_filter, compute_cluster_key
from earshot.sources.scratch import Scratch
from earshot.sources.store import Transaction, TableStore
from earshot.streaming.sink import KeyedTable, start_stream
from earshot.vocabulary import Vocabulary

_CATALOG_COLUMNS = ("track_name", "artist_id", "album_id")

PLAYS = "plays"
DISTINCT_PLAY = schemas.select_fields(schemas.FACT_PLAYS, *PLAY_DEDUP_KEY)
INGESTED_PLAY = (
    schemas.select_fields(schemas.HISTORY, *schemas.INPUT_ORDER)
    | DISTINCT_PLAY
    | schemas.select_fields(schemas.CATALOG_ENTRY, *_CATALOG_COLUMNS)
)

QUEUE = "pending_tracks"
QUEUED_TRACK = {
    "track_id": "string",
    "needs_catalog": "boolean",
    "needs_features": "boolean",
}

FEATURE_ENTRIES = KeyedTable(
    "feature_entries", ("lookup_key",), schemas.FEATURE_CACHE | {"reply_id": "bigint"}
)
UNREADABLE_REPLIES = "unreadable_replies"


def ingest_exports(
    files: DataFrame,
    catalog: DataFrame,
    store: TableStore,
    members: Mapping[str, str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append the plays from each incoming export file to ``plays``, enriched with catalog IDs.

    Redelivered files are skipped. Invalid files and records without a valid timestamp are
    quarantined. See :func:`~earshot.sources.exports.unpack_exports` for ``members``.
    """
    track_attributes_df = select_by_track_id(catalog, *_CATALOG_COLUMNS)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        with Scratch(txn.spark) as scratch:
            exports = unpack_new_files(batch_df, txn, scratch, members)
            plays_df = music_plays(exports.history).drop("track_name")
            plays_df = salted_join(
                plays_df, track_attributes_df, "track_id", spread_by=schemas.INPUT_ORDER
            )
            run_concurrently(
                txn.spark,
                [
                    partial(txn.append, PLAYS, plays_df.select(*INGESTED_PLAY)),
                    partial(
                        txn.append,
                        QUARANTINED_RECORDS,
                        invalid_timestamp_records(exports.history),
                    ),
                    partial(account_for_files, txn, exports),
                ],
            )
        for table_name in (PLAYS, *LOAD_TABLES):
            txn.compact(table_name)

    return start_stream(files, store, process_batch, every)


def keep_warehouse_loaded(
    files: DataFrame,
    enricher: Enricher,
    warehouse: TableStore,
    vocabulary: Vocabulary = Vocabulary(),
    members: Mapping[str, str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch of export files to the star schema as a single validated load."""
    process_batch = partial(
        append_exports, enricher=enricher, vocabulary=vocabulary, members=members
    )
    return start_stream(files, warehouse, process_batch, every)


def keep_distinct_plays(
    history: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append new plays to ``plays``, dropping duplicates caused by overlapping exports.

    The table is clustered by day and listener, so each batch scans only the relevant key ranges.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        cluster_key = compute_cluster_key("listener_id", to_date("played_at"))
        with Scratch(txn.spark) as scratch:
            plays_df = scratch.keep(
                music_plays(batch_df).select(*PLAY_DEDUP_KEY, cluster_key).distinct()
            )
            if txn.saves(PLAYS):
                existing_df = txn.read(PLAYS).filter(build_pruning_filter(plays_df))
                join_condition = [
                    plays_df[name].eqNullSafe(existing_df[name])
                    for name in PLAY_DEDUP_KEY
                ]
                plays_df = scratch.keep(
                    plays_df.join(existing_df, join_condition, "left_anti")
                )
            txn.append(PLAYS, plays_df)
        txn.compact(PLAYS)

    return start_stream(history, store, process_batch, every)


def queue_pending_tracks(
    history: DataFrame,
    catalog: DataFrame,
    features: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Add each track missing from the catalog or feature cache to ``pending_tracks`` once."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        tracks_df = music_records(batch_df).select("track_id").distinct()
        for flag_col, cache_df in (
            ("needs_catalog", catalog),
            ("needs_features", features),
        ):
            tracks_df = tracks_df.join(
                select_by_track_id(cache_df).withColumn(flag_col, lit(False)),
                "track_id",
                "left",
            )
        pending_df = tracks_df.fillna(True).filter("needs_catalog or needs_features")
        insert_if_absent(txn, QUEUE, pending_df, "track_id")
        txn.compact(QUEUE)

    return start_stream(history, store, process_batch, every)


def fold_feature_replies(
    replies: DataFrame, seed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert responses into :data:`FEATURE_ENTRIES`, a feature cache initialized from ``seed``.

    Each entry records its source ``reply_id``, and the highest wins. Duplicate and late responses
    are therefore harmless, and a response that omits a track never erases its features.
    """
    if FEATURE_ENTRIES.name not in store.snapshot().table_names:
        with store.change() as txn:
            FEATURE_ENTRIES.upsert(
                txn, seed.withColumn("reply_id", lit(None).cast("bigint"))
            )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        valid_items_df = explode_feature_replies(batch_df).filter(
            "readable and requested"
        )
        entries_df = valid_items_df.select(
            col("track_id").alias("lookup_key"),
            "features",
            when(col("features").isNotNull(), col("reply_id")).alias("reply_id"),
        )
        get_latest_entries = partial(
            last_per_key, key=["lookup_key"], order=["reply_id", "features"]
        )
        unreadable_df = batch_df.filter(parse_feature_items().isNull()).distinct()
        run_concurrently(
            txn.spark,
            [
                partial(FEATURE_ENTRIES.merge, txn, entries_df, get_latest_entries),
                partial(
                    insert_if_absent, txn, UNREADABLE_REPLIES, unreadable_df, "reply_id"
                ),
            ],
        )
        txn.compact(UNREADABLE_REPLIES)

    return start_stream(replies, store, process_batch, every)
