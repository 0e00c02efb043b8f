"""Check that streaming results match batch regardless of arrival order, batching or failures."""

import json
import random
import shutil
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from earshot import schemas
from earshot.analytics.volume import monthly_listening
from earshot.dataset import TABLES, Dataset
from earshot.plans.warehouse import star_join
from earshot.queries.enrichment import cached_enricher
from earshot.queries.stated import load_result_sql
from earshot.sources.clustering import (
    CLUSTER_KEY,
    build_pruning_filter,
    compute_cluster_key,
)
from earshot.sources.scratch import materialize
from earshot.sources.store import TableStore
from earshot.streaming import ingest, listening, sink
from tests.helpers import (
    to_arrow_table,
    assert_matches_sql,
    parse_timestamp,
    with_row_ids,
    record,
    rows,
    scans,
    table,
    values,
)


@dataclass(frozen=True)
class StreamingJobSpec:
    """How to start a streaming job and read its output. ``needs`` returns its static inputs."""

    start: Callable
    read: Callable
    needs: Callable = lambda dataset: []
    source: str = "play_history"
    ignores_repeats: bool = False


JOBS = {
    "stream_daily_listening": StreamingJobSpec(
        listening.follow_daily_listening, listening.DAILY_LISTENING.read
    ),
    "stream_listening_sessions": StreamingJobSpec(
        listening.follow_sessions, listening.SESSIONS.read
    ),
    "stream_rolling_genre_plays": StreamingJobSpec(
        listening.follow_genre_windows,
        listening.GENRE_WINDOWS.read,
        needs=lambda dataset: [materialize(dataset.track_genres)],
    ),
    "stream_artist_discovery": StreamingJobSpec(
        listening.follow_artist_discovery,
        listening.HEARD_ARTISTS.read,
        needs=lambda dataset: [dataset.track_artists],
    ),
    "stream_distinct_plays": StreamingJobSpec(
        ingest.keep_distinct_plays,
        lambda snapshot: snapshot.read(ingest.PLAYS).select(*ingest.DISTINCT_PLAY),
        ignores_repeats=True,
    ),
    "stream_pending_tracks": StreamingJobSpec(
        ingest.queue_pending_tracks,
        lambda snapshot: snapshot.read(ingest.QUEUE),
        needs=lambda dataset: [dataset.catalog, dataset.features],
        ignores_repeats=True,
    ),
    "stream_export_ingest": StreamingJobSpec(
        ingest.ingest_exports,
        lambda snapshot: snapshot.read(ingest.PLAYS),
        needs=lambda dataset: [dataset.catalog],
        source="export_files",
        ignores_repeats=True,
    ),
    "stream_warehouse_load": StreamingJobSpec(
        ingest.keep_warehouse_loaded,
        lambda snapshot: monthly_listening(star_join(snapshot)),
        needs=lambda dataset: [cached_enricher(dataset)],
        source="export_files",
        ignores_repeats=True,
    ),
    "stream_feature_cache": StreamingJobSpec(
        ingest.fold_feature_replies,
        lambda snapshot: ingest.FEATURE_ENTRIES.read(snapshot).selectExpr(
            "lookup_key",
            "reply_id",
            "features IS NOT NULL AS has_features",
            "features.*",
        ),
        needs=lambda dataset: [dataset.features],
        source="feature_replies",
        ignores_repeats=True,
    ),
}


def delete_last_checkpoint_commit(store) -> None:
    """Simulate a crash after the sink commits a batch but before Spark checkpoints the commit."""
    commits_dir = Path(store.root / "progress/commits")
    last_commit = max(commits_dir.glob("[0-9]"))
    for file in commits_dir.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_with_out_of_order_input_and_replay(
    spark, odd_dir, tmp_path, store, name
):
    job = JOBS[name]
    source_table = pq.read_table(f"{odd_dir}/{job.source}.parquet")
    shuffled_indices = random.Random(0).sample(
        range(len(source_table)), len(source_table)
    )
    batches = [
        source_table.take(shuffled_indices[batch_id::3]) for batch_id in range(3)
    ]
    if job.ignores_repeats:
        batches[2] = source_table
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def write_and_process_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            pq.write_table(batches[batch_id], input_dir / f"{batch_id}.parquet")
        reader = spark.readStream.schema(schemas.to_ddl(TABLES[job.source]))
        stream_df = reader.option("maxFilesPerTrigger", 1).parquet(str(input_dir))
        job.start(
            stream_df, *job.needs(Dataset(spark, odd_dir)), store
        ).awaitTermination()

    write_and_process_batches(0, 1)
    delete_last_checkpoint_commit(store)
    write_and_process_batches(2)
    assert store.snapshot().notes["last_batch"] == 2
    assert_matches_sql(job.read(store.snapshot()), odd_dir, load_result_sql(name))


def test_late_play_merges_two_sessions_without_rewriting_others(spark, tmp_path, store):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    for batch_id, times in enumerate([["08:00", "10:00", "11:00"], ["10:30"]]):
        records = with_row_ids(*[record(ts=f"2024-01-01T{time}:00Z") for time in times])
        pq.write_table(
            to_arrow_table(schemas.HISTORY, records), input_dir / f"{batch_id}.parquet"
        )
        stream_df = spark.readStream.schema(schemas.to_ddl(schemas.HISTORY)).parquet(
            str(input_dir)
        )
        listening.follow_sessions(stream_df, store).awaitTermination()

    snapshot = store.snapshot()
    assert rows(
        listening.SESSIONS.read(snapshot), "session_start", "session_end", "play_count"
    ) == [
        (parse_timestamp("2024-01-01T08:00"), parse_timestamp("2024-01-01T08:00"), 1),
        (parse_timestamp("2024-01-01T10:00"), parse_timestamp("2024-01-01T11:00"), 3),
    ]
    last_write_df = snapshot.read_saves("sessions", snapshot.saves("sessions")[-1:])
    assert values(last_write_df, "removed") == [False, True]


@pytest.mark.parametrize(
    "start",
    [
        listening.follow_sessions,
        ingest.keep_distinct_plays,
        lambda history_df, store: listening.follow_artist_discovery(
            history_df, table("track_id string, artist_id string", ("t1", "ann")), store
        ),
    ],
    ids=["sessions", "distinct_plays", "discovery"],
)
def test_small_batch_scan_stays_bounded_when_store_grows_tenfold(
    spark, tmp_path, start
):
    def count_scanned_rows(num_listeners: int) -> int:
        input_dir = str(tmp_path / f"in{num_listeners}")
        store = TableStore.temporary(spark)
        columns = [
            "id AS listener_id",
            "'t1' AS track_uri",
            "'2024-01-01T10:00:00Z' AS ts",
        ]
        for batch_size in (num_listeners, 3):
            spark.range(batch_size).selectExpr(*columns).write.mode("append").parquet(
                input_dir
            )
            stream_df = spark.readStream.schema(
                schemas.to_ddl(schemas.HISTORY)
            ).parquet(input_dir)
            with scans(spark, "key_slot") as scan_row_counts:
                start(stream_df, store).awaitTermination()
        return sum(scan_row_counts)

    small_scan_rows = count_scanned_rows(10_000)
    large_scan_rows = count_scanned_rows(100_000)
    assert 0 < large_scan_rows <= 2 * small_scan_rows < 4_000


def test_pruning_filter_retains_all_scattered_cluster_keys(spark):
    keyed_df = spark.range(20_000).select(
        compute_cluster_key("id", expr("date_from_unix_date(int(id % 100))"))
    )
    target_df = keyed_df.filter(f"{CLUSTER_KEY} < shiftleft(10L, 32)")
    assert (
        keyed_df.filter(build_pruning_filter(target_df)).count()
        == target_df.count()
        == 2_000
    )
    assert keyed_df.filter(build_pruning_filter(target_df.limit(0))).isEmpty()


def test_failed_batch_is_applied_exactly_once_after_restart(spark, odd_dir, store):
    def append_then_fail(batch_df, txn):
        txn.append("records", batch_df)
        raise RuntimeError("lost")

    dataset = Dataset(spark, odd_dir)
    stream_df = dataset.stream("play_history")
    with pytest.raises(StreamingQueryException, match="lost"):
        sink.start_stream(stream_df, store, append_then_fail).awaitTermination()
    sink.start_stream(
        stream_df, store, lambda batch_df, txn: txn.append("records", batch_df)
    ).awaitTermination()
    assert store.read("records").count() == dataset.history.count()


def test_stream_fails_when_store_checkpoint_is_missing(spark, odd_dir, tmp_path, store):
    def run_stream(target_store: TableStore) -> None:
        stream_df = Dataset(spark, odd_dir).stream("play_history")
        ingest.keep_distinct_plays(stream_df, target_store).awaitTermination()

    run_stream(store)
    shutil.copytree(
        store.root.path, tmp_path / "copy", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(StreamingQueryException, match="progress is lost"):
        run_stream(TableStore(spark, tmp_path / "copy"))


def test_compaction_preserves_upserts_and_deletes(store, monkeypatch):
    monkeypatch.setattr("earshot.sources.store._MAX_SAVES", 2)
    totals_table = sink.KeyedTable("totals", ["key"], {"key": "string", "n": "int"})
    changes = [
        ([("a", 1), ("b", 1), ("c", 1)], []),
        ([("a", 0)], [("b", 1)]),
        ([("d", 4)], []),
    ]
    for upserts, deletes in changes:
        with store.change() as txn:
            totals_table.upsert(
                txn,
                *[
                    table("key string, n int", *records)
                    for records in (upserts, deletes)
                ],
            )
    assert len(store.snapshot().saves("totals")) == 1
    assert rows(totals_table.read(store.snapshot())) == [("a", 0), ("c", 1), ("d", 4)]
