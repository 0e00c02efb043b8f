"""An exactly-once micro-batch sink and keyed tables that support upserts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from earshot.operators.ordering import last_per_key
from earshot.schemas import Schema
from earshot.sources.clustering import (
    CLUSTER_KEY,
    build_pruning_filter,
    compute_cluster_key,
)
from earshot.sources.scratch import Scratch
from earshot.sources.store import SAVE, Transaction, Snapshot, TableStore


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, Transaction], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` in one store transaction per micro-batch.

    The batch ID is committed with the data, so a batch that Spark replays after a failure is not
    applied twice. The checkpoint is kept in the store's directory, and a restart resumes from it.
    If ``every`` is set to a trigger interval such as ``"1 minute"``, the query keeps running;
    otherwise it stops after processing all available data.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_store = TableStore(batch_df.sparkSession, store.root.path)
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        metadata = target_store.snapshot().notes
        if metadata.get("stream_id", stream_id) != stream_id:
            raise ValueError(
                f"{store.root.path} was filled by a stream whose progress is lost."
            )
        if batch_id <= metadata.get("last_batch", -1):
            # Stateful operators must still process the replayed batch to commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with target_store.change() as txn:
            process_batch(batch_df, txn)
            txn.notes.update(stream_id=stream_id, last_batch=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).trigger(**trigger)
    return writer.foreachBatch(commit_batch).start(
        checkpointLocation=store.root / "progress"
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key.

    Upserts append only the changed rows, and reads return the latest row for each key. Rows are
    clustered by the first key column, so lookups of a few keys skip most of the data.
    """

    name: str
    key: Sequence[str]
    schema: Schema

    def _newest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.key, [SAVE])

    def read(self, snapshot: Snapshot, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a semi join with ``among``.

        ``among`` must contain the first key column and may contain further key columns.
        """
        saves = snapshot.saves(self.name)
        storage_schema = {**self.schema, "removed": "boolean", CLUSTER_KEY: "bigint"}
        df = snapshot.read_saves(self.name, saves, storage_schema)
        if among is not None:
            pruned_df = df.filter(
                build_pruning_filter(among.select(compute_cluster_key(self.key[0])))
            )
            df = pruned_df.join(among, among.columns, "left_semi")
        if len(saves) > 1:
            df = self._newest(df)
        return df.filter("not removed").select(*self.schema)

    def upsert(
        self,
        txn: Transaction,
        updates_df: DataFrame,
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Upsert ``updates_df`` and delete ``deletes_df``. Keys must be unique across both.

        The changes are materialized before sorting, because sorting reads its input twice and a
        stateful stream's micro-batch must be computed only once.
        """
        changes_df = updates_df.select(*self.schema, lit(False).alias("removed"))
        if deletes_df is not None:
            changes_df = changes_df.union(deletes_df.select(*self.schema, lit(True)))
        with Scratch(txn.spark) as scratch:
            txn.append(
                self.name,
                scratch.keep(changes_df).select("*", compute_cluster_key(self.key[0])),
            )
        txn.compact(self.name, self._newest)

    def merge(
        self,
        txn: Transaction,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Aggregate new and existing rows with ``combine`` and upsert the result.

        ``combine`` must return one row per key.
        """
        if not txn.saves(self.name):
            self.upsert(txn, combine(updates_df))
            return
        with Scratch(txn.spark) as scratch:
            incoming_df = scratch.keep(combine(updates_df))
            existing_df = self.read(txn, among=incoming_df.select(*self.key))
            self.upsert(txn, combine(incoming_df.unionByName(existing_df)))
