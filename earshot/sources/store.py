"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so every write goes to a new save directory, and a transaction
becomes visible only when a small manifest listing the current directories is committed::

    <root>/<table>/save=<version>-<random>/*.parquet
    <root>/published/<version>.json

A job that fails or is killed before the commit has no effect on readers. Superseded directories
are retained because a reader may still be using them. A store supports one writer at a time.

Tables with the cluster key column from :mod:`earshot.sources.clustering` are sorted by it on write.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.schemas import Schema, to_ddl
from earshot.sources.clustering import (
    CLUSTER_KEY,
    SMALL_PAGE_OPTIONS,
    sort_by_cluster_key,
)
from earshot.sources.files import Folder, OwnFolder
from earshot.sources.scratch import Scratch, observe_metrics

SAVE = "save"

_MAX_SAVES = 24


def _manifest_path(version: int) -> str:
    return f"published/{version:010d}.json"


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [
        f"cast(null as {data_type}) as `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


class Snapshot:
    """A view of a store's tables as of one commit.

    ``notes`` holds small metadata values that jobs commit with their tables, such as a stream's
    progress.
    """

    def __init__(self, spark: SparkSession, root: Folder, manifest: dict):
        self.spark = spark
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._root = root
        self._tables: dict = manifest.get("tables", {})
        self._files: dict = manifest.get("files", {})

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def saves(self, name: str) -> list[str]:
        """Return a table's save directories, oldest first."""
        return self._tables[name]["saves"] if name in self._tables else []

    def _sizes(self, name: str) -> list[int]:
        """Return the row count per save directory, recounting for older manifests that lack it."""
        row_counts = self._tables.get(name, {}).get("sizes")
        return row_counts or [
            self.read_saves(name, [save_dir]).count() for save_dir in self.saves(name)
        ]

    def row_count(self, name: str) -> int:
        """Return a table's row count, using the manifest to avoid a scan."""
        return sum(self._sizes(name))

    def read(self, name: str, default: Schema | None = None) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with the ``default`` schema."""
        return self.read_saves(name, self.saves(name), default).drop(SAVE)

    def read_saves(
        self, name: str, save_dirs: Sequence[str], default: Schema | None = None
    ) -> DataFrame:
        """Read the given save directories, with a ``save`` column that sorts in write order."""
        schema = self._tables[name]["schema"] if name in self._tables else default
        if schema is None:
            raise KeyError(
                f"No table {name!r} has been published in {self._root.path}."
            )
        schema = {**schema, SAVE: "string"}
        if not save_dirs:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "basePath", self._root / name
        )
        return reader.parquet(*[self._root / save_dir for save_dir in save_dirs])

    def location(self, name: str) -> str:
        """Return the path of a committed export or model."""
        return self._root / self._files[name]


class Transaction(Snapshot):
    """An open transaction. It reads its own writes, which others cannot see until the commit."""

    def __init__(self, spark: SparkSession, root: Folder, manifest: dict):
        super().__init__(spark, root, manifest)
        self.version += 1
        self._made: dict[str, OwnFolder] = {}

    def _new_folder(self, name: str) -> str:
        save_dir = f"{name}/{SAVE}={self.version:010d}-{uuid.uuid4().hex[:12]}"
        self._made[save_dir] = self._root.claim(save_dir)
        return save_dir

    def _write(
        self,
        name: str,
        df: DataFrame,
        retained_dirs: list[str],
        partition_by: Sequence[str],
        metrics: dict[str, Column],
    ) -> dict:
        save_dir = self._new_folder(name)
        df, options = (
            (sort_by_cluster_key(df), SMALL_PAGE_OPTIONS)
            if CLUSTER_KEY in df.columns
            else (df, {})
        )
        observed_df, observation = observe_metrics(
            df, rows_written=F.count("*"), **metrics
        )
        writer = observed_df.write.options(**options).partitionBy(*partition_by)
        writer.mode("append").parquet(self._root / save_dir, compression="zstd")
        metric_values = observation.get
        row_counts = self._sizes(name)[: len(retained_dirs)]
        if metric_values["rows_written"]:
            retained_dirs = [*retained_dirs, save_dir]
            row_counts = [*row_counts, metric_values["rows_written"]]
        else:
            self._made.pop(save_dir).remove()
        self._tables[name] = {
            "schema": dict(df.dtypes),
            "saves": retained_dirs,
            "sizes": row_counts,
        }
        return metric_values

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> dict:
        """Append rows, matching columns by name. Returns ``rows_written`` and the named metrics."""
        if self.saves(name):
            schema = self._tables[name]["schema"]
            if dict(df.dtypes) != schema:
                raise ValueError(
                    f"The rows do not have the columns and types of {name}."
                )
            df = df.selectExpr(*schema)
        return self._write(name, df, self.saves(name), partition_by, metrics)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> dict:
        """Overwrite a table. Returns the same metrics as :meth:`append`."""
        return self._write(name, df, [], partition_by, metrics)

    def compact(
        self,
        name: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Merge a table's newest save directories into one once it has more than ``_MAX_SAVES``.

        A directory is rewritten only together with at least as many newer rows, so a large old one
        is skipped and no row is rewritten more than a logarithmic number of times. ``merge``
        receives the rows with their ``save`` column and may drop those superseded by newer rows.
        """
        save_dirs = self.saves(name)
        if len(save_dirs) <= _MAX_SAVES:
            return
        row_counts = self._sizes(name)
        eligible_indices = [
            i for i, count in enumerate(row_counts) if count <= sum(row_counts[i + 1 :])
        ]
        if eligible_indices:
            merged_df = merge(
                self.read_saves(name, save_dirs[eligible_indices[0] :])
            ).drop(SAVE)
            self._write(
                name, merged_df, save_dirs[: eligible_indices[0]], partition_by, {}
            )

    def clear(self, name: str, schema: Schema) -> None:
        """Truncate a table and set its schema."""
        self._tables[name] = {"schema": dict(schema), "saves": []}

    def added(self, name: str) -> DataFrame:
        """Return the rows that this transaction has written to a table."""
        new_dirs = [save_dir for save_dir in self.saves(name) if save_dir in self._made]
        return self.read_saves(name, new_dirs).drop(SAVE)

    def new_location(self, name: str) -> str:
        """Allocate a new path for an export or model that is committed with the tables."""
        self._files[name] = f"{self._new_folder(name)}/files"
        return self.location(name)

    def _publish(self) -> None:
        manifest = {
            "version": self.version,
            "tables": self._tables,
            "files": self._files,
            "notes": self.notes,
        }
        self._root.create_text(
            _manifest_path(self.version),
            json.dumps(manifest, indent=1),
            via=f"published/{uuid.uuid4().hex}.draft",
        )

    def _discard(self) -> None:
        for folder in self._made.values():
            folder.remove()


class TableStore:
    """A directory of tables that are updated together in atomic transactions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create a store in the shared checkpoint directory, deleted when the application exits."""
        return cls(spark, Scratch(spark) / "tables")

    def _listing(self) -> dict:
        """Load the latest manifest by exponential search, which relies on contiguous versions.

        Falls back to listing the remaining manifests only if the oldest ones have been expired.
        """

        def is_missing(version: int) -> bool:
            return not self.root.has(_manifest_path(version))

        if is_missing(1):
            latest_file = max(
                self.root.all_matches("published/*.json"), default=""
            ).rpartition("/")[2]
            return (
                json.loads(self.root.read_text(f"published/{latest_file}"))
                if latest_file
                else {}
            )
        upper_bound = 2
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return json.loads(self.root.read_text(_manifest_path(latest_version)))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, isolated from later transactions."""
        return Snapshot(self.spark, self.root, self._listing())

    def read(self, name: str, default: Schema | None = None) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name, default)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block ends, or rolls back if it raises."""
        txn = Transaction(self.spark, self.root, self._listing())
        try:
            yield txn
        except Exception:
            txn._discard()
            raise
        txn._publish()

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table and return it as read back from storage."""
        with self.change() as txn:
            txn.replace(name, df, partition_by)
        return txn.read(name)

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories, which can be deleted once no reader uses them.

        Directories that belong to an in-progress transaction are excluded.
        """
        manifest = self._listing()
        active_dirs = [
            save_dir
            for table in manifest.get("tables", {}).values()
            for save_dir in table["saves"]
        ]
        active_dirs += [
            location.removesuffix("/files")
            for location in manifest.get("files", {}).values()
        ]
        uncommitted_prefix = f"{SAVE}={manifest.get('version', 0) + 1:010d}"
        return [
            path
            for path in self.root.all_matches(f"*/{SAVE}=*")
            if not path.endswith(tuple(active_dirs))
            and path.rpartition("/")[2] < uncommitted_prefix
        ]

    def sql(self, statement: str, parameters: dict | None = None) -> DataFrame:
        """Run SQL over the committed tables. ``:name`` parameters are bound, never interpolated.

        The tables are registered as temporary views in the session, all from the same snapshot.
        """
        snapshot = self.snapshot()
        for name in snapshot.table_names:
            snapshot.read(name).createOrReplaceTempView(name)
        return self.spark.sql(statement, args=parameters or {})
