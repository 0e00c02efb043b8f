"""Persistent lookup caches, and functions that merge new results into them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit, struct, when

from earshot.lookups.kinds import LOOKUPS, Lookup
from earshot.operators.enrichment import Caches
from earshot.operators.ordering import last_per_key
from earshot.schemas import CATALOG_ENTRY
from earshot.sources.store import Snapshot, TableStore

OUTCOMES = ("found", "not_found", "error")

_ENTRIES = "entries"
_RESULTS = "results"
_FAILED_LOOKUPS = "asked_in_vain"
_QUARANTINED = "quarantined_entries"


def _latest_results(results: DataFrame) -> DataFrame:
    """Return the latest result per key. A run requests each key once, so there are no ties."""
    return last_per_key(results, ["lookup_key"], ["run"])


class LookupCache:
    """A merge-on-read cache: compacted base entries, overridden by later lookup results.

    Saving appends only the new results, so its cost does not grow with the cache. Until entries
    are stored here, ``seed`` serves as a read-only fallback. A cache that does not exist yet is
    treated as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookup: Lookup,
        seed: DataFrame | None = None,
    ):
        self.lookup = lookup
        self._store = TableStore(spark, path)
        self._seed = seed

    def entries(self) -> DataFrame:
        """Return the latest entry for each cached ``lookup_key``."""
        snapshot = self._store.snapshot()
        schema = self.lookup.cache_schema
        use_seed = self._seed is not None and _ENTRIES not in snapshot.table_names
        base_entries = (
            self._seed if use_seed else snapshot.read(_ENTRIES, schema)
        ).selectExpr(*schema)
        if not snapshot.saves(_RESULTS):
            return base_entries
        updates = self._results(snapshot).filter(
            col("outcome").isin(*self.lookup.cached_outcomes)
        )
        latest_updates = _latest_results(updates.selectExpr(*schema, "run")).drop("run")
        return base_entries.join(updates, "lookup_key", "left_anti").unionByName(
            latest_updates
        )

    def results(self) -> DataFrame:
        """Return the latest result of every key looked up since the entries were last rewritten."""
        return _latest_results(self._results(self._store.snapshot()))

    def last_asked(self) -> DataFrame:
        """Return each ``lookup_key`` that ever missed or failed, with the last ``run`` it did so."""
        snapshot = self._store.snapshot()
        recent = (
            self._results(snapshot)
            .filter("outcome != 'found'")
            .select("lookup_key", "run")
        )
        earlier = snapshot.read(_FAILED_LOOKUPS, dict(recent.dtypes))
        return (
            recent.union(earlier).groupBy("lookup_key").agg(F.max("run").alias("run"))
        )

    def quarantined(self) -> DataFrame:
        """Return ``lookup_key`` and ``entry_text`` for entries the last import could not parse."""
        return self._store.read(
            _QUARANTINED, {"lookup_key": "string", "entry_text": "string"}
        )

    def _results(self, snapshot: Snapshot) -> DataFrame:
        schema = {
            **self.lookup.cache_schema,
            "outcome": "string",
            "attempts": "int",
            "run": "int",
        }
        return snapshot.read(_RESULTS, schema)

    def last_run(self) -> int:
        """Return the number of the latest run that saved results, or 0 if there is none."""
        return self._store.snapshot().notes.get("run", 0)

    def save_results(self, results: DataFrame, run: int) -> dict[str, int]:
        """Atomically append one batch of results and return the count per outcome."""
        count_exprs = {
            outcome: count_if(col("outcome") == outcome) for outcome in OUTCOMES
        }
        with self._store.change() as transaction:
            metrics = transaction.append(
                _RESULTS, results.withColumn("run", lit(run)), **count_exprs
            )
            transaction.compact(_RESULTS)
            transaction.notes["run"] = run
        return {outcome: metrics[outcome] for outcome in OUTCOMES}

    def store_entries(
        self, entries: DataFrame, quarantined: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite the cache with the given entries, and return them as read back from storage."""
        with self._store.change() as transaction:
            transaction.replace(_ENTRIES, entries)
            if quarantined is not None:
                transaction.replace(_QUARANTINED, quarantined)
            if transaction.saves(_RESULTS):
                transaction.replace(_FAILED_LOOKUPS, self.last_asked())
                transaction.clear(_RESULTS, dict(self._results(transaction).dtypes))
        return transaction.read(_ENTRIES)

    def compact(self, min_saves: int = 1) -> None:
        """Merge the results into the base entries once ``min_saves`` batches have accumulated."""
        if len(self._store.snapshot().saves(_RESULTS)) >= min_saves:
            self.store_entries(self.entries())


def open_caches(
    spark: SparkSession, folder: str, seeds: Caches | None = None
) -> list[LookupCache]:
    """Open the catalog, feature and tag caches under ``folder``."""
    return [
        LookupCache(
            spark,
            f"{folder}/{lookup.name}",
            lookup,
            seeds and getattr(seeds, lookup.name),
        )
        for lookup in LOOKUPS
    ]


def merge_catalog_replies(cache: DataFrame, flattened_replies: DataFrame) -> DataFrame:
    """Upsert usable replies into the catalog entries, keeping the row with the highest ``reply_id``.

    The result records the ``merge_action`` for each key and retains the selected ``reply_id``.
    It is therefore safe to merge into that result again, incrementally and in any order.
    """
    existing = cache.drop("merge_action").withColumn("fresh", lit(False))
    updates = flattened_replies.filter("usable").withColumnRenamed("usable", "fresh")
    action = (
        when(bool_and("fresh"), "added")
        .when(bool_or("fresh"), "replaced")
        .otherwise("kept")
    )
    latest_entry = F.max(struct("reply_id", *CATALOG_ENTRY))
    return (
        existing.unionByName(updates, allowMissingColumns=True)
        .groupBy("lookup_key")
        .agg(action.alias("merge_action"), latest_entry.alias("entry"))
        .select("lookup_key", "merge_action", "entry.*")
    )


def feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the updated feature cache, with each entry marked ``added``, ``filled`` or ``kept``."""
    has_features = col("features").isNotNull()
    previous = before.select("lookup_key", has_features.alias("had_features"))
    action = (
        when(col("had_features").isNull(), "added")
        .when(has_features & ~col("had_features"), "filled")
        .otherwise("kept")
    )
    return after.join(previous, "lookup_key", "left").select(
        "lookup_key",
        action.alias("merge_action"),
        has_features.alias("has_features"),
        "features.*",
    )
