"""The three lookup types: the keys each requires, and how replies map to an outcome per key.

An outcome is ``found``, ``not_found`` or ``error``. Errors are never cached, so an outage is not
mistaken for missing data and the next run retries those keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from earshot import schemas
from earshot.functions.text import name_key, null_to_empty_array
from earshot.lookups import policies
from earshot.lookups.payloads import (
    explode_feature_replies,
    top_tag_names,
    with_catalog_entry,
)
from earshot.lookups.services import Service
from earshot.operators.joins import splittable_join
from earshot.operators.ordering import first_per_key, assign_batches, top_per_group

_KEYS_PER_SHARD = 200_000


class Lookup(ABC):
    """Base class for a lookup type, with the schemas of its cache and its service's replies."""

    name: str
    policy: policies.ServicePolicy
    cache_schema: schemas.Schema
    reply_schema: schemas.Schema
    cached_outcomes: tuple[str, ...] = ("found",)

    def needed(self, tracks: DataFrame) -> DataFrame:
        """Return one row per ``lookup_key`` required by the deduplicated tracks."""
        return tracks.select(col("track_id").alias("lookup_key"))

    def is_null_entry(self) -> Column:
        """Return whether a cache row is a negative entry, meaning the service had no data."""
        return lit(False)

    @abstractmethod
    def resolve(self, pending: DataFrame, size: int, service: Service) -> DataFrame:
        """Look up about ``size`` keys and return each one's cache columns, outcome and attempts."""

    def _final_replies(
        self, replies: DataFrame, key: Sequence[str], is_final: Column
    ) -> DataFrame:
        """Return each key's ``attempts`` and first final reply, whose fields are null if none."""
        value_columns = [name for name in replies.columns if name not in key]
        attempts_df = top_per_group(
            replies, key, ["reply_id"], self.policy.max_attempts, "attempt"
        )
        final_reply = F.min(when(is_final, struct("attempt", *value_columns))).alias(
            "final"
        )
        return (
            attempts_df.groupBy(*key)
            .agg(final_reply, F.max("attempt").alias("tries"))
            .select(
                *key, coalesce("final.attempt", "tries").alias("attempts"), "final.*"
            )
        )

    def _has_final_status(self) -> Column:
        is_retryable = col("http_status").isin(*policies.BUSY_STATUSES)
        return ~coalesce(is_retryable, lit(self.policy.retry_silence))

    def _results(
        self, resolved: DataFrame, found: Column, not_found: Column
    ) -> DataFrame:
        outcome = when(found, "found").when(not_found, "not_found").otherwise("error")
        attempts = coalesce("attempts", lit(0)).alias("attempts")
        return resolved.select(*self.cache_schema, outcome.alias("outcome"), attempts)


class CatalogLookup(Lookup):
    """Look up track, artist and album data, one track per request. Misses are not cached."""

    name = "catalog"
    policy = policies.CATALOG_POLICY
    cache_schema = schemas.CATALOG_CACHE
    reply_schema = schemas.CATALOG_REPLIES

    def resolve(self, pending: DataFrame, size: int, service: Service) -> DataFrame:
        replies = service.ask(pending).select(*self.reply_schema).distinct()
        final_replies = self._final_replies(
            replies, ["lookup_key"], self._has_final_status()
        )
        resolved = with_catalog_entry(pending.join(final_replies, "lookup_key", "left"))
        return self._results(
            resolved, col("usable"), col("http_status") == policies.NOT_FOUND
        )


class FeatureLookup(Lookup):
    """Look up audio features in batches. A track missing from a valid reply is cached as null."""

    name = "features"
    policy = policies.FEATURE_POLICY
    cache_schema = schemas.FEATURE_CACHE
    reply_schema = schemas.FEATURE_REPLIES
    cached_outcomes = ("found", "not_found")

    def is_null_entry(self) -> Column:
        return col("features").isNull()

    def requests(self, pending: DataFrame, size: int) -> DataFrame:
        """Group about ``size`` keys into batches, nearly all full because calls are rate-limited."""
        num_shards = size // _KEYS_PER_SHARD + 1
        batched = assign_batches(
            pending, "lookup_key", self.policy.batch_size, num_shards
        )
        ids = sort_array(collect_list("lookup_key")).alias("requested_ids")
        return batched.groupBy("shard", "batch").agg(ids).select("requested_ids")

    def resolve(self, pending: DataFrame, size: int, service: Service) -> DataFrame:
        replies = explode_feature_replies(
            service.ask(self.requests(pending, size))
        ).filter("requested")
        keyed_replies = replies.withColumnRenamed("track_id", "lookup_key")
        final_replies = self._final_replies(
            keyed_replies, ["lookup_key"], self._has_final_status()
        )
        resolved = pending.join(final_replies, "lookup_key", "left")
        return self._results(resolved, col("features").isNotNull(), col("readable"))


class TagLookup(Lookup):
    """Look up track and artist tags by name, with one key per name pair and one call per artist."""

    name = "tags"
    policy = policies.TAG_POLICY
    cache_schema = schemas.TAG_CACHE
    reply_schema = schemas.TAG_REPLIES

    def is_null_entry(self) -> Column:
        return col("track_tags").isNull() & col("artist_tags").isNull()

    def needed(self, tracks: DataFrame) -> DataFrame:
        name_columns = ("artist_name", "track_name")
        keyed_tracks = tracks.select(
            name_key(*name_columns).alias("lookup_key"),
            *name_columns,
            *schemas.INPUT_ORDER,
        )
        valid_tracks = keyed_tracks.filter(col("lookup_key").isNotNull())
        return first_per_key(valid_tracks, ["lookup_key"], schemas.INPUT_ORDER).drop(
            *schemas.INPUT_ORDER
        )

    def resolve(self, pending: DataFrame, size: int, service: Service) -> DataFrame:
        # Each key needs two calls; the one for artist tags has a null track name.
        calls = pending.withColumn(
            "track_name", explode(array("track_name", lit(None)))
        )
        call_key = array(lower("artist_name"), lower("track_name")).alias("call")
        is_success = col("error_text").isNull()
        is_not_found = lower("error_text").rlike("|".join(policies.NO_SUCH_NAME_ERRORS))
        tags = when(is_success, top_tag_names()).when(is_not_found, array())
        reply_log = service.ask(calls.drop("lookup_key").distinct())
        replies = reply_log.select("reply_id", call_key, tags.alias("tags")).distinct()
        final_replies = self._final_replies(replies, ["call"], col("tags").isNotNull())

        is_artist_call = col("track_name").isNull()
        tags_by_key = (
            splittable_join(calls.select("*", call_key), final_replies, "call", "left")
            .groupBy("lookup_key")
            .agg(
                F.max(when(~is_artist_call, col("tags"))).alias("track_tags"),
                F.max(when(is_artist_call, col("tags"))).alias("artist_tags"),
                bool_and(col("tags").isNotNull()).alias("complete"),
                F.sum("attempts").cast("int").alias("attempts"),
            )
        )
        is_complete = col("complete")
        tag_columns = {
            name: null_to_empty_array(when(is_complete, col(name)))
            for name in schemas.TAG_ENTRY
        }
        return self._results(
            tags_by_key.withColumns(tag_columns), is_complete, lit(False)
        )


CATALOG = CatalogLookup()
FEATURES = FeatureLookup()
TAGS = TagLookup()
LOOKUPS = (CATALOG, FEATURES, TAGS)
