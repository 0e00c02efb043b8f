"""The lookup backlog: pending keys, cache statistics and request batches."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    sort_array,
    struct,
    when,
)

from earshot.functions.numbers import integer_divide
from earshot.functions.planning import typed_literal
from earshot.functions.text import name_key
from earshot.lookups.kinds import CATALOG, FEATURES, LOOKUPS, TAGS
from earshot.operators.enrichment import Caches, select_by_track_id
from earshot.operators.ordering import number_rows
from earshot.schemas import INPUT_ORDER


def _key_states(tracks: DataFrame, caches: Caches) -> DataFrame:
    """Return ``needed`` and ``is_null`` per service and key; ``is_null`` is null if not cached."""
    key_columns = {
        CATALOG: col("track_id"),
        FEATURES: col("track_id"),
        TAGS: name_key("artist_name", "track_name"),
    }
    key_structs = [
        struct(lit(lookup.name).alias("service"), key.alias("lookup_key"))
        for lookup, key in key_columns.items()
    ]
    needed_keys = tracks.select(
        inline(array(*key_structs)), lit(None).cast("boolean").alias("is_null")
    )
    cache_entries = [
        cache.select(lit(lookup.name), "lookup_key", lookup.is_null_entry())
        for lookup, cache in zip(LOOKUPS, caches)
    ]
    return (
        reduce(
            DataFrame.union,
            cache_entries,
            needed_keys.filter(col("lookup_key").isNotNull()),
        )
        .groupBy("service", "lookup_key")
        .agg(
            bool_or(isnull("is_null")).alias("needed"),
            F.max("is_null").alias("is_null"),
        )
    )


def pending_keys(tracks: DataFrame, caches: Caches) -> DataFrame:
    """Return each service's needed keys that are ``absent`` from its cache or ``cached_null``."""
    state = when(isnull("is_null"), "absent").when(col("is_null"), "cached_null")
    pending = _key_states(tracks, caches).filter(col("needed") & state.isNotNull())
    return pending.select("service", "lookup_key", state.alias("cache_state"))


def add_fetch_flags(
    imported_keys: DataFrame, tracks: DataFrame, caches: Caches
) -> DataFrame:
    """Add a ``to_fetch`` flag to the keys imported from cache files.

    Needed keys that are missing from every file are added with the ``status`` ``absent``.
    """
    missing_keys = pending_keys(tracks, caches).filter("cache_state = 'absent'")
    return imported_keys.join(missing_keys, ["service", "lookup_key"], "full").select(
        "service",
        "lookup_key",
        coalesce("status", "cache_state").alias("status"),
        isnotnull("cache_state").alias("to_fetch"),
    )


def cache_stats(tracks: DataFrame, caches: Caches) -> DataFrame:
    """Return each service's cache coverage and the number of requests a normal run needs."""
    needed = col("needed")
    is_null = col("is_null")
    size_by_service = {lookup.name: lookup.policy.batch_size for lookup in LOOKUPS}
    batch_sizes = typed_literal(size_by_service, "map<string,int>")
    # Placeholder rows, neither needed nor cached, keep services with no keys in the result.
    placeholders = tracks.sparkSession.range(1).select(
        explode(map_keys(batch_sizes)).alias("service")
    )
    return (
        _key_states(tracks, caches)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("service")
        .agg(
            count_if(~is_null).alias("cache_found"),
            count_if(is_null).alias("cache_null"),
            count_if(needed).alias("needed"),
            count_if(needed & is_null.isNotNull()).alias("cached"),
            count_if(needed & is_null).alias("skipped_null"),
            count_if(needed & is_null.isNull()).alias("pending"),
        )
        .withColumn("batches", ceil(col("pending") / batch_sizes[col("service")]))
    )


def feature_request_batches(
    tracks: DataFrame,
    feature_cache: DataFrame,
    batch_size: int = FEATURES.policy.batch_size,
) -> DataFrame:
    """Split uncached track ids, in first-seen order, into comma-separated batches."""
    pending = tracks.select("track_id", *INPUT_ORDER).join(
        select_by_track_id(feature_cache), "track_id", "left_anti"
    )
    ordered_ids = sort_array(collect_list(struct("place", "track_id")))["track_id"]
    return (
        number_rows(pending, INPUT_ORDER, "place", start=0)
        .groupBy((integer_divide(col("place"), batch_size) + 1).alias("batch_no"))
        .agg(
            count("*").cast("int").alias("id_count"),
            array_join(ordered_ids, ",").alias("ids"),
        )
    )
