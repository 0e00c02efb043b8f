"""Import lookup caches stored as JSON objects that map keys to entries.

A JSON object is not splittable, so each file is parsed by one task and must fit in its memory.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    map_keys,
    posexplode,
    raise_error,
    struct,
    when,
)

from earshot import schemas
from earshot.functions.json_text import parse_json_strict, strip_key_prefixes
from earshot.operators.enrichment import Caches
from earshot.operators.ordering import last_per_key
from earshot.sources.files import matches_any_file
from earshot.sources.store import empty_table

_ENTRY_SCHEMAS = {
    "catalog": schemas.CATALOG_ENTRY,
    "features": schemas.FEATURES,
    "tags": schemas.TAG_ENTRY,
}
# Field names used by existing installations, which also prefix tag fields with the service name.
_DEFAULT_FIELD_MAPPING = {"returned_id": "track_id"}


def _read_raw_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read each key's entry as a JSON string. For duplicate keys, the last file by name wins."""
    if not matches_any_file(spark, path):
        return empty_table(spark, {"lookup_key": "string", "entry_text": "string"})
    entry_map = coalesce(
        parse_json_strict("value", "map<string, string>", allow_nan=True),
        raise_error(concat("file", lit(" is not a JSON object of cache entries."))),
    )
    entries_df = (
        spark.read.text(path, wholetext=True)
        .withColumn("file", col("_metadata.file_path"))
        .select(
            "file", posexplode(entry_map).alias("place", "lookup_key", "entry_text")
        )
    )
    return last_per_key(entries_df, ["lookup_key"], ["file", "place"]).drop(
        "file", "place"
    )


def _entry_status(entry_json: Column, known_fields: list[str]) -> Column:
    field_names = map_keys(from_json(entry_json, "map<string, string>"))
    is_recognised = (array_size(field_names) == 0) | arrays_overlap(
        field_names, lit(known_fields)
    )
    return (
        when(entry_json.isNull(), "cached_null")
        .when(is_recognised, "imported")
        .otherwise("unrecognised")
    )


def read_cache_file(
    spark: SparkSession,
    path: str,
    service: str,
    members: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a path or glob into ``lookup_key``, ``entry_text``, ``status`` and a typed ``entry``.

    The status is ``cached_null`` for a null entry, ``unrecognised`` for one that is not an object
    or has only unknown fields, and ``imported`` otherwise. A missing file yields an empty cache,
    but a corrupt file is an error, since ignoring it would repeat all its lookups. Tag fields may
    have any prefix, and ``members`` maps a column name to an alternative JSON field name.
    """
    entry_schema = _ENTRY_SCHEMAS[service]
    field_mapping = {**_DEFAULT_FIELD_MAPPING, **(members or {})}
    aliases = {name: field_mapping.get(name, name) for name in entry_schema}
    read_schema = entry_schema | {
        aliases[name]: data_type for name, data_type in entry_schema.items()
    }
    entry_json = strip_key_prefixes("entry_text", schemas.TAG_ENTRY)
    entry_cols = [
        coalesce(f"found.`{aliases[n]}`", f"found.{n}").alias(n) for n in entry_schema
    ]
    return (
        _read_raw_entries(spark, path)
        .withColumn("status", _entry_status(entry_json, list(read_schema)))
        .withColumn("found", from_json(entry_json, schemas.to_struct_type(read_schema)))
        .withColumn("entry", when(col("status") == "imported", struct(*entry_cols)))
        .drop("found")
    )


def to_cache_rows(entries_df: DataFrame, service: str) -> DataFrame:
    """Convert the cacheable rows from :func:`read_cache_file` to the service's cache schema.

    Null entries are preserved, since they differ from absent keys. The catalog is the exception:
    there a null entry is a lookup miss, which is never cached.
    """
    cacheable_statuses = (
        ["imported"] if service == "catalog" else ["imported", "cached_null"]
    )
    projection = "entry AS features" if service == "features" else "entry.*"
    return entries_df.filter(col("status").isin(cacheable_statuses)).selectExpr(
        "lookup_key", projection
    )


def read_cache_files(
    spark: SparkSession, *paths: str, members: Mapping[str, str] | None = None
) -> Caches:
    """Read the catalog, feature and tag cache files as typed DataFrames without persisting them."""
    service_paths = zip(Caches._fields, paths, strict=True)
    return Caches(
        *[
            to_cache_rows(read_cache_file(spark, path, service, members), service)
            for service, path in service_paths
        ]
    )
