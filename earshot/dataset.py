"""Access to a folder of input tables and the derived views that many jobs share."""

import re
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from earshot import schemas
from earshot.lookups.services import (
    RecordedCatalog,
    RecordedFeatures,
    RecordedTags,
    Service,
)
from earshot.operators import plays
from earshot.operators.enrichment import (
    Caches,
    select_by_track_id,
    enrich_tracks,
    tagged_tracks,
)
from earshot.operators.genres import with_final_genre
from earshot.operators.joins import splittable_join
from earshot.sources.files import matches_any_file
from earshot.sources.store import empty_table
from earshot.vocabulary import Vocabulary

TABLES = {
    "play_history": schemas.HISTORY,
    "export_files": schemas.EXPORT_FILES,
    "catalog_cache": schemas.CATALOG_CACHE,
    "feature_cache": schemas.FEATURE_CACHE,
    "tag_cache": schemas.TAG_CACHE,
    "catalog_replies": schemas.CATALOG_REPLIES,
    "feature_replies": schemas.FEATURE_REPLIES,
    "tag_replies": schemas.TAG_REPLIES,
    "genre_keywords": {"keyword": "string"},
    "blocked_tags": {"tag_name": "string"},
    "genre_buckets": {"genre": "string", "genre_bucket": "string"},
}


class Dataset:
    """The tables of :data:`TABLES`, each at ``<folder>/<name>.parquet``. All views are lazy."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
            self._path(name)
        )

    def optional_table(self, name: str) -> DataFrame | None:
        return (
            self.table(name) if matches_any_file(self.spark, self._path(name)) else None
        )

    def stream(self, name: str, bytes_per_batch: int = 1 << 38) -> DataFrame:
        """Read an input table as a file stream."""
        # The file source requires a directory or a glob, and a glob can also match a single file.
        pattern = re.sub(r"(.)\Z", r"[\1]", self._path(name))
        reader = self.spark.readStream.schema(schemas.to_ddl(TABLES[name]))
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)

    def _cache(self, name: str) -> DataFrame:
        table = self.optional_table(name)
        return empty_table(self.spark, TABLES[name]) if table is None else table

    @cached_property
    def history(self) -> DataFrame:
        return self.table("play_history")

    @cached_property
    def catalog(self) -> DataFrame:
        return self._cache("catalog_cache")

    @cached_property
    def features(self) -> DataFrame:
        return self._cache("feature_cache")

    @cached_property
    def tags(self) -> DataFrame:
        return self._cache("tag_cache")

    @property
    def caches(self) -> Caches:
        """The catalog, feature and tag caches. A missing cache is read as an empty table."""
        return Caches(self.catalog, self.features, self.tags)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The genre vocabulary, using the default for any table that is missing."""
        table_names = ("genre_keywords", "blocked_tags", "genre_buckets")
        return Vocabulary.from_tables(*map(self.optional_table, table_names))

    def reply_log(self, lookup_name: str) -> DataFrame:
        logs = {
            "catalog": "catalog_replies",
            "features": "feature_replies",
            "tags": "tag_replies",
        }
        return self.table(logs[lookup_name])

    def recorded_service(self, lookup_name: str) -> Service:
        """Return a stub service that replays the responses recorded in the folder."""
        services = {
            "catalog": RecordedCatalog,
            "features": RecordedFeatures,
            "tags": RecordedTags,
        }
        return services[lookup_name](self.reply_log(lookup_name))

    @property
    def recorded_services(self) -> dict[str, Service]:
        return {name: self.recorded_service(name) for name in Caches._fields}

    @cached_property
    def plays(self) -> DataFrame:
        return plays.music_plays(self.history)

    @cached_property
    def unique_tracks(self) -> DataFrame:
        return plays.unique_tracks(self.history)

    @property
    def played_tracks(self) -> DataFrame:
        """The unique tracks that have at least one play."""
        return plays.track_list(self.history).filter("played")

    @property
    def enriched_tracks(self) -> DataFrame:
        """The unique tracks, enriched using only cached data."""
        # Album names come from the catalog, so blank the exported ones to avoid shuffling them.
        records = self.history.withColumn("master_metadata_album_album_name", lit(""))
        return enrich_tracks(plays.unique_tracks(records), self.caches)

    @cached_property
    def tagged_tracks(self) -> DataFrame:
        """Each played track's artist and tag lists."""
        return tagged_tracks(self.played_tracks, self.catalog, self.tags)

    @property
    def track_genres(self) -> DataFrame:
        """Each played track's ``artist_id``, ``genre`` and ``genre_source``."""
        resolved = with_final_genre(self.tagged_tracks, self.vocabulary)
        return resolved.select("track_id", "artist_id", "genre", "genre_source")

    @property
    def track_artists(self) -> DataFrame:
        """The first credited artist of every catalog track that has one."""
        return select_by_track_id(self.catalog, "artist_id").filter(
            col("artist_id").isNotNull()
        )

    def artist_tally(self, *keys: Column | str) -> DataFrame:
        """Aggregate plays by key and track, adding ``artist_id``. Drop tracks with no artist."""
        per_track = plays.aggregate_plays(self.plays, *keys, "track_id")
        return splittable_join(per_track, self.track_artists, "track_id")

    def genre_tally(self, *keys: Column | str) -> DataFrame:
        """Aggregate plays by key and track, adding the columns of :attr:`track_genres`."""
        per_track = plays.aggregate_plays(self.plays, *keys, "track_id")
        return splittable_join(per_track, self.track_genres, "track_id")

    @property
    def catalogued_totals(self) -> DataFrame:
        """Each played track's totals and first play, left-joined to its catalog attributes."""
        attributes = select_by_track_id(self.catalog, *schemas.CATALOG_ATTRIBUTES)
        flagged = attributes.withColumn("in_catalog", lit(True))
        joined = plays.track_totals(self.plays).join(flagged, "track_id", "left")
        return joined.withColumn("in_catalog", col("in_catalog").isNotNull())
