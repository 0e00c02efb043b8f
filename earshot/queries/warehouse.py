"""Entry points for staging, the star schema, and the jobs that read or extend it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earshot.dataset import Dataset
from earshot.lookups.payloads import flatten_track_payloads
from earshot.operators import dimensions
from earshot.operators.constraints import STAR_RULES, count_violations
from earshot.operators.enrichment import join_track_attributes
from earshot.operators.genres import (
    UNKNOWN_GENRE,
    artist_primary_genre,
    combine_primary_genres,
)
from earshot.operators.joins import splittable_join
from earshot.operators.plays import invalid_timestamp_records
from earshot.plans import backfill, loads, report, staging, warehouse
from earshot.queries.enrichment import cached_enricher, replaying_enricher
from earshot.schemas import FACT_PLAYS
from earshot.sources.database import Database
from earshot.sources.scratch import materialize
from earshot.sources.store import TableStore

GENRES_BY_DECADE = """
    SELECT calendar_year,
           genre_name,
           int(album_release_year DIV 10 * 10) AS release_decade,
           count(*) AS play_count,
           coalesce(sum(ms_played), 0) AS ms_played
    FROM fact_plays
    JOIN dim_date USING (date_key)
    JOIN dim_genre USING (genre_id)
    LEFT JOIN dim_album USING (album_id)
    WHERE full_date BETWEEN :first_day AND :last_day
      AND play_year BETWEEN year(:first_day) AND year(:last_day)
      AND genre_name != :excluded_genre
    GROUP BY ALL
"""


def _build_staging_store(data: Dataset) -> TableStore:
    store = TableStore.temporary(data.spark)
    staging.build_staging(data.history, data.enriched_tracks, store)
    return store


def _build_warehouse_store(data: Dataset) -> TableStore:
    store = _build_staging_store(data)
    warehouse.build_warehouse(store, data.vocabulary)
    return store


def music_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed music plays and quarantine music records without a valid timestamp."""
    data = Dataset(spark, data_dir)
    TableStore.temporary(spark).save(
        staging.QUARANTINED_RECORDS, invalid_timestamp_records(data.history)
    )
    return data.plays


def build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job and return the resulting staging table."""
    return _build_staging_store(Dataset(spark, data_dir)).read(staging.STAGING)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and transform jobs and return the fact table joined with genre names."""
    snapshot = _build_warehouse_store(Dataset(spark, data_dir)).snapshot()
    joined_df = splittable_join(
        snapshot.read(warehouse.FACT), snapshot.read("dim_genre"), "genre_id"
    )
    return joined_df.select(*FACT_PLAYS, "genre_name")


def warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and count the violations of each constraint in the committed tables."""
    tables = warehouse.star_tables(
        _build_warehouse_store(Dataset(spark, data_dir)).snapshot()
    )
    return count_violations(tables, STAR_RULES)


def load_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, incrementally load new export files and return the new fact rows."""
    data = Dataset(spark, data_dir)
    files_df = data.table("export_files")
    new_facts_df = loads.load_new_exports(
        files_df, cached_enricher(data), _build_warehouse_store(data), data.vocabulary
    )
    return new_facts_df.select(
        *("listen_id", "listener_id", "date_key", "track_id", "artist_id", "album_id"),
        *("played_at", "ms_played", "new_track", "new_artist", "new_album"),
    )


def backfill_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, run the pending lookups and return the corrected plays."""
    data = Dataset(spark, data_dir)
    enricher = replaying_enricher(data)
    return backfill.backfill_warehouse(
        _build_warehouse_store(data), enricher, data.vocabulary, data.unique_tracks
    )


def descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and write the six charts' data points, aggregated over all listeners."""
    data = Dataset(spark, data_dir)
    points_df = report.write_report(
        _build_warehouse_store(data), TableStore.temporary(spark), data.vocabulary
    )
    return points_df.select("chart", "x_label", "series", "amount")


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and query listening totals by year, genre and release decade in SQL."""
    parameters = {
        "first_day": date(2022, 1, 1),
        "last_day": date(2024, 12, 31),
        "excluded_genre": UNKNOWN_GENRE,
    }
    return _build_warehouse_store(Dataset(spark, data_dir)).sql(
        GENRES_BY_DECADE, parameters
    )


def bulk_load_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build the warehouse, copy it to a database and return the row counts from that database.

    Defaults to an in-process database, which works only in local mode.
    """
    target_db = database or Database.in_process(spark)
    return warehouse.copy_to_database(
        _build_warehouse_store(Dataset(spark, data_dir)), target_db
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, covering every day from the first play to the last."""
    return dimensions.dim_date(Dataset(spark, data_dir).plays)


def dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist dimension, taking each artist's name from their first play."""
    return dimensions.dim_artist(Dataset(spark, data_dir).catalogued_totals)


def dim_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album dimension, with each album's first-play attributes and release year."""
    return dimensions.dim_album(Dataset(spark, data_dir).catalogued_totals)


def dim_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played tracks with their catalog attributes and audio features."""
    data = Dataset(spark, data_dir)
    tracks_df = data.played_tracks.select("track_id", "track_uri")
    return dimensions.dim_track(
        join_track_attributes(tracks_df, data.catalog, data.features)
    )


def _primary_genres(data: Dataset) -> DataFrame:
    artist_genres_df = artist_primary_genre(data.tagged_tracks, data.vocabulary)
    return combine_primary_genres(data.tagged_tracks, artist_genres_df, data.vocabulary)


def _build_genre_bridge(data: Dataset, key: str) -> DataFrame:
    primary_genres_df = materialize(_primary_genres(data))
    return dimensions.genre_bridge(
        primary_genres_df, key, dimensions.dim_genre(primary_genres_df)
    )


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct primary genres of tracks and artists, with IDs assigned in name order."""
    return dimensions.dim_genre(_primary_genres(Dataset(spark, data_dir)))


def bridge_track_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table mapping each played track to its genre ID."""
    return _build_genre_bridge(Dataset(spark, data_dir), "track_id")


def bridge_artist_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table mapping each artist with a valid tag to their genre ID."""
    return _build_genre_bridge(Dataset(spark, data_dir), "artist_id")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artist dimension, then insert the artists found only in catalog responses."""
    data = Dataset(spark, data_dir)
    store = TableStore.temporary(spark)
    existing_df = store.save(
        "dim_artist", dimensions.dim_artist(data.catalogued_totals)
    )
    fetched_df = flatten_track_payloads(data.table("catalog_replies"))
    with store.change() as txn:
        incoming_df = dimensions.dim_artist(fetched_df, order="reply_id")
        warehouse.insert_if_absent(txn, "dim_artist", incoming_df, "artist_id")
    existing_keys_df = existing_df.select("artist_id", lit(False).alias("inserted"))
    return (
        store.read("dim_artist")
        .join(existing_keys_df, "artist_id", "left")
        .fillna(True)
    )
