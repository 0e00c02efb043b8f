"""Transform job: build and validate the star schema from staged plays."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from earshot.operators import dimensions
from earshot.operators.constraints import STAR_RULES, enforce
from earshot.operators.genres import artist_primary_genre, combine_primary_genres
from earshot.operators.joins import find_weighted_hot_keys, splittable_join
from earshot.operators.ordering import first_per_key
from earshot.plans.staging import STAGING, clear_tables
from earshot.schemas import STAR_SCHEMA
from earshot.session import run_concurrently
from earshot.sources.database import Database
from earshot.sources.scratch import Scratch
from earshot.sources.store import Transaction, Snapshot, TableStore
from earshot.vocabulary import Vocabulary

FACT = "fact_plays"

# Derived partition column of the fact table; filtering on it enables partition pruning by year.
FACT_PARTITION = "play_year"


def star_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return the eight tables in load order with their declared schemas. Missing tables are empty."""
    tables = {name: snapshot.read(name, schema) for name, schema in STAR_SCHEMA.items()}
    return tables | {FACT: tables[FACT].drop(FACT_PARTITION)}


def star_join(snapshot: Snapshot) -> DataFrame:
    """Join the fact table to the date and genre dimensions for use in analytics."""
    genres = snapshot.read("dim_genre").withColumnRenamed("genre_name", "genre")
    plays_with_dates = splittable_join(
        snapshot.read(FACT), snapshot.read("dim_date"), "date_key"
    )
    return splittable_join(plays_with_dates, genres, "genre_id")


def insert_if_absent(draft: Transaction, table: str, rows: DataFrame, key: str) -> int:
    """Insert rows with new keys, one per key, and return the count. Existing rows are not updated."""
    existing = draft.read(table, dict(rows.dtypes))
    return draft.append(table, dimensions.filter_new_rows(rows, existing, key))[
        "rows_written"
    ]


def build_warehouse(
    warehouse: TableStore,
    vocabulary: Vocabulary = Vocabulary(),
    staging: DataFrame | None = None,
) -> None:
    """Atomically rebuild the five dimensions, two bridge tables and the fact table.

    Reads the warehouse's own staging table unless ``staging`` is given.
    """
    with warehouse.change() as draft:
        clear_tables(draft, STAR_SCHEMA)
        extend_star(
            draft, draft.read(STAGING) if staging is None else staging, vocabulary
        )


def extend_star(draft: Transaction, staged: DataFrame, vocabulary: Vocabulary) -> None:
    """Append staged plays and any missing dimension rows to the star schema, then validate it.

    Existing rows, ids and genres never change. A full build runs this step on empty tables. The
    plays are scanned twice: once for the track versions and once for the fact rows. Only new rows
    are validated: existing rows have already passed, cannot be orphaned, and share no keys with
    the inserted rows.
    """
    insert = partial(insert_if_absent, draft)
    with Scratch(draft.spark, compact=True) as scratch:
        versions = scratch.keep(dimensions.track_versions(staged))
        tracks = _first_version_per_track(versions)
        hot_tracks, *_ = run_concurrently(
            draft.spark,
            [
                lambda: find_weighted_hot_keys(versions, "track_id", "plays"),
                lambda: _add_genres(draft, versions, tracks, vocabulary, scratch),
                lambda: _extend_dim_date(draft, versions),
                lambda: insert(
                    "dim_artist", dimensions.dim_artist(versions), "artist_id"
                ),
                lambda: insert("dim_album", dimensions.dim_album(versions), "album_id"),
                lambda: insert("dim_track", dimensions.dim_track(tracks), "track_id"),
            ],
        )
    fact = dimensions.fact_plays(
        staged, _read_star_table(draft, "bridge_track_genre"), hot_tracks
    )
    draft.append(FACT, _sort_by_play_time(fact), [FACT_PARTITION])
    new_rows = {name: draft.added(name) for name in STAR_SCHEMA}
    enforce(new_rows, STAR_RULES, parents=star_tables(draft))


def _sort_by_play_time(fact: DataFrame) -> DataFrame:
    """Add the year partition column and sort by play time, so date filters can skip most pages."""
    fact_with_year = fact.withColumn(FACT_PARTITION, year("played_at"))
    return fact_with_year.sortWithinPartitions(FACT_PARTITION, "played_at")


def compact_tables(draft: Transaction) -> None:
    """Compact all tables to keep the directory count bounded as loads accumulate."""
    draft.compact(FACT, _sort_by_play_time, [FACT_PARTITION])
    other_tables = [name for name in draft.table_names if name != FACT]
    run_concurrently(
        draft.spark, [partial(draft.compact, name) for name in other_tables]
    )


def _read_star_table(draft: Transaction, name: str) -> DataFrame:
    return draft.read(name, STAR_SCHEMA[name])


def _first_version_per_track(versions: DataFrame) -> DataFrame:
    """Deduplicate by ``track_id``, keeping the first version.

    Duplicates are rare, so checking for them first usually avoids shuffling the wide rows.
    """
    if versions.groupBy("track_id").count().filter("count > 1").isEmpty():
        return versions
    return first_per_key(versions, ["track_id"], ["first_play"])


def _extend_dim_date(draft: Transaction, versions: DataFrame) -> None:
    """Extend the date dimension to cover the new plays, keeping the date range contiguous."""
    boundary_dates = versions.selectExpr(
        "explode(array(date(earliest), date(latest))) AS full_date"
    )
    all_dates = boundary_dates.union(
        _read_star_table(draft, "dim_date").select("full_date")
    )
    insert_if_absent(
        draft, "dim_date", dimensions.dim_date(all_dates, "full_date"), "date_key"
    )


def _resolve_genres(
    draft: Transaction,
    versions: DataFrame,
    tracks: DataFrame,
    vocabulary: Vocabulary,
    scratch: Scratch,
) -> DataFrame:
    """Resolve genres for the staged tracks and artists. An artist's stored genre takes precedence."""
    bridge = _read_star_table(draft, "bridge_artist_genre")
    genre_dim = _read_star_table(draft, "dim_genre")
    artist_genres = scratch.keep(
        artist_primary_genre(versions, vocabulary)
        .join(splittable_join(bridge, genre_dim, "genre_id"), "artist_id", "full")
        .selectExpr("artist_id", "coalesce(genre_name, genre) AS genre")
    )
    tracks = tracks.select("track_id", "first_play", "artist_id", "track_tags")
    new_tracks = dimensions.filter_new_rows(
        tracks, _read_star_table(draft, "bridge_track_genre"), "track_id"
    )
    return combine_primary_genres(new_tracks, artist_genres, vocabulary)


def _add_genres(
    draft: Transaction,
    versions: DataFrame,
    tracks: DataFrame,
    vocabulary: Vocabulary,
    scratch: Scratch,
) -> None:
    """Append new rows to the genre dimension and both bridge tables."""
    genres = scratch.keep(_resolve_genres(draft, versions, tracks, vocabulary, scratch))
    existing_genres = draft.read("dim_genre") if draft.saves("dim_genre") else None
    new_genres = dimensions.dim_genre(genres, existing_genres, scratch)
    genre_dim = _read_star_table(draft, "dim_genre").union(new_genres)

    def extend_bridge(entity: str) -> None:
        bridge_rows = dimensions.genre_bridge(genres, f"{entity}_id", genre_dim)
        insert_if_absent(draft, f"bridge_{entity}_genre", bridge_rows, f"{entity}_id")

    run_concurrently(
        draft.spark,
        [
            partial(draft.append, "dim_genre", new_genres),
            partial(extend_bridge, "track"),
            partial(extend_bridge, "artist"),
        ],
    )


def copy_to_database(warehouse: TableStore, database: Database) -> DataFrame:
    """Overwrite the star schema in a database and return the row counts queried from it."""
    database.replace_tables(star_tables(warehouse.snapshot()))
    ms_played_exprs = {FACT: 'COALESCE(SUM("ms_played"), 0)'}
    count_queries = [
        f"SELECT CAST('{name}' AS VARCHAR(64)) AS table_name, "
        "CAST(COUNT(*) AS BIGINT) AS row_count, "
        f"CAST({ms_played_exprs.get(name, 'NULL')} AS BIGINT) AS ms_played FROM {name}"
        for name in STAR_SCHEMA
    ]
    stats = database.query(" UNION ALL ".join(count_queries)).toDF(
        "table_name", "row_count", "ms_played"
    )
    return stats.withColumn("table_name", col("table_name").cast("string"))
