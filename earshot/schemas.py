"""Explicit schemas for every table, as ordered ``{column: SQL type}`` mappings.

Schemas are never inferred: inference costs a pass over the input, and a single anomalous file
could change a column's type.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def to_struct_type(schema: Schema) -> str:
    """Format the schema as a SQL struct type string."""
    return f"struct<{to_ddl(schema)}>"


def select_fields(schema: Schema, *names: str) -> dict[str, str]:
    """Return a schema with only the named columns, in the order given."""
    return {name: schema[name] for name in names}


# Raw listening history.

INPUT_ORDER = ("file_id", "file_pos")

EXPORT_RECORD = {
    "ts": "string",
    "platform": "string",
    "ms_played": "bigint",
    "conn_country": "string",
    "master_metadata_track_name": "string",
    "master_metadata_album_artist_name": "string",
    "master_metadata_album_album_name": "string",
    "track_uri": "string",
    "reason_start": "string",
    "reason_end": "string",
    "shuffle": "boolean",
    "skipped": "boolean",
    "offline": "boolean",
    "incognito_mode": "boolean",
    "episode_name": "string",
    "episode_uri": "string",
}
HISTORY = {
    "file_id": "bigint",
    "file_pos": "bigint",
    "listener_id": "bigint",
} | EXPORT_RECORD
EXPORT_FILES = {
    "file_id": "bigint",
    "listener_id": "bigint",
    "file_name": "string",
    "file_text": "string",
}
FILE_ACCOUNT = {
    **select_fields(EXPORT_FILES, "file_id", "listener_id", "file_name"),
    "status": "string",
    "plays": "bigint",
    "ms_played": "bigint",
    "undated": "bigint",
    "non_music": "bigint",
}
PLAY_DETAILS = {
    "played_at": "timestamp_ntz",
    "ms_played": "bigint",
    "shuffled": "boolean",
    "skipped": "boolean",
    "reason_start": "string",
    "reason_end": "string",
    "offline": "boolean",
}

# Lookup entries, caches and API response logs.

CATALOG_ENTRY = {
    "returned_id": "string",
    "track_name": "string",
    "duration_ms": "int",
    "popularity": "int",
    "explicit": "boolean",
    "track_number": "int",
    "disc_number": "int",
    "artist_id": "string",
    "artist_name": "string",
    "all_artist_ids": "array<string>",
    "all_artist_names": "array<string>",
    "album_id": "string",
    "album_name": "string",
    "album_release_date": "string",
    "album_type": "string",
    "album_total_tracks": "int",
}
FEATURES = {
    "danceability": "double",
    "energy": "double",
    "valence": "double",
    "tempo": "double",
    "loudness": "double",
    "acousticness": "double",
    "instrumentalness": "double",
    "speechiness": "double",
    "liveness": "double",
    "key": "int",
    "mode": "int",
}
RATIO_FEATURES = (
    "danceability",
    "energy",
    "valence",
    "acousticness",
    "instrumentalness",
    "speechiness",
    "liveness",
)
TAG_ENTRY = {"track_tags": "array<string>", "artist_tags": "array<string>"}

CATALOG_CACHE = {"lookup_key": "string"} | CATALOG_ENTRY
FEATURE_CACHE = {"lookup_key": "string", "features": to_struct_type(FEATURES)}
TAG_CACHE = {"lookup_key": "string"} | TAG_ENTRY

CATALOG_REPLIES = {
    "reply_id": "bigint",
    "lookup_key": "string",
    "http_status": "int",
    "body": "string",
}
FEATURE_REPLIES = {
    "reply_id": "bigint",
    "requested_ids": "array<string>",
    "http_status": "int",
    "body": "string",
}
TAG_REPLIES = {
    "reply_id": "bigint",
    "artist_name": "string",
    "track_name": "string",
    "error_text": "string",
    "tags": "array<struct<name string, weight string>>",
}

# Enriched tracks and staging.

CATALOG_ATTRIBUTES = {
    name: data_type
    for name, data_type in CATALOG_ENTRY.items()
    if name not in ("returned_id", "all_artist_ids")
}
ENRICHED_TRACK = (
    {"track_id": "string", "track_uri": "string"}
    | CATALOG_ATTRIBUTES
    | FEATURES
    | TAG_ENTRY
)
LIST_COLUMNS = ("all_artist_names", "track_tags", "artist_tags")

STORED_FEATURES = (
    FEATURES
    | dict.fromkeys(RATIO_FEATURES, "decimal(6,4)")
    | dict.fromkeys(("tempo", "loudness"), "decimal(6,2)")
)
STAGED_TRACK = ENRICHED_TRACK | STORED_FEATURES
STAGING = (
    {"staging_id": "bigint", "listener_id": "bigint"} | STAGED_TRACK | PLAY_DETAILS
)

# The star schema, in load order: each table follows the tables its foreign keys reference.

DIM_DATE = {
    "date_key": "int",
    "full_date": "date",
    "calendar_year": "int",
    "calendar_month": "int",
    "calendar_day": "int",
    "month_name": "string",
    "weekday_name": "string",
}
DIM_ARTIST = {"artist_id": "string", "artist_name": "string"}
DIM_ALBUM = {
    "album_id": "string",
    "album_name": "string",
    "album_release_year": "int",
    "album_type": "string",
    "album_total_tracks": "int",
}
DIM_GENRE = {"genre_id": "int", "genre_name": "string"}
DIM_TRACK = select_fields(
    STAGED_TRACK,
    "track_id",
    "track_uri",
    "track_name",
    "duration_ms",
    "popularity",
    "explicit",
    "track_number",
    "disc_number",
    *FEATURES,
    "artist_id",
    "album_id",
    "all_artist_names",
)
FACT_PLAYS = {
    "listen_id": "bigint",
    "listener_id": "bigint",
    "date_key": "int",
    "track_id": "string",
    "artist_id": "string",
    "album_id": "string",
    **PLAY_DETAILS,
    "genre_id": "int",
}
STAR_SCHEMA = {
    "dim_date": DIM_DATE,
    "dim_artist": DIM_ARTIST,
    "dim_album": DIM_ALBUM,
    "dim_genre": DIM_GENRE,
    "dim_track": DIM_TRACK,
    "bridge_track_genre": {"track_id": "string", "genre_id": "int"},
    "bridge_artist_genre": {"artist_id": "string", "genre_id": "int"},
    "fact_plays": FACT_PLAYS,
}
