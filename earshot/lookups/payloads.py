"""Parse raw lookup service replies into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from earshot.functions.json_text import parse_json_strict
from earshot.functions.planning import pushdown_barrier
from earshot.functions.text import last_segment, null_to_empty_array
from earshot.lookups.policies import OK
from earshot.schemas import CATALOG_ENTRY, FEATURES, to_struct_type

# Tag weights range from 0 to 100. Drop tags below the minimum and keep the top N by weight.
MIN_TAG_WEIGHT = 10
TAGS_PER_TRACK = 5
TAGS_PER_ARTIST = 10

_TRACK_PAYLOAD = """struct<
    id string, name string, duration_ms int, popularity int, explicit boolean,
    track_number int, disc_number int, artists array<struct<id string, name string>>,
    album struct<id string, name string, release_date string, album_type string, total_tracks int>
>"""


def with_catalog_entry(replies: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``usable`` flag and the catalog columns, which are null if unusable.

    A usable reply has status 200 and a well-formed JSON object with the keys ``id`` and ``name``.
    The first credited artist is used as the track's artist.
    """
    missing_keys = array_except(lit(["id", "name"]), json_object_keys("body"))
    is_complete = (col("http_status") == OK) & (array_size(missing_keys) == 0)
    parsed = replies.withColumn(
        "body", when(is_complete, parse_json_strict("body", _TRACK_PAYLOAD))
    )
    is_usable = col("body").isNotNull()
    first_artist = get("body.artists", 0)
    derived_cols = {
        "returned_id": col("body.id"),
        "track_name": col("body.name"),
        "artist_id": first_artist["id"],
        "artist_name": first_artist["name"],
        "all_artist_ids": when(is_usable, null_to_empty_array("body.artists.id")),
        "all_artist_names": when(is_usable, null_to_empty_array("body.artists.name")),
        "album_id": col("body.album.id"),
        "album_name": col("body.album.name"),
        "album_release_date": col("body.album.release_date"),
        "album_type": col("body.album.album_type"),
        "album_total_tracks": col("body.album.total_tracks"),
    }
    return parsed.select(
        *[name for name in replies.columns if name != "body"],
        is_usable.alias("usable"),
        *[
            derived_cols[n].alias(n) if n in derived_cols else f"body.{n}"
            for n in CATALOG_ENTRY
        ],
    )


def flatten_track_payloads(replies: DataFrame) -> DataFrame:
    """Return one typed row per distinct catalog reply with status 200."""
    successful = replies.filter(col("http_status") == OK)
    deduplicated = successful.select(
        "reply_id", "lookup_key", "http_status", "body"
    ).distinct()
    return with_catalog_entry(deduplicated).drop("http_status")


def parse_feature_items() -> Column:
    """Parse a feature reply into an array of JSON strings, or null if it cannot be parsed.

    The service returns either a top-level array or an object with a ``content`` array. Items are
    left as strings here so that one malformed item does not invalidate the others.
    """
    envelope = parse_json_strict("body", "struct<content array<string>>")
    content = transform(
        array_compact(array(envelope)),
        lambda body: null_to_empty_array(body["content"]),
    )
    items = coalesce(parse_json_strict("body", "array<string>"), get(content, 0))
    return when(col("http_status") == OK, items)


def explode_feature_replies(replies: DataFrame) -> DataFrame:
    """Return one row per distinct feature reply and requested or returned track.

    Columns: ``reply_id``, ``http_status``, ``readable``, ``track_id``, ``requested`` and
    ``features``, which is null if the reply has no item for the track. Items are matched only by
    the last segment of their ``href``. If a track has several items, the last one is kept.
    """
    null_string = lit(None).cast("string")

    def make_track_ref(requested_id: Column, item: Column) -> Column:
        return struct(requested_id.alias("requested_id"), item.alias("item"))

    track_refs = concat(
        transform(
            "requested_ids", lambda track_id: make_track_ref(track_id, null_string)
        ),
        transform(
            null_to_empty_array("items"), lambda item: make_track_ref(null_string, item)
        ),
    )
    reply_cols = ("reply_id", "http_status", "readable")
    href_track_id = nullif(last_segment("item.href", "/"), lit(""))
    return (
        replies.withColumn("items", parse_feature_items())
        .withColumn("readable", col("items").isNotNull())
        .select(*reply_cols, posexplode(track_refs).alias("place", "mention"))
        .withColumn(
            "item",
            from_json("mention.item", to_struct_type({"href": "string"} | FEATURES)),
        )
        .withColumn(
            "track_id",
            pushdown_barrier(coalesce("mention.requested_id", href_track_id)),
        )
        .filter(col("track_id").isNotNull())
        .groupBy(*reply_cols, "track_id")
        .agg(
            bool_or(col("mention.requested_id").isNotNull()).alias("requested"),
            max_by("item", "place").alias("features"),
        )
        .withColumn("features", col("features").dropFields("href"))
    )


def flatten_feature_payloads(replies: DataFrame) -> DataFrame:
    """Return one typed row per parseable feature reply and returned track."""
    with_features = explode_feature_replies(replies).filter(col("features").isNotNull())
    return with_features.select("reply_id", "track_id", "requested", "features.*")


def top_tag_names() -> Column:
    """Return the lowercased names of a reply's top tags by weight, breaking ties by position."""

    def to_sort_key(tag: Column, position: Column) -> Column:
        weight = when(tag["weight"].rlike(r"\A[0-9]{1,9}\z"), tag["weight"].cast("int"))
        return struct(
            weight.alias("weight"),
            (-position).alias("earliness"),
            tag["name"].alias("name"),
        )

    eligible_tags = F.filter(
        transform("tags", to_sort_key),
        lambda tag: (tag["weight"] >= MIN_TAG_WEIGHT) & tag["name"].isNotNull(),
    )
    max_tags = when(col("track_name").isNull(), TAGS_PER_ARTIST).otherwise(
        TAGS_PER_TRACK
    )
    selected_tags = F.slice(sort_array(eligible_tags, asc=False), 1, max_tags)
    return null_to_empty_array(transform(selected_tags, lambda tag: lower(tag["name"])))


def top_tags(replies: DataFrame) -> DataFrame:
    """Return the highest-weighted tags of each distinct successful tag reply."""
    tag_level = when(col("track_name").isNull(), "artist").otherwise("track")
    return (
        replies.filter(col("error_text").isNull())
        .select(
            "reply_id", tag_level.alias("tag_level"), top_tag_names().alias("top_tags")
        )
        .distinct()
    )
