"""Backfill job: apply late-arriving lookup results to a published warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex

from earshot.operators.dimensions import track_versions
from earshot.operators.joins import find_weighted_hot_keys, salted_join, splittable_join
from earshot.operators.ordering import first_per_key
from earshot.operators.staging import conform, require_unique, stage_plays
from earshot.plans.enrichment import ENRICHED_TRACKS, Enricher
from earshot.plans.loads import EXPORTED_TRACKS
from earshot.plans.staging import STAGING, clear_tables
from earshot.plans.warehouse import FACT, extend_star, star_tables
from earshot.schemas import STAGED_TRACK, STAR_SCHEMA
from earshot.sources.scratch import Scratch
from earshot.sources.store import Snapshot, TableStore
from earshot.vocabulary import Vocabulary

# User-facing attributes of a play. A play counts as corrected if any of these changed.
_COMPARED_COLUMNS = (
    "track_name",
    "artist_id",
    "artist_name",
    "album_id",
    "energy",
    "genre_name",
)


def _select_track_attributes(snapshot: Snapshot) -> DataFrame:
    tables = star_tables(snapshot)
    with_genre_id = tables["dim_track"].join(tables["bridge_track_genre"], "track_id")
    with_artist = splittable_join(
        with_genre_id, tables["dim_artist"], "artist_id", "left"
    )
    return splittable_join(with_artist, tables["dim_genre"], "genre_id").select(
        "track_id", *_COMPARED_COLUMNS
    )


def _corrected_plays(
    old_snapshot: Snapshot, new_snapshot: Snapshot, hot_track_ids: list
) -> DataFrame:
    """Return the plays whose attributes changed, diffing per track before joining to the fact table."""
    old_attributes = _select_track_attributes(old_snapshot).select(
        "track_id", struct(*_COMPARED_COLUMNS).alias("old")
    )
    changed_tracks = (
        _select_track_attributes(new_snapshot)
        .join(old_attributes, "track_id")
        .filter(~struct(*_COMPARED_COLUMNS).eqNullSafe(col("old")))
        .selectExpr(
            "track_id",
            *_COMPARED_COLUMNS[:-1],
            "old.genre_name AS old_genre_name",
            "genre_name"
        )
    )
    plays = star_tables(new_snapshot)[FACT].select("listen_id", "track_id")
    joined = salted_join(
        plays,
        changed_tracks,
        "track_id",
        "inner",
        spread_by=["listen_id"],
        hot=hot_track_ids,
    )
    return joined.select("listen_id", *changed_tracks.columns)


def _target_track_attributes(versions: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return each track's target staging attributes: its enriched row, else its first staged version."""
    conformed = conform(enriched, STAGED_TRACK)
    unmatched = versions.join(enriched, "track_id", "left_anti")
    if unmatched.isEmpty():
        return conformed
    unchanged = first_per_key(unmatched, ["track_id"], ["first_play"]).select(
        *STAGED_TRACK
    )
    return conformed.unionByName(unchanged)


def _has_stale_versions(versions: DataFrame, target: DataFrame) -> bool:
    """Check whether any staged track version differs from the target. Only row hashes are shuffled."""
    row_hash = unhex(sha2(to_json(struct(*STAGED_TRACK)), 256)).alias("digest")
    return (
        not versions.select(row_hash)
        .join(target.select(row_hash), "digest", "left_anti")
        .isEmpty()
    )


def backfill_warehouse(
    warehouse: TableStore,
    enricher: Enricher,
    vocabulary: Vocabulary = Vocabulary(),
    tracks: DataFrame | None = None,
) -> DataFrame:
    """Update the caches, then apply their current entries to staging and the star schema.

    Exports are not reread, and no play is added, dropped or renumbered. Genres are recomputed, so a
    new cache entry can also affect an artist's other tracks. All tables are committed atomically and
    only if validation passes; if no track attributes differ, nothing is written.

    ``tracks`` are the history's unique tracks, and can be omitted if the warehouse was loaded from
    export files. Returns the plays whose names, artist, album, energy or genre changed, with the new
    values and the ``old_genre_name``.
    """
    old_snapshot = warehouse.snapshot()
    staged = old_snapshot.read(STAGING)
    with Scratch(warehouse.spark) as scratch:
        tracks = (
            old_snapshot.read(EXPORTED_TRACKS)
            if tracks is None
            else scratch.keep(tracks)
        )
        enriched = scratch.keep(enricher.enrich(tracks))
        require_unique(enriched, "track_id")
        versions = scratch.keep(track_versions(staged))
        target = _target_track_attributes(versions, enriched)
        hot_track_ids = find_weighted_hot_keys(versions, "track_id", "plays")
        if _has_stale_versions(versions, target):
            with warehouse.change() as draft:
                draft.replace(
                    STAGING, stage_plays(staged, target, hot_track_ids).drop("matched")
                )
                if ENRICHED_TRACKS in draft.table_names:
                    unchanged = draft.read(ENRICHED_TRACKS).join(
                        enriched, "track_id", "left_anti"
                    )
                    draft.replace(ENRICHED_TRACKS, enriched.unionByName(unchanged))
                clear_tables(draft, STAR_SCHEMA)
                extend_star(draft, draft.read(STAGING), vocabulary)
    return _corrected_plays(old_snapshot, warehouse.snapshot(), hot_track_ids)
