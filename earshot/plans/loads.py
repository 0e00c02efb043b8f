"""End-to-end full and incremental loads from export files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from earshot.operators.joins import salted_join, splittable_join
from earshot.operators.plays import unique_tracks
from earshot.plans.enrichment import ENRICHED_TRACKS, Enricher
from earshot.plans.staging import (
    STAGING,
    append_staging,
    reset_for_full_load,
    unpack_new_files,
)
from earshot.plans.warehouse import FACT, compact_tables, extend_star, insert_if_absent
from earshot.schemas import FACT_PLAYS, STAR_SCHEMA
from earshot.sources.exports import unpack_exports
from earshot.sources.scratch import Scratch
from earshot.sources.store import Transaction, TableStore
from earshot.vocabulary import Vocabulary

# Stores each track with the names from its first export, which backfills use to look up its tags.
EXPORTED_TRACKS = "exported_tracks"


def rebuild_from_exports(
    files: DataFrame,
    enricher: Enricher,
    warehouse: TableStore,
    vocabulary: Vocabulary = Vocabulary(),
    members: Mapping[str, str] | None = None,
) -> None:
    """Run a full load: enrich, stage and model export files, overwriting the warehouse.

    The warehouse is committed atomically at the end, and only if validation passes. The caches are
    saved incrementally, so rerunning an interrupted load repeats no completed lookup. Raises an
    error if the warehouse is not empty and none of the files are usable.
    """
    with Scratch(warehouse.spark) as scratch, warehouse.change() as draft:
        exports = unpack_exports(files, scratch, members)
        reset_for_full_load(draft, exports)
        draft.replace(EXPORTED_TRACKS, unique_tracks(exports.history))
        draft.replace(ENRICHED_TRACKS, enricher.enrich(draft.read(EXPORTED_TRACKS)))
        append_staging(draft, exports, draft.read(ENRICHED_TRACKS), stored=True)
        extend_star(draft, draft.read(STAGING), vocabulary)


def load_new_exports(
    files: DataFrame,
    enricher: Enricher,
    warehouse: TableStore,
    vocabulary: Vocabulary = Vocabulary(),
    members: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run an incremental load: append the files not yet loaded, leaving existing rows unchanged.

    Returns the new fact rows, flagged where they introduced a ``new_track``, ``new_artist`` or
    ``new_album``. The load is atomic and idempotent: an interrupted load changes nothing, and
    reloading the same files adds nothing. The ``file_accounts`` table records each file's outcome.
    """
    with warehouse.change() as draft:
        added_rows = append_exports(files, draft, enricher, vocabulary, members)
    return _flag_new_keys(added_rows)


def append_exports(
    files: DataFrame,
    draft: Transaction,
    enricher: Enricher,
    vocabulary: Vocabulary,
    members: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Run the load of :func:`load_new_exports` within a transaction that the caller commits.

    Returns the rows added to each table of the star schema. Existing plays are not read.
    """
    if draft.row_count(STAGING) != draft.row_count(FACT):
        raise ValueError(
            "Staging and the fact table disagree. Build the warehouse first."
        )
    with Scratch(draft.spark, compact=True) as scratch:
        exports = unpack_new_files(files, draft, scratch, members)
        tracks = scratch.keep(unique_tracks(exports.history))
        enriched = scratch.keep(enricher.enrich(tracks))
        if EXPORTED_TRACKS in draft.table_names or not draft.saves(STAGING):
            insert_if_absent(draft, EXPORTED_TRACKS, tracks, "track_id")
        if ENRICHED_TRACKS in draft.table_names:
            insert_if_absent(draft, ENRICHED_TRACKS, enriched, "track_id")
        append_staging(draft, exports, enriched, stored=True)
    extend_star(draft, draft.added(STAGING), vocabulary)
    added_rows = {name: draft.added(name) for name in STAR_SCHEMA}
    compact_tables(draft)
    return added_rows


def _flag_new_keys(added_rows: Mapping[str, DataFrame]) -> DataFrame:
    """Flag the added plays whose track, artist or album was inserted by this load.

    Within one load a track has a single artist and album, so the flags are computed per track.
    """
    plays = added_rows[FACT].select(*FACT_PLAYS)
    dimensions = ("track", "artist", "album")
    tracks = plays.select(*[f"{dim}_id" for dim in dimensions]).distinct()
    for dim in dimensions:
        inserted_keys = added_rows[f"dim_{dim}"].select(
            f"{dim}_id", lit(True).alias(f"new_{dim}")
        )
        tracks = splittable_join(tracks, inserted_keys, f"{dim}_id", "left")
    flags = tracks.drop("artist_id", "album_id").fillna(False)
    return salted_join(plays, flags, "track_id", spread_by=["listen_id"])
