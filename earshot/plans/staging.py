"""Load job: join music plays to their enriched tracks and write one wide, typed staging table."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, explode, inline, lit

from earshot import schemas
from earshot.operators.audits import unmatched_report
from earshot.operators.joins import find_weighted_hot_keys
from earshot.operators.packing import pack_details, unpack_details
from earshot.operators.plays import music_plays
from earshot.operators.staging import (
    conform,
    number_plays,
    profile_history,
    require_unique,
    stage_plays,
)
from earshot.session import run_concurrently
from earshot.sources.enriched_files import read_enriched_csv
from earshot.sources.exports import Exports, read_export_files, unpack_exports
from earshot.sources.scratch import Scratch, observe_metrics
from earshot.sources.store import Transaction, Snapshot, TableStore

logger = logging.getLogger(__name__)

STAGING = "staging_plays"
LOADED_FILES = "loaded_files"
FILE_ACCOUNTS = "file_accounts"
QUARANTINED_RECORDS = "quarantined_records"
QUARANTINED_FILES = "quarantined_files"

LOAD_TABLES = {
    STAGING: schemas.STAGING,
    LOADED_FILES: {"file_id": "bigint"},
    FILE_ACCOUNTS: {"load_no": "int"} | schemas.FILE_ACCOUNT,
    QUARANTINED_RECORDS: schemas.HISTORY,
    QUARANTINED_FILES: schemas.select_fields(
        schemas.EXPORT_FILES, "file_id", "listener_id", "file_name"
    ),
}

_UNUSABLE_STATUSES = ("unreadable", "unrecognised")
_MAX_BROADCAST_IDS = 500_000


@dataclass(frozen=True)
class StagingReport:
    """Load metrics: staged plays, quarantined records and files, and tracks missing enrichment."""

    plays: int
    undated_records: int
    unreadable_files: int = 0
    unrecognised_files: int = 0
    unmatched_plays: int = 0
    unmatched_tracks: int = 0
    first_track_ids: Sequence[str] = ()


def clear_tables(draft: Transaction, tables: Mapping[str, schemas.Schema]) -> None:
    """Replace each table with an empty one that has its declared schema."""
    for name, schema in tables.items():
        draft.clear(name, schema)


def reset_warehouse(warehouse: TableStore) -> None:
    """Replace the load tables and the eight star schema tables with empty, typed tables."""
    with warehouse.change() as draft:
        clear_tables(draft, LOAD_TABLES | schemas.STAR_SCHEMA)


def unpack_new_files(
    files: DataFrame,
    warehouse: Snapshot,
    scratch: Scratch,
    members: Mapping[str, str] | None,
) -> Exports:
    """Unpack the export files whose ``file_id`` has not been loaded yet.

    The loaded ids are broadcast to avoid shuffling file contents. If there are too many, they are
    first semi-joined to the incoming files; the contents are shuffled only if too many remain.
    """
    loaded_ids = warehouse.read(LOADED_FILES, LOAD_TABLES[LOADED_FILES])
    id_count = warehouse.row_count(LOADED_FILES)
    if id_count > _MAX_BROADCAST_IDS:
        loaded_ids = scratch.keep(
            loaded_ids.join(files.select("file_id"), "file_id", "left_semi")
        )
        id_count = loaded_ids.count()
    skip_ids = broadcast(loaded_ids) if id_count <= _MAX_BROADCAST_IDS else loaded_ids
    return unpack_exports(files, scratch, members, skip=skip_ids)


def reset_for_full_load(draft: Transaction, exports: Exports) -> None:
    """Clear the warehouse for a full load. Raise if it has plays and the exports have no records."""
    if (
        draft.saves(STAGING)
        and exports.accounts.filter("plays + undated + non_music > 0").isEmpty()
    ):
        raise ValueError(
            "None of the export files can be used, so the warehouse stays as it is."
        )
    clear_tables(draft, LOAD_TABLES | schemas.STAR_SCHEMA)
    draft.notes.pop("loads", None)


def account_for_files(draft: Transaction, exports: Exports) -> dict[str, int]:
    """Record each file's load status, mark the loaded files, and quarantine the unusable ones.

    Unusable files are not marked as loaded, so a later load picks them up once the files or the
    settings are fixed. Returns the number of unusable files per status.
    """
    draft.notes["loads"] = load_no = draft.notes.get("loads", 0) + 1
    count_exprs = {
        f"{status}_files": count_if(col("status") == status)
        for status in _UNUSABLE_STATUSES
    }
    audit_rows = exports.accounts.select(lit(load_no).alias("load_no"), "*")
    metrics = draft.append(FILE_ACCOUNTS, audit_rows, **count_exprs)
    logged_exports = exports._replace(accounts=draft.added(FILE_ACCOUNTS))
    draft.append(
        LOADED_FILES,
        logged_exports.files_that_are("loaded").select("file_id").distinct(),
    )
    counts = {name: metrics[name] for name in count_exprs}
    if any(counts.values()):
        logger.warning(
            "Some files were not loaded: %s. See the table %s.", counts, FILE_ACCOUNTS
        )
        existing = draft.read(QUARANTINED_FILES, LOAD_TABLES[QUARANTINED_FILES])
        draft.append(
            QUARANTINED_FILES,
            logged_exports.files_that_are(*_UNUSABLE_STATUSES).subtract(existing),
        )
    return counts


def append_staging(
    draft: Transaction,
    source: DataFrame | Exports,
    enriched: DataFrame,
    *,
    stored: bool = False,
) -> StagingReport:
    """Append plays from a history or unpacked exports to staging, continuing its id sequence.

    The records are scanned twice: once for profiling and once for staging. The ``enriched`` tracks
    are read several times, so they are materialized to a scratch table unless already ``stored``.
    """
    from_files = isinstance(source, Exports)
    history = conform(source.history if from_files else source, schemas.HISTORY)
    plays = music_plays(history).drop("track_name")

    def validate_tracks() -> DataFrame:
        tracks = enriched if stored else scratch.keep(enriched)
        require_unique(tracks, "track_id")
        return tracks

    def assign_staging_ids() -> DataFrame:
        first_id = draft.row_count(STAGING) + 1
        return unpack_details(
            number_plays(pack_details(plays), block_stats, first_id, scratch)
        )

    def record_files() -> dict[str, int]:
        if from_files:
            return account_for_files(draft, source)
        draft.append(LOADED_FILES, block_stats.select("file_id").distinct())
        return {}

    with Scratch(draft.spark, compact=True) as scratch:
        block_stats = scratch.keep(profile_history(history))
        tracks, numbered_plays, hot_tracks, quarantine_metrics, unusable_counts = (
            run_concurrently(
                draft.spark,
                [
                    validate_tracks,
                    assign_staging_ids,
                    lambda: find_weighted_hot_keys(
                        block_stats.select(explode("sample")), "col", lit(1)
                    ),
                    lambda: draft.append(
                        QUARANTINED_RECORDS, block_stats.select(inline("undated"))
                    ),
                    record_files,
                ],
            )
        )
        staged, join_metrics = observe_metrics(
            stage_plays(numbered_plays, tracks, hot_tracks),
            missed=count_if(~col("matched")),
        )
        rows_written = draft.append(STAGING, staged.drop("matched"))["rows_written"]
        unmatched = {}
        if rows_written and join_metrics.get["missed"]:
            unmatched = (
                unmatched_report(plays, tracks).drop("total_plays").first().asDict()
            )
    report = StagingReport(
        rows_written, quarantine_metrics["rows_written"], **unusable_counts, **unmatched
    )
    draft.notes["last_load"] = vars(report)
    logger.info("%s", report)
    return report


def build_staging(
    history: DataFrame, enriched: DataFrame, warehouse: TableStore
) -> StagingReport:
    """Overwrite the staging table with the plays in ``history``.

    ``staging_id`` is assigned in input order. Music records with an invalid timestamp are
    quarantined. If ``enriched`` has a duplicate ``track_id``, the job fails and commits nothing.
    """
    with warehouse.change() as draft:
        clear_tables(draft, LOAD_TABLES)
        return append_staging(draft, history, enriched)


def stage_from_files(
    export_paths: str | Sequence[str],
    csv_path: str,
    warehouse: TableStore,
    *,
    listener_id: int | None = None,
    members: Mapping[str, str] | None = None,
) -> StagingReport:
    """Reset the whole warehouse and load staging from JSON exports and the enriched CSV."""
    spark = warehouse.spark

    def load_exports() -> Exports:
        return unpack_exports(
            read_export_files(spark, export_paths, listener_id), scratch, members
        )

    def materialize_tracks() -> DataFrame:
        return scratch.keep(read_enriched_csv(spark, csv_path))

    with Scratch(spark) as scratch, warehouse.change() as draft:
        exports, enriched = run_concurrently(spark, [load_exports, materialize_tracks])
        reset_for_full_load(draft, exports)
        return append_staging(draft, exports, enriched, stored=True)
