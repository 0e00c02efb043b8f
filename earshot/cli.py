"""Command-line interface, with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot.dataset import Dataset
from earshot.lookups.cache import open_caches
from earshot.lookups.settings import read_services
from earshot.operators.enrichment import Caches
from earshot.plans import enrichment, loads, report, staging, warehouse
from earshot.plans.backfill import backfill_warehouse
from earshot.queries.listing import all_queries
from earshot.session import get_session
from earshot.sources.database import Database
from earshot.sources.exports import (
    read_export_files,
    unpack_exports,
    watch_export_files,
)
from earshot.sources.scratch import Scratch
from earshot.sources.store import TableStore
from earshot.streaming import ingest
from earshot.vocabulary import Vocabulary


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_ARG = {"type": _pair, "action": "append", "default": []}
_OPTIONS = {
    "--exports": {
        "nargs": "+",
        "required": True,
        "help": "export files, folders or patterns",
    },
    "--landing": {"required": True, "help": "folder in which export files arrive"},
    "--every": {
        "help": "how often to look, such as '1 minute'; without it, catch up and stop"
    },
    "--listener": {"type": int, "help": "work on this one listener's files or plays"},
    "--member": {
        **_KEY_VALUE_ARG,
        "metavar": "COLUMN=MEMBER",
        "help": "a further JSON name of a column",
    },
    "--caches": {"required": True, "help": "folder of the three lookup caches"},
    "--services": {"help": "JSON file that describes the live services"},
    "--replay": {"help": "folder of recorded replies that stand in for the services"},
    "--skip": {
        "nargs": "+",
        "default": [],
        "choices": Caches._fields,
        "help": "passes to skip",
    },
    "--retry-nulls": {
        "action": "store_true",
        "help": "ask again for features cached as null",
    },
    "--max-saves": {
        "type": int,
        "help": "end each pass after so many saves, to keep to a quota",
    },
    "--limit": {"type": int, "help": "enrich only the first tracks, for a trial"},
    "--csv": {"required": True, "help": "the enriched tracks as CSV"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--word-lists": {"help": "folder of word-list tables that replace the defaults"},
    "--output": {"required": True, "help": "folder to publish to"},
    "--cache-files": {
        "nargs": 3,
        "required": True,
        "metavar": ("CATALOG", "FEATURES", "TAGS"),
    },
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--property": {
        **_KEY_VALUE_ARG,
        "metavar": "NAME=VALUE",
        "help": "a property of the JDBC connection",
    },
    "--bind": {
        **_KEY_VALUE_ARG,
        "metavar": "NAME=VALUE",
        "help": "the value of a :name marker",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--show": {"type": int, "default": 20, "help": "how many rows to show"},
    "statement": {"help": "SQL text"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
}
_EXPORT_OPTIONS = ("--exports", "--listener", "--member")
_LOOKUP_OPTIONS = (
    "--caches",
    "--services",
    "--replay",
    "--skip",
    "--retry-nulls",
    "--max-saves",
)


def _build_enricher(spark: SparkSession, args: Namespace) -> enrichment.Enricher:
    services = Dataset(spark, args.replay).recorded_services if args.replay else {}
    if args.services:
        services |= read_services(args.services)
    enabled_services = {
        name: service for name, service in services.items() if name not in args.skip
    }
    caches = open_caches(spark, args.caches)
    return enrichment.Enricher(
        caches, enabled_services, args.retry_nulls, max_saves=args.max_saves
    )


def _load_vocabulary(spark: SparkSession, args: Namespace) -> Vocabulary:
    return (
        Dataset(spark, args.word_lists).vocabulary if args.word_lists else Vocabulary()
    )


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show)


def _run_export_job(job: Callable, spark: SparkSession, args: Namespace) -> None:
    files = read_export_files(spark, args.exports, args.listener)
    target = TableStore(spark, args.warehouse)
    job(
        files,
        _build_enricher(spark, args),
        target,
        _load_vocabulary(spark, args),
        dict(args.member),
    )


def import_caches(spark: SparkSession, args: Namespace) -> None:
    """Replace the lookup caches with the entries of JSON cache files."""
    caches = open_caches(spark, args.caches)
    imported = enrichment.adopt_caches(
        spark, args.cache_files, caches, dict(args.member)
    )
    imported.groupBy("service", "status").count().orderBy("service", "status").show()


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Look up the tracks of export files, and publish them as a table, JSON and CSV."""
    output = TableStore(spark, args.output)
    with Scratch(spark) as scratch:
        files = read_export_files(spark, args.exports, args.listener)
        history = unpack_exports(files, scratch, dict(args.member)).history
        enrichment.run_enrichment(
            history, _build_enricher(spark, args), output, limit=args.limit
        )
    for name in enrichment.FILE_WRITERS:
        print(name, output.snapshot().location(name))


def stage(spark: SparkSession, args: Namespace) -> None:
    """Reset the warehouse, and fill staging from export files and the enriched CSV."""
    staging.stage_from_files(
        args.exports,
        args.csv,
        TableStore(spark, args.warehouse),
        listener_id=args.listener,
        members=dict(args.member),
    )


def transform(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema from staging."""
    warehouse.build_warehouse(
        TableStore(spark, args.warehouse), _load_vocabulary(spark, args)
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Enrich, stage and transform export files in one go."""
    _run_export_job(loads.rebuild_from_exports, spark, args)


def load(spark: SparkSession, args: Namespace) -> None:
    """Add the landing files that the warehouse has not loaded yet."""
    _run_export_job(loads.load_new_exports, spark, args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Correct the warehouse with what the lookups have found since its plays were loaded."""
    target = TableStore(spark, args.warehouse)
    corrected = backfill_warehouse(
        target, _build_enricher(spark, args), _load_vocabulary(spark, args)
    )
    print(corrected.count(), "plays were corrected.")


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load the files of a landing folder as they arrive."""
    ingest.keep_warehouse_loaded(
        watch_export_files(spark, args.landing),
        _build_enricher(spark, args),
        TableStore(spark, args.warehouse),
        _load_vocabulary(spark, args),
        dict(args.member),
        args.every,
    ).awaitTermination()


def charts(spark: SparkSession, args: Namespace) -> None:
    """Publish the data behind the six charts."""
    source = TableStore(spark, args.warehouse)
    output = TableStore(spark, args.output)
    report.write_report(source, output, _load_vocabulary(spark, args), args.listener)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the warehouse's tables."""
    _output_result(
        TableStore(spark, args.warehouse).sql(args.statement, dict(args.bind)), args
    )


def copy(spark: SparkSession, args: Namespace) -> None:
    """Replace the star schema in a relational database."""
    database = Database(spark, args.url, dict(args.property))
    warehouse.copy_to_database(TableStore(spark, args.warehouse), database).show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _output_result(all_queries()[args.name](spark, args.data), args)


# `load` omits --listener: with positional file ids, new and loaded files would be indistinguishable.
_COMMANDS = {
    import_caches: ("--cache-files", "--member", "--caches"),
    enrich: (*_EXPORT_OPTIONS, *_LOOKUP_OPTIONS, "--limit", "--output"),
    stage: (*_EXPORT_OPTIONS, "--csv", "--warehouse"),
    transform: ("--warehouse", "--word-lists"),
    rebuild: (*_EXPORT_OPTIONS, *_LOOKUP_OPTIONS, "--warehouse", "--word-lists"),
    load: ("--exports", "--member", *_LOOKUP_OPTIONS, "--warehouse", "--word-lists"),
    backfill: (*_LOOKUP_OPTIONS, "--warehouse", "--word-lists"),
    watch: (
        "--landing",
        "--every",
        "--member",
        *_LOOKUP_OPTIONS,
        "--warehouse",
        "--word-lists",
    ),
    charts: ("--warehouse", "--word-lists", "--listener", "--output"),
    sql: ("statement", "--bind", "--warehouse", "--save", "--show"),
    copy: ("--warehouse", "--url", "--property"),
    query: ("name", "--data", "--save", "--show"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "earshot", description="Enrich, model and analyse listening histories."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, listener=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or get_session(), args)
