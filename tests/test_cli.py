"""End-to-end CLI tests, from a single listener's export files to query results."""

import json
from pathlib import Path

import pytest

from earshot.cli import main
from earshot.plans.report import read_chart
from earshot.queries.listing import all_queries
from earshot.sources.store import TableStore
from tests.helpers import record, rows, values


def test_loads_export_files_and_runs_sql(spark, tmp_path, capsys):
    name_fields = {
        "master_metadata_album_artist_name": "Ann",
        "master_metadata_track_name": "Song",
    }
    files = {
        "plays-2023": [
            record("t1", "2023-05-01T10:00:00Z", **name_fields),
            record(None),
        ],
        "plays-2024": [
            record("t1", **name_fields),
            record("t2"),
            record("t1", **name_fields),
        ],
        "catalog": {"t1": {"track_id": "t1", "track_name": "Song", "artist_id": "ann"}},
        "tags": {
            "ann||song": {"track_tags": ["seen live", "Indie Rock"], "artist_tags": []}
        },
    }
    for name, content in files.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(content))

    def run_cli(command: str, *extra_args: str) -> None:
        main([*command.replace("~", str(tmp_path)).split(), *extra_args])

    run_cli(
        "import-caches --cache-files ~/catalog.json ~/features.json ~/tags.json --caches ~/caches"
    )
    run_cli(
        "enrich --exports ~/plays-*.json --listener 1 --caches ~/caches --output ~/enriched"
    )
    csv_path = capsys.readouterr().out.split()[-1]
    run_cli(
        f"stage --exports ~/plays-*.json --listener 1 --csv {csv_path} --warehouse ~/warehouse"
    )
    run_cli("transform --warehouse ~/warehouse")
    run_cli(
        "sql --warehouse ~/warehouse --bind year=2024 --save ~/answer",
        """SELECT track_name, genre_name, count(*) AS plays
           FROM fact_plays JOIN dim_track USING (track_id) JOIN dim_genre USING (genre_id)
           WHERE play_year = :year GROUP BY ALL""",
    )
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert rows(result_df) == [("Song", "indie rock", 2), ("Unknown", "unknown", 1)]


def test_ingests_landing_directory_and_builds_charts(spark, tmp_path):
    landing_dir, warehouse_dir, charts_dir = (
        tmp_path / name for name in ("landing", "warehouse", "charts")
    )
    landing_dir.mkdir()
    (landing_dir / "1_1_plays.json").write_text(
        json.dumps([record(None, uri="t1", ms_played=90_000)])
    )
    path_args = f"--landing {landing_dir} --caches {tmp_path}/caches --warehouse {warehouse_dir}"
    main(f"watch {path_args} --member track_uri=uri".split())
    main(f"charts --warehouse {warehouse_dir} --output {charts_dir}".split())
    monthly_df = read_chart(TableStore(spark, charts_dir), "monthly")
    assert rows(monthly_df) == [
        ("2024-01", "minutes_listened", 1.5),
        ("2024-01", "play_count", 1),
    ]


def test_runs_builtin_query_by_name(spark, odd_dir, tmp_path):
    main(["query", "cache_stats", "--data", odd_dir, "--save", str(tmp_path / "stats")])
    stats_df = spark.read.parquet(str(tmp_path / "stats"))
    assert values(stats_df, "service") == ["catalog", "features", "tags"]
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", odd_dir])


def test_docs_list_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_queries() if f"| `{name}` |" not in docs_text] == []
