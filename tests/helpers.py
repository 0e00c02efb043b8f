"""Helpers for building test tables, comparing results and inspecting query execution."""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.dataset import TABLES
from earshot.operators.plays import music_plays


def to_arrow_table(schema: schemas.Schema, records: list[dict]) -> pa.Table:
    """Convert records to an Arrow table with the given schema. Missing fields become null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
    )


def table(schema: schemas.Schema | str, *records: dict | tuple) -> DataFrame:
    """Create a DataFrame from dicts and a declared schema, or from tuples and a DDL string."""
    if isinstance(schema, str):
        schema = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        records = [dict(zip(schema, record)) for record in records]
    # The active session may have been created by an earlier test with its own configuration.
    spark = SparkSession.builder.getOrCreate()
    return spark.createDataFrame(
        to_arrow_table(schema, records), schemas.to_ddl(schema)
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write input tables as Parquet files and return the directory path."""
    for name, records in tables.items():
        pq.write_table(
            to_arrow_table(TABLES[name], records), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def record(
    track: str | None = "t1", ts: str | None = "2024-01-01T12:00:00Z", **members
) -> dict:
    """Build an export record, with ``members`` adding or overriding fields."""
    return {
        "track_uri": track and f"music:track:{track}",
        "ts": ts,
        "ms_played": 1000,
    } | members


def with_row_ids(*records: dict) -> list[dict]:
    """Add default ``file_id``, ``file_pos`` and ``listener_id`` values to records lacking them."""
    return [
        {"file_id": 1, "file_pos": i, "listener_id": 1} | r
        for i, r in enumerate(records)
    ]


def history(*records: dict) -> DataFrame:
    return table(schemas.HISTORY, *with_row_ids(*records))


def plays(*records: dict) -> DataFrame:
    return music_plays(history(*records))


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _sort_rows(records) -> list[tuple]:
    """Sort rows, ignoring float values because rounding can differ between engines."""

    def sort_key(value) -> tuple:
        int_value = value if isinstance(value, int) else 0
        return value is None, int_value, "" if isinstance(value, float) else str(value)

    return sorted(records, key=lambda row: [sort_key(value) for value in row])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*[column.to_pylist() for column in arrow_table.columns]))


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its columns and sorted rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(query)
        return list(result.columns), _sort_rows(result.fetchall())


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal, comparing floats with a tolerance and treating NaNs as equal."""
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert not mismatches, mismatches[0]
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(rows(df), expected)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def scans(spark: SparkSession, column: str) -> Iterator[list[int]]:
    """Capture the output row count of each Parquet scan that reads ``column`` in the block.

    The yielded list is populated when the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return as_list(status_store.executionsList())

    prior_executions = list_executions()
    last_id = (
        prior_executions[len(prior_executions) - 1].executionId()
        if len(prior_executions)
        else -1
    )
    row_counts = []
    yield row_counts
    for execution in takewhile(
        lambda e: e.executionId() > last_id, reversed(list_executions())
    ):
        metric_values = {
            pair._1(): pair._2()
            for pair in as_list(
                status_store.executionMetrics(execution.executionId()).toSeq()
            )
        }
        for node in as_list(status_store.planGraph(execution.executionId()).allNodes()):
            if re.match(rf"FileScan parquet \[[^]]*\b{column}#", node.desc()):
                (rows_metric,) = [
                    m
                    for m in as_list(node.metrics())
                    if m.name() == "number of output rows"
                ]
                row_counts.append(
                    int(
                        metric_values.get(rows_metric.accumulatorId(), "0").replace(
                            ",", ""
                        )
                    )
                )


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the shuffle write bytes of each stage run in the block.

    The yielded list is populated when the block exits.
    """
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    bytes_per_stage = []
    sc.addJobTag(job_tag)
    try:
        yield bytes_per_stage
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        bytes_per_stage.append(
            jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        )
