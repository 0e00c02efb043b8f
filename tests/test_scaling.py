"""Check that operators stay balanced under skew and query plans avoid expensive operations."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    spark_partition_id,
    xxhash64,
)
from earshot.operators.joins import find_hot_keys, salted_join, splittable_join
from earshot.operators.ordering import first_per_key, number_rows
from earshot.operators.plays import music_plays, unique_tracks
from earshot.queries import listening
from earshot.queries.listing import all_queries
from earshot.sources.clustering import build_pruning_filter, compute_cluster_key
from earshot.sources.scratch import Scratch
from tests.helpers import get_executed_plan, rows, table, values

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 101 > 0 THEN string(id % 997) END AS key"
    return spark.range(NUM_ROWS).selectExpr("id", key_expr)


@pytest.fixture
def lookup(skewed):
    return (
        skewed.where("key NOT LIKE '%7'").groupBy("key").agg(F.min("id").alias("first"))
    )


def max_partition_fraction(df) -> float:
    sizes = values(df.groupBy(spark_partition_id()).agg(count("first").alias("n")), "n")
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_only_high_frequency_keys(skewed):
    assert find_hot_keys(skewed, "key") == ["hot"]
    assert find_hot_keys(skewed.limit(0), "key") == []


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_joins_match_plain_join(at_scale, skewed, lookup, how):
    def compute_checksum(joined_df):
        return joined_df.agg(
            count("*"), bit_xor(xxhash64("id", "key", "first"))
        ).first()

    expected = compute_checksum(skewed.join(lookup, "key", how))
    assert (
        compute_checksum(salted_join(skewed, lookup, "key", how, spread_by=["id"]))
        == expected
    )
    assert compute_checksum(splittable_join(skewed, lookup, "key", how)) == expected


def test_salting_distributes_hot_key_across_partitions(at_scale, skewed, lookup):
    assert max_partition_fraction(skewed.join(lookup, "key", "left")) > 0.33
    assert (
        max_partition_fraction(salted_join(skewed, lookup, "key", spread_by=["id"]))
        < 0.22
    )


def test_splittable_join_enables_aqe_skew_join_against_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    plays_df = session.range(0, NUM_ROWS, 1, 4).selectExpr(
        "id", "if(id % 4 > 0, 0, id % 500) AS key"
    )
    counts_df = plays_df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(
        plays_df.join(counts_df, "key").selectExpr("sum(id + count)")
    )
    assert "skew=true" in get_executed_plan(
        splittable_join(plays_df, counts_df, "key").selectExpr("sum(id + count)")
    )


def test_row_numbers_are_contiguous_across_range_partitions_with_skewed_file(
    at_scale, spark
):
    records_df = spark.range(NUM_ROWS).selectExpr(
        "id", "greatest(id DIV 100, 200) AS file", "id * 2 AS pos"
    )
    numbered_df = number_rows(
        records_df.repartition(5), ["file", "pos"], "no", start=10
    )
    assert len(numbered_df.inputFiles()) == 8
    assert numbered_df.where("no = id + 10").count() == NUM_ROWS


@pytest.mark.parametrize(
    "keys, share_passed",
    [(0, 0), (513, 0.01), (1_000, 0.2), (2_000, 0.45), (20_000, 1)],
)
def test_pruning_filter_selectivity_degrades_gradually_with_key_count(
    spark, keys, share_passed
):
    keyed_df = spark.range(NUM_ROWS).select("id", compute_cluster_key("id"))
    with Scratch(spark) as scratch:
        filtered_df = scratch.keep(keyed_df).where(
            build_pruning_filter(keyed_df.where(col("id") < keys))
        )
        matched_count, total_count = filtered_df.agg(
            count_if(col("id") < keys), count("*")
        ).first()
    assert matched_count == keys and total_count <= share_passed * NUM_ROWS


def test_number_rows_handles_empty_input(spark):
    assert rows(number_rows(table("n int"), ["n"], "no")) == []


def test_first_per_key_returns_entire_row_including_nulls(spark):
    df = table("key string, place int, name string", ("a", 2, "later"), ("a", 1, None))
    assert rows(first_per_key(df, ["key"], ["place"])) == [("a", 1, None)]


@pytest.mark.parametrize(
    "name, history_scans",
    [
        ("monthly_listening", 1),
        ("listening_sessions", 1),
        ("rolling_daily_plays", 1),
        ("artist_discovery", 1),
        ("pending_keys", 1),
        ("track_final_genre", 1),
        ("suggest_genre_buckets", 1),
        ("top_genres_per_year", 2),
    ],
)
def test_plans_stay_distributed_and_avoid_python_udfs(
    at_scale, spark, odd_dir, name, history_scans
):
    plan = get_executed_plan(all_queries()[name](spark, odd_dir))
    assert not re.search("SinglePartition|Cartesian|Broadcast|Python|InPandas", plan)
    assert len(re.findall(r"FileScan parquet \[[^]]*track_uri", plan)) == history_scans


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_executed_plan(listening.monthly_listening(spark, odd_dir))
    assert "PushedFilters: [IsNotNull(track_uri), Not(EqualTo(track_uri,))]" in plan
    assert (
        "struct<listener_id:bigint,ts:string,ms_played:bigint,track_uri:string>" in plan
    )
    assert plan.count("Exchange") == 1


def test_unique_tracks_does_not_sort_before_first_shuffle(at_scale, spark, odd_dir):
    plan = get_executed_plan(all_queries()["unique_tracks"](spark, odd_dir))
    assert "Sort" not in plan[plan.rindex("Exchange") :]


def test_genre_query_joins_tag_cache_once(at_scale, spark, odd_dir):
    plan = get_executed_plan(all_queries()["track_final_genre"](spark, odd_dir))
    assert len(re.findall(r"Join \[[^]]*lookup_key", plan)) == 1


def test_reach_query_aggregates_plays_before_joining(at_scale, spark, odd_dir):
    plan = get_executed_plan(listening.approx_listening_reach(spark, odd_dir))
    for scan in re.finditer(r"FileScan parquet \[[^]]*track_uri", plan):
        assert (
            "HashAggregate"
            in plan[plan.rindex("Exchange", 0, scan.start()) : scan.start()]
        )
