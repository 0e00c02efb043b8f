import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from earshot.operators import name_matching
from tests.helpers import rows, table, values


def edit_distance(source: str, target: str) -> int:
    curr_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, curr_row = curr_row, [i]
        for j, target_char in enumerate(target):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return curr_row[-1]


def normalized_edit_distance(source: str, target: str) -> float:
    return edit_distance(source, target) / max(len(source), len(target), 1)


def keys(*lookup_keys: str):
    return table("lookup_key string", *[(key,) for key in lookup_keys])


TITLES = st.lists(st.text("ab\0🎵", max_size=70), min_size=1, max_size=6)


@settings(max_examples=300, deadline=None, database=None)
@given(TITLES, TITLES)
def test_nearest_titles_matches_pairwise_comparison(titles, candidates):
    distances = [
        [normalized_edit_distance(title, candidate) for candidate in candidates]
        for title in titles
    ]
    expected = [row.index(min(row)) for row in distances]
    assert name_matching.nearest_titles(titles, candidates) == expected


@pytest.mark.parametrize("block_size", [16, 1024])
def test_match_names_equals_brute_force_for_artist_with_many_titles(spark, block_size):
    rng = random.Random(0)
    titles = sorted(
        {"".join(rng.choices("ab é🎵|", k=rng.randrange(12))) for _ in range(1200)}
    )
    missing_titles = rng.sample(titles, 40)
    cached_titles = [title for title in titles if title not in missing_titles]

    def find_best_match(title: str) -> tuple[str, float]:
        distance, match = min(
            (normalized_edit_distance(title.strip(), c.strip()), c)
            for c in cached_titles
        )
        return f"ann ||{match}", 1 - distance

    matches_df = name_matching.match_names(
        keys(*[f"ann||{title}" for title in missing_titles], "nobody||a"),
        keys(*[f"ann ||{title}" for title in cached_titles], "nobody"),
        block_size,
    )
    expected = [
        (f"ann||{title}", *find_best_match(title)) for title in sorted(missing_titles)
    ]
    assert rows(matches_df) == [*expected, ("nobody||a", None, None)]


def test_single_artist_block_pairs_span_all_partitions_despite_small_size(spark):
    records = [("ann", n % 2 == 0, n) for n in range(2000)]
    names_df = table("artist string, cached boolean, name int", *records)
    block_pairs_df = name_matching._build_block_pairs(names_df, block_size=100).filter(
        "missing != candidates"
    )
    partition_sizes = values(
        block_pairs_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) == 100
        and max(partition_sizes) < 25
    )
