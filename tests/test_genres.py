import pytest

from earshot import vocabulary
from earshot.operators import genres
from earshot.schemas import TAG_ENTRY, to_ddl
from earshot.vocabulary import Vocabulary
from tests.helpers import rows, table, values

DEFAULT_VOCABULARY = Vocabulary()


def make_tagged_tracks_df(*tracks: tuple):
    return table(f"track_id string, artist_id string, {to_ddl(TAG_ENTRY)}", *tracks)


def test_default_vocabulary_is_complete():
    assert (
        len(set(DEFAULT_VOCABULARY.keywords)),
        len(set(DEFAULT_VOCABULARY.blocked_tags)),
    ) == (36, 24)
    assert (
        len(DEFAULT_VOCABULARY.buckets),
        len(set(DEFAULT_VOCABULARY.buckets.values())),
    ) == (118, 29)


def test_omitted_vocabulary_table_falls_back_to_default(spark):
    loaded = Vocabulary.from_tables(
        table("keyword string", ("ska",)), table("tag_name string")
    )
    assert loaded == Vocabulary(keywords=("ska",), blocked_tags=())


def test_oversized_vocabulary_table_is_rejected(spark):
    keywords_df = spark.range(vocabulary.MAX_ENTRIES + 1).selectExpr(
        "string(id) AS keyword"
    )
    with pytest.raises(ValueError, match="more than"):
        Vocabulary.from_tables(keywords_df)


def test_keywords_match_as_substrings(spark):
    tracks_df = make_tagged_tracks_df(
        ("t", None, [" Rock ", "rock", "", None, "seen live", "demo"], ["jazz"])
    )
    assert values(genres.valid_tags(tracks_df, DEFAULT_VOCABULARY), "genre") == [
        "demo",
        "rock",
    ]
    assert values(genres.valid_tags(tracks_df, Vocabulary(keywords=())), "genre") == []


def test_blocked_tags_match_case_insensitively_without_trimming(spark):
    tracks_df = make_tagged_tracks_df(
        ("t1", None, ["Demo"], None), ("t2", None, [" demo"], None)
    )
    valid_df = genres.valid_tags(tracks_df, Vocabulary(blocked_tags=("DEMO",)))
    assert rows(valid_df) == [("track", "t2", "demo")]


def test_final_genre_prefers_shortest_track_genre_then_artist_genre_then_unknown(spark):
    tracks_df = make_tagged_tracks_df(
        ("t1", "a", ["alternative rock", "rock", "jazz"], ["hip-hop"]),
        ("t2", "a", ["chill"], []),
        ("t3", "a", ["rock é", "rock ab"], ["hip hop"]),
        ("t4", None, None, ["pop"]),
    )
    assert rows(
        genres.with_final_genre(tracks_df, DEFAULT_VOCABULARY),
        "track_id",
        "genre",
        "genre_source",
    ) == [
        ("t1", "jazz", "track"),
        ("t2", "hip hop", "artist"),
        ("t3", "rock é", "track"),
        ("t4", "unknown", "none"),
    ]
    assert rows(genres.artist_primary_genre(tracks_df, DEFAULT_VOCABULARY)) == [
        ("a", "hip hop", 2)
    ]


def test_unmapped_genre_is_its_own_bucket(spark):
    expected = {
        "rap": "Trap",
        "folk\t": "Nordic Folk",
        "death metal": "Black Metal",
        "ska ": "ska ",
    }
    genres_df = table("genre string", *[(genre,) for genre in expected])
    actual = dict(
        rows(
            genres_df.withColumn(
                "bucket", genres.genre_bucket("genre", DEFAULT_VOCABULARY)
            )
        )
    )
    assert actual == expected
