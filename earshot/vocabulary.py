"""The hand-kept word lists that decide which tags are genres and how genres are grouped."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame

# Word lists become literals of the query plan, so their size is checked when they are read.
MAX_ENTRIES = 100_000

# A tag must contain one of these to count as a genre.
DEFAULT_KEYWORDS = (
    "alternative",
    "ambient",
    "blues",
    "classical",
    "country",
    "deathcore",
    "dnb",
    "drum and bass",
    "dubstep",
    "electronic",
    "electronica",
    "emo",
    "folk",
    "funk",
    "grunge",
    "hardcore",
    "hip hop",
    "hip-hop",
    "house",
    "indie",
    "jazz",
    "latin",
    "metal",
    "metalcore",
    "phonk",
    "pop",
    "punk",
    "rap",
    "reggae",
    "rnb",
    "rock",
    "shoegaze",
    "soul",
    "techno",
    "trance",
    "trap",
)

# Tags that are never genres.
DEFAULT_BLOCKED_TAGS = (
    "american",
    "awesome",
    "british",
    "english",
    "favorite",
    "favorites",
    "female vocalists",
    "french",
    "german",
    "good",
    "happy",
    "japanese",
    "lastfm",
    "live",
    "love",
    "male vocalists",
    "sad",
    "seen live",
    "spotify",
    "swedish",
    "under 100 listeners",
    "under 500 listeners",
    "under 1000 listeners",
    "under 2000 listeners",
)

# The broad buckets, each with the genres that it gathers.
_GENRES_BY_BUCKET = {
    "Alternative Rock": ("alt rock", "alternative", "alternative rock"),
    "Arabic Rap": ("arabic rap",),
    "Black Metal": ("black metal", "death metal", "doom metal"),
    "Blues": ("blues",),
    "Classical": ("classical",),
    "Country": ("country",),
    "Electronic": (
        "ambient",
        "dubstep",
        "electronic",
        "electronica",
        "electronica influences",
        "neurofunk",
    ),
    "Emo": ("emo",),
    "Folk Metal": ("folk metal",),
    "Folk Rock": ("folk rock",),
    "Grunge": ("grunge",),
    "Hip Hop": (
        "conscious hip hop",
        "hip hop",
        "hip-hop",
        "southern hip hop",
        "underground hip-hop",
    ),
    "House": ("deep house", "electro house", "french house", "house", "tech house"),
    "Indie": ("hindie", "indie"),
    "Jazz": ("jazz", "jazz fusion"),
    "Latin": ("latin",),
    "Metal": (
        "avant-garde metal",
        "cyber metal",
        "deathcore",
        "heavy metal",
        "industrial metal",
        "metal",
        "metalcore",
        "nu metal",
        "thrash metal",
    ),
    "Nordic Folk": ("celtic folk", "dark folk", "folk", "neofolk", "nordic folk"),
    "Phonk": ("phonk",),
    "Pop": (
        "alt-pop",
        "arabic pop",
        "art pop",
        "avantgarde pop",
        "chamber pop",
        "city pop",
        "dance-pop",
        "dark pop",
        "dream pop",
        "egyptian pop",
        "electropop",
        "indie pop",
        "j-pop",
        "j-rock",
        "jpop",
        "k-pop",
        "kpop",
        "pop",
        "pop rock",
        "pop vocal group",
        "synth pop",
        "synthpop",
        "twee pop",
    ),
    "Punk": ("art punk", "emocore", "hardcore", "post-punk", "punk"),
    "R&B": ("rnb",),
    "Rap": (
        "aesthetic rap",
        "cloud rap",
        "emo rap",
        "jazz rap",
        "pop rap",
        "rap rock",
        "rapcore",
    ),
    "Reggae": ("reggae",),
    "Rock": (
        "art rock",
        "blues rock",
        "dad rock",
        "desert rock",
        "garage rock",
        "glam rock",
        "gothic rock",
        "hard rock",
        "indie rock",
        "krautrock",
        "math rock",
        "post-rock",
        "progressive rock",
        "rock",
        "rock n roll",
        "rockabilly",
        "soft rock",
        "surf rock",
    ),
    "Shoegaze": ("shoegaze",),
    "Soul": ("funk", "neo-soul", "soul"),
    "Techno": (
        "drum and bass",
        "dub techno",
        "melodic techno",
        "psytrance",
        "techno",
        "trance",
    ),
    "Trap": ("rap", "trap", "trap rap"),
}
DEFAULT_BUCKETS = {
    genre: bucket for bucket, genres in _GENRES_BY_BUCKET.items() for genre in genres
}


@dataclass(frozen=True)
class Vocabulary:
    """Genre keywords, blocked tags and the mapping from genre to bucket."""

    keywords: tuple[str, ...] = DEFAULT_KEYWORDS
    blocked_tags: tuple[str, ...] = DEFAULT_BLOCKED_TAGS
    buckets: Mapping[str, str] = field(default_factory=DEFAULT_BUCKETS.copy)

    @classmethod
    def from_tables(
        cls,
        keywords: DataFrame | None = None,
        blocked_tags: DataFrame | None = None,
        buckets: DataFrame | None = None,
    ) -> "Vocabulary":
        """Read tables of ``keyword``, ``tag_name`` and ``genre, genre_bucket`` in one small job.

        A list that is not given keeps its default.
        """
        sources = {
            "keywords": (keywords, "keyword", "string(null)"),
            "blocked_tags": (blocked_tags, "tag_name", "string(null)"),
            "buckets": (buckets, "genre", "genre_bucket"),
        }
        given = {
            name: table.selectExpr(f"'{name}'", word, bucket)
            for name, (table, word, bucket) in sources.items()
            if table is not None
        }
        if not given:
            return cls()
        rows = reduce(DataFrame.union, given.values()).coalesce(1).take(MAX_ENTRIES + 1)
        if len(rows) > MAX_ENTRIES:
            raise ValueError(f"The word lists hold more than {MAX_ENTRIES} entries.")
        lists = {name: {} for name in given}
        for name, word, bucket in rows:
            lists[name][word] = bucket
        return cls(
            **{
                n: words if n == "buckets" else tuple(words)
                for n, words in lists.items()
            }
        )
