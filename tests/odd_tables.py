"""Generate a small, complete set of input tables consisting mostly of edge-case values.

All data is synthetic, including the deliberately malformed JSON.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from earshot.schemas import RATIO_FEATURES
from tests.helpers import write_tables

TRACKS = (
    [f"t{n}" for n in range(14)]
    + [f"T{letter}" for letter in "abcdefghijklmnop"]
    + ["é 1"]
)
ARTISTS = ["a1", "a2", "A2", "a3", "a4", "a5", "a6", "ä7", "🎵"]
NAMES = [
    "Song",
    "SONG",
    " Song",
    "Song 2",
    "NA",
    "null",
    "",
    'say "hi", ok',
    "a|b",
    "x||y",
]
NAMES += ["back\\slash", "two\nlines", "ÉCHO", "Дом", "🎵", "#1", None]
TAGS = [
    "rock",
    "Rock",
    " rock ",
    "rock\t",
    "pop\xa0",
    "hip hop",
    "hip-hop",
    "jazz",
    "acid jazz",
]
TAGS += ["Popcorn", " popcorn", "grapes", "r&b (old)", "seen live", "", " ", None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-02-30T10:15:00Z",
    "2024-01-01 10:00:00Z",
    "2024-01-01T10:00:00",
]
INVALID_TIMESTAMPS += [
    "2024-01-01T24:00:00Z",
    "2024-01-01T10:00:00+18:01",
    "2024-01-01T10:00:00Z\n",
]

# Covers year boundaries, a leap day and the daylight saving time gap in New York.
BASE_TIMESTAMPS = [
    "2021-12-31T23:30",
    "2023-07-04T08:00",
    "2024-02-29T23:45",
    "2024-03-10T01:45",
]
BASE_TIMESTAMPS += ["2024-12-31T23:00", "2025-03-01T12:00"]


def _random_play_record(rng: random.Random) -> dict:
    played_at = datetime.fromisoformat(rng.choice(BASE_TIMESTAMPS))
    played_at += timedelta(
        minutes=30 * rng.randrange(8), seconds=rng.choice([0, 0, 0, 1])
    )
    ts = played_at.isoformat() + rng.choice(
        ["Z", "Z", "Z", "+05:30", "-00:30", "-18:00"]
    )
    track_id = rng.choice(TRACKS + TRACKS[:1] * 15)
    return {
        "ts": (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.1 or track_id == "Tp"
            else ts
        ),
        "ms_played": rng.choice(
            [None, 0, -1, -60_300, 59_000, 60_300, 300_000, 3_000_000_000]
        ),
        "conn_country": "NA",
        "master_metadata_track_name": rng.choice(NAMES),
        "master_metadata_album_artist_name": rng.choice(
            ["Ann", "ANN", " Ann", "Bö", "Bö", None]
        ),
        "master_metadata_album_album_name": rng.choice(NAMES),
        "track_uri": rng.choice(
            [f"music:track:{track_id}"] * 12 + [track_id, f"a:b:c:{track_id}", "", None]
        ),
        "reason_start": rng.choice(["clickrow", "fwdbtn", None]),
        "reason_end": rng.choice(["trackdone", "fwdbtn", "FWDBTN", "", None]),
        **{
            flag: rng.choice([True, False, None])
            for flag in ("shuffle", "skipped", "offline")
        },
    }


def _random_catalog_entry(rng: random.Random, track_id: str) -> dict:
    artist_ids = rng.choices([*ARTISTS, None], k=rng.choice([0, 1, 1, 1, 1, 1, 2, 3]))
    return {
        "lookup_key": track_id,
        "returned_id": rng.choice(
            [track_id] * 6 + [None, "elsewhere", rng.choice(TRACKS)]
        ),
        "track_name": rng.choice(NAMES),
        "duration_ms": rng.choice([None, 0, -5, 60_000, 200_000]),
        "artist_id": artist_ids[0] if artist_ids else None,
        "artist_name": rng.choice(NAMES),
        "all_artist_ids": artist_ids,
        "all_artist_names": rng.choices(NAMES, k=len(artist_ids)),
        "album_id": rng.choice(["b1", "b2", "b3", "b4", "b5", "b6", None]),
        "album_name": rng.choice(NAMES),
        "album_release_date": rng.choice(
            ["1999", "2004-05", "0000", "n/a", "", "87", "-199", None]
        ),
    }


def _random_features(rng: random.Random, edge_values: list) -> dict:
    ratios = {
        name: (
            rng.choice(edge_values)
            if rng.random() < 0.04
            else rng.choice([0, 1, 0.00015, rng.random()])
        )
        for name in RATIO_FEATURES
    }
    return ratios | {
        "tempo": rng.choice([128.015, 9999.995, 0, *edge_values]),
        "loudness": -1.005,
        "key": -1,
    }


def _maybe_corrupt_json(rng: random.Random, payload) -> str | None:
    text = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return rng.choice(
        [text] * 10 + [text[: len(text) // 2], text + " x", "{}", "[]", "", None]
    )


def _log(rng: random.Random, replies: list[dict]) -> list[dict]:
    """Assign reply IDs, duplicate every seventh reply and return the rows in random order."""
    log = [{"reply_id": reply_id, **reply} for reply_id, reply in enumerate(replies)]
    return rng.sample(log + log[::7], len(log) + len(log[::7]))


def _random_catalog_reply(rng: random.Random) -> dict:
    track_id = rng.choice([*TRACKS, "unplayed"])
    artists = [
        {"id": rng.choice([*ARTISTS, "new"]), "name": rng.choice(NAMES)},
        {},
        None,
    ]
    fields = {
        "id": rng.choice([track_id, None]),
        "name": rng.choice(NAMES),
        "duration_ms": 1234,
        "explicit": True,
        "artists": rng.choice([artists[:1], artists, artists[::-1], [], None]),
        "album": rng.choice(
            [{"id": "b9", "release_date": "1980", "total_tracks": 2}, {}, None]
        ),
    }
    body = {name: value for name, value in fields.items() if rng.random() < 0.9}
    status = rng.choice([200, 200, 200, 404, 400, None, 429, 429, 500, 502, 503, 503])
    return {
        "lookup_key": track_id,
        "http_status": status,
        "body": _maybe_corrupt_json(rng, body),
    }


def _random_feature_reply(rng: random.Random) -> dict:
    requested_ids = rng.choices([*TRACKS, None], k=4) + rng.choice([[], [], [""]])
    hrefs = [
        f"https://listen.example/track/{track_id}"
        for track_id in rng.choices(requested_ids + TRACKS[:1], k=4)
    ]
    items = [
        {"href": href, **_random_features(rng, [None, 1.5])}
        for href in [*hrefs, "t3", "t4/", "", None]
    ]
    items = rng.sample([*items, None, {}], 8)
    status = rng.choice([200, 200, 200, 404, None, 429, 500, 503])
    body = _maybe_corrupt_json(rng, rng.choice([items, {"content": items}]))
    return {"requested_ids": requested_ids, "http_status": status, "body": body}


def _random_tag_reply(rng: random.Random) -> dict:
    weights = [
        "100",
        "50",
        "50",
        "010",
        "9",
        "-20",
        " 30",
        "3.5",
        "",
        "9999999999",
        None,
    ]
    tags = [
        {"name": rng.choice(TAGS), "weight": rng.choice(weights)} for _ in range(30)
    ]
    return {
        "artist_name": rng.choice(["Ann", "ann", " Ann", "BÖ"]),
        "track_name": rng.choice([*NAMES, None]),
        "error_text": rng.choice(
            [None, None, None, "Name NOT FOUND", "Invalid name", "busy", ""]
        ),
        "tags": rng.choice([tags, tags[:4] + [None], [], None]),
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = [
        {
            "file_id": file_id,
            "file_pos": 3 * i,
            "listener_id": file_id % 5,
            **_random_play_record(rng),
        }
        for file_id in (2, 3, 4, 5, 6, 7, 2**40)
        for i in range(60)
    ]
    name_keys = sorted(
        {f"{artist}||{name}".lower() for artist in ("Ann", "Bö") for name in NAMES}
    )

    def random_tags() -> list | None:
        return rng.choice([rng.choices(TAGS, k=3), rng.choices(TAGS, k=1), [], None])

    return {
        "play_history": rng.sample(history, len(history)),
        "export_files": [
            {
                "file_id": file_id,
                "listener_id": file_id % 3,
                "file_name": "plays.json",
                "file_text": _maybe_corrupt_json(
                    rng,
                    [_random_play_record(rng) for _ in range(8)]
                    + [_random_play_record(rng) | {"track_uri": "fresh"}],
                ),
            }
            for file_id in range(6, 22)
        ],
        "catalog_cache": [
            _random_catalog_entry(rng, t) for t in [*rng.sample(TRACKS, 22), "fresh"]
        ],
        "feature_cache": [
            {
                "lookup_key": track_id,
                "features": rng.choice(
                    [_random_features(rng, [None, math.nan, math.inf, 100.0])] * 6
                    + [{}, None, None]
                ),
            }
            for track_id in rng.sample(TRACKS, 22)
        ],
        "tag_cache": [
            {
                "lookup_key": key,
                "track_tags": random_tags(),
                "artist_tags": random_tags(),
            }
            for key in [*rng.sample(name_keys, 22), "no separator"]
        ],
        "catalog_replies": _log(rng, [_random_catalog_reply(rng) for _ in range(130)]),
        "feature_replies": _log(rng, [_random_feature_reply(rng) for _ in range(30)]),
        "tag_replies": _log(rng, [_random_tag_reply(rng) for _ in range(140)]),
        "genre_keywords": [
            {"keyword": keyword}
            for keyword in ("rock", "pop", "hip hop", "hip-hop", "jazz", "rap", "&b (")
        ],
        "blocked_tags": [{"tag_name": "PopCorn"}, {"tag_name": "seen live"}],
        "genre_buckets": [
            {"genre": genre, "genre_bucket": bucket}
            for genre, bucket in {
                "rock": "Rock",
                "pop": "Pop",
                "hip hop": "Rap",
                "jazz": "Rock",
            }.items()
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    return write_tables(output_dir, **generate_edge_case_tables(seed))
