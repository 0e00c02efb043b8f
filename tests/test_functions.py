import random
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from earshot.functions.dates import epoch_seconds, hour_label, parse_iso_timestamp
from earshot.functions.json_text import parse_json_strict
from earshot.functions.numbers import divide_and_round, integer_divide
from earshot.functions.text import extract_year, name_key, strip_whitespace
from tests.helpers import parse_timestamp, table


def evaluate(expression, data_type: str, inputs: list) -> list:
    """Evaluate the expression with the inputs as column x, returning results in input order."""
    result_df = table(f"place int, x {data_type}", *enumerate(inputs)).select(
        "place", expression
    )
    return [value for _, value in sorted(result_df.collect())]


def parse_timestamp_strict(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT[0-2]\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)", text, re.ASCII
    ):
        return None
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")
    except ValueError:
        return None
    if abs(timestamp.utcoffset()) > timedelta(hours=18):
        return None
    return timestamp.astimezone(timezone.utc).replace(tzinfo=None)


def test_parse_iso_timestamp_converts_to_utc(spark):
    cases = {
        "2024-01-01T23:30:00Z": parse_timestamp("2024-01-01T23:30"),
        "2024-01-01T02:00:00+05:30": parse_timestamp("2023-12-31T20:30"),
        "2024-02-29T23:45:00-00:30": parse_timestamp("2024-03-01T00:15"),
        "2024-03-10T02:30:00Z": parse_timestamp("2024-03-10T02:30"),
        "2024-01-01T00:00:00+18:00": parse_timestamp("2023-12-31T06:00"),
        "2024-01-01T00:00:00+18:01": None,
        "2023-02-29T00:00:00Z": None,
        "2024-01-01T23:59:60Z": None,
        "0000-01-01T00:00:00Z": None,
        "2024-1-1T1:1:1.1234Z": None,
        "2024-01-01T00:00:0.Z": None,
        None: None,
    }
    assert evaluate(parse_iso_timestamp("x"), "string", list(cases)) == list(
        cases.values()
    )


def test_parse_iso_timestamp_matches_strict_parser_on_fuzzed_input(spark):
    rng = random.Random(0)
    texts = []
    for _ in range(20_000):
        chars = list(rng.choice(["2024-02-29T13:05:59Z", "1999-12-31T00:50:07-11:30"]))
        for _ in range(rng.randint(1, 3)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*"0129-+:.TZz \t\n٣é", "", "00"]
            )
        texts.append("".join(chars))
    assert evaluate(parse_iso_timestamp("x"), "string", texts) == [
        parse_timestamp_strict(t) for t in texts
    ]


def test_epoch_seconds_ignores_session_time_zone(spark):
    timestamps = [
        parse_timestamp("1969-12-31T23:59:59"),
        parse_timestamp("2024-03-10T02:30"),
    ]
    expected = [ts.replace(tzinfo=timezone.utc).timestamp() for ts in timestamps]
    assert evaluate(epoch_seconds(col("x")), "timestamp_ntz", timestamps) == expected


def test_hour_labels(spark):
    labels = evaluate(hour_label(col("x")), "int", [0, 1, 11, 12, 13, 23])
    assert labels == ["12 AM", "1 AM", "11 AM", "12 PM", "1 PM", "11 PM"]


@pytest.mark.parametrize(
    "kind, good, bad",
    [
        (
            "array<struct<a int>>",
            ["[]", ' [{"a": 1}]\n', '[{"a": "wrong type"}]'],
            [
                '{"a": 1}',
                '[{"a": 1}',
                '[{"a": 1}] x',
                "[], []",
                "[]]",
                "[1]",
                "[{'a': 1}]",
                "",
                None,
            ],
        ),
        (
            "struct<a int>",
            ["{}", '{"a": 1}'],
            ["[]", "{}{}", "{}, {}", '{"a": NaN}', "null"],
        ),
    ],
)
def test_parse_json_strict_requires_a_single_complete_value(spark, kind, good, bad):
    is_parsed = evaluate(parse_json_strict("x", kind).isNotNull(), "string", good + bad)
    assert is_parsed == [True] * len(good) + [False] * len(bad)


def test_parse_json_strict_rejects_input_that_escapes_the_wrapper(spark):
    suffixes = [
        "",
        ",null] junk",
        "} junk",
        ',"x":null} junk',
        ',"value":[]',
        ',"x":[{}]',
    ]
    texts = ['[{"ts":"a","n":"no number"}]' + suffix for suffix in suffixes]
    parsed = parse_json_strict("x", "array<struct<ts string, n int>>")[0]["ts"]
    assert evaluate(parsed, "string", texts) == ["a", *[None] * 5]


def test_divide_and_round_rounds_half_away_from_zero(spark):
    minutes = divide_and_round(col("x"), lit(60_000))
    assert evaluate(minutes, "bigint", [60_300, 60_299, -60_300, None]) == [
        1.01,
        1.0,
        -1.01,
        None,
    ]


def test_integer_divide_truncates_toward_zero(spark):
    assert evaluate(integer_divide(col("x"), 10), "bigint", [19, -19]) == [1, -1]


def test_strip_whitespace_removes_only_leading_and_trailing_whitespace(spark):
    assert evaluate(strip_whitespace("x"), "string", ["\t\xa0 a b\n", " "]) == [
        "a b",
        "",
    ]


def test_name_key_is_lowercased_but_not_trimmed(spark):
    keys = evaluate(name_key("x", lit("Été ")), "string", [" ДОМ", "ΟΔΟΣ", None])
    assert keys == [" дом||été ", "οδος||été ", None]


def test_extract_year_handles_any_date_precision(spark):
    dates = [
        "1999",
        "1999-05",
        "1999-05-17",
        "0000",
        "87",
        "n/a",
        " 199",
        "199\n",
        "",
        None,
    ]
    assert (
        evaluate(extract_year("x"), "string", dates)
        == [1999, 1999, 1999, 0, 87] + [None] * 5
    )
