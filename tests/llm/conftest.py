import pytest

from tests.helpers import table
from tests.llm.brute_force import LONG_TEXT

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "Fingerprint",
    "shard",
    "ids",
    "start",
    "row",
    "source",
    "spans",
    "count",
    "a.b",
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents: nulls, empty and very long texts, duplicates and conflicting columns."""
    docs = table(
        "doc_id long, text string, lang string, n_chars long",
        (1, None, "en", None),
        (2, "", None, 0),
        (3, " \t\n", "en", 3),
        (4, "12 + 34 !", "fr", 9),
        (5, "Même texte, même ligne 🎵", "fr", 24),
        (5, "Même texte, même ligne 🎵", "fr", 24),
        (6, "one id", "en", 6),
        (6, "two texts", "en", 9),
        (7, LONG_TEXT, "en", len(LONG_TEXT)),
        (8, LONG_TEXT, None, len(LONG_TEXT)),
        (None, "no id at all", "en", 12),
    )
    return docs.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )
