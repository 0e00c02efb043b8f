from random import Random

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm.language import fit_language_model, identify_languages
from tests.helpers import rows, table

# Twelve synthetic languages sharing one alphabet, enough to need a multi-byte bitmask.
SYLLABLES = {
    f"l{index:02d}": [
        "".join(rng.choices("abcdefghijklmnoprstu", k=3)) for _ in range(25)
    ]
    for index, rng in enumerate(map(Random, range(12)))
}


def random_text(language: str, rng: Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(60))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(0)
    return table(
        "text string, lang string",
        *[(random_text(lang, rng), lang) for lang in [*SYLLABLES] * 20],
    )


def test_predicts_dominant_language_of_unseen_texts_with_foreign_prefix(labelled):
    rng = Random(1)
    texts = [
        " ".join([random_text("l00", rng), *[random_text(lang, rng) for _ in range(3)]])
        for lang in SYLLABLES
    ]
    assert fit_language_model(labelled).predict(pa.array(texts))[0].to_pylist() == list(
        SYLLABLES
    )


def test_corrects_for_false_positives_in_saturated_filter(labelled):
    model = fit_language_model(labelled, slot_bits=12)
    unknown_language_text = " ".join(
        "".join(Random(seed).choices([chr(0x4E00 + c) for c in range(999)], k=6))
        for seed in range(900)
    )
    assert model.false_positive_rates.min() > 0.3
    assert model.shares(pa.array([unknown_language_text])).max() < 0.1
    assert np.argmax(model.shares(pa.array([random_text("l09", Random(2))]))) == 9


def test_breaks_ties_alphabetically(spark):
    model = fit_language_model(
        table("text string, lang string", ("same", "zz"), ("same", "aa"))
    )
    assert [column.to_pylist() for column in model.predict(pa.array(["Same!"]))] == [
        ["aa"],
        [1.0],
    ]


def test_handles_edge_case_documents(odd_docs):
    predictions = rows(identify_languages(odd_docs, fit_language_model(odd_docs)))
    assert predictions[:4] == [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, 4)]
    assert [language for doc_id, language, _ in predictions if doc_id in (5, 7, 8)] == [
        "fr",
        "fr",
        "en",
        "en",
    ]
    assert len(predictions) == odd_docs.count() and all(
        0 <= score <= 1 for *_, score in predictions
    )


def test_handles_unusable_training_data_and_empty_input(odd_docs):
    model = fit_language_model(odd_docs.filter("doc_id < 5"))
    assert {row[1:] for row in rows(identify_languages(odd_docs, model))} == {
        ("und", 0.0)
    }
    assert (
        rows(
            identify_languages(odd_docs.limit(0), fit_language_model(odd_docs.limit(0)))
        )
        == []
    )
