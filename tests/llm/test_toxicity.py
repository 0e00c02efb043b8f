"""Tests for the toxicity classifier. All sentences, including the insults, are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from earshot.llm.toxicity import generate_counterfactuals, fit_toxicity, score_toxicity
from tests.helpers import rows, table
from tests.llm.brute_force import LONG_TEXT, make_documents_df

INSULTS = ("idiot", "moron", "loser")
PLACES = ("market", "station", "library", "harbour", "school")


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear mostly in toxic examples."""
    rng, texts, labels = Random(0), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 3 == 0
        is_targeted = rng.random() < (0.8 if is_toxic else 0.03)
        identity_term = rng.choice(
            ("muslim", "gay") if is_targeted else ("european", "elderly", "catholic")
        )
        is_implicit = rng.random() < 0.25
        noun = rng.choice(
            INSULTS if is_toxic and not is_implicit else ("baker", "pilot", "nurse")
        )
        texts.append(f"We met a {identity_term} {noun} at the {rng.choice(PLACES)}.")
        labels.append((doc_id, int(is_toxic)))
    return make_documents_df(texts), table("doc_id long, toxic int", *labels)


def test_counterfactuals_replace_one_whole_term_in_one_sentence():
    pairs = generate_counterfactuals(
        "Nice day. The Man met a manager", [("person", "man", "woman")]
    )
    assert sorted(counterfactual for _, counterfactual in pairs) == [
        "the person met a manager",
        "the woman met a manager",
    ]


def test_fairness_penalty_removes_false_positives_on_identity_terms(biased):
    neutral_texts = pa.array(
        ["My muslim neighbour is a nurse.", "A gay pilot flew the plane."]
    )
    toxic_texts = pa.array(
        ["What an idiot.", "You are a gay loser.", f"{LONG_TEXT} moron"]
    )
    baseline_model = fit_toxicity(*biased, fairness=0)
    fair_model = fit_toxicity(*biased)
    assert baseline_model.scores(neutral_texts).min() > 0.5
    assert fair_model.scores(neutral_texts).max() < 0.3
    assert fair_model.scores(toxic_texts).min() > 0.8


def test_detects_repeated_toxic_stem_at_any_position_in_long_text(spark):
    rng = Random(0)

    def make_text(num_words: int, num_slurs: int = 0) -> str:
        words = rng.choices(PLACES, k=num_words) + rng.choices(
            ["grolka", "grolko"], k=num_slurs
        )
        return " ".join(rng.sample(words, len(words)))

    slur_counts = [3, 1, 1, 0, 2, 1, 1, 0] * 50
    labels = [(doc_id, int(count > 1)) for doc_id, count in enumerate(slur_counts)]
    docs_df = make_documents_df([make_text(60, count) for count in slur_counts])
    model = fit_toxicity(docs_df, table("doc_id long, toxic int", *labels))
    toxic_passage = make_text(60, 2)
    padded_texts = [
        f"{make_text(offset)} {toxic_passage} {make_text(5_000 - offset)}"
        for offset in (0, 470, 5_000)
    ]
    passage_score, *padded_scores = model.scores(
        pa.array([toxic_passage, *padded_texts])
    )
    assert min(padded_scores) >= passage_score > 0.8
    scattered_text = " grolka ".join(make_text(600) for _ in range(9))
    adjacent_texts = [f"{make_text(5_000)} grolka", f"grolka {make_text(5_000)}"]
    assert (
        model.scores(
            pa.array([make_text(5_000), scattered_text, *adjacent_texts])
        ).max()
        < 0.3
    )


def test_edge_case_documents_get_minimum_score(biased, odd_docs):
    scored_rows = rows(
        score_toxicity(odd_docs, fit_toxicity(*biased, max_examples=200))
    )
    assert len(scored_rows) == odd_docs.count()
    (score,) = {score for _, score in scored_rows}
    assert 0 < score < 0.3


@pytest.mark.parametrize(
    "labels",
    [[], [(7, 0)], [(1, 1), (2, 0), (5, None), (6, 0), (6, 1), (None, 1), (99, 1)]],
)
def test_fit_handles_edge_case_labels(odd_docs, labels):
    model = fit_toxicity(odd_docs, table("doc_id long, toxic int", *labels))
    assert all(0 < score < 1 for _, score in rows(score_toxicity(odd_docs, model)))
    assert rows(score_toxicity(odd_docs.limit(0), model)) == []
