"""Tests for benchmark decontamination. All questions are synthetic."""

from earshot.llm.decontamination import contamination_report, find_leaks
from earshot.llm.queries import benchmark_leaks
from tests.helpers import rows, table
from tests.llm.brute_force import LONG_TEXT, make_documents_df

QUESTION_TEMPLATE = (
    "{a} buys {n} {unit} of flour and gives {m} {unit} to {b}. Then {b} bakes a cake for {c}. "
    "How much flour does {d} still have after sharing with {e}?"
)


def make_question(
    giver="Anna", recipient="Boris", n=12, m=5, unit="kg", **overrides
) -> str:
    return QUESTION_TEMPLATE.format(
        **{
            "a": giver,
            "b": recipient,
            "c": giver,
            "d": giver,
            "e": recipient,
            "n": n,
            "m": m,
            "unit": unit,
        }
        | overrides
    )


def items(*texts):
    return table("item_id long, text string", *enumerate(texts))


def get_contamination_flags(texts: list, benchmark) -> list[tuple]:
    docs = make_documents_df(texts)
    report = contamination_report(docs, find_leaks(docs, benchmark))
    return [
        row[1:] for row in rows(report, "doc_id", "contaminated", "reparameterised")
    ]


def test_detects_leaks_regardless_of_slot_values_case_and_punctuation(spark):
    cases = {
        f"Some words first. {make_question()} And some after.": (True, False),
        make_question().upper().replace(" ", " | "): (True, False),
        make_question("Chen", "Dilara", n="1,250.5", m="seven", unit="pounds"): (
            True,
            True,
        ),
        make_question(n=99, m=3).lower(): (True, True),
        "Anna buys 12 kg of flour at the market, where it costs 5 euros.": (
            False,
            False,
        ),
        " ".join(map(str, range(100))): (False, False),
    }
    benchmark = items(make_question(), " ".join(map(str, range(500, 540))))
    assert get_contamination_flags(list(cases), benchmark) == list(cases.values())


def test_template_match_requires_consistent_slot_values(spark):
    benchmark = items(
        "Anna owes Boris money, so Anna pays Boris and then Boris thanks Anna warmly."
    )
    consistent = "Chen owes Dilara money, so Chen pays Dilara and then Dilara thanks Chen warmly."
    inconsistent = (
        "Chen owes Dilara money, so Emeka pays Farid and then Gita thanks Hugo warmly."
    )
    assert get_contamination_flags([consistent, inconsistent], benchmark) == [
        (True, True),
        (False, False),
    ]


def test_short_items_require_full_match_within_one_document(spark):
    benchmark = items("which river flows through the old town?", "yes", "", None)
    texts = [
        "so which river flows through the old town",
        "which river flows through",
        "the old town yes",
    ]
    assert [
        contaminated for contaminated, _ in get_contamination_flags(texts, benchmark)
    ] == [True, False, False]


def test_shared_template_matches_document_once(spark):
    benchmark = items(*[make_question(n=n) for n in range(100, 400)])
    assert rows(
        find_leaks(make_documents_df([make_question("Chen", "Dilara")]), benchmark),
        "item_id",
    ) == [(0,)]


def test_counts_all_items_sharing_a_template(spark, tmp_path):
    benchmark = items(*[make_question(n=n) for n in range(100, 400)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    make_documents_df([make_question("Chen", "Dilara"), "clean"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(benchmark_leaks(spark, str(tmp_path)), "doc_id", "n_items") == [
        (0, 300),
        (1, 0),
    ]


def test_overlapping_items_are_matched_independently(spark):
    passage = "read the following story with care and then answer the question below it"
    benchmark = items(
        make_question(), f"{passage} {make_question(n=7)}", f"first of all {passage}"
    )
    docs = make_documents_df(
        [
            make_question(n=7),
            f"and so {make_question(n=7)}",
            passage,
            f"{passage} {make_question()}",
        ]
    )
    leaks_per_item = [
        rows(find_leaks(docs, benchmark.filter(f"item_id = {item_id}")))
        for item_id in range(3)
    ]
    assert all(leaks_per_item)
    assert sorted(rows(find_leaks(docs, benchmark, every_item=True))) == sorted(
        sum(leaks_per_item, [])
    )


def test_detects_item_at_end_of_very_long_text(spark):
    assert get_contamination_flags(
        [f"{LONG_TEXT} {make_question()}"], items(make_question())
    ) == [(True, False)]


def test_handles_edge_case_documents_and_empty_tables(odd_docs):
    for benchmark in (items(make_question(), make_question()), items()):
        report = contamination_report(odd_docs, find_leaks(odd_docs, benchmark))
        assert rows(report) == [(doc_id, False, 0, 0, False) for doc_id in range(1, 9)]
    assert get_contamination_flags([], items(make_question())) == []
    assert get_contamination_flags([None], items(make_question())) == [(False, False)]


def test_every_item_option_handles_edge_case_documents_and_empty_tables(odd_docs):
    for docs, benchmark in (
        (odd_docs, items(make_question())),
        (odd_docs.limit(0), items()),
    ):
        assert rows(find_leaks(docs, benchmark, every_item=True)) == []


def test_detects_verbatim_passage_next_to_inconsistent_slots(spark):
    template = "{} owes {} money, so {} pays {} and then {} thanks {} warmly"
    ending = "before asking how much interest the loan would have earned in a savings account"
    benchmark = items(f"{template.format(*['Anna', 'Boris'] * 3)} {ending}")
    inconsistent = template.format("Chen", "Dilara", "Emeka", "Farid", "Gita", "Hugo")
    texts = [ending, f"{inconsistent} {ending}", inconsistent]
    assert [
        contaminated for contaminated, _ in get_contamination_flags(texts, benchmark)
    ] == [True, True, False]
