"""Tests for the corpus pipeline. All documents are synthetic."""

from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from earshot.llm.queries import BYTE_BPE_RANKS
from earshot.llm.vocabularies import vocabulary_path
from tests.helpers import rows, table, values
from tests.llm.brute_force import load_tiktoken_encoding


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "nu", "pe", "ra"], k=3))
        for _ in range(num_words)
    )


BENCHMARK_ITEM = random_text(0, 20)
TEXTS = {
    1: random_text(1, 2_000),
    2: random_text(1, 2_000).upper() + " kalomi",
    3: f"{random_text(3, 300)}\n{random_text(1, 80)}",
    4: f"{random_text(4, 300)} {BENCHMARK_ITEM}",
    5: "1234 ---",
    6: "совсем другой язык",
    7: random_text(7, 5),
    8: random_text(1, 60),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if doc_id == 6 else "xx",
            "n_chars": len(text),
        }
        for doc_id, text in TEXTS.items()
    ]
    pq.write_table(pa.Table.from_pylist(records), path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}), path / "benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    encoding = load_tiktoken_encoding(vocabulary_path(BYTE_BPE_RANKS))
    result = rows(
        corpus_pipeline.run_pipeline(spark, folder), "doc_id", "ids", "lossless"
    )
    assert [
        (doc_id, encoding.decode(ids), lossless) for doc_id, ids, lossless in result
    ] == [
        (1, TEXTS[1], True),
        (3, random_text(3, 300) + "\n", True),
        (7, TEXTS[7], True),
    ]


def test_substring_dedup_updates_n_chars(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, folder)
    assert (
        deduped_df.dtypes == docs_df.dtypes
        and deduped_df.filter("n_chars != length(text)").isEmpty()
    )


def test_language_filter_keeps_realistic_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, sample_dir)
    assert filtered_df.count() >= 0.995 * docs_df.count()


def test_language_filter_drops_unknown_languages_and_gibberish_in_known_script(
    spark, sample_dir
):
    rng = Random(0)
    # Synthetic Finnish, Swahili, Polish and Italian sentences, plus gibberish.
    unknown_texts = [
        "Eilen illalla kävelimme järven rannalla ja katselimme, kuinka aurinko laski.",
        "Watoto walikwenda sokoni asubuhi kununua matunda na mboga.",
        "Wczoraj wieczorem poszliśmy nad jezioro i patrzyliśmy, jak słońce zachodzi.",
        "Ieri sera abbiamo camminato lungo il lago e guardato il sole che tramontava.",
        "hyvää huomenta",
        "asdf jkl qwer uiop zxcv bnm sdfg hjkl wert",
        "qzxj",
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(50)),
    ]
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    held_out_texts = values(docs_df.filter("doc_id % 4 = 0"), "text")
    known_texts = held_out_texts + [text.split()[0] for text in held_out_texts]
    unlabelled_rows = [(None, text, None) for text in unknown_texts + known_texts]
    input_df = docs_df.filter("doc_id % 4 != 0").union(
        table("doc_id long, text string, lang string", *unlabelled_rows)
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, input_df, sample_dir)
    assert set(values(filtered_df.filter("lang IS NULL"), "text")) == set(known_texts)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [5, 5, 6, 6, 7, 8, None]),
        ("simhash_near_dedup", [1, 4, 5, 6, 7]),
        ("substring_dedup", [1, 2, 3, 4, 5, 6, 7]),
        ("benchmark_decontamination", [1, 2, 3, 4, 5, 6, 7, 8]),
        ("byte_level_bpe", [1, 2, 3, 4, 5, 5, 6, 6, 7, 8, None]),
    ],
)
def test_stage_handles_edge_case_documents_and_empty_input(
    spark, odd_docs, folder, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd_docs, folder)
    assert values(result_df, "doc_id") == kept
    assert result_df.dtypes == odd_docs.dtypes or stage is corpus_pipeline.encode_texts
    assert rows(stage(spark, odd_docs.limit(0), folder)) == []
