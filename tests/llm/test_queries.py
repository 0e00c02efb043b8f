"""Check the built-in queries on realistic data against brute force, libraries and labels."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from earshot.llm import queries
from earshot.llm.vocabularies import vocabulary_path
from tests.helpers import rows, values
from tests.llm import brute_force


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return brute_force.read_texts(sample_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["nearest_vectors", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = connection.sql(statement)
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert rows(result_df) == sorted(expected.fetchall())


def test_simhash_groups_match_brute_force(spark, sample_dir, texts):
    fingerprints = {
        doc_id: brute_force.compute_simhash(text) for doc_id, text in texts.items()
    }
    component_ids = brute_force.find_connected_components(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(texts)
    ]
    assert rows(queries.simhash_groups(spark, sample_dir)) == expected


def test_contamination_flag_matches_benchmark_ngram_overlap(spark, sample_dir, texts):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W\d_]+", text.casefold())
        return {tuple(words[i : i + 10]) for i in range(len(words) - 9)}

    benchmark_texts = pq.read_table(f"{sample_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, benchmark_texts))
    report_df = queries.benchmark_leaks(spark, sample_dir)
    expected = [
        (doc_id, bool(benchmark_ngrams & extract_ngrams(texts[doc_id])))
        for doc_id in sorted(texts)
    ]
    assert rows(report_df, "doc_id", "contaminated") == expected
    assert any(is_contaminated for _, is_contaminated in expected)


def test_stored_tokens_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_BPE_TOKENIZER))
    expected, offset = [], 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert rows(queries.stored_tokens(spark, sample_dir)) == expected


def test_repeated_bytes_match_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()) - len(kept_bytes),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes in sorted(
            brute_force.dedup_byte_substrings(texts, 400).items()
        )
    ]
    result_df = queries.repeated_bytes(spark, sample_dir)
    assert rows(result_df, "doc_id", "n_removed", "kept_sha256") == expected


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page_html, re.S)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub(r"<[^>]*>", " ", block)).split())
            for block in blocks
        ]
        return "\n".join(filter(None, lines))

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = sorted(
        (page["page_id"], extract_article_text(page["html"])) for page in pages
    )
    assert rows(queries.page_texts(spark, sample_dir), "page_id", "text") == expected


def test_bpe_ids_match_tiktoken_and_round_trip(spark, sample_dir, texts):
    encoding = brute_force.load_tiktoken_encoding(
        vocabulary_path(queries.BYTE_BPE_RANKS)
    )
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = encoding.encode_ordinary(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.bpe_round_trip(spark, sample_dir)) == expected


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    eval_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = eval_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.95 * actual_positives
        and true_positives >= 0.95 * predicted_positives
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    eval_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    accuracy = avg((col("lang") == col("lang_pred")).cast("int")).alias("right")
    assert values(eval_df.agg(accuracy), "right")[0] >= 0.97
