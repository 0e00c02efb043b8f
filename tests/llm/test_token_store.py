from itertools import accumulate
from random import Random

import pytest
from pyarrow import orc
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from earshot.llm.queries import WORD_BPE_TOKENIZER
from earshot.llm.token_store import read_tokens, write_tokens
from earshot.llm.vocabularies import vocabulary_path
from tests.helpers import rows, values
from tests.llm.brute_force import make_documents_df, random_text

# Synthetic texts covering word-boundary edge cases.
EDGE_CASE_TEXTS = [
    "ΟΔΟΣ ΟΔΟΣ.",
    "e ́x\xa0y\x1cz",
    "a\x01 \x01 b",
    "it 's<|endoftext|>IT'S",
    " \n",
    "İ 漢字 12",
]


def expected_rows(tokenizer_name: str, docs: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in docs
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (offset, doc_id, len(ids), ids)
        for (doc_id, _), offset, ids in zip(docs, offsets, token_ids)
    ]


def read_stored_rows(spark, path) -> list[tuple]:
    return rows(read_tokens(spark, str(path)), "start", "doc_id", "n_tokens", "ids")


@pytest.mark.parametrize(
    "name, by_word", [(WORD_BPE_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_and_offsets_round_trip_across_files(
    at_scale, spark, tmp_path, name, by_word
):
    docs = list(enumerate(EDGE_CASE_TEXTS * 20, -50))
    shuffled_df = make_documents_df(dict(Random(0).sample(docs, len(docs))))
    write_tokens(
        shuffled_df, str(tmp_path), vocabulary_path(name), end_id=1, by_word=by_word
    )
    assert read_stored_rows(spark, tmp_path) == expected_rows(name, docs)
    files = sorted(tmp_path.glob("tokens/*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in docs]


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    rng = Random(0)
    docs_df = make_documents_df({2 * n: random_text(rng, 50) for n in range(8_000)})
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    tokenizer_file = vocabulary_path(WORD_BPE_TOKENIZER)
    write_options = {"by_word": True, "stripe_bytes": 50_000}
    write_tokens(
        session.createDataFrame(docs_df.toArrow()),
        str(tmp_path),
        tokenizer_file,
        1,
        **write_options,
    )

    (file,) = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(file).nstripes > 2
    tokens_df = session.read.orc(str(file))
    assert (
        len(set(values(tokens_df.select(spark_partition_id().alias("task")), "task")))
        > 2
    )
    assert count_scanned_rows(tokens_df.filter("doc_id = 1234")) == 1_000
    assert count_scanned_rows(tokens_df.filter("doc_id = 1235")) == 0
    assert values(read_tokens(session, str(tmp_path), [8, 9, 10]), "doc_id") == [8, 10]


def test_handles_edge_case_documents_and_empty_input(spark, odd_docs, tmp_path):
    tokenizer_file = vocabulary_path(WORD_BPE_TOKENIZER)
    write_tokens(
        odd_docs, str(tmp_path / "odd"), tokenizer_file, end_id=1, by_word=True
    )
    *docs_with_id, null_id_doc = rows(odd_docs, "doc_id", "text")
    assert read_stored_rows(spark, tmp_path / "odd") == expected_rows(
        WORD_BPE_TOKENIZER, [null_id_doc, *docs_with_id]
    )
    write_tokens(odd_docs.limit(0), str(tmp_path / "empty"), tokenizer_file, end_id=1)
    assert read_stored_rows(spark, tmp_path / "empty") == []
