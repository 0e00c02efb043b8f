"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and
all but the last preserve the input schema. Columns other than ``doc_id``, ``text``, ``lang`` and
``n_chars`` are passed through unchanged, regardless of their names and values. Empty input yields
empty output. Stages that compare documents drop rows with a null id and deduplicate by id.

Run it as ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from earshot.llm import bpe
from earshot.llm.corpus import deduplicate_by_id, stored_steps
from earshot.llm.decontamination import find_leaks
from earshot.llm.language import fit_language_model, identify_languages
from earshot.llm.queries import BYTE_BPE_RANKS, read_table
from earshot.llm.simhash import find_near_duplicates
from earshot.llm.substrings import remove_repeated_passages
from earshot.llm.vocabularies import vocabulary_path
from earshot.session import get_session
from earshot.sources.scratch import Scratch, materialize

# Unseen documents in a trained language score above 0.6, other languages in the same alphabet up to
# about 0.5, and unigram matches alone 0.25. Very short texts have too few n-grams to reach 0.6.
MIN_LANGUAGE_SCORE = 0.6
MIN_SHORT_TEXT_SCORE = 1 / 3
SHORT_TEXT_LETTERS = 10


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``, materializing the ids so Spark can plan the join by their size."""
    excluded_ids = materialize(excluded_docs.select("doc_id").distinct())
    docs = deduplicate_by_id(docs)
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in ``lang``.

    Texts of at most ``SHORT_TEXT_LETTERS`` letters use a lower score threshold. If there are no
    labeled rows to train on, every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    packed_rows = docs.select(struct("*").alias("row"), "text")
    scored = identify_languages(packed_rows, model, keep=["row"])
    is_long_text = col("row.text").rlike(
        rf"^(?:\P{{L}}*+\p{{L}}){{{SHORT_TEXT_LETTERS + 1}}}"
    )
    min_score = when(is_long_text, MIN_LANGUAGE_SCORE).otherwise(MIN_SHORT_TEXT_SCORE)
    return scored.filter(col("score") >= min_score).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    clusters = find_near_duplicates(docs, shingle=4, max_distance=4)
    return _exclude_docs(docs, clusters.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in earlier documents, and update ``n_chars``.

    Documents that lose all their words are dropped. Those that lose none are left unchanged.
    """
    cleaned = remove_repeated_passages(docs, window=50).filter("n_removed > 0")
    with stored_steps(spark):
        edits = materialize(
            cleaned.selectExpr("doc_id", "text", "n_removed = n_words AS emptied")
        )
    docs = deduplicate_by_id(docs)
    updates = {"text": edits["text"], "n_chars": length(edits["text"])}
    columns = [
        (
            coalesce(updates[name], docs[name]).alias(name)
            if name in updates
            else docs[f"`{name}`"]
        )
        for name in docs.columns
    ]
    joined = docs.join(edits, docs["doc_id"] == edits["doc_id"], "left")
    return joined.filter(~edits["emptied"].eqNullSafe(True)).select(columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return _exclude_docs(
        docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, returning ``doc_id``, token ``ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if decoding reproduces the text. Null and empty texts yield no token ids.
    """
    texts = docs.selectExpr("doc_id", "text", "sha2(coalesce(text, ''), 256) AS digest")
    encoded = bpe.encode(
        texts,
        vocabulary_path(BYTE_BPE_RANKS),
        round_trip=True,
        keep=["doc_id", "digest"],
    )
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) = digest AS lossless",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_texts),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        with stored_steps(spark):
            docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


def main() -> None:
    parser = ArgumentParser(description="Clean a corpus and encode it as token ids.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run_pipeline(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
