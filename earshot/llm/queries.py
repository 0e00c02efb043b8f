"""Predefined queries that run each operator on a full table and summarize its output.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains the Parquet tables
``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``. Tokenizer files are loaded
from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from earshot.llm import (
    bpe,
    decontamination,
    language,
    simhash,
    token_store,
    topk,
    toxicity,
)
from earshot.llm.html import extraction
from earshot.llm.substrings import remove_repeated_passages
from earshot.llm.suffix_dedup import remove_repeated_bytes
from earshot.llm.vocabularies import vocabulary_path
from earshot.sources.scratch import Scratch

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE_TOKENIZER = "word_bpe_49k.json"

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, count(*) OVER ahead AS size, md5(string_agg(word, ' ') OVER ahead) AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, size = 50 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it would leave at least half the cores idle."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def held_out() -> Column:
    """Flag the 25% of documents that are excluded from training and reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every 20th embedding, quantizing vectors to 1/64."""
    vectors = topk.quantize_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), scale=64
    )
    return topk.top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return counts and a checksum."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups_df = simhash.find_near_duplicates(docs, shingle=4, max_distance=4)
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with changed values."""
    docs = read_table(spark, data_dir, "documents")
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks_df = decontamination.find_leaks(docs, benchmark_df, every_item=True)
    return decontamination.contamination_report(docs, leaks_df)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to ORC, read them back and return each document's position and checksum."""
    store_path = Scratch(spark) / "token_store"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_file = vocabulary_path(WORD_BPE_TOKENIZER)
    token_store.write_tokens(docs, store_path, tokenizer_file, end_id=1, by_word=True)
    return token_store.with_checksums(token_store.read_tokens(spark, store_path))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=400
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = read_table(spark, data_dir, "pages")
    model = extraction.fit_extractor(extraction.label_by_landmarks(pages_df))
    texts_df = extraction.extract_main_text(pages_df, model)
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's byte-level BPE token ids and of the decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, vocabulary_path(BYTE_BPE_RANKS), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels_df.filter(~held_out()))
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out(), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out()))
    )
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score")
