"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from daymark.llm.extraction import extract_main_text, train_extractor
from daymark.llm.language_model import train_language_model, with_scores
from daymark.llm.mixing import (
    WeightFunction,
    round_robin_weights,
    with_copy_counts,
    word_count,
)
from daymark.llm.near_duplicates import find_near_duplicates
from daymark.llm.neighbors import build_index, search
from daymark.llm.packing import pack_documents
from daymark.llm.page_examples import generate_training_pages
from daymark.llm.quality import fit_quality_model, with_quality
from daymark.llm.secret_examples import PROGRAMMING_WORDS, generate_training_findings
from daymark.llm.secret_scan import (
    SecretFilter,
    frequent_words,
    train_secret_filter,
    with_findings,
)
from daymark.llm.tables import read_table
from daymark.llm.tokens import Subwords
from daymark.llm.training_order import write_training_order
from daymark.llm.warc import archive_pages, list_captures
from daymark.llm.word_model import fit_unigram_model, with_word_scores
from daymark.operators.joins import join_lookup
from daymark.sources.workspace import checkpoint, new_temp_path


def default_subwords(spark: SparkSession) -> Subwords:
    """Load the default subword tokenizer from ``TOKENIZER_DIR``."""
    return Subwords(spark, "word_bpe_49k.json", end_id=1)


def default_weights() -> WeightFunction:
    """Return the default mixing weights: 5, 2 and 1, assigned to sources round-robin."""
    return round_robin_weights(5, 2, 1)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the label rows of documents that are marked high quality and not marked toxic."""
    return read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    )


def default_secret_filter(docs: DataFrame) -> SecretFilter:
    """Train a secret filter on synthetic findings, adding the corpus's frequent words to its dictionary."""
    dictionary = PROGRAMMING_WORDS + frequent_words(docs)
    return train_secret_filter(
        generate_training_findings(docs.sparkSession, dictionary), dictionary
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = "epoch-0",
) -> DataFrame:
    """Write all documents as shuffled shards of token ids, and return the location of each sequence."""
    output_path = output_dir or new_temp_path(spark, "shards")
    return write_training_order(
        spark,
        f"{data_dir}/documents.parquet",
        output_path,
        default_subwords(spark),
        key,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 100 == 0))


def attention_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under attention and unigram models trained with a 10% holdout."""
    held_out = coalesce(
        crc32(col("doc_id").cast("string")) % 10 == 0, lit(False)
    ).alias("held_out")
    # Include the text hash in the join key so rows with the same id but different texts keep their own scores.
    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", join_key, held_out, "text"
    )
    tokenizer = default_subwords(spark)
    unigram_model = fit_unigram_model(docs.filter(~col("held_out")))
    attention_model, tokens = train_language_model(docs, tokenizer, col("held_out"))
    scores = with_scores(
        tokens.select("key", "ids"), attention_model, tokenizer
    ).dropDuplicates(["key"])
    joined = join_lookup(with_word_scores(docs, unigram_model), scores, ["key"])
    train_tokens = lit(unigram_model.tokens).cast("long").alias("train_tokens")
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    sizes = checkpoint(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mixed = with_copy_counts(sizes, default_weights(), size=col("size"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count, the lengths and fingerprints of its secrets, and its redacted text."""
    docs = read_table(spark, data_dir, "documents")
    secrets = transform(
        F.filter("findings", lambda finding: finding["is_secret"]),
        lambda finding: struct(
            length(finding["value"]).alias("length"),
            sha2(finding["value"], 256).alias("sha256"),
            finding["probability"].alias("probability"),
        ),
    )
    scanned = with_findings(docs, default_secret_filter(docs)).withColumn(
        "secrets", secrets
    )
    counts = (
        size("findings").cast("long").alias("n_candidates"),
        size("secrets").cast("long").alias("n_secrets"),
    )
    return scanned.select("doc_id", *counts, "secrets", "redacted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each document or chunk of a long one."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), default_subwords(spark)
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles and an 80% similarity threshold."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2, min_percent=80
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with revisit records for duplicate payloads, and read back the captures."""
    output_path = output_dir or new_temp_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), output_path)
    return list_captures(spark, output_path)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and other boilerplate."""
    return extract_main_text(
        read_table(spark, data_dir, "pages"),
        train_extractor(generate_training_pages(spark)),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes a quality filter fitted to the trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality(
        docs, fit_quality_model(docs, read_trusted_ids(spark, data_dir))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality_score"
    )
