"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
input table directory. Every stage except the last preserves the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from daymark.llm.mixing import mix_sources
from daymark.llm.near_duplicates import drop_near_duplicates
from daymark.llm.packing import pack_documents
from daymark.llm.quality import fit_quality_model, with_quality
from daymark.llm.queries import (
    default_secret_filter,
    default_subwords,
    default_weights,
    read_trusted_ids,
)
from daymark.llm.secret_scan import with_findings
from daymark.llm.tables import read_table
from daymark.sources.workspace import write_and_reread

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, too short, too repetitive or too dissimilar to the trusted set."""
    model = fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    return with_quality(docs, model).filter("kept").select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (5-word shingles, 80% similarity threshold)."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, min_percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and documents without secrets are unchanged."""
    scanned_df = with_findings(docs, default_secret_filter(docs))
    n_chars = when(col("redacted") != col("text"), length("redacted")).otherwise(
        col("n_chars")
    )
    return scanned_df.withColumns({"text": col("redacted"), "n_chars": n_chars}).select(
        *COLUMNS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated rows keep their ``doc_id``."""
    return mix_sources(docs, default_weights()).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including upsampled copies, into sequences of at most 4096 tokens."""
    return pack_documents(docs, default_subwords(spark))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir), name)
    return docs
