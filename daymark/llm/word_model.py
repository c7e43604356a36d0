"""Word-level unigram model with additive smoothing, used as a baseline for other language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded set of frequent words is broadcast and
covers most tokens; the remaining words are looked up with a salted join.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)

from daymark.llm.batches import (
    Batches,
    split_lowercase_words,
    offsets,
    segment_ids,
    slice_batches,
)
from daymark.llm.expressions import temp_column_name
from daymark.operators.joins import join_salted
from daymark.sources.workspace import write_and_reread

SMOOTHING = 0.1
BROADCAST_WORDS = 500_000
BROADCAST_WORD_BYTES = 40


@dataclass(frozen=True)
class UnigramModel:
    """Word counts and corpus totals. ``tokens`` and ``distinct`` include the end token appended to each text."""

    counts: DataFrame
    texts: int
    tokens: int
    distinct: int
    frequent: pa.Table


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        batch_vocab, indices, _ = split_lowercase_words(batch["text"])
        # Words are never empty, so the empty string is a safe sentinel for the end token.
        words = pa.concat_arrays([batch_vocab, pa.array([""], batch_vocab.type)])
        yield pa.record_batch(
            {"word": words, "count": np.append(np.bincount(indices), batch.num_rows)}
        )


def fit_unigram_model(docs: DataFrame) -> UnigramModel:
    """Count words across all rows, lowercasing ASCII letters. Null text contributes only the end token."""
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    counts = write_and_reread(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    # Safe to collect: a corpus of N tokens has at most sqrt(2N) distinct word frequencies.
    histogram = (
        counts.groupBy("count").agg(F.count("*"), bool_or(col("word") == "")).collect()
    )
    num_docs = num_tokens = vocab_size = count_cutoff = 0
    for count, num_words, has_end in sorted(histogram, reverse=True):
        num_docs = num_docs + count * has_end
        num_tokens = num_tokens + count * num_words
        vocab_size = vocab_size + num_words
        count_cutoff = count_cutoff or count * (vocab_size > BROADCAST_WORDS)
    frequent = counts.filter(
        (col("count") > count_cutoff) & (octet_length("word") <= BROADCAST_WORD_BYTES)
    )
    return UnigramModel(counts, num_docs, num_tokens, vocab_size, frequent.toArrow())


def _lookup_gains(
    batch_vocab: pa.Array, known_words: pa.ChunkedArray, gains: np.ndarray
) -> np.ndarray:
    """Return the log-probability gain of each word in ``batch_vocab``, or 0 if it is not in ``known_words``.

    Arrow rebuilds its hash table on every call, so hash the small batch vocabulary and probe it with the known words.
    """
    batch_gains = np.zeros(len(batch_vocab) + 1)
    batch_gains[pc.index_in(known_words, batch_vocab).fill_null(-1).to_numpy()] = gains
    return batch_gains[:-1]


def _score_frequent(frequent: Broadcast, name: str, batches: Batches) -> Batches:
    """Replace ``text`` with a struct of its word count, total gain from frequent words and remaining rare words.

    A word's gain is its log10 probability minus that of an out-of-vocabulary word.
    """
    gains = np.log10(frequent.value["count"].to_numpy() / SMOOTHING + 1)
    for batch in slice_batches(batches, "text"):
        batch_vocab, indices, counts = split_lowercase_words(batch["text"])
        token_gains = _lookup_gains(batch_vocab, frequent.value["word"], gains)[indices]
        row_ids = segment_ids(counts)
        is_rare = token_gains == 0
        rare_counts = np.bincount(row_ids[is_rare], minlength=len(counts))
        rare_words = pa.ListArray.from_arrays(
            offsets(rare_counts).astype(np.int32), batch_vocab.take(indices[is_rare])
        )
        fields = [
            counts.astype(np.int64),
            np.bincount(row_ids, token_gains, len(counts)).astype(np.float64),
            rare_words,
        ]
        yield batch.drop_columns("text").append_column(
            name, pa.StructArray.from_arrays(fields, ["n", "gain", "rare"])
        )


def with_word_scores(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (in-vocabulary token count) and ``base_score``.

    The score sums log10((count + 0.1) / (tokens + 0.1 * (distinct + 1))) over all words in the text plus the end
    token. Null or blank text has only the end token. Every row is scored, including duplicates.
    """
    id_col = temp_column_name("row")
    stats_col = temp_column_name("words")
    frequent = docs.sparkSession.sparkContext.broadcast(model.frequent)
    stats_type = "struct<n: long, gain: double, rare: array<string>>"
    schema = docs.drop("text").withColumn(stats_col, lit(None).cast(stats_type)).schema
    partial_scores = docs.mapInArrow(
        partial(_score_frequent, frequent, stats_col), schema
    )
    stats = col(stats_col).withField(
        "known", col(stats_col)["n"] - size(col(stats_col)["rare"])
    )
    partial_scores = write_and_reread(
        partial_scores.withColumns(
            {id_col: monotonically_increasing_id(), stats_col: stats}
        ),
        "word-scores",
    )

    rare_words = partial_scores.select(
        id_col, explode(col(stats_col)["rare"]).alias("word")
    )
    gain = F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain")
    rare_stats_col = temp_column_name("rare")
    rare_scores = join_salted(rare_words, model.counts, ["word"], "inner").groupBy(
        id_col
    )
    rare_scores = rare_scores.agg(
        struct(F.count("*").alias("known"), gain).alias(rare_stats_col)
    )

    def sum_stats(field: str) -> Column:
        return col(stats_col)[field] + coalesce(col(rare_stats_col)[field], lit(0))

    n_tokens = col(stats_col)["n"] + 1
    oov_log_prob = math.log10(
        SMOOTHING / (model.tokens + SMOOTHING * (model.distinct + 1))
    )
    scores = {
        "n_tokens": n_tokens,
        "n_known": sum_stats("known") + int(model.texts > 0),
        "base_score": n_tokens * oov_log_prob
        + sum_stats("gain")
        + math.log10(model.texts / SMOOTHING + 1),
    }
    return (
        partial_scores.join(rare_scores, id_col, "left")
        .withColumns(scores)
        .drop(id_col, stats_col, rare_stats_col)
    )
