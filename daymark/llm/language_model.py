"""Train an attention-based language model on a full corpus and use it to score documents."""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from daymark.llm.attention import Adam, ModelConfig, ForwardPass
from daymark.llm.batches import Batches, pack_binary, slice_batches, unpack_binary
from daymark.llm.tokens import Subwords
from daymark.sources.workspace import write_and_reread

WINDOWS_PER_BATCH = 128

_HELD_OUT_PHASE = -1
_SMOOTHING_COUNT = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """An attention model over subword token ids.

    Frequent tokens get a dedicated symbol. The rest share the last eighth of the symbols and split each symbol's
    probability in proportion to their counts (``log_shares``), so that all token probabilities sum to one.
    """

    sizes: ModelConfig
    weights: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def untrained(
        cls, token_counts: np.ndarray, config: ModelConfig, seed: int = 0
    ) -> "LanguageModel":
        """Initialize a model that approximates the unigram distribution, regardless of context."""
        counts = token_counts + _SMOOTHING_COUNT
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        num_shared = config.padding // 8
        num_dedicated = config.padding - num_shared
        symbols = np.where(
            rank < num_dedicated,
            rank,
            num_dedicated + (rank - num_dedicated) % num_shared,
        ).astype(np.uint16)
        totals = np.maximum(
            np.bincount(symbols, counts, config.padding), _SMOOTHING_COUNT
        )
        return cls(
            config,
            config.initial_weights(totals / totals.sum(), seed),
            symbols,
            np.log(counts / totals[symbols]),
        )

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text. Every text must have at least one token."""
        windows = self.sizes.windows(self.symbols.take(ids), offsets)
        log_probs = [
            ForwardPass(self.sizes, self.weights, batch).log_probabilities()
            for batch in _split_into_batches(windows)
        ]
        return np.add.reduceat(
            np.concatenate(log_probs) + self.log_shares.take(ids), offsets[:-1]
        ) / math.log(10)


def _split_into_batches(windows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(windows, -(-len(windows) // WINDOWS_PER_BATCH))


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"index": vector.nonzero()[0], "value": vector[vector != 0].astype(np.float64)}
    )


def _sum_over_tasks(
    tokens: DataFrame, partition_func: partial, length: int
) -> np.ndarray:
    """Sum the per-partition vectors with a shuffle, so that only the total is collected to the driver."""
    vectors = tokens.select("ids").mapInArrow(
        partition_func, "index long, value double"
    )
    sums = vectors.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(length)
    total[sums["index"].to_numpy()] = sums["value"].to_numpy()
    return total


def _count_ids(dtype: str, vocabulary_size: int, batches: Batches) -> Batches:
    counts = np.zeros(vocabulary_size, np.int64)
    for batch in slice_batches(batches, "ids"):
        counts += np.bincount(
            unpack_binary(batch["ids"], dtype)[0], minlength=vocabulary_size
        )
    yield _to_sparse_batch(counts)


def _learn(model: LanguageModel, dtype: str, rate: float, batches: Batches) -> Batches:
    """Train on one partition and yield the weights scaled by the window count, with that count appended."""
    optimizer = Adam(model.sizes, model.weights, rate)
    rng = np.random.default_rng(0)
    num_windows = 0
    for batch in slice_batches(batches, "ids"):
        ids, offsets = unpack_binary(batch["ids"], dtype)
        windows = model.sizes.windows(model.symbols.take(ids), offsets)
        for batch_indices in _split_into_batches(rng.permutation(len(windows))):
            optimizer.learn(windows[batch_indices])
        num_windows += len(windows)
    yield _to_sparse_batch(
        np.append(optimizer.weights.astype(np.float64), 1) * num_windows
    )


def _tokenize(subwords: Subwords, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        yield batch.drop_columns("text").append_column(
            "ids", pack_binary(*subwords.encode(batch["text"]))
        )


def tokenize(docs: DataFrame, subwords: Subwords) -> DataFrame:
    """Replace ``text`` with binary-packed subword ``ids``, including the EOS token. Null text is treated as empty."""
    docs = docs.drop("ids")
    schema = docs.drop("text").withColumn("ids", lit(None).cast("binary")).schema
    return docs.mapInArrow(partial(_tokenize, subwords), schema)


def train_language_model(
    docs: DataFrame,
    subwords: Subwords,
    held_out: Column,
    config: ModelConfig = ModelConfig(),
    rates: tuple[float, ...] = (0.03, 0.02, 0.01, 0.004),
) -> tuple[LanguageModel, DataFrame]:
    """Train for one epoch on the rows that are not ``held_out``. Return the model and all rows, tokenized.

    Rows are hash-partitioned by ``doc_id`` into one phase per learning rate. Within a phase, each task starts from
    the same weights and trains on its own partition, and the results are averaged, weighted by window count.
    The weights therefore depend slightly on the partitioning. A null ``held_out`` is treated as false, rows are
    not deduplicated, and with no training data the token distribution stays approximately uniform.
    """
    phase = when(held_out, _HELD_OUT_PHASE).otherwise(
        pmod(F.hash("doc_id"), lit(len(rates)))
    )
    tokens = write_and_reread(
        tokenize(docs.withColumn("phase", phase), subwords), "tokens", "phase"
    )
    count_func = partial(_count_ids, subwords.dtype, subwords.vocabulary_size)
    token_counts = _sum_over_tasks(
        tokens.filter(col("phase") != _HELD_OUT_PHASE),
        count_func,
        subwords.vocabulary_size,
    )
    model = LanguageModel.untrained(token_counts, config)
    for phase_index, rate in enumerate(rates):
        train_func = partial(_learn, model, subwords.dtype, rate)
        sums = _sum_over_tasks(
            tokens.filter(col("phase") == phase_index),
            train_func,
            len(model.weights) + 1,
        )
        if sums[-1]:
            model = replace(model, weights=(sums[:-1] / sums[-1]).astype(np.float32))
    return model, tokens.drop("phase")


def _score_batches(model: LanguageModel, dtype: str, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "ids"):
        ids, offsets = unpack_binary(batch["ids"], dtype)
        output_batch = batch.drop_columns("ids").append_column(
            "n_subwords", pa.array(np.diff(offsets))
        )
        yield output_batch.append_column(
            "score", pa.array(model.log10_probabilities(ids, offsets))
        )


def with_scores(
    tokens: DataFrame, model: LanguageModel, subwords: Subwords
) -> DataFrame:
    """Replace ``ids`` from :func:`tokenize` with the token count, ``n_subwords``, and log10 probability, ``score``.

    Every token is scored exactly once regardless of text length, and each row is scored independently. An
    empty text is scored on its EOS token alone.
    """
    tokens = tokens.drop("n_subwords", "score")
    score_cols = {
        "n_subwords": lit(None).cast("long"),
        "score": lit(None).cast("double"),
    }
    return tokens.mapInArrow(
        partial(_score_batches, model, subwords.dtype),
        tokens.drop("ids").withColumns(score_cols).schema,
    )
