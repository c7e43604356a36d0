"""Test the attention model against a reference implementation and held-out text, and the unigram model against SQL."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daymark.llm import queries, word_model
from daymark.llm.attention import Adam, ModelConfig, ForwardPass
from daymark.llm.language_model import LanguageModel, train_language_model, with_scores
from daymark.llm.queries_sql import WORD_SCORES_SQL
from daymark.llm.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import INVALID_KEY_DOCUMENTS, create_dataframe, run_sql

SMALL_ARCHITECTURE = ModelConfig(width=6, window=7, stride=3, branching=4)


@pytest.fixture
def model():
    """Return a model with a 30-token vocabulary and random double-precision weights."""
    untrained = LanguageModel.untrained(np.arange(30.0), SMALL_ARCHITECTURE)
    return replace(
        untrained,
        weights=np.random.default_rng(1).normal(0, 0.7, len(untrained.weights)),
    )


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def naive_log10_probability(model, token_ids):
    weights = SMALL_ARCHITECTURE.named(model.weights)
    pad_length = SMALL_ARCHITECTURE.window - SMALL_ARCHITECTURE.stride + 1
    log_prob = 0.0
    symbols = [SMALL_ARCHITECTURE.padding] * pad_length + model.symbols[
        token_ids
    ].tolist()
    for pos, token_id in enumerate(token_ids):
        context = weights["embedding"][
            symbols[pos - pos % SMALL_ARCHITECTURE.stride : pos + pad_length]
        ]
        attention_logits = (
            context @ (context[-1] @ weights["query_key"])
            + weights["position"][pos % SMALL_ARCHITECTURE.stride, : len(context)]
        )
        hidden = np.tanh(
            context[-1] + softmax(attention_logits) @ context @ weights["value"]
        )
        hidden[0] = 1
        member_id, class_id = divmod(
            symbols[pos + pad_length], SMALL_ARCHITECTURE.branching
        )
        prob = (
            softmax(hidden @ weights["classes"])[class_id]
            * softmax(hidden @ weights["members"][class_id])[member_id]
        )
        log_prob += np.log10(prob * np.exp(model.log_shares[token_id]))
    return log_prob


def test_batched_scores_match_naive_causal_attention(model):
    sequences = [
        np.random.default_rng(length).integers(0, 30, length)
        for length in (1, 3, 4, 6, 2, 500)
    ]
    scores = model.log10_probabilities(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    np.testing.assert_allclose(
        scores, [naive_log10_probability(model, token_ids) for token_ids in sequences]
    )


def test_sequence_probabilities_sum_to_one(model):
    pairs = np.array([(first, second) for first in range(30) for second in range(30)])
    assert (
        10 ** model.log10_probabilities(pairs.ravel(), np.arange(0, pairs.size + 1, 2))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(model):
    windows = SMALL_ARCHITECTURE.windows(
        model.symbols[np.random.default_rng(2).integers(0, 30, 40)],
        np.array([0, 14, 40]),
    )

    def compute_loss(weights):
        return (
            -ForwardPass(SMALL_ARCHITECTURE, weights, windows).log_probabilities().sum()
        )

    steps = np.eye(len(model.weights)) * 1e-6
    numerical_gradient = [
        (compute_loss(model.weights + step) - compute_loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        ForwardPass(SMALL_ARCHITECTURE, model.weights, windows).gradient(),
        numerical_gradient,
        atol=1e-5,
    )


def test_model_learns_to_attend_three_positions_back():
    config = ModelConfig(width=16, window=8, stride=4, branching=3)
    rng = np.random.default_rng(0)

    def generate_periodic_windows():
        return config.windows(
            np.tile(rng.integers(0, 9, (20, 3)), 8).ravel(), np.arange(0, 481, 24)
        )

    optimizer = Adam(
        config, config.initial_weights(np.full(9, 1 / 9), seed=0), rate=0.03
    )
    for _ in range(300):
        optimizer.learn(generate_periodic_windows())
    log_probs = (
        ForwardPass(config, optimizer.weights, generate_periodic_windows())
        .log_probabilities()
        .reshape(20, 24)
    )
    assert log_probs[:, 3:].mean() > -0.2 and log_probs[:, :3].mean() < -2


def test_trained_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, subwords
):
    is_held_out = col("doc_id") % 10 == 0
    model, tokens_df = train_language_model(
        read_table(spark, sample_dir, "documents"), subwords, is_held_out
    )
    total_score, token_count = (
        with_scores(tokens_df.filter(is_held_out), model, subwords)
        .agg(F.sum("score"), F.sum("n_subwords"))
        .first()
    )
    token_ids = np.frombuffer(
        b"".join(row.ids for row in tokens_df.filter(is_held_out).collect()),
        subwords.dtype,
    )
    assert (
        token_count == len(token_ids)
        and total_score / token_count
        > np.log10(np.bincount(token_ids)[token_ids] / token_count).mean() + 0.3
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_word_scores_match_reference_sql(spark, request, monkeypatch, tables):
    monkeypatch.setattr(word_model, "BROADCAST_WORDS", 300)
    data_dir = request.getfixturevalue(tables)
    scores = queries.attention_scores(spark, data_dir).toArrow()
    folds = pa.table(
        {
            "doc_id": range(1000),
            "held_out": [zlib.crc32(b"%d" % n) % 10 == 0 for n in range(1000)],
        }
    )
    assert_same_rows(
        scores.drop_columns(["score", "n_subwords"]),
        run_sql(WORD_SCORES_SQL, data_dir, folds=folds),
    )
    assert all(-np.inf < score < 0 for score in scores["score"].to_pylist())


def test_scores_invalid_key_rows_with_empty_training_set(spark, subwords):
    docs_df = create_dataframe(spark, INVALID_KEY_DOCUMENTS)
    model, tokens_df = train_language_model(
        docs_df, subwords, held_out=lit(True), rates=(0.01,)
    )
    attention_rows = with_scores(tokens_df, model, subwords).collect()
    assert len(attention_rows) == 6 and all(
        -6 < row.score / row.n_subwords < -3 and row.word == "other"
        for row in attention_rows
    )
    unigram_rows = word_model.with_word_scores(
        docs_df, word_model.fit_unigram_model(docs_df.limit(0))
    ).collect()
    assert sorted(
        (row.n_tokens, row.n_known, row.base_score) for row in unigram_rows
    ) == [(1, 0, 0), *[(61, 0, 0)] * 5]


def test_vocabulary_is_not_reindexed_per_slice(spark, monkeypatch):
    value_set_sizes = []
    original_index_in = word_model.pc.index_in

    def spy_index_in(values, value_set):
        value_set_sizes.append(len(value_set))
        return original_index_in(values, value_set)

    monkeypatch.setattr(word_model.pc, "index_in", spy_index_in)
    broadcast_vocab = spark.sparkContext.broadcast(
        pa.table({"word": [f"w{n}" for n in range(1000)], "count": range(1, 1001)})
    )
    [scored_batch] = word_model._score_frequent(
        broadcast_vocab, "found", [pa.record_batch({"text": ["W0 new w999 w0", None]})]
    )
    assert scored_batch["found"].to_pylist() == [
        {"n": 4, "gain": pytest.approx(np.log10(11 * 10001 * 11)), "rare": ["new"]},
        {"n": 0, "gain": 0, "rare": []},
    ]
    assert value_set_sizes == [3]
