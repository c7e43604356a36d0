"""Test that word-by-word tokenization produces the same token IDs as the reference tokenizer."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from daymark.llm import tokens
from tests.llm.corpus import EDGE_CASE_TEXTS

FRAGMENTS = [
    *"aAzßÉµª×'s.,!#&<|>1 \t\n\r\x0b\x1c\xa0́ ΣİJ̌🙂",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
texts = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)


def assert_same_token_ids(subword_tokenizer, reference_tokenizer, batch):
    token_ids, offsets = subword_tokenizer.encode(
        pa.array(["skipped", *batch], pa.string())[1:]
    )
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in batch
    ]
    assert [
        sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_for_arbitrary_text_under_cache_pressure(
    spark, monkeypatch, file
):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 20_000)
    subword_tokenizer = tokens.Subwords(spark, file, end_id=1)
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], file))
    )

    @given(texts)
    @example(EDGE_CASE_TEXTS)
    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    def check_batch(batch):
        assert_same_token_ids(subword_tokenizer, reference_tokenizer, batch)

    check_batch()


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    reference_tokenizer.save(str(tmp_path / "prefixed.json"))
    assert_same_token_ids(
        tokens.Subwords(spark, "prefixed.json", 1, folder=str(tmp_path)),
        reference_tokenizer,
        EDGE_CASE_TEXTS,
    )
