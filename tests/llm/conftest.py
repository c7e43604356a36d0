"""Fixtures with small corpora for the corpus operator tests. All text is synthetic."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from daymark.llm.queries import default_subwords
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_table


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory containing the edge-case documents and labels for some of them."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    write_table(data_dir, "documents", EDGE_CASE_DOCUMENTS)
    write_table(
        data_dir,
        "labels",
        [
            (12, 1, 0),
            (12, 1, 0),
            (13, 1, None),
            (3, None, None),
            (None, 1, 0),
            (999, 1, 0),
        ],
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def subwords(spark):
    return default_subwords(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes text directly with the tokenizer and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
