"""Encode full texts as subword ids using a ``tokenizers`` file."""

import os
import string
from operator import methodcaller
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from daymark.llm.batches import pack_binary, unpack_binary

# Per-worker memory budget for the word-to-ids cache, and the overhead of each entry.
CACHE_BYTES = 256 << 20
_ENTRY_BYTES = 130

_LETTERS = "".join(
    letter for letter in map(chr, range(256)) if letter.isupper() or letter.islower()
)
_PROBE = "It's  a\ttest:\n\n Ünïcode, e\u0301 12.5%! x\xa0 y \u2003z...\r\n(end.) <|endoftext|> ΟΔΟΣ.\nLast done.\n"


def _byte_pair_mask(first: bytes, second: bytes) -> np.ndarray:
    """Build a lookup table, indexed by little-endian byte pair, marking the pairs in ``first`` x ``second``."""
    return np.outer(
        *(np.isin(np.arange(256), list(byte_set)) for byte_set in (second, first))
    ).ravel()


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of definite word starts, with one entry per byte offset, including the end offset."""
    is_start = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        pairs, punctuation = (
            np.ndarray(len(data) - 1, "<u2", data, strides=1),
            b".,;:!?*#$%&",
        )
        ends_word = _byte_pair_mask(
            bytes(range(ord("!"), ord("~") + 1)), string.whitespace.encode()
        )
        is_start[1:-1] = (
            ends_word | _byte_pair_mask(string.ascii_letters.encode(), punctuation)
        ).take(pairs)
        is_start[:-2] |= (
            (data[:-1] == ord(" ")) & (data[1:] >= ord("!")) & (data[1:] <= ord("~"))
        )
        # Accented Latin-1 letters share the same UTF-8 lead byte.
        accents = bytes(letter.encode()[1] for letter in _LETTERS if letter >= "À")
        accented = np.flatnonzero(data[:-2] == "À".encode()[0])
        is_start[accented + 2] |= _byte_pair_mask(
            accents, punctuation + string.whitespace.encode()
        )[pairs[accented + 1]]
    return is_start


class Subwords:
    """A tokenizer for use in Spark tasks. Appends ``end_id`` to every text and treats null texts as empty.

    ``file`` is an absolute path, or relative to ``folder`` (default: ``TOKENIZER_DIR``). It is read once and
    broadcast. Texts are split at boundaries that no subword can span, and each worker caches the ids of the words
    it tokenizes. If the tokenizer's subwords do span those boundaries, texts are encoded without splitting.
    """

    def __init__(
        self, spark: SparkSession, file: str, end_id: int, folder: str | None = None
    ) -> None:
        definition = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), file
        ).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        self.end_id = end_id
        self.vocabulary_size = max(tokenizer.get_vocab_size(), end_id + 1)
        self.dtype = "<u2" if self.vocabulary_size <= 1 << 16 else "<u4"
        self._by_word = True
        probe_ids = self._encode(pa.array([_PROBE]), _WordCache(tokenizer, self.dtype))[
            0
        ]
        self._by_word = (
            probe_ids.tolist() == tokenizer.encode(_PROBE, add_special_tokens=False).ids
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        # Workers reuse broadcast values across tasks, so a cache stored in one is reused too.
        worker_state = self._shared.value
        if "cache" not in worker_state:
            worker_state["cache"] = _WordCache(
                _load_tokenizer(worker_state["definition"]), self.dtype
            )
        ids, offsets = self._encode(texts.fill_null(""), worker_state["cache"])
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode(
        self, texts: pa.Array, cache: "_WordCache"
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack_binary(texts, np.uint8)
        is_start = (
            _word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = pack_binary(data, word_offsets).dictionary_encode()
        ids, id_offsets = unpack_binary(
            cache.ids_of(words.dictionary).take(words.indices), self.dtype
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map Latin letters and leading whitespace that do not split a word to their normalized, pre-tokenized forms."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    added_tokens = [
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if pre_tokenize("aa") != ["aa"] or any(
        not content.strip(_LETTERS) for content in added_tokens
    ):
        return {}
    letter_map = {
        letter: parts[0][1:-1]
        for letter in _LETTERS
        if len(parts := pre_tokenize(f"a{letter}a")) == 1
    }
    return letter_map | {
        char: parts[0][:-1]
        for char in " \n"
        if len(parts := pre_tokenize(f"{char}a")) == 1
    }


class _WordCache:
    """Per-worker cache of token ids by word. When full, it evicts the newer half, which holds the rarer words."""

    def __init__(self, tokenizer: Tokenizer, dtype: str) -> None:
        self._tokenizer, self._dtype = tokenizer, dtype
        char_map = _spellings(tokenizer)
        whitespace, letters = (
            "".join(filter(predicate, char_map))
            for predicate in (str.isspace, str.isalpha)
        )
        self._plain_word = (
            f"^[{whitespace}{letters}]?[{letters}]+$" if letters else "^$"
        )
        self._spellings = str.maketrans(char_map)
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._bytes > CACHE_BYTES:
            while self._bytes > CACHE_BYTES // 2:
                self._bytes -= _ENTRY_BYTES + sum(map(len, self._known.popitem()))
        words = distinct_words.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.get, words)), pa.large_binary())
        if not ids.null_count:
            return ids
        is_miss = ids.is_null()
        new_ids = self._tokenize(new_words := distinct_words.filter(is_miss))
        self._known.update(
            zip(
                words[is_miss.to_numpy(zero_copy_only=False)],
                new_ids.to_numpy(zero_copy_only=False),
            )
        )
        self._bytes += (
            _ENTRY_BYTES * len(new_words)
            + new_words.total_values_length
            + new_ids.total_values_length
        )
        return pc.replace_with_mask(ids, is_miss, new_ids.cast(ids.type))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words. Letter-only words skip normalization and pre-tokenization, which cost more than the model."""
        is_plain = pc.match_substring_regex(words.view(pa.string()), self._plain_word)
        plain_words = (
            words.filter(is_plain).view(pa.string()).to_numpy(zero_copy_only=False)
        )
        ids, offsets = [], [0]
        for tokens in map(
            self._tokenizer.model.tokenize,
            map(methodcaller("translate", self._spellings), plain_words),
        ):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        for word in words.filter(pc.invert(is_plain)).to_pylist():
            ids += self._tokenizer.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids
            offsets.append(len(ids))
        processing_order = np.argsort(
            ~is_plain.to_numpy(zero_copy_only=False), kind="stable"
        )
        return pack_binary(np.array(ids, self._dtype), np.array(offsets)).take(
            np.argsort(processing_order)
        )
