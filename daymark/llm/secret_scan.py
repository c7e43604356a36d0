"""Secret detection and redaction: a broad regex finds candidates and a random forest filters out false positives.

Uses only built-in Spark expressions. A scan is a projection with no shuffle.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    crc32,
    desc,
    explode,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from daymark.llm.expressions import let, null_to_empty, with_struct_fields
from daymark.llm.forest import RandomForest, fit_random_forest

CONTEXT_CHARS = 48
REDACTED = "[SECRET]"

# Matches private key blocks, passwords in URLs, JWTs, assigned values, and long tokens that are not plain words.
# Quantifiers are possessive and start at a boundary, so matching takes linear time.
_TOKEN_CHAR_CLASS = "[A-Za-z0-9+/_-]"
CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9])(?:"
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)"
    r"|(?<=:)[^\s:/@]{3,}+(?=@)"
    rf"|(?<!{_TOKEN_CHAR_CLASS})eyJ[\w-]{{8,}}+\.[\w-]{{8,}}+\.[\w-]*+"
    r"""|(?=[^\s"',;]{6})(?<=[=:] {0,2}["']?)(?!//|(?:[\w.-]{0,5}&)?[\w.-]{1,40}+=[^=\s"',;])"""
    r"""(?:[^\s"',;&]{6,}+(?=&\w{1,40}=)|[^\s"',;]*[^\s"',;.)])"""
    rf"|(?<!{_TOKEN_CHAR_CLASS})(?={_TOKEN_CHAR_CLASS}{{16}})(?![A-Z]?[a-z]++(?!{_TOKEN_CHAR_CLASS})){_TOKEN_CHAR_CLASS}++(?:==?(?![\w\"']))?"
    r")"
)

# Credential prefixes used by well-known providers.
_PROVIDER_TOKEN_PATTERN = (
    r"^(?:A[KS]IA[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-\w|AIza|ya29\.|hf_|npm_|SG\."
    r"|eyJ|-----BEGIN)"
)
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|your|xxxx|\*\*\*|change.?me|redacted|placeholder|^[<\[{$%]|getenv|environ"
_SECRET_KEYWORD_PATTERN = (
    r"pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|bearer|basic|credentials?"
)
_BENIGN_KEYWORD_PATTERN = r"commit|revision|sha\d*|md5|hash|checksum|digest|etag|uuid|id|version|build|order|number|public"
_CONFIG_PATH_PATTERN = r"(?i)\.env|config|settings|credential|secret|\.pem"
_TEST_PATH_PATTERN = r"(?i)test|example|sample|fixture|mock|docs?/"

_NGRAM_SIZE = 4
_NGRAM_BUCKETS = 1 << 16
_FEATURE_BINS = 16


@dataclass(frozen=True)
class SecretFilter:
    """A random forest that classifies findings as secrets, and the dictionary used to compute its features."""

    forest: RandomForest
    dictionary: tuple[str, ...]


def frequent_words(docs: DataFrame, limit: int = 2000) -> tuple[str, ...]:
    """Return the most frequent lowercase words of 4 to 20 letters, as a dictionary of the corpus's languages."""
    words = docs.select(explode(split("text", " ")).alias("word")).filter(
        octet_length("word").between(4, 20)
    )
    counts = words.filter(col("word").rlike(r"\A[a-z]++\z")).groupBy("word").count()
    return tuple(
        row.word for row in counts.orderBy(desc("count"), "word").limit(limit).collect()
    )


def _dictionary_coverage(value: Column, dictionary: Sequence[str]) -> Column:
    """Return the fraction of the value's character 4-grams that occur in a dictionary word."""
    known_buckets = bytearray(_NGRAM_BUCKETS)
    for word in map(str.encode, dictionary):
        for start in range(len(word) - _NGRAM_SIZE + 1):
            known_buckets[
                zlib.crc32(word[start : start + _NGRAM_SIZE]) % _NGRAM_BUCKETS
            ] = 1

    def compute_coverage(value_bytes: Column) -> Column:
        def is_known(start: Column) -> Column:
            bucket = crc32(substring(value_bytes, start, _NGRAM_SIZE)) % _NGRAM_BUCKETS
            return substring(
                lit(bytes(known_buckets)), bucket.cast("int") + 1, 1
            ) == lit(b"\x01")

        n_ngrams = greatest(F.length(value_bytes) - _NGRAM_SIZE + 1, lit(1))
        return size(F.filter(sequence(lit(1), n_ngrams), is_known)) / n_ngrams

    return let(lower(value).cast("binary"), compute_coverage)


def finding_features(
    path: Column,
    before: Column,
    value: Column,
    after: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build a finding's feature vector as an array of small integers."""
    length = greatest(F.length(value), lit(1))

    def bin_match_rate(pattern: str) -> Column:
        return ceil(_FEATURE_BINS * regexp_count(value, lit(pattern)) / length)

    features = [
        least(4 * log2(length), lit(40)),
        # Transition rates: between any two character classes, and between letters and digits.
        bin_match_rate(r"[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"),
        bin_match_rate(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        bin_match_rate(r"(.)(?=\1)"),
        bin_match_rate("[0-9]"),
        bin_match_rate("[A-Z]"),
        bin_match_rate("[^A-Za-z0-9]"),
        _FEATURE_BINS * _dictionary_coverage(value, dictionary),
        value.rlike(_PROVIDER_TOKEN_PATTERN),
        value.rlike(_PLACEHOLDER_PATTERN),
        path.rlike(_CONFIG_PATH_PATTERN),
        path.rlike(_TEST_PATH_PATTERN),
        before.rlike(
            rf"(?i)(?:{_SECRET_KEYWORD_PATTERN})(?: is)?\W{{1,5}}$|://[^\s:/]*:$"
        ),
        before.rlike(r"(?i)(?:pass[a-z]*|pwd)\W{1,5}$|://[^\s:/]*:$"),
        before.rlike(
            rf"(?i)(?<![a-z])(?:{_BENIGN_KEYWORD_PATTERN})(?:.key)?\W{{1,5}}$"
        ),
        before.rlike(r"""[=:] *["']?$"""),
        after.rlike(rf"(?i)^\W{{1,5}}(?:{_BENIGN_KEYWORD_PATTERN})(?![a-z])"),
    ]
    return array(*(feature.cast("int") for feature in features))


def train_secret_filter(
    findings: DataFrame, dictionary: Sequence[str], **forest_options
) -> SecretFilter:
    """Train a filter on all labelled findings: ``path``, ``before``, ``value``, ``after`` and the label ``is_secret``.

    Unlabelled findings are dropped, other nulls are treated as empty strings, and duplicate findings add weight.
    """
    input_columns = [
        null_to_empty(name) for name in ("path", "before", "value", "after")
    ]
    examples = findings.filter(col("is_secret").isNotNull()).select(
        xxhash64(*input_columns).alias("id"),
        col("is_secret").alias("label"),
        finding_features(*input_columns, dictionary).alias("features"),
    )
    return SecretFilter(
        fit_random_forest(examples, **forest_options), tuple(dictionary)
    )


def with_findings(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path: str = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """Scan the full ``text`` of each row for secrets; ``path`` names the column that holds its source path.

    Adds ``findings``, every candidate in text order as ``before``, ``value``, ``after``, ``probability`` and
    ``is_secret``, which can be used for retraining once reviewed; and ``redacted``, the text with secrets masked.
    A null text has no findings and stays null, a null path is treated as empty, and rows are scanned independently.
    """
    text = null_to_empty("text")
    source_path = null_to_empty(path)

    def classify(before: Column, value: Column, after: Column) -> Column:
        features = finding_features(
            source_path, before, value, after, secret_filter.dictionary
        )
        context = (before.alias("before"), value.alias("value"), after.alias("after"))

        def apply_threshold(prob: Column) -> Column:
            return struct(
                *context,
                prob.alias("probability"),
                (prob >= min_probability).alias("is_secret"),
            )

        return let(let(features, secret_filter.forest.probability), apply_threshold)

    def scan(candidates: Column, gaps: Column) -> Column:
        def build_finding(value: Column, i: Column) -> Column:
            # The word before a value may itself be a candidate, as in "Authorization: Bearer ...".
            preceding = concat_ws("", get(candidates, i - 1), gaps[i])
            context = array(
                right(preceding, lit(CONTEXT_CHARS)),
                left(gaps[i + 1], lit(CONTEXT_CHARS)),
            )
            return let(context, lambda ctx: classify(ctx[0], value, ctx[1]))

        def build_result(findings: Column) -> Column:
            masked = transform(
                findings,
                lambda finding: when(finding["is_secret"], REDACTED).otherwise(
                    finding["value"]
                ),
            )
            redacted = concat_ws(
                "", zip_with(gaps, masked, lambda gap, value: concat_ws("", gap, value))
            )
            return struct(
                findings.alias("findings"),
                when(col("text").isNotNull(), redacted).alias("redacted"),
            )

        return let(transform(candidates, build_finding), build_result)

    def split_and_scan(candidates: Column) -> Column:
        gaps = when(size(candidates) > 0, split(text, CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return let(gaps, lambda parts: scan(candidates, parts))

    return with_struct_fields(
        docs, let(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), split_and_scan)
    )
