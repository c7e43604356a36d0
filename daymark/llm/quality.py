"""Quality filtering using heuristic text metrics and a likelihood ratio between trusted text and the raw corpus.

Uses only built-in Spark expressions. Fitting shuffles counts and duplicate texts; scoring is a projection.
"""

import math
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    percentile,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from daymark.llm.expressions import WORD, let, null_to_empty, with_struct_fields, words
from daymark.operators.joins import join_bounded_lookup
from daymark.sources.workspace import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Log ratios are stored as integer thousandths of a nat, so summing them introduces no rounding error.
_UNITS_PER_NAT = 1000
# Fraction of high-quality texts allowed to score below the threshold.
_THRESHOLD_QUANTILE = 0.001
# A trusted text is an outlier if it scores this many times as far below the median as the fifth percentile does.
_OUTLIER_SPREADS = 4

Lookup = Callable[[Column], Column]


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratios, in thousandths of a nat, for each hash bucket of unigrams and bigrams.

    ``limit`` is the minimum score, in nats, that a text needs to pass the filter.
    """

    log_ratios: Sequence[int]
    limit: float


def _with_lookup_table(
    values: Sequence[int] | np.ndarray, body: Callable[[Lookup], Column]
) -> Column:
    """Return ``body(lookup)``, where ``lookup`` reads a constant table by index.

    The table is packed into bytes because every task would deserialize an array into objects. Entries are decimal
    digits, so one cast decodes them. :func:`let` wraps the bytes in an array, which keeps them out of plan strings.
    """
    entries = np.asarray(values)
    width = max(len(str(bound)) for bound in (entries.min(), entries.max()))
    packed = entries.astype(f"S{width}").tobytes().replace(b"\0", b" ")

    def lookup(table: Column, index: Column) -> Column:
        return (
            substring(table, index.cast("int") * width + 1, width)
            .cast("string")
            .cast("long")
        )

    return let(lit(packed), lambda table: body(partial(lookup, table)))


def _hash_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda word: xxhash64(word))


def _drop_last(values: Column, count: int) -> Column:
    return F.slice(values, 1, greatest(F.size(values) - count, lit(0)))


def _combine_hashes(earlier: Column, later: Column) -> Column:
    return shiftrightunsigned(earlier, 1).bitwiseXOR(later)


def _extend_ngram_hashes(ngram_hashes: Column, hashes: Column, n: int) -> Column:
    """Compute (n + 1)-gram hashes from the n-gram hashes and the word hashes."""
    next_word_hashes = F.slice(hashes, n + 1, greatest(F.size(hashes) - n, lit(0)))
    return zip_with(_drop_last(ngram_hashes, 1), next_word_hashes, _combine_hashes)


def _with_word_hashes(
    text: Column | str, body: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``body`` to a text's words, unigram hashes and bigram hashes.

    Case and punctuation are preserved because they help identify low-quality text.
    """

    def with_bigrams(tokens: Column, hashes: Column) -> Column:
        return let(
            _extend_ngram_hashes(hashes, hashes, 1), partial(body, tokens, hashes)
        )

    return let(
        words(text),
        lambda tokens: let(_hash_tokens(tokens), partial(with_bigrams, tokens)),
    )


def _bucket(ngram: Column, buckets: int) -> Column:
    """Return the hash modulo ``buckets``, using a bit mask to avoid division for powers of two."""
    is_power_of_two = buckets.bit_count() == 1
    return (
        ngram.bitwiseAND(buckets - 1) if is_power_of_two else pmod(ngram, lit(buckets))
    ).cast("int")


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(array_distinct(values))


def _deduplicate_texts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return one row per distinct ``text``, with ``trusted`` true if any copy is trusted and null otherwise.

    Only texts that share a hash with another row are shuffled and compared.
    """
    ids = checkpoint(
        trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    )
    flagged = join_bounded_lookup(
        docs.select("doc_id", "text"), ids, ["doc_id"], ids.count()
    )
    digest = xxhash64("text").alias("digest")
    dup_hashes = checkpoint(docs.groupBy(digest).count().filter(col("count") > 1))
    texts = join_bounded_lookup(
        flagged.select("text", "trusted", digest),
        dup_hashes,
        ["digest"],
        dup_hashes.count(),
    )
    deduplicated = (
        texts.filter(col("count").isNotNull())
        .groupBy("text")
        .agg(F.max("trusted").alias("trusted"))
    )
    return (
        texts.filter(col("count").isNull())
        .select("text", "trusted")
        .unionByName(deduplicated)
    )


def fit_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, buckets: int = 1 << 20, prior: float = 2.0
) -> QualityModel:
    """Fit n-gram log ratios and a score threshold by comparing the documents in ``trusted_ids`` with all ``docs``.

    ``trusted_ids`` is joined on ``doc_id``. Texts are deduplicated, so exact duplicates do not affect the result.
    With too few ``buckets``, rare low-quality n-grams are outweighed by the high-quality ones they collide with.

    Both multinomials are smoothed in the same proportion, equivalent to ``prior`` trusted n-grams per bucket, so a
    bucket with few observations has a log ratio near 0. With no trusted words, every log ratio is 0.
    """
    texts = _deduplicate_texts(docs, trusted_ids)
    # Explode in a separate step so Spark can compile it together with the aggregation.
    hashed = texts.select(
        "trusted",
        _with_word_hashes("text", lambda _, *arrays: concat(*arrays)).alias("ngrams"),
    )
    ngrams = hashed.select("trusted", explode_outer("ngrams").alias("ngram")).filter(
        col("ngram").isNotNull()
    )
    by_bucket = ngrams.groupBy(_bucket(col("ngram"), buckets))
    counts = by_bucket.agg(F.count("trusted"), F.count("*")).toArrow()
    bucket_ids, *totals = (column.to_numpy() for column in counts.columns)
    trusted_counts, raw_counts = np.zeros((2, buckets), np.int64)
    trusted_counts[bucket_ids], raw_counts[bucket_ids] = totals
    expected = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1)) + prior
    log_ratios = np.rint(
        _UNITS_PER_NAT * np.log((trusted_counts + prior) / expected)
    ).astype(np.intc)
    scores = _held_out_scores(
        texts.filter("trusted"), trusted_counts, raw_counts, prior
    )
    return QualityModel(
        array("i", log_ratios.tobytes()), _compute_score_threshold(checkpoint(scores))
    )


def _held_out_scores(
    texts: DataFrame, trusted_counts: np.ndarray, raw_counts: np.ndarray, prior: float
) -> DataFrame:
    """Compute each trusted text's leave-one-out ``score``, as if it were untrusted; null if it fails a base rule."""
    trusted_total = int(trusted_counts.sum())
    raw_total = max(int(raw_counts.sum()), 1)

    def mean_log_ratio(
        lookup_trusted: Lookup, lookup_raw: Lookup, sorted_buckets: Column
    ) -> Column:
        size = F.size(sorted_buckets)

        def score_run(starts: Column, start: Column, i: Column) -> Column:
            bucket = sorted_buckets[start]
            run_length = coalesce(get(starts, i + 1), size) - start
            expected = lookup_raw(bucket) * ((trusted_total - size) / raw_total) + prior
            return run_length * log(
                (lookup_trusted(bucket) - run_length + prior) / expected
            )

        run_starts = F.filter(
            sequence(lit(0), size - 1),
            lambda i: ~sorted_buckets[i].eqNullSafe(get(sorted_buckets, i - 1)),
        )
        run_scores = let(
            run_starts,
            lambda starts: transform(
                starts, lambda start, i: score_run(starts, start, i)
            ),
        )
        return (
            aggregate(run_scores, lit(0.0), lambda acc, run_score: acc + run_score)
            / size
        )

    def score_buckets(sorted_buckets: Column) -> Column:
        return _with_lookup_table(
            trusted_counts,
            lambda lookup: _with_lookup_table(
                raw_counts,
                partial(mean_log_ratio, lookup, sorted_buckets=sorted_buckets),
            ),
        )

    def score_text(tokens: Column, hashes: Column, pairs: Column) -> Column:
        sorted_buckets = sort_array(
            transform(
                concat(hashes, pairs), lambda ngram: _bucket(ngram, len(raw_counts))
            )
        )
        # Each duplicate trigram accounts for at most six words. This upper bound usually avoids the exact count.
        max_repeat_words = (
            let(_extend_ngram_hashes(pairs, hashes, 2), _count_duplicates).cast("long")
            * 6
        )
        n_words = F.size(tokens)
        failed = _fails_base_rules(n_words, max_repeat_words) & _fails_base_rules(
            n_words, _count_repeat_words(tokens, hashes, pairs)
        )
        return when(~failed, let(sorted_buckets, score_buckets))

    scores = _with_word_hashes("text", score_text)
    # Rounding bounds the number of distinct scores, which limits the memory needed for exact percentiles.
    return texts.select(F.round(scores, 3).alias("score"))


def _compute_score_threshold(held_out: DataFrame) -> float:
    """Return a low quantile of the held-out scores, or negative infinity if there are none.

    Outliers, such as mislabelled low-quality texts, are excluded because they would let all low-quality text pass.
    Small samples estimate the lower tail poorly, so the threshold is lowered by one nat divided by the sample size.
    """
    p5, median = held_out.agg(percentile("score", 0.05), F.median("score")).first()
    if median is None:
        return -math.inf
    inliers = held_out.filter(col("score") >= median - _OUTLIER_SPREADS * (median - p5))
    quantile, count = inliers.agg(
        percentile("score", _THRESHOLD_QUANTILE), F.count("*")
    ).first()
    return quantile - 1 / count


def _mean_log_ratio(ngrams: Column, model: QualityModel) -> Column:
    zero = lit(0).cast("long")
    buckets = len(model.log_ratios)

    def sum_log_ratios(lookup: Lookup) -> Column:
        return aggregate(
            ngrams, zero, lambda acc, ngram: acc + lookup(_bucket(ngram, buckets))
        )

    return (
        _with_lookup_table(model.log_ratios, sum_log_ratios)
        / greatest(F.size(ngrams), lit(1))
        / _UNITS_PER_NAT
    )


def _filter_repeated(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. The key must be the values' leading sort key."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, i: (key(value) == key(get(ordered, i - 1)))
            | (key(value) == key(get(ordered, i + 1))),
        )

    return let(sort_array(values), keep_duplicates)


def _count_repeat_words(tokens: Column, hashes: Column, pairs: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Candidates are found by sorting packed (hash, position) integers, then compared by text to rule out collisions.
    """

    def pack_hash_and_position(trigram_hash: Column, i: Column) -> Column:
        return shiftleft(trigram_hash, 32).bitwiseOR(i)

    def resolve_trigram(candidate: Column) -> Column:
        position = candidate.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            array_join(F.slice(tokens, position + 1, 3), " ").alias("words"),
            position.alias("position"),
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(3))
        )
        return aggregate(
            new_word_counts, lit(0).cast("long"), lambda acc, count: acc + count
        )

    def pair_if_same_hash(earlier: Column, later: Column) -> Column:
        return when(
            shiftright(earlier.bitwiseXOR(later), 32) == 0, F.array(earlier, later)
        )

    def find_hash_matches(ordered: Column) -> Column:
        matches = zip_with(
            _drop_last(ordered, 1),
            F.slice(ordered, 2, F.size(ordered)),
            pair_if_same_hash,
        )
        flattened = flatten(F.filter(matches, lambda pair: pair.isNotNull()))
        return let(
            flattened,
            lambda items: F.filter(
                items, lambda value, i: ~value.eqNullSafe(get(items, i - 1))
            ),
        )

    candidates = let(
        sort_array(
            transform(_extend_ngram_hashes(pairs, hashes, 2), pack_hash_and_position)
        ),
        find_hash_matches,
    )
    repeated_trigrams = _filter_repeated(
        transform(candidates, resolve_trigram), lambda trigram: trigram["words"]
    )
    return let(sort_array(repeated_trigrams["position"]), count_covered_words)


def _fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words.cast("long")
    )


def _compute_metrics(
    model: QualityModel, text: Column, tokens: Column, hashes: Column, pairs: Column
) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeat_words(tokens, hashes, pairs),
    }
    score = let(concat(hashes, pairs), partial(_mean_log_ratio, model=model)).alias(
        "quality_score"
    )
    return struct(
        *(count.cast("long").alias(name) for name, count in counts.items()), score
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality metrics and filter flags computed from the full ``text`` of each row.

    Adds ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``; ``n_dup_lines``, the number
    of lines that contain a word and duplicate an earlier line; ``n_repeat_words``, the number of words in repeated
    trigrams; and ``quality_score``, the mean log-likelihood ratio of the text's n-grams in nats. ``base_failed``
    flags texts with fewer than 50 words or with more than half of them repeated. ``kept`` flags the remaining texts
    that score at or above the model's threshold.

    Null or empty texts get 0 for every metric and fail. Rows are scored independently, so duplicates get equal results.
    """
    text = null_to_empty("text")
    metrics = _with_word_hashes(text, partial(_compute_metrics, model, text))
    failed = _fails_base_rules(col("n_words"), col("n_repeat_words"))
    flags = {
        "base_failed": failed,
        "kept": ~failed & (col("quality_score") >= model.limit),
    }
    return with_struct_fields(docs, metrics).withColumns(flags)
