"""Test text metrics against reference SQL, and quality predictions against held-out labels."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_if,
    expr,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from daymark.llm import queries
from daymark.llm.quality import QualityModel, fit_quality_model, with_quality
from daymark.llm.queries_sql import TEXT_MEASURES_SQL
from daymark.llm.tables import read_table
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    INVALID_KEY_DOCUMENTS,
    create_dataframe,
    get_executed_plan,
    generate_text,
    run_sql,
)

# In the sample data, junk documents have symbols after or between words, while high-quality ones have almost none.
JUNK_CONDITION = "n_symbols > 0.3 * n_words"
SYMBOL_JUNK_PATTERN = r"([#*$%&])\1\1 \S+([#*$%&])\2\2 "


def count_misclassifications(docs_df, model) -> tuple[int, int]:
    """Count junk documents kept and good documents dropped, among those that pass the heuristic rules."""
    scored_df = with_quality(docs_df, model).filter("NOT base_failed")
    is_junk = expr(JUNK_CONDITION)
    is_kept = col("kept")
    return tuple(
        scored_df.agg(
            count_if(is_junk & is_kept), count_if(~is_junk & ~is_kept)
        ).first()
    )


def with_duplicates(docs_df, text_col):
    """Append synthetic unlabeled rows built from `text_col` so that they make up a third of the result."""
    duplicates_df = docs_df.sparkSession.range(docs_df.count() // 2).select(
        (-1 - col("id")).alias("doc_id"), text_col.alias("text")
    )
    return docs_df.select("doc_id", "text").unionByName(duplicates_df)


def get_first_long_text(docs_df) -> str:
    return docs_df.filter(length("text") > 3000).orderBy("doc_id").first().text


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_text_metrics_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    results = queries.quality_verdicts(spark, data_dir).toArrow()
    assert_same_rows(
        results.drop_columns(["kept", "quality_score"]),
        run_sql(TEXT_MEASURES_SQL, data_dir),
    )
    assert not any(row["kept"] and row["base_failed"] for row in results.to_pylist())


def test_keeps_held_out_good_documents_and_drops_junk(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    is_held_out = col("doc_id") % 4 == 0
    model = fit_quality_model(
        docs_df, queries.read_trusted_ids(spark, sample_dir).filter(~is_held_out)
    )
    labels_df = read_table(spark, sample_dir, "labels").filter(
        is_held_out | (col("quality") == 0)
    )
    scored_df = (
        with_quality(docs_df, model).filter("NOT base_failed").join(labels_df, "doc_id")
    )
    retention_by_label = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] > 0.98 and retention_by_label[0] < 0.1


@pytest.mark.parametrize(
    "kind", ["quality = 0", "quality = 1 AND toxic = 1", "quality = 1 AND toxic = 0"]
)
def test_exact_duplicates_do_not_change_model(spark, sample_dir, kind):
    docs_df = read_table(spark, sample_dir, "documents")
    trusted_df = queries.read_trusted_ids(spark, sample_dir)
    text = get_first_long_text(
        docs_df.join(read_table(spark, sample_dir, "labels").filter(kind), "doc_id")
    )
    is_unchanged = fit_quality_model(
        with_duplicates(docs_df, lit(text)), trusted_df
    ) == fit_quality_model(docs_df, trusted_df)
    assert is_unchanged


def test_near_duplicate_junk_does_not_increase_retained_junk(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    trusted_df = queries.read_trusted_ids(spark, sample_dir)
    text = get_first_long_text(docs_df.filter(col("text").rlike(SYMBOL_JUNK_PATTERN)))
    augmented_df = with_duplicates(docs_df, concat_ws(" ", lit(text), col("id")))
    junk_kept, good_dropped = count_misclassifications(
        augmented_df, fit_quality_model(augmented_df, trusted_df)
    )
    assert (
        junk_kept
        <= count_misclassifications(docs_df, fit_quality_model(docs_df, trusted_df))[0]
        and good_dropped < 0.02 * docs_df.count()
    )


def test_drops_junk_that_is_rare_in_every_language(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df, is_junk = read_table(spark, data_dir, "documents"), col("text").rlike(
        SYMBOL_JUNK_PATTERN
    )
    ranked_junk_df = docs_df.filter(is_junk).withColumn(
        "n", row_number().over(Window.partitionBy("lang").orderBy("doc_id"))
    )
    docs_df = (
        docs_df.filter(~is_junk)
        .union(ranked_junk_df.filter("n % 10 = 1").drop("n"))
        .repartition(8)
        .localCheckpoint()
    )
    assert all(
        0 < junk_rate < 0.01
        for _, junk_rate in docs_df.groupBy("lang")
        .agg(avg(is_junk.cast("int")))
        .collect()
    )
    junk_kept, good_dropped = count_misclassifications(
        docs_df, fit_quality_model(docs_df, queries.read_trusted_ids(spark, data_dir))
    )
    assert junk_kept == 0 and good_dropped < 0.002 * docs_df.count()


def test_threshold_is_derived_from_leave_one_out_scores(spark):
    docs_df = create_dataframe(
        spark,
        [(doc_id, generate_text(doc_id, 40 + 30 * doc_id)) for doc_id in range(6)],
    )

    def fit(doc_ids):
        return fit_quality_model(
            docs_df,
            create_dataframe(spark, [(doc_id,) for doc_id in doc_ids], "labels"),
            buckets=256,
        )

    # Document 0 is too short to affect the threshold.
    trusted_ids = {0, 1, 2, 3}
    scores = [
        with_quality(docs_df.filter(f"doc_id = {n}"), fit(trusted_ids - {n}))
        .first()
        .quality_score
        for n in (1, 2, 3)
    ]
    assert fit(trusted_ids).limit == pytest.approx(
        np.quantile(scores, 0.001) - 1 / 3, abs=0.002
    )


def test_drops_symbol_junk_and_keeps_good_documents_in_small_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = with_quality(
        docs_df, fit_quality_model(docs_df, queries.read_trusted_ids(spark, data_dir))
    )
    dropped_df = scored_df.filter("NOT base_failed AND NOT kept").select(
        expr(JUNK_CONDITION), col("text").rlike(SYMBOL_JUNK_PATTERN)
    )
    is_junk, is_symbol_junk = zip(*dropped_df.collect())
    assert all(is_junk) and any(is_symbol_junk)


def test_falls_back_to_heuristic_rules_without_trusted_documents(spark):
    docs_df = create_dataframe(spark, INVALID_KEY_DOCUMENTS)
    scored_df = with_quality(
        docs_df,
        fit_quality_model(docs_df, create_dataframe(spark, [], "labels"), buckets=64),
    )
    assert collect_sorted_rows(
        scored_df, "doc_id", "n_words", "quality_score", "kept", "word"
    ) == [
        *[(77, 60, 0, True, "other")] * 4,
        (None, 0, 0, False, "other"),
        (None, 60, 0, True, "other"),
    ]


def test_filter_computes_metrics_once_without_shuffle_or_python_udfs(spark, odd_dir):
    plan = get_executed_plan(
        with_quality(
            read_table(spark, odd_dir, "documents"), QualityModel((0, 1), 0.0)
        ).filter("kept")
    )
    assert plan.count("array_distinct") == 1
    assert not [
        operator for operator in ("Exchange", "Python", "Arrow") if operator in plan
    ]


@pytest.mark.parametrize("ratios", [(-12345, 0, 7), (-1, 20, -300, 4000)])
def test_ratios_of_any_length_decode_exactly_without_base_conversion(spark, ratios):
    docs_df = create_dataframe(
        spark, [(doc_id, f"word{doc_id}") for doc_id in range(40)]
    )
    scored_df = with_quality(docs_df, QualityModel(ratios, 0.0))
    bucket_scores_df = scored_df.select(
        pmod(xxhash64("text"), lit(len(ratios))).alias("bucket"), "quality_score"
    )
    assert collect_sorted_rows(bucket_scores_df.distinct()) == [
        (bucket, ratio / 1000) for bucket, ratio in enumerate(ratios)
    ]
    assert "conv(" not in get_executed_plan(scored_df)
