"""Test the output of each pipeline stage, and that queries handle empty tables."""

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from daymark.llm import (
    extraction,
    language_model,
    near_duplicates,
    neighbors,
    packing,
    queries,
    training_order,
)
from daymark.llm.secret_scan import REDACTED
from daymark.llm.tables import SCHEMAS
from daymark.llm.tokens import Subwords
from daymark.llm.warc_source import WarcSource
from daymark.sources.workspace import write_and_reread
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    INVALID_KEY_DOCUMENTS,
    create_dataframe,
    generate_text,
    write_table,
)

# Fake password, used only for testing.
TEXT_WITH_SECRET = (
    f"{generate_text(7, 40)} password=4f9a1c7e02b8d635aa {generate_text(8, 40)}"
)


def test_each_stage_processes_previous_stage_output(spark, odd_dir, plain_ids):
    docs_df = create_dataframe(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            *INVALID_KEY_DOCUMENTS,
            (90, TEXT_WITH_SECRET, "en", "B", len(TEXT_WITH_SECRET)),
        ],
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = write_and_reread(stage(spark, docs_df, odd_dir), name)
        stage_outputs[name] = docs_df.collect()
        if stage is not corpus_pipeline.pack_sequences:
            assert tuple(docs_df.columns) == corpus_pipeline.COLUMNS
            docs_df = create_dataframe(spark, stage_outputs[name])
    filtered, deduplicated, redacted, mixed, packed = stage_outputs.values()

    assert Counter(row.doc_id for row in filtered) == Counter(
        [9, 10, 11, 12, None, 77, 77, 77, 77, 90]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter([9, 10, None, 77, 90])
    (redacted_row,) = set(redacted) - set(deduplicated)
    assert (
        len(redacted) == 5
        and f" password={REDACTED} " in redacted_row.text
        and redacted_row.n_chars == len(redacted_row.text)
    )
    assert set(mixed) <= set(redacted) and mixed.count(redacted_row) == 3
    assert sum(chunk.length for chunk in packed) == sum(
        len(plain_ids(row.text)) for row in mixed
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.training_shards,
        queries.nearest_vectors,
        queries.attention_scores,
        queries.source_mix,
        queries.secret_findings,
        queries.packed_pieces,
        queries.archived_pages,
        queries.main_texts,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    for table_name in SCHEMAS:
        write_table(tmp_path, table_name, [])
    assert query(spark, str(tmp_path)).collect() == []


def test_task_code_unpickles_without_importing_package(tmp_path):
    tasks = [
        Subwords,
        WarcSource,
        extraction._extract,
        language_model._learn,
        near_duplicates._confirm,
    ]
    tasks += [
        near_duplicates._sketch,
        neighbors._search_tile,
        packing._cut,
        training_order._write_shard,
    ]
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'daymark' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(tasks),
        cwd=tmp_path,
        check=True,
    )
