"""Main text extraction from web pages, using boosted trees to classify DOM nodes."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from daymark.llm.batches import (
    Batches,
    segment_ids,
    pack_rows,
    mix64,
    slice_batches,
    unpack_binary,
)
from daymark.llm.boosting import BoostedTrees, fit_boosted_trees
from daymark.llm.dom import DomTrees
from daymark.llm.node_features import node_features
from daymark.sources.workspace import checkpoint

# Keep slices small: HTML can be almost all tags, and a parsed node takes far more memory than its tag.
_SLICE_BYTES = 1 << 20


def _extract_labelled_nodes(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html", _SLICE_BYTES):
        pages = batch["html"].fill_null("").to_pylist()
        trees = DomTrees(pages)
        page_ids = segment_ids(np.diff(trees.roots, append=len(trees.parent)))
        seeds = np.array(
            [xxhash.xxh3_64_intdigest(html.encode()) for html in pages], np.uint64
        )
        draws = (
            mix64(
                seeds[page_ids]
                + (np.arange(len(page_ids)) - trees.roots[page_ids]).astype(np.uint64)
            )
            / 2.0**64
        )
        nodes = pa.record_batch(
            {
                "draw": draws,
                "label": trees.labels(),
                "features": pack_rows(node_features(trees).T),
            }
        )
        yield nodes.filter(trees.has_text())


def train_extractor(
    labelled_pages: DataFrame, max_nodes: int = 40_000, **boosting_options
) -> BoostedTrees:
    """Train a main text node classifier on ``html`` labelled with the ``data-main`` attribute.

    An element with ``data-main="1"`` is main text, except for descendants with ``data-main="0"``. The model is
    fitted on a hash-based sample of at most ``max_nodes`` nodes. Raises ``ValueError`` if no page contains text.
    """
    nodes = labelled_pages.select("html").mapInArrow(
        _extract_labelled_nodes, "draw double, label boolean, features binary"
    )
    nodes = checkpoint(nodes)
    if not (node_count := nodes.count()):
        raise ValueError("The labelled pages hold no text")
    sample = (
        nodes.filter(col("draw") <= max_nodes / node_count)
        .orderBy("draw")
        .limit(max_nodes)
        .toArrow()
    )
    feature_matrix = (
        unpack_binary(sample["features"], np.float32)[0].reshape(sample.num_rows, -1).T
    )
    return fit_boosted_trees(
        np.ascontiguousarray(feature_matrix),
        sample["label"].to_numpy(),
        **boosting_options,
    )


def _extract(model: BoostedTrees, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html", _SLICE_BYTES):
        trees = DomTrees(batch["html"].to_pylist())
        texts = pa.array(
            trees.decode(model.log_odds(node_features(trees))), batch["html"].type
        )
        yield batch.drop_columns("html").append_column("text", texts)


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Replace ``html`` with its main ``text`` and the text length in code points, ``n_chars``, without a shuffle.

    HTML entities are decoded, whitespace is collapsed, and the selected blocks are joined with single spaces in
    document order. Scripts, styles, controls and hidden elements are always excluded. Malformed HTML is parsed
    on a best-effort basis, with no length or depth limit. A null or empty page yields an empty string, and each
    row is processed independently.
    """
    pages = pages.drop("text", "n_chars")
    schema = pages.drop("html").withColumn("text", lit(None).cast("string")).schema
    return pages.mapInArrow(partial(_extract, model), schema).withColumn(
        "n_chars", length("text").cast("long")
    )
