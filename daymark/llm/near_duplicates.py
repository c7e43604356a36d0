"""Near-duplicate detection: HyperMinHash LSH candidates, filtered by estimated Jaccard and verified exactly.

Candidate pairs are never materialized as rows. Documents with identical shingle sets are deduplicated first. The
rest are partitioned into bounded-size cells by hub, the highest-centrality document they share an LSH band with.
Each task compares one tile (a pair of cells) and emits only the edges needed to preserve connectivity. Each cell
is first compared with its hub, which connects large duplicate clusters in linear time. The second pass only
compares bands that still span multiple connected components.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from daymark.llm import hyperminhash
from daymark.llm.batches import (
    Batches,
    offsets,
    pack_rows,
    slice_batches,
    unpack_binary,
)
from daymark.llm.components import connected_components
from daymark.operators.joins import join_lookup, join_salted, join_bounded_lookup
from daymark.sources.workspace import checkpoint, write_and_reread

# Target cell size in documents and in shingles. Neither setting affects the result.
CELL_TEXTS = 1024
CELL_SHINGLES = 1_000_000
# Skip exact verification if a pair's estimate is more than this many standard errors below the threshold.
ESTIMATE_ERRORS = 4.5

_TILE = ("low_cell", "high_cell")
_TILES_PER_PIECE = 10_000


@dataclass(frozen=True)
class _SimilarityRule:
    """Two documents match if the Jaccard similarity of their ``width``-word shingles is at least ``percent``."""

    width: int
    percent: int

    @property
    def threshold(self) -> float:
        return self.percent / 100


def _sketch(rule: _SimilarityRule, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        shingle_sets = hyperminhash.hashed_shingles(batch["text"], rule.width)
        registers = hyperminhash.sketch(shingle_sets)
        keys = hyperminhash.band_keys(
            registers, hyperminhash.rows_per_band(rule.threshold)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_hexdigest, shingle_sets), pa.string()
                ),
                "registers": pack_rows(registers),
                "bands": pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, keys.shape[1], np.int32), keys.ravel()
                ),
            }
        )


def _find_likely_pairs(
    rule: _SimilarityRule, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of both cells and a mask of the unresolved pairs that pass the Jaccard prefilter."""
    cell = tile["cell"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    left, right = (np.flatnonzero(cell == tile[side][0].as_py()) for side in _TILE)
    if not (len(left) and len(right)):
        return left, right, np.zeros((len(left), len(right)), bool)
    registers = unpack_binary(tile["registers"], np.uint16)[0].reshape(
        -1, hyperminhash.BUCKETS
    )
    estimate, buckets = hyperminhash.estimate_jaccard(
        registers[left], sizes[left], registers[right], sizes[right]
    )
    pair_mask = estimate >= rule.threshold - ESTIMATE_ERRORS * np.sqrt(
        rule.threshold * (1 - rule.threshold) / buckets
    )
    for group_col in ("component", "first_cell"):
        groups = tile[group_col].to_numpy()
        pair_mask &= groups[left, None] != groups[right]
    return left, right, np.triu(pair_mask) if left[0] == right[0] else pair_mask


def _prefilter_tile(rule: _SimilarityRule, tile: pa.Table) -> pa.Table:
    left, right, pair_mask = _find_likely_pairs(rule, tile)
    return tile.take(
        np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
    )


def _confirm(rule: _SimilarityRule, tile: pa.Table) -> pa.Table:
    """Return edges between a tile's components using exact Jaccard similarity, skipping already connected pairs."""
    left, right, pair_mask = _find_likely_pairs(rule, tile)
    shingle_sets = hyperminhash.exact_shingles(
        tile["text"].combine_chunks(), rule.width
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_mask = np.zeros(
        max(shingles.max(initial=0) for shingles in shingle_sets) + 1, np.int32
    )
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    for row, row_mask in zip(left, pair_mask):
        candidates = right[
            row_mask & (labels[right] != labels[row]) & (sizes[right] > 0)
        ]
        if len(candidates):
            shingle_mask[shingle_sets[row]] = 1
            hits = shingle_mask.take(
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            )
            shingle_mask[shingle_sets[row]] = 0
            overlap = np.add.reduceat(
                hits, offsets(sizes[candidates])[:-1], dtype=np.int32
            ).astype(np.int64)
            matches = candidates[
                100 * overlap
                >= rule.percent * (sizes[row] + sizes[candidates] - overlap)
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table({"node": initial_labels, "root": labels}).filter(
        initial_labels != labels
    )


def _links(
    rule: _SimilarityRule, tiles: DataFrame, registers: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return verified edges for all tiles. Full text is only shuffled to tiles where it passes the prefilter."""
    # Salt the join: the hub of a large cluster appears in many tiles, making it a hot key.
    join_by_id = partial(
        join_salted,
        on=["doc_id"],
        how="inner",
        rows_per_piece=_TILES_PER_PIECE,
        keys_from=tiles,
    )
    with_sketches = join_by_id(tiles, registers)
    filtered = with_sketches.groupBy(*_TILE).applyInArrow(
        lambda tile: _prefilter_tile(rule, tile), with_sketches.schema
    )
    with_text = join_by_id(filtered, texts)
    return with_text.groupBy(*_TILE).applyInArrow(
        lambda tile: _confirm(rule, tile), "node long, root long"
    )


def _explode_bands(docs: DataFrame) -> DataFrame:
    return docs.withColumn("band", explode("bands")).drop("bands")


def _find_candidates(distinct_sketches: DataFrame) -> DataFrame:
    """Return documents that collide in at least one LSH band, with their shared ``bands`` and their ``hub``."""
    banded = _explode_bands(distinct_sketches.select("doc_id", "n_shingles", "bands"))
    band_sizes = (
        banded.groupBy("band").agg(F.count("*").alias("crowd")).filter(col("crowd") > 1)
    )
    doc_aggs = (
        F.max("n_shingles").alias("n_shingles"),
        collect_set("band").alias("bands"),
    )
    by_doc = join_lookup(banded, band_sizes, ["band"], "inner").groupBy("doc_id")
    banded = _explode_bands(
        write_and_reread(
            by_doc.agg(*doc_aggs, F.sum("crowd").alias("centrality")), "sharing"
        )
    )
    hubs = banded.groupBy("band").agg(
        F.max(struct("centrality", "doc_id")).alias("leader")
    )
    with_hubs = join_lookup(
        banded,
        hubs.select("band", "leader.*").toDF("band", "height", "hub"),
        ["band"],
        "inner",
    )
    hub = F.max(struct("height", "hub"))["hub"].alias("hub")
    return write_and_reread(
        with_hubs.groupBy("doc_id").agg(*doc_aggs, hub), "candidates"
    )


def _assign_cells(docs: DataFrame, group_key: Column) -> DataFrame:
    """Add a ``cell`` column by hash-partitioning each group into cells of about the target size."""
    grouped = docs.withColumn("group", group_key)
    num_cells = ceil(
        greatest(F.count("*") / CELL_TEXTS, F.sum("n_shingles") / CELL_SHINGLES)
    ).alias("cells")
    with_counts = join_lookup(
        grouped,
        grouped.groupBy("group").agg(num_cells).filter(col("cells") > 1),
        ["group"],
    )
    cell = xxhash64("group", pmod(xxhash64("doc_id"), "cells"))
    return write_and_reread(
        with_counts.withColumn("cell", cell).drop("group", "cells"), "cells"
    )


def _build_hub_tiles(doc_cells: DataFrame) -> DataFrame:
    members = doc_cells.select(
        "cell", explode(array("doc_id", "hub")).alias("doc_id")
    ).distinct()
    singleton_cols = {"component": col("doc_id"), "first_cell": col("doc_id")}
    return members.withColumns(dict.fromkeys(_TILE, col("cell")) | singleton_cols)


def _build_unresolved_tiles(doc_cells: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles covering every pair of documents that share a band but are still in different components.

    Large components get dedicated cells. These are not paired with each other in bands where that component
    is the largest.
    """
    labelled = doc_cells.join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    ).withColumnRenamed("cell", "first_cell")
    labelled = labelled.withColumn("component", coalesce("root", "doc_id"))
    component_sizes = roots.groupBy(col("root").alias("component")).agg(
        F.count("*").alias("large")
    )
    labelled = join_lookup(
        labelled, component_sizes.filter(col("large") >= CELL_TEXTS), ["component"]
    )
    is_large = col("large").isNotNull()
    group_key = xxhash64(
        is_large, when(is_large, col("component")).otherwise(col("hub"))
    )
    members = _explode_bands(_assign_cells(labelled, group_key))

    is_unresolved = (F.min("component") != F.max("component")).alias("is_open")
    bands = (
        members.groupBy("band")
        .agg(is_unresolved, max_by("component", "large").alias("leader"))
        .filter("is_open")
    )
    members = join_lookup(members, bands, ["band"], "inner")
    is_largest = col("component").eqNullSafe(col("leader")).alias("leads")
    members = write_and_reread(
        members.select("band", is_largest, "doc_id", "cell", "component", "first_cell"),
        "members",
    )
    join_flag = explode(when(col("leads"), lit([False])).otherwise(lit([False, True])))
    cells = members.select(
        "band", join_flag.alias("leads"), col("cell").alias("other")
    ).distinct()
    tile_key = (
        least("cell", "other").alias(_TILE[0]),
        greatest("cell", "other").alias(_TILE[1]),
    )
    paired = join_salted(members, cells, ["band", "leads"], "inner")
    return write_and_reread(
        paired.select(
            *tile_key, "doc_id", "cell", "component", "first_cell"
        ).distinct(),
        "tiles",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Transitively cluster documents whose word shingles have a Jaccard similarity of at least ``min_percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster)
    and ``kept`` (whether the row has that id). The full text is split on ASCII whitespace, with A-Z lowercased.
    A text shorter than ``shingle_words`` words forms a single shingle. There are no false positives, and the
    false negative rate for a pair exactly at the threshold is about 1 in 100,000.

    Null or blank texts never match. Rows with the same ``doc_id`` are treated as one document, which can match
    on any of their texts. Rows with a null id get a null component and are kept.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    rule = _SimilarityRule(shingle_words, min_percent)
    docs = docs.select(col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, fingerprint string, registers binary, bands array<long>"
    sketches = write_and_reread(
        docs.mapInArrow(partial(_sketch, rule), schema), "sketches"
    )
    is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    by_fingerprint = sketches.filter(is_eligible).groupBy("fingerprint")
    duplicates = by_fingerprint.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    ).filter(col("rows") > 1)
    with_min_id = join_lookup(
        sketches.filter(is_eligible), duplicates.drop("rows"), ["fingerprint"]
    )
    is_duplicate = coalesce(col("first") < col("doc_id"), lit(False))

    candidates = _find_candidates(with_min_id.filter(~is_duplicate))
    candidate_ids = candidates.select("doc_id")
    count = candidates.count()
    registers, texts = (
        write_and_reread(
            join_bounded_lookup(
                df, candidate_ids, ["doc_id"], count, "semi"
            ).distinct(),
            "compared",
        )
        for df in (sketches.select("doc_id", "n_shingles", "registers"), docs)
    )
    doc_cells = _assign_cells(candidates, col("hub"))
    roots = connected_components(
        _links(rule, _build_hub_tiles(doc_cells), registers, texts)
    )
    edges = _links(rule, _build_unresolved_tiles(doc_cells, roots), registers, texts)
    roots = connected_components(
        roots.union(edges).union(
            with_min_id.filter(is_duplicate).select("doc_id", "first")
        )
    )

    component = coalesce("root", "doc_id")
    clustered = join_lookup(
        sketches.select("doc_id", "n_shingles"),
        roots.toDF("doc_id", "root"),
        ["doc_id"],
    )
    is_canonical = col("doc_id").eqNullSafe(component).alias("kept")
    return clustered.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` cluster.

    Rows with a null id are always kept. Ties on ``doc_id`` are broken by taking the minimum row, so all columns
    must have orderable types, but only if ids are duplicated.
    """
    clusters = find_near_duplicates(docs, shingle_words, min_percent).filter(
        col("doc_id").isNotNull()
    )
    id_stats = clusters.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = checkpoint(id_stats.filter(~col("kept") | (col("rows") > 1)))
    count, num_tied_ids = affected.agg(F.count("*"), count_if("kept")).first()
    unaffected = join_bounded_lookup(
        docs, affected.select("doc_id"), ["doc_id"], count, "anti"
    ).select(*docs.columns)
    if not num_tied_ids:
        return unaffected
    tied_rows = join_bounded_lookup(
        docs, affected.filter("kept").select("doc_id"), ["doc_id"], num_tied_ids, "semi"
    )
    deduplicated = tied_rows.groupBy("doc_id").agg(
        F.min(struct(*docs.columns)).alias("row")
    )
    return unaffected.union(deduplicated.select("row.*"))
