"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from daymark.operators.joins import join_measured_lookup, estimate_row_bytes
from daymark.sources.workspace import write_and_reread


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Each iteration connects every node and its smaller neighbours to their minimum, then applies one step of
    pointer jumping, which halves path lengths. High-degree nodes only appear as aggregation keys or salted join
    keys, which limits skew. Edges with a null endpoint, self-loops and duplicates do not affect the result.
    """
    endpoints = (
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("root"),
    )
    edges = write_and_reread(
        edges_df.select(*endpoints).filter(col("node") != col("root")), "links"
    )
    while True:
        neighbour_bounds = edges.groupBy("node").agg(
            F.min("root").alias("parent"), F.max("root").alias("largest")
        )
        parents = write_and_reread(neighbour_bounds, "parents")
        lookup_bytes = parents.count() * estimate_row_bytes(parents.schema)
        grandparents = parents.select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        needs_update = (col("parent") != col("largest")) | col(
            "grandparent"
        ).isNotNull()
        joined = join_measured_lookup(
            join_measured_lookup(edges, parents, ["node"], lookup_bytes),
            grandparents,
            ["parent"],
            lookup_bytes,
        )
        if joined.filter(needs_update).isEmpty():
            return parents.select("node", col("parent").alias("root"))
        new_root = coalesce("grandparent", "parent")
        updated_edges = joined.select(
            explode(array("node", "root")).alias("node"), new_root.alias("root")
        )
        edges = write_and_reread(
            updated_edges.filter(col("node") != col("root")).distinct(), "links"
        )
