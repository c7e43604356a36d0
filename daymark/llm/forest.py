"""A random forest trained with DataFrame aggregations and evaluated as a column expression."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    shiftleft,
)

from daymark.llm.expressions import int_array_literal, deterministic_uniform
from daymark.sources.workspace import checkpoint

_NO_SPLIT_THRESHOLD = 1 << 30
_VOTE_SCALE = 1000
# Poisson(1) CDF: the probability that an example appears at most 0, 1, 2 and 3 times in a bootstrap sample.
_POISSON_CDF = (0.368, 0.736, 0.920, 0.981)


@dataclass
class RandomForest:
    """Complete binary trees stored in flat lists, ``2 ** depth`` entries per tree. Node n has children 2n and 2n + 1."""

    trees: int
    depth: int
    features: list[int]
    thresholds: list[int]
    votes: list[int]

    def node(self, feature_values: Column, tree: Column, levels: int) -> Column:
        """Return the node that a feature vector reaches after descending ``levels`` levels of ``tree``."""
        features = int_array_literal(self.features)
        thresholds = int_array_literal(self.thresholds)

        def descend(node: Column, _: Column) -> Column:
            flat_index = shiftleft(tree, self.depth) + node
            return 2 * node + (
                feature_values[features[flat_index]] > thresholds[flat_index]
            ).cast("int")

        return aggregate(array_repeat(lit(0), levels), lit(1), descend)

    def probability(self, feature_values: Column) -> Column:
        """Return the fraction of positive examples in the feature vector's leaf, averaged over all trees."""
        votes = int_array_literal(self.votes)

        def add_vote(acc: Column, tree: Column) -> Column:
            return (
                acc
                + votes[
                    shiftleft(tree - 1, self.depth)
                    + self.node(feature_values, tree, self.depth)
                ]
            )

        tree_ids = sequence(lit(0), lit(self.trees - 1))
        return aggregate(tree_ids, lit(0), add_vote) / (self.trees * _VOTE_SCALE)


def _gini_impurity(total: int, positives: int) -> float:
    return positives * (total - positives) / total


def _find_best_split(histogram: list[tuple[int, int, int]]) -> tuple[float, int]:
    """Return the Gini gain and threshold of the best split of a (value, count, positive count) histogram."""
    histogram = sorted(histogram)
    total = sum(row[1] for row in histogram)
    positives = sum(row[2] for row in histogram)
    best_split = (0.0, _NO_SPLIT_THRESHOLD)
    left_count = 0
    left_positives = 0
    for (value, count, positive_count), (next_value, _, _) in zip(
        histogram, histogram[1:]
    ):
        left_count = left_count + count
        left_positives = left_positives + positive_count
        split_impurity = _gini_impurity(left_count, left_positives) + _gini_impurity(
            total - left_count, positives - left_positives
        )
        if (gain := _gini_impurity(total, positives) - split_impurity) > best_split[
            0
        ] + 1e-9:
            best_split = (gain, (value + next_value) // 2)
    return best_split


def fit_random_forest(
    examples: DataFrame,
    num_trees: int = 25,
    depth: int = 8,
    feature_fraction: float = 0.4,
    seed: int = 0,
) -> RandomForest:
    """Train all trees together, with one aggregation per level.

    ``examples`` must have an ``id``, a boolean ``label`` and ``features``, an array of low-cardinality integers.
    Only feature histograms are collected to the driver. Each tree uses a bootstrap sample of the examples, and
    each node considers a random subset of the features. With no examples, every predicted probability is 0.5.
    """
    num_entries = num_trees << depth
    forest = RandomForest(
        num_trees,
        depth,
        [0] * num_entries,
        [_NO_SPLIT_THRESHOLD] * num_entries,
        [_VOTE_SCALE // 2] * num_entries,
    )
    draw = deterministic_uniform("id", "tree", lit(seed))
    samples = checkpoint(examples.select("id", "label", "features"))
    samples = samples.withColumn("tree", explode(sequence(lit(0), lit(num_trees - 1))))
    samples = samples.withColumn(
        "weight", sum((draw > cutoff).cast("int") for cutoff in _POISSON_CDF)
    )
    weight_aggs = (
        F.sum("weight").alias("weight"),
        F.sum(col("weight") * col("label").cast("int")).alias("positives"),
    )
    samples = checkpoint(
        samples.filter(col("weight") > 0).groupBy("tree", "features").agg(*weight_aggs)
    )
    sum_aggs = (F.sum("weight"), F.sum("positives"))

    def assign_nodes(level: int) -> DataFrame:
        # Wrap the node expression in a generator so that it is not recomputed for each feature.
        return samples.withColumn(
            "node", explode(array(forest.node(col("features"), col("tree"), level)))
        )

    for level in range(depth):
        feature_values = assign_nodes(level).select(
            "*", posexplode("features").alias("feature", "value")
        )
        candidates = feature_values.filter(
            deterministic_uniform("tree", "node", "feature", lit(seed))
            < feature_fraction
        )
        histograms = defaultdict(list)
        best_gains = defaultdict(float)
        for tree, node, feature, *row in (
            candidates.groupBy("tree", "node", "feature", "value")
            .agg(*sum_aggs)
            .collect()
        ):
            histograms[(tree << depth) + node, feature].append(row)
        for (flat_index, feature), histogram in sorted(histograms.items()):
            gain, threshold = _find_best_split(histogram)
            if gain > best_gains[flat_index]:
                (
                    best_gains[flat_index],
                    forest.features[flat_index],
                    forest.thresholds[flat_index],
                ) = (gain, feature, threshold)
    for tree, node, weight, positives in (
        assign_nodes(depth).groupBy("tree", "node").agg(*sum_aggs).collect()
    ):
        forest.votes[((tree - 1) << depth) + node] = round(
            _VOTE_SCALE * positives / weight
        )
    return forest
