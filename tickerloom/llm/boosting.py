"""Gradient-boosted trees for binary classification, trained and scored with Spark built-ins.

Each tree level takes one aggregation, which sums the gradients of all examples by node, feature
and bin. Only that histogram is collected to the driver, and the hyperparameters bound its size.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickerloom.sources.scratch import materialize


@dataclass(frozen=True)
class Tree:
    """A binary decision tree rooted at node 1.

    Node ``n`` routes values at or below its threshold to ``2n`` and all others to ``2n + 1``.
    """

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def value_sql(self) -> str:
        return self._sql(1, lambda node: f"{self.values.get(node, 0.0)!r}D")

    def leaf_sql(self) -> str:
        return self._sql(1, str)

    def _sql(self, node: int, render_leaf: Callable[[int], str]) -> str:
        if node not in self.splits:
            return render_leaf(node)
        feature, threshold = self.splits[node]
        left = self._sql(2 * node, render_leaf)
        right = self._sql(2 * node + 1, render_leaf)
        return f"if(`{feature}` <= {threshold!r}D, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts log-odds as ``base`` plus each tree's leaf value."""

    base: float
    trees: Sequence[Tree] = ()

    def probability(self) -> Column:
        """Return the positive-class probability from the feature columns used in training."""
        log_odds = " + ".join(
            [f"{self.base!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


@dataclass(frozen=True)
class Booster:
    """Newton boosting with logistic loss on quantile bins; ``ridge`` is the L2 leaf penalty."""

    n_trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    n_bins: int = 32
    ridge: float = 1.0
    min_gain: float = 0.5
    max_step: float = 4.0

    def fit(
        self, examples: DataFrame, features: Sequence[str], label: str
    ) -> BoostedTrees:
        """Train on the rows without nulls. If there are none, the model always predicts 0.5."""
        train = examples.select(
            *[F.col(name).cast("double") for name in features], label
        ).dropna()
        count_exprs = F.count("*").alias("_n"), F.count_if(F.col(label)).alias("_yes")
        counts = materialize(train.groupBy(*features).agg(*count_exprs))
        quantile_levels = [(i + 0.5) / self.n_bins for i in range(self.n_bins)]
        quantiles = [F.percentile_approx(name, quantile_levels) for name in features]
        n, n_positive, *bin_edges = counts.agg(
            F.sum("_n"), F.sum("_yes"), *quantiles
        ).first()
        if not n:
            return BoostedTrees(0.0)

        # Represent each bin by its upper edge, so splits work on both binned and raw values.
        bins = [
            _upper_edge(name, sorted(set(edges)))
            for name, edges in zip(features, bin_edges)
        ]
        sum_exprs = F.sum("_n").alias("_n"), F.sum("_yes").alias("_yes")
        binned = materialize(counts.groupBy(*bins).agg(*sum_exprs))
        model = BoostedTrees(math.log((n_positive + 1) / (n - n_positive + 1)))
        while len(model.trees) < self.n_trees:
            tree = self._grow(
                binned.withColumn("_chance", model.probability()), features
            )
            if not tree.splits:
                break
            model = BoostedTrees(model.base, [*model.trees, tree])
        return model

    def _grow(self, df: DataFrame, features: Sequence[str]) -> Tree:
        tree = Tree()
        for level in range(self.depth):
            histogram = _build_gradient_histogram(
                df, features, tree, first_node=2**level
            )
            by_node = itertools.groupby(histogram, lambda row: row.node)
            if not sum(
                self._split(tree, node, list(rows), features) for node, rows in by_node
            ):
                break
        return tree

    def _split(
        self, tree: Tree, node: int, rows: Sequence[Row], features: Sequence[str]
    ) -> bool:
        """Apply the best split above ``min_gain`` (first on ties) and return whether one exists."""
        best_gain = self.min_gain
        for feature_idx, feature_rows in itertools.groupby(
            rows, lambda row: row.feature
        ):
            bins = list(feature_rows)
            neg_grad = sum(row.pull for row in bins)
            hess = sum(row.weight for row in bins)
            left_neg_grad = left_hess = 0.0
            for row in bins[:-1]:
                left_neg_grad = left_neg_grad + row.pull
                left_hess = left_hess + row.weight
                left = (left_neg_grad, left_hess)
                right = (neg_grad - left_neg_grad, hess - left_hess)
                gain = round(
                    self._fit(*left) + self._fit(*right) - self._fit(neg_grad, hess), 6
                )
                if gain > best_gain:
                    best_gain, tree.splits[node] = gain, (
                        features[feature_idx],
                        row.edge,
                    )
                    tree.values[2 * node] = self._step(*left)
                    tree.values[2 * node + 1] = self._step(*right)
        return node in tree.splits

    def _fit(self, neg_grad: float, hess: float) -> float:
        return neg_grad**2 / (hess + self.ridge)

    def _step(self, neg_grad: float, hess: float) -> float:
        newton_step = neg_grad / (hess + self.ridge)
        return self.learning_rate * max(-self.max_step, min(newton_step, self.max_step))


def _upper_edge(name: str, edges: Sequence[float]) -> Column:
    upper_edges = F.filter(F.lit([*edges, math.inf]), lambda edge: F.col(name) <= edge)
    return F.array_min(upper_edges).alias(name)


def _build_gradient_histogram(
    df: DataFrame, features: Sequence[str], tree: Tree, first_node: int
) -> list[Row]:
    """Sum negative gradients (``pull``) and Hessians (``weight``) per bin of each active node."""
    n, probability = F.col("_n"), F.col("_chance")
    gradients = df.select(
        F.expr(tree.leaf_sql()).alias("node"),
        (F.col("_yes") - n * probability).alias("pull"),
        (n * probability * (1 - probability)).alias("weight"),
        F.array(*features).alias("edges"),
    )
    exploded = gradients.filter(F.col("node") >= first_node).select(
        "node", F.posexplode("edges").alias("feature", "edge"), "pull", "weight"
    )
    sum_exprs = F.sum("pull").alias("pull"), F.sum("weight").alias("weight")
    return sorted(exploded.groupBy("node", "feature", "edge").agg(*sum_exprs).collect())
