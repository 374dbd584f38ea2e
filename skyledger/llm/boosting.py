"""Gradient-boosted trees for binary classification, trained with Spark aggregates, scored in SQL.

Features are small integers. Examples with identical features are pre-aggregated into counts. Each
tree level then needs one aggregation, which sums the first and second derivatives of the logistic
loss by node, feature and value. Only this histogram, whose size is independent of the data size,
is collected to choose splits.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import ceil, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from skyledger.sources.scratch import materialize_with_metrics

MAX_FEATURE_VALUE = 255

_ROWS_PER_TASK = 500_000
# Derivatives are summed as integer multiples of this step, so sums are independent of row order.
_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    max_step: float = 4.0
    l2: float = 1.0
    min_gain: float = 4.0


@dataclass
class Tree:
    """Decision tree in which node ``n`` has children ``2n`` (value <= threshold) and ``2n + 1``."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_template: str, node: int = 1) -> str:
        """Render nested SQL conditionals, filling ``leaf_template`` with ``node`` and ``value``."""
        if node not in self.splits:
            return leaf_template.format(node=node, value=self.values.get(node, 0.0))
        feature, threshold = self.splits[node]
        left = self.sql(leaf_template, 2 * node)
        right = self.sql(leaf_template, 2 * node + 1)
        return f"if({feature} > {threshold}, {right}, {left})"


@dataclass
class Ensemble:
    bias: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Compute the positive-class probability from the feature columns."""
        margin = " + ".join(
            [f"{self.bias}D", *(tree.sql("{value}D") for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({margin})))")


class _Sums(NamedTuple):
    """Sums of residuals (negative gradients) and curvatures (Hessians) over a set of examples."""

    residual: float = 0.0
    curvature: float = 0.0

    def plus(self, other: "_Sums", sign: int = 1) -> "_Sums":
        return _Sums(
            self.residual + sign * other.residual,
            self.curvature + sign * other.curvature,
        )

    def step(self, params: BoostingParams) -> float:
        newton_step = self.residual / (self.curvature + params.l2)
        return params.learning_rate * max(
            -params.max_step, min(params.max_step, newton_step)
        )

    def gain(self, params: BoostingParams) -> float:
        return self.residual**2 / (self.curvature + params.l2)


def fit(
    train_df: DataFrame,
    features: Sequence[str],
    params: BoostingParams = BoostingParams(),
) -> Ensemble:
    """Train an ensemble to predict the boolean ``label`` column, ignoring null labels.

    Features are clipped to [0, ``MAX_FEATURE_VALUE``], with null treated as 0. Ties between splits
    go to the first feature, then the lowest threshold. With no examples, the model predicts 0.5.
    """
    clipped = [
        f"int(least(greatest({name}, 0), {MAX_FEATURE_VALUE})) AS {name}"
        for name in features
    ]
    counts_df, metrics = materialize_with_metrics(
        train_df.selectExpr(*clipped, "label")
        .groupBy(*features)
        .agg(expr("count(label) AS examples"), expr("count_if(label) AS positives")),
        patterns="count(*)",
        positive="coalesce(sum(positives), 0)",
        negative="coalesce(sum(examples - positives), 0)",
    )
    model = Ensemble(bias=log((metrics["positive"] + 1) / (metrics["negative"] + 1)))
    if metrics["positive"] and metrics["negative"]:
        counts_df = counts_df.coalesce(ceil(metrics["patterns"] / _ROWS_PER_TASK))
        for _ in range(params.trees):
            tree = _grow_tree(
                counts_df.withColumn("chance", model.probability()), features, params
            )
            if not tree.splits:
                break
            model.trees.append(tree)
    return model


def _grow_tree(
    counts_df: DataFrame, features: Sequence[str], params: BoostingParams
) -> Tree:
    tree = Tree()
    for level in range(params.depth):
        splits_before = len(tree.splits)
        for node, histograms in _build_histograms(
            counts_df, features, tree, level
        ).items():
            best = max(
                _candidate_splits(histograms, params),
                key=lambda split: split[0],
                default=None,
            )
            if best and best[0] >= params.min_gain:
                _, tree.splits[node], left, right = best
                tree.values |= {
                    2 * node: left.step(params),
                    2 * node + 1: right.step(params),
                }
        if len(tree.splits) == splits_before:
            break
    return tree


def _build_histograms(
    counts_df: DataFrame, features: Sequence[str], tree: Tree, level: int
) -> dict[int, dict[str, dict[int, _Sums]]]:
    """Sum the derivatives at ``level``, grouped and ordered by node, feature position and value."""
    bins_df = (
        counts_df.selectExpr(
            f"{tree.sql('{node}')} AS node",
            f"bigint((positives - examples * chance) / {_QUANTIZATION_STEP}D) AS residual",
            f"bigint(examples * chance * (1 - chance) / {_QUANTIZATION_STEP}D) AS curvature",
            f"array({', '.join(features)}) AS features",
        )
        .filter(f"node >= {2**level}")
        .selectExpr(
            "node", "posexplode(features) AS (feature, value)", "residual", "curvature"
        )
        .groupBy("node", "feature", "value")
        .sum("residual", "curvature")
    )
    histograms = defaultdict(lambda: defaultdict(dict))
    for node, feature_idx, value, residual, hessian in sorted(bins_df.collect()):
        histograms[node][features[feature_idx]][value] = _Sums(
            residual * _QUANTIZATION_STEP, hessian * _QUANTIZATION_STEP
        )
    return histograms


def _candidate_splits(
    histograms: dict[str, dict[int, _Sums]], params: BoostingParams
) -> Iterator[tuple[float, tuple[str, int], _Sums, _Sums]]:
    """Yield a node's candidate splits as (gain, (feature, threshold), left sums, right sums)."""
    for feature, histogram in histograms.items():
        total = _Sums(*map(sum, zip(*histogram.values())))
        left = _Sums()
        for value, sums in list(histogram.items())[:-1]:
            left = left.plus(sums)
            right = total.plus(left, sign=-1)
            gain = left.gain(params) + right.gain(params) - total.gain(params)
            yield gain, (feature, value), left, right
