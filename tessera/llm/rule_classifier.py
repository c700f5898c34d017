"""Score text quality with a sparse ensemble of rules taken from decision trees.

A small random forest proposes rules: each path from a root to a node is a
conjunction of bounds on text statistics. A logistic regression with an L1
penalty keeps the few rules that matter. The result is a plain Spark column
expression over the statistics, so scoring needs neither a model server nor
Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.statistics import ratios
from tessera.session import stored

#: (statistic, is above, bound)
Bound = tuple[str, bool, float]


class RuleModel(NamedTuple):
    intercept: float
    weights: dict[tuple[Bound, ...], float]

    def score(self) -> Column:
        """Probability of label 1, from the columns of ``with_statistics``."""
        total = F.lit(self.intercept)
        for held, weight in zip(holding(self.weights, ratios()), self.weights.values()):
            total += F.when(held, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holding(rules: Iterable[tuple[Bound, ...]], share: dict[str, Column]) -> list[Column]:
    """For each rule, whether a row's statistics are within all its bounds. Rules share the columns of equal bounds."""
    rules = list(rules)
    within = {b: share[b[0]] > b[2] if b[1] else share[b[0]] <= b[2] for b in {b for rule in rules for b in rule}}
    return [reduce(and_, [within[b] for b in rule]) for rule in rules]


def _paths(node, names: list[str], path: tuple[Bound, ...] = ()) -> set[tuple[Bound, ...]]:
    """Every path from here to a lower node, with one bound for each statistic and direction."""
    found = {path} if path else set()
    if node.getClass().getSimpleName() == "InternalNode":
        name, bound = names[node.split().featureIndex()], node.split().threshold()
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            rest = tuple(b for b in path if b[:2] != (name, above))
            found |= _paths(child, names, tuple(sorted((*rest, (name, above, bound)))))
    return found


def fit_rules(rows: DataFrame, label: str, *, trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Fit a rule model to labelled statistics; ``label`` is 0 or 1.

    Without rows every score is 0.5; with one label only, all scores are near it.
    """
    counts = {int(r[0]): r[1] for r in rows.groupBy(label).count().collect()}
    if len(counts) < 2:
        return RuleModel({0: -5.0, 1: 5.0}[next(iter(counts))] if counts else 0.0, {})
    share = ratios()
    shares = stored(rows.select(F.col(label).cast("double").alias("label"), *[v.alias(k) for k, v in share.items()]), "shares")
    table = VectorAssembler(inputCols=list(share), outputCol="values").transform(shares)
    forest = RandomForestClassifier(featuresCol="values", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed).fit(table)
    rules = sorted(set().union(*(_paths(t._java_obj.rootNode(), list(share)) for t in forest.trees)))
    held = holding(rules, {k: F.col(k) for k in share})
    held = stored(shares.select("label", F.array(*[h.cast("double") for h in held]).alias("held")), "rules-held")
    marks = held.select("label", array_to_vector("held").alias("marks"))
    lasso = LogisticRegression(featuresCol="marks", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(marks)
    return RuleModel(float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6})
