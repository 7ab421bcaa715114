"""Quality classifier made of a few weighted rules.

Shallow trees are grown on labelled documents; every path from a root is a rule,
a conjunction of comparisons on text statistics. A logistic regression with an L1
penalty keeps the rules that matter and weighs them. The result is one column
expression, so scoring needs no model in the tasks and can be read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text_stats import with_counts

#: Labelled documents that a model learns from at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000

#: Statistics the rules compare; each is a share, so that a text's length says little.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks": ("n_marks", "n_words"),
    "line_words": ("n_words", "n_lines"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}

#: (feature, "<=" or ">", threshold), all of which must hold.
Rule = tuple[tuple[str, str, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Log-odds: the intercept plus the weight of every rule that holds."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1, over the columns of FEATURES."""
        odds = reduce(
            lambda total, rule: total + F.when(holds(rule[0]), F.lit(rule[1])).otherwise(F.lit(0.0)),
            self.weights.items(), F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-odds))


def holds(rule: Rule) -> Column:
    tests = [F.col(name) <= limit if sign == "<=" else F.col(name) > limit for name, sign, limit in rule]
    return reduce(lambda a, b: a & b, tests)


def paths(tree: str, names: list[str]) -> list[Rule]:
    """Every path from the root of a tree, read from Spark's description of it."""
    rules, path = [], []
    for line in tree.splitlines():
        if test := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(test[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(test[2])], test[3], float(test[4]))))
            rules.append(tuple(step for _, step in path))
    return rules


def featured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """`keep` and the FEATURES of every document; a text without words has zeros."""
    counted = with_counts(docs, keep)
    return counted.select(*keep, *[
        F.coalesce(F.try_divide(part, whole), F.lit(0.0)).alias(name) for name, (part, whole) in FEATURES.items()
    ])


def fit(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 1e-3) -> RuleEnsemble:
    """Learn from rows with the FEATURES and `label` (0 or 1).

    With labels of one kind or none, the score is the same for every text: the
    smoothed share of label 1.
    """
    labelled = labelled.withColumn("label", F.col("label").cast("double")).persist()
    rows, good = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, rows):
        labelled.unpersist()
        return RuleEnsemble(log((good + 1) / (rows - good + 1)), {})
    names = list(FEATURES)
    vectors = labelled.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=10, subsamplingRate=0.7).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in paths(tree.toDebugString, names)})
    marks = F.array(*[holds(rule).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        labelled.select("label", array_to_vector(marks).alias("features"))
    )
    labelled.unpersist()
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients, strict=True) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def fit_on(docs: DataFrame, labels: DataFrame, label: str, learn: Column) -> RuleEnsemble:
    """Learn `label` from the labelled documents whose doc_id satisfies `learn`.

    At most about TRAINING_ROWS of them are used. Null labels and labels without a
    document are ignored.
    """
    known = labels.where(F.col(label).isNotNull() & learn).select("doc_id", F.col(label).alias("label"))
    share = max(1, -(-known.count() // TRAINING_ROWS))
    known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(share)) == 0)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    return fit(featured(texts, ["label"]))


def scored(docs: DataFrame, model: RuleEnsemble, keep: list[str]) -> DataFrame:
    """`keep` and the model's score of every document; empty and null texts get one too."""
    return featured(docs, keep).select(*keep, model.score().alias("score"))
