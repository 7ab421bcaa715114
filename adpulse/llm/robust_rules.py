"""Quality rules that find odd documents among their own kind.

For every language and source the minimum covariance determinant gives a centre
and a covariance that junk can't pull towards itself: starting from medians, the
CORE share of documents nearest to the current centre gives the next estimate
(a concentration step, which never raises the determinant). A document whose
squared Mahalanobis distance is beyond the chi-square quantile of CUTOFF standard
normal deviations is rejected.

All documents take part in every step. A step is two aggregations by group, both
combined before the shuffle, over a table of a few numbers per document.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text_stats import with_counts

CORE = 0.75
STEPS = 4
CUTOFF = 4.0
#: Groups with fewer documents are judged together; if those are too few as well, all are kept.
LEAST_ROWS = 100

#: Words and characters of ordinary text that every document is credited with, so
#: that the averages of a short text don't look extreme.
PRIOR_WORDS, PRIOR_CHARS = 50, 300

#: Differences that are too small to matter: added to the spread of each statistic.
#: They also keep the covariance regular where most documents share one value.
TRAITS = ("word_length", "symbols", "dup_lines", "repeats", "length")
FLOORS = np.array([0.1, 0.03, 0.2, 0.2, 1.0])

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _traits() -> list[Column]:
    chars, words = F.col("word_chars") + PRIOR_CHARS, F.col("n_words") + PRIOR_WORDS
    return [
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)),
        F.sqrt(F.col("n_repeat_words") / words),
        F.log(words),
    ]


def chi_square(deviations: float, dimensions: int) -> float:
    """Chi-square quantile at a standard normal quantile (Wilson and Hilferty)."""
    step = 2 / (9 * dimensions)
    return dimensions * (1 - step + deviations * step**0.5) ** 3


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of x from the group's centre."""
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return reduce(lambda a, b: a + b, [
        away[i] * away[j] * F.col("precision")[i * size + j] * (1 if i == j else 2)
        for i in range(size) for j in range(i, size)
    ])


def _estimates(groups: DataFrame, size: int) -> DataFrame:
    """Centre and inverse covariance of each group from the sums over its core."""

    def solve(frames):
        for frame in frames:
            centres, precisions = [], []
            for rows, sums, products in zip(frame["rows"], frame["sums"], frame["products"], strict=True):
                centre = np.array(sums) / rows
                spread = np.zeros((size, size))
                spread[np.triu_indices(size)] = np.array(products) / rows
                spread = spread + np.triu(spread, 1).T - np.outer(centre, centre)
                centres.append(centre)
                precisions.append(np.linalg.inv(spread + np.diag(FLOORS**2)).ravel())
            yield pd.DataFrame({"part": frame["part"], "centre": centres, "precision": precisions})

    return groups.mapInPandas(solve, "part long, centre array<double>, precision array<double>")


def outlier_distances(rows: DataFrame) -> DataFrame:
    """`rows` (part, x: array of traits, and more) with `distance`.

    The core of a part is tighter than the part, which lengthens distances; they are
    scaled down until the median is at most that of a chi-square variable.
    """
    size = len(TRAITS)
    medians = rows.groupBy("part").agg(F.array(*[F.percentile_approx(F.col("x")[i], 0.5) for i in range(size)]).alias("centre"))
    flat = np.diag(1 / FLOORS**2).ravel().tolist()
    model = medians.withColumn("precision", F.array(*map(F.lit, flat))).checkpoint()
    for _ in range(STEPS):
        near = rows.join(model, "part").select("part", "x", _distance(size).alias("distance"))
        edge = near.groupBy("part").agg(F.percentile_approx("distance", CORE, 10_000).alias("edge"))
        core = near.join(edge, "part").where("distance <= edge")
        sums = core.groupBy("part").agg(
            F.count(F.lit(1)).alias("rows"),
            F.array(*[F.sum(F.col("x")[i]) for i in range(size)]).alias("sums"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(i, size)]).alias("products"),
        )
        model = _estimates(sums, size).checkpoint()
    near = rows.join(model, "part").withColumn("distance", _distance(size)).drop("centre", "precision")
    typical = near.groupBy("part").agg(F.percentile_approx("distance", 0.5, 10_000).alias("typical"))
    scale = chi_square(0, size) / F.greatest("typical", F.lit(chi_square(0, size)))
    return near.join(typical, "part").withColumn("distance", F.col("distance") * scale).drop("typical")


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, the BASE_COUNTS, base_failed, distance and kept for every document.

    A document with fewer than 10 words, or with more than a fifth of its words in
    repeated 5-word runs, fails the base rules and takes no part in the estimates;
    its distance is null. Null languages and sources are groups like any other. A
    null text counts as empty, repeated rows are judged alike, and an empty table
    gives an empty result.
    """
    counted = with_counts(docs.select("doc_id", "text", "lang", "source"), ["doc_id", "lang", "source"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = counted.select(
        "doc_id", *BASE_COUNTS, failed.alias("base_failed"), F.xxhash64("lang", "source").alias("part"),
        F.array(*_traits()).alias("x"),
    ).checkpoint()

    passed = counted.where(~F.col("base_failed"))
    sizes = passed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    parts = sizes.select("part", F.when(F.col("rows") >= LEAST_ROWS, F.col("part")).otherwise(F.lit(0)).alias("pool"))
    pooled = passed.join(parts, "part").drop("part").withColumnRenamed("pool", "part")
    enough = pooled.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= LEAST_ROWS).select("part")
    judged = outlier_distances(pooled.join(enough, "part").checkpoint())
    alone = pooled.join(enough, "part", "left_anti").withColumn("distance", F.lit(None).cast("double"))
    rest = counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    limit = chi_square(CUTOFF, len(TRAITS))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)
    return judged.unionByName(alone).unionByName(rest).select("doc_id", *BASE_COUNTS, "base_failed", kept.alias("kept"), "distance")
