"""A quality classifier made of few readable rules.

Shallow trees are grown over simple statistics of labelled texts.  Every path
from a root to a node is a conjunction of comparisons, and so a candidate rule.
A logistic regression with an L1 penalty then weighs all candidates at once and
leaves most at zero.  What remains is compiled into one Spark column expression
over the statistics: a bias plus the weights of the rules that hold.

Statistics are computed once per text and kept in a table; trees, weights and
scores read that table and never the texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares are of characters, words or lines; `words` counts, `word_length` is in
#: bytes.  `distinct_words` is taken over stretches of `STRETCH` words, as longer
#: texts repeat more of their words.
STATISTICS = (
    "words", "word_length", "upper", "digits", "marks", "symbols", "distinct_words", "commonest_word",
    "wordless", "repeated_lines", "repeated_triples",
)
STRETCH = 100
TREES = 20
DEPTH = 3
PENALTY = 0.001
SEED = 11

_MARKS = np.frombuffer(b".,;:!?'\"()-", np.uint8)  # usual punctuation
_BLOCK = 1 << 20  # bytes counted at a time


def statistics(text: str | None) -> tuple[float, ...]:
    """The statistics of one whole text, in the order of `STATISTICS`.

    All are 0 for a null text and for one without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    counts = np.zeros(256, np.int64)
    for at in range(0, len(data), _BLOCK):
        counts += np.bincount(np.frombuffer(data[at : at + _BLOCK], np.uint8), minlength=256)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    marks = counts[_MARKS].sum()
    chars = sum(map(len, words))
    symbols = counts[33:127].sum() - upper - lower - digits - marks
    times = Counter(words)
    wordless = sum(n for word, n in times.items() if not word.isalnum() and not any(c > 127 or chr(c).isalnum() for c in word))
    lines = [line for line in data.split(b"\n") if line.strip()]
    triples = len(words) - 2
    distinct = len(set(zip(words, words[1:], words[2:]))) if triples > 0 else 0
    fresh = sum(len(set(words[at : at + STRETCH])) for at in range(0, len(words), STRETCH))
    return (
        float(len(words)), chars / len(words), upper / max(1, upper + lower), digits / chars, marks / chars,
        symbols / chars, fresh / len(words), max(times.values()) / len(words), wordless / len(words),
        1 - len(set(lines)) / len(lines), 1 - distinct / triples if triples > 0 else 0.0,
    )


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with a column per name in `STATISTICS` instead of the text.

    Every row is measured alone, repeated rows too; other columns stay, those of
    these names are replaced."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=list(STATISTICS))

    kept = [c for c in docs.columns if c not in (*STATISTICS, text_col)]
    measured = docs.select(*kept, measure(F.col(text_col)).alias("__statistics"))
    return measured.select(*kept, *(F.col(f"__statistics.{name}") for name in STATISTICS))


@dataclass(frozen=True)
class Rule:
    """A conjunction of comparisons (statistic, `<=` or `>`, value) and its weight."""

    tests: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        parts = [F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in self.tests]
        return reduce(lambda a, b: a & b, parts)

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if " + " and ".join(f"{n} {s} {v:g}" for n, s, v in self.tests)


@dataclass(frozen=True)
class Ensemble:
    """Weighted rules and the log-odds from which they start."""

    bias: float
    rules: tuple[Rule, ...] = ()

    def score(self) -> Column:
        """The probability of label 1, over the columns of `text_statistics`."""
        odds = sum((F.when(r.holds(), r.weight).otherwise(0.0) for r in self.rules), F.lit(self.bias))
        return 1 / (1 + F.exp(-odds))


def tree_paths(tree: str) -> list[tuple[tuple[str, str, float], ...]]:
    """The conditions on the way to every node of a tree, from Spark's description
    of it, whose indents are the nodes' depths."""
    found, path = [], []
    for depth, feature, sign, value in re.findall(r"(?m)^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", tree):
        del path[len(depth) - 2 :]
        path.append((STATISTICS[int(feature)], sign, float(value)))
        limits: dict[tuple[str, str], float] = {}
        for name, sign, value in path:  # of several limits the tightest holds
            limits[name, sign] = (min if sign == "<=" else max)(value, limits.get((name, sign), value))
        found.append(tuple((*test, value) for test, value in sorted(limits.items())))
    return found


def learn_rules(
    labelled: DataFrame, label_col: str, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY, seed: int = SEED
) -> Ensemble:
    """Rules learned from all rows of `labelled`, which holds the columns of
    `text_statistics` and a label of 0 or 1.

    Rows with a null label teach nothing.  If all others have one label, or there
    are none, the ensemble has no rules and gives the share of label 1, of which
    one row of each kind is assumed.  Only trees and weights reach the driver."""
    known = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("double").alias("label"), array_to_vector(F.array(*STATISTICS)).alias("features"), *STATISTICS
    )
    seen = known.agg(F.count("*").alias("all"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("ones")).first()
    if seen["ones"] in (0, seen["all"]):
        return Ensemble(float(np.log((seen["ones"] + 1) / (seen["all"] - seen["ones"] + 1))))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt").fit(
        known.select("label", "features")
    )
    paths = list(dict.fromkeys(path for tree in forest.trees for path in tree_paths(tree.toDebugString)))
    if not paths:
        return Ensemble(float(np.log(seen["ones"] / (seen["all"] - seen["ones"]))))
    held = known.select(
        "label", array_to_vector(F.array(*(Rule(p).holds().cast("double") for p in paths))).alias("features")
    )
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held)
    weights = fitted.coefficients.toArray()
    return Ensemble(
        float(fitted.intercept), tuple(Rule(path, float(w)) for path, w in zip(paths, weights) if w)
    )
