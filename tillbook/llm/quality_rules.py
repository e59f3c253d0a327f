"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one integer whose bits say which rules failed; a policy is a named set of
rules, so new policies, comparisons of policies and ablations read the ledger
and never the texts.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long, n_distinct_words long"
)

#: Rule names and when a document fails them, over the measurements.  A rule's
#: place is its bit: append new rules, never reorder.
RULES = (
    ("too_few_words", "n_words < 50"),
    ("repeated_passages", "100 * n_repeat_words > 50 * n_words"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("symbols", "4 * n_symbols > n_words"),
    ("repeated_lines", "n_dup_lines >= 3 and 100 * n_dup_lines > 40 * n_lines"),
    ("few_distinct_words", "n_words >= 200 and 20 * n_distinct_words < n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of what makes a document unfit: failing any of `rules`."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_passages"))
STANDARD = Policy("standard-1", tuple(name for name, _ in RULES))


def _repeat_words(words: list[bytes]) -> tuple[int, int]:
    """Words in windows of three that occur twice or more, and distinct words."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(ids) < 4:
        return 0, len(numbers)
    _, pairs = np.unique(ids[:-1] << 32 | ids[1:], return_inverse=True)
    _, windows, times = np.unique(pairs[:-1] << 32 | ids[2:], return_inverse=True, return_counts=True)
    again = times[windows] > 1
    inside = np.zeros(len(ids), bool)
    for shift in range(3):
        inside[shift : shift + len(again)] |= again
    return int(inside.sum()), len(numbers)


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one whole text, in the order of `MEASURES`."""
    if not text:
        return (0,) * 7
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    repeated, distinct = _repeat_words(words)
    return (
        len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
        len(lines), len(lines) - len(set(lines)), repeated, distinct,
    )


def _measure_all(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=[m.split()[0] for m in MEASURES.split(", ")])


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, measurements, and `failed`, whose bit i is
    set if the document fails rule i of `RULES`.

    A null or empty text measures 0 throughout and fails `too_few_words` alone.
    Repeated rows get a row each; other columns of `docs` are not read."""
    measures = F.pandas_udf(_measure_all, MEASURES)
    measured = docs.select(F.col(id_col), measures(F.col(text_col)).alias("m")).select(id_col, "m.*")
    failed = F.lit(0).cast("long")
    for bit, (_, condition) in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0).cast("long"))
    return measured.withColumn("failed", failed)


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask())) != 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: (rule, failing, only_this).

    `failing` documents break the rule; `only_this` of them would be kept
    without it.  The ledger is first counted by its bits, of which there are few
    combinations, so no more than those are shuffled.  An empty ledger gives
    zeros."""
    sets = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask())).alias("bits")).agg(F.count("*").alias("n"))
    totals = []
    for bit, (name, _) in enumerate(RULES):
        if name in policy.rules:
            totals.append(F.struct(
                F.lit(name).alias("rule"),
                F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(1 << bit)) != 0, F.col("n"))), F.lit(0)).alias("failing"),
                F.coalesce(F.sum(F.when(F.col("bits") == (1 << bit), F.col("n"))), F.lit(0)).alias("only_this"),
            ))
    return sets.agg(F.array(*totals).alias("rules")).select(F.inline("rules"))
