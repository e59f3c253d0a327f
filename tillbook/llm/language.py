"""Language identification by rank-order profiles of letter n-grams.

A language's profile is the list of its most frequent n-grams of one to three
letters, most frequent first.  A document is compared to every profile by the
out-of-place distance: over the document's own most frequent n-grams, the sum
of how far each one's rank is from its rank in the profile, or the profile's
length where it is missing.  The nearest profile names the language.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
#: Labelled documents per language that profiles are learned from, on average
#: of a draw by the hash of their id.
DOCS_PER_LANGUAGE = 2000
UNDETERMINED = "und"

_BLOCK = 1 << 18  # code points counted at a time, so long texts need little memory
_BITS = np.uint64(21)  # a code point needs 21 bits
_NONE = np.uint64((1 << 21) - 1)  # stands before n-grams shorter than three


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the lower-cased letters of a text, as sorted codes,
    and their counts.  Any run of other characters counts as one word end."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    codes = np.r_[0, np.where(_letters()[codes], codes, 0), 0, 0].astype(np.uint32)
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
    codes = np.r_[codes, np.zeros(1, np.uint32)]
    for at in range(0, len(codes) - 2, _BLOCK):
        block = codes[at : at + _BLOCK + 2].astype(np.uint64)
        a, b, c = block[:-2], block[1:-1], block[2:]
        grams = np.concatenate([
            (_NONE << _BITS | _NONE) << _BITS | a[a != 0],
            ((_NONE << _BITS | a) << _BITS | b)[(a != 0) | (b != 0)],
            ((a << _BITS | b) << _BITS | c)[b != 0],
        ])
        found, n = np.unique(grams, return_counts=True)
        keys, counts = _merged(np.r_[keys, found], np.r_[counts, n]) if len(keys) else (found, n)
    return keys, counts


def _ranked(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent n-grams, most frequent first, ties by code."""
    if len(keys) > size:  # what is rarer than the last one in can't be ranked
        keep = counts >= np.partition(counts, len(counts) - size)[len(counts) - size]
        keys, counts = keys[keep], counts[keep]
    return keys[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    docs_per_language: int = DOCS_PER_LANGUAGE, size: int = PROFILE_SIZE,
) -> dict[str, list[int]]:
    """N-gram codes by rank for each language of `labelled`.

    Learns from about `docs_per_language` documents of each language (all, if
    there are fewer), drawn by the hash of their id, so that reruns learn the
    same.  Rows without text or language teach nothing.  What reaches the driver
    is `size` numbers per language."""
    known = labelled.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
        (F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)).alias("draw"),
    ).where("lang is not null and text is not null")
    shares = {r["lang"]: docs_per_language / r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return {}
    chosen = F.lit(False)
    for lang, share in shares.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.col("draw") < share))

    def count(batches):
        totals: dict[str, tuple] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                new = count_ngrams(text)
                old = totals.get(lang)
                totals[lang] = _merged(np.r_[old[0], new[0]], np.r_[old[1], new[1]]) if old else new
        for lang, (keys, counts) in totals.items():
            yield pd.DataFrame({"lang": lang, "gram": keys.astype(np.int64), "n": counts})

    best_first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        known.where(chosen).select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= size)
    )
    profiles: dict[str, list[int]] = {}
    for r in sorted(ranked.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def identify(profiles: dict[str, list[int]], text: Column) -> Column:
    """Struct (lang, score) for a text: the nearest profile's language, and 1
    less its distance as a share of the largest possible one.

    Texts that are null or have no letter are `und` with score 0; ties go to
    the first language by name.  Without profiles the language is null."""
    langs = sorted(profiles)
    size = max([PROFILE_SIZE, *map(len, profiles.values())])
    tables = []
    for lang in langs:
        grams = np.array(profiles[lang], np.int64).astype(np.uint64)
        order = np.argsort(grams)
        tables.append((grams[order], order))

    def one(text: str | None) -> tuple[str | None, float]:
        keys, counts = count_ngrams(text)
        if not len(keys):
            return UNDETERMINED, 0.0
        if not langs:
            return None, 0.0
        own = _ranked(keys, counts, size)
        ranks = np.arange(len(own))
        far = []
        for grams, rank in tables:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            far.append(np.where(grams[at] == own, np.abs(rank[at] - ranks), size).sum())
        best = int(np.argmin(far))
        return langs[best], float(1 - far[best] / (size * len(own)))

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["lang", "score"])

    return nearest(text)


def predict_language(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `lang_score` of each whole text (see `identify`).

    Every row is judged alone, repeated rows too; columns of these two names are
    replaced, all others stay."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    found = docs.select(*kept, identify(profiles, F.col(text_col)).alias("__lang"))
    return found.select(*kept, F.col("__lang.lang").alias("lang_pred"), F.col("__lang.score").alias("lang_score"))
