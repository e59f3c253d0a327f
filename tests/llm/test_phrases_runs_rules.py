"""Phrases and periodic runs against plain Python, and rules on held-out texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from tillbook.llm import collocations, jobs, periodic_runs, rule_ensemble


def best_phrases(rows, min_count=10, top=2000, covered=50):
    """The definition of `collocations`, counted with dictionaries."""
    total, counts = Counter(), defaultdict(Counter)
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                for i in range(len(words) - k + 1):
                    counts[lang][tuple(words[i : i + k])] += 1
    out = []
    for lang, seen in counts.items():
        often = {phrase: a for phrase, a in seen.items() if len(phrase) > 1 and a >= min_count}
        around = Counter()
        for phrase, a in often.items():
            for part in (phrase[:2], phrase[1:]) if len(phrase) == 3 else ():
                around[part] = max(around[part], a)
        scored = []
        for phrase, a in often.items():
            if len(phrase) == 2 and around[phrase] and 100 * around[phrase] >= covered * a:
                continue
            score, k = min((1_000_000 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrases_of_documents(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    got = jobs.phrases(spark, data_dir(scale))
    assert sorted(map(tuple, got.collect())) == best_phrases(docs.select("lang", "text").collect())


def test_phrases_of_odd_rows(spark):
    rows = [
        (1, "en", "New York. new\tYORK new york\nnew york", 0), (1, "en", "New York. new\tYORK new york\nnew york", 0),
        (2, None, "a a a a a a", 0), (3, "und", "a a,a a", 0), (4, "en", None, 0), (5, "en", "", 0), (6, "", "Ä É ä É", 0),
        (None, "en", " \t..;", 0), (7, "fr", "x" * 5000 + " y " + "x" * 5000 + " y", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, word string")
    for min_count in (1, 2, 6):
        got = collocations.collocations(docs, jobs.new_folder(spark, "phrases"), min_count=min_count, top=3)
        assert sorted(map(tuple, got.collect())) == best_phrases([r[1:3] for r in rows], min_count, top=3)
    none = collocations.collocations(docs.limit(0), jobs.new_folder(spark, "phrases"))
    assert none.collect() == []


def test_filters_lose_nothing():
    rng = np.random.default_rng(3)
    for places in (2, 3):
        grams = rng.integers(0, 2**64, (places, 500), np.uint64, endpoint=False)[:, rng.integers(0, 500, 3000)]
        assert (collocations.restore(collocations.permute(grams)) == grams).all()
        for bits in (4, 8, 13):
            halves = [collocations.merge(collocations.permute(g), np.full(g.shape[1], 200)) for g in (grams[:, :999], grams[:, 999:])]
            rows = [collocations.unpack(r, places, bits) for half in halves for r in collocations.pack(*half, bits)]
            keys, counts = collocations.merge(np.hstack([k for k, _ in rows]), np.concatenate([c for _, c in rows]))
            want = Counter(map(tuple, grams.T.tolist()))
            assert dict(zip(map(tuple, collocations.restore(keys).T.tolist()), counts.tolist())) == {k: 200 * n for k, n in want.items()}


def test_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 7)
    data = b"one two three four, five. six seven, eight nine ten: eleven"
    blocks = list(collocations._cut(data))
    assert b"".join(blocks) == data and len(blocks) > 2
    assert all(b[-1:] in b",.:" for b in blocks[:-1])


def runs_by_comparison(words, min_words, min_repeats):
    """Runs found by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((*key, period) for key, period in found.items())


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (5, 3), (30, 4), (1, 3)])
def test_runs_equal_those_found_by_comparison(min_words, min_repeats):
    rng, seen = np.random.default_rng(min_words), 0
    for _ in range(400):
        parts = []
        for _ in range(rng.integers(1, 6)):
            cycle = rng.integers(0, rng.integers(1, 6), rng.integers(1, 90))
            repeated = np.tile(cycle, rng.integers(1, 6))
            parts.append(repeated[: len(repeated) - rng.integers(0, len(cycle))])
        words = np.concatenate(parts)
        want = runs_by_comparison(words.tolist(), min_words, min_repeats)
        assert periodic_runs.find_runs(words, min_words, min_repeats) == want
        seen += len(want)
    assert seen > 100


def test_long_runs_take_little_time():
    words = np.arange(300_000) % 100_000
    assert periodic_runs.find_runs(words) == [(0, 300_000, 100_000)]
    assert periodic_runs.find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_runs_of_odd_rows(spark):
    rows = [(1, "x " + "a b c " * 9 + "y", 5), (1, "x " + "a b c " * 9 + "y", 5), (None, None, 5), (3, " \n", 5), (4, "é " * 24, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = periodic_runs.periodic_runs(docs)
    assert got.columns == ["doc_id", "text", "n_words", "runs", "strongest", "collapsed"]
    by_id = {r["doc_id"]: r for r in got.collect()}
    assert got.count() == 5
    assert by_id[1]["runs"] == [(1, 27, 3)] and by_id[1]["collapsed"] == "x a b c y"
    assert by_id[4]["strongest"] == (0, 24, 1) and by_id[4]["collapsed"] == "é"
    for empty in (None, 3):
        assert tuple(by_id[empty])[2:] == (0, [], None, "")
    digests = {r["doc_id"]: r for r in jobs.run_digests(docs).collect()}
    assert digests[1]["exponent_milli"] == 9000 and digests[3]["start"] is None and digests[3]["n_runs"] == 0
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []


def test_strongest_run_is_compared_exactly():
    runs = [(5, 30_000_001, 10_000_000), (0, 30_000_000, 10_000_000), (9, 30_000_001, 10_000_000)]
    assert periodic_runs.strongest(runs) == (5, 30_000_001, 10_000_000)


def test_quality_of_held_out_documents(spark):
    scored = jobs.quality_scores(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").select("quality", "predicted", "score").collect()
    assert len(rows) > 500 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["quality"] == r["predicted"] for r in rows) >= 0.98 * len(rows)


def test_rules_of_odd_rows(spark):
    texts = ["good words in a row", "BAD BAD BAD BAD", None, "", "##!! %%", "x" * 100_000]
    rows = [(i, t, 7) for i, t in enumerate(texts)] * 2
    measured = rule_ensemble.text_statistics(spark.createDataFrame(rows, "doc_id int, text string, upper int"))
    assert measured.columns == ["doc_id", *rule_ensemble.STATISTICS] and measured.count() == 12
    empty = measured.where("doc_id in (2, 3)").drop("doc_id").distinct().collect()
    assert [tuple(r) for r in empty] == [(0.0,) * len(rule_ensemble.STATISTICS)]
    for labels in ("cast(null as int)", "1"):
        same = rule_ensemble.learn_rules(measured.selectExpr("*", f"{labels} as label"), "label")
        assert same.rules == () and measured.select(same.score().alias("s")).where("s between 0 and 1").count() == 12
    rules = rule_ensemble.learn_rules(measured.selectExpr("*", "int(upper < 0.5) as label"), "label")
    apart = measured.select(rules.score().alias("s")).groupBy().agg({"s": "min"}).first()
    assert apart[0] < 0.5 and rules.rules


def test_tree_paths_keep_the_tightest_limits():
    tree = "Tree\n  If (feature 0 <= 5.0)\n   If (feature 0 <= 2.0)\n    Predict: 0.0\n   Else (feature 0 > 2.0)\n    Predict: 1.0\n  Else (feature 0 > 5.0)\n   Predict: 1.0\n"
    assert rule_ensemble.tree_paths(tree) == [
        (("words", "<=", 5.0),), (("words", "<=", 2.0),), (("words", "<=", 5.0), ("words", ">", 2.0)), (("words", ">", 5.0),)
    ]
