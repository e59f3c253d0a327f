"""URL rules, secrets, quality rules and source mixing against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillbook.llm import jobs, mixing, quality_rules, secret_spans, url_rules

#: Texts made up for the tests: nulls, white space, long words and repeated rows.
TEXTS = [
    None, "", " \n\t ", "one", "a b c a b c a b", "x\ny\nx\n\n \nx y z\n", "é\u00a0ü\u2003ß " * 40,
    "word " * 30_000, "# $% & | <b>", "same text", "same text", "a\rb\x0bc\x0cd\x1ce",
]


def documents(spark, texts=TEXTS, source=None):
    rows = [(i, t, source and source[i]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def sf_documents(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))


# URLs --------------------------------------------------------------------


def judge(url, rules):
    """Site rules by string comparison, other patterns without an index."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fit = []
    for pattern, action in rules:
        site, slash, rest = pattern.removeprefix("||").partition("/")
        if pattern[:2] == "||" and (host == site or host.endswith("." + site)) and path.startswith(slash + rest):
            fit.append((-len(pattern), pattern[2:], action))
    if fit:
        return host, path, *min(fit)[1:]
    words = set(re.split("[^a-z0-9]+", (host + path).lower()))
    bad = any(pattern[1:-1] in words for pattern, _ in rules if pattern[:2] != "||")
    return host, path, None, "block" if bad else "allow"


def rule_table(spark, rules):
    return spark.createDataFrame(rules, "pattern string, action string")


def test_urls_are_judged_as_by_running_every_rule(spark):
    rules = jobs.SITE_RULES + [(p, "block") for p in url_rules.UNWANTED]
    urls = [
        None, "", "no scheme.com/", "http://", "http://A.COM", "http://a.com/", "https://x.example.com/en/1?q=/a/",
        "https://www.example.com/en/", "https://www.example.com/en", "http://b.net/es/#x", "http://b.net/ES/",
        "http://net/fr/1", "http://casino.net/", "http://casinos-x.org/?casino", "http://mycasino.org/a",
        "http://b.org/x/POKER/1", "http://b.org/poker", "http://b.org?poker", "ftp://é.org/bet/", "http://b.org/bet_x",
        "http://b.org:80/en/", "x://y://casino.org/",
    ] + ["http://b.org/bet/"] * 3
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rule_table(spark, rules)).collect()}
    assert got == {i: judge(u, rules) for i, u in enumerate(urls)}


def test_url_rules_of_any_form(spark):
    rules = rule_table(spark, [("track*.gif", "block"), ("/pixel.", "block"), ("/pixel.png", "allow"), (None, "block"), ("x", None)])
    tokens = {r["rule"]: r["tokens"] for r in url_rules.parse_rules(rules).collect()}
    assert tokens == {"track*.gif": [""], "/pixel.": ["pixel"], "/pixel.png": ["pixel"]}
    pages = spark.createDataFrame(
        [(1, "http://a.b/tracker/x.gif"), (2, "http://a.b/pixel.png"), (3, "http://a.b/pixel.jpg"), (4, None)],
        "page_id long, url string",
    )
    verdicts = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, rules).collect()}
    assert verdicts == {1: "block", 2: "allow", 3: "block", 4: "allow"}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == 4


def test_long_rule_lists_judge_as_running_every_rule(spark):
    draw = random.Random(5)  # sites, paths and words made up for the test
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(3000)]
    rules = {(f"^{a}^", "block") for a in words[:2000]}
    for _ in range(100_000):
        a, b = draw.choices(words, k=2)
        rules.add((f"||{a}.{draw.choice(['org', 'net'])}/{draw.choice(['', b, b + '/'])}", draw.choice(["allow", "block"])))
    urls = [f"http://{draw.choice(['', 'www.'])}{a}.{draw.choice(['org', 'net'])}/{b}/{c}" for a, b, c in
            (draw.choices(words, k=3) for _ in range(150))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_rules.judge_urls(pages, rule_table(spark, sorted(rules))).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged}
    assert got == {i: judge(u, rules) for i, u in enumerate(urls)}
    assert sum(r["rule"] is not None for r in judged) > 100


# Secrets -----------------------------------------------------------------

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)


def known_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


#: Credentials made up for the tests, among near misses.
SECRETS = TEXTS + [
    "é😀 password = 'abcdef' and token:token:abcdef then SECRET=abc.def-g",
    "api_key: 12345 apikey==abcde api__key=abcdefg", "AKIA" + "A" * 15 + " AKIA" + "B" * 16 + " AKIAAKIA" + "C9" * 9,
    "token=" + "0123456789abcdef" * 3 + " " + "deadbeef" * 3, "key q8Zr2Lx0Vb7Nw4Tj9Yk1Mf6Hs3Dc5Gp end",
]


def test_known_secrets_as_by_python(spark):
    for docs in (documents(spark, SECRETS), sf_documents(spark)):
        rows = secret_spans.find_secrets(docs).select("text", "known_spans", "secret_spans").collect()
        for r in rows:
            assert [tuple(s) for s in r["known_spans"]] == known_spans(r["text"])
            assert set(r["known_spans"]) <= set(r["secret_spans"])


def test_random_strings_are_secrets_and_words_are_not(spark):
    texts = ["see q8Zr2Lx0Vb7Nw4Tj9Yk1Mf6Hs3Dc5Gp end", "an extraordinarilylongword1word1word1", "abcdefghij0123456789AB"]
    rows = secret_spans.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[(s["start"], s["end"], s["kind"]) for s in r["secret_spans"]] for r in rows] == [[(4, 35, "entropy")], [], []]


def test_random_strings_of_every_alphabet_are_secrets(spark):
    draw = random.Random(5)  # credentials made up for the test
    lower, digits = string.ascii_lowercase, string.digits
    alphabets = [lower, string.ascii_letters, lower + digits, string.ascii_letters + digits + "-_"]
    keys = ["".join(draw.choices(a, k=n)) for a in alphabets for n in (16, 20, 32) for _ in range(50)]
    keys += ["".join(draw.choices(a, k=n)) for a, n in ((digits, 24), ("0123456789ABCDEF", 20)) for _ in range(50)]
    rows = secret_spans.find_secrets(documents(spark, [f"see {k} end" for k in keys])).collect()
    found = [any((s["start"], s["end"]) == (4, 4 + len(keys[r["doc_id"]])) for s in r["secret_spans"]) for r in rows]
    assert sum(found) >= 0.96 * len(keys)


def test_listed_words_excuse_only_themselves(spark):
    texts = [  # credentials made up for the test
        "example/q8Zr2Lx0Vb7Nw4Tj9Yk1", "id=DE4D10CC93A7F5B2610E", "your_placeholder_example_key", "4785380592391139",
        "abcdefghijklmnopqrstuvwxyz0123456789", "internationalization-of-documents", "src/main/resources/templates",
        "2024-01-15-annual-report-2023", "Donaudampfschifffahrtsgesellschaft", "=" * 5000,
    ]
    rows = secret_spans.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert [len(r["secret_spans"]) for r in rows] == [1, 1] + [0] * 8


def test_window_entropy_equals_direct_count(spark):
    strings = ["aaaaaaaaaaaaaaaaaaaaaaaa", "q8Zr2Lx0Vb7Nw4Tj9Yk1Mf6Hs3Dc5Gp", "short", "abababababababababababxyz0123456789"]

    def direct(s, w=20):
        windows = [Counter(s[i : i + w]) for i in range(len(s) - w + 1)]
        return max([0.0, *(-sum(c / w * math.log2(c / w) for c in n.values()) for n in windows)])

    got = documents(spark, strings).select(secret_spans.window_entropy(F.col("text")).alias("h"), "text").collect()
    assert all(r["h"] == pytest.approx(direct(r["text"]), abs=1e-9) for r in got)


def test_masks_replace_secrets_only(spark):
    found = secret_spans.find_secrets(documents(spark, SECRETS + ["use AKIA" + "B" * 16 + ", please"]))
    rows = found.select("text", "secret_spans", secret_spans.mask_secrets(F.col("text"), F.col("secret_spans")).alias("m")).collect()
    assert rows[-1]["m"] == "use [SECRET], please"
    assert all(r["m"] == r["text"] for r in rows if not r["secret_spans"])
    assert not any(known_spans(r["m"]) for r in rows)


# Quality -----------------------------------------------------------------


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
        len(lines) - len(set(lines)), len(inside), len(set(words)),
    )


def test_measurements_as_by_plain_count(spark):
    for docs in (documents(spark), sf_documents(spark)):
        texts = {r["doc_id"]: r["text"] for r in docs.collect()}
        for r in quality_rules.rule_ledger(docs).collect():
            assert tuple(r)[1:8] == plain_measures(texts[r["doc_id"]])


def test_ablation_counts_what_one_rule_decides(spark):
    ledger = quality_rules.rule_ledger(documents(spark)).cache()
    rows = ledger.collect()
    for r in quality_rules.ablation(ledger, quality_rules.STANDARD).collect():
        bit = 1 << [name for name, _ in quality_rules.RULES].index(r["rule"])
        assert r["failing"] == sum(bool(x["failed"] & bit) for x in rows)
        assert r["only_this"] == sum(x["failed"] == bit for x in rows)
    empty = quality_rules.ablation(ledger.limit(0), quality_rules.BASE).collect()
    assert [(r["failing"], r["only_this"]) for r in empty] == [(0, 0)] * 2


# Mixing ------------------------------------------------------------------


def filled(sizes, weights, total, max_epochs=3):
    """Targets by the definition: clamp what is above its cap and share the rest again."""
    targets = dict.fromkeys(sizes, 0.0)
    free = {s for s in sizes if sizes[s] > 0 and weights[s] > 0}
    left = total
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * level > max_epochs * sizes[s]}
        for s in full or free:
            targets[s] = max_epochs * sizes[s] if full else weights[s] * level
        left -= sum(targets[s] for s in full)
        free = free - full if full else set()
    return targets


@pytest.mark.parametrize("total", [None, 50, 5000, 100_000])
def test_water_filling_shares_excess_by_weight(spark, total):
    sizes = {"a": 100, "b": 10, "c": 1000, "d": 0, "e": 7, "f": 300}
    weights = {"a": 1, "b": 3, "c": 2, "d": 1, "e": 9, "f": 0}
    rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, size long, weight int")
    got = {r["source"]: r["target"] for r in mixing.water_fill(rows, total).collect()}
    assert got == pytest.approx(filled(sizes, weights, sum(sizes.values()) if total is None else total))
    assert mixing.water_fill(rows.limit(0), total).collect() == []


def test_mix_takes_near_targets(spark):
    docs = sf_documents(spark)
    rows = mixing.mix_sources(docs, jobs.new_folder(spark, "mix"), jobs.rotating_weights).collect()
    assert len(rows) == docs.count()
    sizes = Counter()
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        sizes[r["source"]] += r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = filled(sizes, {s: 1 + i % 3 for i, s in enumerate(order)}, sum(sizes.values()))
    for source in sizes:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sizes[source] and own[0]["target"] == pytest.approx(targets[source])
        assert all(r["taken"] <= 3 * r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - targets[source]) <= max(r["size"] for r in own) / 2 + 1
    again = mixing.mix_sources(docs, jobs.new_folder(spark, "mix"), jobs.rotating_weights)
    assert {(r["doc_id"], r["taken"]) for r in again.collect()} == {(r["doc_id"], r["taken"]) for r in rows}


def test_mix_of_odd_rows(spark):
    names = ["target", "row", "slot", "cut", "__source"]
    docs = documents(spark, source=["b", None] * 6).select("*", *(F.lit("own").alias(n) for n in names))
    mixed = mixing.mix_sources(docs, jobs.new_folder(spark, "mix"), jobs.rotating_weights)
    assert mixed.count() == 12 and mixed.where("target is null").count() == 0
    assert mixed.where("row = 'own' and slot = 'own' and cut = 'own' and __source = 'own'").count() == 12
    assert mixing.repeat_documents(mixed).count() == sum(r["times"] for r in mixed.collect())
    assert mixing.mix_sources(docs.limit(0), jobs.new_folder(spark, "mix"), jobs.rotating_weights).count() == 0


def test_hash_column_of_spans(spark):
    rows = jobs.document_secrets(spark, data_dir("sf0.001")).collect()
    texts = {r["doc_id"]: r["text"] for r in sf_documents(spark).collect()}
    for r in rows:
        joined = ",".join(f"{k}:{a}:{b}" for a, _, b, k in known_spans(texts[r["doc_id"]]))
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
