"""Packing, languages, archives, page texts, vectors and similar documents."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.test_text_rules import TEXTS, documents, sf_documents
from tillbook.llm import jobs, language, nearest_vectors, ngram_join, packing, page_wrappers, web_archive


def test_packing_is_a_round_trip(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    texts = TEXTS + ["it's <|endoftext|> here", "  two  spaces \n\n", "1234 l'été", "x" + " " * 1_500_000 + "y"]
    texts += [r["text"] for r in sf_documents(spark).limit(50).collect()]
    pieces = defaultdict(list)
    rows = packing.pack_documents(documents(spark, texts), jobs.vocabulary()).collect()
    for r in rows:
        pieces[r["doc_id"]].append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r["start"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == ids
        assert all(r["doc_tokens"] == len(ids) and r["length"] in {1 << b for b in range(11)} for r in own)
        assert [r["start"] for r in own] == np.cumsum([0] + [r["length"] for r in own])[:-1].tolist()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    with pytest.raises(ValueError):
        packing.pack_documents(documents(spark), "", max_length=1000)


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in jobs.document_languages(spark, folder).collect() if r["held_out"]]
    assert all((zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    right = [r["lang_pred"] == truth[r["doc_id"]] for r in rows if truth[r["doc_id"]]]
    assert sum(right) / len(right) >= 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    profiles = language.learn_profiles(sf_documents(spark))
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(documents(spark), profiles).collect()}
    assert [i for i, lang in found.items() if lang == "und"] == [i for i, t in enumerate(TEXTS) if not any(map(str.isalpha, t or ""))]
    assert language.learn_profiles(documents(spark).withColumn("lang", F.lit(None).cast("string"))) == {}
    assert language.predict_language(documents(spark, ["abc"]), {}).first()["lang_pred"] is None


def test_ngram_counts_do_not_depend_on_blocks(monkeypatch):
    text = "Où est-ce,  l'été 12 ?" * 20
    whole = language.count_ngrams(text)
    monkeypatch.setattr(language, "_BLOCK", 7)
    assert all((a == b).all() for a, b in zip(whole, language.count_ngrams(text)))


def test_archives_give_back_pages(spark, tmp_path):
    payloads = [None, "", "<p>a</p>", "<p>a</p>", "é" * 100_000, "WARC/1.1\r\n\r\nx\r\n\r\n", "<p>a</p>"]
    pages = spark.createDataFrame(
        [(i, None if i == 2 else f"http://a.b/é {i}\n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string"
    )
    folder = str(tmp_path / "archives")
    manifest = web_archive.write_archives(web_archive.plan_records(pages), folder, "2024-01-01T00:00:00Z")
    chunks = defaultdict(list)
    for r in web_archive.read_archives(manifest, folder).collect():
        chunks[int(r["record_id"].split(":")[-1])].append(r)
    firsts = {}
    for i, payload in enumerate(payloads):
        data = (payload or "").encode()
        own = sorted(chunks[i], key=lambda r: r["chunk"])
        first = firsts.setdefault(data, i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert own[-1]["payload_bytes"] == len(data) and own[-1]["stated_digest"] == digest
        if first == i:
            assert b"".join(r["data"] for r in own) == data and own[-1]["digest"] == digest
            assert own[-1]["record_type"] == "response" and max(len(r["data"]) for r in own) <= web_archive.CHUNK
        else:
            assert own[-1]["record_type"] == "revisit" and own[-1]["refers_to"] == f"urn:row:{first}"
    stored = b"".join(gzip.decompress(p.read_bytes()) for p in Path(folder).glob("*.warc.gz"))
    assert stored.count(b"WARC-Type: ") == len(payloads)


#: Pages made up for the tests, without a marked article.
def page(i):
    return (
        f"<body><div class=top><a href=/>Home</a> <a href=/n>News</a></div><div id=m><h2>Title {i}</h2>"
        f"<p>Story {i} is long &amp; says <b>mu</b>ch about {i * 7}.<p>More{'<br>' * (i % 2)} on {i}</div>"
        "<form>Name <input></form><div class='cookie-notice'>We use cookies</div><div>All rights reserved</div>"
    )


def test_wrapper_finds_the_article_without_marks():
    wrapper = page_wrappers.infer_wrapper([page(i) for i in range(6)])
    assert "(<p>#</p>)+" in str(wrapper)
    text = page_wrappers.main_text(page(9), page_wrappers.describe(wrapper, 6))
    assert text == "Title 9 Story 9 is long & says much about 63. More on 9"


@pytest.mark.parametrize("around", [
    "<div class='content has-sidebar'>{}</div>", "<article class='post category-social'>{}</article>",
    "<form id=main><div class='post comments-open'>{}</div></form>",
])
def test_names_and_forms_around_the_article_do_not_drop_it(around):
    def whole(i):  # made up for the test
        story = f"<h1>Title {i}</h1><p>Story {i} says {'much ' * 20}</p><div class=share>Share it</div>"
        comments = f"<div id=comments>{f'Reader {i} disagrees. ' * 20}</div>"
        return f"<body><div class=menu-bar>Menu</div>{around.format(story)}{comments}<footer>End</footer>"

    wrapper = page_wrappers.describe(page_wrappers.infer_wrapper([whole(i) for i in range(6)]), 6)
    for known in (None, wrapper):
        assert page_wrappers.main_text(whole(9), known).endswith("Story 9 says " + " ".join(["much"] * 20))


def test_wrapper_chooses_between_main_text_and_marked_teasers():
    def teasers(i):  # made up for the test
        cards = "".join(f"<article><h3>Other {i + k}</h3></article>" for k in range(3))
        return f"<body><div id=m><p>Story {i} says {'much ' * 20}</p><p>More {i}</p></div><div class=cards>{cards}</div>"

    wrapper = page_wrappers.describe(page_wrappers.infer_wrapper([teasers(i) for i in range(6)]), 6)
    for known in (None, wrapper):
        assert page_wrappers.main_text(teasers(9), known) == "Story 9 says " + "much " * 20 + "More 9"


def text_by_wrapper(make, i=9, pages=6):
    """Main text of a page by the wrapper of others like it."""
    wrapper = page_wrappers.infer_wrapper([make(k) for k in range(pages)])
    return page_wrappers.main_text(make(i), page_wrappers.describe(wrapper, pages))


#: Around the article of pages made up for the tests.
BEFORE, AFTER = "<body><div class=top><a href=/>Home</a></div>", "<div>All rights reserved</div><footer>End</footer>"


def test_all_paragraphs_stay_where_sampled_pages_have_one():
    def make(i):
        return f"{BEFORE}<div id=m>{f'<p>Story {i} is told here</p>' * (3 if i == 9 else 1)}</div>{AFTER}"

    assert text_by_wrapper(make) == " ".join(["Story 9 is told here"] * 3)


@pytest.mark.parametrize("around", ["<div id=m>{}</div>", "{}", "<div id=page><div id=m>{}</div></div>"])
def test_headline_lead_and_shared_heading_stay(around):
    def make(i):
        body = f"<div class=body><h2>Summary</h2><p>Body {i} {'goes on ' * 40}</p><h2>Sources</h2><p>List {i}</p></div>"
        return BEFORE + around.format(f"<h1>Title {i}</h1><p>Lead of story {i}, a little longer</p>{body}") + AFTER

    assert text_by_wrapper(make) == (
        "Title 9 Lead of story 9, a little longer Summary Body 9 " + "goes on " * 40 + "Sources List 9"
    )


def test_deep_menus_are_left_out():
    def make(i):
        return f"<body><div class=menu>{'<div>' * 3000}Menu {i}{'</div>' * 3000}</div>{'<div>' * 3000}<p>Story {i}</p>{'</div>' * 3000}"

    assert text_by_wrapper(make, pages=3) == "Story 9"


def test_repeated_groups_and_long_pages():
    def make(i):
        return f"{BEFORE}<div id=m>{''.join(f'<h2>Part {i + k}</h2><p>Text {i * k}</p>' for k in range(50_000 if i == 9 else 2 + i))}</div>{AFTER}"

    wrapper = page_wrappers.infer_wrapper([make(0), make(1), make(9)])
    assert "(<h2>#</h2><p>#</p>)+" in str(wrapper)
    text = page_wrappers.main_text(make(9), page_wrappers.describe(wrapper, 3))
    assert text == " ".join(f"Part {9 + k} Text {9 * k}" for k in range(50_000))


def test_orders_are_aligned():
    a, b = [["a"], ["b"], ["c"], ["e"]], [["a"], ["c"], ["d"], ["e"]]
    assert page_wrappers.align(a, b) == [["a"], ["b"], ["c"], ["d"], ["e"]]
    assert page_wrappers.align([["a"], ["b"], ["c"]], [["b"], ["a"]]) == [["b", "a"], ["c"]]
    assert page_wrappers.fold([["a"], ["b"], ["a"], ["c"], ["d"], ["c"], ["e"]]) == [["a", "b"], ["c", "d"], ["e"]]


def test_marked_articles_and_odd_pages(spark):
    marked = (
        "<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav>Menu</nav><article><header><h1>A &lt;b&gt;"
        "</h1></header><p>One\n two</p><script>if (a<b) '</p>'</script><aside>Ad</aside><ul><li>x<li>y</ul>"
        "<section class='comments'><p>First!</p></section><!-- no --></article><footer>F</footer>"
    )
    assert page_wrappers.main_text(marked) == "A <b> One two x y"
    rows = [(1, "http://a.b/", marked), (2, None, None), (3, "http://a.b/", ""), (4, "x", "<" * 50), (5, "http://c.d/", "<div>" * 5000 + "deep")]
    rows += [(10 + i, "http://e.f/", page(i)) for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = page_wrappers.extract_text(pages, page_wrappers.host_wrappers(pages))
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert texts[1] == "A <b> One two x y" and texts[2] == texts[3] == "" and texts[5] == "deep"
    assert texts[13] == "Title 3 Story 3 is long & says much about 21. More on 3" and len(texts) == len(rows)


def test_nearest_vectors_reach_brute_force(spark):
    folder = data_dir("sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, units = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = defaultdict(set)
    for r in jobs.nearest_embeddings(spark, folder).collect():
        found[r["query_id"]].add(r["vec_id"])
    hits = total = 0
    for i in np.flatnonzero(ids % 50 == 0):
        scores = units @ units[i]
        scores[i] = -2
        hits += len(found[ids[i]] & set(ids[np.lexsort((ids, -scores))[:5]].tolist()))
        total += 5
    assert hits / total >= 0.95


def test_vectors_with_ties_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (1, [3.0, 0.0]), (2, [0.0, 1.0]), (4, None), (5, []), (6, [0.0, 0.0]),
            (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (None, [1.0, 0.0]), (10, [1.0, 0.0, 0.0]), (3, [2.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(vectors, lambda i: i == 0, k=5).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 1, 1.0), (2, 3, 1.0), (3, 2, 0.0)]
    assert nearest_vectors.nearest(vectors.limit(0), lambda i: i == 0).count() == 0


@pytest.mark.parametrize("copies", [lambda i: 2, lambda i: 9 if i == 1 else 1])
def test_repeated_rows_take_no_neighbours_place(spark, copies):
    draw = np.random.default_rng(4)
    rows = [(i, [1.0, *(0.01 * i * draw.standard_normal(7)).tolist()]) for i in range(60)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    again = spark.createDataFrame([r for r in rows for _ in range(copies(r[0]))], once.schema)
    units = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    nearest = [i for i in np.argsort(-(units @ units[0])) if i][:5]
    for vectors in (once, again):
        found = nearest_vectors.nearest(vectors, lambda i: i == 0).orderBy("rank").collect()
        assert [r["vec_id"] for r in found] == nearest


def brute_groups(texts):
    """Set sizes and smallest connected ids by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return [(len(s), p) for s, p in zip(sets, part)]


@pytest.mark.parametrize("chunk", [ngram_join.CHUNK, 7])
def test_similar_documents_as_by_all_pairs(spark, tmp_path, monkeypatch, chunk):
    monkeypatch.setattr(ngram_join, "CHUNK", chunk)
    draw = random.Random(3)
    texts = list(TEXTS) + ["a b", "A B", "b a", "a b c d e", "a b c d e f"]
    passage = [f"shared{i}" for i in range(30)]
    for family in range(4):  # chains of edits, so that some links are close to the limit
        words = [f"w{draw.randrange(3000)}" for _ in range(60 + 80 * family)]
        for _ in range(45):
            words = list(words)
            for _ in range(draw.randrange(1, 4)):
                words[draw.randrange(len(words))] = f"w{draw.randrange(3000)}"
            texts.append(" ".join(words))
    texts += [" ".join([f"u{draw.randrange(9000)}" for _ in range(40)] + passage) for _ in range(60)]
    rows = ngram_join.group_documents(documents(spark, texts), str(tmp_path / "groups")).collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert got == dict(enumerate(brute_groups(texts)))


def test_half_equal_hashes_do_not_link(spark, tmp_path):
    texts = ["w163474", "w191302", "W163474"]  # the first two hashes have equal upper halves
    first, second = (int(ngram_join.shingles(t, ngram_join._WordHashes())[0]) for t in texts[:2])
    assert first >> 32 == second >> 32 and first != second
    pairs = spark.createDataFrame([(0, 1), (0, 2)], "a long, b long")
    links = ngram_join.verify_pairs(pairs, documents(spark, texts), "doc_id", "text", str(tmp_path / "links"))
    assert [tuple(r) for r in links.collect()] == [(0, 2)]


def test_one_row_stays_of_each_group_of_similar_documents(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (3, "d e"), (3, "d e"), (3, "d e"), (4, "f"), (None, "g"), (None, "g"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, "a b c"), (3, "d e"), (4, "f"), (None, "g"), (None, "g"), (5, None)], key=str)


def test_similar_documents_of_an_empty_table(spark, tmp_path):
    assert ngram_join.group_documents(documents(spark).limit(0), str(tmp_path / "groups")).count() == 0


def test_paths_become_stars(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(300, 301), (301, 300)], "a long, b long")
    parts = {r["id"]: r["part"] for r in ngram_join.connect(links, str(tmp_path / "parts")).collect()}
    assert parts == {i: 0 for i in range(201)} | {300: 300, 301: 300}
