"""Corpus operators applied to whole tables of a folder.

Each function takes a SparkSession and the folder holding `documents`, `pages`
and `embeddings` as `<table>.parquet`, and returns a DataFrame.  Tokenizer files
are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    collocations, language, mixing, nearest_vectors, ngram_join, packing, page_wrappers, periodic_runs,
    quality_rules, rule_ensemble, secret_spans, url_rules, web_archive,
)
from tillbook.plans.staging import stage
from tillbook.plans.warehouse import new_run_id, shared_folder

TOKENIZER = "byte_bpe_50k.json"

#: Sites that are always let in or kept out, whatever their URLs contain.
SITE_RULES = [
    ("||com/", "allow"), ("||example.com/en/", "block"), ("||www.example.com/en/", "allow"), ("||net/es/", "block"),
    ("||net/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder that does not exist yet, on the storage that the cluster shares."""
    return f"{shared_folder(spark)}/{name}-{new_run_id()}"


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of the standard quality policy per document."""
    ledger = quality_rules.rule_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails(quality_rules.BASE).alias("base_failed"),
        (~quality_rules.fails(quality_rules.STANDARD)).alias("kept"), "failed",
    )


def rotating_weights(place: Column) -> Column:
    """Weights 1, 2, 3, 1, ... over the sources in order."""
    return 1 + place % 3


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("words"))
    shared = new_folder(spark, "mix")
    sized = stage(docs, f"{shared}/sizes")  # texts are read once
    mixed = mixing.mix_sources(sized, shared, rotating_weights, size=F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def vocabulary(name: str = TOKENIZER) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in the training sequences."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def held_out(doc_id: str) -> Column:
    """A quarter of the documents, by id, that language profiles never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(held_out("doc_id"), F.lit(False)))
    profiles = language.learn_profiles(docs.where("not held_out"))
    found = language.predict_language(docs.select("doc_id", "held_out", "text"), profiles)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and where they stand."""
    found = secret_spans.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [secret_spans.count_kind(F.col("known_spans"), k).alias(f"n_{k}") for k in secret_spans.KNOWN]
    return found.select(
        "doc_id", *counts,
        F.sha2(secret_spans.spans_text(F.col("known_spans")).cast("binary"), 256).alias("base_sha256"),
        secret_spans.spans_text(F.col("secret_spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the site rule that says so."""
    rules = SITE_RULES + [(pattern, "block") for pattern in url_rules.UNWANTED]
    return url_rules.judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(rules, "pattern string, action string"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors.nearest(_table(spark, folder, "embeddings"), lambda vec_id: vec_id % 50 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: what each record holds."""
    shared = new_folder(spark, "archives")
    records = web_archive.plan_records(_table(spark, folder, "pages"))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest = web_archive.write_archives(records, shared, now)
    last = web_archive.read_archives(manifest, shared, keep_data=False)
    revisit = F.col("record_type") == "revisit"

    def row_id(column):
        return F.substring_index(column, ":", -1).cast("long")

    return last.select(
        row_id("record_id").alias("page_id"), "payload_bytes",
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", row_id("refers_to").alias("refers_to"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article on every page, without what surrounds it."""
    pages = _table(spark, folder, "pages")
    # Stored first, wrappers have a known size, by which Spark picks the join.
    wrappers = stage(page_wrappers.host_wrappers(pages).select("host", "wrapper"), new_folder(spark, "wrappers"))
    return page_wrappers.extract_text(pages, wrappers).withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return ngram_join.group_documents(_table(spark, folder, "documents"), new_folder(spark, "shingles"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by rules learned from `labels`.

    A fifth of the documents, by id, is held out and never learned from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    measured = stage(rule_ensemble.text_statistics(docs), new_folder(spark, "statistics"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = _table(spark, folder, "labels").select("doc_id", "quality").where(~held_out)
    rules = rule_ensemble.learn_rules(measured.join(labels, "doc_id"), "quality")
    scored = measured.select("doc_id", held_out.alias("held_out"), rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language."""
    return collocations.collocations(_table(spark, folder, "documents"), new_folder(spark, "phrases"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the strongest one, and digests
    of all runs and of the text without repetitions."""
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
