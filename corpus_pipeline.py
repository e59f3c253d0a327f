"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; between stages
the documents are written as Parquet and read again, so a lost executor costs no
more than the stage it was in.  All stages but the last return the columns of
their documents; those that a stage does not work on come out as they went in,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import jobs, language, mixing, ngram_join, packing, secret_spans
from tillbook.plans.staging import stage


#: Rows that Spark hands to Python at a time, at most.  Its default of 10,000
#: takes tens of megabytes of text several times over in every task.
BATCH_ROWS = 2_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to `BATCH_ROWS`; a smaller one stays.

    Spark reads the setting when a stage's result is written, so `run` sets it back."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def apart(docs: DataFrame) -> DataFrame:
    """Whole rows in one column `document`, so that what an operator adds meets no
    column of the documents."""
    return docs.select(F.struct(*docs.columns).alias("document"))


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: those without a letter.  Others without a
    known language get the predicted one."""
    limit_batches(spark)
    found = language.predict_language(apart(docs), language.learn_profiles(docs), text_col="document.text")
    named = found.where(~F.col("lang_pred").eqNullSafe(language.UNDETERMINED))
    lang = F.coalesce("document.lang", "lang_pred")
    return named.select(F.col("document").withField("lang", lang).alias("document")).select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id.

    Of several rows with that id, the smallest stays; rows without id all stay."""
    limit_batches(spark)
    groups = ngram_join.group_documents(docs.select("doc_id", "text"), jobs.new_folder(spark, "shingles"))
    ids = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("component_id") != F.col("doc_id")).alias("copy"), F.count("*").alias("rows")
    )
    single = docs.join(ids.where("copy or rows > 1"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.join(ids.where("not copy and rows > 1"), "doc_id", "left_semi")
    smallest = repeated.groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return single.union(smallest.select("row.*"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in texts by a mask."""
    found = secret_spans.find_secrets(apart(docs), text_col="document.text")
    text = secret_spans.mask_secrets(F.col("document.text"), F.col("secret_spans"))
    masked = found.select("document", text.alias("text"))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until sources have their weights in the mix."""
    shared = jobs.new_folder(spark, "mix")
    mixed = mixing.mix_sources(
        apart(docs), shared, jobs.rotating_weights, id_col="document.doc_id", text_col="document.text",
        source_col="document.source",
    )
    return mixing.repeat_documents(mixed.select("document", "times")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of token ids, each from one document."""
    limit_batches(spark)
    return packing.pack_documents(docs, jobs.vocabulary())


STAGES = [
    ("language", keep_languages),
    ("similar documents", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shared = jobs.new_folder(spark, "corpus")
    before = spark.conf.get(BATCH_SETTING)
    try:
        for number, (_, apply) in enumerate(STAGES):
            docs = stage(apply(spark, docs, folder), f"{shared}/{number}")
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
