"""Streaming jobs, fed in several micro-batches, end where batch plans end."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tillbook import jobs
from tillbook.operators import analytics
from tillbook.plans.load import run_load
from tillbook.plans.warehouse import Warehouse
from tillbook.sources.readers import Sources
from tillbook.sources.schemas import FACT_SCHEMAS, SOURCE_SCHEMAS, TICKET_KEY
from tillbook.streaming import feeds


@pytest.fixture(scope="module")
def split_extract(spark):
    """The sf0.01 extract with tickets, lines and totals split into four files
    each (streamed one file per batch); one file of tickets repeats rows of
    another, arriving batches apart."""
    src = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-")
    for table in SOURCE_SCHEMAS:
        df = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
        path = os.path.join(out, f"{table}.parquet")
        if table in ("tickets", "ticketitems", "totals"):
            parts = df.randomSplit([1.0, 1.0, 1.0], seed=3)
            if table == "tickets":
                parts.append(parts[0].limit(200))
            for i, part in enumerate(parts):
                part.coalesce(1).write.parquet(os.path.join(path, f"part={i}"))
        else:
            df.coalesce(1).write.parquet(path)
    return out


def _flat(spark, folder, table):
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(os.path.join(folder, f"{table}.parquet", "*"))


def stream(spark, folder, table):
    return spark.readStream.schema(SOURCE_SCHEMAS[table]).option("maxFilesPerTrigger", "1").parquet(
        os.path.join(folder, f"{table}.parquet", "*")
    )


def test_ticket_dedup(spark, split_extract):
    run = tempfile.mkdtemp(prefix="run-")
    out = feeds.dedup_ticket_feed(spark, stream(spark, split_extract, "tickets"), os.path.join(run, "t"),
                                  os.path.join(run, "cp"))
    want = _flat(spark, split_extract, "tickets").distinct()
    assert spark_rows(out) == spark_rows(want)
    # A restart on the same checkpoint finds nothing new and writes nothing.
    again = feeds.dedup_ticket_feed(spark, stream(spark, split_extract, "tickets"), os.path.join(run, "t"),
                                    os.path.join(run, "cp"))
    assert again.count() == want.count()


def test_hourly_store_sales(spark, split_extract):
    run = tempfile.mkdtemp(prefix="run-")
    out = feeds.hourly_store_sales(
        spark, stream(spark, split_extract, "tickets"), stream(spark, split_extract, "ticketitems"), run,
        os.path.join(run, "cp"),
    )
    tickets = _flat(spark, split_extract, "tickets").where(F.col("documenttype") == "sale").dropDuplicates(
        list(TICKET_KEY))
    items = _flat(spark, split_extract, "ticketitems")
    per_ticket = analytics.ticket_totals(tickets, items)
    want = tickets.join(per_ticket, list(TICKET_KEY), "left").groupBy(
        "localid",
        F.make_timestamp_ntz(F.year("opendate"), F.month("opendate"), F.dayofmonth("opendate"),
                             F.hour("opendate"), F.lit(0), F.lit(0)).alias("window_start"),
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,3)").alias("amount"),
    )
    assert spark_rows(out) == spark_rows(want.select(*out.columns))


def test_register_status(spark, split_extract):
    run = tempfile.mkdtemp(prefix="run-")
    out = feeds.register_status(spark, stream(spark, split_extract, "totals"),
                                stream(spark, split_extract, "tickets"), run, os.path.join(run, "cp"))
    z = _flat(spark, split_extract, "totals").where(F.col("subclass") == "postotal")
    last = z.groupBy("localid", "pos").agg(F.max(F.struct("closed", "znumber")).alias("m")).select(
        "localid", "pos", F.col("m.closed").alias("last_closed"), F.col("m.znumber").alias("last_znumber"))
    t = _flat(spark, split_extract, "tickets").dropDuplicates(list(TICKET_KEY))
    since = t.join(last, ["localid", "pos"]).where(F.col("opendate") > F.col("last_closed")).groupBy(
        "localid", "pos").agg(F.count(F.lit(1)).alias("n"))
    want = last.join(since, ["localid", "pos"], "left").select(
        "localid", "pos", "last_closed", "last_znumber", F.coalesce("n", F.lit(0)).cast("long").alias("tickets_since"))
    assert spark_rows(out) == spark_rows(want)


def test_late_alerts_match_batch(spark, split_extract):
    flat = tempfile.mkdtemp(prefix="run-")
    for table in SOURCE_SCHEMAS:
        _flat_or_file = os.path.join(split_extract, f"{table}.parquet")
        df = _flat(spark, split_extract, table) if table in ("tickets", "ticketitems", "totals") else \
            spark.read.parquet(_flat_or_file)
        df.write.parquet(os.path.join(flat, f"{table}.parquet"))
    run = tempfile.mkdtemp(prefix="run-")
    closings_df = jobs.closings(spark, flat)
    alerts = feeds.late_ticket_alerts(spark, stream(spark, split_extract, "tickets"), closings_df,
                                      os.path.join(run, "a"), os.path.join(run, "cp"))
    pairs = jobs.ticket_closing_assignment(spark, flat).join(
        _flat(spark, split_extract, "tickets").select(*TICKET_KEY, "received").distinct(), list(TICKET_KEY))
    want = pairs.join(closings_df.select("id", "closed"), "id").where(
        F.col("received") > F.col("closed") + F.expr("INTERVAL 1 HOUR"))
    assert spark_rows(alerts.select("id", *TICKET_KEY)) == spark_rows(want.select("id", *TICKET_KEY))


def test_closing_load_equals_the_batch_load_whatever_the_order(spark):
    """Closing records arrive newest first, one file a batch, and tickets after them."""
    src = Sources(spark, data_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="run-")
    for table in SOURCE_SCHEMAS:
        df = src.table(table)
        if table == "totals":
            days = sorted(r[0] for r in df.select(F.to_date("closed")).distinct().collect() if r[0])
            middle = F.lit(days[len(days) // 2])
            late = F.coalesce(F.to_date("closed") >= middle, F.lit(True))
            for i, part in enumerate([df.where(late), df.where(~late)]):
                part.coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet", f"part={i}"))
        else:
            df.coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet", "part=0"))
    streams = {t: stream(spark, folder, t) for t in SOURCE_SCHEMAS if t != "loaded_closings"}
    run = tempfile.mkdtemp(prefix="run-")
    streamed, batch = Warehouse(spark, os.path.join(run, "w")), Warehouse(spark, os.path.join(run, "b"))
    for _ in range(2):  # the second run finds nothing new
        feeds.closing_load_stream(spark, streams, src.loaded_closings, streamed, os.path.join(run, "landed"))
    run_load(src, batch)
    for table in ("closings", *FACT_SCHEMAS):
        assert spark_rows(streamed.table(table)) == spark_rows(batch.table(table)), table
    for table in streams:
        landed = [f for _, _, files in os.walk(os.path.join(run, "landed", table)) for f in files if f.endswith(".parquet")]
        assert landed and all(f.endswith(".zstd.parquet") for f in landed), table


def test_batches_read_landed_rows_of_their_days_only(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "landed")
    table = feeds.LandingTable(spark, path, "ts timestamp_ntz, n int", F.to_date("ts"))
    rows = spark.sql("SELECT timestamp_ntz'2024-03-01 10:00:00' + make_dt_interval(id) AS ts, int(id) AS n FROM range(9)")
    table.land_new(rows, ["n"])
    table.land_new(rows, ["n"])
    one_day = rows.where("n = 4").withColumn(feeds.DAY, F.to_date("ts"))
    found = table.read().where(feeds.on_days_of(one_day))
    assert table.read().count() == 9 and [r["n"] for r in found.collect()] == [4]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_day" in plan
