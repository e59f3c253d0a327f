"""Structured Streaming jobs over the register feeds.

Every job reads its source tables as file streams.  The closing load lands them
and then runs the batch load; the other jobs process micro-batches with
`foreachBatch`.  Each batch lands its rows in append-only Parquet tables
(partitioned by day) after an anti-join against what has already landed, so a
batch that is replayed after a failure writes nothing twice; the streaming
checkpoint records which source files were consumed, so a restart neither
skips nor repeats input.  Results that change as late rows arrive are
appended per batch with the batch id, and readers keep the latest version of
each key.  No state is kept in memory between batches, so copies and late
rows are handled however far apart they arrive.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillbook.config import LoadConfig
from tillbook.functions.keys import closing_id, ntz_literal
from tillbook.operators.assignment import assign_to_closing
from tillbook.operators.closings import Z_SUBCLASS, z_records
from tillbook.sources.readers import Sources
from tillbook.sources.schemas import LANDED_DAY, REGISTER, SOURCE_SCHEMAS, TICKET_KEY

BATCH_COLUMN = "_batch"
DAY = LANDED_DAY


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream `<folder>/<table>.parquet` with its declared schema.  A folder
    of files is streamed file by file as files arrive; a single file is
    streamed as one batch."""
    path = os.path.join(folder, f"{table}.parquet")
    if not _is_dir(spark, path):
        # A single file: a one-file glob keeps the file source happy.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.  Run it
    again (same checkpoint) to continue where it stopped."""
    query = (
        stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def on_days_of(rows: DataFrame) -> Column:
    """Whether a landed row lies on a day of `rows`.  The days of a batch are few
    and become literals, so other days' partitions are not read."""
    days = [r[0] for r in rows.select(DAY).distinct().collect()]
    known = F.col(DAY).isin([d for d in days if d is not None])
    return known | F.col(DAY).isNull() if None in days else known


class LandingTable:
    """An append-only Parquet table partitioned by day, written per batch."""

    def __init__(self, spark: SparkSession, path: str, schema, day: Column):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day = day

    def read(self) -> DataFrame:
        """The landed rows with their day column.  Read with the declared
        schema, so a folder left empty by an interrupted first write reads as
        an empty table."""
        columns = self.spark.createDataFrame([], self.schema).schema.fields
        full = StructType([*columns, StructField(DAY, DateType())])
        if not _is_dir(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def land_new(self, rows: DataFrame, key: list[str]) -> None:
        """Append the rows whose `key` (NULLs equal) has not landed yet.
        Replaying the same rows appends nothing."""
        staged = rows.withColumn(DAY, self.day).dropDuplicates([DAY, *key])
        landed = self.read().where(on_days_of(staged)).select(DAY, *key)
        cond = reduce(
            lambda a, b: a & b,
            [staged[c].eqNullSafe(landed[c]) for c in [DAY, *key]],
        )
        new = staged.join(landed, on=cond, how="left_anti")
        new.write.mode("append").partitionBy(DAY).parquet(self.path)


# Ticket feed deduplication ----------------------------------------------------


def dedup_ticket_feed(spark: SparkSession, tickets: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Land every distinct ticket row exactly once in `target`; rows that
    differ in any column are all kept."""
    cols = [f.name for f in SOURCE_SCHEMAS["tickets"].fields]
    table = LandingTable(spark, target, SOURCE_SCHEMAS["tickets"], F.to_date("opendate"))

    def batch(df: DataFrame, batch_id: int) -> None:
        table.land_new(df.select(*cols), cols)

    run_until_caught_up(tickets, batch, checkpoint)
    return table.read().select(*cols)


# Late ticket alerts -------------------------------------------------------------


def late_ticket_alerts(
    spark: SparkSession,
    tickets: DataFrame,
    closings_df: DataFrame,
    target: str,
    checkpoint: str,
    delay: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Alert once per (closing, ticket) when a ticket covered by the closing
    reaches the server more than `delay` after the closing was closed."""
    closings_df = closings_df.checkpoint(eager=True)
    schema = "id string, opendate timestamp_ntz, localid int, pos int, ticketnumber string, " \
             "received timestamp_ntz, delay_seconds bigint"
    table = LandingTable(spark, target, schema, F.to_date("opendate"))
    seconds = int(delay.total_seconds())

    def batch(df: DataFrame, batch_id: int) -> None:
        pairs = assign_to_closing(closings_df, df.select(*TICKET_KEY, "received"))
        late = pairs.join(closings_df.select("id", "closed"), on="id")
        wait = F.timestamp_diff("SECOND", F.col("closed"), F.col("received"))
        deadline = F.col("closed") + F.make_dt_interval(secs=F.lit(seconds))
        alerts = late.where(F.col("received") > deadline).select(
            "id", *TICKET_KEY, "received", wait.cast("long").alias("delay_seconds")
        )
        table.land_new(alerts, ["id", *TICKET_KEY])

    run_until_caught_up(tickets, batch, checkpoint)
    return table.read().select("id", *TICKET_KEY, "received", "delay_seconds")


# Hourly store sales --------------------------------------------------------------


def _ticket_events(tickets: DataFrame) -> DataFrame:
    return tickets.where(F.col("documenttype") == "sale").select(
        F.lit("t").alias("kind"), *TICKET_KEY, F.lit(None).cast("long").alias("line_id"),
        F.lit(None).cast("decimal(18,3)").alias("amount"),
    )


def _line_events(items: DataFrame) -> DataFrame:
    return items.select(
        F.lit("l").alias("kind"), *TICKET_KEY, F.col("id").alias("line_id"),
        F.col("signednationalamount").alias("amount"),
    )


def hourly_store_sales(
    spark: SparkSession, tickets: DataFrame, items: DataFrame, folder: str, checkpoint: str
) -> DataFrame:
    """Hourly sale tickets, lines and amount per store, kept correct when
    tickets or lines arrive late: each batch recomputes the hours it touched
    from the landed rows and appends them as the latest version."""
    # Zone-free truncation to the hour: the wall-clock hour of the register.
    hour = F.make_timestamp_ntz(
        F.year("opendate"), F.month("opendate"), F.dayofmonth("opendate"), F.hour("opendate"), F.lit(0), F.lit(0)
    )
    sale_tickets = LandingTable(spark, os.path.join(folder, "sale_tickets"),
                                "opendate timestamp_ntz, localid int, pos int, ticketnumber string",
                                F.to_date("opendate"))
    lines = LandingTable(spark, os.path.join(folder, "lines"),
                         "opendate timestamp_ntz, localid int, pos int, ticketnumber string, "
                         "line_id bigint, amount decimal(18,3)", F.to_date("opendate"))
    results = os.path.join(folder, "hourly")

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        sale_tickets.land_new(df.where(F.col("kind") == "t").select(*TICKET_KEY), list(TICKET_KEY))
        lines.land_new(
            df.where(F.col("kind") == "l").select(*TICKET_KEY, "line_id", "amount"), ["line_id"]
        )
        touched = df.select("localid", hour.alias("window_start"), F.to_date("opendate").alias(DAY)).distinct()
        days = on_days_of(touched)
        t = sale_tickets.read().where(days)
        t = t.withColumn("window_start", hour).join(touched, on=["localid", "window_start", DAY], how="left_semi")
        per_ticket = lines.read().where(days).groupBy(*TICKET_KEY).agg(
            F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amount")
        )
        hourly = t.join(per_ticket, on=list(TICKET_KEY), how="left").groupBy("localid", "window_start").agg(
            F.count(F.lit(1)).alias("tickets"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
            F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(18,3)").alias("amount"),
        )
        hourly.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("append").parquet(results)
        df.unpersist()

    events = _ticket_events(tickets).unionByName(_line_events(items))
    run_until_caught_up(events, batch, checkpoint)
    return latest_version(spark.read.parquet(results), ["localid", "window_start"]).select(
        "localid", "window_start", "tickets", "lines", "amount"
    )


def latest_version(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep, per key, the row of the highest batch id."""
    latest = df.groupBy(*key).agg(F.max(BATCH_COLUMN).alias("_latest"))
    return df.join(latest, on=key).where(F.col(BATCH_COLUMN) == F.col("_latest")).dropDuplicates(key)


# Register status ------------------------------------------------------------------


def _totals_events(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("subclass") == Z_SUBCLASS).select(
        F.lit("z").alias("kind"), "localid", "pos",
        F.col("closed").alias("ts"), "znumber", F.lit(None).cast("string").alias("ticketnumber"),
    )


def _ticket_arrivals(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        F.lit("t").alias("kind"), "localid", "pos", F.col("opendate").alias("ts"),
        F.lit(None).cast("int").alias("znumber"), "ticketnumber",
    )


def register_status(
    spark: SparkSession, totals: DataFrame, tickets: DataFrame, folder: str, checkpoint: str
) -> DataFrame:
    """Per register: last Z closing and distinct tickets taken since, kept
    current as closing records and tickets arrive in any order."""
    zs = LandingTable(spark, os.path.join(folder, "z"), "localid int, pos int, ts timestamp_ntz, znumber int",
                      F.to_date("ts"))
    seen = LandingTable(spark, os.path.join(folder, "tickets"),
                        "localid int, pos int, ts timestamp_ntz, ticketnumber string", F.to_date("ts"))
    results = os.path.join(folder, "status")

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        zs.land_new(df.where(F.col("kind") == "z").select("localid", "pos", "ts", "znumber"),
                    ["localid", "pos", "ts", "znumber"])
        seen.land_new(df.where(F.col("kind") == "t").select("localid", "pos", "ts", "ticketnumber"),
                      ["localid", "pos", "ts", "ticketnumber"])
        registers = df.select("localid", "pos").distinct()
        z = zs.read().join(registers, on=["localid", "pos"], how="left_semi")
        last = z.groupBy("localid", "pos").agg(
            F.max(F.struct("ts", "znumber")).alias("_last")
        ).select("localid", "pos", F.col("_last.ts").alias("last_closed"), F.col("_last.znumber").alias("last_znumber"))
        # Tickets before the earliest of these closings' days count for none of them.
        first_day = last.agg(F.to_date(F.min("last_closed"))).first()[0]
        t = seen.read().where(F.col(DAY) >= F.lit(first_day))
        t = t.join(last, on=["localid", "pos"]).where(F.col("ts") > F.col("last_closed"))
        since = t.groupBy("localid", "pos").agg(F.count(F.lit(1)).alias("tickets_since"))
        status = last.join(since, on=["localid", "pos"], how="left").select(
            "localid", "pos", "last_closed", "last_znumber",
            F.coalesce(F.col("tickets_since"), F.lit(0)).cast("long").alias("tickets_since"),
        )
        status.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("append").parquet(results)
        df.unpersist()

    events = _totals_events(totals).unionByName(_ticket_arrivals(tickets))
    run_until_caught_up(events, batch, checkpoint)
    return latest_version(spark.read.parquet(results), ["localid", "pos"]).select(
        "localid", "pos", "last_closed", "last_znumber", "tickets_since"
    )


# Continuous closing load -----------------------------------------------------------


def settled_closings(totals: DataFrame, patience: dt.timedelta) -> DataFrame:
    """Ids of the closings whose predecessor has arrived, or is no longer waited for.

    A register numbers its closings, so the record with the number before is the
    predecessor.  Numbers can be missing for good: once records arrive that closed
    `patience` later than a closing, on any register, it waits no more."""
    z = z_records(totals)
    before = z.select(*REGISTER, (F.col("znumber") + 1).alias("znumber")).distinct().withColumn("follows", F.lit(True))
    newest = totals.agg(F.max("closed")).first()[0]
    waited = F.col("closed") <= ntz_literal(newest - patience) if newest else F.lit(False)
    known = z.join(before, on=[*REGISTER, "znumber"], how="left")
    return known.where(F.col("follows") | waited).select(closing_id("closed", "localid", "pos").alias("id")).distinct()


def closing_load_stream(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    ledger: DataFrame,
    warehouse,
    folder: str,
    cfg: LoadConfig | None = None,
    patience: dt.timedelta | None = None,
) -> DataFrame:
    """Land every source table as it arrives, then load the closings not loaded yet.

    `streams` holds one stream per source table and `ledger` the closings loaded
    by an earlier system.  A run lands all that has arrived, each file once, and
    only then loads: a closing's tickets and its predecessor count whatever the
    order in which they came.  Run it again with the same `folder` and warehouse
    to go on.

    A closing is loaded once.  With `patience`, one whose predecessor has not arrived
    is held back for a later run (see `settled_closings`); without, as when the
    streams are complete, all are loaded.  Tickets and their lines land by day, so a
    run reads only the days of the closings it loads."""
    from tillbook.plans.load import TICKET_TABLES, run_load

    paths = {name: os.path.join(folder, name) for name in streams}
    queries = []
    for name, stream in streams.items():
        if name in TICKET_TABLES:
            stream = stream.withColumn(DAY, F.to_date("opendate"))
        writer = stream.writeStream.format("parquet").option("checkpointLocation", os.path.join(folder, "_checkpoints", name))
        writer = writer.option("compression", "zstd")  # every source row is kept a second time
        writer = writer.partitionBy(DAY) if name in TICKET_TABLES else writer
        queries.append(writer.trigger(availableNow=True).start(paths[name]))
    for query in queries:
        query.awaitTermination()
    landed = {}
    for name, path in paths.items():
        schema = SOURCE_SCHEMAS[name]
        if name in TICKET_TABLES:
            schema = StructType([*schema.fields, StructField(DAY, DateType())])
        landed[name] = spark.read.schema(schema).parquet(path)
    only = None if patience is None else settled_closings(landed["totals"], patience)
    run_load(Sources(spark, frames={**landed, "loaded_closings": ledger}), warehouse, cfg, only=only)
    return warehouse.table("closings")


__all__ = [
    "read_stream", "run_until_caught_up", "on_days_of", "LandingTable", "dedup_ticket_feed", "late_ticket_alerts",
    "hourly_store_sales", "register_status", "settled_closings", "closing_load_stream", "latest_version",
]


# Reference SQL (DuckDB dialect): what each stream holds once it has caught up
# with complete input tables.
def _stream_sql_parts():
    from tillbook.operators.assignment import _assignment_sql
    from tillbook.operators.closings import CLOSINGS_SQL, PENDING_CLOSINGS_SQL

    return CLOSINGS_SQL, PENDING_CLOSINGS_SQL, _assignment_sql(CLOSINGS_SQL)


_CLOSINGS_SQL, _PENDING_SQL, _PAIRS_SQL = _stream_sql_parts()

STREAM_TICKET_DEDUP_SQL = "SELECT DISTINCT * FROM tickets"

STREAM_LATE_TICKET_ALERTS_SQL = f"""
WITH a AS ({_PAIRS_SQL}), c AS ({_CLOSINGS_SQL})
SELECT a.id, a.opendate, a.localid, a.pos, a.ticketnumber, a.received,
       CAST(floor(epoch(a.received) - epoch(c.closed)) AS BIGINT) AS delay_seconds
FROM a JOIN c ON c.id = a.id WHERE a.received > c.closed + INTERVAL 1 HOUR
"""

STREAM_HOURLY_STORE_SALES_SQL = """
WITH t AS (SELECT DISTINCT opendate, localid, pos, ticketnumber FROM tickets WHERE documenttype = 'sale'),
l AS (SELECT opendate, localid, pos, ticketnumber, count(*) AS n, SUM(signednationalamount) AS a
      FROM ticketitems GROUP BY ALL)
SELECT t.localid, date_trunc('hour', t.opendate) AS window_start, count(*) AS tickets,
       COALESCE(SUM(l.n), 0) AS lines, COALESCE(SUM(l.a), 0) AS amount
FROM t LEFT JOIN l USING (opendate, localid, pos, ticketnumber) GROUP BY 1, 2
"""

STREAM_REGISTER_STATUS_SQL = """
WITH z AS (SELECT * FROM totals WHERE subclass = 'postotal'),
last AS (SELECT localid, pos, max(closed) AS last_closed FROM z GROUP BY 1, 2),
lz AS (SELECT z.localid, z.pos, last.last_closed, max(z.znumber) AS last_znumber
       FROM z JOIN last ON z.localid = last.localid AND z.pos = last.pos AND z.closed = last.last_closed
       GROUP BY 1, 2, 3),
t AS (SELECT DISTINCT opendate, localid, pos, ticketnumber FROM tickets)
SELECT lz.*, (SELECT count(*) FROM t WHERE t.localid = lz.localid AND t.pos = lz.pos
                AND t.opendate > lz.last_closed) AS tickets_since
FROM lz
"""

STREAM_CLOSING_LOAD_SQL = _PENDING_SQL
