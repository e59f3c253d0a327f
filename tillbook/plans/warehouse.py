"""A warehouse of closing facts stored as Parquet tables under one folder.

Tables are append-only and partitioned by the calendar day of `closed`, so a
reader that filters on closing days prunes partitions.  Every appended row
carries the id of the run that wrote it (`_run`).  Replacing a closing's facts
(after source corrections) appends the new rows plus a record in
`_replacements` naming the run whose rows are now current for that closing and
table; readers keep, for a replaced closing, only the rows of that run, and
ignore the rows of a replacing run until its record is written.  No file is ever rewritten or removed, so an interrupted write can always be
retried.

The folder should be on storage shared by the whole cluster.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tillbook.sources.schemas import CLOSINGS, FACT_SCHEMAS, LOAD_LOG, LOST_SALES, SALES_ADJUSTMENTS

TABLE_SCHEMAS: dict[str, StructType] = {
    **FACT_SCHEMAS, "closings": CLOSINGS, "load_log": LOAD_LOG, "sales_adjustments": SALES_ADJUSTMENTS,
    "lost_sales": LOST_SALES,
}
# Tables whose rows of one id can be replaced or withdrawn.
REPLACEABLE = (*FACT_SCHEMAS, "lost_sales")
REPLACEMENTS = StructType(
    [StructField("id", StringType()), StructField("table_name", StringType()), StructField("_run", StringType())]
)
DAY_COLUMN = "closed_day"
RUN_COLUMN = "_run"
# Ends the ids of runs whose rows count only once they are recorded as replacements.
REPLACING = "-replacing"
# Ends the ids of runs that withdraw closings: they replace facts by no rows.
WITHDRAWING = "-withdrawing" + REPLACING


def new_run_id() -> str:
    """Run ids sort by start time; the random suffix keeps them unique."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data: the
    session's `spark.checkpoint.dir`.

    A session with a local master, which has no other machines to share with,
    gets a new temporary folder if that is unset; on a cluster this is an error."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return folder


class Warehouse:
    """Closing fact tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def new_in_shared_folder(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A fresh, empty warehouse in a new folder under spark.checkpoint.dir."""
        return cls(spark, os.path.join(shared_folder(spark), f"{name}-{new_run_id()}"))

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def staging_folder(self, run_id: str) -> str:
        """Folder for one run's intermediate results."""
        return os.path.join(self.root, "_staging", run_id)

    def _exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path))

    def _raw(self, table: str) -> DataFrame:
        if table == "_replacements":
            full = REPLACEMENTS
        else:
            # The day is declared, as a table that only got empty appends has no day folders.
            own = [StructField(RUN_COLUMN, StringType()), StructField(DAY_COLUMN, DateType())]
            full = StructType(list(TABLE_SCHEMAS[table].fields) + own)
        if not self._exists(table):
            return self.spark.createDataFrame([], full)
        reader = self.spark.read.schema(full)
        if table != "_replacements":
            reader = reader.option("basePath", self.path(table))
        return reader.parquet(self.path(table))

    def table(self, table: str, days: tuple | None = None) -> DataFrame:
        """The current rows of a table, with its declared columns.  `days`
        (first, last), when given, limits the read to closings closed on those
        calendar days, which prunes the table's day partitions."""
        raw = self._raw(table)
        if days is not None:
            raw = raw.where(F.col(DAY_COLUMN).between(F.lit(days[0]), F.lit(days[1])))
        if table in REPLACEABLE:
            latest = (
                self._raw("_replacements")
                .where(F.col("table_name") == table)
                .groupBy("id")
                .agg(F.max(RUN_COLUMN).alias("_current"))
            )
            raw = raw.join(latest, on="id", how="left").where(
                F.when(F.col("_current").isNull(), ~F.col(RUN_COLUMN).endswith(REPLACING))
                .otherwise(F.col(RUN_COLUMN) == F.col("_current"))
            )
        return raw.select(*[f.name for f in TABLE_SCHEMAS[table].fields])

    def rows_of_run(self, table: str, run_id: str) -> DataFrame:
        """The rows one run appended to a table."""
        raw = self._raw(table).where(F.col(RUN_COLUMN) == F.lit(run_id))
        return raw.select(*[f.name for f in TABLE_SCHEMAS[table].fields])

    def withdrawn(self) -> DataFrame:
        """Ids of the closings whose facts are withdrawn."""
        latest = self._raw("_replacements").where("table_name = 'sales_header'").groupBy("id").agg(F.max(RUN_COLUMN).alias("_run"))
        return latest.where(F.col("_run").endswith(WITHDRAWING)).select("id")

    def ids(self, table: str) -> DataFrame:
        """Distinct closing ids present in a table."""
        return self.table(table).select("id").distinct()

    def append(self, table: str, df: DataFrame, run_id: str, in_time_order: bool = False) -> None:
        """Append rows (one Spark job; its commit makes the append atomic).

        `in_time_order` says that each task already holds a stretch of closing
        times, so its rows go to few days and are not shuffled once more."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[table].fields]
        out = df.select(*cols, F.lit(run_id).alias(RUN_COLUMN)).withColumn(
            DAY_COLUMN, F.to_date(F.col("closed"))
        )
        # Cluster rows by day before the partitioned write; adaptive execution
        # splits a busy day over several tasks and merges small ones.
        if not in_time_order:
            out = out.hint("rebalance", DAY_COLUMN)
        out.write.mode("append").option("compression", "zstd").partitionBy(DAY_COLUMN).parquet(self.path(table))

    def record_replacements(self, ids: DataFrame, tables: list[str], run_id: str) -> None:
        """Mark the rows of `run_id` as the current facts of `ids` in all of
        `tables`, by one write: readers see all of them replaced or none."""
        rows = ids.select("id").distinct().select(
            "id", F.explode(F.array(*map(F.lit, tables))).alias("table_name"), F.lit(run_id).alias(RUN_COLUMN)
        )
        rows.write.mode("append").parquet(self.path("_replacements"))
