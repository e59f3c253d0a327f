"""Reading the point-of-sale source tables.

Every table is read with its declared schema, so a drifting source type fails
the read instead of silently changing results.  Parquet is the default; JDBC
is supported for reading straight from the register database, partitioned on
the store column so that one query does not funnel the table through a single
connection.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.schemas import CASHIER_SCHEMAS, SOURCE_SCHEMAS


def read_parquet_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet` (a file or a folder of files) with its schema."""
    schema = (SOURCE_SCHEMAS | CASHIER_SCHEMAS)[table]
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{table}.parquet"))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    dbtable: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = "localid",
    lower_bound: int = 100,
    upper_bound: int = 1000,
    num_partitions: int = 64,
) -> DataFrame:
    """Read a source table over JDBC and conform it to the declared schema.

    Tables with a store column are read in `num_partitions` parallel slices of
    `localid`; lookup tables (no store column) are read in one query.
    """
    schema = SOURCE_SCHEMAS[table]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or table)
    reader = reader.option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and partition_column in schema.fieldNames():
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    lower = {c.lower(): c for c in df.columns}
    return df.select(
        [F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


@dataclass
class Sources:
    """Lazy access to the source tables of one extract.

    `folder` holds one `<table>.parquet` per table.  Alternatively pass
    `frames` with ready DataFrames (for JDBC reads or streams); those take
    precedence over the folder.
    """

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"source table {name!r} was not given and no folder is set")
            self.frames[name] = read_parquet_table(self.spark, self.folder, name)
        return self.frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS or name in CASHIER_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def with_tables(self, **frames: DataFrame) -> "Sources":
        merged = dict(self.frames)
        merged.update(frames)
        return Sources(self.spark, self.folder, merged)


def read_ledger(ledger: DataFrame, first=None, last=None) -> DataFrame:
    """Closings already loaded, optionally only those closed on the calendar
    days first..last (inclusive), as raw timestamp bounds pushed to the scan."""
    import datetime as dt

    from tillbook.functions.keys import ntz_literal

    if first is not None:
        ledger = ledger.where(F.col("closed") >= ntz_literal(first))
    if last is not None:
        ledger = ledger.where(F.col("closed") < ntz_literal(last + dt.timedelta(days=1)))
    return ledger
