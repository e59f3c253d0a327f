"""Monthly VAT sales books: every receipt, invoice and cancellation by folio.

Books and quarantine are parts of one dataset, written to a folder of its own per
run and published by one small record written last.  Readers follow the newest
record, so they see all books of a run or those of the run before.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.vat import money, vat_net_first
from tillbook.operators.assignment import filter_documents
from tillbook.operators.closings import scope_registers
from tillbook.operators.sales import INVOICE, RECEIPT, SALE, SALE_CANCEL
from tillbook.plans.warehouse import new_run_id
from tillbook.sources.schemas import TICKET_KEY

FOLIO = ("document", "documenttype", "invoicetype")
BOOK = (
    "month date, opendate timestamp_ntz, localid int, pos int, ticketnumber string, document string, documenttype string, "
    "invoicetype string, grossamount decimal(18,3), taxamount decimal(18,3), netamount decimal(18,3), problem string"
)


def vat_sales(tickets: DataFrame, items: DataFrame, discounts: DataFrame, rate: Decimal) -> DataFrame:
    """One row per ticket with gross, VAT and net, and what is wrong with its folio:
    `missing`, `repeated` or null."""
    sold = filter_documents(scope_registers(tickets), (SALE, SALE_CANCEL), (RECEIPT, INVOICE)).select(*TICKET_KEY, *FOLIO)
    lines = items.groupBy(*TICKET_KEY).agg(F.sum("signednationalamount").alias("amount"))
    off = discounts.distinct().groupBy(*TICKET_KEY).agg(F.sum("discountamount").alias("discount"))
    folio = F.trim("document") != ""
    repeated = sold.distinct().where(folio).groupBy(*FOLIO).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    discount = F.when(F.col("documenttype") == SALE, -F.col("discount")).otherwise(F.col("discount"))
    gross = money(F.coalesce(F.col("amount"), F.lit(0)) + F.coalesce(discount, F.lit(0)))
    net, tax = vat_net_first(F.col("grossamount"), rate)
    problem = F.when(~F.coalesce(folio, F.lit(False)), "missing").when(F.col("n").isNotNull(), "repeated")
    return (
        sold.distinct().join(lines, on=list(TICKET_KEY), how="left").join(off, on=list(TICKET_KEY), how="left")
        .join(repeated, on=list(FOLIO), how="left")
        .select(F.trunc(F.to_date("opendate"), "month").alias("month"), *TICKET_KEY, *FOLIO, gross.alias("grossamount"),
                problem.alias("problem"))
        .withColumns({"taxamount": tax, "netamount": net})
        .select(*(column.split()[0] for column in BOOK.replace("(18,3)", "").split(", ")))
    )


class VatBooks:
    """The published books in `folder`, which is shared by the cluster."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def publish(self, rows: DataFrame, before_publishing=None) -> None:
        """Write `rows` by kind and month, then make them the current books."""
        run = new_run_id()
        kind = F.when(F.col("problem").isNull(), "book").otherwise("quarantine")
        parts = rows.withColumns({"kind": kind, "book_month": F.col("month")}).hint("rebalance", "kind", "book_month")
        parts.write.partitionBy("kind", "book_month").parquet(f"{self.folder}/runs/{run}")
        if before_publishing:
            before_publishing(run)
        self.spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{self.folder}/published")

    def _read(self, kind: str) -> DataFrame:
        run = self.spark.read.schema("run string").parquet(f"{self.folder}/published").agg(F.max("run")).first()[0]
        rows = self.spark.read.schema(f"{BOOK}, kind string, book_month date").parquet(f"{self.folder}/runs/{run}")
        return rows.where(F.col("kind") == kind).drop("kind")

    def book(self, month=None) -> DataFrame:
        """The current book of a month, or of all."""
        rows = self._read("book")
        return (rows if month is None else rows.where(F.col("book_month") == F.lit(month))).drop("book_month")

    def quarantine(self) -> DataFrame:
        """Tickets whose folio is missing or repeated."""
        return self._read("quarantine").drop("book_month")


VAT_SALES_BOOK_SQL = """
WITH t AS (SELECT DISTINCT opendate, localid, pos, ticketnumber, document, documenttype, invoicetype FROM tickets
           WHERE localid BETWEEN 100 AND 999 AND documenttype IN ('sale', 'sale-cancel') AND invoicetype IN ('TEL', 'ICAE')),
l AS (SELECT opendate, localid, pos, ticketnumber, SUM(signednationalamount) AS a FROM ticketitems GROUP BY ALL),
d AS (SELECT opendate, localid, pos, ticketnumber, SUM(discountamount) AS d FROM (SELECT DISTINCT * FROM discounts) GROUP BY ALL),
r AS (SELECT document, documenttype, invoicetype FROM t GROUP BY ALL HAVING count(*) > 1),
g AS (SELECT t.*, CAST(COALESCE(l.a, 0) + CASE WHEN t.documenttype = 'sale' THEN -1 ELSE 1 END * COALESCE(d.d, 0)
                       AS DECIMAL(18,3)) AS grossamount
      FROM t LEFT JOIN l USING (opendate, localid, pos, ticketnumber) LEFT JOIN d USING (opendate, localid, pos, ticketnumber)),
n AS (SELECT *, CAST(ROUND(grossamount / 1.19, 3) AS DECIMAL(18,3)) AS netamount FROM g)
SELECT CAST(date_trunc('month', n.opendate) AS DATE) AS month, n.opendate, n.localid, n.pos, n.ticketnumber, n.document,
       n.documenttype, n.invoicetype, n.grossamount, n.grossamount - n.netamount AS taxamount, n.netamount,
       CASE WHEN n.document IS NULL OR trim(n.document) = '' THEN 'missing' WHEN r.document IS NOT NULL THEN 'repeated' END AS problem
FROM n LEFT JOIN r ON r.document = n.document AND r.documenttype = n.documenttype AND r.invoicetype = n.invoicetype
"""
