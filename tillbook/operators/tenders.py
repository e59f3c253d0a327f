"""Payments, rounding and deposits modules.

Takings are the payments of sale tickets per mode, card type and invoice
type, positive groups only, with VAT split tax first.  Cash rounding is
reported in the same tenders fact as a pseudo payment.  Deposits are listed
one row per deposit ticket.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import EXCLUDED_PAYMENT_MODES, ROUNDING_PAYMENT_ID, ROUNDING_PAYMENT_NAME
from tillbook.functions.keys import default_if_null
from tillbook.functions.vat import money, vat_tax_first
from tillbook.operators.assignment import document_filter, pairs_for
from tillbook.operators.closings import closing_columns
from tillbook.operators.sales import INVOICE, RECEIPT, SALE, conform
from tillbook.sources.schemas import TICKET_KEY


def valid_payments(payments: DataFrame, modes: DataFrame, excluded: tuple[int, ...] = EXCLUDED_PAYMENT_MODES) -> DataFrame:
    """Payments with a known mode other than the excluded ones (employee
    account), with the mode's name.  Manual ticket numbers never reach this
    step: the interval join only assigns numeric tickets."""
    known = (
        modes.where(~F.col("id").isin(*excluded)).select(F.col("id").alias("paymentmode"), F.col("name"))
    )
    return payments.join(known, on="paymentmode", how="inner")


def ticket_payments(pairs: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments of the assigned tickets.  Exact repeated payment rows count
    once; deduplicating after the join, on keys that contain the ticket key,
    reuses the join's partitioning and collapses copies map-side."""
    joined = pairs.join(payments, on=list(TICKET_KEY), how="inner")
    return joined.select(
        "id", *TICKET_KEY, "invoicetype", "paymentmode", "name", "cardtypespdh4", "amount"
    ).distinct()


def sum_payments(df: DataFrame) -> DataFrame:
    """Takings per closing, mode, raw card type (NULL and '' apart) and
    invoice type."""
    return df.groupBy("id", "paymentmode", "name", "cardtypespdh4", "invoicetype").agg(
        money(F.sum("amount")).alias("grossamount")
    )


def positive_totals(df: DataFrame, col: str) -> DataFrame:
    """Keep groups whose total is above zero."""
    return df.where(F.col(col) > 0)


def payment_summary(
    closings_df: DataFrame,
    tickets: DataFrame,
    payments: DataFrame,
    modes: DataFrame,
    rate: Decimal,
    assigned: DataFrame | None = None,
) -> DataFrame:
    """Positive takings per closing, mode, card type and invoice type.

    Card type is grouped as stored (NULL and '' apart) but shown with NULL as
    '', so two rows may look alike.  Unknown modes and excluded modes drop.
    """
    pairs = pairs_for(
        closings_df, tickets, document_filter((SALE,)), [*TICKET_KEY, "invoicetype"], assigned=assigned
    )
    grouped = positive_totals(sum_payments(ticket_payments(pairs, valid_payments(payments, modes))), "grossamount")
    net, tax = vat_tax_first(F.col("grossamount"), rate)
    out = grouped.select(
        "id",
        F.col("paymentmode").alias("paymentid"),
        "name",
        default_if_null(F.col("cardtypespdh4"), "").alias("cardtype"),
        "invoicetype",
        "grossamount",
        tax.alias("taxamount"),
        net.alias("netamount"),
        F.lit("0").alias("sendstate"),
        F.lit("0").alias("sendresponse"),
    )
    return conform(out.join(closing_columns(closings_df), on="id"), "tenders")


def nonpositive_takings(
    closings_df: DataFrame, tickets: DataFrame, payments: DataFrame, modes: DataFrame
) -> DataFrame:
    """Takings groups (closing, mode, raw card type, invoice type) that the
    positive-takings rule leaves out of tenders because refunds bring them to
    zero or below."""
    pairs = pairs_for(closings_df, tickets, document_filter((SALE,)), [*TICKET_KEY, "invoicetype"])
    sums = sum_payments(ticket_payments(pairs, valid_payments(payments, modes)))
    return sums.where(F.col("grossamount") <= 0).select(
        "id", F.col("paymentmode").alias("paymentid"), "name", F.col("cardtypespdh4").alias("cardtype"),
        "invoicetype", "grossamount",
    )


def sum_rounding(pairs: DataFrame) -> DataFrame:
    """Cash rounding per closing and invoice type; zero and negative sums
    stay, all-NULL gives NULL."""
    return pairs.groupBy("id", "invoicetype").agg(money(F.sum("rounded")).alias("grossamount"))


def rounding_summary(
    closings_df: DataFrame, tickets: DataFrame, assigned: DataFrame | None = None
) -> DataFrame:
    """Cash rounding per closing and invoice type as a pseudo payment row.
    Zero and negative sums stay; all-NULL rounding gives NULL."""
    cond = document_filter((SALE,), (RECEIPT, INVOICE))
    pairs = pairs_for(closings_df, tickets, cond, [*TICKET_KEY, "invoicetype", "rounded"], assigned=assigned)
    grouped = sum_rounding(pairs)
    out = grouped.select(
        "id",
        F.lit(ROUNDING_PAYMENT_ID).alias("paymentid"),
        F.lit(ROUNDING_PAYMENT_NAME).alias("name"),
        F.lit("").alias("cardtype"),
        "invoicetype",
        "grossamount",
        F.lit(Decimal("0.000")).alias("taxamount"),
        F.lit(Decimal("0.000")).alias("netamount"),
        F.lit("0").alias("sendstate"),
        F.lit("0").alias("sendresponse"),
    )
    return conform(out.join(closing_columns(closings_df), on="id"), "tenders")


def drop_zero_rounding(rounding: DataFrame) -> DataFrame:
    """Report variant: leave out a closing's rounding rows when they sum to 0
    over its invoice types (NULL counted as 0)."""
    total = F.sum(F.coalesce(F.col("grossamount"), F.lit(Decimal("0.000")))).over(
        Window.partitionBy("id")
    )
    return rounding.withColumn("_total", total).where(F.col("_total") != 0).drop("_total")


def tenders(payments_rows: DataFrame, rounding_rows: DataFrame) -> DataFrame:
    """The tenders fact: payment rows and rounding rows, aligned by name."""
    return payments_rows.unionByName(rounding_rows)


def deposits(closings_df: DataFrame, tickets: DataFrame, assigned: DataFrame | None = None) -> DataFrame:
    """One row per deposit ticket of each closing; a deposit covered by two
    closings appears under both."""
    pairs = pairs_for(
        closings_df, tickets, document_filter(("deposit",)),
        [*TICKET_KEY, "numerodeposito", "tipodeposito", "montodeposito"], assigned=assigned,
    )
    out = pairs.select(
        "id",
        F.col("numerodeposito").alias("folio"),
        F.col("tipodeposito").alias("type"),
        F.col("montodeposito").alias("amount"),
        F.lit("0").alias("sendstate"),
        F.lit("0").alias("sendresponse"),
    )
    return conform(out.join(closing_columns(closings_df), on="id"), "deposits")


# Reference SQL (DuckDB dialect) over the source tables.
def _tenders_sql_parts():
    from tillbook.operators.assignment import _assignment_sql
    from tillbook.operators.closings import CLOSINGS_SQL

    return (
        CLOSINGS_SQL,
        _assignment_sql(CLOSINGS_SQL, "documenttype = 'sale'"),
        _assignment_sql(CLOSINGS_SQL, "documenttype = 'sale' AND invoicetype IN ('TEL', 'ICAE')"),
        _assignment_sql(CLOSINGS_SQL, "documenttype = 'deposit'"),
    )


_CLOSINGS, _SALE_PAIRS, _ROUNDING_PAIRS, _DEPOSIT_PAIRS = _tenders_sql_parts()
_CK = (
    "c.id, c.localid, c.pos, c.opened, c.closed, c.ticketnumber_opened AS ticketnumberopened, "
    "c.ticketnumber_closed AS ticketnumberclosed, c.znumber AS z"
)

PAYMENT_SUMMARY_SQL = f"""
WITH a AS ({_SALE_PAIRS}), c AS ({_CLOSINGS}),
g AS (SELECT a.id, m.id AS paymentid, m.name, p.cardtypespdh4, a.invoicetype, SUM(p.amount) AS gross
      FROM a
      JOIN (SELECT DISTINCT * FROM payments) p
        ON p.opendate = a.opendate AND p.localid = a.localid AND p.pos = a.pos AND p.ticketnumber = a.ticketnumber
      JOIN paymentmodes m ON m.id = p.paymentmode
      WHERE m.id <> 40
      GROUP BY a.id, m.id, m.name, p.cardtypespdh4, a.invoicetype
      HAVING SUM(p.amount) > 0)
SELECT {_CK}, g.paymentid, g.name, COALESCE(g.cardtypespdh4, '') AS cardtype, g.invoicetype,
       CAST(g.gross AS DECIMAL(18,3)) AS grossamount,
       CAST(ROUND(g.gross * 0.19 / 1.19, 3) AS DECIMAL(18,3)) AS taxamount,
       CAST(g.gross - CAST(ROUND(g.gross * 0.19 / 1.19, 3) AS DECIMAL(18,3)) AS DECIMAL(18,3)) AS netamount,
       '0' AS sendstate, '0' AS sendresponse
FROM g JOIN c ON c.id = g.id
"""

NONPOSITIVE_TAKINGS_SQL = f"""
WITH a AS ({_SALE_PAIRS})
SELECT a.id, m.id AS paymentid, m.name, p.cardtypespdh4 AS cardtype, a.invoicetype,
       CAST(SUM(p.amount) AS DECIMAL(18,3)) AS grossamount
FROM a
JOIN (SELECT DISTINCT * FROM payments) p
  ON p.opendate = a.opendate AND p.localid = a.localid AND p.pos = a.pos AND p.ticketnumber = a.ticketnumber
JOIN paymentmodes m ON m.id = p.paymentmode
WHERE m.id <> 40
GROUP BY a.id, m.id, m.name, p.cardtypespdh4, a.invoicetype
HAVING SUM(p.amount) <= 0
"""

ROUNDING_SUMMARY_SQL = f"""
WITH a AS ({_ROUNDING_PAIRS}), c AS ({_CLOSINGS}),
g AS (SELECT id, invoicetype, SUM(rounded) AS gross FROM a GROUP BY id, invoicetype)
SELECT {_CK}, 0 AS paymentid, 'REDONDEO' AS name, '' AS cardtype, g.invoicetype,
       CAST(g.gross AS DECIMAL(18,3)) AS grossamount, CAST(0 AS DECIMAL(18,3)) AS taxamount,
       CAST(0 AS DECIMAL(18,3)) AS netamount, '0' AS sendstate, '0' AS sendresponse
FROM g JOIN c ON c.id = g.id
"""

TENDERS_SQL = f"SELECT * FROM ({PAYMENT_SUMMARY_SQL}) UNION ALL SELECT * FROM ({ROUNDING_SUMMARY_SQL})"

DEPOSITS_SQL = f"""
WITH a AS ({_DEPOSIT_PAIRS}), c AS ({_CLOSINGS})
SELECT {_CK}, a.numerodeposito AS folio, a.tipodeposito AS type, a.montodeposito AS amount,
       '0' AS sendstate, '0' AS sendresponse
FROM a JOIN c ON c.id = a.id
"""
