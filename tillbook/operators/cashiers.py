"""Cash-up per cashier: counted cash against the cash on the cashier's tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import day_key
from tillbook.functions.vat import money
from tillbook.operators.closings import scope_registers
from tillbook.sources.schemas import REGISTER, TICKET_KEY

CASH_MODE = 1
CASHIER_SUBCLASS = "cashiertotal"
CASHIER = (*REGISTER, "cashierid")


def cashier_cash_up(
    totals: DataFrame, payments: DataFrame, ticket_cashiers: DataFrame, counts: DataFrame
) -> DataFrame:
    """Per counted period of a cashier: tickets, expected and counted cash and
    their difference; and per register and cashier one row, without a period, for
    tickets that no count covers.

    Counts need a record of the register's cashier totals.  Each is spread over the
    days it spans and meets tickets by cashier and day, so that a cashier's whole
    history never lies in one task; a ticket in two periods counts in both."""
    periods = scope_registers(totals).where(F.col("subclass") == CASHIER_SUBCLASS).select(*REGISTER, "opened", "closed")
    counted = counts.distinct().join(periods.distinct(), on=[*REGISTER, "opened", "closed"], how="left_semi")
    first, last = day_key("opened"), day_key("closed")
    days = counted.where(first <= last).select(*CASHIER, "opened", "closed", F.explode(F.sequence(first, last)).alias("day"))
    cash = (
        payments.where(F.col("paymentmode") == CASH_MODE).distinct()
        .groupBy(*TICKET_KEY).agg(F.sum("amount").alias("cash"))
    )
    tickets = (
        scope_registers(ticket_cashiers).select(*TICKET_KEY, "cashierid").distinct()
        .join(cash, on=list(TICKET_KEY), how="left").withColumn("day", day_key("opendate"))
    )
    t, d = tickets.alias("t"), days.alias("d")
    same = [F.col(f"t.{c}") == F.col(f"d.{c}") for c in (*CASHIER, "day")]
    inside = F.col("t.opendate").between(F.col("d.opened"), F.col("d.closed"))
    taken = (
        t.join(d, on=[*same, inside], how="left")
        .groupBy(*(F.col(f"t.{c}") for c in CASHIER), "d.opened", "d.closed")
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("t.cash").alias("cash"))
    )
    expected = money(F.coalesce(F.col("cash"), F.lit(0))).alias("expectedcash")
    tickets_taken = F.coalesce(F.col("tickets"), F.lit(0)).cast("long").alias("tickets")
    covered = counted.join(taken, on=[*CASHIER, "opened", "closed"], how="left").select(
        *CASHIER, "opened", "closed", tickets_taken, expected, "countedcash"
    )
    rest = taken.where("opened is null").select(
        *CASHIER, "opened", "closed", tickets_taken, expected, F.lit(None).cast("decimal(18,3)").alias("countedcash")
    )
    return covered.unionByName(rest).withColumn("difference", money(F.col("countedcash") - F.col("expectedcash")))


#: DuckDB SQL that compares every ticket with every period of its cashier.
CASHIER_CASH_UP_SQL = """
WITH k AS (SELECT DISTINCT c.* FROM cashiercounts c
           JOIN totals t ON t.localid = c.localid AND t.pos = c.pos AND t.opened = c.opened AND t.closed = c.closed
           WHERE t.subclass = 'cashiertotal' AND c.localid BETWEEN 100 AND 999),
cash AS (SELECT opendate, localid, pos, ticketnumber, SUM(amount) AS cash
         FROM (SELECT DISTINCT * FROM payments) WHERE paymentmode = 1 GROUP BY ALL),
t AS (SELECT d.*, COALESCE(cash.cash, 0) AS cash
      FROM (SELECT DISTINCT * FROM ticketcashiers WHERE localid BETWEEN 100 AND 999) d
      LEFT JOIN cash ON cash.opendate = d.opendate AND cash.localid = d.localid AND cash.pos = d.pos
                    AND cash.ticketnumber = d.ticketnumber),
j AS (SELECT t.localid, t.pos, t.cashierid, k.opened, k.closed, t.cash FROM t
      LEFT JOIN k ON k.localid = t.localid AND k.pos = t.pos AND k.cashierid = t.cashierid
                 AND t.opendate >= k.opened AND t.opendate <= k.closed),
s AS (SELECT localid, pos, cashierid, opened, closed, count(*) AS tickets, SUM(cash) AS cash FROM j GROUP BY ALL)
SELECT k.localid, k.pos, k.cashierid, k.opened, k.closed, COALESCE(s.tickets, 0) AS tickets,
       COALESCE(s.cash, 0) AS expectedcash, k.countedcash, k.countedcash - COALESCE(s.cash, 0) AS difference
FROM k LEFT JOIN s ON s.localid = k.localid AND s.pos = k.pos AND s.cashierid = k.cashierid
                  AND s.opened = k.opened AND s.closed = k.closed
UNION ALL
SELECT localid, pos, cashierid, NULL, NULL, tickets, cash, NULL, NULL FROM s WHERE opened IS NULL
"""
