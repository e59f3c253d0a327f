"""Interval join of tickets to the closings that cover them.

A closing covers a ticket when the register matches, the ticket number lies in
the closing's number range (inclusive; exclusive for dispatch guides) and the
ticket's calendar day lies between the days of `opened` and `closed`.

Joining on the register alone would compare every ticket with every closing of
its register.  Each closing is instead expanded to one row per calendar day it
spans, and tickets are equi-joined on (store, register, day), which spreads a
busy register over its days; the number range is a residual filter.  Closings
whose `opened` day is after their `closed` day cover no day and drop out.
A ticket covered by two closings yields two pairs; pairs are never merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import day_key, ticket_number
from tillbook.sources.schemas import TICKET_KEY


def closing_days(closings_df: DataFrame) -> DataFrame:
    """One row per closing and calendar day it spans."""
    first = day_key("opened")
    last = day_key("closed")
    return closings_df.where(first <= last).select(
        F.col("id"),
        F.col("localid").alias("_c_localid"),
        F.col("pos").alias("_c_pos"),
        F.explode(F.sequence(first, last)).alias("_c_day"),
        F.col("ticketnumber_opened").alias("_c_from"),
        F.col("ticketnumber_closed").alias("_c_to"),
    )


def numbered_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with a parsed number (`_tn`) and day (`_day`); tickets whose
    number is not written in decimal digits are dropped."""
    return (
        tickets.withColumn("_tn", ticket_number("ticketnumber"))
        .where(F.col("_tn").isNotNull())
        .withColumn("_day", day_key("opendate"))
    )


def assign_to_closing(
    closings_df: DataFrame, tickets: DataFrame, inclusive: bool = True
) -> DataFrame:
    """Pairs of closing id and ticket, one per covering closing.

    Exact repeated ticket rows count once: duplicates are dropped after the
    join on keys that include the join key, so no extra shuffle is needed.
    The result holds `id` and all ticket columns.
    """
    days = closing_days(closings_df)
    t = numbered_tickets(tickets)
    if inclusive:
        in_range = (F.col("_tn") >= F.col("_c_from")) & (F.col("_tn") <= F.col("_c_to"))
    else:
        in_range = (F.col("_tn") > F.col("_c_from")) & (F.col("_tn") < F.col("_c_to"))
    cond = (
        (F.col("localid") == F.col("_c_localid"))
        & (F.col("pos") == F.col("_c_pos"))
        & (F.col("_day") == F.col("_c_day"))
        & in_range
    )
    pairs = t.join(days, on=cond, how="inner").drop("_c_localid", "_c_pos", "_c_day", "_c_from", "_c_to")
    # Rows equal in the ticket key are copies, so a distinct over all columns
    # keeps one per (closing, ticket); it groups on keys that contain the join
    # key (store, register, day), so a shuffle join's partitioning is reused,
    # and it needs no per-column aggregate, so it stays a hash aggregate.
    return pairs.distinct().drop("_day")


def document_filter(kinds: tuple[str, ...], invoices: tuple[str, ...] | None = None) -> Column:
    """Tickets of the given document types and, when given, invoice types
    (exact text).  Sales: 'sale' and 'sale-cancel' receipts and invoices;
    payments: 'sale' of any invoice type; rounding: 'sale' receipts and
    invoices; deposits: 'deposit'; guides: 'sale' of type 'DGE'."""
    cond = F.col("documenttype").isin(*kinds)
    if invoices is not None:
        cond = cond & F.col("invoicetype").isin(*invoices)
    return cond


def filter_documents(
    tickets: DataFrame, kinds: tuple[str, ...], invoices: tuple[str, ...] | None = None
) -> DataFrame:
    """Tickets of the given document and invoice types."""
    return tickets.where(document_filter(kinds, invoices))


def pairs_for(
    closings_df: DataFrame,
    tickets: DataFrame,
    cond: Column,
    columns: list[str],
    inclusive: bool = True,
    assigned: DataFrame | None = None,
) -> DataFrame:
    """Pairs of closing id and the tickets matching `cond`, with `columns`.

    `assigned`, when given, holds every (closing, ticket) pair of these
    closings with inclusive bounds (the output of assign_to_closing over all
    tickets, computed once per load); the pairs are then taken from it instead
    of joining the tickets again.  Exclusive bounds are applied by a join with
    the closings' ranges.
    """
    if assigned is None:
        return assign_to_closing(closings_df, tickets.where(cond).select(*columns), inclusive)
    pairs = assigned.where(cond).select("id", *columns)
    if not inclusive:
        ranges = closings_df.select("id", "ticketnumber_opened", "ticketnumber_closed")
        tn = ticket_number("ticketnumber")
        pairs = (
            pairs.join(ranges, on="id")
            .where((tn > F.col("ticketnumber_opened")) & (tn < F.col("ticketnumber_closed")))
            .select("id", *columns)
        )
    return pairs


def ticket_closing_assignment(closings_df: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every (closing, ticket) pair, all document and invoice types."""
    pairs = assign_to_closing(closings_df, tickets)
    return pairs.select("id", *TICKET_KEY, "documenttype", "invoicetype")


def boundary_tickets(assignment: DataFrame) -> DataFrame:
    """Tickets assigned to two or more closings, with their ids sorted."""
    ids = assignment.select(*TICKET_KEY, "id").distinct()
    grouped = ids.groupBy(*TICKET_KEY).agg(
        F.count(F.lit(1)).alias("n_closings"), F.sort_array(F.collect_list("id")).alias("ids")
    )
    return grouped.where(F.col("n_closings") >= 2)


def unassigned_tickets(assignment: DataFrame, tickets: DataFrame) -> DataFrame:
    """Shop tickets with a numeric number that no closing covers."""
    t = (
        tickets.where(F.col("ticketnumber").rlike("^[0-9]+$"))  # of any length
        .where(F.col("localid").between(100, 999))
        .dropDuplicates(list(TICKET_KEY))
        .select(*TICKET_KEY, "documenttype", "invoicetype")
    )
    covered = assignment.select(*TICKET_KEY)
    return t.join(covered, on=list(TICKET_KEY), how="left_anti")


def ticket_number_gaps(closings_df: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per closing, ticket numbers of its range that have no ticket."""
    numbered = assignment.select("id", ticket_number("ticketnumber").alias("_tn"))
    ranges = closings_df.select("id", "ticketnumber_opened", "ticketnumber_closed")
    present = (
        numbered.join(ranges, on="id")
        .where(F.col("_tn") > F.col("ticketnumber_opened"))
        .groupBy("id")
        .agg(F.count_distinct("_tn").alias("present"))
    )
    expected = F.greatest(F.col("ticketnumber_closed") - F.col("ticketnumber_opened"), F.lit(0))
    out = ranges.join(present, on="id", how="left").select(
        "id",
        expected.cast("long").alias("expected"),
        F.coalesce(F.col("present"), F.lit(0)).cast("long").alias("present"),
    )
    out = out.withColumn("missing", (F.col("expected") - F.col("present")).cast("long"))
    return out.where(F.col("missing") > 0)


def guide_tickets_lost_on_boundary(closings_df: DataFrame, tickets: DataFrame) -> DataFrame:
    """Guide sale tickets covered with inclusive bounds but by no closing with
    the exclusive bounds that dispatch guides use."""
    guides = filter_documents(tickets, ("sale",), ("DGE",))
    inclusive = assign_to_closing(closings_df, guides, inclusive=True).select(*TICKET_KEY).distinct()
    exclusive = assign_to_closing(closings_df, guides, inclusive=False).select(*TICKET_KEY)
    return inclusive.join(exclusive, on=list(TICKET_KEY), how="left_anti")


# Reference SQL (DuckDB dialect): a plain range join on the register.
def _assignment_sql(closings_sql: str, ticket_filter: str = "TRUE", inclusive: bool = True) -> str:
    lo, hi = (">=", "<=") if inclusive else (">", "<")
    return f"""
SELECT c.id, t.*
FROM ({closings_sql}) c
JOIN (SELECT DISTINCT * FROM tickets
      WHERE regexp_full_match(ticketnumber, '[0-9]+') AND {ticket_filter}) t
  ON t.localid = c.localid AND t.pos = c.pos
 AND TRY_CAST(t.ticketnumber AS BIGINT) {lo} c.ticketnumber_opened
 AND TRY_CAST(t.ticketnumber AS BIGINT) {hi} c.ticketnumber_closed
 AND CAST(t.opendate AS DATE) BETWEEN CAST(c.opened AS DATE) AND CAST(c.closed AS DATE)
"""


def _closings_sql() -> str:
    from tillbook.operators.closings import CLOSINGS_SQL

    return CLOSINGS_SQL


TICKET_CLOSING_ASSIGNMENT_SQL = f"""
SELECT id, opendate, localid, pos, ticketnumber, documenttype, invoicetype
FROM ({_assignment_sql(_closings_sql())}) a
"""

BOUNDARY_TICKETS_SQL = f"""
SELECT opendate, localid, pos, ticketnumber, count(DISTINCT id) AS n_closings, list_sort(list(DISTINCT id)) AS ids
FROM ({TICKET_CLOSING_ASSIGNMENT_SQL}) a
GROUP BY opendate, localid, pos, ticketnumber HAVING count(DISTINCT id) >= 2
"""

UNASSIGNED_TICKETS_SQL = f"""
SELECT DISTINCT t.opendate, t.localid, t.pos, t.ticketnumber, t.documenttype, t.invoicetype
FROM tickets t
WHERE t.localid BETWEEN 100 AND 999 AND regexp_full_match(t.ticketnumber, '[0-9]+')
  AND NOT EXISTS (SELECT 1 FROM ({TICKET_CLOSING_ASSIGNMENT_SQL}) a
                  WHERE a.opendate = t.opendate AND a.localid = t.localid AND a.pos = t.pos
                    AND a.ticketnumber = t.ticketnumber)
"""

TICKET_NUMBER_GAPS_SQL = f"""
WITH c AS ({_closings_sql()}), a AS ({TICKET_CLOSING_ASSIGNMENT_SQL}),
p AS (SELECT a.id, count(DISTINCT CAST(a.ticketnumber AS BIGINT)) AS present
      FROM a JOIN c ON c.id = a.id
      WHERE CAST(a.ticketnumber AS BIGINT) > c.ticketnumber_opened GROUP BY a.id),
g AS (SELECT c.id, greatest(c.ticketnumber_closed - c.ticketnumber_opened, 0) AS expected,
             COALESCE(p.present, 0) AS present
      FROM c LEFT JOIN p ON p.id = c.id)
SELECT id, expected, present, expected - present AS missing FROM g WHERE expected - present > 0
"""

GUIDE_TICKETS_LOST_ON_BOUNDARY_SQL = f"""
WITH inc AS (SELECT DISTINCT opendate, localid, pos, ticketnumber
             FROM ({_assignment_sql(_closings_sql(), "documenttype = 'sale' AND invoicetype = 'DGE'")})),
exc AS (SELECT DISTINCT opendate, localid, pos, ticketnumber
        FROM ({_assignment_sql(_closings_sql(), "documenttype = 'sale' AND invoicetype = 'DGE'", False)}))
SELECT * FROM inc
WHERE NOT EXISTS (SELECT 1 FROM exc WHERE exc.opendate = inc.opendate AND exc.localid = inc.localid
                    AND exc.pos = inc.pos AND exc.ticketnumber = inc.ticketnumber)
"""
