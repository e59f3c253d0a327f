"""Sales that closings lose or count twice.

`recover_lost_sales` keeps the sales of tickets that no closing covers in a table
of their own, `lost_sales`.  `withdraw_resent_closings` takes the facts of closings
that were sent again out of the warehouse.  Both make their changes current by
one last write, so a run that stops has changed nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import LoadConfig
from tillbook.functions.keys import day_key
from tillbook.operators import assignment, sales
from tillbook.operators import closings as closing_ops
from tillbook.plans.adjustments import _header_sql
from tillbook.plans.load import within_closing_days
from tillbook.plans.staging import stage
from tillbook.plans.warehouse import REPLACING, WITHDRAWING, Warehouse, new_run_id
from tillbook.sources.readers import Sources
from tillbook.sources.schemas import FACT_SCHEMAS, REGISTER, SALES_AMOUNTS, TICKET_KEY

TABLE = "lost_sales"


def lost_tickets(closings_df: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets that no closing covers though their register has closed since.
    Later ones still await their closing."""
    covered = assignment.ticket_closing_assignment(closings_df, tickets)
    last = closings_df.groupBy(*REGISTER).agg(F.max("closed").alias("_last"))
    lost = assignment.unassigned_tickets(covered, tickets).join(last, on=list(REGISTER))
    return lost.where(F.col("opendate") <= F.col("_last")).select(*TICKET_KEY)


def recover_lost_sales(src: Sources, warehouse: Warehouse, cfg: LoadConfig | None = None, after_write=None) -> DataFrame:
    """Bring `lost_sales` up to date and return it: one row per register and day,
    as if one more closing covered that day's lost tickets.

    Only rows that changed are written.  Days whose tickets a closing covers by now
    leave the table.  `after_write(table, run_id)` is called before the change counts."""
    cfg = cfg or LoadConfig()
    run_id = new_run_id() + REPLACING
    staging = warehouse.staging_folder(run_id)
    day = day_key("opendate")
    lost = stage(
        lost_tickets(closing_ops.closings(src.totals, cfg), src.tickets).withColumns(
            {"id": F.concat_ws("-", "localid", "pos", day.cast("string")), "opened": day.cast("timestamp_ntz")}
        ),
        f"{staging}/lost",
    )
    none = F.lit(None)
    extra = lost.select("id", *REGISTER, "opened").distinct().withColumns(
        {"closed": F.col("opened"), "ticketnumber_opened": none, "ticketnumber_closed": none, "znumber": none}
    )
    src = within_closing_days(src, extra)
    pairs = src.tickets.select(*TICKET_KEY, "document", "documenttype", "invoicetype").distinct().join(
        lost.select("id", *TICKET_KEY), on=list(TICKET_KEY)
    )
    lines = stage(
        sales.sale_lines(extra, src.tickets, src.ticketitems, src.measure_units, src.discounts, pairs), f"{staging}/lines"
    )
    sold = sales.split_sales(lines).select("id", *TICKET_KEY).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("tickets"))
    columns = ["id", *REGISTER, "closed", "tickets", *SALES_AMOUNTS]
    now = stage(sales.sales_header(extra, lines, cfg.vat_rate).join(sold, on="id").select(*columns), f"{staging}/now")
    before = warehouse.table(TABLE)
    changed = stage(
        now.exceptAll(before).select("id").union(before.exceptAll(now).select("id")).distinct(), f"{staging}/changed"
    )
    if not changed.isEmpty():
        warehouse.append(TABLE, now.join(changed, on="id", how="left_semi"), run_id)
        if after_write:
            after_write(TABLE, run_id)
        warehouse.record_replacements(changed, [TABLE], run_id)
    return warehouse.table(TABLE)


def withdraw_resent_closings(
    src: Sources, warehouse: Warehouse, cfg: LoadConfig | None = None, before_write=None
) -> DataFrame:
    """Withdraw all facts of closings that a later version supersedes, and return
    them with the gross sales taken out.

    They stay in the ledger, so no later load brings them back.
    `before_write(table, run_id)` is called before the one write."""
    run_id = new_run_id() + WITHDRAWING
    old = closing_ops.superseded_closings(closing_ops.closings(src.totals, cfg))
    header = warehouse.table("sales_header").select("id", "grossamounttotal")
    gross = F.coalesce("grossamounttotal", F.lit(0)).cast("decimal(18,3)").alias("grossamounttotal")
    leaving = stage(
        old.join(warehouse.withdrawn(), on="id", how="left_anti").join(header, on="id", how="left").select(*old.columns, gross),
        f"{warehouse.staging_folder(run_id)}/leaving",
    )
    if not leaving.isEmpty():
        if before_write:
            before_write("sales_header", run_id)
        warehouse.record_replacements(leaving, list(FACT_SCHEMAS), run_id)
    return leaving


_LOST_PAIRS = f"""
SELECT concat_ws('-', t.localid, t.pos, CAST(t.opendate AS DATE)) AS id, t.*
FROM (SELECT DISTINCT * FROM tickets WHERE documenttype IN ('sale', 'sale-cancel') AND invoicetype IN ('TEL', 'ICAE')) t
JOIN ({assignment.UNASSIGNED_TICKETS_SQL}) u USING (opendate, localid, pos, ticketnumber)
JOIN (SELECT localid, pos, max(closed) AS last FROM ({closing_ops.CLOSINGS_SQL}) GROUP BY ALL) c
  ON c.localid = t.localid AND c.pos = t.pos AND t.opendate <= c.last
"""

#: DuckDB SQL for the recovered sales of each register and day.
LOST_SALES_RECOVERY_SQL = f"""
WITH sl AS ({sales.SALE_LINES_SQL.replace(sales._SALE_PAIRS, _LOST_PAIRS)}), h AS ({_header_sql("sl")}),
n AS (SELECT id, localid, pos, CAST(opendate AS DATE) AS day, count(DISTINCT (opendate, ticketnumber)) AS tickets
      FROM sl WHERE documenttype = 'sale' GROUP BY ALL)
SELECT n.localid, n.pos, n.day, n.tickets, {", ".join(f"h.{a}" for a in SALES_AMOUNTS)} FROM h JOIN n ON n.id = h.id
"""

#: DuckDB SQL for what a first clean-up withdraws.
RESENT_CLOSING_CLEANUP_SQL = f"""
WITH v AS (SELECT *, first_value(id) OVER (PARTITION BY localid, pos, opened, znumber
                                           ORDER BY ticketnumber_closed DESC, closed DESC) AS replacedby
           FROM ({closing_ops.CLOSINGS_SQL}))
SELECT v.id, v.localid, v.pos, v.closed, v.replacedby, COALESCE(h.grossamounttotal, 0) AS grossamounttotal
FROM v LEFT JOIN ({sales.SALES_HEADER_SQL}) h ON h.id = v.id WHERE v.id <> v.replacedby
"""
