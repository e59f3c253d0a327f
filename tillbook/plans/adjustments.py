"""Adjustments for tickets that arrive after their closing was loaded.

Reported figures are never rewritten.  What a closing's sales header would be
today, less what it was when the closing was loaded, less what earlier runs
have booked, is appended to the table `sales_adjustments`.  A run appends all of
its rows by one write, so a run that stops has booked all or nothing, and the
next one books what is missing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import LoadConfig
from tillbook.operators import closings as closing_ops
from tillbook.operators import sales
from tillbook.operators.assignment import assign_to_closing
from tillbook.plans.load import within_closing_days
from tillbook.plans.staging import stage
from tillbook.plans.warehouse import Warehouse, new_run_id
from tillbook.sources.readers import Sources
from tillbook.sources.schemas import SALES_AMOUNTS, TICKET_KEY

TABLE = "sales_adjustments"


def late_pairs(closings_df: DataFrame, tickets: DataFrame, ledger: DataFrame) -> DataFrame:
    """(closing, ticket) pairs of loaded closings whose ticket arrived after the
    closing's first load."""
    loaded = ledger.where("id is not null").groupBy("id").agg(F.min("loadedat").alias("loadedat"))
    known = closings_df.join(loaded, on="id")
    pairs = assign_to_closing(known, tickets.select(*TICKET_KEY, "received"))
    return pairs.join(loaded, on="id").where(F.col("received") > F.col("loadedat")).select("id", *TICKET_KEY).distinct()


def book_late_sales(
    src: Sources, warehouse: Warehouse, cfg: LoadConfig | None = None, after_write=None
) -> DataFrame:
    """Book the sales of late tickets and return the rows this run appended.

    Only closings with late tickets are computed again, over the days they span.
    `after_write(table, run_id)` is called after the append."""
    cfg = cfg or LoadConfig()
    run_id = new_run_id()
    staging = warehouse.staging_folder(run_id)
    found = closing_ops.closings(src.totals, cfg)
    late = stage(late_pairs(found, src.tickets, src.loaded_closings), f"{staging}/late")
    touched = stage(found.join(late.select("id").distinct(), on="id", how="left_semi"), f"{staging}/touched")
    src = within_closing_days(src, touched)
    lines = stage(
        sales.sale_lines(touched, src.tickets, src.ticketitems, src.measure_units, src.discounts), f"{staging}/lines"
    )
    on_time = lines.join(late, on=["id", *TICKET_KEY], how="left_anti")
    parts = [
        (sales.sales_header(touched, lines, cfg.vat_rate), 1), (sales.sales_header(touched, on_time, cfg.vat_rate), -1),
        (warehouse.table(TABLE), -1),
    ]
    signed = [rows.select("id", *((F.col(a) * sign).alias(a) for a in SALES_AMOUNTS)) for rows, sign in parts]
    zero = F.lit(Decimal("0.000"))
    open_amounts = (
        signed[0].unionByName(signed[1]).unionByName(signed[2])
        .groupBy("id").agg(*(F.coalesce(F.sum(a), zero).cast("decimal(18,3)").alias(a) for a in SALES_AMOUNTS))
        .where(" or ".join(f"{a} != 0" for a in SALES_AMOUNTS))
    )
    booked = touched.select("id", "localid", "pos", "closed").join(open_amounts, on="id")
    warehouse.append(TABLE, stage(booked, f"{staging}/booked"), run_id)
    if after_write:
        after_write(TABLE, run_id)
    return warehouse.rows_of_run(TABLE, run_id)


_SUMS = {
    "discountamountsale": "SUM(discountamount) FILTER (WHERE documenttype = 'sale')",
    "discountamountsalecancel": "SUM(discountamount) FILTER (WHERE documenttype = 'sale-cancel')",
    "gb": "SUM(amount - discountamount) FILTER (WHERE documenttype = 'sale' AND invoicetype = 'TEL')",
    "gf": "SUM(amount - discountamount) FILTER (WHERE documenttype = 'sale' AND invoicetype = 'ICAE')",
}


def _header_sql(lines: str) -> str:
    sums = ", ".join(f"COALESCE({value}, 0) AS {name}" for name, value in _SUMS.items())
    kinds = {"boleta": "gb", "factura": "gf", "total": "gb + gf"}
    nets = ", ".join(f"CAST(ROUND(({gross}) / 1.19, 3) AS DECIMAL(18,3)) AS netamount{kind}, {gross} AS grossamount{kind}"
                     for kind, gross in kinds.items())
    return f"""SELECT *, grossamountboleta - netamountboleta AS taxamountboleta,
        grossamountfactura - netamountfactura AS taxamountfactura, grossamounttotal - netamounttotal AS taxamounttotal
      FROM (SELECT *, {nets} FROM (SELECT id, {sums} FROM {lines} GROUP BY id
                                   HAVING count(*) FILTER (WHERE documenttype = 'sale') > 0))"""


#: DuckDB SQL for what a first run books.
LATE_SALES_ADJUSTMENTS_SQL = f"""
WITH c AS ({closing_ops.CLOSINGS_SQL}), sl AS ({sales.SALE_LINES_SQL}),
led AS (SELECT id, min(loadedat) AS loadedat FROM loaded_closings GROUP BY id),
r AS (SELECT DISTINCT opendate, localid, pos, ticketnumber, received FROM tickets),
x AS (SELECT sl.*, r.received > led.loadedat AS late FROM sl JOIN led ON led.id = sl.id
      JOIN r ON r.opendate = sl.opendate AND r.localid = sl.localid AND r.pos = sl.pos AND r.ticketnumber = sl.ticketnumber),
y AS (SELECT * FROM x WHERE NOT late), now_ AS ({_header_sql("x")}), then_ AS ({_header_sql("y")})
SELECT c.id, c.localid, c.pos, c.closed,
       {", ".join(f"now_.{a} - COALESCE(then_.{a}, 0) AS {a}" for a in SALES_AMOUNTS)}
FROM now_ JOIN c ON c.id = now_.id LEFT JOIN then_ ON then_.id = now_.id
WHERE {" OR ".join(f"now_.{a} <> COALESCE(then_.{a}, 0)" for a in SALES_AMOUNTS)}
"""
