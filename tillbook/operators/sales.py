"""Sales module: sale lines, item detail, average prices and closing headers.

Sale lines are the sale and cancellation lines of every closing netted per
ticket, item, description and unit price.  Each line group receives the whole
discount of its ticket item, so an item sold at two prices on one ticket counts
its discount once per price.  Detail and prices use sales only; the header
also reports the discount of cancellations.  Cancellations never reduce gross.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import line_code
from tillbook.functions.vat import mean_3dp, money, vat_net_first, vat_tax_first
from tillbook.operators.assignment import document_filter, pairs_for
from tillbook.operators.closings import closing_columns
from tillbook.sources.schemas import FACT_SCHEMAS, TICKET_KEY

SALE = "sale"
SALE_CANCEL = "sale-cancel"
RECEIPT = "TEL"
INVOICE = "ICAE"

SALE_LINES_COLUMNS = (
    "id", "opendate", "localid", "pos", "ticketnumber", "document", "item", "description",
    "unitamount", "invoicetype", "documenttype", "idmeasure", "descripcion", "decimals",
    "umquantity", "amount", "discountamount", "payable",
)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a fact table's columns in order, with their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMAS[table].fields])


def discount_totals(discounts: DataFrame) -> DataFrame:
    """Discounts summed per ticket item (exact repeated rows count once).

    The distinct step aggregates partially on every partition before its
    shuffle, so a row re-sent any number of times collapses where it is read
    and never piles up in one task.
    """
    key = [*TICKET_KEY, "item"]
    distinct_rows = discounts.select(*key, "discountamount").distinct()
    grouped = distinct_rows.groupBy(*key).agg(
        money(F.sum("discountamount")).alias("discountamount"),
        F.count(F.lit(1)).alias("rows"),
    )
    code = line_code("opendate", "ticketnumber", "localid", "pos", "item")
    return grouped.select(*TICKET_KEY, "item", code.alias("line_code"), "discountamount", "rows")


def ticket_lines(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Inner equi-join of (closing, ticket) pairs with their ticket lines."""
    lines = items.select(
        *TICKET_KEY, "item", "description", "measure", "umsignedquantity", "unitamount",
        "signednationalamount",
    )
    return pairs.join(lines, on=list(TICKET_KEY), how="inner")


def with_measure(lines: DataFrame, measures: DataFrame) -> DataFrame:
    """Attach the unit of measure; a NULL or unknown measure drops the line."""
    units = (
        measures.select(
            F.col("id").alias("measure"),
            F.col("id").alias("idmeasure"),
            F.col("name").alias("descripcion"),
            "decimals",
        )
    )
    return lines.join(units, on="measure", how="inner")


def net_ticket_lines(lines: DataFrame) -> DataFrame:
    """Net the lines of each closing, ticket, item, description, unit price,
    invoice type, document type and measure (line voids cancel out)."""
    return lines.groupBy(
        "id", *TICKET_KEY, "document", "item", "description", "unitamount", "invoicetype",
        "documenttype", "idmeasure", "descripcion", "decimals",
    ).agg(
        money(F.sum("umsignedquantity")).alias("umquantity"),
        money(F.sum("signednationalamount")).alias("amount"),
    )


def attach_discounts(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Add `discountamount`: the whole discount of the line's ticket item, 0
    when none.  Every price group of a ticket item receives the whole sum; a
    NULL item gets no discount.

    The lines come out of a join on the ticket key and stay where they are only
    if this join has the same key.  So the item, were it compared by `==`, would
    become part of the key and shuffle all lines again; a range of one item is
    compared within the ticket instead."""
    disc = discount_totals(discounts).where(F.col("item").isNotNull()).select(
        *[F.col(c).alias(f"_{c}") for c in (*TICKET_KEY, "item")], F.col("discountamount").alias("_disc")
    )
    same_ticket = [F.col(c) == F.col(f"_{c}") for c in TICKET_KEY]
    joined = lines.join(disc, on=[*same_ticket, F.col("item").between(F.col("_item"), F.col("_item"))], how="left")
    return joined.withColumn(
        "discountamount", money(F.coalesce(F.col("_disc"), F.lit(Decimal("0.000"))))
    ).drop(*disc.columns)


def payable_amount(lines: DataFrame) -> DataFrame:
    """Add `payable` = amount - discount on sale rows, an exact 0 reported as
    1; NULL on cancellation rows."""
    raw = F.col("amount") - F.col("discountamount")
    payable = F.when(
        F.col("documenttype") == SALE, F.when(raw == 0, F.lit(Decimal("1.000"))).otherwise(raw)
    )
    return lines.withColumn("payable", money(payable))


def sale_lines(
    closings_df: DataFrame,
    tickets: DataFrame,
    items: DataFrame,
    measures: DataFrame,
    discounts: DataFrame,
    assigned: DataFrame | None = None,
) -> DataFrame:
    """Sale and cancellation lines of every closing with discount and payable.

    Receipts and invoices of sales and cancellations are assigned to their
    closings, joined to their lines and measure, netted, and given their
    discount and payable amount.  `assigned` optionally holds the closings'
    ticket pairs computed once.
    """
    cond = document_filter((SALE, SALE_CANCEL), (RECEIPT, INVOICE))
    pairs = pairs_for(
        closings_df, tickets, cond, [*TICKET_KEY, "document", "documenttype", "invoicetype"], assigned=assigned
    )
    netted = net_ticket_lines(with_measure(ticket_lines(pairs, items), measures))
    return payable_amount(attach_discounts(netted, discounts)).select(*SALE_LINES_COLUMNS)


def split_sales(lines: DataFrame, kind: str = SALE, invoice: str | None = None) -> DataFrame:
    """Sale lines of one document type, optionally of one invoice type."""
    out = lines.where(F.col("documenttype") == kind)
    if invoice is not None:
        out = out.where(F.col("invoicetype") == invoice)
    return out


def drop_zero_quantity(df: DataFrame, col: str) -> DataFrame:
    """Drop groups whose quantity nets to zero; negative quantities stay."""
    return df.where(F.col(col) != 0)


def with_closing_columns(facts: DataFrame, closings_df: DataFrame) -> DataFrame:
    """Add those closing key columns that `facts` lacks."""
    missing = [c for c in closing_columns(closings_df).columns if c == "id" or c not in facts.columns]
    return facts.join(closing_columns(closings_df).select(*missing), on="id")


def sum_item_sales(per_line: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """Sum the per-line values of each closing, item, description and
    invoice type; an all-NULL sum is 0."""
    sums = ["umquantity", "discountamount", "grossamount", "taxamount", "netamount",
            "discounttaxamount", "discountnetamount"]
    return per_line.groupBy("id", *dealt_by, "item", "description", "invoicetype").agg(
        *[money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in sums]
    )


def sales_detail(
    closings_df: DataFrame, lines: DataFrame, rate: Decimal, dealt_by: tuple[str, ...] = ()
) -> DataFrame:
    """Per closing, item, description and invoice type: quantity, gross, net
    and VAT of the payable amount and the discount with its VAT split.
    Groups netting to zero quantity are dropped; negative ones stay.

    `dealt_by` names closing columns that `lines` holds and was dealt out by; the
    groups keep them, and with them their place."""
    sales = split_sales(lines).where(F.col("item").isNotNull() & F.col("description").isNotNull())
    net, tax = vat_net_first(F.col("payable"), rate)
    dnet, dtax = vat_tax_first(F.col("discountamount"), rate)
    per_line = sales.select(
        "id", *dealt_by, "item", "description", "invoicetype", "umquantity", "discountamount",
        F.col("payable").alias("grossamount"), tax.alias("taxamount"), net.alias("netamount"),
        dtax.alias("discounttaxamount"), dnet.alias("discountnetamount"),
    )
    grouped = drop_zero_quantity(sum_item_sales(per_line, dealt_by), "umquantity")
    return conform(with_closing_columns(grouped, closings_df), "sales_detail")


def product_prices(
    closings_df: DataFrame, lines: DataFrame, rate: Decimal, dealt_by: tuple[str, ...] = ()
) -> DataFrame:
    """Per closing, item and measure: mean unit price, its net and VAT, and the
    mean discount.  Every line group counts once, not weighted by quantity.
    `dealt_by` is as in `sales_detail`."""
    sales = split_sales(lines).where(
        F.col("item").isNotNull() & F.col("description").isNotNull() & F.col("idmeasure").isNotNull()
    )
    net_unit, tax_unit = vat_net_first(F.col("unitamount"), rate)
    per_line = sales.select(
        "id", *dealt_by, "item", "description", "idmeasure", "descripcion", "decimals", "unitamount",
        net_unit.alias("netunitamount"), tax_unit.alias("taxunitamount"), "discountamount",
    )
    return conform(with_closing_columns(mean_item_prices(per_line, dealt_by), closings_df), "product_prices")


def mean_item_prices(per_line: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """Means per closing, item, description and measure, each line group
    counting once (not weighted by quantity), rounded half to even."""
    return per_line.groupBy("id", *dealt_by, "item", "description", "idmeasure", "descripcion", "decimals").agg(
        *[mean_3dp(F.col(c)).alias(c) for c in ("unitamount", "netunitamount", "taxunitamount", "discountamount")]
    )


def header_totals(lines: DataFrame) -> DataFrame:
    """Per closing: sale and cancellation discounts and receipt and invoice
    gross (raw amount minus discount of sale rows).  Empty sums are 0."""
    is_sale = F.col("documenttype") == SALE
    is_cancel = F.col("documenttype") == SALE_CANCEL

    def total(cond, value):
        return money(F.coalesce(F.sum(F.when(cond, value)), F.lit(0)))

    gross = F.col("amount") - F.col("discountamount")
    return lines.groupBy("id").agg(
        F.max(is_sale.cast("int")).alias("_has_sale"),
        total(is_sale, F.col("discountamount")).alias("discountamountsale"),
        total(is_cancel, F.col("discountamount")).alias("discountamountsalecancel"),
        total(is_sale & (F.col("invoicetype") == RECEIPT), gross).alias("grossamountboleta"),
        total(is_sale & (F.col("invoicetype") == INVOICE), gross).alias("grossamountfactura"),
    )


def _header_columns(totals: DataFrame, rate: Decimal) -> DataFrame:
    total = money(F.col("grossamountboleta") + F.col("grossamountfactura"))
    out = totals.withColumn("grossamounttotal", total)
    cols = {}
    for kind in ("boleta", "factura", "total"):
        net, tax = vat_net_first(F.col(f"grossamount{kind}"), rate)
        cols[f"netamount{kind}"] = net
        cols[f"taxamount{kind}"] = tax
    cols["sendstate"] = F.lit("0")
    cols["sendresponse"] = F.lit("0")
    return out.withColumns(cols)


def sales_header(closings_df: DataFrame, lines: DataFrame, rate: Decimal) -> DataFrame:
    """One header per closing with at least one sale line."""
    totals = header_totals(lines).where(F.col("_has_sale") == 1)
    out = _header_columns(totals, rate)
    return conform(out.join(closing_columns(closings_df), on="id"), "sales_header")


def preview_sales_header(closings_df: DataFrame, lines: DataFrame, rate: Decimal) -> DataFrame:
    """Report variant: one header for every closing, zero-filled when it has no
    sale line (its cancellation discount is still summed)."""
    zero = F.lit(Decimal("0.000"))
    totals = closings_df.select("id").join(header_totals(lines), on="id", how="left").select(
        "id",
        *[money(F.coalesce(F.col(c), zero)).alias(c) for c in (
            "discountamountsale", "discountamountsalecancel", "grossamountboleta", "grossamountfactura",
        )],
    )
    out = _header_columns(totals, rate)
    return conform(out.join(closing_columns(closings_df), on="id"), "sales_header")


# Reference SQL (DuckDB dialect) over the source tables.  Means are computed
# in integer thousandths and rounded half to even by hand, because DuckDB's
# decimal division yields doubles.
def _half_even_mean(total: str, n: str) -> str:
    q = f"(abs({total}) // {n})"
    r = f"(abs({total}) % {n})"
    rounded = f"sign({total}) * ({q} + CASE WHEN 2 * {r} > {n} THEN 1 WHEN 2 * {r} = {n} THEN {q} % 2 ELSE 0 END)"
    return f"CAST(CAST({rounded} AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3))"


def _sales_sql_parts():
    from tillbook.operators.assignment import _assignment_sql
    from tillbook.operators.closings import CLOSINGS_SQL

    pairs = _assignment_sql(
        CLOSINGS_SQL, "documenttype IN ('sale', 'sale-cancel') AND invoicetype IN ('TEL', 'ICAE')"
    )
    return CLOSINGS_SQL, pairs


_CLOSINGS, _SALE_PAIRS = _sales_sql_parts()

CLOSING_KEY_SQL = (
    "c.id, c.localid, c.pos, c.opened, c.closed, c.ticketnumber_opened AS ticketnumberopened, "
    "c.ticketnumber_closed AS ticketnumberclosed, c.znumber AS z"
)

DISCOUNT_TOTALS_SQL = """
SELECT opendate, localid, pos, ticketnumber, item,
       strftime(opendate, '%m%d%Y%H%M%S') || '.' || ticketnumber || '.' || CAST(localid AS VARCHAR) || '.'
         || CAST(pos AS VARCHAR) || '.' || item AS line_code,
       CAST(SUM(discountamount) AS DECIMAL(18,3)) AS discountamount, count(*) AS rows
FROM (SELECT DISTINCT * FROM discounts)
GROUP BY opendate, localid, pos, ticketnumber, item
"""

SALE_LINES_SQL = f"""
WITH pairs AS ({_SALE_PAIRS}),
lines AS (
  SELECT p.id, p.opendate, p.localid, p.pos, p.ticketnumber, p.document, i.item, i.description, i.unitamount,
         p.invoicetype, p.documenttype, m.id AS idmeasure, m.name AS descripcion, m.decimals,
         CAST(SUM(i.umsignedquantity) AS DECIMAL(18,3)) AS umquantity,
         CAST(SUM(i.signednationalamount) AS DECIMAL(18,3)) AS amount
  FROM pairs p
  JOIN ticketitems i ON i.opendate = p.opendate AND i.localid = p.localid AND i.pos = p.pos
                    AND i.ticketnumber = p.ticketnumber
  JOIN measure_units m ON m.id = i.measure
  GROUP BY ALL),
disc AS (SELECT opendate, localid, pos, ticketnumber, item, SUM(discountamount) AS d
         FROM (SELECT DISTINCT * FROM discounts) GROUP BY ALL)
SELECT l.*, CAST(COALESCE(d.d, 0) AS DECIMAL(18,3)) AS discountamount,
       CASE WHEN l.documenttype = 'sale' THEN CAST(
         CASE WHEN l.amount - COALESCE(d.d, 0) = 0 THEN 1 ELSE l.amount - COALESCE(d.d, 0) END AS DECIMAL(18,3))
       END AS payable
FROM lines l
LEFT JOIN disc d ON d.opendate = l.opendate AND d.localid = l.localid AND d.pos = l.pos
                AND d.ticketnumber = l.ticketnumber AND d.item = l.item
"""

SALES_DETAIL_SQL = f"""
WITH sl AS ({SALE_LINES_SQL}), c AS ({_CLOSINGS}),
x AS (SELECT id, item, description, invoicetype, umquantity, discountamount, payable,
             CAST(ROUND(payable / 1.19, 3) AS DECIMAL(18,3)) AS net,
             CAST(ROUND(discountamount * 0.19 / 1.19, 3) AS DECIMAL(18,3)) AS dtax
      FROM sl WHERE documenttype = 'sale' AND item IS NOT NULL AND description IS NOT NULL)
SELECT {CLOSING_KEY_SQL}, x.item, x.description, x.invoicetype,
       CAST(SUM(x.umquantity) AS DECIMAL(18,3)) AS umquantity,
       CAST(SUM(x.discountamount) AS DECIMAL(18,3)) AS discountamount,
       CAST(SUM(x.payable) AS DECIMAL(18,3)) AS grossamount,
       CAST(SUM(x.payable - x.net) AS DECIMAL(18,3)) AS taxamount,
       CAST(SUM(x.net) AS DECIMAL(18,3)) AS netamount,
       CAST(SUM(x.dtax) AS DECIMAL(18,3)) AS discounttaxamount,
       CAST(SUM(x.discountamount - x.dtax) AS DECIMAL(18,3)) AS discountnetamount
FROM x JOIN c ON c.id = x.id
GROUP BY ALL
HAVING SUM(x.umquantity) <> 0
"""

PRODUCT_PRICES_SQL = f"""
WITH sl AS ({SALE_LINES_SQL}), c AS ({_CLOSINGS}),
x AS (SELECT id, item, description, idmeasure, descripcion, decimals,
             CAST(unitamount * 1000 AS HUGEINT) AS u,
             CAST(CAST(ROUND(unitamount / 1.19, 3) AS DECIMAL(18,3)) * 1000 AS HUGEINT) AS nu,
             CAST(discountamount * 1000 AS HUGEINT) AS d
      FROM sl WHERE documenttype = 'sale' AND item IS NOT NULL AND description IS NOT NULL
                AND idmeasure IS NOT NULL),
g AS (SELECT id, item, description, idmeasure, descripcion, decimals, count(*) AS n,
             SUM(u) AS su, SUM(nu) AS snu, SUM(u - nu) AS stu, SUM(d) AS sd
      FROM x GROUP BY ALL)
SELECT {CLOSING_KEY_SQL}, g.item, g.description, g.idmeasure, g.descripcion, g.decimals,
       {_half_even_mean("g.su", "g.n")} AS unitamount,
       {_half_even_mean("g.snu", "g.n")} AS netunitamount,
       {_half_even_mean("g.stu", "g.n")} AS taxunitamount,
       {_half_even_mean("g.sd", "g.n")} AS discountamount
FROM g JOIN c ON c.id = g.id
"""

SALES_HEADER_SQL = f"""
WITH sl AS ({SALE_LINES_SQL}), c AS ({_CLOSINGS}),
h AS (SELECT id,
        COALESCE(SUM(discountamount) FILTER (WHERE documenttype = 'sale'), 0) AS ds,
        COALESCE(SUM(discountamount) FILTER (WHERE documenttype = 'sale-cancel'), 0) AS dc,
        COALESCE(SUM(amount - discountamount) FILTER (WHERE documenttype = 'sale' AND invoicetype = 'TEL'), 0) AS gb,
        COALESCE(SUM(amount - discountamount) FILTER (WHERE documenttype = 'sale' AND invoicetype = 'ICAE'), 0) AS gf
      FROM sl GROUP BY id HAVING count(*) FILTER (WHERE documenttype = 'sale') > 0),
v AS (SELECT id, ds, dc, gb, gf, gb + gf AS gt,
             CAST(ROUND(gb / 1.19, 3) AS DECIMAL(18,3)) AS nb,
             CAST(ROUND(gf / 1.19, 3) AS DECIMAL(18,3)) AS nf,
             CAST(ROUND((gb + gf) / 1.19, 3) AS DECIMAL(18,3)) AS nt
      FROM h)
SELECT {CLOSING_KEY_SQL},
       CAST(ds AS DECIMAL(18,3)) AS discountamountsale, CAST(dc AS DECIMAL(18,3)) AS discountamountsalecancel,
       CAST(gb AS DECIMAL(18,3)) AS grossamountboleta, CAST(gb - nb AS DECIMAL(18,3)) AS taxamountboleta,
       nb AS netamountboleta,
       CAST(gf AS DECIMAL(18,3)) AS grossamountfactura, CAST(gf - nf AS DECIMAL(18,3)) AS taxamountfactura,
       nf AS netamountfactura,
       CAST(gt AS DECIMAL(18,3)) AS grossamounttotal, CAST(gt - nt AS DECIMAL(18,3)) AS taxamounttotal,
       nt AS netamounttotal, '0' AS sendstate, '0' AS sendresponse
FROM v JOIN c ON c.id = v.id
"""
