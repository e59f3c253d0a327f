"""Reports built on the closing facts and on the raw tickets.

Every report is a DataFrame plan over whole tables: daily and monthly sales,
best sellers, price history, cash-desk indicators, basket statistics, market
basket affinity, reconciliation of sales with takings and deposits, and
register activity without a closing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import SHOP_FIRST, SHOP_LAST
from tillbook.functions.keys import day_key
from tillbook.functions.vat import money
from tillbook.operators.assignment import assign_to_closing
from tillbook.operators.sales import INVOICE, RECEIPT, SALE, SALE_CANCEL
from tillbook.sources.schemas import REGISTER, TICKET_KEY

ZERO = Decimal("0.000")


def _month(col: str):
    return F.trunc(F.col(col), "month")


def _zero_if_null(c):
    return F.coalesce(c, F.lit(ZERO))


# Reports on the sales facts -------------------------------------------------


def daily_store_sales(header: DataFrame) -> DataFrame:
    """Per store and calendar day of `closed`: closings and sales totals."""
    return header.groupBy("localid", day_key("closed").alias("day")).agg(
        F.count(F.lit(1)).alias("closings"),
        money(F.sum("grossamounttotal")).alias("grossamount"),
        money(F.sum("taxamounttotal")).alias("taxamount"),
        money(F.sum("netamounttotal")).alias("netamount"),
        money(F.sum("discountamountsale")).alias("discountamount"),
    )


def monthly_vat_report(header: DataFrame) -> DataFrame:
    """Per store and month of `closed`: receipt and invoice gross, tax and net."""
    cols = ["grossamountboleta", "taxamountboleta", "netamountboleta",
            "grossamountfactura", "taxamountfactura", "netamountfactura"]
    return header.groupBy("localid", _month("closed").alias("month")).agg(
        F.count(F.lit(1)).alias("closings"), *[money(F.sum(c)).alias(c) for c in cols]
    )


def top_items_by_store(detail: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling items of each store by gross sales; ties by item."""
    per_item = detail.groupBy("localid", "item").agg(
        money(F.sum("grossamount")).alias("grossamount"),
        money(F.sum("umquantity")).alias("umquantity"),
    )
    ranking = Window.partitionBy("localid").orderBy(F.col("grossamount").desc(), F.col("item").asc())
    ranked = per_item.withColumn("rank", F.row_number().over(ranking).cast("int"))
    return ranked.where(F.col("rank") <= k).select("localid", "rank", "item", "grossamount", "umquantity")


def item_sales_by_day(lines: DataFrame) -> DataFrame:
    """Per item and day of sale: quantity, amount, discount and tickets."""
    sales = lines.where((F.col("documenttype") == SALE) & F.col("item").isNotNull())
    return sales.groupBy("item", day_key("opendate").alias("day")).agg(
        money(F.sum("umquantity")).alias("umquantity"),
        money(F.sum("amount")).alias("amount"),
        money(F.sum("discountamount")).alias("discountamount"),
        F.count_distinct("localid", "pos", "opendate", "ticketnumber").alias("tickets"),
    )


def discount_share_by_item(detail: DataFrame) -> DataFrame:
    """Share of each item's list-price sales given away as discounts."""
    per_item = detail.groupBy("item").agg(
        money(F.sum("grossamount")).alias("grossamount"),
        money(F.sum("discountamount")).alias("discountamount"),
    )
    denom = F.col("grossamount") + F.col("discountamount")
    share = F.when(denom != 0, F.col("discountamount").cast("double") / denom.cast("double"))
    return per_item.withColumn("share", share)


def zero_payable_lines(lines: DataFrame) -> DataFrame:
    """Per closing: fully discounted sale lines reported with payable 1."""
    zero = lines.where(
        (F.col("documenttype") == SALE) & ((F.col("amount") - F.col("discountamount")) == 0)
    )
    return zero.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"), money(F.sum("discountamount")).alias("discountamount")
    )


def multi_price_discounts(lines: DataFrame) -> DataFrame:
    """Discounted ticket items sold at two or more prices; the whole discount
    is counted once per price, so (prices - 1) copies are extra."""
    discounted = lines.where((F.col("discountamount") > 0) & F.col("item").isNotNull())
    grouped = discounted.groupBy("id", *TICKET_KEY, "item").agg(
        F.count_distinct("unitamount").alias("prices"),
        F.max("discountamount").alias("discountamount"),
    ).where(F.col("prices") >= 2)
    return grouped.select(
        "id", *TICKET_KEY, "item", "prices", money(F.col("discountamount")).alias("discountamount"),
        money(F.col("discountamount") * (F.col("prices") - 1)).alias("extra_discount"),
    )


def store_item_outflow(detail: DataFrame, guide_detail: DataFrame) -> DataFrame:
    """Per store and item: units sold, units dispatched on guides, total."""
    sold = detail.groupBy("localid", "item").agg(money(F.sum("umquantity")).alias("sold"))
    sent = guide_detail.groupBy("localid", "item").agg(money(F.sum("quantity")).alias("dispatched"))
    both = sold.join(sent, on=["localid", "item"], how="full_outer")
    return both.select(
        "localid", "item",
        money(_zero_if_null(F.col("sold"))).alias("sold"),
        money(_zero_if_null(F.col("dispatched"))).alias("dispatched"),
        money(_zero_if_null(F.col("sold")) + _zero_if_null(F.col("dispatched"))).alias("total"),
    )


# Reports on the tenders facts -----------------------------------------------


def closing_reconciliation(header: DataFrame, payments_rows: DataFrame, rounding_rows: DataFrame) -> DataFrame:
    """Per closing: reported sales against takings and rounding."""
    amounts = ("sales_gross", "tender_gross", "rounding")

    def part(rows: DataFrame, name: str, amount: Column) -> DataFrame:
        return rows.select("id", *(money(amount if a == name else F.lit(None)).alias(a) for a in amounts))

    taken = F.when(F.col("invoicetype").isin(RECEIPT, INVOICE), F.col("grossamount"))
    parts = (
        part(header, "sales_gross", F.col("grossamounttotal"))
        .unionByName(part(payments_rows, "tender_gross", taken))
        .unionByName(part(rounding_rows, "rounding", F.col("grossamount")))
    )
    sums = parts.groupBy("id").agg(*(money(_zero_if_null(F.sum(a))).alias(a) for a in amounts))
    return sums.withColumn("difference", money(F.col("tender_gross") - F.col("sales_gross") - F.col("rounding")))


def cash_deposit_gap(payments_rows: DataFrame, deposit_rows: DataFrame) -> DataFrame:
    """Per closing: cash taken against cash deposited."""
    cash = payments_rows.where(F.col("paymentid") == 1).groupBy("id").agg(F.sum("grossamount").alias("_cash"))
    deposited = deposit_rows.groupBy("id").agg(F.sum("amount").alias("_deposited"))
    out = cash.join(deposited, on="id", how="full_outer")
    c = _zero_if_null(F.col("_cash"))
    d = _zero_if_null(F.col("_deposited"))
    return out.select("id", money(c).alias("cash"), money(d).alias("deposited"), money(c - d).alias("gap"))


def payment_mix_by_store_month(payments_rows: DataFrame) -> DataFrame:
    """Monthly takings per store and payment mode with the mode's share."""
    grouped = payments_rows.groupBy(
        "localid", _month("closed").alias("month"), "paymentid", "name"
    ).agg(money(F.sum("grossamount")).alias("grossamount"))
    month_total = F.sum("grossamount").over(Window.partitionBy("localid", "month"))
    return grouped.withColumn(
        "share", F.col("grossamount").cast("double") / month_total.cast("double")
    )


def rounding_by_store_month(rounding_rows: DataFrame) -> DataFrame:
    """Monthly cash rounding per store and invoice type."""
    return rounding_rows.groupBy("localid", _month("closed").alias("month"), "invoicetype").agg(
        money(F.sum("grossamount")).alias("grossamount"),
        F.count_distinct("id").alias("closings"),
    )


def tender_visible_key_collisions(payments_rows: DataFrame) -> DataFrame:
    """Payment rows that look alike once NULL card types are shown as ''."""
    grouped = payments_rows.groupBy("id", "paymentid", "cardtype", "invoicetype").agg(
        F.count(F.lit(1)).alias("rows"), money(F.sum("grossamount")).alias("grossamount")
    )
    return grouped.where(F.col("rows") >= 2)


# Reports on tickets and their closings --------------------------------------


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with exact repeated rows counted once."""
    return tickets.dropDuplicates(list(TICKET_KEY))


def cancellation_rate_by_register(assignment: DataFrame) -> DataFrame:
    """Per register: sale and cancellation tickets and the cancellation rate."""
    tickets = assignment.select(*TICKET_KEY, "documenttype").distinct()
    grouped = tickets.groupBy(*REGISTER).agg(
        F.count(F.when(F.col("documenttype") == SALE, 1)).alias("sales"),
        F.count(F.when(F.col("documenttype") == SALE_CANCEL, 1)).alias("cancels"),
    )
    both = F.col("sales") + F.col("cancels")
    return grouped.withColumn("rate", F.when(both > 0, F.col("cancels") / both))


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    """Per store and hour of day: tickets, sales amount and discount."""
    sales = lines.where(F.col("documenttype") == SALE)
    return sales.groupBy("localid", F.hour("opendate").alias("hour")).agg(
        F.count_distinct("opendate", "localid", "pos", "ticketnumber").alias("tickets"),
        money(F.sum("amount")).alias("amount"),
        money(F.sum("discountamount")).alias("discountamount"),
    )


def ticket_totals(tickets: DataFrame, items: DataFrame) -> DataFrame:
    """Per ticket: number of lines and sum of signed line amounts."""
    return items.groupBy(*TICKET_KEY).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("signednationalamount").alias("amount")
    )


def basket_size_stats(tickets: DataFrame, items: DataFrame) -> DataFrame:
    """Per store and day: sale tickets, lines per ticket and ticket amount."""
    sales = distinct_tickets(
        tickets.where((F.col("documenttype") == SALE) & F.col("localid").between(SHOP_FIRST, SHOP_LAST))
    ).select(*TICKET_KEY)
    per_ticket = sales.join(ticket_totals(tickets, items), on=list(TICKET_KEY), how="left")
    per_ticket = per_ticket.select(
        "localid",
        day_key("opendate").alias("day"),
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.col("amount"), F.lit(ZERO)).alias("amount"),
    )
    grouped = per_ticket.groupBy("localid", "day").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("lines").cast("long").alias("lines"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
    )
    return grouped.select(
        "localid", "day", "tickets", "lines",
        (F.col("lines") / F.col("tickets")).alias("avg_lines"), "avg_amount",
    )


# Ticket lines that one task of the basket analysis sorts and groups.
LINES_PER_TASK = 250_000


def by_ticket(rows: DataFrame, lines: int) -> DataFrame:
    """`rows` dealt out by ticket to as many tasks as `lines` ticket lines need,
    so that the memory of one task does not grow with the input."""
    return rows.repartition(lines // LINES_PER_TASK + 1, *TICKET_KEY)


def basket_items(tickets: DataFrame, items: DataFrame) -> DataFrame:
    """The items of every sale ticket, each once per ticket."""
    baskets = distinct_tickets(tickets.where(F.col("documenttype") == SALE)).select(*TICKET_KEY)
    sold = items.where(F.col("item").isNotNull() & (F.col("umsignedquantity") > 0))
    return (
        by_ticket(sold.select(*TICKET_KEY, "item"), items.count())
        .join(baskets, on=list(TICKET_KEY), how="left_semi")
        .distinct()
    )


def item_pair_affinity(basket_items: DataFrame, min_together: int = 50) -> DataFrame:
    """Pairs of items bought together on at least `min_together` baskets.
    `basket_items` is read several times and is best stored first.

    Apriori pruning: a pair can reach the threshold only if both items do, so
    candidate pairs are formed only between frequent items of the same basket
    (a ticket, whose size is physically bounded), never across baskets.
    """
    counts = basket_items.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    # N as a scalar subquery, evaluated once by Spark.
    n_baskets = basket_items.select(*TICKET_KEY).distinct().agg(F.count(F.lit(1))).scalar()
    frequent = counts.where(F.col("n") >= min_together)
    frequent_items = by_ticket(
        basket_items.join(frequent.select("item"), on="item", how="left_semi"), basket_items.count()
    )
    a = frequent_items.select(*TICKET_KEY, F.col("item").alias("item_a"))
    b = frequent_items.select(*TICKET_KEY, F.col("item").alias("item_b"))
    pairs = a.join(b, on=list(TICKET_KEY)).where(F.col("item_a") < F.col("item_b"))
    together = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")).where(
        F.col("together") >= min_together
    )
    ca = frequent.select(F.col("item").alias("item_a"), F.col("n").alias("n_a"))
    cb = frequent.select(F.col("item").alias("item_b"), F.col("n").alias("n_b"))
    out = together.join(ca, on="item_a").join(cb, on="item_b")
    n = n_baskets.cast("double")
    return out.select(
        "item_a", "item_b", "together",
        (F.col("together") / n).alias("support"),
        (F.col("together") / F.col("n_a")).alias("confidence"),
        (F.col("together") * n / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def price_history(items: DataFrame) -> DataFrame:
    """Every unit price each item was sold at, first and last seen."""
    return items.where(F.col("item").isNotNull()).groupBy("item", "unitamount").agg(
        F.min("opendate").alias("first_seen"),
        F.max("opendate").alias("last_seen"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("localid").alias("stores"),
    )


def late_tickets_after_load(closings_df: DataFrame, tickets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Tickets that reached the server after their closing was loaded."""
    first_load = ledger.groupBy("id").agg(F.min("loadedat").alias("loadedat"))
    loaded = closings_df.join(first_load.select("id"), on="id", how="left_semi")
    pairs = assign_to_closing(loaded, tickets.select(*TICKET_KEY, "documenttype", "received"))
    late = pairs.join(first_load, on="id").where(F.col("received") > F.col("loadedat"))
    return late.select("id", *TICKET_KEY, "documenttype", "received", "loadedat")


def closing_duration_stats(closings_df: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per register: closings, tickets covered and mean duration in minutes."""
    per_closing = assignment.groupBy("id").agg(F.count(F.lit(1)).alias("_tickets"))
    minutes = F.timestamp_diff("SECOND", F.col("opened"), F.col("closed")) / F.lit(60.0)
    rows = closings_df.join(per_closing, on="id", how="left").select(
        *REGISTER, F.coalesce(F.col("_tickets"), F.lit(0)).alias("_tickets"), minutes.alias("_minutes")
    )
    grouped = rows.groupBy(*REGISTER).agg(
        F.count(F.lit(1)).alias("closings"),
        F.sum("_tickets").cast("long").alias("tickets"),
        F.avg("_minutes").alias("avg_minutes"),
    )
    return grouped.select(
        *REGISTER, "closings", "tickets", (F.col("tickets") / F.col("closings")).alias("avg_tickets"),
        "avg_minutes",
    )


def register_days_without_closing(closings_df: DataFrame, tickets: DataFrame) -> DataFrame:
    """Register days with tickets but no closing closed that day."""
    shop = distinct_tickets(tickets.where(F.col("localid").between(SHOP_FIRST, SHOP_LAST)))
    per_day = shop.groupBy(*REGISTER, day_key("opendate").alias("day")).agg(
        F.count(F.lit(1)).alias("tickets")
    )
    closed_days = closings_df.select(*REGISTER, day_key("closed").alias("day")).distinct()
    return per_day.join(closed_days, on=[*REGISTER, "day"], how="left_anti").select(
        *REGISTER, "day", "tickets"
    )


# Reference SQL (DuckDB dialect) over the source tables.
def _analytics_sql_parts():
    from tillbook.operators.assignment import TICKET_CLOSING_ASSIGNMENT_SQL
    from tillbook.operators.sales import SALE_LINES_SQL, SALES_HEADER_SQL

    return SALES_HEADER_SQL, SALE_LINES_SQL, TICKET_CLOSING_ASSIGNMENT_SQL


_HEADER, _SALE_LINES, _ASSIGNMENT = _analytics_sql_parts()

DAILY_STORE_SALES_SQL = f"""
SELECT localid, CAST(closed AS DATE) AS day, count(*) AS closings,
       CAST(SUM(grossamounttotal) AS DECIMAL(18,3)) AS grossamount,
       CAST(SUM(taxamounttotal) AS DECIMAL(18,3)) AS taxamount,
       CAST(SUM(netamounttotal) AS DECIMAL(18,3)) AS netamount,
       CAST(SUM(discountamountsale) AS DECIMAL(18,3)) AS discountamount
FROM ({_HEADER}) GROUP BY 1, 2
"""

MONTHLY_VAT_REPORT_SQL = f"""
SELECT localid, CAST(date_trunc('month', closed) AS DATE) AS month, count(*) AS closings,
       CAST(SUM(grossamountboleta) AS DECIMAL(18,3)) AS grossamountboleta,
       CAST(SUM(taxamountboleta) AS DECIMAL(18,3)) AS taxamountboleta,
       CAST(SUM(netamountboleta) AS DECIMAL(18,3)) AS netamountboleta,
       CAST(SUM(grossamountfactura) AS DECIMAL(18,3)) AS grossamountfactura,
       CAST(SUM(taxamountfactura) AS DECIMAL(18,3)) AS taxamountfactura,
       CAST(SUM(netamountfactura) AS DECIMAL(18,3)) AS netamountfactura
FROM ({_HEADER}) GROUP BY 1, 2
"""

ZERO_PAYABLE_LINES_SQL = f"""
SELECT id, count(*) AS lines, CAST(SUM(discountamount) AS DECIMAL(18,3)) AS discountamount
FROM ({_SALE_LINES}) WHERE documenttype = 'sale' AND amount - discountamount = 0 GROUP BY id
"""

CANCELLATION_RATE_BY_REGISTER_SQL = f"""
WITH t AS (SELECT DISTINCT opendate, localid, pos, ticketnumber, documenttype FROM ({_ASSIGNMENT}))
SELECT localid, pos, count(*) FILTER (WHERE documenttype = 'sale') AS sales,
       count(*) FILTER (WHERE documenttype = 'sale-cancel') AS cancels,
       CASE WHEN count(*) FILTER (WHERE documenttype IN ('sale', 'sale-cancel')) > 0
            THEN (count(*) FILTER (WHERE documenttype = 'sale-cancel'))::DOUBLE
                 / count(*) FILTER (WHERE documenttype IN ('sale', 'sale-cancel')) END AS rate
FROM t GROUP BY localid, pos
"""

PRICE_HISTORY_SQL = """
SELECT item, unitamount, min(opendate) AS first_seen, max(opendate) AS last_seen, count(*) AS lines,
       count(DISTINCT localid) AS stores
FROM ticketitems WHERE item IS NOT NULL GROUP BY item, unitamount
"""


def _more_sql_parts():
    from tillbook.operators.assignment import _assignment_sql
    from tillbook.operators.closings import CLOSINGS_SQL
    from tillbook.operators.guides import GUIDE_DETAILS_SQL
    from tillbook.operators.sales import SALES_DETAIL_SQL
    from tillbook.operators.tenders import DEPOSITS_SQL, PAYMENT_SUMMARY_SQL, ROUNDING_SUMMARY_SQL

    return (CLOSINGS_SQL, SALES_DETAIL_SQL, GUIDE_DETAILS_SQL, PAYMENT_SUMMARY_SQL, ROUNDING_SUMMARY_SQL,
            DEPOSITS_SQL, _assignment_sql(CLOSINGS_SQL))


_CLOSINGS, _DETAIL, _GUIDE_DETAILS, _PAYMENTS, _ROUNDING, _DEPOSITS, _PAIRS = _more_sql_parts()

ITEM_SALES_BY_DAY_SQL = f"""
SELECT item, CAST(opendate AS DATE) AS day, SUM(umquantity) AS umquantity, SUM(amount) AS amount,
       SUM(discountamount) AS discountamount, count(DISTINCT (localid, pos, opendate, ticketnumber)) AS tickets
FROM ({_SALE_LINES}) WHERE documenttype = 'sale' AND item IS NOT NULL GROUP BY 1, 2
"""

HOURLY_SALES_PROFILE_SQL = f"""
SELECT localid, hour(opendate) AS hour, count(DISTINCT (opendate, localid, pos, ticketnumber)) AS tickets,
       SUM(amount) AS amount, SUM(discountamount) AS discountamount
FROM ({_SALE_LINES}) WHERE documenttype = 'sale' GROUP BY 1, 2
"""

BASKET_SIZE_STATS_SQL = """
WITH t AS (SELECT DISTINCT opendate, localid, pos, ticketnumber FROM tickets
           WHERE documenttype = 'sale' AND localid BETWEEN 100 AND 999),
l AS (SELECT opendate, localid, pos, ticketnumber, count(*) AS n, SUM(signednationalamount) AS a
      FROM ticketitems GROUP BY ALL)
SELECT t.localid, CAST(t.opendate AS DATE) AS day, count(*) AS tickets, COALESCE(SUM(l.n), 0) AS lines,
       COALESCE(SUM(l.n), 0) / count(*) AS avg_lines, AVG(CAST(COALESCE(l.a, 0) AS DOUBLE)) AS avg_amount
FROM t LEFT JOIN l USING (opendate, localid, pos, ticketnumber) GROUP BY 1, 2
"""

DISCOUNT_SHARE_BY_ITEM_SQL = f"""
SELECT item, SUM(grossamount) AS grossamount, SUM(discountamount) AS discountamount,
       CASE WHEN SUM(grossamount) + SUM(discountamount) <> 0
            THEN CAST(SUM(discountamount) AS DOUBLE) / CAST(SUM(grossamount) + SUM(discountamount) AS DOUBLE) END
         AS share
FROM ({_DETAIL}) GROUP BY item
"""

TOP_ITEMS_BY_STORE_SQL = f"""
WITH s AS (SELECT localid, item, SUM(grossamount) AS g, SUM(umquantity) AS q FROM ({_DETAIL}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY localid ORDER BY g DESC, item ASC) AS rk FROM s)
SELECT localid, rk AS rank, item, g AS grossamount, q AS umquantity FROM r WHERE rk <= 10
"""

MULTI_PRICE_DISCOUNTS_SQL = f"""
SELECT id, opendate, localid, pos, ticketnumber, item, count(DISTINCT unitamount) AS prices,
       max(discountamount) AS discountamount,
       max(discountamount) * (count(DISTINCT unitamount) - 1) AS extra_discount
FROM ({_SALE_LINES}) WHERE discountamount > 0 AND item IS NOT NULL
GROUP BY id, opendate, localid, pos, ticketnumber, item HAVING count(DISTINCT unitamount) >= 2
"""

CLOSING_RECONCILIATION_SQL = f"""
WITH h AS ({_HEADER}), p AS ({_PAYMENTS}), r AS ({_ROUNDING}),
ids AS (SELECT id FROM h UNION SELECT id FROM p UNION SELECT id FROM r),
pt AS (SELECT id, SUM(grossamount) AS t FROM p WHERE invoicetype IN ('TEL', 'ICAE') GROUP BY id),
rt AS (SELECT id, SUM(grossamount) AS r FROM r GROUP BY id)
SELECT ids.id, COALESCE(h.grossamounttotal, 0) AS sales_gross, COALESCE(pt.t, 0) AS tender_gross,
       COALESCE(rt.r, 0) AS rounding,
       COALESCE(pt.t, 0) - COALESCE(h.grossamounttotal, 0) - COALESCE(rt.r, 0) AS difference
FROM ids LEFT JOIN h ON h.id = ids.id LEFT JOIN pt ON pt.id = ids.id LEFT JOIN rt ON rt.id = ids.id
"""

CASH_DEPOSIT_GAP_SQL = f"""
WITH p AS ({_PAYMENTS}), d AS ({_DEPOSITS}),
ids AS (SELECT id FROM p WHERE paymentid = 1 UNION SELECT id FROM d),
c AS (SELECT id, SUM(grossamount) AS c FROM p WHERE paymentid = 1 GROUP BY id),
dd AS (SELECT id, SUM(amount) AS d FROM d GROUP BY id)
SELECT ids.id, COALESCE(c.c, 0) AS cash, COALESCE(dd.d, 0) AS deposited, COALESCE(c.c, 0) - COALESCE(dd.d, 0) AS gap
FROM ids LEFT JOIN c ON c.id = ids.id LEFT JOIN dd ON dd.id = ids.id
"""

PAYMENT_MIX_BY_STORE_MONTH_SQL = f"""
WITH g AS (SELECT localid, CAST(date_trunc('month', closed) AS DATE) AS month, paymentid, name,
                  SUM(grossamount) AS grossamount
           FROM ({_PAYMENTS}) GROUP BY ALL)
SELECT *, CAST(grossamount AS DOUBLE) / CAST(SUM(grossamount) OVER (PARTITION BY localid, month) AS DOUBLE) AS share
FROM g
"""

ROUNDING_BY_STORE_MONTH_SQL = f"""
SELECT localid, CAST(date_trunc('month', closed) AS DATE) AS month, invoicetype,
       SUM(grossamount) AS grossamount, count(DISTINCT id) AS closings
FROM ({_ROUNDING}) GROUP BY ALL
"""

TENDER_VISIBLE_KEY_COLLISIONS_SQL = f"""
SELECT id, paymentid, cardtype, invoicetype, count(*) AS rows, SUM(grossamount) AS grossamount
FROM ({_PAYMENTS}) GROUP BY ALL HAVING count(*) >= 2
"""

STORE_ITEM_OUTFLOW_SQL = f"""
WITH s AS (SELECT localid, item, SUM(umquantity) AS sold FROM ({_DETAIL}) GROUP BY 1, 2),
g AS (SELECT localid, item, SUM(quantity) AS d FROM ({_GUIDE_DETAILS}) GROUP BY 1, 2)
SELECT COALESCE(s.localid, g.localid) AS localid, COALESCE(s.item, g.item) AS item,
       COALESCE(s.sold, 0) AS sold, COALESCE(g.d, 0) AS dispatched, COALESCE(s.sold, 0) + COALESCE(g.d, 0) AS total
FROM s FULL OUTER JOIN g ON s.localid = g.localid AND s.item = g.item
"""

LATE_TICKETS_AFTER_LOAD_SQL = f"""
WITH a AS ({_PAIRS}), l AS (SELECT id, min(loadedat) AS loadedat FROM loaded_closings GROUP BY id)
SELECT a.id, a.opendate, a.localid, a.pos, a.ticketnumber, a.documenttype, a.received, l.loadedat
FROM a JOIN l ON l.id = a.id WHERE a.received > l.loadedat
"""

CLOSING_DURATION_STATS_SQL = f"""
WITH c AS ({_CLOSINGS}), n AS (SELECT id, count(*) AS k FROM ({_ASSIGNMENT}) GROUP BY id)
SELECT c.localid, c.pos, count(*) AS closings, COALESCE(SUM(n.k), 0) AS tickets,
       CAST(COALESCE(SUM(n.k), 0) AS DOUBLE) / count(*) AS avg_tickets,
       AVG(date_diff('second', c.opened, c.closed) / 60.0) AS avg_minutes
FROM c LEFT JOIN n ON n.id = c.id GROUP BY 1, 2
"""

REGISTER_DAYS_WITHOUT_CLOSING_SQL = f"""
WITH t AS (SELECT DISTINCT opendate, localid, pos, ticketnumber FROM tickets WHERE localid BETWEEN 100 AND 999),
d AS (SELECT localid, pos, CAST(opendate AS DATE) AS day, count(*) AS tickets FROM t GROUP BY 1, 2, 3),
c AS (SELECT DISTINCT localid, pos, CAST(closed AS DATE) AS day FROM ({_CLOSINGS}))
SELECT * FROM d
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.localid = d.localid AND c.pos = d.pos AND c.day = d.day)
"""
