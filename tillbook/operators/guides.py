"""Dispatch-guide module: goods leaving a store on a dispatch guide.

Guide tickets are sale tickets of invoice type 'DGE'.  They are assigned to
closings with exclusive ticket-number bounds, joined to their lines, to the
printed sheet (guide number) and to the dispatch record (movement reason and
delivery address).  Sheets and dispatch records carry no store column, so they
are joined on register, ticket number and time only.  Transfers (movement
reasons 2 and 6) resolve their free-text address to a destination site.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import address_key, date_and_hour, whole_amount
from tillbook.functions.vat import money, vat_net_first
from tillbook.operators.assignment import document_filter, pairs_for
from tillbook.operators.closings import closing_columns
from tillbook.operators.sales import SALE, conform, drop_zero_quantity
from tillbook.sources.schemas import CLOSING_KEY, TICKET_KEY

GUIDE_INVOICE = "DGE"
# Movement reasons that transfer goods to another site.
TRANSFER_PATENTS: tuple[int, ...] = (2, 6)
# Sites compared with an address at a time, and parts in which addresses are compared.
SITES_PER_BLOCK = 256
MATCH_SLICES = 64
GUIDE_JOIN_KEY: tuple[str, ...] = ("opendate", "pos", "ticketnumber")


def address_index(addresses: DataFrame) -> DataFrame:
    """Delivery addresses keyed by their normalised text.  Each key carries
    the number of sites sharing it, so that an ambiguous match can fail."""
    keyed = addresses.select(address_key("address").alias("_addr"), F.col("id"))
    return keyed.groupBy("_addr").agg(
        F.min("id").alias("_site"), F.count(F.lit(1)).alias("_sites")
    )


def resolve_destination(df: DataFrame, addresses: DataFrame, own_store: str | None) -> DataFrame:
    """Add `localiddestino`: for transfers the site whose normalised address
    equals the record's, 0 when none or NULL; otherwise `own_store`.

    Two sites matching a used address fail the job.
    """
    index = address_index(addresses)
    is_transfer = F.col("patent").isin(*TRANSFER_PATENTS)
    keyed = df.withColumn("_addr", F.when(is_transfer, address_key("deliveryaddress")))
    joined = keyed.join(index, on="_addr", how="left")
    ambiguous = F.assert_true(
        F.coalesce(F.col("_sites"), F.lit(0)) <= 1,
        F.concat(F.lit("delivery address matches two sites: "), F.col("_addr")),
    )
    own = F.col(own_store) if own_store else F.lit(None).cast("int")
    dest = F.when(is_transfer, F.coalesce(F.col("_site"), F.lit(0))).otherwise(own)
    return (
        joined.where(ambiguous.isNull())
        .withColumn("localiddestino", dest.cast("int"))
        .drop("_addr", "_site", "_sites")
    )


def guide_destinations(dispatch: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each transfer dispatch record with its resolved destination site."""
    transfers = dispatch.where(F.col("patent").isin(*TRANSFER_PATENTS))
    out = resolve_destination(transfers, addresses, own_store=None)
    return out.select(*GUIDE_JOIN_KEY, "deliveryaddress", F.col("localiddestino").alias("destination"))


def unresolved_guide_addresses(dispatch: DataFrame, addresses: DataFrame) -> DataFrame:
    """Normalised transfer addresses that match no site, with their row count."""
    transfers = dispatch.where(F.col("patent").isin(*TRANSFER_PATENTS)).select(
        address_key("deliveryaddress").alias("address")
    )
    known = addresses.select(address_key("address").alias("address")).distinct()
    unmatched = transfers.join(known, on="address", how="left_anti")
    return unmatched.groupBy("address").agg(F.count(F.lit(1)).alias("rows"))


def transfer_address_matches(dispatch: DataFrame, addresses: DataFrame) -> DataFrame:
    """The site nearest to each transfer address that matches none, by the number of
    characters to insert, delete or replace.

    Among several nearest sites the lowest id is taken; `candidates` counts them.
    Null and empty addresses have no row, and without sites there are none.
    Every address is compared with blocks of sites: each slice of the addresses
    meets its own copy of the blocks, and only a block's nearest site goes on."""
    unknown = unresolved_guide_addresses(dispatch, addresses).where("address != ''").withColumn(
        "slice", F.pmod(F.xxhash64("address"), F.lit(MATCH_SLICES))
    )
    site = F.struct("id", "address", address_key("address").alias("key"))
    blocks = (
        addresses.where("id is not null and address is not null").distinct()
        .groupBy(F.floor(F.col("id") / SITES_PER_BLOCK).alias("block")).agg(F.collect_list(site).alias("sites"))
        .select("sites", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(MATCH_SLICES - 1).cast("long"))).alias("slice"))
    )
    measured = F.transform("sites", lambda s: F.struct(
        F.levenshtein(F.col("address"), s["key"]).alias("distance"), s["id"].alias("id"), s["address"].alias("address")
    ))
    nearest = unknown.join(blocks, on="slice").select("address", "rows", measured.alias("sites")).select(
        "address", "rows", F.array_min("sites").alias("best"), "sites"
    )
    as_near = F.filter("sites", lambda s: s["distance"] == F.col("best.distance"))
    per_distance = nearest.select(
        "address", "rows", "best", F.size(F.array_distinct(F.transform(as_near, lambda s: s["id"]))).alias("n")
    ).groupBy("address", "rows", F.col("best.distance").alias("distance")).agg(F.min("best").alias("best"), F.sum("n").alias("n"))
    found = per_distance.groupBy("address", "rows").agg(F.min(F.struct("distance", "best", "n")).alias("m"))
    return found.select(
        "address", "rows", F.col("m.best.id").alias("destination"), F.col("m.best.address").alias("siteaddress"),
        "m.distance", F.col("m.n").alias("candidates"),
    )


def attach_guides(lines: DataFrame, sheets: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Join guide ticket lines to their printed sheet (guide number) and
    dispatch record on register, ticket number and time, without the store,
    which those tables lack.  Exact repeated rows of either count once."""
    sheet_rows = sheets.distinct().select(*GUIDE_JOIN_KEY, "thenumber")
    dispatch_rows = dispatch.distinct().select(*GUIDE_JOIN_KEY, "patent", "deliveryaddress")
    return lines.join(sheet_rows, on=list(GUIDE_JOIN_KEY), how="inner").join(
        dispatch_rows, on=list(GUIDE_JOIN_KEY), how="inner"
    )


def guide_sheet_reprints(sheets: DataFrame) -> DataFrame:
    """Guide tickets printed with two or more guide numbers.  Each extra
    number repeats the ticket's item lines in the guide facts, since every
    matching sheet is a guide line.  Exact repeated sheet rows count once."""
    numbers = sheets.select(*GUIDE_JOIN_KEY, "thenumber").distinct()
    grouped = numbers.groupBy(*GUIDE_JOIN_KEY).agg(
        F.count(F.lit(1)).alias("guide_numbers"),
        F.sort_array(F.collect_list("thenumber")).alias("numbers"),
    )
    return grouped.where(F.col("guide_numbers") >= 2)


def guide_lines(
    closings_df: DataFrame,
    tickets: DataFrame,
    items: DataFrame,
    sheets: DataFrame,
    dispatch: DataFrame,
    addresses: DataFrame,
    assigned: DataFrame | None = None,
) -> DataFrame:
    """Dispatched item lines of every closing with guide number, date, hour,
    movement reason and destination site.  Every matching combination of
    line, sheet and dispatch record is a row."""
    cond = document_filter((SALE,), (GUIDE_INVOICE,))
    pairs = pairs_for(closings_df, tickets, cond, list(TICKET_KEY), inclusive=False, assigned=assigned)
    lines = pairs.join(
        items.select(*TICKET_KEY, "item", "umsignedquantity", "amount"), on=list(TICKET_KEY), how="inner"
    )
    resolved = resolve_destination(attach_guides(lines, sheets, dispatch), addresses, own_store="localid")
    date, hour = date_and_hour("opendate")
    out = resolved.select(
        "id",
        F.col("thenumber").alias("documentnumber"),
        "item",
        money(F.col("umsignedquantity")).alias("quantity"),
        whole_amount("amount").alias("amount"),
        date.alias("date"),
        hour.alias("hour"),
        "patent",
        "localiddestino",
    )
    ck = closing_columns(closings_df)
    return out.join(ck, on="id").select(*ck.columns, *[c for c in out.columns if c != "id"])


def guide_headers(lines: DataFrame) -> DataFrame:
    """Distinct guide headers, kept even when all their lines net to zero."""
    cols = [
        "id", "localid", "pos", "opened", "closed", "ticketnumberopened", "ticketnumberclosed", "z",
        "documentnumber", "date", "hour", "patent", "localiddestino",
    ]
    out = lines.select(*cols).distinct().withColumns(
        {"sendstate": F.lit("0"), "sendresponse": F.lit("0")}
    )
    return conform(out, "guide_headers")


def guide_details(lines: DataFrame, rate: Decimal) -> DataFrame:
    """Per closing, guide and item: quantity, amount, net and VAT, numbered
    1..n across the whole closing by guide number then item.  Groups netting
    to zero quantity are dropped."""
    ck = list(CLOSING_KEY)
    valid = lines.where(F.col("documentnumber").isNotNull() & F.col("item").isNotNull())
    net, tax = vat_net_first(money(F.col("amount")), rate)
    per_line = valid.select(
        *ck, "documentnumber", "item", "quantity", "amount",
        net.alias("netamount"), tax.alias("taxamount"),
    )
    grouped = drop_zero_quantity(sum_guide_items(per_line), "quantity")
    return conform(number_guide_lines(grouped), "guide_details")


def sum_guide_items(per_line: DataFrame) -> DataFrame:
    """Quantity, amount, net and VAT per closing, guide and item; the VAT is
    split per line before summing."""
    return per_line.groupBy(*CLOSING_KEY, "documentnumber", "item").agg(
        money(F.sum("quantity")).alias("quantity"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount"),
        money(F.coalesce(F.sum("netamount"), F.lit(0))).alias("netamount"),
        money(F.coalesce(F.sum("taxamount"), F.lit(0))).alias("taxamount"),
    )


def number_guide_lines(df: DataFrame) -> DataFrame:
    """`position` 1..n across each closing, by guide number then item.  A
    closing holds the guides of one register between two Z reports, so its
    window is small."""
    in_closing = Window.partitionBy("id").orderBy("documentnumber", "item")
    return df.withColumn("position", F.row_number().over(in_closing))


def guide_transfer_matrix(lines: DataFrame) -> DataFrame:
    """Goods moved from each origin store to each destination by transfers."""
    transfers = lines.where(F.col("patent").isin(*TRANSFER_PATENTS))
    return transfers.groupBy("localid", "localiddestino").agg(
        F.count_distinct("documentnumber").alias("guides"),
        money(F.sum("quantity")).alias("quantity"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount"),
    )


# Reference SQL (DuckDB dialect) over the source tables; the destination is a
# correlated lookup as in the register database.
def _guides_sql_parts():
    from tillbook.operators.assignment import _assignment_sql
    from tillbook.operators.closings import CLOSINGS_SQL

    return CLOSINGS_SQL, _assignment_sql(
        CLOSINGS_SQL, "documenttype = 'sale' AND invoicetype = 'DGE'", inclusive=False
    )


_CLOSINGS, _GUIDE_PAIRS = _guides_sql_parts()

GUIDE_LINES_SQL = f"""
WITH a AS ({_GUIDE_PAIRS}), c AS ({_CLOSINGS})
SELECT c.id, c.localid, c.pos, c.opened, c.closed, c.ticketnumber_opened AS ticketnumberopened,
       c.ticketnumber_closed AS ticketnumberclosed, c.znumber AS z,
       s.thenumber AS documentnumber, i.item, i.umsignedquantity AS quantity,
       CAST(trunc(i.amount) AS BIGINT) AS amount, CAST(a.opendate AS DATE) AS date,
       strftime(a.opendate, '%H:%M:%S') AS hour, d.patent,
       CASE WHEN d.patent IN (2, 6) THEN
              COALESCE((SELECT x.id FROM delivery_addresses x
                        WHERE rtrim(upper(x.address), ' ') = rtrim(upper(d.deliveryaddress), ' ')), 0)
            ELSE a.localid END AS localiddestino
FROM a
JOIN ticketitems i ON i.opendate = a.opendate AND i.localid = a.localid AND i.pos = a.pos
                  AND i.ticketnumber = a.ticketnumber
JOIN (SELECT DISTINCT * FROM sheets) s ON s.opendate = a.opendate AND s.pos = a.pos AND s.ticketnumber = a.ticketnumber
JOIN (SELECT DISTINCT * FROM dispatchguide) d
  ON d.opendate = a.opendate AND d.pos = a.pos AND d.ticketnumber = a.ticketnumber
JOIN c ON c.id = a.id
"""

GUIDE_HEADERS_SQL = f"""
SELECT DISTINCT id, localid, pos, opened, closed, ticketnumberopened, ticketnumberclosed, z,
       documentnumber, date, hour, patent, localiddestino, '0' AS sendstate, '0' AS sendresponse
FROM ({GUIDE_LINES_SQL})
"""

GUIDE_DETAILS_SQL = f"""
WITH x AS (SELECT *, CAST(ROUND(amount / 1.19, 3) AS DECIMAL(18,3)) AS net FROM ({GUIDE_LINES_SQL})
           WHERE documentnumber IS NOT NULL AND item IS NOT NULL),
g AS (SELECT id, localid, pos, opened, closed, ticketnumberopened, ticketnumberclosed, z, documentnumber, item,
             CAST(SUM(quantity) AS DECIMAL(18,3)) AS quantity, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS amount,
             CAST(COALESCE(SUM(net), 0) AS DECIMAL(18,3)) AS netamount,
             CAST(COALESCE(SUM(amount - net), 0) AS DECIMAL(18,3)) AS taxamount
      FROM x GROUP BY ALL HAVING SUM(quantity) <> 0)
SELECT g.*, CAST(row_number() OVER (PARTITION BY id ORDER BY documentnumber, item) AS INTEGER) AS position FROM g
"""

GUIDE_DESTINATIONS_SQL = """
SELECT d.opendate, d.pos, d.ticketnumber, d.deliveryaddress,
       COALESCE((SELECT x.id FROM delivery_addresses x
                 WHERE rtrim(upper(x.address), ' ') = rtrim(upper(d.deliveryaddress), ' ')), 0) AS destination
FROM dispatchguide d WHERE d.patent IN (2, 6)
"""

UNRESOLVED_GUIDE_ADDRESSES_SQL = """
SELECT rtrim(upper(d.deliveryaddress), ' ') AS address, count(*) AS rows
FROM dispatchguide d
WHERE d.patent IN (2, 6)
  AND NOT EXISTS (SELECT 1 FROM delivery_addresses x
                  WHERE rtrim(upper(x.address), ' ') = rtrim(upper(d.deliveryaddress), ' '))
GROUP BY 1
"""

GUIDE_TRANSFER_MATRIX_SQL = f"""
SELECT localid, localiddestino, count(DISTINCT documentnumber) AS guides, SUM(quantity) AS quantity,
       COALESCE(SUM(amount), 0) AS amount
FROM ({GUIDE_LINES_SQL}) WHERE patent IN (2, 6) GROUP BY 1, 2
"""

GUIDE_SHEET_REPRINTS_SQL = """
SELECT opendate, pos, ticketnumber, count(DISTINCT thenumber) AS guide_numbers,
       list_sort(list(DISTINCT thenumber)) AS numbers
FROM sheets GROUP BY opendate, pos, ticketnumber HAVING count(DISTINCT thenumber) >= 2
"""
