"""Source data quality: duplicates, rejected rows and unmatched references.

These reports explain why rows of the raw extracts do not reach the closing
facts: exact duplicates re-sent by registers, manual ticket numbers, unknown
measures and payment modes, discounts with no ticket line, back-office stores
and closings without a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import SHOP_FIRST, SHOP_LAST
from tillbook.functions.vat import money
from tillbook.operators.closings import Z_SUBCLASS
from tillbook.sources.schemas import SOURCE_SCHEMAS, TICKET_KEY

# Tables whose ticket number must be an integer in decimal digits.
NUMBERED_TABLES: tuple[str, ...] = (
    "tickets", "ticketitems", "discounts", "payments", "sheets", "dispatchguide",
)
QUARANTINE_COLUMNS = ("table_name", "reason", "row", "copies")


def row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, distinct rows (NULLs equal) and repeated rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows"),
        "distinct_rows",
        (F.coalesce(F.col("rows"), F.lit(0).cast("long")) - F.col("distinct_rows")).alias("repeated"),
    )


def duplicate_source_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and distinct-row counts of every source table."""
    parts = [row_counts(df, name) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _as_row(df: DataFrame) -> DataFrame:
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))


def _not_numeric(col: str):
    return ~F.coalesce(F.col(col).rlike("^[0-9]+$"), F.lit(False))


def quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that closing loads ignore, with the reason, the row as JSON and
    the number of input rows it stands for (`copies`).

    Repeated rows are listed once per group of identical rows with
    copies = the number of extra copies.
    """
    parts: list[DataFrame] = []

    def add(table: str, reason: str, rows: DataFrame) -> None:
        parts.append(
            _as_row(rows).select(
                F.lit(table).alias("table_name"), F.lit(reason).alias("reason"), "row",
                F.lit(1).cast("long").alias("copies"),
            )
        )

    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(
            groups.select(
                F.lit(name).alias("table_name"),
                F.lit("repeated_row").alias("reason"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
                (F.col("_n") - 1).cast("long").alias("copies"),
            )
        )
    for name in NUMBERED_TABLES:
        if name in tables:
            add(name, "nonnumeric_ticket", tables[name].where(_not_numeric("ticketnumber")))
    if "ticketitems" in tables and "measure_units" in tables:
        known = tables["measure_units"].select(F.col("id").alias("measure"))
        unknown = tables["ticketitems"].join(known, on="measure", how="left_anti")
        add("ticketitems", "unknown_measure", unknown.select(*tables["ticketitems"].columns))
    if "payments" in tables and "paymentmodes" in tables:
        known = tables["paymentmodes"].select(F.col("id").alias("paymentmode"))
        unknown = tables["payments"].join(known, on="paymentmode", how="left_anti")
        add("payments", "unknown_paymentmode", unknown.select(*tables["payments"].columns))
    if "tickets" in tables:
        t = tables["tickets"]
        add("tickets", "out_of_scope_store", t.where(~F.col("localid").between(SHOP_FIRST, SHOP_LAST)))
    if "totals" in tables:
        t = tables["totals"]
        add(
            "totals", "null_sequence",
            t.where((F.col("subclass") == Z_SUBCLASS) & F.col("ticketsequencenumber").isNull()),
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rejection_counts(quarantined: DataFrame) -> DataFrame:
    """Per table and reason: number of input rows it applies to."""
    return quarantined.groupBy("table_name", "reason").agg(F.sum("copies").cast("long").alias("rows")).where(
        F.col("rows") > 0
    )


def orphan_discounts(discounts: DataFrame, items: DataFrame) -> DataFrame:
    """Discount groups with no ticket line of the same ticket and item."""
    groups = discounts.groupBy(*TICKET_KEY, "item").agg(
        money(F.sum_distinct("discountamount")).alias("discountamount"),
        F.count_distinct("discountamount").alias("rows"),
    )
    line_keys = items.where(F.col("item").isNotNull()).select(*TICKET_KEY, "item").distinct()
    return groups.join(line_keys, on=[*TICKET_KEY, "item"], how="left_anti")


def description_changes(items: DataFrame) -> DataFrame:
    """Items sold under two or more description texts."""
    texts = items.where(F.col("item").isNotNull() & F.col("description").isNotNull()).select(
        "item", "description"
    ).distinct()
    grouped = texts.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_descriptions"),
        F.sort_array(F.collect_list("description")).alias("descriptions"),
    )
    return grouped.where(F.col("n_descriptions") >= 2)


def unknown_measure_lines(items: DataFrame, measures: DataFrame) -> DataFrame:
    """Ticket lines whose measure is NULL or unknown, per measure value."""
    known = measures.select(F.col("id").alias("measure"))
    unknown = items.join(known, on="measure", how="left_anti")
    return unknown.groupBy("measure").agg(
        F.count(F.lit(1)).alias("lines"), money(F.sum("signednationalamount")).alias("amount")
    )


def unknown_payment_modes(payments: DataFrame, modes: DataFrame) -> DataFrame:
    """Payment records whose mode is not in the mode table, per mode."""
    known = modes.select(F.col("id").alias("paymentmode"))
    unknown = payments.distinct().join(known, on="paymentmode", how="left_anti")
    return unknown.groupBy("paymentmode").agg(
        F.count(F.lit(1)).alias("rows"),
        money(F.sum("amount")).alias("amount"),
        F.count_distinct(*TICKET_KEY).alias("tickets"),
    )


def source_tables(src) -> dict[str, DataFrame]:
    """All source tables of an extract, by name."""
    return {name: src.table(name) for name in SOURCE_SCHEMAS}


# Reference SQL (DuckDB dialect) over the source tables.
ORPHAN_DISCOUNTS_SQL = """
SELECT d.opendate, d.localid, d.pos, d.ticketnumber, d.item,
       CAST(SUM(d.discountamount) AS DECIMAL(18,3)) AS discountamount, count(*) AS rows
FROM (SELECT DISTINCT * FROM discounts) d
WHERE NOT EXISTS (SELECT 1 FROM ticketitems i
                  WHERE i.opendate = d.opendate AND i.localid = d.localid AND i.pos = d.pos
                    AND i.ticketnumber = d.ticketnumber AND i.item = d.item)
GROUP BY d.opendate, d.localid, d.pos, d.ticketnumber, d.item
"""

DESCRIPTION_CHANGES_SQL = """
SELECT item, count(DISTINCT description) AS n_descriptions, list_sort(list(DISTINCT description)) AS descriptions
FROM ticketitems WHERE item IS NOT NULL AND description IS NOT NULL
GROUP BY item HAVING count(DISTINCT description) >= 2
"""

UNKNOWN_MEASURE_LINES_SQL = """
SELECT i.measure, count(*) AS lines, CAST(SUM(i.signednationalamount) AS DECIMAL(18,3)) AS amount
FROM ticketitems i
WHERE i.measure IS NULL OR i.measure NOT IN (SELECT id FROM measure_units)
GROUP BY i.measure
"""

UNKNOWN_PAYMENT_MODES_SQL = """
SELECT p.paymentmode, count(*) AS rows, CAST(SUM(p.amount) AS DECIMAL(18,3)) AS amount,
       count(DISTINCT (p.opendate, p.localid, p.pos, p.ticketnumber)) AS tickets
FROM (SELECT DISTINCT * FROM payments) p
WHERE p.paymentmode IS NULL OR p.paymentmode NOT IN (SELECT id FROM paymentmodes)
GROUP BY p.paymentmode
"""

DUPLICATE_SOURCE_ROWS_SQL = """
SELECT 'totals' AS table_name, (SELECT count(*) FROM totals) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM totals)) AS distinct_rows, (SELECT count(*) FROM totals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM totals)) AS repeated
UNION ALL
SELECT 'tickets' AS table_name, (SELECT count(*) FROM tickets) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets)) AS distinct_rows, (SELECT count(*) FROM tickets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets)) AS repeated
UNION ALL
SELECT 'ticketitems' AS table_name, (SELECT count(*) FROM ticketitems) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ticketitems)) AS distinct_rows, (SELECT count(*) FROM ticketitems) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticketitems)) AS repeated
UNION ALL
SELECT 'measure_units' AS table_name, (SELECT count(*) FROM measure_units) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM measure_units)) AS distinct_rows, (SELECT count(*) FROM measure_units) - (SELECT count(*) FROM (SELECT DISTINCT * FROM measure_units)) AS repeated
UNION ALL
SELECT 'discounts' AS table_name, (SELECT count(*) FROM discounts) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM discounts)) AS distinct_rows, (SELECT count(*) FROM discounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM discounts)) AS repeated
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows, (SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS repeated
UNION ALL
SELECT 'paymentmodes' AS table_name, (SELECT count(*) FROM paymentmodes) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM paymentmodes)) AS distinct_rows, (SELECT count(*) FROM paymentmodes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM paymentmodes)) AS repeated
UNION ALL
SELECT 'sheets' AS table_name, (SELECT count(*) FROM sheets) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sheets)) AS distinct_rows, (SELECT count(*) FROM sheets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sheets)) AS repeated
UNION ALL
SELECT 'dispatchguide' AS table_name, (SELECT count(*) FROM dispatchguide) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatchguide)) AS distinct_rows, (SELECT count(*) FROM dispatchguide) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatchguide)) AS repeated
UNION ALL
SELECT 'delivery_addresses' AS table_name, (SELECT count(*) FROM delivery_addresses) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_addresses)) AS distinct_rows, (SELECT count(*) FROM delivery_addresses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_addresses)) AS repeated
UNION ALL
SELECT 'loaded_closings' AS table_name, (SELECT count(*) FROM loaded_closings) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_closings)) AS distinct_rows, (SELECT count(*) FROM loaded_closings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_closings)) AS repeated
"""

SOURCE_INGEST_VALIDATION_SQL = """
SELECT * FROM (
SELECT 'totals' AS table_name, 'repeated_row' AS reason, (SELECT count(*) FROM totals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM totals)) AS rows
UNION ALL
SELECT 'tickets' AS table_name, 'repeated_row' AS reason, (SELECT count(*) FROM tickets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets)) AS rows
UNION ALL
SELECT 'ticketitems' AS table_name, 'repeated_row' AS reason, (SELECT count(*) FROM ticketitems) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticketitems)) AS rows
UNION ALL
SELECT 'measure_units' AS table_name, 'repeated_row' AS reason, (SELECT count(*) FROM measure_units) - (SELECT count(*) FROM (SELECT DISTINCT * FROM measure_units)) AS rows
UNION ALL
SELECT 'discounts' AS table_name, 'repeated_row' AS reason, (SELECT count(*) FROM discounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM discounts)) AS rows
UNION ALL
SELECT 'payments' AS table_name, 'repeated_row' AS reason, (SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS rows
UNION ALL
SELECT 'paymentmodes' AS table_name, 'repeated_row' AS reason, (SELECT count(*) FROM paymentmodes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM paymentmodes)) AS rows
UNION ALL
SELECT 'sheets' AS table_name, 'repeated_row' AS reason, (SELECT count(*) FROM sheets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sheets)) AS rows
UNION ALL
SELECT 'dispatchguide' AS table_name, 'repeated_row' AS reason, (SELECT count(*) FROM dispatchguide) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatchguide)) AS rows
UNION ALL
SELECT 'delivery_addresses' AS table_name, 'repeated_row' AS reason, (SELECT count(*) FROM delivery_addresses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_addresses)) AS rows
UNION ALL
SELECT 'loaded_closings' AS table_name, 'repeated_row' AS reason, (SELECT count(*) FROM loaded_closings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_closings)) AS rows
UNION ALL
SELECT 'tickets', 'nonnumeric_ticket', count(*) FROM tickets WHERE ticketnumber IS NULL OR NOT regexp_full_match(ticketnumber, '[0-9]+')
UNION ALL
SELECT 'ticketitems', 'nonnumeric_ticket', count(*) FROM ticketitems WHERE ticketnumber IS NULL OR NOT regexp_full_match(ticketnumber, '[0-9]+')
UNION ALL
SELECT 'discounts', 'nonnumeric_ticket', count(*) FROM discounts WHERE ticketnumber IS NULL OR NOT regexp_full_match(ticketnumber, '[0-9]+')
UNION ALL
SELECT 'payments', 'nonnumeric_ticket', count(*) FROM payments WHERE ticketnumber IS NULL OR NOT regexp_full_match(ticketnumber, '[0-9]+')
UNION ALL
SELECT 'sheets', 'nonnumeric_ticket', count(*) FROM sheets WHERE ticketnumber IS NULL OR NOT regexp_full_match(ticketnumber, '[0-9]+')
UNION ALL
SELECT 'dispatchguide', 'nonnumeric_ticket', count(*) FROM dispatchguide WHERE ticketnumber IS NULL OR NOT regexp_full_match(ticketnumber, '[0-9]+')
UNION ALL
SELECT 'ticketitems', 'unknown_measure', count(*) FROM ticketitems
WHERE measure IS NULL OR measure NOT IN (SELECT id FROM measure_units)
UNION ALL
SELECT 'payments', 'unknown_paymentmode', count(*) FROM payments
WHERE paymentmode IS NULL OR paymentmode NOT IN (SELECT id FROM paymentmodes)
UNION ALL
SELECT 'tickets', 'out_of_scope_store', count(*) FROM tickets WHERE NOT (localid BETWEEN 100 AND 999)
UNION ALL
SELECT 'totals', 'null_sequence', count(*) FROM totals WHERE subclass = 'postotal' AND ticketsequencenumber IS NULL
) WHERE rows > 0
"""
