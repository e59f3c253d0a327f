"""A small extract built in the test: one closing with every kind of ticket.

All rows are made up for the tests.  Store 101, register 1, VAT 19%.  The
previous closing ended on 2024-03-04 at ticket 10; this one runs from
2024-03-05 08:00:00 to 20:15:09 and ends at ticket 20.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import SparkSession

from tillbook.sources.schemas import SOURCE_SCHEMAS

DAY = dt.datetime(2024, 3, 5)


def at(h: int, m: int = 0, s: int = 0, day: dt.datetime = DAY) -> dt.datetime:
    return day.replace(hour=h, minute=m, second=s)


def ticket(n, doc_type, invoice, rounded=D("0"), folio=None, dep_type=None, dep_amount=None, when=None):
    when = when or at(10, n)
    return (when, 101, 1, str(n), f"F{n}", doc_type, invoice, rounded, folio, dep_type, dep_amount, when)


def base_rows() -> dict[str, list[tuple]]:
    line_id = iter(range(1, 1000))

    def line(n, item, qty, unit, amount, measure=1, desc=None, when=None):
        when = when or at(10, n)
        return (next(line_id), when, 101, 1, str(n), item, desc or f"item {item}", measure, D(qty), D(unit),
                D(amount), abs(D(amount)))

    return {
        "totals": [
            (101, 1, at(8, day=dt.datetime(2024, 3, 4)), at(20, day=dt.datetime(2024, 3, 4)), 10, 99, "postotal"),
            (101, 1, at(8), at(20, 15, 9), 20, 100, "postotal"),
        ],
        "tickets": [
            ticket(11, "sale", "TEL", D("-2")),
            ticket(12, "sale", "ICAE", D("2")),
            ticket(13, "sale-cancel", "TEL"),
            ticket(14, "deposit", None, folio=7, dep_type="cash", dep_amount=D("5000")),
            ticket(15, "sale", "DGE"),
            ticket(20, "sale", "DGE"),
        ],
        "ticketitems": [
            line(11, "A", "2", "1190", "2380"),
            line(11, "B", "1", "500", "500"),
            line(12, "A", "1", "1190", "1190"),
            line(13, "A", "-1", "1190", "-1190"),
            line(15, "A", "1", "1190", "1190.9"),
            line(15, "B", "1", "500", "500"),
            line(15, "B", "-1", "500", "-500"),
            line(20, "A", "1", "1190", "1190"),
        ],
        "discounts": [
            (at(10, 11), 101, 1, "11", "A", D("190")),
            (at(10, 11), 101, 1, "11", "B", D("500")),
            (at(10, 13), 101, 1, "13", "A", D("190")),
        ],
        "payments": [
            (at(10, 11), 101, 1, "11", 1, None, D("2190")),
            (at(10, 12), 101, 1, "12", 40, None, D("1190")),
        ],
        "sheets": [(at(10, 15), 1, "15", 900), (at(10, 20), 1, "20", 901)],
        "dispatchguide": [(at(10, 15), 1, "15", 2, "MAIN ST 1"), (at(10, 20), 1, "20", 1, "somewhere")],
        "delivery_addresses": [(205, "Main St 1 "), (1, "Warehouse")],
        "measure_units": [(1, "unit", 0), (2, "kg", 3)],
        "paymentmodes": [(1, "cash"), (40, "employee")],
        "loaded_closings": [],
    }


def write_extract(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write the rows as `<folder>/<table>.parquet` and return the folder."""
    for table, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(rows.get(table, []), schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{table}.parquet")
        )
    return folder
