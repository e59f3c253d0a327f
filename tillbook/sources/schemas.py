"""Declared schemas of the source tables and of the warehouse facts.

Money and quantities are decimal(18,3); timestamps have no zone
(timestamp_ntz), so closing ids never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 3)
TS = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
STR = StringType()


def struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Ticket key: a ticket is identified by these four columns.
TICKET_KEY: tuple[str, ...] = ("opendate", "localid", "pos", "ticketnumber")
# Register key.
REGISTER: tuple[str, ...] = ("localid", "pos")

_TK = (("opendate", TS), ("localid", INT), ("pos", INT), ("ticketnumber", STR))

SOURCE_SCHEMAS: dict[str, StructType] = {
    "totals": struct(
        ("localid", INT), ("pos", INT), ("opened", TS), ("closed", TS),
        ("ticketsequencenumber", LONG), ("znumber", INT), ("subclass", STR),
    ),
    "tickets": struct(
        *_TK, ("document", STR), ("documenttype", STR), ("invoicetype", STR),
        ("rounded", MONEY), ("numerodeposito", LONG), ("tipodeposito", STR),
        ("montodeposito", MONEY), ("received", TS),
    ),
    "ticketitems": struct(
        ("id", LONG), *_TK, ("item", STR), ("description", STR), ("measure", INT),
        ("umsignedquantity", MONEY), ("unitamount", MONEY),
        ("signednationalamount", MONEY), ("amount", MONEY),
    ),
    "discounts": struct(*_TK, ("item", STR), ("discountamount", MONEY)),
    "payments": struct(
        *_TK, ("paymentmode", INT), ("cardtypespdh4", STR), ("amount", MONEY),
    ),
    "sheets": struct(("opendate", TS), ("pos", INT), ("ticketnumber", STR), ("thenumber", LONG)),
    "dispatchguide": struct(
        ("opendate", TS), ("pos", INT), ("ticketnumber", STR), ("patent", INT),
        ("deliveryaddress", STR),
    ),
    "delivery_addresses": struct(("id", INT), ("address", STR)),
    "measure_units": struct(("id", INT), ("name", STR), ("decimals", INT)),
    "paymentmodes": struct(("id", INT), ("name", STR)),
    "loaded_closings": struct(("id", STR), ("closed", TS), ("loadedat", TS)),
}

# Tables of the cashiers' own records, which closing loads do not read.
CASHIER_SCHEMAS: dict[str, StructType] = {
    "ticketcashiers": struct(*_TK, ("cashierid", LONG)),
    "cashiercounts": struct(
        ("localid", INT), ("pos", INT), ("opened", TS), ("closed", TS), ("cashierid", LONG), ("countedcash", MONEY),
    ),
}

# Partition column of tables that streams land by day.
LANDED_DAY = "_day"

# Closing columns as the closings ledger stores them.
CLOSINGS = struct(
    ("id", STR), ("localid", INT), ("pos", INT), ("opened", TS), ("closed", TS),
    ("ticketnumber_opened", LONG), ("ticketnumber_closed", LONG), ("znumber", INT),
    ("subclass", STR), ("state", STR),
)

# Closing key columns leading every fact table.
CLOSING_KEY: tuple[str, ...] = (
    "id", "localid", "pos", "opened", "closed", "ticketnumberopened", "ticketnumberclosed", "z",
)
_CK = (
    ("id", STR), ("localid", INT), ("pos", INT), ("opened", TS), ("closed", TS),
    ("ticketnumberopened", LONG), ("ticketnumberclosed", LONG), ("z", INT),
)
_SEND = (("sendstate", STR), ("sendresponse", STR))

SALES_AMOUNTS: tuple[str, ...] = (
    "discountamountsale", "discountamountsalecancel",
    "grossamountboleta", "taxamountboleta", "netamountboleta",
    "grossamountfactura", "taxamountfactura", "netamountfactura",
    "grossamounttotal", "taxamounttotal", "netamounttotal",
)

FACT_SCHEMAS: dict[str, StructType] = {
    "sales_header": struct(*_CK, *[(c, MONEY) for c in SALES_AMOUNTS], *_SEND),
    "sales_detail": struct(
        *_CK, ("item", STR), ("description", STR), ("invoicetype", STR),
        *[(c, MONEY) for c in (
            "umquantity", "discountamount", "grossamount", "taxamount", "netamount",
            "discounttaxamount", "discountnetamount",
        )],
    ),
    "product_prices": struct(
        *_CK, ("item", STR), ("description", STR), ("idmeasure", INT), ("descripcion", STR),
        ("decimals", INT),
        *[(c, MONEY) for c in ("unitamount", "netunitamount", "taxunitamount", "discountamount")],
    ),
    "tenders": struct(
        *_CK, ("paymentid", INT), ("name", STR), ("cardtype", STR), ("invoicetype", STR),
        ("grossamount", MONEY), ("taxamount", MONEY), ("netamount", MONEY), *_SEND,
    ),
    "deposits": struct(*_CK, ("folio", LONG), ("type", STR), ("amount", MONEY), *_SEND),
    "guide_headers": struct(
        *_CK, ("documentnumber", LONG), ("date", DateType()), ("hour", STR), ("patent", INT),
        ("localiddestino", INT), *_SEND,
    ),
    "guide_details": struct(
        *_CK, ("documentnumber", LONG), ("item", STR), ("quantity", MONEY), ("amount", LONG),
        ("netamount", MONEY), ("taxamount", MONEY), ("position", INT),
    ),
}

# Which module writes which fact table.  Tenders holds rows of two modules.
MODULE_TABLES: dict[str, tuple[str, ...]] = {
    "sales": ("sales_detail", "product_prices", "sales_header"),
    "payments": ("tenders",),
    "rounding": ("tenders",),
    "deposits": ("deposits",),
    "guides": ("guide_headers", "guide_details"),
}

LOAD_LOG = struct(("id", STR), ("module", STR), ("closed", TS))

LOST_SALES = struct(
    ("id", STR), ("localid", INT), ("pos", INT), ("closed", TS), ("tickets", LONG), *[(c, MONEY) for c in SALES_AMOUNTS]
)

SALES_ADJUSTMENTS = struct(
    ("id", STR), ("localid", INT), ("pos", INT), ("closed", TS), *[(c, MONEY) for c in SALES_AMOUNTS]
)
