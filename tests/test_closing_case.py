"""One closing with every module, values worked out by hand."""

from __future__ import annotations

import tempfile
from decimal import Decimal as D

import pytest

from tests.fixtures import base_rows, write_extract
from tillbook import jobs

CLOSING = "2403052015091011"


@pytest.fixture(scope="module")
def extract(spark):
    return write_extract(spark, tempfile.mkdtemp(prefix="run-"), base_rows())


def rows_by(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_closing_range(spark, extract):
    rows = {r["id"]: r for r in jobs.closings(spark, extract).collect()}
    assert rows[CLOSING]["ticketnumber_opened"] == 10
    assert rows[CLOSING]["ticketnumber_closed"] == 20


def test_sales_header(spark, extract):
    h = rows_by(jobs.sales_header(spark, extract), "id")[(CLOSING,)]
    assert h["discountamountsale"] == D("690.000")
    assert h["discountamountsalecancel"] == D("190.000")
    assert (h["grossamountboleta"], h["taxamountboleta"], h["netamountboleta"]) == (
        D("2190.000"), D("349.664"), D("1840.336"))
    assert (h["grossamountfactura"], h["taxamountfactura"], h["netamountfactura"]) == (
        D("1190.000"), D("190.000"), D("1000.000"))
    assert (h["grossamounttotal"], h["taxamounttotal"], h["netamounttotal"]) == (
        D("3380.000"), D("539.664"), D("2840.336"))


def test_sales_detail(spark, extract):
    d = rows_by(jobs.sales_detail(spark, extract), "item", "invoicetype")
    a = d[("A", "TEL")]
    assert (a["umquantity"], a["grossamount"], a["taxamount"], a["netamount"]) == (
        D("2.000"), D("2190.000"), D("349.664"), D("1840.336"))
    assert (a["discountamount"], a["discounttaxamount"], a["discountnetamount"]) == (
        D("190.000"), D("30.336"), D("159.664"))
    b = d[("B", "TEL")]
    # A fully discounted line is reported with payable 1.
    assert (b["grossamount"], b["taxamount"], b["netamount"]) == (D("1.000"), D("0.160"), D("0.840"))
    assert (b["discountamount"], b["discounttaxamount"], b["discountnetamount"]) == (
        D("500.000"), D("79.832"), D("420.168"))
    ai = d[("A", "ICAE")]
    assert (ai["grossamount"], ai["taxamount"], ai["netamount"], ai["discountamount"]) == (
        D("1190.000"), D("190.000"), D("1000.000"), D("0.000"))


def test_product_prices(spark, extract):
    p = rows_by(jobs.product_prices(spark, extract), "item")
    assert (p[("A",)]["unitamount"], p[("A",)]["taxunitamount"], p[("A",)]["netunitamount"]) == (
        D("1190.000"), D("190.000"), D("1000.000"))
    assert p[("A",)]["discountamount"] == D("95.000")
    assert (p[("B",)]["unitamount"], p[("B",)]["taxunitamount"], p[("B",)]["netunitamount"]) == (
        D("500.000"), D("79.832"), D("420.168"))
    assert p[("B",)]["discountamount"] == D("500.000")


def test_tenders(spark, extract):
    rows = jobs.tenders_fact(spark, extract).collect()
    pays = [r for r in rows if r["paymentid"] == 1]
    assert len(pays) == 1 and pays[0]["cardtype"] == "" and pays[0]["invoicetype"] == "TEL"
    assert (pays[0]["grossamount"], pays[0]["taxamount"], pays[0]["netamount"]) == (
        D("2190.000"), D("349.664"), D("1840.336"))
    rounding = {r["invoicetype"]: r["grossamount"] for r in rows if r["name"] == "REDONDEO"}
    assert rounding == {"TEL": D("-2.000"), "ICAE": D("2.000")}


def test_deposits(spark, extract):
    rows = jobs.deposits(spark, extract).collect()
    assert [(r["folio"], r["type"], r["amount"]) for r in rows] == [(7, "cash", D("5000.000"))]


def test_guides(spark, extract):
    headers = jobs.guide_headers(spark, extract).collect()
    # Guide 901 is on the upper bound, which guides exclude.
    assert [(r["documentnumber"], r["localiddestino"], r["patent"]) for r in headers] == [(900, 205, 2)]
    details = jobs.guide_details(spark, extract).collect()
    # B nets to zero quantity and is dropped.
    assert [(r["item"], r["quantity"], r["amount"], r["taxamount"], r["netamount"], r["position"])
            for r in details] == [("A", D("1.000"), 1190, D("190.000"), D("1000.000"), 1)]


def test_preview_drops_zero_rounding(spark, extract):
    from tillbook.config import LoadConfig
    from tillbook.plans.preview import run_preview
    from tillbook.sources.readers import Sources

    frames = run_preview(Sources(spark, extract), LoadConfig())
    names = [r["name"] for r in frames["tenders"].collect()]
    assert "REDONDEO" not in names
    assert len(frames["header"].collect()) == 2
