"""Variations of the one-closing extract that pin down edge rules."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from tests.fixtures import at, base_rows, ticket, write_extract
from tillbook import jobs
from tillbook.config import LoadConfig
from tillbook.operators import closings as closing_ops
from tillbook.plans.preview import run_preview
from tillbook.sources.readers import Sources

CLOSING = "2403052015091011"


def extract(spark, rows):
    return write_extract(spark, tempfile.mkdtemp(prefix="run-"), rows)


def line(n, item, qty, unit, amount, line_id, desc=None, measure=1, store=101):
    return (line_id, at(10, n), store, 1, str(n), item, desc if desc is not None else f"item {item}", measure,
            D(qty), D(unit), D(amount), abs(D(amount)))


def test_tied_predecessors_take_highest_sequence(spark):
    rows = base_rows()
    day4 = dt.datetime(2024, 3, 4)
    rows["totals"].append((101, 1, at(8, day=day4), at(19, day=day4), 9, 98, "postotal"))
    out = jobs.closings(spark, extract(spark, rows)).where(f"id = '{CLOSING}'").collect()
    assert len(out) == 1 and out[0]["ticketnumber_opened"] == 10


def test_boundary_ticket_day_decides(spark):
    rows = base_rows()
    rows["tickets"].append(ticket(10, "sale", "TEL"))
    pairs = jobs.ticket_closing_assignment(spark, extract(spark, rows)).collect()
    assert any(r["id"] == CLOSING and r["ticketnumber"] == "10" for r in pairs)
    rows = base_rows()
    rows["tickets"].append(ticket(10, "sale", "TEL", when=at(19, day=dt.datetime(2024, 3, 4))))
    pairs = jobs.ticket_closing_assignment(spark, extract(spark, rows)).collect()
    assert not any(r["id"] == CLOSING and r["ticketnumber"] == "10" for r in pairs)


def test_second_price_repeats_the_whole_discount(spark):
    rows = base_rows()
    rows["ticketitems"].append(line(11, "A", "1", "1000", "1000", 500))
    header = jobs.sales_header(spark, extract(spark, rows)).collect()[0]
    assert header["discountamountsale"] == D("880.000")


def test_guides_join_without_store(spark):
    rows = base_rows()
    # A ticket of another store with ticket 15's register, number and time.
    rows["tickets"].append((at(10, 15), 102, 1, "15", "G", "sale", "DGE", D("0"), None, None, None, at(10, 15)))
    rows["sheets"].append((at(10, 15), 1, "15", 902))
    headers = jobs.guide_headers(spark, extract(spark, rows)).where(f"id = '{CLOSING}'").collect()
    assert {r["documentnumber"] for r in headers} == {900, 902}


def test_ambiguous_address_fails(spark):
    rows = base_rows()
    rows["delivery_addresses"].append((206, "main st 1"))
    with pytest.raises(Exception, match="two sites"):
        jobs.guide_headers(spark, extract(spark, rows)).collect()


def test_mean_discount_rounds_half_to_even(spark):
    rows = base_rows()
    rows["ticketitems"] += [line(11, "C", "1", "10", "10", 501), line(12, "C", "1", "10", "10", 502)]
    rows["discounts"] += [(at(10, 11), 101, 1, "11", "C", D("0.002")), (at(10, 12), 101, 1, "12", "C", D("0.003"))]
    prices = {r["item"]: r for r in jobs.product_prices(spark, extract(spark, rows)).collect()}
    assert prices["C"]["discountamount"] == D("0.002")


def test_null_and_empty_card_types_stay_apart(spark):
    rows = base_rows()
    rows["payments"].append((at(10, 11), 101, 1, "11", 1, "", D("100")))
    out = jobs.payment_summary(spark, extract(spark, rows)).where("paymentid = 1").collect()
    assert [r["cardtype"] for r in out] == ["", ""]
    assert sorted(r["grossamount"] for r in out) == [D("100.000"), D("2190.000")]


def test_manual_ticket_numbers_are_ignored(spark):
    rows = base_rows()
    rows["tickets"].append((at(10, 30), 101, 1, "A1", "F", "sale", "TEL", D("0"), None, None, None, at(10, 30)))
    rows["ticketitems"].append((600, at(10, 30), 101, 1, "A1", "A", "item A", 1, D("1"), D("1190"), D("1190"),
                                D("1190")))
    folder = extract(spark, rows)
    lines = jobs.sale_lines(spark, folder).collect()
    assert all(r["ticketnumber"] != "A1" for r in lines)
    assert len(jobs.sales_header(spark, folder).collect()) == 1


def test_store_zero_selects_nothing(spark):
    src = Sources(spark, extract(spark, base_rows()))
    assert closing_ops.closings(src.totals, LoadConfig(store=0)).count() == 0
    assert closing_ops.closings(src.totals, LoadConfig(store=101, pos=1)).count() == 2


def test_null_description_leaves_detail_but_not_header(spark):
    rows = base_rows()
    rows["ticketitems"] = [
        r[:6] + (None,) + r[7:] if r[5] == "B" else r for r in rows["ticketitems"]
    ]
    folder = extract(spark, rows)
    assert {r["item"] for r in jobs.sales_detail(spark, folder).collect()} == {"A"}
    assert {r["item"] for r in jobs.product_prices(spark, folder).collect()} == {"A"}
    header = jobs.sales_header(spark, folder).collect()[0]
    assert header["discountamountsale"] == D("690.000") and header["grossamountboleta"] == D("2190.000")


def test_closing_without_sales(spark):
    rows = base_rows()
    rows["tickets"] = [t for t in rows["tickets"] if t[3] not in ("11", "12")]
    src = Sources(spark, extract(spark, rows))
    assert jobs.sales_header(spark, src.folder).where(f"id = '{CLOSING}'").count() == 0
    preview = run_preview(src, LoadConfig())["header"].where(f"id = '{CLOSING}'").collect()
    assert len(preview) == 1
    assert preview[0]["grossamounttotal"] == D("0.000")
    assert preview[0]["discountamountsalecancel"] == D("190.000")


def test_date_range_keeps_history_for_predecessor(spark):
    src = Sources(spark, extract(spark, base_rows()))
    cfg = LoadConfig(first_day=dt.date(2024, 3, 5), last_day=dt.date(2024, 3, 5))
    rows = closing_ops.closings(src.totals, cfg).collect()
    assert [(r["id"], r["ticketnumber_opened"]) for r in rows] == [(CLOSING, 10)]


def test_two_closings_with_one_id_fail(spark):
    rows = base_rows()
    # Same register, same closing second, different opening: one id twice.
    rows["totals"].append((101, 1, at(9), at(20, 15, 9), 21, 101, "postotal"))
    with pytest.raises(Exception, match="two closings share one id"):
        jobs.closings(spark, extract(spark, rows)).collect()


def test_report_csv_round_trip(spark):
    import os

    from tillbook.plans.preview import export_report

    frames = run_preview(Sources(spark, extract(spark, base_rows())), LoadConfig())
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "report")
    written = export_report(frames, out, fmt="csv")
    assert set(written) == set(frames)
    header = frames["header"]
    back = spark.read.schema(header.schema).option("header", "true").csv(os.path.join(out, "header"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, header.collect()))


def test_refund_groups_leave_tenders_and_show_as_nonpositive(spark):
    rows = base_rows()
    # A refund paid back on a card, alone in its card-type group.
    rows["payments"].append((at(10, 11), 101, 1, "11", 1, "CR", D("-50")))
    folder = extract(spark, rows)
    assert all(r["cardtype"] != "CR" for r in jobs.payment_summary(spark, folder).collect())
    out = [(r["id"], r["paymentid"], r["cardtype"], r["invoicetype"], r["grossamount"])
           for r in jobs.nonpositive_takings(spark, folder).collect()]
    assert out == [(CLOSING, 1, "CR", "TEL", D("-50.000"))]


def test_guide_sheet_reprints(spark):
    rows = base_rows()
    # A reprint: the same sheet row again, and a second guide number.
    rows["sheets"] += [(at(10, 15), 1, "15", 900), (at(10, 15), 1, "15", 903)]
    out = jobs.guide_sheet_reprints(spark, extract(spark, rows)).collect()
    assert [(r["ticketnumber"], r["guide_numbers"], list(r["numbers"])) for r in out] == [("15", 2, [900, 903])]
