"""Adjustments, VAT books, streamed closings that wait, and demand forecasts:
reruns, stops and accuracy."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tests.fixtures import at, base_rows, write_extract
from tests.test_streaming import stream
from tillbook import jobs
from tillbook.functions.keys import ntz_literal
from tillbook.operators import items
from tillbook.plans.adjustments import book_late_sales
from tillbook.plans.load import run_load
from tillbook.plans.vat_books import VatBooks, vat_sales
from tillbook.plans.warehouse import Warehouse
from tillbook.sources.readers import Sources
from tillbook.sources.schemas import FACT_SCHEMAS, SOURCE_SCHEMAS
from tillbook.streaming import feeds


def stop(*_):
    raise RuntimeError("stopped by the test")


def test_adjustments_are_booked_once(spark):
    src = Sources(spark, data_dir("sf0.01"))
    warehouse = Warehouse.new_in_shared_folder(spark)
    with pytest.raises(RuntimeError):
        book_late_sales(src, warehouse, after_write=stop)
    booked = spark_rows(warehouse.table("sales_adjustments"))
    assert booked and booked == spark_rows(jobs.late_sales_adjustments(spark, data_dir("sf0.01")))
    assert book_late_sales(src, warehouse).count() == 0
    assert spark_rows(warehouse.table("sales_adjustments")) == booked


def test_adjustments_add_up_as_more_tickets_arrive(spark):
    rows = base_rows()
    rows["loaded_closings"] = [("24030520150910110", at(20, 15, 9), at(21))]
    found = jobs.closings(spark, write_extract(spark, tempfile.mkdtemp(prefix="run-"), rows)).where("znumber = 100").first()
    rows["loaded_closings"] = [(found["id"], at(20, 15, 9), at(21)), (found["id"], at(20, 15, 9), at(22)), ("gone", at(1), at(2))]
    warehouse = Warehouse.new_in_shared_folder(spark)

    def book():
        folder = write_extract(spark, tempfile.mkdtemp(prefix="run-"), rows)
        return book_late_sales(Sources(spark, folder), warehouse).collect()

    assert book() == []  # all tickets came in time
    late = at(23)
    rows["tickets"] = [(*t[:-1], late) if t[3] == "11" else t for t in rows["tickets"]]
    first = book()
    assert [(r["grossamountboleta"], r["discountamountsale"], r["grossamountfactura"]) for r in first] == [(D(2190), D(690), D(0))]
    rows["tickets"] = [(*t[:-1], late) if t[3] == "12" else t for t in rows["tickets"]]
    second = book()
    assert [(r["grossamountboleta"], r["grossamountfactura"], r["grossamounttotal"]) for r in second] == [(D(0), D(1190), D(1190))]
    assert book() == []


def test_books_appear_whole_or_not_at_all(spark):
    src = Sources(spark, data_dir("sf0.01"))
    rows = vat_sales(src.tickets, src.ticketitems, src.discounts, D("0.19"))
    books = VatBooks(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "books"))
    books.publish(rows.where("localid < 105"))
    before = spark_rows(books.book())
    with pytest.raises(RuntimeError):
        books.publish(rows, before_publishing=stop)
    assert spark_rows(books.book()) == before
    books.publish(rows)
    months = sorted(r[0] for r in books.book().select("month").distinct().collect())
    assert sum(books.book(m).count() for m in months) + books.quarantine().count() == rows.count()
    assert books.quarantine().where("problem is null").count() == 0 and books.book().where("problem is not null").count() == 0


def test_closings_wait_for_their_predecessors(spark):
    """Closing records arrive newest first, a part per run."""
    src = Sources(spark, data_dir("sf0.001"))
    src = src.with_tables(loaded_closings=src.loaded_closings.limit(0))
    folder, run = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    first = src.totals.agg(F.to_date(F.min("closed"))).first()[0]
    cuts = [dt.datetime.combine(first, dt.time()) + dt.timedelta(hours=h) for h in (0, 18, 24, 24_000)]
    for table in SOURCE_SCHEMAS:
        if table != "totals":
            src.table(table).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet", "part=0"))
    streamed, batch = Warehouse(spark, os.path.join(run, "w")), Warehouse(spark, os.path.join(run, "b"))
    loaded = []
    for i, (lo, hi) in enumerate(reversed(list(zip(cuts, cuts[1:])))):
        part = src.totals.where((F.col("closed") >= ntz_literal(lo)) & (F.col("closed") < ntz_literal(hi)))
        part.coalesce(1).write.parquet(os.path.join(folder, "totals.parquet", f"part={i}"))
        streams = {t: stream(spark, folder, t) for t in SOURCE_SCHEMAS if t != "loaded_closings"}
        patience = dt.timedelta(days=1000) if i < 2 else None  # the last run completes the streams
        out = feeds.closing_load_stream(
            spark, streams, src.loaded_closings, streamed, os.path.join(run, "landed"), patience=patience
        )
        loaded.append(out.count())
    run_load(src, batch)
    assert 0 == loaded[0] < loaded[1] < loaded[2]
    for table in ("closings", *FACT_SCHEMAS):
        assert spark_rows(streamed.table(table)) == spark_rows(batch.table(table)), table


def test_missing_predecessors_are_waited_for_no_longer_than_agreed(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [(101, 1, day + dt.timedelta(days=d), day + dt.timedelta(days=d, hours=9), 10 * d, z, "postotal")
            for d, z in ((0, 5), (1, 6), (3, 9), (4, 10), (6, 12))]
    totals = spark.createDataFrame(rows, SOURCE_SCHEMAS["totals"])

    def settled(days):
        ids = {r["id"] for r in feeds.settled_closings(totals, dt.timedelta(days=days)).collect()}
        return [z for (*_, z, _) in rows if any(i.startswith(f"2403{1 + dict((n, d) for d, n in ((0, 5), (1, 6), (3, 9), (4, 10), (6, 12)))[z]:02d}") for i in ids)]

    assert settled(100) == [6, 10] and settled(3) == [5, 6, 9, 10] and settled(0) == [5, 6, 9, 10, 12]


@pytest.mark.parametrize("held_back", [0, 3, 7])
def test_demand_forecasts_beat_the_plain_mean(spark, held_back):
    """The last seven days (or those before the last few) are held back and forecast."""
    src = Sources(spark, data_dir("sf0.1"))
    demand = items.daily_demand(src.tickets, src.ticketitems).toPandas()
    last = demand["day"].max() - dt.timedelta(days=held_back)
    cut = last - dt.timedelta(days=7)
    past, week = demand[demand["day"] <= cut], demand[(demand["day"] > cut) & (demand["day"] <= last)]
    days = (cut - past["day"].min()).days + 1
    assert days >= 28
    key = ["localid", "item"]
    got = items.item_demand_forecast(spark.createDataFrame(past)).toPandas().set_index(key)["expected_units"]
    mean = 7 * past.groupby(key)["units"].sum() / days
    sold = week.groupby(key)["units"].sum().reindex(mean.index).fillna(0)
    assert len(got) == len(mean) and (got >= 0).all()
    assert ((got.reindex(mean.index) - sold) ** 2).sum() <= ((mean - sold) ** 2).sum()


def test_forecast_of_short_and_empty_history(spark):
    demand = spark.createDataFrame([(101, "a", dt.date(2024, 3, 1), 4.0), (101, "a", dt.date(2024, 3, 4), -9.0), (101, "b", dt.date(2024, 3, 4), 2.0)],
                                   "localid int, item string, day date, units double")
    got = {r["item"]: r["expected_units"] for r in items.item_demand_forecast(demand).collect()}
    assert got == {"a": 0.0, "b": pytest.approx(3.5)}
    assert items.item_demand_forecast(demand.limit(0)).collect() == []
