"""Extracts that lack whole kinds of tickets, stopped corrections, and rare cases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from tests.conftest import spark_rows
from tests.fixtures import at, base_rows, ticket, write_extract
from tillbook import jobs
from tillbook.config import LoadConfig
from tillbook.operators import models
from tillbook.plans.load import LoadInterrupted, run_load, upsert_closings
from tillbook.plans.warehouse import Warehouse
from tillbook.sources.readers import Sources
from tillbook.sources.schemas import FACT_SCHEMAS

CLOSING = "2403052015091011"


def extract(spark, rows) -> Sources:
    return Sources(spark, write_extract(spark, tempfile.mkdtemp(prefix="run-"), rows))


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "warehouse"))


def facts(warehouse) -> dict:
    return {t: spark_rows(warehouse.table(t)) for t in FACT_SCHEMAS}


def test_a_load_without_payments_and_deposits_does_not_stop_the_next(spark):
    rows = base_rows()
    rows["payments"] = []
    rows["tickets"] = [t for t in rows["tickets"] if t[5] != "deposit"]
    warehouse = fresh_warehouse(spark)
    run_load(extract(spark, rows), warehouse, LoadConfig())
    next_day = dt.datetime(2024, 3, 6)
    rows["totals"].append((101, 1, at(8, day=next_day), at(20, day=next_day), 30, 101, "postotal"))
    rows["tickets"].append(ticket(25, "deposit", None, folio=8, dep_type="cash", dep_amount=D("900"), when=at(10, day=next_day)))
    result = run_load(extract(spark, rows), warehouse, LoadConfig())
    assert result.appended("closings").count() == 1
    assert warehouse.table("deposits").count() == 1
    assert run_load(extract(spark, rows), warehouse, LoadConfig()).pending.isEmpty()


def test_cascade_leaves_nothing_pending(spark):
    rows = base_rows()
    rows["tickets"] = [t for t in rows["tickets"] if t[3] != "14"]
    src, warehouse = extract(spark, rows), fresh_warehouse(spark)
    run_load(src, warehouse, LoadConfig(cascade_skip=True))
    assert run_load(src, warehouse, LoadConfig(cascade_skip=True)).pending.isEmpty()
    assert warehouse.table("guide_headers").isEmpty()


@pytest.mark.parametrize("writes", [1, 4, 8])
def test_a_stopped_correction_shows_the_earlier_facts(spark, writes):
    src, warehouse = extract(spark, base_rows()), fresh_warehouse(spark)
    run_load(src, warehouse, LoadConfig())
    before, left = facts(warehouse), [writes]

    def stop(table, run_id):
        left[0] -= 1
        if not left[0]:
            raise LoadInterrupted(table)

    rows = base_rows()
    rows["ticketitems"] = rows["ticketitems"][1:]
    corrected, ids = extract(spark, rows), spark.createDataFrame([(CLOSING,)], "id string")
    with pytest.raises(LoadInterrupted):
        upsert_closings(corrected, warehouse, ids, after_write=stop)
    assert facts(warehouse) == before
    upsert_closings(corrected, warehouse, ids)
    after = facts(warehouse)
    assert after["sales_detail"] != before["sales_detail"] and after["deposits"] == before["deposits"]


def test_clean_extract_has_nothing_to_report(spark):
    rows = base_rows()
    src = extract(spark, rows)
    rejected = jobs.source_ingest_validation(spark, src.folder)
    assert {r["table_name"] for r in rejected.collect()} <= {"paymentmodes", "payments"}


def test_long_ticket_numbers_are_unassigned(spark):
    rows = base_rows()
    rows["tickets"].append(ticket("9" * 23, "sale", "TEL", when=at(11)))
    folder = extract(spark, rows).folder
    assert "9" * 23 in {r["ticketnumber"] for r in jobs.unassigned_tickets(spark, folder).collect()}


def test_every_closing_is_scored_and_a_rare_cancellation_stands_out(spark):
    rows = [(str(i), 101, 1, at(8), 100.0 + i, 0.0, 50.0 * (i == 7), 0.0, 0.0) for i in range(20)]
    features = spark.createDataFrame(
        rows, "id string, localid int, pos int, closed timestamp_ntz, gross double, discount_share double, "
        "cancel_discount double, rounding double, cash_gap double",
    )
    scores = {r["id"]: r["anomaly_score"] for r in models.closing_anomaly_scores(features).collect()}
    assert max(scores, key=scores.get) == "7" and scores["7"] > 3


def test_old_days_and_rare_items_have_influence(spark):
    def forecast(old):
        start = dt.date(2024, 1, 1)
        days = [(101, start + dt.timedelta(days=i), D(old if i < 20 else 100)) for i in range(120)]
        daily = spark.createDataFrame(days, "localid int, day date, grossamount decimal(18,3)")
        return spark_rows(models.daily_sales_forecast(daily))

    assert forecast(100) != forecast(5000)
    # Stores that differ in a few of many items only.
    mix = [(store, f"item_{i}", 0.02) for store in range(8) for i in range(50)]
    mix += [(store, f"rare_{store % 2}_{i}", 0.001) for store in range(8) for i in range(5)]
    features = spark.createDataFrame(mix, "localid int, feature string, value double")
    clusters = {r["localid"]: r["cluster"] for r in models.store_mix_clusters(features, k=2).collect()}
    assert len({clusters[s] for s in (0, 2, 4, 6)}) == 1 and clusters[0] != clusters[1]
