"""Lost sales, closings sent again and misspelt transfer addresses, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from tests.conftest import duckdb_rows, spark_rows
from tests.fixtures import at, base_rows, write_extract
from tillbook.config import LoadConfig
from tillbook.operators.guides import transfer_address_matches
from tillbook.plans import recovery
from tillbook.plans.load import run_load
from tillbook.plans.warehouse import Warehouse
from tillbook.sources.readers import Sources
from tillbook.sources.schemas import FACT_SCHEMAS, SALES_AMOUNTS, SOURCE_SCHEMAS

SALES = LoadConfig(modules=("sales",))


def stop(*_):
    raise RuntimeError("stopped by the test")


def test_lost_sales_are_recovered_until_their_closing_arrives(spark):
    rows = base_rows()
    arrived = rows["totals"]
    # The closing of the 5th is lost; the next one starts a day later.
    rows["totals"] = [arrived[0], (101, 1, at(8) + dt.timedelta(days=1), at(20) + dt.timedelta(days=1), 30, 101, "postotal")]
    folder = write_extract(spark, tempfile.mkdtemp(prefix="run-"), rows)
    src, warehouse = Sources(spark, folder), Warehouse.new_in_shared_folder(spark)
    with pytest.raises(RuntimeError):
        recovery.recover_lost_sales(src, warehouse, after_write=stop)
    assert warehouse.table("lost_sales").isEmpty()
    got = recovery.recover_lost_sales(src, warehouse)
    assert [(r["tickets"], r["grossamountboleta"], r["grossamountfactura"]) for r in got.collect()] == [(2, D(2190), D(1190))]
    columns = ["localid", "pos", "tickets", *SALES_AMOUNTS]
    assert spark_rows(got, columns) == duckdb_rows(recovery.LOST_SALES_RECOVERY_SQL, folder, columns)
    assert spark_rows(recovery.recover_lost_sales(src, warehouse)) == spark_rows(got)
    rows["totals"].append(arrived[1])
    complete = Sources(spark, write_extract(spark, tempfile.mkdtemp(prefix="run-"), rows))
    assert recovery.recover_lost_sales(complete, warehouse).isEmpty()


def test_closings_sent_again_count_once(spark):
    rows = base_rows()
    # The closing of the 5th comes again, closed five seconds later.
    rows["totals"].append((101, 1, at(8), at(20, 15, 14), 20, 100, "postotal"))
    folder = write_extract(spark, tempfile.mkdtemp(prefix="run-"), rows)
    src, warehouse = Sources(spark, folder), Warehouse.new_in_shared_folder(spark)
    run_load(src, warehouse, SALES)

    def facts():
        return {t: spark_rows(warehouse.table(t)) for t in (*FACT_SCHEMAS, "closings")}

    before = facts()
    with pytest.raises(RuntimeError):
        recovery.withdraw_resent_closings(src, warehouse, before_write=stop)
    assert facts() == before
    gone = recovery.withdraw_resent_closings(src, warehouse)
    assert [r["grossamounttotal"] for r in gone.collect()] == [D(3380)]
    assert spark_rows(gone) == duckdb_rows(recovery.RESENT_CLOSING_CLEANUP_SQL, folder, gone.columns)
    old = gone.first()["id"]
    after = facts()
    assert after["closings"] == before["closings"]
    assert all(after[t] == [r for r in before[t] if old not in r] for t in FACT_SCHEMAS)
    assert recovery.withdraw_resent_closings(src, warehouse).isEmpty()
    assert run_load(src, warehouse, SALES).pending.isEmpty() and facts() == after


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_addresses_find_the_nearest_site(spark):
    sites = [(7, "Calle Peumo 81"), (300, "calle peumo 82 "), (12, "Av. Río Claro 3"), (900, "Ñuñoa 5"), (901, "x")]
    sent = ["Calle Peumo 83", "CALLE PEUMO 83  ", "av. rio claro 3", "Nunoa 5", "", "   ", None, "calle peumo 81", "🏠", "zz" * 300]
    dispatch = spark.createDataFrame([(at(9), 1, str(i), 2, a) for i, a in enumerate(sent)], SOURCE_SCHEMAS["dispatchguide"])
    addresses = spark.createDataFrame(sites, SOURCE_SCHEMAS["delivery_addresses"])
    want = {}
    for text in sent:
        key = (text or "").upper().rstrip(" ")
        near = sorted((edits(key, a.upper().rstrip(" ")), i, a) for i, a in sites)
        if key and near[0][0]:
            rows = want.get(key, (0,))[0] + 1
            want[key] = (rows, near[0][1], near[0][2], near[0][0], sum(d == near[0][0] for d, *_ in near))
    got = transfer_address_matches(dispatch, addresses)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    assert transfer_address_matches(dispatch, addresses.limit(0)).isEmpty()
