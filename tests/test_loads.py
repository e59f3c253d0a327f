"""Warehouse loads: rerun, restart after a stop, cascade rule and upsert."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tests.fixtures import base_rows, write_extract
from tillbook import jobs
from tillbook.config import MODULES, LoadConfig
from tillbook.operators.assignment import assign_to_closing
from tillbook.operators.sales import attach_discounts, ticket_lines
from tillbook.plans.load import REPORT_ORDER, LoadInterrupted, module_facts, module_rows, run_load, upsert_closings
from tillbook.plans.preview import export_report, order_closings, run_preview
from tillbook.plans.staging import run_together
from tillbook.plans.warehouse import Warehouse
from tillbook.sources.readers import Sources
from tillbook.sources.schemas import FACT_SCHEMAS, TICKET_KEY

TABLES = [*FACT_SCHEMAS, "closings", "load_log"]


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "warehouse"))


def snapshot(warehouse: Warehouse) -> dict[str, list]:
    return {t: spark_rows(warehouse.table(t)) for t in TABLES}


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def clean(spark, src):
    warehouse = fresh_warehouse(spark)
    result = run_load(src, warehouse, LoadConfig())
    return warehouse, result


def test_load_appends_pending_closings(spark, src, clean):
    warehouse, result = clean
    pending = spark_rows(jobs.pending_closings(spark, data_dir("sf0.001")))
    assert spark_rows(result.appended("closings")) == pending
    log = warehouse.table("load_log").collect()
    assert len(log) == len(pending) * len(MODULES)
    counts = {r["table_name"]: r["rows"] for r in result.counts().collect()}
    assert counts["closings"] == len(pending) and counts["load_log"] == len(log)
    assert counts["sales_header"] == warehouse.table("sales_header").count()


def test_facts_equal_the_batch_queries_for_pending_closings(spark, src, clean):
    warehouse, _ = clean
    pending_ids = jobs.pending_closings(spark, data_dir("sf0.001")).select("id")
    header = jobs.sales_header(spark, data_dir("sf0.001")).join(pending_ids, "id", "left_semi")
    assert spark_rows(warehouse.table("sales_header")) == spark_rows(header)
    tenders = jobs.tenders_fact(spark, data_dir("sf0.001")).join(pending_ids, "id", "left_semi")
    assert spark_rows(warehouse.table("tenders")) == spark_rows(tenders)


def test_second_run_appends_nothing(spark, src, clean):
    warehouse, _ = clean
    before = snapshot(warehouse)
    again = run_load(src, warehouse, LoadConfig())
    assert again.pending.count() == 0
    assert snapshot(warehouse) == before


@pytest.mark.parametrize("stop_after, writers", [(1, 4), (4, 4), (8, 4), (9, 4), (1, 1), (4, 1)])
def test_restart_after_stop_equals_clean_run(spark, src, clean, stop_after, writers):
    clean_warehouse, _ = clean
    warehouse = fresh_warehouse(spark)
    writes = []

    def stop(table, run_id):
        writes.append(table)
        if len(writes) >= stop_after:
            raise LoadInterrupted(table)

    with pytest.raises(LoadInterrupted):
        run_load(src, warehouse, LoadConfig(writers=writers), after_write=stop)
    assert len(writes) == stop_after or writers > 1
    run_load(src, warehouse, LoadConfig())
    assert snapshot(warehouse) == snapshot(clean_warehouse)


def test_restart_builds_only_closings_that_a_table_lacks(spark):
    src = Sources(spark, write_extract(spark, tempfile.mkdtemp(prefix="run-"), base_rows()))
    clean_warehouse, warehouse = fresh_warehouse(spark), fresh_warehouse(spark)

    def stop(table, run_id):
        if table == "sales_header":
            raise LoadInterrupted(table)

    cfg = LoadConfig(modules=("sales",), writers=1)
    with pytest.raises(LoadInterrupted):
        run_load(src, warehouse, cfg, after_write=stop)
    again = run_load(src, warehouse, cfg)
    run_load(src, clean_warehouse, cfg)
    built = spark.read.parquet(os.path.join(warehouse.staging_folder(again.run_id), "sale_lines")).select("id").distinct()
    header = clean_warehouse.table("sales_header")
    assert header.count() > 0 and built.join(header, on="id", how="left_semi").isEmpty()
    for table in ("sales_header", "sales_detail", "product_prices", "closings"):
        assert spark_rows(warehouse.table(table)) == spark_rows(clean_warehouse.table(table))


def test_sale_lines_are_shuffled_once_into_the_large_tables(spark):
    src = Sources(spark, write_extract(spark, tempfile.mkdtemp(prefix="run-"), base_rows()))
    warehouse = fresh_warehouse(spark)
    result = run_load(src, warehouse, LoadConfig(modules=("sales",)))
    staging = warehouse.staging_folder(result.run_id)
    lines = spark.read.parquet(os.path.join(staging, "sale_lines"))
    facts = module_facts("sales", lines, spark.read.parquet(os.path.join(staging, "todo_sales")), LoadConfig())
    for table in ("sales_detail", "product_prices"):
        plan = facts[table]._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange rangepartitioning(id") == 1 and "Exchange hashpartitioning" not in plan


def test_stored_sale_lines_hold_the_lines_of_an_item_side_by_side(spark, src):
    closings_df = jobs.closings(spark, data_dir("sf0.001"))
    assigned = assign_to_closing(closings_df, src.tickets)
    lines = module_rows("sales", src, closings_df, LoadConfig(), assigned, tempfile.mkdtemp(prefix="run-"))
    files = {}
    for row in lines.select(F.input_file_name().alias("file"), "item").collect():
        files.setdefault(row["file"], []).append(row["item"] or "")
    assert max(len(items) for items in files.values()) > 10
    assert all(items == sorted(items) for items in files.values())


def test_lines_stay_where_they_are_for_their_discounts(spark):
    src = Sources(spark, write_extract(spark, tempfile.mkdtemp(prefix="run-"), base_rows()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more discounts than a broadcast takes
    try:
        lines = ticket_lines(src.tickets.select(*TICKET_KEY), src.ticketitems)
        count = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        # All further shuffles are those of the discounts: two to sum them, one to bring them to the lines.
        assert count(attach_discounts(lines, src.discounts)) == count(lines) + 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_report_lines_are_dealt_out_once_in_report_order(spark):
    src = Sources(spark, data_dir("sf0.001"))
    frames = run_preview(src, LoadConfig(modules=("sales",)))
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "report")
    assert export_report(frames, folder) == ["header", "detail", "prices"]
    for name in ("detail", "prices"):
        plan = order_closings(frames[name])._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
        files = sorted(f for f in os.listdir(os.path.join(folder, name)) if f.endswith(".parquet"))
        keys = [tuple(r) for f in files for r in spark.read.parquet(os.path.join(folder, name, f)).select(*REPORT_ORDER).collect()]
        assert keys == sorted(keys) and len(set(keys)) > 1


def test_jobs_run_together_in_order_and_stop_at_an_error(spark):
    assert run_together(spark, [lambda n=n: spark.range(n).count() for n in (3, 0, 5)], 2) == [3, 0, 5]
    assert run_together(spark, [], 2) == []
    ran = []

    def job(n):
        ran.append(n)
        if n == 1:
            raise LoadInterrupted("second job")

    with pytest.raises(LoadInterrupted):
        run_together(spark, [lambda n=n: job(n) for n in range(4)], 1)
    assert ran == [0, 1]


def test_modules_load_one_after_another(spark, src, clean):
    clean_warehouse, _ = clean
    warehouse = fresh_warehouse(spark)
    run_load(src, warehouse, LoadConfig(modules=("sales",)))
    run_load(src, warehouse, LoadConfig(modules=("deposits",)))
    run_load(src, warehouse, LoadConfig(modules=("sales", "deposits")))
    for table in ("sales_header", "sales_detail", "product_prices", "deposits", "closings"):
        assert spark_rows(warehouse.table(table)) == spark_rows(clean_warehouse.table(table))
    assert spark_rows(warehouse.table("tenders")) == []


def test_cascade_rule(spark):
    rows = base_rows()
    # Without the deposit ticket the guides module must not run.
    rows["tickets"] = [t for t in rows["tickets"] if t[3] != "14"]
    folder = write_extract(spark, tempfile.mkdtemp(prefix="run-"), rows)
    src = Sources(spark, folder)
    independent = run_load(src, fresh_warehouse(spark), LoadConfig())
    assert {r["module"] for r in independent.modules_run.collect() if r["id"] == "2403052015091011"} == set(MODULES)
    cascade = run_load(src, fresh_warehouse(spark), LoadConfig(cascade_skip=True))
    ran = {r["module"] for r in cascade.modules_run.collect() if r["id"] == "2403052015091011"}
    assert ran == {"sales", "payments", "rounding", "deposits"}


def test_upsert_replaces_and_is_idempotent(spark, src, clean):
    clean_warehouse, _ = clean
    warehouse = fresh_warehouse(spark)
    run_load(src, warehouse, LoadConfig())
    ids = warehouse.table("closings").select("id").limit(3)
    first = spark_rows(upsert_closings(src, warehouse, ids))
    state = snapshot(warehouse)
    second = spark_rows(upsert_closings(src, warehouse, ids))
    assert first == second
    assert snapshot(warehouse) == state
    assert state == snapshot(clean_warehouse)


def test_preview_report_writes_only_nonempty(spark):
    from tillbook.plans.preview import export_report, run_preview

    rows = base_rows()
    rows["sheets"] = []
    folder = write_extract(spark, tempfile.mkdtemp(prefix="run-"), rows)
    frames = run_preview(Sources(spark, folder), replace(LoadConfig(), profile="preview"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "report")
    written = export_report(frames, out)
    assert "guide_headers" not in written and "header" in written
    assert sorted(os.listdir(out)) == sorted(written)
