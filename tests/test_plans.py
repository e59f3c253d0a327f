"""Physical plans stay on the JVM, never pair rows blindly, and push filters."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tillbook import jobs
from tillbook.config import LoadConfig
from tillbook.operators import closings as closing_ops
from tillbook.plans.load import within_closing_days
from tillbook.sources.readers import Sources

# Jobs that only build a plan (loads and streams run actions when called).
BATCH_JOBS = [
    "closings", "previous_closing", "pending_closings", "load_audit", "counter_resets", "z_number_gaps",
    "ticket_closing_assignment", "boundary_tickets", "unassigned_tickets", "ticket_number_gaps",
    "guide_tickets_lost_on_boundary", "sale_lines", "discount_totals", "sales_detail", "product_prices",
    "sales_header", "payment_summary", "rounding_summary", "tenders_fact", "deposits", "guide_lines",
    "guide_headers", "guide_details", "guide_destinations", "unresolved_guide_addresses",
    "guide_transfer_matrix", "daily_store_sales", "monthly_vat_report", "top_items_by_store",
    "item_sales_by_day", "price_history", "cancellation_rate_by_register", "hourly_sales_profile",
    "basket_size_stats", "item_pair_affinity", "discount_share_by_item", "zero_payable_lines",
    "multi_price_discounts", "store_item_outflow", "closing_reconciliation", "cash_deposit_gap",
    "payment_mix_by_store_month", "rounding_by_store_month", "tender_visible_key_collisions",
    "late_tickets_after_load", "closing_duration_stats", "register_days_without_closing",
    "approx_distinct_items_by_store", "approx_ticket_amount_quantiles", "heavy_hitter_items",
    "daily_sales_forecast", "closing_anomaly_scores", "duplicate_source_rows", "orphan_discounts",
    "description_changes", "unknown_measure_lines", "unknown_payment_modes", "guide_sheet_reprints",
    "nonpositive_takings",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_pairing_operators(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    # Every window has a partition key: no window funnels a table into one task.
    assert not unpartitioned_windows(plan), f"{name} has an unpartitioned window"


def unpartitioned_windows(plan: str) -> int:
    """Windows whose input exchange gathers everything in a single partition."""
    lines = plan.splitlines()
    found = 0
    for i, line in enumerate(lines):
        if "Window [" in line:
            for below in lines[i + 1:]:
                if "Exchange" in below:
                    found += "SinglePartition" in below
                    break
    return found


def test_window_check_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ranked = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan_text(ranked)) == 1


def test_ticket_scans_are_bounded_by_closing_days(spark):
    src = Sources(spark, data_dir("sf0.01"))
    import datetime as dt

    cfg = LoadConfig(first_day=dt.date(2024, 10, 5), last_day=dt.date(2024, 10, 6))
    found = closing_ops.closings(src.totals, cfg)
    bounded = within_closing_days(src, found)
    for table in ("tickets", "ticketitems", "discounts", "payments"):
        plan = bounded.table(table)._jdf.queryExecution().executedPlan().toString()
        pushed = plan[plan.index("PushedFilters:"):]
        assert "GreaterThanOrEqual(opendate" in pushed and "LessThan(opendate" in pushed


def test_closing_day_filter_reaches_the_totals_scan(spark):
    import datetime as dt

    src = Sources(spark, data_dir("sf0.01"))
    cfg = LoadConfig(first_day=dt.date(2024, 10, 5), last_day=dt.date(2024, 10, 6), store=100)
    plan = plan_text(closing_ops.closings(src.totals, cfg))
    assert "EqualTo(localid,100)" in plan


def test_an_old_closing_does_not_widen_the_ticket_scan(spark):
    src = Sources(spark, data_dir("sf0.001"))
    found = spark.sql(
        "SELECT timestamp_ntz'2024-01-02 08:00:00' AS opened, timestamp_ntz'2024-01-03 01:00:00' AS closed"
        " UNION ALL SELECT timestamp_ntz'2024-10-05 08:00:00', timestamp_ntz'2024-10-05 22:00:00'"
    )
    days = within_closing_days(src.with_tables(tickets=spark.sql(
        "SELECT timestamp_ntz'2024-01-01 12:00:00' + make_dt_interval(id) AS opendate FROM range(366)"
    )), found).tickets
    assert sorted(str(r[0])[:10] for r in days.collect()) == ["2024-01-02", "2024-01-03", "2024-10-05"]


def test_numbering_guide_lines_reads_the_ticket_lines_once(spark):
    from tillbook import jobs

    plan = jobs.guide_details(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves().mkString("\n").split("\n")
    assert sum("umsignedquantity" in leaf for leaf in leaves) == 1


def test_basket_tasks_follow_the_number_of_lines(spark, monkeypatch):
    from tillbook.operators import analytics

    opened = "timestamp_ntz'2024-03-05 10:00:00' AS opendate, 101 AS localid, 1 AS pos"
    tickets = spark.sql(f"SELECT {opened}, string(id) AS ticketnumber, 'sale' AS documenttype FROM range(50)")
    items = spark.sql(
        f"SELECT {opened}, string(id % 50) AS ticketnumber, string(id % 3) AS item, 1 AS umsignedquantity FROM range(200)"
    )
    monkeypatch.setattr(analytics, "LINES_PER_TASK", 10)
    baskets = analytics.basket_items(tickets, items)
    assert "ticketnumber" in plan_text(baskets) and ", 21), REPARTITION_BY_NUM" in plan_text(baskets)
    assert baskets.count() == 150
