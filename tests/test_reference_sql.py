"""Every query with reference SQL returns exactly what the SQL returns, on
the small extract and on the copy with NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duckdb_rows, spark_rows
from tillbook import jobs
from tillbook.operators import analytics, assignment, cashiers, guides, items, quality, sales, sketches, tenders
from tillbook.operators import closings as closing_ops
from tillbook.plans import adjustments, load, preview, recovery, vat_books
from tillbook.streaming import feeds

CASES = {
    "closings": (jobs.closings, closing_ops.CLOSINGS_SQL),
    "previous_closing": (jobs.previous_closing, closing_ops.PREVIOUS_CLOSING_SQL),
    "pending_closings": (jobs.pending_closings, closing_ops.PENDING_CLOSINGS_SQL),
    "load_audit": (jobs.load_audit, closing_ops.LOAD_AUDIT_SQL),
    "counter_resets": (jobs.counter_resets, closing_ops.COUNTER_RESETS_SQL),
    "z_number_gaps": (jobs.z_number_gaps, closing_ops.Z_NUMBER_GAPS_SQL),
    "ticket_closing_assignment": (jobs.ticket_closing_assignment, assignment.TICKET_CLOSING_ASSIGNMENT_SQL),
    "boundary_tickets": (jobs.boundary_tickets, assignment.BOUNDARY_TICKETS_SQL),
    "unassigned_tickets": (jobs.unassigned_tickets, assignment.UNASSIGNED_TICKETS_SQL),
    "sale_lines": (jobs.sale_lines, sales.SALE_LINES_SQL),
    "discount_totals": (jobs.discount_totals, sales.DISCOUNT_TOTALS_SQL),
    "sales_detail": (jobs.sales_detail, sales.SALES_DETAIL_SQL),
    "product_prices": (jobs.product_prices, sales.PRODUCT_PRICES_SQL),
    "sales_header": (jobs.sales_header, sales.SALES_HEADER_SQL),
    "payment_summary": (jobs.payment_summary, tenders.PAYMENT_SUMMARY_SQL),
    "rounding_summary": (jobs.rounding_summary, tenders.ROUNDING_SUMMARY_SQL),
    "tenders": (jobs.tenders_fact, tenders.TENDERS_SQL),
    "deposits": (jobs.deposits, tenders.DEPOSITS_SQL),
    "guide_lines": (jobs.guide_lines, guides.GUIDE_LINES_SQL),
    "guide_headers": (jobs.guide_headers, guides.GUIDE_HEADERS_SQL),
    "guide_details": (jobs.guide_details, guides.GUIDE_DETAILS_SQL),
    "guide_destinations": (jobs.guide_destinations, guides.GUIDE_DESTINATIONS_SQL),
    "unresolved_guide_addresses": (jobs.unresolved_guide_addresses, guides.UNRESOLVED_GUIDE_ADDRESSES_SQL),
    "daily_store_sales": (jobs.daily_store_sales, analytics.DAILY_STORE_SALES_SQL),
    "monthly_vat_report": (jobs.monthly_vat_report, analytics.MONTHLY_VAT_REPORT_SQL),
    "zero_payable_lines": (jobs.zero_payable_lines, analytics.ZERO_PAYABLE_LINES_SQL),
    "cancellation_rate_by_register": (
        jobs.cancellation_rate_by_register, analytics.CANCELLATION_RATE_BY_REGISTER_SQL,
    ),
    "price_history": (jobs.price_history, analytics.PRICE_HISTORY_SQL),
    "orphan_discounts": (jobs.orphan_discounts, quality.ORPHAN_DISCOUNTS_SQL),
    "description_changes": (jobs.description_changes, quality.DESCRIPTION_CHANGES_SQL),
    "unknown_measure_lines": (jobs.unknown_measure_lines, quality.UNKNOWN_MEASURE_LINES_SQL),
    "unknown_payment_modes": (jobs.unknown_payment_modes, quality.UNKNOWN_PAYMENT_MODES_SQL),
    "basket_size_stats": (jobs.basket_size_stats, analytics.BASKET_SIZE_STATS_SQL),
    "cascade_skip_load": (jobs.cascade_skip_load, load.CASCADE_SKIP_LOAD_SQL),
    "cash_deposit_gap": (jobs.cash_deposit_gap, analytics.CASH_DEPOSIT_GAP_SQL),
    "closing_duration_stats": (jobs.closing_duration_stats, analytics.CLOSING_DURATION_STATS_SQL),
    "closing_fact_upsert": (jobs.closing_fact_upsert, load.CLOSING_FACT_UPSERT_SQL),
    "closing_incremental_load": (jobs.closing_incremental_load, load.CLOSING_INCREMENTAL_LOAD_SQL),
    "closing_preview_report": (jobs.closing_preview_report, preview.CLOSING_PREVIEW_REPORT_SQL),
    "closing_reconciliation": (jobs.closing_reconciliation, analytics.CLOSING_RECONCILIATION_SQL),
    "deposits_module_load": (jobs.deposits_module_load, load.DEPOSITS_MODULE_LOAD_SQL),
    "discount_share_by_item": (jobs.discount_share_by_item, analytics.DISCOUNT_SHARE_BY_ITEM_SQL),
    "duplicate_source_rows": (jobs.duplicate_source_rows, quality.DUPLICATE_SOURCE_ROWS_SQL),
    "guide_tickets_lost_on_boundary": (jobs.guide_tickets_lost_on_boundary, assignment.GUIDE_TICKETS_LOST_ON_BOUNDARY_SQL),
    "guide_transfer_matrix": (jobs.guide_transfer_matrix, guides.GUIDE_TRANSFER_MATRIX_SQL),
    "guides_module_load": (jobs.guides_module_load, load.GUIDES_MODULE_LOAD_SQL),
    "heavy_hitter_items": (jobs.heavy_hitter_items, sketches.HEAVY_HITTER_ITEMS_SQL),
    "hourly_sales_profile": (jobs.hourly_sales_profile, analytics.HOURLY_SALES_PROFILE_SQL),
    "item_sales_by_day": (jobs.item_sales_by_day, analytics.ITEM_SALES_BY_DAY_SQL),
    "late_tickets_after_load": (jobs.late_tickets_after_load, analytics.LATE_TICKETS_AFTER_LOAD_SQL),
    "load_retry_after_failure": (jobs.load_retry_after_failure, load.LOAD_RETRY_AFTER_FAILURE_SQL),
    "multi_price_discounts": (jobs.multi_price_discounts, analytics.MULTI_PRICE_DISCOUNTS_SQL),
    "payment_mix_by_store_month": (jobs.payment_mix_by_store_month, analytics.PAYMENT_MIX_BY_STORE_MONTH_SQL),
    "payments_module_load": (jobs.payments_module_load, load.PAYMENTS_MODULE_LOAD_SQL),
    "register_days_without_closing": (jobs.register_days_without_closing, analytics.REGISTER_DAYS_WITHOUT_CLOSING_SQL),
    "rounding_by_store_month": (jobs.rounding_by_store_month, analytics.ROUNDING_BY_STORE_MONTH_SQL),
    "rounding_module_load": (jobs.rounding_module_load, load.ROUNDING_MODULE_LOAD_SQL),
    "sales_module_load": (jobs.sales_module_load, load.SALES_MODULE_LOAD_SQL),
    "source_ingest_validation": (jobs.source_ingest_validation, quality.SOURCE_INGEST_VALIDATION_SQL),
    "store_item_outflow": (jobs.store_item_outflow, analytics.STORE_ITEM_OUTFLOW_SQL),
    "stream_closing_load": (jobs.stream_closing_load, feeds.STREAM_CLOSING_LOAD_SQL),
    "stream_hourly_store_sales": (jobs.stream_hourly_store_sales, feeds.STREAM_HOURLY_STORE_SALES_SQL),
    "stream_late_ticket_alerts": (jobs.stream_late_ticket_alerts, feeds.STREAM_LATE_TICKET_ALERTS_SQL),
    "stream_register_status": (jobs.stream_register_status, feeds.STREAM_REGISTER_STATUS_SQL),
    "stream_ticket_dedup": (jobs.stream_ticket_dedup, feeds.STREAM_TICKET_DEDUP_SQL),
    "tender_visible_key_collisions": (jobs.tender_visible_key_collisions, analytics.TENDER_VISIBLE_KEY_COLLISIONS_SQL),
    "ticket_number_gaps": (jobs.ticket_number_gaps, assignment.TICKET_NUMBER_GAPS_SQL),
    "top_items_by_store": (jobs.top_items_by_store, analytics.TOP_ITEMS_BY_STORE_SQL),
    "guide_sheet_reprints": (jobs.guide_sheet_reprints, guides.GUIDE_SHEET_REPRINTS_SQL),
    "late_sales_adjustments": (jobs.late_sales_adjustments, adjustments.LATE_SALES_ADJUSTMENTS_SQL),
    "lost_sales_recovery": (jobs.lost_sales_recovery, recovery.LOST_SALES_RECOVERY_SQL),
    "resent_closing_cleanup": (jobs.resent_closing_cleanup, recovery.RESENT_CLOSING_CLEANUP_SQL),
    "cashier_cash_up": (jobs.cashier_cash_up, cashiers.CASHIER_CASH_UP_SQL),
    "vat_sales_book": (jobs.vat_sales_book, vat_books.VAT_SALES_BOOK_SQL),
    "item_dimension": (jobs.item_dimension, items.ITEM_DIMENSION_SQL),
    "register_open_hours": (jobs.register_open_hours, closing_ops.REGISTER_OPEN_HOURS_SQL),
    "nonpositive_takings": (jobs.nonpositive_takings, tenders.NONPOSITIVE_TAKINGS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    df = job(spark, folder)
    got = spark_rows(df)
    want = duckdb_rows(sql, folder, df.columns)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    assert got == want
