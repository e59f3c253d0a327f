"""Ready-to-run jobs over a folder of source tables.

Each function takes a SparkSession and the folder that holds the source
tables (`<folder>/<table>.parquet`) and returns a DataFrame, using the default
run parameters: the whole input, all shops and registers, VAT rate 0.19.
The operators they call are in `tillbook.operators`; the warehouse loads are
in `tillbook.plans`.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import LoadConfig
from tillbook.operators import analytics, assignment, cashiers, closings as closing_ops, graph, guides, items, models
from tillbook.operators import quality, sales, sketches, tenders
from tillbook.plans.adjustments import book_late_sales
from tillbook.plans.load import LoadInterrupted, run_load, upsert_closings
from tillbook.plans.preview import export_report, run_preview
from tillbook.plans.recovery import recover_lost_sales, withdraw_resent_closings
from tillbook.plans.staging import stage
from tillbook.plans.vat_books import VatBooks, vat_sales
from tillbook.plans.warehouse import Warehouse, new_run_id, shared_folder
from tillbook.sources.readers import Sources
from tillbook.sources.schemas import FACT_SCHEMAS, SALES_AMOUNTS, SOURCE_SCHEMAS
from tillbook.streaming import feeds

DEFAULT = LoadConfig()


def _src(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)


def _closings(src: Sources, cfg: LoadConfig = DEFAULT) -> DataFrame:
    return closing_ops.closings(src.totals, cfg)


def _sale_lines(src: Sources, cfg: LoadConfig = DEFAULT) -> DataFrame:
    return sales.sale_lines(
        _closings(src, cfg), src.tickets, src.ticketitems, src.measure_units, src.discounts
    )


def _assignment(src: Sources) -> DataFrame:
    return assignment.ticket_closing_assignment(_closings(src), src.tickets)


def _guide_lines(src: Sources, cfg: LoadConfig = DEFAULT) -> DataFrame:
    return guides.guide_lines(
        _closings(src, cfg), src.tickets, src.ticketitems, src.sheets, src.dispatchguide,
        src.delivery_addresses,
    )


def _payment_summary(src: Sources, cfg: LoadConfig = DEFAULT) -> DataFrame:
    return tenders.payment_summary(
        _closings(src, cfg), src.tickets, src.payments, src.paymentmodes, cfg.vat_rate
    )


def _rounding_summary(src: Sources, cfg: LoadConfig = DEFAULT) -> DataFrame:
    return tenders.rounding_summary(_closings(src, cfg), src.tickets)


def _sales_header(src: Sources, cfg: LoadConfig = DEFAULT) -> DataFrame:
    return sales.sales_header(_closings(src, cfg), _sale_lines(src, cfg), cfg.vat_rate)


def _sales_detail(src: Sources, cfg: LoadConfig = DEFAULT) -> DataFrame:
    return sales.sales_detail(_closings(src, cfg), _sale_lines(src, cfg), cfg.vat_rate)


def _deposits(src: Sources, cfg: LoadConfig = DEFAULT) -> DataFrame:
    return tenders.deposits(_closings(src, cfg), src.tickets)


# Closings and ticket assignment ---------------------------------------------


def closings(spark: SparkSession, folder: str) -> DataFrame:
    """Every shop Z closing with its id and ticket-number range."""
    return _closings(_src(spark, folder))


def previous_closing(spark: SparkSession, folder: str) -> DataFrame:
    """Every Z record with its predecessor on the same register."""
    return closing_ops.previous_closing(_src(spark, folder).totals)


def pending_closings(spark: SparkSession, folder: str) -> DataFrame:
    """Closings whose id is not yet in the warehouse ledger."""
    src = _src(spark, folder)
    return closing_ops.pending_closings(_closings(src), src.loaded_closings)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Closings found, already loaded and pending."""
    src = _src(spark, folder)
    return closing_ops.load_audit(_closings(src), src.loaded_closings)


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Closings with an empty ticket range."""
    return closing_ops.counter_resets(_closings(_src(spark, folder)))


def z_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing Z reports per register."""
    return closing_ops.z_number_gaps(_src(spark, folder).totals)


def ticket_closing_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every (closing, ticket) pair of the interval join."""
    return _assignment(_src(spark, folder))


def boundary_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets counted in two or more closings."""
    return assignment.boundary_tickets(_assignment(_src(spark, folder)))


def unassigned_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Shop tickets no closing covers."""
    src = _src(spark, folder)
    return assignment.unassigned_tickets(_assignment(src), src.tickets)


def ticket_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket numbers missing inside each closing's range."""
    src = _src(spark, folder)
    return assignment.ticket_number_gaps(_closings(src), _assignment(src))


def guide_tickets_lost_on_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """Guide tickets lost to the exclusive guide bounds."""
    src = _src(spark, folder)
    return assignment.guide_tickets_lost_on_boundary(_closings(src), src.tickets)


# Sales ----------------------------------------------------------------------


def sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sale and cancellation lines with discount and payable amount."""
    return _sale_lines(_src(spark, folder))


def discount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Discounts per ticket line code."""
    return sales.discount_totals(_src(spark, folder).discounts)


def sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Item detail per closing and invoice type."""
    return _sales_detail(_src(spark, folder))


def product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Mean unit prices per closing, item and measure."""
    src = _src(spark, folder)
    return sales.product_prices(_closings(src), _sale_lines(src), DEFAULT.vat_rate)


def sales_header(spark: SparkSession, folder: str) -> DataFrame:
    """Sales header per closing."""
    return _sales_header(_src(spark, folder))


# Tenders and deposits -------------------------------------------------------


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Positive takings per closing, mode, card type and invoice type."""
    return _payment_summary(_src(spark, folder))


def rounding_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cash rounding per closing and invoice type."""
    return _rounding_summary(_src(spark, folder))


def tenders_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows and rounding rows in one table."""
    src = _src(spark, folder)
    return tenders.tenders(_payment_summary(src), _rounding_summary(src))


def deposits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per deposit ticket of each closing."""
    return _deposits(_src(spark, folder))


# Dispatch guides ------------------------------------------------------------


def guide_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatched item lines of each closing."""
    return _guide_lines(_src(spark, folder))


def guide_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct guide headers per closing."""
    return guides.guide_headers(_guide_lines(_src(spark, folder)))


def guide_details(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered guide item details per closing."""
    return guides.guide_details(_guide_lines(_src(spark, folder)), DEFAULT.vat_rate)


def guide_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer records with their resolved destination site."""
    src = _src(spark, folder)
    return guides.guide_destinations(src.dispatchguide, src.delivery_addresses)


def unresolved_guide_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer addresses matching no site."""
    src = _src(spark, folder)
    return guides.unresolved_guide_addresses(src.dispatchguide, src.delivery_addresses)


def transfer_address_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest site to each transfer address matching none."""
    src = _src(spark, folder)
    return guides.transfer_address_matches(src.dispatchguide, src.delivery_addresses)


def guide_transfer_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Goods moved between sites by transfer guides."""
    return guides.guide_transfer_matrix(_guide_lines(_src(spark, folder)))


def guide_sheet_reprints(spark: SparkSession, folder: str) -> DataFrame:
    """Guide tickets printed with several guide numbers."""
    return guides.guide_sheet_reprints(_src(spark, folder).sheets)


def nonpositive_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Takings groups left out of tenders because refunds make them <= 0."""
    src = _src(spark, folder)
    return tenders.nonpositive_takings(_closings(src), src.tickets, src.payments, src.paymentmodes)


def store_transfer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Sites each store's goods reach through chains of transfers."""
    return graph.reachability(graph.transfer_edges(_guide_lines(_src(spark, folder))))


# Reports --------------------------------------------------------------------


def daily_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gross, VAT and net per store from the sales headers."""
    return analytics.daily_store_sales(_sales_header(_src(spark, folder)))


def monthly_vat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly VAT return figures per store."""
    return analytics.monthly_vat_report(_sales_header(_src(spark, folder)))


def top_items_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-selling items per store."""
    return analytics.top_items_by_store(_sales_detail(_src(spark, folder)))


def item_sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quantity, amount and discount per item."""
    return analytics.item_sales_by_day(_sale_lines(_src(spark, folder)))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit price each item was sold at."""
    return analytics.price_history(_src(spark, folder).ticketitems)


def cancellation_rate_by_register(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cancellation tickets per register."""
    return analytics.cancellation_rate_by_register(_assignment(_src(spark, folder)))


def hourly_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets and sales per store and hour of day."""
    return analytics.hourly_sales_profile(_sale_lines(_src(spark, folder)))


def basket_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sale tickets, lines per ticket and ticket amount per store and day."""
    src = _src(spark, folder)
    return analytics.basket_size_stats(src.tickets, src.ticketitems)


def item_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Item pairs bought together on at least 50 baskets."""
    src = _src(spark, folder)
    baskets = analytics.basket_items(src.tickets, src.ticketitems)
    return analytics.item_pair_affinity(stage(baskets, os.path.join(shared_folder(spark), f"baskets-{new_run_id()}")))


def discount_share_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each item's list-price sales given as discounts."""
    return analytics.discount_share_by_item(_sales_detail(_src(spark, folder)))


def zero_payable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fully discounted sale lines per closing."""
    return analytics.zero_payable_lines(_sale_lines(_src(spark, folder)))


def multi_price_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Discounted ticket items sold at two or more prices."""
    return analytics.multi_price_discounts(_sale_lines(_src(spark, folder)))


def store_item_outflow(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and dispatched per store and item."""
    src = _src(spark, folder)
    details = guides.guide_details(_guide_lines(src), DEFAULT.vat_rate)
    return analytics.store_item_outflow(_sales_detail(src), details)


def closing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Sales against takings and rounding per closing."""
    src = _src(spark, folder)
    return analytics.closing_reconciliation(_sales_header(src), _payment_summary(src), _rounding_summary(src))


def cash_deposit_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Cash taken against cash deposited per closing."""
    src = _src(spark, folder)
    return analytics.cash_deposit_gap(_payment_summary(src), _deposits(src))


def payment_mix_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly takings per store and payment mode with shares."""
    return analytics.payment_mix_by_store_month(_payment_summary(_src(spark, folder)))


def rounding_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cash rounding per store and invoice type."""
    return analytics.rounding_by_store_month(_rounding_summary(_src(spark, folder)))


def tender_visible_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows that look identical in the warehouse."""
    return analytics.tender_visible_key_collisions(_payment_summary(_src(spark, folder)))


def late_tickets_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets that arrived after their closing was loaded."""
    src = _src(spark, folder)
    return analytics.late_tickets_after_load(_closings(src), src.tickets, src.loaded_closings)


def closing_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Closings, tickets and duration per register."""
    src = _src(spark, folder)
    return analytics.closing_duration_stats(_closings(src), _assignment(src))


def register_days_without_closing(spark: SparkSession, folder: str) -> DataFrame:
    """Register days with tickets but no closing."""
    src = _src(spark, folder)
    return analytics.register_days_without_closing(_closings(src), src.tickets)


# Sketches and models --------------------------------------------------------


def approx_distinct_items_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct items sold per store."""
    return sketches.approx_distinct_items_by_store(_src(spark, folder).ticketitems)


def approx_ticket_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ticket total quantiles per store."""
    src = _src(spark, folder)
    return sketches.approx_ticket_amount_quantiles(src.tickets, src.ticketitems)


def heavy_hitter_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items with at least 1% of a store's lines."""
    return sketches.heavy_hitter_items(_src(spark, folder).ticketitems)


def daily_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """14-day gross sales forecast per store."""
    return models.daily_sales_forecast(analytics.daily_store_sales(_sales_header(_src(spark, folder))))


def closing_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Robust anomaly scores of every closing."""
    src = _src(spark, folder)
    features = models.closing_features(
        _closings(src), _sales_header(src), _payment_summary(src), _rounding_summary(src), _deposits(src)
    )
    # Medians, deviations and scores all read the features: compute them once.
    features = stage(features, os.path.join(shared_folder(spark), f"features-{new_run_id()}"))
    return models.closing_anomaly_scores(features)


def store_mix_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Store segments by item and payment-mode mix."""
    src = _src(spark, folder)
    features = models.store_mix_features(src.tickets, src.ticketitems, src.payments)
    # Scaling, counting stores, training and the result each read the features.
    return models.store_mix_clusters(stage(features, os.path.join(shared_folder(spark), f"store-mix-{new_run_id()}")))


# Data quality ---------------------------------------------------------------


def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row and distinct-row counts of every source table."""
    return quality.duplicate_source_rows(quality.source_tables(_src(spark, folder)))


def source_ingest_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows closing loads ignore, by table and reason.  The rejected rows are
    written to a quarantine table in the shared folder first."""
    rejected = quality.quarantine(quality.source_tables(_src(spark, folder)))
    path = os.path.join(shared_folder(spark), f"quarantine-{new_run_id()}")
    rejected.write.partitionBy("table_name", "reason").parquet(path)
    return quality.rejection_counts(spark.read.schema(rejected.schema).parquet(path))


def orphan_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Discounts matching no ticket line."""
    src = _src(spark, folder)
    return quality.orphan_discounts(src.discounts, src.ticketitems)


def description_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Items sold under several descriptions."""
    return quality.description_changes(_src(spark, folder).ticketitems)


def unknown_measure_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket lines with a missing or unknown measure."""
    src = _src(spark, folder)
    return quality.unknown_measure_lines(src.ticketitems, src.measure_units)


def unknown_payment_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Payment records with an unknown mode."""
    src = _src(spark, folder)
    return quality.unknown_payment_modes(src.payments, src.paymentmodes)


# Warehouse loads ------------------------------------------------------------
# Each job loads into a new warehouse folder under spark.checkpoint.dir whose
# ledger starts as the extract's loaded_closings table.


def _load(spark: SparkSession, folder: str, cfg: LoadConfig):
    return run_load(_src(spark, folder), Warehouse.new_in_shared_folder(spark), cfg)


def closing_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all five modules for pending closings; the ledger rows appended."""
    return _load(spark, folder, DEFAULT).appended("closings")


def sales_module_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales module alone; the sales headers appended."""
    return _load(spark, folder, replace(DEFAULT, modules=("sales",))).appended("sales_header")


def payments_module_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the payments module alone; the tenders rows appended."""
    return _load(spark, folder, replace(DEFAULT, modules=("payments",))).appended("tenders")


def rounding_module_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the rounding module alone; the tenders rows appended."""
    return _load(spark, folder, replace(DEFAULT, modules=("rounding",))).appended("tenders")


def deposits_module_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deposits module alone; the deposit rows appended."""
    return _load(spark, folder, replace(DEFAULT, modules=("deposits",))).appended("deposits")


def guides_module_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the guides module alone; the guide headers appended."""
    return _load(spark, folder, replace(DEFAULT, modules=("guides",))).appended("guide_headers")


def cascade_skip_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load with the cascade rule; the (id, module) pairs that ran."""
    return _load(spark, folder, replace(DEFAULT, cascade_skip=True)).modules_run


def load_retry_after_failure(spark: SparkSession, folder: str, stop_after_writes: int = 3) -> DataFrame:
    """Stop a load after `stop_after_writes` appends, start it again, and
    return the final load log."""
    src = _src(spark, folder)
    warehouse = Warehouse.new_in_shared_folder(spark)
    writes = {"n": 0}

    def stop_after(table: str, run_id: str) -> None:
        writes["n"] += 1
        if writes["n"] >= stop_after_writes:
            raise LoadInterrupted(f"stopped after writing {table}")

    try:
        run_load(src, warehouse, DEFAULT, after_write=stop_after)
    except LoadInterrupted:
        pass
    run_load(src, warehouse, DEFAULT)
    return warehouse.table("load_log")


def closing_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the facts of every loaded closing, replacing earlier rows."""
    src = _src(spark, folder)
    warehouse = Warehouse.new_in_shared_folder(spark)
    ids = src.loaded_closings.select("id").distinct()
    return upsert_closings(src, warehouse, ids, DEFAULT)


def closing_preview_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven preview datasets; return the header dataset."""
    frames = run_preview(_src(spark, folder), DEFAULT)
    out = os.path.join(shared_folder(spark), f"preview-{new_run_id()}")
    written = export_report(frames, out)
    if "header" not in written:
        return spark.createDataFrame([], FACT_SCHEMAS["sales_header"])
    return spark.read.schema(FACT_SCHEMAS["sales_header"]).parquet(os.path.join(out, "header"))


# Streaming ------------------------------------------------------------------
# Each job streams the extract's tables into a new run folder under
# spark.checkpoint.dir (landing tables, results and the stream checkpoint)
# and returns the result once the streams have caught up.


def _stream_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_folder(spark), f"{name}-{new_run_id()}")


def stream_ticket_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ticket row of the feed, landed once."""
    run = _stream_folder(spark, "ticket-feed")
    tickets = feeds.read_stream(spark, folder, "tickets")
    return feeds.dedup_ticket_feed(spark, tickets, os.path.join(run, "tickets"), os.path.join(run, "_checkpoint"))


def stream_late_ticket_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets reaching the server over an hour after their closing closed."""
    run = _stream_folder(spark, "late-alerts")
    tickets = feeds.read_stream(spark, folder, "tickets")
    return feeds.late_ticket_alerts(
        spark, tickets, _closings(_src(spark, folder)), os.path.join(run, "alerts"), os.path.join(run, "_checkpoint")
    )


def stream_hourly_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Live hourly sales per store from the ticket and line streams."""
    run = _stream_folder(spark, "hourly-sales")
    tickets = feeds.read_stream(spark, folder, "tickets")
    items = feeds.read_stream(spark, folder, "ticketitems")
    return feeds.hourly_store_sales(spark, tickets, items, run, os.path.join(run, "_checkpoint"))


def stream_register_status(spark: SparkSession, folder: str) -> DataFrame:
    """Last Z closing of every register and tickets taken since."""
    run = _stream_folder(spark, "register-status")
    totals = feeds.read_stream(spark, folder, "totals")
    tickets = feeds.read_stream(spark, folder, "tickets")
    return feeds.register_status(spark, totals, tickets, run, os.path.join(run, "_checkpoint"))


def stream_closing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land all source tables from their streams and load the new closings; the ledger rows appended."""
    run = _stream_folder(spark, "closing-stream")
    streams = {t: feeds.read_stream(spark, folder, t) for t in SOURCE_SCHEMAS if t != "loaded_closings"}
    return feeds.closing_load_stream(
        spark, streams, _src(spark, folder).loaded_closings, Warehouse(spark, os.path.join(run, "warehouse")), run
    )


# Corrections, cash-up, books and planning ---------------------------------------


def late_sales_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Adjustments booked for tickets that arrived after their closing was loaded."""
    return book_late_sales(_src(spark, folder), Warehouse.new_in_shared_folder(spark))


def lost_sales_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of tickets that no closing covers, per register and day."""
    recovered = recover_lost_sales(_src(spark, folder), Warehouse.new_in_shared_folder(spark))
    return recovered.select("localid", "pos", F.to_date("closed").alias("day"), "tickets", *SALES_AMOUNTS)


def resent_closing_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Load every closing, then withdraw those that were sent again; the withdrawn ones."""
    src, warehouse = _src(spark, folder), Warehouse.new_in_shared_folder(spark)
    run_load(src.with_tables(loaded_closings=src.loaded_closings.limit(0)), warehouse, DEFAULT)
    return withdraw_resent_closings(src, warehouse)


def cashier_cash_up(spark: SparkSession, folder: str) -> DataFrame:
    """Counted against expected cash of every cashier."""
    src = _src(spark, folder)
    return cashiers.cashier_cash_up(src.totals, src.payments, src.ticketcashiers, src.cashiercounts)


def vat_sales_book(spark: SparkSession, folder: str) -> DataFrame:
    """The VAT sales books of all months and the tickets kept out of them, as published."""
    src = _src(spark, folder)
    books = VatBooks(spark, os.path.join(shared_folder(spark), f"vat-books-{new_run_id()}"))
    books.publish(vat_sales(src.tickets, src.ticketitems, src.discounts, DEFAULT.vat_rate))
    return books.book().unionByName(books.quarantine())


def item_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each item that every store will sell in the next seven days."""
    src = _src(spark, folder)
    demand = items.daily_demand(src.tickets, src.ticketitems)
    return items.item_demand_forecast(stage(demand, os.path.join(shared_folder(spark), f"demand-{new_run_id()}")))


def item_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions and measures of every item with the days on which they held."""
    return items.item_dimension(_src(spark, folder).ticketitems)


def register_open_hours(spark: SparkSession, folder: str) -> DataFrame:
    """How long registers were open, and the time between their closings."""
    return closing_ops.register_open_hours(_src(spark, folder).totals)
