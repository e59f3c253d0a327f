"""Incremental closing load, its audit and its variants.

A load finds the closings of its scope that still miss one of its modules
(neither in the source ledger `loaded_closings` nor recorded for that module
in the warehouse's `load_log`), builds the selected modules' facts for all of
them at once and appends them:

1. The pending set is checkpointed before any write, so the appends that
   follow cannot change it.
2. Per module, closings already in `load_log` for that module are skipped, and
   those that all its tables hold are not built again.
   Several tables are written at once.  Each fact table append leaves out closings the table already holds, so a
   load that stopped between two appends resumes without writing a row twice.
3. After all modules, `load_log(id, module, closed)` records every closing
   and module covered, even those with no rows.
4. The closings are appended to the ledger last.

The number of Spark jobs does not depend on the number of closings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import MODULES, ROUNDING_PAYMENT_ID, ROUNDING_PAYMENT_NAME, LoadConfig
from tillbook.operators import closings as closing_ops
from tillbook.operators import guides, sales, tenders
from tillbook.functions.keys import ntz_literal
from tillbook.operators.assignment import assign_to_closing
from tillbook.plans.staging import run_together, stage
from tillbook.plans.warehouse import REPLACING, Warehouse, new_run_id
from tillbook.sources.readers import Sources, read_ledger
from tillbook.sources.schemas import FACT_SCHEMAS, LANDED_DAY, MODULE_TABLES


class LoadInterrupted(RuntimeError):
    """Raised by a write hook to stop a load between two writes."""


WriteHook = Callable[[str, str], None]


def _is_rounding_row():
    return (F.col("paymentid") == ROUNDING_PAYMENT_ID) & (F.col("name") == ROUNDING_PAYMENT_NAME)


def module_rows(
    module: str, src: Sources, closings_df: DataFrame, cfg: LoadConfig, assigned: DataFrame, staging: str
) -> DataFrame:
    """The rows of the given closings that one module's facts are built from.
    `assigned` holds their (closing, ticket) pairs.  Lines that several tables
    are built from are stored under `staging`."""
    if module == "sales":
        lines = sales.sale_lines(
            closings_df, src.tickets, src.ticketitems, src.measure_units, src.discounts, assigned
        )
        # Tickets repeat the same items.  With the lines of an item side by side, its
        # texts compress well whenever the stored lines are shuffled to build a table.
        return stage(lines.sortWithinPartitions("item", "description"), f"{staging}/sale_lines")
    if module == "payments":
        return tenders.payment_summary(
            closings_df, src.tickets, src.payments, src.paymentmodes, cfg.vat_rate, assigned
        )
    if module == "rounding":
        return tenders.rounding_summary(closings_df, src.tickets, assigned)
    if module == "deposits":
        return tenders.deposits(closings_df, src.tickets, assigned)
    if module == "guides":
        lines = guides.guide_lines(
            closings_df, src.tickets, src.ticketitems, src.sheets, src.dispatchguide, src.delivery_addresses, assigned
        )
        return stage(lines, f"{staging}/guide_lines")
    raise ValueError(f"unknown module {module!r}")


# Tables with nearly as many rows as there are sale lines.  Their lines are dealt
# out by closing id, which begins with the closing time: one shuffle serves both
# the grouping by closing and the day folders of the warehouse.
IN_TIME_ORDER = ("sales_detail", "product_prices")

# Row order of a preview report: store, register and opening time.
REPORT_ORDER = ("localid", "pos", "opened")


def module_facts(module: str, rows: DataFrame, closings_df: DataFrame, cfg: LoadConfig) -> dict[str, DataFrame]:
    """One module's fact tables for the given closings, from its `module_rows`."""
    rate = cfg.vat_rate
    preview = cfg.profile == "preview"
    if module == "sales":
        header = sales.preview_sales_header if preview else sales.sales_header
        # A register closes about once a day, so closings are few beside their
        # lines; joined by a broadcast, they leave the lines where they are.
        few, dealt_by = F.broadcast(closings_df), ()
        if preview:  # Dealt out in report order, the facts are not shuffled again to be sorted.
            dealt_by = REPORT_ORDER
            dealt = rows.join(few.select("id", "opened"), on="id").repartitionByRange(*dealt_by)
        else:
            dealt = rows.repartitionByRange("id")
        return {
            "sales_detail": sales.sales_detail(few, dealt, rate, dealt_by),
            "product_prices": sales.product_prices(few, dealt, rate, dealt_by),
            "sales_header": header(closings_df, rows, rate),
        }
    if module == "guides":
        return {"guide_headers": guides.guide_headers(rows), "guide_details": guides.guide_details(rows, rate)}
    if module == "deposits":
        return {"deposits": rows}
    return {"tenders": tenders.drop_zero_rounding(rows) if preview and module == "rounding" else rows}


def facts_by_table(modules: tuple[str, ...], facts: list[dict[str, DataFrame]]) -> dict[str, list[tuple[str, DataFrame]]]:
    """The (module, rows) pairs that go to each table."""
    tables: dict[str, list[tuple[str, DataFrame]]] = {}
    for module, parts in zip(modules, facts):
        for table, rows in parts.items():
            tables.setdefault(table, []).append((module, rows))
    return tables


def cascade_gates(
    src: Sources, closings_df: DataFrame, cfg: LoadConfig, staging: str, assigned: DataFrame
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Closings each module may run for under the cascade rule: no sale line
    stops every module; no positive payment stops rounding, deposits and
    guides; no deposit stops guides.  Also returns the stored module rows that
    decide it, for the modules to build their facts from."""

    def rows_of(module: str) -> DataFrame:
        rows = module_rows(module, src, closings_df, cfg, assigned, staging)
        return rows if module == "sales" else stage(rows, f"{staging}/{module}")

    deciding = ("sales", "payments", "deposits")
    rows = dict(zip(deciding, run_together(src.spark, [partial(rows_of, m) for m in deciding], cfg.writers)))
    with_sales = rows["sales"].where(F.col("documenttype") == sales.SALE).select("id").distinct()
    s = stage(with_sales, f"{staging}/gate_sales")
    sp = stage(s.join(rows["payments"], on="id", how="left_semi"), f"{staging}/gate_payments")
    spd = stage(sp.join(rows["deposits"], on="id", how="left_semi"), f"{staging}/gate_deposits")
    return {"sales": s, "payments": s, "rounding": sp, "deposits": sp, "guides": spd}, rows


def _ids_in(warehouse: Warehouse, table: str, module: str, days: tuple | None = None) -> DataFrame:
    """Closing ids that `module` already wrote to `table` (on `days`)."""
    rows = warehouse.table(table, days)
    if table == "tenders":
        rows = rows.where(_is_rounding_row() if module == "rounding" else ~_is_rounding_row())
    return rows.select("id").distinct()


# Tables keyed by ticket, whose rows lie on the day of their ticket.
TICKET_TABLES: tuple[str, ...] = ("tickets", "ticketitems", "discounts", "payments", "sheets", "dispatchguide")


# Days between two closings below which their tickets are read in one stretch.
READ_GAP = dt.timedelta(days=7)


def closing_days(closings_df: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """The distinct (opened day, closed day) of a set of closings: a few per
    calendar day, however many closings there are."""
    days = closings_df.select(F.to_date("opened").alias("lo"), F.to_date("closed").alias("hi")).dropna().distinct()
    return sorted((r["lo"], r["hi"]) for r in days.collect())


def _stretches(days: list[tuple[dt.date, dt.date]]) -> list[tuple[dt.date, dt.date]]:
    """Sorted day ranges, those that overlap or nearly touch joined."""
    out: list[tuple[dt.date, dt.date]] = []
    for lo, hi in days:
        if out and lo - out[-1][1] <= READ_GAP:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def within_closing_days(
    src: Sources, closings_df: DataFrame, days: list[tuple[dt.date, dt.date]] | None = None
) -> Sources:
    """The sources with every ticket table limited to the calendar days the
    given closings span.  The days are literals, so they reach the Parquet scan
    (row-group statistics, day partitions): an incremental load reads the days
    it loads, and one old closing adds its own days, not all those since."""
    wanted = landed = F.lit(False)
    for lo, hi in _stretches(closing_days(closings_df) if days is None else days):
        day = (F.col("opendate") >= ntz_literal(lo)) & (F.col("opendate") < ntz_literal(hi + dt.timedelta(days=1)))
        wanted = wanted | day
        landed = landed | F.col(LANDED_DAY).between(F.lit(lo), F.lit(hi))

    def limited(table: DataFrame) -> DataFrame:
        # Tables landed by day have it as a partition column, whose other folders are not read.
        return table.where(wanted & landed).drop(LANDED_DAY) if LANDED_DAY in table.columns else table.where(wanted)

    return src.with_tables(**{name: limited(src.table(name)) for name in TICKET_TABLES})


def ledger_ids(src: Sources, warehouse: Warehouse) -> DataFrame:
    """Closing ids already loaded: the source ledger and the warehouse's own."""
    source = src.loaded_closings.select("id")
    own = warehouse.table("closings").select("id")
    return source.unionByName(own).where(F.col("id").isNotNull()).distinct()


@dataclass
class LoadResult:
    run_id: str
    pending: DataFrame
    modules_run: DataFrame
    warehouse: Warehouse

    def appended(self, table: str) -> DataFrame:
        """The rows this load appended to `table`."""
        return self.warehouse.rows_of_run(table, self.run_id)

    def counts(self) -> DataFrame:
        """Rows this load appended, per table (fact tables, ledger, log)."""
        parts = [
            self.appended(table).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), "rows"
            )
            for table in (*FACT_SCHEMAS, "load_log", "closings")
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def run_load(
    src: Sources,
    warehouse: Warehouse,
    cfg: LoadConfig | None = None,
    after_write: WriteHook | None = None,
    only: DataFrame | None = None,
) -> LoadResult:
    """Append the facts of every pending closing to the warehouse, or of those
    whose `id` is in `only`.

    `after_write(table, run_id)` is called after each append, from the thread
    that made it; raising from it stops the load once the appends under way
    have ended (used to rehearse recovery).  Returns the pending
    closings and the (id, module) pairs this run covered.
    """
    cfg = cfg or LoadConfig()
    run_id = new_run_id()
    hook = after_write or (lambda table, run: None)

    found = closing_ops.closings(src.totals, cfg)
    if only is not None:
        found = found.join(only, on="id", how="left_semi")
    # Facts of the closings in scope sit in these day partitions only.
    scope_days = (cfg.first_day, cfg.last_day) if cfg.first_day and cfg.last_day else None
    # A closing is pending for a module until load_log records it; closings
    # of the source ledger were loaded whole by an earlier system.
    logged = warehouse.table("load_log", scope_days).where(F.col("module").isin(*cfg.modules))
    complete = logged.groupBy("id").agg(F.count_distinct("module").alias("_modules")).where(
        F.col("_modules") == len(cfg.modules)
    )
    # Complete means logged for every module and present in the ledger, so a
    # run stopped between its log and ledger appends still gets its ledger rows.
    complete = complete.join(warehouse.table("closings", scope_days).select("id"), on="id", how="left_semi")
    source_ledger = read_ledger(src.loaded_closings, cfg.first_day, cfg.last_day)
    pending = (
        found.join(source_ledger.select("id").where(F.col("id").isNotNull()), on="id", how="left_anti")
        .join(complete.select("id"), on="id", how="left_anti")
    )
    # Materialise the pending set: later appends to the ledger and the log
    # must not change it.
    staging = warehouse.staging_folder(run_id)
    pending = stage(pending, f"{staging}/pending")
    spans = closing_days(pending)
    if not spans:
        return LoadResult(run_id, pending, pending.select("id", F.lit("").alias("module")), warehouse)
    closed_days = [closed for _, closed in spans]
    days = (min(closed_days), max(closed_days))
    src = within_closing_days(src, pending, spans)
    # One interval join of all tickets to the pending closings, shared by
    # every module instead of one join per module.
    assigned = stage(assign_to_closing(pending, src.tickets), f"{staging}/assigned")
    gates, known = cascade_gates(src, pending, cfg, staging, assigned) if cfg.cascade_skip else ({}, {})

    ran: list[DataFrame] = []
    settled: list[DataFrame] = []

    def unsettled(module: str) -> DataFrame:
        done = warehouse.table("load_log", days).where(F.col("module") == module).select("id")
        return pending.join(done, on="id", how="left_anti")

    def prepare(module: str) -> tuple[DataFrame, dict[str, DataFrame]]:
        todo = unsettled(module)
        if module in gates:
            todo = todo.join(gates[module], on="id", how="left_semi")
        todo = lacking = stage(todo, f"{staging}/todo_{module}")
        # After a stop, closings that all tables of the module hold already are not built again.
        held = reduce(
            lambda ids, table: ids.join(_ids_in(warehouse, table, module, days), on="id", how="left_semi"),
            MODULE_TABLES[module], todo.select("id"),
        )
        resumed = not held.isEmpty()
        if resumed:
            lacking = stage(todo.join(held, on="id", how="left_anti"), f"{staging}/lacking_{module}")
        if module in known:
            rows = known[module].join(lacking.select("id"), on="id", how="left_semi")
        else:
            pairs = assigned.join(lacking.select("id"), on="id", how="left_semi")
            if resumed:  # Stored, the few tickets left are known to be few when their lines are looked up.
                pairs = stage(pairs, f"{staging}/assigned_{module}")
            rows = module_rows(module, src, lacking, cfg, pairs, staging)
        return todo, module_facts(module, rows, lacking, cfg)

    prepared = run_together(src.spark, [partial(prepare, m) for m in cfg.modules], cfg.writers)
    for module, (todo, _) in zip(cfg.modules, prepared):
        # A closing that the cascade rule keeps from a module is settled for it too.
        settled.append(unsettled(module).select("id", F.lit(module).alias("module"), "closed"))
        ran.append(todo.select("id", F.lit(module).alias("module"), "closed"))

    def write(table: str, parts: list[tuple[str, DataFrame]]) -> None:
        # Appends to one table follow each other: their commits would disturb one another.
        for module, rows in parts:
            new_rows = rows.join(_ids_in(warehouse, table, module, days), on="id", how="left_anti")
            warehouse.append(table, new_rows, run_id, table in IN_TIME_ORDER)
            hook(table, run_id)

    tables = facts_by_table(cfg.modules, [facts for _, facts in prepared])
    run_together(src.spark, [partial(write, *item) for item in tables.items()], cfg.writers)

    # One log append for all modules of the run.  Should the run stop before
    # it, the restart recomputes those modules and every fact append above
    # skips the closings its table already holds, so nothing is written twice.
    modules_run = reduce(DataFrame.unionByName, ran)
    warehouse.append("load_log", reduce(DataFrame.unionByName, settled), run_id)
    hook("load_log", run_id)

    # Every pending closing has now gone through every selected module.
    ledger_new = pending.join(warehouse.table("closings", days).select("id"), on="id", how="left_anti")
    warehouse.append("closings", ledger_new, run_id)
    hook("closings", run_id)

    return LoadResult(run_id, pending, modules_run.select("id", "module"), warehouse)


def run_audit(src: Sources, warehouse: Warehouse | None = None, cfg: LoadConfig | None = None) -> DataFrame:
    """Closings found, already loaded and still pending for a load's scope."""
    cfg = cfg or LoadConfig()
    found = closing_ops.closings(src.totals, cfg)
    ledger = src.loaded_closings.select("id")
    if warehouse is not None:
        ledger = ledger_ids(src, warehouse)
    return closing_ops.load_audit(found, ledger)


def upsert_closings(
    src: Sources,
    warehouse: Warehouse,
    ids: DataFrame,
    cfg: LoadConfig | None = None,
    after_write: WriteHook | None = None,
) -> DataFrame:
    """Recompute the seven fact tables for the given closing ids and make the
    new rows current, replacing (not duplicating) their earlier facts.  Until
    the last write, which records all replacements, readers see the earlier ones.

    Returns one row per id and table with the rows the table now holds.
    """
    cfg = cfg or LoadConfig()
    run_id = new_run_id() + REPLACING
    hook = after_write or (lambda table, run: None)
    found = closing_ops.closings(src.totals, LoadConfig(vat_rate=cfg.vat_rate))
    staging = warehouse.staging_folder(run_id)
    targets = stage(found.join(ids.select("id").distinct(), on="id", how="left_semi"), f"{staging}/targets")
    src = within_closing_days(src, targets)
    assigned = stage(assign_to_closing(targets, src.tickets), f"{staging}/assigned")

    def prepare(module: str) -> dict[str, DataFrame]:
        return module_facts(module, module_rows(module, src, targets, cfg, assigned, staging), targets, cfg)

    def write(table: str, parts: list[tuple[str, DataFrame]]) -> None:
        for _, rows in parts:
            warehouse.append(table, rows, run_id, table in IN_TIME_ORDER)
            hook(table, run_id)

    tables = facts_by_table(MODULES, run_together(src.spark, [partial(prepare, m) for m in MODULES], cfg.writers))
    run_together(src.spark, [partial(write, *item) for item in tables.items()], cfg.writers)
    tables_written = list(tables)
    warehouse.record_replacements(targets, tables_written, run_id)
    counts = None
    for table in tables_written:
        per_id = warehouse.table(table).join(targets.select("id"), on="id", how="left_semi").groupBy("id").agg(
            F.count(F.lit(1)).alias("rows")
        )
        part = targets.select("id").join(per_id, on="id", how="left").select(
            "id", F.lit(table).alias("table_name"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
        )
        counts = part if counts is None else counts.unionByName(part)
    in_ledger = warehouse.table("closings").select("id")
    warehouse.append("closings", targets.join(in_ledger, on="id", how="left_anti").join(
        src.loaded_closings.select("id"), on="id", how="left_anti"), run_id)
    return counts


# Reference SQL (DuckDB dialect) for loads into a fresh warehouse whose ledger
# starts as loaded_closings: what each load appends.
def _load_sql_parts():
    from tillbook.operators.closings import CLOSINGS_SQL, PENDING_CLOSINGS_SQL
    from tillbook.operators.guides import GUIDE_DETAILS_SQL, GUIDE_HEADERS_SQL
    from tillbook.operators.sales import PRODUCT_PRICES_SQL, SALE_LINES_SQL, SALES_DETAIL_SQL, SALES_HEADER_SQL
    from tillbook.operators.tenders import DEPOSITS_SQL, PAYMENT_SUMMARY_SQL, ROUNDING_SUMMARY_SQL

    return {
        "closings": CLOSINGS_SQL, "pending": PENDING_CLOSINGS_SQL, "sale_lines": SALE_LINES_SQL,
        "sales_header": SALES_HEADER_SQL, "sales_detail": SALES_DETAIL_SQL, "product_prices": PRODUCT_PRICES_SQL,
        "payments": PAYMENT_SUMMARY_SQL, "rounding": ROUNDING_SUMMARY_SQL, "deposits": DEPOSITS_SQL,
        "guide_headers": GUIDE_HEADERS_SQL, "guide_details": GUIDE_DETAILS_SQL,
    }


_SQL = _load_sql_parts()


def _pending_rows(fact_sql: str) -> str:
    return f"SELECT * FROM ({fact_sql}) f WHERE f.id IN (SELECT id FROM ({_SQL['pending']}))"


CLOSING_INCREMENTAL_LOAD_SQL = _SQL["pending"]
SALES_MODULE_LOAD_SQL = _pending_rows(_SQL["sales_header"])
PAYMENTS_MODULE_LOAD_SQL = _pending_rows(_SQL["payments"])
ROUNDING_MODULE_LOAD_SQL = _pending_rows(_SQL["rounding"])
DEPOSITS_MODULE_LOAD_SQL = _pending_rows(_SQL["deposits"])
GUIDES_MODULE_LOAD_SQL = _pending_rows(_SQL["guide_headers"])

LOAD_RETRY_AFTER_FAILURE_SQL = "\nUNION ALL\n".join(
    f"SELECT id, '{m}' AS module, closed FROM ({_SQL['pending']})" for m in MODULES
)

CASCADE_SKIP_LOAD_SQL = f"""
WITH s AS (SELECT DISTINCT id FROM ({_SQL['sale_lines']})
           WHERE documenttype = 'sale' AND id IN (SELECT id FROM ({_SQL['pending']}))),
pay AS (SELECT DISTINCT id FROM ({_SQL['payments']})),
dep AS (SELECT DISTINCT id FROM ({_SQL['deposits']}))
SELECT id, 'sales' AS module FROM s
UNION ALL SELECT id, 'payments' FROM s
UNION ALL SELECT id, 'rounding' FROM s WHERE id IN (SELECT id FROM pay)
UNION ALL SELECT id, 'deposits' FROM s WHERE id IN (SELECT id FROM pay)
UNION ALL SELECT id, 'guides' FROM s WHERE id IN (SELECT id FROM pay) AND id IN (SELECT id FROM dep)
"""

_FACT_SQL = {
    "sales_header": _SQL["sales_header"], "sales_detail": _SQL["sales_detail"],
    "product_prices": _SQL["product_prices"],
    "tenders": f"SELECT * FROM ({_SQL['payments']}) UNION ALL SELECT * FROM ({_SQL['rounding']})",
    "deposits": _SQL["deposits"], "guide_headers": _SQL["guide_headers"], "guide_details": _SQL["guide_details"],
}

CLOSING_FACT_UPSERT_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM loaded_closings WHERE id IN (SELECT id FROM ({_SQL['closings']})))
""" + "\nUNION ALL\n".join(
    f"SELECT ids.id, '{t}' AS table_name, count(f.id) AS rows "
    f"FROM ids LEFT JOIN ({sql}) f ON f.id = ids.id GROUP BY ids.id"
    for t, sql in _FACT_SQL.items()
)
