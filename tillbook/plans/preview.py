"""Preview report: every closing of a scope, ignoring the ledger.

The report has the same facts as a load with two differences: the sales
header has a row for every closing (zero-filled when it has no sale), and a
closing's rounding rows are left out when they sum to zero.  Nothing is
written to the warehouse; the seven datasets are written to a report folder,
one sub-folder each, skipping empty ones.
"""

from __future__ import annotations

import os
from dataclasses import replace
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tillbook.config import LoadConfig
from tillbook.operators import closings as closing_ops
from tillbook.operators.assignment import assign_to_closing
from tillbook.plans.load import REPORT_ORDER, facts_by_table, module_facts, module_rows, within_closing_days
from tillbook.plans.staging import run_together, stage
from tillbook.plans.warehouse import new_run_id, shared_folder
from tillbook.sources.readers import Sources

# Report datasets in workbook order, and the fact table each comes from.
REPORT_DATASETS: tuple[tuple[str, str], ...] = (
    ("header", "sales_header"),
    ("detail", "sales_detail"),
    ("prices", "product_prices"),
    ("tenders", "tenders"),
    ("deposits", "deposits"),
    ("guide_headers", "guide_headers"),
    ("guide_details", "guide_details"),
)


def run_preview(src: Sources, cfg: LoadConfig | None = None, staging: str | None = None) -> dict[str, DataFrame]:
    """The seven report datasets of a scope, as DataFrames (nothing written
    but inputs they share, staged under `staging`, by default a new folder
    under spark.checkpoint.dir)."""
    cfg = replace(cfg or LoadConfig(), profile="preview")
    staging = staging or os.path.join(shared_folder(src.spark), f"preview-staging-{new_run_id()}")
    found = stage(closing_ops.closings(src.totals, cfg), os.path.join(staging, "closings"))
    src = within_closing_days(src, found)
    assigned = stage(assign_to_closing(found, src.tickets), os.path.join(staging, "assigned"))

    def prepare(module: str) -> dict[str, DataFrame]:
        return module_facts(module, module_rows(module, src, found, cfg, assigned, staging), found, cfg)

    tables = facts_by_table(cfg.modules, run_together(src.spark, [partial(prepare, m) for m in cfg.modules], cfg.writers))
    return {
        name: reduce(DataFrame.unionByName, [rows for _, rows in tables[table]])
        for name, table in REPORT_DATASETS if table in tables
    }


def order_closings(df: DataFrame) -> DataFrame:
    """Report row order: store, register, opening time (a distributed sort,
    applied only when writing)."""
    return df.orderBy(*REPORT_ORDER)


def export_report(
    frames: dict[str, DataFrame], folder: str, fmt: str = "parquet", writers: int = LoadConfig.writers
) -> list[str]:
    """Write each non-empty dataset to `<folder>/<name>`, `writers` at once;
    returns the names written.  Rows are ordered by store, register and opening time."""

    def export(name: str, df: DataFrame) -> bool:
        # Looking for rows, sampling for the sort and writing each read the rows.
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if df.isEmpty():
                return False
            writer = order_closings(df).write.mode("errorifexists").option("header", "true")
            writer.format(fmt).save(os.path.join(folder, name))
            return True
        finally:
            df.unpersist()

    if not frames:
        return []
    spark = next(iter(frames.values())).sparkSession
    written = run_together(spark, [partial(export, *item) for item in frames.items()], writers)
    return [name for name, done in zip(frames, written) if done]


# Reference SQL (DuckDB dialect) for the report's header dataset: one row per
# closing, zero-filled without sales.
def _preview_sql_parts():
    from tillbook.operators.closings import CLOSINGS_SQL
    from tillbook.operators.sales import CLOSING_KEY_SQL, SALE_LINES_SQL

    return CLOSINGS_SQL, SALE_LINES_SQL, CLOSING_KEY_SQL


_CLOSINGS, _SALE_LINES, _CK = _preview_sql_parts()

CLOSING_PREVIEW_REPORT_SQL = f"""
WITH sl AS ({_SALE_LINES}), c AS ({_CLOSINGS}),
h AS (SELECT id,
        SUM(discountamount) FILTER (WHERE documenttype = 'sale') AS ds,
        SUM(discountamount) FILTER (WHERE documenttype = 'sale-cancel') AS dc,
        SUM(amount - discountamount) FILTER (WHERE documenttype = 'sale' AND invoicetype = 'TEL') AS gb,
        SUM(amount - discountamount) FILTER (WHERE documenttype = 'sale' AND invoicetype = 'ICAE') AS gf
      FROM sl GROUP BY id),
v AS (SELECT c.id, COALESCE(ds, 0) AS ds, COALESCE(dc, 0) AS dc, COALESCE(gb, 0) AS gb, COALESCE(gf, 0) AS gf
      FROM c LEFT JOIN h ON h.id = c.id),
w AS (SELECT *, gb + gf AS gt, CAST(ROUND(gb / 1.19, 3) AS DECIMAL(18,3)) AS nb,
             CAST(ROUND(gf / 1.19, 3) AS DECIMAL(18,3)) AS nf,
             CAST(ROUND((gb + gf) / 1.19, 3) AS DECIMAL(18,3)) AS nt FROM v)
SELECT {_CK}, ds AS discountamountsale, dc AS discountamountsalecancel,
       gb AS grossamountboleta, gb - nb AS taxamountboleta, nb AS netamountboleta,
       gf AS grossamountfactura, gf - nf AS taxamountfactura, nf AS netamountfactura,
       gt AS grossamounttotal, gt - nt AS taxamounttotal, nt AS netamounttotal,
       '0' AS sendstate, '0' AS sendresponse
FROM w JOIN c ON c.id = w.id
"""
