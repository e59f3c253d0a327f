"""Approximate statistics computed in one pass with mergeable sketches.

Distinct counts use HyperLogLog++ and quantiles use Spark's quantile
summaries; both aggregate partially on every partition and merge, so a store
holding a large share of the lines does not hold up a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.vat import money
from tillbook.operators.analytics import distinct_tickets
from tillbook.operators.sales import SALE
from tillbook.sources.schemas import TICKET_KEY

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_items_by_store(items: DataFrame) -> DataFrame:
    """Per store: exact line count and estimated distinct items."""
    rows = items.where(F.col("item").isNotNull())
    return rows.groupBy("localid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("item", rsd=DISTINCT_RSD).cast("double").alias("distinct_items"),
    )


def approx_ticket_amount_quantiles(tickets: DataFrame, items: DataFrame) -> DataFrame:
    """Per store: number of sale tickets with lines and the approximate
    median, 90th and 99th percentile of their totals."""
    sales = distinct_tickets(tickets.where(F.col("documenttype") == SALE)).select(*TICKET_KEY)
    totals = items.groupBy(*TICKET_KEY).agg(
        F.coalesce(F.sum("signednationalamount"), F.lit(0)).alias("total")
    )
    per_ticket = totals.join(sales, on=list(TICKET_KEY), how="left_semi")
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = per_ticket.groupBy("localid").agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q"))
    return grouped.select(
        "localid", "tickets",
        money(F.col("_q")[0]).alias("p50"),
        money(F.col("_q")[1]).alias("p90"),
        money(F.col("_q")[2]).alias("p99"),
    )


def heavy_hitter_items(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items making up at least `min_share` of a store's ticket lines.

    Counts are aggregated map-side per (store, item) before any shuffle, so a
    hot item (such as the carry bag) costs one partial row per partition; the
    share reported is exact.
    """
    rows = items.where(F.col("item").isNotNull())
    per_item = rows.groupBy("localid", "item").agg(F.count(F.lit(1)).alias("_n"))
    per_store = per_item.groupBy("localid").agg(F.sum("_n").alias("_total"))
    share = (F.col("_n") / F.col("_total")).cast("double")
    return (
        per_item.join(per_store, on="localid")
        .where(share >= F.lit(min_share))
        .select("localid", "item", share.alias("share"))
    )


# Reference SQL (DuckDB dialect): the exact shares, which this job reports.
HEAVY_HITTER_ITEMS_SQL = """
WITH c AS (SELECT localid, item, count(*) AS n FROM ticketitems WHERE item IS NOT NULL GROUP BY 1, 2),
t AS (SELECT localid, SUM(n) AS total FROM c GROUP BY 1)
SELECT c.localid, c.item, CAST(c.n AS DOUBLE) / t.total AS share
FROM c JOIN t ON t.localid = c.localid WHERE CAST(c.n AS DOUBLE) / t.total >= 0.01
"""
