"""Item master data and demand, derived from ticket lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import day_key
from tillbook.operators.assignment import filter_documents
from tillbook.operators.closings import scope_registers
from tillbook.operators.sales import INVOICE, RECEIPT, SALE
from tillbook.sources.schemas import TICKET_KEY

HORIZON = 7
#: Ways to weigh history, tried on past weeks: days after which demand counts half
#: (0: all days alike), and days that the rate expected from the item's and the
#: store's totals counts for.
WEIGHINGS = tuple((half_life, prior) for half_life in (0, 56, 21) for prior in (0, 7, 28, 112))
TRIALS = 3
LEAST_HISTORY = 28


def item_dimension(items: DataFrame) -> DataFrame:
    """Each item's description and measure, and the days on which it held.

    A day's version is the one on most of its lines, ties to the lower description,
    then measure.  Neighbouring days with one version form a period; it ends on the
    day before the next one, and the last one is open."""
    rows = items.select("item", "description", "measure", day_key("opendate").alias("day")).dropna()
    counted = rows.groupBy("item", "day", "description", "measure").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), "description", "measure")).alias("best")
    daily = counted.groupBy("item", "day").agg(best).select("item", "day", "best.description", "best.measure")
    by_day = Window.partitionBy("item").orderBy("day")
    version = F.struct("description", "measure")
    starts = daily.withColumn("before", F.lag(version).over(by_day)).where(~version.eqNullSafe(F.col("before")))
    return starts.select(
        "item", "description", "measure", F.col("day").alias("validfrom"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("validto"),
    )


ITEM_DIMENSION_SQL = """
WITH n AS (SELECT item, CAST(opendate AS DATE) AS day, description, measure, count(*) AS n FROM ticketitems
           WHERE item IS NOT NULL AND description IS NOT NULL AND measure IS NOT NULL GROUP BY ALL),
d AS (SELECT *, row_number() OVER (PARTITION BY item, day ORDER BY n DESC, description, measure) AS place FROM n),
b AS (SELECT item, day, description, measure, lag(description) OVER w AS d0, lag(measure) OVER w AS m0
      FROM d WHERE place = 1 WINDOW w AS (PARTITION BY item ORDER BY day)),
s AS (SELECT * FROM b WHERE d0 IS NULL OR d0 <> description OR m0 <> measure)
SELECT item, description, measure, day AS validfrom,
       CAST(lead(day) OVER (PARTITION BY item ORDER BY day) - INTERVAL 1 DAY AS DATE) AS validto FROM s
"""


def daily_demand(tickets: DataFrame, items: DataFrame) -> DataFrame:
    """Units of each item that a shop sold by day, over receipts and invoices."""
    sold = filter_documents(scope_registers(tickets), (SALE,), (RECEIPT, INVOICE)).select(*TICKET_KEY).distinct()
    lines = items.where("item is not null").select(*TICKET_KEY, "item", "umsignedquantity")
    return lines.join(sold, on=list(TICKET_KEY)).groupBy("localid", "item", day_key("opendate").alias("day")).agg(
        F.sum("umsignedquantity").cast("double").alias("units")
    )


def _rates(demand: DataFrame, first, last) -> DataFrame:
    """Expected units in `HORIZON` days after `last` by each of `WEIGHINGS`, as an array.

    Demand is rare for most items, so its mean over all days, with and without
    sales, is drawn towards the rate at which the store would sell the item if it had
    the same share in every store."""
    age = F.datediff(F.lit(last), "day")
    days = (last - first).days + 1
    halves = sorted({half for half, _ in WEIGHINGS})
    past = demand.where(F.col("day") <= F.lit(last))
    sums = past.groupBy("localid", "item").agg(
        *(F.sum(F.col("units") * (F.pow(F.lit(0.5), age / half) if half else F.lit(1.0))).alias(f"s{half}") for half in halves)
    )
    names = [f"s{half}" for half in halves]
    by_item = sums.groupBy("item").agg(*(F.sum(n).alias(f"item_{n}") for n in names))
    by_store = sums.groupBy("localid").agg(*(F.sum(n).alias(f"store_{n}") for n in names))
    overall = by_store.agg(*(F.sum(f"store_{n}").alias(n) for n in names)).first()
    rates = []
    for half, prior in WEIGHINGS:
        weight = sum(0.5 ** (d / half) for d in range(days)) if half else float(days)
        alike = F.col(f"item_s{half}") * F.col(f"store_s{half}") / ((overall[f"s{half}"] or 1.0) * weight)
        rates.append(F.greatest(F.lit(0.0), HORIZON * (F.col(f"s{half}") + prior * alike) / (weight + prior)))
    return sums.join(by_item, on="item").join(by_store, on="localid").select("localid", "item", F.array(*rates).alias("rates"))


def item_demand_forecast(demand: DataFrame) -> DataFrame:
    """Units of each item that each store will sell in the `HORIZON` days after the
    last day of `demand` (see `daily_demand`), which is read several times.

    Past weeks are forecast from the days before them by every weighing of history,
    and the one with the smallest squared errors is used.  With less history than a
    trial needs, that is the plain mean.  Forecasts are never negative."""
    span = demand.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["first"] is None:
        return demand.select("localid", "item", F.lit(0.0).alias("expected_units"))
    errors = [0.0] * len(WEIGHINGS)
    for trial in range(1, TRIALS + 1):
        cut = span["last"] - dt.timedelta(days=HORIZON * trial)
        if (cut - span["first"]).days + 1 < LEAST_HISTORY:
            break
        week = demand.where((F.col("day") > F.lit(cut)) & (F.col("day") <= F.lit(cut + dt.timedelta(days=HORIZON))))
        sold = week.groupBy("localid", "item").agg(F.sum("units").alias("sold"))
        tried = _rates(demand, span["first"], cut).join(sold, on=["localid", "item"], how="left").na.fill(0.0, ["sold"])
        found = tried.agg(*(
            F.sum(F.pow(F.col("rates")[i] - F.col("sold"), F.lit(2))).alias(f"e{i}") for i in range(len(WEIGHINGS))
        )).first()
        errors = [e + (new or 0.0) for e, new in zip(errors, found)]
    best = errors.index(min(errors))
    return _rates(demand, span["first"], span["last"]).select("localid", "item", F.col("rates")[best].alias("expected_units"))
