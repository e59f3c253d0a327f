"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of the mix, but no source is repeated more
than a given number of times.  What a clamped source leaves over goes to the
others by weight, until none is above its cap.  Documents are then taken whole:
each one as many times as its source is repeated in full, and a seeded draw of
documents once more, until the source's target is reached.

Sources stay in tables, however many there are; only sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.plans.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SEED = 17
#: Slots of the seeded draw in each source.  A source's target is met to half
#: of what its fullest slots hold, about one part in 30,000 for large sources.
SLOTS = 1 << 14


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def equal_weights(place: Column) -> Column:
    return F.lit(1)


def number_rows(rows: DataFrame, order: Column, folder: str) -> DataFrame:
    """`rows` with `place`, their number from 0 in an order without ties.

    They are sorted over all partitions and kept in `folder`; the driver gets one
    count per partition."""
    placed = stage(rows.orderBy(order).withColumn("place", F.monotonically_increasing_id()), folder)
    part = F.shiftright("place", 33)
    counts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    before, offsets = 0, []
    for row in counts:
        offsets.append((row["part"], before - (row["part"] << 33)))
        before += row["n"]
    known = placed.sparkSession.createDataFrame(offsets, "part long, offset long")
    return placed.withColumn("part", part).join(known, "part").withColumn("place", F.col("place") + F.col("offset")).drop("part", "offset")


def water_fill(sources: DataFrame, total: float | None = None, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """`sources` (size, weight) with `target`: the weight's share of `total`, by
    default of all sizes, but at most `max_epochs` times the size.

    Sources above their caps are clamped and the rest is shared again, until none is
    above; if all are at their caps, the rest of `total` stays unused.  Empty sources
    and those without a positive weight get 0."""
    usable = (F.col("size") > 0) & (F.col("weight") > 0)
    cap = F.col("size") * max_epochs
    level, clamped = 0.0, -1
    while True:
        full = usable & (F.col("weight") * F.lit(level) > cap)
        found = sources.agg(
            F.sum("size").alias("all"), F.count(F.when(full, 1)).alias("full"), F.sum(F.when(full, cap)).alias("used"),
            F.sum(F.when(usable & ~full, F.col("weight"))).alias("free"),
        ).first()
        if found["full"] == clamped:
            break
        clamped = found["full"]
        if not found["free"]:
            level = float("inf")
            break
        level = ((found["all"] if total is None else total) - (found["used"] or 0)) / float(found["free"])
    share = F.least(F.col("weight") * F.lit(level), cap.cast("double"))
    return sources.withColumn("target", F.when(usable, share).otherwise(0.0))


def mix_sources(
    docs: DataFrame, folder: str, weigh: Callable[[Column], Column] = equal_weights, total: float | None = None,
    max_epochs: int = MAX_EPOCHS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", size: Column | None = None,
) -> DataFrame:
    """`docs` with the mix's decisions: `size` (words), `source_size`, `target`
    (words of its source in the mix), `times` and `taken` (`times` * `size`).

    `weigh` turns a source's place, by code point from 0 and null last, into its
    weight; `total` words are shared, by default as many as `docs` has.  `size` may
    give each row's size if it is known already.  A null source is a source of its
    own; null texts have size 0.  The draw hashes id and seed: reruns agree, and rows
    with one id are taken alike.  All rows and columns stay; columns of these names
    are replaced.  `folder` must be new and shared; sums per source are kept there."""
    names = ("size", "source_size", "target", "times", "taken")
    kept = [c for c in docs.columns if c not in names]
    sized = docs.select(
        F.struct(*kept).alias("row"), F.col(source_col).alias("source"),
        (count_words(F.col(text_col)) if size is None else size).alias("size"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(SLOTS)).alias("slot"),
    )
    slots = stage(sized.groupBy("source", "slot").agg(F.sum("size").alias("size")), f"{folder}/slots")
    sources = number_rows(
        slots.groupBy("source").agg(F.sum("size").alias("size")), F.asc_nulls_last("source"), f"{folder}/sources"
    ).withColumn("weight", weigh(F.col("place")))
    filled = water_fill(sources, total, max_epochs).select(
        F.col("source").alias("mixed"), F.col("size").alias("source_size"), "target",
        F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).alias("whole"),
    )
    plan = stage(_with_cuts(filled, slots), f"{folder}/plan")
    times = F.col("whole") + F.when(F.col("slot") < F.col("cut"), 1).otherwise(0)
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("mixed")), "left")
        .withColumn("times", times.cast("long"))
        .select("row.*", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken"))
    )


def _with_cuts(filled: DataFrame, slots: DataFrame) -> DataFrame:
    """Per source also `cut`, the slot at which the draw of one more repetition
    ends: the words drawn then come nearest to the rest of the target."""
    running = Window.partitionBy("source").orderBy("slot")
    reached = slots.withColumn("reached", F.sum("size").over(running)).drop("size")
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    none = F.struct(F.abs(rest).alias("off"), F.lit(0).cast("long").alias("cut"))
    best = F.min(F.struct(F.abs(F.col("reached") - rest).alias("off"), (F.col("slot") + 1).cast("long").alias("cut")))
    return (
        filled.join(reached, F.col("source").eqNullSafe(F.col("mixed")))
        .groupBy("mixed", "source_size", "target", "whole").agg(best.alias("best"))
        .withColumn("cut", F.least(none, F.col("best"))["cut"]).drop("best")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of `mix_sources` as many times as it is taken."""
    copies = mixed.where("times > 0").select(F.struct(*mixed.columns).alias("row"), F.explode(F.sequence(F.lit(1), F.col("times"))))
    return copies.select("row.*")
