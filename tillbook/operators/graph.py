"""Reachability over the directed graph of goods transfers between sites.

Breadth-first search with DataFrame joins: each round extends the frontier of
newly reached (source, target) pairs by one edge and keeps only pairs not
reached before, so `hops` is the fewest edges.  The number of rounds is
bounded by the longest shortest path; each round's frontier is checkpointed
to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.guides import TRANSFER_PATENTS


def transfer_edges(guide_lines_df: DataFrame) -> DataFrame:
    """Distinct edges from origin store to destination site of transfers."""
    return (
        guide_lines_df.where(
            F.col("patent").isin(*TRANSFER_PATENTS)
            & (F.col("localiddestino") != 0)
            & (F.col("localiddestino") != F.col("localid"))
        )
        .select(F.col("localid").alias("src"), F.col("localiddestino").alias("dst"))
        .distinct()
    )


def reachability(edges: DataFrame) -> DataFrame:
    """(source, target, hops) for every pair joined by a directed path."""
    edges = edges.select("src", "dst").distinct().checkpoint(eager=True)
    reached = edges.where(F.col("src") != F.col("dst")).select(
        F.col("src").alias("source"), F.col("dst").alias("target"), F.lit(1).alias("hops")
    ).checkpoint(eager=True)
    frontier = reached
    hops = 1
    while True:
        step = (
            frontier.join(edges, frontier["target"] == edges["src"])
            .select(F.col("source"), F.col("dst").alias("target"))
            .where(F.col("source") != F.col("target"))
            .distinct()
        )
        new = step.join(reached.select("source", "target"), on=["source", "target"], how="left_anti")
        hops += 1
        new = new.withColumn("hops", F.lit(hops)).checkpoint(eager=True)
        if new.isEmpty():
            break
        reached = reached.unionByName(new).checkpoint(eager=True)
        frontier = new
    return reached.select("source", "target", F.col("hops").cast("int").alias("hops"))
