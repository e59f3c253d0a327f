"""Queries without reference SQL, checked against brute force in pandas."""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
import pytest

from tests.conftest import data_dir
from tillbook import jobs

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SCALE)


def _pd(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").toPandas()


def test_item_pair_affinity_brute_force(spark, folder):
    tickets = _pd(spark, folder, "tickets")
    items = _pd(spark, folder, "ticketitems")
    key = ["opendate", "localid", "pos", "ticketnumber"]
    sales = tickets[tickets.documenttype == "sale"][key].drop_duplicates()
    lines = items[items.item.notna() & (items.umsignedquantity > 0)].merge(sales, on=key)
    baskets = lines.groupby(key)["item"].apply(lambda s: sorted(set(s)))
    n = len(baskets)
    count = defaultdict(int)
    together = defaultdict(int)
    for basket in baskets:
        for i, a in enumerate(basket):
            count[a] += 1
            for b in basket[i + 1:]:
                together[(a, b)] += 1
    want = {k: v for k, v in together.items() if v >= 50}
    got = {(r["item_a"], r["item_b"]): r for r in jobs.item_pair_affinity(spark, folder).collect()}
    assert set(got) == set(want)
    for (a, b), v in want.items():
        r = got[(a, b)]
        assert r["together"] == v
        assert r["support"] == pytest.approx(v / n)
        assert r["confidence"] == pytest.approx(v / count[a])
        assert r["lift"] == pytest.approx(v * n / (count[a] * count[b]))


def test_approx_distinct_items_within_five_percent(spark, folder):
    items = _pd(spark, folder, "ticketitems")
    items = items[items.item.notna()]
    exact = items.groupby("localid")["item"].nunique()
    lines = items.groupby("localid").size()
    for r in jobs.approx_distinct_items_by_store(spark, folder).collect():
        assert r["lines"] == lines[r["localid"]]
        assert abs(r["distinct_items"] - exact[r["localid"]]) <= 0.05 * exact[r["localid"]]


def test_ticket_quantiles_rank_condition(spark, folder):
    tickets = _pd(spark, folder, "tickets")
    items = _pd(spark, folder, "ticketitems")
    key = ["opendate", "localid", "pos", "ticketnumber"]
    sales = tickets[tickets.documenttype == "sale"][key].drop_duplicates()
    totals = items.merge(sales, on=key).groupby(key)["signednationalamount"].sum().reset_index()
    for r in jobs.approx_ticket_amount_quantiles(spark, folder).collect():
        values = sorted(totals[totals.localid == r["localid"]]["signednationalamount"])
        assert r["tickets"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert any(abs(rank / len(values) - q) <= 0.01 for rank in ranks)


def test_heavy_hitters(spark, folder):
    items = _pd(spark, folder, "ticketitems")
    items = items[items.item.notna()]
    share = items.groupby(["localid", "item"]).size() / items.groupby("localid").size()
    got = {(r["localid"], r["item"]): r["share"] for r in jobs.heavy_hitter_items(spark, folder).collect()}
    for (store, item), s in share.items():
        if s >= 0.01:
            assert got[(store, item)] == pytest.approx(s, rel=0.1)
        if s < 0.005:
            assert (store, item) not in got


def test_transfer_reach_matches_bfs(spark, folder):
    lines = jobs.guide_lines(spark, folder).toPandas()
    t = lines[lines.patent.isin([2, 6]) & (lines.localiddestino != 0) & (lines.localiddestino != lines.localid)]
    graph = defaultdict(set)
    for a, b in zip(t.localid, t.localiddestino):
        graph[a].add(b)
    want = {}
    for s in list(graph):
        seen, queue = {s: 0}, deque([s])
        while queue:
            u = queue.popleft()
            for v in graph.get(u, ()):
                if v not in seen:
                    seen[v] = seen[u] + 1
                    queue.append(v)
        for v, d in seen.items():
            if v != s:
                want[(s, v)] = d
    got = {(r["source"], r["target"]): r["hops"] for r in jobs.store_transfer_reach(spark, folder).collect()}
    assert got == want


def test_models_run_over_whole_tables(spark, folder):
    forecast = jobs.daily_sales_forecast(spark, folder).toPandas()
    stores = jobs.daily_store_sales(spark, folder).select("localid").distinct().count()
    assert len(forecast) == 14 * stores and forecast.forecast_gross.notna().all()
    scores = jobs.closing_anomaly_scores(spark, folder)
    assert scores.count() == jobs.closings(spark, folder).count()
    clusters = jobs.store_mix_clusters(spark, folder).toPandas()
    assert set(clusters.localid) == set(pd.unique(_pd(spark, folder, "ticketitems").localid))
