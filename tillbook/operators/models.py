"""Forecasts, anomaly scores and store segments built on the closing facts.

* daily_sales_forecast: seasonal profile per store and weekday over the
  whole history, weighted by age, projected over the next days.
* closing_anomaly_scores: robust z-scores (median and MAD per register) of
  each closing's sales, discount, cancellation, rounding and cash-gap figures.
* store_mix_clusters: k-means over each store's item and payment-mode mix.

Everything is aggregated with DataFrame operations; only k-means uses Spark
ML, which trains on the per-store feature vectors (one row per store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import day_key
from tillbook.operators.sales import SALE
from tillbook.sources.schemas import REGISTER, TICKET_KEY

# Median absolute deviation to standard deviation under normality.
MAD_SCALE = 1.4826
# Mean absolute deviation to standard deviation under normality.
MEAN_SCALE = 1.2533
# Length of the vectors that a store's shares are hashed into.
MIX_SLOTS = 1024


def daily_sales_forecast(daily: DataFrame, horizon: int = 14, half_life: int = 28) -> DataFrame:
    """Forecast each store's daily gross sales for `horizon` days after its
    last day of history.

    daily: localid, day, grossamount (one row per store and day with sales).
    All history counts, a day `half_life` days before the last one half as much
    as that.  The forecast is the store's weighted mean gross of the same weekday
    (of all days, where the weekday has no history), scaled by how the mean of
    recent days, which forgets four times as fast, compares to the whole.
    """
    hist = daily.select("localid", "day", F.col("grossamount").cast("double").alias("gross"))
    last = hist.groupBy("localid").agg(F.max("day").alias("last_day"))
    age = F.datediff("last_day", "day")
    weighted = hist.join(last, on="localid").withColumns(
        {"w": F.pow(F.lit(0.5), age / half_life), "w_recent": F.pow(F.lit(0.5), 4 * age / half_life)}
    )

    def mean(weight: str):
        return F.sum(F.col("gross") * F.col(weight)) / F.sum(weight)

    weekday = weighted.groupBy("localid", F.dayofweek("day").alias("dow")).agg(mean("w").alias("dow_mean"))
    level = weighted.groupBy("localid", "last_day").agg(
        mean("w").alias("window_mean"), mean("w_recent").alias("recent_mean"), F.count(F.lit(1)).alias("history_days")
    )
    future = level.withColumn(
        "day", F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon)))
    ).withColumn("dow", F.dayofweek("day"))
    joined = future.join(weekday, on=["localid", "dow"], how="left")
    ratio = F.when(F.col("window_mean") > 0, F.col("recent_mean") / F.col("window_mean")).otherwise(F.lit(1.0))
    base = F.coalesce(F.col("dow_mean"), F.col("window_mean"))
    return joined.select(
        "localid",
        "day",
        F.datediff("day", "last_day").alias("horizon_day"),
        F.round(base * ratio, 3).alias("forecast_gross"),
        F.round(base, 3).alias("weekday_mean"),
        F.round(ratio, 4).alias("level_ratio"),
        "history_days",
    )


def closing_features(
    closings_df: DataFrame,
    header: DataFrame,
    payments_rows: DataFrame,
    rounding_rows: DataFrame,
    deposit_rows: DataFrame,
) -> DataFrame:
    """Per closing: gross sales, discount share, cancellation discount,
    rounding and cash gap (cash takings minus deposits).  Closings without any
    of these count 0 there."""
    cash = payments_rows.where(F.col("paymentid") == 1).groupBy("id").agg(
        F.sum("grossamount").alias("_cash")
    )
    rounding = rounding_rows.groupBy("id").agg(F.sum("grossamount").alias("_rounding"))
    deposited = deposit_rows.groupBy("id").agg(F.sum("amount").alias("_deposited"))
    money = ("grossamounttotal", "discountamountsale", "discountamountsalecancel")
    base = closings_df.select("id", "localid", "pos", "closed").join(
        header.select("id", *money), on="id", how="left"
    ).na.fill(0, list(money)).select(
        "id", "localid", "pos", "closed",
        F.col("grossamounttotal").cast("double").alias("gross"),
        F.when(
            (F.col("grossamounttotal") + F.col("discountamountsale")) != 0,
            F.col("discountamountsale") / (F.col("grossamounttotal") + F.col("discountamountsale")),
        ).otherwise(F.lit(0)).cast("double").alias("discount_share"),
        F.col("discountamountsalecancel").cast("double").alias("cancel_discount"),
    )
    out = base.join(cash, on="id", how="left").join(rounding, on="id", how="left").join(
        deposited, on="id", how="left"
    )
    return out.select(
        "id", "localid", "pos", "closed", "gross", "discount_share", "cancel_discount",
        F.coalesce(F.col("_rounding"), F.lit(0)).cast("double").alias("rounding"),
        (F.coalesce(F.col("_cash"), F.lit(0)) - F.coalesce(F.col("_deposited"), F.lit(0))).cast("double").alias("cash_gap"),
    )


FEATURES: tuple[str, ...] = ("gross", "discount_share", "cancel_discount", "rounding", "cash_gap")


def closing_anomaly_scores(features: DataFrame) -> DataFrame:
    """Robust z-score of every feature against its register's history, and
    the largest absolute one as the closing's anomaly score.

    Medians come from a mergeable quantile sketch per register, so registers
    of any size aggregate in parallel.
    """
    medians = features.groupBy(*REGISTER).agg(
        *[F.percentile_approx(c, 0.5, 10_000).alias(f"_med_{c}") for c in FEATURES],
        F.count(F.lit(1)).alias("history"),
    )
    with_med = features.join(medians, on=list(REGISTER))
    deviations = with_med.select(
        *REGISTER, *[F.abs(F.col(c) - F.col(f"_med_{c}")).alias(f"_dev_{c}") for c in FEATURES]
    )
    mads = deviations.groupBy(*REGISTER).agg(
        *[F.percentile_approx(f"_dev_{c}", 0.5, 10_000).alias(f"_mad_{c}") for c in FEATURES],
        *[F.avg(f"_dev_{c}").alias(f"_mean_{c}") for c in FEATURES],
    )
    scored = with_med.join(mads, on=list(REGISTER))
    z = {}
    for c in FEATURES:
        # Where most closings are alike, the mean deviation still tells a rare one.
        scale = F.when(F.col(f"_mad_{c}") > 0, F.col(f"_mad_{c}") * MAD_SCALE).otherwise(
            F.col(f"_mean_{c}") * MEAN_SCALE
        )
        z[f"z_{c}"] = F.when(scale > 0, (F.col(c) - F.col(f"_med_{c}")) / scale).otherwise(F.lit(0.0))
    scored = scored.withColumns(z)
    score = F.greatest(*[F.abs(F.col(f"z_{c}")) for c in FEATURES])
    return scored.select(
        "id", *REGISTER, "closed", *FEATURES, *[F.round(F.col(f"z_{c}"), 4).alias(f"z_{c}") for c in FEATURES],
        F.round(score, 4).alias("anomaly_score"), "history",
    )


def store_mix_features(tickets: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per store: share of lines of every item,
    share of takings per payment mode and mean lines per sale ticket."""
    lines = items.where(F.col("item").isNotNull())
    store_lines = lines.groupBy("localid").agg(F.count(F.lit(1)).alias("_lines"))
    item_mix = lines.groupBy("localid", F.concat(F.lit("item_"), "item").alias("feature")).agg(
        F.count(F.lit(1)).alias("_k")
    ).join(store_lines, on="localid").select("localid", "feature", (F.col("_k") / F.col("_lines")).alias("value"))

    sale_keys = tickets.where(F.col("documenttype") == SALE).select(*TICKET_KEY).distinct()
    # Registers send some payment rows again; equal rows count once.
    pays = payments.where(F.col("amount") > 0).distinct().join(sale_keys, on=list(TICKET_KEY), how="left_semi")
    store_pay = pays.groupBy("localid").agg(F.sum("amount").alias("_total"))
    pay_mix = pays.groupBy("localid", F.format_string("mode_%d", F.col("paymentmode")).alias("feature")).agg(
        F.sum("amount").alias("_amt")
    ).join(store_pay, on="localid").select(
        "localid", "feature", (F.col("_amt") / F.col("_total")).cast("double").alias("value")
    )
    per_ticket = lines.join(sale_keys, on=list(TICKET_KEY), how="left_semi").groupBy(*TICKET_KEY).agg(
        F.count(F.lit(1)).alias("_l")
    )
    basket = per_ticket.groupBy("localid").agg(F.avg("_l").alias("value")).select(
        "localid", F.lit("lines_per_ticket").alias("feature"), "value"
    )
    return item_mix.unionByName(pay_mix).unionByName(basket)


def store_mix_clusters(features_long: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stores with k-means over their feature vectors.

    features_long: localid, feature, value (one row per store and feature; a
    missing one is 0).  Values are scaled by each feature's deviation over all
    stores and hashed into vectors of a fixed length, so any number of items
    counts.  Returns localid, cluster, distance to the cluster centre and the
    store's three most distinctive features (largest standardised values).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    stores = features_long.select("localid").distinct().agg(F.count("*").alias("_stores"))
    mean = F.col("_sum") / F.col("_stores")
    spread = features_long.groupBy("feature").agg(
        F.sum("value").alias("_sum"), F.sum(F.col("value") * F.col("value")).alias("_squares")
    ).join(F.broadcast(stores)).select(
        "feature", mean.alias("_mean"),
        F.sqrt(F.greatest(F.col("_squares") / F.col("_stores") - mean * mean, F.lit(0.0))).alias("_std"),
    ).where(F.col("_std") > 1e-12)
    scaled = features_long.join(spread, on="feature").select(
        "localid", "feature", (F.col("value") / F.col("_std")).alias("x"),
        ((F.col("value") - F.col("_mean")) / F.col("_std")).alias("z"),
    )
    sign = F.when(F.hash("feature") % 2 == 0, 1.0).otherwise(-1.0)
    slots = scaled.groupBy("localid", F.pmod(F.xxhash64("feature"), F.lit(MIX_SLOTS)).alias("slot")).agg(
        F.sum(F.col("x") * sign).alias("x")
    )
    by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "x")))
    vectors = features_long.select("localid").distinct().join(
        slots.groupBy("localid").agg(by_slot.alias("_slots")), on="localid", how="left"
    ).select("localid", array_to_vector(F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(MIX_SLOTS - 1).cast("long")),
        lambda i: F.coalesce(F.try_element_at("_slots", i), F.lit(0.0)),
    )).alias("features"))
    # K-means needs as many different stores as clusters.
    k = max(1, min(k, vectors.select("features").distinct().count()))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    centre_df = features_long.sparkSession.createDataFrame(centres, "cluster int, centre array<double>")
    placed = model.transform(vectors).withColumn("_v", vector_to_array("features")).join(F.broadcast(centre_df), on="cluster")
    squares = F.aggregate(F.zip_with("_v", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    largest_first = Window.partitionBy("localid").orderBy(F.desc("z"), "feature")
    top = scaled.withColumn("n", F.row_number().over(largest_first)).where(F.col("n") <= 3).groupBy("localid").agg(
        F.array_sort(F.collect_list(F.struct("n", "feature")))["feature"].alias("top_features")
    )
    return placed.join(top, on="localid", how="left").select(
        "localid", F.col("cluster").cast("int").alias("cluster"), F.round(F.sqrt(squares), 4).alias("distance"),
        "top_features",
    )
