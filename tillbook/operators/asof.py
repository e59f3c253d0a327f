"""As-of lookups: the previous row of the same key in some order.

Spark has no as-of join.  A plain `lag` over `Window.partitionBy(key)` would
put every row of a key into one task, so a key holding a large share of the
rows would serialise the work.  Instead rows are windowed per (key, bucket),
where the bucket is a coarse function of the order column (a month, a block of
counter values), and the first row of each bucket takes the last row of the
nearest earlier non-empty bucket from a per-(key, bucket) summary that is tiny
compared with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add `prefix + c` for `order` and each of `values`: the columns of the row
    with the greatest `order` strictly below this row's, within the same keys.

    `df` must hold at most one row per (keys, order) and non-NULL keys; `bucket`
    must be non-decreasing in `order` within a key.  NULL when there is no
    earlier row.
    """
    keys = list(keys)
    row = F.struct(F.col(order).alias(order), *[F.col(v) for v in values])
    staged = df.withColumn("_bucket", bucket).withColumn("_row", row)

    within = Window.partitionBy(*keys, "_bucket").orderBy(order)
    staged = staged.withColumn("_prev_in_bucket", F.lag("_row").over(within))

    tails = staged.groupBy(*keys, "_bucket").agg(F.max_by("_row", F.col(order)).alias("_tail"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    tails = tails.withColumn("_carry", F.lag("_tail").over(across)).drop("_tail")

    joined = staged.join(tails, on=[*keys, "_bucket"], how="left")
    prev = F.coalesce(F.col("_prev_in_bucket"), F.col("_carry"))
    out = joined.withColumns(
        {prefix + c: prev.getField(c) for c in [order, *values]}
    )
    return out.drop("_bucket", "_row", "_prev_in_bucket", "_carry")
