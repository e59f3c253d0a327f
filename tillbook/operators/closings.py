"""Register Z closings and their ticket ranges.

A closing is a `totals` record of subclass 'postotal'.  It covers the tickets
numbered from its predecessor's sequence (the latest earlier Z closing of the
same register) up to its own sequence, on the calendar days from `opened` to
`closed`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import SHOP_FIRST, SHOP_LAST, LoadConfig
from tillbook.functions.keys import closing_id, ntz_literal
from tillbook.operators.asof import previous_per_key
from tillbook.sources.schemas import CLOSINGS, REGISTER

Z_SUBCLASS = "postotal"


def z_records(totals: DataFrame) -> DataFrame:
    """Distinct Z closing records (exact repeated rows count once)."""
    return totals.where(F.col("subclass") == Z_SUBCLASS).distinct()


def scope_registers(df: DataFrame, store: int | None = None, pos: int | None = None) -> DataFrame:
    """Shops only (stores 100-999), optionally one store and one register.

    Only None disables the store or register filter."""
    out = df.where(F.col("localid").between(SHOP_FIRST, SHOP_LAST))
    if store is not None:
        out = out.where(F.col("localid") == F.lit(int(store)))
    if pos is not None:
        out = out.where(F.col("pos") == F.lit(int(pos)))
    return out


def filter_days(df: DataFrame, col: str, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Inclusive calendar-day range on a timestamp column, written as raw
    timestamp bounds so that it is pushed to the scan."""
    if first is not None:
        df = df.where(F.col(col) >= ntz_literal(first))
    if last is not None:
        df = df.where(F.col(col) < ntz_literal(last + dt.timedelta(days=1)))
    return df


def _month(col: str):
    return F.trunc(F.to_date(F.col(col)), "month")


def _best_per_opened(z: DataFrame) -> DataFrame:
    """One row per register and `opened`: the record that wins as a predecessor,
    the highest ticketsequencenumber (NULL lowest), then the latest closed."""
    best = F.max(
        F.struct(
            F.col("ticketsequencenumber").isNotNull().alias("has_seq"),
            F.col("ticketsequencenumber").alias("seq"),
            F.col("closed").alias("closed"),
        )
    )
    return z.groupBy(*REGISTER, "opened").agg(best.alias("best")).select(
        *REGISTER,
        "opened",
        F.col("best.seq").alias("seq"),
        F.col("best.closed").alias("best_closed"),
    )


def with_predecessor(z: DataFrame) -> DataFrame:
    """Add prev_opened, prev_closed and prev_sequence to every Z record: the
    record of the same register with the greatest `opened` strictly earlier.
    Records with equal `opened` never precede each other."""
    per_opened = _best_per_opened(z)
    prev = previous_per_key(
        per_opened, REGISTER, "opened", ["seq", "best_closed"], bucket=_month("opened")
    ).select(
        *REGISTER,
        "opened",
        F.col("prev_opened"),
        F.col("prev_best_closed").alias("prev_closed"),
        F.col("prev_seq").alias("prev_sequence"),
    )
    return z.join(prev, on=[*REGISTER, "opened"], how="inner")


def previous_closing(totals: DataFrame) -> DataFrame:
    """As-of self-join: each Z record with its predecessor, all stores."""
    out = with_predecessor(z_records(totals))
    return out.select(
        "localid", "pos", "opened", "closed", "ticketsequencenumber",
        "prev_opened", "prev_closed", "prev_sequence",
    )


def closings(totals: DataFrame, cfg: LoadConfig | None = None) -> DataFrame:
    """The closings of a run's scope with id and ticket range.

    The predecessor is searched over all history before the day filter, so the
    first closing of a date range still starts at the right ticket.  Two
    closings with one id fail the job.
    """
    cfg = cfg or LoadConfig()
    z = scope_registers(z_records(totals), cfg.store, cfg.pos)
    z = with_predecessor(z)
    z = filter_days(z, "closed", cfg.first_day, cfg.last_day)
    out = z.select(
        closing_id("closed", "localid", "pos").alias("id"),
        "localid",
        "pos",
        "opened",
        "closed",
        F.coalesce(F.col("prev_sequence"), F.lit(0).cast("long")).alias("ticketnumber_opened"),
        F.coalesce(F.col("ticketsequencenumber"), F.lit(0).cast("long")).alias("ticketnumber_closed"),
        "znumber",
        "subclass",
        F.lit("0").alias("state"),
    )
    return require_unique_ids(out).select([F.col(f.name).cast(f.dataType) for f in CLOSINGS.fields])


def register_open_hours(totals: DataFrame) -> DataFrame:
    """Per closing: hours since the register's closing before, hours it was open,
    and the nights it stayed open."""
    def hours(first, last):
        microseconds = F.timestamp_diff("MICROSECOND", F.col(first), F.col(last))
        return microseconds / 3_600_000_000

    rows = with_predecessor(scope_registers(z_records(totals)))
    return require_unique_ids(rows.select(
        closing_id("closed", "localid", "pos").alias("id"), *REGISTER, "opened", "closed", "prev_closed",
        hours("prev_closed", "closed").alias("hours_between"), hours("opened", "closed").alias("open_hours"),
        F.datediff("closed", "opened").alias("nights_open"),
    ))


def superseded_closings(closings_df: DataFrame) -> DataFrame:
    """Closings that their register has sent again, with the id of the version
    that stands (`replacedby`).

    Versions of one closing share register, opening time and counter.  The one
    that covers the most tickets stands, among several the one closed last."""
    version = [*REGISTER, "opened", "znumber"]
    standing = closings_df.groupBy(*version).agg(
        F.max(F.struct("ticketnumber_closed", "closed", "id"))["id"].alias("replacedby")
    )
    return closings_df.join(standing, on=version).where(F.col("id") != F.col("replacedby")).select(
        "id", *REGISTER, "closed", "replacedby"
    )


def require_unique_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Fail the job when two rows share `key`; otherwise pass rows through."""
    counted = df.withColumn("_same_key", F.count(F.lit(1)).over(Window.partitionBy(key)))
    check = F.assert_true(
        F.col("_same_key") <= 1, F.concat(F.lit("two closings share one id: "), F.col(key))
    )
    return counted.where(check.isNull()).drop("_same_key")


def closing_columns(closings_df: DataFrame) -> DataFrame:
    """Closing key columns as the fact tables name them."""
    return closings_df.select(
        "id", "localid", "pos", "opened", "closed",
        F.col("ticketnumber_opened").alias("ticketnumberopened"),
        F.col("ticketnumber_closed").alias("ticketnumberclosed"),
        F.col("znumber").alias("z"),
    )


def loaded_ids(ledger: DataFrame) -> DataFrame:
    """Distinct closing ids already in the warehouse ledger."""
    return ledger.select("id").where(F.col("id").isNotNull()).distinct()


def pending_closings(closings_df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Closings whose id is absent from the ledger (anti-join on id)."""
    return closings_df.join(loaded_ids(ledger), on="id", how="left_anti")


def already_loaded(closings_df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Closings whose id is present in the ledger (semi-join on id)."""
    return closings_df.join(loaded_ids(ledger), on="id", how="left_semi")


def load_audit(closings_df: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row: closings found, already loaded and still pending."""
    flagged = closings_df.select("id").join(
        loaded_ids(ledger).withColumn("_loaded", F.lit(1)), on="id", how="left"
    )
    found = F.count(F.lit(1))
    loaded = F.count("_loaded")
    return flagged.agg(
        found.cast("long").alias("found"),
        loaded.cast("long").alias("already_loaded"),
        (found - loaded).cast("long").alias("pending"),
    )


def counter_resets(closings_df: DataFrame) -> DataFrame:
    """Closings whose ticket range is empty (closing sequence below opening)."""
    return closings_df.where(F.col("ticketnumber_closed") < F.col("ticketnumber_opened")).select(
        "id", "localid", "pos", "opened", "closed", "ticketnumber_opened", "ticketnumber_closed"
    )


def z_number_gaps(totals: DataFrame) -> DataFrame:
    """Gaps in each register's Z counter: consecutive distinct values a < b
    with b - a > 1."""
    zs = (
        totals.where(F.col("subclass") == Z_SUBCLASS)
        .where(F.col("znumber").isNotNull())
        .select(*REGISTER, "znumber")
        .distinct()
    )
    prev = previous_per_key(
        zs, REGISTER, "znumber", [], bucket=F.floor(F.col("znumber") / F.lit(1024))
    )
    gaps = prev.where(F.col("znumber") - F.col("prev_znumber") > 1)
    return gaps.select(
        "localid",
        "pos",
        F.col("prev_znumber").alias("after_z"),
        F.col("znumber").alias("before_z"),
        (F.col("znumber") - F.col("prev_znumber") - 1).cast("int").alias("missing"),
    )


# Reference SQL (DuckDB dialect) over the source tables, written independently
# of the DataFrame plans above: the predecessor is a correlated subquery.
CLOSINGS_SQL = """
WITH z AS (SELECT DISTINCT * FROM totals WHERE subclass = 'postotal')
SELECT strftime(c.closed, '%y%m%d%H%M%S') || CAST(c.localid AS VARCHAR) || CAST(c.pos AS VARCHAR) AS id,
       c.localid, c.pos, c.opened, c.closed,
       COALESCE((SELECT max(p.ticketsequencenumber) FROM z p
                 WHERE p.localid = c.localid AND p.pos = c.pos
                   AND p.opened = (SELECT max(q.opened) FROM z q
                                   WHERE q.localid = c.localid AND q.pos = c.pos AND q.opened < c.opened)),
                0) AS ticketnumber_opened,
       COALESCE(c.ticketsequencenumber, 0) AS ticketnumber_closed,
       c.znumber, c.subclass, '0' AS state
FROM z c
WHERE c.localid BETWEEN 100 AND 999
"""

PREVIOUS_CLOSING_SQL = """
WITH z AS (SELECT DISTINCT * FROM totals WHERE subclass = 'postotal'),
prev AS (
  SELECT c.*, (SELECT max(q.opened) FROM z q
               WHERE q.localid = c.localid AND q.pos = c.pos AND q.opened < c.opened) AS prev_opened
  FROM z c)
SELECT c.localid, c.pos, c.opened, c.closed, c.ticketsequencenumber, c.prev_opened,
       (SELECT p.closed FROM z p WHERE p.localid = c.localid AND p.pos = c.pos AND p.opened = c.prev_opened
        ORDER BY p.ticketsequencenumber DESC NULLS LAST, p.closed DESC LIMIT 1) AS prev_closed,
       (SELECT max(p.ticketsequencenumber) FROM z p
        WHERE p.localid = c.localid AND p.pos = c.pos AND p.opened = c.prev_opened) AS prev_sequence
FROM prev c
"""

PENDING_CLOSINGS_SQL = f"""
SELECT * FROM ({CLOSINGS_SQL}) c
WHERE c.id NOT IN (SELECT id FROM loaded_closings WHERE id IS NOT NULL)
"""

LOAD_AUDIT_SQL = f"""
WITH c AS ({CLOSINGS_SQL})
SELECT count(*) AS found,
       count(*) FILTER (WHERE id IN (SELECT id FROM loaded_closings)) AS already_loaded,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM loaded_closings WHERE id IS NOT NULL)) AS pending
FROM c
"""

COUNTER_RESETS_SQL = f"""
SELECT id, localid, pos, opened, closed, ticketnumber_opened, ticketnumber_closed
FROM ({CLOSINGS_SQL}) c WHERE ticketnumber_closed < ticketnumber_opened
"""

Z_NUMBER_GAPS_SQL = """
WITH z AS (SELECT DISTINCT localid, pos, znumber FROM totals
           WHERE subclass = 'postotal' AND znumber IS NOT NULL),
n AS (SELECT localid, pos, znumber AS after_z,
             lead(znumber) OVER (PARTITION BY localid, pos ORDER BY znumber) AS before_z FROM z)
SELECT localid, pos, after_z, before_z, before_z - after_z - 1 AS missing
FROM n WHERE before_z - after_z > 1
"""

REGISTER_OPEN_HOURS_SQL = f"""
WITH c AS ({CLOSINGS_SQL}), p AS ({PREVIOUS_CLOSING_SQL})
SELECT c.id, c.localid, c.pos, c.opened, c.closed, p.prev_closed,
       (epoch_us(c.closed) - epoch_us(p.prev_closed)) / 3600000000.0 AS hours_between,
       (epoch_us(c.closed) - epoch_us(c.opened)) / 3600000000.0 AS open_hours,
       CAST(date_diff('day', CAST(c.opened AS DATE), CAST(c.closed AS DATE)) AS INTEGER) AS nights_open
FROM c JOIN (SELECT DISTINCT localid, pos, opened, closed, prev_closed FROM p) p
  ON p.localid = c.localid AND p.pos = c.pos AND p.opened = c.opened AND p.closed = c.closed
"""
