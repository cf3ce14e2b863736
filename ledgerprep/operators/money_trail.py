"""Where fraud money went: transfers that move it on, from account to account.

A transfer is reached when its payer received trail money shortly before. Whether that is so
depends on few facts per account and day, so arrivals are reduced to the first and last one of
a day before they meet the transfers, and an account with very many transfers stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.sources.tables import written

DAY = 86_400_000_000  # microseconds
DAYS = 30             # money that arrived up to so many days before counts


def _recent_arrivals(reached: DataFrame) -> DataFrame:
    """Per account and day: first arrival of that day, last one ``DAYS`` days before, and whether any lies between."""
    daily = reached.groupBy(F.col("payee_account").alias("account"), "day").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    felt = daily.select("account", "first", "last", F.explode(F.sequence(F.lit(0), F.lit(DAYS))).alias("ago"), "day")
    return felt.groupBy("account", (F.col("day") + F.col("ago")).alias("day")).agg(
        F.min(F.when(F.col("ago") == 0, F.col("first"))).alias("today"),
        F.max(F.when(F.col("ago") == DAYS, F.col("last"))).alias("oldest"),
        F.max((F.col("ago") > 0) & (F.col("ago") < DAYS)).alias("between"))


def money_trail(transfers: DataFrame) -> DataFrame:
    """``transfer_id``, ``payee_account``, ``booked_at`` and ``n_moves`` of every transfer on the trail.

    Flagged transfers have 0 moves. Another transfer has one move more than the trail transfer
    that paid its payer strictly before it, at most ``DAYS`` days earlier, with the fewest moves.
    Every round adds the transfers one move further on, until none is left.
    """
    t = F.unix_micros("booked_at")
    rows = transfers.select("transfer_id", "payer_account", "payee_account", "booked_at", t.alias("t"), F.floor(t / DAY).alias("day"),
                            F.coalesce(F.col("isFraud") == 1, F.lit(False)).alias("reached"))
    rows = written(rows, "trail-transfers")
    trail, moves = None, 0
    while True:
        found = rows.where("reached")
        step = found.select("transfer_id", "payee_account", "booked_at", F.lit(moves).alias("n_moves"))
        trail = step if trail is None else trail.union(step)
        if found.isEmpty():
            return trail
        arrivals = written(_recent_arrivals(found).withColumnRenamed("day", "on"), "trail-arrivals")
        rest = rows.where("not reached").drop("reached")
        on = (F.col("payer_account") == F.col("account")) & (F.col("day") == F.col("on"))
        reached = F.col("between") | (F.col("today") < F.col("t")) | (F.col("oldest") >= F.col("t") - DAYS * DAY)
        rows = written(rest.join(arrivals, on, "left").select(*rest.columns, F.coalesce(reached, F.lit(False)).alias("reached")), "trail-transfers")
        moves += 1
