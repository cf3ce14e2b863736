"""Rings: accounts that flagged transfers link, directly or through other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.operators.components import connected_components
from ledgerprep.sources.tables import written


def ring_members(flagged: DataFrame) -> DataFrame:
    """``account`` and ``ring_id``, the smallest account of its ring, for every payer and payee."""
    links = written(flagged.select("payer_account", "payee_account").distinct(), "account-links")
    roots = connected_components(links, "payer_account", "payee_account")
    accounts = links.select(F.explode(F.array("payer_account", "payee_account")).alias("account")).distinct()
    return (accounts.join(roots.withColumnRenamed("member", "account"), "account", "left")
            .select("account", F.coalesce("root", "account").alias("ring_id")))  # no root: pays only itself


def ring_totals(flagged: DataFrame, members: DataFrame) -> DataFrame:
    """Accounts, transfers, amount and period of each ring.

    Transfers are summed per payer before they meet the members, so a payer with very many
    transfers is one row of the join.
    """
    paid = flagged.groupBy(F.col("payer_account").alias("account")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"),
        F.min("booked_at").alias("first"), F.max("booked_at").alias("last"))
    return members.join(paid, "account", "left").groupBy("ring_id").agg(
        F.count("*").alias("n_accounts"), F.sum("n").alias("n_transfers"), F.sum("amount").alias("total_amount"),
        F.min("first").alias("first_booked_at"), F.max("last").alias("last_booked_at"))
