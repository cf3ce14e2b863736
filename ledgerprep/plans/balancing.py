"""Balancing jobs: undersample the unflagged rows of a flagged table to 50/50 and write it.

A balancing job keeps a write-once copy of the original, refuses impossible inputs
before writing anything, writes the balanced rows as headed CSV in position order
and logs the flag counts before and after together with the table's shape.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.operators import balancing as bal
from ledgerprep.operators.profiles import label_distribution
from ledgerprep.operators.ranking import SeededOrder, shuffle_positions, smallest_distinct
from ledgerprep.plans.common import TRANSFERS, payments, vocabulary, with_canonical_label
from ledgerprep.session import work_dir
from ledgerprep.sources.csv_files import write_csv
from ledgerprep.sources.snapshot import snapshot
from ledgerprep.sources.tables import check_output_apart, read_table

log = logging.getLogger("ledgerprep")

SEED = 42


def balance_and_write(df: DataFrame, flag_col: str, keys: Sequence[str], out_dir: str, unique: bool = False,
                      seed: int = SEED, publish: bool = True, original: DataFrame | None = None,
                      original_dir: str | None = None, hidden: Sequence[str] = ()) -> DataFrame:
    """Balance ``df`` on ``flag_col`` into ``out_dir`` and return the balanced rows read back.

    ``out_dir`` receives ``balanced`` (Parquet, for later jobs). With ``publish`` it also
    receives ``balanced_csv`` (headed CSV in position order), and ``original_dir``
    (``original`` in ``out_dir`` unless given) the write-once snapshot of ``original`` (``df``
    unless given); jobs that only go on from the balanced rows do without. ``hidden`` columns
    only serve balancing: the CSV and the result leave them out.
    """
    check_output_apart(df, out_dir)
    plan = bal.balance_plan(df, flag_col, keys, seed, unique)
    before = plan[0]
    log.info("before balancing: %d positives, %d negatives, %d other, shape (%d, %d)",
             before.positives, before.negatives, before.other, before.total, before.columns - len(hidden))
    bal.check_balance(before)
    if publish:
        snapshot(df if original is None else original, original_dir or f"{out_dir}/original")
    balanced = bal.balance(df, flag_col, keys, seed, unique, plan=plan)
    balanced.write.parquet(f"{out_dir}/balanced")
    stored = df.sparkSession.read.parquet(f"{out_dir}/balanced")
    if not publish:
        return stored.drop(*hidden)
    write_csv(stored.drop(*hidden), f"{out_dir}/balanced_csv", order_by=["position"])
    after = bal.collect_class_counts(stored.drop("position"), flag_col)
    log.info("after balancing: %d positives, %d negatives, shape (%d, %d)",
             after.positives, after.negatives, after.total, after.columns - len(hidden))
    return stored.drop(*hidden)


def balanced_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The transactions balanced on ``is_fraud`` (written under a new work folder)."""
    out_dir = out_dir or work_dir(spark, "balanced-payments")
    return balance_and_write(payments(spark, data_dir), "is_fraud", ["transaction_id"], out_dir, publish=False)


def run_balance_payments_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Balance the transactions 50/50 on ``is_fraud``, keeping the original once.

    Runs given the same ``root`` share the original kept in ``root/original``.
    """
    return _balance_job(payments(spark, data_dir), "is_fraud", "transaction_id", "payments", root)


def run_balance_transfers_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Balance the account transfers 50/50 on ``isFraud``, keeping the original once, as for payments."""
    return _balance_job(read_table(spark, data_dir, TRANSFERS), "isFraud", "transfer_id", "transfers", root, unique=True)


def _balance_job(df: DataFrame, flag_col: str, key: str, name: str, root: str | None, unique: bool = False) -> DataFrame:
    run = f"balanced-{uuid.uuid4().hex[:12]}"
    root = root or work_dir(df.sparkSession, name)
    return balance_and_write(df, flag_col, [key], f"{root}/{run}", unique=unique, original_dir=f"{root}/original")


def run_sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly P unflagged transactions (P = flagged rows), drawn without replacement."""
    df = payments(spark, data_dir)
    counts = bal.collect_class_counts(df, "is_fraud")
    _, negatives = bal.split_by_flag(df, "is_fraud")
    return bal.sample_exact(negatives, counts.positives, ["transaction_id"], SEED)


def run_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rows followed by unflagged rows, every row kept."""
    positives, negatives = bal.split_by_flag(payments(spark, data_dir), "is_fraud")
    return bal.union_all(positives, negatives)


def run_shuffle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded permutation 0..n-1 over every transaction row."""
    order = SeededOrder(("transaction_id",), SEED, "shuffle")
    return shuffle_positions(payments(spark, data_dir), order).select("transaction_id", "position")


def run_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared ``labels`` table balanced on ``toxic``: any flagged table balances the same way."""
    labels = read_table(spark, data_dir, "labels")
    return bal.balance(labels, "toxic", ["doc_id"], SEED, unique=True).select("doc_id", "quality", "toxic", "position")


def run_approx_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate balancing; writes the kept rows with positions, returns the counts."""
    df = payments(spark, data_dir)
    counts = bal.collect_class_counts(df, "is_fraud")
    # Each physical row (file, row index) gets its own coin, so re-delivered copies are drawn independently.
    located = df.withColumns({"_row_file": F.col("_metadata.file_path"), "_row_index": F.col("_metadata.row_index")})
    kept = bal.approx_balance(located, "is_fraud", ["transaction_id"], SEED, counts,
                              row_id=["_row_file", "_row_index"]).drop("_row_file", "_row_index")
    out = work_dir(spark, "approx-balanced")
    shuffle_positions(kept, SeededOrder(("transaction_id",), SEED, "shuffle")).write.parquet(out)
    stored = spark.read.parquet(out)
    return stored.agg(F.count_if(F.col("is_fraud") == 1).cast("long").alias("positives"),
                      F.count_if(F.col("is_fraud") == 0).cast("long").alias("negatives"))


def run_balance_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balancing refuses inputs without positives or with too few negatives, writing nothing."""
    df = payments(spark, data_dir)
    positives, negatives = bal.split_by_flag(df, "is_fraud")
    p = positives.count()
    few = smallest_distinct(negatives, "transaction_id", max(p - 1, 0))
    # One row per chosen id: the id's first copy, so the stand-in has P - 1 negatives.
    few_rows = negatives.join(few, "transaction_id", "left_semi").dropDuplicates(["transaction_id"])
    cases = [("no_positive", negatives), ("too_few_negatives", positives.unionByName(few_rows)), ("normal", df)]
    results = []
    for case, table in cases:
        out = work_dir(spark, f"guard-{case}")
        try:
            written = balance_and_write(table, "is_fraud", ["transaction_id"], out).count()
            results.append((case, "ok", int(written)))
        except bal.BalanceError:
            from ledgerprep.sources.tables import path_exists

            if path_exists(spark, out):
                raise RuntimeError(f"a refused input left output at {out}")
            results.append((case, "error", 0))
    return spark.createDataFrame(results, "case string, outcome string, rows_written bigint")


def run_label_mix_after_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical labels of the balanced transactions (balanced on the flag, not on the label)."""
    vocab = vocabulary(spark, data_dir)
    return label_distribution(with_canonical_label(balanced_payments(spark, data_dir), vocab))
