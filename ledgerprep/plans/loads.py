"""Weekly loads as training phases: one balanced corpus for each load's new transactions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.operators.ranking import SeededOrder, cut_by_rank, seeded_rank
from ledgerprep.plans.balancing import SEED
from ledgerprep.plans.common import build_corpus, payments, vocabulary
from ledgerprep.session import work_dir
from ledgerprep.sources.corpus import corpus_saved, write_corpus
from ledgerprep.sources.tables import read_table, written

log = logging.getLogger("ledgerprep")


def new_transactions(transactions: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each transaction once, with the first ``ingest_batch`` that delivered it; others are left out."""
    first = arrivals.groupBy("transaction_id").agg(F.min("ingest_batch").alias("ingest_batch")).where("ingest_batch is not null")
    return transactions.dropDuplicates(["transaction_id"]).join(first, "transaction_id")


def load_counts(transactions: DataFrame) -> DataFrame:
    """Per load: its transactions, the flagged ones, and the examples that balancing it gives.

    A load without flagged transactions, or with more of them than unflagged ones, gives none.
    """
    flagged, unflagged = F.count_if(F.col("is_fraud") == 1), F.count_if(F.col("is_fraud") == 0)
    return transactions.groupBy("ingest_batch").agg(
        F.count(F.lit(1)).alias("n_new"), flagged.alias("n_fraud"),
        F.when(flagged <= unflagged, 2 * flagged).otherwise(0).alias("n_examples"))


def balance_loads(transactions: DataFrame, counts: DataFrame, seed: int = SEED) -> DataFrame:
    """Every load of ``counts`` balanced by itself, all in one pass, with a shuffled ``position`` in its load."""
    order = SeededOrder(("transaction_id",), seed, "sample", True)
    rows = transactions.join(F.broadcast(counts.select("ingest_batch", "n_fraud")), "ingest_batch")
    drawn = cut_by_rank(rows.where("is_fraud = 0"), order, lambda total: [F.col("n_fraud")], ("ingest_batch", "n_fraud"), "_drawn")
    both = written(rows.where("is_fraud = 1").unionByName(drawn.where("_drawn = 1").drop("_drawn")).drop("n_fraud"), "balanced-loads")
    ranked = seeded_rank(both, order.with_salt("shuffle"), ("ingest_batch",), "position")
    return ranked.withColumn("position", F.col("position") - 1)


def save_loads(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Save a corpus in ``root/load=<ingest_batch>`` for every load that has none yet; returns the counts per load.

    Loads are saved one after the other, so a stopped run goes on with the next one. The draw
    is seeded by transaction: it does not depend on which loads are still to be saved.
    """
    fresh = written(new_transactions(payments(spark, data_dir), read_table(spark, data_dir, "payment_arrivals")), "new-transactions")
    counts = written(load_counts(fresh), "load-counts")
    todo = []
    for load in counts.orderBy("ingest_batch").toLocalIterator():
        if load["n_examples"] == 0:
            log.warning("load %d cannot be balanced: %d flagged of %d transactions", load["ingest_batch"], load["n_fraud"], load["n_new"])
        elif not corpus_saved(spark, f"{root}/load={load['ingest_batch']}"):
            todo.append(load["ingest_batch"])
    if todo:
        picked = work_dir(spark, "picked-loads")
        balance_loads(fresh, counts.where(F.col("ingest_batch").isin(todo))).write.partitionBy("ingest_batch").parquet(picked)
        balanced, vocab = spark.read.parquet(picked), vocabulary(spark, data_dir)
        for load in todo:
            examples = balanced.where(F.col("ingest_batch") == load)
            write_corpus(build_corpus(examples, vocab, keep=("transaction_id", "position")), f"{root}/load={load}")
    return counts.orderBy("ingest_batch")


def run_weekly_phases(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Make each weekly load the next training phase.

    Given the same ``root`` again, only loads without a corpus there are saved.
    """
    return save_loads(spark, data_dir, root or work_dir(spark, "weekly-loads"))
