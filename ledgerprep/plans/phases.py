"""Phase jobs: stratified 40/30/30 split of the balanced transactions and a corpus per phase."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.functions.labels import LabelVocabulary
from ledgerprep.operators.phases import phase_summary, split_phases, steps_per_phase
from ledgerprep.plans.balancing import SEED, balanced_payments
from ledgerprep.plans.common import payments, vocabulary, with_canonical_label, with_training_text
from ledgerprep.session import work_dir
from ledgerprep.sources.corpus import read_corpus, write_corpus
from ledgerprep.sources.csv_files import write_csv

log = logging.getLogger("ledgerprep")


def split_balanced(balanced: DataFrame, vocab: LabelVocabulary, out_dir: str) -> DataFrame:
    """Split balanced rows into phases by canonical label; write one headed CSV per phase and a summary.

    Returns the balanced rows with ``label`` and ``phase``, read back from Parquet.
    """
    labelled = with_canonical_label(balanced, vocab)
    phased = split_phases(labelled, ["label"], ["position"], seed=SEED, unique=True)
    phased.write.parquet(f"{out_dir}/phases")
    stored = balanced.sparkSession.read.parquet(f"{out_dir}/phases")
    (stored.drop("label").write.partitionBy("phase")
     .options(header="true", escape='"', emptyValue='""', ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false").csv(f"{out_dir}/phase_csv"))
    summary = phase_summary(stored)
    write_csv(summary, f"{out_dir}/split_summary", order_by=None)
    for row in summary.collect():
        log.info("phase %s %s: %d rows", row["phase"], row["label"] or "total", row["n_rows"])
    return stored


def phased_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Balanced transactions with their label and phase (balancing and split written under ``out_dir``)."""
    out_dir = out_dir or work_dir(spark, "phases")
    balanced = balanced_payments(spark, data_dir, f"{out_dir}/balance")
    return split_balanced(balanced, vocabulary(spark, data_dir), out_dir)


def phase_corpora(phased: DataFrame, vocab: LabelVocabulary, path: str) -> DataFrame:
    """Save one corpus per phase at ``path`` (``phase=1``, ...) and return all phases read back."""
    corpus = with_training_text(phased, vocab).select("phase", "position", "text")
    write_corpus(corpus, path, partition_by=("phase",))
    return read_corpus(phased.sparkSession, path).select("phase", "position", "text")


def run_split_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction row (not balanced) in one of three 40/30/30 phases per canonical label."""
    vocab = vocabulary(spark, data_dir)
    labelled = with_canonical_label(payments(spark, data_dir), vocab)
    return split_phases(labelled, ["label"], ["transaction_id"], seed=SEED).select("transaction_id", "label", "phase")


def run_phase_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance, split into phases, write each phase as headed CSV with a summary."""
    return phased_payments(spark, data_dir).select("position", "label", "phase")


def run_phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per phase and label with a total per phase, for the balanced transactions."""
    return phase_summary(phased_payments(spark, data_dir))


def run_phase_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate chat-text corpus for each training phase."""
    out_dir = work_dir(spark, "phase-corpus")
    phased = phased_payments(spark, data_dir, out_dir)
    return phase_corpora(phased, vocabulary(spark, data_dir), f"{out_dir}/corpus")


def run_steps_per_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimiser steps each training phase takes (batches of 4, 4 batches per step)."""
    sizes = phased_payments(spark, data_dir).groupBy("phase").agg(F.count(F.lit(1)).alias("n_rows"))
    return steps_per_phase(sizes)


def run_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow: balance, stratified phase split, per-phase corpora; rows per phase and label."""
    out_dir = work_dir(spark, "end-to-end")
    vocab = vocabulary(spark, data_dir)
    phased = phased_payments(spark, data_dir, out_dir)
    corpora = phase_corpora(phased, vocab, f"{out_dir}/corpus")
    log.info("saved %d examples in per-phase corpora", corpora.count())
    return (phased.groupBy("phase", "label").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
            .orderBy("phase", "label"))


# Reference SQL (DuckDB): rows per phase and label after balancing and splitting are
# fixed by the input. Balanced rows keep every flagged row (CLEAN also gains the P
# sampled unflagged rows); a label with m rows splits m*4 div 10, m*7 div 10 - that, rest.
BALANCED_LABEL_COUNTS_SQL = """
WITH lab AS (
    SELECT CASE WHEN c.label IS NOT NULL THEN c.label ELSE upper(k) END AS label
    FROM (SELECT replace(lower(regexp_replace(coalesce(fraud_type, ''),
                 '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$',
                 '', 'g')), ' ', '_') AS k
          FROM card_payments WHERE is_fraud = 1) f
    LEFT JOIN label_catalog c ON c.raw_key = f.k),
p AS (SELECT count(*) AS p FROM lab),
m AS (SELECT label, sum(n) AS m FROM (
        SELECT label, count(*) AS n FROM lab GROUP BY label
        UNION ALL SELECT 'CLEAN', (SELECT p FROM p)) GROUP BY label)
SELECT label, CAST(m AS BIGINT) AS n_rows FROM m ORDER BY n_rows DESC, label"""

PHASE_LABEL_COUNTS_SQL = f"""
WITH m AS ({BALANCED_LABEL_COUNTS_SQL.replace(' ORDER BY n_rows DESC, label', '')}),
s AS (SELECT 1 AS phase, label, n_rows * 4 // 10 AS n FROM m
      UNION ALL SELECT 2, label, n_rows * 7 // 10 - n_rows * 4 // 10 FROM m
      UNION ALL SELECT 3, label, n_rows - n_rows * 7 // 10 FROM m)
SELECT CAST(phase AS INTEGER) AS phase, label, CAST(n AS BIGINT) AS n_rows FROM s WHERE n > 0
ORDER BY phase, label"""
