"""Classifier plumbing on a small learnable table: accuracy, warm starts, phase resume, checkpoints."""

import os
import shutil

import pytest
from ledgerprep.operators.parallel import in_parts

LABELS = ("CLEAN", "CARD_TESTING", "MONEY_LAUNDERING_RING")


def _learnable(spark, n=600):
    # Made-up transactions for the test: the label follows type and amount.
    rows = []
    for i in range(n):
        kind = i % 3
        tx_type = "transfer" if kind == 2 else "purchase"
        amount = [25.0 + i % 40, 0.5 + (i % 3) * 0.25, 9000.0 + i % 500][kind]
        rows.append((f"T{i:05d}", "2026-01-01T10:00:00+00:00", tx_type, ["grocery", "gaming", "fashion"][i % 3],
                     amount, LABELS[kind], 1 + (i // 3) % 3))
    return spark.createDataFrame(
        rows, "transaction_id string, timestamp string, transaction_type string, merchant_category string, "
              "amount double, label string, phase int")


def test_training_rows_are_dealt_into_bounded_parts(spark):
    assert in_parts(spark.range(1000).coalesce(1), 100).rdd.getNumPartitions() == 10
    assert in_parts(spark.range(100).coalesce(1), 100).rdd.getNumPartitions() == 1
