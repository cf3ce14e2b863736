"""Whole prompts, conversations and requests against strings written out by hand. The payment is made up for the test."""

import json

from ledgerprep.functions.chat import PHI3
from ledgerprep.functions.labels import LabelVocabulary
from ledgerprep.plans.common import build_corpus, with_messages
from ledgerprep.schemas import TRANSACTION_SCHEMA

SYSTEM = """You are a Senior Financial Forensic Analyst trained to classify payment transactions. \
For each transaction, output ONLY the single most applicable fraud classification label. \
Valid labels and their definitions:
CLEAN — No fraud.
PHISHING — Lured to pay.
Respond with exactly one label from the list above and nothing else."""

USER = """Analyse the following payment transaction and classify it:

  Transaction ID   : T1
  Timestamp        : 2026-01-02T03:04:05Z
  Customer ID      : C1
  Merchant Category: grocery
  Transaction Type : purchase
  Amount (USD)     : 12.5
  Merchant Country : nan
  Merchant City    : Køge
  Card ID          : K1
  Device ID        : nan
  IP Address       : 10.0.0.1

What is the fraud classification for this transaction?"""


def _payment(spark):
    values = {"transaction_id": "T1", "timestamp": "2026-01-02T03:04:05Z", "customer_id": "C1", "card_id": "K1", "ip_address": "10.0.0.1",
              "merchant_category": "grocery", "merchant_city": "Køge", "transaction_type": "purchase", "amount": 12.5, "is_fraud": 1,
              "fraud_type": " Phishing "}
    return spark.createDataFrame([tuple(values.get(f.name) for f in TRANSACTION_SCHEMA)], TRANSACTION_SCHEMA)


def _vocabulary(spark):
    rows = [("", "CLEAN", "No fraud."), ("clean", "CLEAN", "No fraud."), ("phishing", "PHISHING", "Lured to pay.")]
    return LabelVocabulary.from_catalog(spark.createDataFrame(rows, "raw_key string, label string, description string"))


def test_messages(spark):
    row = with_messages(_payment(spark), _vocabulary(spark)).first()
    assert [tuple(m) for m in row["messages"]] == [("system", SYSTEM), ("user", USER), ("assistant", "PHISHING")]


def test_corpus_texts(spark):
    payment, vocabulary = _payment(spark), _vocabulary(spark)
    chatml = f"<|im_start|>system\n{SYSTEM}<|im_end|>\n<|im_start|>user\n{USER}<|im_end|>\n<|im_start|>assistant\nPHISHING<|im_end|>\n"
    assert [tuple(r) for r in build_corpus(payment.union(payment), vocabulary).collect()] == [("T1", chatml)] * 2
    phi3 = f"<|system|>\n{SYSTEM}<|end|>\n<|user|>\n{USER}<|end|>\n<|assistant|>\nPHISHING<|end|>\n<|endoftext|>"
    assert build_corpus(payment, vocabulary, PHI3).first()["text"] == phi3
