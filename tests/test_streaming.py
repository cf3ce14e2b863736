"""Streaming jobs over several arriving files, stopped and resumed from their checkpoints."""

from pyspark.sql import functions as F

from ledgerprep.plans.common import vocabulary
from ledgerprep.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from ledgerprep.streaming import jobs

CATALOG = [
    ("", "CLEAN", "ok"), ("clean", "CLEAN", "ok"), ("card_testing", "CARD_TESTING", "probe"),
    ("account_takeover", "ACCOUNT_TAKEOVER", "takeover"), ("geo_anomaly", "GEO_ANOMALY", "geo"),
    ("money_laundering_ring", "MONEY_LAUNDERING_RING", "ring"), ("phishing", "PHISHING", "phish"),
    ("identity_theft", "IDENTITY_THEFT", "identity"),
]


def _payments(spark, start, n):
    # Made-up transactions for the test: every fifth flagged, one repeated row per part.
    rows = []
    for i in range(start, start + n):
        row = [None] * len(TRANSACTION_COLUMNS)
        row[0] = f"TXN{i:06d}"
        row[2], row[3], row[6] = f"CUST{i % 7}", f"CARD{i % 7}-0", "MER1"
        row[12], row[13] = "purchase", float(i % 50) + 0.25
        row[15] = 1 if i % 5 == 0 else 0
        row[16] = ["card_testing", " Geo Anomaly ", "refund abuse"][i % 3] if i % 5 == 0 else None
        rows.append(tuple(row))
    rows.append(rows[0])
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def _setup(spark, scratch):
    data = f"{scratch}/data"
    spark.createDataFrame(CATALOG, "raw_key string, label string, description string") \
        .write.parquet(f"{data}/label_catalog.parquet")
    _payments(spark, 0, 40).coalesce(1).write.parquet(f"{data}/card_payments.parquet")
    _payments(spark, 40, 40).coalesce(1).write.mode("append").parquet(f"{data}/card_payments.parquet")
    return data


def _add_third_file(spark, data):
    _payments(spark, 80, 45).coalesce(1).write.mode("append").parquet(f"{data}/card_payments.parquet")


def test_corpus_appends_each_row_once(spark, scratch):
    data = _setup(spark, scratch)
    root = f"{scratch}/corpus"
    assert jobs.run_stream_corpus_build(spark, data, root).count() == 82
    _add_third_file(spark, data)
    again = jobs.run_stream_corpus_build(spark, data, root)
    assert again.count() == 128
    assert again.groupBy("transaction_id").count().where(F.col("count") > 2).count() == 0


def test_stream_balance_keeps_positives_and_matches_them(spark, scratch):
    data = _setup(spark, scratch)
    root = f"{scratch}/balance"
    jobs.run_stream_balance(spark, data, root).collect()
    _add_third_file(spark, data)
    kept = jobs.run_stream_balance(spark, data, root)
    counts = {r.is_fraud: r["count"] for r in kept.groupBy("is_fraud").count().collect()}
    table = spark.read.parquet(f"{data}/card_payments.parquet")
    positives = table.where(F.col("is_fraud") == 1).count()
    assert counts[1] == positives and counts[0] == positives


def test_requests_are_packed_and_written_once(spark, scratch):
    data = _setup(spark, scratch)
    root = f"{scratch}/requests"
    jobs.run_stream_inference_requests(spark, data, root)
    _add_third_file(spark, data)
    requests = jobs.run_stream_inference_requests(spark, data, root)
    assert requests.count() == spark.read.parquet(f"{data}/card_payments.parquet").count()
    assert all(path.endswith(".json.gz") for path in requests.inputFiles())
