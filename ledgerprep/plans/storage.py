"""Storage jobs: write-once snapshots, CSV and corpus round trips, Arrow shards, serving requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.plans.common import TRANSFERS, payments, vocabulary, with_messages
from ledgerprep.plans.feed import preprocess_corpus
from ledgerprep.schemas import TRANSACTION_SCHEMA
from ledgerprep.session import work_dir
from ledgerprep.sources.corpus import (
    CorpusNotFoundError,
    read_arrow_shards,
    read_corpus,
    write_arrow_shards,
    write_corpus,
    write_json_lines,
)
from ledgerprep.sources.csv_files import read_csv, write_csv
from ledgerprep.sources.snapshot import read_snapshot, snapshot
from ledgerprep.sources.tables import read_table

log = logging.getLogger("ledgerprep")

DEFAULT_MODEL_NAME = "served-model"
MAX_TOKENS = 10
TEMPERATURE = 0.0


def run_snapshot_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """A snapshot of the transactions; a later request for another table leaves it unchanged."""
    path = work_dir(spark, "snapshot")
    snapshot(payments(spark, data_dir), path)
    snapshot(read_table(spark, data_dir, TRANSFERS), path)
    return read_snapshot(spark, path)


def run_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions written as headed CSV in id order and read back with the declared schema."""
    path = work_dir(spark, "csv-roundtrip")
    write_csv(payments(spark, data_dir), path, order_by=["transaction_id"])
    return read_csv(spark, path, TRANSACTION_SCHEMA)


def run_corpus_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """A corpus saved twice at one location (the second save replaces it) and loaded back."""
    path = work_dir(spark, "corpus-roundtrip")
    try:
        read_corpus(spark, path)
    except CorpusNotFoundError as missing:
        log.info("as expected before saving: %s", missing)
    corpus = preprocess_corpus(spark, data_dir, work_dir(spark, "corpus"))
    write_corpus(corpus, path)
    write_corpus(corpus, path)
    return read_corpus(spark, path)


def run_corpus_arrow_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus exported as Arrow IPC shards and read back from them."""
    corpus = preprocess_corpus(spark, data_dir, work_dir(spark, "corpus"))
    path = work_dir(spark, "arrow-shards")
    write_arrow_shards(corpus, path)
    return read_arrow_shards(spark, path)


def inference_requests(df: DataFrame, vocab, model: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """One chat-completion request per row: system and user turns, no answer."""
    return with_messages(df, vocab, answer=False).select(
        "transaction_id", F.lit(model).alias("model"), "messages",
        F.lit(MAX_TOKENS).alias("max_tokens"), F.lit(TEMPERATURE).alias("temperature"))


def run_inference_requests_job(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Serving requests for every transaction, written as JSON Lines (one object per line)."""
    requests = inference_requests(payments(spark, data_dir), vocabulary(spark, data_dir), model)
    write_json_lines(requests, f"{work_dir(spark, 'requests')}/jsonl", ["model", "messages", "max_tokens", "temperature"])
    return requests
