"""Structured Streaming jobs over arriving transactions, transfers and CSV export lines.

Every job reads a file source with a declared schema and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off: file sinks record
committed batches in their own log, and ``foreachBatch`` sinks write each batch
under its batch id and skip ids already written, so a replayed batch is never
written twice. Aggregates keep one state row per key and no watermark, so late
rows are counted like any other. The ``run_*`` functions drive a job to the end
of its input with an ``availableNow`` trigger and return the sink's final rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.functions.labels import LabelVocabulary
from ledgerprep.ml.classifier import FraudClassifier
from ledgerprep.ml.transfers import TransferModel
from ledgerprep.operators import balancing as bal
from ledgerprep.operators.card_history import DAY, event_time
from ledgerprep.operators.feed import tokenize
from ledgerprep.operators.ranking import SeededOrder, first_n
from ledgerprep.plans.common import CSV_LINES, PAYMENTS, TRANSFERS, vocabulary, with_canonical_label
from ledgerprep.plans.common import with_training_text
from ledgerprep.plans.csv_jobs import warn_of_missing_labels
from ledgerprep.plans.storage import inference_requests
from ledgerprep.session import table_path, work_dir
from ledgerprep.sources import csv_exports
from ledgerprep.sources.corpus import JSON_LINES_OPTIONS
from ledgerprep.sources.tables import list_dir, path_exists, read_table

ARRIVALS = "payment_arrivals"

# Deliveries more than 24 hours after their payment, per UTC day of the payment.
LATE_ARRIVALS_SQL = r"""
WITH paid AS (
  SELECT epoch_us(arrived_at) AS arrived, epoch_us(CAST(
    CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d\d:?\d\d)$') THEN "timestamp" ELSE "timestamp" || 'Z' END
    AS TIMESTAMPTZ)) AS paid_at
  FROM payment_arrivals)
SELECT DATE '1970-01-01' + CAST(paid_at // 86400000000 AS INTEGER) AS day, count(*) AS n_late
FROM paid WHERE arrived - paid_at > 86400000000 GROUP BY day
"""


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of the data folder as a stream of arriving files (schema declared from the table).

    The table may be one file or a folder of files; new files matching it are
    picked up as they land: all at once, or ``files_per_batch`` at a time.
    """
    schema = read_table(spark, data_dir, name).schema
    path = table_path(data_dir, name)
    if not any(ch in path for ch in "*?["):
        path = path[:-1] + "[" + path[-1] + "]"  # a glob, so a single-file table streams too
    reader = spark.readStream.schema(schema).option("basePath", data_dir)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, sink: Callable, checkpoint: str) -> None:
    """Run a streaming query over everything available now, then stop."""
    query = sink(stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True))
    query.awaitTermination()


def append_to_files(stream: DataFrame, out: str, checkpoint: str, fmt: str = "parquet", **options: str) -> None:
    """Append a stream to a file sink (exactly once through the sink's commit log)."""
    run_to_end(stream, lambda w: w.format(fmt).outputMode("append").options(**options).option("path", out).start(), checkpoint)


def batches_once(writer: Callable[[DataFrame, str], None], out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes batch ``i`` to ``out/batch=i`` at most once.

    A batch folder counts as written once it has ``_SUCCESS``; a replay after a
    failed write appends beside the failed attempt's uncommitted ``_temporary`` files,
    which readers ignore.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        target = f"{out}/batch={batch_id:012d}"
        if path_exists(batch.sparkSession, f"{target}/_SUCCESS"):
            return
        writer(batch, target)

    return handle


def latest_batch(spark: SparkSession, out: str) -> str | None:
    """Folder of the newest completed batch of a ``foreachBatch`` sink."""
    done = sorted(n for n in list_dir(spark, out) if n.startswith("batch=") and path_exists(spark, f"{out}/{n}/_SUCCESS"))
    return f"{out}/{done[-1]}" if done else None


def running_totals(stream: DataFrame, out: str, checkpoint: str, schema: str) -> DataFrame:
    """Run a complete-mode aggregate; each batch writes the whole current result; return the last one."""
    spark = stream.sparkSession
    handle = batches_once(lambda b, t: b.write.mode("append").parquet(t), out)
    run_to_end(stream, lambda w: w.outputMode("complete").foreachBatch(handle).start(), checkpoint)
    last = latest_batch(spark, out)
    return spark.read.parquet(last) if last else spark.createDataFrame([], schema)


def _dirs(spark: SparkSession, name: str, root: str | None) -> tuple[str, str]:
    """Sink and checkpoint folders under ``root`` (a new work folder when not given).

    Passing the same ``root`` again resumes the job where its checkpoint left off.
    """
    root = root or work_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def corpus_stream(stream: DataFrame, vocab: LabelVocabulary) -> DataFrame:
    return with_training_text(stream, vocab).select("transaction_id", "text")


def run_stream_corpus_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append each arriving transaction's training text to the corpus."""
    out, ckpt = _dirs(spark, "stream-corpus", root)
    append_to_files(corpus_stream(read_stream(spark, data_dir, PAYMENTS), vocabulary(spark, data_dir)), out, ckpt)
    return spark.read.parquet(out)


def run_stream_label_distribution(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running rows per canonical label of the arriving transactions."""
    out, ckpt = _dirs(spark, "stream-labels", root)
    labelled = with_canonical_label(read_stream(spark, data_dir, PAYMENTS), vocabulary(spark, data_dir))
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    final = running_totals(counts, out, ckpt, "label string, n_rows bigint")
    return final.orderBy(F.col("n_rows").desc(), "label")


def run_stream_class_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running flag counts of the arriving transactions."""
    out, ckpt = _dirs(spark, "stream-class-counts", root)
    flag = F.col("is_fraud")
    counts = read_stream(spark, data_dir, PAYMENTS).agg(
        F.sum((flag == 1).cast("long")).alias("positives"),
        F.sum((flag == 0).cast("long")).alias("negatives"),
        F.sum((flag.isNull() | ((flag != 0) & (flag != 1))).cast("long")).alias("other"),
        F.count(F.lit(1)).alias("total"))
    final = running_totals(counts, out, ckpt, "positives bigint, negatives bigint, other bigint, total bigint")
    return final.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                          for c in ("positives", "negatives", "other", "total")])


def run_stream_late_arrivals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running number of deliveries per UTC day of payment that arrive more than 24 hours late.

    There is no watermark, so a delivery counts however late it is; state is one row per day.
    """
    out, ckpt = _dirs(spark, "stream-late", root)
    paid = F.unix_micros(event_time(F.col("timestamp")))
    late = read_stream(spark, data_dir, ARRIVALS).where(F.unix_micros("arrived_at") - paid > DAY)
    counts = late.groupBy(F.date_from_unix_date(F.floor(paid / DAY).cast("int")).alias("day")).agg(F.count("*").alias("n_late"))
    return running_totals(counts, out, ckpt, "day date, n_late bigint").orderBy("day")


def run_stream_truncation_monitor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running per-label counts of arriving training texts over the 512-token cap."""
    out, ckpt = _dirs(spark, "stream-truncation", root)
    vocab = vocabulary(spark, data_dir)
    labelled = with_canonical_label(read_stream(spark, data_dir, PAYMENTS), vocab)
    texts = tokenize(with_training_text(labelled, vocab).select("label", "text"))
    counts = texts.groupBy("label").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sum(F.col("truncated").cast("long")).alias("truncated"),
        F.max("n_tokens").cast("int").alias("max_tokens"))
    final = running_totals(counts, out, ckpt, "label string, n_rows bigint, truncated bigint, max_tokens int")
    return final.orderBy("label")


def run_stream_inference_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """A serving request per arriving transaction, appended as JSON Lines."""
    out, ckpt = _dirs(spark, "stream-requests", root)
    requests = inference_requests(read_stream(spark, data_dir, PAYMENTS), vocabulary(spark, data_dir))
    append_to_files(requests, out, ckpt, fmt="json", **JSON_LINES_OPTIONS)
    schema = "transaction_id string, model string, messages array<struct<role:string,content:string>>, " \
             "max_tokens int, temperature double"
    return spark.read.schema(schema).json(out)


def run_stream_classify(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each arriving transaction labelled by the saved classifier (trained once per ``root``)."""
    from ledgerprep.plans.training import train_phase1_model

    root = root or work_dir(spark, "stream-classify")
    model_dir = f"{root}/model"
    if not FraudClassifier.is_saved(spark, model_dir):
        train_phase1_model(spark, data_dir, model_dir)
    model = FraudClassifier.load(spark, model_dir)
    out, ckpt = _dirs(spark, "stream-classify", root)
    stream = read_stream(spark, data_dir, PAYMENTS).drop("is_fraud", "fraud_type")
    append_to_files(model.classify(stream).select("transaction_id", "predicted_label"), out, ckpt)
    return spark.read.parquet(out)


def run_stream_transfer_scoring(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each arriving account transfer scored by the saved binary model (fitted once per ``root``)."""
    from ledgerprep.plans.training import fitted_transfer_model

    root = root or work_dir(spark, "stream-transfers")
    model_dir = f"{root}/model"
    if path_exists(spark, f"{model_dir}/metadata/_SUCCESS"):
        model = TransferModel.load(spark, model_dir)
    else:
        model, *_ = fitted_transfer_model(spark, data_dir, model_dir)
    out, ckpt = _dirs(spark, "stream-transfers", root)
    stream = read_stream(spark, data_dir, TRANSFERS).drop("isFraud")
    append_to_files(model.score(stream).select("transfer_id", "probability", "flag"), out, ckpt)
    return spark.read.parquet(out)


def run_stream_csv_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export files ingested as they land, with headers checked and bad lines quarantined beside the rows.

    Headers seen in earlier batches are kept in a table, so a file whose lines span
    batches still finds its header. ``header_checks`` tells for each header whether it has
    the label columns, which narrative columns it lacks and which columns are unknown.
    """
    root = root or work_dir(spark, "stream-csv")
    heads_dir, rows_dir, bad_dir = f"{root}/headers", f"{root}/rows", f"{root}/quarantine"
    checks_dir = f"{root}/header_checks"

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id:012d}"
        if path_exists(spark, f"{rows_dir}/{tag}/_SUCCESS"):
            return
        batch = batch.persist()
        if not path_exists(spark, f"{heads_dir}/{tag}/_SUCCESS"):
            batch.where(F.col("line_no") == 1).write.mode("append").parquet(f"{heads_dir}/{tag}")
        if not path_exists(spark, f"{checks_dir}/{tag}/_SUCCESS"):
            checks = csv_exports.header_check(batch.where(F.col("line_no") == 1)).drop("n_lines")
            checks.write.mode("append").parquet(f"{checks_dir}/{tag}")
            warn_of_missing_labels(spark.read.parquet(f"{checks_dir}/{tag}"))
        seen = spark.read.parquet(heads_dir).drop("batch").dropDuplicates(["file_name"])
        seen = seen.join(batch.select("file_name").distinct(), "file_name", "left_semi")
        lines = batch.where(F.col("line_no") > 1).unionByName(seen)
        parsed = csv_exports.parse_lines(lines).select(*csv_exports.PARSED_COLUMNS).persist()
        if not path_exists(spark, f"{bad_dir}/{tag}/_SUCCESS"):  # else written before a stop
            csv_exports.quarantine_of(parsed).write.mode("append").parquet(f"{bad_dir}/{tag}")
        csv_exports.rows_of(parsed).write.mode("append").parquet(f"{rows_dir}/{tag}")
        parsed.unpersist()
        batch.unpersist()

    stream = read_stream(spark, data_dir, CSV_LINES)
    run_to_end(stream, lambda w: w.foreachBatch(ingest_batch).start(), f"{root}/checkpoint")
    if not list_dir(spark, rows_dir):
        return csv_exports.ingest(read_table(spark, data_dir, CSV_LINES).limit(0))
    return spark.read.parquet(rows_dir).drop("batch")


def run_stream_balance(spark: SparkSession, data_dir: str, root: str | None = None, seed: int = 42) -> DataFrame:
    """Balance arriving transactions: every flagged row, and unflagged rows up to the flagged count so far.

    Each batch keeps its positives and a seeded exact sample of its negatives large
    enough to cover the deficit carried from earlier batches; the running counts
    are stored with every batch, so a restart continues from them.
    """
    root = root or work_dir(spark, "stream-balance")
    rows_dir, counts_dir = f"{root}/rows", f"{root}/counts"

    def balance_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id:012d}"
        if path_exists(spark, f"{counts_dir}/{tag}/_SUCCESS"):
            return
        last = latest_batch(spark, counts_dir)
        pos_total, neg_total = (0, 0)
        if last:
            row = spark.read.parquet(last).first()
            pos_total, neg_total = int(row["positives"]), int(row["negatives"])
        counts = bal.collect_class_counts(batch, "is_fraud")
        positives, negatives = bal.split_by_flag(batch, "is_fraud")
        take = max(0, min(pos_total + counts.positives - neg_total, counts.negatives))
        order = SeededOrder(("transaction_id",), seed, f"stream:{batch_id}")
        kept = positives.unionByName(first_n(negatives, order, take))
        attempt = f"{rows_dir}/{tag}-{uuid.uuid4().hex[:12]}"  # counts only once the line below names it
        kept.write.parquet(attempt)
        spark.createDataFrame([(pos_total + counts.positives, neg_total + take, attempt)],
                              "positives bigint, negatives bigint, rows string").write.mode("append").parquet(f"{counts_dir}/{tag}")

    stream = read_stream(spark, data_dir, PAYMENTS)
    run_to_end(stream, lambda w: w.foreachBatch(balance_batch).start(), f"{root}/checkpoint")
    finished = [r["rows"] for r in spark.read.parquet(counts_dir).collect()] if list_dir(spark, counts_dir) else []
    return spark.read.parquet(*finished) if finished else read_table(spark, data_dir, PAYMENTS).limit(0)

