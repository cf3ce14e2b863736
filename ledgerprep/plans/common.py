"""Shared steps of the jobs: inputs, the label vocabulary, corpus rendering and materialisation."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.functions.chat import CHATML, ChatTemplate, render_turns
from ledgerprep.functions.labels import LabelVocabulary, canonical_label
from ledgerprep.functions.prompts import messages_column, system_prompt_text, with_narrative
from ledgerprep.operators.parallel import spread
from ledgerprep.session import work_dir
from ledgerprep.sources.tables import read_table

log = logging.getLogger("ledgerprep")

PAYMENTS = "card_payments"
TRANSFERS = "transfers"
CSV_LINES = "csv_lines"
CATALOG = "label_catalog"


def vocabulary(spark: SparkSession, data_dir: str) -> LabelVocabulary:
    """The label vocabulary of the data folder's label catalogue."""
    return LabelVocabulary.from_catalog(read_table(spark, data_dir, CATALOG))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAYMENTS)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage of a multi-stage result so later steps (and retries after a
    lost executor) start from stored rows instead of recomputing the whole plan.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_canonical_label(df: DataFrame, vocab: LabelVocabulary, out: str = "label",
                         flag_col: str = "is_fraud", type_col: str = "fraud_type") -> DataFrame:
    flag = F.col(flag_col) if flag_col in df.columns else F.lit(0)
    fraud_type = F.col(type_col) if type_col in df.columns else F.lit("")
    return df.withColumn(out, canonical_label(flag, fraud_type, vocab))


def with_messages(df: DataFrame, vocab: LabelVocabulary, out: str = "messages", answer: bool = True) -> DataFrame:
    """Add the conversation: system turn, user narrative and (with ``answer``) the label."""
    staged = with_narrative(spread(df), "__narrative")
    if answer:
        staged = with_canonical_label(staged, vocab, "__label")
    system = system_prompt_text(vocab)
    col = messages_column(system, F.col("__narrative"), F.col("__label") if answer else None)
    return staged.withColumn(out, col).drop("__narrative", "__label")


def with_training_text(df: DataFrame, vocab: LabelVocabulary, template: ChatTemplate = CHATML,
                       out: str = "text", present_col: str | None = None, extra: Column | None = None,
                       dealt: bool = False) -> DataFrame:
    """Add the rendered training text: the three turns flattened by ``template`` in one ``concat``.

    ``extra`` is text that the user turn shows after its field lines. ``dealt`` tells that a
    shuffle has just spread the rows over the cluster, so that they need not move again.
    """
    df = df if dealt else spread(df)
    staged = with_canonical_label(with_narrative(df, "__narrative", present_col=present_col, extra=extra), vocab, "__label")
    turns = [("system", F.lit(system_prompt_text(vocab))), ("user", F.col("__narrative")),
             ("assistant", F.col("__label"))]
    return staged.withColumn(out, render_turns(turns, template)).drop("__narrative", "__label")


def build_corpus(df: DataFrame, vocab: LabelVocabulary, template: ChatTemplate = CHATML,
                 keep: tuple[str, ...] = ("transaction_id",)) -> DataFrame:
    """One training text per input row (no filtering, no de-duplication) with ``keep`` columns."""
    return with_training_text(df, vocab, template).select(*keep, "text")


def log_label_distribution(labelled: DataFrame, label_col: str = "label") -> None:
    """Log rows per label, most frequent first (one small aggregate)."""
    from ledgerprep.operators.profiles import label_distribution

    for row in label_distribution(labelled, label_col).toLocalIterator():
        log.info("label %s: %d rows", row["label"], row["n_rows"])
