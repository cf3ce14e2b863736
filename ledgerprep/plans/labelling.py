"""Label and text jobs over the transactions: each takes ``(spark, data_dir)``.

These are the checks a data team runs before and after building a corpus: how the
raw flags and types map to labels, how spellings vary, which rows conflict, and
what each chat turn and rendered training text looks like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.functions.chat import CHATML, PHI3
from ledgerprep.functions.labels import clean_labels
from ledgerprep.functions.prompts import system_prompt_text, with_narrative
from ledgerprep.functions.text import with_field_text
from ledgerprep.operators import balancing, conversations, profiles
from ledgerprep.operators.card_history import card_history
from ledgerprep.plans.common import (
    build_corpus,
    payments,
    vocabulary,
    with_canonical_label,
    with_messages,
)
from ledgerprep.sources.tables import read_table


def run_clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing flags as 0 and missing types as ``""``; every row kept."""
    return clean_labels(payments(spark, data_dir)).select("transaction_id", "is_fraud", "fraud_type")


def run_class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows flagged exactly 1 (positive) or 0 (negative); others belong to neither side."""
    return balancing.class_sides(payments(spark, data_dir), "is_fraud").select("transaction_id", "is_fraud", "side")


def run_canonical_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's canonical label."""
    vocab = vocabulary(spark, data_dir)
    return with_canonical_label(payments(spark, data_dir), vocab).select("transaction_id", "label")


def run_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per flag value, total rows and column count of the transactions."""
    return balancing.class_counts(payments(spark, data_dir), "is_fraud")


def run_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per canonical label, most frequent first."""
    vocab = vocabulary(spark, data_dir)
    return profiles.label_distribution(with_canonical_label(payments(spark, data_dir), vocab))


def run_label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored fraud-type spelling among flagged rows, with its label and count."""
    return profiles.label_spelling_variants(payments(spark, data_dir), vocabulary(spark, data_dir))


def run_unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels outside the vocabulary, which a classifier must refuse to learn."""
    vocab = vocabulary(spark, data_dir)
    return profiles.unknown_labels(with_canonical_label(payments(spark, data_dir), vocab), vocab)


def run_flag_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose flag and type disagree, or whose flag is missing or odd."""
    return profiles.flag_type_conflicts(payments(spark, data_dir), vocabulary(spark, data_dir))


def run_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with its card's recent history, which tells card testing and takeovers from normal use."""
    return card_history(payments(spark, data_dir))


def run_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many transactions were delivered more than once, and whether their copies agree."""
    return profiles.duplicate_deliveries(payments(spark, data_dir))


def run_field_text(spark: SparkSession, data_dir: str, column: str = "amount") -> DataFrame:
    """One field printed as the narrative prints it (default: the amount)."""
    df = with_field_text(payments(spark, data_dir), column, "value")
    return df.select("transaction_id", "value")


def run_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user turn of every transaction."""
    return with_narrative(payments(spark, data_dir), "content").select("transaction_id", "content")


def run_system_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The system turn built from the label catalogue (one row)."""
    text = system_prompt_text(vocabulary(spark, data_dir))
    return spark.createDataFrame([(text,)], "content string")


def run_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-turn conversation of every transaction."""
    vocab = vocabulary(spark, data_dir)
    return with_messages(payments(spark, data_dir), vocab).select("transaction_id", "messages")


def run_render_chat_chatml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts with ChatML role markers."""
    return build_corpus(payments(spark, data_dir), vocabulary(spark, data_dir), CHATML)


def run_render_chat_phi3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts with Phi-3 role markers."""
    return build_corpus(payments(spark, data_dir), vocabulary(spark, data_dir), PHI3)


def run_render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each multi-turn conversation of the shared conversations table as one ChatML string."""
    turns = read_table(spark, data_dir, "conversations")
    return conversations.render_conversations(turns).withColumn("conv_id", F.col("conv_id").cast("long"))


# Reference SQL (DuckDB, tables registered as views under their names) stating what
# the label queries return; the tests compare the Spark results with it.
_EDGE_SPACE_CLASS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                     r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_LABEL_KEY_SQL = (f"replace(lower(regexp_replace(coalesce(fraud_type, ''), "
                  f"'^{_EDGE_SPACE_CLASS}+|{_EDGE_SPACE_CLASS}+$', '', 'g')), ' ', '_')")
_LABELLED_SQL = f"""
    SELECT p.*, CASE WHEN coalesce(p.is_fraud, 0) = 0 THEN 'CLEAN'
                     ELSE coalesce(c.label, upper(p.label_key)) END AS label
    FROM (SELECT *, {_LABEL_KEY_SQL} AS label_key FROM card_payments) p
    LEFT JOIN label_catalog c ON c.raw_key = p.label_key"""

CLEANED_LABELS_SQL = """
SELECT transaction_id, coalesce(is_fraud, 0) AS is_fraud, coalesce(fraud_type, '') AS fraud_type
FROM card_payments"""

FLAG_SIDES_SQL = """
SELECT transaction_id, is_fraud, CASE WHEN is_fraud = 1 THEN 'positive' ELSE 'negative' END AS side
FROM card_payments WHERE is_fraud IN (0, 1)"""

FLAG_COUNTS_SQL = """
SELECT CAST(count_if(is_fraud = 1) AS BIGINT) AS positives,
       CAST(count_if(is_fraud = 0) AS BIGINT) AS negatives,
       CAST(count_if(is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS BIGINT) AS other,
       CAST(count(*) AS BIGINT) AS total,
       CAST(17 AS INTEGER) AS columns
FROM card_payments"""

CANONICAL_LABELS_SQL = f"SELECT transaction_id, label FROM ({_LABELLED_SQL})"

LABEL_COUNTS_SQL = f"""
SELECT label, CAST(count(*) AS BIGINT) AS n_rows FROM ({_LABELLED_SQL})
GROUP BY label ORDER BY n_rows DESC, label"""

UNKNOWN_LABEL_COUNTS_SQL = f"""
SELECT label, CAST(count(*) AS BIGINT) AS n_rows, min(transaction_id) AS example_id FROM ({_LABELLED_SQL})
WHERE label NOT IN (SELECT label FROM label_catalog)
GROUP BY label ORDER BY label"""

SPELLING_VARIANTS_SQL = f"""
SELECT fraud_type,
       coalesce((SELECT c.label FROM label_catalog c WHERE c.raw_key = k), upper(k)) AS label,
       n_rows
FROM (SELECT fraud_type, {_LABEL_KEY_SQL} AS k, CAST(count(*) AS BIGINT) AS n_rows
      FROM card_payments WHERE is_fraud IS NOT NULL AND is_fraud <> 0 GROUP BY fraud_type)
ORDER BY label, n_rows DESC, fraud_type NULLS FIRST"""

FLAG_TYPE_CONFLICTS_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
kinds AS (
    SELECT 'flagged_clean' AS kind, transaction_id FROM l WHERE is_fraud >= 1 AND label = 'CLEAN'
    UNION ALL SELECT 'unflagged_typed', transaction_id FROM l
        WHERE is_fraud = 0 AND lower(regexp_replace(coalesce(fraud_type, ''),
              '^{_EDGE_SPACE_CLASS}+|{_EDGE_SPACE_CLASS}+$', '', 'g')) NOT IN ('', 'clean')
    UNION ALL SELECT 'missing_flag', transaction_id FROM l WHERE is_fraud IS NULL
    UNION ALL SELECT 'odd_flag', transaction_id FROM l WHERE is_fraud IS NOT NULL AND is_fraud NOT IN (0, 1)),
names AS (SELECT * FROM (VALUES ('flagged_clean'), ('unflagged_typed'), ('missing_flag'), ('odd_flag')) t(kind))
SELECT n.kind, CAST(count(k.transaction_id) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT k.transaction_id) AS BIGINT) AS n_ids
FROM names n LEFT JOIN kinds k ON k.kind = n.kind GROUP BY n.kind"""

CONVERSATION_TEXTS_SQL = """
SELECT conv_id, CAST(count(*) AS INTEGER) AS n_turns,
       string_agg('<|im_start|>' || role || chr(10) || coalesce(text, '') || '<|im_end|>' || chr(10), ''
                  ORDER BY turn, role, coalesce(text, '')) AS text
FROM (SELECT DISTINCT conv_id, turn, role, text FROM conversations WHERE turn IS NOT NULL AND role IS NOT NULL)
GROUP BY conv_id"""

DUPLICATE_DELIVERIES_SQL = """
WITH per AS (
    SELECT transaction_id, count(*) AS n,
           count(DISTINCT (transaction_id, timestamp, customer_id, card_id, device_id, ip_address, merchant_id, merchant_category, merchant_country, merchant_city, merchant_latitude, merchant_longitude, transaction_type, amount, currency, is_fraud, fraud_type)) AS variants
    FROM card_payments GROUP BY transaction_id)
SELECT CAST(count(*) AS BIGINT) AS n_ids, CAST(count_if(n > 1) AS BIGINT) AS ids_repeated,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_copies,
       CAST(count_if(variants > 1) AS BIGINT) AS ids_with_differing_copies,
       CAST(coalesce(max(n), 0) AS BIGINT) AS max_copies
FROM per"""
