"""The training feed: tokens, length reports, per-epoch order, batches and padding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.functions.tokens import EOS_ID, token_array, token_ids, tokenizer_file_ids
from ledgerprep.operators.parallel import spread
from ledgerprep.operators.ranking import SeededOrder, seeded_rank

MAX_LEN = 512
QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)


def tokenize(df: DataFrame, text_col: str = "text", max_len: int = MAX_LEN,
             tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens`` (full count), ``kept`` (capped), ``truncated`` and capped ``input_ids``.

    One example per sequence, no packing. The label is the last turn of a training
    text, so a truncated example has lost its label. Tokens are the regex tokens of
    :mod:`ledgerprep.functions.tokens`, or a model's ``tokenizer.json`` when given.
    """
    tokens = "__tokens"
    if tokenizer_file is not None:
        encoded = tokenizer_file_ids(df.sparkSession, F.col(text_col), tokenizer_file, max_len)
        staged = spread(df).withColumn(tokens, encoded).withColumns({
            "n_tokens": F.col(f"{tokens}.n_tokens"), "input_ids": F.col(f"{tokens}.input_ids")})
    else:
        staged = spread(df).withColumn(tokens, token_array(F.col(text_col))).withColumns({
            "n_tokens": F.size(tokens).cast("int"),
            "input_ids": token_ids(F.col(tokens), max_len),
        })
    return (staged
            .withColumns({
                "kept": F.least(F.col("n_tokens"), F.lit(max_len)).cast("int"),
                "truncated": F.col("n_tokens") > F.lit(max_len),
            })
            .drop(tokens))


def token_lengths(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add only ``n_tokens``, the full token count of ``text_col`` (null text: 0)."""
    return spread(df).withColumn("n_tokens", F.size(token_array(F.col(text_col))).cast("int"))


def truncation_report(tokenized: DataFrame, max_len: int = MAX_LEN, label_col: str = "label") -> DataFrame:
    """Per label: rows, rows over the cap (their label is cut off) and the longest example."""
    return (tokenized.groupBy(label_col).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(F.col("n_tokens") > max_len).cast("long").alias("truncated"),
        F.max("n_tokens").cast("int").alias("max_tokens"))
        .withColumnRenamed(label_col, "label").orderBy("label"))


def token_length_quantiles(tokenized: DataFrame, quantiles: Sequence[float] = QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``n_tokens`` in one pass (rank error at most 1/accuracy); 1.0 is the exact max."""
    row = tokenized.agg(
        F.percentile_approx("n_tokens", list(quantiles), accuracy).alias("qs"),
        F.max("n_tokens").alias("mx")).first()
    spark = tokenized.sparkSession
    values = row["qs"] or [None] * len(quantiles)
    data = [(float(q), int(row["mx"]) if q >= 1.0 and row["mx"] is not None else
             (int(v) if v is not None else None)) for q, v in zip(quantiles, values)]
    return spark.createDataFrame(data, "q double, n_tokens int")


def document_truncation(docs: DataFrame, max_len: int = MAX_LEN, text_col: str = "text",
                        group_col: str = "lang") -> DataFrame:
    """Per language: documents, documents over the cap and tokens the cap would cut."""
    lengths = token_lengths(docs, text_col)
    return (lengths.groupBy(group_col).agg(
        F.count(F.lit(1)).cast("long").alias("n_docs"),
        F.count_if(F.col("n_tokens") > max_len).cast("long").alias("over_cap"),
        F.coalesce(F.sum(F.greatest(F.col("n_tokens") - max_len, F.lit(0))), F.lit(0)).cast("long")
        .alias("tokens_cut"))
        .orderBy(F.col(group_col).asc_nulls_first()))


def assign_batches(df: DataFrame, key: str = "position", epochs: int = 3, batch_size: int = 4,
                   accumulate: int = 4, seed: int = 42) -> DataFrame:
    """One row per example and epoch: ``seq`` (a seeded permutation per epoch), ``batch`` and ``step``.

    All epochs are ranked in one shuffle; each epoch hashes the example key with its
    own epoch number, so orders differ between epochs. The last short batch is kept.
    """
    per_epoch = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    per_epoch = per_epoch.withColumn("epoch", F.col("epoch").cast("int"))
    order = SeededOrder((key, "epoch"), seed, "epoch", unique=True)
    ranked = seeded_rank(per_epoch, order, ("epoch",), "_seq_rank")
    seq = F.col("_seq_rank") - 1
    return ranked.withColumns({
        "seq": seq.cast("long"),
        "batch": F.floor(seq / batch_size).cast("long"),
        "step": F.floor(seq / (batch_size * accumulate)).cast("long"),
    }).drop("_seq_rank")


def pad_batches(df: DataFrame, pad_id: int = EOS_ID, ids_col: str = "input_ids", kept_col: str = "kept",
                batch_keys: Sequence[str] = ("epoch", "batch")) -> DataFrame:
    """Right-pad ids to the longest sequence of their batch; the mask comes from lengths, not ids."""
    longest = F.max(kept_col).over(Window.partitionBy(*batch_keys))
    gap = F.col("_pad_len") - F.col(kept_col)
    return (df.withColumn("_pad_len", longest)
            .withColumns({
                ids_col: F.concat(F.col(ids_col), F.array_repeat(F.lit(pad_id), gap)),
                "attention_mask": F.concat(F.array_repeat(F.lit(1), F.col(kept_col)), F.array_repeat(F.lit(0), gap)),
            })
            .drop("_pad_len"))


def padded_feed(tokens: DataFrame, key: str = "position", epochs: int = 3, batch_size: int = 4,
                accumulate: int = 4, seed: int = 42, pad_id: int = EOS_ID) -> DataFrame:
    """The padded training feed from tokenised examples, moving the token arrays only once.

    The per-epoch order, batches and each batch's pad length are computed on small
    key rows (key, kept length); the token arrays then join that plan in a single
    shuffle and are padded in place. ``tokens`` should be stored (it is read twice:
    once for lengths, once for ids).
    """
    plan = assign_batches(tokens.select(key, "kept"), key, epochs, batch_size, accumulate, seed)
    longest = plan.groupBy("epoch", "batch").agg(F.max("kept").alias("_pad_len"))
    plan = plan.join(longest, ["epoch", "batch"])
    joined = plan.join(tokens.drop("kept"), key)
    gap = F.col("_pad_len") - F.col("kept")
    return (joined.withColumns({
        "input_ids": F.concat(F.col("input_ids"), F.array_repeat(F.lit(pad_id), gap)),
        "attention_mask": F.concat(F.array_repeat(F.lit(1), F.col("kept")), F.array_repeat(F.lit(0), gap)),
    }).drop("_pad_len"))
