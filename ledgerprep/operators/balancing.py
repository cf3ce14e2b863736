"""Class filter, class counts, exact sampling and 50/50 balancing on a 0/1 flag."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.operators.ranking import (
    BUCKET,
    COUNT,
    OFFSET,
    SeededOrder,
    bucket_histogram,
    first_n,
    shuffle_positions,
    told_apart,
)
from ledgerprep.session import checkpoint_root


class BalanceError(ValueError):
    """Balancing is impossible: no positive rows, or more positives than negatives."""


@dataclass(frozen=True)
class ClassCounts:
    positives: int
    negatives: int
    other: int
    total: int
    columns: int


def class_counts(df: DataFrame, flag_col: str) -> DataFrame:
    """One row: rows flagged 1, flagged 0, anything else (null included), all rows, column count."""
    flag = F.col(flag_col)
    return df.agg(
        F.count_if(flag == 1).cast("long").alias("positives"),
        F.count_if(flag == 0).cast("long").alias("negatives"),
        F.count_if(flag.isNull() | ((flag != 0) & (flag != 1))).cast("long").alias("other"),
        F.count(F.lit(1)).cast("long").alias("total"),
    ).withColumn("columns", F.lit(len(df.columns)))


def collect_class_counts(df: DataFrame, flag_col: str) -> ClassCounts:
    """The counts of :func:`class_counts` on the driver (one small action)."""
    row = class_counts(df, flag_col).first()
    return ClassCounts(int(row.positives), int(row.negatives), int(row.other), int(row.total), int(row.columns))


def split_by_flag(df: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows flagged exactly 1 and rows flagged exactly 0; null and other flags are in neither."""
    flag = F.col(flag_col)
    return df.where(flag == 1), df.where(flag == 0)


def class_sides(df: DataFrame, flag_col: str, out: str = "side") -> DataFrame:
    """Rows flagged 0 or 1 with ``out`` = ``positive`` / ``negative``; other rows dropped."""
    flag = F.col(flag_col)
    return df.where((flag == 1) | (flag == 0)).withColumn(
        out, F.when(flag == 1, F.lit("positive")).otherwise(F.lit("negative")))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping every row (no de-duplication)."""
    if not dfs:
        raise ValueError("union_all needs at least one table")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def sample_exact(df: DataFrame, n: int, keys: Sequence[str], seed: int = 42, unique: bool = False) -> DataFrame:
    """Exactly ``n`` rows drawn without replacement, repeatable for a seed on any partitioning."""
    return first_n(df, SeededOrder(tuple(keys), seed, "sample", unique), n)


def check_balance(counts: ClassCounts) -> None:
    """Refuse impossible balancing before anything is written."""
    if counts.positives == 0:
        raise BalanceError("no positive rows: nothing to balance")
    if counts.positives > counts.negatives:
        raise BalanceError(
            f"{counts.positives} positive rows but only {counts.negatives} negative rows to sample from")


FLAG_CLASS = "_flag_class"


def balance_plan(df: DataFrame, flag_col: str, keys: Sequence[str], seed: int = 42,
                 unique: bool = False) -> tuple[ClassCounts, DataFrame, DataFrame, SeededOrder]:
    """The class counts, the negatives' bucket histogram, and the rows with an order that tells copies apart.

    Buckets depend only on the key, so a histogram by ``(class, bucket)`` serves
    both the counts (summed per class) and the exact sample of negatives.
    """
    columns = len(df.columns)
    df, order = told_apart(df, SeededOrder(tuple(keys), seed, "sample", unique))
    flag = F.col(flag_col)
    classed = df.withColumn(FLAG_CLASS, F.when(flag == 1, F.lit(1)).when(flag == 0, F.lit(0)))
    hist = bucket_histogram(classed, order, (FLAG_CLASS,))
    per_class = {r[FLAG_CLASS]: int(r["n"]) for r in
                 hist.groupBy(FLAG_CLASS).agg(F.sum(COUNT).alias("n")).collect()}
    positives, negatives = per_class.get(1, 0), per_class.get(0, 0)
    other = per_class.get(None, 0)
    counts = ClassCounts(positives, negatives, other, positives + negatives + other, columns)
    negatives_hist = hist.where(F.col(FLAG_CLASS) == 0).select(BUCKET, COUNT, OFFSET)
    return counts, negatives_hist, df, order


def balance(df: DataFrame, flag_col: str, keys: Sequence[str], seed: int = 42, unique: bool = False,
            position_col: str = "position", plan: tuple[ClassCounts, DataFrame, DataFrame, SeededOrder] | None = None) -> DataFrame:
    """Every positive plus an equal-size seeded sample of negatives, with a shuffled ``position``.

    Raises :class:`BalanceError` when there is no positive or more positives than
    negatives. The input is read three times (histogram, positives, sample), each a
    scan without shuffle except the sample's boundary bucket; the 2P balanced rows
    are checkpointed and shuffled once for their positions.
    """
    counts, negatives_hist, rows, order = plan or balance_plan(df, flag_col, keys, seed, unique)
    check_balance(counts)
    positives, negatives = split_by_flag(rows, flag_col)
    sampled = first_n(negatives, order, counts.positives, hist=negatives_hist)
    checkpoint_root(df.sparkSession)
    both = union_all(positives, sampled).checkpoint(eager=True)
    return shuffle_positions(both, order.with_salt("shuffle"), position_col).select(*df.columns, position_col)


def keep_probability(positives: int, negatives: int) -> float:
    return 0.0 if negatives == 0 else min(1.0, positives / negatives)


def approx_balance(df: DataFrame, flag_col: str, keys: Sequence[str], seed: int = 42,
                   counts: ClassCounts | None = None, row_id: Sequence[str] = ()) -> DataFrame:
    """Every positive and each negative with probability P/N, decided by a seeded hash in one pass.

    The coin of a row is a hash of its keys and ``row_id`` columns (for a file scan,
    its file and row index, so identical copies get coins of their own), or of its
    whole content when no ``row_id`` is given (then identical copies share a coin).
    Either way it does not depend on the partitioning.
    """
    counts = counts or collect_class_counts(df, flag_col)
    p = keep_probability(counts.positives, counts.negatives)
    identity = [F.col(c) for c in row_id] if row_id else [F.col(c) for c in df.columns]
    coin = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("keep"), *[F.col(k) for k in keys], *identity), 11)
    uniform = coin.cast("double") / F.lit(float(1 << 53))
    flag = F.col(flag_col)
    return df.where((flag == 1) | ((flag == 0) & (uniform < F.lit(p))))
