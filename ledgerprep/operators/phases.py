"""Stratified phase split, phase summary and optimiser steps per phase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.operators.ranking import SeededOrder, cut_by_rank

DEFAULT_WEIGHTS = (4, 3, 3)
# Epochs per training phase (phase 1 longest, later phases refine).
DEFAULT_PHASE_EPOCHS = {1: 3, 2: 2, 3: 2}


def phase_cuts(weights: Sequence[int]):
    """Cut ranks of a stratum of size n: ``(n * cumulative weight) div total weight``, in integers."""
    total_weight = sum(weights)
    cumulative = []
    acc = 0
    for w in weights[:-1]:
        acc += w
        cumulative.append(acc)

    def cuts(n: Column) -> list[Column]:
        out = []
        for cum in cumulative:
            scaled = n * F.lit(cum)
            out.append(((scaled - F.pmod(scaled, F.lit(total_weight))) / F.lit(total_weight)).cast("long"))
        return out

    return cuts


def split_phases(df: DataFrame, strata: Sequence[str], keys: Sequence[str], weights: Sequence[int] = DEFAULT_WEIGHTS,
                 seed: int = 42, unique: bool = False, out: str = "phase") -> DataFrame:
    """Add ``out`` (1, 2, 3, ...): disjoint phases of each stratum in the given integer weights.

    In a stratum of n rows, seeded ranks up to ``n*4 div 10`` are phase 1, up to
    ``n*7 div 10`` phase 2 and the rest phase 3 (for weights 4:3:3).
    """
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    order = SeededOrder(tuple(keys), seed, "split", unique)
    return cut_by_rank(df, order, phase_cuts(weights), tuple(strata), out).withColumn(out, F.col(out).cast("int"))


def phase_summary(df: DataFrame, phase_col: str = "phase", label_col: str = "label") -> DataFrame:
    """Rows per phase and label, plus one row per phase with a null label holding its total."""
    grouped = df.rollup(phase_col, label_col).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.grouping(phase_col).alias("_g_phase"),
        F.grouping(label_col).alias("_g_label"))
    return (grouped.where(F.col("_g_phase") == 0)
            .orderBy(F.col(phase_col), F.col("_g_label").desc(), F.col(label_col))
            .select(F.col(phase_col).cast("int").alias("phase"), F.col(label_col).alias("label"), "n_rows"))


def steps_per_phase(phase_sizes: DataFrame, epochs: dict[int, int] = DEFAULT_PHASE_EPOCHS,
                    batch_size: int = 4, accumulate: int = 4, phase_col: str = "phase",
                    size_col: str = "n_rows") -> DataFrame:
    """Optimiser steps of each phase: ``epochs * ceil(n / (batch_size * accumulate))``."""
    per_step = batch_size * accumulate
    epoch_map = F.create_map(*[x for k, v in sorted(epochs.items()) for x in (F.lit(k), F.lit(v))])
    n = F.col(size_col)
    return phase_sizes.select(
        F.col(phase_col).cast("int").alias("phase"),
        n.cast("long").alias("n_rows"),
        F.try_element_at(epoch_map, F.col(phase_col)).cast("int").alias("epochs"),
        ((n + batch_size - 1) / batch_size).cast("long").alias("batches_per_epoch"),
        ((n + per_step - 1) / per_step).cast("long").alias("steps_per_epoch"),
    ).withColumn("total_steps", (F.col("epochs") * F.col("steps_per_epoch")).cast("long")).orderBy("phase")
