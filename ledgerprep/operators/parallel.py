"""Spread CPU-heavy row work over all cores when the input arrives in few partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerprep.sources.tables import input_paths


def spread(df: DataFrame) -> DataFrame:
    """Deal a file scan of fewer files than the cluster has cores over all cores.

    Text rendering and tokenising cost far more per row than reading, so a table stored
    in a few files would otherwise be rendered by a few tasks. Only the list of files is
    looked at; nothing runs. Streams and other inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 0 < len(input_paths(df)) < cores else df


def part_count(df: DataFrame, rows: int) -> int:
    """How many parts of about ``rows`` rows hold ``df``, but at least one per core."""
    return max(-(-df.count() // rows), df.sparkSession.sparkContext.defaultParallelism)


def in_parts(df: DataFrame, rows: int) -> DataFrame:
    """``df`` dealt evenly into parts of at most about ``rows`` rows; unchanged if all its rows fit into one."""
    return df if df.count() <= rows else df.repartition(part_count(df, rows))
