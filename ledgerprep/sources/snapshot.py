"""Write-once snapshots: keep the original of a table before a job rewrites its data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.sources.tables import list_dir, path_exists

PREFIX = "copy-"


def _copies(spark: SparkSession, path: str) -> tuple[list[str], int]:
    """Finished copies in ``path``, oldest first, and the number of the next one."""
    numbers = sorted(int(n.removeprefix(PREFIX)) for n in list_dir(spark, path)
                     if n.startswith(PREFIX) and n.removeprefix(PREFIX).isdigit())
    names = [f"{path}/{PREFIX}{n}" for n in numbers]
    return [n for n in names if path_exists(spark, f"{n}/_SUCCESS")], max(numbers, default=0) + 1


def snapshot(df: DataFrame, path: str) -> bool:
    """Write ``df`` into ``path`` as Parquet unless a finished copy is there; True when this call wrote it.

    A finished copy is never replaced. A copy left unfinished by a stopped run does not
    count: a new one is written beside it.
    """
    finished, number = _copies(df.sparkSession, path)
    if finished:
        return False
    df.write.parquet(f"{path}/{PREFIX}{number}")
    return True


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot kept in ``path``."""
    finished, _ = _copies(spark, path)
    if not finished:
        raise FileNotFoundError(f"no snapshot at {path}")
    return spark.read.parquet(finished[0])
