"""Reading the Parquet tables of a data folder, and path helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.session import table_path, work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the work folder and read back, so that Spark knows its size in bytes."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system it lies on (Hadoop's default without a scheme)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def _norm(path: str) -> str:
    path = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return path + "/"


def paths_overlap(a: str, b: str) -> bool:
    """True when one path is the other or lies inside it."""
    na, nb = _norm(a), _norm(b)
    return na.startswith(nb) or nb.startswith(na)


def input_paths(df: DataFrame) -> list[str]:
    """Files a DataFrame reads (empty when it has no file source)."""
    try:
        return list(df.inputFiles())
    except Exception:
        return []


def check_output_apart(df: DataFrame, output: str) -> None:
    """Refuse an output location that overlaps any file the input reads.

    Overwriting a table while reading it deletes the data before the job fails.
    """
    for path in input_paths(df):
        if paths_overlap(path, output):
            raise ValueError(f"output {output} overlaps input {path}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
