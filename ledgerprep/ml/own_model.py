"""Classifying with a model of one's own: any saved file, and code that answers many requests at once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprep.session import work_dir

BATCH = 256  # requests answered at a time

Answer = Callable[[list[list[dict[str, str]]]], list[str]]


def ship_file(spark: SparkSession, path: str) -> str:
    """Send the file at ``path`` to all workers, from any file system Spark reads; returns its name there.

    The name is new each time, so several versions of a model can be used in one session.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source = jvm.org.apache.hadoop.fs.Path(path)
    name = f"{uuid.uuid4().hex[:12]}-{source.getName()}"
    copy = jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, 'model')}/{name}")
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(source.getFileSystem(conf), source, copy.getFileSystem(conf), copy, False, conf):
        raise OSError(f"cannot copy {path}")
    spark.sparkContext.addFile(copy.toString())
    return name


def with_replies(requests: DataFrame, model_path: str, load: Callable[[str], Answer], out: str = "reply") -> DataFrame:
    """``requests`` with the model's reply to each row's ``messages``.

    ``load`` gets the model file's path on a worker and returns a function that turns a list of
    conversations (lists of ``{"role", "content"}``) into as many replies. It runs once per
    worker process. A model that returns another number of replies fails the job.
    """
    name = ship_file(requests.sparkSession, model_path)

    def make() -> Callable[..., np.ndarray]:
        answer = load(SparkFiles.get(name))

        def predict(system: np.ndarray, user: np.ndarray) -> np.ndarray:
            asked = [[{"role": "system", "content": s}, {"role": "user", "content": u}] for s, u in zip(system, user, strict=True)]
            replies = answer(asked)
            if len(replies) != len(asked):
                raise ValueError(f"the model gave {len(replies)} replies to {len(asked)} requests")
            return np.array(replies, object)

        return predict

    reply = predict_batch_udf(make, return_type=T.StringType(), batch_size=BATCH)
    turns = F.map_from_entries("messages")
    return requests.withColumn(out, reply(turns["system"], turns["user"]))
