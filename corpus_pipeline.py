"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps. ``run``
writes every stage's result to the shared work folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.llm.contamination import drop_contaminated
from ledgerprep.llm.mixing import repeat_by_mix
from ledgerprep.llm.near_duplicates import keep_one_of_each
from ledgerprep.llm.quality import keep_good_documents
from ledgerprep.llm.repeats import drop_repeats
from ledgerprep.llm.words import stored
from ledgerprep.sources.tables import read_table

STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeats),
    ("benchmark items", drop_contaminated),
    ("source mix", repeat_by_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed corpus made from the documents table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
