"""Finding benchmark items inside training documents.

An item counts as contained when a document holds at least 80 % of its five-word shingles.
Each item keeps a MinHash sketch: the shingles with the smallest hashes. Items are
partitioned by size, and each size class has its own sketch length and number of hits that
a containing document must reach. Documents are searched for sketches only; the few pairs
found are then verified over all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerprep.llm.words import WORD, stored
from ledgerprep.sources.tables import read_table

SHINGLE = 5
CONTAINMENT = 0.8
SPREAD = 4.0  # standard deviations by which a containing document may fall short of the expected hits


def _shingled(rows: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and the hash of each run of five words of ``text``, in lower case."""
    split = rows.select(key, F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)).alias("words"))

    def run(word: Column, at: Column) -> Column:
        return F.xxhash64(word, *[F.get("words", at + k) for k in range(1, SHINGLE)])

    hashes = F.slice(F.transform("words", run), 1, F.greatest(F.size("words") - (SHINGLE - 1), F.lit(0)))
    return split.select(key, F.explode(hashes).alias("shingle"))


def _sketches(shingles: DataFrame) -> DataFrame:
    """Each item's smallest hashes and the hits that make a document a candidate."""
    size_class = F.floor(F.log2("size"))
    length = F.least("size", 8 + 4 * size_class)
    left_out = (F.col("size") - length) / F.greatest(F.col("size") - 1, F.lit(1))
    deviation = F.sqrt(length * CONTAINMENT * (1 - CONTAINMENT) * left_out)
    needed = F.greatest(F.lit(1), F.ceil(CONTAINMENT * length - SPREAD * deviation - 1e-9))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.xxhash64("shingle", F.lit(3)), "shingle"))
    return shingles.withColumn("place", place).where(F.col("place") <= length).select("item", "shingle", needed.alias("needed"))


def _hits(documents: DataFrame, wanted: DataFrame, bound: str) -> DataFrame:
    """Distinct shingles of ``wanted`` in each document, by item."""
    return (documents.join(wanted, "shingle").select("doc", "item", "shingle", bound).distinct()
            .groupBy("doc", "item").agg(F.count("*").alias("shared"), F.first(bound).alias(bound)))


def find_contained(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id",
                   text: str = "text") -> DataFrame:
    """Pairs of document and contained item: ``key``, ``item`` and the ``containment``.

    Null texts, and items of fewer than five words, have no shingles and are in no pair.
    Repeated rows of one key count as one text.
    """
    bench = _shingled(items.select(F.col(item).alias("item"), F.col(text).alias("t")), "item", "t").distinct()
    size = F.count("*").over(Window.partitionBy("item"))
    bench = stored(bench.withColumn("size", size), "bench-shingles")
    corpus = docs.select(F.col(key).alias("doc"), F.col(text).alias("t"))
    found = _hits(_shingled(corpus, "doc", "t"), stored(_sketches(bench), "bench-sketches"), "needed")
    likely = stored(found.where("shared >= needed").select("doc").distinct(), "bench-candidates")
    checked = _hits(_shingled(corpus.join(likely, "doc", "left_semi"), "doc", "t"), bench, "size")
    return (checked.withColumn("containment", F.col("shared") / F.col("size"))
            .where(F.col("containment") >= CONTAINMENT)
            .select(F.col("doc").alias(key), F.col("item").alias(item), "containment"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, unchanged."""
    found = stored(find_contained(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct(),
                   "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def run_contained_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents, with the share of the item that is there."""
    return find_contained(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
