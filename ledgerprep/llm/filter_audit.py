"""How text filters interact: what each removes alone, in every order, and on average.

Every document is reduced to the set of filters it fails. For a coalition of filters the
documents that at least one of them removes are its worth. The Hart-Mas-Colell potential of
a coalition follows from those of the coalitions with one filter less; what a filter adds to
the potential of all filters is its Shapley value. The steps of any order of filters are
differences between coalitions, so no order is ever run.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial, lcm

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.llm.words import WORD, stored
from ledgerprep.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PCT = 65
MAX_CAPITALS_PCT = 5
SYMBOLS = "[#$%&*|]"


def _bits(failed: list[Column]) -> Column:
    """Failed filters as the bits of one number; a condition that is null has not failed."""
    bits = F.lit(0)
    for place, column in enumerate(failed):
        bits = bits + F.when(column, 1 << place).otherwise(0)
    return bits


def failed_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` for every row of ``docs``.

    The filters are, from the lowest bit: too few words, too few distinct words, too many
    capitals, odd symbols, and a text that a smaller ``doc_id`` has too. Null texts count as
    empty, null parts as ``""``. Rows that repeat an id with its text count as one document's,
    so none of them is a copy of another; a null id counts as larger than all others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), text.alias("t"),
                       F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    words = F.size("words")
    failed = _bits([words < MIN_WORDS,
                    100 * F.size(F.array_distinct("words")) < MIN_DISTINCT_PCT * words,
                    100 * F.regexp_count("t", F.lit("[A-Z]")) > MAX_CAPITALS_PCT * F.length("t"),
                    F.col("t").rlike(SYMBOLS)])
    judged = stored(rows.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("t", 256)).alias("content")), "failed-filters")
    # Joined on content and id, the rows of a text that very many documents share stay spread out.
    firsts = stored(judged.groupBy("content").agg(F.min("doc_id").alias("first_id"))
                    .select(F.col("content").alias("same"), "first_id"), "first-documents")
    joined = judged.join(firsts, (F.col("content") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    copy = F.when(F.col("same").isNull(), 1 << 4).otherwise(0)
    return joined.select("doc_id", "part", (F.col("failed") + copy).alias("failed"))


def filter_interactions(documents: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every step of every order, one row per part, order and step.

    ``documents`` has ``part``, ``failed`` (the letters of ``filters`` as bits, the first one
    lowest), and the flags ``good`` and ``toxic``. ``shapley`` is the filter's removed documents,
    summed over all orders. All counts are exact; no documents give no rows.
    """
    n = len(filters)
    everyone, scale = (1 << n) - 1, lcm(*range(1, n + 1))
    masks = documents.groupBy("part", "failed").agg(
        F.count("*").alias("all"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("failed", "all", "good", "toxic")).alias("masks"))  # 2 ** n entries

    def lost(kind: str) -> Column:
        """Documents of one kind that each coalition removes, by the coalition's number."""
        return F.transform(F.sequence(F.lit(0), F.lit(everyone)), lambda s: F.aggregate(
            "masks", F.lit(0).cast("long"), lambda total, m: total + F.when(m["failed"].bitwiseAND(s) != 0, m[kind]).otherwise(0)))

    def potential(known: Column, s: Column) -> Column:
        without = F.lit(0).cast("long")
        for bit in (1 << i for i in range(n)):
            without = without + F.when(s.bitwiseAND(F.lit(bit)) != 0, F.get(known, s - bit)).otherwise(0)
        return F.call_function("div", scale * F.get("all", s) + without, F.bit_count(s))

    total = F.aggregate("masks", F.lit(0).cast("long"), lambda sum_, m: sum_ + m["all"])
    worth = parts.select("part", total.alias("total"), *[lost(kind).alias(kind) for kind in ("all", "good", "toxic")])
    # Potentials times ``scale`` are whole numbers.
    worth = worth.withColumn("potential", F.aggregate(
        F.sequence(F.lit(1), F.lit(everyone)), F.array(F.lit(0).cast("long")), lambda known, s: F.concat(known, F.array(potential(known, s)))))

    orders = ["".join(p) for p in permutations(filters)]
    paths = [[sum(1 << filters.index(c) for c in order[:k]) for k in range(n + 1)] for order in orders]
    steps = (worth.select("*", F.explode(F.map_from_arrays(F.lit(orders), F.lit(paths))).alias("filter_order", "path"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
             .withColumns({"before": F.get("path", F.col("step") - 1), "after": F.get("path", "step")})
             .withColumn("own", F.col("after") - F.col("before")))

    def gained(kind: str) -> Column:
        return F.get(kind, "after") - F.get(kind, "before")

    others = F.lit(everyone) - F.col("own")
    added = F.get("potential", F.lit(everyone)) - F.get("potential", others)
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.get("all", "after")).alias("kept"), gained("all").alias("removed"),
        (F.get("all", "own") - gained("all")).alias("redundant"),
        (F.get("all", F.lit(everyone)) - F.get("all", others)).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"),
        (added * (factorial(n) // scale)).alias("shapley"))


def run_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, at every step of all 120 orders."""
    failed = failed_filters(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_interactions(failed.join(labels, F.col("doc_id") == F.col("labelled"), "left"))
