"""Mixing sources to target token weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it. Among all rates
whose words add up to the source's target, entropy balancing picks those nearest to one.
They are exponentially tilted by document size, with one multiplier per source, which
Newton's method finds on the convex dual. Each step is one aggregation over (source, size)
counts, never over documents. Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerprep.llm.words import WORD, fresh_name, sized, stored
from ledgerprep.session import checkpoint_root
from ledgerprep.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5          # words the mix takes, as a share of all words
MOST_COPIES = 2.0
TOLERANCE = 1e-5
NEWTON_STEPS = 80
GROUP_ROWS = 4096    # documents of one source and size that are rounded together


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source has and should give (``source``, ``source_size``, ``target``).

    Weights repeat over the sources in code-point order, null last. A target stops at
    ``MOST_COPIES`` times the source's size, and the others share the excess by weight.
    """
    cycle = F.lit(list(WEIGHTS))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    rows = (sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
            .withColumn("weight", F.element_at(cycle, ((F.row_number().over(ordered) - 1) % len(WEIGHTS) + 1)))
            .withColumn("most", MOST_COPIES * F.col("source_size")))
    every = Window.partitionBy()
    soonest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    left = SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / rest).withColumn("level", F.max("level").over(every))
    return rows.select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return F.least(F.lit(MOST_COPIES), F.exp(F.least(tilt * size, F.lit(50.0))))


def solve_tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the multiplier ``tilt`` that makes each source's words meet its target.

    A Newton step that leaves the interval known to hold the solution is replaced by its
    middle. Sources at their upper limit, or without words, need no solution.
    """
    checkpoint_root(sizes.sparkSession)
    top = F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - TOLERANCE / 10)
    state = targets.select("*", F.when(top, 1e9).otherwise(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"),
                           F.lit(None).cast("double").alias("high"), top.alias("done")).checkpoint()
    for _ in range(NEWTON_STEPS):
        s, size = F.col("size"), F.col("size") * F.col("n")
        rate = _rate(F.col("tilt"), s)
        sums = (sizes.alias("h").join(F.broadcast(state.where("not done").select("source", "tilt")).alias("t"),
                                      F.col("h.source").eqNullSafe(F.col("t.source")))
                .groupBy("h.source").agg(F.sum(size * rate).alias("words"),
                                         F.sum(F.when(rate < MOST_COPIES, size * s * rate)).alias("slope"))
                .withColumnRenamed("source", "key"))
        joined = state.join(sums, F.col("source").eqNullSafe(F.col("key")), "left").drop("key")
        miss = F.col("words") - F.col("target")
        low = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(miss > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - miss / F.col("slope")
        middle = (F.col("l") + F.col("r")) / 2
        outside = newton.isNull() | (newton <= F.col("l")) | (newton >= F.col("r"))
        done = F.col("done") | (F.abs(miss) <= TOLERANCE * F.col("target")) | F.col("words").isNull()
        state = (joined.withColumns({"l": low, "r": high, "ok": done})
                 .select("source", "source_size", "target",
                         F.when(F.col("ok"), F.col("tilt"))
                         .otherwise(F.coalesce(F.when(F.coalesce(outside, F.lit(False)), middle), newton,
                                               F.col("tilt") * 2)).alias("tilt"),
                         F.col("l").alias("low"), F.col("r").alias("high"), F.col("ok").alias("done"))
                 .checkpoint())
        if state.where("not done").isEmpty():
            break
    return state


def mix_sources(docs: DataFrame, key: str, size: str, source: str) -> DataFrame:
    """Copies of every document in the mix: key, size, source_size, target, rate, copies, taken.

    Documents of one source are rounded in order of size, each carrying over what the one
    before left, so the words taken stay near the target and no document is taken more than
    ``MOST_COPIES`` times. Which of several equally long documents is taken depends on a hash
    of ``key`` only. Null sizes count as 0; an empty table gives an empty mix.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.col(source).alias("source"))
    sizes = stored(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-sizes")
    solved = solve_tilts(sizes, source_targets(sizes))
    rate = _rate(F.col("tilt"), F.col("size"))
    upto = Window.partitionBy("s").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    bins = (sizes.withColumnRenamed("source", "s").join(solved, F.col("s").eqNullSafe(F.col("source"))).drop("source")
            .withColumn("rate", rate)
            .withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(upto), F.lit(0.0)))
            .withColumnRenamed("size", "z"))
    joined = rows.join(bins, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
    groups = F.ceil(F.col("n") / GROUP_ROWS)
    joined = joined.withColumn("group", F.pmod(F.xxhash64("key", F.lit(1)), groups))
    place = F.row_number().over(Window.partitionBy("source", "size", "group").orderBy(F.xxhash64("key"), "key"))
    phase = F.when(F.col("group") == 0, F.col("before") % 1).otherwise(F.pmod(F.xxhash64("size", "group"), F.lit(1000)) / 1000)
    upper, lower = (F.floor(F.col("phase") + 0.5 + F.col("rate") * (F.col("place") - back)) for back in (0, 1))
    rounded = stored(joined.withColumns({"place": place, "phase": phase})
                     .withColumn("copies", F.least(upper - lower, F.lit(int(MOST_COPIES))))
                     .select("key", "source", "size", "source_size", "target", "rate", "copies"), "mix-rounded")
    return (_settle(rounded).withColumn("taken", F.col("copies") * F.col("size"))
            .select(F.col("key").alias(key), "size", "source_size", "target", "rate", "copies", "taken"))


def _settle(rounded: DataFrame) -> DataFrame:
    """Give or take one copy per source: of the longest document that fits what rounding left."""
    gaps = rounded.groupBy(F.col("source").alias("s")).agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    room = F.when(F.col("gap") > 0, F.col("copies") < MOST_COPIES).otherwise(F.col("copies") > 0)
    fixes = (rounded.join(gaps, F.col("source").eqNullSafe(F.col("s")))
             .where(room & (F.col("size") > 0) & (F.col("size") <= F.abs("gap")))
             .groupBy("s").agg(F.max_by(F.struct("key", F.signum("gap").cast("int").alias("change")),
                                        F.struct("size", "key")).alias("f")))
    fixes = fixes.select(F.col("f.key").alias("fixed"), F.col("f.change").alias("change"))
    return (rounded.join(fixes, F.col("key") == F.col("fixed"), "left")
            .withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))


def repeat_by_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, numbered in a new column."""
    mix = mix_sources(stored(_sized(docs), "mix-docs"), "doc_id", "size", "source")
    taken = sized(stored(mix.where("copies > 0").select(F.col("doc_id").alias("taken_id"), "copies"), "mix-copies"))
    joined = docs.join(taken, F.col("doc_id") == F.col("taken_id"))
    return joined.select(*[docs[c] for c in docs.columns],
                         F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(fresh_name(docs, "copy")))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a 5:2:1 mix of one and a half times the corpus takes."""
    docs = stored(_sized(read_table(spark, data_dir, "documents")), "mix-docs")
    return mix_sources(docs, "doc_id", "size", "source").select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate")
