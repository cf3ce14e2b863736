"""Seeded, exact, distributed ranking: the base of sampling, shuffling and phase splits.

Spark's own tools do not fit: ``df.sample`` is approximate and depends on the
partitioning, ``orderBy(...).limit(n)`` ends in one task, and ``row_number`` over a
class sends the whole class to one task. Instead every row gets a seeded hash of its
key, and the hash's leading bits name one of ``2**bits`` buckets. Buckets are
uniform whatever the key skew, so:

1. A histogram of rows per ``(stratum, bucket)`` (a partial aggregate, at most
   ``strata * 2**bits`` rows, checkpointed) gives each bucket the number of rows
   ranked before it.
2. Ranking the whole table (a shuffle) sorts each bucket on its own and adds the
   bucket's offset: ``rank = offset + row_number()`` over ``(stratum, bucket)``.
3. Cutting ranks (sampling ``n`` rows, 40/30/30 phases) needs the exact order only
   inside the few buckets that hold a cut; every other row is placed by comparing
   its bucket with per-stratum boundary buckets, without any shuffle.

Rows with equal keys (re-delivered copies) are told apart first: by a hash of their
content, and identical rows by a copy number. Key, content and copy number are hashed
together, so every copy is drawn on its own and a key with very many copies spreads
over all buckets. The same hash gives the bucket and the order inside it, so ranks
depend only on the rows, seed and salt, never on partitioning or the number of
buckets. The input is read several times, so it must be deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.session import checkpoint_root
from ledgerprep.sources.tables import written

BUCKET = "_rk_bucket"
COUNT = "_rk_count"
OFFSET = "_rk_offset"
TOTAL = "_rk_total"
ROW_HASH = "_rk_rowhash"
COPY = "_rk_copy"
IN_BUCKET = "_rk_in_bucket"


@dataclass(frozen=True)
class SeededOrder:
    """A seeded random order of rows, identified by ``keys``.

    ``unique`` declares that no two rows share ``keys``; otherwise rows with equal
    keys are told apart by a content hash and a copy number. ``salt`` separates the
    orders of different operators that use one seed.
    """

    keys: tuple[str, ...]
    seed: int = 42
    salt: str = ""
    unique: bool = False
    bits: int = 16

    def with_salt(self, salt: str) -> "SeededOrder":
        return SeededOrder(self.keys, self.seed, salt, self.unique, self.bits)

    def hash(self) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(self.salt), *[F.col(k) for k in self.keys])

    def bucket(self) -> Column:
        return F.shiftrightunsigned(self.hash(), 64 - self.bits).cast("int")


def row_hash(columns: Sequence[str]) -> Column:
    """Hash of a row's values and of which of them are missing."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(*[F.col(c) for c in columns], missing)


def number_copies(df: DataFrame) -> DataFrame:
    """Add a content hash and a copy number (0, 1, ...) that together identify each row.

    Identical rows are counted in a partial aggregate and multiplied again, so a row
    repeated very often is one row until then. Rows without copies are not shuffled
    while the list of repeated hashes is small enough to broadcast.
    """
    columns = df.columns
    hashed = df.withColumn(ROW_HASH, row_hash(columns))
    repeated = written(hashed.groupBy(ROW_HASH).count().where("count > 1").select(ROW_HASH), "repeated-rows")
    single = hashed.join(repeated, ROW_HASH, "left_anti").select(*columns, ROW_HASH, F.lit(0).cast("long").alias(COPY))
    copies = (hashed.join(repeated, ROW_HASH, "left_semi").groupBy(*columns, ROW_HASH).agg(F.count(F.lit(1)).alias(COUNT))
              .withColumn(COPY, F.explode(F.sequence(F.lit(0).cast("long"), F.col(COUNT) - 1))).drop(COUNT))
    return single.unionByName(copies)


def told_apart(df: DataFrame, order: SeededOrder) -> tuple[DataFrame, SeededOrder]:
    """``df`` and ``order`` with keys that no two rows share."""
    if order.unique:
        return df, order
    return number_copies(df), replace(order, keys=(*order.keys, ROW_HASH, COPY), unique=True)


def _strata_cols(by: Sequence[str]) -> list[Column]:
    return [F.col(b) for b in by]


def with_bucket(df: DataFrame, order: SeededOrder) -> DataFrame:
    """Add the bucket column of ``order``."""
    return df.withColumn(BUCKET, order.bucket())


def bucket_histogram(df: DataFrame, order: SeededOrder, by: Sequence[str] = ()) -> DataFrame:
    """Rows per ``(by, bucket)`` with the rows ranked before each bucket and the stratum size.

    Checkpointed: it is small and read by several later steps.
    """
    counts = with_bucket(df.select(*by, *order.keys), order).groupBy(*by, BUCKET).agg(
        F.count(F.lit(1)).alias(COUNT))
    strata = Window.partitionBy(*_strata_cols(by))
    running = strata.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    hist = counts.withColumns({
        OFFSET: F.coalesce(F.sum(COUNT).over(running), F.lit(0)).cast("long"),
        TOTAL: F.sum(COUNT).over(strata).cast("long"),
    })
    checkpoint_root(df.sparkSession)
    return hist.checkpoint(eager=True)


def rank_in_bucket(df: DataFrame, order: SeededOrder, by: Sequence[str] = ()) -> DataFrame:
    """Add ``IN_BUCKET``, the 1-based seeded rank of each row inside its ``(by, bucket)``.

    ``df`` must carry the bucket column, and ``order`` must be unique. One shuffle on
    ``(by, bucket)``.
    """
    part = [*by, BUCKET]
    df = df.repartition(*[F.col(c) for c in part])
    keys = [F.col(k) for k in order.keys]
    within = Window.partitionBy(*[F.col(c) for c in part]).orderBy(order.hash(), *keys)
    return df.withColumn(IN_BUCKET, F.row_number().over(within).cast("long"))


def _lookup(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join a lookup table; Spark broadcasts it when its written size allows."""
    if not on:
        # A single stratum has one row of boundaries: attach its values as literals.
        row = table.first()
        values = {c: F.lit(row[c] if row is not None else None).cast(table.schema[c].dataType)
                  for c in table.columns}
        attached = df.withColumns(values)
        return attached if row is not None else attached.limit(0)
    renamed = written(table, "lookup")
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"_rk_key_{c}")
    cond = None
    for c in on:
        term = F.col(c).eqNullSafe(F.col(f"_rk_key_{c}"))
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, "inner")
    return joined.drop(*[f"_rk_key_{c}" for c in on])


def seeded_rank(df: DataFrame, order: SeededOrder, by: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Add ``out``: each row's seeded rank 1..n within its stratum ``by`` (all rows shuffled once)."""
    columns = df.columns
    df, order = told_apart(df, order)
    hist = bucket_histogram(df, order, by).select(*by, BUCKET, OFFSET)
    ranked = rank_in_bucket(_lookup(with_bucket(df, order), hist, [*by, BUCKET]), order, by)
    return ranked.select(*columns, (F.col(OFFSET) + F.col(IN_BUCKET)).alias(out))


def shuffle_positions(df: DataFrame, order: SeededOrder, out: str = "position") -> DataFrame:
    """Add ``out``, a seeded permutation 0..n-1 of the rows (the shuffle that ends balancing)."""
    return seeded_rank(df, order, (), "_rk_rank").withColumn(out, F.col("_rk_rank") - 1).drop("_rk_rank")


def cut_by_rank(df: DataFrame, order: SeededOrder, cuts: Callable[[Column], list[Column]],
                by: Sequence[str] = (), out: str = "part") -> DataFrame:
    """Add ``out`` = 1 + the number of cut points below each row's seeded rank in its stratum.

    ``cuts(total)`` gives the stratum's ascending cut ranks from its size, e.g.
    ``[floor(4n/10), floor(7n/10)]`` for a 40/30/30 split: ranks up to the first cut
    are part 1, up to the second part 2, the rest part 3. Only rows in a bucket that
    straddles a cut are ranked exactly; the rest are placed by bucket alone.
    """
    columns = df.columns
    df, order = told_apart(df, order)
    hist = bucket_histogram(df, order, by)
    k = len(cuts(F.col(TOTAL)))
    lo = F.col(OFFSET) + 1
    hi = F.col(OFFSET) + F.col(COUNT)
    aggs = [F.first(TOTAL).alias(TOTAL)]
    for i, c in enumerate(cuts(F.col(TOTAL))):
        aggs.append(F.min(F.when(lo > c, F.col(BUCKET))).alias(f"_rk_after_{i}"))
        aggs.append(F.max(F.when((lo <= c) & (c < hi), F.col(BUCKET))).alias(f"_rk_edge_{i}"))
        aggs.append(F.max(F.when((lo <= c) & (c < hi), F.col(OFFSET))).alias(f"_rk_edge_off_{i}"))
    strata = hist.groupBy(*by).agg(*aggs).checkpoint(eager=True)

    rows = _lookup(with_bucket(df, order), strata, by)
    bucket = F.col(BUCKET)
    is_edge = F.lit(False)
    for i in range(k):
        is_edge = is_edge | F.coalesce(bucket == F.col(f"_rk_edge_{i}"), F.lit(False))
    by_bucket = F.lit(1)
    for i in range(k):
        by_bucket = by_bucket + F.coalesce(bucket >= F.col(f"_rk_after_{i}"), F.lit(False)).cast("int")

    plain = rows.where(~is_edge).withColumn(out, by_bucket)
    edge = rank_in_bucket(rows.where(is_edge), order, by)
    offset = F.lit(None).cast("long")
    for i in range(k):
        offset = F.when(bucket == F.col(f"_rk_edge_{i}"), F.col(f"_rk_edge_off_{i}")).otherwise(offset)
    rank = offset + F.col(IN_BUCKET)
    by_rank = F.lit(1)
    for c in cuts(F.col(TOTAL)):
        by_rank = by_rank + (rank > c).cast("int")
    edge = edge.withColumn(out, by_rank)
    return plain.select(*columns, out).unionByName(edge.select(*columns, out))


def first_n(df: DataFrame, order: SeededOrder, n: int, hist: DataFrame | None = None) -> DataFrame:
    """Exactly the ``n`` rows of lowest seeded rank; fails if there are fewer rows.

    ``hist`` may pass in the histogram of ``df`` under ``order`` (columns bucket,
    count, offset) when an earlier pass already computed it; ``order`` is unique then.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    columns = df.columns
    if hist is None:
        df, order = told_apart(df, order)
        hist = bucket_histogram(df, order, ())
    is_edge = (F.col(OFFSET) < n) & (F.col(OFFSET) + F.col(COUNT) >= n)
    summary = hist.agg(
        F.coalesce(F.sum(COUNT), F.lit(0)).alias("n"),
        F.max(F.when(is_edge, F.col(BUCKET))).alias("edge_bucket"),
        F.max(F.when(is_edge, F.col(OFFSET))).alias("edge_offset")).first()
    available = int(summary["n"]) if summary else 0
    if n > available:
        raise ValueError(f"cannot draw {n} rows from {available} without replacement")
    if n == 0:
        return df.select(columns).limit(0)
    edge_bucket, edge_offset = int(summary["edge_bucket"]), int(summary["edge_offset"])
    rows = with_bucket(df, order)
    whole = rows.where(F.col(BUCKET) < edge_bucket)
    part = rank_in_bucket(rows.where(F.col(BUCKET) == edge_bucket), order)
    part = part.where(F.col(IN_BUCKET) <= n - edge_offset).drop(IN_BUCKET)
    return whole.unionByName(part).select(columns)


def smallest_distinct(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` smallest distinct values of ``col`` (code-point order for strings), as a one-column table.

    A distributed range sort followed by ``zipWithIndex``: Spark counts the rows of
    each sorted partition, then numbers rows partition by partition, so no task
    ever holds more than its own range.
    """
    spark = df.sparkSession
    values = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
    indexed = values.rdd.zipWithIndex().filter(lambda pair: pair[1] < k).map(lambda pair: (pair[0][0],))
    return spark.createDataFrame(indexed, df.select(col).schema)
