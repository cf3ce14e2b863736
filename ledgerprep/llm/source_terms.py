"""Which terms and which other sources set a source apart from its language.

Terms are counted in the tasks, then per source and language. A term sets a source apart
when its smoothed share there exceeds its share in the language. Only the leading terms are
wanted, and a term cannot lead if ``k`` others occur no less often in the source, no more
often in the language, and come earlier in the alphabet. Partitions keep the terms that fewer
than ``k`` others dominate so (their skyband); skybands are merged and ranked exactly. All
arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerprep.llm.words import as_bytes, find_words, mix, slices, stored
from ledgerprep.sources.tables import read_table

MIN_DOCUMENTS = 30       # documents of its language that a term must occur in
SMOOTHING = 5
SCALE = 1_000_000_000
TOP = 50
BLOCK_CELLS = 1 << 19    # sources times terms that one task compares at a time

# Letters A-Z in lower case, other ASCII as a space, the rest as it is: what remains between spaces is a term.
_TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, counts = 0, []
        for texts in slices(as_bytes(batch["text"])):
            part = batch.slice(at, len(texts))
            at += len(texts)
            langs, sources = (part[c].to_pylist() for c in ("lang", "source"))
            number: dict[tuple[str, str], int] = {}
            group_of = np.array([number.setdefault(g, len(number)) for g in zip(langs, sources, strict=True)], np.uint64)
            names = list(number)
            w = find_words([t.translate(_TERM_BYTES) for t in texts])
            owner = w.text_of
            # Each term once per document, then once per group, with how often it was there.
            _, first, n = np.unique(mix(w.hash + mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True, return_counts=True)
            groups = group_of[owner[first]]
            _, one, place, docs = np.unique(mix(w.hash[first] + mix(groups + np.uint64(1))), return_index=True, return_inverse=True,
                                            return_counts=True)
            total = np.bincount(place, n, len(one)).astype(np.int64)
            shown = first[one]
            data = w.data.tobytes()
            terms = [data[a:b] for a, b in zip(w.start[shown].tolist(), w.end[shown].tolist(), strict=True)]
            where = [names[g] for g in groups[one].tolist()]
            counts.append(pa.table(
                [pa.array([g[0] for g in where], pa.string()), pa.array([g[1] for g in where], pa.string()),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array(total), pa.array(docs, pa.int64())],
                ["lang", "source", "term", "n", "docs"]))
        if counts:
            merged = pa.concat_tables(counts).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
            yield from merged.rename_columns(["lang", "source", "term", "n", "docs"]).to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term, per ``lang`` and ``source``."""
    counted = docs.select("lang", "source", "text").mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a count, in billionths, rounded down, plus one."""
    wide = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE)
    return 1 + F.call_function("div", wide, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def leading(rows: pa.Table, k: int) -> pa.Table:
    """The rows that fewer than ``k`` others dominate; ``rows`` are sorted by ``n`` (falling), ``seen`` and ``term``.

    One row dominates a later one that is seen no less often in the language and comes later
    in the alphabet. Counting kept rows is enough: a dropped one has ``k`` kept ones above it.
    """
    seen, place = rows["seen"].to_numpy(), pc.rank(rows["term"].combine_chunks()).to_numpy().astype(np.int64)
    kept = np.zeros(0, np.int64)
    for at in range(0, len(seen), 512):
        new = np.arange(at, min(at + 512, len(seen)))
        above = ((seen[kept] <= seen[new, None]) & (place[kept] <= place[new, None])).sum(1)
        new, above = new[above < k], above[above < k]
        inner = (seen[new] <= seen[new, None]) & (place[new] <= place[new, None]) & (new < new[:, None])
        kept = np.concatenate([kept, new[above + inner.sum(1) < k]])
    return rows.take(kept)


def _skybands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The skyband of every group among rows sorted by group, holding one group's skyband at a time."""
    group, band = None, None
    for batch in batches:
        langs, sources = batch["lang"], batch["source"]
        turns = pc.or_(pc.not_equal(langs[1:], langs[:-1]), pc.not_equal(sources[1:], sources[:-1])).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(turns) + 1).tolist(), len(batch)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            rows = pa.Table.from_batches([batch.slice(start, end - start)])
            own = (langs[start], sources[start])
            if own != group and band is not None:
                yield from band.to_batches()
            band = leading(pa.concat_tables([band, rows]) if own == group else rows, TOP)
            group = own
    if band is not None:
        yield from band.to_batches()


def leading_terms(candidates: DataFrame) -> DataFrame:
    """The ``TOP`` terms of each source by ``value``, as item and rank.

    ``value`` never falls when ``n`` rises or ``seen`` falls, so every leading term is in the
    skyband of its source.
    """
    order = ["lang", "source", F.desc("n"), "seen", "term"]
    near = candidates.sortWithinPartitions(*order).mapInArrow(_skybands, candidates.schema)
    merged = near.repartition("lang", "source").sortWithinPartitions(*order).mapInArrow(_skybands, candidates.schema)
    return _ranked(merged.withColumnRenamed("term", "item")).where(F.col("rank") <= TOP)


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences between all sources of a language, over the terms of one block.

    The row of a source without a term holds its share of terms that it lacks.
    """
    rows = pa.Table.from_batches(list(batches))
    missing = pc.is_null(rows["term"])
    lacking, present = rows.filter(missing), rows.filter(pc.invert(missing))
    lang, sources = rows["lang"][0].as_py(), lacking["source"].combine_chunks()
    terms = present["term"].combine_chunks().dictionary_encode()
    shares = np.tile(lacking["share"].to_numpy(), (len(terms.dictionary), 1))
    shares[terms.indices.to_numpy(), pc.index_in(present["source"], sources).to_numpy()] = present["share"].to_numpy()
    for i, source in enumerate(sources.to_pylist()):
        values = np.abs(shares - shares[:, i:i + 1]).sum(0)
        others = pa.RecordBatch.from_arrays([pa.array([lang] * len(sources), pa.string()), pa.array([source] * len(sources), pa.string()),
                                             sources, pa.array(values, pa.int64())], ["lang", "source", "item", "value"])
        yield others.filter(pa.array(np.arange(len(sources)) != i))


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Every other source of each source's language, ranked by how much their term shares differ."""
    blocks = F.ceil(F.col("sources") * F.col("terms") / BLOCK_CELLS) + 1
    lacking = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("lacking").alias("share"),
                            F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    present = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), blocks).alias("block"))
    parts = present.unionByName(lacking).groupBy("lang", "block").applyInArrow(
        _distances, "lang string, source string, item string, value long")
    return _ranked(parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """How each (``lang``, ``source``) group differs from its language: ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` ranks all other sources of the language by the summed difference of their term
    shares, part ``term`` the ``TOP`` terms that the source uses more than its language does.
    Nulls count as empty strings. A group without any term still has its pairs; repeated rows
    count as often as they occur; an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(rows), "term-counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("seen"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= MIN_DOCUMENTS).drop("docs"), "kept-terms")
    used = stored(counts.drop("docs").join(kept, ["lang", "term"]), "used-terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("seen").alias("lang_total"))
    names = rows.select("lang", "source").distinct()
    groups = (names.join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(names.groupBy("lang").agg(F.count("*").alias("sources")), "lang").join(langs, "lang", "left")
              .fillna(0, ["total", "terms", "lang_total"]))
    lacking = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    groups = stored(groups.withColumn("lacking", lacking), "source-totals")

    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    above = F.col("share") - _share(F.col("seen"), F.col("lang_total"), F.col("terms"))
    candidates = shares.select("lang", "source", "term", "n", "seen", above.alias("value")).where("value > 0")
    parts = [part.withColumn("part", F.lit(name))
             for name, part in (("pair", source_distances(shares, groups)), ("term", leading_terms(candidates)))]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source's distance from the other sources of its language, and the terms that set it apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))
