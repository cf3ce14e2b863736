"""Near-duplicate documents by ProbMinHash.

A text is a set of five-word shingles weighted by how often they occur. Every shingle sends
arrivals of a Poisson process, at the rate of its weight, to random registers; a register
keeps the shingle that arrives first. Once no later arrival can win, the process stops. The
share of equal registers estimates the probability Jaccard similarity of two texts. Texts with
an equal band of registers share a bucket. Pairs in a bucket that the estimate does not rule
out are verified exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.llm.words import ASCII_LOWER, SMALL_SLICE, as_bytes, find_words, mix, shingles, sized, slices, stored
from ledgerprep.operators.components import connected_components
from ledgerprep.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
REGISTERS = 160      # the bands use the first of them, estimates use all
LIKELY = 0.72        # least share of equal registers of a pair worth verifying; 2.5 deviations below SIMILARITY
BLOCK = 1024         # texts of one bucket that a task compares with as many others


def weighted_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: hash, weight and index of the text, by text and hash.

    Words are compared in lower case (A-Z). A text of fewer than five words is one shingle.
    """
    w = find_words([t.translate(ASCII_LOWER) for t in texts])
    owner, runs = w.text_of, shingles(w.hash, SHINGLE)
    inside = owner[SHINGLE - 1:] == owner[:len(runs)]
    hashes, owners = runs[inside], owner[:len(runs)][inside]
    sizes = np.diff(w.first)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    if len(short):
        whole = np.array([shingles(w.hash[w.first[i]:w.first[i + 1]], int(sizes[i]))[0] for i in short], np.uint64)
        hashes, owners = np.concatenate([hashes, whole]), np.concatenate([owners, short])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    at = np.flatnonzero(new)
    return hashes[at], np.diff(np.append(at, len(hashes))), owners[at]


def signatures(hashes: np.ndarray, weights: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """Registers (texts by ``REGISTERS``) holding the shingle that arrived first."""
    first = np.full(texts * REGISTERS, np.inf)
    winner = np.zeros(texts * REGISTERS, np.uint64)
    time = np.zeros(len(hashes))
    seed = mix(hashes)
    while len(hashes):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((seed >> np.uint64(11)) + 0.5) * 2.0 ** -53) / weights
        slot = owners * REGISTERS + (mix(seed) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = hashes[won]
        last = first.reshape(texts, REGISTERS).max(1)
        on = time < last[owners]
        hashes, weights, owners, time, seed = hashes[on], weights[on], owners[on], time[on], seed[on]
    return winner.reshape(texts, REGISTERS)


def _band_keys(registers: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(registers), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys + registers[:, row:BANDS * ROWS:ROWS])
    return keys.view(np.int64)


def _bands(texts: pa.Array) -> pa.Array:
    values = as_bytes(texts)
    keys, words, marks = [np.zeros((0, BANDS), np.int64)], [np.zeros(0, bool)], []
    for group in slices(values, SMALL_SLICE):
        hashes, weights, owners = weighted_shingles(group)
        registers = signatures(hashes, weights, owners, len(group))
        keys.append(_band_keys(registers))
        marks += [row.tobytes() for row in mix(registers).astype(np.uint8)]
        words.append(np.bincount(owners, minlength=len(group)) > 0)
    some = np.concatenate(words)
    flat = pa.array(np.concatenate(keys)[some].ravel(), pa.int64())
    ends = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), flat)
    digests = pa.array([hashlib.blake2b(t.translate(ASCII_LOWER), digest_size=16).digest() for t in values], pa.binary())
    return pa.StructArray.from_arrays([digests, lists, pa.array(marks, pa.binary())], ["content", "bands", "marks"])


def _shingle_sets(texts: pa.Array) -> pa.Array:
    out = []
    for group in slices(as_bytes(texts), SMALL_SLICE):
        hashes, weights, owners = weighted_shingles(group)
        edges = np.searchsorted(owners, np.arange(len(group) + 1))
        out += [{"shingles": hashes[a:b].tobytes(), "weights": weights[a:b].astype(np.int32).tobytes()}
                for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.array(out, pa.struct([("shingles", pa.binary()), ("weights", pa.binary())]))


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two sets (sorted hashes) with weights."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    x, y = x.astype(float), y.astype(float)
    only_a, only_b = x.sum() - x[i].sum(), y.sum() - y[j].sum()
    x, y = x[i], y[j]
    ratio = x / y
    order = np.argsort(ratio, kind="stable")
    from_here = np.append(np.cumsum(x[order][::-1])[::-1], 0.0)
    so_far = np.append(0.0, np.cumsum(y[order]))
    place = np.searchsorted(ratio[order], ratio, side="left")
    return float((1 / ((only_a + from_here[place]) / x + (only_b + so_far[place]) / y)).sum())


_bands.__annotations__ = _shingle_sets.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def _similar(batches):
    for batch in batches:
        keep = []
        columns = [batch[c].to_pylist() for c in ("s1", "w1", "s2", "w2")]
        for s1, w1, s2, w2 in zip(*columns, strict=True):
            sets = np.frombuffer(s1, np.uint64), np.frombuffer(w1, np.int32), np.frombuffer(s2, np.uint64), np.frombuffer(w2, np.int32)
            keep.append(probability_jaccard(*sets) >= SIMILARITY)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("set.shingles").alias("s1"), F.col("set.weights").alias("w1"))
    right = sets.select(F.col("id").alias("b"), F.col("set.shingles").alias("s2"), F.col("set.weights").alias("w2"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_similar, "a long, b long")


def _marks(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) whose registers agree often enough, with the share that agrees."""
    for batch in batches:
        share = (_marks(batch["marks"]) == _marks(batch["head_marks"])).mean(1)
        pairs = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(share)], ["a", "b", "share"])
        yield pairs.filter(pa.array(share >= LIKELY))


def _likely_pairs(rows: pa.Table) -> pa.Table:
    """Pairs of one block of a bucket that belong to different groups and agree often enough.

    A pair that shares several buckets is given by the first of them only.
    """
    marks, ids, roots = _marks(rows["marks"]), rows["id"].to_numpy(), rows["root"].to_numpy()
    left, right = np.flatnonzero(rows["left"].to_numpy()), np.flatnonzero(rows["right"].to_numpy())
    place = rows["place"][0].as_py()
    found = [np.zeros((0, 2), np.int64)]
    for at in range(0, len(left), 32):
        some = left[at:at + 32]
        equal = marks[some, None] == marks[right]
        i, j = np.nonzero((equal.mean(2) >= LIKELY) & (roots[some, None] != roots[right]) & (ids[some, None] < ids[right]))
        first = equal[i, j, :BANDS * ROWS].reshape(-1, BANDS, ROWS).all(2).argmax(1) == place
        found.append(np.stack([ids[some[i[first]]], ids[right[j[first]]]], 1))
    pairs = np.concatenate(found)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _pairs_left(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Likely pairs between different groups in the buckets that still hold several groups.

    A crowded bucket is dealt into blocks, and every two blocks are compared in a task of their own.
    """
    grouped = buckets.join(roots, F.col("id") == F.col("member"), "left").withColumn("root", F.coalesce("root", "id")).drop("member")
    grouped = stored(grouped, "grouped-buckets")
    mixed = grouped.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = stored(mixed.where("low <> high").select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "mixed-buckets")
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    dealt = grouped.join(mixed, "band").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Row (own, other) is on the left of task (own, other) and on the right of task (other, own).
    sides = F.array(F.struct(F.col("own").alias("x"), F.col("other").alias("y"), F.lit(True).alias("left"), (F.col("own") == F.col("other")).alias("right")),
                    F.struct(F.col("other").alias("x"), F.col("own").alias("y"), F.lit(False).alias("left"), F.lit(True).alias("right")))
    dealt = dealt.withColumn("side", F.explode(F.filter(sides, lambda s: s["left"] | (s["x"] != s["y"])))).select(
        "band", "place", "id", "root", "marks", "side.*")
    return dealt.groupBy("band", "x", "y").applyInArrow(_likely_pairs, "a long, b long")


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``class_id``, the smallest key of the document's group of near duplicates.

    Equal texts are one text from the start. First, each text meets the heads of its buckets,
    those texts that share most buckets with others, and is compared with the likeliest one.
    That joins most of a large group in one step. All likely pairs that still lie in different
    groups are then compared. Texts without words, null ones included, are alone in their class.
    """
    sketch = F.arrow_udf(_bands, "struct<content: binary, bands: array<bigint>, marks: binary>").asNondeterministic()
    sketched = stored(docs.select(F.col(key).cast("long").alias("id"), sketch(F.col(text)).alias("s"))
                      .select("id", "s.*"), "sketches")
    worded = sketched.where(F.size("bands") > 0)
    texts = stored(worded.groupBy("content").agg(F.min(F.struct("id", "bands", "marks")).alias("t"))
                   .select("content", "t.*"), "distinct-texts")
    members = texts.select("id", F.posexplode("bands").alias("place", "band"))
    shared = stored(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    places = stored(members.join(shared, "band"), "bucket-places")
    involved = stored(places.groupBy(F.col("id").alias("text_id")).agg(F.sum("n").alias("met")), "involved")
    marked = texts.join(involved, F.col("id") == F.col("text_id")).select("text_id", "met", "marks")
    buckets = stored(places.join(marked, F.col("id") == F.col("text_id")).select("band", "place", "id", "met", "marks"), "buckets")

    heads = stored(buckets.groupBy("band").agg(F.max(F.struct("met", "id", "marks")).alias("head"))
                   .select("band", F.col("head.id").alias("b"), F.col("head.marks").alias("head_marks")), "bucket-heads")
    met = buckets.join(heads, "band").where("id <> b").select(F.col("id").alias("a"), "b", "marks", "head_marks")
    likely = met.mapInArrow(_agreement, "a long, b long, share double").groupBy("a").agg(F.max_by("b", F.struct("share", "b")).alias("b"))

    sets = F.arrow_udf(_shingle_sets, "struct<shingles: binary, weights: binary>").asNondeterministic()
    features = stored(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("t"))
                      .join(sized(involved.select(F.col("text_id").alias("id"))), "id", "left_semi").select("id", sets(F.col("t")).alias("set")), "shingle-sets")
    links = stored(_verified(stored(likely, "likely-pairs"), features), "links")
    roots = stored(connected_components(links), "roots")
    more = stored(_verified(stored(_pairs_left(buckets, roots), "likely-pairs"), features), "links")
    if not more.isEmpty():
        roots = stored(connected_components(links.union(more)), "roots")

    first = texts.select("content", "id").join(roots, F.col("id") == F.col("member"), "left")
    classes = stored(first.select("content", F.coalesce("root", "id").alias("first")), "text-classes")
    known = worded.select("id", "content").join(classes, "content").select("id", F.col("first").alias("class_id"))
    alone = sketched.where(F.size("bands") == 0).select("id", F.col("id").alias("class_id"))
    return known.union(alone).select(F.col("id").alias(key), "class_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, unchanged.

    Of several rows with the same id and text, one is kept.
    """
    classes = stored(duplicate_classes(docs), "classes")
    others = sized(stored(classes.where("doc_id <> class_id").select("doc_id"), "duplicates"))
    again = stored(classes.where("doc_id = class_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-rows")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    once = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(again, "doc_id", "left_anti").union(once.select(docs.columns)).select(docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))
