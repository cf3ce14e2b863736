"""Removing passages that occur more than once in a corpus, by sorted suffixes.

A suffix tree over all texts would show every repeated passage as a deep inner node. Only the
leaves below such nodes matter here. Sorting the suffixes finds them without building the tree:
neighbours that agree for a whole window share such a node. Suffixes are split into parts that
fit in memory by a prefix: the eight-word phrase with the smallest hash among those that a
35-word window holds, so equal windows always meet under the same prefix. Prefixes that occur
once have no inner node and are dropped before any text moves. Where very many suffixes share a
prefix, it grows to the whole window, and counting replaces sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.llm.words import BROADCAST_ROWS, SMALL_SLICE, WORD, as_bytes, find_words, fresh_name, shingles, slices, stored
from ledgerprep.sources.tables import read_table

WINDOW = 35          # words of the shortest passage that counts as repeated
PREFIX = 8           # words of a prefix
SPAN = WINDOW - PREFIX + 1
TREE_PASSAGES = 4096  # passages under one prefix that one tree holds


def _smallest(phrases: np.ndarray, span: int = SPAN) -> np.ndarray:
    """Index of the smallest of each ``span`` consecutive values, the first one on ties."""
    place, width = np.arange(len(phrases)), 1
    while width < span:
        step = min(width, span - width)
        left, right = place[:len(place) - step], place[step:]
        place = np.where(phrases[right] < phrases[left], right, left)
        width += step
    return place


def window_prefixes(texts: list[bytes]):
    """Words of ``texts`` and, per run of windows with one prefix: text, first window, windows, prefix."""
    w = find_words(texts)
    phrases = shingles(w.hash, PREFIX)
    if len(w.hash) < WINDOW:
        none = np.zeros(0, np.int64)
        return w, none, none, none, none
    place = _smallest(phrases)
    owner = w.text_of
    inside = np.flatnonzero(owner[:len(place)] == owner[WINDOW - 1:])
    place, owner = place[inside], owner[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return w, owner[at], inside[at], np.diff(np.append(at, len(inside))), phrases[place[at]].view(np.int64)


def _all_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, done = batch["doc"].to_numpy(zero_copy_only=False), 0
        for group in slices(as_bytes(batch["text"]), SMALL_SLICE):
            _, owner, _, _, prefixes = window_prefixes(group)
            yield pa.RecordBatch.from_pydict({"doc": pa.array(keys[done + owner], pa.int64()), "prefix": prefixes})
            done += len(group)


PASSAGE = "prefix long, doc long, first int, windows int, passage binary"


def _shared_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of all windows under shared prefixes, or the windows' hashes where the prefix is crowded."""
    for batch in batches:
        keys, shared, crowded = (batch[c].to_pylist() for c in ("doc", "shared", "crowded"))
        done = 0
        for group in slices(as_bytes(batch["text"]), SMALL_SLICE):
            w, owner, first, windows, prefixes = window_prefixes(group)
            whole = shingles(w.hash, WINDOW).view(np.int64)
            edges = np.searchsorted(owner, np.arange(len(group) + 1))
            rows: list[tuple] = []
            for d, text in enumerate(group):
                part = slice(edges[d], edges[d + 1])
                begin, base, key = w.edges[d], w.first[d], keys[done + d]
                wanted = np.isin(prefixes[part], shared[done + d])
                full = np.isin(prefixes[part], crowded[done + d])
                for f, n, prefix, many in zip(first[part][wanted].tolist(), windows[part][wanted].tolist(),
                                              prefixes[part][wanted].tolist(), full[wanted].tolist(), strict=True):
                    if many:
                        rows += [(h, key, f - base + k, 1, None) for k, h in enumerate(whole[f:f + n].tolist())]
                    else:
                        passage = b" ".join(text[w.start[f] - begin:w.end[f + n + WINDOW - 2] - begin].split())
                        rows.append((prefix, key, f - base, n, passage))
            if rows:
                kinds = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 names=["prefix", "doc", "first", "windows", "passage"])
            done += len(group)


def deep_leaves(passages: list[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, int]]:
    """Document and first word of every window that hangs below an inner node of window depth.

    The suffixes are sorted, so the leaves of one node are neighbours, and those that agree
    with a neighbour for a whole window have such a node above them.
    """
    leaves = []
    for doc, first, windows, passage in passages:
        starts = [0, *(np.flatnonzero(np.frombuffer(passage, np.uint8) == 32) + 1).tolist(), len(passage) + 1]
        leaves += [(passage[starts[k]:starts[k + WINDOW] - 1], doc, first + k) for k in range(windows)]
    leaves.sort()
    for k, (label, doc, word) in enumerate(leaves):
        if (k and leaves[k - 1][0] == label) or (k + 1 < len(leaves) and leaves[k + 1][0] == label):
            yield doc, word


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of passages that arrive sorted by prefix."""
    prefix, group, found = None, [], []

    def flush():
        docs, words = np.array(sorted(set(found)), np.int64).reshape(-1, 2).T
        found.clear()
        new = np.ones(len(docs), bool)
        new[1:] = (docs[1:] != docs[:-1]) | (words[1:] != words[:-1] + 1)
        at = np.flatnonzero(new)
        columns = [docs[at], words[at].astype(np.int32), np.diff(np.append(at, len(docs))).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "first", "windows"])

    for batch in batches:
        for key, *passage in zip(*(batch[c].to_pylist() for c in ("prefix", "doc", "first", "windows", "passage")), strict=True):
            if key != prefix:
                found += deep_leaves(group)
                prefix, group = key, []
            group.append(passage)
        if len(found) > 50_000:
            yield flush()
    found += deep_leaves(group)
    yield flush()


def repeated_windows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Runs of windows whose 35 words also start somewhere else: ``doc``, ``first`` and ``windows``."""
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    prefixes = stored(rows.mapInArrow(_all_prefixes, "doc long, prefix long"), "prefixes")
    often = stored(prefixes.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1"), "shared-prefixes")
    shared = (prefixes.join(often, "prefix").groupBy("doc")
              .agg(F.collect_set("prefix").alias("shared"),
                   F.collect_set(F.when(F.col("n") > TREE_PASSAGES, F.col("prefix"))).alias("crowded")))
    passages = stored(rows.join(shared, "doc").mapInArrow(_shared_passages, PASSAGE), "passages")
    trees = (passages.where("passage is not null").repartition("prefix").sortWithinPartitions("prefix")
             .mapInArrow(_trees, "doc long, first int, windows int"))
    crowded = passages.where("passage is null").select("prefix", "doc", "first", "windows")
    twice = stored(crowded.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1").select("prefix"), "crowded")
    return trees.union(crowded.join(twice, "prefix").select("doc", "first", "windows"))


def _joined_runs(runs: pa.Array) -> pa.Array:
    """The stretches of words that each text's windows cover, those that touch or overlap joined into one."""
    size, flat = pc.list_value_length(runs).to_numpy(zero_copy_only=False), runs.flatten()
    row = np.repeat(np.arange(len(runs), dtype=np.int64), size) << 32
    begin = row + flat.field("first").to_numpy()
    order = np.argsort(begin)
    begin = begin[order]
    end = np.maximum.accumulate((row + flat.field("first").to_numpy() + flat.field("windows").to_numpy() + WINDOW - 1)[order])
    new = np.flatnonzero(np.append(True, begin[1:] > end[:-1])[:len(begin)])
    first, words = begin[new], end[np.append(new[1:], len(begin)) - 1] - begin[new] if len(new) else new
    edges = np.searchsorted(first, np.arange(len(runs) + 1, dtype=np.int64) << 32)
    kinds = pa.array(first & 0xFFFFFFFF, pa.int32()), pa.array(words, pa.int32())
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(kinds, ["first", "words"]))


_joined_runs.__annotations__ = {"runs": pa.Array, "return": pa.Array}
CUT = "struct<text: string, n_words: bigint, n_removed: bigint>"


def _cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    out, done, runs = [], 0, repeats.to_pylist()
    for group in slices(as_bytes(texts), SMALL_SLICE):
        w = find_words(group)
        for d, text in enumerate(group):
            start, end = (x[w.first[d]:w.first[d + 1]] - w.edges[d] for x in (w.start, w.end))
            n, removed = len(start), 0
            if runs[done + d]:
                first, words = np.array([(r["first"], r["words"]) for r in runs[done + d]]).T
                change = np.zeros(n + 1, np.int32)
                np.add.at(change, first, 1)
                np.add.at(change, first + words, -1)
                kept = np.cumsum(change[:n]) == 0
                removed = n - int(kept.sum())
                turns = np.flatnonzero(np.diff(kept, prepend=False, append=False))
                tail = np.append(start, len(text))
                text = b"".join(text[start[a]:tail[b]] for a, b in zip(turns[::2], turns[1::2], strict=True))
            out.append((text.decode(), n, removed))
        done += len(group)
    kinds = pa.string(), pa.int64(), pa.int64()
    columns = zip(*out, strict=True) if out else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                      ["text", "n_words", "n_removed"])


_cut.__annotations__ = {"texts": pa.Array, "repeats": pa.Array, "return": pa.Array}


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct (text, n_words, n_removed) of the text without repeated passages, and its name.

    Every copy of a passage goes, also within one document; the spacing of the rest stays.
    ``key`` must be unique. Null and empty texts have no words and give an empty text.
    """
    name, doc, runs = (fresh_name(docs, n) for n in ("cut", "repeat_doc", "repeat_runs"))
    join_runs = F.arrow_udf(_joined_runs, "array<struct<first: int, words: int>>")
    windows = repeated_windows(docs, key, text).groupBy("doc").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
    found = stored(windows.select("doc", join_runs("runs").alias("runs")), "repeats-by-text").toDF(doc, runs)
    if (found.agg(F.sum(F.size(runs))).first()[0] or 0) <= BROADCAST_ROWS:  # then texts need not move
        found = F.broadcast(found)
    cut = F.arrow_udf(_cut, CUT).asNondeterministic()
    joined = docs.join(found, F.col(key) == F.col(doc), "left")
    return joined.withColumn(name, cut(F.col(text), F.col(runs))).drop(doc, runs), name


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their texts and character counts without repeated passages."""
    cut, name = cut_repeats(docs)
    text = F.when(F.col("text").isNotNull(), F.col(name)["text"])
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return cut.select([changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the others."""
    cut, name = cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.array_join(F.regexp_extract_all(F.col("c")["text"], F.lit(WORD), F.lit(0)), " ")
    return cut.select("doc_id", F.col(name).alias("c")).select(
        "doc_id", F.col("c")["n_words"].alias("n_words"), F.col("c")["n_removed"].alias("n_removed"),
        F.sha2(kept, 256).alias("kept_sha256"))
