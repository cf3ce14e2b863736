"""Words of many texts at once, as NumPy arrays: the shared ground of the text operators.

A word is a maximal run of bytes other than space and the controls 0x09-0x0D. Words are
identified by 64-bit hashes of their UTF-8 bytes, which are the same in every process.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 21
SMALL_SLICE = 1 << 19   # for work that gives the same result per text however texts are grouped
BROADCAST_ROWS = 1 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(1 << n.bit_length(), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


class Spans:
    """Hashes of any byte ranges of one buffer, from a single running sum."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power_table(_BASE, len(codes)), out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _power_table(_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * shift[start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words of some texts, in order. ``first[d]:first[d + 1]`` are those of text ``d``."""

    data: np.ndarray    # the texts' bytes, one space after each
    edges: np.ndarray   # byte where each text begins, and the end
    start: np.ndarray   # byte range of each word
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    spans: Spans

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(texts: list[bytes]) -> Words:
    """Split and hash the words of ``texts``."""
    data = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
    edges = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=edges[1:])
    space = IS_SPACE[data]
    turns = np.flatnonzero(np.diff(space, prepend=True, append=True))
    start, end = turns[::2], turns[1::2]
    spans = Spans(_BYTE_CODES[data])
    return Words(data, edges, start, end, spans.hash(start, end), np.searchsorted(start, edges), spans)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (none when there are fewer words)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[size:] - sums[:n]) * _power_table(_INVERSE, n))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Consecutive groups of texts of about ``limit`` bytes, so that arrays stay small."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later stages restart from the files when executors are lost. Spark knows the table's
    size when it chooses how to join it, and can split a join's large keys, which it cannot
    when one side is still being aggregated.
    """
    spark: SparkSession = df.sparkSession
    path = f"{work_dir(spark, name)}/{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Tables written meanwhile have their shuffle files deleted by Spark at once, not when the driver next frees memory."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def sized(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of a few numbers per row, sent whole to every task if it has at most ``most`` rows.

    Texts that meet it in a join then stay where they are. A larger table is joined by shuffling.
    """
    return F.broadcast(df) if df.count() <= most else df
