"""Token counts of texts of any length.

Short texts are encoded whole. A huge text is encoded in overlapping chunks with offsets.
Two neighbouring chunks are spliced where both start a token at a place that no context can
move: before a single space between two visible characters, or between a letter and a mark that
are both beyond ASCII, where no special token can lie. If the overlap holds no such place, it is widened. The counts equal those of
encoding the text in one piece, for tokenizers that keep letters apart from other characters.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.sources.tables import read_table

CHUNK = 1 << 15      # characters encoded at a time
OVERLAP = 1 << 8     # characters that neighbouring chunks share at first
TOKEN_LIMIT = 1024


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """Tokenizer of a ``tokenizer.json``, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _starts(tokenizer, text: str, begin: int, end: int) -> list[int]:
    """Where each token of ``text[begin:end]`` starts in ``text``."""
    encoded = tokenizer.encode(text[begin:end], add_special_tokens=False)
    return [begin + a for a, _ in encoded.offsets]


def _is_stable(text: str, at: int) -> bool:
    """Whether every encoding of ``text`` starts a token at ``at``."""
    if not 0 < at < len(text) - 1:
        return False
    before, here, after = text[at - 1:at + 2]
    if here == " ":
        return not before.isspace() and not after.isspace()
    return before > "\x7f" < here and before.isalpha() and not here.isalpha() and not here.isspace()


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoding about ``chunk`` characters at a time."""
    total, end = 0, min(chunk, len(text))
    current = _starts(tokenizer, text, 0, end)
    origin = 0
    while end < len(text):
        shared, splice = overlap, None
        while splice is None:
            begin = max(origin, end - shared)
            stop = min(len(text), begin + shared + chunk)
            following = _starts(tokenizer, text, begin, stop)
            common = set(current).intersection(s for s in following if begin < s < end)
            splice = next((s for s in sorted(common, reverse=True) if _is_stable(text, s)), None)
            if splice is None and begin == origin:
                splice = origin  # the new chunk covers the old one: it replaces it
            shared *= 2
        total += sum(s < splice for s in current)
        current = [s for s in following if s >= splice]
        origin, end = splice, stop
    return total + len(current)


def count_tokens(tokenizer, texts: list[str]) -> list[int]:
    """Tokens of each text."""
    short = [i for i, t in enumerate(texts) if len(t) <= CHUNK]
    counts = [0] * len(texts)
    for i, encoded in zip(short, tokenizer.encode_batch_fast([texts[i] for i in short], add_special_tokens=False),
                          strict=True):
        counts[i] = len(encoded)
    for i, t in enumerate(texts):
        if len(t) > CHUNK:
            counts[i] = count_in_chunks(tokenizer, t)
    return counts


def token_count(path: str):
    """Column function counting tokens with the ``tokenizer.json`` at ``path``; null counts as empty."""

    def count(texts: pa.Array) -> pa.Array:
        tokenizer, values, out = load_tokenizer(path), texts.to_pylist(), []
        for i in range(0, len(values), 64):
            out += count_tokens(tokenizer, [v or "" for v in values[i:i + 64]])
        return pa.array(out, pa.int64())

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "bigint").asNondeterministic()


def run_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(path)(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
