"""Regex tokens: a stand-in tokenizer that runs as native Spark expressions.

A token is a maximal run of characters other than space, tab, CR and LF. Ids are
a seeded hash of the token text, so equal tokens get equal ids on every executor
without building or shipping a vocabulary. Id 0 is reserved for end-of-sequence,
which also serves as padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_SEPARATORS = "[ \t\r\n]+"
EOS_ID = 0
ID_SPACE = 2_147_483_646  # ids 1 .. 2^31 - 2, so every id fits an int


def token_array(text: Column) -> Column:
    """The tokens of ``text`` in order; a null text has none."""
    parts = F.split(F.coalesce(text, F.lit("")), TOKEN_SEPARATORS)
    return F.filter(parts, lambda t: t != F.lit(""))


def token_count(text: Column) -> Column:
    """Number of tokens of ``text``."""
    return F.size(token_array(text))


def token_id(token: Column) -> Column:
    """Stable id of one token, in 1 .. 2^31 - 2."""
    return (F.pmod(F.xxhash64(token), F.lit(ID_SPACE)) + F.lit(1)).cast("int")


def token_ids(tokens: Column, max_len: int) -> Column:
    """Ids of the first ``max_len`` tokens."""
    return F.transform(F.slice(tokens, 1, max_len), token_id)


def tokenizer_file_ids(spark, text: Column, tokenizer_file: str, max_len: int) -> Column:
    """``struct<n_tokens, input_ids>`` from a Hugging Face ``tokenizer.json``, capped at ``max_len`` ids.

    For a model's own tokenizer in place of the regex tokens. The file is shipped
    to every executor with ``SparkContext.addFile`` and loaded once per task; texts
    are encoded in Arrow batches by an iterator pandas UDF. No special tokens are
    added, since the chat template already wrote the role markers.
    """
    spark.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    @F.pandas_udf("n_tokens int, input_ids array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(name))
        for texts in batches:
            encodings = tokenizer.encode_batch(texts.fillna("").tolist(), add_special_tokens=False)
            yield pd.DataFrame({
                "n_tokens": [len(e.ids) for e in encodings],
                "input_ids": [list(e.ids[:max_len]) for e in encodings],
            })

    return encode(text)
