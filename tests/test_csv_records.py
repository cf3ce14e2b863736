"""Own CSV files read in parallel, types found from values, and models of one's own. All content is made up for the tests."""

import csv
import io
import os
import random

import pytest
from ledgerprep.operators.balancing import BalanceError
from ledgerprep.schemas import TRANSACTION_SCHEMA
from ledgerprep.sources.csv_files import read_csv_with_na
from ledgerprep.sources.csv_types import load_untyped


def _write(scratch, **files):
    os.makedirs(f"{scratch}/in")
    for name, text in files.items():
        with open(f"{scratch}/in/{name}.csv", "w", newline="") as out:
            out.write(text)
    return f"{scratch}/in"


def test_columns_are_matched_by_name_across_files(spark, scratch):
    path = _write(scratch, a="transaction_id,is_fraud,fraud_type\nT1,1.0,phishing\nT2,,NA\n",
                  b="fraud_type,transaction_id,amount,is_fraud\r\ngeo anomaly,T3,12d,0.0\r\n,T4,1e3,0.5\r\n")
    rows = {r["transaction_id"]: r for r in read_csv_with_na(spark, path, TRANSACTION_SCHEMA).collect()}
    assert {k: (r["is_fraud"], r["fraud_type"], r["amount"]) for k, r in rows.items()} == {
        "T1": (1, "phishing", None), "T2": (None, None, None), "T3": (0, "geo anomaly", None), "T4": (None, None, 1000.0)}


def test_types_are_found_without_missing_tokens(spark, scratch):
    cells = {"i": ["1", "NA", "-2"], "d": ["1", "NA", " 2.5 "], "id": ["007", "12", ""], "big": ["9223372036854775808", "1", "2"],
             "flag": ["true", "FALSE", "null"], "mix": ["true", "1", "2"], "none": ["", "N/A", "nan"], "e": ["1e5", ".5", "0.5"]}
    lines = ["﻿" + ",".join([*cells, "i"]), *[",".join([*row, "9"]) for row in zip(*cells.values(), strict=True)], "too,few", "", 'i,"open']
    rows = [(n, "a", n, line) for n, line in enumerate(lines, 1)] + [(90, "b", 1, "i,other"), (91, "b", 2, "3,x")]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    found = {r["column_name"]: tuple(r)[1:] for r in load_untyped(df, f"{scratch}/typed", {"i": "string"}).collect()}
    assert found == {
        "i": ("bigint", 3, 1, 0), "d": ("double", 2, 1, 0), "id": ("string", 2, 1, 1), "big": ("string", 3, 0, 1),
        "flag": ("boolean", 2, 1, 2), "mix": ("string", 3, 0, 1), "none": ("double", 0, 3, 0), "e": ("double", 3, 0, 0),
        "i.1": ("bigint", 3, 0, 0), "other": ("string", 1, 0, 1)}
    typed = spark.read.parquet(f"{scratch}/typed")
    assert dict(typed.dtypes)["i"] == "string" and dict(typed.dtypes)["flag"] == "boolean"
    assert typed.where("file_name = 'a' and line_no = 4").select("d", "id", "flag", "`i.1`", "other").first() == (2.5, None, None, 9, None)
    with pytest.raises(ValueError, match="no export has a column nowhere"):
        load_untyped(df, f"{scratch}/other", {"nowhere": "string"})
