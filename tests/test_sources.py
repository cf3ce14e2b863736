"""CSV exports, CSV round trips, snapshots, corpora and Arrow shards."""

import pytest

from ledgerprep.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from ledgerprep.sources.csv_files import read_csv, write_csv
from ledgerprep.sources.snapshot import read_snapshot, snapshot

HEADER = ",".join(TRANSACTION_COLUMNS)


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((len(rows), name, i, line))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_csv_roundtrip_keeps_values(spark, scratch):
    # Made-up transactions with awkward text for the test.
    base = [None] * len(TRANSACTION_COLUMNS)
    rows = []
    for i, city in enumerate(['a,b', 'say "hi"', "line\nbreak", "  padded  ", "Kœnigsruh", "", None]):
        row = list(base)
        row[0] = f"TXN{i:03d}"
        row[6] = "0007"
        row[9] = city
        row[13] = [1.0, float("nan"), 1e16, -0.5, None, 1e-05, 3.0][i]
        row[15] = i % 2
        rows.append(tuple(row))
    df = spark.createDataFrame(rows + rows[:1], TRANSACTION_SCHEMA)
    write_csv(df, scratch, order_by=["transaction_id"])
    back = read_csv(spark, scratch, TRANSACTION_SCHEMA)

    def key(rows):
        return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows), key=repr)

    assert key(back.collect()) == key(df.collect())


def test_snapshot_is_write_once(spark, scratch):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "y int")
    assert snapshot(a, scratch) is True
    assert snapshot(b, scratch) is False
    assert [tuple(r) for r in read_snapshot(spark, scratch).collect()] == [(1,)]


def test_read_csv_with_missing_tokens(spark, scratch):
    from pyspark.sql import types as T

    from ledgerprep.sources.csv_files import read_csv_with_na

    path = f"{scratch}/na.csv"
    # Made-up export rows for the test: NA is also Namibia's country code.
    spark.createDataFrame([("T1", "NA", " 12.5", "007"), ("T2", "N/A", "1.2e+01", ""), ("T3", "GB", "oops", "x")],
                          "transaction_id string, merchant_country string, amount string, merchant_id string") \
        .coalesce(1).write.option("header", "true").csv(path)
    schema = T.StructType([T.StructField("transaction_id", T.StringType()),
                           T.StructField("merchant_country", T.StringType()),
                           T.StructField("amount", T.DoubleType()), T.StructField("merchant_id", T.StringType())])
    rows = {r.transaction_id: r for r in read_csv_with_na(spark, path, schema).collect()}
    assert rows["T1"].merchant_country is None and rows["T1"].amount == 12.5 and rows["T1"].merchant_id == "007"
    assert rows["T2"].merchant_country is None and rows["T2"].amount == 12.0 and rows["T2"].merchant_id is None
    assert rows["T3"].amount is None
    kept = {r.transaction_id: r for r in read_csv_with_na(spark, path, schema, na_values=("", "N/A")).collect()}
    assert kept["T1"].merchant_country == "NA"
