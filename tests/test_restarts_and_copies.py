"""Copies of a row are drawn one by one, and stopped writes do no harm."""

import os

from pyspark.sql import functions as F

from ledgerprep.operators.balancing import sample_exact
from ledgerprep.operators.phases import split_phases
from ledgerprep.operators.ranking import SeededOrder, shuffle_positions
from ledgerprep.schemas import TRANSACTION_SCHEMA
from ledgerprep.sources.csv_files import read_csv_with_na
from ledgerprep.sources.snapshot import read_snapshot, snapshot


def _pairs(spark):
    """1,000 ids, each delivered twice with equal content."""
    return spark.range(2000).select((F.col("id") % 1000).alias("id"), F.lit(None).cast("string").alias("note"))


def test_each_copy_is_sampled_on_its_own(spark):
    drawn = sample_exact(_pairs(spark), 1000, ["id"])
    assert drawn.count() == 1000
    times = {r["n"]: r["ids"] for r in drawn.groupBy("id").agg(F.count("*").alias("n"))
             .groupBy("n").agg(F.count("*").alias("ids")).collect()}
    assert times[1] > 350 and times[2] > 150  # one half and one quarter of the ids are expected


def test_copies_are_shuffled_apart_whatever_the_buckets(spark):
    def places(rows, bits):
        order = SeededOrder(("id",), 42, "shuffle", bits=bits)
        return sorted((r["position"], r["id"]) for r in shuffle_positions(rows, order).collect())

    shuffled = places(_pairs(spark), 4)
    assert [p for p, _ in shuffled] == list(range(2000))
    assert shuffled == places(_pairs(spark).repartition(7), 9)
    where = {}
    for position, key in shuffled:
        where.setdefault(key, []).append(position)
    assert sum(b - a for a, b in where.values()) / 1000 > 500


def test_copies_fall_into_different_phases(spark):
    rows = split_phases(_pairs(spark).withColumn("label", F.lit("x")), ["label"], ["id"])
    assert {r["phase"]: r["count"] for r in rows.groupBy("phase").count().collect()} == {1: 800, 2: 600, 3: 600}
    assert rows.groupBy("id").agg(F.count_distinct("phase").alias("n")).where("n = 2").count() > 500


def test_unfinished_snapshot_does_not_count(spark, scratch):
    os.makedirs(f"{scratch}/copy-1/_temporary")
    assert snapshot(spark.range(3), scratch)
    assert not snapshot(spark.range(5), scratch)
    assert read_snapshot(spark, scratch).count() == 3


def test_csv_columns_are_found_by_name(spark, scratch):
    os.makedirs(scratch)
    with open(f"{scratch}/export.csv", "w") as out:
        out.write("fraud_type,channel,transaction_id,amount\nphishing,web,007,1.5\nNA,web,8,\n")
    rows = read_csv_with_na(spark, scratch, TRANSACTION_SCHEMA)
    assert set(rows.columns) == {"fraud_type", "transaction_id", "amount"}
    assert sorted((r["transaction_id"], r["fraud_type"], r["amount"]) for r in rows.collect()) == [
        ("007", "phishing", 1.5), ("8", None, None)]
