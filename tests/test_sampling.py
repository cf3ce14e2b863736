"""Seeded exact ranking, sampling, balancing and phase splits: exact counts and repeatability."""

import pytest

from ledgerprep.operators import balancing as bal
from ledgerprep.operators.phases import phase_summary, split_phases, steps_per_phase
from ledgerprep.operators.ranking import SeededOrder, first_n, shuffle_positions, smallest_distinct


def _table(spark, n, copies=0):
    rows = [(f"id{i:05d}", i % 7) for i in range(n)] + [("id00003", 3)] * copies
    return spark.createDataFrame(rows, "id string, g int")


@pytest.mark.parametrize("bits", [2, 16])
def test_shuffle_is_a_permutation_and_partition_independent(spark, bits):
    df = _table(spark, 500, copies=3)
    order = SeededOrder(("id",), 42, "shuffle", bits=bits)
    a = {(r.id, r.position) for r in shuffle_positions(df.repartition(1), order).collect()}
    b = {(r.id, r.position) for r in shuffle_positions(df.repartition(7), order).collect()}
    assert sorted(p for _, p in a) == list(range(503))
    assert a == b
    c = {(r.id, r.position) for r in shuffle_positions(df, SeededOrder(("id",), 7, "shuffle", bits=bits)).collect()}
    assert c != a


@pytest.mark.parametrize("n", [0, 1, 37, 503])
def test_first_n_exact_and_sub_multiset(spark, n):
    df = _table(spark, 500, copies=3)
    order = SeededOrder(("id",), 42, "sample", bits=4)
    got = first_n(df.repartition(5), order, n).collect()
    assert len(got) == n
    again = first_n(df.repartition(2), order, n).collect()
    assert sorted(got) == sorted(again)
    counts = {}
    for r in got:
        counts[r.id] = counts.get(r.id, 0) + 1
    assert all(c <= (4 if k == "id00003" else 1) for k, c in counts.items())


def test_first_n_too_many_fails(spark):
    with pytest.raises(ValueError):
        first_n(_table(spark, 10), SeededOrder(("id",)), 11)


def test_balance_cases(spark):
    # 3 positives, 10 negatives: 6 rows, every positive kept, positions 0..5.
    rows = [(i, 1) for i in range(3)] + [(10 + i, 0) for i in range(10)]
    df = spark.createDataFrame(rows, "id long, flag int")
    out = bal.balance(df, "flag", ["id"], unique=True).collect()
    assert len(out) == 6 and sorted(r.position for r in out) == list(range(6))
    assert sorted(r.id for r in out if r.flag == 1) == [0, 1, 2]
    # Other flags are dropped.
    rows = [(i, 1) for i in range(3)] + [(10 + i, 0) for i in range(3)] + [(20, 2), (21, None)]
    out = bal.balance(spark.createDataFrame(rows, "id long, flag int"), "flag", ["id"], unique=True).collect()
    assert len(out) == 6 and {r.flag for r in out} == {0, 1}
    for rows in ([(i, 0) for i in range(10)], [(i, 1) for i in range(5)] + [(10, 0), (11, 0)]):
        with pytest.raises(bal.BalanceError):
            bal.balance(spark.createDataFrame(rows, "id long, flag int"), "flag", ["id"], unique=True)


def test_phase_split_golden(spark):
    totals = {"CLEAN": 1490, "card_testing": 800, "geo_anomaly": 400, "account_takeover": 210,
              "money_laundering_ring": 80}
    rows = []
    for label, n in totals.items():
        rows += [(len(rows) + i, label) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, label string")
    phased = split_phases(df, ["label"], ["id"], unique=True)
    got = {(r.phase, r.label): r.n_rows for r in phase_summary(phased).collect()}
    for label, n in totals.items():
        assert (got[(1, label)], got[(2, label)], got[(3, label)]) == (n * 4 // 10, n * 7 // 10 - n * 4 // 10,
                                                                        n - n * 7 // 10)
    assert (got[(1, None)], got[(2, None)], got[(3, None)]) == (1192, 894, 894)
    assert phased.select("id").distinct().count() == 2980


def test_phase_split_small_strata(spark):
    rows = [(i, "a") for i in range(1)] + [(10 + i, "b") for i in range(9)]
    phased = split_phases(spark.createDataFrame(rows, "id long, label string"), ["label"], ["id"], unique=True)
    got = {(r.label, r.phase) for r in phased.groupBy("label", "phase").count().collect()}
    assert ("a", 3) in got and ("a", 1) not in got


def test_steps_per_phase(spark):
    sizes = spark.createDataFrame([(1, 1192), (2, 894), (3, 894)], "phase int, n_rows long")
    got = {r.phase: (r.batches_per_epoch, r.steps_per_epoch, r.total_steps) for r in steps_per_phase(sizes).collect()}
    assert got[1] == (298, 75, 225)
    assert got[2] == (224, 56, 112)


def test_approx_balance_keeps_positives(spark):
    rows = [(i, 1) for i in range(200)] + [(1000 + i, 0) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, flag int")
    kept = bal.approx_balance(df, "flag", ["id"]).groupBy("flag").count().collect()
    got = {r.flag: r["count"] for r in kept}
    assert got[1] == 200 and abs(got[0] - 200) <= 4 * 200 ** 0.5 + 1


def test_smallest_distinct(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("c",), (None,)], "v string")
    assert sorted(r.v for r in smallest_distinct(df.repartition(3), "v", 2).collect()) == ["a", "b"]


def test_class_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (None,), (2,)], "flag int")
    r = bal.class_counts(df, "flag").first()
    assert (r.positives, r.negatives, r.other, r.total, r.columns) == (2, 1, 2, 5, 1)
    sides = bal.class_sides(df, "flag").groupBy("side").count().collect()
    assert {s.side: s["count"] for s in sides} == {"positive": 2, "negative": 1}
