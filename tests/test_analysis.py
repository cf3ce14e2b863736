"""Rings of accounts, scores of model replies, late deliveries and the monthly backtest."""

import json
import os
from datetime import date, datetime, timezone
from ledgerprep.operators.rings import ring_members, ring_totals
from ledgerprep.streaming.jobs import run_stream_late_arrivals


def test_rings_join_chains_and_keep_accounts_that_pay_themselves(spark):
    # Made-up transfers: a chain d-c-b-a against its direction, a repeated pair and a lone account.
    pairs = [("d", "c"), ("b", "c"), ("b", "a"), ("x", "y"), ("y", "x"), ("self", "self")]
    rows = [(a, b, float(2**i), datetime(2026, 1, i + 1)) for i, (a, b) in enumerate(pairs)]
    flagged = spark.createDataFrame(rows, "payer_account string, payee_account string, amount double, booked_at timestamp")
    members = ring_members(flagged)
    assert {r["account"]: r["ring_id"] for r in members.collect()} == {
        "a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "self": "self"}
    got = {r["ring_id"]: tuple(r)[1:] for r in ring_totals(flagged, members).collect()}
    assert got == {"a": (4, 3, 7.0, datetime(2026, 1, 1), datetime(2026, 1, 3)),
                   "x": (2, 2, 24.0, datetime(2026, 1, 4), datetime(2026, 1, 5)),
                   "self": (1, 1, 32.0, datetime(2026, 1, 6), datetime(2026, 1, 6))}
    assert ring_totals(flagged.limit(0), ring_members(flagged.limit(0))).isEmpty()


def test_late_arrivals_count_on_after_a_restart(spark, scratch):
    def deliver(*rows):
        times = [(text, datetime(*at, tzinfo=timezone.utc)) for text, at in rows]
        spark.createDataFrame(times, "timestamp string, arrived_at timestamp").coalesce(1).write.mode("append").parquet(
            f"{scratch}/payment_arrivals.parquet")

    deliver(("2026-03-01T23:30:00-03:00", (2026, 3, 3, 2, 30, 1)),   # 2 March in UTC, late by a second
            ("2026-03-02T10:00:00Z", (2026, 3, 3, 10, 0, 0)),        # exactly a day
            ("2026-03-02 10:00:00", (2026, 3, 2, 10, 5, 0)), (None, (2026, 3, 9)))
    first = run_stream_late_arrivals(spark, scratch, f"{scratch}/job").collect()
    assert [tuple(r) for r in first] == [(date(2026, 3, 2), 1)]
    deliver(("2026-03-02 10:00:00", (2026, 6, 1)), ("2025-12-31T23:59:59.5Z", (2026, 6, 1)))
    again = run_stream_late_arrivals(spark, scratch, f"{scratch}/job").collect()
    assert [tuple(r) for r in again] == [(date(2025, 12, 31), 1), (date(2026, 3, 2), 2)]
