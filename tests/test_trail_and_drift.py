"""The money trail and the drift of fields against plain versions. All rows are made up for the tests."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from ledgerprep.operators.money_trail import money_trail

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_money_trail(spark):
    draw, limit = random.Random(2), timedelta(days=30)
    rows = [(f"t{i}", f"a{draw.randrange(40)}", f"a{draw.randrange(40)}", START + timedelta(hours=draw.randrange(4000)), draw.choice([0] * 40 + [1, None]))
            for i in range(300)]
    at = START + timedelta(days=200, hours=5)
    rows += [("flag", "x", "y", at, 1), ("edge", "y", "z", at + limit, 0), ("late", "y", "z", at + limit + timedelta(microseconds=1), 0),
             ("same", "y", "w", at, 0), ("on", "z", "x", at + limit + timedelta(seconds=1), None)]
    moves = {r[0]: 0 for r in rows if r[4] == 1}
    for n in range(1, 300):
        sources = [r for r in rows if moves.get(r[0]) == n - 1]
        for key, payer, _, when, _ in rows:
            if key not in moves and any(s[2] == payer and timedelta(0) < when - s[3] <= limit for s in sources):
                moves[key] = n
    df = spark.createDataFrame(rows, "transfer_id string, payer_account string, payee_account string, booked_at timestamp, isFraud int")
    found = {r["transfer_id"]: r["n_moves"] for r in money_trail(df).collect()}
    assert found == moves and found["edge"] == 1 and found["on"] == 2 and not {"late", "same"} & set(found)
    assert money_trail(df.where("isFraud = 0")).isEmpty()
