"""Tracing of ownerless money: a worked case, and random transfers against a plain search."""

import datetime as dt
import random
from decimal import Decimal

from telcolake.operators.money_trail import trace_ownerless_money
from telcolake.schema import SCHEMAS


def _tables(spark, transfers, owners):
    """`owners` gives each known wallet's owner; only owner 1 has a profile."""
    wallets = [(w, Decimal(0), None, None, owner, None) for w, owner in owners.items()]
    rows = [(a, b, i, amount, day and dt.date(2024, 1, 1) + dt.timedelta(day - 1)) for i, a, b, day, amount in transfers]
    profile = [1] + [None] * (len(SCHEMAS["customer_profile"]) - 1)
    return {
        "transfer_money": spark.createDataFrame(rows, SCHEMAS["transfer_money"]),
        "wallet": spark.createDataFrame(wallets, SCHEMAS["wallet"]),
        "customer_profile": spark.createDataFrame([profile], SCHEMAS["customer_profile"]),
    }


def _steps(tables):
    return {r.transfer_id: r.step for r in trace_ownerless_money(tables).collect()}


def test_worked_case(spark):
    owners = {1: 1, 2: 1, 3: 1, 4: 1, 8: None, 9: 77}
    transfers = [
        (1, 50, 1, 10, Decimal(5)), (2, 9, 9, None, None), (3, 8, 2, 30, None),  # unknown senders
        (4, 1, 2, 17, None), (5, 1, 2, 18, Decimal(1)), (6, 1, 3, 9, Decimal(1)), (7, 1, 4, None, Decimal(1)),
        (8, 2, 1, 17, Decimal(1)),  # the same day as 4
        (9, 1, 1, 24, Decimal(1)), (10, 1, 3, 31, Decimal(1)), (11, 3, 4, 31, Decimal(1)), (12, 2, 3, 30, Decimal(1)),
        (13, 4, 1, 39, Decimal(1)),
    ]
    got = _steps(_tables(spark, transfers, owners))
    assert got == {1: 1, 2: 1, 3: 1, 4: 2, 5: 4, 8: 3, 9: 4, 10: 5, 11: 3, 12: 2}


def test_random_transfers_equal_a_plain_search(spark):
    rng = random.Random(8)
    owners = {w: rng.choice([1, 1, 1, 1, 1, None]) for w in range(30)}
    transfers = [(i, rng.randrange(31), rng.randrange(31), rng.choice([None, *range(1, 90)] * 3 + [5]), None) for i in range(450)]
    step, want = {i: 1 for i, a, *_ in transfers if owners.get(a) != 1}, {}
    while step:
        want |= step
        last = [(b, day) for i, a, b, day, _ in transfers if i in step and day]
        step = {
            i: max(want.values()) + 1 for i, a, _, day, _ in transfers
            if i not in want and day and any(a == b and 0 <= day - before <= 7 for b, before in last)
        }
    assert max(want.values()) > 3
    assert _steps(_tables(spark, transfers, owners)) == want


def test_no_transfers(spark):
    assert _steps(_tables(spark, [], {1: 1})) == {}
