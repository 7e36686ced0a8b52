"""History before each transaction: laws, cut timelines, and shared devices."""

import random

import pytest

from fraudscope.plans.features import sharing
from fraudscope.plans.model import training_set
from tests.fixtures import at, transactions


def made_up_rows(n=120):
    rng = random.Random(8)
    return [
        {"transaction_id": f"t{i:03d}", "customer_id": rng.choice("ab"), "merchant_id": rng.choice("MN"), "timestamp": at(rng.randint(0, 70)),
         "amount": 1e6 + rng.choice([0, 1, 5]), "is_fraud": rng.choice([0, 1, None]), "device_id": rng.choice(["", None, "d", "e"]), "ip_address": "x"}
        for i in range(n)
    ]


def by_id(df):
    return {r.transaction_id: tuple(r) for r in df.collect()}


@pytest.mark.parametrize("part_rows", [1, 7, 50])
def test_cutting_timelines_does_not_change_history(spark, part_rows):
    tx = transactions(spark, made_up_rows())
    whole, cut = by_id(training_set.training_set(tx)), by_id(training_set.training_set(tx, part_rows=part_rows))
    assert whole.keys() == cut.keys() and len(whole) > 60
    for tid, row in whole.items():
        known = [[-1 if v is None else v for v in r[3:]] for r in (cut[tid], row)]
        assert cut[tid][:3] == row[:3] and known[0] == pytest.approx(known[1], rel=1e-9, abs=1e-6)
    assert by_id(sharing.device_ip_sharing(tx)) == by_id(sharing.device_ip_sharing(tx, part_rows=part_rows))


def test_later_rows_and_own_labels_change_no_history(spark):
    rows = made_up_rows()
    before = by_id(training_set.training_set(transactions(spark, rows)))
    own = next(r for r in rows if r["is_fraud"] == 0 and r["timestamp"] > at(30))
    changed = [r | {"is_fraud": 1} if r is own else r | {"amount": 5.0} if r["timestamp"] > own["timestamp"] else r for r in rows]
    after = by_id(training_set.training_set(transactions(spark, changed)))
    earlier = {r["transaction_id"] for r in rows if r["timestamp"] <= own["timestamp"]} & before.keys()
    assert all(before[t][3:] == after[t][3:] for t in earlier) and own["transaction_id"] in earlier
    assert before != after
