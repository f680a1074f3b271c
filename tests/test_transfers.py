"""The transfer plan against a unit-by-unit replay."""

import random

from tillflow.operators import transfers


def test_plan_matches_unit_by_unit_replay(spark):
    rng = random.Random(4)
    rows = [(f"b{b}", f"p{p}", rng.randrange(9), rng.randrange(9)) for p in range(12) for b in range(rng.randrange(1, 9))]
    odd = [(None, "p1", 0, 5), ("b1", None, 9, 1)]
    stock = spark.createDataFrame(rows + odd, "branch_id string, product_id string, on_hand_quantity int, reorder_level int")
    wanted = {}
    for product in {r[1] for r in rows}:
        surplus = [(hand - level - 1, branch) for branch, p, hand, level in rows if p == product]
        needed = [b for s, b in sorted(surplus, key=lambda x: (x[0], x[1])) if s < 0 for _ in range(-s)]
        spare = [b for s, b in sorted(surplus, key=lambda x: (-x[0], x[1])) if s > 0 for _ in range(s)]
        for sender, receiver in zip(spare, needed):
            wanted[product, sender, receiver] = wanted.get((product, sender, receiver), 0) + 1
    found = [tuple(r) for r in transfers.branch_transfer_plan(stock).collect()]
    assert sorted(found) == sorted((*key, units) for key, units in wanted.items())
