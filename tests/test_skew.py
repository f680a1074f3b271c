"""Hot keys: one sale id, one customer and one branch each hold a third of the rows."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from tillflow.operators import analytics, basket, gold, warehouse
from tillflow.settings import prepare_session

SCHEMA = ("sale_id string, sale_date timestamp, branch_id string, product_id string, customer_id string, "
          "quantity bigint, unit_price double, sales_amount double, payment_method string, "
          "source_file string, batch_id bigint")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    out = []
    start = dt.datetime(2025, 3, 1)
    for i in range(3000):
        kind = i % 3
        sale = "S-HOT" if kind == 0 else f"S{rng.randrange(600)}"
        customer = "C-WALKIN" if kind == 1 else f"C{rng.randrange(200)}"
        branch = "central" if kind == 2 else f"b{rng.randrange(12)}"
        product = f"P{rng.randrange(25)}"
        qty = rng.randrange(-1, 5)
        price = round(rng.uniform(1, 50), 2)
        when = start + dt.timedelta(hours=rng.randrange(24 * 30))
        batch = rng.randrange(1, 6)
        out.append((sale, when, branch, product, customer, qty, price, round(qty * price, 2), "card",
                    f"sales_{batch}.csv", batch))
    return out


@pytest.fixture(scope="module")
def sales(spark, rows):
    prepare_session(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(8)


def test_pair_counts_under_a_hot_basket(sales, rows):
    baskets = defaultdict(set)
    for r in rows:
        baskets[r[0]].add(r[3])
    pairs = defaultdict(int)
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            pairs[(a, b)] += 1
    want = {k: v for k, v in pairs.items() if v >= 2}
    got = {(r.product_a, r.product_b): r.transactions for r in basket.product_pair_counts(sales).collect()}
    assert got == want


def test_a_wide_basket_is_paired_in_several_groups(spark):
    wide = spark.range(600).selectExpr("'S-ALL' AS sale_id", "concat('P', id) AS product_id")
    narrow = spark.createDataFrame([("S1", "P1"), ("S1", "P2"), ("S2", "P1")], "sale_id string, product_id string")
    pairs = basket.basket_pairs(wide.union(narrow), part_products=50).groupBy("sale_id", "part").count().collect()
    assert sum(r["count"] for r in pairs if r.sale_id == "S-ALL") == 600 * 599 // 2
    assert sum(r.sale_id == "S-ALL" for r in pairs) == 12
    assert max(r["count"] for r in pairs) < 100 * 600
    assert [r["count"] for r in pairs if r.sale_id != "S-ALL"] == [1]


def test_dedup_winner_for_hot_keys(spark, sales, rows):
    conformed = sales.select(*warehouse.conformed_columns(sales, "sales"), "batch_id")
    empty = spark.createDataFrame([], conformed.drop("batch_id").schema)
    got = {r.sale_id: r for r in warehouse.append_dedup(empty, conformed).collect()}
    best = {}
    for r in rows:
        k = (r[10], r[9], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8])
        if r[0] not in best or k > best[r[0]][0]:
            best[r[0]] = (k, r)
    assert set(got) == set(best)
    for sale, (_, r) in best.items():
        g = got[sale]
        assert (g.source_file, g.product_id, g.customer_id, g.quantity) == (r[9], r[3], r[4], r[5])


def test_distinct_counts_for_hot_branch_and_customer(sales, rows):
    per_day = defaultdict(set)
    for r in rows:
        per_day[(r[1].date(), r[2])].add(r[0])
    got = {(r.sale_day, r.branch_id): r.transaction_count for r in gold.daily_sales(sales).collect()}
    assert got == {k: len(v) for k, v in per_day.items()}
    daily = {(r.branch_id, r.sale_day): r.customers
             for r in analytics.daily_distinct_customers(sales).collect() if r.sale_day is not None}
    want = defaultdict(set)
    for r in rows:
        want[(r[2], r[1].date())].add(r[4])
    assert daily == {k: len(v) for k, v in want.items()}
