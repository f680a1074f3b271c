"""Connected groups and merged customer identities against a plain search."""

import random

from tillflow.operators.identities import connected_groups, merged_identities
from tillflow.settings import prepare_session


def _groups_by_search(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found, seen = set(), set()
    for start in near:
        if start in seen:
            continue
        group, todo = set(), [start]
        while todo:
            node = todo.pop()
            if node not in group:
                group.add(node)
                todo += near[node]
        seen |= group
        found.add(frozenset(group))
    return found


def test_groups_of_a_long_chain_a_hub_and_random_links(spark):
    dice = random.Random(5)
    chain = [(f"c{i:05}", f"c{i + 1:05}") for i in range(3000)]
    hub = [("hub", f"h{i}") for i in range(3000)]
    others = [(f"r{dice.randrange(900)}", f"r{dice.randrange(900)}") for _ in range(500)]
    links = chain + hub + others + chain[:5] + [("alone", "alone"), (None, "x"), ("x", None)]
    got = {}
    for row in connected_groups(spark.createDataFrame(links, "a string, b string")).collect():
        got.setdefault(row.group_node, set()).add(row.node)
    assert {frozenset(g) for g in got.values()} == _groups_by_search(links)
    assert all(group in members for group, members in got.items())


def test_no_links_give_no_groups(spark):
    assert connected_groups(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def test_persons_share_purchases(spark):
    prepare_session(spark)
    # Customers made up for the test: three joined by a chain of details, blanks, a walk-in.
    customers = spark.createDataFrame(
        [("C3", "a@x", None), ("C2", "a@x", "+1"), ("C1", "b@x", "+1"), ("C1", None, "+1"), ("C4", " ", ""), ("C5", " ", ""),
         ("C000000000", "a@x", None), (None, "a@x", None)],
        "customer_id string, email string, phone string",
    )
    sales = spark.createDataFrame(
        [("C3", "s1", 1.5), ("C1", "s1", 1.5), ("C1", "s2", 2.0), ("C9", "s3", 4.0), ("C000000000", "s4", 9.0)],
        "customer_id string, sale_id string, sales_amount double",
    )
    got = {r.customer_id: tuple(r)[1:] for r in merged_identities(customers, sales).collect()}
    person = ("C1", 3, 2, 5.0)
    assert got == {
        "C1": person, "C2": person, "C3": person, "C4": ("C4", 1, 0, 0.0), "C5": ("C5", 1, 0, 0.0), "C9": ("C9", 1, 1, 4.0),
    }
