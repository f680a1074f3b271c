"""One person behind several customer identifiers, found through shared contact details.

Identifiers and the contact details that they share form a graph; its connected parts are
persons. ``connected_groups`` finds them for graphs of any shape and size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import strip
from tillflow.functions.cleaning import MONEY_SUM_TYPE
from tillflow.settings import run_folder
from tillflow.sources.sinks import publish

# The identifier that tills use for customers who give none.
WALK_IN = "C000000000"


def connected_groups(links: DataFrame) -> DataFrame:
    """The connected group of every node of ``links`` (a, b): node, group_node (one of the group's nodes).

    In every round each node is merged into the first of its neighbours and itself, in an order
    that a hash deals anew each round. Links then join what is left, repeated ones and loops go,
    until none remain. A round removes a fixed share of the nodes whatever the shape, so a chain
    takes about as many rounds as the logarithm of its length, and all rounds together cost
    little more than the first. The merges are then followed back from the last round to the
    first. A hub only ever has its minimum taken. Null ends and links to oneself are ignored.
    """
    folder, rounds = run_folder(links.sparkSession, "connected_groups"), []
    ordered = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = publish(ordered.distinct(), f"{folder}/edges-0")
    while not edges.isEmpty():
        turn = len(rounds)
        rank = lambda end: F.struct(F.xxhash64(F.lit(turn), end).alias("rank"), F.col(end).alias("target"))
        first = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).groupBy("a").agg(
            F.min(F.least(rank("a"), rank("b"))).alias("first")
        )
        merges = publish(first.select(F.col("a").alias("node"), "first.target"), f"{folder}/merges-{turn}")
        rounds.append(merges)
        joined = edges.join(merges.toDF("a", "a_target"), "a").join(merges.toDF("b", "b_target"), "b")
        left = joined.where("a_target <> b_target").select(
            F.least("a_target", "b_target").alias("a"), F.greatest("a_target", "b_target").alias("b")
        )
        edges = publish(left.distinct(), f"{folder}/edges-{turn + 1}")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("group_node"))
    groups = rounds.pop()
    while rounds:
        merges, later = rounds.pop(), groups.toDF("target", "last")
        followed = merges.join(later, "target", "left").select("node", F.coalesce("last", "target").alias("target"))
        groups = publish(followed, f"{folder}/groups-{len(rounds)}")
    return groups.toDF("node", "group_node")


def _contact(kind: str, value: Column) -> Column:
    return F.when(strip(value) != "", F.concat(F.lit(f"{kind} "), value))


def persons(customers: DataFrame, identifiers: DataFrame) -> DataFrame:
    """customer_id and person_id, the smallest identifier of the same person, for all ``identifiers``.

    Two identifiers belong together when rows of Silver ``customers`` give them an equal email or
    phone, and so on through any chain. Missing and blank details link nothing.
    """
    contacts = customers.where(F.col("customer_id") != WALK_IN).select(
        "customer_id", F.explode(F.array(_contact("email", F.col("email")), _contact("phone", F.col("phone")))).alias("contact")
    )
    contacts = contacts.where("contact IS NOT NULL").distinct()
    shared = contacts.groupBy("contact").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("b")).where("a <> b")
    links = contacts.join(shared, "contact", "left_semi")
    # Contact details are nodes too, so a detail of many customers costs one link for each of them.
    named = links.select(F.concat(F.lit("id "), "customer_id").alias("a"), F.col("contact").alias("b"))
    groups = connected_groups(named).where(F.col("node").startswith("id "))
    members = groups.select(F.expr("substr(node, 4)").alias("customer_id"), "group_node")
    smallest = members.groupBy("group_node").agg(F.min("customer_id").alias("person_id"))
    linked = members.join(smallest, "group_node").select("customer_id", "person_id")
    return identifiers.join(linked, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id")
    )


def merged_identities(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every customer identifier of Silver ``customers`` and ``sales`` with its person and what that person bought.

    Columns: customer_id, person_id, identifiers (how many the person has), transactions (distinct
    sale_id over all of them) and total_spend. The walk-in identifier is left out. Sales are summed
    for each identifier and sale before they meet the persons.
    """
    known = customers.select("customer_id").union(sales.select("customer_id"))
    identifiers = known.where(F.col("customer_id") != WALK_IN).distinct()
    spark = customers.sparkSession
    people = publish(persons(customers, identifiers), run_folder(spark, "persons"))
    bought = sales.groupBy("customer_id", "sale_id").agg(F.sum(F.col("sales_amount").cast(MONEY_SUM_TYPE)).alias("amount"))
    spent = bought.join(people, "customer_id").groupBy("person_id").agg(
        F.count_distinct("sale_id").alias("transactions"), F.sum("amount").cast("double").alias("total_spend")
    )
    sizes = people.groupBy("person_id").agg(F.count("*").alias("identifiers"))
    return people.join(sizes, "person_id").join(spent, "person_id", "left").select(
        "customer_id", "person_id", "identifiers",
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"),
    )


# DuckDB statement of the same result over the Silver tables, by a plain recursive search.
MERGED_IDENTITIES_BODY_SQL = """
, known AS (
  SELECT DISTINCT customer_id FROM (SELECT customer_id FROM silver_customers UNION ALL SELECT customer_id FROM silver_sales)
  WHERE customer_id IS NOT NULL AND customer_id <> 'C000000000'),
contacts AS (
  SELECT DISTINCT customer_id, contact FROM (
    SELECT customer_id, 'email ' || email AS contact FROM silver_customers WHERE trim(email) <> ''
    UNION ALL SELECT customer_id, 'phone ' || phone FROM silver_customers WHERE trim(phone) <> '')
  WHERE customer_id IS NOT NULL AND customer_id <> 'C000000000'),
links AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM contacts x JOIN contacts y USING (contact)),
reached AS (
  SELECT customer_id AS a, customer_id AS b FROM known
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
people AS (SELECT a AS customer_id, min(b) AS person_id, count(*) AS identifiers FROM reached GROUP BY a),
spent AS (
  SELECT p.person_id, count(DISTINCT s.sale_id) AS transactions,
         CAST(SUM(CAST(s.sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS total_spend
  FROM silver_sales s JOIN people p USING (customer_id) GROUP BY 1)
SELECT p.customer_id, p.person_id, p.identifiers, COALESCE(s.transactions, 0) AS transactions,
       COALESCE(s.total_spend, 0.0) AS total_spend
FROM people p LEFT JOIN spent s USING (person_id)
"""


def merged_identities_sql(silver_ctes: str) -> str:
    """The statement behind the Silver tables' definitions."""
    return silver_ctes.replace("WITH ", "WITH RECURSIVE ", 1) + MERGED_IDENTITIES_BODY_SQL
