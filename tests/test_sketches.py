"""Approximate summaries and the stratified sample, checked against exact answers."""

import math

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillflow import jobs
from tillflow.operators import sketches


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def silver_rows(spark, folder):
    return jobs.silver_sales_frame(spark, folder).collect()


def test_approx_distinct_within_tolerance(spark, folder, silver_rows):
    exact = defaultdict(set)
    for r in silver_rows:
        if r.branch_id is not None and r.sale_date is not None:
            exact[(r.branch_id, r.sale_date.date().replace(day=1))].add(r.customer_id)
    got = {(r.branch_id, r.month): r.approx_customers for r in jobs.approx_distinct_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids) + 2


def test_approx_quantiles_hit_allowed_ranks(spark, folder, silver_rows):
    amounts = defaultdict(list)
    for r in silver_rows:
        if r.branch_id is not None:
            amounts[r.branch_id].append(r.sales_amount)
    for r in jobs.approx_amount_quantiles(spark, folder).collect():
        xs = sorted(amounts[r.branch_id])
        n = len(xs)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = max(1, min(n, math.floor((q - 0.01) * n)))
            hi = max(1, min(n, math.ceil((q + 0.01) * n)))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (r.branch_id, q, v)
            assert any(lo <= k <= hi for k in ranks), (r.branch_id, q, v, lo, hi, ranks[:3])


def test_heavy_hitters_bounds(spark, folder, silver_rows):
    counts = Counter(r.product_id for r in silver_rows)
    n = len(silver_rows)
    got = {r.product_id: r.approx_lines for r in jobs.heavy_hitter_products(spark, folder).collect()}
    for p, c in counts.items():
        if c >= 0.001 * n:
            assert p in got
        if c < 0.0009 * n:
            assert p not in got
    for p, a in got.items():
        assert counts[p] - 0.0001 * n <= a <= counts[p]


def test_stratified_sample_sizes_subset_and_repeatability(spark, folder, silver_rows):
    sample = sketches.stratified_sample(jobs.silver_sales_frame(spark, folder), seed=3)
    rows = sample.collect()
    strata = Counter(r.branch_id for r in silver_rows)
    got = Counter(r.branch_id for r in rows)
    for b, m in strata.items():
        assert got[b] == min(m, max(20, math.ceil(0.01 * m)))
    population = Counter(tuple(r) for r in silver_rows)
    picked = Counter(tuple(r)[:-1] for r in rows)
    assert all(picked[k] <= population[k] for k in picked)
    assert all(r.stratum_rows == strata[r.branch_id] for r in rows)
    again = sketches.stratified_sample(jobs.silver_sales_frame(spark, folder), seed=3).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))
    other = sketches.stratified_sample(jobs.silver_sales_frame(spark, folder), seed=4).collect()
    assert Counter(map(tuple, other)) != Counter(map(tuple, rows))





def test_equal_rows_are_drawn_apart(spark):
    # Made-up sales: every row twice. Pairs that only ever came together would share a key.
    rows = spark.range(2000).selectExpr("'b' AS branch_id", "id div 2 AS line")
    got = Counter(r.line for r in sketches.stratified_sample(rows, seed=5, fraction=0.1).collect())
    assert sum(got.values()) == 200 and sum(n == 1 for n in got.values()) > 100
