import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillflow.llm import mixing


def _docs(spark):
    # Invented sources of uneven size with odd rows: null ids, texts and sources, repeats.
    rows = [(i, "w " * (i % 7 + 1), f"s{(i * i) % 5}", 1) for i in range(3000)]
    rows += [(None, None, None, 2), (None, "", None, 3), (5, "a b c", None, 4), (5, "a b c", None, 4), (9, "x " * 4000, "s1", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target int")


def _filled(sizes: dict, weights=(5, 2, 1)) -> dict:
    """Targets by repeated sharing of what bounded sources leave over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def test_sources_meet_their_targets(spark):
    docs = _docs(spark)
    got = mixing.document_shares(docs, shard_words=1000)
    sources = {r.source_size: r for r in got.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()}
    sizes = Counter()
    for row in docs.collect():
        sizes[row.source] += len((row.text or "").split())
    for source, target in _filled(sizes).items():
        row = sources[sizes[source]]
        assert row.target == pytest.approx(target)
        # s1 has one document longer than all its others, so it can only come within half of that.
        assert abs(row.taken - target) <= (2000 if source == "s1" else 2)
    rows = got.collect()
    assert len(rows) == docs.count()
    assert all(r.taken == r.size * len(r.shards) and len(r.shards) <= 2 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.document_shares(docs.repartition(5), shard_words=1000).collect()))


def test_mixed_rows_are_the_shares(spark):
    docs = _docs(spark)
    taken = Counter()
    for r in mixing.document_shares(docs).collect():
        taken[r.doc_id] += len(r.shards)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +taken


def test_splitting_tree_keeps_quotas_and_spreads_them(spark):
    given = [5000, 0, 37, 1200]
    frame = spark.createDataFrame(list(enumerate(given)), "source_no int, given long")
    sums, shards = Counter(), defaultdict(int)
    for r in mixing._quotas(frame, 3, 5).collect():
        sums[r.source_no] += r.quota
        shards[r.shard] += r.quota
        mean = given[r.source_no] / 8
        assert abs(r.quota - mean) <= 6 * math.sqrt(mean) + 1
    assert [sums[i] for i in range(4)] == given
    assert len(shards) == 8 and max(shards.values()) - min(shards.values()) <= 1


def test_hypergeometric_draws_follow_the_distribution(spark):
    total, marked, drawn = 60, 25, 30
    ways = [math.comb(marked, k) * math.comb(total - marked, drawn - k) / math.comb(total, drawn) for k in range(26)]
    uniform = (F.col("id") + 0.5) / 2000
    value = mixing._hypergeometric(*(F.lit(x).cast("long") for x in (total, marked, drawn)), uniform)
    seen = Counter(r[0] for r in spark.range(2000).select(value).collect())
    assert all(abs(seen[k] / 2000 - p) < 0.001 for k, p in enumerate(ways))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.document_shares(docs).count() == 0 and mixing.mix(docs).count() == 0
