import numpy as np

from tillflow.llm import vector_dups


def _check(spark, vectors, frame, least=0.9):
    """Compare with all pairs."""
    units = np.array(vectors, float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    component = np.arange(len(units))
    for _ in range(len(units)):
        new = np.minimum(component, np.where(linked, component, len(units)).min(1))
        if (new == component).all():
            break
        component = new
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dups.link(frame).collect()}
    assert got == {i: (int(linked[i].sum()), int(component[i]), component[i] == i) for i in range(len(units))}


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dups, "LIST_SIZE", 30)
    monkeypatch.setattr(vector_dups, "STORED_BLOCK", 50)
    monkeypatch.setattr(vector_dups, "QUERY_BLOCK", 70)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 20))
    near = base[rng.integers(0, 20, 300)] + rng.normal(size=(300, 20)) * rng.choice([0, 0.1, 0.3, 0.4], 300)[:, None]
    vectors = np.concatenate([base, near])
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, node int")
    _check(spark, vectors, frame)


def test_wide_vectors_of_few_directions_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dups, "LIST_SIZE", 60)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1200, 6)) @ rng.normal(size=(6, 384))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    _check(spark, vectors, frame)


def test_odd_vectors(spark):
    rows = [
        (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, float("nan")]), (6, [1.0, float("inf")]),
        (7, [1.0, 0.0]), (8, [2.0]), (9, [2.0]), (None, [2.0]), (11, [0.0, 1.0]),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dups.link(frame).collect()}
    alone = {i: (0, i, True) for i in (1, 2, 3, 4, 5, 6, 11)}
    assert got == alone | {7: (3, 7, True), 8: (3, 7, False), 9: (3, 7, False), None: (3, 7, False)}
    assert vector_dups.link(frame.where("false")).count() == 0
