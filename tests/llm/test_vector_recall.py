"""Links between vectors are found even where they are rare."""

import numpy as np

from reelhouse.llm import vector_dedup


def test_rare_links_outside_the_audited_sample_are_found():
    r = np.random.default_rng(1)
    unit = lambda x: (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    nodes, queries = unit(r.normal(size=(3000, 64))), unit(r.normal(size=(2000, 64)))
    sample = np.linspace(0, len(queries) - 1, vector_dedup.AUDITED).astype(int)
    copies = np.setdiff1d(np.arange(len(queries)), sample)[:200]
    queries[copies] = unit(nodes[copies] + r.normal(size=(200, 64)) * 0.02)
    found = vector_dedup.links_between(vector_dedup.Graph(nodes, neighbours=4), queries, 0.98)
    truth = [np.flatnonzero(row >= 0.98) for row in queries @ nodes.T]
    assert sum(map(len, truth)) >= 190
    assert sum(len(np.intersect1d(a, b)) for a, b in zip(truth, found)) >= 0.99 * sum(map(len, truth))


def test_links_over_several_shards_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 100)
    r = np.random.default_rng(2)
    base = r.normal(size=(150, 16))
    rows = np.concatenate([base, base + r.normal(size=base.shape) * 0.12, base[:20]]).astype(np.float32)
    table = spark.createDataFrame([(i, row.tolist(), 1, "x") for i, row in enumerate(rows)], "vec_id long, embedding array<float>, label int, id string")
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    low = np.arange(len(rows))
    for _ in rows:
        low = np.where(linked, low, len(rows)).min(axis=1)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert linked.sum() > 1.5 * len(rows)
    assert found == {i: (linked[i].sum() - 1, low[i]) for i in range(len(rows))}
    assert vector_dedup.near_duplicate_vectors(table.where("vec_id < 0")).count() == 0
