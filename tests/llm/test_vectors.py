"""Near-duplicate vectors and exact search against brute force on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from hanok.llm import embedding_dedup, top_k
from hanok.llm.components import connected_components

FIELDS = "vec_id long, label int, embedding array<float>"


def made_vectors():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    near = centres[rng.integers(0, 12, 300)] + 0.12 * rng.standard_normal((300, 16))
    rows = [(i, int(i % 2), [float(np.float32(x)) for x in v]) for i, v in enumerate(near)]
    rows += [(300 + i, 1, rows[7][2]) for i in range(40)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    return rows, [(400 + i, 1, v) for i, v in enumerate(odd)] + [(450, None, rows[0][2])]


def test_near_duplicates(spark):
    rows, odd = made_vectors()
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows + odd, FIELDS), missed=1e-6)
    found = {r.vec_id: r for r in found.collect()}
    vectors = np.array([v for _, _, v in rows])
    label = np.array([x for _, x, _ in rows])
    norms = np.linalg.norm(vectors, axis=1)
    linked = (vectors @ vectors.T / np.outer(norms, norms) >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    assert linked.sum() > 1000
    ids = [r[0] for r in rows]
    assert [found[i].n_links for i in ids] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in ids] == [ids[g] for g in group]
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd)


def test_recall_at_the_default_setting(spark):
    """Made-up pairs with a cosine just above the limit, in a label with many other vectors."""
    rng = np.random.default_rng(11)
    one = rng.standard_normal((1500, 24))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = rng.standard_normal(one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    two = 0.931 * one + np.sqrt(1 - 0.931**2) * aside
    rows = [(i, 1, v.tolist()) for i, v in enumerate(np.concatenate((one, two)))]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"))
    linked = found.where("vec_id >= 1500 AND component_id = vec_id - 1500").count()
    assert linked >= 0.995 * 1500


def test_vectors_without_or_with_repeated_ids(spark):
    rows = [(None, 1, [1.0, 2.0]), (1, 1, [1.0, 2.0]), (1, 1, [1.0, 2.0]), (2, 1, [1.0, 2.0]), (3, 1, [2.0, -1.0]), (3, 1, [0.0, 1.0])]
    table = spark.createDataFrame(rows, FIELDS)
    found = embedding_dedup.near_duplicates(table).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 0, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (3, 0, 3, True)], key=str
    )
    best = top_k.top_products(table, F.col("vec_id") == 1, k=5).collect()
    assert sorted(map(tuple, best)) == [(1, 1, 2, 5 * 65536), (1, 2, 3, 0)]


def test_top_products(spark):
    rows, odd = made_vectors()
    table = spark.createDataFrame(rows + odd, FIELDS)
    found = top_k.top_products(table, F.col("vec_id") % 10 == 0).collect()
    rows = rows + [odd[1], odd[5]]
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, _, v in rows}
    expected = []
    for query in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    cells = top_k.top_products(table, F.col("vec_id") % 10 == 0, pivots=7).collect()
    assert sorted(map(tuple, cells)) == sorted(expected)
    few = top_k.top_products(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2 and top_k.top_products(table.limit(0), F.lit(True)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 90)] + [(7, 7), (3, None)]
    found = dict(connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(5, 90), 5)}
