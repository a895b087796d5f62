import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import nearest_vectors as module
from marketlens.llm.nearest_vectors import nearest_vectors
from marketlens.llm.space_curves import hilbert_places

SCHEMA = "id long, vector array<float>, rank string, distance string"


def plain_neighbours(rows: list[tuple], queries: set, k: int) -> dict:
    """Every query's nearest rows, by comparing it with all."""
    rows = [(i, np.array(v, np.float64)) for i, v in rows]
    found = {}
    for query, vector in rows:
        if query in queries:
            near = sorted((float(np.sqrt(((v - vector) ** 2).sum())), i) for i, v in rows if i != query)
            found[query] = near[:k]
    return found


def results(found) -> dict:
    by_query = {}
    for row in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(row.query_id, []).append((row.distance, row.id))
        assert row.rank == len(by_query[row.query_id])
    return by_query


def test_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    places = hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_small_tables_give_exact_neighbours(spark):
    random = np.random.default_rng(4)
    # A third of the vectors are copies of one, and many others are equally far apart.
    vectors = [(i, [1.0, 0.0, 2.0] if i % 3 == 0 else random.integers(-2, 3, 3).astype(float).tolist()) for i in range(300)]
    vectors = [(i, v) for i, v in vectors if any(v)]
    odd = [(None, [1.0, 1.0, 1.0]), (1000, None), (1005, []), (1010, [0.0, -0.0, 0.0]), (1015, [1.0, None, 1.0]),
           (1020, [float("nan"), 1.0, 1.0]), (1025, [float("inf"), 1.0, 1.0]), vectors[0], vectors[1]]
    table = spark.createDataFrame([(i, v, "x", None) for i, v in vectors + odd], SCHEMA).repartition(4)
    found = results(nearest_vectors(table, F.col("id") % 5 == 0))
    assert found == plain_neighbours(vectors, {i for i, _ in vectors if i % 5 == 0}, 10)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0], "", ""), (5, [4.0, 4.0], "", ""), (7, [1.0, 3.0], "", "")], SCHEMA)
    assert results(nearest_vectors(table, F.col("id") == 0)) == {0: [(3.0, 7), (5.0, 5)]}
    assert nearest_vectors(table.where("id = 0"), F.col("id") == 0).count() == 0
    assert nearest_vectors(table.where("false"), F.col("id") == 0).count() == 0


def test_recall_with_narrow_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 50)
    random = np.random.default_rng(5)
    near_some_centre = random.normal(size=(40, 16))[random.integers(0, 40, 3000)] + 0.2 * random.normal(size=(3000, 16))
    vectors = [(i, v) for i, v in enumerate(near_some_centre.astype(np.float32).astype(float).tolist())]
    table = spark.createDataFrame([(i, v, "", "") for i, v in vectors], SCHEMA)
    found = results(nearest_vectors(table, F.col("id") % 20 == 0))
    expected = plain_neighbours(vectors, set(range(0, 3000, 20)), 10)
    hits = sum(len(set(expected[q]) & set(found[q])) for q in expected)
    assert hits >= 0.9 * 10 * len(expected)
