import numpy as np

from genrelab.llm import neighbours


def nearest(vectors, ids, query, k=10):
    distance = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
    return [i for i in ids[np.lexsort((ids, distance))] if i != query][:k]


def test_recall_over_shards_and_copies(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 16))
    vectors[200:700] = vectors[200]  # a third of the table is one vector
    ids = np.arange(1500)
    points = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "id long, vector array<double>")
    found = neighbours.nearest_neighbours(neighbours.build_index(points, shard_vectors=300), points.where("id % 20 = 0")).toPandas()
    hits = [len(set(part["id"]) & set(nearest(vectors, ids, query))) for query, part in found.groupby("query_id")]
    assert len(hits) == 75 and sum(hits) >= 0.95 * 750
    assert found[found.query_id == 300].sort_values("rank")["id"].tolist() == list(range(200, 210))


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0]),
            (6, [0.0, 1.0]), (7, [1.0, 0.0]), (8, [1.0, 2.0, 3.0])]
    points = neighbours.valid_vectors(spark.createDataFrame(rows, "vec long, v array<double>"), "vec", "v")
    found = neighbours.nearest_neighbours(neighbours.build_index(points), points.where("id in (0, 8)")).collect()
    assert [(r.query_id, r["rank"], r.id, round(r.distance, 6)) for r in sorted(found)] == [(0, 1, 7, 0.0), (0, 2, 6, 1.414214)]
    none = points.where("false")
    assert neighbours.nearest_neighbours(neighbours.build_index(none), none).count() == 0


def test_ties_go_to_the_least_ids(spark):
    around = [(i, [float(i == j) - float(i == j + 20) for j in range(1, 21)]) for i in range(40, 0, -1)]  # all at distance 1 from the origin
    points = spark.createDataFrame([*around, (0, [0.0] * 20), (99, [0.0] * 20)], "id long, vector array<double>")
    found = neighbours.nearest_neighbours(neighbours.build_index(points, shard_vectors=15), points.where("id = 99")).orderBy("rank").collect()
    assert [r.id for r in found] == [0, *range(1, 10)] and [r.distance for r in found] == [0.0] + [1.0] * 9
