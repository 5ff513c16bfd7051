
from genrelab.operators import sampling


def _rows(spark, counts):
    data = []
    rid = 0
    for g, n in counts.items():
        for _ in range(n):
            rid += 1
            data.append((rid, 0, g))
    return spark.createDataFrame(data, "row_id long, copy_no int, main_genre string")


def test_balanced_sample_exact_and_repeatable(spark):
    df = _rows(spark, {"A": 900, "B": 650, "C": 120})
    s1 = sampling.balanced_sample(df, cap=600)
    counts = {r[0]: r[1] for r in s1.groupBy("main_genre").count().collect()}
    assert counts == {"A": 600, "B": 600, "C": 120}
    s2 = sampling.balanced_sample(df.repartition(7), cap=600)
    assert sorted(s1.select("row_id").collect()) == sorted(s2.select("row_id").collect())
    assert s1.select("row_id").distinct().count() == 1320


def test_split_quotas_match_example(spark):
    df = _rows(spark, {"A": 600, "B": 600, "C": 600, "D": 529})
    sp = sampling.stratified_split(df)
    got = {(r[0], r[1]): r[2] for r in sp.groupBy("main_genre", "split").count().collect()}
    assert got == {("A", "train"): 420, ("B", "train"): 420, ("C", "train"): 420, ("D", "train"): 370,
                   ("A", "test"): 180, ("B", "test"): 180, ("C", "test"): 180, ("D", "test"): 159}
    assert sp.count() == 2329 and sp.select("row_id").distinct().count() == 2329


def test_folds_balanced_within_class(spark):
    df = _rows(spark, {"A": 103, "B": 7})
    f = sampling.stratified_folds(df, k=5)
    counts = {}
    for r in f.groupBy("main_genre", "fold").count().collect():
        counts.setdefault(r[0], []).append(r[2])
    for g, c in counts.items():
        assert max(c) - min(c) <= 1
    assert f.count() == 110


def test_fixed_sample(spark):
    df = _rows(spark, {"A": 500, "B": 500})
    s = sampling.fixed_sample(df, n=800)
    assert s.count() == 800 and s.select("row_id").distinct().count() == 800
    small = sampling.fixed_sample(_rows(spark, {"A": 5}), n=800)
    assert small.count() == 5


def test_split_quotas_exact_arithmetic():
    assert sampling.split_quotas({"A": 600, "B": 600, "C": 600, "D": 529}, 0.3) == {"A": 420, "B": 420, "C": 420, "D": 370}
    q = sampling.split_quotas({"A": 5, "B": 5}, 0.3)  # 0.3 x 10 is 3 test rows, not 4
    assert sum(q.values()) == 7
    q = sampling.split_quotas({"B": 1, "A": 1, "C": 1}, 0.3)  # one test place; ties go to earlier names
    assert q == {"A": 1, "B": 1, "C": 0}
    assert sampling.split_quotas({}, 0.3) == {}


def test_split_and_folds_ignore_partitioning(spark, data_dir):
    from genrelab.plans import inputs
    p = inputs.prepared(spark, f"{data_dir}/sf0.01")

    def run(df):
        s = sampling.stratified_split(sampling.balanced_sample(df, cap=200))
        f = sampling.stratified_folds(s.where("split = 'train'"))
        return (sorted((r["row_id"], r["split"]) for r in s.select("row_id", "split").collect()),
                sorted((r["row_id"], r["fold"]) for r in f.select("row_id", "fold").collect()))

    assert run(p) == run(p.repartition(5)) == run(p.coalesce(1))
