"""The attentive text model: its gradient, training that resumes, and explanations of new films."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from genrelab.functions import labels
from genrelab.operators import attentive as net
from genrelab.operators import sampling
from genrelab.operators import wordpieces as wp
from genrelab.plans import attentive, inputs


def test_gradient_equals_differences():
    rng = np.random.default_rng(3)
    parameters, ids = net.new_parameters(12, 3), rng.integers(0, 12, (5, 7))
    read, label = np.arange(7) < rng.integers(1, 8, (5, 1)), rng.integers(0, 3, 5)
    gradient, loss = net.Network(parameters, 3).gradient(ids, read, label)
    for row in range(len(parameters)):
        moved = parameters.copy()
        moved[row, 1] += 1e-6
        assert abs((net.Network(moved, 3).gradient(ids, read, label)[1] - loss) / 1e-6 - gradient[row, 1]) < 1e-4


def test_memory_of_scoring_does_not_follow_the_batch():
    rng = np.random.default_rng(5)
    network = net.Network(net.new_parameters(50, 4), 4)
    ids, mask = pd.Series(list(rng.integers(0, 50, (10_000, 64)))), pd.Series(list(np.ones((10_000, 64), int)))
    tracemalloc.start()
    found = net.attended(network, ids, mask)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6  # the pieces of all rows at once take 164 MB
    weight, _, _, chance = network.forward(np.stack(ids.iloc[-9:]), np.arange(64) < np.full((9, 1), 63))
    assert len(found) == 10_000 and np.allclose(np.stack(found["probs"].iloc[-9:]), chance) and np.allclose(np.stack(found["weights"].iloc[-9:]), weight)


def test_a_stopped_run_resumes(spark, scratch, monkeypatch):
    films = spark.createDataFrame([(i, ["fire ghost", "love song"][i % 2] + f" w{i % 5}", i % 2) for i in range(60)], "row_id long, text string, label int")
    attentive.fit(films, f"{scratch}/whole", 3)

    class Stopped(Exception):
        pass

    def save_first(spark, path, epoch, *rest, save=attentive._save_epoch):
        if epoch:
            raise Stopped
        save(spark, path, epoch, *rest)

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(attentive, "_save_epoch", save_first)
        attentive.fit(films, f"{scratch}/stopped", 3)
    attentive.fit(films, f"{scratch}/stopped", 3)
    states = [attentive._matrix(spark.read.parquet(f"{scratch}/{run}/epochs/2/state"), "parameters") for run in ("whole", "stopped")]
    assert np.allclose(*states, atol=1e-9)
    loss = [r["loss"] for r in attentive.losses(spark, f"{scratch}/stopped", 3).orderBy("epoch").collect()]
    assert len(loss) == 3 and loss[2] < loss[0]


def test_held_out_accuracy(spark, data_dir, scratch):
    films = sampling.stratified_split(inputs.prepared(spark, f"{data_dir}/sf0.01")).select("row_id", "text", "label", "split").cache()
    attentive.fit(films.where("split = 'train'"), scratch)
    scored = attentive.score(films.where("split = 'test'"), scratch)
    right = scored.agg(F.avg((F.array_position("probs", F.array_max("probs")) - 1 == F.col("label")).cast("double"))).first()[0]
    assert right >= 0.65  # what the linear model reaches on these films


def test_new_films_are_explained(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rows = attentive.explain_new_films(spark, base).collect()
    new = {r["row_id"]: r for r in spark.read.parquet(f"{base}/new_films.parquet").withColumn("genre", labels.main_genre(F.col("genres"))).collect()}
    by_film = {}
    for r in rows:
        by_film.setdefault(r["row_id"], []).append(r)
    assert {i for i, r in new.items() if r["movie_title"] is not None and r["plot_keywords"] is not None} >= by_film.keys()
    for i, found in by_film.items():
        found.sort(key=lambda r: r["rank"])
        words = wp.split_words(f"{new[i]['movie_title']} {new[i]['plot_keywords'].replace('|', ' ')}")
        assert [r["rank"] for r in found] == list(range(1, min(5, len(words)) + 1)) and found[0]["weight"] == 1
        assert all(r["word"] in words or r["word"] == wp.UNKNOWN for r in found) and 0.25 <= found[0]["confidence"] <= 1
    judged = [found[0]["genre"] == new[i]["genre"] for i, found in by_film.items() if new[i]["genre"]]
    assert sum(judged) >= 0.6 * len(judged)
