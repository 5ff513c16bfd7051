"""A model updated batch by batch equals one fitted to all its rows at once."""

import datetime as dt
import math

from pyspark.sql import functions as F

from genrelab import preset
from genrelab.operators import bayes, power
from genrelab.operators import feedback as fb
from genrelab.plans import inputs, updates
from genrelab.sources import feedback_log, moments


def refit(spark, films, path, verdicts):
    """(class, feature) -> (prior, mean, var) of a plain fit to all films and the copies that verdicts add."""
    counted, _ = fb.counted_corrections(fb.wrong_feedback(verdicts))
    rows = fb.upweight_union(films, counted)
    z = power.power_apply(rows, spark.read.parquet(f"{path}/power"))
    return {(r["class"], r["feature"]): (r["prior"], r["mean"], r["var"]) for r in bayes.gnb_fit(z).collect()}


def assert_same(rows, expected):
    found = {(r["class"], r["feature"]): (r["prior"], r["mean"], r["var"]) for r in rows}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert all(math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9) for a, b in zip(found[key], values)), key


def test_each_batch_equals_a_refit(spark, data_dir, scratch):
    base, path = f"{data_dir}/sf0.001", f"{scratch}/model"
    films = inputs.prepared(spark, base).cache()
    log = feedback_log.read_feedback(spark, f"{base}/feedback.parquet").cache()
    rows = updates.update_numeric_model(spark, base, path).collect()
    months = {r["batch"]: r["month"] for r in rows}
    dated = [months[b] for b in sorted(months) if months[b]]
    assert months[0] is None and dated == sorted(dated) and len(set(dated)) == len(dated) > 3
    assert_same([r for r in rows if r["batch"] == 0], refit(spark, films, path, log.where("false")))
    third = dt.datetime.combine(dated[3], dt.time())
    assert_same([r for r in rows if r["batch"] == 3], refit(spark, films, path, log.where(F.col("logged_at") < F.lit(third))))
    last = max(months)
    assert_same([r for r in rows if r["batch"] == last], refit(spark, films, path, log))

    gone = dated[1]  # one month withdrawn, and then restored
    moments.set_active(spark, f"{path}/moments", gone, False)
    left = log.where(F.col("logged_at").isNull() | (F.trunc("logged_at", "month") != F.lit(gone)))
    without = updates.models_by_batch(spark, path).collect()
    assert gone not in {r["month"] for r in without}
    assert_same([r for r in without if r["batch"] == last - 1], refit(spark, films, path, left))
    moments.set_active(spark, f"{path}/moments", gone, True)
    assert sorted(map(str, updates.models_by_batch(spark, path).collect())) == sorted(map(str, rows))


def test_a_new_month_reads_only_its_verdicts(spark, data_dir, scratch):
    films, path = inputs.prepared(spark, f"{data_dir}/sf0.001"), f"{scratch}/model"
    title, genre = films.orderBy("row_id").select("movie_title", "main_genre").first()
    other = next(c for c in preset.CLASSES if c != genre)
    # Made-up verdicts for the test.
    verdict = lambda day: spark.createDataFrame([(day, title, genre, genre, genre, "False", other)], feedback_log.FEEDBACK_SCHEMA)
    updates.start_model(films, path)
    for day in (dt.datetime(2030, 1, 5), dt.datetime(2030, 2, 5), dt.datetime(2030, 2, 5), None):  # a repeated delivery counts once
        updates.add_corrections(films, verdict(day), path)
    n = {(r["batch"], r["month"]): r["n"] for r in updates.models_by_batch(spark, path).collect() if r["class"] == other}
    first = n[0, None]
    assert n == {(0, None): first, (1, dt.date(2030, 1, 1)): first + 5, (2, dt.date(2030, 2, 1)): first + 10, (3, None): first + 15}
