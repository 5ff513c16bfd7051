import datetime as dt

from genrelab.sources.tables import FEEDBACK_SCHEMA
from genrelab.streaming import feedback as sf


def _batch(spark, rows):
    return spark.createDataFrame(rows, FEEDBACK_SCHEMA)


def test_tally_resumes_without_loss_or_double_count(spark, scratch):
    # Made-up verdicts for the test; the second file holds a late row and a repeat.
    t0 = dt.datetime(2025, 3, 1, 12, 0)
    first = [(t0, "Film A ", "Drama", "Comedy", "Drama", "False", "Comedy"),
             (t0, "Film A", "Drama", "Comedy", "Drama", " false", "Comedy "),
             (t0, "Film B", "Horror", "Horror", "Horror", "True", "Horror")]
    second = [(t0 - dt.timedelta(days=30), "Film A", "Drama", "Comedy", "Drama", "FALSE", "Comedy"),
              (t0 - dt.timedelta(days=30), "Film A", "Drama", "Comedy", "Drama", "FALSE", "Comedy"),
              (None, "Film B", "Horror", "Drama", "Horror", "false", "Drama")]
    log = f"{scratch}/log"
    _batch(spark, first).coalesce(1).write.parquet(f"{log}/part1")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    sf.run_partials(sf.read_stream(spark, log), sf.wrong_tally, out, ck)
    assert {r["movie_title"]: r["n_wrong"] for r in spark.read.parquet(out).collect()} == {"Film A": 2}

    _batch(spark, second).coalesce(1).write.parquet(f"{log}/part2")
    sf.run_partials(sf.read_stream(spark, log), sf.wrong_tally, out, ck)  # restart from the checkpoint
    got = {(r["movie_title"], r["correct_genre"]): r for r in sf.merge_tally(spark.read.parquet(out)).collect()}
    assert got[("Film A", "Comedy")]["n_wrong"] == 4
    assert got[("Film A", "Comedy")]["first_logged"] == t0 - dt.timedelta(days=30)
    assert got[("Film B", "Drama")]["n_wrong"] == 1 and got[("Film B", "Drama")]["first_logged"] is None

    batch = sf.wrong_tally(_batch(spark, first + second)).collect()
    assert sorted((r["movie_title"], r["n_wrong"]) for r in batch) == sorted((k[0], v["n_wrong"]) for k, v in got.items())


def test_daily_agreement(spark):
    # Made-up verdicts for the test.
    t = dt.datetime(2025, 5, 2, 23, 59)
    rows = [(t, "X", "Drama", "Comedy", "Drama", "True", ""), (t, "X", "Drama ", None, "Drama", "False", "Comedy"),
            (None, "X", "Drama", "Drama", "Drama", "True", "Drama")]
    res = {r["model"]: r for r in sf.daily_agreement(_batch(spark, rows)).collect()}
    assert res["nb"]["n"] == 2 and res["nb"]["agree"] == 1 and res["nb"]["day"] == dt.date(2025, 5, 2)
    assert res["bert"]["agree"] == 0 and res["bert"]["rate"] == 0.0


def test_partials_resume_and_merge(spark, scratch):
    # Made-up verdicts for the test; the second file holds a late repeat.
    t0 = dt.datetime(2025, 3, 1, 12, 0)
    first = [(t0, "Film A", "Drama", "Comedy", "Drama", "False", "Comedy"),
             (t0, "Film B", "Horror", "Horror", "Horror", "True", "Horror")]
    second = [(t0 - dt.timedelta(days=9), "Film A", "Drama", "Comedy", "Drama", "false", " Comedy")]
    log = f"{scratch}/log"
    _batch(spark, first).coalesce(1).write.parquet(f"{log}/part1")
    out, ck = f"{scratch}/partials", f"{scratch}/ck"
    sf.run_partials(sf.read_stream(spark, log), sf.wrong_tally, out, ck)
    _batch(spark, second).coalesce(1).write.parquet(f"{log}/part2")
    sf.run_partials(sf.read_stream(spark, log), sf.wrong_tally, out, ck)
    sf.run_partials(sf.read_stream(spark, log), sf.wrong_tally, out, ck)  # nothing new: no change
    got = {r["movie_title"]: r for r in sf.merge_tally(spark.read.parquet(out).drop("batch_id")).collect()}
    assert got["Film A"]["n_wrong"] == 2 and got["Film A"]["first_logged"] == t0 - dt.timedelta(days=9)
    assert set(got) == {"Film A"}
