import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from genrelab.sources import feedback_log as log
from genrelab.sources.tables import FEEDBACK_SCHEMA
from genrelab.streaming import feedback as sf

DAY = dt.datetime(2025, 3, 1, 12, 0, 0, 123456)
# Made-up verdicts: an equal pair, NULL beside empty text, outer white space, quotes and line breaks.
VERDICTS = [
    (DAY, "Film A", "Drama", "Comedy", "Drama", "False", "Comedy"), (DAY, "Film A", "Drama", "Comedy", "Drama", "False", "Comedy"),
    (DAY + dt.timedelta(days=1), " Film B ", "Drama", None, "Drama", "false", ""),
    (DAY + dt.timedelta(days=2), 'The "C",\nfilm', "", None, "Horror", " FALSE", "Drama "), (None, None, None, None, None, None, None)]



def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def verdicts(spark):
    return spark.createDataFrame(VERDICTS, FEEDBACK_SCHEMA)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_compaction_keeps_every_row_and_leaves_one_file(spark, verdicts, scratch, fmt):
    path = f"{scratch}/log"
    for _ in range(2):  # the second time, all deliveries are known
        log.append_deliveries(spark, verdicts, path, F.to_date("logged_at"), fmt)
    assert same(log.read_feedback(spark, path, fmt), verdicts)
    assert log.compact_log(spark, path, fmt) == 4 and log.compact_log(spark, path, fmt) == 0
    assert same(log.read_feedback(spark, path, fmt), verdicts)
    assert len(log.read_feedback(spark, path, fmt).inputFiles()) == 1 and len(log.superseded_folders(spark, path)) == 4
    log.append_deliveries(spark, verdicts.limit(1), path, F.lit("later"), fmt)
    assert log.read_feedback(spark, path, fmt).count() == 6
    assert log.compact_log(spark, path, fmt) == 2 and log.read_feedback(spark, path, fmt).count() == 6


def test_a_stop_at_any_step_loses_and_repeats_nothing(spark, verdicts, scratch, monkeypatch):
    path, commit = f"{scratch}/log", log._commit

    def stop(*_):
        raise KeyboardInterrupt

    def interrupted(step):
        monkeypatch.setattr(log, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            step()
        monkeypatch.setattr(log, "_commit", commit)

    log.append_batch(spark, verdicts, path, "first")
    interrupted(lambda: log.append_batch(spark, verdicts, path, "second"))
    assert log.read_feedback(spark, path).count() == 5  # data without a commit is not read
    assert log.append_batch(spark, verdicts, path, "second").count() == 5
    before = log.read_feedback(spark, path)
    assert before.count() == 10
    interrupted(lambda: log.compact_log(spark, path))
    assert same(log.read_feedback(spark, path), before)
    assert log.compact_log(spark, path) == 2 and same(log.read_feedback(spark, path), before)


def test_compactions_and_writers_at_the_same_time(spark, verdicts, scratch, monkeypatch):
    path = f"{scratch}/log"
    for name in "ab":
        log.append_batch(spark, verdicts, path, name)
    seen = log._entries(spark, path)
    log.compact_log(spark, path)
    monkeypatch.setattr(log, "_entries", lambda *_: seen)  # another job that read the log before
    log.compact_log(spark, path)
    monkeypatch.setattr(log, "_entries", lambda *_: [])
    log.append_batch(spark, verdicts, path, "a")
    monkeypatch.undo()
    assert log.read_feedback(spark, path).count() == 10


def test_plain_folders_are_read_but_not_appended_to(spark, verdicts, scratch):
    verdicts.write.parquet(f"{scratch}/plain")
    assert same(log.read_feedback(spark, f"{scratch}/plain"), verdicts)
    with pytest.raises(ValueError, match="first delivery of a new log"):
        log.append_batch(spark, verdicts, f"{scratch}/plain", "a")
    assert not os.path.exists(f"{scratch}/plain/_data")


def test_stream_follows_commits_past_a_compaction(spark, verdicts, scratch):
    path, out, checkpoint = (f"{scratch}/{name}" for name in ("log", "out", "checkpoint"))
    tally = lambda: {r["movie_title"]: r["n_wrong"] for r in sf.merge_tally(spark.read.parquet(out)).collect()}
    log.append_batch(spark, verdicts.limit(2), path, "a")
    sf.run_log_partials(spark, path, sf.wrong_tally, out, checkpoint)
    assert tally() == {"Film A": 2}
    log.append_batch(spark, verdicts, path, "b")
    log.compact_log(spark, path)
    for _ in range(2):
        sf.run_log_partials(spark, path, sf.wrong_tally, out, checkpoint)
    assert tally() == {"Film A": 4, "Film B": 1, 'The "C",\nfilm': 1}
