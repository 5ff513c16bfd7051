"""Jobs against their DuckDB restatements on the sf0.01 tables."""

import math

import duckdb
import pytest

from genrelab.plans import attention, evaluation, feedback, films, label_quality, profile, streams, text

CASES = {
    "engineer_features": (films.engineer_features, films.ENGINEER_FEATURES_SQL),
    "prepare_films": (films.prepare_films, films.PREPARE_FILMS_SQL),
    "record_summary": (films.record_summary, films.RECORD_SUMMARY_SQL),
    "distinct_titles": (profile.distinct_titles, profile.DISTINCT_TITLES_SQL),
    "class_box_stats": (profile.class_box_stats, profile.CLASS_BOX_STATS_SQL),
    "class_histogram": (profile.class_histogram, profile.CLASS_HISTOGRAM_SQL),
    "genre_signature": (profile.genre_signature, profile.GENRE_SIGNATURE_SQL),
    "redundant_feature_report": (profile.redundant_feature_report, profile.REDUNDANT_FEATURE_REPORT_SQL),
    "class_report": (evaluation.class_report, evaluation.CLASS_REPORT_SQL),
    "prediction_verdict": (evaluation.prediction_verdict, evaluation.PREDICTION_VERDICT_SQL),
    "rank_classes": (evaluation.rank_classes, evaluation.RANK_CLASSES_SQL),
    "match_corrections": (feedback.match_corrections, feedback.MATCH_CORRECTIONS_SQL),
    "misdirected_corrections": (label_quality.misdirected_corrections, label_quality.MISDIRECTED_CORRECTIONS_SQL),
    "relabel_candidates": (label_quality.relabel_candidates, label_quality.RELABEL_CANDIDATES_SQL),
    "lookup_by_title": (feedback.lookup_by_title, feedback.LOOKUP_BY_TITLE_SQL),
    "feedback_stream_tally": (streams.feedback_stream_tally, streams.FEEDBACK_STREAM_TALLY_SQL),
    "feedback_stream_accuracy": (streams.feedback_stream_accuracy, streams.FEEDBACK_STREAM_ACCURACY_SQL),
    "explain_text_words": (attention.explain_text_words, attention.EXPLAIN_TEXT_WORDS_SQL),
    "top_tokens": (attention.top_tokens, attention.TOP_TOKENS_SQL),
    "confusion_by_decade": (evaluation.confusion_by_decade, evaluation.CONFUSION_BY_DECADE_SQL),
    "confidence_calibration": (evaluation.confidence_calibration, evaluation.CONFIDENCE_CALIBRATION_SQL),
    "title_catalogue": (feedback.title_catalogue, feedback.TITLE_CATALOGUE_SQL),
    "title_rejections": (feedback.title_rejections, feedback.TITLE_REJECTIONS_SQL),
    "verdict_confusion": (feedback.verdict_confusion, feedback.VERDICT_CONFUSION_SQL),
    "build_vocabulary": (text.build_vocabulary, text.BUILD_VOCABULARY_SQL),
    "encode_text": (text.encode_text, text.ENCODE_TEXT_SQL),
    "split_summary": (profile.split_summary, profile.SPLIT_SUMMARY_SQL),
}
TABLES = ["films", "feedback", "model_outputs", "attention_maps", "wordpieces", "feature_labels"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_agrees_with_sql(spark, con, data_dir, name):
    job, sql = CASES[name]
    df = job(spark, f"{data_dir}/sf0.01")
    got = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert _key(got) == _key(res.fetchall())
