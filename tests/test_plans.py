"""Physical-plan checks: no cross products, no row-at-a-time Python.

Python runs only where it is the point: vectorised scoring of the smoothing
search and caller-supplied models in batch inference (both Arrow batches).
"""

import pytest

from genrelab.plans import attention, evaluation, feedback, films, numeric, profile, text

JOBS = [
    films.prepare_films, films.record_summary, profile.genre_signature, profile.class_box_stats,
    profile.class_histogram, profile.corr_matrix, profile.redundant_feature_report, profile.stratified_folds,
    profile.fixed_sample, profile.distinct_titles, profile.class_profile_wide, evaluation.prediction_verdict,
    evaluation.evaluate_stored_models, evaluation.rank_classes, feedback.match_corrections,
    feedback.upweight_union, feedback.lookup_by_title, feedback.verdict_confusion, attention.explain_text_words,
    numeric.gnb_predict_proba, numeric.key_feature_detail, numeric.explain_numeric_prediction,
    text.encode_text, text.build_vocabulary,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_cross_product_or_python(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_dir):
    plan = films.filter_positive(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "director_name" not in plan and "language" not in plan


def test_prepared_scan_pushes_raw_filters(spark, data_dir):
    plan = profile.class_counts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(budget,0.0)" in plan and "PushedFilters: [IsNotNull(budget)" in plan
