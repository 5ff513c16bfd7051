"""Laws the jobs promise, checked on the smallest tables."""

import math

from pyspark.sql import functions as F

from genrelab import preset
from genrelab.plans import feedback, numeric, profile, text


def test_probabilities_sum_to_one(spark, data_dir):
    p = numeric.gnb_predict_proba(spark, f"{data_dir}/sf0.001")
    sums = p.groupBy("row_id", "copy_no").agg(F.sum("prob").alias("s")).collect()
    assert sums and all(math.isclose(r["s"], 1.0, abs_tol=1e-9) for r in sums)


def test_transformed_features_are_standardised(spark, data_dir):
    z = numeric.power_apply(spark, f"{data_dir}/sf0.001")
    stats = z.groupBy("feature").agg(F.avg("z").alias("m"), F.var_pop("z").alias("v")).collect()
    assert len(stats) == 20
    for r in stats:
        assert abs(r["m"]) < 1e-9 and (abs(r["v"] - 1) < 1e-9 or r["v"] == 0)


def test_approximate_quantiles_within_one_percent(spark, data_dir):
    approx = profile.class_quantiles_approx(spark, f"{data_dir}/sf0.01").collect()
    from genrelab.plans import inputs
    p = inputs.prepared(spark, f"{data_dir}/sf0.01").toPandas()
    for r in approx:
        vals = sorted(p.loc[p.main_genre == r["class"], r["feature"]].dropna())
        n = len(vals)
        assert n == r["n"]
        for name, q in (("q05", 0.05), ("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q95", 0.95)):
            lo = vals[min(max(math.floor((q - 0.01) * n), 1), n) - 1]
            hi = vals[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= r[name] <= hi, (r["feature"], r["class"], name)


def test_copies_follow_matched_entries(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    matches = feedback.match_corrections(spark, base)
    copies = feedback.upweight_union(spark, base).where(F.col("copy_no") > 0)
    want = {(r["row_id"], r["main_genre"]): r["c"] * preset.CORRECTION_COPIES
            for r in matches.groupBy("row_id", "main_genre").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {(r["row_id"], r["main_genre"]): r["c"]
           for r in copies.groupBy("row_id", "main_genre").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == want
    gaps = copies.groupBy("row_id").agg(F.max("copy_no").alias("mx"), F.count(F.lit(1)).alias("c")).where("mx <> c")
    assert gaps.count() == 0


def test_model_store_reuses_a_matching_model(spark, data_dir):
    first = numeric.model_store(spark, f"{data_dir}/sf0.001").first()
    second = numeric.model_store(spark, f"{data_dir}/sf0.001").first()
    assert second["reused"] and first["fingerprint"] == second["fingerprint"]


def test_text_probabilities_are_laws(spark, data_dir):
    p = text.text_predict_proba(spark, f"{data_dir}/sf0.001")
    s = p.groupBy("row_id", "copy_no").agg(F.sum("prob").alias("s"), F.min("prob").alias("lo")).collect()
    assert all(math.isclose(r["s"], 1.0, abs_tol=1e-9) and r["lo"] >= 0 for r in s)


def test_film_explanations_one_row_per_requested_title(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    out = text.explain_film_predictions(spark, base).collect()
    titles = [r["title"] for r in out]
    assert len(titles) == len(set(titles)) == feedback.lookup_by_title(spark, base).count()
    for r in out:
        assert math.isclose(sum(r["gnb_probs"]), 1.0, abs_tol=1e-9)
        assert math.isclose(sum(r["text_probs"]), 1.0, abs_tol=1e-9)
        assert r["gnb_prediction"] in preset.CLASSES and r["text_prediction"] in preset.CLASSES
        assert len(r["top_features"]) <= 3 and len(r["top_words"]) <= preset.TOP_WORDS
