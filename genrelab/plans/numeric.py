"""The numeric genre model: power transform, Gaussian Naive Bayes, search,
explanations, and end-to-end training with and without feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import bayes, power
from ..operators import feedback as fb
from ..operators import profile as prof
from ..operators import sampling as samp
from ..operators.search import grid_search
from ..session import scoped_dir, work_dir
from ..sources import feedback_log, models, store
from ..sources.tables import table_path
from . import inputs
from .feedback import lookup_by_title

KEYS = ("row_id", "copy_no")
FEATS = list(preset.FEATURES)


def fitted_films(spark: SparkSession, tables_dir: str):
    """(prepared films with transformed features, their values before in the struct raw; the model of all films)."""
    films = inputs.prepared(spark, tables_dir)
    params = power.params_dict(power.power_fit(films))
    z = power.power_apply(films.withColumn("raw", F.struct(*FEATS)), params)
    return z, bayes.GaussianModel.from_table(bayes.gnb_fit(z))


def power_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return power.power_fit(inputs.prepared(spark, tables_dir))


def power_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = inputs.prepared(spark, tables_dir)
    z = power.power_apply(p, power.power_fit(p))
    return bayes.unpivot_z(z)


def gnb_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = inputs.prepared(spark, tables_dir)
    return bayes.gnb_fit(power.power_apply(p, power.power_fit(p)))


def gnb_predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    z, model = fitted_films(spark, tables_dir)
    return bayes.predict_proba(z, model)


def gnb_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    z, model = fitted_films(spark, tables_dir)
    return bayes.predict(z, model).select(*KEYS, F.col("main_genre").alias("truth"), "prediction", "confidence")


def gnb_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    z, model = fitted_films(spark, tables_dir)
    recs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"d__{f}").alias("delta")) for f in FEATS])
    return bayes.attribution(bayes.predict(z, model), model).select(*KEYS, F.inline(recs))


def top_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    z, model = fitted_films(spark, tables_dir)
    return bayes.top_attributions(bayes.attribution(bayes.predict(z, model), model))


def key_feature_detail(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each film's k strongest features: raw and transformed value against the
    predicted genre's model mean."""
    z, model = fitted_films(spark, tables_dir)

    def details(feature):
        means = F.array(*[F.lit(float(m)) for m in model.mean[:, FEATS.index(feature)]])
        return {"raw": F.col(f"raw.{feature}"), "z": F.col(feature), "class_mean": F.get(means, F.col("pred_idx"))}

    carried = bayes.attribution(bayes.predict(z, model), model, [*KEYS, "raw", *FEATS])
    return bayes.top_attributions(carried, k=k, details=details).select(
        *KEYS, "rank", "feature", "raw", "z", "class_mean", (F.col("z") > F.col("class_mean")).alias("above"), "delta")


def gnb_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, train_z, _ = _split_and_transform(spark, _numeric_films(spark, tables_dir))
    return grid_search(train_z)


LABEL_COLUMNS = ["row_id", "copy_no", "main_genre", "label"]


def _numeric_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.prepared(spark, tables_dir).select(*LABEL_COLUMNS, *FEATS)


def _split_and_transform(spark, films: DataFrame, cap=preset.CLASS_CAP, train_copies: DataFrame = None,
                         labels: DataFrame = None):
    """Balanced, split sample with features transformed by a fit on its training rows.

    labels, when given, is a corrected label table (row_id, copy_no,
    main_genre, label) to sample from instead of the films; train_copies are
    correction copies (same columns) added to the training split for films
    that landed in it. Either way sampling runs on the light label rows and
    film features are joined only to the chosen rows.
    Returns (sample with z features and split, training rows with fold, power parameters).
    The sample is checkpointed: later passes read it instead of re-ranking.
    """
    work_dir(spark)
    joined = labels is not None or train_copies is not None
    rows = (labels if labels is not None else films).select(*LABEL_COLUMNS) if joined else films
    sample = samp.stratified_split(rows if cap is None else samp.balanced_sample(rows, cap=cap).checkpoint())
    if train_copies is not None:
        sample = sample.checkpoint()
        in_train = sample.where(F.col("split") == "train").select("row_id").distinct()
        extra = train_copies.select(*LABEL_COLUMNS).join(in_train, "row_id", "left_semi")
        sample = sample.unionByName(extra.withColumn("split", F.lit("train")))
    if joined:
        sample = sample.join(films.select("row_id", *FEATS), "row_id")
    sample = sample.checkpoint()
    params = power.power_fit(sample.where(F.col("split") == "train"))
    zs = power.power_apply(sample, params)
    train_z = samp.stratified_folds(zs.where(F.col("split") == "train")).checkpoint()
    return zs, train_z, params


def _train(spark: SparkSession, films: DataFrame, path: str, **sampling) -> DataFrame:
    """Train, and save the model, its power parameters and its held-out predictions under path."""
    zs, train_z, powers = _split_and_transform(spark, films, **sampling)
    best = grid_search(train_z).where(F.col("rank") == 1).first()
    vs = float(best["var_smoothing"])
    model = bayes.GaussianModel.from_table(bayes.gnb_fit(train_z, var_smoothing=vs))
    test = bayes.predict(zs.where(F.col("split") == "test"), model)
    store.write_predictions(test.withColumns({"model": F.lit("numeric"), "truth": F.col("main_genre")}), f"{path}/predictions")
    acc = store.read_predictions(spark, f"{path}/predictions").agg(
        F.avg((F.col("prediction") == F.col("truth")).cast("double"))).first()[0]
    table = spark.createDataFrame(bayes.model_table(model)).withColumn("var_smoothing", F.lit(vs)) \
        .withColumn("test_accuracy", F.lit(acc).cast("double"))
    models.save_tables(spark, path, {"gnb": table, "power": powers})
    return table


def trained(spark: SparkSession, tables_dir: str, cap=preset.CLASS_CAP):
    """(folder of the saved numeric model for these films and settings, its fingerprint, whether it was there before)."""
    films = _numeric_films(spark, tables_dir)
    settings = {"cap": cap, "seed": preset.SEED, "test": preset.TEST_SHARE, "folds": preset.FOLDS,
                "grid": preset.GRID_SIZE, "features": FEATS}
    fp = models.fingerprint(models.content_hash(films), settings)
    path = models.model_path(scoped_dir(spark, "numeric_model", tables_dir), "gnb", fp)
    reused = models.load_tables(spark, path, ["gnb"]) is not None
    if not reused:
        _train(spark, films, path, cap=cap)
    return path, fp, reused


def refitted(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the numeric model fitted to all prepared films, with the smoothing that the evaluated model chose."""
    evaluated, fp, _ = trained(spark, tables_dir, cap=None)
    path = models.model_path(scoped_dir(spark, "numeric_model", tables_dir), "gnb_all", fp)
    if models.load_tables(spark, path, ["gnb"]) is None:
        smoothing = spark.read.parquet(f"{evaluated}/gnb").first()["var_smoothing"]
        films = _numeric_films(spark, tables_dir)
        powers = power.power_fit(films)
        models.save_tables(spark, path, {"gnb": bayes.gnb_fit(power.power_apply(films, powers), var_smoothing=smoothing), "power": powers})
    return path


def train_numeric_model(spark: SparkSession, tables_dir: str, cap=preset.CLASS_CAP) -> DataFrame:
    """Prepare, balance, split, transform, tune smoothing by 5-fold CV, refit, score the test split.

    Saves the model table and the held-out predictions, and reuses them for
    the same films and settings; returns one row per (class, feature) with the
    chosen smoothing and the test accuracy.
    cap=None trains on every prepared film (stratified split, no balancing).
    """
    return spark.read.parquet(f"{trained(spark, tables_dir, cap)[0]}/gnb")


def retrain_with_feedback(spark: SparkSession, tables_dir: str, train_only: bool = False) -> DataFrame:
    """Retrain the numeric model with wrong-genre feedback folded in as relabelled copies.

    By default the copies join the films before balancing and splitting, so a
    copy can be sampled away or land in the test split. With train_only the
    films are sampled and split first and copies are added only for films in
    the training split, which keeps the test split free of corrections.
    """
    path = scoped_dir(spark, "numeric_feedback_train" if train_only else "numeric_feedback", tables_dir)
    log = feedback_log.read_feedback(spark, table_path(tables_dir, "feedback"))
    counted, _ = fb.counted_corrections(fb.wrong_feedback(log))
    films = _numeric_films(spark, tables_dir)
    labels = fb.upweight_union(inputs.prepared(spark, tables_dir), counted, cols=LABEL_COLUMNS).checkpoint()
    if train_only:
        return _train(spark, films, path, train_copies=labels.where(F.col("copy_no") > 0))
    return _train(spark, films, path, labels=labels)


def model_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved numeric model when its fingerprint matches; otherwise train, save, return.

    Adds the fingerprint and whether the saved model was reused.
    """
    path, fp, reused = trained(spark, tables_dir)
    return spark.read.parquet(f"{path}/gnb").withColumn("fingerprint", F.lit(fp)).withColumn("reused", F.lit(reused))


def explain_numeric_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each title in the verdict log: the film's numeric verdict and eight strongest features."""
    z, model = fitted_films(spark, tables_dir)
    requests = lookup_by_title(spark, tables_dir).select("title", "row_id")
    asked = bayes.predict(z.where(F.col("copy_no") == 0).join(requests, "row_id"), model)
    film = ["title", "row_id", "prediction", "confidence"]
    top = bayes.top_attributions(bayes.attribution(asked, model, ["title", "row_id", "confidence"]), keys=film)
    names = prof.display_names(inputs.feature_labels(spark, tables_dir))
    return prof.with_names(top, names, "feature", "name").select(*film, "rank", "feature", "name", "delta", "favours")
